import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import random_text
from tillsight.catalog import public_functions
from tillsight.llm import queries

JOBS = public_functions(queries) | {"pipeline": corpus_pipeline.run}


@pytest.fixture(scope="module")
def empty_corpus(sample_dir, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in ("documents", "labels", "pages", "embeddings"):
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("name", JOBS)
def test_empty_tables_give_empty_results(spark, empty_corpus, name):
    assert JOBS[name](spark, empty_corpus).collect() == []


def test_each_stage_removes_expected_content(spark, tmp_path, monkeypatch):
    rng = random.Random(0)
    clean = {doc_id: random_text(rng, 120) for doc_id in range(200)}
    # "grubbish" is a made-up insult.
    toxic = {
        doc_id: f"{random_text(rng, 60)} grubbish {random_text(rng, 60)}"
        for doc_id in range(200, 240)
    }
    low_quality = {
        doc_id: random_text(rng, 120).replace(" ", "### ") for doc_id in range(240, 280)
    }
    short = {280: None, 281: "", 282: "too short"}
    duplicates = {290: clean[1], 291: clean[2] + " the end"}
    unique_text = random_text(rng, 120)
    texts = (
        clean
        | toxic
        | low_quality
        | short
        | duplicates
        | {300: f"{unique_text}:{clean[3][:500]}"}
    )
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "xx",
            "source": "made up",
            "n_chars": len(text or ""),
        }
        for doc_id, text in texts.items()
    ]
    labels = [
        {
            "doc_id": doc_id,
            "quality": int(doc_id not in low_quality),
            "toxic": int(doc_id in toxic),
        }
        for doc_id in range(0, 280, 2)
    ]
    pq.write_table(
        pa.Table.from_pylist(rows + rows[:5]), tmp_path / "documents.parquet"
    )
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")

    stage_inputs = []

    def spy_on(stage):
        def wrapper(spark, docs_df, data_dir):
            assert docs_df.columns == list(rows[0])
            stage_inputs.append({row.doc_id: row for row in docs_df.collect()})
            return stage(spark, docs_df, data_dir)

        return wrapper

    stages = [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()

    dropped_ids = [
        before.keys() - after.keys()
        for before, after in zip(stage_inputs, stage_inputs[1:])
    ]
    assert dropped_ids == [set(toxic), {*low_quality, *short}, set(duplicates), set()]
    assert {doc_id: row.text for doc_id, row in stage_inputs[-1].items()} == clean | {
        300: f"{unique_text}:"
    }
    assert all(row.n_chars == len(row.text) for row in stage_inputs[-1].values())
    assert sorted(row.doc_id for row in pieces) == [*clean, 300]
