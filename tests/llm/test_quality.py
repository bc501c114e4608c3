import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents,
    read_sample_column,
    read_sample_texts,
    table,
    with_conflicting_columns,
    word,
)
from tillsight.llm import quality, queries
from tillsight.llm.sampling import labelled_sample
from tillsight.llm.trees import fit_boosted_trees

LABEL_SCHEMA = "doc_id long, quality int"


def brute_force(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.none() | st.text("aA é\n\r#|\xa0🙂", max_size=60))
    | st.just(EDGE_CASE_TEXTS)
)
def test_text_statistics_match_brute_force(texts):
    stats = quality.text_statistics(pa.array(texts, pa.string()))
    assert list(zip(*[stats[name] for name in quality.COUNTS])) == list(
        map(brute_force, texts)
    )


def test_monotonic_constraints_hold_on_non_monotonic_labels():
    rng = np.random.default_rng(0)
    features = rng.uniform(size=(2000, 3))
    labels = (
        np.sin(9 * features).sum(axis=1) + features[:, 0] - features[:, 1] > 0
    ).astype(int)

    def score_deltas(model, feature_index):
        grid = np.repeat(features[:100], 50, axis=0)
        grid[:, feature_index] = np.tile(np.linspace(0, 1, 50), 100)
        return np.diff(model.predict(grid).reshape(100, 50))

    unconstrained = fit_boosted_trees(features, labels, [0, 0, 0])
    assert ((unconstrained.predict(features) > 0) == labels).mean() > 0.93
    assert (
        score_deltas(unconstrained, 0).min() < 0 < score_deltas(unconstrained, 1).max()
    )
    constrained = fit_boosted_trees(features, labels, [1, -1, 0])
    assert (
        -1e-12 < score_deltas(constrained, 0).min() < score_deltas(constrained, 0).max()
    )
    assert (
        score_deltas(constrained, 1).min() < score_deltas(constrained, 1).max() < 1e-12
    )
    assert score_deltas(constrained, 2).min() < 0 < score_deltas(constrained, 2).max()


def test_only_base_rules_apply_without_valid_labels(spark):
    def make_text(n_distinct: int, n_repeated: int) -> str:
        return " ".join([*map(word, range(n_distinct)), *["again"] * n_repeated])

    texts = [
        make_text(49, 0),
        make_text(50, 0),
        make_text(30, 30),
        make_text(30, 31),
        make_text(100_000, 0),
        *EDGE_CASE_TEXTS,
    ]
    docs_df = with_conflicting_columns(create_documents(spark, texts))
    model = quality.fit_quality_model(
        docs_df, table(spark, [(1, None), (None, 0), (2, 7)], LABEL_SCHEMA)
    )
    filtered_df = quality.drop_low_quality(docs_df.union(docs_df), model)
    assert filtered_df.columns == docs_df.columns
    assert sorted((row.doc_id, row.quality) for row in filtered_df.collect()) == [
        (doc_id, "extra") for doc_id in (1, 1, 2, 2, 4, 4)
    ]


def test_training_sample_is_bounded_and_deterministic(spark):
    docs_df = create_documents(spark, ["text"] * 3000)
    labels = [(doc_id, doc_id % 2) for doc_id in range(3000)]
    first_sample = labelled_sample(
        docs_df, table(spark, labels, LABEL_SCHEMA), "quality", 40
    ).collect()
    random.Random(0).shuffle(labels)
    resampled_df = labelled_sample(
        docs_df.union(docs_df), table(spark, labels * 2, LABEL_SCHEMA), "quality", 40
    )
    assert len(first_sample) == 40 and sorted(first_sample) == sorted(
        resampled_df.collect()
    )


def test_held_out_predictions_match_labels(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    model = quality.fit_quality_model(docs_df, labels_df.filter("doc_id % 2 = 0"))
    scored_df = quality.with_quality(docs_df, model, "verdict").join(
        labels_df, "doc_id"
    )
    held_out = scored_df.filter("doc_id % 2 = 1 AND NOT verdict.base_failed").collect()
    assert {row.quality for row in held_out} == {0, 1}
    assert np.mean([row.verdict.kept == row.quality for row in held_out]) > 0.97


def test_sample_statistics_match_brute_force(spark, sample_dir):
    texts = read_sample_texts(sample_dir)
    labels = read_sample_column(sample_dir, "labels", "doc_id", "quality")
    actual = queries.quality_verdicts(spark, sample_dir).collect()
    assert {row.doc_id: row[1:6] for row in actual} == {
        k: brute_force(v) for k, v in texts.items()
    }
    for row in actual:
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.kept and (row.base_failed or labels.get(row.doc_id) == 0))
