import random
import zlib

import numpy as np
import pyarrow as pa

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents,
    random_text,
    read_sample_column,
    table,
    with_conflicting_columns,
)
from tillsight.llm import queries, toxicity
from tillsight.llm.factorization import (
    FactorizationMachine,
    TrainingConfig,
    fit_factorization_machine,
)

# Made-up placeholders for insults and group names.
INSULTS = ("grubbish", "snorkly", "dimwattle")
GROUPS = ("quillfolk", "plovians", "wrenkin")


def terms(texts):
    return toxicity.hashed_terms(pa.array(texts, pa.string()))


def test_score_sums_linear_terms_and_pairwise_interactions():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=4)
    factors = rng.normal(size=(2, 4))
    model = FactorizationMachine(
        np.array([7, 8, 9, 10], np.uint32), 0.3, weights, factors
    )
    interactions = sum(
        factors[:, i] @ factors[:, j] for i, j in ((0, 1), (0, 3), (1, 3))
    )
    margins = np.array(
        [0.3, 0.3 + weights[[0, 1, 3]].sum() + interactions / 3**0.5, 0.3]
    )
    actual = model.probabilities(
        np.array([7, 8, 10, 99, 98], np.uint32), np.array([0, 0, 4, 5])
    )
    assert np.allclose(actual, 1 / (1 + np.exp(-margins)))


def test_learns_interactions_that_a_linear_model_cannot():
    # Each insult is toxic with only one group, so no single word predicts the label.
    rng, texts, labels = random.Random(0), [], []
    for _ in range(3000):
        insult, group = rng.randrange(2), rng.randrange(2)
        texts.append(f"{INSULTS[insult]} {random_text(rng, 20, 300)} {GROUPS[group]}")
        labels.append(int(insult == group))
    labels = np.array(labels)

    def held_out_accuracy(config: TrainingConfig) -> float:
        hashes, offsets = terms(texts[:2400])
        model = fit_factorization_machine(
            np.split(hashes, offsets[1:-1]), labels[:2400], config
        )
        return np.mean(
            (model.probabilities(*terms(texts[2400:])) >= 0.5) == labels[2400:]
        )

    assert held_out_accuracy(TrainingConfig()) > 0.95
    assert held_out_accuracy(TrainingConfig(factor_rate=0)) < 0.6


def test_learns_rare_predictive_term_in_large_vocabulary():
    common_terms = np.arange(150_000, dtype=np.uint32)
    insult = np.array([150_000], np.uint32)
    non_toxic = np.split(common_terms, 500) * 5
    model = fit_factorization_machine(
        non_toxic + [insult] * 4, np.array([0] * len(non_toxic) + [1] * 4)
    )
    assert model.probabilities(insult, np.array([0, 1]))[0] >= toxicity.THRESHOLD
    assert model.probabilities(non_toxic[0], np.array([0, 300]))[0] < toxicity.THRESHOLD
    assert len(model.terms) == 150_001


def test_term_hashing_ignores_case_and_punctuation():
    assert np.array_equal(
        terms(["“GRUBBISH”,Plovians!"])[0], terms(["plovians grubbish"])[0]
    )


def test_keeps_edge_case_rows_and_scores_long_texts_without_truncation(spark):
    rng = random.Random(1)
    texts = [
        random_text(rng, 40, 200) + f" {rng.choice(INSULTS)}" * (doc_id % 5 == 0)
        for doc_id in range(400)
    ]
    labels = [
        *((doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)),
        (None, 1),
        (1, None),
        (5, 1),
    ]
    model = toxicity.fit_toxicity_model(
        with_conflicting_columns(create_documents(spark, texts)),
        table(spark, labels, "doc_id long, toxic int"),
    )
    long_text = " ".join([texts[1]] * 3000)
    docs_df = with_conflicting_columns(
        create_documents(
            spark, [f"{long_text} {INSULTS[0]}", long_text, *EDGE_CASE_TEXTS]
        )
    )
    filtered_df = toxicity.drop_toxic(docs_df.union(docs_df), model)
    assert sorted(filtered_df.collect()) == sorted(
        docs_df.filter("doc_id > 0").collect() * 2
    )


def test_predicts_held_out_labels_without_leakage(spark, data_root, monkeypatch):
    data_dir = str(data_root / "sf0.1")
    training_ids = set()
    original_fit = toxicity.fit_toxicity_model

    def fit_spy(docs_df, labels_df):
        training_ids.update(row.doc_id for row in labels_df.collect())
        return original_fit(docs_df, labels_df)

    monkeypatch.setattr(toxicity, "fit_toxicity_model", fit_spy)
    scored_rows = queries.toxicity_scores(spark, data_dir).collect()
    for row in scored_rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        assert not (row.held_out and row.doc_id in training_ids)

    labels = read_sample_column(data_dir, "labels", "doc_id", "toxic")
    predictions_by_label = [
        [
            row.predicted
            for row in scored_rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        for label in (0, 1)
    ]
    assert (
        np.mean(predictions_by_label[0]) < 0.01
        and np.mean(predictions_by_label[1]) > 0.85
    )
