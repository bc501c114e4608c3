"""Toxicity scoring with a factorization machine over hashed terms.

In addition to single-word weights, the model learns interactions between words that are toxic only
in combination, such as an insult and a group mention, regardless of their positions in the text.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillsight.llm import arrays
from tillsight.llm.factorization import (
    FactorizationMachine,
    TrainingConfig,
    fit_factorization_machine,
)
from tillsight.llm.sampling import labelled_sample
from tillsight.llm.words import Words, fingerprints
from tillsight.llm.workers import temp_column_name, with_computed_column

# Texts scoring at or above this threshold are classified as toxic.
THRESHOLD = 0.5
# Word prefixes of this length are also used as terms, so the model generalises across inflections.
STEM_LETTERS = 5
_TYPOGRAPHIC_MARKS = "¡¿«»‹›‘’‚“”„…–—·"
_PUNCTUATION_TO_BLANKS = np.arange(256, dtype=np.uint8)
_PUNCTUATION_TO_BLANKS[list(string.punctuation.encode())] = ord(" ")


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 20_000,
    training: TrainingConfig = TrainingConfig(),
) -> FactorizationMachine:
    """Train a ``labels.toxic`` classifier on at most ``max_training_rows`` labelled texts."""
    sample = labelled_sample(documents, labels, "toxic", max_training_rows)
    features_df = with_computed_column(
        sample,
        "terms",
        "binary",
        lambda texts: arrays.to_binary(*hashed_terms(texts)),
        "text",
    )
    # Deduplicate, since copies of one toxic text would make all of its words look toxic.
    deduplicated_df = features_df.groupBy("terms", "label").agg(
        F.min("doc_id").alias("doc_id")
    )
    examples = sorted(deduplicated_df.collect(), key=lambda example: example.doc_id)
    rows = [np.frombuffer(example.terms, np.uint32) for example in examples]
    return fit_factorization_machine(
        rows, np.array([example.label for example in examples]), training
    )


def with_toxicity(
    documents: DataFrame, model: FactorizationMachine, name: str = "toxicity"
) -> DataFrame:
    """Add or replace a column with the probability that each row's full text is toxic.

    Scores depend only on the text. Null and empty texts are scored using only the model's bias.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.probabilities(*hashed_terms(texts)))

    return with_computed_column(documents, name, "double", score_batch, "text")


def drop_toxic(documents: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Return the rows that score below ``THRESHOLD``, unchanged."""
    score_column = temp_column_name(documents)
    return (
        with_toxicity(documents, model, score_column)
        .filter(col(score_column) < THRESHOLD)
        .drop(score_column)
    )


def hashed_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return 32-bit hashes of each text's distinct lowercase words and stems, with row offsets."""
    data, offsets = arrays.from_binary(texts)
    words = Words.of(arrays.to_binary(_PUNCTUATION_TO_BLANKS[data], offsets))
    normalised_words = pc.utf8_lower(pc.utf8_trim(words.vocabulary, _TYPOGRAPHIC_MARKS))
    stems = pc.utf8_slice_codeunits(
        normalised_words, 0, STEM_LETTERS
    ).dictionary_encode()
    hashes = (
        fingerprints(normalised_words),
        ~fingerprints(stems.dictionary)[stems.indices.to_numpy()],
    )

    row_bits = words.rows.astype(np.uint64) << 32
    keys = np.sort(
        np.concatenate(
            [row_bits | (term_hashes >> 32)[words.codes] for term_hashes in hashes]
        )
    )
    keys = keys[arrays.run_starts(keys)]
    bounds = np.arange(len(texts) + 1, dtype=np.uint64) << 32
    return keys.astype(np.uint32), np.searchsorted(keys, bounds)
