"""Text quality filtering with two heuristic rules and boosted trees over text statistics."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillsight.llm import arrays
from tillsight.llm.sampling import labelled_sample
from tillsight.llm.trees import Forest, fit_boosted_trees, sigmoid
from tillsight.llm.words import Words
from tillsight.llm.workers import temp_column_name, with_computed_column

SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Model features and their monotonic constraints on the score: 1 increasing, -1 decreasing, 0 none.
FEATURES = {
    "n_words": 1,
    "mean_word_length": 0,
    "words_per_line": 0,
    "short_word_share": 0,
    "sentence_end_share": 0,
    "alphabetic_word_share": 1,
    "capitals_word_share": -1,
    "symbols_per_word": -1,
    "duplicate_line_share": -1,
    "repeated_word_share": -1,
}


@dataclass(frozen=True)
class QualityModel:
    """Rejects short or repetitive texts by the base rules and classifies the rest with trees."""

    forest: Forest
    min_words: int = 50
    max_repeat_percent: int = 50
    min_score: float = 0.5

    def judge(self, texts: pa.Array) -> pa.Array:
        stats = text_statistics(texts)
        is_repetitive = (
            100 * stats["n_repeat_words"] > self.max_repeat_percent * stats["n_words"]
        )
        base_failed = (stats["n_words"] < self.min_words) | is_repetitive
        scores = sigmoid(self.forest.predict(_feature_matrix(stats)))
        return arrays.to_structs(
            **{name: stats[name] for name in COUNTS},
            base_failed=base_failed,
            kept=~base_failed & (scores >= self.min_score),
            score=scores,
        )


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, max_training_rows: int = 20_000
) -> QualityModel:
    """Train a model to predict ``labels.quality`` on at most ``max_training_rows`` documents.

    Without any labels, the model keeps all documents that pass the base rules.
    """
    sample = labelled_sample(documents, labels, "quality", max_training_rows)
    featurized = with_computed_column(
        sample, "text", "binary", _packed_features, "text"
    )
    table = featurized.toArrow().sort_by("doc_id")
    features = arrays.from_binary(table["text"], np.float64)[0].reshape(
        -1, len(FEATURES)
    )
    constraints = list(FEATURES.values())
    return QualityModel(
        fit_boosted_trees(features, table["label"].to_numpy(), constraints)
    )


def with_quality(
    documents: DataFrame, model: QualityModel, output_col: str = "quality"
) -> DataFrame:
    """Add or replace a struct column of the ``COUNTS``, ``base_failed``, ``kept`` and ``score``.

    Each row is scored independently on its full text. A null text has no words, so it fails.
    """
    count_fields = ", ".join(f"{name} long" for name in COUNTS)
    result_type = (
        f"struct<{count_fields}, base_failed boolean, kept boolean, score double>"
    )
    return with_computed_column(documents, output_col, result_type, model.judge, "text")


def drop_low_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows that pass the quality filter, unchanged."""
    temp_col = temp_column_name(documents)
    return (
        with_quality(documents, model, temp_col)
        .filter(f"{temp_col}.kept")
        .drop(temp_col)
    )


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``COUNTS`` and ``FEATURES`` of each text. Ratios with a zero denominator are 0.

    ``word_chars`` counts code points, ``n_dup_lines`` the non-blank lines that duplicate an earlier
    one, and ``n_repeat_words`` the words in any trigram that occurs more than once in the text.
    """
    words = Words.of(texts)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    vocab_bytes, offsets = arrays.from_binary(words.vocabulary)
    symbol_counts = np.diff(
        arrays.sizes_to_offsets(np.isin(vocab_bytes, list(SYMBOLS)))[offsets]
    )
    n_lines, n_dup_lines = _line_counts(texts)
    counts = (
        words.counts,
        words.total(word_lengths),
        words.total(symbol_counts),
        n_dup_lines,
    )
    stats = dict(zip(COUNTS, (*counts, _count_repeated_words(words))))

    per_word = {
        "mean_word_length": stats["word_chars"],
        "short_word_share": words.total(word_lengths <= 3),
        "sentence_end_share": words.total(
            np.isin(vocab_bytes[offsets[1:] - 1], list(b".!?"))
        ),
        "alphabetic_word_share": words.total(pc.utf8_is_alpha(words.vocabulary)),
        "capitals_word_share": words.total(pc.utf8_is_upper(words.vocabulary)),
        "symbols_per_word": stats["n_symbols"],
        "repeated_word_share": stats["n_repeat_words"],
    }
    per_line = {"words_per_line": words.counts, "duplicate_line_share": n_dup_lines}
    for totals, denominator in ((per_word, words.counts), (per_line, n_lines)):
        stats |= {
            name: total / np.maximum(denominator, 1) for name, total in totals.items()
        }
    return stats


def _line_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines, and how many of them duplicate an earlier one."""
    split = pc.split_pattern(texts.fill_null(""), "\n")
    lines = split.flatten()
    rows = arrays.row_indices(split.value_lengths().to_numpy())
    has_word = np.asarray(pc.and_not(pc.not_equal(lines, ""), pc.ascii_is_space(lines)))
    keys = np.sort(
        (rows << 32 | lines.dictionary_encode().indices.to_numpy())[has_word]
    )
    duplicates = keys[~arrays.run_starts(keys)]
    return tuple(
        np.bincount(line_keys >> 32, minlength=len(texts))
        for line_keys in (keys, duplicates)
    )


def _count_repeated_words(words: Words, ngram_size: int = 3) -> np.ndarray:
    starts, hashes = words.ngrams(ngram_size)
    keys = hashes + words.rows[starts].astype(np.uint64)
    order = np.argsort(keys)
    counts = arrays.run_lengths(arrays.run_starts(keys[order]))
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[
        starts[order[np.repeat(counts > 1, counts)], None] + np.arange(ngram_size)
    ] = True
    return np.bincount(words.rows[is_repeated], minlength=len(words.counts))


def _feature_matrix(stats: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack([stats[name] for name in FEATURES])


def _packed_features(texts: pa.Array) -> pa.Array:
    matrix = _feature_matrix(text_statistics(texts))
    return arrays.to_binary(matrix.ravel(), np.arange(len(texts) + 1) * len(FEATURES))
