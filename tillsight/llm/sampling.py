"""Deterministic, size-limited sampling for model training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64


def sample_by_hash(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return the ``max_rows`` rows with the smallest key hashes, regardless of partitioning."""
    key_hash = xxhash64(col(key), lit("lottery"))
    # Prefilter hashes too large to be sampled; otherwise every task would shuffle its own top rows.
    fraction = (2 * max_rows + 1000) / max(df.count(), 1)
    if fraction < 1:
        df = df.filter(key_hash < int(fraction * 2**64) - 2**63)
    return df.orderBy(key_hash, key).limit(max_rows)


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label_column: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for at most ``max_rows`` labelled documents.

    Labels other than 0 and 1 are ignored. Duplicate ids resolve to the maximum label and the
    lexicographically smallest text.
    """
    valid_labels = labels.filter(
        col(label_column).cast("int").isin(0, 1) & col("doc_id").isNotNull()
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(label_column).cast("int").alias("label")
    )
    sampled_labels = broadcast(sample_by_hash(valid_labels, "doc_id", max_rows))
    labelled_df = documents.select("doc_id", "text").join(sampled_labels, "doc_id")
    return labelled_df.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
