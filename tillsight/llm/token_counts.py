"""Token counts cached by text digest to avoid re-encoding a text with the same tokenizer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    trim,
    unhex,
    xxhash64,
)

from tillsight.llm.tokenizing import TokenizerFile, count_ids, with_tokens
from tillsight.operators.joins import join_lookups
from tillsight.sources import files
from tillsight.sources.scratch import materialize

_CACHE_SCHEMA = "digest binary, n_tokens long"


def count_tokens(
    documents: DataFrame, tokenizer: TokenizerFile, cache_dir: str
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``was_cached`` for each row.

    ``cache_dir`` holds one table of counts per tokenizer version, keyed by the SHA-256 of the
    normalised text. Cache misses are deduplicated, encoded and appended. Retried or concurrent
    appends are safe, as they only write duplicate rows with identical counts.

    Null text is treated as empty. Rows with null or duplicate ids are all returned, and other
    columns are ignored.
    """
    spark = documents.sparkSession
    cache_path = f"{cache_dir}/tokenizer={tokenizer.version}"
    texts = documents.select("doc_id", coalesce("text", lit("")).alias("text"))
    # Look up texts by row key, since joining on the digest would match every duplicate of a text.
    texts = texts.withColumn("row", xxhash64("doc_id", "text"))
    digest = unhex(sha2(_normalise_text(col("text"), tokenizer), 256)).alias("digest")
    n_bytes = octet_length("text").cast("long").alias("n_bytes")
    digests = materialize(texts.select("doc_id", "row", n_bytes, digest), "digests")

    cache_misses = digests.groupBy("digest").agg(
        F.min(struct("doc_id", "row")).alias("source")
    )
    if files.exists(spark, cache_path):
        cache_misses = cache_misses.join(
            spark.read.schema(_CACHE_SCHEMA).parquet(cache_path), "digest", "left_anti"
        )
    cache_misses = materialize(cache_misses, "cache-misses")
    if not cache_misses.isEmpty() or not files.exists(spark, cache_path):
        uncached_texts = texts.withColumn("source", struct("doc_id", "row")).join(
            cache_misses, "source"
        )
        new_counts = with_tokens(
            uncached_texts, tokenizer, "n_tokens", "long", count_ids
        )
        new_counts.select("digest", "n_tokens").distinct().write.mode("append").parquet(
            cache_path
        )

    cached_counts = (
        spark.read.schema(_CACHE_SCHEMA).parquet(cache_path).dropDuplicates(["digest"])
    )
    counts = join_lookups(
        digests,
        {"digest": cached_counts.join(cache_misses, "digest", "left")},
        "left",
        "row",
    )
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", col("source").isNull().alias("was_cached")
    )


def _normalise_text(text: Column, tokenizer: TokenizerFile) -> Column:
    """Collapse and trim whitespace when doing so cannot change the token count."""
    if not tokenizer.drops_white_space:
        return text
    return trim(regexp_replace(text, r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " "))
