"""Corpus pipeline: filter, deduplicate and pack raw documents into a training sequence plan.

Each stage takes a Spark session, the previous stage's output, and the data directory, whose
labelled documents are used to train the two filters. All stages except the last preserve their
input columns. Edge cases are handled by the underlying operators: null and empty texts fail the
quality rules, and null or duplicate IDs are removed during near-duplicate removal.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tillsight.llm import jaccard, packing, quality, repeats, toxicity
from tillsight.llm.tables import read
from tillsight.llm.tokenizing import TokenizerFile, tokenizer_path
from tillsight.sources.scratch import materialize_with_cleanup, release


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a predicted toxicity probability above 0.5."""
    model = toxicity.fit_toxicity_model(*_read_training_tables(spark, sf_dir))
    return toxicity.drop_toxic(docs, model)


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the base quality rules or the trained tree model."""
    return quality.drop_low_quality(
        docs, quality.fit_quality_model(*_read_training_tables(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate group (Jaccard >= 0.8 on five-word shingles)."""
    return jaccard.drop_near_duplicates(
        docs, jaccard.SimilarityConfig(words=5, percent=80)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in earlier documents, then drop documents left empty."""
    deduplicated_df = repeats.without_repeats(docs).filter(col("text") != "")
    if "n_chars" in docs.columns:
        deduplicated_df = deduplicated_df.withColumn(
            "n_chars", length("text").cast("long")
        )
    return deduplicated_df


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a sequence of at most 2048 tokens."""
    return packing.packing_plan(
        docs, TokenizerFile.read(tokenizer_path("byte_bpe_50k.json"))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_junk),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs, materialized_dfs = read(spark, sf_dir, "documents"), []
    for name, stage in STAGES:
        docs = materialize_with_cleanup(lambda: stage(spark, docs, sf_dir), name)
        release(*materialized_dfs)
        materialized_dfs = [docs]
    return docs


def _read_training_tables(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels")
