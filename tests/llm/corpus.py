"""Helpers for building small test corpora. All texts here and in the tests are synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    " leading and trailing ",
    "Ünï cödé no break\u0085 日本語 🙂🙂 é ΣΑΣ İ",
    "nul\x00inside\x00\x00 and \x1c\x1f separators",
    "it's they'll I'M  'd\n\n  \n x   y　 z   12,345.6 <|endoftext|> <|startoftext|>x",
    "a" * 3000,
    "ab " * 700,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "block rest row digest ids pool piece length offset score label leaf tokens host rule kept"
    " spans quality toxicity root place count n_bytes a.b"
).split()


def random_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(word(rng.randrange(vocab_size)) for _ in range(num_words))


def word(number: int) -> str:
    syllables = ("ka", "lo", "mi", "ne", "ru", "sa", "té", "vo", "zu", "bi")
    return "".join(syllables[int(digit)] for digit in str(number))


def create_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame using each text's index as its ``doc_id``."""
    return rows_as_documents(spark, list(enumerate(texts)))


def rows_as_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), schema)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMNS])


def read_sample_column(
    data_dir: str, table_name: str, key_col: str, value_col: str
) -> dict:
    data = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=[key_col, value_col]
    ).to_pydict()
    return dict(zip(data[key_col], data[value_col]))


def read_sample_texts(data_dir: str) -> dict[int, str]:
    return read_sample_column(data_dir, "documents", "doc_id", "text")
