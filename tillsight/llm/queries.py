"""Corpus processing jobs that run on a data directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, octet_length, sha2, size

from tillsight.llm import bpe, extraction, packing, quality, toxicity, urls
from tillsight.llm.jaccard import SimilarityConfig, near_duplicate_groups
from tillsight.llm.neighbours import nearest_neighbours
from tillsight.llm.repeats import remove_repeats
from tillsight.llm.tables import read
from tillsight.llm.token_counts import count_tokens
from tillsight.llm.tokenizing import TokenizerFile, tokenizer_path
from tillsight.sources.scratch import new_scratch_path

URL_RULES = (
    urls.ListedRule("block", "net", "/"),
    urls.ListedRule("allow", "example.net", "/en/"),
    urls.ListedRule("block", "example.com", "/de/"),
    urls.ListedRule("allow", "org", "/fr/"),
)
# Hostname keywords that indicate gambling, drug, pornography and advertising sites.
UNWANTED_HOST_WORDS = tuple(
    "bet bets betting casino poker pharmacy pills adult porn xxx ads adserver spam".split()
)


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents with at least 85% Jaccard similarity on four-word shingles."""
    return near_duplicate_groups(
        read(spark, data_dir, "documents"), SimilarityConfig(4, 85)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES`` and rules mined from unwanted hosts."""
    pages = read(spark, data_dir, "pages")
    mined_rules = urls.mine_rules(urls.label_by_host_words(pages, UNWANTED_HOST_WORDS))
    return urls.classify_urls(pages, URL_RULES, mined_rules)


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens, with a checksum for each piece."""
    tokenizer = TokenizerFile.read(tokenizer_path("byte_bpe_50k.json"))
    return packing.packing_plan(read(spark, data_dir, "documents"), tokenizer)


def token_counts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count each document's tokens, tokenizing only texts missing from the cache at ``target``."""
    tokenizer = TokenizerFile.read(tokenizer_path("word_bpe_49k.json"))
    cache_path = target or new_scratch_path(spark, "token-counts")
    counts = count_tokens(read(spark, data_dir, "documents"), tokenizer, cache_path)
    over_limit = (col("n_tokens") > packing.SEQUENCE_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "was_cached")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text from its HTML."""
    classifier = extraction.fit_block_classifier()
    pages = extraction.with_main_text(read(spark, data_dir, "pages"), classifier)
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and report per-document statistics."""
    deduplicated = remove_repeats(
        read(spark, data_dir, "documents").select("doc_id", "text"), 50
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep or reject each document using the base rules and boosted trees trained on the labels."""
    documents = read(spark, data_dir, "documents")
    model = quality.fit_quality_model(documents, read(spark, data_dir, "labels"))
    return quality.with_quality(documents, model).select("doc_id", "quality.*")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with the multilingual vocabulary, decode it, and hash both results."""
    codec = bpe.BytePairCodec.read(tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    return bpe.round_trip_digests(read(spark, data_dir, "documents"), codec)


def vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each id divisible by 100."""
    vectors = read(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(col("vec_id") % 100 == 0), k=10)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out 20% of the labels from training."""
    documents = read(spark, data_dir, "documents")
    train_labels = read(spark, data_dir, "labels").filter(~_is_held_out())
    scored = toxicity.with_toxicity(
        documents, toxicity.fit_toxicity_model(documents, train_labels)
    )
    score = col("toxicity")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        score.alias("score"),
        (score >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
