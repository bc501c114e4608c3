"""Group near-duplicate documents using an exact Jaccard similarity join on word shingles.

Candidates are sets that share a prefix signature (see ``prefixes``), and every edge is verified
against the full sets. To avoid all-pairs comparisons in large near-duplicate clusters, the sets
sharing a signature are first compared with one representative. Only candidates that these edges
leave unconnected are compared afterwards, so the groups match those of the full join.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    arrow_udf,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    inline,
    least,
    lit,
    max_by,
    md5,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    struct,
    unhex,
    xxhash64,
)

from tillsight.llm import arrays
from tillsight.llm.blocks import (
    BLOCK_BYTES,
    Blocks,
    pack_non_text_columns,
    lookup_frequencies,
    restore_columns,
)
from tillsight.llm.parcels import Records
from tillsight.llm.prefixes import prefix_signatures
from tillsight.llm.words import Words
from tillsight.llm.workers import prompt_shuffle_cleanup
from tillsight.operators.components import connected_components
from tillsight.operators.joins import join_lookups
from tillsight.operators.salting import with_group_totals
from tillsight.sources.scratch import materialize, materialize_with_cleanup

_INDEX_SCHEMA = (
    "doc_id long, n_shingles long, shingles binary,"
    " signatures array<struct<signature long, missed long>>"
)
# Target number of sets per salted slice when joining on a skewed signature.
_SETS_PER_SLICE = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size (``words``) and minimum Jaccard similarity (``percent``) for near duplicates.

    ``class_limits`` are the corpus frequencies above which shingles are indexed in pairs, triples
    and so on. They affect performance only, not the result.
    """

    words: int = 5
    percent: int = 80
    class_limits: Sequence[int] = (32, 4096)

    def __post_init__(self) -> None:
        if (
            self.words < 1
            or not 0 < self.percent <= 100
            or min(self.class_limits, default=1) < 1
        ):
            raise ValueError(
                f"{self} needs positive words and limits, and a percent up to 100"
            )

    def allows(self, overlap: Column, total_size: Column) -> Column:
        return 100 * overlap >= self.percent * (total_size - overlap)


def near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (its group's min id).

    Text is split on ASCII whitespace with A to Z lowercased, and shingles are compared by 64-bit
    fingerprints. Text shorter than the shingle size produces one shingle. Null or blank text
    produces none and forms a singleton group. Other columns are ignored, and rows with a null id
    are dropped. Rows with a duplicate id are all returned and belong to the same group.
    """
    blocks = Blocks.of(documents.select("doc_id", "text"), block_bytes)
    with prompt_shuffle_cleanup(documents.sparkSession):
        return materialize_with_cleanup(
            lambda: _find_duplicate_groups(blocks, similarity), "near-duplicates"
        )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the first row of each near-duplicate group by id, then text, preserving all columns."""
    groups = near_duplicate_groups(documents, similarity)
    canonical_ids = groups.filter("doc_id = component_id").select("doc_id")
    packed = documents.select("doc_id", "text", pack_non_text_columns(documents))
    # The window shares the join's partitioning and only affects rows with duplicate ids.
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(asc_nulls_last("text"))
    )
    deduplicated = (
        packed.withColumn("place", row_number)
        .filter("place = 1")
        .join(canonical_ids, "doc_id", "left_semi")
    )
    return restore_columns(deduplicated, documents.columns)


def _find_duplicate_groups(blocks: Blocks, similarity: SimilarityConfig) -> DataFrame:
    indexed = blocks.with_counts(
        lambda texts: _shingle_sets(texts, similarity.words)[1],
        partial(_index_block, similarity, blocks.count),
        _INDEX_SCHEMA,
    )
    indexed = materialize(
        indexed.withColumn("digest", unhex(md5("shingles"))), "shingle-sets"
    )

    # Deduplicate identical sets before the join. Materializing keeps the generated set_id stable.
    candidates = indexed.filter(F.size("signatures") > 0)
    sets = candidates.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"),
        *[
            any_value(name).alias(name)
            for name in ("n_shingles", "shingles", "signatures")
        ],
    )
    sets = materialize(
        sets.withColumn("set_id", monotonically_increasing_id()), "distinct-sets"
    )
    lookups = {"digest": sets.select("digest", "first_id")}
    exact_matches = join_lookups(
        candidates.select("doc_id", "digest"), lookups, "inner", "doc_id"
    )

    links = exact_matches.select("doc_id", "first_id").union(
        _find_similarity_edges(sets, similarity)
    )
    components = connected_components(links).toDF("doc_id", "root")
    return indexed.join(components, "doc_id", "left").select(
        "doc_id", "n_shingles", coalesce("root", "doc_id").alias("component_id")
    )


def _shingle_sets(texts: pa.ChunkedArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and hashes of each text's distinct shingles, sorted by row, then hash."""
    words = Words.of(pc.ascii_lower(texts))
    start_indices, shingles = words.ngrams(size, keep_short=True)
    rows = words.rows[start_indices]
    for start, end in pairwise(arrays.sizes_to_offsets(np.bincount(rows)).tolist()):
        shingles[start:end].sort()
    distinct = arrays.run_starts(rows, shingles)
    return rows[distinct], shingles[distinct]


def _index_block(
    similarity: SimilarityConfig, block_count: int, block: pa.Table, counts: Records
) -> pa.Table:
    """Compute each document's prefix signatures, keeping its shingles only if it has a signature."""
    rows, shingles = _shingle_sets(block["text"], similarity.words)
    frequencies = lookup_frequencies(shingles, counts, block_count)
    prefixes = prefix_signatures(
        rows, shingles, frequencies, similarity.percent, similarity.class_limits
    )
    signatures = arrays.to_structs(
        signature=prefixes.values.view(np.int64), missed=prefixes.missed
    )
    sizes = np.bincount(rows, minlength=len(block))
    has_signature = np.bincount(prefixes.rows, minlength=len(block)) > 0
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_shingles": sizes,
            "shingles": arrays.to_binary(
                shingles[has_signature[rows]],
                arrays.sizes_to_offsets(sizes * has_signature),
            ),
            "signatures": arrays.to_lists(signatures, prefixes.rows, len(block)),
        }
    )


def _find_similarity_edges(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return enough verified edges between ``first_id`` values to connect all similar sets."""
    postings = _postings(sets, similarity)
    links = _verified(postings.select("set_id", "partner"), sets, similarity)
    prev_pending_pairs = inf
    for attempt in count():
        links = materialize(links, "similar-sets")
        cross_group = materialize_with_cleanup(
            partial(_cross_group_postings, postings, links), "contested"
        )
        unmatched = cross_group.filter("is_stray")
        signature_counts = unmatched.groupBy("signature").count()
        n_unmatched, pending_pairs = signature_counts.selectExpr(
            "zeroifnull(sum(count))", "zeroifnull(sum(pow(count, 2)))"
        ).first()
        # Many unmatched sets sharing a signature may form another cluster, which comparing them
        # with a random representative can detect.
        if (
            pending_pairs <= 32 * n_unmatched
            or pending_pairs > 0.75 * prev_pending_pairs
        ):
            break
        prev_pending_pairs = pending_pairs
        sample_key = struct(xxhash64("signature", "first_id", lit(attempt)), "set_id")
        with_representative = with_group_totals(
            unmatched, "signature", "set_id", {"drawn": (F.min, sample_key)}
        )
        pairs = with_representative.select(
            "set_id", col("drawn.set_id").alias("partner")
        )
        links = links.union(_verified(pairs, sets, similarity))
    return links.union(
        _verified(_remaining_candidate_pairs(cross_group, similarity), sets, similarity)
    )


def _postings(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build the inverted index. ``partner`` is the signature's set with the fewest rare shingles."""
    entries = sets.select("set_id", "first_id", "n_shingles", inline("signatures"))
    # Break ties consistently across signatures so each cluster has few distinct representatives.
    partner_rank = shiftleft("missed", 32) + pmod(xxhash64("first_id"), lit(2**32))
    shared_signatures = entries.groupBy("signature").agg(
        F.count("*").alias("holders"),
        F.min("n_shingles").alias("smallest"),
        min_by("set_id", partner_rank).alias("partner"),
    )
    shared_signatures = materialize(
        shared_signatures.filter("holders > 1"), "shared-signatures"
    )
    max_overlap = col("n_shingles") - col("missed")
    postings = (
        join_lookups(entries, {"signature": shared_signatures}, "inner", "set_id")
        .filter(similarity.allows(max_overlap, col("n_shingles") + col("smallest")))
        .select(
            "signature",
            "set_id",
            "first_id",
            "n_shingles",
            max_overlap.alias("reach"),
            "partner",
        )
    )
    return materialize(postings, "postings")


def _cross_group_postings(postings: DataFrame, links: DataFrame) -> DataFrame:
    """Return the postings of signatures that span multiple connected components.

    ``is_stray`` flags the postings outside their signature's largest component.
    """
    components = connected_components(links).toDF("first_id", "root")
    labelled = postings.drop("partner").join(components, "first_id", "left")
    labelled = materialize(
        labelled.withColumn("root", coalesce("root", "first_id")), "postings"
    )
    signature_stats = (
        labelled.groupBy("signature", "root")
        .count()
        .groupBy("signature")
        .agg(
            max_by("root", "count").alias("largest"),
            ceil(F.sum("count") / _SETS_PER_SLICE).alias("slices"),
            F.count("*").alias("groups"),
        )
    )
    signature_stats = materialize(
        signature_stats.filter("groups > 1").drop("groups"), "contested-signatures"
    )
    cross_group = join_lookups(
        labelled, {"signature": signature_stats}, "inner", "set_id"
    )
    is_unmatched = col("root") != col("largest")
    return cross_group.withColumn("is_stray", is_unmatched).drop("largest")


def _remaining_candidate_pairs(
    cross_group: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each ``is_stray`` set with sets in other groups that pass size and position filters."""
    unmatched = cross_group.filter("is_stray")
    unmatched = unmatched.withColumn(
        "slice", explode(sequence(lit(0), col("slices") - 1))
    )
    salted = cross_group.withColumn("slice", pmod(xxhash64("set_id"), "slices"))
    pairs = unmatched.alias("a").join(salted.alias("b"), ["signature", "slice"])
    max_overlap = least("a.reach", "b.reach")
    total_size = col("a.n_shingles") + col("b.n_shingles")
    is_canonical_pair = expr("NOT b.is_stray OR a.root > b.root")
    return pairs.filter(
        is_canonical_pair & similarity.allows(max_overlap, total_size)
    ).select("a.set_id", col("b.set_id").alias("partner"))


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``first_id`` edges for the ``(set_id, partner)`` pairs that meet the threshold."""
    pairs = materialize(pairs.filter("set_id <> partner").distinct(), "candidates")
    set_lookup = sets.select("set_id", "first_id", "n_shingles", "shingles")
    lookups = {
        "set_id": set_lookup,
        "partner": set_lookup.toDF("partner", "other_id", "other_size", "others"),
    }
    keyed_pairs = pairs.withColumn("pair", xxhash64("set_id", "partner"))
    overlap = arrow_udf(_intersection_sizes, "long")("shingles", "others")
    return (
        join_lookups(keyed_pairs, lookups, "inner", "pair")
        .select(
            "first_id", "other_id", "n_shingles", "other_size", overlap.alias("overlap")
        )
        .filter(
            similarity.allows(col("overlap"), col("n_shingles") + col("other_size"))
        )
        .select("first_id", "other_id")
    )


def _intersection_sizes(left: pa.Array, right: pa.Array) -> pa.Array:
    """Return the intersection size of each pair of sorted sets."""
    values, offsets = arrays.from_binary(
        pc.binary_join_element_wise(left, right, b""), np.uint64
    )
    merged = (
        np.sort(values[start:end], kind="stable") for start, end in pairwise(offsets)
    )
    return pa.array(
        [np.count_nonzero(row[1:] == row[:-1]) for row in merged], pa.int64()
    )
