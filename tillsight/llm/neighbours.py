"""Approximate nearest neighbour search by Euclidean distance, calibrated to a target recall.

Every vector is assigned to a leaf of a k-means tree. Each query is routed to the leaves it probes
and compared with their vectors, keeping the top k candidates. Both the queries and the vectors of
a leaf are hashed into slices, so that skew on either side does not overload a single task.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_distinct,
    dense_rank,
    desc,
    exists,
    explode,
    forall,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tillsight.llm.arrays import row_indices
from tillsight.llm.kmeans_tree import KMeansTree, squared_distances
from tillsight.llm.sampling import sample_by_hash
from tillsight.llm.workers import with_computed_column
from tillsight.sources.scratch import materialize

_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double, leaf int"


@dataclass(frozen=True)
class VectorIndex:
    """A k-means tree index. ``rows`` holds each vector's ``vec_id``, ``embedding`` and ``leaf``.

    Rows with a null id are excluded as both queries and candidates. So are vectors that are null
    or zero, have a null or non-finite component, or differ from the most common dimension. Other
    columns are ignored. Rows that share an id are deduplicated, keeping the smallest distance.
    """

    tree: KMeansTree
    rows: DataFrame
    # Maximum number of vectors, and of queries, compared in one batch.
    slice_rows: int = 2048

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        leaf_rows: int = 256,
        branching: int = 32,
        max_sample_rows: int = 50_000,
    ) -> "VectorIndex":
        """Fit the tree on at most ``max_sample_rows`` vectors, then assign all vectors to leaves.

        The target leaf size is at least eight sampled vectors, so for a large table the sample
        size limits the tree, and leaves hold more than ``leaf_rows`` rows.
        """
        dim_counts = (
            _filter_valid_vectors(vectors)
            .groupBy(size("embedding").alias("length"))
            .count()
        )
        dim, total = dim_counts.orderBy(desc("count"), "length").first() or (1, 0)
        valid_vectors = _filter_valid_vectors(vectors).filter(size("embedding") == dim)
        sample = sample_by_hash(valid_vectors, "vec_id", max_sample_rows).toArrow()
        points = _to_matrix(sample["embedding"]) if len(sample) else np.zeros((1, dim))
        tree = KMeansTree.fit(
            points, max(8, leaf_rows * len(points) / max(total, 1)), branching
        )

        broadcast_tree = vectors.sparkSession.sparkContext.broadcast(tree)

        def assign_leaves(embeddings: pa.Array) -> pa.Array:
            return pa.array(broadcast_tree.value.leaves_of(_to_matrix(embeddings)))

        indexed = with_computed_column(
            valid_vectors, "leaf", "int", assign_leaves, "embedding"
        )
        return cls(tree, materialize(indexed, "vector-index"))

    def calibrate(
        self,
        queries: DataFrame,
        k: int,
        target_recall: float = 0.97,
        max_queries: int = 256,
    ) -> tuple[int, float]:
        """Return the number of leaf visits needed for ``target_recall`` and the measured recall.

        Recall is measured on at most ``max_queries`` queries, against a full scan of the index.
        """
        sample = sample_by_hash(
            self._askable(queries), "query_id", max_queries
        ).toArrow()
        broadcast_sample = queries.sparkSession.sparkContext.broadcast(sample)

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _brute_force_knn(
                    broadcast_sample.value, pa.table(batch), k
                ).to_batches()

        ground_truth = _top_k_per_query(
            self.rows.mapInArrow(scan_partition, _CANDIDATE_SCHEMA), k
        ).toArrow()
        query_ids = ground_truth["query_id"].to_numpy()
        leaves = ground_truth["leaf"].to_numpy()
        hits_per_visit = np.zeros(self.tree.leaf_count, int)
        for query_id, point in dict(
            zip(sample["query_id"], _to_matrix(sample["embedding"]))
        ).items():
            true_leaves = leaves[query_ids == query_id.as_py()]
            hits_per_leaf = np.bincount(true_leaves, minlength=len(self.tree.centres))
            hits_per_visit += hits_per_leaf[
                self.tree.best_bins(point, len(hits_per_visit))
            ]
        if not hits_per_visit.any():
            return len(hits_per_visit), 1.0
        recall_curve = hits_per_visit.cumsum() / hits_per_visit.sum()
        leaf_visits = min(
            int(np.searchsorted(recall_curve, target_recall)) + 1, len(recall_curve)
        )
        return leaf_visits, float(recall_curve[leaf_visits - 1])

    def search(self, queries: DataFrame, k: int, leaf_visits: int) -> DataFrame:
        """Return neighbours as ``query_id``, ``rank``, ``vec_id`` and exact distance ``score``.

        Ties are broken by the smaller id, and self-matches are excluded. A query probes more
        leaves if the first ones hold too few rows, so it gets ``k`` results if that many exist.
        """
        # Safe to collect and broadcast: there is only one row per leaf.
        leaf_sizes = (
            self.rows.groupBy("leaf")
            .agg(count("*"), count_distinct("vec_id"))
            .collect()
        )
        spark = queries.sparkSession
        broadcast_routing = spark.sparkContext.broadcast(
            (self.tree, {leaf: id_count for leaf, _, id_count in leaf_sizes})
        )

        def route_queries(embeddings: pa.Array) -> pa.Array:
            routes = [
                _select_leaves(*broadcast_routing.value, point, leaf_visits, k + 1)
                for point in _to_matrix(embeddings)
            ]
            return pa.array(routes, pa.list_(pa.int32()))

        routed = with_computed_column(
            self._askable(queries), "leaves", "array<int>", route_queries, "embedding"
        )
        probes = materialize(routed, "routed-queries").select(
            "query_id", "embedding", explode("leaves").alias("leaf")
        )
        slice_counts = [
            df.groupBy("leaf").agg(ceil(count("*") / self.slice_rows).alias(name))
            for df, name in ((probes, "across"), (self.rows, "down"))
        ]
        grid = broadcast(
            materialize(slice_counts[0].join(slice_counts[1], "leaf"), "leaf-slices")
        )
        query_groups = _group_by_grid_cell(
            probes, grid, _hash_slice("query_id", "across"), _explode_slices("down")
        )
        vector_groups = _group_by_grid_cell(
            self.rows, grid, _explode_slices("across"), _hash_slice("vec_id", "down")
        )
        cells = query_groups.cogroup(vector_groups)
        candidates = cells.applyInArrow(
            lambda query_rows, vector_rows: _brute_force_knn(
                query_rows, vector_rows, k
            ),
            _CANDIDATE_SCHEMA,
        )
        return _top_k_per_query(candidates, k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def _askable(self, queries: DataFrame) -> DataFrame:
        valid_queries = _filter_valid_vectors(queries).filter(
            size("embedding") == self.tree.centres.shape[1]
        )
        return valid_queries.withColumnRenamed("vec_id", "query_id")


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, target_recall: float = 0.97
) -> DataFrame:
    """Build, calibrate and search an index, adding ``leaf_visits`` and ``measured_recall``."""
    index = VectorIndex.build(vectors)
    leaf_visits, measured_recall = index.calibrate(queries, k, target_recall)
    neighbours = index.search(queries, k, leaf_visits)
    return neighbours.withColumns(
        {"leaf_visits": lit(leaf_visits), "measured_recall": lit(measured_recall)}
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_nonzero = exists("embedding", lambda x: x != 0)
    df = vectors.select(col("vec_id").cast("long"), "embedding")
    return df.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)


def _group_by_grid_cell(
    df: DataFrame, grid: DataFrame, x: Column, y: Column
) -> GroupedData:
    """Replicate rows to the cells of their leaf's grid that need them, then group by cell."""
    replicated = df.join(grid, "leaf").select(*df.columns, x.alias("x"), y.alias("y"))
    return replicated.groupBy("leaf", "x", "y")


def _hash_slice(key_col: str, slice_count_col: str) -> Column:
    return pmod(xxhash64(key_col), slice_count_col)


def _explode_slices(slice_count_col: str) -> Column:
    return explode(sequence(lit(0), col(slice_count_col) - 1))


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(embeddings, pa.ChunkedArray):
        embeddings = embeddings.combine_chunks()
    values = np.asarray(embeddings.flatten(), np.float64)
    return values.reshape(len(embeddings), -1 if len(embeddings) else 0)


def _select_leaves(
    tree: KMeansTree,
    leaf_sizes: dict[int, int],
    point: np.ndarray,
    leaf_visits: int,
    min_rows: int,
) -> list[int]:
    leaves = tree.best_bins(point, leaf_visits)
    while (
        len(leaves) == leaf_visits
        and sum(leaf_sizes.get(leaf, 0) for leaf in leaves) < min_rows
    ):
        leaf_visits *= 2
        leaves = tree.best_bins(point, leaf_visits)
    return leaves


def _brute_force_knn(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """Return each query's exact ``k`` nearest neighbours in ``vectors``."""
    query_ids = queries["query_id"].to_numpy()
    vec_ids = vectors["vec_id"].to_numpy()
    top_indices = [np.empty(0, int)]
    scores = [np.empty(0)]
    if len(queries) and len(vectors):
        query_matrix = _to_matrix(queries["embedding"])
        vector_matrix = _to_matrix(vectors["embedding"])
        # Use the fast distances only to shortlist candidates, with a tolerance for rounding error.
        tolerance = 1e-12 * (
            (query_matrix**2).sum(axis=1) + (vector_matrix**2).sum(axis=1).max()
        )
        kth = min(k + len(vec_ids) - len(np.unique(vec_ids)), len(vec_ids) - 1)
        for i, approx_sq_dists in enumerate(
            squared_distances(query_matrix, vector_matrix)
        ):
            within_cutoff = (
                approx_sq_dists
                <= np.partition(approx_sq_dists, kth)[kth] + tolerance[i]
            )
            shortlist = np.flatnonzero(within_cutoff & (vec_ids != query_ids[i]))
            exact_dists = np.sqrt(
                ((vector_matrix[shortlist] - query_matrix[i]) ** 2).sum(axis=1)
            )
            order = np.lexsort([vec_ids[shortlist], exact_dists])
            order = order[
                np.sort(np.unique(vec_ids[shortlist[order]], return_index=True)[1])[:k]
            ]
            top_indices.append(shortlist[order])
            scores.append(exact_dists[order])
    flat_indices = np.concatenate(top_indices)
    return pa.table(
        {
            "query_id": query_ids[
                row_indices(np.array([len(indices) for indices in top_indices])) - 1
            ],
            "vec_id": vec_ids[flat_indices],
            "score": np.concatenate(scores),
            "leaf": vectors["leaf"].take(flat_indices),
        }
    )


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    """Keep each query's top ``k``. Spark limits ranks before the shuffle, which bounds skew."""
    rank = dense_rank().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    top_k = candidates.withColumn("rank", rank).filter(col("rank") <= k)
    deduplicated = top_k.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score"), min_by("leaf", "score").alias("leaf")
    )
    return deduplicated.withColumn("rank", rank)
