"""A hierarchical k-means tree with best-bin-first traversal, based on Muja and Lowe (2014)."""

from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances with a matrix product, subject to rounding error."""
    return (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ others.T
        + (others**2).sum(axis=1)
    )


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree rooted at node 0. Each node has a range of child ids, empty for a leaf."""

    centres: np.ndarray
    children: list[range]

    @classmethod
    def fit(cls, sample: np.ndarray, leaf_size: float, branching: int) -> "KMeansTree":
        """Recursively cluster the sample until each leaf holds about ``leaf_size`` points."""
        rng = np.random.default_rng(0)
        centres = [sample.mean(axis=0)]
        children = []
        node_members = [np.arange(len(sample))]
        for indices in node_members:
            cluster_count = min(branching, round(len(indices) / leaf_size))
            centroids = (
                _k_means(sample[indices], cluster_count, rng)
                if cluster_count > 1
                else []
            )
            if len(centroids) < 2:
                children.append(range(0))
                continue
            children.append(range(len(centres), len(centres) + len(centroids)))
            labels = squared_distances(sample[indices], centroids).argmin(axis=1)
            node_members.extend(
                indices[labels == cluster] for cluster in range(len(centroids))
            )
            centres.extend(centroids)
        return cls(np.array(centres), children)

    @property
    def leaf_count(self) -> int:
        return sum(not child_ids for child_ids in self.children)

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to a leaf by greedily descending to the nearest child."""
        nodes = np.zeros(len(points), np.int32)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            if (child_ids := self.children[node]) and len(indices):
                distances = squared_distances(
                    points[indices], self.centres[child_ids.start : child_ids.stop]
                )
                nodes[indices] = child_ids.start + distances.argmin(axis=1)
                stack.extend(
                    (child, indices[nodes[indices] == child]) for child in child_ids
                )
        return nodes

    def best_bins(self, point: np.ndarray, max_leaves: int) -> list[int]:
        """Return up to ``max_leaves`` leaves, always expanding the nearest queued node first."""
        queue, leaves = [(0.0, 0)], []
        while queue and len(leaves) < max_leaves:
            _, node = heappop(queue)
            if not (child_ids := self.children[node]):
                leaves.append(node)
                continue
            distances = (
                (self.centres[child_ids.start : child_ids.stop] - point) ** 2
            ).sum(axis=1)
            for entry in zip(distances.tolist(), child_ids):
                heappush(queue, entry)
        return leaves


def _k_means(
    points: np.ndarray,
    cluster_count: int,
    rng: np.random.Generator,
    iterations: int = 10,
) -> np.ndarray:
    """Fit up to ``cluster_count`` centroids using Lloyd's algorithm with k-means++ seeding."""
    seeds = []
    min_sq_dists = np.full(len(points), np.inf)
    while len(seeds) < cluster_count and min_sq_dists.sum() > 0:
        seeds.append(
            points[
                rng.choice(
                    len(points), p=min_sq_dists / min_sq_dists.sum() if seeds else None
                )
            ]
        )
        min_sq_dists = np.minimum(min_sq_dists, ((points - seeds[-1]) ** 2).sum(axis=1))
    centroids = np.array(seeds)
    for _ in range(iterations):
        labels = squared_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [points[labels == cluster].mean(axis=0) for cluster in np.unique(labels)]
        )
    return centroids
