"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2014) for inner product search."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

KMEANS_ITERATIONS = 10
# An internal node is prioritized as if its best leaf were this many standard deviations beyond its centroid.
OPTIMISM = 2.0


@dataclass(frozen=True)
class KMeansTree:
    """A tree indexed by node ID (root 0). ``spread`` is the per-axis standard deviation of a node's leaf centroids."""

    centres: np.ndarray
    children: list[range]
    spread: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, branching: int, leaf_rows: int) -> "KMeansTree":
        """Recursively cluster the sample until each leaf has at most ``leaf_rows`` rows or k-means cannot split it."""
        rng = np.random.default_rng(0)
        centroids, children, members = (
            [sample.mean(axis=0)],
            [range(0)],
            [np.arange(len(sample))],
        )
        stack, leaf_centroids = [0], np.empty_like(sample)
        while stack:
            node = stack.pop()
            indices = members[node]
            labels = _kmeans(
                sample[indices], min(branching, -(-len(indices) // leaf_rows)), rng
            )
            clusters = [indices[labels == label] for label in np.unique(labels)]
            if len(clusters) == 1:
                leaf_centroids[indices] = centroids[node]
                continue
            children[node] = range(len(centroids), len(centroids) + len(clusters))
            centroids += [sample[cluster].mean(axis=0) for cluster in clusters]
            children += [range(0)] * len(clusters)
            members += clusters
            stack += children[node]
        spread = [
            np.sqrt(leaf_centroids[indices].var(axis=0).mean()) for indices in members
        ]
        return cls(np.array(centroids), children, np.array(spread))

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaf_ids = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            if (children := self.children[node]) and len(indices):
                leaf_ids[indices] = nearest = children.start + _nearest_centroids(
                    vectors[indices], self.centres[children]
                )
                stack += [
                    (child, indices[nearest == child])
                    for child in children
                    if self.children[child]
                ]
        return leaf_ids

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Lazily yield all leaf IDs in best-bin-first order, prioritized by estimated inner product with ``query``."""
        unit_query = query / np.linalg.norm(query)
        heap = [(0.0, 0)]
        while heap:
            _, node = heapq.heappop(heap)
            if not (children := self.children[node]):
                yield node
                continue
            child_slice = slice(children.start, children.stop)
            scores = (
                self.centres[child_slice] @ unit_query
                + OPTIMISM * self.spread[child_slice]
            )
            for entry in zip((-scores).tolist(), children, strict=True):
                heapq.heappush(heap, entry)


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (2 * vectors @ centroids.T - (centroids**2).sum(axis=1)).argmax(axis=1)


def _kmeans(
    vectors: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Return each vector's cluster label using Lloyd's algorithm. Empty clusters are dropped."""
    labels = _nearest_centroids(
        vectors, vectors[rng.choice(len(vectors), num_clusters, replace=False)]
    )
    for _ in range(KMEANS_ITERATIONS if num_clusters > 1 else 0):
        membership = (labels == np.unique(labels)[:, None]).astype(vectors.dtype)
        labels = _nearest_centroids(
            vectors, membership @ vectors / membership.sum(axis=1, keepdims=True)
        )
    return labels
