"""A KD-tree for batched maximum inner product search over integer vectors."""

import heapq
from dataclasses import dataclass

import numpy as np

LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max


class TopKCandidates:
    """Running top-k candidates for each query, ordered by descending score, then ascending id.

    Slots that are not yet `filled` hold the minimum score a candidate needs to qualify.
    """

    def __init__(self, floors: np.ndarray, k: int):
        self.scores = np.repeat(floors[:, None], k, axis=1)
        self.ids = np.full(self.scores.shape, HIGHEST)
        self.filled = np.zeros(self.scores.shape, bool)

    def offer(
        self,
        query_indices: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
        allowed: np.ndarray,
    ) -> None:
        """Update the top k from a score matrix with one row per query and one column per id."""
        kth_score = self.scores[query_indices, -1:]
        kth_id = self.ids[query_indices, -1:]
        qualifies = (scores > kth_score) | ((scores == kth_score) & (ids <= kth_id))
        row, column = np.nonzero(qualifies & allowed)
        updated = query_indices[np.unique(row)]
        k = self.scores.shape[1]
        all_queries = np.append(np.repeat(updated, k), query_indices[row])
        all_scores = np.append(self.scores[updated], scores[row, column])
        all_ids = np.append(self.ids[updated], ids[column])
        all_filled = np.append(self.filled[updated], np.ones(len(row), bool))
        order = np.lexsort((~all_filled, all_ids, ~all_scores, all_queries))
        best = order[
            np.searchsorted(all_queries[order], updated)[:, None] + np.arange(k)
        ]
        self.scores[updated], self.ids[updated] = all_scores[best], all_ids[best]
        self.filled[updated] = all_filled[best]


@dataclass(frozen=True)
class KdTree:
    """Array-backed KD-tree with points in tree order. Inner node n has children 2n + 1, 2n + 2."""

    ids: np.ndarray
    points: np.ndarray
    # Per node: the half-open index range of its points, and their bounding box as (max, min).
    ranges: np.ndarray
    boxes: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray, leaf_size: int) -> "KdTree":
        """Build a tree by splitting at the median of the widest dimension, down to `leaf_size`."""
        n_leaves = 1 << ((len(ids) - 1) // max(leaf_size, 2)).bit_length()
        order = np.arange(len(ids))
        ranges = [(0, len(ids))]
        boxes = []
        for node in range(2 * n_leaves - 1):
            start, stop = ranges[node]
            node_points = points[order[start:stop]]
            high = node_points.max(axis=0)
            low = node_points.min(axis=0)
            boxes.append([high, low])
            if node < n_leaves - 1:
                mid = len(node_points) // 2
                dim = np.argmax(high.astype(float) - low)
                order[start:stop] = order[start:stop][
                    np.argpartition(node_points[:, dim], mid)
                ]
                ranges += [(start, start + mid), (start + mid, stop)]
        return cls(ids[order], points[order], np.array(ranges), np.array(boxes))

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, top_k: TopKCandidates
    ) -> int:
        """Update `top_k` in place, excluding self-matches. Return the number of scores computed.

        Uses branch and bound: a node's scores are bounded above by the corner of its bounding box
        furthest in the query direction. Nodes are visited in descending order of mean bound, and
        pruned for any query whose kth score already exceeds its bound.
        """
        n_dims = min(queries.shape[1], self.points.shape[1])
        queries = queries[:, :n_dims]
        boxes = self.boxes[:, :, :n_dims]
        # Doubles are fast but only exact for sums below 2**53; otherwise use Python integers.
        dtype = (
            float if n_dims * _max_abs(queries) * _max_abs(boxes) < 1 << 53 else object
        )
        queries = queries.astype(dtype)
        boxes = boxes.reshape(len(boxes), -1).astype(dtype)
        by_sign = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])

        n_scores = 0
        queue = [(0, 0, np.arange(len(queries)), np.full(len(queries), HIGHEST))]
        while queue:
            _, node, active, bounds = heapq.heappop(queue)
            active = active[bounds >= top_k.scores[active, -1]]
            if len(active) == 0:
                continue
            if 2 * node + 1 < len(boxes):
                children = [2 * node + 1, 2 * node + 2]
                for child, bounds in zip(
                    children, _dot_products(boxes[children], by_sign[active])
                ):
                    heapq.heappush(queue, (-bounds.mean(), child, active, bounds))
            else:
                leaf = slice(*self.ranges[node])
                scores = _dot_products(
                    queries[active], self.points[leaf, :n_dims].astype(dtype)
                )
                ids = self.ids[leaf]
                top_k.offer(active, scores, ids, query_ids[active, None] != ids)
                n_scores += scores.size
        return n_scores


def _dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    products = left @ right.T
    if products.dtype == object:
        products = np.clip(products, LOWEST, HIGHEST)
    return products.astype(np.int64)


def _max_abs(values: np.ndarray) -> int:
    return max(int(values.max()), -int(values.min()))
