"""An M-tree over integer vectors that answers exact top-k queries by inner product (Ciaccia, Patella, Zezula 1997).

The inner product is not a metric, so each vector is augmented with one coordinate that places it on a sphere of
squared radius ``sphere``. That coordinate is 0 for queries. Then ``distance**2 = |query|**2 + sphere - 2 * score``,
and the nearest vector has the highest score.

Nodes are pages of bounded size. An entry holds an object, its distance to the page's routing object and the
covering radius of its subtree. The stored distances and the triangle inequality prune entries before their
distance to a query is computed, and the radii prune whole pages.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np

ROOT = 0
NO_SCORE = np.iinfo(np.int64).min

# Scores are exact but distances are rounded. Widen bounds by this relative tolerance so that ties are never pruned.
_DISTANCE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Page:
    """A tree node. ``targets`` holds vector ids in a leaf and child page ids in an internal node."""

    leaf: bool
    targets: np.ndarray
    objects: np.ndarray
    radii: np.ndarray
    parent_distances: np.ndarray


class MTree:
    def __init__(self, pages: dict[int, Page], sphere: int) -> None:
        self.pages = pages
        self.sphere = sphere
        self.distances_computed = 0

    @classmethod
    def bulk_load(cls, ids: np.ndarray, vectors: np.ndarray, page_size: int) -> MTree:
        """Build the tree top-down: sample routing objects, assign each vector to the nearest one, and recurse."""
        squared_norms = np.einsum("ij,ij->i", vectors, vectors)
        sphere = int(squared_norms.max())
        points = np.column_stack([vectors, np.sqrt(sphere - squared_norms)])
        rng = np.random.default_rng(0)
        pages: list[Page | None] = []

        def distances(members: np.ndarray, to: int | None) -> np.ndarray:
            return (
                np.zeros(len(members))
                if to is None
                else np.linalg.norm(points[members] - points[to], axis=1)
            )

        def add_page(members: np.ndarray, parent: int | None) -> int:
            page_id = len(pages)
            pages.append(None)
            if len(members) <= page_size:
                entries, targets, radii = members, ids[members], np.zeros(len(members))
            else:
                entries, groups = _partition(points, members, page_size, rng)
                targets = np.array(
                    [add_page(group, pivot) for group, pivot in zip(groups, entries)]
                )
                radii = np.array(
                    [
                        distances(group, pivot).max()
                        for group, pivot in zip(groups, entries)
                    ]
                )
            pages[page_id] = Page(
                entries is members,
                targets,
                vectors[entries],
                radii,
                distances(entries, parent),
            )
            return page_id

        add_page(np.argsort(ids), None)
        return cls(dict(enumerate(pages)), sphere)

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        exclude_self: bool = True,
        together: int = 256,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ids and scores per query, padded with ``NO_SCORE``. Ties go to the smaller id.

        Queries are sorted by nearest subtree and searched in batches of size ``together`` to share page reads.
        """
        ids = np.zeros((len(queries), k), np.int64)
        scores = np.zeros((len(queries), k), np.int64)
        query_order = np.argsort(
            (queries @ self.pages[ROOT].objects.T).argmax(axis=1), kind="stable"
        )
        for batch in np.split(query_order, range(together, len(queries), together)):
            ids[batch], scores[batch] = self._best_first(
                query_ids[batch] if exclude_self else None, queries[batch], k
            )
        return ids, scores

    def _best_first(
        self, self_ids: np.ndarray | None, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Visit pages by ascending distance lower bound, scoring only queries whose top-k can still improve."""
        n_queries = len(queries)
        best_ids = np.zeros((n_queries, k), np.int64)
        best_scores = np.full((n_queries, k), NO_SCORE)
        norm_terms = np.einsum("ij,ij->i", queries, queries) + float(self.sphere)
        # Floating-point products are faster, and exact as long as they stay below 2**53.
        queries = queries.astype(np.float64) if norm_terms.max() < 2**53 else queries
        search_radii = np.full(n_queries, np.inf)

        queue = [(0.0, ROOT, np.arange(n_queries), np.zeros(n_queries), math.inf)]
        while queue and queue[0][0] <= search_radii.max():
            _, page_id, active, parent_dist, radius = heapq.heappop(queue)
            page = self.pages[page_id]
            is_candidate = (parent_dist - radius <= search_radii[active])[:, None] & (
                np.abs(parent_dist[:, None] - page.parent_distances) - page.radii
                <= search_radii[active, None]
            )
            active = active[is_candidate.any(axis=1)]
            entries = np.flatnonzero(is_candidate.any(axis=0))
            if not len(active):
                continue
            scores = (
                queries[active] @ page.objects[entries].T.astype(queries.dtype)
            ).astype(np.int64)
            self.distances_computed += scores.size
            targets = page.targets[entries]

            if page.leaf:
                if self_ids is not None:
                    scores[self_ids[active, None] == targets] = NO_SCORE
                improved = _merge_top_k(best_ids, best_scores, active, targets, scores)
                kth_dist = _distance(norm_terms[improved], best_scores[improved, -1])
                search_radii[improved] = kth_dist + _DISTANCE_TOLERANCE * np.sqrt(
                    norm_terms[improved]
                )
                continue
            distances = _distance(norm_terms[active, None], scores)
            for child, child_radius, child_dist in zip(
                targets.tolist(), page.radii[entries].tolist(), distances.T
            ):
                near = child_dist - child_radius <= search_radii[active]
                if near.any():
                    entry = (
                        child_dist[near].min() - child_radius,
                        child,
                        active[near],
                        child_dist[near],
                        child_radius,
                    )
                    heapq.heappush(queue, entry)
        return best_ids, best_scores


def _distance(norm_terms: np.ndarray, scores: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(norm_terms - 2.0 * scores, 0))


def _merge_top_k(
    best_ids: np.ndarray,
    best_scores: np.ndarray,
    active: np.ndarray,
    ids: np.ndarray,
    scores: np.ndarray,
) -> np.ndarray:
    """Merge a leaf's scores into the top-k of the ``active`` queries in place and return the updated query indices."""
    worst_id = best_ids[active, -1:]
    worst_score = best_scores[active, -1:]
    is_improved = (
        (scores > worst_score) | (scores == worst_score) & (ids < worst_id)
    ).any(axis=1)
    improved = active[is_improved]
    if len(improved):
        all_ids = np.hstack([best_ids[improved], np.tile(ids, (len(improved), 1))])
        all_scores = np.hstack([best_scores[improved], scores[is_improved]])
        top_k = np.lexsort((all_ids, ~all_scores))[:, : best_ids.shape[1]]
        best_ids[improved], best_scores[improved] = (
            np.take_along_axis(a, top_k, 1) for a in (all_ids, all_scores)
        )
    return improved


def _partition(
    points: np.ndarray, members: np.ndarray, page_size: int, rng: np.random.Generator
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the routing objects (pivots) for one page and the members assigned to each."""
    fan_out = min(page_size, 2 * math.ceil(len(members) / page_size))
    pivots = rng.choice(members, min(fan_out, len(members)), replace=False)
    nearest = (points[members] @ points[pivots].T).argmax(axis=1)
    used_pivots, sizes = np.unique(nearest, return_counts=True)
    if sizes.max() > 0.9 * len(members):
        # No pivot can separate duplicate vectors. Split evenly to keep the tree shallow.
        groups = np.array_split(
            members[np.argsort(nearest, kind="stable")], max(len(pivots) // 2, 2)
        )
        return np.array([group[0] for group in groups]), groups
    return pivots[used_pivots], [members[nearest == pivot] for pivot in used_pivots]
