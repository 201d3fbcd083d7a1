"""NumPy reference implementation of the ranking and its metrics, for graphs that fit in memory."""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import permutations

import numpy as np
import pandas as pd


@dataclass(frozen=True)
class DenseGraph:
    ids: np.ndarray
    labels: np.ndarray
    src: np.ndarray
    dst: np.ndarray
    types: pd.Series

    @classmethod
    def of(cls, edges, labels=()) -> DenseGraph:
        """Build a graph from ``(src, dst, type)`` rows and one ``(id, label)`` pair per listed vertex."""
        src, dst, types = zip(*edges)
        labels = dict(labels)
        ids = np.array(sorted({*src, *dst, *labels}))
        label_values = np.array(
            [labels.get(vertex) for vertex in ids.tolist()], dtype=float
        )
        return cls(
            ids,
            label_values,
            np.searchsorted(ids, src),
            np.searchsorted(ids, dst),
            pd.Series(types),
        )

    @classmethod
    def from_sql(cls, conn, edges_sql: str, labels_sql: str, edge_types) -> DenseGraph:
        rows = conn.sql(
            f"SELECT src, dst, edge_type FROM ({edges_sql}) WHERE edge_type IN {tuple(edge_types)}"
        ).fetchall()
        return cls.of(rows, conn.sql(labels_sql).fetchall())

    def with_labels(self, labels) -> DenseGraph:
        return replace(self, labels=np.array(labels, dtype=float))

    def keyed(self, values) -> dict:
        return dict(zip(self.ids.tolist(), values.tolist()))

    def scores(self, weights, tol=0.01, reset_prob=0.15) -> np.ndarray:
        vertex_count = len(self.ids)
        edge_weight = self.types.map(weights).to_numpy(dtype=float)
        out_weight = np.bincount(self.src, edge_weight, vertex_count)[self.src]
        transition_prob = edge_weight / np.where(out_weight > 0, out_weight, 1)
        score = np.zeros(vertex_count)
        delta = np.full(vertex_count, reset_prob)
        while delta.any():
            score += delta
            active_delta = np.where(delta.round(12) > tol, delta, 0)
            delta = (1 - reset_prob) * np.bincount(
                self.dst, active_delta[self.src] * transition_prob, vertex_count
            )
        return score

    def positions(self, weights, **settings) -> np.ndarray:
        return (
            np.lexsort((self.ids, -self.scores(weights, **settings).round(9))).argsort()
            + 1
        )

    def rank_loss(self, weights) -> float:
        return float(np.nansum((self.labels - self.positions(weights)) ** 2))

    def spearman(self, weights, **settings) -> float:
        ranks_df = pd.DataFrame(
            {"label": self.labels, "position": self.positions(weights, **settings)}
        )
        return ranks_df.dropna().rank().corr().iloc[0, 1]

    def best_shift_gain(self, weights, shift=0.05, **settings) -> float:
        """Return the largest Spearman gain from moving ``shift`` weight between two types, with a floor of 0.01."""
        candidates = []
        for from_type, to_type in permutations(weights, 2):
            amount = min(shift, weights[from_type] - 0.01)
            candidates.append(
                {
                    **weights,
                    from_type: weights[from_type] - amount,
                    to_type: weights[to_type] + amount,
                }
            )
        return max(
            self.spearman(candidate, **settings) for candidate in candidates
        ) - self.spearman(weights, **settings)
