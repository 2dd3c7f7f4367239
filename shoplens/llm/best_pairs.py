"""The best-scored partners of each of many groups, in numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def best_pairs(groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of each group's ``k`` highest scores with different ids, best first, ties by smaller id.

    Entries that share group, score and id are copies and count once.
    """
    rank = ids if ids.dtype.kind in "iu" else np.unique(ids, return_inverse=True)[1]
    order = np.lexsort((rank, -scores, groups))
    group, rank = groups[order], rank[order]
    order = order[np.r_[True, (group[1:] != group[:-1]) | (rank[1:] != rank[:-1])][:len(order)]]
    group = groups[order]
    first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]][:len(group)])
    place = np.arange(len(group)) - np.repeat(first, np.diff(np.r_[first, len(group)]))
    return order[place < k]


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long numeric lists as a matrix of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
