"""Hard negatives: rows of another label that score nearly as high as an anchor's true partners.

The search is exact.  Most pairs are ruled out without their full inner product:
a vector is cut into segments, and each segment is stored as its mean and its
deviation from the mean.  With both, the inner product of two segments lies
within ``length * mean * mean' +- deviation * deviation'``.  Long segments give a
rough bound at little cost; pairs that it can't settle are bounded again with
shorter segments, and only what remains is scored.

Anchors are handled in blocks of bounded size, each handed to every task while
Spark reads the rows in place.  So rows are never shuffled, and no label or
vector, however common, gathers in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shoplens.llm.best_pairs import best_pairs, matrix
from shoplens.sources.workspace import Workspace

#: Components a segment at each level of the bounds.
SEGMENTS = (16, 4)

#: Anchors handed to the tasks at a time, and rows compared with them at a time.
ANCHORS, ROWS = 16_384, 1_024


def hard_negatives(rows: DataFrame, anchors: DataFrame, work: Workspace, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80, block: int = ANCHORS) -> DataFrame:
    """Positives of each anchor, and for each positive the best negatives that score at most as high.

    ``rows`` and ``anchors`` hold ``id, label, vector``.  An anchor's positives
    are the ``positives`` other rows of its label with the highest inner
    product.  A negative has another label and scores from ``least_percent``
    percent of the positive's score up to that score.  Returns ``anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score``: the
    ``negatives`` highest per positive, rank from 1, ties by smaller id; a
    positive without any has no row.  Scores are doubles, exact for whole
    numbers while sums stay below 2**53.

    Rows with a null id, label or vector, with null or non-finite components or
    with another vector length than most take no part.  Rows that repeat an id
    are copies and count once.
    """
    rows = work.store(_complete(rows))
    size = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    same_size = F.size("vector") == (size["size"] if size else 0)
    anchors = work.store(_complete(anchors).where(same_size).dropDuplicates(["id"]))
    blocks = -(-anchors.count() // block)
    id_type = rows.schema["id"].dataType.simpleString()
    answer = None
    for number in range(max(blocks, 1)):
        some = anchors.where(F.pmod(F.xxhash64("id"), F.lit(max(blocks, 1))) == number).toArrow()
        mined = work.store(_mine(rows.where(same_size), some, id_type, positives, negatives, least_percent, work.spark))
        answer = mined if answer is None else answer.unionByName(mined)
    return answer


def _mine(rows: DataFrame, anchors: pa.Table, id_type: str, positives: int, negatives: int, least_percent: int,
          spark: SparkSession) -> DataFrame:
    ids, labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
    vectors = matrix(anchors["vector"].combine_chunks()) if len(anchors) else np.zeros((0, 1))
    found = _scan(rows, vectors, np.arange(len(anchors)), ids, labels, True, None, None, positives, id_type)
    known = _ranked(found, positives).toArrow()
    anchor, cap = known["place"].to_numpy(), known["score"].to_numpy()
    partners = _scan(rows, vectors, anchor, ids, labels, False, cap * least_percent / 100, cap, negatives, id_type)
    named = spark.createDataFrame(pa.table({
        "place": pa.array(np.arange(len(known))), "anchor_id": anchors["id"].take(pa.array(anchor)),
        "positive_id": known["id"], "positive_score": known["score"]}))
    return (_ranked(partners, negatives).join(named, "place")
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))


def _scan(rows: DataFrame, vectors: np.ndarray, anchor: np.ndarray, ids: np.ndarray, labels: np.ndarray,
          same_label: bool, least: np.ndarray | None, most: np.ndarray | None, k: int, id_type: str) -> DataFrame:
    """The best ``k`` rows of every task for each search.

    Search ``i`` belongs to the anchor at ``anchor[i]`` and takes scores from
    ``least[i]`` to ``most[i]``, or any score without these limits.
    """
    lowest = np.full(len(anchor), -np.inf) if least is None else least
    highest = np.full(len(anchor), np.inf) if most is None else most
    bounds = [_summary(vectors, length) for length in SEGMENTS]

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = (np.zeros(0, np.int64), np.zeros(0), np.zeros(0, ids.dtype))
        floor = lowest.copy()
        for batch in batches if len(anchor) else ():
            for start in range(0, len(batch), ROWS):
                part = batch.slice(start, ROWS)
                own, label = (part.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
                there = matrix(part.column(2))
                summaries = [_summary(there, length) for length in SEGMENTS]
                for begin in range(0, len(anchor), ROWS):
                    at = slice(begin, begin + ROWS)
                    who = anchor[at]
                    wanted = (labels[who][:, None] == label) == same_label
                    wanted &= ids[who][:, None] != own
                    search, row = _open_pairs(wanted, who, bounds, summaries, floor[at], highest[at])
                    score = _scores(vectors, who, there, search, row)
                    fits = (score >= floor[at][search]) & (score <= highest[at][search])
                    search, row, score = search[fits] + begin, row[fits], score[fits]
                    merged = [np.concatenate(x) for x in zip(held, (search, score, own[row]))]
                    best = best_pairs(*merged, k)
                    held = tuple(x[best] for x in merged)
                full = np.flatnonzero(np.bincount(held[0], minlength=len(anchor)) == k)
                last = np.searchsorted(held[0], full, side="right") - 1
                floor[full] = held[1][last]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in held], ["place", "score", "id"])

    return rows.mapInArrow(compared, f"place long, score double, id {id_type}")


def _summary(vectors: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of each segment, scaled so that their plain products bound the inner product."""
    starts = np.arange(0, vectors.shape[1], length)
    sizes = np.diff(np.r_[starts, vectors.shape[1]])
    means = np.add.reduceat(vectors, starts, axis=1) / sizes
    apart = (vectors - np.repeat(means, sizes, axis=1)) ** 2
    return means * np.sqrt(sizes), np.sqrt(np.add.reduceat(apart, starts, axis=1))


def _open_pairs(wanted: np.ndarray, who: np.ndarray, bounds: list, summaries: list, least: np.ndarray,
                most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The wanted pairs whose score may lie between ``least`` and ``most``, by ever shorter segments."""
    search, row = np.arange(len(wanted)), np.arange(wanted.shape[1])
    for (means, spreads), (means_there, spreads_there) in zip(bounds, summaries):
        middle = means[who[search]] @ means_there[row].T
        reach = spreads[who[search]] @ spreads_there[row].T
        reach += 1e-9 * (1 + np.abs(middle) + reach)  # for rounding
        wanted = wanted & (middle + reach >= least[search, None]) & (middle - reach <= most[search, None])
        some, rows = wanted.any(axis=1), wanted.any(axis=0)
        search, row, wanted = search[some], row[rows], wanted[some][:, rows]
    left, right = np.nonzero(wanted)
    return search[left], row[right]


def _scores(vectors: np.ndarray, who: np.ndarray, there: np.ndarray, search: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Inner products of the given pairs."""
    if len(search) * 8 > len(who) * len(there):
        return (vectors[who] @ there.T)[search, row]
    return np.einsum("ij,ij->i", vectors[who[search]], there[row])


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """The best ``k`` over all tasks."""
    best = Window.partitionBy("place").orderBy(F.desc("score"), "id")
    return (found.groupBy("place", "id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))


def _complete(rows: DataFrame) -> DataFrame:
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull())
            .where(~odd).select("id", "label", F.transform("vector", lambda x: x.cast("double")).alias("vector")))
