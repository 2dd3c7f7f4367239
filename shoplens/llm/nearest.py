"""Approximate nearest neighbours by largest inner product, from a forest of hash prefixes.

Each tree gives every vector a string of bits, one for the side of a random
plane it lies on, and keeps the strings in sorted order.  Vectors that point the
same way share long prefixes, and all strings with one prefix stand next to each
other.  A query descends to the longest prefixes it shares and then ascends in
all trees at once, one bit at a time, until the ranges below it hold enough
candidates; these are scored exactly.

How many are enough is measured, not guessed: a small sample of the queries is
compared with every row, and the smallest number of candidates that finds the
wanted share of their true neighbours is used for all.  Vectors without any
structure need many candidates, clustered ones few.

The sorted strings of a tree are cut into pages of bounded size, which are
spread over the cluster; a query visits the pages that its range touches.  A
string shared by very many vectors is dealt over several pages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from shoplens.llm.best_pairs import best_pairs, matrix
from shoplens.sources.workspace import Workspace

#: Queries scored against a page at a time.
BLOCK = 256


@dataclass(frozen=True)
class Forest:
    """Settings of the search: ``recall`` is the share of true neighbours to find, measured on ``sample`` queries."""

    trees: int = 16
    bits: int = 14
    recall: float = 0.95
    sample: int = 256
    page_rows: int = 4096
    seed: int = 11

    def planes(self, size: int) -> np.ndarray:
        """Random planes, those of one tree at right angles to each other where the space has room for that."""
        draw = np.random.default_rng(self.seed)
        trees = [draw.standard_normal((size, self.bits)) for _ in range(self.trees)]
        return np.hstack([np.linalg.qr(t)[0] if self.bits <= size else t for t in trees])

    def strings(self, vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
        """The bit string of each vector in each tree, as a number."""
        sides = (vectors @ planes > 0).reshape(len(vectors), self.trees, self.bits)
        return sides @ (1 << np.arange(self.bits)[::-1])


def nearest_neighbours(rows: DataFrame, queries: DataFrame, k: int, work: Workspace,
                       forest: Forest = Forest()) -> DataFrame:
    """The ``k`` rows with the largest inner product found for each query.

    ``rows`` and ``queries`` hold ``id`` and ``vector`` (an array of numbers).
    Returns ``query_id, rank, id, score``: rank from 1, the highest score first,
    ties by smaller id; the score is the exact inner product in doubles.  A row
    with the query's own id is left out.  Rows that repeat an id count once.
    Null ids, null and zero vectors, vectors with null or non-finite components
    and vectors of another length than most rows take no part.  Fewer than
    ``k`` candidates are all returned; without any there are no rows.
    """
    rows, queries = usable_vectors(rows), usable_vectors(queries)
    kinds = (rows.groupBy(F.size("vector").alias("size"))
             .agg(F.count("*").alias("n"), F.max("length").alias("longest"))
             .orderBy(F.desc("n"), F.desc("size")).first())
    spark = work.spark
    answer = f"query_id {_type(queries)}, id {_type(rows)}, score double"
    if kinds is None:
        return spark.createDataFrame([], answer).select("query_id", F.lit(1).alias("rank"), "id", "score")
    rows, queries = (t.where(F.size("vector") == kinds["size"]).select("id", "vector") for t in (rows, queries))
    rows = rows.withColumn("draw", F.pmod(F.xxhash64("id"), F.lit(1 << 30)))
    planes, longest = forest.planes(kinds["size"] + 1), kinds["longest"]

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            strings = forest.strings(_lifted(matrix(batch.column(1)) / longest), planes)
            yield batch.append_column("strings", _lists(strings, pa.int32()))

    stored = work.store(rows.mapInArrow(hashed, f"{_columns(rows)}, draw long, strings array<int>"))
    counts = _string_counts(stored, forest)
    enough = _enough_candidates(stored, queries, k, forest, planes, counts)
    pages, first_part, parts = _pages(counts, forest.page_rows)

    def dealt_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            strings, draw = matrix(batch.column("strings")).astype(np.int64), batch.column("draw").to_numpy()
            for tree in range(forest.trees):
                page = pages[tree, strings[:, tree]]
                part = first_part[page] + draw % parts[page]
                yield _entries(part, False, strings[:, tree], strings[:, tree], batch)

    def dealt_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            strings = forest.strings(_lifted(_unit(matrix(batch.column(1))), flat=True), planes)
            free = forest.bits - _depths(strings, counts, enough, forest.bits)
            for tree in range(forest.trees):
                low = strings[:, tree] >> free << free
                high = low + (1 << free) - 1
                first, last = first_part[pages[tree, low]], first_part[pages[tree, high] + 1]
                who = np.repeat(np.arange(len(low)), last - first)
                part = np.arange(len(who)) - np.repeat(np.cumsum(last - first) - last, last - first)
                yield _entries(part, True, low[who], high[who], batch.take(pa.array(who)))

    entry = "part long, is_query boolean, low int, high int, "
    both = (stored.mapInArrow(dealt_rows, entry + _columns(rows))
            .unionByName(queries.mapInArrow(dealt_queries, entry + _columns(queries))))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, page = None, [], None
        for batch in batches:
            keys = batch.column("part").to_numpy() * 2 + batch.column("is_query").to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            for start, end in zip(starts, np.r_[starts[1:], len(keys)]):
                some = batch.slice(start, end - start)
                if keys[start] // 2 != part:
                    part, held, page = keys[start] // 2, [], None
                if not keys[start] % 2:
                    held.append(some)
                elif held:
                    page = page or _Page(held)
                    yield from page.search(some, k)

    found = both.repartition("part").sortWithinPartitions("part", "is_query", "low").mapInArrow(searched, answer)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def usable_vectors(rows: DataFrame) -> DataFrame:
    """``id, vector, length`` of the rows with an id whose vector has only finite components, not all zero."""
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    return (rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull()).where(~odd)
            .select("id", "vector", F.sqrt(squares).alias("length")).where("length > 0"))


class _Page:
    """Rows of one page in the order of their strings."""

    def __init__(self, batches: list[pa.RecordBatch]):
        rows = pa.Table.from_batches(batches).combine_chunks()
        ids = rows["id"].to_numpy()
        keep = np.sort(np.unique(ids, return_index=True)[1])  # one row of each id, still in order
        self.ids, self.strings = ids[keep], rows["low"].to_numpy()[keep]
        self.vectors = matrix(rows["vector"].combine_chunks())[keep]
        self.longest = np.sqrt((self.vectors ** 2).sum(axis=1).max())

    def search(self, queries: pa.RecordBatch, k: int) -> Iterator[pa.RecordBatch]:
        """The best rows for each query within its range of strings."""
        ids, vectors = queries.column("id").to_numpy(zero_copy_only=False), matrix(queries.column("vector"))
        low, high = queries.column("low").to_numpy(), queries.column("high").to_numpy()
        order = np.lexsort((high, low))
        change = (np.diff(low[order]) != 0) | (np.diff(high[order]) != 0)
        for same in np.split(order, np.flatnonzero(change) + 1):
            begin = np.searchsorted(self.strings, low[same[0]])
            end = np.searchsorted(self.strings, high[same[0]], side="right")
            for i in range(0, len(same) if end > begin else 0, BLOCK):
                who = same[i:i + BLOCK]
                query, row, score = self._best(ids[who], vectors[who], begin, end, k)
                yield pa.RecordBatch.from_arrays(
                    [queries.column("id").take(pa.array(who[query])), pa.array(self.ids[row]), pa.array(score)],
                    ["query_id", "id", "score"])

    def _best(self, ids: np.ndarray, vectors: np.ndarray, begin: int, end: int, k: int):
        scores = vectors @ self.vectors[begin:end].T
        scores[ids[:, None] == self.ids[None, begin:end]] = -np.inf
        least = np.full(len(ids), np.finfo(float).min)
        if k < end - begin:
            # a matrix product may round equal pairs differently, hence the slack and the sums below
            least = np.maximum(np.partition(scores, -k, axis=1)[:, -k], least)
            least -= 1e-12 * self.longest * np.sqrt((vectors ** 2).sum(axis=1))
        query, row = np.nonzero(scores >= least[:, None])
        row += begin
        score = (vectors[query] * self.vectors[row]).sum(axis=1)
        best = best_pairs(query, score, self.ids[row], k)
        return query[best], row[best], score[best]


def _string_counts(stored: DataFrame, forest: Forest) -> np.ndarray:
    """How many rows have each string in each tree: at most ``trees * 2**bits`` numbers, whatever the number of rows."""
    found = stored.select(F.posexplode("strings").alias("tree", "string")).groupBy("tree", "string").count().toArrow()
    counts = np.zeros((forest.trees, 1 << forest.bits), dtype=np.int64)
    counts[found["tree"].to_numpy(), found["string"].to_numpy()] = found["count"].to_numpy()
    return counts


def _below(strings: np.ndarray, counts: np.ndarray, bits: int) -> np.ndarray:
    """Rows that share a prefix of each length from 0 to ``bits`` with each vector, added up over the trees."""
    sums = np.concatenate([np.zeros((len(counts), 1), np.int64), counts.cumsum(axis=1)], axis=1)
    tree = np.arange(len(counts))
    levels = []
    for free in range(bits, -1, -1):
        low = strings >> free << free
        levels.append((sums[tree, low + (1 << free)] - sums[tree, low]).sum(axis=1))
    return np.stack(levels, axis=1)


def _depths(strings: np.ndarray, counts: np.ndarray, enough: int, bits: int) -> np.ndarray:
    """The longest prefix at which a vector has enough candidates; 0 if it never has."""
    return np.maximum((_below(strings, counts, bits) >= enough).sum(axis=1) - 1, 0)


def _enough_candidates(stored: DataFrame, queries: DataFrame, k: int, forest: Forest, planes: np.ndarray,
                       counts: np.ndarray) -> int:
    """The smallest number of candidates that finds the wanted share of the sampled queries' true neighbours."""
    chosen = queries.orderBy(F.xxhash64(F.col("id").cast("string")), "id").limit(forest.sample).toArrow()
    if not len(chosen):
        return k
    ids, vectors = chosen["id"].to_numpy(), matrix(chosen["vector"].combine_chunks())
    strings = forest.strings(_lifted(_unit(vectors), flat=True), planes)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False)
            scores = vectors @ matrix(batch.column(1)).T
            scores[ids[:, None] == own[None]] = -np.inf
            least = np.partition(scores, -min(k, len(own)), axis=1)[:, -min(k, len(own))]
            query, row = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
            best = best_pairs(query, scores[query, row], own[row], k)
            query, row = query[best], row[best]
            apart = strings[query] ^ matrix(batch.column("strings")).astype(np.int64)[row]
            shared = forest.bits - np.frexp(apart.min(axis=1).astype(float))[1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(query), pa.array(scores[query, row]), batch.column(0).take(pa.array(row)), pa.array(shared)],
                ["query", "score", "id", "shared"])

    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    true = (stored.mapInArrow(compared, f"query long, score double, id {_type(stored)}, shared int")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).toArrow())
    below, enough = _below(strings, counts, forest.bits), k
    while enough < below[:, 0].max():
        depth = np.maximum((below >= enough).sum(axis=1) - 1, 0)
        if (true["shared"].to_numpy() >= depth[true["query"].to_numpy()]).mean() >= forest.recall:
            break
        enough = -(-enough * 9 // 8)
    return int(enough)


def _pages(counts: np.ndarray, page_rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut each tree's sorted strings into pages, and pages with far too many rows into parts.

    Returns the page of each string, the number of each page's first part (with
    one more entry at the end) and the number of parts of each page.
    """
    pages = (counts.cumsum(axis=1) - counts) // page_rows
    pages += np.r_[0, np.cumsum(pages[:, -1] + 1)[:-1]][:, None]
    rows = np.bincount(pages.ravel(), weights=counts.ravel(), minlength=pages.max() + 1)
    parts = np.maximum(1, np.round(rows / page_rows)).astype(np.int64)
    return pages, np.r_[0, parts.cumsum()], parts


def _lifted(vectors: np.ndarray, flat: bool = False) -> np.ndarray:
    """Vectors of length 1 at most with one more component.

    It fills rows up to length 1, so that the angle to a query, whose own extra
    component is 0, follows the inner product.
    """
    rest = np.zeros(len(vectors)) if flat else np.sqrt(np.maximum(0, 1 - (vectors ** 2).sum(axis=1)))
    return np.column_stack([vectors, rest])


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors ** 2).sum(axis=1, keepdims=True))


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()),
                                    pa.array(values.ravel(), kind))


def _entries(part: np.ndarray, is_query: bool, low: np.ndarray, high: np.ndarray,
             batch: pa.RecordBatch) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(part), pa.array(np.full(len(part), is_query)), pa.array(low, pa.int32()),
         pa.array(high, pa.int32()), batch.column(0), batch.column(1)],
        ["part", "is_query", "low", "high", "id", "vector"])


def _type(table: DataFrame) -> str:
    return table.schema["id"].dataType.simpleString()


def _columns(table: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in table.schema if f.name in ("id", "vector"))
