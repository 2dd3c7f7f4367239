"""Near-duplicate documents by the bit distance of their SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from shoplens.llm.bitplanes import block_links, pairs_within
from shoplens.operators.components import connected_components
from shoplens.sources.workspace import Workspace

#: Most fingerprints in one stored block of bit planes.
BLOCK = 2048
#: Mean number of fingerprints that may share a key before longer keys are used.
MEAN_RUN = 64
#: Blocks of one key that are compared with as many others by one task.
GROUP = 8
#: Runs of equal keys up to this length are compared pair by pair in one batch.
SHORT_RUN = 64


def simhash(text: bytes, shingle: int = 4) -> int:
    """SimHash of a UTF-8 text over shingles of ``shingle`` words.

    A-Z are lower-cased and words are split at ASCII white space.  A text with
    fewer words is one shingle; one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    starts = range(max(1, len(words) - shingle + 1))
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle]), 42) for i in starts),
                         dtype="<u8", count=len(starts))
    counts = np.zeros(64, dtype=np.int64)
    for part in np.array_split(hashes, -(-len(hashes) // 65536)):
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, text_key, fingerprint``.

    ``text_key`` is the text's ``xxhash64``; the fingerprint's 64 bits are held
    in a signed long.  A null text counts as one without words.
    """
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            known = [(42, 0) if t is None else (xxhash.xxh64_intdigest(t, 42), simhash(t, shingle))
                     for t in (value.as_py() for value in texts)]
            both = np.array(known, dtype="<u8").reshape(-1, 2).view("<i8")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(both[:, 0]), pa.array(both[:, 1])],
                ["doc_id", "text_key", "fingerprint"])

    ids = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col), F.col(text_col))
            .mapInArrow(compute, f"doc_id {ids}, text_key long, fingerprint long"))


def near_duplicate_groups(prints: DataFrame, work: Workspace, radius: int = 4,
                          parts: int | None = None) -> DataFrame:
    """Add ``component_id``, the smallest doc_id reachable over near fingerprints, and ``root``.

    ``prints`` are stored rows of :func:`fingerprints`.  Two fingerprints are
    linked if at most ``radius`` bits differ.  Equal fingerprints are compared
    once, whatever their number.  Null ids stay in the result and never name a
    group; a group of null ids only has a null ``component_id``.  ``root``, the
    group's smallest fingerprint, tells such groups apart.

    The 64 bits are cut into ``parts``.  A linked pair agrees on all but ``radius``
    of them, so it shares one of the keys made from that many parts, and only
    fingerprints with a common key are compared.  By default their number
    follows from the number of fingerprints (:func:`key_parts`); the groups are
    the same for any number of parts.
    """
    each = work.store(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    parts = parts or key_parts(each.count(), radius)
    roots = connected_components(_links(each, work, radius, parts), work)
    members = work.store(each.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                         .withColumn("root", F.coalesce("root", "fingerprint")))
    names = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return (prints.join(members.join(names, "root").select("fingerprint", "root", "component_id"),
                        "fingerprint")
            .select("doc_id", "text_key", "fingerprint", "component_id", "root"))


def key_parts(count: int, radius: int, mean_run: int = MEAN_RUN) -> int:
    """The least number of parts whose keys are shared by at most ``mean_run`` of ``count`` random fingerprints.

    More parts give longer keys and smaller runs, but more keys for each fingerprint.
    """
    return next(parts for parts in range(radius + 2, 65)
                if count >> 64 * (parts - radius) // parts <= mean_run or parts == 2 * radius + 2)


def _keys(fingerprint: Column, radius: int, blocks: int) -> Column:
    """One long for each choice of ``blocks - radius`` parts: the choice's number and the parts' bits."""
    bounds = [round(i * 64 / blocks) for i in range(blocks + 1)]
    keys = []
    for number, chosen in enumerate(combinations(range(blocks), blocks - radius)):
        key = F.lit(number).cast("long")
        for part in chosen:
            low, width = bounds[part], bounds[part + 1] - bounds[part]
            bits = F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << width) - 1).cast("long"))
            key = F.shiftleft(key, width).bitwiseOR(bits)
        keys.append(key)
    return F.explode(F.array(*keys))


def _links(each: DataFrame, work: Workspace, radius: int, blocks: int) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints within the radius.

    Rows are range-partitioned by key and fingerprint, so the many fingerprints
    of one hot key spread over partitions.  Runs that lie inside a partition are
    compared there; longer or cut ones are stored as blocks, and the blocks of a
    key are joined with each other.  A hot key's blocks are dealt into groups of
    about eight, and each pair of groups has a join key of its own, so that its
    comparisons spread over tasks.
    """
    ordered = (each.select(_keys(F.col("fingerprint"), radius, blocks).alias("key"), "fingerprint")
               .repartitionByRange("key", "fingerprint").sortWithinPartitions("key", "fingerprint"))
    found = work.store(ordered.mapInArrow(lambda batches: _compare_runs(batches, radius),
                                          "a long, b long, key long, block binary"))
    open_blocks = (found.where(F.col("block").isNotNull())
                   .select("key", "block", F.xxhash64("block").alias("number")))
    groups = F.ceil(F.count("*") / GROUP).alias("groups")
    dealt = (open_blocks.join(open_blocks.groupBy("key").agg(groups), "key")
             .withColumn("group", F.pmod("number", "groups")))
    first = dealt.select("key", F.col("group").alias("i"), F.explode(F.sequence("group", F.col("groups") - 1)).alias("j"),
                         "block", "number")
    second = dealt.select("key", F.explode(F.sequence(F.lit(0).cast("long"), "group")).alias("i"),
                          F.col("group").alias("j"), F.col("block").alias("block2"), F.col("number").alias("number2"))
    across = (first.join(second, ["key", "i", "j"]).where((F.col("i") < F.col("j")) | (F.col("number") <= F.col("number2")))
              .select("block", "block2")
              .mapInArrow(lambda batches: _compare_blocks(batches, radius), "a long, b long"))
    return found.where(F.col("block").isNull()).select("a", "b").unionByName(across)


def _compare_runs(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links inside runs of equal keys; blocks for runs that other partitions may share."""
    keys, values = np.empty(0, np.int64), np.empty(0, np.uint64)
    open_key = None
    for batch in batches:
        keys = np.concatenate([keys, batch.column(0).to_numpy(zero_copy_only=False)])
        values = np.concatenate([values, batch.column(1).to_numpy(zero_copy_only=False).view("<u8")])
        if not len(keys):
            continue
        if open_key is None:
            open_key = keys[0]
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        ends = np.append(starts[1:], len(keys))
        last = starts[-1]
        lengths = (ends - starts)[:-1]
        whole = keys[starts[:-1]] != open_key
        yield from _blocks(keys, values, starts[:-1][~whole | (lengths > BLOCK)],
                           ends[:-1][~whole | (lengths > BLOCK)])
        yield _run_links(values, starts[:-1][whole & (lengths <= BLOCK)],
                         lengths[whole & (lengths <= BLOCK)], radius)
        keys, values = keys[last:], values[last:]
        if len(keys) > BLOCK:
            yield from _blocks(keys, values, [0], [len(keys)])
            open_key = keys[0]
            keys, values = keys[:0], values[:0]
    if len(keys):
        yield from _blocks(keys, values, [0], [len(keys)])


def _blocks(keys, values, starts, ends) -> Iterator[pa.RecordBatch]:
    for start, end in zip(starts, ends):
        for low in range(start, end, BLOCK):
            block = values[low:min(low + BLOCK, end)].tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.array([keys[start]], pa.int64()),
                 pa.array([block], pa.binary())], ["a", "b", "key", "block"])


def _run_links(values, starts, lengths, radius: int) -> pa.RecordBatch:
    left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    short = lengths <= SHORT_RUN
    for step in range(1, SHORT_RUN):
        reach = short & (lengths > step)
        if not reach.any():
            break
        counts = lengths[reach] - step
        first = np.repeat(starts[reach] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        near = first[pairs_within(values[first], values[first + step], radius)]
        left.append(near)
        right.append(near + step)
    links = [_spanning(np.concatenate(left), np.concatenate(right), values)]
    for start, length in zip(starts[~short], lengths[~short]):
        run = values[start:start + length]
        links.append(block_links(run, run, radius))
    return _link_batch(links, ["a", "b", "key", "block"])


def _spanning(left, right, values) -> np.ndarray:
    """Of the pairs, those that join two groups not yet joined."""
    parent: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = parent.get(up, up)
            x = up
        return x

    kept = []
    for a, b in zip(left.tolist(), right.tolist()):
        low, high = sorted((top(a), top(b)))
        if low != high:
            parent[high] = low
            kept.append((a, b))
    return values[np.array(kept, dtype=np.int64).reshape(-1, 2)]


def _link_batch(links: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    pairs = np.concatenate([np.empty((0, 2), "<u8"), *links]).view("<i8")
    columns = [pa.array(np.ascontiguousarray(pairs[:, 0])), pa.array(np.ascontiguousarray(pairs[:, 1])),
               pa.nulls(len(pairs), pa.int64()), pa.nulls(len(pairs), pa.binary())]
    return pa.RecordBatch.from_arrays(columns[:len(names)], names)


def _compare_blocks(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, second in zip(batch.column(0), batch.column(1)):
            a, b = (np.frombuffer(x.as_py(), dtype="<u8") for x in (first, second))
            if len(a) > 1 or len(b) > 1 or a[0] != b[0]:
                yield _link_batch([block_links(a, b, radius)], ["a", "b"])


def drop_near_duplicates(docs: DataFrame, work: Workspace, shingle: int = 4, radius: int = 4) -> DataFrame:
    """Keep one document of each near-duplicate group, with all its columns.

    It is the one with the group's smallest ``doc_id``; null ids come last, and
    ties are settled by the text's hash.  Repeated rows count as copies.
    """
    prints = work.store(fingerprints(docs, shingle))
    groups = near_duplicate_groups(prints, work, radius)
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key")
    kept = (groups.groupBy("root").agg(F.min(order).alias("kept"))
            .select(F.col("kept.doc_id").alias("kept_id"), F.col("kept.text_key").alias("kept_key")))
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    chosen = (rows.join(kept, rows["row.doc_id"].eqNullSafe(kept["kept_id"])
                        & (F.xxhash64(rows["row.text"]) == kept["kept_key"]))
              .dropDuplicates(["kept_id", "kept_key"]))
    return chosen.select("row.*")
