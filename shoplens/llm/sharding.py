"""Balanced shards: which blocks to move so that the fewest bytes travel."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window


#: Parts of a block that are numbered on their own.
NUMBERED_PARTS = 64


@dataclass(frozen=True)
class Transfer:
    source: int
    target: int
    size: int


def cheapest_transfers(sizes: list[int], capacities: list[int], costs: list[list[int]] | None = None) -> list[Transfer]:
    """Flows that bring ``sizes`` down or up to ``capacities`` at the least total cost.

    Both lists have the same sum and one entry per shard; a missing old or new
    shard has 0.  ``costs[i][j]`` is the price of moving a byte from shard i to
    j, 1 by default, so that the fewest bytes move.  Solved by successive
    shortest paths from shards with a surplus to shards with a gap; the work
    depends on the number of shards only.
    """
    count = len(sizes)
    price = costs or [[int(i != j) for j in range(count)] for i in range(count)]
    spare = {i: s - c for i, (s, c) in enumerate(zip(sizes, capacities)) if s > c}
    gaps = {i: c - s for i, (s, c) in enumerate(zip(sizes, capacities)) if c > s}
    flow: dict[tuple[int, int], int] = {}
    while any(spare.values()) and any(gaps.values()):
        # Bellman-Ford over transfers, and back over flows that can be taken back
        best = {("from", i): (0, None) for i, left in spare.items() if left}
        for _ in range(2 * count):
            changed = False
            for i in spare:
                for j in gaps:
                    steps = [(("from", i), ("to", j), price[i][j])]
                    if flow.get((i, j)):
                        steps.append((("to", j), ("from", i), -price[i][j]))
                    for a, b, cost in steps:
                        if a in best and (b not in best or best[a][0] + cost < best[b][0]):
                            best[b] = (best[a][0] + cost, a)
                            changed = True
            if not changed:
                break
        end = min((("to", j) for j, gap in gaps.items() if gap), key=lambda node: best[node][0])
        path = [end]
        while best[path[-1]][1] is not None:
            path.append(best[path[-1]][1])
        path.reverse()
        back = [flow[b[1], a[1]] for a, b in zip(path, path[1:]) if a[0] == "to"]
        amount = min(spare[path[0][1]], gaps[end[1]], *back)
        for a, b in zip(path, path[1:]):
            pair = (a[1], b[1]) if a[0] == "from" else (b[1], a[1])
            flow[pair] = flow.get(pair, 0) + (amount if a[0] == "from" else -amount)
        spare[path[0][1]] -= amount
        gaps[end[1]] -= amount
    return [Transfer(i, j, size) for (i, j), size in sorted(flow.items()) if size]


def assign_blocks(blocks: list[tuple[int, int, int]], capacities: list[int]) -> dict[tuple[int, int], int]:
    """The new shard of each block ``(shard, block, size)`` that has to move.

    A transfer takes the largest blocks that still fit, so that what remains
    open is smaller than the smallest block left; small rests are then evened
    out by moving the block that brings two shards closest to their capacities.
    """
    shards = len(capacities)
    sizes = [0] * shards
    owned: list[list[tuple[int, int]]] = [[] for _ in range(shards)]
    for shard, block, size in blocks:
        sizes[shard] += size
        owned[shard].append((size, block))
    for held in owned:
        held.sort(reverse=True)
    moved: dict[tuple[int, int], int] = {}
    for transfer in cheapest_transfers(sizes, capacities):
        left, kept = transfer.size, []
        for size, block in owned[transfer.source]:
            if 0 < size <= left:
                moved[transfer.source, block] = transfer.target
                left -= size
                sizes[transfer.source] -= size
                sizes[transfer.target] += size
            else:
                kept.append((size, block))
        owned[transfer.source] = kept
    # what each shard holds now, wherever its blocks came from
    held = [[(size, shard, block) for shard, block, size in blocks if moved.get((shard, block), shard) == s]
            for s in range(shards)]
    for _ in range(4 * shards):
        over = max(range(shards), key=lambda s: sizes[s] - capacities[s])
        under = min(range(shards), key=lambda s: sizes[s] - capacities[s])
        gap = (sizes[over] - capacities[over]) - (sizes[under] - capacities[under])
        fitting = [b for b in held[over] if 0 < b[0] < gap]
        if not fitting:
            break
        best = min(fitting, key=lambda b: abs(gap - 2 * b[0]))
        held[over].remove(best)
        held[under].append(best)
        sizes[over] -= best[0]
        sizes[under] += best[0]
        moved[best[1], best[2]] = under
    return {key: target for key, target in moved.items() if target != key[0]}


def reshard(rows: DataFrame, shards: int, blocks_per_shard: int = 1024) -> tuple[DataFrame, list[int]]:
    """Give every row a new ``shard`` of near-equal size and a gapless ``slot`` in it.

    ``rows`` has ``old_shard`` (0 to ``shards - 1``), ``size`` and any other
    columns, and gives the same rows each time it is read.  Each old shard is
    cut into ``blocks_per_shard`` blocks by a hash of the row; whole blocks
    move, so rows of one block stay together and the driver only sees the
    blocks' sizes.  Slots are counted in smaller parts of the blocks, and each
    part starts where the one before it ends, so that no task sorts a whole
    block of a dominant shard.  Returns the rows with ``shard, slot, moved`` added, and the
    numbers of the shards that gain or lose rows.
    """
    columns = [c for c in rows.columns if c not in ("block", "part", "shard", "slot", "moved")]
    place = F.pmod(F.xxhash64(*columns), F.lit(blocks_per_shard * NUMBERED_PARTS))
    cut = rows.select(*columns, F.pmod(place, F.lit(blocks_per_shard)).cast("int").alias("block"),
                      F.floor(place / blocks_per_shard).cast("int").alias("part"))
    totals = (cut.groupBy("old_shard", "block").agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
              .orderBy("old_shard", "block").collect())
    total = sum(b["size"] for b in totals)
    capacities = [total // shards + (i < total % shards) for i in range(shards)]
    moved = assign_blocks([(b["old_shard"], b["block"], b["size"]) for b in totals], capacities)
    before, plan = [0] * shards, []
    for b in totals:
        shard = moved.get((b["old_shard"], b["block"]), b["old_shard"])
        plan.append((b["old_shard"], b["block"], shard, before[shard]))
        before[shard] += b["rows"]
    # at most shards * blocks_per_shard rows
    placed = F.broadcast(rows.sparkSession.createDataFrame(
        plan, "old_shard int, block int, shard int, first_slot long"))
    before_part = Window.partitionBy("old_shard", "block").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (cut.groupBy("old_shard", "block", "part").agg(F.count("*").alias("held"))
              .select("old_shard", "block", "part", F.coalesce(F.sum("held").over(before_part), F.lit(0)).alias("start")))
    within = Window.partitionBy("old_shard", "block", "part").orderBy(*columns)
    result = (cut.withColumn("nth", F.row_number().over(within)).join(starts, ["old_shard", "block", "part"])
              .join(placed, ["old_shard", "block"])
              .select(*columns, "shard", (F.col("first_slot") + F.col("start") + F.col("nth") - 1).alias("slot"),
                      (F.col("shard") != F.col("old_shard")).alias("moved")))
    return result, sorted({shard for (old, _), new in moved.items() for shard in (old, new)})


def rewrite_shards(rows: DataFrame, folder: str, shards: int, blocks_per_shard: int = 1024) -> DataFrame:
    """Even out the shards and write the files of those that gain or lose rows.

    ``rows`` is as for :func:`reshard` and holds all that a shard's files hold.
    Each changed shard becomes a partition ``shard=<n>`` of ``folder``, which
    must be new.  Shards that keep exactly their rows aren't written: their old
    files stay valid.  Returns the rows of all shards, read from the new files
    and, for the others, from ``rows``.
    """
    placed, changed = reshard(rows, shards, blocks_per_shard)
    if not changed:
        return placed
    # rows only move between changed shards, so the old number tells which rows to write
    rewritten = F.col("old_shard").isin(changed)
    placed.where(rewritten).write.partitionBy("shard").parquet(folder)
    written = rows.sparkSession.read.schema(placed.schema).parquet(folder)
    return written.select(*placed.columns).unionByName(placed.where(~rewritten))
