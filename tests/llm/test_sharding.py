"""Shards are rewritten with every row, whatever its id."""

import os
from collections import Counter

from shoplens.llm.sharding import reshard, rewrite_shards


def test_round_trip_with_null_and_repeated_ids(spark, tmp_path):
    counts = {0: 30, 1: 10, 2: 20, 3: 20}
    rows = [(None if i % 3 == 0 else i % 5, f"text {shard} {i // 2}", 10, shard)
            for shard, count in counts.items() for i in range(count)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, size long, old_shard int")
    folder = str(tmp_path / "shards")
    held = rewrite_shards(docs, folder, 4).collect()
    assert Counter((r.doc_id, r.text, r["size"], r.old_shard) for r in held) == Counter(rows)
    assert sorted((r.shard, r.slot) for r in held) == [(s, i) for s in range(4) for i in range(20)]
    assert {name for name in os.listdir(folder) if name.startswith("shard=")} == {"shard=0", "shard=1"}
    assert spark.read.parquet(folder).count() == 40


def test_slots_stay_gapless_when_one_shard_dominates(spark):
    rows = spark.range(5000).selectExpr("id AS doc_id", "CAST(id % 90 AS STRING) AS text", "id % 90 + 1 AS size",
                                        "CAST(IF(id % 10 = 0, id % 4, 2) AS INT) AS old_shard")
    placed, _ = reshard(rows, 4, blocks_per_shard=256)
    slots, sizes = {}, Counter()
    for r in placed.collect():
        slots.setdefault(r.shard, []).append(r.slot)
        sizes[r.shard] += r["size"]
    assert all(sorted(held) == list(range(len(held))) for held in slots.values())
    assert sum(map(len, slots.values())) == 5000 and max(sizes.values()) - min(sizes.values()) < max(sizes.values()) / 20
