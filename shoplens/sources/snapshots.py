"""Crash-safe versioned tables on plain Parquet.

A store is a folder of numbered snapshots::

    <root>/<seq>/<table>/...     one folder per table of the snapshot
    <root>/<seq>/_commit/...     written last; its _SUCCESS file commits it

A snapshot without a committed ``_commit`` is an interrupted write: readers
ignore it and the next writer replaces it.  Jobs whose step is idempotent
(re-applying it to the same input gives the same snapshot) therefore
survive a crash or a lost executor at any point, and reruns never duplicate
rows.  File system calls go through Hadoop's FileSystem API, so the root can
be any path the cluster can reach (HDFS, object stores, local in tests).

A large table that changes a little with each batch is kept by ranges of its
ids (``write_ranges``).  A snapshot then writes the ranges that its batch
touches, and names the earlier snapshots whose files hold the others::

    <root>/<seq>/<table>/id_range=<n>/...     the ranges written by this snapshot
    <root>/<seq>/<table>_ranges/...           one row: schema, and range -> snapshot
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

#: Ids in one range: an order table of a billion rows has a thousand ranges.
RANGE_IDS = 1_000_000


class SnapshotStore:
    """Tables under ``root``.

    ``keep`` is the number of latest snapshots that stay readable; None keeps
    all.  Only files that this object wrote itself are ever removed.
    """

    def __init__(self, spark: SparkSession, root: str, range_ids: int = RANGE_IDS, keep: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.range_ids = range_ids
        self.keep = keep
        self._last_use: dict[str, int] = {}  # files written by this object, and the last snapshot that needs them
        self._places: dict[tuple[str, int], tuple[StructType, dict[int, int]]] = {}

    def _fs(self, path: str):
        jvm = self.spark._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(self.spark._jsc.hadoopConfiguration()), jpath

    def _exists(self, path: str) -> bool:
        fs, jpath = self._fs(path)
        return bool(fs.exists(jpath))

    def path(self, seq: int, table: str) -> str:
        return f"{self.root}/{seq}/{table}"

    def is_committed(self, seq: int) -> bool:
        return self._exists(f"{self.root}/{seq}/_commit/_SUCCESS")

    def _folders(self, path: str) -> list[str]:
        fs, jpath = self._fs(path)
        return [f.getPath().getName() for f in fs.listStatus(jpath) if f.isDirectory()] if fs.exists(jpath) else []

    def _newest_first(self):
        numbers = sorted((int(name) for name in self._folders(self.root) if name.isdigit()), reverse=True)
        return (seq for seq in numbers if self.is_committed(seq))

    def committed(self) -> list[int]:
        """Sequence numbers of committed snapshots, ascending."""
        return sorted(self._newest_first())

    def latest(self) -> int | None:
        return next(self._newest_first(), None)

    def read(self, table: str, seq: int | None = None, ranges: list[int] | None = None) -> DataFrame | None:
        """A table of a snapshot, the latest by default; None if there is no snapshot.

        ``ranges`` limits a table kept by ranges to some of them.  Other tables are read whole.
        """
        seq = self.latest() if seq is None else seq
        if seq is None:
            return None
        kept = self._kept(table, seq)
        if kept is None:
            return self.spark.read.parquet(self.path(seq, table))
        schema, places = kept
        paths = [self._range_path(place, table, n) for n, place in places.items() if ranges is None or n in ranges]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _kept(self, table: str, seq: int) -> tuple[StructType, dict[int, int]] | None:
        """Schema of a table kept by ranges, and the snapshot that holds each range."""
        if (table, seq) in self._places:
            return self._places[table, seq]
        path = self.path(seq, f"{table}_ranges")
        if not self._exists(path):
            return None
        row = self.spark.read.schema("schema string, places map<long, long>").parquet(path).first()
        return StructType.fromJson(json.loads(row["schema"])), row["places"]

    def _range_path(self, seq: int, table: str, number: int) -> str:
        return f"{self.path(seq, table)}/id_range={number}"

    def _range(self, key: str) -> Column:
        return F.coalesce(F.expr(f"`{key}` div {self.range_ids}"), F.lit(0))

    def ranges_of(self, rows: DataFrame, key: str = "order_id") -> list[int]:
        """Numbers of the id ranges that ``rows`` touch: at most one per ``range_ids`` ids."""
        return [r[0] for r in rows.select(self._range(key)).distinct().collect()]

    def next_seq(self) -> int:
        latest = self.latest()
        return 0 if latest is None else latest + 1

    def write_table(self, seq: int, name: str, df: DataFrame, partition_by: str | None = None) -> str:
        """Write one table of the (not yet committed) snapshot ``seq``, in folders by a column if one is named.

        Mode overwrite replaces what an interrupted earlier attempt left.
        """
        path = self.path(seq, name)
        if partition_by:
            df.hint("rebalance", partition_by).write.mode("overwrite").partitionBy(partition_by).parquet(path)
        else:
            df.write.mode("overwrite").parquet(path)
        self._last_use[path] = seq
        return path

    def write_ranges(self, seq: int, name: str, df: DataFrame, ranges: list[int], key: str = "order_id") -> None:
        """Write ``ranges`` of a table anew; its other ranges stay where earlier snapshots put them.

        ``df`` holds all rows of these ranges.  Ranges are balanced over tasks,
        and one that is too large for a task is split.
        """
        before = self.latest()
        kept = None if before is None else self._kept(name, before)
        places = {n: place for n, place in kept[1].items() if n not in ranges} if kept else {}
        path = self.path(seq, name)
        (df.withColumn("id_range", self._range(key)).hint("rebalance", "id_range")
         .write.mode("overwrite").partitionBy("id_range").parquet(path))
        written = [int(f.split("=")[1]) for f in self._folders(path) if f.startswith("id_range=")]
        places |= dict.fromkeys(written, seq)
        (self.spark.createDataFrame([(df.schema.json(), places)], "schema string, places map<long, long>")
         .coalesce(1).write.mode("overwrite").parquet(self.path(seq, f"{name}_ranges")))
        self._places[name, seq] = df.schema, places
        for n, place in places.items():
            held = self._range_path(place, name, n)
            if place == seq or held in self._last_use:
                self._last_use[held] = seq

    def _remove_unused(self, before: int) -> None:
        """Remove files of this object that no snapshot from ``before`` on needs."""
        for path in [path for path, last in self._last_use.items() if last < before]:
            fs, jpath = self._fs(path)
            fs.delete(jpath, True)
            del self._last_use[path]
        self._places = {key: kept for key, kept in self._places.items() if key[1] >= before}

    def commit(self, seq: int, meta: DataFrame | None = None) -> None:
        """Make snapshot ``seq`` visible; ``meta`` is an optional one-row table kept with it."""
        commit = meta if meta is not None else self.spark.range(1).selectExpr("id AS committed")
        commit.coalesce(1).write.mode("overwrite").parquet(self.path(seq, "_commit"))
        if self.keep:
            self._remove_unused(seq - self.keep + 1)

    def write(self, seq: int, tables: dict[str, DataFrame], meta: DataFrame | None = None) -> None:
        """Write every table of snapshot ``seq``, then commit it."""
        for name, df in tables.items():
            self.write_table(seq, name, df)
        self.commit(seq, meta)
