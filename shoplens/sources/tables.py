"""The ``ShopTables`` holder: lazily typed, copy-free shop tables."""

from __future__ import annotations

import functools
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from shoplens.sources.conform import conform, current_orders, drop_copies, type_columns
from shoplens.sources.raw import read_raw, read_raw_csv

# Names of the typed tables published by the typed-table job.
TYPED_NAMES = ("categories", "suppliers", "products", "inventory", "customers",
               "order_versions", "orders", "order_items", "payments", "shippings",
               "reviews")


#: Order lines in one part of ``ShopTables.lines_by_order``.
PART_LINES = 500_000


class ShopTables:
    """Typed views of the ten shop tables, opened on first use.

    Properties return lazy DataFrames.  ``orders`` holds the current version
    of every order; ``order_versions`` all distinct versions.  Build one with
    :meth:`from_raw` (raw exports, typed on the fly) or :meth:`from_typed`
    (a snapshot published by :func:`shoplens.plans.jobs.publish_typed_tables`,
    so reports skip parsing and de-duplication).
    """

    RAW_NAMES = {"order_versions": "shop_orders", "reviews": "product_reviews"}

    def __init__(self, spark: SparkSession, opener: Callable[[str], DataFrame],
                 stored_opener: Callable[[str], DataFrame] | None = None, copy_free: bool = False):
        self.spark = spark
        self._opener = opener
        self._stored_opener = stored_opener or opener
        self._copy_free = copy_free
        self._cache: dict[str, DataFrame] = {}
        #: Results that many reports share, by name, if a run has stored them; reports compute the others.
        self.shared: dict[str, DataFrame] = {}

    @classmethod
    def from_raw(cls, spark: SparkSession, base_dir: str, fmt: str = "parquet") -> "ShopTables":
        reader = read_raw if fmt == "parquet" else read_raw_csv
        raw_name = cls.RAW_NAMES

        def opener(name: str) -> DataFrame:
            if name == "orders":
                # copies share loaded_at, so the choice of the latest row removes them too
                return current_orders(stored_opener("order_versions"))
            source = raw_name.get(name, name)
            return conform(reader(spark, base_dir, source), source)

        def stored_opener(name: str) -> DataFrame:
            source = raw_name.get(name, name)
            return type_columns(reader(spark, base_dir, source), source)

        tables = cls(spark, opener, stored_opener)
        return tables

    @classmethod
    def from_typed(cls, spark: SparkSession, store_dir: str, seq: int | None = None,
                   raw_dir: str | None = None) -> "ShopTables":
        """Tables of a committed snapshot (the latest by default) of a typed-table store.

        The snapshot has no copies.  Name the raw exports in ``raw_dir`` if a
        report asks for rows as stored.
        """
        from shoplens.sources.snapshots import SnapshotStore

        store = SnapshotStore(spark, store_dir)
        seq = store.latest() if seq is None else seq
        if seq is None:
            raise FileNotFoundError(f"no committed typed tables under {store_dir}")
        stored = cls.from_raw(spark, raw_dir).stored if raw_dir else None
        return cls(spark, lambda name: spark.read.parquet(store.path(seq, name)), stored, copy_free=True)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self._opener(name)
        return self._cache[name]

    def stored(self, name: str) -> DataFrame:
        """Typed rows as stored, copies included.

        For questions that copies cannot change (existence tests, distinct
        values), this skips the de-duplicating shuffle.  ``name`` is a typed
        table name other than ``orders``.
        """
        return self._stored_opener(name)

    def where(self, name: str, condition: Column) -> DataFrame:
        """Distinct rows of a table that meet ``condition``.

        Copies are alike in every column, so the condition applies before they
        are removed: it reaches the scan, and only rows that meet it are
        shuffled.  Not for ``orders``: the latest version is chosen first there.
        """
        return self._distinct(name, lambda rows: rows.where(condition))

    def among(self, name: str, keys: DataFrame, column: str) -> DataFrame:
        """Distinct rows of a table whose ``column`` occurs in ``keys``, found before copies are removed."""
        return self._distinct(name, lambda rows: rows.join(keys, column, "left_semi"))

    @functools.cached_property
    def order_parts(self) -> int:
        """Number of parts that hold about ``PART_LINES`` order lines each, from the row counts stored with the files."""
        return max(1, -(-self._lines().count() // PART_LINES))

    def lines_by_order(self) -> DataFrame:
        """Distinct order lines, with all lines of an order in the same part.

        Rows are moved once: copies are removed, and orders grouped or joined
        with others that are parted alike, where the lines lie.  The number of
        parts follows the number of lines, so a task's memory doesn't grow with
        the table.
        """
        parted = self._lines().repartition(self.order_parts, "order_id")
        return parted if self._copy_free else parted.dropDuplicates(["order_id", "order_item_id"])

    def _lines(self) -> DataFrame:
        return self.table("order_items") if self._copy_free else self.stored("order_items")

    def _distinct(self, name: str, choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
        if name == "orders":
            raise ValueError("choose current orders first, then filter them")
        if self._copy_free:
            return choose(self.table(name))
        return drop_copies(choose(self.stored(name)), self.RAW_NAMES.get(name, name))

    categories = property(lambda self: self.table("categories"))
    suppliers = property(lambda self: self.table("suppliers"))
    products = property(lambda self: self.table("products"))
    inventory = property(lambda self: self.table("inventory"))
    customers = property(lambda self: self.table("customers"))
    order_versions = property(lambda self: self.table("order_versions"))
    orders = property(lambda self: self.table("orders"))
    order_items = property(lambda self: self.table("order_items"))
    payments = property(lambda self: self.table("payments"))
    shippings = property(lambda self: self.table("shippings"))
    reviews = property(lambda self: self.table("reviews"))

