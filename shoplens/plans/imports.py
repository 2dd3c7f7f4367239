"""Import of the shop's CSV exports, with a report on how well each column could be read."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shoplens.plans.jobs import publish_typed_tables
from shoplens.schema import RAW_SCHEMAS
from shoplens.session import fresh_subdir
from shoplens.sources.conform import drop_copies, typed_value
from shoplens.sources.raw import CSV_NAMES, read_csv_fields
from shoplens.sources.snapshots import SnapshotStore
from shoplens.sources.tables import ShopTables


def import_csv_exports(spark: SparkSession, csv_dir: str, store_dir: str | None = None) -> DataFrame:
    """Publish the ten CSV files of ``csv_dir`` as typed tables and report on their columns.

    Returns a row per table and declared column: whether the file has it, the
    table's distinct rows, how many of them have a value, and how many had a
    field that couldn't be read.  :meth:`ShopTables.from_typed` opens the tables.
    """
    store_dir = store_dir or fresh_subdir(spark, "csv_imports")
    seq = publish_typed_tables(spark, csv_dir, store_dir, fmt="csv")
    store = SnapshotStore(spark, store_dir)
    typed_names = {raw: typed for typed, raw in ShopTables.RAW_NAMES.items()} | {"shop_orders": "orders"}
    return reduce(DataFrame.unionByName, (
        _column_report(name, store.read(typed_names.get(name, name), seq), read_csv_fields(spark, csv_dir, name))
        for name in RAW_SCHEMAS))


def _column_report(name: str, typed: DataFrame, fields: DataFrame) -> DataFrame:
    columns, none = RAW_SCHEMAS[name].names, F.lit(0).cast("long")
    unreadable = {f.name: F.col(f.name).isNotNull() & typed_value(name, f.name, F.col(f.name).try_cast(f.dataType)).isNull()
                  for f in RAW_SCHEMAS[name].fields if f.name in fields.columns}
    # copies are alike, so only rows with an unreadable field have to be compared with each other
    doubtful = drop_copies(fields.where(reduce(Column.__or__, unreadable.values(), F.lit(False))), name)
    values = typed.agg(F.count("*").alias("row_count"), F.array(*(
        F.count(c) if c in typed.columns else none for c in columns)).alias("values"))
    failed = doubtful.agg(F.array(*(
        F.count_if(unreadable[c]) if c in unreadable else none for c in columns)).alias("failed"))

    listed = F.posexplode(F.array(*map(F.lit, columns))).alias("i", "column_name")
    in_file = F.array(*(F.lit(c in fields.columns) for c in columns))
    # both sides are single rows of totals
    both = values.withColumn("one", F.lit(1)).join(failed.withColumn("one", F.lit(1)), "one")
    return both.select("*", listed).select(
        F.lit(CSV_NAMES.get(name, name)).alias("table_name"), "column_name", F.get(in_file, F.col("i")).alias("in_file"),
        "row_count", F.get("values", F.col("i")).alias("value_count"), F.get("failed", F.col("i")).alias("unreadable_count"))
