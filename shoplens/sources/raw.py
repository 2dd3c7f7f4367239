"""Raw table readers.  Schemas are always declared; nothing is inferred."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplens.schema import RAW_SCHEMAS

#: Tables whose CSV file has another name than the table.
CSV_NAMES = {"shop_orders": "orders"}

#: Tables with free text, whose fields may hold line breaks.  Only their files are read whole, by one task each.
FREE_TEXT = {"customers", "products", "suppliers", "categories", "product_reviews"}


def table_path(base_dir: str, name: str, suffix: str = ".parquet") -> str:
    """Location of one raw table: ``<base_dir>/<name>.parquet`` (file or folder)."""
    return os.path.join(base_dir, name + suffix)


def read_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw Parquet export with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_csv_fields(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """All fields of one CSV export as text, by the names in its header; empty fields are null.

    Fields may be quoted and then hold commas, doubled quotes and, in the tables
    of :data:`FREE_TEXT`, line breaks.  Spark splits the other files over tasks.
    """
    path = table_path(base_dir, CSV_NAMES.get(name, name), ".csv")
    fields = spark.read.csv(path, header=True, multiLine=name in FREE_TEXT, escape='"')
    return fields.select(*(F.nullif(F.col(c), F.lit("")).alias(c) for c in fields.columns))


def read_raw_csv(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw CSV export with its declared types.

    Columns are found by header name, in any order.  Those that the file lacks
    are missing from the result too; unknown ones are left out.  A field that
    isn't of its column's type is null.
    """
    fields = read_csv_fields(spark, base_dir, name)
    return fields.select(*(F.col(f.name).try_cast(f.dataType).alias(f.name)
                           for f in RAW_SCHEMAS[name].fields if f.name in fields.columns))
