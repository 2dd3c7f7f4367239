"""Ranking without a single-task global window.

A plain ``rank() OVER (ORDER BY v)`` moves every row into one partition.
:func:`count_beyond` computes the same numbers in a distributed way:

1. collapse rows to distinct values with their weight (partial aggregation,
   so a value shared by a third of all rows costs one row per map task);
2. put each distinct value into a bucket given by a fixed, monotone function
   of the value (a log scale with ``resolution`` buckets per e-fold), so the
   number of buckets is bounded whatever the data size;
3. prefix-sum the bucket totals (at most a few ten thousand rows) and rank
   values inside their bucket with a window partitioned by bucket;
4. join the per-value counts back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def _bucket(key: Column, resolution: int) -> Column:
    """Non-decreasing bucket number of a numeric key."""
    k = key.cast("double")
    return F.floor(F.signum(k) * F.log1p(F.abs(k)) * F.lit(float(resolution)))


def beyond_counts(df: DataFrame, value: str, out: str, *, weight: Column | None = None,
                  descending: bool = False, resolution: int = 256) -> DataFrame:
    """One row per distinct non-NULL ``value`` with ``out``: the weight strictly before it.

    "Before" means smaller, or larger when ``descending``.  The default weight
    counts rows; pass ``F.lit(1)`` over distinct values for dense ranks.
    The result has one row per distinct value, so callers can compute several
    such tables from one input and join them back together.
    """
    w = weight if weight is not None else F.lit(1)
    values = (df.where(F.col(value).isNotNull())
              .groupBy(value).agg(F.sum(w).alias("_w")))
    key = -F.col(value) if descending else F.col(value)
    values = values.withColumn("_k", key).withColumn("_b", _bucket(F.col("_k"), resolution))
    before_bucket = (values.groupBy("_b").agg(F.sum("_w").alias("_bw"))
                     .withColumn("_bb", F.coalesce(F.sum("_bw").over(
                         Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
                         F.lit(0)))
                     .select("_b", "_bb"))
    within = values.withColumn("_bi", F.coalesce(F.sum("_w").over(
        Window.partitionBy("_b").orderBy("_k").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)))
    return (within.join(F.broadcast(before_bucket), "_b")
            .select(value, (F.col("_bb") + F.col("_bi")).alias(out)))


def count_beyond(df: DataFrame, value: str, out: str, *, weight: Column | None = None,
                 descending: bool = False, resolution: int = 256) -> DataFrame:
    """Add ``out`` to every row of ``df``: the total weight of rows strictly before its value.

    Rows with a NULL value get NULL.  See :func:`beyond_counts`.
    """
    counts = beyond_counts(df, value, out, weight=weight, descending=descending,
                           resolution=resolution)
    return df.join(counts, value, "left")


def dense_rank_desc(df: DataFrame, value: str, out: str) -> DataFrame:
    """Dense rank, largest value first; NULL values share the rank after the last.

    The bucket table broadcast inside :func:`count_beyond` is bounded by the
    bucket count, not by the data.
    """
    distinct_values = df.where(F.col(value).isNotNull()).select(value).distinct()
    ranked = count_beyond(distinct_values, value, "_above", weight=F.lit(1), descending=True)
    n_values = distinct_values.agg(F.count(F.lit(1))).scalar()
    ranks = ranked.select(value, (F.col("_above") + 1).cast("int").alias(out))
    return (df.join(ranks, value, "left")
            .withColumn(out, F.coalesce(F.col(out), (n_values + 1).cast("int"))))


def rank_within(df: DataFrame, value: str, n: int, out: str) -> DataFrame:
    """Rows whose rank (with gaps) by ``value``, largest first and NULLs last, is at most ``n``.

    The first ``n`` values come from a distributed top-k.  Rows at or above the
    last of them are kept, ties at the cut included, and join their value's
    rank, so only ``n`` values are ever ranked in one task.  Rows stay where
    they are for that join: many share a value, and would meet in one task.
    """
    head = df.select(F.col(value).alias("_value")).orderBy(F.desc_nulls_last("_value")).limit(n)
    ranks = (head.withColumn("_rank", F.rank().over(Window.orderBy(F.desc_nulls_last("_value"))))
             .groupBy("_value").agg(F.min("_rank").alias("_rank")))
    return (df.join(F.broadcast(ranks), F.col(value).eqNullSafe(F.col("_value")))
            .withColumn(out, F.col("_rank")).drop("_value", "_rank"))


def top_n(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows under ``order`` (a distributed top-k)."""
    return df.orderBy(*order).limit(n)
