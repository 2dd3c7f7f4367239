"""Orders and payments matched while both stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions.columns import utc_date
from shoplens.schema import RAW_SCHEMAS
from shoplens.sources.conform import type_columns
from shoplens.sources.snapshots import SnapshotStore
from shoplens.streaming.feed import KEPT_SNAPSHOTS, read_order_stream, run_batches

#: Longest way of an order or a payment into the feed, and longest time between the two, in days.
LATE_DAYS, APART_DAYS = 60, 30

#: Rows that wait for a partner are kept on the executors' disks, with a fixed share of memory, not in the heap.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def run_first_orders(spark: SparkSession, source_dir: str, first_dir: str, store_dir: str,
                     checkpoint_dir: str, **how) -> StreamingQuery:
    """Pass on the first landed row of every order, as files in ``first_dir``.

    The feed arrives in the order of ``loaded_at``.  Orders without ``order_ts``,
    or that land more than 60 days after it, are left out.  An order's later
    versions are recognised by the ids seen in the last 60 days; older ids are
    forgotten, as their later versions land too late to count.  ``how`` takes the
    options of :func:`~shoplens.streaming.feed.run_batches`.
    """
    store = SnapshotStore(spark, store_dir, keep=KEPT_SNAPSHOTS)

    def step(batch: DataFrame, batch_id: int) -> None:
        first = batch.groupBy("order_id").agg(
            F.min("loaded_at").alias("loaded_at"),
            F.min_by(F.struct("order_ts", "payment_id"), "loaded_at").alias("first"))
        previous = store.latest()
        seen = first.select("order_id", "loaded_at")
        if previous is not None:
            known = store.read("seen", previous)
            first, seen = first.join(known, "order_id", "left_anti"), seen.unionByName(known)
        in_time = F.unix_micros("loaded_at") - F.unix_micros("first.order_ts") <= LATE_DAYS * 86_400_000_000
        (first.where(in_time).select("order_id", "first.order_ts", "first.payment_id")
         .write.mode("overwrite").parquet(f"{first_dir}/batch_{batch_id}"))
        newest = seen.agg(F.max("loaded_at").alias("newest"))
        recent = (seen.groupBy("order_id").agg(F.min("loaded_at").alias("loaded_at"))
                  .join(F.broadcast(newest), F.col("loaded_at") >= F.col("newest") - F.expr(f"INTERVAL {LATE_DAYS} DAYS"))
                  .drop("newest"))  # a single row
        store.write(batch_id, {"seen": recent})

    return run_batches(read_order_stream(spark, source_dir, how.pop("max_files_per_trigger", None)),
                       store, step, checkpoint_dir, **how)


def run_paid_orders(spark: SparkSession, first_dir: str, payments_dir: str, out_dir: str, checkpoint_dir: str,
                    *, available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Match the orders in ``first_dir`` with successful payments, whichever of the two arrives first.

    A payment belongs to an order if either names the other and both are at most
    30 days apart.  Each match is appended to ``out_dir`` once; read the table
    with :func:`paid_orders`.  Watermarks let Spark forget an order or a payment
    as soon as no partner can arrive any more, so the state holds a few months
    however long the job runs.
    """
    files = {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}
    orders = (spark.readStream.schema("order_id long, order_ts timestamp, payment_id long").options(**files)
              .parquet(f"{first_dir}/*"))
    orders = _by_link(orders.select("order_id", "order_ts", F.col("payment_id").alias("named")), "order_id", "named")
    payments = type_columns(spark.readStream.schema(RAW_SCHEMAS["payments"]).options(**files).parquet(payments_dir),
                            "payments").where((F.col("payment_status") == "Success") & (F.col("amount") > 0))
    payments = payments.where("payment_date IS NOT NULL").select(
        "payment_id", F.col("payment_date").alias("paid_on"), F.col("order_id").alias("named"),
        F.timestamp_seconds(F.unix_date("payment_date") * F.lit(86_400)).alias("paid_at"))
    payments = _by_link(payments, "named", "payment_id")
    # the dates decide; the times, a day wider, tell Spark how long to keep rows
    near = f"INTERVAL {APART_DAYS + 1} DAYS"
    matches = orders.withWatermark("order_ts", f"{LATE_DAYS} days").alias("o").join(
        payments.withWatermark("paid_at", f"{LATE_DAYS + 1} days").alias("p"),
        F.expr(f"o.link = p.link AND p.paid_at >= o.order_ts - {near} AND p.paid_at <= o.order_ts + {near}")
        & (F.abs(F.datediff("p.paid_on", utc_date("o.order_ts"))) <= APART_DAYS))
    writer = (matches.select("order_id", "order_ts", "payment_id", "paid_on").writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint_dir))
    writer = (writer.trigger(availableNow=True) if available_now else writer).format("parquet")
    before = {name: spark.conf.get(name, None) for name in STATE_ON_DISK}
    try:
        for name, value in STATE_ON_DISK.items():
            spark.conf.set(name, value)
        return writer.start(out_dir)  # a query keeps the settings it starts with
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def paid_orders(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per paid order: its first payment's date and the number of its payments."""
    matches = spark.read.schema("order_id long, order_ts timestamp, payment_id long, paid_on date").parquet(out_dir)
    return matches.groupBy("order_id").agg(
        F.min("order_ts").alias("order_ts"), F.min("paid_on").alias("paid_on"),
        F.count_distinct("payment_id").alias("payment_count"))


def _by_link(rows: DataFrame, order_id: str, payment_id: str) -> DataFrame:
    """Each row once for the order and once for the payment that it is or names."""
    links = F.array(F.struct(F.lit("order").alias("kind"), F.col(order_id).alias("id")),
                    F.struct(F.lit("payment").alias("kind"), F.col(payment_id).alias("id")))
    return rows.withColumn("link", F.explode(links)).where("link.id IS NOT NULL").drop("named")
