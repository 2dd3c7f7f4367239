"""Where the stream of paid orders keeps the rows that wait for a partner."""

from shoplens.schema import RAW_SCHEMAS
from shoplens.streaming.paid import STATE_ON_DISK, run_paid_orders


def test_waiting_rows_are_kept_outside_the_heap(spark, tmp_path):
    orders, payments, out, progress = (str(tmp_path / name) for name in ("orders", "payments", "out", "progress"))
    (spark.sql("SELECT 1L AS order_id, timestamp'2024-03-01 10:00:00' AS order_ts, 7L AS payment_id")
     .write.parquet(f"{orders}/batch_0"))
    spark.createDataFrame([(7, 1, "9.50", "02-03-2024", "UPI", "Success", None)], RAW_SCHEMAS["payments"]).write.parquet(payments)
    before = {name: spark.conf.get(name, None) for name in STATE_ON_DISK}
    run_paid_orders(spark, orders, payments, out, progress).awaitTermination()
    assert "RocksDBStateStoreProvider" in (tmp_path / "progress" / "offsets" / "0").read_text()
    assert spark.read.parquet(out).select("order_id", "payment_id").distinct().collect() == [(1, 7)]
    assert {name: spark.conf.get(name, None) for name in STATE_ON_DISK} == before
