"""Boundaries that reports once got wrong: line ends, fractions of a second, part months, late lines."""

import datetime as dt

import pytest

from shoplens.operators.ranking import rank_within
from shoplens.plans import behaviour
from shoplens.session import shared_dir
from shoplens.sources.tables import ShopTables
from tests.shop_builder import line, order, write_shop


def test_ranks_for_any_n_keep_ties(spark):
    rows = spark.range(5000).selectExpr("id", "IF(id < 10, NULL, id DIV 2) AS v")
    found = {r.id: r.rank for r in rank_within(rows, "v", 2001, "rank").collect()}
    values = sorted((i // 2 for i in range(10, 5000)), reverse=True)
    first = {}
    for place, v in enumerate(values, 1):
        first.setdefault(v, place)
    assert found == {i: first[i // 2] for i in range(10, 5000) if first[i // 2] <= 2001}
    assert rank_within(rows, "v", 4991, "rank").count() == 5000  # nulls tie after the last value
    plan = rank_within(rows, "v", 2001, "rank")._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan or "GlobalLimit" in plan


def test_ranking_never_gathers_rows_of_one_value(spark):
    rows = spark.range(5000).selectExpr("id", "id % 3 AS v")
    most = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        top = rank_within(rows, "v", 5, "rank")
        plan = top._jdf.queryExecution().executedPlan().toString()
        assert top.count() == 1666
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", most)
    assert "SortMergeJoin" not in plan and "hashpartitioning(coalesce(v" not in plan


def test_repeat_orders_within_a_second(spark, tmp_path):
    at = lambda s, us=0: dt.datetime(2025, 1, 1, 10) + dt.timedelta(seconds=s, microseconds=us)
    shop = write_shop(spark, str(tmp_path), shop_orders=[
        order(9, 1, "01-01-2025", order_ts=at(0, 100)), order(3, 1, "01-01-2025", order_ts=at(0, 900)),
        order(4, 1, "01-01-2025", order_ts=at(3600, 301_000)), order(5, 1, "01-01-2025", order_ts=at(7202))])
    rows = behaviour.rapid_repeat_orders(spark, shop).collect()
    assert sorted((r.order_id, r.previous_order_id, r.gap_seconds) for r in rows) == [(3, 9, 0), (4, 3, 3600)]


def test_current_orders_take_one_shuffle(spark, tmp_path):
    shop = write_shop(spark, str(tmp_path), shop_orders=[order(1, 1, "01-01-2025")])
    plan = ShopTables.from_raw(spark, shop).orders._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_shared_folder_must_be_named():
    class Session:
        class conf:
            get = staticmethod(lambda key, default=None: default)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(Session())
