"""The shop's reports and jobs, grouped by business area.

Every report is a function ``report(tables, **params) -> DataFrame`` that can
also be called as ``report(spark, base_dir, **params)`` to read the raw
exports in ``base_dir`` directly.  Reports are lazy: they run no Spark action
except the small scalar subqueries Spark folds into the plan.
"""
