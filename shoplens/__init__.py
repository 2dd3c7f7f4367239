"""shoplens: Spark-native analytics over an online shop's raw exports.

The package reads the shop's ten raw tables (customers, orders, order lines,
products, categories, suppliers, inventory, payments, shipments and reviews),
types and de-duplicates them once, and builds parameterised reports, data
jobs, streaming jobs and models on top of them.  Every report returns a lazy
DataFrame built from built-in Spark operators, so the same code runs on a
laptop and on a cluster.
"""

from shoplens.sources.tables import ShopTables
from shoplens.session import build_session

__all__ = ["ShopTables", "build_session"]
