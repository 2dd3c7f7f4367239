"""Structured Streaming jobs over the order feed.

Each job reads the feed as a file stream with a declared schema and applies
every micro-batch with ``foreachBatch`` to versioned state in a
:class:`~shoplens.sources.snapshots.SnapshotStore`.  The snapshot number is
the micro-batch id: a batch replayed after a failure finds its snapshot
committed and is skipped, and one interrupted mid-write is redone, so
results are exactly once.  Stream progress lives in the checkpoint folder.

``paid`` joins two streams, orders and payments, with Spark's own stream join.
"""
from shoplens.streaming.paid import paid_orders, run_first_orders, run_paid_orders

__all__ = [ "run_first_orders",
           "run_paid_orders", "paid_orders"]
