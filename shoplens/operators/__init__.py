"""Reusable relational building blocks that keep work distributed.

Each operator is a composition of built-in DataFrame operations, designed so
that no unbounded group of rows lands in a single task.
"""

from shoplens.operators.ranking import count_beyond, dense_rank_desc, rank_within, top_n

__all__ = ["count_beyond", "dense_rank_desc", "rank_within", "top_n",
           ]
