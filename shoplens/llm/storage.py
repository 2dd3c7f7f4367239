"""This package on the workers."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

import shoplens

#: Applications whose workers have this package.
_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Hand this package to the Python workers, wherever they run, once per application."""
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        parent = os.path.dirname(os.path.dirname(os.path.abspath(shoplens.__file__)))
        context.addPyFile(shutil.make_archive(
            os.path.join(tempfile.mkdtemp(prefix="shoplens-"), "shoplens"), "zip", parent, "shoplens"))
        _shipped.add(context.applicationId)
