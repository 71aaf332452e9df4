"""Makes this package importable in Python workers."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send the library's source to the executors, once per application.

    Functions that run in Python workers are looked up in their modules
    there; this saves installing the library on every machine.
    """
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    package = Path(__file__).resolve().parents[1]
    archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='auditflow-')}/{package.name}",
                                  "zip", package.parent, package.name)
    context.addPyFile(archive)
    _shipped.add(context.applicationId)


def map_batches(rows: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``mapInArrow`` for functions of this package."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(function, schema)
