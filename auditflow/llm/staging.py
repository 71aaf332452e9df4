"""Intermediate tables that every executor can reach."""

from __future__ import annotations

from pyspark.sql import DataFrame

from auditflow.session import new_output_dir
from auditflow.sources.fs import delete_own


def staged(rows: DataFrame, name: str) -> DataFrame:
    """Write rows to a new folder under the shared checkpoint folder and read them back.

    This cuts the lineage: a lost executor costs no more than its own tasks.
    """
    return StagedTable(rows, name).rows


class StagedTable:
    """A staged table that can be deleted once nothing reads it any more."""

    def __init__(self, rows: DataFrame, name: str):
        self._spark = rows.sparkSession
        self.path = new_output_dir(self._spark, name)
        rows.write.option("compression", "zstd").parquet(self.path)
        self.rows = self._spark.read.schema(rows.schema).parquet(self.path)

    def delete(self) -> None:
        delete_own(self._spark, self.path)
