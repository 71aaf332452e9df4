"""Stored tables: overwrite, append, and versioned updates in Parquet.

Without a table format that supports MERGE, an updated table is a folder of
versions: each run or micro-batch writes only the rows it changed, under its
own version, and readers take the newest row of every key.  No stored file
is ever rewritten, so a job can stop at any moment without losing rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from auditflow.sources.fs import exists


def balanced(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Group rows by output partition before a partitioned write.

    The rebalance hint shuffles by the partition columns so each output
    partition gets few files, and lets adaptive execution split a skewed
    partition (one busy day) and merge small ones.
    """
    return df.hint("rebalance", *partition_by)


def partition_filter(values: DataFrame, columns: list[str]):
    """A literal predicate selecting the partitions listed in ``values``.

    Spark prunes partitions statically only for literal predicates; a join
    with the list would read every partition.  The list is collected to the
    driver: it holds distinct partition values (days, months, hash
    buckets), whose number is bounded by the table's partitioning, not by
    its data.
    """
    rows = values.select(*columns).distinct().collect()
    if not rows:
        return F.lit(False)
    if len(columns) == 1:
        return F.col(columns[0]).isin([row[0] for row in rows])
    cond = F.lit(False)
    for row in rows:
        one = F.lit(True)
        for name in columns:
            one = one & (F.col(name) == F.lit(row[name]))
        cond = cond | one
    return cond


def overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def _versioned(schema: StructType) -> StructType:
    return StructType(schema.fields + [StructField("removed", BooleanType()),
                                       StructField("version", LongType())])


def write_version(rows: DataFrame, path: str, version: int,
                  removed: DataFrame | None = None) -> None:
    """Store the rows that one run or micro-batch adds, changes or removes.

    ``removed`` lists rows to take out; its missing columns become null.
    Earlier versions stay as they are, so a run that stops half-way loses
    nothing, and repeating it replaces its own version only.
    """
    rows = rows.withColumn("removed", F.lit(False))
    if removed is not None:
        rows = rows.unionByName(removed.withColumn("removed", F.lit(True)),
                                allowMissingColumns=True)
    rows.write.mode("overwrite").parquet(f"{path}/version={version}")


def next_version(spark: SparkSession, path: str) -> int:
    """The version after the last one stored."""
    last = read_or_empty(spark, path, _versioned(StructType())).agg(F.max("version")).first()[0]
    return 0 if last is None else last + 1


def latest_rows(spark: SparkSession, path: str, schema: StructType, keys: list[str],
                before: int | None = None, where: Column | None = None) -> DataFrame:
    """The newest row of every key, without removed ones.

    ``before`` leaves out that version and later ones.  ``where`` reaches the
    scan; it must hold for the newest row of a key whenever it holds for an
    older one.
    """
    stored = read_or_empty(spark, path, _versioned(schema))
    if before is not None:
        stored = stored.where(F.col("version") < before)
    if where is not None:
        stored = stored.where(where)
    names = [field.name for field in schema.fields]
    newest = stored.groupBy(*[F.col(key).alias(f"_{key}") for key in keys]).agg(
        F.max_by(F.struct(*names, "removed"), "version").alias("row"))
    return newest.where(~F.col("row.removed")).select(*[f"row.{name}" for name in names])


def copy_latest(spark: SparkSession, path: str, target: str, schema: StructType,
                keys: list[str]) -> None:
    """Write the current rows of a table with many versions as a new table.

    The last version number is kept, so later runs go on from there.
    """
    version = max(next_version(spark, path) - 1, 0)
    write_version(latest_rows(spark, path, schema, keys), target, version)
