"""Connected components of a graph given as links between numbered nodes.

Alternates two contractions until nothing changes: every node first points
its larger neighbours, then itself and its smaller neighbours, to the
smallest node it knows.  The links end as stars around the smallest node of
each component, after a number of passes that grows with the logarithm of
the longest path.  Minima are pre-aggregated and joined back, so no node's
neighbours ever meet in one task, and each pass is a stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditflow.llm.staging import StagedTable

# Stored links take few bytes, so Spark would broadcast millions of them, which
# fill the driver's memory.  Only the minima of so few links may be broadcast.
MOST_BROADCAST_LINKS = 250_000


def _smallest(links: DataFrame, count: int) -> DataFrame:
    """For each node u of (u, v) rows: the smallest of u and its neighbours."""
    low = links.groupBy("u").agg(F.min("v").alias("m")).select(
        F.col("u").alias("w"), F.least("u", "m").alias("m"))
    return low if count <= MOST_BROADCAST_LINKS else low.hint("merge")


def _large_star(links: DataFrame, count: int) -> DataFrame:
    both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    joined = both.join(_smallest(both, count), F.col("u") == F.col("w"))
    return (joined.where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(links: DataFrame, count: int) -> DataFrame:
    down = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    low = _smallest(down, count)
    pointed = (down.join(low, F.col("u") == F.col("w"))
               .select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v")))
    return pointed.where(F.col("u") != F.col("v")).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))"),
                           F.sum(F.col("v").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) of every linked node; the component is its smallest node.

    ``links`` has two bigint columns, one link a row, in any direction and
    repeated or not.  Nodes without links to others get no row.  An empty
    table of links gives an empty result.
    """
    first, second = links.columns
    table = StagedTable(links.select(F.col(first).alias("u"), F.col(second).alias("v"))
                        .where(F.col("u") != F.col("v")).distinct(), "links")
    state = _state(table.rows)
    while state[0]:
        larger = StagedTable(_large_star(table.rows, state[0]), "links")
        table.delete()
        table = StagedTable(_small_star(larger.rows, state[0]), "links")
        larger.delete()
        before, state = state, _state(table.rows)
        if state == before:
            break
    return table.rows.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        table.rows.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
