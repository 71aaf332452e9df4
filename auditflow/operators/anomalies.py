"""Hours with far more failed logins than their hour of the week usually has."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditflow.functions.time import seconds_between
from auditflow.operators.requests import failed_logins

DEFAULT_FACTOR = 6.0
WEEK_HOURS = 168
_MONDAY = "TIMESTAMP_NTZ'1970-01-05 00:00:00'"


def failure_rate_anomalies(requests: DataFrame, factor: float = DEFAULT_FACTOR) -> DataFrame:
    """Hours whose failures exceed the median of their hour of the week by far.

    Columns: hour, failures, baseline (the median over all weeks with any
    failure) and deviation (the median distance from it).  An hour is reported
    above ``baseline + factor * deviation``, with a deviation of one at least.
    Medians ignore the surges themselves, so an attack doesn't hide the next
    one, and daily peaks are part of the baseline.

    After the count per hour the rows are as many as hours in the log.
    """
    hour = F.floor(seconds_between(_MONDAY, "ts") / 3600)
    counts = failed_logins(requests).groupBy(hour.alias("number")).agg(
        F.count(F.lit(1)).alias("failures"))
    week = F.floor(F.col("number") / WEEK_HOURS)
    # Every hour of a used week counts, also without failures.
    hours = counts.select(week.alias("week")).distinct().select(F.explode(F.sequence(
        F.col("week") * WEEK_HOURS, F.col("week") * WEEK_HOURS + WEEK_HOURS - 1)).alias("number"))
    every = hours.join(counts, "number", "left").select(
        "number", F.pmod("number", F.lit(WEEK_HOURS)).alias("slot"),
        F.coalesce("failures", F.lit(0)).alias("failures"))
    baselines = every.groupBy("slot").agg(F.median("failures").alias("baseline"))
    apart = every.join(baselines, "slot")
    deviations = apart.groupBy("slot").agg(
        F.median(F.abs(F.col("failures") - F.col("baseline"))).alias("deviation"))
    return (apart.join(deviations, "slot")
            .where(F.col("failures") > F.col("baseline") + factor * F.greatest("deviation", F.lit(1.0)))
            .select((F.expr(_MONDAY) + F.make_dt_interval(hours=F.col("number").cast("int"))).alias("hour"),
                    "failures", "baseline", "deviation"))
