"""Gaps in ordered measurement series, found without one task per station.

Times are compared within each station and day first. What is left are the first and last time of each day
with data, a few rows per station, and only these are compared across days. So a station that holds a large
share of all rows is spread over as many tasks as it has days.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .series import SeriesTable, spread


def _later_than(start: Column, end: Column, longest: timedelta) -> Column:
    return end - start > F.lit(longest)


def series_gaps(st: SeriesTable, longest: timedelta, resources=None) -> DataFrame:
    """One row ``(key, resource, last_ts, next_ts)`` per pause of more than ``longest`` between two points of a series.

    ``key`` is the wide table's own key. A row is a point of every resource it has a value for. Repeated
    rows and the order of arrival change nothing, and a series with fewer than two times gives no row.
    """
    resources = st.pick(resources)
    time, day = F.col("ts"), ["key", "day"]
    has = [f"has{i}" for i in range(len(resources))]
    rows = st.table.select(
        F.col(st.key).alias("key"), F.col(st.time).alias("ts"), F.to_date(F.col(st.time)).alias("day"),
        *(F.col(r).isNotNull().alias(h) for r, h in zip(resources, has)),
    )
    # Everything up to the edges of the days needs this one shuffle.
    times = spread(rows.where(F.greatest(*has) if len(has) > 1 else F.col(has[0])), *day).groupBy(*day, "ts").agg(
        *(F.max(h).alias(h) for h in has)
    )
    before = Window.partitionBy(*day).orderBy("ts").rowsBetween(Window.unboundedPreceding, -1)
    lags = times.select("*", *(F.last(F.when(F.col(h), time), ignorenulls=True).over(before).alias(f"last{i}") for i, h in enumerate(has)))
    within = lags.select("key", F.inline(F.array(*[
        F.struct(F.lit(r).alias("resource"), F.when(F.col(h), F.col(f"last{i}")).alias("last_ts"), time.alias("next_ts"))
        for i, (r, h) in enumerate(zip(resources, has))
    ])))
    edges = times.groupBy(*day).agg(*(f(F.when(F.col(h), time)).alias(f"{n}{i}") for i, h in enumerate(has) for n, f in (("first", F.min), ("last", F.max))))
    days = edges.select(*day, F.inline(F.array(*[
        F.struct(F.lit(r).alias("resource"), F.col(f"first{i}").alias("first_ts"), F.col(f"last{i}").alias("end_ts")) for i, r in enumerate(resources)
    ]))).where("first_ts IS NOT NULL")
    between = days.select("key", "resource", F.lag("end_ts").over(Window.partitionBy("key", "resource").orderBy("day")).alias("last_ts"), F.col("first_ts").alias("next_ts"))
    return within.union(between).where(_later_than(F.col("last_ts"), F.col("next_ts"), longest))
