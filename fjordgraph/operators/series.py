"""Measurement series that stay in their wide table.

A :class:`SeriesTable` presents each measure column of a wide table as a named
resource. A series is identified by ``(resource, id)`` with
``id = key + '_sensor_' + resource``. Nothing is copied into the graph: the
long view, the data-point triples and the statistics are all lazy plans over
the wide table, so filters and column pruning reach its scan.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..vocabulary import SENSOR_INFIX, Namespace
from .templates import union_all


ROWS_PER_TASK = 200_000


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` dealt out by ``keys`` to so many tasks that each gets about ``ROWS_PER_TASK``, however well they compress.

    The rows are counted first, so give them as stored.
    """
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(rows.count() / ROWS_PER_TASK))
    return rows.repartition(tasks, *keys)


def salted(small: DataFrame, big: DataFrame, key: str, salt_from: list[str], salt: int) -> tuple[DataFrame, DataFrame]:
    """Both sides of a join on ``key`` with a ``_salt`` that splits the hot keys of ``big``; unchanged if it has none.

    A key is hot if it has more than one of ``salt`` even shares of the rows. Only its rows get a salt, from a hash of
    ``salt_from`` columns, and only its rows of ``small`` are repeated, twice per even share. So few rows are added,
    however many keys there are.
    """
    rows = big.count()
    counts = big.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    hot = {k: 2 * math.ceil(n * salt / rows) for k, n in counts.where(F.col("rows") * salt > rows).collect()}
    if not hot:
        return small, big
    ways = F.create_map(*(F.lit(x) for pair in hot.items() for x in pair))[F.col(key)]
    is_hot = F.col(key).isin(*hot)
    last = F.when(is_hot, ways - 1).otherwise(0)
    return (
        small.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), last.cast("long")))),
        big.withColumn("_salt", F.when(is_hot, F.pmod(F.xxhash64(*salt_from), ways)).otherwise(0)),
    )


def salted_join(small: DataFrame, big: DataFrame, key: str, salt_from: list[str], salt: int | None = None, how: str = "inner") -> DataFrame:
    """Join on ``key`` that splits each hot key's rows of ``big`` over several tasks; see :func:`salted`.

    The keys of ``big`` are counted first, so give it as stored rows, not as the result of long work. ``salt`` is
    the number of tasks, by default all shuffle partitions. ``how`` is ``inner``, or ``right`` to keep every row of ``big``.

    Both sides are dealt out by key. ``small`` has rows for every station, which Spark takes for far smaller than
    they are and would gather on the driver to broadcast them.
    """
    salt = salt or int(small.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if salt > 1:
        small, big = salted(small, big, key, salt_from, salt)
    return small.hint("merge").join(big, [c for c in (key, "_salt") if c in small.columns], how).drop("_salt")


def key_from_series_id(series_id: Column, suffix: str) -> Column:
    """The native key inside a series id ending in ``suffix``, or null if it does not end so."""
    return F.when(
        series_id.endswith(F.lit(suffix)),
        series_id.substr(F.lit(1), F.length(series_id) - F.lit(len(suffix))),
    )


@dataclass(frozen=True)
class SeriesTable:
    table: DataFrame
    resources: tuple[str, ...]
    key: str = "station_id"
    time: str = "timestamp"
    infix: str = SENSOR_INFIX

    def __post_init__(self):
        missing = [r for r in self.resources if r not in self.table.columns]
        if missing:
            raise ValueError(f"no measure column for resources {missing}")

    def suffix(self, resource: str) -> str:
        return self.infix + resource

    def series_suffix(self, resource_column: str) -> Column:
        return F.concat(F.lit(self.infix), F.col(resource_column))

    def series_id(self, resource: str) -> Column:
        return F.concat(F.col(self.key), F.lit(self.suffix(resource)))

    def key_of(self, series_id: Column, resource: str) -> Column:
        """The native key inside a series id of ``resource``, or null if it is not one."""
        return key_from_series_id(series_id, self.suffix(resource))

    def pick(self, resources) -> tuple[str, ...]:
        if resources is None:
            return self.resources
        unknown = [r for r in resources if r not in self.resources]
        if unknown:
            raise ValueError(f"unknown resources {unknown}")
        return tuple(resources)


def zone_less(t: datetime) -> Column:
    """A ``timestamp_ntz`` literal with the same wall-clock fields as ``t``.

    Built from text, so neither the Python process's zone nor the session's
    zone shifts it.
    """
    if t.tzinfo is not None:
        raise ValueError("bounds are zone-less times; pass a naive datetime in UTC")
    return F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")


@dataclass(frozen=True)
class Bounds:
    """Source-side limits on series rows: ``t1 <= time < t2`` and ``lo <= value <= hi``."""

    t1: datetime | None = None
    t2: datetime | None = None
    lo: float | None = None
    hi: float | None = None

    def time_condition(self, ts: Column) -> Column | None:
        cond = None
        if self.t1 is not None:
            cond = ts >= zone_less(self.t1)
        if self.t2 is not None:
            upper = ts < zone_less(self.t2)
            cond = upper if cond is None else cond & upper
        return cond

    def value_condition(self, value: Column) -> Column:
        cond = value.isNotNull()
        if self.lo is not None:
            cond = cond & (value >= F.lit(float(self.lo)))
        if self.hi is not None:
            cond = cond & (value <= F.lit(float(self.hi)))
        return cond


def _bounded(st: SeriesTable, resources: tuple[str, ...], bounds: Bounds | None) -> DataFrame:
    """Rows of the wide table inside the time bounds, and, for one resource, the value bounds.

    Plain comparisons on stored columns reach the Parquet scan as pushed filters.
    """
    df = st.table
    bounds = bounds or Bounds()
    tcond = bounds.time_condition(F.col(st.time))
    if tcond is not None:
        df = df.where(tcond)
    if len(resources) == 1:
        df = df.where(bounds.value_condition(F.col(resources[0])))
    return df


def resource_view(st: SeriesTable, resource: str) -> DataFrame:
    """One measure column as ``(timestamp, value, id)``, null values included."""
    return st.table.select(
        F.col(st.time).alias("timestamp"),
        F.col(resource).alias("value"),
        st.series_id(resource).alias("id"),
    )


def resource_union(
    st: SeriesTable, resources=None, bounds: Bounds | None = None, single_scan: bool = False
) -> DataFrame:
    """All resources as one long table ``(resource, id, timestamp, value)``; a null value is no point.

    By default a union of per-column projections, not ``unpivot``, so a later
    filter on ``resource`` prunes whole branches and their columns. With
    ``single_scan`` each row is read once and fans out to its resources with
    ``inline``, which reads the key and time columns once instead of once per
    resource; use it when the whole long table is wanted.
    """
    resources = st.pick(resources)
    bounds = bounds or Bounds()
    base = _bounded(st, resources, bounds)
    if single_scan and len(resources) > 1:
        fan = F.array(
            *[
                F.struct(
                    F.lit(r).alias("resource"),
                    F.lit(st.suffix(r)).alias("suffix"),
                    F.col(r).cast("double").alias("value"),
                    bounds.value_condition(F.col(r)).alias("ok"),
                )
                for r in resources
            ]
        )
        return (
            base.select(F.col(st.key).alias("_key"), F.col(st.time).alias("timestamp"), F.inline(fan))
            .where(F.col("ok"))
            .select("resource", F.concat(F.col("_key"), F.col("suffix")).alias("id"), "timestamp", "value")
        )
    return union_all(
        [
            base.where(bounds.value_condition(F.col(r))).select(
                F.lit(r).alias("resource"),
                st.series_id(r).alias("id"),
                F.col(st.time).alias("timestamp"),
                F.col(r).cast("double").alias("value"),
            )
            for r in resources
        ]
    )


def series_partials(
    st: SeriesTable, resources=None, bounds: Bounds | None = None, with_times: bool = True
) -> DataFrame:
    """Per series: ``points, total, min_value, max_value`` and, ``with_times``, ``first_ts, last_ts``.

    One scan and one aggregation by the native key for all resources together;
    the partial aggregate runs before the shuffle, so a hot key sends one row
    per task. The series id is minted on the aggregated rows only. Without
    times the time column is not read unless a time bound needs it.
    """
    resources = st.pick(resources)
    bounds = bounds or Bounds()
    base = _bounded(st, resources, bounds)
    ts = F.col(st.time)
    aggs = []
    for i, r in enumerate(resources):
        ok = bounds.value_condition(F.col(r))
        v = F.when(ok, F.col(r).cast("double"))
        t = F.when(ok, ts)
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.sum(v).alias(f"s{i}"),
            F.min(v).alias(f"lo{i}"),
            F.max(v).alias(f"hi{i}"),
        ]
        if with_times:
            aggs += [F.min(t).alias(f"t0{i}"), F.max(t).alias(f"t1{i}")]
    per_key = base.groupBy(st.key).agg(*aggs)
    def fields(i: int, r: str) -> list:
        out = [
            F.lit(r).alias("resource"),
            F.concat(F.col(st.key), F.lit(st.suffix(r))).alias("id"),
            F.col(f"n{i}").alias("points"),
            F.col(f"s{i}").alias("total"),
            F.col(f"lo{i}").alias("min_value"),
            F.col(f"hi{i}").alias("max_value"),
        ]
        if with_times:
            out += [F.col(f"t0{i}").alias("first_ts"), F.col(f"t1{i}").alias("last_ts")]
        return out

    rows = F.array(*[F.struct(*fields(i, r)) for i, r in enumerate(resources)])
    return per_key.select(F.inline(rows)).where(F.col("points") > 0)


def series_stats(
    bindings: DataFrame,
    st: SeriesTable,
    by: list[str],
    resources=None,
    bounds: Bounds | None = None,
    id_col: str = "external_id",
    resource_col: str = "resource",
    distinct_counts: dict[str, str] | None = None,
) -> DataFrame:
    """Statistics of the series that ``bindings`` reach, grouped by graph variables ``by``.

    Series are aggregated first, then joined to the bindings, then combined:
    ``avg = sum(total) / sum(points)``, never a mean of means. A series reached
    by two bindings counts twice, as in a join of bindings and points.
    """
    partials = series_partials(st, resources, bounds, with_times=False).withColumnsRenamed(
        {"resource": "_series_resource", "id": "_series_id"}
    )
    joined = bindings.join(
        partials,
        (F.col(resource_col) == F.col("_series_resource")) & (F.col(id_col) == F.col("_series_id")),
        "inner",
    )
    extra = [F.count_distinct(c).alias(a) for a, c in (distinct_counts or {}).items()]
    return joined.groupBy(*by).agg(
        F.sum("points").alias("points"),
        (F.sum("total") / F.sum("points")).alias("avg_value"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        *extra,
    )


def _value_of(resource: Column, resources: tuple[str, ...], bounds: Bounds) -> Column:
    """The row's value in the column that ``resource`` names; null if it lies outside the bounds."""
    value = F.lit(None).cast("double")
    for r in resources:
        value = F.when((resource == F.lit(r)) & bounds.value_condition(F.col(r)), F.col(r).cast("double")).otherwise(value)
    return value


def attach_series(
    bindings: DataFrame,
    st: SeriesTable,
    resources=None,
    bounds: Bounds | None = None,
    id_col: str = "external_id",
    resource_col: str = "resource",
    salt: int | None = None,
    row_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Join each binding to the points of its series: the bindings' columns plus ``timestamp, value``.

    The wide table is read and joined once, whatever the number of resources: the bindings of a key meet its
    rows together, and each joined row then fans out to the values it has. The join runs on the wide table's
    own key, recovered from the series id, so no id is computed per measurement row, and it is salted so that
    a station with a large share of all rows is split over ``salt`` tasks. ``row_columns`` of the wide table
    are kept.
    """
    resources = st.pick(resources)
    bounds = bounds or Bounds()
    key = F.lit(None).cast("string")
    for r in resources:
        key = F.when(F.col(resource_col) == F.lit(r), st.key_of(F.col(id_col), r)).otherwise(key)
    known = bindings.select(key.alias("_series_key"), F.struct(F.col(resource_col).alias("resource"), F.struct(*bindings.columns).alias("binding")).alias("_b"))
    per_key = known.where(F.col("_series_key").isNotNull()).groupBy("_series_key").agg(F.collect_list("_b").alias("_bindings"))
    rows = _bounded(st, resources, bounds).select(
        F.col(st.key).alias("_series_key"), F.col(st.time).alias("timestamp"), *resources, *row_columns
    )
    joined = salted_join(per_key, rows, "_series_key", ["timestamp"], salt).withColumn("_b", F.explode("_bindings"))
    valued = joined.withColumn("value", _value_of(F.col("_b.resource"), resources, bounds))
    return valued.where(F.col("value").isNotNull()).select("_b.binding.*", "timestamp", "value", *row_columns)


def data_point_triples(
    links: DataFrame,
    st: SeriesTable,
    row_key: Column,
    ns: Namespace | None = None,
    resources=None,
    salt: int | None = None,
) -> DataFrame:
    """Each point of a linked series as three triples, without storing them.

    ``series hasDataPoint P``, ``P hasValue value`` and ``P hasTimestamp time``,
    where ``P`` is a blank node minted from ``row_key`` (a per-row identity of
    the wide table, such as its file and row position) and the resource, so
    that repeated rows still get distinct points.
    """
    ns = ns or Namespace()
    table = SeriesTable(st.table.withColumn("_row_key", row_key), st.resources, st.key, st.time, st.infix)
    attached = attach_series(links.select("series", "external_id", "resource"), table, resources, salt=salt, row_columns=("_row_key",))
    points = attached.select(
        F.col("series").alias("_series"), F.col("timestamp").alias("_ts"), F.col("value").alias("_value"),
        F.concat(F.lit("_:dp"), F.md5(F.concat_ws("|", "resource", "_row_key"))).alias("_point"),
    )
    null_s, null_d, null_t = (F.lit(None).cast(t) for t in ("string", "double", "timestamp_ntz"))
    triples = F.array(
        F.struct(F.col("_series").alias("s"), F.lit(ns.has_data_point).alias("p"), F.lit("blank").alias("o_type"),
                 F.col("_point").alias("o_str"), null_d.alias("o_double"), null_t.alias("o_ts")),
        F.struct(F.col("_point").alias("s"), F.lit(ns.has_value).alias("p"), F.lit("double").alias("o_type"),
                 null_s.alias("o_str"), F.col("_value").alias("o_double"), null_t.alias("o_ts")),
        F.struct(F.col("_point").alias("s"), F.lit(ns.has_timestamp).alias("p"), F.lit("dateTime").alias("o_type"),
                 null_s.alias("o_str"), null_d.alias("o_double"), F.col("_ts").alias("o_ts")),
    )
    return points.select(F.inline(triples))
