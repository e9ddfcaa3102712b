"""Forecast documents landed as JSON text, checked and flattened on the executors.

Each payload is parsed once into a VARIANT and its steps are cast once to typed
structs, in which the blocks stay VARIANT: only that tells a missing key from a
JSON null, so the structural checks below are exact. One broken step rejects its
whole document. Accepted documents are exploded into one row per step with its
position.

A document is rejected, with the first reason that applies, when:

* ``null``: the payload is null;
* ``not_json``: it is not one JSON object (empty text included), or an object repeats a key, since
  its values contradict each other then;
* ``no_timeseries``: there is no array at ``properties.timeseries``;
* ``bad_step``: a step lacks ``time``, ``data``, ``data.instant`` or its
  ``details``, or has a ``next_1_hours``/``next_6_hours`` value that is not an
  object with ``details``;
* ``bad_time``: a step's time is not ``yyyy-MM-ddTHH:mm:ssZ``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.rounding import round_half_even_exact

TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-5][0-9]Z\z"
STEP_TYPE = (
    "struct<time: variant, data: struct<instant: struct<details: struct<air_temperature: double, wind_speed: double>>, "
    "next_1_hours: variant, next_6_hours: variant>>"
)
AMOUNT_TYPE = "struct<precipitation_amount: double>"
BLOCKS = ("next_1_hours", "next_6_hours")
REASONS = ("null", "not_json", "no_timeseries", "bad_step", "bad_time")


def _get(v: Column, path: str, target: str) -> Column:
    return F.try_variant_get(v, path, target)


def _is_object(v: Column) -> Column:
    """The value is a JSON object; a cast to a one-field struct reads only that field."""
    return _get(v, "$", "struct<probe: variant>").isNotNull()


def step_time(time: Column) -> Column:
    """A step's time as ``timestamp_ntz`` (zone-less UTC), null if not ``yyyy-MM-ddTHH:mm:ssZ``."""
    text = _get(time, "$", "string")
    ts = F.try_make_timestamp_ntz(
        text.substr(1, 4).cast("int"),
        text.substr(6, 2).cast("int"),
        text.substr(9, 2).cast("int"),
        text.substr(12, 2).cast("int"),
        text.substr(15, 2).cast("int"),
        text.substr(18, 2).cast("decimal(10,6)"),
    )
    return F.when(text.rlike(TIME_PATTERN), ts)


def decoded_step(step: Column) -> Column:
    """The typed fields of a step, and whether it ``lacks`` something that every step has.

    Precipitation is the 1-hour amount if the step has a 1-hour block, else a sixth of the 6-hour amount.
    That depends on the block, not on the amount: a 1-hour block with no amount gives null.
    """
    details = step["data"]["instant"]["details"]
    blocks = [step["data"][b] for b in BLOCKS]
    amounts = [_get(b, "$.details", AMOUNT_TYPE) for b in blocks]
    lacks = F.coalesce(F.is_variant_null(step["time"]), F.lit(True)) | details.isNull()
    for block, amount in zip(blocks, amounts):
        lacks = lacks | (block.isNotNull() & amount.isNull())
    hour, six = (a["precipitation_amount"] for a in amounts)
    rain = F.when(blocks[0].isNotNull(), hour).when(six.isNotNull(), round_half_even_exact(six / F.lit(6.0), 1))
    return F.struct(
        lacks.alias("lacks"), step_time(step["time"]).alias("timestamp"), details["air_temperature"].alias("temperature"),
        details["wind_speed"].alias("wind_speed"), rain.alias("precipitation"), blocks[0].isNotNull().alias("has_1h"), blocks[1].isNotNull().alias("has_6h"),
    )


def _parse_one(text: Column) -> Column:
    """The text's single JSON value as VARIANT; null if it is not exactly one.

    The parser stops after a first value and ignores what follows. Inside an array that ends with a
    marker, other text after the value breaks the array, adds an element or moves the marker. The marker
    is the text's own digest, so the text can't hold it.
    """
    marker = F.md5(text)
    wrapped = F.try_parse_json(F.concat(F.lit("[["), text, F.lit('],"'), marker, F.lit('"]')))
    alone = (_get(wrapped, "$[1]", "string") == marker) & _get(wrapped, "$[0][1]", "variant").isNull()
    return F.when(alone, _get(wrapped, "$[0][0]", "variant"))


def _computed_once(df: DataFrame, value: Column, name: str) -> DataFrame:
    """Add column ``name`` computed by a one-row generator.

    A filter on a generator's output cannot be pushed below it, so the
    optimizer never copies ``value`` into a pushed-down filter and it is
    computed once per row. Used for the parse and the checks, the expensive
    steps of ingest.
    """
    return df.select("*", F.inline(F.array(F.struct(value.alias(name)))))


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Replace ``payload`` by ``steps`` (decoded) and ``reason`` (null for accepted documents).

    Each payload is parsed and each step decoded once; checks and fields read the decoded values.
    """
    parsed = _computed_once(payloads, _parse_one(F.col("payload")), "_doc")
    d = F.col("_doc")
    read = F.transform(_get(d, "$.properties.timeseries", f"array<{STEP_TYPE}>"), decoded_step)
    parsed = _computed_once(parsed, read, "steps")
    s = F.col("steps")
    reason = (
        F.when(F.col("payload").isNull(), F.lit("null"))
        .when(d.isNull() | ~_is_object(d), F.lit("not_json"))
        .when(s.isNull(), F.lit("no_timeseries"))
        .when(F.exists(s, lambda x: x["lacks"]), F.lit("bad_step"))
        .when(F.exists(s, lambda x: x["timestamp"].isNull()), F.lit("bad_time"))
    )
    return _computed_once(parsed, reason, "reason").drop("_doc", "payload")


def quarantined(parsed: DataFrame) -> DataFrame:
    """Rejected documents: ``station_id, fetched_at, reason``."""
    return parsed.where(F.col("reason").isNotNull()).select("station_id", "fetched_at", "reason")


STEP_COLUMNS = ("timestamp", "temperature", "wind_speed", "precipitation", "has_1h", "has_6h")


def forecast_steps(parsed: DataFrame) -> DataFrame:
    """One row per step of each accepted document, steps without temperature included."""
    accepted = parsed.where(F.col("reason").isNull())
    exploded = accepted.select("station_id", "fetched_at", F.posexplode("steps").alias("step", "_s"))
    return exploded.select("station_id", "fetched_at", F.col("step").cast("int").alias("step"), *(F.col(f"_s.{c}").alias(c) for c in STEP_COLUMNS))


MEASUREMENT_COLUMNS = ("station_id", "timestamp", "temperature", "wind_speed", "precipitation")


def measurement_rows(steps: DataFrame) -> DataFrame:
    """Steps with a temperature, as rows of the wide measurement table."""
    return steps.where(F.col("temperature").isNotNull()).select(*MEASUREMENT_COLUMNS)


def ingest_outcomes(parsed: DataFrame, *more: str) -> DataFrame:
    """Measurement rows and rejected documents in one table, told apart by ``rejected``.

    A measurement row has ``fetched_at`` and the measurement columns, a rejected document ``station_id``,
    ``fetched_at`` and ``reason``; both keep the columns ``more``. Other columns are null.
    """
    kept = F.filter("steps", lambda s: s["temperature"].isNotNull())
    # A rejected document is one row with an empty step.
    steps = F.when(F.col("reason").isNull(), kept).otherwise(F.array(F.lit(None).cast(dict(parsed.dtypes)["steps"].removeprefix("array<").removesuffix(">"))))
    rows = parsed.select("station_id", "fetched_at", "reason", *more, F.explode(steps).alias("_s"))
    values = [F.col(f"_s.{c}").alias(c) for c in MEASUREMENT_COLUMNS[1:]]
    return rows.select("station_id", *values, "fetched_at", "reason", *more, F.col("reason").isNotNull().alias("rejected"))


def newest_rows(rows: DataFrame) -> DataFrame:
    """One row per ``(station_id, timestamp)``: the one from the newest fetch.

    ``max`` of a struct led by ``fetched_at`` is an ordinary aggregate with a
    map-side partial step, so a hot station costs no single large task; copies
    of one document are equal and collapse.
    """
    best = F.max(F.struct("fetched_at", "temperature", "wind_speed", "precipitation")).alias("b")
    return rows.groupBy("station_id", "timestamp").agg(best).select(
        "station_id",
        "timestamp",
        F.col("b.temperature").alias("temperature"),
        F.col("b.wind_speed").alias("wind_speed"),
        F.col("b.precipitation").alias("precipitation"),
        F.col("b.fetched_at").alias("fetched_at"),
    )


LATEST_COLUMNS = MEASUREMENT_COLUMNS + ("fetched_at",)


def merge_newest(existing: DataFrame, incoming: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert ``incoming`` newest rows into ``existing`` keyed by station and time.

    Returns ``(merged, changes)``; ``changes`` holds the incoming rows that win,
    so an empty ``changes`` means the table would not change. An older fetch
    never replaces a newer one, whatever order they arrive in.
    """
    inc = newest_rows(incoming.select(*LATEST_COLUMNS))
    key = ["station_id", "timestamp"]
    rank = F.struct("fetched_at", "temperature", "wind_speed", "precipitation")
    old = existing.select(*key, rank.alias("_old"))
    changes = (
        inc.join(old, key, "left")
        .where(F.col("_old").isNull() | (F.struct("fetched_at", "temperature", "wind_speed", "precipitation") > F.col("_old")))
        .select(*LATEST_COLUMNS)
    )
    merged = newest_rows(existing.select(*LATEST_COLUMNS).unionByName(inc))
    return merged, changes


SENTINEL = -99.9
HOUR = 3600


def hours_between(start: Column, end: Column) -> Column:
    """Whole hours from ``start`` to ``end`` (zone-less), rounded down, so negative before ``start``."""
    seconds = (end - start).cast("interval second").cast("decimal(20,6)")
    return F.floor(seconds / HOUR).cast("long")


def measured_temperatures(measurements: DataFrame, sentinel: float = SENTINEL) -> DataFrame:
    """The distinct ``(station_id, timestamp, measured)`` with a real value."""
    value = F.col("temperature")
    real = value.isNotNull() & (value != sentinel) & (F.abs(value) < float("inf"))
    return measurements.where(real).select("station_id", "timestamp", value.alias("measured")).distinct()


def temperature_forecasts(steps: DataFrame) -> DataFrame:
    """``(station_id, fetched_at, timestamp, temperature)`` of each step with a temperature; a document landed twice counts once."""
    columns = ["station_id", "fetched_at", "step", "timestamp", "temperature"]
    return steps.where(F.col("temperature").isNotNull()).select(*columns).distinct().drop("step")


def forecast_errors(forecasts: DataFrame, measured: DataFrame) -> DataFrame:
    """Per ``lead_hours``: how many forecasts met a measured value, and how far they were from it.

    Both sides are joined on station and time, so a station with many rows is spread by its times.
    """
    error = F.col("temperature") - F.col("measured")
    pairs = forecasts.join(measured, ["station_id", "timestamp"]).select(
        hours_between(F.col("fetched_at"), F.col("timestamp")).alias("lead_hours"), error.alias("error")
    )
    return pairs.groupBy("lead_hours").agg(
        F.count(F.lit(1)).alias("pairs"), F.avg(F.abs("error")).alias("mae"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"), F.count_if(F.col("error") > 0).alias("too_warm"),
    )
