"""Forecast checks and flattening: hand-made steps and a plain-Python reading of every landed document."""

import json
import re
from datetime import datetime
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fjordgraph.operators.forecasts import forecast_steps, measurement_rows, merge_newest, newest_rows, parse_payloads
from fjordgraph.plans import ingest
from fjordgraph.sources.tables import FORECAST_PAYLOADS_SCHEMA
from fjordgraph.streaming.ingest import start_ingest_stream, start_upsert_stream

from .conftest import assert_same_bag


def _step(time, temp=1.0, one=None, six=None, wind=2.0):
    data = {"instant": {"details": {"wind_speed": wind}}}
    if temp is not None:
        data["instant"]["details"]["air_temperature"] = temp
    if one is not None:
        data["next_1_hours"] = one
    if six is not None:
        data["next_6_hours"] = six
    return {"time": time, "data": data}


def _doc(steps):
    return json.dumps({"type": "Feature", "properties": {"meta": {}, "timeseries": steps}})


def _amount(x):
    return {"summary": {"symbol_code": "rain"}, "details": {"precipitation_amount": x}}


NOW = datetime(2026, 3, 1, 0, 0, 0)


def _frame(spark, payloads):
    rows = [("S1", datetime(2026, 3, 1, 0, i), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, FORECAST_PAYLOADS_SCHEMA)


def test_precipitation_falls_back_on_the_block_and_rounds_half_even(spark):
    # invented forecast steps, one per precipitation rule
    steps = [
        _step("2026-03-01T00:00:00Z", one=_amount(0.4), six=_amount(6.0)),
        _step("2026-03-01T01:00:00Z", one={"details": {}}, six=_amount(6.0)),
        _step("2026-03-01T02:00:00Z", six=_amount(0.9)),
        _step("2026-03-01T03:00:00Z", six=_amount(2.7)),
        _step("2026-03-01T04:00:00Z"),
        _step("2026-03-01T05:00:00Z", temp=0.0, one=_amount(0.0)),
        _step("2026-03-01T06:00:00Z", temp=None, one=_amount(0.4)),
    ]
    rows = forecast_steps(parse_payloads(_frame(spark, [_doc(steps)]))).orderBy("step").collect()
    assert [r.precipitation for r in rows] == [0.4, None, 0.1, 0.5, None, 0.0, 0.4]
    assert [r.has_1h for r in rows] == [True, True, False, False, False, True, True]
    kept = measurement_rows(forecast_steps(parse_payloads(_frame(spark, [_doc(steps)])))).collect()
    assert len(kept) == 6
    assert rows[0].timestamp == datetime(2026, 3, 1, 0, 0, 0)


def test_rejection_reasons_in_order(spark):
    # invented broken documents, one per reason
    good = _step("2026-03-01T00:00:00Z")
    payloads = [
        None,
        "",
        '{"properties": {"timeseries": [',
        "[1, 2]",
        '{"properties": {}} trailing',
        _doc([good]) + _doc([good]),
        _doc([good]) + "\n" + _doc([good]),
        _doc([good]) + ", " + _doc([good]),
        _doc([good]) + " junk }",
        _doc([good]) + "] }",
        '{"a": 1, "a": 2}',
        json.dumps({"properties": {"timeseries_v1": [good]}}),
        json.dumps({"properties": {"timeseries": {"a": 1}}}),
        _doc([good, {"time": "2026-03-01T01:00:00Z", "data": {}}]),
        _doc([good, _step("2026-03-01T01:00:00Z", one={"summary": {}})]),
        _doc([good, _step("2026-03-01T01:00:00Z", one=None) | {"data": {"instant": {"details": {}}, "next_6_hours": None}}]),
        _doc([_step("2026-03-01 01:00:00"), {"data": {}}]),
        _doc([good, _step("2026-03-01 01:00:00")]),
        _doc([good, _step("2026-02-30T01:00:00Z")]),
        _doc([good, _step("2026-03-01T01:00:00Z\n")]),
        _doc([good, _step("2026-03-01T01:00:60Z")]),
        f" \n{_doc([good])}\n ",
        _doc([good]),
        _doc([]),
    ]
    got = [r.reason for r in parse_payloads(_frame(spark, payloads)).orderBy("fetched_at").collect()]
    assert got == [
        "null", *["not_json"] * 10, "no_timeseries", "no_timeseries",
        "bad_step", "bad_step", "bad_step", "bad_step", *["bad_time"] * 4, None, None, None,
    ]


# A plain-Python reading of the rules, used as a brute-force check.
_TIME = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z")


def _python_reason_and_rows(payload):
    if payload is None:
        return "null", []
    try:
        doc = json.loads(payload)
    except ValueError:
        return "not_json", []
    if not isinstance(doc, dict):
        return "not_json", []
    props = doc.get("properties")
    steps = props.get("timeseries") if isinstance(props, dict) else None
    if not isinstance(steps, list):
        return "no_timeseries", []

    def bad_step(s):
        if not isinstance(s, dict) or s.get("time") is None:
            return True
        data = s.get("data")
        if not isinstance(data, dict) or not isinstance(data.get("instant"), dict):
            return True
        if not isinstance(data["instant"].get("details"), dict):
            return True
        for b in ("next_1_hours", "next_6_hours"):
            if b in data and not (isinstance(data[b], dict) and isinstance(data[b].get("details"), dict)):
                return True
        return False

    def parse_time(t):
        if not isinstance(t, str) or not _TIME.fullmatch(t):
            return None
        try:
            return datetime.strptime(t, "%Y-%m-%dT%H:%M:%SZ")
        except ValueError:
            return None

    if any(bad_step(s) for s in steps):
        return "bad_step", []
    if any(parse_time(s["time"]) is None for s in steps):
        return "bad_time", []
    found = [(parse_time(s["time"]), s["data"]["instant"]["details"]) for s in steps]
    return None, [(at, float(d["air_temperature"]), d.get("wind_speed")) for at, d in found if d.get("air_temperature") is not None]


@pytest.mark.parametrize("six_hours", [0.0, 0.3, 0.9, 1.5, 2.1, 2.7, 3.3, 3.9, 12.3, 59.7])
def test_six_hour_amounts_are_shared_out_and_rounded_exactly(spark, six_hours):
    step = _step("2026-03-01T00:00:00Z", six=_amount(six_hours))
    row = forecast_steps(parse_payloads(_frame(spark, [_doc([step])]))).first()
    assert row.precipitation == float(Decimal(six_hours / 6).quantize(Decimal("0.1"), ROUND_HALF_EVEN))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_ingest_matches_a_plain_python_reading(spark, sf001, which, request):
    base = sf001 if which == "sf0.01" else request.getfixturevalue("odd_dir")
    landed = spark.read.parquet(f"{base}/forecast_payloads.parquet").collect()
    exp_rows, exp_bad = [], []
    for r in landed:
        reason, rows = _python_reason_and_rows(r.payload)
        if reason:
            exp_bad.append((r.station_id, r.fetched_at, reason))
        exp_rows += [(r.station_id,) + row for row in rows]
    got_rows = [tuple(r) for r in ingest.ingest_forecasts(spark, base).drop("precipitation").collect()]
    got_bad = [tuple(r) for r in ingest.quarantine_forecast_documents(spark, base).collect()]
    assert_same_bag(got_bad, exp_bad)
    assert_same_bag(got_rows, exp_rows)


def test_steps_with_temperature_are_the_ingested_rows(spark, sf001):
    steps = ingest.forecast_steps(spark, sf001)
    cut = steps.where(F.col("temperature").isNotNull()).select(
        "station_id", "timestamp", "temperature", "wind_speed", "precipitation"
    )
    assert_same_bag([tuple(r) for r in cut.collect()], [tuple(r) for r in ingest.ingest_forecasts(spark, sf001).collect()])


def test_newest_fetch_wins_whatever_the_arrival_order(spark):
    cols = "station_id string, timestamp timestamp_ntz, temperature double, wind_speed double, precipitation double, fetched_at timestamp_ntz"
    t, old, new = datetime(2026, 3, 2), datetime(2026, 3, 1), datetime(2026, 3, 1, 12)
    newer = spark.createDataFrame([("S", t, 5.0, 1.0, 0.0, new)], cols)
    older = spark.createDataFrame([("S", t, 1.0, 1.0, 0.0, old), ("S", datetime(2026, 3, 3), 2.0, None, None, old)], cols)
    empty = spark.createDataFrame([], cols)
    merged, _ = merge_newest(empty, newer)
    merged, changes = merge_newest(merged, older)
    got = sorted(tuple(r) for r in merged.collect())
    assert got == [("S", t, 5.0, 1.0, 0.0, new), ("S", datetime(2026, 3, 3), 2.0, None, None, old)]
    assert changes.count() == 1
    again, changes = merge_newest(merged, older.unionByName(newer))
    assert changes.count() == 0
    assert sorted(tuple(r) for r in again.collect()) == got
    assert newest_rows(older.unionByName(newer)).count() == 2


def test_upsert_rerun_changes_nothing(spark, sf001, tmp_path):
    payloads = spark.read.parquet(f"{sf001}/forecast_payloads.parquet")
    table, quarantine = str(tmp_path / "latest"), str(tmp_path / "q")
    assert ingest.upsert_newest(spark, payloads, table, quarantine) is True
    rejected = spark.read.parquet(quarantine).count()
    assert rejected > 0
    assert ingest.upsert_newest(spark, payloads, table, quarantine) is False
    assert spark.read.parquet(quarantine).count() == rejected
    latest = ingest.ingest_forecasts_latest(spark, sf001)
    assert latest.groupBy("station_id", "timestamp").count().where("count > 1").count() == 0


# Random forecast documents, made up for the test: optional blocks and leaves,
# JSON nulls, odd times and cut-off text.
_amounts = st.one_of(st.none(), st.floats(0, 60, allow_nan=False).map(lambda x: round(x, 1)))
_block = st.one_of(
    st.just("absent"),
    st.just(None),
    st.just({"summary": {"symbol_code": "rain"}}),
    _amounts.map(lambda a: {"details": {} if a is None else {"precipitation_amount": a}}),
)
_time = st.one_of(
    st.datetimes(datetime(2026, 3, 1), datetime(2026, 4, 10)).map(lambda t: t.strftime("%Y-%m-%dT%H:%M:%SZ")),
    st.sampled_from(["2026-03-01 01:00:00", "2026-02-30T01:00:00Z", None, 5]),
)


@st.composite
def _steps(draw):
    step = {"time": draw(_time)}
    if draw(st.booleans()) and step["time"] is None:
        del step["time"]
    details = {}
    for leaf in ("air_temperature", "wind_speed"):
        value = draw(st.one_of(st.just("absent"), st.floats(-40, 40, allow_nan=False).map(lambda x: round(x, 1))))
        if value != "absent":
            details[leaf] = value
    data = {"instant": {"details": details}} if draw(st.integers(0, 9)) else {"instant": {}}
    for name in ("next_1_hours", "next_6_hours"):
        block = draw(_block)
        if block != "absent":
            data[name] = block
    step["data"] = data
    return step


_payloads = st.one_of(
    st.lists(_steps(), max_size=4).map(lambda s: _doc(s)),
    st.lists(_steps(), min_size=1, max_size=3).map(lambda s: _doc(s)[: len(_doc(s)) // 2]),
    st.sampled_from([None, "", "[]", '{"properties": {"timeseries": 3}}']),
)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(_payloads, min_size=1, max_size=6))
def test_random_documents_read_as_plain_python_reads_them(spark, payloads):
    frame = _frame(spark, payloads)
    parsed = parse_payloads(frame)
    got_reasons = [r.reason for r in parsed.orderBy("fetched_at").collect()]
    exp_reasons, exp_rows = [], []
    for i, p in enumerate(payloads):
        reason, rows = _python_reason_and_rows(p)
        exp_reasons.append(reason)
        exp_rows += [("S1",) + row for row in rows]
    assert got_reasons == exp_reasons
    got_rows = [tuple(r) for r in measurement_rows(forecast_steps(parse_payloads(frame))).drop("precipitation").collect()]
    assert_same_bag(got_rows, exp_rows)


@pytest.mark.parametrize("start", [start_ingest_stream, start_upsert_stream])
def test_streams_keep_flat_rows_between_their_outputs(spark, tmp_path, monkeypatch, start):
    # an invented forecast of one step, and a broken one
    step = '{"time": "2026-03-01T00:00:00Z", "data": {"instant": {"details": {"air_temperature": 1.5}}}}'
    rows = [("A", datetime(2026, 3, 1), f'{{"properties": {{"timeseries": [{step}]}}}}'), ("B", datetime(2026, 3, 1), "{")]
    spark.createDataFrame(rows, FORECAST_PAYLOADS_SCHEMA).write.parquet(str(tmp_path / "landing"))
    frame, kept = type(spark.range(0)), []
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda self, *a: (kept.append(dict(self.dtypes)), persist(self, *a))[1])
    start(spark, *(str(tmp_path / d) for d in ("landing", "table", "quarantine", "checkpoint"))).awaitTermination()
    assert kept and not any(kind.startswith("array") for columns in kept for kind in columns.values())
    quarantine = spark.read.option("recursiveFileLookup", "true").parquet(str(tmp_path / "quarantine"))
    assert [(r.station_id, r.reason) for r in quarantine.collect()] == [("B", "not_json")]
    table = spark.read.option("recursiveFileLookup", "true").parquet(str(tmp_path / "table"))
    assert [(r.station_id, r.temperature) for r in table.collect()] == [("A", 1.5)]
