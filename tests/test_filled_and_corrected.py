"""Outages filled from neighbours, and forecasts corrected from the past, on small invented tables and the given ones."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from fjordgraph.operators.forecasts import measured_temperatures
from fjordgraph.plans.correction import corrected_forecasts, correct_forecasts
from fjordgraph.plans.outages import filled_outages
from fjordgraph.sources import tables
from fjordgraph.sources.tables import MEASUREMENTS_SCHEMA, STATIONS_SCHEMA


DAY = datetime(2026, 3, 1)
FORECASTS = "station_id string, fetched_at timestamp_ntz, timestamp timestamp_ntz, temperature double"


def _station(name, lat, lon, kind="coastal"):
    return (name, name, "By", lat, lon, kind, 10, 1990)


def _hours(name, hours, value=1.0):
    return [(name, DAY + timedelta(hours=h), value, None, None) for h in hours]


def _filled(spark, tmp_path, stations, rows, **options):
    found = filled_outages(spark.createDataFrame(rows, MEASUREMENTS_SCHEMA), spark.createDataFrame(stations, STATIONS_SCHEMA), str(tmp_path / "work"), **options)
    return {(r.station_id, (r.hour - DAY) // timedelta(hours=1)): (r.donor, r.temperature, r.distance_km and round(r.distance_km, 3)) for r in found.collect()}


def test_the_nearest_station_with_a_value_donates(spark, tmp_path):
    # invented stations around the 180th meridian; one degree along the equator is 111.195 km
    stations = [_station("A", 0.0, 179.99), _station("B", 0.0, -179.99), _station("C", 0.0, 179.97), _station("D", 0.0, 179.4), _station("E", 0.0, 179.99, None)]
    rows = _hours("A", [0, 5]) + _hours("B", [1, 2], 3.0) + _hours("C", [1], 5.0) + _hours("D", [1, 2, 3], 7.0) + _hours("E", range(6), 9.0)
    rows += _hours("A", [1], -99.9) + _hours("A", [2], float("nan")) + rows
    assert _filled(spark, tmp_path, stations, rows) == {
        # B and C are equally far from A
        ("A", 1): ("B", 3.0, 2.224), ("A", 2): ("B", 3.0, 2.224), ("A", 3): ("D", 7.0, 65.605), ("A", 4): (None, None, None),
    }


def test_no_rows_and_one_station_fill_nothing(spark, tmp_path):
    assert _filled(spark, tmp_path / "a", [], []) == {}
    assert _filled(spark, tmp_path / "b", [_station("A", 60.0, 5.0)], _hours("A", [0, 2])) == {("A", 1): (None, None, None)}


def test_without_pairs_forecasts_stay_as_they_are(spark, tmp_path):
    new = spark.createDataFrame([("A", DAY, DAY, 2.5)], FORECASTS)
    measured = spark.createDataFrame([], "station_id string, timestamp timestamp_ntz, measured double")
    found = corrected_forecasts(new, new, measured, spark.createDataFrame([], STATIONS_SCHEMA), str(tmp_path / "pairs"))
    assert [r.corrected for r in found.collect()] == [2.5]


def test_a_steady_error_is_learned_for_unknown_stations_too(spark, tmp_path):
    # invented forecasts that are always three degrees too warm
    times = [DAY + timedelta(hours=h) for h in range(400)]
    truth = [float((h * 7) % 11) for h in range(400)]
    past = spark.createDataFrame([("A", DAY, t, v + 3) for t, v in zip(times, truth)], FORECASTS)
    measured = spark.createDataFrame([("A", t, v) for t, v in zip(times, truth)], "station_id string, timestamp timestamp_ntz, measured double")
    stations = spark.createDataFrame([_station("A", 60.0, 5.0), _station("A", 60.0, 5.0), _station("N", None, float("nan"))], STATIONS_SCHEMA)
    new = spark.createDataFrame([(s, DAY, DAY + timedelta(days=40), 8.0) for s in ("A", "N", "unknown")], FORECASTS)
    found = {r.station_id: r.corrected for r in corrected_forecasts(past, new, measured, stations, str(tmp_path / "pairs")).collect()}
    assert set(found) == {"A", "N", "unknown"} and all(abs(v - 5) < 0.5 for v in found.values())


def test_corrected_forecasts_come_closer_to_later_measurements(spark, sf001):
    found = correct_forecasts(spark, sf001).persist()
    later = found.join(measured_temperatures(tables.measurements(spark, sf001)), ["station_id", "timestamp"])
    raw, corrected = later.agg(*(F.avg(F.abs(F.col(c) - F.col("measured"))) for c in ("temperature", "corrected"))).first()
    assert corrected <= 0.6 * raw
    assert found.where("corrected IS NULL OR isnan(corrected)").isEmpty()
    everything = tables.forecast_payloads(spark, sf001).where("fetched_at >= '2026-03-20'").select("station_id", "fetched_at")
    assert found.join(everything, ["station_id", "fetched_at"], "left_anti").isEmpty()
