"""Delivered files with broken content, invented for the test."""

from fjordgraph.plans.ingest import ingest_forecast_files, ingest_rejections, ingested_measurements
from fjordgraph.plans.register import broken_records, load_station_files, loaded_stations

from .conftest import assert_same_bag, spark_rows

HEADER = "station_id,name,municipality,latitude,longitude,station_type,elevation_m,installed_year\n"
REGISTER = HEADER + '''W1,"Kai, ""ytre""
brygge",Ålvik,69.5,18.25,coastal,8,1951
W2,,"",,,,,
W3,Høgda,Fjellby,62,9,mountain,high,1899
W4,Torget
W5,Ytre,Øyvær,64,11,coastal,3,2001,more
W6,"two
lines",Øyvær,north,11,coastal,3,2001
'''


def test_broken_records_are_set_aside_with_their_reason(spark, tmp_path):
    (tmp_path / "in" / "by post").mkdir(parents=True)
    (tmp_path / "in" / "by post" / "a.csv").write_text(REGISTER, encoding="utf-8")
    (tmp_path / "in" / "empty.csv").write_text(HEADER)
    table = load_station_files(spark, str(tmp_path / "in"), str(tmp_path / "stations"))
    assert_same_bag(spark_rows(loaded_stations(table)), [
        ("W1", 'Kai, "ytre"\nbrygge', "Ålvik", 69.5, 18.25, "coastal", 8, 1951), ("W2", None, "", None, None, None, None, None)])
    broken = {r["station_id"]: r for r in broken_records(table).collect()}
    assert {k: (r["folder"], r["file"], r["reason"]) for k, r in broken.items()} == {
        k: ("by post", "a.csv", reason) for k, reason in (("W3", "number"), ("W4", "fields"), ("W5", "fields"), ("W6", "number"))}
    assert broken["W4"]["record"] == "W4,Torget"


def test_forecast_files_take_station_and_time_from_their_path(spark, tmp_path):
    step = '{"time": "2026-03-01T02:00:00Z", "data": {"instant": {"details": {"air_temperature": 1.5}}}}'
    files = {"S%2F1": '{"properties":\n{"timeseries": [%s]}}' % step, "0012": "no document"}
    for station, text in files.items():
        folder = tmp_path / "in" / f"station_id={station}" / "fetched_at=2026-03-01 00%3A30%3A00.000001"
        folder.mkdir(parents=True)
        (folder / "f.json").write_text(text)
    table = ingest_forecast_files(spark, str(tmp_path / "in"), str(tmp_path / "table"))
    (row,) = ingested_measurements(table).collect()
    assert (row["station_id"], str(row["timestamp"]), row["temperature"], str(row["fetched_at"])) == ("S/1", "2026-03-01 02:00:00", 1.5, "2026-03-01 00:30:00.000001")
    (rejected,) = ingest_rejections(table, "path").collect()
    assert (rejected["station_id"], rejected["reason"]) == ("0012", "not_json") and rejected["path"].endswith("/f.json")


def test_a_text_that_holds_the_words_of_any_marker_is_a_document(spark):
    from fjordgraph.operators.forecasts import parse_payloads

    rows = [("S", None, '{"note": "end of payload", "properties": {"timeseries": []}}')]
    assert parse_payloads(spark.createDataFrame(rows, "station_id string, fetched_at timestamp_ntz, payload string")).first()["reason"] is None
