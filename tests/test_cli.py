import duckdb

from fjordgraph.__main__ import JOBS, main


def test_a_job_runs_from_the_command_line(spark, sf0001, tmp_path):
    out = tmp_path / "warmest"
    assert main(["warmest_stations", sf0001, str(out)]) == 0
    rows = duckdb.sql(f"SELECT * FROM read_parquet('{out}/*.parquet')").fetchall()
    assert 0 < len(rows) <= 5
    assert {"federated_station_stats", "fill_temperature_outages", "correct_forecasts"} <= set(JOBS) and len(JOBS) == 33
