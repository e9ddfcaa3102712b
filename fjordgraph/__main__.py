"""Run one job and write its result as Parquet.

    python -m fjordgraph federated_station_stats /data/weather /out/stats

The output folder must not exist yet. The session takes its master and
settings from ``spark-defaults.conf`` or ``PYSPARK_SUBMIT_ARGS``. The session's ``spark.checkpoint.dir``
must name a folder shared by the cluster, for the tables jobs keep there.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from .plans import correction, federated, graph, ingest, outages, profile, series

JOBS = {
    "federated_station_stats": federated.federated_station_stats,
    "federated_filtered_avg": federated.federated_filtered_avg,
    "federated_stats_window": federated.federated_stats_window,
    "selected_sensor_points": federated.selected_sensor_points,
    "federated_stats_all_measurands": federated.federated_stats_all_measurands,
    "federated_stats_by_station_type": federated.federated_stats_by_station_type,
    "sensor_coverage": federated.sensor_coverage,
    "series_points": series.series_points,
    "data_point_triples": series.data_point_triples,
    "series_coverage": series.series_coverage,
    "unmatched_series_points": series.unmatched_series_points,
    "build_asset_graph": graph.build_asset_graph,
    "series_links": graph.series_links,
    "sensor_overview": graph.sensor_overview,
    "coastal_stations_by_latitude": graph.coastal_stations_by_latitude,
    "export_graph_ntriples": graph.export_graph_ntriples,
    "graph_size": graph.graph_size,
    "graph_predicate_counts": graph.graph_predicate_counts,
    "rejected_station_rows": graph.rejected_station_rows,
    "stations_from_graph": graph.stations_from_graph,
    "fill_temperature_outages": outages.fill_temperature_outages,
    "correct_forecasts": correction.correct_forecasts,
    "ingest_forecasts": ingest.ingest_forecasts,
    "quarantine_forecast_documents": ingest.quarantine_forecast_documents,
    "forecast_steps": ingest.forecast_steps,
    "ingest_forecasts_latest": ingest.ingest_forecasts_latest,
    "forecast_request_table": ingest.forecast_request_table,
    "load_report": profile.load_report,
    "warmest_stations": profile.warmest_stations,
    "station_temperature_profile": profile.station_temperature_profile,
    "first_station_points": profile.first_station_points,
    "points_per_station": profile.points_per_station,
    "distinct_measurements": profile.distinct_measurements,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fjordgraph", description="Run one weather graph and series job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables", help="folder holding stations, measurands, measurements, forecast_payloads")
    parser.add_argument("output", help="new folder for the result, written as Parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"fjordgraph-{args.job}").getOrCreate()
    JOBS[args.job](spark, args.tables).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
