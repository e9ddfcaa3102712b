"""The coastal statistics over landed files, with a stop between two deliveries."""

import pytest

from fjordgraph.plans import federated
from fjordgraph.sources import tables
from fjordgraph.sources.tables import MEASUREMENTS_SCHEMA
from fjordgraph.streaming.federated import read_station_stats, start_station_stats_stream

from .conftest import assert_same_bag, spark_rows
from .fixtures import MEASUREMENTS, write_tables


def test_resumed_statistics_equal_the_batch_job_without_a_state_store(spark, tmp_path):
    base = write_tables(spark, str(tmp_path / "t"))
    out = str(tmp_path / "stream")

    def deliver(rows, result="result", checkpoint="checkpoint"):
        spark.createDataFrame(rows, MEASUREMENTS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{out}/landing")
        query = start_station_stats_stream(spark, f"{out}/landing", tables.stations(spark, base), tables.measurands(spark, base), f"{out}/{result}", f"{out}/{checkpoint}", max_files_per_trigger=1)
        query.awaitTermination()
        return query

    for rows in (MEASUREMENTS[:5], MEASUREMENTS[5:]):
        assert deliver(rows).lastProgress["stateOperators"] == []
    assert_same_bag(spark_rows(read_station_stats(spark, f"{out}/result")), spark_rows(federated.federated_station_stats(spark, base)))
    # Without the totals of the first batches, their rows would be lost.
    with pytest.raises(Exception, match="lacks the totals"):
        deliver(MEASUREMENTS[:1], result="elsewhere")
