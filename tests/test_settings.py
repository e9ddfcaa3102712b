import pytest

from fjordgraph.settings import MB, scale_settings


def test_shuffle_partitions_follow_the_input_and_never_drop_below_the_cores():
    big = scale_settings(100 * (1 << 40), 8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * (1 << 40) // (256 * MB)
    small = scale_settings(10 * MB, 8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert small["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_bad_sizes_are_refused():
    with pytest.raises(ValueError):
        scale_settings(-1, 8)
    with pytest.raises(ValueError):
        scale_settings(1, 0)


def test_the_settings_apply_to_a_running_session(spark, sf0001):
    from fjordgraph.plans import federated
    from fjordgraph.settings import apply_settings

    settings = scale_settings(50 * MB, 8)
    old = {k: spark.conf.get(k, None) for k in settings}
    try:
        apply_settings(spark, settings)
        assert federated.federated_station_stats(spark, sf0001).count() > 0
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
