"""Laws the graph and series operators keep, on the sf0.01 tables and on small random registers."""

from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fjordgraph.operators.match import Var, match
from fjordgraph.operators.series import attach_series, data_point_triples, series_stats
from fjordgraph.plans import graph
from fjordgraph.plans.context import load_context
from fjordgraph.plans.federated import sensor_series_patterns, station_patterns
from fjordgraph.operators.asset_graph import series_links
from fjordgraph.vocabulary import RDF_TYPE

from .conftest import assert_same_bag
from .fixtures import MEASURANDS, write_tables


def test_has_sensor_mirrors_installed_at(spark, sf001):
    ctx = load_context(spark, sf001)
    ns = ctx.ns
    t = ctx.graph.triples
    has = t.where(F.col("p") == ns.has_sensor).select(F.col("s").alias("a"), F.col("o_str").alias("b"))
    back = t.where(F.col("p") == ns.installed_at).select(F.col("o_str").alias("a"), F.col("s").alias("b"))
    assert has.count() > 0
    assert has.exceptAll(back).count() == 0 and back.exceptAll(has).count() == 0


def test_literal_kinds_follow_the_declared_ranges(spark, sf001):
    ctx = load_context(spark, sf001)
    kinds = {(r.p, r.o_type) for r in ctx.graph.triples.select("p", "o_type").distinct().collect()}
    for p, kind in kinds:
        assert ctx.graph.kinds[p] == kind, (p, kind)


def _bindings(ctx):
    ns = ctx.ns
    return match(ctx.graph, station_patterns(ns, None) + sensor_series_patterns(ns, None))


def test_aggregating_before_the_join_equals_joining_first(spark, sf001):
    ctx = load_context(spark, sf001)
    b = _bindings(ctx)
    fast = series_stats(b, ctx.series(), by=["name", "resource"])
    slow = attach_series(b, ctx.series()).groupBy("name", "resource").agg(
        F.count("value").alias("points"), F.avg("value").alias("avg_value"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
    )
    cols = ["name", "resource", "points", "avg_value", "min_value", "max_value"]
    assert_same_bag([tuple(r) for r in fast.select(*cols).collect()], [tuple(r) for r in slow.select(*cols).collect()])


def test_attached_points_equal_matching_over_data_point_triples(spark, sf001):
    ctx = load_context(spark, sf001)
    ns = ctx.ns
    links = series_links(ctx.stations, ctx.vocab, ns)
    table = ctx.measurements().select(
        "*", F.col("_metadata.file_path").alias("_f"), F.col("_metadata.row_index").alias("_r")
    )
    st = ctx.series(table)
    triples = data_point_triples(links, st, F.concat_ws("#", "_f", "_r"), ns)
    dp = triples.where(F.col("p") == ns.has_data_point).select(F.col("s").alias("series"), F.col("o_str").alias("pt"))
    val = triples.where(F.col("p") == ns.has_value).select(F.col("s").alias("pt"), F.col("o_double").alias("value"))
    tim = triples.where(F.col("p") == ns.has_timestamp).select(F.col("s").alias("pt"), F.col("o_ts").alias("timestamp"))
    via_triples = dp.join(val, "pt").join(tim, "pt").select("series", "timestamp", "value")
    direct = attach_series(links.select("series", "external_id", "resource"), st).select("series", "timestamp", "value")
    assert direct.count() > 0
    assert via_triples.exceptAll(direct).isEmpty() and direct.exceptAll(via_triples).isEmpty()


names = st.one_of(st.none(), st.sampled_from(["Kai", "Øy", "By", " Nes ", 'A "q"']))
types = st.one_of(st.none(), st.sampled_from(["coastal", "Coastal", "COASTAL", " coastal", "inland", "semi arid"]))
rows = st.lists(
    st.tuples(
        st.sampled_from(["R1", "R2", "R3", "R4", "R5"]),
        names,
        st.one_of(st.none(), st.sampled_from(["Ålvik", "Nes"])),
        st.one_of(st.none(), st.floats(-90, 90, allow_nan=False)),
        st.one_of(st.none(), st.just(5.0)),
        types,
        st.one_of(st.none(), st.integers(-20, 2000)),
        st.one_of(st.none(), st.integers(1850, 2025)),
    ),
    min_size=1,
    max_size=8,
)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows)
def test_graph_counts_follow_the_register(spark, tmp_path_factory, drawn):
    # registers drawn at random; a station id always carries the same row, as in the stored register
    by_id = {}
    for r in drawn:
        by_id.setdefault(r[0], r)
    register = [by_id[r[0]] for r in drawn]
    base = write_tables(spark, str(tmp_path_factory.mktemp("reg")), stations=register, measurements=[], measurands=MEASURANDS)
    valid = {r[0] for r in register if all(v is not None for v in r[1:])}
    munis = {r[2] for r in register if r[2] is not None}
    # one label triple per distinct type text: 'coastal' and 'COASTAL' both label one node
    type_labels = {r[5] for r in register if r[5] is not None}
    ids = {r[0] for r in register}
    size = graph.graph_size(spark, base).first()
    assert size.stations == len(valid)
    assert size.sensors == 3 * len(ids)
    assert size.triples == 8 * len(valid) + len(munis) + len(type_labels) + 9 + 7 * 3 * len(ids)
    rejected = {r.station_id for r in graph.rejected_station_rows(spark, base).collect()}
    assert rejected == ids - valid
    got = graph.stations_from_graph(spark, base).where(F.col("station").isNotNull())
    assert got.count() == len(valid)
