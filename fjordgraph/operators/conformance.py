"""Checks of a stored graph against the classes that its vocabulary declares for the ends of each edge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..vocabulary import RDF_TYPE, Namespace

# Predicate name to the classes of its subject and object; None where the object is a value.
EDGE_CLASSES = {
    "hasSensor": ("WeatherStation", "Sensor"),
    "installedAt": ("Sensor", "WeatherStation"),
    "municipality": ("WeatherStation", "Municipality"),
    "stationType": ("WeatherStation", "StationType"),
    "measurand": ("Sensor", "Measurand"),
    "latitude": ("WeatherStation", None),
    "longitude": ("WeatherStation", None),
    "elevation": ("WeatherStation", None),
    "installedYear": ("WeatherStation", None),
    "hasUnit": ("Measurand", None),
}
SERIES_EDGE_CLASSES = {
    "hasTimeseries": ("Sensor", "Timeseries"),
    "hasExternalId": ("Timeseries", None),
    "hasResource": ("Timeseries", None),
}


def declared_classes(ns: Namespace) -> dict[str, tuple[str, str | None]]:
    """IRI of each predicate to the class IRIs declared for its subject and object."""

    def iri(name: str | None) -> str | None:
        return name and (ns.series_term(name) if name == "Timeseries" else ns.term(name))

    found = {ns.term(p): ends for p, ends in EDGE_CLASSES.items()} | {ns.series_term(p): ends for p, ends in SERIES_EDGE_CLASSES.items()}
    return {p: (iri(subject), iri(obj)) for p, (subject, obj) in found.items()}


def nonconforming_edges(triples: DataFrame, declared: dict[str, tuple[str, str | None]]) -> DataFrame:
    """``s, p, o, side, missing_class`` for every edge end whose node is not stated to be of the declared class.

    ``side`` is ``subject`` or ``object``. Only stored type triples count; nothing is inferred.
    """
    ends = {side: {p: classes[at] for p, classes in declared.items() if classes[at]} for at, side in enumerate(("subject", "object"))}

    def wanted(side: str):
        known = F.create_map(*[F.lit(x) for pair in ends[side].items() for x in pair])
        return F.struct(F.lit(side).alias("side"), F.col("s" if side == "subject" else "o_str").alias("node"), F.try_element_at(known, F.col("p")).alias("missing_class"))

    edges = triples.where(F.col("p").isin(*declared)).select("s", "p", F.col("o_str").alias("o"), F.inline(F.array(wanted("subject"), wanted("object"))))
    typed = triples.where((F.col("p") == RDF_TYPE) & (F.col("o_type") == "iri")).select(F.col("s").alias("node"), F.col("o_str").alias("missing_class"))
    return edges.where("missing_class IS NOT NULL").join(typed, ["node", "missing_class"], "left_anti").select("s", "p", "o", "side", "missing_class")
