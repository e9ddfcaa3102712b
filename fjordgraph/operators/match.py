"""Basic graph pattern matching over a triples DataFrame.

Each pattern ``(subject, predicate, object)`` becomes a filter on the triples
(``p`` first, so a stored graph partitioned by predicate is pruned and a lazy
union graph keeps only that predicate's branches) and a projection to one
column per variable. Patterns are joined in the order written on their shared
variables. A pattern that adds no new variable becomes a left semi join, which
equals the inner join because the graph is a set. Results are bags.

Every variable has one kind, taken from the pattern or from the graph's
predicate kinds, so values join by type as well as by text and no data is
scanned to find types.

Where the graph has a property table, patterns about the same subject are read from it in one scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.terms import value_column
from .asset_graph import Graph
from .properties import star
from .templates import Iri, Literal

NODE_KINDS = ("iri", "blank")


@dataclass(frozen=True)
class Var:
    """A pattern variable; ``kind`` is needed only where the predicate's kind is unknown."""

    name: str
    kind: str | None = None


Pattern = tuple  # (Var | Iri | str, str, Var | Iri | Literal)


def _kind_of(var: Var, predicate: str, graph: Graph) -> str:
    if var.kind is not None:
        return var.kind
    if predicate in graph.kinds:
        return graph.kinds[predicate]
    raise ValueError(f"kind of ?{var.name} unknown: give Var({var.name!r}, kind)")


def _check_kinds(patterns: list[Pattern], graph: Graph) -> dict[str, str]:
    kinds: dict[str, str] = {}
    lowered: dict[str, str] = {}

    def note(name: str, kind: str) -> None:
        low = name.lower()
        if low in lowered and lowered[low] != name:
            raise ValueError(f"variables ?{lowered[low]} and ?{name} differ only by case")
        lowered[low] = name
        prev = kinds.get(name)
        if prev is None:
            kinds[name] = kind
        elif prev != kind and not (prev in NODE_KINDS and kind in NODE_KINDS):
            raise ValueError(f"?{name} is used as {prev} and as {kind}")

    for subject, predicate, obj in patterns:
        if isinstance(subject, Var):
            note(subject.name, subject.kind or "iri")
        if isinstance(obj, Var):
            note(obj.name, _kind_of(obj, predicate, graph))
    return kinds


def _pattern_frame(graph: Graph, pattern: Pattern) -> tuple[DataFrame, list[str]]:
    subject, predicate, obj = pattern
    df = graph.triples.where(F.col("p") == F.lit(predicate))
    cols = []
    names: list[str] = []
    if isinstance(subject, Var):
        cols.append(F.col("s").alias(subject.name))
        names.append(subject.name)
    else:
        value = subject.value if isinstance(subject, Iri) else subject
        df = df.where(F.col("s") == F.lit(value))
    if isinstance(obj, Var):
        kind = _kind_of(obj, predicate, graph)
        df = df.where(F.col("o_type") == F.lit(kind))
        vcol = value_column(kind)
        if obj.name in names:
            df = df.where(F.col("s") == F.col(vcol))
        else:
            cols.append(F.col(vcol).alias(obj.name))
            names.append(obj.name)
    elif isinstance(obj, Iri):
        df = df.where((F.col("o_type") == F.lit("iri")) & (F.col("o_str") == F.lit(obj.value)))
    elif isinstance(obj, Literal):
        vcol = value_column(obj.kind)
        df = df.where((F.col("o_type") == F.lit(obj.kind)) & (F.col(vcol) == F.lit(obj.value)))
    else:
        raise TypeError(f"object must be Var, Iri or Literal, not {type(obj).__name__}")
    if not names:
        raise ValueError(f"pattern {pattern} binds no variable")
    return df.select(*cols), names


def _stars(graph: Graph, patterns: list[Pattern]) -> list[list[Pattern]]:
    """Patterns in groups to be read together: by subject where the property table has their predicates, else alone.

    A group's variables are distinct, and a constant subject stays on its own.
    """
    columns = set(graph.properties.columns) if graph.properties is not None else set()
    groups: list[list[Pattern]] = []
    open_groups: dict[str, list[Pattern]] = {}
    for pattern in patterns:
        subject, predicate, obj = pattern
        if not isinstance(subject, Var) or predicate not in columns:
            groups.append([pattern])
            continue
        group = open_groups.get(subject.name)
        names = {o.name for _, _, o in group or [] if isinstance(o, Var)} | {subject.name}
        if group is None or isinstance(obj, Var) and obj.name in names:
            group = []
            open_groups.setdefault(subject.name, group)
            groups.append(group)
        group.append(pattern)
    return groups


def _group_frame(graph: Graph, group: list[Pattern]) -> tuple[DataFrame, list[str]]:
    subject = group[0][0]
    if len(group) == 1:
        return _pattern_frame(graph, group[0])
    wanted = [(p, o.name, None) if isinstance(o, Var) else (p, None, o.value) for _, p, o in group]
    df = star(graph.properties, subject.name, wanted)
    return df, df.columns


def match(graph: Graph, patterns: list[Pattern]) -> DataFrame:
    """All solutions of the patterns, one column per variable.

    Each group of patterns is read and joined once, whatever the size of the graph. Where many solutions share a
    node, such as a popular municipality, adaptive execution broadcasts a small side or splits the large one.
    """
    if not patterns:
        raise ValueError("no patterns")
    _check_kinds(patterns, graph)
    first, *rest = _stars(graph, patterns)
    acc, bound = _group_frame(graph, first)
    for group in rest:
        df, names = _group_frame(graph, group)
        shared = [n for n in names if n in bound]
        if not shared:
            raise ValueError(f"pattern {group[0]} shares no variable with the patterns before it")
        if len(shared) == len(names):
            acc = acc.join(df, on=shared, how="left_semi")
        else:
            acc = acc.join(df, on=shared, how="inner")
            bound = [*bound, *(n for n in names if n not in bound)]
    return acc
