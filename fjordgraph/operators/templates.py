"""Row-to-triples templates.

A template has typed parameters and a body of statements. Mapping a DataFrame
binds each parameter to a column expression and emits the body's triples for
every row whose arguments are all present. ``!`` (``nonblank``) parameters must
also not be blank nodes. Rows with a missing argument yield no triples; use
:func:`rejected_rows` to report them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.terms import TRIPLE_COLUMNS, object_fields, triple_struct, typed_value


@dataclass(frozen=True)
class Iri:
    """A constant IRI in a template body or a graph pattern."""

    value: str


@dataclass(frozen=True)
class Literal:
    """A constant typed literal in a template body or a graph pattern."""

    value: object
    kind: str


@dataclass(frozen=True)
class Param:
    name: str
    kind: str
    nonblank: bool = False


@dataclass(frozen=True)
class Statement:
    """``subject predicate object``; subject and object name a parameter or are constants."""

    subject: str | Iri
    predicate: str
    obj: str | Iri | Literal


@dataclass(frozen=True)
class Template:
    name: str
    params: tuple[Param, ...]
    statements: tuple[Statement, ...]

    def param(self, name: str) -> Param:
        for p in self.params:
            if p.name == name:
                return p
        raise KeyError(f"template {self.name} has no parameter {name!r}")

    def object_kind(self, st: Statement) -> str:
        if isinstance(st.obj, Iri):
            return "iri"
        if isinstance(st.obj, Literal):
            return st.obj.kind
        return self.param(st.obj).kind

    def predicate_kinds(self) -> dict[str, str]:
        return {st.predicate: self.object_kind(st) for st in self.statements}


def _term(template: Template, term: str | Iri | Literal, args: dict[str, Column]) -> Column:
    if isinstance(term, Iri):
        return F.lit(term.value)
    if isinstance(term, Literal):
        return F.lit(term.value)
    return args[term]


def _typed_args(template: Template, args: dict[str, Column]) -> dict[str, Column]:
    missing = [p.name for p in template.params if p.name not in args]
    if missing:
        raise ValueError(f"template {template.name}: no argument for {missing}")
    typed = {}
    for p in template.params:
        col = args[p.name]
        typed[p.name] = col if p.kind in ("iri", "blank") else typed_value(p.kind, col)
    return typed


def argument_problem(template: Template, args: dict[str, Column]) -> Column:
    """The first failing argument as ``'missing <param>'`` or ``'blank <param>'``, else null."""
    typed = _typed_args(template, args)
    reason = F.lit(None).cast("string")
    for p in reversed(template.params):
        col = typed[p.name]
        reason = F.when(col.isNull(), F.lit(f"missing {p.name}")).otherwise(
            F.when(col.startswith("_:"), F.lit(f"blank {p.name}")).otherwise(reason)
            if p.nonblank
            else reason
        )
    return reason


def is_valid(template: Template, args: dict[str, Column]) -> Column:
    return argument_problem(template, args).isNull()


def map_template(
    df: DataFrame, template: Template, args: dict[str, Column], expand: str = "union"
) -> DataFrame:
    """Expand each valid row of ``df`` into the template's triples.

    ``expand="union"`` builds one projection per statement and unions them, so a
    filter on ``p`` prunes whole branches at planning time; use it for graphs
    that are matched lazily. ``expand="inline"`` emits all statements of a row
    from one projection and one scan; use it when every triple is written.
    """
    typed = _typed_args(template, args)
    rows = df.where(is_valid(template, args))
    if expand == "inline":
        structs = [
            triple_struct(
                _term(template, st.subject, typed),
                st.predicate,
                template.object_kind(st),
                _term(template, st.obj, typed),
            )
            for st in template.statements
        ]
        return rows.select(F.inline(F.array(*structs))).select(*TRIPLE_COLUMNS)
    if expand != "union":
        raise ValueError("expand must be 'union' or 'inline'")
    branches = [
        rows.select(
            _term(template, st.subject, typed).cast("string").alias("s"),
            F.lit(st.predicate).alias("p"),
            F.lit(template.object_kind(st)).alias("o_type"),
            *object_fields(template.object_kind(st), _term(template, st.obj, typed)),
        )
        for st in template.statements
    ]
    return union_all(branches)


def template_structs(template: Template, args: dict[str, Column]) -> list[Column]:
    """The template's triples of one row as nullable structs: null when the row is invalid."""
    typed = _typed_args(template, args)
    valid = is_valid(template, args)
    return [
        F.when(
            valid,
            triple_struct(
                _term(template, st.subject, typed),
                st.predicate,
                template.object_kind(st),
                _term(template, st.obj, typed),
            ),
        )
        for st in template.statements
    ]


def rejected_rows(
    df: DataFrame, template: Template, args: dict[str, Column], keep: list[str]
) -> DataFrame:
    """Rows that yield no triples, with columns ``keep`` and ``reason``."""
    reason = argument_problem(template, args)
    return df.select(*keep, reason.alias("reason")).where(F.col("reason").isNotNull())


def map_triples(df: DataFrame, subject: Column, predicate: str, kind: str, obj: Column) -> DataFrame:
    """Triples of one predicate from ``(subject, object)`` rows; null ends give none."""
    return df.where(subject.isNotNull() & obj.isNotNull()).select(
        subject.cast("string").alias("s"),
        F.lit(predicate).alias("p"),
        F.lit(kind).alias("o_type"),
        *object_fields(kind, obj),
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    if not frames:
        raise ValueError("nothing to union")
    return reduce(lambda a, b: a.unionByName(b), frames)


def merge_graphs(graphs: list[DataFrame]) -> DataFrame:
    """One graph from many: the set union of their triples."""
    return union_all([g.select(*TRIPLE_COLUMNS) for g in graphs]).distinct()
