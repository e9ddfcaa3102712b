"""Typed RDF terms as Spark columns.

A triple is stored as ``s, p, o_type`` plus one value column per object kind:
IRIs, blank nodes, strings and years live in ``o_str``; longs in ``o_long``;
doubles in ``o_double``; date-times in ``o_ts``. Exactly one of them is set,
so numbers compare as numbers and an IRI never equals a string literal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Object kinds and the value column each one is stored in.
VALUE_COLUMN = {
    "iri": "o_str",
    "blank": "o_str",
    "string": "o_str",
    "gYear": "o_str",
    "long": "o_long",
    "double": "o_double",
    "dateTime": "o_ts",
}

VALUE_TYPE = {
    "o_str": "string",
    "o_long": "bigint",
    "o_double": "double",
    "o_ts": "timestamp_ntz",
}

OBJECT_COLUMNS = ("o_str", "o_long", "o_double", "o_ts")
TRIPLE_COLUMNS = ("s", "p", "o_type") + OBJECT_COLUMNS
TRIPLE_DDL = (
    "s string, p string, o_type string, o_str string, o_long bigint, "
    "o_double double, o_ts timestamp_ntz"
)


def value_column(kind: str) -> str:
    try:
        return VALUE_COLUMN[kind]
    except KeyError:
        raise ValueError(f"unknown object kind {kind!r}") from None


def typed_value(kind: str, value: Column) -> Column:
    """Cast ``value`` to the storage type of ``kind``."""
    return value.cast(VALUE_TYPE[value_column(kind)])


def object_fields(kind: str, value: Column) -> list[Column]:
    """The four object columns for one value of ``kind``; the others are null."""
    target = value_column(kind)
    fields = []
    for name in OBJECT_COLUMNS:
        if name == target:
            fields.append(typed_value(kind, value).alias(name))
        else:
            fields.append(F.lit(None).cast(VALUE_TYPE[name]).alias(name))
    return fields


def triple_struct(subject: Column, predicate: str, kind: str, value: Column) -> Column:
    """One triple as a struct with the stored triple columns."""
    return F.struct(
        subject.cast("string").alias("s"),
        F.lit(predicate).alias("p"),
        F.lit(kind).alias("o_type"),
        *object_fields(kind, value),
    )


def mint_iri(*parts: str | Column) -> Column:
    """Concatenate namespace text and columns into an IRI, with no escaping.

    ``concat`` propagates null, so a missing part gives no IRI at all.
    """
    cols = [F.lit(p) if isinstance(p, str) else p for p in parts]
    return F.concat(*cols)


def title_case(text: Column) -> Column:
    """Upper-case the first character of each space-separated word, lower the rest."""
    return F.initcap(text)


def year_text(year: Column) -> Column:
    """An integer year as decimal text, the lexical form of ``xsd:gYear`` here."""
    return year.cast("string")
