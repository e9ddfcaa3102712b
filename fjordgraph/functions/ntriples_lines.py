"""Stored triples from N-Triples text, as JVM-side column expressions.

A line becomes typed columns, or a reason why it can't be stored: ``syntax`` if it is no triple, ``datatype`` if its
literal has a language or a datatype that the triple table has no column for, ``value`` if its text is no value
of its datatype.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..vocabulary import XSD
from .terms import OBJECT_COLUMNS, VALUE_TYPE, value_column

# Escapes of one character: the letter after the backslash and what it stands for. Others stand for themselves.
LETTERS, CONTROLS = "tbnrf", "\t\b\n\r\f"
# \uXXXX and \UXXXXXXXX, surrogates left out: they are no characters.
_CODE = r"\\u(?![Dd][89A-Fa-f])[0-9A-Fa-f]{4}|\\U00(?:10|0(?!0[Dd][89A-Fa-f])[0-9A-Fa-f])[0-9A-Fa-f]{4}"
_IRI = rf'<((?:[^\x00-\x20<>"{{}}|^`\\]++|{_CODE})*+)>'
_BLANK = r"_:[\p{L}\p{N}_:](?:[\p{L}\p{N}_:.-]*[\p{L}\p{N}_:-])?"
_TEXT = rf"""((?:[^"\\\n\r]++|\\[tbnrf"'\\]|{_CODE})*+)"""
_LITERAL = rf'"{_TEXT}"(?:\^\^{_IRI}|(@[a-zA-Z]+(?:-[a-zA-Z0-9]+)*))?'
_GAP = r"[ \t]*"
STATEMENT = rf"^{_GAP}(?:{_IRI}|({_BLANK})){_GAP}{_IRI}{_GAP}(?:{_IRI}|({_BLANK})|(){_LITERAL}){_GAP}\.{_GAP}(?:#.*)?$"
# No statement holds a line break, so it can part the groups of the pattern.
_PARTS = ("s_iri", "s_blank", "p", "o_iri", "o_blank", "text", "datatype", "language")
_GROUPS = "\n".join(f"${n}" for n in (1, 2, 3, 4, 5, 7, 8, 9))
IGNORED = rf"^{_GAP}(?:#.*)?$"

# The datatypes that the triple table can hold, by the object kind they are stored as.
DATATYPES = {"string": f"{XSD}string", "long": f"{XSD}long", "double": f"{XSD}double", "gYear": f"{XSD}gYear", "dateTime": f"{XSD}dateTime"}
# Texts that are values of a datatype; a cast alone would accept more, such as spaces or a trailing letter.
LEXICAL = {
    "long": r"^[+-]?[0-9]+$",
    "double": r"^(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?INF|NaN)$",
    "dateTime": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?$",
}


def unescaped(text: Column) -> Column:
    """The text that the escapes in ``text`` stand for. Read from the left, so an escaped backslash starts no escape."""
    pieces = F.regexp_extract_all(text, F.lit(rf"{_CODE}|\\.|[^\\]+"), F.lit(0))

    def character(piece: Column) -> Column:
        code = F.lpad(F.substr(piece, F.lit(3)), 8, "0")
        # The byte order mark in front keeps the decoder from taking an escaped one away.
        decoded = F.decode(F.unhex(F.concat(F.lit("0000FEFF"), code)), "UTF-32")
        return (
            F.when(~piece.startswith("\\"), piece).when(F.lower(piece).startswith("\\u"), decoded)
            .otherwise(F.translate(F.substr(piece, F.lit(2)), LETTERS, CONTROLS))
        )

    return F.when(text.contains("\\"), F.array_join(F.transform(pieces, character), "")).otherwise(text)


def parsed_lines(lines: DataFrame, line: str = "value") -> DataFrame:
    """``lines`` with the stored triple columns and ``reason``, null for a triple; empty lines and comments are left out."""
    parts = F.split(F.regexp_replace(line, STATEMENT, _GROUPS), "\n", -1)
    # A generator keeps the pattern from being matched again for each column made from it.
    rows = lines.where(~F.col(line).rlike(IGNORED)).select("*", F.explode(F.array(parts)).alias("_parts"))
    part = {name: F.get("_parts", F.lit(at)) for at, name in enumerate(_PARTS)}
    given = lambda name: part[name] != ""
    kind = F.when(given("o_blank"), "blank").when(given("o_iri"), "iri").when(given("language"), None).when(~given("datatype"), "string")
    for name, datatype in DATATYPES.items():
        kind = kind.when(part["datatype"] == datatype, name)
    text = F.when(given("o_blank"), part["o_blank"]).when(given("o_iri"), unescaped(part["o_iri"])).otherwise(unescaped(part["text"]))
    is_triple = F.size("_parts") == len(_PARTS)
    rows = rows.select(
        *lines.columns, is_triple.alias("_is_triple"), F.when(given("s_blank"), part["s_blank"]).otherwise(unescaped(part["s_iri"])).alias("s"),
        unescaped(part["p"]).alias("p"), F.when(is_triple, kind).alias("o_type"), text.alias("_text"),
    )

    def value(column: str) -> Column:
        found = F.lit(None).cast(VALUE_TYPE[column])
        for name in ("iri", "blank", *DATATYPES):
            if value_column(name) == column:
                fits = (F.col("o_type") == name) & (F.col("_text").rlike(LEXICAL[name]) if name in LEXICAL else F.lit(True))
                found = F.when(fits, F.col("_text").try_cast(VALUE_TYPE[column])).otherwise(found)
        return found.alias(column)

    typed = rows.select("*", *(value(c) for c in OBJECT_COLUMNS))
    reason = (
        F.when(~F.col("_is_triple"), "syntax").when(F.col("o_type").isNull(), "datatype")
        .when(F.coalesce(*(F.col(c).cast("string") for c in OBJECT_COLUMNS)).isNull(), "value")
    )
    return typed.withColumn("reason", reason).drop("_is_triple", "_text")
