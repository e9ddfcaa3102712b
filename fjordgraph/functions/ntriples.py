"""N-Triples text of stored triples, as JVM-side column expressions.

IRIs are written ``<...>`` with spaces, control characters and
``< > " { } | ^ ` \\`` percent-encoded as UTF-8 bytes; other characters stay.
Strings are quoted with backslash, quote, line feed and carriage return
escaped. Longs, doubles and years carry their XSD datatype; doubles use the
shortest round-trip text, with INF, -INF and NaN for the special values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..vocabulary import XSD

# Characters that may not appear raw inside an N-Triples IRI, besides controls.
IRI_SPECIALS = '<>"{}|^`\\'


def _iri_escaped_chars() -> list[str]:
    """Every character the IRI writer percent-encodes: C0 and C1 controls, space, DEL and the specials."""
    chars = [chr(c) for c in range(0x00, 0x21)]
    chars.append(chr(0x7F))
    chars += [chr(c) for c in range(0x80, 0xA0)]
    chars += list(IRI_SPECIALS)
    return chars


def _percent(ch: str) -> str:
    return "".join(f"%{b:02X}" for b in ch.encode("utf-8"))


def _regex_class(chars: list[str]) -> str:
    parts = []
    for ch in chars:
        code = ord(ch)
        parts.append(f"\\x{{{code:X}}}")
    return "[" + "".join(parts) + "]"


_ESCAPED = _iri_escaped_chars()
_NEEDS_ESCAPE = _regex_class(_ESCAPED)


def iri_text(iri: Column) -> Column:
    """``<iri>`` with the characters N-Triples forbids percent-encoded.

    The chain of replacements runs only for the rare IRIs that need it.
    """
    escaped = iri
    for ch in _ESCAPED:
        escaped = F.replace(escaped, F.lit(ch), F.lit(_percent(ch)))
    body = F.when(iri.rlike(_NEEDS_ESCAPE), escaped).otherwise(iri)
    return F.concat(F.lit("<"), body, F.lit(">"))


def string_text(text: Column) -> Column:
    """A quoted string literal with ``\\ " LF CR`` escaped."""
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    out = F.replace(out, F.lit('"'), F.lit('\\"'))
    out = F.replace(out, F.lit("\n"), F.lit("\\n"))
    out = F.replace(out, F.lit("\r"), F.lit("\\r"))
    return F.concat(F.lit('"'), out, F.lit('"'))


def double_lexical(value: Column) -> Column:
    """Shortest round-trip text: plain for 0.001 <= |x| < 1e7, else ``1.0E7`` style; INF, -INF, NaN."""
    return (
        F.when(F.isnan(value), F.lit("NaN"))
        .when(value == F.lit(float("inf")), F.lit("INF"))
        .when(value == F.lit(float("-inf")), F.lit("-INF"))
        .otherwise(value.cast("string"))
    )


def typed_text(lexical: Column, datatype: str) -> Column:
    return F.concat(string_text(lexical), F.lit(f"^^<{XSD}{datatype}>"))


def node_text(node: Column) -> Column:
    """A subject: blank nodes as ``_:label``, everything else as an IRI."""
    return F.when(node.startswith("_:"), node).otherwise(iri_text(node))


def object_text() -> Column:
    """The object of a stored triple row, by its ``o_type``."""
    kind = F.col("o_type")
    return (
        F.when(kind == "iri", iri_text(F.col("o_str")))
        .when(kind == "blank", F.col("o_str"))
        .when(kind == "string", string_text(F.col("o_str")))
        .when(kind == "gYear", typed_text(F.col("o_str"), "gYear"))
        .when(kind == "long", typed_text(F.col("o_long").cast("string"), "long"))
        .when(kind == "double", typed_text(double_lexical(F.col("o_double")), "double"))
        .when(
            kind == "dateTime",
            typed_text(F.date_format(F.col("o_ts"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), "dateTime"),
        )
    )


def triple_line() -> Column:
    """One N-Triples statement line for a stored triple row."""
    return F.concat_ws(" ", node_text(F.col("s")), iri_text(F.col("p")), object_text(), F.lit("."))
