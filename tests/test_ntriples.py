"""N-Triples export: escaping, datatypes and whole-statement lines."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fjordgraph.functions.ntriples import iri_text, string_text, double_lexical
from fjordgraph.plans import graph

from .fixtures import MEASURANDS, write_tables

LINE = re.compile(r'^(<[^<>"{}|^`\\\x00-\x20]*>|_:\S+) <[^<>"{}|^`\\\x00-\x20]*> (<[^<>"{}|^`\\\x00-\x20]*>|_:\S+|"(?:[^"\\\n\r]|\\.)*"(\^\^<[^>]*>)?) \.$')


def test_terms_escape_what_ntriples_forbids(spark):
    df = spark.createDataFrame(
        [("http://x/a b<c>\"{|}^`\\Å\u0001", 'say "hi"\\\nnext\rline', 1.0e7, 1.0e-4, 0.001, 123.25)],
        "iri string, text string, big double, small double, low double, plain double",
    )
    row = df.select(
        iri_text(F.col("iri")).alias("i"),
        string_text(F.col("text")).alias("t"),
        double_lexical(F.col("big")).alias("b"),
        double_lexical(F.col("small")).alias("s"),
        double_lexical(F.col("low")).alias("l"),
        double_lexical(F.col("plain")).alias("p"),
        double_lexical(F.lit(float("inf"))).alias("inf"),
        double_lexical(F.lit(float("-inf"))).alias("ninf"),
        double_lexical(F.lit(float("nan"))).alias("nan"),
    ).collect()[0]
    assert row.i == "<http://x/a%20b%3Cc%3E%22%7B%7C%7D%5E%60%5CÅ%01>"
    assert row.t == '"say \\"hi\\"\\\\\\nnext\\rline"'
    assert (row.b, row.s, row.l, row.p) == ("1.0E7", "1.0E-4", "0.001", "123.25")
    assert (row.inf, row.ninf, row.nan) == ("INF", "-INF", "NaN")


def test_export_writes_one_valid_line_per_triple(spark, tmp_path):
    # invented register rows with text that needs escaping
    stations = [
        ("Q1", 'Kai "Nord"\\\nby', "Sør by", 70.0, 1.0e7, "coastal", -5, 1990),
        ("Q2", "Plain", "Sør by", 60.0, 5.0, "inland", 10, 2001),
    ]
    base = write_tables(spark, str(tmp_path / "t"), stations=stations, measurements=[], measurands=MEASURANDS)
    lines = [r.line for r in graph.export_graph_ntriples(spark, base).collect()]
    size = graph.graph_size(spark, base).collect()[0].triples
    assert len(lines) == len(set(lines)) == size
    assert all(LINE.match(line) for line in lines), [l for l in lines if not LINE.match(l)][:3]
    ns = "http://wx.example/"
    assert f'<{ns}Q1> <http://www.w3.org/2000/01/rdf-schema#label> "Kai \\"Nord\\"\\\\\\nby" .' in lines
    assert f'<{ns}Q1> <{ns}municipality> <{ns}municipality/S%C3%B8r%20by> .' not in lines
    assert f'<{ns}Q1> <{ns}municipality> <{ns}municipality/Sør%20by> .' in lines
    assert f'<{ns}Q1> <{ns}longitude> "1.0E7"^^<http://www.w3.org/2001/XMLSchema#double> .' in lines
    assert f'<{ns}Q1> <{ns}elevation> "-5"^^<http://www.w3.org/2001/XMLSchema#long> .' in lines
    assert f'<{ns}Q2> <{ns}installedYear> "2001"^^<http://www.w3.org/2001/XMLSchema#gYear> .' in lines


def _unescape_literal(text: str) -> str:
    assert text.startswith('"') and text.endswith('"')
    out, i, body = [], 0, text[1:-1]
    while i < len(body):
        ch = body[i]
        if ch == "\\":
            out.append({"\\": "\\", '"': '"', "n": "\n", "r": "\r"}[body[i + 1]])
            i += 2
        else:
            assert ch not in '"\n\r'
            out.append(ch)
            i += 1
    return "".join(out)


def _unescape_iri(text: str) -> str:
    import urllib.parse

    assert text.startswith("<") and text.endswith(">")
    body = text[1:-1]
    assert not any(c in body for c in '<>"{}|^`\\ ') and not any(ord(c) < 0x21 or 0x7F <= ord(c) < 0xA0 for c in body)
    return urllib.parse.unquote(body, errors="strict")


_texts = st.lists(st.text(alphabet=st.characters(blacklist_categories=["Cs"]), max_size=12), min_size=1, max_size=40)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(_texts)
def test_escaped_terms_decode_back_to_the_original(spark, texts):
    # random text made up for the test; percent signs are left out of IRIs, which keep them as they are
    iris = ["http://x/" + t.replace("%", "") for t in texts]
    df = spark.createDataFrame(list(zip(texts, iris)), "t string, i string")
    rows = df.select(string_text(F.col("t")).alias("lt"), iri_text(F.col("i")).alias("it"), "t", "i").collect()
    for r in rows:
        assert _unescape_literal(r.lt) == r.t
        assert _unescape_iri(r.it) == r.i
