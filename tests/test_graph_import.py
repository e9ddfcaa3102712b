"""N-Triples lines read into the stored triple table."""

import os

from pyspark.sql import functions as F

from fjordgraph.functions.ntriples_lines import parsed_lines
from fjordgraph.functions.terms import TRIPLE_COLUMNS
from fjordgraph.plans import graph
from fjordgraph.plans.graph_import import import_ntriples, rejected_lines

from .conftest import assert_same_bag, spark_rows

XSD = "http://www.w3.org/2001/XMLSchema#"


def _objects(spark, objects):
    lines = spark.createDataFrame([(i, f"<urn:s> <urn:p> {o} .") for i, o in enumerate(objects)], "i int, value string")
    return parsed_lines(lines).orderBy("i").collect()


def test_escapes_stand_for_their_text(spark):
    # made-up strings: the written form and what it stands for
    slash, mark, separator = chr(92), chr(0xFEFF), chr(0x2028)
    cases = {
        f"M{slash}u00E5l {slash}U0001F327": "M" + chr(0xE5) + "l " + chr(0x1F327), f"{slash * 2}u00E5": f"{slash}u00E5", f"{slash * 3}u0041": f"{slash}A",
        f'a{slash}tb{slash}n{slash}"c{slash}"': 'a' + chr(9) + 'b' + chr(10) + '"c"', "": "", "  A" + chr(0x30A) + " x ": "  A" + chr(0x30A) + " x ",
        f"{slash}uFEFFx": f"{mark}x", "a . # b": "a . # b", "<urn:x>": "<urn:x>", f"$1{separator}": f"$1{separator}",
        chr(0xE9) * 30_000 + f"{slash}n" * 30_000: chr(0xE9) * 30_000 + chr(10) * 30_000,
    }
    rows = _objects(spark, [f'"{written}"' for written in cases])
    assert [(r.o_type, r.o_str, r.reason) for r in rows] == [("string", text, None) for text in cases.values()]


def test_the_datatype_decides_the_column(spark):
    rows = _objects(spark, [f'"-5"^^<{XSD}long>', f'"1.0E7"^^<{XSD}double>', f'"-INF"^^<{XSD}double>', f'"0990"^^<{XSD}gYear>', f'"x"^^<{XSD}string>', "<urn:a%20b>", "_:b1"])
    found = [(r.o_type, r.o_str, r.o_long, r.o_double) for r in rows]
    assert found == [
        ("long", None, -5, None), ("double", None, None, 1e7), ("double", None, None, float("-inf")), ("gYear", "0990", None, None),
        ("string", "x", None, None), ("iri", "urn:a%20b", None, None), ("blank", "_:b1", None, None),
    ]


def test_what_cannot_be_stored_has_a_reason(spark):
    rows = _objects(spark, ['"c', r'"\x"', r'"\uD800"', r'"\U0000D800"', "<a b>", '"x"@no', f'"x"^^<{XSD}date>', f'"1d"^^<{XSD}double>', f'"99999999999999999999"^^<{XSD}long>', '""'])
    assert [r.reason for r in rows] == ["syntax"] * 5 + ["datatype"] * 2 + ["value"] * 2 + [None]


def test_an_exported_graph_comes_back(spark, odd_dir, tmp_path):
    lines = graph.export_graph_ntriples(spark, odd_dir)
    files = str(tmp_path / "files")
    # a made-up comment and a triple that breaks off
    more = spark.createDataFrame([("",), ("# note",), ('<urn:a> <urn:b> "c',)], "line string")
    lines.union(lines).union(more).write.text(files)
    triples = import_ntriples(spark, files, str(tmp_path / "out"))
    assert_same_bag(spark_rows(graph.ntriples_lines(triples)), spark_rows(lines))
    text = graph.build_asset_graph(spark, odd_dir).where("o_type <> 'iri'").select(*[F.col(c) for c in TRIPLE_COLUMNS[1:]])
    assert_same_bag(spark_rows(triples.where("o_type <> 'iri'").select(*TRIPLE_COLUMNS[1:])), spark_rows(text))
    rejected = rejected_lines(spark, str(tmp_path / "out")).collect()
    assert [(r.line, r.reason) for r in rejected] == [('<urn:a> <urn:b> "c', "syntax")]
    assert os.path.basename(rejected[0].file) in os.listdir(files)


def test_no_files_give_an_empty_graph(spark, tmp_path):
    os.makedirs(tmp_path / "files")
    (tmp_path / "files" / "empty.nt").write_text("# nothing here\n\n")
    assert import_ntriples(spark, str(tmp_path / "files"), str(tmp_path / "out")).isEmpty()
