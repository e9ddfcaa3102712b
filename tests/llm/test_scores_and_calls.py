import json

import numpy as np
import pytest
import xxhash

from fjordgraph.llm import tool_calls
from fjordgraph.llm.quality import fit_quality
from fjordgraph.llm.tables import stored
from fjordgraph.llm.tool_calls import link_tool_calls, schema_errors
from fjordgraph.llm.toxicity import TellingWords, fit_toxicity, possible, words

from .conftest import SCHEMA, odd_rows, prose


def scored(model, docs):
    return {r["doc_id"]: r["s"] for r in docs.select("doc_id", model.score(docs["text"]).alias("s")).collect()}


def toxicity(model, docs):
    return {r["doc_id"]: r["score"] for r in model.scored(docs.select("doc_id", "text"), ["doc_id"]).collect()}


def test_toxic_words_raise_the_score_of_unseen_texts(spark, odd_docs, no_docs):
    # made-up texts; the invented word "blurgh" stands for an insult
    def text(i):
        words = prose(i, 80).split()
        return " ".join([*words[:40], "blurgh", *words[40:]] if i % 3 == 0 else words)

    docs = spark.createDataFrame([(i, text(i), "en", "s", 1) for i in range(300)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)] + [(None, 1), (3, None), (3, 1)], "doc_id long, toxic int")
    scores = toxicity(fit_toxicity(docs, labels), docs)
    assert all((scores[i] >= 0.3) == (i % 3 == 0) for i in range(200, 300))
    assert toxicity(fit_toxicity(docs, labels, bitmap_bits=8), docs) == pytest.approx(scores)
    blank = fit_toxicity(odd_docs, labels.limit(0))
    found = blank.scored(odd_docs, ["doc_id"]).collect()
    assert len(found) == len(odd_rows()) and all(0 <= r["score"] <= 1 for r in found)
    assert fit_toxicity(no_docs, labels).scored(no_docs, ["doc_id"]).count() == 0


def test_words_count_once_and_rare_ones_say_nothing(spark):
    assert words("Trash, trash! TRASH").tolist() == words("trash").tolist()
    assert len(words("")) == len(words(" .,\n")) == 0
    common, insult, rare = (int(words(w)[0]) for w in ("river", "blurgh", "seldom"))  # "blurgh" is an invented insult
    counts = spark.createDataFrame([(common, 900, 100), (insult, 0, 80), (rare, 0, 1)], "key long, ordinary long, toxic long")
    telling = TellingWords(counts)
    assert [(r["key"], r["ratio"] > 2) for r in telling.table.collect()] == [(insult, True)]
    assert possible(np.array([common, insult, rare]), telling.bitmap).tolist() == [insult]


def test_words_never_share_counts():
    # invented words, of which two are equal in the last 20 bits of their hashes
    places = {}
    for word in (f"w{i}" for i in range(10_000)):
        other = places.setdefault(xxhash.xxh3_64_intdigest(word) % 2**20, word)
        if other != word:
            break
    assert other != word and words(other).tolist() != words(word).tolist()


def test_poor_texts_score_low(spark, odd_docs):
    def text(i):
        return " | ".join(prose(i, 60).split()) if i % 4 == 0 else " ".join([prose(i, 5).split()[0]] * 70) if i % 4 == 1 else prose(i, 80)

    docs = spark.createDataFrame([(i, text(i), "en", "s", 1) for i in range(300)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 > 1)) for i in range(200)], "doc_id long, quality int")
    scores = scored(fit_quality(docs, labels), docs)
    assert all((scores[i] >= 0.5) == (i % 4 > 1) for i in range(200, 300))
    blank = fit_quality(odd_docs, labels.limit(0))
    assert len(scored(blank, odd_docs)) <= len(odd_rows())


TOOLS = [("add", json.dumps({"type": "object", "required": ["a"], "properties": {"a": {"type": "integer"}}}))]


def test_calls_meet_their_results_in_order(spark):
    # made-up turns of a conversation with tools
    use = lambda i: json.dumps({"a": {"$result": i}})
    calls = {
        1: [("x", "add", '{"b": "é", "a": 1}'), ("y", "add", use("z"))], 3: [("z", "add", use("x")), ("p", "add", use("q"))],
        5: [("q", "add", use("p")), ("x", "add", "{}"), ("w", "sub", "{}"), ("v", "add", '{"a": true}'), (None, "add", "{}"), ("u", "add", "not json")],
    }
    rows = [(1, t, "say", c, None) for t, c in calls.items()]
    rows += [(1, 2, "one", None, "x"), (1, 4, "two", None, "x"), (1, 6, "3", None, "z"), (1, 7, "4", None, "nobody"), (2, 1, "5", None, "x"), (None, None, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, text string, calls array<struct<id:string,name:string,arguments:string>>, call_id string")
    found = {(r["conv_id"], r["call_id"], r["turn"]): r for r in link_tool_calls(turns, spark.createDataFrame(TOOLS, "name string, parameters string")).collect()}
    assert {k[1:]: (r["status"], r["step"]) for k, r in found.items() if k[0] == 1} == {
        ("x", 1): ("linked", 0), ("z", 3): ("linked", 1), ("y", 1): ("no_result", 2), ("p", 3): ("circular", None), ("q", 5): ("circular", None),
        ("x", 5): ("repeated_id", None), ("w", 5): ("invalid", 0), ("v", 5): ("invalid", 0), ("u", 5): ("invalid", 0), (None, 5): ("no_id", None),
        ("nobody", None): ("no_call", None),
    }
    assert found[1, "x", 1]["record"] == '{"arguments":{"a":1,"b":"é"},"id":"x","name":"add","result":"one"}'
    assert found[2, "x", None]["status"] == "no_call"


CALLS = "conv_id long, turn long, text string, calls array<struct<id:string,name:string,arguments:string>>, call_id string"


@pytest.mark.parametrize("arguments, parameters, errors", [
    ('{"a": 1e999}', "{}", ["arguments are not JSON"]), ('{"a": NaN}', "{}", ["arguments are not JSON"]),
    (r'{"a": "\ud800"}', "{}", ["arguments are not JSON"]), ('{"a": %s}' % ("[" * 3000 + "]" * 3000), "{}", ["arguments are not JSON"]),
    ('{"a": null}', '{"properties": {"a": {"type": ["string", "null"]}}}', []), ('{"a": 1}', '{"properties": {"a": {"type": ["string", "null"]}}}', ["$.a: not of type string or null"]),
    ("{}", '{"type": "thing"}', ["the tool's schema can't be used"]), ('{"a": 1}', '{"properties": {"a": true}}', []), ("{}", "{broken", ["the tool's schema can't be used"]),
    ('{"a": 1}', '{"properties": {"a": false}}', ["$.a: not allowed"]), ('{"a": 1}', '{"properties": 3}', ["the tool's schema can't be used"]), (None, "{}", []),
])
def test_any_argument_and_schema_gives_a_status(spark, arguments, parameters, errors):
    turns = spark.createDataFrame([(1, 1, "say", [("x", "t", arguments)], None), (1, 2, "done", None, "x")], CALLS)
    (row,) = link_tool_calls(turns, spark.createDataFrame([("t", parameters), ("t", parameters + " ")], "name string, parameters string")).collect()
    assert (row["status"], row["errors"]) == ("invalid" if errors else "linked", errors) and json.loads(row["record"])["id"] == "x"


def test_long_chains_are_ordered_in_few_passes(spark, monkeypatch):
    # made-up calls: each uses the one after it and, in every third case, the one after that
    passes = []
    monkeypatch.setattr(tool_calls, "stored", lambda df, name: passes.append(name) or stored(df, name))
    uses = lambda i: [{"$result": str(k)} for k in ([i + 1, i + 2] if i % 3 == 0 else [i + 1])]
    turns = [(1, i, "say", [(str(i), "add", json.dumps({"a": uses(i)}))], None) for i in range(300)]
    found = link_tool_calls(spark.createDataFrame(turns, CALLS), spark.createDataFrame(TOOLS, "name string, parameters string")).collect()
    assert {int(r["call_id"]): r["step"] for r in found} == {i: 299 - i for i in range(300)} and len(passes) < 25


def test_no_calls_and_no_tools(spark):
    none = spark.createDataFrame([], CALLS)
    assert link_tool_calls(none, spark.createDataFrame([], "name string, parameters string")).count() == 0


def test_schema_errors_name_the_place():
    schema = {"type": "object", "additionalProperties": False, "properties": {"n": {"type": "array", "items": {"type": "number", "maximum": 3}}}}
    assert schema_errors({"n": [1, 9, "x"], "m": 0}, schema) == ["$.m: unknown", "$.n[1]: out of bounds", "$.n[2]: not of type number"]
