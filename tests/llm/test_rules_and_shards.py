import re
import zlib
from collections import Counter, defaultdict

from fjordgraph.llm.divergence import check_quality, text_statistics
from fjordgraph.llm.sharding import shard_documents

from .conftest import SCHEMA, odd_rows, prose


def counted(text):
    """The statistics of one text, by direct reading."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_statistics_match_a_direct_reading(odd_docs):
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    found = Counter((r["doc_id"], *(r[c] for c in columns)) for r in text_statistics(odd_docs).collect())
    assert found == Counter((r[0], *counted(r[1] or "")) for r in odd_rows())


def test_prose_is_kept_and_what_only_looks_like_it_is_not(spark):
    good = [(i, prose(i, 120 + i), "en", "s", 1) for i in range(60)]
    table = " | ".join(prose(77, 150).split())
    shouting = prose(78, 160).upper()
    marks = "%%% ".join(prose(79, 160).split())
    docs = spark.createDataFrame([*good, (100, table, "en", "s", 1), (101, shouting, "en", "s", 1), (102, marks, "en", "s", 1), (103, prose(5, 49), "en", "s", 1)], SCHEMA)
    kept = {r["doc_id"]: (r["kept"], r["base_failed"]) for r in check_quality(docs).collect()}
    assert all(kept[i] == (True, False) for i in range(60))
    assert kept[101] == kept[102] == (False, False)
    assert kept[100][0] is False
    assert kept[103] == (False, True)


def test_lists_of_words_in_ordinary_dress_are_not_kept(spark):
    # made-up keyword lists: capitals and full stops as in prose, but none of the commonest words
    common = {"the", "of", "and"}
    lists = [" ".join(w for w in prose(i, 300).split() if w.lower().strip(".") not in common) for i in range(100, 105)]
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in enumerate([*(prose(i, 200) for i in range(60)), *lists])], SCHEMA)
    assert {r["doc_id"] for r in check_quality(docs).collect() if r["kept"]} == set(range(60))


def test_shards_hold_every_row_once_and_in_order(odd_docs):
    rows = shard_documents(odd_docs).collect()
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in rows) == Counter(
        (r[0], len((r[1] or "").encode()) + 1, zlib.crc32((r[1] or "").encode())) for r in odd_rows()
    )
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_a_new_shard_takes_rows_only_into_itself_and_weights_count(spark):
    docs = spark.range(40_000).selectExpr("id AS doc_id", "'x' AS text")
    rows = shard_documents(docs, (1.0, 1.0, 2.0)).collect()
    size = Counter(r["shard"] for r in rows)
    assert abs(size[2] / len(rows) - 0.5) < 0.02 and abs(size[0] / len(rows) - 0.25) < 0.02
    moved = [r for r in rows if r["grown_shard"] != r["shard"]]
    assert {r["grown_shard"] for r in moved} == {3}
    grown = {r["doc_id"]: r["shard"] for r in shard_documents(docs, (1.0, 1.0, 2.0, 2.0)).collect()}
    assert all(grown[r["doc_id"]] == r["grown_shard"] for r in rows)


def test_empty_tables(no_docs):
    assert check_quality(no_docs).count() == 0
    assert shard_documents(no_docs).count() == 0
