import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from tokenizers import Tokenizer

from fjordgraph.llm import mixing
from fjordgraph.llm.mixing import mix_documents, mixed_corpus, source_targets
from fjordgraph.llm.packing import pack_documents
from fjordgraph.llm.token_files import decode_segment, encode_segment, read_token_files, write_token_files
from fjordgraph.llm.tokens import Encoder, default_tokenizer
from fjordgraph.sources.store import run_dir

from .conftest import SCHEMA, odd_rows, prose, reordered


@pytest.fixture(scope="module")
def whole():
    """Ids of a text encoded in one go."""
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from([*" \n\tab'sZé.,1 \x00", "<|endoftext|>"]), max_size=40).map("".join))
def test_pieces_encode_like_the_whole_text(text):
    encode = test_pieces_encode_like_the_whole_text.__dict__.setdefault("encoder", Encoder(default_tokenizer()))
    expected = encode.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encode([text])[0], "<u4").tolist() == expected


@settings(max_examples=60, deadline=None)
@given(arrays(np.uint32, st.integers(0, 1500), elements=st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1))))
def test_segments_round_trip(ids):
    data = encode_segment(ids)
    assert (decode_segment(data) == ids).all() and len(decode_segment(data)) == len(ids)
    assert (decode_segment(data, 1, 3) == ids[256:768]).all()


def test_token_files_return_every_document_in_order(spark, odd_docs, whole):
    path = run_dir(spark, "token_files_test")
    write_token_files(odd_docs.repartition(4), path)
    rows = sorted(read_token_files(spark, path).collect(), key=lambda r: r["start"])
    ids = [r["doc_id"] for r in rows]
    assert ids == sorted(ids, key=lambda d: -1 if d is None else d)
    assert [r["start"] for r in rows] == [0, *np.cumsum([r["n_tokens"] for r in rows])[:-1].tolist()]
    expected = Counter((r[0], np.array([*whole(r[1]), 2], "<u4").tobytes()) for r in odd_rows())
    assert Counter((r["doc_id"], bytes(r["ids"])) for r in rows) == expected


def test_packing_places_every_token_once(odd_docs, whole):
    pieces = pack_documents(odd_docs).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
        texts[p["doc_id"]].append(p)
        assert len(p["ids"]) == 4 * p["length"]
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [0, *np.cumsum([n for _, n in places])[:-1].tolist()]
        assert sum(n for _, n in places) <= 1024
    long = sorted(texts[18], key=lambda p: p["piece"])
    assert b"".join(bytes(p["ids"]) for p in long) == np.array([*whole(odd_rows()[8][1]), 2], "<u4").tobytes()
    assert [p["length"] for p in long[1:]] == [1024] * (len(long) - 1) and len(long) > 4
    assert zlib.crc32(bytes(texts[13][0]["ids"])) == zlib.crc32(b"\2\0\0\0")


def test_targets_stop_at_three_times_the_source(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 5), ("c", 300), ("d", 95), (None, 0)], "source string, size long")
    targets = {r["source"]: r["target"] for r in source_targets(sizes).collect()}
    # 500 words by weights 1, 2, 3, 1, 2; b is full at 15 and the empty source at 0
    assert targets == pytest.approx({"a": 97, "b": 15, "c": 291, "d": 97, None: 0})


def test_the_mix_comes_near_its_targets_and_reruns_agree(spark):
    rows = [(i, prose(i, 20 + i * 37 % 300), "en", f"s{i % 4 if i % 3 else 0}", 1) for i in range(1500)]
    docs = spark.createDataFrame(rows, SCHEMA)
    first, again = (sorted(map(tuple, mix_documents(docs).collect())) for _ in range(2))
    assert first == again and len(first) == len(rows)
    taken, target = Counter(), {}
    for _, _, size, source_size, wanted, repeats in first:
        assert 0 <= repeats <= 3
        taken[source_size] += size * repeats
        target[source_size] = wanted
    assert all(abs(taken[s] - target[s]) < 0.005 * target[s] for s in target)
    assert mixed_corpus(docs).count() == sum(r[-1] for r in first)


def test_large_sources_are_drawn_in_ever_fewer_parts(spark, monkeypatch):
    monkeypatch.setattr(mixing, "PART_ROWS", 30)
    rows = [(i, prose(i, 20 + i * 37 % 90), "en", f"s{i % 4 if i % 3 else 0}", 1) for i in range(900)]
    taken, targets = Counter(), {}
    for r in mix_documents(spark.createDataFrame(rows, SCHEMA)).collect():
        source = rows[r["doc_id"]][3]
        taken[source] += r["size"] * r["repeats"]
        targets[source] = r["target"]
    assert sum(taken.values()) and all(abs(taken[s] - t) < 0.01 * t for s, t in targets.items())


def test_the_mix_takes_the_same_documents_in_any_order(spark):
    rows = [(i, prose(i, 20 + i * 37 % 300), "en", f"s{i % 3}", 1) for i in range(300)]
    docs = spark.createDataFrame(rows, SCHEMA)
    expected = Counter({r["doc_id"]: r["repeats"] for r in mix_documents(docs).collect()})
    assert Counter({r["doc_id"]: r["repeats"] for r in mix_documents(docs.repartition(5)).collect()}) == expected
    assert Counter(r["doc_id"] for r in mixed_corpus(reordered(docs)).collect()) == expected


def test_odd_and_empty_tables(odd_docs, no_docs, spark):
    mix = mix_documents(odd_docs)
    assert mix.count() == len(odd_rows())
    corpus = mixed_corpus(odd_docs)
    assert corpus.columns == odd_docs.columns and corpus.count() == sum(r["repeats"] for r in mix.collect())
    assert mix_documents(no_docs).count() == pack_documents(no_docs).count() == 0
    path = run_dir(spark, "no_tokens")
    write_token_files(no_docs, path)
    assert read_token_files(spark, path).count() == 0
