import random
from collections import defaultdict

import numpy as np
import xxhash
from pyspark.sql import functions as F

from fjordgraph.llm.components import connected_components
from fjordgraph.llm.minhash import edited_text, fingerprint_documents, shingle_hashes
from fjordgraph.llm.simhash import linked_fingerprints, near_duplicates, simhash, without_near_duplicates

from .conftest import SCHEMA, odd_rows, prose, reordered


def groups(edges):
    root = {n: n for e in edges for n in e}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in edges:
        a, b = top(a), top(b)
        root[max(a, b)] = min(a, b)
    return {n: top(n) for n in root}


def test_fingerprint_bits_are_majorities():
    text = "The Quick brown  fox\njumps over THE lazy dog again"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    bits = sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))
    assert simhash(text) % 2**64 == bits
    assert simhash(" \n") == 0


def test_links_match_all_pairs(spark):
    pick = random.Random(3)
    prints = set()
    for _ in range(120):
        base = pick.getrandbits(64)
        prints |= {base} | {base ^ sum(1 << b for b in pick.sample(range(64), pick.randint(1, 7))) for _ in range(6)}
    signed = sorted(int(np.uint64(p).astype(np.int64)) for p in prints)
    expected = {(a, b) for i, a in enumerate(signed) for b in signed[i + 1 :] if ((a ^ b) % 2**64).bit_count() <= 4}
    frame = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    assert {tuple(r) for r in linked_fingerprints(frame).collect()} == expected
    assert len(expected) > 100


def test_components_of_chains_stars_and_circles(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 240)]
    circle = [(300, 301), (301, 302), (302, 300), (400, 400)]
    edges = [*chain, *star, *circle]
    found = connected_components(spark.createDataFrame(edges, "u long, v long")).collect()
    assert {r["node"]: r["component"] for r in found} == groups(edges)


def test_documents_get_the_smallest_reachable_id(odd_docs):
    prints = defaultdict(list)
    for row in odd_rows():
        prints[simhash(row[1] or "")].append(row[0])
    values = list(prints)
    root = groups([(i, j) for i, a in enumerate(values) for j, b in enumerate(values) if i <= j and ((a ^ b) % 2**64).bit_count() <= 4])
    smallest = defaultdict(list)
    for i, value in enumerate(values):
        smallest[root[i]] += [d for d in prints[value] if d is not None]
    expected = sorted((str(d), str(min(smallest[root[i]], default=None))) for i, v in enumerate(values) for d in prints[v])
    assert sorted((str(r["doc_id"]), str(r["component_id"])) for r in near_duplicates(odd_docs).collect()) == expected
    kept = without_near_duplicates(odd_docs).collect()
    assert len(kept) == len(set(root.values()))


def test_one_of_each_group_stays_when_a_second_reading_has_another_order(spark):
    docs = spark.createDataFrame([(i, prose(i % 60, 90), "en", "s", 1) for i in range(120)], SCHEMA)
    assert sorted(r["doc_id"] for r in without_near_duplicates(reordered(docs)).collect()) == list(range(60))


def test_likeness_estimates_the_share_of_common_shingles(spark):
    texts = {i: prose(i, 400) for i in range(12)} | {20: prose(11, 400), 21: ""}
    docs = spark.createDataFrame([(i, t) for i, t in texts.items()], "doc_id long, text string").repartition(3)
    rows = {r["doc_id"]: r for r in fingerprint_documents(docs).collect()}
    order = sorted(texts, reverse=True)
    share = lambda a, b: len(set(a) & set(b)) / len(set(a) | set(b))
    for doc_id, following in zip(order, order[1:] + order[:1]):
        edited = edited_text(texts[doc_id], texts[following])
        true = share(shingle_hashes(texts[doc_id]).tolist(), shingle_hashes(edited).tolist())
        assert abs(rows[doc_id]["near_edited"] - true) < 0.12
    assert rows[20]["near_next"] == 1.0 and rows[20]["fingerprint"] == rows[11]["fingerprint"]
    assert rows[21]["near_edited"] == 1.0 and rows[21]["near_next"] < 0.1


def test_odd_documents_and_empty_tables(odd_docs, no_docs):
    assert fingerprint_documents(odd_docs).count() == len(odd_rows())
    assert fingerprint_documents(odd_docs).where(F.col("doc_id") == 13).first()["n_chars"] == 0
    assert fingerprint_documents(no_docs).count() == near_duplicates(no_docs).count() == 0
