import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fjordgraph.llm.merkle import FIELDS, build_manifest, folded, record_digest, siblings

from .conftest import SCHEMA, odd_rows, prose


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    doc_id, text, lang, source, n_chars = row
    values = (doc_id, source, lang, n_chars, text)
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(digests):
    """The root over ``digests`` and the siblings of each, by hashing level after level."""
    proofs, held = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = range(0, len(digests), 16)
        for at in runs:
            for i in range(at, min(at + 16, len(digests))):
                for k in held[i]:
                    proofs[k] += digests[at:i] + digests[i + 1 : at + 16]
        held = [[k for h in held[at : at + 16] for k in h] for at in runs]
        digests = [sha(*digests[at : at + 16]) for at in runs]
    return digests[0], proofs


def expected(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[3]].append((row[0] is not None, row[0] or 0, leaf(row)))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    subs = {name: climb([d for *_, d in sorted(groups[name])]) for name in names}
    root, tops = climb([subs[name][0] for name in names])
    return sorted(
        (d, subs[name][0], root, sha(*own, *top))
        for name, top in zip(names, tops) for (*_, d), own in zip(sorted(groups[name]), subs[name][1])
    )


def found(manifest):
    proof = F.sha2(siblings(F.col("path")), 256)
    return sorted(map(tuple, manifest.select("leaf", "subroot", "root", proof).collect()))


CASES = {
    "odd": odd_rows(), "one": odd_rows()[:1], "one source": [(i, prose(i, 3), "en", "s", i) for i in range(17)],
    "sources of every height": [(i, f"t{i}", "en", f"s{min(i % 40, 1 + i % 2 * 20)}", 1) for i in range(700)] + [(9999, "x", None, None, None)],
}


@pytest.mark.parametrize("rows", CASES.values(), ids=CASES)
def test_manifest_matches_hashing_level_after_level(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3).withColumns({n: F.lit("own") for n in ("leaf", "tree", "pos", "path", "root", "row")})
    manifest = build_manifest(docs)
    assert found(manifest) == expected(rows)
    assert manifest.where(folded(F.col("leaf"), F.col("path")) != F.col("root")).isEmpty()


def test_a_changed_row_is_found(spark):
    docs = spark.createDataFrame([(i, "Stone", "en", f"s{i % 3}", 5) for i in range(60)], SCHEMA)
    changed = docs.withColumn("text", F.when(F.col("doc_id") == 7, "stone").otherwise(F.col("text")))
    kept = build_manifest(docs.withColumn("now", record_digest(*(F.col(f) for f in FIELDS)))).join(
        changed.select("doc_id", record_digest(*(F.col(f) for f in FIELDS)).alias("now")), "doc_id")
    assert [r["doc_id"] for r in kept.where(folded(F.col("now"), F.col("path")) != F.col("root")).collect()] == [7]


def test_distant_ancestors_are_copied(spark, monkeypatch):
    from fjordgraph.llm import merkle

    monkeypatch.setattr(merkle, "MEETING_LEVELS", 1)
    rows = CASES["sources of every height"]
    assert found(build_manifest(spark.createDataFrame(rows, SCHEMA))) == expected(rows)


def test_an_empty_table_has_no_rows(no_docs):
    assert build_manifest(no_docs).count() == 0
