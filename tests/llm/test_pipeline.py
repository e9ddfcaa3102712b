import numpy as np
import pytest

import corpus_pipeline
from fjordgraph.llm.packing import BestFit

from .conftest import SCHEMA, odd_rows, prose


def made_document(i):
    """Made-up documents: every fifth toxic (the invented word "blurgh" stands for an insult), every seventh a table, some copies."""
    words = prose(i % 260, 80 + i % 50).split()
    if i % 5 == 0:
        words[40:40] = ["blurgh"]
    return (1000 + i, (" | " if i % 7 == 3 else " ").join(words), "en", f"s{i % 3}", 1)


def test_the_pipeline_keeps_clean_documents_and_their_tokens(spark, tmp_path):
    docs = [made_document(i) for i in range(300)]
    labels = [(1000 + i, int(i % 7 != 3), int(i % 5 == 0)) for i in range(240)]
    spark.createDataFrame([*docs, *odd_rows()], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    ids = {int(d) for d in kept["doc_id"].dropna() if d >= 1000}
    numbers = {d - 1000 for d in ids}
    assert not any(i % 5 == 0 for i in numbers) and not any(i % 7 == 3 for i in numbers)
    # documents from 260 on are copies of earlier ones, where those are of the same length
    assert len(numbers) > 100
    assert all(len(row.ids) == 4 * row.length for row in kept.itertuples())
    assert kept.groupby("sequence_id")["length"].sum().max() <= 1024


@pytest.mark.parametrize("seed", range(3))
def test_best_fit_needs_few_sequences_more_than_the_least_possible(seed):
    lengths = np.random.default_rng(seed).lognormal(5.5, 0.8, 5000).astype(int).clip(1, 1024)
    bins = BestFit()
    places = [bins.place(int(n)) for n in lengths]
    assert bins.made <= 1.02 * np.ceil(lengths.sum() / 1024) and len({n for n, _ in places}) == bins.made
