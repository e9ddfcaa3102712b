import random

import numpy as np
import pytest
from pyspark.sql import functions as F

WORDS = "the of and river stone walks quietly under bright morning light while seven old boats wait near harbour walls".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    """Made-up text for the tests."""
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + ("." if pick.random() < 0.1 else "") for _ in range(words)).capitalize()


def odd_rows() -> list[tuple]:
    """Nulls in every column, empty and long texts, repeated rows and ids, white space and wide characters."""
    base = prose(1, 90)
    texts = [
        base, base, base + " indeed", None, "", "   \n\t ", "one", "Zwei drei", prose(2, 5000), "a \n \n b   c\x0b d e f",
        "same line\nsame line\n\nsame line\n", "x " * 300, "# * $ % & | < >", "naïve café 🙂 " * 20, prose(3, 200).upper(), prose(4, 60),
    ]
    rows = [(10 + i, t, "en", f"src{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    return [*rows, rows[0], (11, prose(5, 70), None, None, None), (None, prose(6, 70), None, "src1", 1), (None, None, None, None, None)]


def reordered(docs):
    """``docs`` in another order each time it is read."""

    def shuffle(batches):
        for batch in batches:
            yield batch.sample(frac=1, random_state=np.random.default_rng())

    return docs.coalesce(1).mapInPandas(shuffle, docs.schema)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """The odd rows, with extra columns named like the operators' own."""
    docs = spark.createDataFrame(odd_rows(), SCHEMA)
    clashing = ("score", "shard", "slot", "row", "_row", "_repeats", "_copy", "copy", "repeats", "doc", "held", "part", "open", "task", "fingerprint", "size", "words", "start", "component", "target")
    return docs.withColumns({name: F.lit("own") for name in clashing})


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
