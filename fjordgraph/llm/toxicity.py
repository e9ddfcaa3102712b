"""Toxicity scores from two class-conditional Kneser-Ney language models.

One model is counted on documents labelled toxic, the other on ordinary ones. Both read text twice: as
four-symbol sequences over an alphabet of 32 symbols, in which a misspelt insult still looks like one, and
as words, each counted once per document. There are ever more words in a growing corpus, so their counts
stay in a Spark table. What a class has rarely seen falls back on counts that both classes share, so rare
expressions say little about either class.

A text is judged by the difference of its two log-likelihoods: per symbol over the whole text and over its
most toxic stretches, and for its most toxic words, so that a single insult in a long text is not averaged
away. A logistic curve, fitted on labelled documents that were not counted, turns these differences into a
probability.

Only telling words count: those that several toxic documents hold and that are many times likelier there.
Texts meet them in a join. A bitmap of their hashes, of a fixed size, tells every task which words are worth
sending, so most are never sent. Where it says so wrongly, the join finds nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .labels import Logistic, clean_labels, id_fold, sampled_texts
from .tables import stored

SYMBOLS = 32
ORDER = 4
STRETCHES = (8, 16)
TOP_WORDS = (1, 3)
# A telling word is in at least so many toxic documents and has at least this log-ratio, about seven times as likely.
TELLING_DOCUMENTS = 3
TELLING_RATIO = 2.0
BITMAP_BITS = 1 << 24
CALIBRATION_FOLDS = 5
CALIBRATION_ROWS = 20_000


def _alphabet() -> np.ndarray:
    """Byte to symbol: white space 0, letters 1-26 in either case, digits 27, punctuation 28, other bytes 29-31."""
    table = np.empty(256, np.int32)
    for byte in range(256):
        char = chr(byte).lower()
        if byte >= 128:
            table[byte] = 29 + byte % 3
        elif "a" <= char <= "z":
            table[byte] = ord(char) - 96
        else:
            table[byte] = 27 if char.isdigit() else 0 if byte <= 32 else 28
    return table


ALPHABET = _alphabet()
# Bytes of words: letters in lower case, digits, and all beyond ASCII. The others part words.
WORD_BYTES = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def sequences(text: str) -> np.ndarray:
    """The text's four-symbol sequences as numbers below ``SYMBOLS ** ORDER``; an empty text has two."""
    raw = b" " * ORDER + text.encode("utf-8", "replace") + b" "
    symbols = ALPHABET[np.frombuffer(raw, np.uint8)]
    keys = symbols[ORDER - 1 :].copy()
    for back in range(1, ORDER):
        keys |= symbols[ORDER - 1 - back : len(symbols) - back] << (5 * back)
    return keys


def words(text: str) -> np.ndarray:
    """64-bit hashes of the distinct words of a text."""
    found = set(text.encode("utf-8", "replace").translate(WORD_BYTES).split())
    return np.unique(np.array([xxhash.xxh3_64_intdigest(w) for w in found], np.uint64).view(np.int64))


def _discount(counts: np.ndarray) -> float:
    once, twice = (counts == 1).sum(), (counts == 2).sum()
    return once / (once + 2 * twice) if once and twice else 0.5


def _smoothed(counts: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Absolute discounting: rows are histories, columns next symbols, ``lower`` the backoff distribution."""
    discount = _discount(counts)
    total = counts.sum(1, keepdims=True)
    kinds = (counts > 0).sum(1, keepdims=True)
    held = np.maximum(counts - discount, 0) + discount * kinds * lower
    return np.where(total > 0, held / np.maximum(total, 1), lower)


def _continuation(counts: np.ndarray) -> np.ndarray:
    """Number of distinct symbols seen before each shorter sequence."""
    return (counts.reshape(SYMBOLS, -1) > 0).sum(0).reshape(-1, SYMBOLS)


def _backoff(counts: np.ndarray) -> np.ndarray:
    """Kneser-Ney distribution from continuation ``counts``, backing off to ever shorter histories."""
    if len(counts) == 1:
        return _smoothed(counts, np.full((1, SYMBOLS), 1 / SYMBOLS))
    return _smoothed(counts, np.tile(_backoff(_continuation(counts)), (SYMBOLS, 1)))


def log_ratios(counts: np.ndarray) -> np.ndarray:
    """Log-probability under the toxic model minus that under the ordinary one, for every sequence.

    ``counts`` has the ordinary counts in row 0 and the toxic counts in row 1.
    """
    shared = np.tile(_backoff(_continuation(counts.sum(0))), (SYMBOLS, 1))
    ordinary, toxic = (np.log(_smoothed(c.reshape(-1, SYMBOLS), shared)) for c in counts)
    return (toxic - ordinary).ravel().astype(np.float32)


def features(text: str, ratios: np.ndarray) -> list[float]:
    """Log-likelihood difference per symbol, over the text and its most toxic stretches, and the log length."""
    values = ratios[sequences(text)]
    sums = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    peaks = []
    for stretch in STRETCHES:
        size = min(stretch, len(values))
        peaks.append(float((sums[size:] - sums[:-size]).max()) / size)
    return [float(sums[-1]) / len(values), *peaks, float(np.log(len(values)))]


def _with_words(rows: pd.Series, tops: pd.Series) -> np.ndarray:
    """Features of texts, with the mean log-ratios of their most toxic words."""
    return np.array([[*row, *(float(np.sum(top[:n])) / n for n in TOP_WORDS)] for row, top in zip(rows, tops)])


def _count_expressions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of words for each batch, and those of sequences at the end."""
    counts = np.zeros((2, SYMBOLS**ORDER), np.int64)
    for batch in batches:
        held: tuple[list, list] = ([], [])
        for text, y in zip(batch["text"], batch["y"]):
            keys, seen = np.unique(sequences(text), return_counts=True)
            counts[int(y), keys] += seen
            held[int(y)].append(words(text))
        for y, found in enumerate(held):
            if found:
                keys, seen = np.unique(np.concatenate(found), return_counts=True)
                yield pd.DataFrame({"is_word": True, "key": keys, "ordinary": seen * (1 - y), "toxic": seen * y})
    used = np.flatnonzero(counts.any(0))
    yield pd.DataFrame({"is_word": False, "key": used, "ordinary": counts[0, used], "toxic": counts[1, used]})


class TellingWords:
    """The telling words of ``counts`` (``key, ordinary, toxic``: numbers of documents that hold a word).

    ``table`` has their ``key`` and ``ratio``: the log-probability under the toxic model minus that under
    the ordinary one. ``bitmap`` has a bit for each slot of a key that may be among them.
    """

    def __init__(self, counts: DataFrame, bits: int = BITMAP_BITS):
        kinds = ("ordinary", "toxic")
        sums = [F.count(F.lit(1)).alias("words")]
        for kind in kinds:
            sums += [F.coalesce(F.sum(kind), F.lit(0)).alias(kind), *(F.count_if(test).alias(f"{kind}_{name}") for name, test in (
                ("kinds", F.col(kind) > 0), ("once", F.col(kind) == 1), ("twice", F.col(kind) == 2)))]
        known = counts.agg(*sums).first()
        shared = (F.col("ordinary") + F.col("toxic") + 0.5) / (known["ordinary"] + known["toxic"] + 0.5 * (known["words"] + 1))
        logs = []
        for kind in kinds:
            once, twice, total = known[f"{kind}_once"], known[f"{kind}_twice"], known[kind]
            discount = once / (once + 2 * twice) if once and twice else 0.5
            backoff = discount * known[f"{kind}_kinds"] / total if total else 1.0
            logs.append(F.log(F.greatest(F.col(kind) - discount, F.lit(0.0)) / max(total, 1) + backoff * shared))
        rated = counts.select("key", "toxic", (logs[1] - logs[0]).alias("ratio"))
        telling = rated.where((F.col("toxic") >= TELLING_DOCUMENTS) & (F.col("ratio") >= TELLING_RATIO))
        self.table = stored(telling.select("key", "ratio"), "telling_words")
        slot = F.col("key").bitwiseAND(bits - 1)
        held = self.table.groupBy(F.shiftright(slot, 3).cast("int").alias("byte")).agg(
            F.bit_or(F.expr(f"shiftleft(1, int(key & {bits - 1} & 7))")).alias("bits")
        ).toArrow()
        self.bitmap = np.zeros(bits // 8, np.uint8)
        self.bitmap[held["byte"].to_numpy()] = held["bits"].to_numpy()


def possible(keys: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Those of ``keys`` whose slot in the bitmap is set."""
    slots = keys & (8 * len(bitmap) - 1)
    return keys[bitmap[slots >> 3] >> (slots & 7).astype(np.uint8) & 1 == 1]


class ToxicityModel:
    """Scores whole texts between 0 and 1; higher is likelier toxic. Null texts count as empty."""

    def __init__(self, ratios: np.ndarray, telling: TellingWords):
        self.ratios, self.telling = ratios, telling
        self.curve: Logistic | None = None

    def measured(self, docs: DataFrame, columns: list[str]) -> DataFrame:
        """For each row of ``docs``: ``doc`` (the named columns), ``features`` and ``tops``, the ratios of its most toxic words."""
        ratios, bitmap = self.ratios, self.telling.bitmap

        def measure(texts: pd.Series) -> pd.DataFrame:
            rows = [(features(text or "", ratios), possible(words(text or ""), bitmap)) for text in texts]
            return pd.DataFrame(rows, columns=["features", "words"])

        measures = F.pandas_udf(measure, "features array<double>, words array<long>")(F.col("text"))
        doc = F.struct(*(F.col(f"`{c}`") for c in columns)).alias("doc")
        rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), doc, measures.alias("m")), "toxicity_features")
        waiting = rows.where(F.size("m.words") > 0)
        found = (
            waiting.select("row", F.explode("m.words").alias("key"))
            .join(self.telling.table, "key")
            .groupBy("row")
            .agg(F.slice(F.sort_array(F.collect_list("ratio"), asc=False), 1, max(TOP_WORDS)).alias("tops"))
        )
        none = F.array().cast("array<double>")
        return rows.where(F.size("m.words") == 0).select("doc", "m.features", none.alias("tops")).union(
            waiting.join(found, "row", "left").select("doc", "m.features", F.coalesce("tops", none).alias("tops"))
        )

    def scored(self, docs: DataFrame, columns: list[str], name: str = "score") -> DataFrame:
        """The named columns of each row of ``docs``, and its text's score as ``name``."""
        curve = self.curve

        def scores(rows: pd.Series, tops: pd.Series) -> pd.Series:
            return pd.Series(curve(_with_words(rows, tops)) if len(rows) else [], dtype="float64")

        return self.measured(docs, columns).select("doc.*", F.pandas_udf(scores, T.DoubleType())("features", "tops").alias(name))


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", bitmap_bits: int = BITMAP_BITS) -> ToxicityModel:
    """Count both language models on every labelled document, except a fifth that fits the probability curve.

    The driver receives at most one row per sequence and ``bitmap_bits`` bits, a power of two on which scores
    do not depend. The curve is fitted on at most ``CALIBRATION_ROWS`` documents. Without labels
    every text scores the same.
    """
    known = clean_labels(labels, label)
    held = id_fold(F.col("doc_id"), CALIBRATION_FOLDS, "curve") == 0
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Labels grow with the corpus, so they are never sent whole to every task.
    counted = texts.join(known.where(~held).hint("merge"), "doc_id").select("text", "y")
    sums = stored(
        counted.mapInPandas(_count_expressions, "is_word boolean, key long, ordinary long, toxic long")
        .groupBy("is_word", "key")
        .agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")),
        "toxicity_counts",
    )
    counts = np.zeros((2, SYMBOLS**ORDER), np.float32)
    narrow = [F.col("key").cast("int").alias("key"), *(F.col(c).cast("float").alias(c) for c in ("ordinary", "toxic"))]
    for part in sums.where(~F.col("is_word")).select(*narrow).toArrow().to_batches():
        counts[0, part["key"]], counts[1, part["key"]] = part["ordinary"], part["toxic"]
    model = ToxicityModel(log_ratios(counts), TellingWords(sums.where("is_word"), bitmap_bits))
    sample = model.measured(sampled_texts(docs, known.where(held), CALIBRATION_ROWS), ["y"]).select("doc.y", "features", "tops").toPandas()
    if sample.empty:
        model.curve = Logistic(np.zeros((1, len(features("", model.ratios)) + len(TOP_WORDS))), np.array([0.0]))
    else:
        model.curve = Logistic(_with_words(sample["features"], sample["tops"]), sample["y"].to_numpy(float))
    return model
