"""Quality rules by distribution divergence.

A document's characters are sorted into classes and its words counted against the commonest words of its
language. Both histograms are compared by Jensen-Shannon distance with a reference for the language: the
shares over all documents that pass the base rules. Text that only looks like prose, such as tables,
shouting or lines of symbols, lies far from its reference. A histogram judges only texts with enough
words to fill it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import stored

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
FEWEST_WORDS = 50
MOST_REPEATED_PERCENT = 50
FEWEST_WORDS_FOR_COMMON = 150
FARTHEST_CHARACTERS = 0.2
FARTHEST_WORDS = 0.75  # of the distance of a text without common words
PLACE_BITS = 26

# The eight commonest words of each language.
COMMON_WORDS = {
    "en": ("the", "of", "and", "to", "in", "is", "that", "for"),
    "de": ("der", "die", "und", "in", "den", "von", "zu", "das"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un"),
    "es": ("de", "la", "que", "el", "en", "y", "a", "los"),
}
# Capitals, digits and sentence marks. Lower case is a class too, and so is everything else but white space.
CHARACTER_CLASSES = (r"\p{Lu}", r"\p{Nd}", r"[.,;:!?'\"()\-]")


def _step(df: DataFrame, *keep: str, **new: Column) -> DataFrame:
    """``df`` with computed columns that later steps read as values, however often they use them."""
    row = F.explode(F.array(F.struct(*[value.alias(name) for name, value in new.items()])))
    return df.select(*keep, row.alias("_new")).select(*keep, "_new.*")


def _matches(text: Column, pattern: str) -> Column:
    """Number of characters of ``text`` that match a class of characters."""
    return F.char_length(text) - F.char_length(F.regexp_replace(text, f"{pattern}+", ""))


def _occurrences(text: Column, part: str) -> Column:
    """How often ``part``, of plain letters and spaces, stands in ``text``."""
    return ((F.octet_length(text) - F.octet_length(F.replace(text, F.lit(part), F.lit("")))) / len(part)).cast("int")


def _sum(terms: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, terms)


def js_distance(counts: list[Column], reference: list[Column]) -> Column:
    """Jensen-Shannon distance (0 to 1) of two histograms given as counts; 0 if either is empty."""
    total, expected = _sum(counts), _sum(reference)

    def part(share: Column, middle: Column) -> Column:
        return F.when(share > 0, share * F.log2(share / middle)).otherwise(F.lit(0.0))

    terms = []
    for count, known in zip(counts, reference):
        p, q = count / total, known / expected
        terms.append((part(p, (p + q) / 2) + part(q, (p + q) / 2)) / 2)
    return F.when((total > 0) & (expected > 0), F.sqrt(F.greatest(F.lit(0.0), _sum(terms)))).otherwise(F.lit(0.0))


def _repeated_words(df: DataFrame, *keep: str) -> DataFrame:
    """Add ``n_repeat_words``: words inside windows of three words that occur more than once in ``words``.

    Windows are sorted as numbers that hold the top of their hash and their place, so equal ones meet;
    the whole hashes are compared then.
    """
    at: Callable[[str, Column], Column] = lambda name, i: F.get(F.col(name), i)
    windows = F.transform("words", lambda w, i: F.xxhash64(w, at("words", i + 1), at("words", i + 2)))
    full = F.slice(windows, 1, F.greatest(F.size("words") - 2, F.lit(0)))
    hashed = _step(df, *keep, windows=full)
    places = F.lit((1 << PLACE_BITS) - 1)
    keys = F.sort_array(F.transform("windows", lambda h, i: h.bitwiseAND(F.lit(-(1 << PLACE_BITS))).bitwiseOR(i.cast("long"))))
    none = F.array().cast("array<bigint>")
    ordered = _step(hashed, *keep, "windows", ordered=F.when(F.size(F.array_distinct("windows")) < F.size("windows"), keys).otherwise(none))
    top = lambda key: F.shiftright(key, PLACE_BITS)
    near = F.filter("ordered", lambda x, i: (top(x) == top(at("ordered", i - 1))) | (top(x) == top(at("ordered", i + 1))))
    met = _step(ordered, *keep, "windows", met=F.transform(near, lambda x: x.bitwiseAND(places).cast("int")))
    own = lambda i: at("windows", at("met", i))
    again = F.filter("met", lambda x, i: (at("windows", x) == own(i - 1)) | (at("windows", x) == own(i + 1)))
    starts = _step(met, *keep, starts=again)
    covered = F.array_union(F.array_union("starts", F.transform("starts", lambda i: i + 1)), F.transform("starts", lambda i: i + 2))
    return starts.select(*keep, F.size(covered).cast("long").alias("n_repeat_words"))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts for every whole text; a null text is empty. Other columns than id and text are ignored."""
    raw = _step(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), "doc_id", "text", words=F.expr(f"regexp_extract_all(text, r'{WORD}', 0)"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.rlike(line, F.lit(WORD)))
    known = sorted({w for words in COMMON_WORDS.values() for w in words})
    spaced = F.concat(F.lit(" "), F.array_join(F.filter("words", lambda w: w.isin(known)), "  "), F.lit(" "))
    base = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "characters", "common"]
    rare = F.regexp_replace("text", r"[\p{Ll}\x20\x09-\x0D]+", "")
    counted = _step(
        _step(raw, "doc_id", "words", lines=lines, spaced=spaced, rare=rare), "doc_id", "words",
        n_words=F.size("words").cast("long"),
        word_chars=F.char_length(F.array_join("words", "")).cast("long"),
        n_symbols=_matches(F.col("rare"), SYMBOL).cast("long"),
        n_dup_lines=(F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        characters=F.array(F.char_length("rare"), *[_matches(F.col("rare"), c) for c in CHARACTER_CLASSES]),
        common=F.array(*[_occurrences(F.col("spaced"), f" {w} ") for words in COMMON_WORDS.values() for w in words]),
    )
    return _repeated_words(counted, *base)


def _histograms(stats: DataFrame) -> DataFrame:
    """Add the likeliest language (whose common words are most frequent) and the two histograms' bins."""
    size = len(next(iter(COMMON_WORDS.values())))
    hits = [F.struct(_sum([F.get("common", F.lit(k * size + j)) for j in range(size)]).alias("hits"), F.lit(-k).alias("k")) for k in range(len(COMMON_WORDS))]
    chosen = stats.select("*", (-F.greatest(*hits)["k"]).alias("language"))
    rare, *classes = [F.get("characters", F.lit(j)).cast("double") for j in range(len(CHARACTER_CLASSES) + 1)]
    bins = {f"c{j}": count for j, count in enumerate([F.col("word_chars") - rare, *classes, rare - _sum(classes)])}
    words = {f"w{j}": F.get("common", F.col("language") * size + j).cast("double") for j in range(size)}
    words[f"w{size}"] = F.col("n_words") - _sum([*words.values()])
    return chosen.withColumns(bins | words)


def check_quality(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: its statistics, ``base_failed``, both distances and ``kept``.

    The base rules fail texts of fewer than 50 words, and texts of which more than half the words lie in
    repeated windows. Other texts are kept if their characters, and from 150 words on their common words,
    lie close enough to their language's reference. Close enough for words is measured by how far a text
    without any common word lies from the same reference, as that depends on the language.
    """
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    stats = _histograms(stored(text_statistics(docs), "text_statistics")).withColumn("base_failed", failed)
    bins = [c for c in stats.columns if c[0] in "cw" and c[1:].isdigit()]
    shares = [F.sum(F.col(b) / F.col("n_words")).alias(f"r_{b}") for b in bins]
    references = stats.where(~F.col("base_failed")).groupBy("language").agg(*shares)
    words = [b for b in bins if b[0] == "w"]
    without_common = js_distance([F.lit(float(b == words[-1])) for b in words], [F.col(f"r_{b}") for b in words])
    references = references.select("*", (FARTHEST_WORDS * without_common).alias("farthest_words"))
    judged = stats.join(references, "language", "left")

    def distance(kind: str) -> Column:
        mine = [b for b in bins if b[0] == kind]
        return js_distance([F.col(b) for b in mine], [F.coalesce(f"r_{b}", F.lit(0.0)) for b in mine])

    measured = judged.select(*stats.columns, distance("c").alias("character_distance"), distance("w").alias("word_distance"), "farthest_words")
    close = (F.col("character_distance") <= FARTHEST_CHARACTERS) & (
        (F.col("n_words") < FEWEST_WORDS_FOR_COMMON) | (F.col("word_distance") <= F.col("farthest_words"))
    )
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & close).alias("kept"), "character_distance", "word_distance",
    )
