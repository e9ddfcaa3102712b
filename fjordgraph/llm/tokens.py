"""Token ids of whole texts from a vocabulary file of the tokenizers library.

Byte-level vocabularies never merge across the gap before a space that follows another character, so a
text is cut there and each distinct piece is encoded once. A word is also cut off from the sentence marks
behind it. New words are encoded many at a time, parted by line breaks, which never merge with a word
either. The ids are those of the whole text.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import batched

import numpy as np
import pyarrow as pa

END_ID = 2
CACHED_PIECES = 1_200_000
WORDS_AT_ONCE = 50
DEFAULT_FILE = "byte_bpe_50k.json"
# Every wide gap holds the first pattern, which is much faster to look for.
_GAP_AFTER_SPACE = re.compile(r" \s")
_WIDE_GAP = re.compile(r"\s \s|  ")
_MARKED_WORD = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([\n!-/:-@].*)", re.DOTALL)
_PLAIN_WORD = re.compile(r" ?[^\W_]+")


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


def slices(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batch in runs of a few hundred rows, so that a task holds the ids of few texts at once."""
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


@cache
def encoder(path: str) -> Encoder:
    """The process's encoder for a vocabulary file; later tasks in the process find its pieces known."""
    return Encoder(path)


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, remembering a bounded number of pieces."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.line_break = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self.pieces: dict[str, bytes] = {}

    def _encoded(self, texts: list[str]) -> list[array]:
        return [array("I", e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn_words(self, words: list[str]) -> None:
        groups = list(batched(words, WORDS_AT_ONCE))
        for group, ids in zip(groups, self._encoded(["\n".join(group) + "\n" for group in groups])):
            ends = np.flatnonzero(np.frombuffer(ids, np.uint32) == self.line_break[0]).tolist()
            raw, start = ids.tobytes(), 0
            for word, end in zip(group, ends, strict=True):
                self.pieces[word] = raw[4 * start : 4 * end]
                start = end + 1

    def _learn(self, pieces: set[str]) -> None:
        known = self.pieces
        new = [p for p in pieces if p not in known]
        marked = {p: m.groups() for p in new if (m := _MARKED_WORD.fullmatch(p))}
        plain = {part for pair in marked.values() for part in pair if part not in known}.union(p for p in new if p not in marked)
        words = [p for p in plain if _PLAIN_WORD.fullmatch(p)] if len(self.line_break) == 1 else []
        self._learn_words(words)
        others = list(plain.difference(words))
        known.update(zip(others, (ids.tobytes() for ids in self._encoded(others))))
        for piece, (word, marks) in marked.items():
            known[piece] = known[word] + known[marks]

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, without an end id."""
        cut = [[t] if _GAP_AFTER_SPACE.search(t) and _WIDE_GAP.search(t) else t.replace(" ", "\0 ").split("\0") if "\0" not in t else [t] for t in texts]
        if len(self.pieces) > CACHED_PIECES:
            self.pieces.clear()
        self._learn(set().union(*cut))
        return [b"".join(map(self.pieces.__getitem__, pieces)) for pieces in cut]
