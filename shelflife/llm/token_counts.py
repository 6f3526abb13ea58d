"""Counting subword tokens by merging many pieces of text at once in numpy arrays.

A byte-level BPE tokenizer cuts a text into pieces and then merges each
piece's symbols, the pair of lowest rank first. Here the pieces of many texts
lie end to end in one array. Every round finds each piece's lowest rank and
applies it in all pieces at the same time, until no pair is left to merge. What
remains of a piece is its number of tokens; the ids themselves are never built
into lists.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

_NONE = np.iinfo(np.int32).max  # the rank of a pair that never merges
_LONG = 512                     # symbols from which a piece is merged in many places per round
_STRETCH = 1 << 20              # characters looked at together, which bounds memory for long texts
_KNOWN = 1_000_000              # words whose counts a worker remembers; it starts anew beyond them
# No piece spans a lone space between two visible characters, except as its first character.
_WORD_START = re.compile(r"(?<=\S) (?=\S)")
_LETTERS = re.compile(r"[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F]+")  # one piece together with the space before
_UNEVEN = re.compile(r"\s\s|\A\s|\s\Z")


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else the next free one from U+0100."""
    free = iter(range(256, 512))
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return [chr(b if b in printable else next(free)) for b in range(256)]


class MergeTable:
    """The merge ranks of a byte-level BPE tokenizer, and what is left of a piece once they are applied."""

    def __init__(self, model: dict):
        vocab, merges = model["vocab"], [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self._bytes = np.array([vocab[letter] for letter in _byte_letters()], np.int64)
        self._size = 1 + max(vocab.values())
        pairs = np.array([vocab[a] * self._size + vocab[b] for a, b in merges], np.int64)
        self._made = np.array([vocab[a + b] for a, b in merges], np.int64)
        self._rank_of = np.argsort(pairs)
        self._pairs = pairs[self._rank_of]
        self._reach = max(map(len, vocab))

    def _ranks(self, symbols: np.ndarray, piece: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The rank of the symbols at some places, each paired with the next one of its piece."""
        after = np.minimum(at + 1, len(symbols) - 1)
        pairs = symbols[at] * self._size + symbols[after]
        found = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        return np.where((self._pairs[found] == pairs) & (piece[at] == piece[after]) & (at != after), self._rank_of[found], _NONE)

    def _lowest_near(self, ranks: np.ndarray) -> np.ndarray:
        """The lowest rank within reach of each pair.

        No token is longer than the reach, so what merges beyond it can't
        change a pair before the pair's own turn comes.
        """
        padded = np.pad(ranks, self._reach, constant_values=_NONE)
        width, wanted = 1, 2 * self._reach + 1
        while 2 * width <= wanted:
            padded = np.minimum(padded[:-width], padded[width:])
            width *= 2
        return np.minimum(padded[: len(ranks)], padded[wanted - width:][: len(ranks)])

    def symbols_left(self, pieces: list[bytes]) -> np.ndarray:
        """The number of tokens of each piece."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        long = sizes > _LONG
        left = np.empty(len(pieces), np.int64)
        left[~long] = self._merged([p for p in pieces if len(p) <= _LONG], sizes[~long], near=False)
        for i in np.flatnonzero(long):
            left[i] = self._merged([pieces[i]], sizes[i: i + 1], near=True)[0]
        return left

    def _merged(self, pieces: list[bytes], left: np.ndarray, near: bool) -> np.ndarray:
        symbols = self._bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        piece, left = np.repeat(np.arange(len(pieces)), left), left.copy()
        ranks = self._ranks(symbols, piece, np.arange(len(symbols)))
        while len(symbols):
            first = np.flatnonzero(np.diff(piece, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(ranks, first), np.diff(first, append=len(piece)))
            stays = lowest != _NONE  # pieces without any pair are finished
            at = self._without_overlaps(ranks, stays & (ranks != _NONE) & (ranks == (self._lowest_near(ranks) if near else lowest)))
            symbols[at] = self._made[ranks[at]]
            left -= np.bincount(piece[at], minlength=len(left))
            stays[at + 1] = False    # merged into the symbol before
            merged = (np.cumsum(stays) - 1)[at]
            symbols, piece, ranks = symbols[stays], piece[stays], ranks[stays]
            for changed in (merged, merged[merged > 0] - 1):
                ranks[changed] = self._ranks(symbols, piece, changed)
        return left

    @staticmethod
    def _without_overlaps(ranks: np.ndarray, due: np.ndarray) -> np.ndarray:
        """Where to merge: in a run of one repeated symbol every other pair from the left, up to the first that isn't due."""
        at = np.arange(len(ranks))
        start = np.maximum.accumulate(np.where(np.diff(ranks, prepend=-1) != 0, at, 0))
        waiting = np.cumsum(~due)
        return np.flatnonzero(due & ((at - start) % 2 == 0) & (waiting == waiting[start]))


class TokenCounter:
    """Counts tokens as the tokenizer library does by default: special tokens written out in a text count as one each."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        kind = (parts["model"]["type"], (parts["pre_tokenizer"] or {}).get("type"), parts["normalizer"])
        if kind != ("BPE", "ByteLevel", None) or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in parts["added_tokens"]):
            raise ValueError("only byte-level BPE tokenizers without a normalizer and with plain special tokens can be counted")
        self._pieces = Tokenizer.from_str(definition).pre_tokenizer.pre_tokenize_str
        self._table = MergeTable(parts["model"])
        special = sorted((re.escape(t["content"]) for t in parts["added_tokens"]), key=len, reverse=True)
        self._special = re.compile("|".join(special) or r"(?!)")
        self._known: dict[str, int] = {}

    def count(self, texts: list[str | None]) -> np.ndarray:
        """The number of tokens of each text; 0 for null and empty ones."""
        totals, held, size = np.zeros(len(texts), np.int64), [], 0
        for row, text in enumerate(texts):
            if not text:
                continue
            totals[row] = len(self._special.findall(text))
            for section in self._special.split(text):
                for stretch in _stretches(section):
                    words = _words(stretch)
                    counts = list(map(self._known.get, words))
                    if None not in counts:
                        totals[row] += sum(counts)
                        continue
                    held.append((row, words))
                    size += len(stretch)
                    if size > _STRETCH:
                        self._add(held, totals)
                        held, size = [], 0
        self._add(held, totals)
        return totals

    def _add(self, held: list[tuple[int, list[str]]], totals: np.ndarray) -> None:
        """Learn what is new in texts held back, all at once, and add up their counts."""
        if len(self._known) > _KNOWN:
            self._known.clear()
        known = self._known
        unseen = set().union(*[words for _, words in held]).difference(known)
        stopped = {w for w in unseen if w[-1] in ".," and _LETTERS.fullmatch(w, 0, len(w) - 1)}
        plain = {w for w in unseen if _LETTERS.fullmatch(w)}.union([w[:-1] for w in stopped]).difference(known)
        words, others = list(plain), [w for w in unseen.difference(plain, stopped)]
        pieces, ends = [b" " + w.encode() for w in words], list(range(len(words) + 1))
        for word in others:
            word = word[1:] if word[0] == " " else " " + word
            pieces += [word[start:end].encode() for _, (start, end) in self._pieces(word)]
            ends.append(len(pieces))
        sums = np.concatenate([[0], np.cumsum(self._table.symbols_left(pieces))])[ends]
        known.update(zip(words + others, np.diff(sums).tolist(), strict=True))
        known.update([(w, known[w[:-1]] + 1) for w in stopped])
        for row, words in held:
            totals[row] += sum(map(known.__getitem__, words))


def _words(text: str) -> list[str]:
    """The text's words without the lone space before each; the first part keeps its own beginning, marked by a space."""
    first, *rest = _WORD_START.split(text) if _UNEVEN.search(text) else text.split(" ")
    return [" " + first, *rest]


def _stretches(text: str) -> Iterator[str]:
    """The text in parts of bounded length, cut where a word starts; a run without such a place stays whole."""
    at = 0
    while len(text) - at > _STRETCH and (cut := _WORD_START.search(text, at + _STRETCH)):
        yield text[at: cut.start()]
        at = cut.start()
    yield text[at:]


@lru_cache(maxsize=2)
def _counter(definition: str) -> TokenCounter:
    """One counter per worker process and tokenizer, so that known words last over batches and tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TokenCounter(definition)


def merged_token_count(text: Column, tokenizer_path: str) -> Column:
    """Number of tokens of each whole text, without begin or end tokens; 0 for null and empty texts."""
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series(_counter(definition).count(texts.tolist()))

    return count(text)
