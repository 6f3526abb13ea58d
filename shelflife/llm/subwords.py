"""Subword encoding of whole texts, reusing the ids of words seen before."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

_CACHED_WORDS = 1_100_000  # bounds a worker's memory; the cache starts anew beyond it
_WORD_START = re.compile(r"(?<=\S) (?=\S)")


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in the folder, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts with a byte-level BPE tokenizer whose split pattern starts a new piece at a lone space.

    No piece of such a tokenizer spans a lone space or line break between two
    visible characters except as its first character, so a text can be cut
    there and the ids of the parts put together. Words repeat, so most ids
    come from the cache. Texts with other white space are cut at lone spaces only.
    Special tokens written out in a text get their own ids, as by the library's
    default; with special_as_text they are spelt like other words.
    """

    def __init__(self, definition: str, special_as_text: bool = False):
        # looking for special tokens takes time, so only texts that hold one go through the untouched tokenizer
        self._untouched = Tokenizer.from_str(definition)
        self._special = [] if special_as_text else [t.content for t in self._untouched.get_added_tokens_decoder().values()]
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._starts_part = np.zeros(self._tokenizer.get_vocab_size(), bool)
        for token, at in self._tokenizer.get_vocab(with_added_tokens=False).items():
            self._starts_part[at] = token[0] in "\u0120\u010a"  # the vocabulary's letters for space and line break
        self._stops = {mark: self._whole(mark) for mark in ".,"}
        self._ids: dict[str, bytes] = {}

    def encode(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit integers; nothing for a null or empty text."""
        if not text:
            return b""
        if any(token in text for token in self._special):
            return np.array(self._untouched.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        plain = " ".join(text.split()) == text.replace("\n", " ")  # only lone spaces and line breaks, none at the ends
        first, *rest = text.replace("\n", " \n").split(" ") if plain else _WORD_START.split(text)
        ids = self._ids
        if len(ids) > _CACHED_WORDS:
            ids.clear()
        known = list(map(ids.get, rest))
        gaps = [i for i, found in enumerate(known) if found is None]
        if gaps:
            unseen = {rest[i] for i in gaps}
            if plain:
                self._learn(unseen)
            else:
                ids.update((w, self._whole(" " + w)) for w in unseen)
            for i in gaps:
                known[i] = ids[rest[i]]
        return b"".join([self._whole(first), *known])

    def _whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, words: set[str]) -> None:
        """Encode unseen words as one text and cut its ids where a word starts; a final stop is a piece of its own."""
        ids = self._ids
        stopped = {w for w in words if w[-1] in ".," and w[-2:-1].isalpha()}
        new = (words - stopped).union([w for w in [w[:-1] for w in stopped] if w not in ids])
        if new:
            text = " " + " ".join(new)
            found = self._tokenizer.encode_batch_fast([text.replace(" \n", "\n")], add_special_tokens=False)[0].ids
            found = np.array(found, "<u4")
            cuts = (4 * np.flatnonzero(self._starts_part[found])).tolist()
            joined = found.tobytes()
            ids.update(zip(new, map(joined.__getitem__, map(slice, cuts, [*cuts[1:], len(joined)])), strict=True))
        for word in stopped:
            ids[word] = ids[word[:-1]] + self._stops[word[-1]]


@lru_cache(maxsize=2)
def encoder(definition: str, special_as_text: bool = False) -> Encoder:
    """One encoder per worker process and tokenizer, so that its cache lasts over batches and tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition, special_as_text)


def token_count(text: Column, tokenizer_path: str) -> Column:
    """Number of subword ids of each text; 0 for null and empty texts."""
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        encode = encoder(definition).encode
        return pd.Series([len(encode(t)) // 4 for t in texts], dtype="int64")

    return count(text)
