"""Token ids of texts, for use inside tasks.

A tokenizer file is read once, where the job starts, and travels with the
tasks.  Tasks cut texts into pre-tokens: pieces between which no token ever
reaches, because a single blank between two words always starts a new one.
"""

from __future__ import annotations

import functools
import json
import os
import re
from array import array
from collections.abc import Callable
from itertools import repeat

import numpy as np
import pyarrow as pa

# What a worker remembers: pieces, at about 200 bytes each, and their characters, at up to 16.
CACHED_PIECES, CACHED_CHARACTERS = 1_000_000, 16_000_000
# Longer pieces are hardly met again.
LONG_PIECE = 64


# Byte-level tokenizer files write bytes as characters: printable ones as
# themselves, the others in order from 256 on.
_SHOWN = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_HIDDEN = sorted(set(range(256)) - set(_SHOWN))
BYTE_CHARACTERS = {b: chr(b) for b in _SHOWN} | {b: chr(256 + i) for i, b in enumerate(_HIDDEN)}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The contents of a tokenizer file; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


@functools.lru_cache(maxsize=2)
def tokenizer(contents: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core
    from tokenizers import Tokenizer

    return Tokenizer.from_str(contents)


@functools.lru_cache(maxsize=2)
def byte_encoder(contents: str) -> Callable[[str], np.ndarray]:
    """The ids that a byte-level BPE tokenizer file gives a text, by an encoder
    that works on its merge ranks and is several times faster.  It gives up on
    very long white space, where the tokenizer itself takes over."""
    import tiktoken

    spec = json.loads(contents)
    byte = {c: b for b, c in BYTE_CHARACTERS.items()}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(map(byte.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
    split = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    coder = tiktoken.Encoding("bytes", pat_str=split, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> np.ndarray:
        try:
            return coder.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(tokenizer(contents).encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


# How the files write the UTF-8 bytes of a letter, for the letters of Latin scripts.
_MARKS = ".,;:!?&%$#*"
_LATIN_END = "\u0250"
_LATIN = {c: "".join(BYTE_CHARACTERS[b] for b in chr(c).encode()) for c in range(0x80, ord(_LATIN_END))}


def word_encoder(contents: str) -> Callable[[list[str]], list[list[int]]]:
    """Encodes words by a tokenizer file that drops white space.

    If the tokenizer lower-cases and keeps letters apart from punctuation, words
    of Latin letters, with or without punctuation behind them, go to its merge
    model directly; all others take the whole way.
    """
    coder = tokenizer(contents)
    model = coder.model

    def whole(words: list[str]) -> list[list[int]]:
        return [e.ids for e in coder.encode_batch_fast(words, add_special_tokens=False)]

    @functools.cache
    def marks(run: str) -> list[int]:
        return whole([run])[0]

    def direct(word: str) -> list[int] | None:
        letters = word.rstrip(_MARKS)
        low, run = letters.lower(), word[len(letters) :]
        if not low.isalpha() or len(run) > 3:
            return None
        if not low.isascii():
            if max(low) >= _LATIN_END:
                return None
            low = low.translate(_LATIN)
        ids = [t.id for t in model.tokenize(low)]
        return ids + marks(run) if run else ids

    probes = ["The", "\u00c9tat,", "stra\u00dfe.&&", "extraordinarily!!", "a\u00f1os", "x"]
    if [direct(p) for p in probes] != whole(probes):
        return whole

    def encode(words: list[str]) -> list[list[int]]:
        coded = [direct(w) for w in words]
        rest = [i for i, c in enumerate(coded) if c is None]
        for i, ids in zip(rest, whole([words[i] for i in rest])):
            coded[i] = ids
        return coded

    return encode


_RUN = re.compile(r"\s\s|\0")
_CUT = re.compile(r"(?<=\S)(?=[ \n]\S)")


def pretokens(text: str) -> list[str]:
    """``text`` cut before each single space or line feed between two words."""
    if _RUN.search(text):
        return _CUT.split(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")


class PieceIds:
    """Encodes each distinct piece once and puts texts together from them.

    The table of pieces starts anew beyond ``limit`` entries or
    ``CACHED_CHARACTERS``, which bounds its memory; frequent pieces come back at once.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], limit: int = CACHED_PIECES):
        self.encode, self.limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self.index: dict[str, int] = {}
        self.characters = 0
        self.ids, self.ends = array("i"), array("q", [0])

    def texts(self, cut: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, end of each text in them) for texts cut into pieces."""
        if len(self.index) > self.limit or self.characters > CACHED_CHARACTERS:
            self._clear()
        pieces = cut.flatten().dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        at = np.fromiter(map(self.index.get, distinct, repeat(-1)), np.int64, len(distinct))
        missing = np.flatnonzero(at < 0)
        new = [distinct[i] for i in missing]
        at[missing] = np.arange(len(self.index), len(self.index) + len(new))
        self.index.update(zip(new, at[missing].tolist()))
        self.characters += sum(map(len, new))
        for coded in self.encode(new):
            self.ids.extend(coded)
            self.ends.append(len(self.ids))
        at = at[pieces.indices.to_numpy()]
        bounds = np.frombuffer(self.ends, np.int64)
        first = bounds[at]
        lengths = bounds[at + 1] - first
        ends = np.concatenate([[0], np.cumsum(lengths)])
        source = np.repeat(first - ends[:-1], lengths) + np.arange(ends[-1])
        return np.frombuffer(self.ids, np.int32)[source], ends[np.cumsum(cut.value_lengths().to_numpy())]


@functools.lru_cache(maxsize=1)
def word_ids(contents: str) -> PieceIds:
    """The ids of words by a tokenizer file; the worker's tasks share the table."""
    return PieceIds(word_encoder(contents))


@functools.lru_cache(maxsize=1)
def piece_counts(contents: str) -> dict[str, int]:
    """A table of the tokens in each piece, for the worker's tasks to fill and share."""
    return {}
