"""Token ids of whole texts, for tasks that encode many of them.

The vocabularies used here never join characters across a space, so a text's
ids are the ids of its space-separated words in order.  Each distinct word is
encoded once per task and looked up afterwards, which costs a small part of
encoding every text from scratch and gives the same ids.
"""

from __future__ import annotations

import os
from itertools import repeat
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Distinct word stems remembered by a task before it starts afresh, which bounds its memory.
MAX_STEMS = 600_000
#: Characters of text that are encoded at a time.
MAX_CHARS = 8_000_000


def as_texts(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """A text column as one array with 64-bit offsets and nulls as empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.fill_null(column.cast(pa.large_string()), "")


def slices(texts: pa.Array, most: int = MAX_CHARS):
    """``(from, to)`` ranges of rows that hold about ``most`` bytes each, one row at least."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    at, done = 0, 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, done + most, "right")))
        yield at, to
        at, done = to, int(ends[to - 1])


#: Marks that never join the letters before them in one token; the apostrophe can.
MARKS = ".,;:!?$%&*#|()"
#: Stands between stems that are encoded together; a token of its own.
BETWEEN = "\x01"


def byte_letters() -> list[str]:
    """The letter that byte-level vocabularies write for each byte: printable ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class WordEncoder:
    """Encodes texts with a vocabulary file of the ``tokenizers`` library."""

    def __init__(self, vocabulary: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.between, = self._plain(BETWEEN)
        self.letters = byte_letters()
        self.forget()

    def forget(self) -> None:
        """Drop all remembered stems but the empty one, which has number 0."""
        self.known: dict[str, int] = {"": 0}
        self.ids = [np.zeros(0, np.uint32)]
        self.sizes = [np.zeros(1, np.int64)]

    def _plain(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _word(self, stem: str) -> list[int] | None:
        """Ids of a stem of letters alone, straight from the model; None where the text needs preparing."""
        low = stem.lower()
        if not low.isascii():
            if "Σ" in stem or not is_normalized("NFC", stem):
                return None
            low = "".join(map(self.letters.__getitem__, low.encode())) if low.isalpha() else ""
        elif not low.isalpha():
            return None
        return [token.id for token in self.tokenizer.model.tokenize(low)] if low else None

    def _learn(self, stems: list[str]) -> None:
        ids: list[int] = []  # of all stems in a row: a list for each would burden Python's garbage collector
        sizes: list[int] = []
        order: list[str] = []
        rest: list[str] = []
        for stem in stems:
            found = self._word(stem)
            if found is None:
                rest.append(stem)
            else:
                order.append(stem)
                sizes.append(len(found))
                ids += found
        if rest:
            joined = np.array(self._plain(f" {BETWEEN} ".join(rest)), np.int64)
            ends = np.concatenate([np.flatnonzero(joined == self.between), [len(joined)]])
            if len(ends) == len(rest):
                sizes += (np.diff(ends, prepend=-1) - 1).tolist()
                ids += joined[joined != self.between].tolist()
            else:  # a stem holds the mark itself
                for stem in rest:
                    found = self._plain(stem)
                    sizes.append(len(found))
                    ids += found
        self.known.update(zip([*order, *rest], range(len(self.known), len(self.known) + len(stems))))
        self.ids.append(np.array(ids, np.uint32))
        self.sizes.append(np.array(sizes, np.int64))

    def _tables(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words`` in a row and the bounds of each."""
        stems = [w.rstrip(MARKS) for w in words]
        stems = [s if s and s[-1].isalpha() else w for s, w in zip(stems, words)]
        tails = [w[len(s):] for s, w in zip(stems, words)]
        stems = [s.lower() if s.isascii() and s.isalpha() else s for s in stems]
        parts = np.empty(2 * len(words), np.int64)
        parts[::2] = np.fromiter(map(self.known.get, stems, repeat(-1)), np.int64, len(words))
        parts[1::2] = np.fromiter(map(self.known.get, tails, repeat(-1)), np.int64, len(words))
        if len(missing := np.flatnonzero(parts < 0)):
            found = [(tails if i & 1 else stems)[i >> 1] for i in missing.tolist()]
            new = list(dict.fromkeys(found))
            if len(self.known) + len(new) > MAX_STEMS and len(self.known) > 1:
                self.forget()
                return self._tables(words)
            self._learn(new)
            parts[missing] = np.fromiter(map(self.known.__getitem__, found), np.int64, len(found))
        self.ids, self.sizes = [np.concatenate(self.ids)], [np.concatenate(self.sizes)]
        first = np.concatenate([[0], np.cumsum(self.sizes[0])])
        ids, bounds = gather(self.ids[0], first, parts)
        return ids, bounds[::2]

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in a row, each text followed by ``end_id``, and where each text starts."""
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()  # to_pylist takes eight times as long
        table, first = self._tables(words)
        ids, ends = gather(table, first, coded.indices.to_numpy(zero_copy_only=False))
        counts = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
        bounds = ends[np.concatenate([[0], np.cumsum(counts)])]
        starts = bounds + np.arange(len(bounds))
        out = np.full(starts[-1], end_id, np.uint32)
        kept = np.ones(len(out), bool)
        kept[starts[1:] - 1] = False
        out[kept] = ids
        return out, starts


def gather(values: np.ndarray, first: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lay the runs ``values[first[i]:first[i + 1]]`` of all ``picks`` in a row; also returns their bounds."""
    sizes = np.diff(first).take(picks, mode="clip")  # all are in range; clipping is faster than a check
    ends = np.concatenate([[0], np.cumsum(sizes)])
    places = np.repeat((first.take(picks, mode="clip") - ends[:-1]).astype(np.int32), sizes)  # even one text of 2 GB has fewer ids
    places += np.arange(ends[-1], dtype=np.int32)
    return values.take(places), ends
