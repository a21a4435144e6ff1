"""Finding and removing benchmark passages in documents.

The test items go into generalised suffix automata over words, each of a
bounded number of words.  A document's words stream through them; after each
word an automaton knows the longest run of words ending there that occurs in
some item.  Where that run reaches the window length, its words are hit, and
the automaton's state names the items that hold the window.  Hit words and
items of all automata are united.

Most text shares no two consecutive words with any item.  Pairs of words are
therefore looked up for whole batches of documents first, and an automaton
reads only stretches in which every pair occurs in some item of its own.  It
would fall back to a single word everywhere else, so nothing is lost.
"""

from __future__ import annotations

import hashlib
import mmap
import re
import tempfile
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A-Z become lower case; every other ASCII character but a-z and 0-9 separates words.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
WORD = re.compile(rb"[^ ]+")
#: An automaton is built in memory from about this many words of items.
PART_WORDS = 300_000
#: Words that are looked up at a time.
BATCH_WORDS = 2_000_000


def folded(text: str | None) -> bytes:
    """``text`` as UTF-8 with words in lower case, separated by spaces; every byte keeps its place."""
    return (text or "").encode("utf-8", "surrogatepass").translate(FOLD)


def mapped(arrays: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """``arrays`` in a temporary file without a name, so that they take memory only where they are read."""
    with tempfile.TemporaryFile() as file:
        for values in arrays.values():
            file.write(values.tobytes())
        file.flush()
        data = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
    found, at = {}, 0
    for name, values in arrays.items():
        found[name] = np.frombuffer(data, values.dtype, len(values), at)
        at += values.nbytes
    return found


def in_pairs(words: np.ndarray) -> np.ndarray:
    """One number for each two neighbours in ``words``."""
    return (words[:-1] << 32) + words[1:]


def stretches(pairs: np.ndarray, shortest: int, words: np.ndarray) -> list[tuple[int, int]]:
    """Ranges of ``words`` (-1: in no item) in which all pairs are among ``pairs``, of the length ``shortest`` at least."""
    if not len(words) or not shortest:
        return []
    pair = in_pairs(words)
    at = np.searchsorted(pairs, pair)
    held = np.zeros(len(pair), bool)
    inside = at < len(pairs)
    held[inside] = pairs[at[inside]] == pair[inside]
    held &= (words[:-1] >= 0) & (words[1:] >= 0)
    cuts = np.flatnonzero(~held) + 1
    first, last = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(words)]])
    wanted = (last - first >= shortest) & (words[first] >= 0)
    return list(zip(first[wanted].tolist(), last[wanted].tolist()))


class ItemAutomaton:
    """Generalised suffix automaton of items' words, with the windows that end in each state.

    States are numbers.  Once built, everything is in flat arrays: the words
    that lead on from a state stand sorted from ``first[state]`` on, with the
    states they lead to in ``target``; its windows stand from ``ends[state]``
    on, as lengths in ``need`` and items in ``item``.
    """

    def __init__(self, items: list[tuple[str, list[int]]], window: int):
        self.names = [name for name, _ in items]
        self.shortest = min((min(window, len(words)) for _, words in items), default=0)
        self._next: list[dict[int, int]] = [{}]
        self._link, self._length = [-1], [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._append(last, word)
        pairs = [in_pairs(np.array(words, np.int64)) for _, words in items]
        whole = lambda values: np.fromiter(values, np.int32)
        arrays = {
            "pairs": np.unique(np.concatenate([np.zeros(0, np.int64), *pairs])),
            "first": whole(np.cumsum([0, *map(len, self._next)])),
            "word": whole(word for after in self._next for word in sorted(after)),
            "target": whole(after[word] for after in self._next for word in sorted(after)),
            "link": whole(self._link), "length": whole(self._length)}
        order = sorted(range(1, len(self._next)), key=self._length.__getitem__)
        del self._next, self._link, self._length
        self._hold(arrays)
        # Items with a full window at a state, and short items as a whole
        found: set[tuple[int, int, int]] = set()
        for item, (_, words) in enumerate(items):
            state, size, need = 0, 0, min(window, len(words))
            for word in words:
                state, size = self.step(state, size, word)
                if size >= need:
                    at = state
                    while self.length[self.link[at]] >= need:
                        at = self.link[at]
                    found.add((at, need, item))
        rows = np.array(sorted(found), np.int32).reshape(-1, 3)
        ends = np.searchsorted(rows[:, 0], np.arange(len(self.first)))
        above = np.zeros(len(self.link), np.int32)  # the next state with windows along the links
        for state in order:
            link = self.link[state]
            above[state] = link if ends[link] < ends[link + 1] else above[link]
        self._hold(arrays | {"ends": whole(ends), "need": rows[:, 1].copy(), "item": rows[:, 2].copy(), "above": above})

    def _hold(self, arrays: dict[str, np.ndarray]) -> None:
        self.arrays, self.pairs = arrays, arrays["pairs"]
        for name, values in arrays.items():
            if name != "pairs":
                setattr(self, name, memoryview(values))  # gives single numbers faster than an array

    def __getstate__(self):
        return self.names, self.shortest, self.arrays

    def __setstate__(self, state) -> None:
        self.names, self.shortest, arrays = state
        self._hold(mapped(arrays))

    def _append(self, last: int, word: int) -> int:
        """Extend the path that ends in ``last``; returns the state of the longer path."""
        if word in self._next[last]:
            old = self._next[last][word]
            return old if self._length[old] == self._length[last] + 1 else self._split(last, word, old)
        new = self._state(self._length[last] + 1, {}, 0)
        at = last
        while at >= 0 and word not in self._next[at]:
            self._next[at][word] = new
            at = self._link[at]
        if at >= 0:
            old = self._next[at][word]
            self._link[new] = old if self._length[old] == self._length[at] + 1 else self._split(at, word, old)
        return new

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self._length.append(length)
        self._next.append(following)
        self._link.append(link)
        return len(self._length) - 1

    def _split(self, at: int, word: int, old: int) -> int:
        """Give the strings of ``old`` that are reached through ``at`` a state of their own."""
        copy = self._state(self._length[at] + 1, dict(self._next[old]), self._link[old])
        self._link[old] = copy
        while at >= 0 and self._next[at].get(word) == old:
            self._next[at][word] = copy
            at = self._link[at]
        return copy

    def step(self, state: int, size: int, word: int) -> tuple[int, int]:
        """Read a word: the new state and the length of the longest match that ends with it."""
        while True:
            end = self.first[state + 1]
            at = bisect_left(self.word, word, self.first[state], end)
            if at < end and self.word[at] == word:
                return self.target[at], size + 1
            if not state:
                return 0, 0
            state = self.link[state]
            size = self.length[state]

    def scan(self, words: list[int], hit: np.ndarray) -> set[str]:
        """Mark the hit words of a stretch in ``hit`` and return the names of the items whose windows occur."""
        state = size = 0
        items: set[int] = set()
        for at, word in enumerate(words, 1):
            state, size = self.step(state, size, word)
            holder = state
            while holder:
                for end in range(self.ends[holder], self.ends[holder + 1]):
                    if self.need[end] <= size:
                        hit[at - self.need[end]:at] = True
                        items.add(self.item[end])
                holder = self.above[holder]
        return {self.names[item] for item in items}


class Vocabulary:
    """The numbers of all words in items, and all pairs of neighbours."""

    def __init__(self, numbers: dict[bytes, int], pairs: np.ndarray, shortest: int):
        self.numbers, self.pairs, self.shortest = numbers, pairs, shortest

    def __getstate__(self):
        return self.numbers, self.pairs, self.shortest

    def __setstate__(self, state) -> None:
        self.numbers, pairs, self.shortest = state
        self.pairs = mapped({"pairs": pairs})["pairs"] if len(pairs) else pairs


def item_parts(items: Iterable[tuple[str, str | None]], numbers: dict[bytes, int], window: int) -> Iterator[list[tuple[str, list[int]]]]:
    """Items as numbers of words, in parts of bounded size; new words join ``numbers``.

    A long item is divided into pieces that share all words of a window but
    one, so that each of its windows stands in a piece.
    """
    part, size = [], 0
    for name, text in items:
        words = [numbers.setdefault(w, len(numbers)) for w in folded(text).split()]
        for at in range(0, max(len(words) - window + 1, min(len(words), 1)), PART_WORDS):
            piece = words[at:at + PART_WORDS + window - 1]
            if part and size + len(piece) > PART_WORDS:
                yield part
                part, size = [], 0
            part.append((name, piece))
            size += len(piece)
    if part:
        yield part


class Items:
    """All benchmark items as tasks see them: the vocabulary and the automata, each broadcast on its own."""

    def __init__(self, benchmark: DataFrame, window: int):
        context = benchmark.sparkSession.sparkContext
        rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).toLocalIterator()
        numbers: dict[bytes, int] = {}
        pairs, shortest, self.parts = np.zeros(0, np.int64), 0, []
        for part in item_parts(((r[0] or "", r[1]) for r in rows), numbers, window):
            automaton = ItemAutomaton(part, window)
            pairs = np.union1d(pairs, automaton.pairs)
            shortest = min(shortest or window, automaton.shortest)
            self.parts.append(context.broadcast(automaton))
        self.vocabulary = context.broadcast(Vocabulary(numbers, pairs, shortest))

    def search(self, texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, set[str]]]:
        """For each text: its number of words, which of them are hit, and the names of the items found."""
        vocabulary = self.vocabulary.value
        words: list[int] = []
        bounds = [0]
        for text in texts:
            words += map(vocabulary.numbers.get, (parts := folded(text).split()), [-1] * len(parts))
            words.append(-1)
            bounds.append(len(words))
        numbers = np.array(words, np.int64)
        hit, items = np.zeros(len(numbers), bool), defaultdict(set)
        ranges = stretches(vocabulary.pairs, vocabulary.shortest, numbers)
        if ranges:
            # The stretches one after another, each with the word after it as a border
            places = np.concatenate([np.arange(first, last + 1) for first, last in ranges])
            near = numbers[places]
            near[np.cumsum([last + 1 - first for first, last in ranges]) - 1] = -1
            for part in self.parts:
                automaton = part.value
                for first, last in stretches(automaton.pairs, automaton.shortest, near):
                    at = int(places[first])
                    if found := automaton.scan(near[first:last].tolist(), hit[at:at + last - first]):
                        items[int(np.searchsorted(bounds, at, "right")) - 1] |= found
        for at in range(len(texts)):
            yield bounds[at + 1] - bounds[at] - 1, hit[bounds[at]:bounds[at + 1] - 1], items.get(at, set())


def groups(texts: list[str | None]):
    """Divide texts so that each group has a bounded number of words, one text at least."""
    at = size = 0
    for i, text in enumerate(texts):
        size += len(text or "") // 5 + 1
        if size >= BATCH_WORDS:
            yield texts[at:i + 1]
            at, size = i + 1, 0
    if at < len(texts):
        yield texts[at:]


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Per document, how much of it stands in the benchmark.

    Returns ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``.
    A window is ``window`` consecutive words of an item, or a shorter item as
    a whole; items without words have none.  A null text has no words.  Items
    of one name count once.
    """
    items = Items(benchmark, window)

    def each(batches):
        for batch in batches:
            rows = [r for texts in groups(batch.column(1).to_pylist()) for r in items.search(texts)]
            names = [sorted(found) for _, _, found in rows]
            hits = [int(hit.sum()) for _, hit, _ in rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([n for n, _, _ in rows], pa.int64()), pa.array(hits, pa.int64()),
                 pa.array([len(x) for x in names], pa.int64()),
                 pa.array([hashlib.sha256(",".join(x).encode()).hexdigest() for x in names], pa.string()),
                 pa.array([h > 0 for h in hits], pa.bool_())],
                ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(each, "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean")


def cut_hits(items: Items, text: str, hit: np.ndarray, most: float) -> str | None:
    """``text`` without its hit words and what stands between them; None if more than ``most`` of it is hit."""
    words = len(hit)
    removed = 0
    while hit.any():
        removed += int(hit.sum())
        if removed > most * words:
            return None
        data = text.encode("utf-8", "surrogatepass")
        places = [m.span() for m in WORD.finditer(data.translate(FOLD))]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
        kept, at = [], 0
        for first, last in edges.reshape(-1, 2).tolist():
            kept.append(data[at:places[first][0]])
            at = places[last - 1][1]
        text = b"".join([*kept, data[at:]]).decode("utf-8", "surrogatepass")
        (_, hit, _), = items.search([text])  # what was apart may now stand together
    return text


def remove_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, most: float = 0.5) -> DataFrame:
    """``docs`` without benchmark passages.

    Passages of at least a window are cut out of the text, and ``n_chars``,
    where there is one, follows.  Documents of which more than the share
    ``most`` is hit are dropped.  All others are returned as they are.
    """
    items = Items(benchmark, window)
    place = docs.columns.index("text")

    def each(batches):
        for batch in batches:
            texts = batch.column(place).to_pylist()
            hits = [hit for part in groups(texts) for _, hit, _ in items.search(part)]
            found = [i for i, hit in enumerate(hits) if hit.any()]
            if found:
                keep = np.ones(len(texts), bool)
                for i in found:
                    texts[i] = cut_hits(items, texts[i], hits[i], most)
                    keep[i] = texts[i] is not None
                columns = batch.columns
                columns[place] = pa.array(texts, batch.schema.field(place).type)
                batch = pa.RecordBatch.from_arrays(columns, schema=batch.schema).filter(pa.array(keep))
            yield batch

    cleaned = docs.withColumn("text", F.col("text").cast("string")).mapInArrow(each, _schema(docs))
    if "n_chars" in docs.columns:
        kind = dict(docs.dtypes)["n_chars"]
        cleaned = cleaned.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(F.char_length("text").cast(kind)))
    return cleaned


def _schema(docs: DataFrame):
    return docs.withColumn("text", F.col("text").cast("string")).schema
