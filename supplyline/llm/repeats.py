"""Removing long strings that occur more than once in a corpus.

A byte is removed if a string of ``LENGTH`` bytes that covers it also starts
somewhere else, in the same document or another.  There are as many such
strings as bytes, so they are not compared one by one:

1. Each string has an anchor, the place of the least hash of eight bytes among
   its first ``REACH`` places.  It depends on the string alone, so equal strings
   have anchors at equal places.  Strings in a row that share an anchor form a
   run, of about a hundred strings.
2. A run has a core, the bytes that all its strings share, and a whole, all
   bytes that any of them covers.  A core that occurs once rules out all strings
   of the run; a whole that occurs again confirms them all.
3. Only where a core occurs with different wholes, around the ends of repeated
   passages, the run is split by the distance to its anchor into parts of
   ``PART_STRINGS`` strings.  Parts have cores and wholes of their own and are
   judged in the same way; what is still open then is compared string by string.

All steps are exact joins and counts over 128 bits of hashes, so the result is
that of comparing all strings.  Equal runs are counted before they are
shuffled and stand in for each other, however many there are.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyline.llm.exact_dedup import MOST_SLOTS, SLOTS_PER_ROW, BITMAP, bit_at, repeated_slots
from supplyline.session import materialize

LENGTH, REACH = 400, 256
#: Strings in a part of a run.
PART_STRINGS = 16
#: Passages that are cut out of a text at a time.
MOST_PASSAGES = 10_000
#: Bytes that are searched for anchors at a time; longer texts are read in overlapping parts.
PART = 4_000_000
LOW32 = np.uint64(0xFFFFFFFF)
KEY = ["doc_id", "body"]
KEY_TYPES = "doc_id long, body long"
#: Strings that are judged together: starts of the first and the last one, distance to the anchor, core.
PIECE = "first int, last int, lead int, core long"
#: Stands for a missing ``doc_id`` in joins.
NO_ID = -(1 << 63)


def anchors(data: np.ndarray) -> np.ndarray:
    """For each place of ``data``, the place of the least hash in the ``REACH`` places from there on."""
    n = len(data)
    size = -(-(n + REACH) // REACH) * REACH
    padded = np.concatenate([data, np.zeros(size - n + 16, np.uint8)])
    marks = np.empty(size, np.uint64)
    for i in range(8):
        marks[i::8] = np.frombuffer(padded, "<u8", len(marks[i::8]), i)
    marks *= np.uint64(0x9E3779B97F4A7C15)
    marks = (marks & ~LOW32) | (LOW32 - np.arange(size, dtype=np.uint64))  # of equal hashes the last one counts
    rows = marks.reshape(-1, REACH)
    ahead = np.minimum.accumulate(rows, 1).reshape(-1)
    behind = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].reshape(-1)
    least = np.minimum(behind[:n], ahead[REACH - 1:REACH - 1 + n])
    return (LOW32 - (least & LOW32)).astype(np.int64)


def runs_of(data: bytes, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last start and the anchor of each run of strings within ``bounds``."""
    n = len(data)
    if not n:
        return (np.zeros(0, np.int64),) * 3
    anchor = anchors(np.frombuffer(data, np.uint8))
    starts = np.arange(n) <= np.repeat(bounds[1:] - LENGTH, np.diff(bounds))
    fresh = np.ones(n + 1, bool)
    fresh[1:-1] = (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1])
    fresh[bounds] = True
    edges = np.flatnonzero(fresh)
    first, last = edges[:-1], edges[1:] - 1
    kept = starts[first]
    return first[kept], last[kept], anchor[first[kept]]


def signed(hashes, n: int) -> pa.Array:
    return pa.array(np.fromiter(hashes, np.uint64, n).view(np.int64))


def find_runs(docs: DataFrame) -> DataFrame:
    """All runs: ``doc_id, body`` (a hash of the text), ``first, last, lead, core, whole``.

    ``lead`` is the distance from the first string's start to the anchor.
    """
    def each(batches):
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            held: list[tuple[int, int, bytes]] = []  # row, place of the part in its text, bytes
            size = 0

            def flush() -> pa.RecordBatch:
                data = b"".join(part for _, _, part in held)
                bounds = np.cumsum([0, *(len(part) for _, _, part in held)])
                first, last, anchor = runs_of(data, bounds)
                at = np.searchsorted(bounds, first, "right") - 1
                moved = np.array([place for _, place, _ in held], np.int64)[at] - bounds[at]
                row = pa.array(np.array([row for row, _, _ in held], np.int64)[at])
                n = len(first)
                core = signed((digest(data[a:a + LENGTH + 1 - REACH]) for a in anchor.tolist()), n)
                whole = signed((digest(data[a:b + LENGTH], c - a) for a, b, c in zip(first.tolist(), last.tolist(), anchor.tolist())), n)
                return pa.RecordBatch.from_arrays(
                    [batch.column(0).take(row), batch.column(1).take(row), pa.array((first + moved).astype(np.int32)),
                     pa.array((last + moved).astype(np.int32)), pa.array((anchor - first).astype(np.int32)), core, whole],
                    [*KEY, "first", "last", "lead", "core", "whole"])

            for row, text in enumerate(batch.column(2)):
                text = text.as_py().encode()
                for place in range(0, len(text) - LENGTH + 1, PART):
                    held.append((row, place, text[place:place + PART + LENGTH - 1]))
                    size += len(held[-1][2])
                    if size >= PART:
                        yield flush()
                        held, size = [], 0
            if held:
                yield flush()

    return docs.mapInArrow(each, f"{KEY_TYPES}, {PIECE}, whole long")


def cut_out(texts: DataFrame, chosen: DataFrame) -> DataFrame:
    """``doc_id, body, place, passage, pieces``: the bytes of each ``chosen`` run, which is its only piece."""
    lists = chosen.groupBy(*KEY).agg(F.collect_list(F.struct("first", "last", "lead", "core")).alias("runs"))

    def each(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                text = batch.column(2)[row].as_py().encode()
                found = batch.column(3)[row].values
                for at in range(0, len(found), MOST_PASSAGES):
                    runs = found.slice(at, MOST_PASSAGES)
                    n, first, last = len(runs), runs.field("first"), runs.field("last")
                    passages = [text[a:b + LENGTH] for a, b in zip(first.to_pylist(), last.to_pylist())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(batch.column(0)[row], n), pa.repeat(batch.column(1)[row], n), first, pa.array(passages, pa.binary()),
                         pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32)), runs)], [*KEY, "place", "passage", "pieces"])

    return texts.join(lists, KEY).select(*KEY, "text", "runs").mapInArrow(
        each, f"{KEY_TYPES}, place int, passage binary, pieces array<struct<{PIECE}>>")


def split(passages: DataFrame, size: int) -> DataFrame:
    """The pieces of all passages, split by the distance to their anchor into pieces of ``size`` strings at most."""
    def each(batches):
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            rows, places, cores, wholes = [], [], [], []
            for row, (place, text, pieces) in enumerate(zip(*(batch.column(i).to_pylist() for i in (2, 3, 4)))):
                for piece in pieces:
                    first, last = piece["first"] - place, piece["last"] - place
                    anchor = first + piece["lead"]
                    for n in range((anchor - last) // size, piece["lead"] // size + 1):
                        start = anchor - n * size  # the last string that may belong here; equal strings have equal ``n``
                        a, b = max(first, start - size + 1), min(last, start)
                        rows.append(row)
                        places.append((place + a, place + b, anchor - a))
                        cores.append(digest(text[start:start + LENGTH + 1 - size], (piece["core"] + n) % (1 << 64)))
                        wholes.append(digest(text[a:b + LENGTH], anchor - a))
            keys = batch.select([*KEY, "place"]).take(pa.array(rows, pa.int64()))
            numbers = np.array(places, np.int32).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays(
                [*keys.columns, *(pa.array(numbers[:, i]) for i in range(3)), signed(cores, len(rows)), signed(wholes, len(rows))],
                [*KEY, "place", "first", "last", "lead", "core", "whole"])

    return passages.select(*KEY, "place", "passage", "pieces").mapInArrow(each, f"{KEY_TYPES}, place int, {PIECE}, whole long")


def judge(pieces: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Pieces that occur again as a whole, and one of each different piece whose core also occurs with another whole."""
    rest = [c for c in pieces.columns if c not in ("core", "whole")]
    wholes = materialize(pieces.groupBy("core", "whole").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct(*rest)).alias("one")), name)
    repeated = pieces.join(wholes.filter("n > 1").select("core", "whole"), ["core", "whole"]).select(*KEY, "first", "last")
    mixed = wholes.groupBy("core").count().filter("count > 1").select("core")
    return repeated, wholes.join(mixed, "core").select("one.*", "core")


def find_repeats(texts: DataFrame) -> DataFrame:
    """``doc_id, body, first, last``: ranges of places at which repeated strings start."""
    runs = materialize(find_runs(texts.select(*KEY, "text")), "runs")
    slots, wanted = 1 << 16, runs.count() * SLOTS_PER_ROW
    while slots < min(wanted, MOST_SLOTS):
        slots *= 2
    slot = F.pmod("core", F.lit(slots))
    seen = F.broadcast(repeated_slots(runs.select(slot.alias("slot"))))  # a bitmap of ``slots`` bits at most
    maybe = runs.withColumn("slot", slot).join(seen, F.expr(f"slot div {BITMAP} = bucket")).filter(bit_at(F.col("bits"), F.col("slot")))
    whole_runs, open_runs = judge(maybe.select(runs.columns), "runs-judged")

    passages = materialize(cut_out(texts, open_runs), "passages")
    parts = materialize(split(passages, PART_STRINGS), "parts")
    whole_parts, open_parts = judge(parts, "parts-judged")

    lists = open_parts.groupBy(*KEY, "place").agg(F.collect_list(F.struct("first", "last", "lead", "core")).alias("pieces"))
    strings = materialize(split(passages.drop("pieces").join(lists, [*KEY, "place"]), 1).drop("place", "last", "lead"), "strings")
    again = strings.groupBy("core", "whole").count().filter("count > 1").select("core", "whole")
    single = strings.join(again, ["core", "whole"]).select(*KEY, "first", F.col("first").alias("last"))
    return whole_runs.unionByName(whole_parts).unionByName(single)


def covered(size: int, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Bounds of the maximal ranges of bytes that strings starting from ``first`` to ``last`` cover, in turn."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, last + LENGTH, -1)
    inside = np.cumsum(change) > 0
    return np.flatnonzero(np.diff(inside, prepend=False))


def remove_repeats(docs: DataFrame, as_text: bool = False) -> DataFrame:
    """What is left of every document without repeated strings.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` and the
    ``kept`` bytes, or with ``as_text`` the ``text`` that they hold, without
    characters that were removed in part.  A null text counts as empty.  Rows
    that repeat a text lose all of it, if it has ``LENGTH`` bytes.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("body"), text.alias("text"))
    known = texts.withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID)))
    spans = find_repeats(known).groupBy(*KEY).agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    left, left_type = ("text", "string") if as_text else ("kept", "binary")
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", left]

    def each(batches):
        for batch in batches:
            rows = []
            for text, found in zip(batch.column(1), batch.column(2)):
                data = text.as_py().encode()
                edges = np.zeros(0, np.int64)
                if found.is_valid:
                    edges = covered(len(data), *(found.values.field(i).to_numpy() for i in (0, 1)))
                bounds = [0, *edges.tolist(), len(data)]
                parts = [data[a:b] for a, b in zip(bounds[::2], bounds[1::2])]
                kept = b"".join(parts)
                rows.append((len(data), len(data) - len(kept), len(edges) // 2, hashlib.sha256(kept).hexdigest(),
                             "".join(part.decode(errors="ignore") for part in parts) if as_text else kept))
            columns = [pa.array(column) for column in zip(*rows)]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    joined = known.join(spans, KEY, "left").select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "text", "spans")
    return joined.mapInArrow(each, f"doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, {left} {left_type}")
