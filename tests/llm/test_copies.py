"""Exact copies, near copies and repeated strings against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np

from supplyline.llm import exact_dedup, jobs, repeats, simhash

# Extra columns that share names with what the jobs use inside.
SCHEMA = "doc_id long, text string, row string, slot int, kept string, print string, component string, first int"
EXTRA = ("x", 1, "y", "z", "c", 2)


def frame(spark, rows):
    return spark.createDataFrame([(*r, *EXTRA) for r in rows], SCHEMA).repartition(5)


def test_exact_copies(spark):
    rows = [(i, f"text {i % 40}") for i in range(300)] + [(1000, None), (1001, ""), (1002, "a" * 300_000), (1003, "A"),
                                                          (1004, "a"), (1005, "once"), (1005, "once"), (None, "text 1"), (None, "alone")]
    groups = defaultdict(list)
    for i, t in rows:
        groups[t or ""].append(i)
    want = Counter()
    for i, t in rows:
        ids = groups[t or ""]
        keep = max((x for x in ids if x is not None), default=None)
        want[i, keep, len(ids), i == keep, hashlib.sha256((t or "").encode()).hexdigest()] += 1
    docs = frame(spark, rows)
    got = exact_dedup.find_copies(docs).select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert Counter(map(tuple, got)) == want
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted((r.text or "") for r in left.collect()) == sorted(groups)
    assert exact_dedup.drop_copies(docs.limit(0)).count() == 0


def reachable(prints: dict, distance: int = 2) -> dict:
    """Smallest id reachable over pairs of fingerprints within ``distance`` bits."""
    values = list(set(prints.values()))
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v
    for i, a in enumerate(values):
        for b in values[:i]:
            if (a ^ b).bit_count() <= distance:
                root[find(a)] = find(b)
    least = {}
    for i, v in prints.items():
        least[find(v)] = min(i, least.get(find(v), i))
    return {i: least[find(v)] for i, v in prints.items()}


def test_near_duplicates(spark):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(500)]
    base = [draw.choices(words, k=300) for _ in range(12)]
    rows = [(0, None), (1, ""), (2, " \t"), (3, "One two"), (4, "one  TWO"), (5, "É é one")]
    for i in range(6, 200):
        text = list(base[i % 12])
        text[draw.randrange(300)] = draw.choice(words)
        rows.append((i, " ".join(text)))
    prints = {i: simhash.fingerprint(t, 3) for i, t in rows}
    want = reachable(prints)
    docs = frame(spark, rows)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", want[i]) for i in prints}
    assert len(set(want.values())) < 150
    left = simhash.drop_near_duplicates(docs)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == set(want.values())
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_crowded_values_lose_no_link(spark):
    draw = random.Random(5)
    centres = [draw.getrandbits(63) for _ in range(4)]
    prints = {i: centres[i % 4] ^ (1 << draw.randrange(63)) ^ (1 << draw.randrange(63)) for i in range(160)}
    prints |= {200 + i: draw.getrandbits(63) for i in range(100)}
    table = spark.createDataFrame([(v,) for v in set(prints.values())], "print long")
    for parts, crowded in [(3, 1), (3, 10), (3, 1000), (2, 10), (4, 10)]:
        edges = {(r.a, r.b) for r in simhash.link_prints(table, parts=parts, crowded=crowded).collect()}
        assert all((a ^ b).bit_count() <= 2 for a, b in edges)
        linked = defaultdict(set)
        for a, b in edges:
            linked[a].add(b)
            linked[b].add(a)
        for start in set(prints.values()):
            todo, seen = [start], {start}
            while todo:
                new = linked[todo.pop()] - seen
                seen |= new
                todo += new
            assert {v for v in prints.values() if (v ^ start).bit_count() <= 2} <= seen


def test_thresholds_leave_out_costly_parts():
    assert simhash.choose_thresholds([[0, 1, 50, 99]] * 3, 2) == [0, 0, 0]
    assert simhash.choose_thresholds([[0, 1000, 2000, 3000], [0, 1, 50, 99], [0, 1, 60, 99]], 2) == [-1, 1, 0]


def test_repeated_strings(spark):
    draw = random.Random(7)
    noise = "".join(draw.choices("abcdé \n", k=5000))
    rows = [(None, noise[:900]), (None, "x" + noise[100:1500]), (1, noise[1490:1890]), (2, "q" + noise[1490:1891] + "z"), (3, "a" * 1500),
            (4, "b" * 401), (5, "b" * 400), (6, None), (6, None), (7, ""), (8, "ab" * 350), (9, noise[2000:2500] + "u" * 10 + noise[2050:2600]),
            (10, noise[2000:2399]), (11, noise[3000:4000]), (11, noise[3000:4000]), (12, noise[4000:5000])]
    rows += [(20 + i, noise[2600 - 3 * i:3000 + 2 * i] + str(i) * 50) for i in range(12)]
    data = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(b[i:i + 400] for _, b in data for i in range(len(b) - 399))
    want = Counter()
    for i, b in data:
        gone = bytearray(len(b))
        for at in range(len(b) - 399):
            if seen[b[at:at + 400]] > 1:
                gone[at:at + 400] = b"\1" * 400
        kept = bytes(x for x, g in zip(b, gone) if not g)
        spans = sum(g and (not at or not gone[at - 1]) for at, g in enumerate(gone))
        want[i, len(b), sum(gone), spans, kept] += 1
    docs = frame(spark, rows)
    got = repeats.remove_repeats(docs).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == want
    assert all(r.kept_sha256 == hashlib.sha256(r.kept).hexdigest() for r in got)
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_remaining_text_is_returned(spark, tmp_path):
    shared = "".join(random.Random(11).choices("abcd ", k=600))
    # The repeated bytes begin with the end of a character and end with the start of another.
    rows = [(1, f"before é{shared}è after"), (2, f"ĩ{shared}ê"), (3, "alone ü"), (4, None), (5, shared)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: (r.text, r.n_removed) for r in jobs.remove_repeats(spark, str(tmp_path)).collect()}
    assert got == {1: ("before  after", 602), 2: ("", 602), 3: ("alone ü", 0), 4: ("", 0), 5: ("", 600)}


def test_long_texts_are_read_in_parts():
    draw = random.Random(9)
    data = bytes(draw.choices(b"abc", k=3000))
    whole, part = (repeats.anchors(np.frombuffer(d, np.uint8)) for d in (data, data[1000:2000]))
    assert (whole[1000:1700] == part[:700] + 1000).all()
