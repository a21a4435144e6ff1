"""Repair of conversations against an exhaustive search over edits, and their prefix trie against a plain one."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from functools import cache

import pytest

from supplyline.llm import conversation_repair, prefix_trie
from supplyline.llm.conversation_repair import inspect_conversations, repair_conversations

# Extra columns that share names with what the jobs use inside.
SCHEMA = "conv_id long, turn long, role string, text string, fault string, audit string, first int, content string"
EXTRA = ("x", "y", 1, "z")


def frame(spark, rows):
    return spark.createDataFrame([(*r, *EXTRA) for r in rows], SCHEMA).repartition(5)


def cheapest(turns):
    """``(cost, edits, repaired lines)`` by trying every edit; ``turns`` are ``(role, text, fault)``."""
    allowed = {"": "su", "s": "u", "u": "a", "a": "u"}
    names = {"u": "user", "a": "assistant"}

    @cache
    def best(i, last, inserts):
        found = [(0, "", ())] if i == len(turns) and last in ("", "a") else []

        def offer(cost, edit, rest, line=None):
            if rest:
                found.append((cost + rest[0], edit + rest[1], ((line,) if line is not None else ()) + rest[2]))
        due = allowed[last][-1]
        if inserts < 3:
            offer(2, "I", best(i, due, inserts + 1), names[due] + ":")
        if i < len(turns):
            role, text, fault = turns[i]
            offer(3, "D", best(i + 1, last, 0))
            if fault not in ("blank", "duplicate"):
                cut = fault == "truncated"
                if role[:1] and role[0] in allowed[last]:
                    offer(cut, "K", best(i + 1, role[0], 0), f"{role}:{text}")
                offer(2 + cut, "R", best(i + 1, due, 0), f"{names[due]}:{text}")
        return min(found, default=None)
    return best(0, "", 0)


def expected(rows):
    conversations, reports = defaultdict(list), {}
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        seen, judged = set(), []
        for _, _, role, text in sorted(turns):
            end = text.rstrip(" \t\n\x0b\f\r")[-1:]
            fault = "blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated"
            seen.add((role, text))
            judged.append((role, text, fault))
        numbers = {t for known, t, _, _ in turns if known}
        roles = "".join(r[:1] or "-" for r, _, _ in judged)
        cost, audit, lines = cheapest(tuple(judged))
        reports[conv_id] = (
            max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *(sum(f == kind for _, _, f in judged) for kind in ("blank", "duplicate", "truncated")),
            sum(roles[i:i + 2] not in ("su", "ua", "au") for i in range(len(roles) - 1)),
            cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())
    return reports


def odd_rows():
    """Made-up turns: every fault, ties, repeated rows, nulls and long texts."""
    rng = random.Random(5)
    rows = []
    for conv_id in [None, *range(250)]:
        for i in range(rng.randrange(9)):
            turn = rng.choice([i, i, i, i + 2, 3, None])
            role = rng.choice(["user", "assistant", "system", "user", "assistant", "tool", "", None])
            text = rng.choice(["", None, " \t\n", "Hello.", "What? ", "cut o", "Fine!\n", "é ", f"No. {i}.", f"No. {i}", "x" * 90_000])
            rows += [(conv_id, turn, role, text)] * rng.choice([1, 1, 1, 2])
    return rows


@pytest.mark.parametrize("held", [1 << 20, 2])
def test_reports_equal_an_exhaustive_search(held, monkeypatch):
    monkeypatch.setattr(conversation_repair, "STEPS_HELD", held)  # way back held in memory, and spilled
    rng = random.Random(held)
    for _ in range(400):
        turns = [(rng.choice("suat"), rng.choice(["", "truncated", "blank", "duplicate", ""])) for _ in range(rng.randrange(10))]
        number = {"": 0, "blank": 1, "duplicate": 2, "truncated": 3}
        walked = conversation_repair.Conversation(1)
        for i, (role, fault) in enumerate(turns):
            walked.add(i, role.encode(), str(i).encode(), number[fault])
        cost, audit, lines = cheapest(tuple((role, str(i), fault) for i, (role, fault) in enumerate(turns)))
        assert walked.report()[6:] == (cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_conversations(spark):
    rows = odd_rows()
    want = expected(rows)
    turns = frame(spark, rows)
    silent = spark.createDataFrame([(7,), (9000,), (9000,), (None,)], "conv_id long")
    got = {r[0]: tuple(r[1:]) for r in inspect_conversations(turns, silent).collect()}
    nothing = (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert got.pop(9000) == nothing
    assert got == {None: nothing, 7: nothing} | want

    repaired = defaultdict(list)
    for r in sorted(repair_conversations(turns).collect(), key=lambda r: r.place):
        assert r.place == len(repaired[r.conv_id]) and (r.turn is None or r.edit != "I")
        repaired[r.conv_id].append(f"{r.role}:{r.text}")
    assert {i: hashlib.sha256("\n".join(repaired[i]).encode()).hexdigest() for i in want} == {i: w[-1] for i, w in want.items()}


def test_no_conversations(spark):
    turns = frame(spark, [(1, 1, "user", "x")]).limit(0)
    assert inspect_conversations(turns).count() == 0
    assert repair_conversations(turns).count() == 0


def plain_trie(conversations):
    """Rows of the trie from the turns ``(role, text)`` of each conversation, node by node."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    rows = set()
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = ",".join(map(str, sorted(i for i in ids if len(conversations[i]) == len(node))))
        rows.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
                  sum(len(n) == len(node) + 1 for n in below),
                  sum(not any(m[:-1] == n for m in members if m) for n in below),
                  sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n), hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("chunk", [20_000, 2])
def test_trie(spark, chunk, monkeypatch):
    monkeypatch.setattr(prefix_trie, "CHUNK", chunk)  # all turns of a conversation in one task, and in several
    rng = random.Random(chunk)
    conversations = {}
    for conv_id in range(60):
        start = conversations[rng.randrange(conv_id)] if conv_id and rng.random() < 0.9 else ()
        start = start[:rng.randrange(len(start) + 1)] if conv_id % 7 else start
        conversations[conv_id] = start + tuple((rng.choice(["user", "", "a"]), rng.choice(["", "yes", "oh no", " a  b\tc\n"]))
                                               for _ in range(rng.choice([0, 0, 1, 2, 5])))
    conversations[99] = tuple(("user", f"{i} more") for i in range(13))
    rows = [(i, None if n == 0 else 3 * n - i, role or None, text or None)
            for i, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(i,) for i in conversations for _ in "ab"], "conv_id long")
    got = prefix_trie.prefix_trie(frame(spark, rows), ids).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == plain_trie(conversations)


def test_small_tries(spark):
    # Made-up rows: a repeated one, one without a conversation, and two of one number that come in either order.
    rows = [(1, 1, "user", "a"), (1, 1, "user", "a"), (None, 1, "user", "b"), (2, 5, "user", "x"), (2, 5, "tool", "y"),
            (3, 5, "tool", "y"), (3, 5, "user", "x")]
    got = prefix_trie.prefix_trie(frame(spark, rows)).collect()
    assert sorted(r[:5] for r in got) == [(1, 0, None, 3, 2), (1, 1, 1, 1, 1), (1, 2, 1, 1, 0), (2, 1, 1, 2, 1), (2, 2, 2, 2, 0)]
    none = frame(spark, rows).limit(0)
    assert prefix_trie.prefix_trie(none).count() == 0
    silent = prefix_trie.prefix_trie(none, spark.createDataFrame([(4,), (3,)], "conv_id long")).collect()
    assert [tuple(r) for r in silent] == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,4").hexdigest())]
