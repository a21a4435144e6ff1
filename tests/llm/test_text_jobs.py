"""Main text, secrets, benchmark text, URLs and quality on small made-up tables."""

from __future__ import annotations

import base64
import bz2
import gzip
import hashlib
import lzma
import re
import time
from urllib.parse import quote

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from supplyline.llm import decontaminate, quality, secrets, url_filter
from supplyline.llm.main_text import extract_pages, least_cut, main_text
from supplyline.llm.secrets import find_secrets, joined, scan_documents

PARAGRAPH = "The harbour was quiet in the morning, and the boats lay side by side along the old wall."


def test_main_text(spark):
    page = f"""<html><head><title>T</title><style>p{{}}</style></head><body><header><h1>Site name</h1></header>
      <nav><ul><li><a href="/a">Home</a><li><a href="/b">News</a></ul></nav><div class="cookie-notice">We use cookies. {PARAGRAPH}</div>
      <article><header><h1>A quiet &amp; calm   harbour</h1></header><p>{PARAGRAPH}<p>{PARAGRAPH} <b>Bold</b><br>next
      <div class="ad">Buy boats now! {PARAGRAPH}</div><form>Name <input></form><ul><li>One boat</li><li>Two boats</li></ul>
      <script>var t = "</p>";</script><p>Last&nbsp;words.</p><section id="comments"><p>Nice! {PARAGRAPH}</p></section></article>
      <aside><p>{PARAGRAPH}</p></aside><footer>&copy; us</footer></body></html>"""
    want = "\n\n".join(["A quiet & calm harbour", PARAGRAPH, PARAGRAPH + " Bold next", "One boat", "Two boats", "Last words."])
    assert main_text(page) == want
    assert main_text(page[:page.index("Last&nbsp;")]) == want.removesuffix("\n\nLast words.")
    plain = f"<div><p>{PARAGRAPH}</p><p>{PARAGRAPH}</p></div>" * 2
    assert main_text(plain) == "\n\n".join([PARAGRAPH] * 4)
    rows = [(1, "u", page), (2, None, None), (3, "v", ""), (3, "v", "<nav>Menu</nav>"), (None, "w", "x < y " * 30_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = [(r.page_id, r.url, r.n_chars) for r in extract_pages(pages).collect()]
    assert sorted(got, key=str) == sorted([(1, "u", len(want)), (2, None, 0), (3, "v", 0), (3, "v", 0), (None, "w", 179_999)], key=str)
    assert extract_pages(pages.limit(0)).count() == 0


@pytest.mark.parametrize("head", ["<head><title>T</title>", "<head><meta charset=utf-8><title>T</title><noscript><img src=x></noscript><style>p{}</style>", "<head><script>1</script></head>"])
@pytest.mark.parametrize("start", ["<body>", "", "<body class='x'>"])
def test_head_without_end(head, start):
    assert main_text(f"<html>{head}{start}<article><p>{PARAGRAPH}</p></article>") == PARAGRAPH
    assert main_text(f"<html>{head}{start}{PARAGRAPH * 3}") == PARAGRAPH * 3


@pytest.mark.parametrize("tag", ["article", "main"])
def test_article_in_named_wrapper(tag):
    other = f'<div class="comments"><article><p>Nice! {PARAGRAPH * 2}</p></article></div><div class="sidebar"><p>{PARAGRAPH}</p></div>'
    page = f"<{tag}><p>{PARAGRAPH * 2}</p><p>{PARAGRAPH}</p></{tag}>{other}"
    want = f"{PARAGRAPH * 2}\n\n{PARAGRAPH}"
    assert main_text(f"<body>{page}") == want
    assert main_text(f'<body><div class="has-sidebar">{page}</div><article>Card</article>').removesuffix("\n\nCard") == want
    assert main_text(f'<body><div class="has-sidebar"><div id="with-comments">{page}</div></div>') == want


@pytest.mark.parametrize("name", ["no-sidebar content", "with-header", "page-header", "post tag-login category-social"])
def test_names_around_the_whole_text(name):
    text = f"<p>{PARAGRAPH}</p><p>{PARAGRAPH}</p>"
    comments = f'<div class="comments"><p>Nice! {PARAGRAPH * 4}</p><p>{PARAGRAPH * 3}</p></div>'
    want = f"{PARAGRAPH}\n\n{PARAGRAPH}"
    for tag in ("div", "article", "main"):
        assert main_text(f'<body><nav><a href="/">Home</a></nav><{tag} class="{name}">{text}</{tag}>') == want
        assert main_text(f'<body><{tag} class="{name}">{text}{comments}</{tag}>') == want


@pytest.mark.parametrize("name", ["comment", "ad sponsored"])
def test_articles_that_are_none(name):
    other = f'<article class="{name}"><p>{PARAGRAPH * 3}</p></article>'
    text = f"<article><p>{PARAGRAPH}</p><p>{PARAGRAPH}</p></article>"
    assert main_text(f"<body>{other}{text}{other * 3}") == f"{PARAGRAPH}\n\n{PARAGRAPH}"


@pytest.mark.parametrize("page", ["<div>" * 100_000 + PARAGRAPH * 3, "<div>x" * 30_000, "<b>" * 50_000 + "<p>x</p></i>" * 20_000,
                                  "<p><div>" + "<b>" * 50_000 + "<li>x" * 20_000, "<a><header><p>" * 30_000])
def test_unclosed_elements_take_linear_time(page):
    began = time.process_time()
    main_text(page)
    assert time.process_time() - began < 10


def test_least_cut_is_least():
    import itertools
    import random

    draw = random.Random(1)
    for _ in range(200):
        n = draw.randrange(1, 7)
        content, other = [[draw.randrange(9) for _ in range(n)] for _ in "ab"]
        edges = [(a, b, draw.randrange(6)) for a in range(n) for b in range(a) if draw.random() < 0.6]
        cost = lambda keep: (sum(o if k else c for k, c, o in zip(keep, content, other)) + sum(w for a, b, w in edges if keep[a] != keep[b]))
        assert cost(least_cut(content, other, edges)) == min(map(cost, itertools.product([False, True], repeat=n)))


# The secrets below are made up for the tests.
KEY = "AKIA" + "ABCD1234EFGH5678"
ASSIGN = "api_key = 'abcDEF123456'"


def test_plain_secrets():
    text = f"é password: short7 {ASSIGN} {KEY} AKIASHORT {'0af9' * 10} {'ab' * 15} Secret=\"{'0' * 32}\""
    want = [(m.start(), 0, m.end()) for m in re.finditer(r"api_key = 'abcDEF123456|Secret=\"0+", text)]
    want += [(text.index(KEY), 1, text.index(KEY) + 20), (text.index("0af9"), 2, text.index("0af9") + 40), (text.index("0" * 32), 2, text.index("0" * 32) + 32)]
    plain, spans = find_secrets(text)
    assert plain == sorted(want) == spans


@pytest.mark.parametrize("wrap", [
    quote, lambda t: quote(quote(t, safe=""), safe=""), lambda t: "".join(f"\\u{ord(c):04x}" for c in t),
    lambda t: base64.b64encode(t.encode()).decode(), lambda t: base64.b64encode(gzip.compress(t.encode())).decode(),
    lambda t: base64.urlsafe_b64encode(base64.b64encode(f"see {t} there".encode())).decode()])
def test_encoded_secrets(wrap):
    hidden = wrap(f"xx {ASSIGN} yy")
    text = f"before é {hidden} after"
    plain, spans = find_secrets(text)
    assert len(spans) == 1 and not plain
    start, kind, end = spans[0]
    assert kind == 0 and text.index(hidden) <= start < end <= text.index(hidden) + len(hidden)


@pytest.mark.parametrize("pack", [lambda t: t.encode(), lambda t: gzip.compress(t.encode())])
@pytest.mark.parametrize("before", ["", "see example.com/callback/", "data: "])
def test_wrapped_base64(pack, before):
    words = " ".join(f"wörd{i * 7919}" for i in range(40))
    for shift in range(0, 60, 7):  # the made-up secret stands at different places of a line
        lines = base64.encodebytes(pack(f"{words} {'x' * shift} {ASSIGN} {words}")).decode().strip()
        for text in (f"{before}{lines}\nThanks\nfor all", f"{before}{lines}".replace("\n", "\r\n  ")):
            (start, kind, end), = find_secrets(text)[1]
            assert kind == 0 and len(before) <= start < end <= len(text.removesuffix("\nThanks\nfor all"))


@pytest.mark.parametrize("path", ["example.com/callback/{}", "example.com/a/{}/next/page", "my-long_name-{}", "example.com/cb/{}?x=1"])
def test_base64_in_paths(path):
    for hidden in (f"xx {ASSIGN} yy", f"{ASSIGN} ??>>~~ÿÿ"):
        for code in (base64.b64encode, base64.urlsafe_b64encode):
            run = code(hidden.encode()).decode().rstrip("=")
            text = path.format(run)
            (start, kind, end), = find_secrets(text)[1]
            assert kind == 0 and start == text.index(run) and end > start + 30


@pytest.mark.parametrize("pack", [gzip.compress, bz2.compress, lzma.compress])
def test_long_compressed_text(pack, monkeypatch):
    log = "".join(f"é line {i} of a made-up log\n" for i in range(300))
    inner = base64.encodebytes(pack(f"{log[:900]} {KEY}".encode())).decode()
    members = [log, f"{log}{ASSIGN}\n{log}", log, f"{log}: {inner}\n{log}"]
    text = "at " + base64.b64encode(b"".join(pack(m.encode()) for m in members)).decode()
    want = [(3, 0, len(text)), (3, 1, len(text))]
    assert find_secrets(text)[1] == want
    monkeypatch.setattr(secrets, "OVERLAP", 50)
    for step, piece in ((7, 2000), (501, 2500), (999, 3001)):
        monkeypatch.setattr(secrets, "STEP", step)
        monkeypatch.setattr(secrets, "PIECE", piece)
        assert find_secrets(text)[1] == want


@pytest.mark.parametrize(("sign", "again", "letter"), [("%", "25", "41"), ("\\", "u005c", "u0041"), ("%", "5Cx25", "41")])
def test_deep_escapes(sign, again, letter):
    """Escapes of the signs that begin escapes, 100,000 deep, before a made-up key."""
    text = f"x {sign}{again * 100_000}{letter}KIAABCDEFGHIJKLMNOP."
    assert (2, 1, len(text) - 1) in find_secrets(text)[1]


ALPHABET = ["password", "TOKEN", "api_key", "=", ": ", '"', "\'", " ", "AKIA", "ABCDEFGH1234", "0123456789abcdef", "é", "%", "\\", "\n", "x-_/+."]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from(ALPHABET), max_size=25).map("".join))
def test_plain_secrets_by_direct_reading(text):
    """Made-up texts from pieces of secrets, searched character by character."""
    want = []
    for kind, pattern, group, least in [
            (0, r"""(?a:(?i:password|passwd|secret|token|api_?key)["\']? *[:=] *["\']?([A-Za-z0-9+/_.=-]+))""", 1, 8),
            (1, r"AKIA[A-Z0-9]+", 0, 16), (2, r"[0-9a-f]+", 0, 32)]:
        at = 0
        while at < len(text):
            if match := re.compile(pattern).match(text, at):
                if len(match.group(group)) >= least:
                    want.append((at, kind, match.end()))
                at = match.end()
            else:
                at += 1
    assert find_secrets(text)[0] == sorted(want)


def test_partly_plain_secret():
    text = "x token=abcdefgh%2Bijklmnop y"  # made up
    plain, spans = find_secrets(text)
    assert plain == [(2, 0, 16)] and spans == [(2, 0, 16), (2, 0, len(text) - 2)]


def test_secret_table(spark):
    rows = [(1, f"{ASSIGN} {KEY}"), (2, None), (2, ""), (None, "%25" * 50 + "%"), (4, "a" * 300_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.spans): (r.n_assign, r.n_access, r.n_hex, r.base_sha256) for r in scan_documents(docs).collect()}
    spans = joined(find_secrets(rows[0][1])[0])
    assert got[1, spans] == (1, 1, 0, hashlib.sha256(spans.encode()).hexdigest())
    assert got[2, ""] == (0, 0, 0, hashlib.sha256(b"").hexdigest()) and got[4, "hex:0:300000"][2] == 1
    assert scan_documents(docs.limit(0)).count() == 0


def test_benchmark_text(spark):
    item = "One two, three four five six seven eight nine ten eleven twelve"
    items = [("b", item), ("a", "short item"), ("a2", "nine ten eleven twelve one two three four five six and more"), ("none", "..."), (None, None)]
    rows = [(1, f"x {item.upper()} y"), (2, item[:48]), (3, "A SHORT? item! here"), (4, None), (5, ""), (5, "clean text " * 40_000),
            (6, "nine ten eleven twelve one two three four five six seven eight nine ten eleven twelve " + "filler " * 60),
            (None, "short short item item")]
    docs = spark.createDataFrame([(*r, 7, "e") for r in rows], "doc_id long, text string, n_chars int, items string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    want = []
    for i, t in rows:
        text, hit, found = words(t), set(), set()
        for name, body in items:
            part = words(body)
            size = min(10, len(part))
            for a in range(len(part) - size + 1) if size else ():
                for b in range(len(text) - size + 1):
                    if text[b:b + size] == part[a:a + size]:
                        hit |= set(range(b, b + size))
                        found.add(name)
        want.append((i, len(text), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    got = [tuple(r) for r in decontaminate.find_contamination(docs, benchmark).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    left = decontaminate.remove_contamination(docs, benchmark)
    assert left.columns == docs.columns
    texts = [(r.doc_id, r.text, r.n_chars) for r in left.collect()]
    assert (3, "A ! here", 8) in texts and (4, None, 7) in texts and not any(i == 1 for i, *_ in texts)
    assert not any(r.contaminated for r in decontaminate.find_contamination(left, benchmark).collect())
    assert decontaminate.find_contamination(docs, benchmark.limit(0)).filter("contaminated").count() == 0


def test_large_benchmark(spark, monkeypatch):
    words = [f"w{i * i % 97}" for i in range(300)]
    items = [("long", " ".join(words)), ("short", "w1 w4"), ("other", " ".join(words[40:60])), ("marks", "." * 10_000_001)]
    rows = [(i, " ".join(["x", *words[i:i + 8 + i % 9], "y w1", "w4" * (i % 2)])) for i in range(0, 290, 3)] + [(900, " ".join(words))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    whole = sorted(map(tuple, decontaminate.find_contamination(docs, benchmark).collect()))
    assert whole[-1][1:4] == (300, 300, 3)
    monkeypatch.setattr(decontaminate, "PART_WORDS", 7)
    assert len(decontaminate.Items(benchmark, 10).parts) > 20
    assert sorted(map(tuple, decontaminate.find_contamination(docs, benchmark).collect())) == whole


def test_urls(spark):
    rules = [("com/", "allow"), ("shop.com/en/", "block"), ("net/x/", "block")]
    urls = {"http://A.com": ("a.com", "", None), "http://a.COM/": ("a.com", "/", "com/"), "https://www.shop.com/en/1?q=/#f": ("www.shop.com", "/en/1", "shop.com/en/"),
            "http://myshop.com/en/": ("myshop.com", "/en/", "com/"), "ftp://b.net/x/?a": ("b.net", "/x/", "net/x/"), "http://b.net/X/": ("b.net", "/X/", None),
            "no scheme": ("", "", None), "": ("", "", None), None: ("", "", None), "x://h?a=1://b/c": ("h", "", None)}
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)] * 2, "page_id long, url string")
    got = url_filter.judge(pages, rules).collect()
    assert len(got) == 2 * len(urls)
    for r in got:
        assert (r.host, r.path, r.rule) == list(urls.values())[r.page_id]
        assert r.verdict == dict(rules).get(r.rule, r.verdict) and r.verdict in ("allow", "block")
    assert {r.verdict for r in url_filter.judge(pages.filter("url is null"), rules).collect()} == {"allow"}
    assert url_filter.judge(pages.limit(0), rules).count() == 0


def test_quality(spark):
    import random

    draw = random.Random(2)
    words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(400)]
    rows, labels = [], []
    for i in range(900):
        text = draw.choices(words, k=draw.randrange(5, 80))
        good = i % 4 > 0
        rows.append((i, " ".join(text) + "." if good else " ".join(w.upper() + "!!" for w in text)))
        labels.append((i, int(good)))
    docs = spark.createDataFrame([*rows, (None, "x y"), (2000, None), (2001, ""), (2002, "ab " * 100_000)], "doc_id long, text string")
    docs = docs.selectExpr("*", "'q' as quality", "1 as labelled")
    marks = spark.createDataFrame([*labels, (None, 1), (5000, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.score_documents(docs, marks).collect()}
    assert len(got) == 904 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got.values())
    held = [i for i, _ in labels if got[i].held_out]
    assert 100 < len(held) < 260 and sum(got[i].predicted == dict(labels)[i] for i in held) > 0.95 * len(held)
    left = quality.keep_good(docs, marks)
    assert left.columns == docs.columns and left.count() == sum(r.predicted for r in got.values())
    assert quality.score_documents(docs, marks.limit(0)).filter("predicted = 1 and score = 0.5").count() == 904
