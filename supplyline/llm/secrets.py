"""Secrets in texts, also behind layers of encoding.

Every text starts a worklist.  A layer is scanned for secrets, then unwrapped:
percent escapes and ``\\u``/``\\x`` escapes, also of each other, give the whole text
anew with the escapes resolved, and each run of base64 characters that decodes to text, at
once or after decompression, gives a layer of its own.  Lines of base64 that
follow each other are one run, and a run that starts or ends with something
else, like the path of a URL, is searched for the text within.  New layers join
the worklist until none is left; a layer seen before is skipped, so encodings
that lead back to themselves end.  Each layer knows where its characters came from,
so a secret found in any depth is reported as a span of the original text.
"""

from __future__ import annotations

import binascii
import bz2
import codecs
import hashlib
import lzma
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
#: A maximal run of hex digits is of interest from 32 digits on; shorter ones cannot hold a longer one.
HEX = re.compile(r"[0-9a-f]{32,}")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
#: Escapes for each character that introduces one, and those among them that stand for such a character again.
ESCAPES = {"%": re.compile(r"[0-9A-Fa-f]{2}"), "\\": re.compile(r"u[0-9A-Fa-f]{4}|x[0-9A-Fa-f]{2}")}
AGAIN = {"%": re.compile(r"(?:25)*+(?:5[Cc])?"), "\\": re.compile(r"(?:u005[Cc]|x5[Cc])*+(?:u0025|x25)?")}
INTRODUCED = re.compile(r"%[0-9A-Fa-f]{2}|\\(?:u[0-9A-Fa-f]{4}|x[0-9A-Fa-f]{2})")
#: A run of base64 characters, with the lines after it that hold nothing else before their own run.
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}+(?:[\x20\t]*\r?\n[\x20\t]*[A-Za-z0-9+/_-]++)*+={0,2}")
LINE = re.compile(r"[A-Za-z0-9+/_=-]+")
PLAIN = str.maketrans("-_", "+/")
#: What may stand before base64 and yet belongs to its characters.
BORDER = re.compile(r"[/_-]")
#: The first characters of gzip, bzip2, xz and zlib data in base64.
PACKED = ("H4sI", "Qlpo", "/Td6WFoA", "eJw", "eNo", "eAE", "eF4")
#: UTF-8 text of some length within other bytes.
READABLE = re.compile(rb"(?:[\t\n\r\x20-\x7e]|[\xc2-\xdf][\x80-\xbf]|[\xe0-\xef][\x80-\xbf]{2}|[\xf0-\xf4][\x80-\xbf]{3}){12,}+")
#: Bytes that continue a character of UTF-8.
LATER = bytes(range(128, 192))
#: Compressed text is scanned in pieces of about this many characters, of which each repeats the end of the one before.
PIECE, OVERLAP = 64_000_000, 1_000_000
#: Bytes that are decompressed at a time.
STEP = 1_000_000
#: Characters of base64 and what stands between its lines; a piece does not end among them.
UNBROKEN = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_= \t\r\n"

Span = tuple[int, int, int]  # start, kind, end
Place = tuple[int, int]  # start, end


def scan(text: str) -> list[Span]:
    """Secrets written plainly in ``text``, leftmost and non-overlapping for each kind."""
    found: list[Span] = []
    low = text.lower()
    if any(name in low for name in NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def unescape(text: str) -> tuple[str, list[tuple[int, int, int]]] | None:
    """Resolve all escapes; also returns ``(place in the result, start, end)`` of each, or None without any.

    An escape may stand for the ``%`` or ``\\`` of another one. Such a chain is
    resolved to its end, however long it is. Bytes that follow each other are
    decoded together.
    """
    parts, places, at, size = [], [], 0, 0
    match = INTRODUCED.search(text)
    while match:
        start, plain, raw = match.start(), "", b""
        end = start
        while match:
            sign, end = text[end], end + 1
            while (after := AGAIN[sign].match(text, end).end()) > end:
                sign, end = "%" if text[after - 2:after] == "25" else "\\", after
            if found := ESCAPES[sign].match(text, end):
                end = found.end()
                if sign == "%":
                    raw += bytes.fromhex(found.group())
                else:
                    plain = chr(int(found.group()[1:], 16))
            else:
                plain = sign
            match = None if plain else INTRODUCED.match(text, end)
        plain = raw.decode("utf-8", "replace") + plain
        parts += [text[at:start], plain]
        size += start - at
        places.append((size, start, end))
        size, at = size + len(plain), end
        places.append((size, at, at))
        match = INTRODUCED.search(text, end)
    return ("".join([*parts, text[at:]]), places) if places else None


def unfold(data: bytes) -> Iterator[bytes]:
    """Decompress all members of gzip, zlib, bzip2 or xz data step by step, as far as they are sound."""
    while data:
        if data[:2] == b"\x1f\x8b" or data[:1] == b"\x78" and len(data) > 1 and (data[0] * 256 + data[1]) % 31 == 0:
            member = zlib.decompressobj(47)
        elif data[:3] == b"BZh":
            member = bz2.BZ2Decompressor()
        elif data[:6] == b"\xfd7zXZ\x00":
            member = lzma.LZMADecompressor()
        else:
            return
        try:
            while not member.eof:
                step = member.decompress(data, STEP)
                data = getattr(member, "unconsumed_tail", b"")
                if not step and not member.eof:
                    return  # the data end early
                yield step
        except (zlib.error, OSError, lzma.LZMAError, EOFError):
            return
        data = member.unused_data.lstrip(b"\0")  # members may be padded


def unfolded_text(data: bytes) -> Iterator[str]:
    """The readable text behind compressed ``data``, in pieces that overlap; bytes that are no UTF-8 count as unreadable."""
    decoder = codecs.getincrementaldecoder("utf-8")("surrogateescape")
    parts: list[str] = []
    size = fresh = 0
    for step in chain(unfold(data), [None]):
        if step:
            parts.append(decoder.decode(step))
            size, fresh = size + len(parts[-1]), fresh + len(parts[-1])
        if fresh and (size >= PIECE or step is None):
            piece = "".join(parts)
            if readable(piece):
                yield piece
            start = max(min(size - OVERLAP, len(piece.rstrip(UNBROKEN))), size // 2)
            parts, size, fresh = [piece[start:]], size - start, 0


def from_base64(run: str) -> bytes:
    """The bytes behind base64 characters of either alphabet; a last character that holds no whole byte is left out."""
    body = run.rstrip("=").translate(PLAIN)
    body = body[:len(body) - (len(body) % 4 == 1)]
    return binascii.a2b_base64(body + "=" * (-len(body) % 4))


def readable(text: str) -> bool:
    return sum(c.isprintable() or c.isspace() for c in text) >= 0.9 * len(text)


def decode_lines(layer: str, lines: list[Place]) -> tuple[Iterator[str], list[int]] | None:
    """The text behind base64 on ``lines``, with the place in it where each line begins; None if they hold none.

    Compressed text comes in pieces and has no such places.
    """
    data = from_base64("".join(layer[start:end] for start, end in lines))
    pieces = unfolded_text(data)
    if first := next(pieces, None):
        return chain([first], pieces), []
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return None
    if not text or not readable(text):
        return None
    begins, chars, size, at = [], 0, 0, 0
    for start, end in lines:
        begins.append(size)
        chars += end - start
        size, at = size + len(data[at:chars * 3 // 4].translate(None, LATER)), chars * 3 // 4
    return iter([text]), begins


def buried(run: str) -> Iterator[tuple[str, int, int, bool]]:
    """Texts behind parts of a run that start after a border, or with the run.

    Also gives where each part starts and ends, and whether it was compressed.

    All parts that start at the same place of a group of four characters are
    decoded at once, so a long run takes no longer for its many borders.
    """
    body = run.rstrip("=").translate(PLAIN)
    starts = [0, *(m.end() for m in BORDER.finditer(run))]
    for shift in range(4):
        places = [(start - shift) // 4 * 3 for start in starts if start % 4 == shift]
        if not places:
            continue
        data = from_base64(body[shift:])
        for match in READABLE.finditer(data):
            i = bisect_left(places, match.start())
            if i < len(places) and places[i] < match.end():
                part = data[places[i]:match.end()].decode("utf-8", "replace")
                yield part, shift + places[i] // 3 * 4, min(len(run), shift - (-match.end() * 4 // 3)), False
    for start in starts[1:]:
        if body.startswith(PACKED, start):
            if found := decode_lines(run, [(start, len(run))]):
                yield from ((text, start, len(run), True) for text in found[0])


def decode_block(layer: str, lines: list[Place]) -> Iterator[tuple[str, list[Place], list[int]]]:
    """Texts behind lines of base64, each with its lines and where they begin in it.

    Encoders wrap at a fixed width, so lines of one width, a shorter one after
    them, and one before them that began elsewhere, are decoded together.
    The shorter one may also be a word that follows.
    """
    widths = [end - start for start, end in lines]
    at = 0
    while at < len(lines):
        after = widths[at + 1:at + 3]
        body = at + (len(after) > 0 and after[0] != widths[at] and (after[0] > widths[at] or after[0] == after[-1] and len(after) == 2))
        end = body + 1
        while end < len(lines) and widths[end] == widths[body]:
            end += 1
        shorter = end < len(lines) and widths[end] < widths[body]
        for last in (end + 1, end) if shorter else (end,):
            if found := decode_lines(layer, lines[at:last]):
                yield from ((text, lines[at:last], found[1]) for text in found[0])
                if not found[1]:  # lines after the first may be compressed each on its own
                    for line in lines[at + 1:last]:
                        if found := decode_lines(layer, [line]):
                            yield from ((text, [line], found[1]) for text in found[0])
                at = last
                break
        else:
            last, furthest = body if body > at else end, end + shorter
            alone, rest = False, []
            for line in lines[at:last]:
                if found := decode_lines(layer, [line]):
                    alone = True
                    yield from ((text, [line], found[1]) for text in found[0])
                else:
                    rest.append(line)
            for group in [[line] for line in rest] if alone else [lines[at:furthest]]:
                ends = [0]
                for start, stop in group:
                    ends.append(ends[-1] + stop - start)
                for text, start, stop, packed in buried("".join(layer[a:b] for a, b in group)):
                    i, j = bisect_right(ends, start) - 1, bisect_left(ends, stop) - 1
                    if not alone and not packed:
                        last = max(last, at + j + 1)  # these lines are read
                    yield text, [(group[i][0] + start - ends[i], group[j][0] + stop - ends[j])], []
            at = last


#: The steps from a layer back to the text: how its places are found in the layer before, and the steps from there.
Way = tuple[Callable[[int, int], Place], "Way"] | None


def trace(way: Way, start: int, end: int) -> Place:
    """The place in the text that a place in a layer comes from."""
    while way:
        step, way = way
        start, end = step(start, end)
    return start, end


def inner_layers(layer: str, way: Way) -> Iterator[tuple[str, Way]]:
    """The layers right behind ``layer``, one at a time."""
    if ("%" in layer or "\\" in layer) and (resolved := unescape(layer)):
        yield resolved[0], (_through(resolved[1]), way)
    for match in BASE64.finditer(layer):
        lines = [m.span() for m in LINE.finditer(layer, *match.span())]
        for inner, held, begins in decode_block(layer, lines):
            yield inner, (_lines(held, begins), way)


def find_secrets(text: str) -> tuple[list[Span], list[Span]]:
    """Secrets written plainly in ``text``, and all of them with those behind encodings, by start and kind."""
    plain = scan(text)
    found = set(plain)
    seen: set[bytes] = set()
    work = [iter([(text, None)])]
    while work:
        layer, way = next(work[-1], (None, None))
        if layer is None:
            work.pop()
            continue
        # A layer that was seen at another place has the same secrets there, so the place belongs to the mark.
        mark = hashlib.sha256(layer.encode("utf-8", "surrogatepass")).digest() + repr(trace(way, 0, len(layer))).encode()
        if not layer or mark in seen:
            continue
        seen.add(mark)
        if layer is not text:
            for start, kind, end in scan(layer):
                first, last = trace(way, start, end)
                if not any(s <= first and last <= e and k == kind for s, k, e in plain):
                    found.add((first, kind, last))
        work.append(inner_layers(layer, way))
    return plain, sorted(found)


def _lines(lines: list[Place], begins: list[int]) -> Callable[[int, int], Place]:
    """Maps spans of a decoded layer to the lines that hold them, or to all lines if it is not known where these begin."""
    def span(start: int, end: int) -> Place:
        if not begins:
            return lines[0][0], lines[-1][1]
        first = max(bisect_right(begins, start) - 1, 0)
        last = max(bisect_right(begins, max(start, end - 1)) - 1, first)
        return lines[first][0], lines[last][1]
    return span


def _through(places: list[tuple[int, int, int]]) -> Callable[[int, int], Place]:
    """Maps spans of an unescaped layer to those of the layer before it."""
    starts = [p[0] for p in places]

    def origin(at: int) -> Place:
        i = bisect_right(starts, at) - 1
        if i < 0:
            return at, at + 1
        new, first, last = places[i]
        return (first, last) if last > first else (first + at - new, first + at - new + 1)
    return lambda start, end: (origin(start)[0], origin(max(start, end - 1))[1])


def joined(spans: list[Span]) -> str:
    """``kind:start:end`` of each span, with commas."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_documents(docs: DataFrame) -> DataFrame:
    """One row per document with its secrets.

    Returns ``doc_id``, ``n_assign``, ``n_access`` and ``n_hex`` of the
    secrets written plainly, ``base_sha256`` of their joined spans, and
    ``spans``, all spans with those behind encodings.  Places are counted in
    code points, the end exclusive.  A null text counts as empty, repeated rows are
    scanned each, an empty table gives no rows, and other columns are not read.
    """
    names = ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]

    def each(batches):
        for batch in batches:
            rows = [find_secrets(text or "") for text in batch.column(1).to_pylist()]
            counts = [pa.array([sum(k == kind for _, k, _ in plain) for plain, _ in rows], pa.int64()) for kind in range(3)]
            digests = [hashlib.sha256(joined(plain).encode()).hexdigest() for plain, _ in rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *counts, pa.array(digests, pa.string()), pa.array([joined(x) for _, x in rows], pa.string())], names)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(each, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
