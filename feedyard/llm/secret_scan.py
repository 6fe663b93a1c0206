"""Secret scans that also look inside encoded text.

Each text is scanned as it stands, then a worklist unwraps what is encoded in it: URL escapes,
Unicode escapes, base64 and compressed data. Every unwrapped layer is scanned and searched for
further layers until nothing new turns up. Content that stands in several places is decoded
once and reported at each. Findings carry the span of the original text that
they came from, so a redaction removes the encoded form.
"""

from __future__ import annotations

import binascii
import bz2
import lzma
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.runtime import ship_library

KINDS = ("assign", "access", "hex")
SPANS = "array<struct<kind:string,start:int,end:int,depth:int>>"

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ASSIGN_WORDS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
_LONG_RUN = re.compile(r"(?<!\S)\S{16,}")
_ESCAPE = re.compile(r'%([0-9A-Fa-f]{2})|\\(?:u([0-9A-Fa-f]{4})|x([0-9A-Fa-f]{2})|([nrt"/\\]))')
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
_LINE_BREAK = re.compile(r"[ \t]*\r?\n[ \t]*")
_LINE_BEFORE = re.compile(r"(?<![A-Za-z0-9+/_-])([A-Za-z0-9+/_-]+)[ \t]*\r?\n[ \t]*\Z")
_LINE_AFTER = re.compile(r"[ \t]*\r?\n[ \t]*([A-Za-z0-9+/_-]+={0,2})")
_CONTROLS = {"n": "\n", "r": "\r", "t": "\t"}
_STREAMS = (
    (b"\x1f\x8b\x08", lambda: zlib.decompressobj(31)),
    *((b"\x78" + level, zlib.decompressobj) for level in (b"\x01", b"\x5e", b"\x9c", b"\xda")),
    (b"BZh", bz2.BZ2Decompressor),
    (b"\xfd7zXZ", lzma.LZMADecompressor),
)

# All characters that an escape can consist of.
_ESCAPE_RUN = re.compile(r'[%\\0-9A-Fa-fuxnrt"/]{2,}+')
_ESCAPE_LENGTHS = (2, 3, 4, 6)

#: Compressed layers are read in windows of this size, so that memory is bounded however much they hold.
WINDOW_BYTES = 64 << 20
#: What two windows share. Nested data that is longer than this and lies across their border is cut there.
SHARED_BYTES = 1 << 20


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Secrets in a text as it stands, ``(kind, start, end)``, leftmost and not overlapping for each kind.

    ``assign`` is a value of 12 or more characters given to a name such as ``api_key``,
    ``access`` an access key id, ``hex`` a run of 16 or more lower-case hexadecimal digits.
    """
    found = []
    lowered = text.lower()
    if any(word in lowered for word in _ASSIGN_WORDS):
        found += [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    for run in _LONG_RUN.finditer(text):
        for kind, pattern in (("access", _ACCESS), ("hex", _HEX)):
            found += [(kind, run.start() + m.start(), run.start() + m.end()) for m in pattern.finditer(run[0])]
    return found


Place = Callable[[int, int], tuple[int, int]]


class Layer:
    """A text and the way back to the text that it was decoded from: ``place`` gives the span there.

    All of a ``packed`` layer comes from the same span, that of the compressed data.
    ``bounds`` is the span of the original text behind the whole layer.
    """

    def __init__(self, text: str, outer: Layer | None = None, place: Place | None = None, packed: bool = False) -> None:
        self.text, self.outer, self.place, self.packed = text, outer, place, packed
        self.depth, self.bounds = 0, (0, len(text))
        if outer:
            around = place(0, len(text))
            self.depth = outer.depth + 1
            self.bounds = outer.bounds if around == (0, len(outer.text)) else outer.span(*around)

    def span(self, start: int, end: int) -> tuple[int, int]:
        """The span of the original text behind a span of this one."""
        layer = self
        while layer.outer:
            start, end = layer.place(start, end)
            layer = layer.outer
        return start, end

    def spot(self, at: int) -> tuple[Layer, int]:
        """Where a character stands in the original text or the innermost packed layer around it."""
        layer = self
        while layer.outer and not layer.packed:
            at = layer.place(at, at + 1)[0]
            layer = layer.outer
        return layer, at


class _EscapePlace:
    """The way back from a text without escapes: where each replaced escape ends, inside and outside."""

    def __init__(self, inner_ends: list[int], outer_ends: list[int]) -> None:
        self.inner_ends, self.outer_ends = inner_ends, outer_ends

    def __call__(self, start: int, end: int) -> tuple[int, int]:
        a, b = bisect_right(self.inner_ends, start) - 1, bisect_right(self.inner_ends, end) - 1
        return self.outer_ends[a] + start - self.inner_ends[a], self.outer_ends[b] + end - self.inner_ends[b]


def _nested_escapes(run: str) -> Iterator[tuple[int, int, str]]:
    """Escapes in a run of their characters, ``(start, end, character)``, where what an escape gives may be part of the next.

    Each character is put on a stack, whose end is replaced for as long as it is an escape.
    """
    stack: list[tuple[str, int, int]] = []
    for at, c in enumerate(run):
        stack.append((c, at, at + 1))
        while m := next((m for n in _ESCAPE_LENGTHS if n <= len(stack) and stack[-n][0] in "%\\" and (m := _ESCAPE.fullmatch("".join([x[0] for x in stack[-n:]])))), None):
            start, end = stack[-len(m[0])][1], stack[-1][2]
            stack[-len(m[0]) :] = [(_decoded(m), start, end)]
    return ((start, end, c) for c, start, end in stack if end - start > 1)


def _decoded(escape: re.Match) -> str:
    return _CONTROLS.get(escape[4], escape[4]) if escape[4] else chr(int(escape[1] or escape[2] or escape[3], 16))


def _unescape(text: str, nested: bool = False) -> tuple[str, Place] | None:
    """Replace the escapes of a text in place, so that names stay before their values; None if it has none.

    Escaped bytes become a character each, which keeps ASCII. With ``nested``, escapes that are
    escaped themselves, however often, are replaced too.
    """
    if nested:
        runs = (run for run in _ESCAPE_RUN.finditer(text) if "%" in run[0] or "\\" in run[0])
        escapes = ((run.start() + start, run.start() + end, c) for run in runs for start, end, c in _nested_escapes(run[0]))
    else:
        escapes = ((m.start(), m.end(), _decoded(m)) for m in _ESCAPE.finditer(text))
    out, at, length, inner_ends, outer_ends = [], 0, 0, [0], [0]
    for start, end, character in escapes:
        out += text[at:start], character
        length += start - at + 1
        at = end
        inner_ends.append(length)
        outer_ends.append(at)
    if not out:
        return None
    return "".join(out) + text[at:], _EscapePlace(inner_ends, outer_ends)


def _base64_blocks(text: str) -> Iterator[list[tuple[int, int]]]:
    """Base64 in a text as spans of its lines: wrapped data first, then every long run alone.

    Wrapped data has lines of equal length and at most a shorter last one. Its first line may
    be of any length, as a name can stand before it. Where a line could belong to what is
    before it or start anew, both are given.
    """
    chains: list[list[tuple[int, int]]] = []
    for m in _BASE64.finditer(text):
        last = chains[-1][-1][1] if chains else 0
        if last and text[last - 1] != "=" and _LINE_BREAK.fullmatch(text, last, m.start()):
            chains[-1].append(m.span())
        else:
            chains.append([m.span()])
    for chain in chains:
        (first, _), (_, last) = chain[0], chain[-1]
        before = _LINE_BEFORE.search(text, max(0, first - 100), first)
        after = text[last - 1] != "=" and _LINE_AFTER.match(text, last)
        lines = [*([before.span(1)] if before else []), *chain, *([after.span(1)] if after else [])]
        widths = [end - start for start, end in lines]
        for i in range(len(lines) - 1):
            if i == 0 or widths[i] != widths[i - 1]:
                end = i + 2
                while end < len(lines) and widths[end] == widths[i + 1]:
                    end += 1
                yield lines[i : end + (end < len(lines) and widths[end] < widths[i + 1])]
    for chain in chains:
        yield from ([line] for line in chain)


def _inflate(data: bytes) -> Iterator[tuple[bytes, int, bool]]:
    """What compressed data holds in all its members, in windows; nothing if it isn't compressed.

    With each window come the length of the compressed data and whether it was read to its end.
    Of data that is damaged or ends early, what comes before is returned.
    """
    content, at, windows = bytearray(), 0, 0
    while opener := next((opener for magic, opener in _STREAMS if data.startswith(magic, at)), None):
        stream, end, known = opener(), at, len(content) + windows
        try:
            while not stream.eof and end < len(data):
                content += stream.decompress(data[end : end + 64])
                end += 64
                if len(content) >= WINDOW_BYTES:
                    yield bytes(content), len(data), True
                    windows += 1
                    del content[:-SHARED_BYTES]
        except (zlib.error, OSError, lzma.LZMAError, EOFError):
            pass
        if not stream.eof:
            # The two bytes of a zlib header can be chance: without content it is none.
            if data[at] == 0x78 and len(content) + windows == known:
                break
            yield bytes(content), len(data), False
            return
        at = min(end, len(data)) - len(stream.unused_data)
        while data.startswith(b"\0", at):
            at += 1
    if at:
        yield bytes(content), at, True


def _texts(data: bytes) -> list[tuple[str, int]]:
    """Texts that bytes can be read as, and how many bytes a character has.

    Secrets and encodings are ASCII, which Latin-1 keeps in any bytes, whatever stands around
    it. In UTF-16, of either byte order, ASCII is every second byte.
    """
    texts = [(data, 1), *([(data[::2], 2), (data[1::2], 2)] if b"\0" in data else [])]
    return [(part.decode("latin-1"), width) for part, width in texts if part]


def _open_base64(text: str, lines: list[tuple[int, int]]) -> tuple[list[tuple[str, Place, bool]], list[tuple], bool | None]:
    """What base64 on these lines holds: layers, secrets of further windows, and whether compressed data was read to its end, if it is any."""
    body = "".join(text[start:end] for start, end in lines).rstrip("=")
    body = body[: len(body) - (len(body) % 4 == 1)]
    data = binascii.a2b_base64(body.replace("-", "+").replace("_", "/") + "=" * (-len(body) % 4))
    firsts = [0, *accumulate(end - start for start, end in lines)]

    def place(start: int, end: int, width: int = 1) -> tuple[int, int]:
        a, b = start * width * 4 // 3, min(len(body), -(-end * width * 4 // 3)) - 1
        i, j = bisect_right(firsts, a) - 1, bisect_right(firsts, b) - 1
        return lines[i][0] + a - firsts[i], lines[j][0] + b - firsts[j] + 1

    layers, deep, length, complete = [], set(), 0, None
    whole = (lines[0][0], lines[-1][1])
    for number, (content, length, complete) in enumerate(_inflate(data)):
        if number == 0 and len(content) < WINDOW_BYTES:
            whole = whole if length == len(data) else place(0, length)
            layers += [(inner, lambda start, end: whole, True) for inner, _ in _texts(content)]
        else:  # scanned at once, since only one window is held
            for inner, _ in _texts(content):
                found, unopened = scan_text(inner)
                deep.update((kind, *whole, depth + 1) for kind, _, _, depth in found)
                complete = complete and not unopened
    if not complete or length < len(data):
        layers += [(inner, lambda start, end, width=width: place(start, end, width), False) for inner, width in _texts(data)]
    return layers, sorted(deep), complete


def open_layers(text: str, unescape: bool = True) -> tuple[list[tuple[str, Place, bool]], list[tuple], set[int], set[int]]:
    """The layers encoded in a text, secrets already found in long ones, and where compressed data starts that was read to its end, and that was not.

    Escapes are replaced once, and if that leaves some, also down to the last.
    """
    layers, deep, whole, cut = [], [], set(), set()
    if unescape and ("%" in text or "\\" in text):
        unescaped = _unescape(text)
        layers += [(*unescaped, False)] if unescaped else []
        if unescaped and _ESCAPE.search(unescaped[0]):
            layers.append((*_unescape(text, nested=True), False))
    opened = set()
    for lines in _base64_blocks(text):
        if len(lines) == 1 and lines[0] in opened:
            continue
        inner, secrets, complete = _open_base64(text, lines)
        layers += inner
        deep += secrets
        if complete:
            opened.update(lines)
        if complete is not None:
            (whole if complete else cut).add(lines[0][0])
    return layers, deep, whole, cut


def scan_text(text: str | None) -> tuple[list[tuple[str, int, int, int]], int]:
    """Secrets of a text and of all its layers, ``(kind, start, end, depth)`` by start, and the layers not read to their end.

    A worklist holds the layers to search, outer ones first. Equal layers are searched once,
    and what they hold is reported for every place. A layer that comes again from the same
    place is left out, which ends data that decodes to itself. Escapes within escapes are one layer.
    """
    if not text:
        return [], 0
    found, searched, seen, whole, cut = {}, {}, set(), set(), set()
    work = [(Layer(text), True)]
    for layer, unescape in work:
        if (layer.text, unescape) not in searched:
            searched[layer.text, unescape] = find_secrets(layer.text), *open_layers(layer.text, unescape)
        secrets, inner_layers, deep, ended, unended = searched[layer.text, unescape]
        for kind, start, end, *depth in (*secrets, *deep):
            found.setdefault((kind, *layer.span(start, end)), layer.depth + sum(depth))
        whole.update(map(layer.spot, ended))
        cut.update(map(layer.spot, unended))
        for inner in inner_layers:
            new = Layer(inner[0], layer, *inner[1:])
            key = (new.text, new.bounds)
            if key not in seen:
                seen.add(key)
                work.append((new, not isinstance(inner[1], _EscapePlace)))
    return sorted(((*key, depth) for key, depth in found.items()), key=lambda s: (s[1], KINDS.index(s[0]), s[2])), len(cut - whole)


def scan_secrets(documents: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """Secrets in every whole text: ``keys``, ``secrets`` and ``unopened``.

    ``secrets`` lists ``kind``, ``start``, ``end`` (code points, end exclusive) and ``depth``:
    0 for a secret that stands in the text itself, else how many layers it was wrapped in.
    Null and empty texts have none; repeated rows are scanned each.
    """
    ship_library(documents.sparkSession)
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("depth", pa.int32())]))
    names = ("kind", "start", "end", "depth")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [scan_text(value.as_py()) for value in batch.column(len(keys))]
            secrets = pa.array([[dict(zip(names, s)) for s in f] for f, _ in found], spans)
            unopened = pa.array([n for _, n in found], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], secrets, unopened], [*keys, "secrets", "unopened"])

    rows = documents.select(*keys, F.col(text).alias("_scanned"))
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(scan, f"{types}, secrets {SPANS}, unopened int")
