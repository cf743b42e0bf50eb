"""Secret scan that also looks inside encoded and compressed parts of a text.

A worklist holds layers of the text. Each layer is scanned for credentials; then its URL escapes, its Unicode
escapes and its base64 runs (unpacked further where they hold gzip, zlib, bzip2 or xz data) are decoded in
place, each kind giving a layer of its own, until nothing changes or a layer was seen before. Decoded data
that isn't clean text is a layer by itself. What a layer shows is mapped back to the characters of the
original text it came from.

Defined results: a NULL or empty text has no spans; repeated rows are scanned one by one; other columns stay,
except that ``find_secrets`` replaces one named ``spans``.
"""

from __future__ import annotations

import base64
import binascii
import bz2
import hashlib
import lzma
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.staging import table

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ESCAPES = re.compile(
    r"(?P<url>(?:%[0-9A-Fa-f]{2})+)|(?P<uni>(?:\\u\{[0-9A-Fa-f]{1,6}\}|\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}|\\x[0-9A-Fa-f]{2}|&#[0-9]{1,7};|&#[xX][0-9A-Fa-f]{1,6};)+)"
    r"|(?P<b64>[A-Za-z0-9+/_-]{16,}={0,2})")
ONE = re.compile(r"\\[uU]\{?([0-9A-Fa-f]+)\}?|\\x([0-9A-Fa-f]{2})|&#([0-9]+);|&#[xX]([0-9A-Fa-f]+);")
#: Unpacked data is read in windows of about this size, as a few bytes can unpack to any amount. They end between
#: encoded passages, and a base64 passage that is longer than a window is decoded while it is read.
CHUNK = 16 << 20
OVERLAP = 1 << 16
#: No credential is shorter.
SHORTEST = 14

_HEX_RUN = bytes(120 if chr(i) in "0123456789abcdef" else 32 for i in range(256))
_B64_RUN = bytes(120 if chr(i).isascii() and (chr(i).isalnum() or chr(i) in "+/_-") else 32 for i in range(256))

_B64_BYTES = bytes(b for b in range(256) if _B64_RUN[b] == 120)
_ENCODED_BYTES = _B64_BYTES + b"%\\{}&#;="

SPANS = "array<struct<start:int,end:int,kind:string,base:boolean>>"


def scan(text: str, raw: bytes | None = None) -> list[tuple[int, int, str]]:
    """Credentials of one layer, leftmost and non-overlapping for each kind."""
    found = []
    low = text.lower()
    if any(k in low for k in KEYWORDS):
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    if b"x" * 32 in (raw if raw is not None else text.encode("utf-8", "replace")).translate(_HEX_RUN):
        found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return found


def _opener(data: bytes) -> Callable | None:
    """What makes a decompressor for ``data``; None if it isn't compressed."""
    if data[:2] == b"\x1f\x8b" or data[:1] == b"\x78" and len(data) > 2 and int.from_bytes(data[:2]) % 31 == 0:
        return lambda: zlib.decompressobj(47)
    return bz2.BZ2Decompressor if data[:3] == b"BZh" else lzma.LZMADecompressor if data[:6] == b"\xfd7zXZ\x00" else None


def _unpacked(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """The content of all compressed members in ``chunks`` up to a broken one, and other data behind a member as it is."""
    d, held = None, b""
    for data in chunks:
        data, held, more = held + data, b"", True
        while more:
            if d is None:
                data = data.lstrip(b"\0")  # padding between members
                if len(data) < 6:
                    held = data  # too short to tell what it is
                    break
                new = _opener(data)
                if new is None:
                    yield data
                    break
                d = new()
            try:
                out = d.decompress(data, CHUNK)
            except (zlib.error, OSError, EOFError, lzma.LZMAError, ValueError):
                return
            if out:
                yield out
            if d.eof:
                data, d = d.unused_data, None
            else:
                data = getattr(d, "unconsumed_tail", b"")
                more = bool(data) or len(out) == CHUNK or not getattr(d, "needs_input", True)
    if held:
        yield held


def _contents(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """The data of ``chunks`` without any compression around it, in overlapping windows if it is large."""
    chunks, seen = iter(chunks), set()
    head = next(chunks, b"")
    while _opener(head) and (mark := hashlib.sha256(head).digest()) not in seen:  # data may unpack to itself
        seen.add(mark)
        chunks = _unpacked(chain([head], chunks))
        head = next(chunks, b"")
    return _windows(chain([head], chunks))


def _windows(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """``chunks`` in windows, and what a base64 passage beyond a window's size holds in windows of its own."""
    window = bytearray()
    for chunk in chunks:
        window += chunk
        if len(window) < CHUNK:
            continue
        if len(window) < 2 * CHUNK and len(window) - len(window.rstrip(_ENCODED_BYTES)) > OVERLAP:
            continue  # the end of this passage may be near
        start = len(window.rstrip(_B64_BYTES))
        if len(window) - start > OVERLAP:
            yield bytes(window[:start + OVERLAP])
            passage = _decoded(bytes(window[start:]), chunks, behind := bytearray())
            yield from _contents(passage)
            for _ in passage:  # a broken member ends the content, not the passage
                pass
            window = behind
        else:
            yield bytes(window)
            del window[:-OVERLAP]
    yield bytes(window)


def _decoded(passage: bytes, chunks: Iterator[bytes], behind: bytearray) -> Iterator[bytes]:
    """What a base64 passage holds that goes on in ``chunks``; its last characters and what follows them go to ``behind``."""
    for data in chain([b""], chunks):
        passage += data
        size = len(passage) - len(passage.lstrip(_B64_BYTES))
        if size < len(passage):
            behind += passage[max(0, size - OVERLAP):]
            yield _from_base64(passage[:size].decode())
            return
        whole = len(passage) // 4 * 4
        yield _from_base64(passage[:whole].decode())
        passage = passage[whole:]
    yield _from_base64(passage.decode())


def _printable(data: bytes) -> str | None:
    """``data`` as text if it is UTF-8 or UTF-16 without control characters."""
    wide = "utf-16-le" if data[1::2].count(0) >= data[::2].count(0) else "utf-16-be"
    try:
        text = data.decode(wide if b"\0" in data else "utf-8").removeprefix("\ufeff")
    except UnicodeDecodeError:
        return None
    return text if text and all(c.isprintable() or c in "\t\r\n" for c in text) else None


def _readings(data: bytes) -> Iterator[str]:
    """Texts that show every credential in ``data``, whatever surrounds it: ASCII in UTF-16 has a NUL beside each character."""
    yield data.decode("utf-8", "replace")
    if b"\0" in data:
        for k in (0, 1):
            yield (data[k:] + b"\0").decode("utf-16-le", "replace")


def _unescaped(m: re.Match) -> str | None:
    if m["url"]:
        return binascii.unhexlify(m[0].replace("%", "")).decode("utf-8", "replace")
    points = [int(a or b or d, 16) if not c else int(c) for a, b, c, d in ONE.findall(m[0])]
    if any(p > 0x10FFFF for p in points):
        return None
    units = "".join(map(chr, points))  # escapes may spell surrogate pairs
    return units.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")


def _from_base64(run: str) -> bytes:
    body = run.rstrip("=").replace("-", "+").replace("_", "/")
    body = body[:-1] if len(body) % 4 == 1 else body  # a single character left over holds no byte
    return base64.b64decode(body + "=" * (-len(body) % 4))


class Layer:
    """A decoded text and where its parts lie in the layer it came from."""

    def __init__(self, text: str, parent: Layer | None = None, parts: list[tuple[int, int, int, bool]] = ()):
        self.text, self.parent, self.parts = text, parent, parts  # parts: (start here, start there, end there, copied as is)
        self.starts = [p[0] for p in parts]

    def origin(self, start: int, end: int) -> tuple[int, int]:
        """The characters of the original text that hold [start, end) of this layer."""
        layer = self
        while layer.parent is not None:
            a = layer.parts[bisect_right(layer.starts, start) - 1]
            b = layer.parts[bisect_right(layer.starts, end - 1) - 1]
            start, end = a[1] + (start - a[0]) * a[3], b[1] + end - b[0] if b[3] else b[2]
            layer = layer.parent
        return start, end

    def inner(self) -> Iterator[Layer]:
        """This layer with one kind of encoding decoded in place, for each kind; what can't stand in a text is a layer by itself."""
        runs = {"url": [], "uni": [], "b64": []}
        for m in ESCAPES.finditer(self.text):
            runs[m.lastgroup].append(m)
        for kind in ("url", "uni"):
            yield from self._replaced([(m.span(), new) for m in runs[kind] if (new := _unescaped(m)) is not None])
        texts = []
        for m in runs["b64"]:
            windows = _contents([_from_base64(m[0])])
            first = next(windows)
            second = next(windows, None)
            if second is None and (new := _printable(first)) is not None:
                texts.append((m.span(), new))
                continue
            for window in chain([first], [second] if second else [], windows):
                if len(window) >= SHORTEST:
                    for text in _readings(window):
                        yield Layer(text, self, [(0, *m.span(), False)])
        yield from self._replaced(texts)

    def _replaced(self, texts: list[tuple[tuple[int, int], str]]) -> Iterator[Layer]:
        out, parts, at, here = [], [], 0, 0
        for (start, end), new in texts:
            if start > at:
                parts.append((here, at, start, True))
                out.append(self.text[at:start])
                here += start - at
            if new:
                parts.append((here, start, end, False))
                out.append(new)
                here += len(new)
            at = end
        if at < len(self.text):
            parts.append((here, at, len(self.text), True))
            out.append(self.text[at:])
        if texts and here + len(self.text) - at:
            yield Layer("".join(out), self, parts)


def spans_of(text: str | None) -> list[tuple[int, int, str, bool]]:
    """All spans of ``text`` by start, then kind: (start, end, kind, whether the text shows it undecoded)."""
    if not text:
        return []
    raw = text.encode("utf-8", "replace")
    found = {s: True for s in scan(text, raw)}
    encoded = "%" in text or "\\" in text or "&#" in text or b"x" * 16 in raw.translate(_B64_RUN)
    waiting, seen = [Layer(text).inner()] if encoded else [], {(hash(text), 0, len(text))}
    while waiting:
        layer = next(waiting[-1], None)
        if layer is None:
            waiting.pop()
        elif (mark := (hash(layer.text), *layer.origin(0, len(layer.text)))) not in seen:
            seen.add(mark)
            for start, end, kind in scan(layer.text):
                found.setdefault((*layer.origin(start, end), kind), False)
            waiting.append(layer.inner())
    return sorted(((*s, base) for s, base in found.items()), key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def _rows(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: [dict(zip(("start", "end", "kind", "base"), s)) for s in spans_of(t)])


def redact_text(text: str | None) -> str | None:
    """``text`` with every secret replaced by its kind in brackets; overlapping spans become one."""
    out, at = [], 0
    for start, end, kind, _ in spans_of(text):
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join(out) + text[at:] if out else text


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets in its text replaced, and ``n_chars`` (if there) to match."""
    clean = docs.withColumn("text", F.pandas_udf(lambda texts: texts.map(redact_text), "string")("text"))
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``spans`` of the secrets in its text."""
    return docs.withColumn("spans", F.pandas_udf(_rows, SPANS)("text"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets per document: counts by kind and digests of where they lie."""
    found = find_secrets(table(spark, sf_dir, "documents").select("doc_id", "text")).select("doc_id", "spans")
    base = F.filter("spans", lambda s: s["base"])

    def of_kind(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *[of_kind(k).alias(f"n_{k}") for k in KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
