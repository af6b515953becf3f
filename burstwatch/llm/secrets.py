"""Secrets in texts, also inside encoded and compressed parts.

Every text starts a worklist of layers.  A layer is scanned for secrets; then
its URL escapes, Unicode escapes and base64 runs (compressed or not) are
unwrapped into new layers, until nothing new appears.  A layer is opened once
at every place of the text that encodes it; inside that place it isn't opened
again, which ends cycles.  Spans found in an inner layer are mapped back to the
code points of the text that encode them.
"""

from __future__ import annotations

import base64
import bisect
import hashlib
import itertools
import re
import zlib
from collections.abc import Callable, Container, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

#: Kinds of secrets in the order in which they are listed, with the least length of what counts.
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex")

ESCAPED_BYTES = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
ESCAPED_CHARACTERS = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+|(?:\\x[0-9A-Fa-f]{2})+")
#: Escapes that were escaped again, several times over: all these layers are taken off at once.
AGAIN_BYTES = re.compile(r"%(?:25){2,}(?=[0-9A-Fa-f]{2})")
AGAIN_CHARACTERS = re.compile(r"\\(?:u005[cC]|x5[cC]){2,}(?=u[0-9A-Fa-f]{4}|x[0-9A-Fa-f]{2})")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
#: What may follow a line of base64 as its next line.
NEXT_LINE = re.compile(r"""\r?\n[\x20\t]*([A-Za-z0-9+/_-]+={0,2})(?=[\x20\t]*(?:[\r\n"'<]|\Z))""")
#: Opened bytes that are scanned at once.
PIECE_BYTES = 1 << 24
#: A stretch without a place to cut is held up to this size, or four times that of the compressed part if that is more.
#: Only content that repeats itself gets there; it is then cut into pieces that share SHARED_BYTES.
HELD_BYTES, SHARED_BYTES = 1 << 26, 1 << 20
BASE64_BYTES = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
#: Bytes that secrets and encoded parts consist of, and those that continue a character.
INSIDE = BASE64_BYTES + b".=%\\\"': \t\r\n" + bytes(range(0x80, 0xC0))

Place = Callable[[int, int], tuple[int, int]]


def scan(text: str) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end of every secret that stands openly in a text."""
    for found in ASSIGN.finditer(text):
        if len(found[2]) >= 8:
            yield "assign", *found.span()
    for found in ACCESS.finditer(text):
        if len(found[0]) >= 16:
            yield "access", *found.span()
    for found in HEX.finditer(text):
        yield "hex", *found.span()


def _unescaped(text: str, pattern: re.Pattern, characters: Callable[[str], list[tuple[str, int]]]) -> tuple[str, Place] | None:
    """The text with its escapes replaced, and where its characters come from."""
    if not pattern.search(text):
        return None
    parts, cuts, last = [], [0], 0
    for found in pattern.finditer(text):
        parts.append(text[last : found.start()])
        cuts.extend(range(last + 1, found.start() + 1))
        at = found.start()
        for character, width in characters(found[0]):
            at += width
            parts.append(character)
            cuts.append(at)
        last = found.end()
    parts.append(text[last:])
    cuts.extend(range(last + 1, len(text) + 1))
    return "".join(parts), lambda start, end: (cuts[start], cuts[end])


def _url_characters(run: str) -> list[tuple[str, int]]:
    data = bytes.fromhex(run.replace("%", ""))
    try:
        return [(character, 3 * len(character.encode())) for character in data.decode()]
    except UnicodeDecodeError:
        return [(character, 3) for character in data.decode("latin-1")]


def _unicode_characters(run: str) -> list[tuple[str, int]]:
    width = 6 if run[1] == "u" else 4
    codes = [int(run[i + 2 : i + width], 16) for i in range(0, len(run), width)]
    out: list[tuple[str, int]] = []
    while codes:
        code = codes.pop(0)
        if 0xD800 <= code < 0xDC00 and codes and 0xDC00 <= codes[0] < 0xE000:
            out.append((chr(0x10000 + ((code - 0xD800) << 10) + codes.pop(0) - 0xDC00), 2 * width))
        else:
            out.append((chr(code), width))
    return out


def _is_word(run: str) -> bool:
    return run.isalpha() and (run.islower() or run[1:].islower())


def _decoded(run: str) -> bytes:
    run = run.rstrip("=").replace("-", "+").replace("_", "/")
    return base64.b64decode(run[: len(run) - (len(run) % 4 == 1)] + "=" * (-len(run) % 4 % 3))


def _text(data: bytes) -> str:
    """The text in some bytes; a byte that isn't UTF-8 becomes one character."""
    return data.decode("utf-8", "surrogateescape")


def _digest(text: str) -> bytes:
    return hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=16).digest()


def _is_compressed(data: bytes) -> bool:
    """Whether the bytes start like a gzip or zlib stream."""
    return data[:3] == b"\x1f\x8b\x08" or (data[:1] == b"\x78" and int.from_bytes(data[:2].ljust(2)) % 31 == 0)


def _inflated(data: bytes, ends: Container[int] = ()) -> Iterator[tuple[bytes, int]]:
    """Blocks of what the compressed streams at the start of `data` hold, and after each stream where it ended.

    A broken stream gives what comes before the break.  Streams that follow one
    another are read on, except over one of the `ends`.
    """
    at = 0
    while _is_compressed(data[at : at + 3]):
        opener = zlib.decompressobj(zlib.MAX_WBITS | 32)
        while not opener.eof and at < len(data):
            rest = data[at : at + 4096]
            at += len(rest)
            while True:
                try:
                    block = opener.decompress(rest, PIECE_BYTES)
                except zlib.error:
                    return
                rest = opener.unconsumed_tail
                if block:
                    yield block, 0
                if opener.eof or not (block or rest):
                    break
        if not opener.eof:
            return
        at -= len(opener.unused_data)
        yield b"", at
        if at in ends:
            return


def _pieces(data: bytes) -> Iterator[str]:
    """The content of compressed streams as texts, cut where no secret or encoded part can reach over."""
    most, held = max(HELD_BYTES, 4 * len(data)), bytearray()
    for block, _ in _inflated(data):
        held += block
        if len(held) < PIECE_BYTES:
            continue
        cut = 0 if _is_compressed(held) else len(held.rstrip(INSIDE)) - 1
        if cut > 0:
            yield _text(held[:cut])
            del held[:cut]
        elif len(held) > most:
            yield _text(held)
            cut = len(held) - SHARED_BYTES
            del held[: cut - (cut - len(held[:cut].rstrip(BASE64_BYTES))) % 4]
    # A stream inside a stream is opened as a layer of its own.
    yield base64.b64encode(held).decode() if _is_compressed(held) else _text(held)


def _base64_lines(text: str) -> Iterator[list[tuple[int, int]]]:
    """Where runs of base64 stand; a run wrapped over several lines has one span for each."""
    at = 0
    while found := BASE64.search(text, at):
        lines, width = [found.span()], len(found[0])
        while width % 4 == 0 and text[lines[-1][1] - 1] != "=" and (more := NEXT_LINE.match(text, lines[-1][1])):
            size = len(more[1])
            if size > width or (len(lines) == 1 and _is_word(more[1])):
                break
            lines.append(more.span(1))
            if size < width:
                break
        at = lines[-1][1]
        yield lines


def _base64_layers(text: str, lines: list[tuple[int, int]]) -> Iterator[tuple[str, Place]]:
    """What a run of base64 holds: compressed streams, each over as many lines as it takes, and plain text.

    Lines of plain text are read both by themselves, since they may be a list,
    and together, since a secret may go on in the next line.
    """
    parts = [_decoded(text[start:end]) for start, end in lines]
    plain, k = [], 0
    while k < len(parts):
        if _is_compressed(parts[k]):
            data, ends = b"".join(parts[k:]), list(itertools.accumulate(map(len, parts[k:])))
            used = max((end for _, end in _inflated(data, ends)), default=0)
            last = k + bisect.bisect_left(ends, used) if used else len(parts) - 1
            for inner in _pieces(data[:used] if used else data):
                yield inner, lambda start, end, whole=(lines[k][0], lines[last][1]): whole
            if used:
                parts[last] = data[used : ends[last - k]]
                k = last if parts[last] else last + 1
                continue
        yield _text(parts[k]), lambda start, end, whole=lines[k]: whole
        plain.append(k)
        k += 1
    if len(plain) > 1:
        joined, ends = _text(b"".join(parts[k] for k in plain)), list(itertools.accumulate(len(parts[k]) for k in plain))

        def place(start: int, end: int) -> tuple[int, int]:
            first, last = (len(joined[:at].encode("utf-8", "surrogateescape")) for at in (start, end))
            return lines[plain[bisect.bisect(ends, first)]][0], lines[plain[bisect.bisect_left(ends, last)]][1]

        yield joined, place


def unwrap(text: str) -> Iterator[tuple[str, Place]]:
    """The layers directly inside a text, each with the place that its spans come from."""
    for lines in _base64_lines(text):
        if len(lines) > 1 or not _is_word(text[slice(*lines[0])].rstrip("=")):
            yield from _base64_layers(text, lines)
    first = lambda run: [(run[0], len(run))]
    for again, pattern, characters in (
        (AGAIN_BYTES, ESCAPED_BYTES, _url_characters), (AGAIN_CHARACTERS, ESCAPED_CHARACTERS, _unicode_characters)
    ):
        if layer := _unescaped(text, again, first) or _unescaped(text, pattern, characters):
            yield layer


def _outermost(places: tuple | None, start: int, end: int) -> tuple[int, int]:
    """Where a span of a layer lies in the text itself; `places` links the layer's place to those of the layers around it."""
    while places:
        within, places = places
        start, end = within(start, end)
    return start, end


def find_secrets(text: str) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """The secrets that stand openly in a text, and those of all its layers; by start, then kind."""
    order = lambda span: (span[1], KINDS.index(span[0]), span[2])
    open_spans = sorted(scan(text), key=order)
    spans, opened = set(open_spans), {_digest(text): [(0, len(text))]}
    work: list[tuple[Iterator[tuple[str, Place]], tuple | None]] = [(unwrap(text), None)]
    while work:
        layers, around = work[-1]
        if (layer := next(layers, None)) is None:
            work.pop()
            continue
        inner, within = layer
        inside = (within, around)
        first, last = _outermost(inside, 0, len(inner))
        places = opened.setdefault(_digest(inner), [])  # sorted, and none reaches over another
        at = bisect.bisect(places, (first, last))
        if any(first < end and start < last for start, end in places[max(at - 1, 0) : at + 1]):
            continue
        places.insert(at, (first, last))
        spans.update((kind, *_outermost(inside, start, end)) for kind, start, end in scan(inner))
        work.append((unwrap(inner), inside))
    return open_spans, sorted(spans, key=order)


def add_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add open_secrets and secrets: lists of (kind, start, end) in code points, end exclusive.

    `open_secrets` holds what stands in the text itself, `secrets` also what
    its encoded parts hide.  A null text counts as empty and has none.  Columns
    of these names are replaced, all others stay.
    """
    docs = docs.drop("open_secrets", "secrets")
    span = StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType())])
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_secrets(text.as_py() or "") for text in batch.column(text_col)]
            lists = [pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in row[k]] for row in found], arrow) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *lists], [*batch.schema.names, "open_secrets", "secrets"])

    fields = [StructField(name, ArrayType(span)) for name in ("open_secrets", "secrets")]
    return docs.mapInArrow(added, StructType([*docs.schema.fields, *fields]))
