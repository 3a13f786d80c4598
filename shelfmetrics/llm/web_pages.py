"""Extract the title, links and plain text from a raw HTTP response in linear time.

Every stage consumes and yields chunks, so bodies of any size can be streamed.
"""

import codecs
import html.entities
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, repeat
from types import SimpleNamespace

import zstandard

from shelfmetrics.llm.warc import PART_BYTES, Fields

ByteChunks = Iterator[bytes]

_GZIP_MAGIC = b"\x1f\x8b"

# Number of bytes a browser scans for a charset declaration. Also longer than a chunk-size line.
_LOOK_AHEAD = 1024

# HTML elements that produce a line break.
_BLOCK_ELEMENTS = (
    "address article aside blockquote body br caption dd div dl dt figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section table td th title tr ul"
)

_TAG_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+>?"""
_MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|(script|style)(?=[\s/>]).*?(?:</\1\s*>|\Z)|[!?][^>]*+>?|(/?[a-z][^\s/>]*+)({_TAG_REST}))",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_TAG_LINE_BREAKS = {
    f"{slash}{name}": "\n" for name in _BLOCK_ELEMENTS.split() for slash in ("", "/")
}
_HREF = re.compile(r"""\shref\s*+=\s*+(?:"([^"]*)|'([^']*)|([^\s>]+))""", re.IGNORECASE)
_ENTITY = re.compile(r"&(#?\w{1,32};)")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_CHUNK_SIZE = re.compile(rb"([0-9a-fA-F]{1,15})[ \t]*+(?:;[^\n]{0,200}+)?\r?\n")
_CHUNK_END = re.compile(rb"\r?\n")

# Declared charsets that browsers decode as windows-1252.
_LATIN_CODECS = ("ascii", "iso8859-1")


def _read_at_least(size: int, chunks: ByteChunks, start: bytes = b"") -> bytes:
    """Append chunks to ``start`` until it has at least ``size`` bytes or the input is exhausted."""
    while len(start) < size and (chunk := next(chunks, None)) is not None:
        start += chunk
    return start


def _split_markup(markup: Iterable[str]) -> Iterator[str]:
    """Yield single-line segments of markup, split only before a space or block tag, never inside a tag or the title."""
    buffer = ""
    for chunk in markup:
        split_at, text_start, tag = 0, 0, ""
        for match in _MARKUP.finditer(buffer):
            split_at = (
                split_at
                if tag == "title"
                else max(split_at, buffer.rfind(" ", text_start, match.start()))
            )
            text_start = match.end()
            tag = (match[2] or "").lower()
            split_at = (
                match.start()
                if tag in _TAG_LINE_BREAKS and text_start < len(buffer)
                else split_at
            )
        split_at = (
            split_at if tag == "title" else max(split_at, buffer.rfind(" ", text_start))
        )
        if split_at:
            yield buffer[:split_at]
        buffer = buffer[split_at:] + chunk.replace("\n", " ")
    yield buffer


class Page:
    """The title, links and visible text of a document. All text segments but the last are stored compressed."""

    def __init__(self, segments: Iterable[str] = ()):
        self.title: str | None = None
        self.links: list[str] = []
        self.length = 0
        self._earlier = []
        self._last = b""
        for segment in segments:
            self._add(segment)

    def _add(self, stretch: str) -> None:
        if self._last:
            self._earlier.append(zlib.compress(self._last, 1))
        self._last = stretch.encode(errors="replace")
        self.length += len(stretch)

    def encoded(self) -> ByteChunks:
        """Return the text as an iterator of UTF-8 chunks."""
        return chain(map(zlib.decompress, self._earlier), [self._last])

    @property
    def text(self) -> str:
        """The full text as a single string."""
        return b"".join(self.encoded()).decode()

    def _lines(self, markup: str) -> list[str]:
        parts = _MARKUP.split(markup)
        texts = parts[::2]
        tags = [tag and tag.lower() for tag in parts[2::4]]
        texts[1::2] = map(_TAG_LINE_BREAKS.get, tags, repeat(""))
        hrefs = [
            _HREF.search(attributes)
            for tag, attributes in zip(tags, parts[3::4], strict=True)
            if tag == "a"
        ]
        self.links += [_decode_entities(href[href.lastindex]) for href in hrefs if href]
        if self.title is None and "title" in tags:
            self.title = _normalize_line(parts[4::4][tags.index("title")])
        return [line and _normalize_line(line) for line in "".join(texts).split("\n")]

    @classmethod
    def from_html(cls, markup: str | Iterable[str]) -> "Page":
        """Parse HTML into one line per text block, dropping scripts, styles and comments and decoding entities."""
        page, line_is_open = cls(), False
        for segment in _split_markup([markup] if isinstance(markup, str) else markup):
            lines = page._lines(segment)
            if text := "\n".join(filter(None, lines)):
                separator = " " if line_is_open and lines[0] else "\n"
                page._add(separator + text if page.length else text)
            line_is_open = bool(lines[-1]) or (line_is_open and len(lines) == 1)
        return page


def _normalize_line(text: str) -> str:
    """Decode entities and collapse whitespace, with a fast path for the common case of single-spaced text."""
    text = _decode_entities(text)
    return (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )


def _decode_entity(reference: re.Match) -> str:
    return html.entities.html5.get(reference[1]) or html.unescape(reference[0])


def _decode_entities(text: str) -> str:
    """Decode only semicolon-terminated HTML entities, so that ``&copy=1`` in a URL is preserved."""
    return _ENTITY.sub(_decode_entity, text) if "&" in text else text


def _decode_chunked(body: ByteChunks) -> ByteChunks:
    """Decode chunked transfer encoding.

    Crawlers often decode the body but leave the header in place, so the body is passed through unchanged
    unless its first chunk is correctly framed. Anything after a malformed frame is also passed through.
    """
    buffer = _read_at_least(PART_BYTES, body)
    position = 0
    first_header = _CHUNK_SIZE.match(buffer)
    first_end = first_header and first_header.end() + int(first_header[1], 16)
    framed = first_header and (
        _CHUNK_END.match(buffer, first_end)
        or PART_BYTES <= len(buffer) <= first_end + 1
    )
    while framed and (header := _CHUNK_SIZE.match(buffer, position)):
        position = header.end()
        remaining = int(header[1], 16)
        if not remaining:
            return
        while (
            position + remaining > len(buffer)
            and (next_buffer := next(body, None)) is not None
        ):
            yield buffer[position:]
            buffer, position, remaining = (
                next_buffer,
                0,
                remaining - (len(buffer) - position),
            )
        yield buffer[position : position + remaining]
        position += remaining
        if len(buffer) - position < _LOOK_AHEAD:
            buffer = _read_at_least(_LOOK_AHEAD, body, buffer[position:])
            position = 0
        if framed := _CHUNK_END.match(buffer, position):
            position = framed.end()
    yield buffer[position:]
    yield from body


def _inflate(compressed: bytes, chunks: ByteChunks, wbits: int) -> ByteChunks:
    """Decompress one deflate stream and any gzip members that follow it."""
    decompressor = zlib.decompressobj(wbits)
    while compressed:
        yield decompressor.decompress(compressed, PART_BYTES)
        if not decompressor.eof:
            compressed = decompressor.unconsumed_tail or _read_at_least(1, chunks)
        elif (
            compressed := _read_at_least(2, chunks, decompressor.unused_data)
        ).startswith(_GZIP_MAGIC):
            decompressor = zlib.decompressobj(wbits)
        else:
            return
    yield decompressor.flush()


def _decompress_payload(payload: ByteChunks, encoding: str) -> ByteChunks:
    if encoding not in ("", "identity", "gzip", "x-gzip", "deflate", "zstd"):
        raise ValueError(f"the encoding {encoding} is not supported")
    prefix = _read_at_least(2, payload)
    if encoding == "zstd":
        chunks = filter(None, chain([prefix], payload))
        source = SimpleNamespace(read=lambda _: next(chunks, b""))
        reader = zstandard.ZstdDecompressor().stream_reader(
            source, read_across_frames=True
        )
        return iter(partial(reader.read, PART_BYTES), b"")
    if encoding == "deflate" and not prefix.startswith(_GZIP_MAGIC):
        # Many servers omit the zlib header. Detect it by its compression method and the checksum of its two bytes.
        has_header = (
            len(prefix) > 1
            and prefix[0] & 15 == zlib.DEFLATED
            and int.from_bytes(prefix[:2]) % 31 == 0
        )
        return _inflate(
            prefix, payload, zlib.MAX_WBITS if has_header else -zlib.MAX_WBITS
        )
    if encoding not in ("", "identity") and prefix.startswith(_GZIP_MAGIC):
        return _inflate(prefix, payload, 16 + zlib.MAX_WBITS)
    return chain([prefix], payload)


def _decode_text(body: ByteChunks, content_type: str) -> Iterator[str]:
    chunk = _read_at_least(_LOOK_AHEAD, body)
    charset = _CHARSET.search(content_type.encode()) or _CHARSET.search(
        chunk[:_LOOK_AHEAD]
    )
    encoding = (
        "utf-8-sig"
        if chunk.startswith(codecs.BOM_UTF8)
        else charset[1].decode() if charset else "utf-8"
    )
    try:
        b"text".decode(encoding, "replace")
        decoder = codecs.getincrementaldecoder(
            "cp1252" if codecs.lookup(encoding).name in _LATIN_CODECS else encoding
        )
        decoder("replace").decode(chunk[:4])
    except (LookupError, UnicodeError):
        decoder = codecs.getincrementaldecoder("utf-8")
    decode = decoder("replace").decode
    for next_chunk in filter(None, body):
        yield decode(chunk)
        chunk = next_chunk
    yield decode(chunk, True)


@dataclass(frozen=True)
class Response:
    """An HTTP response. ``payload`` is a single-use iterator over the body, de-chunked but not decompressed."""

    status: int | None
    fields: Fields
    payload: ByteChunks

    @classmethod
    def parse(cls, block: bytes | ByteChunks) -> "Response":
        """Parse a raw HTTP response. If there is no status line, the whole block is treated as the payload."""
        chunks = iter([block]) if isinstance(block, bytes) else block
        prefix = _read_at_least(PART_BYTES, chunks)
        status = re.match(rb"HTTP/\S+ +(\d{3})[^\n]*", prefix)
        if not status:
            return cls(None, Fields([]), chain([prefix], chunks))
        raw_headers, *body = re.split(rb"\n\r?\n", prefix[status.end() :], maxsplit=1)
        fields = Fields.parse(raw_headers.decode("latin-1"))
        body = chain(body, chunks)
        is_chunked = "chunked" in fields.by_name().get("transfer-encoding", "").lower()
        return cls(
            int(status[1]), fields, _decode_chunked(body) if is_chunked else body
        )

    def page(self) -> Page:
        """Extract the page from a successful HTML or plain-text response, or raise ``ValueError`` with the reason."""
        headers = self.fields.by_name()
        content_type = headers.get("content-type", "text/html").lower()
        if self.status is None or self.status // 100 != 2:
            raise ValueError("not a successful HTTP response")
        if not content_type.startswith(
            ("text/html", "application/xhtml", "text/plain")
        ):
            raise ValueError("neither HTML nor plain text")
        try:
            content = _decode_text(
                _decompress_payload(
                    self.payload, headers.get("content-encoding", "").lower()
                ),
                content_type,
            )
            return (
                Page(content)
                if content_type.startswith("text/plain")
                else Page.from_html(content)
            )
        except (zlib.error, zstandard.ZstdError) as error:
            raise ValueError(f"the body cannot be unpacked: {error}") from None
