"""Tests that WAT/WET derivatives reference their source responses. All pages, URLs and corrupt records are synthetic."""

import base64
import gzip
import hashlib
import json
import random
import time
import zlib
from html.parser import HTMLParser

import pytest
import zstandard

from shelfmetrics.llm import web_pages
from shelfmetrics.llm.derivatives import build_derivatives, derive_records
from shelfmetrics.llm.warc import Fields, read_warc, write_warc
from shelfmetrics.llm.web_pages import Page, Response
from tests.llm.support import sample_rows
from tests.support.results import rows

SCHEMA = "file string, headers string, block binary, error string"
PAGE = b"<title>A &amp; B</title><p>One <b>bold</b>\nline<br><a class=x href='/next?a=1&amp;b=2&copy=3'>two</a>"


def build_http_response(body: bytes, *headers: str, status: int = 200) -> bytes:
    return (
        "\r\n".join([f"HTTP/1.1 {status} Whatever", *headers, "", ""]).encode() + body
    )


def sha1(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def record(
    record_id: int, block: bytes, *extra_headers: str, kind: str = "response"
) -> bytes:
    header_lines = [
        "WARC/1.0",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <urn:test:{record_id}>",
        *extra_headers,
    ]
    return (
        "\r\n".join([*header_lines, f"Content-Length: {len(block)}", "", ""]).encode()
        + block
        + b"\r\n\r\n"
    )


def index_by_source(records) -> dict:
    parsed = [
        (Fields.parse(headers).by_name(), block)
        for headers, block in rows(records, "headers", "block")
    ]
    return {
        (fields.get("warc-refers-to"), fields["warc-type"]): (fields, block)
        for fields, block in parsed
    }


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ('<script>var t="</p>";</script><STYLE>p{}</STYLE><!-- <p>no -->yes', "yes"),
        ('<img alt="a > b">1 < 2 &lt;b&gt; &#233;', "1 < 2 <b> é"),
        ("<ul><li>one<li>tw<i>o</i></ul><script>never closed", "one\ntwo"),
        ("<p title=it's>kept</p><scripture>too</scripture>", "kept\ntoo"),
    ],
)
def test_extracts_visible_text(markup, text):
    assert Page.from_html(markup).text == text


@pytest.mark.parametrize(
    "fragment", ["<", "<a ", '<a x="', "<!--", "<script ", "&#1", "<a  href ", "= "]
)
def test_parses_unclosed_markup_in_linear_time(fragment):
    start = time.process_time()
    Page.from_html("<a " + fragment * 300_000)
    Page.from_html(fragment * 300_000)
    assert time.process_time() - start < 5


def test_decodes_chunked_encoding_compression_and_charsets():
    compressed = gzip.compress("<p>café".encode("cp1252"))
    chunks = b"".join(
        b"%x\r\n%s\r\n" % (len(chunk), chunk)
        for chunk in (compressed[:9], compressed[9:], b"")
    )
    headers = [
        "Transfer-Encoding: chunked",
        "Content-Encoding: gzip",
        "Content-Type: text/html; charset=windows-1252",
    ]
    assert Response.parse(build_http_response(chunks, *headers)).page().text == "café"
    assert (
        Response.parse(build_http_response(b'<meta charset="latin-1">caf\xe9'))
        .page()
        .text
        == "café"
    )
    assert (
        Response.parse(
            build_http_response(
                b"a <b>\xff", "Content-Type: text/plain; charset=nonsense"
            )
        )
        .page()
        .text
        == "a <b>\ufffd"
    )


def chunked(body: bytes, chunk_size: int) -> bytes:
    return b"".join(
        b"%x\r\n%s\r\n" % (len(chunk), chunk)
        for chunk in [*split_into_chunks(body, chunk_size), b""]
    )


def split_into_chunks(content, chunk_size: int) -> list:
    return [
        content[start : start + chunk_size]
        for start in range(0, len(content), chunk_size)
    ]


@pytest.mark.parametrize(
    ("body", "field", "text"),
    [
        (
            b"Dear reader,\nwelcome",
            "Transfer-Encoding: chunked",
            "Dear reader, welcome",
        ),
        (b"Face\r\nthe facts", "Transfer-Encoding: chunked", "Face the facts"),
        (b"3\r\none\r\n99\r\n cut off", "Transfer-Encoding: chunked", "one cut off"),
        (
            b"3\r\none\r\n and no frame",
            "Transfer-Encoding: chunked",
            "one and no frame",
        ),
        (zlib.compress(b"raw", wbits=-15), "Content-Encoding: deflate", "raw"),
        (zlib.compress(b"wrapped"), "Content-Encoding: deflate", "wrapped"),
        (
            gzip.compress(b"two ") + gzip.compress(b"members"),
            "Content-Encoding: gzip",
            "two members",
        ),
        (b"already unpacked", "Content-Encoding: gzip", "already unpacked"),
        (
            zstandard.compress(b"two ") + zstandard.compress(b"frames"),
            "Content-Encoding: zstd",
            "two frames",
        ),
        (b"it\x92s", "Content-Type: text/html; charset=ISO-8859-1", "it’s"),
        (
            b"no codec for text",
            "Content-Type: text/html; charset=hex",
            "no codec for text",
        ),
    ],
)
def test_preserves_text_across_body_encodings(body, field, text):
    assert Response.parse(build_http_response(body, field)).page().text == text


def reference_extract_text(markup: str) -> str:
    block_tags = web_pages._BLOCK_ELEMENTS.split()
    texts = []
    parser = HTMLParser()
    parser.handle_starttag = parser.handle_endtag = lambda tag, *_: texts.append(
        "\n" * (tag in block_tags)
    )
    parser.handle_data = lambda data: parser.cdata_elem in (
        "script",
        "style",
    ) or texts.append(data.replace("\n", " "))
    parser.feed(markup)
    parser.close()
    return "\n".join(
        filter(None, (" ".join(line.split()) for line in "".join(texts).split("\n")))
    )


def test_sample_page_text_matches_stdlib_parser(sample):
    for page in sample_rows(sample, "pages"):
        assert Page.from_html(page["html"]).text == reference_extract_text(page["html"])


@pytest.mark.parametrize("size", [1, 7, 200])
def test_parsing_is_independent_of_chunk_boundaries(sample, monkeypatch, size):
    monkeypatch.setattr(web_pages, "PART_BYTES", 100)
    fragments = [
        "<p>",
        "<picture>",
        "</p>",
        "<b>",
        " ",
        "  ",
        "é",
        "word",
        "&amp;",
        "&nbsp;",
        "<",
        "<!-- a -->",
        "\n",
    ]
    fragments += ["<script> a </script>", "<a href='x y'>", "<title>a b c</title>"]
    synthetic_pages = [
        "".join(random.Random(seed).choices(fragments, k=40)) for seed in range(200)
    ]
    for markup in synthetic_pages + [
        page["html"] for page in sample_rows(sample, "pages")[:9]
    ]:
        body = chunked(gzip.compress(markup.encode()), 130)
        block = build_http_response(
            body, "Transfer-Encoding: chunked", "Content-Encoding: gzip"
        )
        expected = Response.parse(build_http_response(markup.encode())).page()
        for page in (
            Page.from_html(split_into_chunks(markup, size)),
            Response.parse(iter(split_into_chunks(block, size))).page(),
        ):
            assert (page.text, page.title, page.links) == (
                expected.text,
                expected.title,
                expected.links,
            )


def test_decompressed_body_over_512_mib_is_not_truncated():
    gzip_member = gzip.compress(b"many words " * 2**20, 1)
    num_members = 48
    page = Response.parse(
        build_http_response(
            gzip_member * num_members,
            "Content-Encoding: gzip",
            "Content-Type: text/plain",
        )
    ).page()
    assert (
        page.length == sum(map(len, page.encoded())) == 11 * 2**20 * num_members > 2**29
    )


def test_large_records_are_processed_in_parts(spark, tmp_path):
    text = b"a long line\n" * 3_000_000
    nested_record = record(9, build_http_response(b"not a record of this archive"))
    large_block = build_http_response(
        gzip.compress(text), "Content-Encoding: gzip", "Content-Type: text/plain"
    )
    padded_length_record = record(
        2, build_http_response(nested_record, "Content-Type: video/mp4")
    ).replace(b"Length: ", b"Length: 0000000", 1)
    (tmp_path / "crawl").mkdir()
    (tmp_path / "crawl" / "one.warc").write_bytes(
        record(1, large_block, f"WARC-Block-Digest: {sha1(large_block)}")
        + padded_length_record
    )
    write_warc(
        derive_records(read_warc(spark, tmp_path / "crawl", part_bytes=100)),
        tmp_path / "out",
    )
    derived = index_by_source(read_warc(spark, tmp_path / "out", part_bytes=2**26))
    assert sorted(derived) == [
        ("<urn:test:1>", "conversion"),
        ("<urn:test:1>", "metadata"),
        ("<urn:test:2>", "metadata"),
    ]
    fields, content = derived["<urn:test:1>", "conversion"]
    assert sha1(content) == sha1(text) == fields["warc-block-digest"]
    assert json.loads(derived["<urn:test:1>", "metadata"][1])["Block-Digest"]["Matches"]


def test_derivatives_preserve_identifiers_headers_and_digests(spark, tmp_path):
    block = build_http_response(
        PAGE, "Content-Type: text/html", "Set-Cookie: a", "Set-Cookie: b"
    )
    warc_headers = [
        "WARC-Date: 2024-01-02T03:04:05Z",
        "WARC-Target-URI: https://example.org/",
        "X-Note: folded\r\n line",
    ]
    records = [
        record(0, b"GET / HTTP/1.1\r\n\r\n", kind="request"),
        record(
            1,
            block,
            *warc_headers,
            f"WARC-Block-Digest: {sha1(block)}",
            f"WARC-Payload-Digest: {sha1(PAGE)}",
        ),
        record(
            2,
            build_http_response(b"WARC/1.0\r\n\r\n", "Content-Type: image/png"),
            f"WARC-Payload-Digest: {sha1(b'other')}",
        ),
        record(3, build_http_response(PAGE, status=404)),
    ]
    crawl_dir = tmp_path / "a crawl"
    crawl_dir.mkdir()
    (crawl_dir / "one.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records)) + gzip.compress(records[1])[:30]
    )
    (crawl_dir / "two.warc").write_bytes(
        b"stray bytes\n" + record(4, build_http_response(b"cut off here"))[:-9]
    )
    output_files = rows(build_derivatives(spark, crawl_dir, tmp_path / "out"))
    assert {name.partition(".")[2] for name, _ in output_files} == {
        "warc.wat.gz",
        "warc.wet.gz",
    }

    derived = index_by_source(read_warc(spark, tmp_path / "out"))
    assert sum(count for _, count in output_files) == len(derived) == 7
    assert all(
        fields["warc-block-digest"] == sha1(content)
        for fields, content in derived.values()
    )
    metadata = {
        source: json.loads(content)
        for (source, kind), (_, content) in derived.items()
        if kind == "metadata"
    }
    (text_fields, text), (metadata_fields, _) = (
        derived["<urn:test:1>", "conversion"],
        derived["<urn:test:1>", "metadata"],
    )
    assert text == b"A & B\nOne bold line\ntwo"
    assert (
        metadata_fields["warc-concurrent-to"]
        == text_fields["warc-record-id"]
        != metadata_fields["warc-record-id"]
    )
    for fields in (text_fields, metadata_fields):
        assert (fields["warc-date"], fields["warc-target-uri"]) == (
            "2024-01-02T03:04:05Z",
            "https://example.org/",
        )
        assert (
            fields["warc-source-block-digest"],
            fields["warc-source-payload-digest"],
        ) == (sha1(block), sha1(PAGE))
    page_metadata = metadata["<urn:test:1>"]
    assert ["X-Note", "folded line"] in page_metadata["WARC-Headers"] and page_metadata[
        "Container"
    ] == "one.warc.gz"
    assert page_metadata["HTTP"]["Headers"][1:] == [
        ["Set-Cookie", "a"],
        ["Set-Cookie", "b"],
    ]
    assert page_metadata["Page"] == {
        "Title": "A & B",
        "Links": ["/next?a=1&b=2&copy=3"],
        "Text-Length": len(text),
    }
    assert (
        page_metadata["Block-Digest"]["Matches"]
        and page_metadata["Payload-Digest"]["Matches"]
    )
    assert metadata["<urn:test:2>"]["Payload-Digest"]["Matches"] is False
    assert metadata["<urn:test:3>"]["Not-Converted"] == "not a successful HTTP response"
    assert (
        metadata["<urn:test:4>"]["Damage"]
        and derived["<urn:test:4>", "conversion"][1] == b"cut off"
    )
    assert "unreadable" in metadata[None]["Damage"]


def test_written_records_follow_warc_format(spark, table, tmp_path):
    wrong_length_row = "WARC-Type: resource\r\nContent-Length: 99", b"a\r\n\r\nb"
    records_df = table([wrong_length_row, (None, None)], "headers string, block binary")
    write_warc(records_df.coalesce(1).orderBy("headers"), tmp_path / "out")
    assert gzip.decompress(next(tmp_path.glob("out/*.warc.gz")).read_bytes()) == (
        b"WARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
        b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 6\r\n\r\na\r\n\r\nb\r\n\r\n"
    )


def test_handles_null_empty_large_and_duplicate_records(spark, table, tmp_path):
    blocks = [
        None,
        b"",
        build_http_response(b""),
        build_http_response(b"<p>word " * 500_000),
        build_http_response(b"twice"),
    ]
    records = [
        (None, f"WARC-Type: response\r\nWARC-Record-ID: {n}\r\n", block, None)
        for n, block in enumerate(blocks)
    ]
    derived = derive_records(
        table([*records, records[-1], (None, None, None, None)], SCHEMA, "kind text")
    ).toArrow()
    texts = {
        source: content
        for (source, kind), (_, content) in index_by_source(derived).items()
        if kind == "conversion"
    }
    assert texts == {"2": b"", "3": b"\n".join([b"word"] * 500_000), "4": b"twice"}
    assert (len(derived), len(set(rows(derived)))) == (10, 8)
    assert write_warc(derive_records(table([], SCHEMA)), tmp_path / "none").isEmpty()
    assert build_derivatives(spark, tmp_path / "none", tmp_path / "out").isEmpty()
