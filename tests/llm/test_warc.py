"""Tests for WARC reading and writing, using synthetic and often deliberately corrupted archives."""

import base64
import gzip
import hashlib
import tracemalloc

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import sorted_rows, generate_text, table
from tillmart.llm import warc
from tillmart.llm.queries import archived_pages
from tillmart.llm.warc_format import Gap, Record, encode_record, recover_records

PAYLOADS = [generate_text(seed, 40 + 900 * (seed == 2)).encode() for seed in range(5)]


def make_record(payload, gzip_level):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:x>",
        "WARC-Date": "2020-01-01",
    }
    return encode_record(fields, payload, gzip_level)


def recover_payloads(content, limit=2**20):
    entries = list(recover_records(pa.BufferReader(content), limit))
    payloads = [entry.payload for entry in entries if isinstance(entry, Record)]
    return payloads, [entry for entry in entries if isinstance(entry, Gap)]


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@given(st.sampled_from([None, 6]), st.integers(0, 4), st.data())
@settings(deadline=None, max_examples=300)
def test_quarantines_only_the_truncated_record(gzip_level, corrupt_index, data):
    records = [make_record(payload, gzip_level) for payload in PAYLOADS]
    truncated_length = data.draw(st.integers(1, len(records[corrupt_index]) - 5))
    fake_gzip_headers = b"\x1f\x8b\x08?" * data.draw(st.sampled_from([0, 3]))
    records[corrupt_index] = (
        records[corrupt_index][:truncated_length] + fake_gzip_headers
    )
    payloads, gaps = recover_payloads(b"".join(records))
    start = len(b"".join(records[:corrupt_index]))
    assert payloads == PAYLOADS[:corrupt_index] + PAYLOADS[corrupt_index + 1 :]
    assert [gap[:2] for gap in gaps] == [(start, start + len(records[corrupt_index]))]


@given(st.sampled_from([None, 6]), st.data())
@settings(deadline=None, max_examples=300)
def test_corrupt_byte_never_causes_wrong_payload_or_silent_data_loss(gzip_level, data):
    content = bytearray(
        b"".join(make_record(payload, gzip_level) for payload in PAYLOADS)
    )
    content[data.draw(st.integers(0, len(content) - 1))] ^= data.draw(
        st.integers(1, 255)
    )
    payloads, gaps = recover_payloads(bytes(content))
    assert (
        set(payloads) <= set(PAYLOADS)
        and len(payloads) + len(gaps) == 5
        and len(gaps) <= 1
    )


def test_handles_leading_garbage_nested_archives_and_multi_record_gzip_members():
    nested = make_record(b"inner", None)
    gzip_member = gzip.compress(
        make_record(b"one", None) + b"junk" + make_record(b"two", None)
    )
    payloads, gaps = recover_payloads(
        b"\0" * 3_000_000 + make_record(nested, None) + gzip_member
    )
    assert payloads == [nested, b"one", b"two"]
    assert [gap.end - gap.offset for gap in gaps] == [3_000_000, len(gzip_member)]
    assert recover_payloads(b"") == ([], [])


def test_record_exceeding_decompressed_size_limit_is_reported_as_gap():
    payloads, (gap,) = recover_payloads(
        make_record(bytes(50_000), 6) + make_record(b"small", 6), limit=10_000
    )
    assert (payloads, gap.reason) == ([b"small"], "impossible length")


def test_single_member_gzip_archive_is_streamed_with_bounded_memory():
    records = b"".join(make_record(b"%d " % i * 10_000, None) for i in range(600))
    archive = gzip.compress(records + bytes(30_000_000) + records, 1)
    tracemalloc.start()
    try:
        entry_types = [
            type(entry) for entry in recover_records(pa.BufferReader(archive), 100_000)
        ]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert entry_types == [Record] * 1200 + [Gap]
    assert peak_bytes < 12_000_000 < len(records)


@pytest.mark.parametrize("gzip_level", [0, 6])
@pytest.mark.parametrize("later", [[], [b"later"]])
def test_truncated_gzip_member_yields_leading_records_without_duplicates(
    gzip_level, later
):
    texts = [generate_text(seed, 100).encode() for seed in range(200)]
    archive = gzip.compress(
        b"".join(make_record(text, None) for text in texts), gzip_level
    )
    truncated = archive[: len(archive) // 2]
    payloads, gaps = recover_payloads(
        truncated + b"".join(make_record(text, 6) for text in later)
    )
    n_recovered = len(payloads) - len(later)
    assert n_recovered >= 85 and payloads == texts[:n_recovered] + later
    assert [gap[:2] for gap in gaps] == [(0, len(truncated))]


def make_chunked_response(body, digest_input, *extra_fields):
    """Build a chunked response record as a crawler might store it, with only a payload digest."""
    block = f"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n{body}"
    fields = [
        "WARC-Type: response",
        "WARC-Record-ID: <urn:x>",
        "WARC-Date: 2020-01-01",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{digest(digest_input)}",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(["WARC/1.0", *fields, *extra_fields, "", block, "", ""]).encode()


def test_decodes_chunked_responses_with_raw_or_decoded_payload_digest():
    chunks = "3\r\n<p>\r\nA;note=1\r\nsome\r\ntext\r\n0\r\n\r\n"
    page = "<p>some\r\ntext"
    archive = (
        make_chunked_response(chunks, page)
        + make_chunked_response(chunks, chunks)
        + make_chunked_response(page, page)
    )
    assert recover_payloads(archive) == ([page.encode()] * 3, [])
    assert [
        gap.reason
        for gap in recover_payloads(make_chunked_response(chunks, "other"))[1]
    ] == ["wrong payload digest"]


def test_response_truncated_by_crawler_is_not_treated_as_corrupt():
    assert recover_payloads(
        make_chunked_response("<p>so", "<p>some", "WARC-Truncated: length")
    ) == ([b"<p>so"], [])


@pytest.mark.parametrize("gzip_level", [None, 3])
def test_edge_case_pages_round_trip_with_deduplicated_payloads(
    spark, tmp_path, gzip_level
):
    tricky_html = "é\r\n\r\nWARC/1.1\r\n\x00"
    long_html = generate_text(1, 50_000)
    rows = [
        (1, tricky_html, "revisit", 3),
        (3, tricky_html, "response", None),
        (None, tricky_html, "revisit", 3),
        (4, None, "revisit", 5),
        (5, "", "response", None),
        (6, long_html, "response", None),
        (6, long_html, "response", None),
        (None, "alone", "response", None),
    ]
    urls = [
        "http://example.com/a b\r\nWARC-Type: x",
        "http://example.com/WARC/1.1",
        *[None] * 6,
    ]
    config = warc.ArchiveConfig(archive_bytes=700, gzip_level=gzip_level)
    pages = table(spark, rows, "page_id", "html", url=urls)
    archives = warc.write_archives(pages, str(tmp_path / "a b"), config).collect()
    assert len(archives) > 3 and sum(archive.n_records for archive in archives) == len(
        rows
    )

    entries = warc.read_archives(warc.find_archives(spark, tmp_path)).collect()
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    actual = ([entry[column] for column in columns] for entry in entries)
    expected = (
        (i, len((html or "").encode()), digest(html), *rest) for i, html, *rest in rows
    )
    assert sorted_rows(actual) == sorted_rows(expected)
    payloads = {entry.record_id: entry.payload for entry in entries}
    (revisit,) = (entry for entry in entries if entry.page_id == 1)
    assert (
        payloads[revisit.refers_to_record] == tricky_html.encode()
        and revisit.payload is None
    )
    assert revisit.url == "http://example.com/a%20b%0D%0AWARC-Type:%20x"


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "ab"), (2, "ab"), (3, "abc"), (4, "abc")]
    pages = table(spark, rows, "page_id", "html", url=[None] * 4)
    archives = warc.write_archives(
        pages, str(tmp_path), warc.ArchiveConfig(min_revisit_bytes=3)
    )
    actual = warc.read_archives(archives).select("page_id", "refers_to")
    assert dict(actual.collect()) == {1: None, 2: None, 3: 4, 4: None}


@pytest.mark.parametrize("gzip_level", [None, 6])
def test_header_size_is_bounded_only_by_record_size_limit(gzip_level):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:x>",
        "WARC-Date": "2020-01-01",
    }
    url = "http://example.com/" + "a" * 2_000_000
    content = encode_record({**fields, "WARC-Target-URI": url}, b"long", gzip_level)
    (record,) = recover_records(pa.BufferReader(content), 2**22)
    assert record.fields["warc-target-uri"] == url
    payloads, (gap,) = recover_payloads(
        content + make_record(b"next", gzip_level), limit=2**20
    )
    assert payloads == [b"next"] and gap == (0, len(content), "unfinished header")


def test_archived_pages_revisits_match_reference_implementation(spark, tmp_path):
    payloads = [None, "", "é"] * 3 + [generate_text(n % 70, 5) for n in range(90)]
    rows = [(n * 7919 % 1000, html) for n, html in enumerate(payloads)]
    urls = [
        "http://example.com/" + "a" * (2_000_000 * (n == 20)) for n in range(len(rows))
    ]
    table(spark, rows, "page_id", "html", url=urls).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    max_id_by_payload = {html or "": page_id for page_id, html in sorted(rows)}
    expected = []
    for page_id, html in rows:
        response_id = max_id_by_payload[html or ""]
        type_and_ref = (
            ("response", None) if response_id == page_id else ("revisit", response_id)
        )
        expected.append(
            (page_id, len((html or "").encode()), digest(html), *type_and_ref)
        )
    assert sorted_rows(archived_pages(spark, str(tmp_path)).collect()) == sorted_rows(
        expected
    )


def test_quarantine_log_reports_gaps_with_archive_path(spark, tmp_path):
    valid_record = make_record(b"sound", 6)
    (tmp_path / "damaged.warc.gz").write_bytes(
        valid_record + valid_record[:30] + valid_record
    )
    entries = warc.read_archives(warc.find_archives(spark, tmp_path))
    (gap,) = warc.quarantine_log(entries).collect()
    assert gap.archive.endswith("damaged.warc.gz") and gap[1:3] == (
        len(valid_record),
        30,
    )
    assert entries.filter("record_type = 'resource'").count() == 2


def test_empty_input_writes_no_archives(spark, tmp_path):
    archives = warc.write_archives(
        table(spark, [], "page_id", "html", url=[]), str(tmp_path)
    )
    assert archives.collect() == warc.read_archives(archives).collect() == []


def test_archived_pages_returns_every_page(spark, corpus_folder):
    pages = spark.read.parquet(f"{corpus_folder}/pages.parquet").collect()
    actual = (
        archived_pages(spark, corpus_folder)
        .select("page_id", "payload_digest")
        .collect()
    )
    assert sorted(actual) == sorted((page.page_id, digest(page.html)) for page in pages)
