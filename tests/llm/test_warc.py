"""Tests for WARC archives: lossless round trips and reassembly of hand-built records."""

import base64
import gzip
import hashlib
import random
import zlib
from pathlib import Path

import pytest

from climatally.llm.corpus import read_corpus_table
from climatally.llm.jobs import archive_pages
from climatally.llm.raw_files import file_pieces, iter_files, write_file
from climatally.llm.warc import ArchiveLayout, read_archives, write_archives
from climatally.llm.warc_format import extract_http_payload, read_records
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_prose, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    CHUNKED_HEADERS
    + b"6;note=1\r\nhello \r\nA\r\nwide world\r\n0\r\nTrailer: x\r\n\r\n"
)


def compute_payload_digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(kind, block, **headers):
    header_lines = "".join(
        f"{name.replace('_', '-')}: {value}\r\n" for name, value in headers.items()
    )
    warc_header = f"WARC/1.0\r\nWARC-Type: {kind}\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n"
    return warc_header.encode() + block + b"\r\n\r\n"


def make_segmented_records(page_id, total=len(CHUNKED_RESPONSE), **headers):
    first_headers = {"WARC_Record_ID": f"<{page_id}>", "Page_ID": page_id, **headers}
    continuation_headers = {"WARC_Segment_Origin_ID": f"<{page_id}>"}
    last_headers = {"WARC_Segment_Total_Length": total, **continuation_headers}
    return [
        record(
            "response", CHUNKED_RESPONSE[:20], WARC_Segment_Number=1, **first_headers
        ),
        record(
            "continuation",
            CHUNKED_RESPONSE[20:60],
            WARC_Segment_Number=2,
            **continuation_headers,
        ),
        record(
            "continuation", CHUNKED_RESPONSE[60:], WARC_Segment_Number=3, **last_headers
        ),
    ]


@pytest.mark.parametrize(
    "body", [b"5\r\nabc", b"3\r\nabc\r\n", b"x\r\n", b"2\r\nabc\r\n0\r\n\r\n"]
)
def test_rejects_malformed_chunked_encoding(body):
    with pytest.raises(ValueError):
        extract_http_payload(CHUNKED_HEADERS + body)


@pytest.mark.parametrize(
    "packed", [bytes, gzip.compress, lambda raw: gzip.compress(raw) + b"\0"]
)
def test_reads_archive_split_at_any_byte_boundary(packed):
    archive = packed(b"".join(make_segmented_records(1)))
    chunks = [b"", *(bytes([byte]) for byte in archive), b""]
    assert b"".join(block for _, block in read_records(chunks)) == CHUNKED_RESPONSE


def test_reports_corruption_at_any_position_in_file(spark, tmp_path):
    # All files except the last two are intentionally corrupt.
    valid_member = gzip.compress(record("response", CHUNKED_RESPONSE))
    bad_length_member = gzip.compress(
        b"WARC/1.1\r\nContent-Length: %d\r\n\r\nx" % 10**15
    )
    files = {
        "at_once": (b"not gzip", ["damaged_archive"]),
        "between": (valid_member + valid_member[:12], ["ok", "damaged_archive"]),
        "inside": (valid_member + valid_member[:-30], ["ok", "damaged_archive"]),
        "length": (
            valid_member + bad_length_member + valid_member,
            ["ok", "damaged_archive"],
        ),
        "sound": (valid_member + valid_member, ["ok", "ok"]),
        "unrelated": (gzip.compress(record("warcinfo", b"software: none\r\n")), []),
    }
    for name, (content, _) in files.items():
        (tmp_path / f"{name}.warc.gz").write_bytes(content)
    rows = read_archives(spark, str(tmp_path)).collect()
    assert sorted((Path(row.archive).name, row.status) for row in rows) == sorted(
        (f"{name}.warc.gz", status)
        for name, (_, statuses) in files.items()
        for status in statuses
    )


def test_raw_file_reads_preserve_bytes_and_propagate_io_errors(spark, tmp_path):
    rng = random.Random(1)
    endings = {"a.gz": b"", "b.gz": b"\r", "c.GZ": b"\r\n", "d.warc": b"\r\n\r\n"}
    files = {
        name: bytes(rng.choices(b"\r\r\n\xff\0", k=300_000)) + ending
        for name, ending in endings.items()
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    with file_pieces(spark, str(tmp_path)) as chunks_df:
        file_iter = iter_files(chunks_df.toArrow().to_batches())
        assert {
            Path(uri).name: b"".join(content) for uri, content in file_iter
        } == files
        # Simulate a storage failure with a mismatched checksum file.
        (tmp_path / ".a.gz.crc").write_bytes(b"crc\0\0\0\2\0" + bytes(4000))
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            chunks_df.collect()


def test_padded_misnamed_and_uncompressed_archives_yield_same_records(spark, tmp_path):
    payloads = [random.Random(page_id).randbytes(50_000) for page_id in range(20)]
    records = [
        record("response", payload, Page_ID=n) for n, payload in enumerate(payloads)
    ]
    members = list(map(gzip.compress, records))
    files = {
        "padded.warc.gz": bytes(512).join(members),
        "plain.warc.gz": b"".join(records),
        "zipped.warc": b"".join(members),
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    records_df = read_archives(spark, str(tmp_path)).select(
        "page_id", "payload", "status"
    )
    assert_same_rows(
        records_df, [(n, payload, "ok") for n, payload in enumerate(payloads)] * 3
    )


def test_large_uncompressed_file_is_not_split_at_nested_records(
    spark, tmp_path, setting
):
    nested = record("response", b"inner", Page_ID=-1) * 3
    records = [record("response", nested, Page_ID=page_id) for page_id in range(40)]
    (tmp_path / "small.warc").write_bytes(records[0])
    (tmp_path / "large one.warc").write_bytes(b"".join(records[1:]))
    setting("spark.sql.files.maxPartitionBytes", "500")
    assert_same_rows(
        read_archives(spark, str(tmp_path)).select("page_id", "payload", "status"),
        [(page_id, nested, "ok") for page_id in range(40)],
    )


def test_reassembles_segments_across_files_and_reports_errors(spark, tmp_path):
    # The invalid records are intentionally corrupt.
    complete = make_segmented_records(1)
    incomplete = make_segmented_records(2)
    records = [
        complete[2],
        complete[2],
        incomplete[0],
        incomplete[2],
        *make_segmented_records(3, total=5),
    ]
    records += make_segmented_records(
        4, WARC_Payload_Digest=f"sha1:{compute_payload_digest(b'other')}"
    )
    records += [
        record("warcinfo", b"software: none"),
        record("response", b"HTTP/1.0 200 OK\r\n\r\n5\r\nplain", Page_ID=5),
        record("response", CHUNKED_HEADERS + b"9\r\nshort", Page_ID=6),
        record("revisit", b"", Page_ID=7, WARC_Refers_To="<1>"),
        record("revisit", b"", Page_ID=8, WARC_Refers_To="<lost>"),
        record("response", b"no id", Page_ID=9, WARC_Segment_Number=1),
        record("response", b"no id either", Page_ID=10, WARC_Segment_Number=1),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(complete[1] + complete[0] + incomplete[1][:-9])
    )
    records_df = read_archives(spark, str(tmp_path))
    assert_same_rows(
        records_df.select("page_id", "refers_to", "payload", "status"),
        [
            (1, None, b"hello wide world", "ok"),
            (2, None, None, "missing_segment"),
            (3, None, None, "wrong_length"),
            (4, None, b"hello wide world", "wrong_digest"),
            (5, None, b"5\r\nplain", "ok"),
            (6, None, None, "broken_framing"),
            (7, 1, b"hello wide world", "ok"),
            (8, None, None, "missing_response"),
            (9, None, None, "missing_segment"),
            (10, None, None, "missing_segment"),
            (None, None, None, "damaged_archive"),
        ],
    )


@pytest.mark.usefixtures("nothing_fits")
def test_edge_case_pages_round_trip_with_small_segments(spark, out):
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n0\r\n\r\n"
    responses = [
        (n, f"http://example.org/{n}", html)
        for n, html in enumerate(EDGE_CASE_TEXTS[1:], 1)
    ]
    responses += [
        (20, "http://example.org/é", warc_like_html),
        (21, "x", generate_prose(20_000, "long")),
    ]
    revisits = {(0, "x", None): 1, (None, "x", warc_like_html): 20, responses[-1]: 21}
    pages_df = with_conflicting_columns(
        make_df(spark, PAGES_SCHEMA, [*responses, *revisits])
    )
    write_archives(
        pages_df,
        out,
        ArchiveLayout(segment_bytes=100, chunk_bytes=7, file_bytes=100_000),
    )

    def expected_row(page, record_type, refers_to):
        payload = (page[2] or "").encode()
        return (
            *page[:2],
            record_type,
            refers_to,
            len(payload),
            compute_payload_digest(payload),
            payload,
            "ok",
        )

    assert_same_rows(
        read_archives(spark, out).drop("archive"),
        [expected_row(page, "response", None) for page in responses]
        + [
            expected_row(page, "revisit", response_id)
            for page, response_id in revisits.items()
        ],
    )


def test_writes_one_gzip_member_per_record_without_deduplicating_small_payloads(
    spark, out
):
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [(1, None, "tiny"), (2, "http://example.org/a b\r\nX: y", "tiny")],
    )
    write_archives(pages_df.coalesce(1), out, ArchiveLayout(revisit_from_bytes=5))
    remaining = b"".join(path.read_bytes() for path in Path(out).glob("*.warc.gz"))
    records = []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        records.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert [
        raw_record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        for raw_record in records
    ] == [True] * 2
    assert (
        b"URI: about:blank\r\n" in records[0]
        and b"/a%20b%0D%0AX:%20y\r\n" in records[1]
    )


def test_duplicate_pages_are_distributed_across_write_tasks(spark, out):
    pages_df = make_df(spark, PAGES_SCHEMA, [(7, "u", "x")] * 3000).coalesce(1)
    write_archives(pages_df, out, ArchiveLayout(repeats_per_run=128))
    records_df = read_archives(spark, out)
    assert_same_rows(
        records_df.groupBy("record_type", "status").count(),
        [("response", "ok", 1), ("revisit", "ok", 2999)],
    )
    assert (
        max(row["count"] for row in records_df.groupBy("archive").count().collect())
        < 3000 / 4
    )
    assert_same_rows(
        spark.read.parquet(f"{out}/_manifest/*.parquet"),
        [
            (file.name, file.stat().st_size)
            for file in Path(out).iterdir()
            if file.is_file()
        ],
    )
    with pytest.raises(FileExistsError):
        write_archives(pages_df, out)


def test_write_file_is_atomic_and_idempotent_across_retries(tmp_path):
    def interrupted_chunks():
        yield b"wh"
        raise InterruptedError

    output_dir = tmp_path / "a b%20é"
    with pytest.raises(InterruptedError):
        write_file(f"file:{output_dir}", "one.gz", interrupted_chunks())
    assert not (output_dir / "one.gz").exists()
    assert [
        write_file(f"file:{output_dir}", "one.gz", [b"wh", b"ole"]) for _ in range(2)
    ] == [5, 5]
    assert [file.read_bytes() for file in output_dir.glob("[!.]*")] == [b"whole"]


def test_empty_table_produces_no_records(spark):
    assert (
        read_archives(spark, write_archives(make_df(spark, PAGES_SCHEMA, []))).collect()
        == []
    )


def test_archive_job_returns_metadata_for_every_page(spark, sample):
    pages = read_corpus_table(spark, sample, "pages").orderBy("page_id").collect()
    response_id_by_html = {page.html: page.page_id for page in pages}
    expected = []
    for page in pages:
        payload = page.html.encode()
        response_id = response_id_by_html[page.html]
        type_and_reference = (
            ("response", None)
            if response_id == page.page_id
            else ("revisit", response_id)
        )
        expected.append(
            (
                page.page_id,
                len(payload),
                compute_payload_digest(payload),
                *type_and_reference,
                "ok",
            )
        )
    assert_same_rows(archive_pages(spark, sample), expected)
