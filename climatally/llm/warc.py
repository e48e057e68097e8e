"""Write web pages as WARC archives, and read archives that contain segmented records.

The writer deduplicates payloads: each is stored once, and duplicates become revisit records.
Responses use chunked transfer encoding, and long ones are split into continuation records, which
may span files. The reader parses files in parallel, groups segments by origin id, sorts them by
number, verifies the total length and digest, and decodes the transfer encoding. Only segments are
shuffled, and files are streamed, so task memory does not grow with file size. Records that fail
validation are reported with a `status`, never dropped.

Edge cases: a null html becomes an empty payload, and a null url is written as `about:blank`.
Whitespace and control characters in a url are percent-encoded. Among identical payloads, the row
with the largest page_id becomes the response, with null ids ranked lowest. Exact duplicate rows
each get a record, but only the first is a response; heavily duplicated rows are spread across
tasks. Very long pages are not truncated. A segment without an id is reported on its own, never
merged with others. Empty input produces no records. Other columns are ignored.
"""

import gzip
import math
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    md5,
    sequence,
    sha2,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import from_arrow_schema

from climatally.llm import warc_format
from climatally.llm.corpus import id_column, text_column
from climatally.llm.raw_files import file_pieces, iter_files, write_file
from climatally.llm.tasks import SLICE_BYTES, Batches, map_batches, slice_batches
from climatally.operators.joins import lookup
from climatally.sources.files import Folder
from climatally.sources.scratch import Store, scratch_tables, stored
from climatally.workspace import resolve_output_folder

_PLACEHOLDER_URL = "about:blank"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_RECORDS_PER_BATCH = 2000
_MAX_TASKS = 100_000

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "revisited_id": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
        "status": pa.string(),
        "segment": pa.struct(
            {"number": pa.int64(), "total": pa.int64(), "block": pa.binary()}
        ),
    }
)
_HEADER_COLUMNS = [
    "archive",
    "record_type",
    "page_id",
    "url",
    "revisited_id",
    "payload_digest",
]
_PAYLOAD_COLUMNS = ["payload_bytes", "payload_digest", "payload", "status"]


@dataclass(frozen=True)
class ArchiveLayout:
    """Archive size and compression settings. A file closes at `file_bytes` or when its task ends.

    Payloads shorter than `revisit_from_bytes` are not deduplicated. Records for a duplicated row
    are split into runs of at most `repeats_per_run`, each written by a single task.
    """

    segment_bytes: int = 16 * 1024
    chunk_bytes: int = 4096
    file_bytes: int = 1 << 30
    repeats_per_run: int = 10_000
    revisit_from_bytes: int = 0
    compression_level: int = 1


def write_archives(
    pages_df: DataFrame,
    out_dir: str | None = None,
    layout: ArchiveLayout = ArchiveLayout(),
    captured_at: datetime | None = None,
) -> str:
    """Write `pages_df (page_id, url, html)` as `.warc.gz` files in a new folder and return its path.

    Tasks write files under their final names, so executors must be able to open the folder with
    Arrow: a shared mount, HDFS, S3, GCS or Azure. Task retries write byte-identical output.
    The `_manifest (file, bytes)` table is committed last and marks the folder as complete.
    """
    spark = pages_df.sparkSession
    folder = resolve_output_folder(pages_df.sparkSession, out_dir)
    target = Folder(spark, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not a new folder")
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    with scratch_tables(spark) as store:
        captures_df = _build_captures(pages_df, layout, store)
        captures_df = captures_df.sortWithinPartitions(
            "page_id", "name", "first_repeat"
        )
        write_partition = partial(_write_files, target.address, layout, date)
        map_batches(
            captures_df, write_partition, "file string, bytes long"
        ).write.parquet(f"{folder}/_manifest")
    return folder


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC files under `path`, returning one row per response or revisit record.

    archive, page_id, url, record_type
    refers_to                  for a revisit, the page_id of the referenced response
    payload_bytes, payload_digest, payload
                               from the reassembled record, or the referenced response for a revisit
    status                     ok, missing_segment, wrong_length, broken_framing, wrong_digest,
                               missing_response, or damaged_archive for the rest of a corrupt file

    Files may be any size, and either uncompressed or gzipped regardless of extension.
    """
    with file_pieces(spark, path) as chunks_df:
        parsed_df = stored(
            map_batches(chunks_df, _parse_archives, from_arrow_schema(_RECORD_SCHEMA))
        )
    grouped_df = (
        parsed_df.where(isnull("status"))
        .groupBy("record_id")
        .agg(
            *(F.min(name).alias(name) for name in _HEADER_COLUMNS),
            sort_array(collect_set("segment")).alias("segments"),
        )
    )
    reassembled_df = stored(
        map_batches(grouped_df, _reassemble_records, from_arrow_schema(_RECORD_SCHEMA))
    )
    return _resolve_revisits(parsed_df.where(isnotnull("status")).union(reassembled_df))


def _build_captures(
    pages_df: DataFrame, layout: ArchiveLayout, store: Store
) -> DataFrame:
    """Return each distinct row once per run of duplicates.

    `name` is the row's hash, and `response` is the hash of the canonical row for a shared payload.
    """
    payload = text_column("html").cast("binary").alias("payload")
    rows_df = pages_df.select(id_column("page_id"), col("url").cast("string"), payload)
    rows_df = rows_df.withColumn("content", sha2("payload", 256))
    rows_df = rows_df.withColumn(
        "name", md5(to_json(struct("page_id", "url", "content")))
    )
    can_revisit = (length("payload") >= layout.revisit_from_bytes).alias("can_revisit")
    row_counts_df = store(
        rows_df.groupBy("content", "page_id", "name", can_revisit).count()
    )
    response_key = F.max(struct("page_id", "name"))["name"]
    shared_payloads_df = (
        row_counts_df.where("can_revisit")
        .groupBy("content")
        .agg(response_key.alias("response"), F.sum("count").alias("n"))
        .where("n > 1")
    )
    duplicates_df = row_counts_df.where("count > 1").select(
        "name", col("count").alias("repeats")
    )
    responses_df = store(shared_payloads_df.drop("n"))

    def with_response(df: DataFrame) -> DataFrame:
        return lookup(df, responses_df, ["content"], "left").drop("content")

    single_runs_df = rows_df.withColumns({"repeats": lit(1), "first_repeat": lit(0)})
    n_duplicates = duplicates_df.select(F.sum("repeats")).first()[0]
    if not n_duplicates:
        return with_response(single_runs_df)
    deduplicated_df = store(
        lookup(rows_df, duplicates_df, ["name"], "inner").dropDuplicates(["name"])
    )
    run_starts = sequence(lit(0), col("repeats") - 1, lit(layout.repeats_per_run))
    runs_df = with_response(deduplicated_df).withColumn(
        "first_repeat", explode(run_starts)
    )
    n_partitions = min(math.ceil(n_duplicates / layout.repeats_per_run), _MAX_TASKS)
    unique_df = with_response(lookup(single_runs_df, duplicates_df, ["name"], "anti"))
    return unique_df.unionByName(
        runs_df.repartition(n_partitions, "name", "first_repeat")
    )


def _write_files(
    folder: str, layout: ArchiveLayout, date: str, batches: Batches
) -> Batches:
    """Write each record as a separate gzip member and yield one manifest row per file."""

    def take_file_members(members: Iterator[bytes]) -> Iterator[bytes]:
        size = 0
        while size < layout.file_bytes and (member := next(members, None)):
            size += len(member)
            yield member

    captures = (
        row for batch in slice_batches(batches, "payload") for row in batch.to_pylist()
    )
    records = (
        record
        for capture in captures
        for record in _serialize_capture(capture, layout, date)
    )
    members = (
        gzip.compress(record, layout.compression_level, mtime=0) for record in records
    )
    for file_index, first_member in enumerate(members):
        file_name = (
            f"part-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz"
        )
        size = write_file(
            folder, file_name, take_file_members(chain([first_member], members))
        )
        yield pa.record_batch({"file": [file_name], "bytes": [size]})


def _serialize_capture(
    capture: dict, layout: ArchiveLayout, date: str
) -> Iterator[bytes]:
    url = _UNSAFE_IN_HEADER.sub(
        lambda match: quote(match[0]), capture["url"] or _PLACEHOLDER_URL
    )
    digest = warc_format.payload_digest(capture["payload"])
    response_id = capture["response"] and warc_format.record_id(
        f"{capture['response']}/0"
    )
    for repeat_index in range(capture["first_repeat"], capture["repeats"])[
        : layout.repeats_per_run
    ]:
        record_id = warc_format.record_id(f"{capture['name']}/{repeat_index}")
        is_revisit = response_id not in (None, record_id)
        headers = {
            "WARC-Type": "revisit" if is_revisit else "response",
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": url,
            "WARC-Payload-Digest": f"sha1:{digest}",
            "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
            "WARC-Refers-To": response_id if is_revisit else None,
            "Page-ID": capture["page_id"],
            "Content-Type": "application/http;msgtype=response",
        }
        payload = None if is_revisit else capture["payload"]
        block = warc_format.build_http_response(payload, layout.chunk_bytes)
        yield from warc_format.serialize_segments(headers, block, layout.segment_bytes)


def _parse_archives(batches: Batches) -> Batches:
    return _to_record_batches(
        row
        for archive, chunks in iter_files(batches)
        for row in _parse_archive(archive, chunks)
    )


def _parse_archive(archive: str, chunks: Iterable[bytes]) -> Iterator[dict]:
    """Decode unsegmented records, and yield segments with a null status for later reassembly."""
    try:
        for headers, block in warc_format.read_records(chunks):
            record_type = headers.get("warc-type")
            if record_type not in ("response", "revisit", "continuation"):
                continue
            row = {
                "archive": archive,
                "record_id": headers.get(
                    "warc-segment-origin-id", headers.get("warc-record-id")
                ),
                "record_type": None if record_type == "continuation" else record_type,
                "page_id": _parse_int_header(headers, "page-id"),
                "url": headers.get("warc-target-uri"),
                "revisited_id": headers.get("warc-refers-to"),
                "payload_digest": _declared_digest(headers),
            }
            if (
                segment_number := _parse_int_header(headers, "warc-segment-number")
            ) is None:
                yield _decode_record(row, block)
            elif not row["record_id"]:
                yield row | {"status": "missing_segment"}
            else:
                total_length = _parse_int_header(headers, "warc-segment-total-length")
                yield row | {
                    "segment": {
                        "number": segment_number,
                        "total": total_length,
                        "block": block,
                    }
                }
    except (ValueError, OverflowError, zlib.error):
        yield {"archive": archive, "status": "damaged_archive"}


def _parse_int_header(headers: dict[str, str], name: str) -> int | None:
    if name not in headers:
        return None
    if not -(2**63) <= (value := int(headers[name])) < 2**63:
        raise ValueError(f"{name} does not fit 64 bits")
    return value


def _declared_digest(headers: dict[str, str]) -> str | None:
    match = re.fullmatch(
        r"SHA1:([A-Z2-7]{32})", headers.get("warc-payload-digest", "").upper()
    )
    return match and match[1]


def _reassemble_records(batches: Batches) -> Batches:
    return _to_record_batches(
        _merge_segments(row.as_py())
        for batch in batches
        for row in batch.to_struct_array()
    )


def _merge_segments(row: dict) -> dict:
    """Reassemble a record from its sorted segments, deduplicating by segment number."""
    segments = list(
        {segment["number"]: segment for segment in row.pop("segments")}.values()
    )
    block = b"".join(segment["block"] for segment in segments)
    if (
        segments[0]["number"] != 1
        or segments[-1]["number"] != len(segments)
        or segments[-1]["total"] is None
    ):
        return row | {"status": "missing_segment"}
    if segments[-1]["total"] != len(block):
        return row | {"status": "wrong_length"}
    return _decode_record(row, block)


def _decode_record(row: dict, block: bytes) -> dict:
    if row["record_type"] == "revisit":
        return row | {"status": "missing_response"}
    try:
        payload = warc_format.extract_http_payload(block)
    except ValueError:
        return row | {"status": "broken_framing"}
    digest = warc_format.payload_digest(payload)
    status = "ok" if row["payload_digest"] in (None, digest) else "wrong_digest"
    return row | dict(zip(_PAYLOAD_COLUMNS, (len(payload), digest, payload, status)))


def _to_record_batches(rows: Iterable[dict]) -> Batches:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += (
            len(row["segment"]["block"])
            if "segment" in row
            else row.get("payload_bytes", 0)
        )
        if buffered_bytes >= SLICE_BYTES or len(buffer) >= _RECORDS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)


def _resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Join each revisit record to the response it references to fill in its payload."""
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits_df = records_df.where(is_revisit)
    non_revisits_df = records_df.where(~is_revisit)
    referenced_ids_df = stored(revisits_df.select("revisited_id").dropna().distinct())
    response = struct("page_id", *_PAYLOAD_COLUMNS).alias("response")
    responses_df = non_revisits_df.select(
        col("record_id").alias("revisited_id"), response
    )
    responses_df = lookup(responses_df, referenced_ids_df, ["revisited_id"], "semi")
    responses_df = stored(responses_df.dropDuplicates(["revisited_id"]))
    metadata_columns = ["archive", "page_id", "url", "record_type"]
    resolved_df = lookup(revisits_df, responses_df, ["revisited_id"], "left").select(
        *metadata_columns,
        col("response.page_id").alias("refers_to"),
        *(coalesce(f"response.{name}", name).alias(name) for name in _PAYLOAD_COLUMNS),
    )
    return resolved_df.union(
        non_revisits_df.select(*metadata_columns, lit(None), *_PAYLOAD_COLUMNS)
    )
