"""Read and write files as raw byte streams from Spark tasks, using bounded memory."""

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from climatally.llm.tasks import Batches
from climatally.session import temporary_settings

# CRLF occurs about every 64 KB in compressed data, and after every header in uncompressed archives.
_LINE_SEPARATOR = b"\r\n"
_SPLIT_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.files.openCostInBytes",
)


@contextmanager
def file_pieces(spark: SparkSession, path: str) -> Iterator[DataFrame]:
    """Read every file under `path` as rows of byte chunks for `iter_files` to reassemble.

    Use the DataFrame inside the `with` block. Files are read by Spark's own reader, so any file
    system works and storage errors fail the task. A file is never split across tasks, and is not
    decompressed even if it has a `.gz` extension.
    """
    codec = spark._jvm.org.apache.hadoop.io.compress.PassthroughCodec
    passthrough_options = {
        "io.compression.codecs": codec.CLASSNAME,
        codec.OPT_EXTENSION: ".gz",
    }
    max_file_size = (
        spark.read.format("binaryFile").load(path).select(F.max("length")).first()[0]
    )
    with temporary_settings(
        spark, dict.fromkeys(_SPLIT_SETTINGS, str(max_file_size or 1))
    ):
        yield spark.read.options(**passthrough_options).text(
            path, lineSep=_LINE_SEPARATOR.decode()
        ).select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_size").alias("size"),
            col("value").cast("binary").alias("piece"),
        )


def iter_files(batches: Batches) -> Iterator[tuple[str, Iterator[bytes]]]:
    """Yield the path and byte stream of each file in a task's `file_pieces` rows."""

    def restore_separators(
        chunk_rows: Iterable[dict], remaining_bytes: int
    ) -> Iterator[bytes]:
        for index, row in enumerate(chunk_rows):
            chunk = _LINE_SEPARATOR + row["piece"] if index else row["piece"]
            remaining_bytes -= len(chunk)
            yield chunk
        if remaining_bytes == len(_LINE_SEPARATOR):
            yield _LINE_SEPARATOR

    rows = (row for batch in batches for row in batch.to_pylist())
    for (file_path, size), chunk_rows in groupby(rows, itemgetter("file", "size")):
        yield file_path, restore_separators(chunk_rows, size)


def write_file(directory: str, filename: str, content: Iterable[bytes]) -> int:
    """Write a file from a task to a directory URI that Arrow supports, and return its size in bytes.

    The file becomes visible only once complete. Every task attempt must produce the same content
    for a given filename, so an existing file is not overwritten.
    """
    filesystem, base_path = fs.FileSystem.from_uri(
        quote(re.sub("^s3a:", "s3:", directory), safe=":/@")
    )
    temp_path = f"{base_path}/.{uuid.uuid4().hex}.draft"
    target_path = f"{base_path}/{filename}"
    filesystem.create_dir(base_path)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        size = sum(map(stream.write, content))
    if filesystem.get_file_info(target_path).is_file:
        filesystem.delete_file(temp_path)
    else:
        filesystem.move(temp_path, target_path)
    return size
