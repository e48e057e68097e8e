"""Store a tokenised corpus as wavelet-matrix shards, which can be searched without decoding.

    shards/     one zstd-compressed Parquet file per shard, with a single record: the bit-planes,
                their rank directories, and the id and length of each document
    manifest/   each shard's file name and token range in the corpus; written last

Documents are sorted by ascending doc_id and never split across shards. Spark's own writer commits
the files, so a retried task leaves no duplicates on any file system.

Edge cases: a null or empty text encodes to just the end id. A document longer than `shard_tokens`
produces an oversized shard. Documents with duplicate ids are all written, ordered by text hash, and
null ids sort last. An empty table produces a corpus with no shards. Other columns are ignored.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from climatally.llm.arrays import to_binary_array, lengths_to_offsets
from climatally.llm.corpus import id_column, text_column
from climatally.llm.tasks import Batches, map_batches, slice_batches
from climatally.llm.tokenizer import ID_TYPE, Encoding
from climatally.llm.wavelet import BitPlane, WaveletMatrix
from climatally.operators.joins import lookup
from climatally.workspace import resolve_output_folder

SHARD_TOKENS = 1 << 21

_SHARD_KEY = ["part", "shard"]
_SHARD_SCHEMA = (
    "part long, shard long, n_tokens long, doc_ids array<long>, doc_lengths array<long>, "
    "planes array<struct<bits: binary, ranks: binary>>"
)
_MANIFEST_SCHEMA = "part long, shard long, file string, start long, end long"


def write_token_shards(
    docs: DataFrame,
    encoding: Encoding,
    out_dir: str | None = None,
    shard_tokens: int = SHARD_TOKENS,
) -> "TokenShards":
    """Encode `docs (doc_id, text)` into a new corpus, flushing a shard once it has `shard_tokens`.

    A shard takes about 2 bytes per token on disk, and 20 in the task that builds or decodes it. The
    default suits small executors. For trillions of tokens, use 1 << 26 (128 MB files and 1.5 GB per
    task), with few enough shuffle partitions that each fills several shards.
    """
    spark = docs.sparkSession
    folder = resolve_output_folder(docs.sparkSession, out_dir)
    sort_keys = [col("doc_id").asc_nulls_last(), xxhash64("text")]
    texts = (
        docs.select(id_column(), text_column())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    shards = map_batches(
        texts, partial(_build_shards, encoding, shard_tokens), _SHARD_SCHEMA
    )
    shards.write.options(maxRecordsPerFile=1, compression="zstd").parquet(
        f"{folder}/shards"
    )
    _manifest(
        spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards")
    ).write.parquet(f"{folder}/manifest")
    return TokenShards(spark, folder)


@dataclass(frozen=True)
class _Shard:
    start: int
    doc_ids: pa.Array
    bounds: np.ndarray
    matrix: WaveletMatrix

    def located(self, positions: np.ndarray) -> dict:
        """Map shard positions to corpus positions, document ids and offsets within documents."""
        doc_indices = np.searchsorted(self.bounds, positions, "right") - 1
        return {
            "position": self.start + positions,
            "doc_id": self.doc_ids.take(doc_indices),
            "offset": positions - self.bounds[doc_indices],
        }


class TokenShards:
    """Reads and searches a corpus written to `folder` by `write_token_shards`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self.folder = spark, folder
        self._manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{folder}/manifest"
        )

    def documents(self) -> DataFrame:
        """Return `doc_id, start, n_tokens, ids`, with `ids` packed as little-endian uint32."""

        def decode(shard: _Shard) -> Iterator[dict]:
            yield {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.bounds[:-1],
                "n_tokens": np.diff(shard.bounds),
                "ids": to_binary_array(
                    shard.matrix.values().astype(ID_TYPE), shard.bounds
                ),
            }

        return _ask(
            self._shards(), decode, "doc_id long, start long, n_tokens long, ids binary"
        )

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return `token, count` with the corpus frequency of each given token."""
        unique_tokens = np.unique(np.array(tokens, np.int64))

        def count_tokens(shard: _Shard) -> Iterator[dict]:
            counts = [
                shard.matrix.rank(token, shard.matrix.length)
                for token in unique_tokens.tolist()
            ]
            yield {"token": unique_tokens, "count": np.array(counts, np.int64)}

        shard_counts = _ask(self._shards(), count_tokens, "token long, count long")
        return shard_counts.groupBy("token").agg(F.sum("count").alias("count"))

    def occurrences(self, token: int) -> DataFrame:
        """Return `position, doc_id, offset` for every occurrence of the token."""

        def find_occurrences(shard: _Shard) -> Iterator[dict]:
            yield shard.located(shard.matrix.occurrences(token))

        return _ask(
            self._shards(), find_occurrences, "position long, doc_id long, offset long"
        )

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return `position, doc_id, offset, token` for corpus positions in `[start, end)`.

        Only the files that overlap this range are opened.
        """

        def read_range(shard: _Shard) -> Iterator[dict]:
            local_start = max(start - shard.start, 0)
            tokens = shard.matrix.between(local_start, end - shard.start)
            yield {
                **shard.located(local_start + np.arange(len(tokens))),
                "token": tokens,
            }

        overlapping = self._manifest.filter((col("start") < end) & (col("end") > start))
        # This collects only one name per file, which Spark would have to list for the read anyway.
        files = [f"shards/{file}" for (file,) in overlapping.select("file").collect()]
        schema = "position long, doc_id long, offset long, token long"
        return _ask(self._shards(files), read_range, schema)

    def _shards(self, paths: Sequence[str] = ("shards",)) -> DataFrame:
        """Read the shards under `paths`, adding each one's `start` position in the corpus."""
        reader = self._spark.read.schema(_SHARD_SCHEMA)
        shards = reader.parquet(*(f"{self.folder}/{path}" for path in paths))
        return lookup(
            shards, self._manifest.select(*_SHARD_KEY, "start"), _SHARD_KEY, "inner"
        )


def _ask(
    shards: DataFrame, query: Callable[[_Shard], Iterator[dict]], schema: str
) -> DataFrame:
    def run_query(batches: Batches) -> Batches:
        for batch in batches:
            for record in batch.to_struct_array():
                planes = [BitPlane(**plane) for plane in record["planes"].as_py()]
                shard = _Shard(
                    record["start"].as_py(),
                    record["doc_ids"].values,
                    lengths_to_offsets(record["doc_lengths"].values.to_numpy()),
                    WaveletMatrix(record["n_tokens"].as_py(), planes),
                )
                yield from map(pa.record_batch, query(shard))

    return map_batches(shards, run_query, schema)


def _build_shards(encoding: Encoding, shard_tokens: int, batches: Batches) -> Batches:
    partition_id = TaskContext.get().partitionId()
    for shard_index, documents in enumerate(
        _fill_shards(encoding, shard_tokens, batches)
    ):
        doc_ids, token_ids = zip(*documents)
        matrix = WaveletMatrix.of(np.concatenate(token_ids))
        yield pa.record_batch(
            {
                "part": [partition_id],
                "shard": [shard_index],
                "n_tokens": [matrix.length],
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "doc_lengths": [list(map(len, token_ids))],
                "planes": [[vars(plane) for plane in matrix.planes]],
            }
        )


def _fill_shards(
    encoding: Encoding, shard_tokens: int, batches: Batches
) -> Iterator[list[tuple]]:
    documents, n_tokens = [], 0
    for batch in slice_batches(batches, "text"):
        token_ids, offsets = encoding.encode(batch["text"])
        for doc_id, start, end in zip(
            batch["doc_id"].to_pylist(), offsets, offsets[1:]
        ):
            documents.append((doc_id, token_ids[start:end]))
            n_tokens += end - start
            if n_tokens >= shard_tokens:
                yield documents
                documents, n_tokens = [], 0
    if documents:
        yield documents


def _manifest(shards: DataFrame) -> DataFrame:
    """Build the manifest of shard files and their token ranges.

    Running totals are computed in two levels, so the global window holds one row per partition.
    """
    n_tokens = col("n_tokens")
    partitions = shards.groupBy("part").agg(F.sum(n_tokens).alias("n_tokens"))
    partitions = partitions.select(
        "part",
        (F.sum(n_tokens).over(Window.orderBy("part")) - n_tokens).alias("before"),
    )
    local_offset = (
        F.sum(n_tokens).over(Window.partitionBy("part").orderBy("shard")) - n_tokens
    )
    manifest = shards.withColumn("file", col("_metadata.file_name"))
    manifest = manifest.join(broadcast(partitions), "part").withColumn(
        "start", col("before") + local_offset
    )
    return manifest.select(
        *_SHARD_KEY, "file", "start", (col("start") + n_tokens).alias("end")
    )
