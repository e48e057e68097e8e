"""Exact deduplication as a stateful stream over a folder of Parquet files.

The stream keeps one state entry per SHA-256 digest in RocksDB, on disk and with no TTL. The entry
holds the id of the surviving row and a locator (file and row) of the reference text, the first one
seen with that digest (`witness`). No text is kept in the state. When a digest recurs, both texts
are fetched by their locators and compared byte by byte, so a hash collision never merges different
texts. Only DataFrame functions are used.

Edge cases: a null text equals the empty string, and nothing else is normalised. Among duplicates
the largest doc_id is kept, and a null id ranks lowest. Rows with the same id and text are all
counted, and exactly one is kept. Very long texts are hashed and compared in full. An empty table
returns no rows. Other columns may have any name.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    isnotnull,
    lit,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from climatally.llm.corpus import id_column, deduplicate_by_decisions, wrap_rows
from climatally.operators.joins import join_null_safe, lookup
from climatally.session import temporary_settings
from climatally.sources.files import Folder
from climatally.sources.scratch import Store, scratch_folder, scratch_tables, stored
from climatally.sources.tables import write_table
from climatally.workspace import resolve_output_folder

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # By default, RocksDB preallocates megabytes of disk for every partition, however small.
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.maxMemoryUsageMB": "256",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
    # The stream stops once it has caught up, and must not leave state stores open on the executors.
    f"{_STATE_STORE_PREFIX}.unloadOnCommit": "true",
}
_RECURSIVE_READ_OPTIONS = {"recursiveFileLookup": True}

_LOCATOR_TYPE = "struct<file: long, row: long>"
_SURVIVOR_TYPE = f"struct<doc_id: long, locator: {_LOCATOR_TYPE}>"
# Each micro-batch logs its input rows, which have a locator, and the state entries they updated.
_LOG_SCHEMA = (
    f"digest binary, doc_id long, locator {_LOCATOR_TYPE}, witness {_LOCATOR_TYPE}, keeper {_SURVIVOR_TYPE}, "
    "group_size long"
)
_COLLISIONS_SCHEMA = f"digest binary, locator {_LOCATOR_TYPE}, content binary"


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest as 32 raw bytes."""
    return unhex(sha2(content, 256))


class Deduplicator:
    """Incrementally finds exact duplicates across all documents ingested from `inbox`.

    `inbox` is a Parquet file or a folder of them, with `doc_id` and `text`. Files must not be moved
    or deleted, since locators point into them. `work_dir` holds the checkpoint and the log; a later
    job with the same folder resumes from the checkpoint and reads only new files. The number of
    state partitions is fixed at the session's shuffle partition count on the first run.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        work_dir: str | None = None,
        files_per_batch: int | None = None,
        digest: Callable[[Column], Column] = sha256,
    ) -> None:
        self._spark = spark
        self._inbox = inbox.rstrip("/")
        self._work_dir = resolve_output_folder(spark, work_dir)
        self._options = (
            {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        )
        self._digest = digest
        self._schema = (
            spark.read.parquet(inbox, **_RECURSIVE_READ_OPTIONS)
            .select("doc_id", "text")
            .schema
        )
        self._finished = Folder(spark, f"{self._work_dir}/finished")

    def ingest(self) -> "Deduplicator":
        """Run the stream until all currently available files have been processed."""
        reader = self._spark.readStream.schema(self._schema).options(**self._options)
        input_rows = reader.parquet(
            _escape_glob(self._inbox), **_RECURSIVE_READ_OPTIONS
        ).select(self._digest(_content()).alias("digest"), id_column(), _locator())
        state_entries = input_rows.groupBy("digest").agg(
            first("locator").alias("witness"), *_survivor_aggregates()
        )
        changes = input_rows.unionByName(state_entries, allowMissingColumns=True)
        writer = changes.writeStream.outputMode("update").foreachBatch(self._record)
        writer = writer.option("checkpointLocation", f"{self._work_dir}/state")
        with temporary_settings(self._spark, _ROCKSDB_STATE_CONF):
            query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return self

    def verdicts(self) -> DataFrame:
        """Return doc_id, keep_id, group_size, kept, digest and locator for each ingested row."""
        log = self._read("log", _LOG_SCHEMA)
        collisions = self._read("collisions", _COLLISIONS_SCHEMA)
        input_rows = log.filter(isnotnull("locator")).select(
            "digest", "doc_id", "locator"
        )
        # State values increase monotonically, so the maximum is the latest version.
        groups = _select_duplicate_entries(log).groupBy("digest")
        groups = groups.agg(
            F.max("keeper").alias("keeper"), F.max("group_size").alias("group_size")
        )
        decisions = lookup(input_rows, stored(groups), ["digest"], "left")
        if not collisions.isEmpty():
            decisions = _resolve_hash_collisions(decisions, collisions)
        survivor = coalesce("keeper", struct("doc_id", "locator"))
        return decisions.select(
            "doc_id",
            survivor["doc_id"].alias("keep_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            (survivor["locator"] == col("locator")).alias("kept"),
            "digest",
            "locator",
        )

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        """Log a micro-batch and check for hash collisions. A replay overwrites earlier output."""
        write_table(batch_df, f"{self._work_dir}/log/{batch_id}")
        log = self._spark.read.schema(_LOG_SCHEMA).parquet(
            f"{self._work_dir}/log/{batch_id}"
        )
        with scratch_tables(self._spark) as store:
            write_table(
                self._collisions(log, store), f"{self._work_dir}/collisions/{batch_id}"
            )
        if str(batch_id) not in self._finished.names():
            self._finished.add_text(str(batch_id), "")

    def _collisions(self, log: DataFrame, store: Store) -> DataFrame:
        """Return the batch's rows whose bytes differ from the reference text for their digest."""
        input_rows = log.filter(isnotnull("locator")).select("digest", "locator")
        references = _select_duplicate_entries(log).select("digest", "witness")
        matches = lookup(input_rows, references, ["digest"], "inner")
        matches = matches.filter(col("locator") != col("witness")).select(
            "digest", "locator"
        )
        locators = store(
            matches.withColumn("is_witness", lit(False)).union(
                references.select("*", lit(True))
            )
        )
        texts = store(self._fetch(locators))
        if texts.count() != locators.count():
            raise FileNotFoundError(
                f"a file that the state points to has left {self._inbox}"
            )
        reference_texts = texts.filter("is_witness").select(
            "digest", col("content").alias("original")
        )
        text_pairs = lookup(
            texts.filter(~col("is_witness")), reference_texts, ["digest"], "inner"
        )
        mismatches = text_pairs.filter(col("content") != col("original"))
        return mismatches.select("digest", "locator", "content")

    def _fetch(self, locators: DataFrame) -> DataFrame:
        """Add the `content` at each locator, reading only the referenced files."""
        # Safe to collect: one key per file is smaller than Spark's own listing of the input files.
        file_keys = [
            file_key
            for (file_key,) in locators.select("locator.file").distinct().collect()
        ]
        docs = self._spark.read.schema(self._schema).parquet(
            self._inbox, **_RECURSIVE_READ_OPTIONS
        )
        texts = docs.filter(_file_key().isin(file_keys)).select(
            _locator(), _content().alias("content")
        )
        return lookup(texts, locators, ["locator"], "inner")

    def _read(self, table: str, schema: str) -> DataFrame:
        batch_ids = [name for name in self._finished.names() if name.isdigit()]
        paths = [f"{self._work_dir}/{table}/{batch_id}" for batch_id in batch_ids]
        return self._spark.read.schema(schema).parquet(*paths)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one row of `docs` for each distinct text.

    The stream needs a file source, so the texts are staged in a scratch folder while it runs.
    """
    with scratch_folder(docs.sparkSession) as folder:
        write_table(docs.select(id_column(), "text"), f"{folder}/inbox")
        decisions = (
            Deduplicator(docs.sparkSession, f"{folder}/inbox", folder)
            .ingest()
            .verdicts()
        )
        wrapped_df = wrap_rows(docs, id_column(), sha256(_content()).alias("digest"))
        return deduplicate_by_decisions(wrapped_df, decisions.filter("group_size > 1"))


def _resolve_hash_collisions(decisions: DataFrame, collisions: DataFrame) -> DataFrame:
    """Recompute survivors by full content for digests shared by different texts."""
    digests = collisions.select("digest").distinct()
    colliding_rows = lookup(decisions, digests, ["digest"], "semi").select(
        "digest", "doc_id", "locator"
    )
    # Rows that match their reference text have no logged content, so they form their own group.
    colliding_rows = stored(
        join_null_safe(colliding_rows, collisions.drop("digest"), ["locator"], "left")
    )
    key_cols = ["digest", "content"]
    resolved = lookup(
        colliding_rows,
        stored(colliding_rows.groupBy(*key_cols).agg(*_survivor_aggregates())),
        key_cols,
        "inner",
    )
    return lookup(decisions, digests, ["digest"], "anti").unionByName(
        resolved.drop("content")
    )


def _survivor_aggregates() -> list[Column]:
    return [
        F.max(struct("doc_id", "locator")).alias("keeper"),
        count("*").alias("group_size"),
    ]


def _select_duplicate_entries(log: DataFrame) -> DataFrame:
    return log.filter(col("group_size") > 1)


def _content() -> Column:
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def _file_key() -> Column:
    return xxhash64("_metadata.file_path")


def _locator() -> Column:
    row_index = col("_metadata.row_index")
    return struct(_file_key().alias("file"), row_index.alias("row")).alias("locator")


def _escape_glob(path: str) -> str:
    """Return a glob matching only `path`. A stream can read a single file only through a glob."""
    parent, slash, name = path.rpartition("/")
    return path if re.search(r"[*?\[{,]", name) else f"{parent}{slash}{{{name}}}"
