"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. Its
result is written to the shared directory as Parquet and read back, so executor loss never forces a
completed stage to be recomputed. All stages except the last return rows of `docs` unchanged.

Edge cases are handled as documented by each operator: texts without words are dropped in the first
stage, duplicate rows in the second, and empty input produces an empty result. No stage truncates
long texts. A null id, language or source is treated as an ordinary value. Extra columns may have
any name and pass through unchanged until the packing stage, which drops them.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from climatally.llm.corpus import read_corpus_table
from climatally.llm.exact_dedup import drop_exact_duplicates
from climatally.llm.jaccard_join import drop_near_duplicates
from climatally.llm.jobs import STANDARD_RECIPE, train_quality_classifier
from climatally.llm.mixing import mix_sources
from climatally.llm.packing import split_into_pieces, pack_pieces
from climatally.llm.quality_classifier import filter_by_quality
from climatally.llm.shingles import SimilarityConfig
from climatally.llm.tokenizer import Encoding
from climatally.sources.scratch import scratch_tables, store_with_cleanup


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the documents marked as trusted in `labels`."""
    return filter_by_quality(
        docs, train_quality_classifier(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% Jaccard threshold on 5-word shingles), keeping the smallest id."""
    return drop_near_duplicates(docs, SimilarityConfig(width=5, percent=80))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target. Repeated documents keep their ids."""
    return mix_sources(docs, STANDARD_RECIPE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return a row per piece with its token ids and position in a sequence of up to 1024 tokens."""
    pieces = split_into_pieces(docs, Encoding.default())
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", keep_one_exact_copy),
    ("ngram_jaccard_join", keep_one_near_copy),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Only the final output is retained."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (_, last_stage) = STAGES
    with scratch_tables(spark) as store:
        for _, stage in upstream_stages:
            docs = store_with_cleanup(spark, partial(stage, spark, docs, sf_dir), store)
        return store_with_cleanup(spark, partial(last_stage, spark, docs, sf_dir))
