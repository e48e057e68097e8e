"""Jobs that run each corpus operator on a directory of tables and report one row per input.

The directory contains `documents (doc_id, text, lang, source)`, `labels (doc_id, quality, toxic)`,
`pages (page_id, url, html)` and `embeddings (vec_id, embedding)`, each as `<table>.parquet`. A job
reads only the tables that it needs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    get,
    length,
    lit,
    lower,
    posexplode,
)

from climatally.llm.collocations import mine_collocations
from climatally.llm.corpus import held_out, id_column, read_corpus_table
from climatally.llm.exact_dedup import Deduplicator
from climatally.llm.jaccard_join import link_documents
from climatally.llm.language_id import fit_language_model, identify_languages
from climatally.llm.main_text import extract_main_text, fit_block_labeller
from climatally.llm.mixing import Recipe, cycling_weights, plan_mix
from climatally.llm.packing import split_into_pieces, pack_pieces
from climatally.llm.quality_classifier import (
    MIN_QUALITY_SCORE,
    QualityModel,
    fit_quality_model,
    score_quality,
)
from climatally.llm.quality_rules import apply_quality_rules
from climatally.llm.shingles import SimilarityConfig
from climatally.llm.token_shards import write_token_shards
from climatally.llm.tokenizer import Encoding
from climatally.llm.toxicity import (
    TOXICITY_THRESHOLD,
    fit_toxicity_model,
    score_toxicity,
)
from climatally.llm.warc import read_archives, write_archives
from climatally.llm.whitening import (
    exact_squared_deviation,
    fit_whitening,
    identity_error,
    quantize_vector,
    whiten,
)
from climatally.operators.membership import semi_join, lookup_join
from climatally.sources.scratch import scratch_tables, stored, store_with_cleanup

STANDARD_RECIPE = Recipe(cycling_weights([5, 2, 1]), budget=1.5, most_repeats=2)


def evaluate_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality rule metrics and whether it passes the rules."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated_df = apply_quality_rules(read_corpus_table(spark, data_dir, "documents"))
    return evaluated_df.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        array_join("outlying", ",").alias("outlying"),
    )


def compute_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard recipe samples per document, including repeats."""
    plan_df = plan_mix(read_corpus_table(spark, data_dir, "documents"), STANDARD_RECIPE)
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "rate"
    )


def find_near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component (85% Jaccard on four-word shingles)."""
    docs = read_corpus_table(spark, data_dir, "documents")
    components_df = link_documents(docs, SimilarityConfig(width=4, percent=85))
    return components_df.select("doc_id", "n_shingles", "component_id")


def find_exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the id of the retained document."""
    dedup_df = Deduplicator(spark, f"{data_dir}/documents.parquet").ingest().verdicts()
    digest = lower(F.hex("digest")).alias("text_sha256")
    return dedup_df.select("doc_id", "keep_id", "group_size", "kept", digest)


def build_token_shard_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the documents as token shards, then read back each document's offset and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    shard_docs = write_token_shards(docs, Encoding.default(), out_dir).documents()
    return shard_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def compute_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it was held out of training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored_df = score_quality(
        docs,
        train_quality_classifier(docs, read_corpus_table(spark, data_dir, "labels")),
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scored_df.select("doc_id", held_out().alias("held_out"), "score", predicted)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences and return each piece's position and checksum."""
    pieces = split_into_pieces(
        read_corpus_table(spark, data_dir, "documents"), Encoding.default()
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out of training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(~held_out()))
    )
    return predictions_df.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives, then read back each page's record metadata."""
    archives = write_archives(read_corpus_table(spark, data_dir, "pages"), out_dir)
    output_cols = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "status",
    ]
    return store_with_cleanup(
        spark, lambda: read_archives(spark, archives).select(output_cols)
    )


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    pages = read_corpus_table(spark, data_dir, "pages")
    texts_df = extract_main_text(pages, fit_block_labeller(pages))
    return texts_df.withColumn("n_chars", length("text").cast("long"))


def compute_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it is in the 25% holdout set."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = held_out(folds=4, fold=2)
    valid_labels = read_corpus_table(spark, data_dir, "labels").filter(
        col("toxic").isin(0, 1)
    )
    train_labels = stored(
        valid_labels.filter(~is_held_out)
        .groupBy(id_column())
        .agg(F.max("toxic").alias("toxic"))
    )
    model = fit_toxicity_model(
        lookup_join(docs.select(id_column(), "text"), train_labels, ["doc_id"])
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored_df = score_toxicity(docs, model)
    return scored_df.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def compute_whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each embedding to steps of 1/1024 and return its top eight whitened components.

    Each row also has the vector count (`n`), the vector's exact squared deviation from the mean
    (`deviation`), the component's explained variance ratio (`explained`) and the overall
    `identity_error`. With a few million vectors, `deviation` overflows a long and becomes null.
    `wide_deviation` holds the same value as a 38-digit decimal.
    """
    vectors_df = read_corpus_table(spark, data_dir, "embeddings").select(
        id_column("vec_id"),
        quantize_vector("embedding", steps=1024, offset=100_000).alias("embedding"),
    )
    with scratch_tables(spark) as store:
        vectors_df = store(vectors_df)
        model = fit_whitening(vectors_df, n_components=8)
        whitened_df = whiten(vectors_df, model)
        deviation = exact_squared_deviation(whitened_df, model).alias("wide_deviation")
        whitened_df = stored(whitened_df.select("vec_id", deviation, "whitened"))
    return whitened_df.select(
        "vec_id", "wide_deviation", posexplode("whitened")
    ).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(model.count).cast("long").alias("n"),
        col("wide_deviation").try_cast("long").alias("deviation"),
        col("col").alias("whitened"),
        get(lit(model.explained), "pos").alias("explained"),
        lit(identity_error(whitened_df)).alias("identity_error"),
        "wide_deviation",
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language by association strength."""
    return mine_collocations(read_corpus_table(spark, data_dir, "documents"), top=2000)


def train_quality_classifier(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the classifier, excluding the 20% holdout set. Only quality 1 labels are trusted."""
    train_df = docs.select(id_column(), "text").filter(~held_out())
    positive_ids = labels.filter((col("quality") == 1) & ~held_out()).select(
        id_column()
    )
    return fit_quality_model(semi_join(train_df, positive_ids, ["doc_id"]), train_df)
