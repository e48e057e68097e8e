"""Test the corpus pipeline stage by stage with injected rows, and end to end on empty input."""

from collections import Counter

import corpus_pipeline
from climatally.llm.corpus import read_corpus_table
from climatally.llm.tokenizer import Encoding
from climatally.sources.scratch import stored
from tests.building import make_df
from tests.llm.corpora import (
    pack_token_ids,
    documents,
    reference_token_ids,
    with_conflicting_columns,
    write_tables,
)


def make_long_text(trusted_docs):
    """Concatenate the distinct lines of 40 trusted documents into a text about 40x the usual length."""
    lines = (
        line
        for row in trusted_docs.orderBy("doc_id").take(40)
        for line in row.text.split("\n")
    )
    return "\n".join(dict.fromkeys(lines))


def test_each_stage_transforms_previous_stage_output(spark, sample):
    docs = read_corpus_table(spark, sample, "documents")
    trusted_docs = docs.join(
        read_corpus_table(spark, sample, "labels").filter("quality = 1"), "doc_id"
    )
    text = trusted_docs.filter("length(text) > 5000").orderBy("doc_id").first().text
    text = " ".join(reversed(text.split(" ")))
    injected_texts = {
        -1: None,
        -2: "$$$ buy " * 99,
        -3: text,
        -4: text,
        -5: f"{text} The end.",
    }
    injected_texts[-6] = make_long_text(trusted_docs)
    injected_docs = documents(spark, [*injected_texts.items(), (-3, text)])
    docs = with_conflicting_columns(
        docs.unionByName(injected_docs, allowMissingColumns=True)
    )

    outputs, input_dtypes = [], docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stored(stage(spark, docs, sample))
        outputs.append(docs.collect())
    filtered, exact_deduped, near_deduped, mixed, pieces = outputs

    remaining_ids = [
        sorted(row.doc_id for row in rows if row.doc_id < 0) for rows in outputs[:3]
    ]
    assert remaining_ids == [[-6, -5, -4, -3, -3], [-6, -5, -3], [-6, -5]]
    assert sorted(row.text for row in exact_deduped) == sorted(
        {row.text for row in filtered}
    )
    assert set(mixed) <= set(near_deduped) and max(Counter(mixed).values()) == 2

    tokens_by_row = dict(
        zip(mixed, reference_token_ids([row.text for row in mixed], Encoding.default()))
    )
    tokens_by_doc_id = {row.doc_id: tokens_by_row[row] for row in mixed}
    assert sum(piece.length for piece in pieces) == sum(
        len(tokens_by_row[row]) for row in mixed
    )
    for piece in pieces:
        assert piece.ids == pack_token_ids(
            tokens_by_doc_id[piece.doc_id][piece.start : piece.start + piece.length]
        )


def test_handles_empty_corpus_and_cleans_up_intermediate_tables(
    spark, tmp_path, own_shared_folder
):
    labels = make_df(spark, "doc_id long, quality int", [])
    input_dir = write_tables(tmp_path, documents=documents(spark, []), labels=labels)
    assert corpus_pipeline.run(spark, input_dir).collect() == []
    assert len(list(own_shared_folder.rglob("_SUCCESS"))) == 1
