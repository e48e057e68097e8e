"""Tests for the word-level encoder, wavelet matrix and token shards against plain lists of IDs."""

import os
import random
import zlib
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from climatally.llm.corpus import read_corpus_table
from climatally.llm.jobs import build_token_shard_index
from climatally.llm.token_shards import TokenShards, write_token_shards
from climatally.llm.tokenizer import Encoding
from climatally.llm.wavelet import WaveletMatrix
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    pack_token_ids,
    documents,
    reference_token_ids,
    generate_prose,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"    \n\n\t\r\x0b\x1c\x85  　aqsZé日😀19.,'~<|-",
    *("'s", "'ll", "the", "<|endoftext|>", "q~"),
]


@pytest.mark.parametrize(
    "vocabulary, specials_as_text",
    [
        ("byte_bpe_50k.json", False),
        ("byte_bpe_50k.json", True),
        ("word_bpe_49k.json", False),
    ],
)
def test_encoder_matches_reference_tokenizer(vocabulary, specials_as_text):
    encoding = Encoding(
        os.path.join(os.environ["TOKENIZER_DIR"], vocabulary), 7, specials_as_text
    )
    rng = random.Random(1)
    similar_texts = [char * length for char in "\0a-" for length in (23, 24, 25, 30)]
    batches = [[""], ["", " ", ""], *[[*EDGE_CASE_TEXTS[1:], *similar_texts]] * 2]
    for _ in range(10):
        batches.append(["".join(rng.choices(FRAGMENTS, k=n % 25)) for n in range(1000)])
    for texts in batches:
        ids, offsets = encoding.encode(pa.array(["skipped", *texts])[1:])
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(texts, encoding)


@pytest.mark.parametrize(
    "length, alphabet",
    [(0, 1), (1, 1), (512, 2), (513, 300), (70_000, 50_257), (999, 2**20)],
)
def test_wavelet_matrix_queries_match_list_operations(length, alphabet):
    rng = np.random.default_rng(length)
    values = rng.integers(alphabet, size=length, dtype=np.uint32)
    matrix = WaveletMatrix.of(values)
    assert matrix.values().tolist() == values.tolist()
    for position in [*range(0, length, length // 20 + 1), *range(length)[-1:]]:
        value = int(values[position])
        occurrences = np.flatnonzero(values == value).tolist()
        assert matrix.access(position) == value
        assert matrix.rank(value, position) == occurrences.index(position)
        assert matrix.select(value, occurrences.index(position)) == position
        assert matrix.occurrences(value).tolist() == occurrences
    for start, end in [
        (0, 1),
        (3, 40),
        (-5, length + 5),
        (length, length + 1),
        (9, 2),
        (-9, -2),
    ]:
        assert (
            matrix.between(start, end).tolist()
            == values[max(start, 0) : max(end, 0)].tolist()
        )
    assert matrix.rank(alphabet, length) == matrix.rank(-1, length) == 0
    with pytest.raises(IndexError):
        matrix.access(length)
    with pytest.raises(IndexError):
        matrix.select(alphabet, 0)


def test_shards_preserve_corpus_order_and_support_search(spark, out):
    encoding = replace(Encoding.default(), end_id=70_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(40, n) for n in range(30)),
        generate_prose(250_000, "long"),
        "no id",
    ]
    rows = [*enumerate(texts[:-1], -3), (None, texts[-1])]
    rows.insert(12, rows[12])
    docs_df = with_conflicting_columns(
        documents(spark, random.Random(1).sample(rows, len(rows)))
    )
    write_token_shards(docs_df, encoding, out, shard_tokens=300)
    assert len(list(Path(out, "shards").glob("*.zstd.parquet"))) > 5

    corpus, expected = [], []
    for (doc_id, _), ids in zip(
        rows, reference_token_ids([text for _, text in rows], encoding)
    ):
        expected.append((doc_id, len(corpus), len(ids), pack_token_ids(ids)))
        corpus += [(len(corpus) + n, doc_id, n, token) for n, token in enumerate(ids)]
    shards = TokenShards(spark, out)
    assert_same_rows(shards.documents(), expected)
    assert_same_rows(shards.tokens_between(250, 900), corpus[250:900])
    assert_same_rows(
        shards.occurrences(13),
        [token_row[:3] for token_row in corpus if token_row[3] == 13],
    )
    assert_same_rows(
        shards.counts([70_000, 60_000]), [(70_000, len(rows)), (60_000, 0)]
    )


def test_token_range_query_reads_only_overlapping_shards(spark, out):
    texts = [generate_prose(40, n) for n in range(12)]
    shards = write_token_shards(
        documents(spark, [*enumerate(texts)]), Encoding.default(), out, 1
    )
    ids = reference_token_ids(texts, Encoding.default())
    boundary = sum(map(len, ids[:5]))
    range_df = shards.tokens_between(boundary - 1, boundary + 1)
    assert sum("/shards/" in file for file in range_df.inputFiles()) == 2
    assert_same_rows(
        range_df, [(boundary - 1, 4, len(ids[4]) - 1, 2), (boundary, 5, 0, ids[5][0])]
    )
    assert shards.tokens_between(10**9, 10**10).collect() == []


def test_empty_table_produces_empty_corpus(spark):
    assert (
        write_token_shards(documents(spark, []), Encoding.default())
        .documents()
        .collect()
        == []
    )


def test_shard_index_job_matches_reference_tokenizer(spark, sample):
    rows = read_corpus_table(spark, sample, "documents").orderBy("doc_id").collect()
    expected, start = [], 0
    for row, ids in zip(
        rows, reference_token_ids([row.text for row in rows], Encoding.default())
    ):
        expected.append((row.doc_id, start, len(ids), zlib.crc32(pack_token_ids(ids))))
        start += len(ids)
    assert_same_rows(build_token_shard_index(spark, sample), expected)
