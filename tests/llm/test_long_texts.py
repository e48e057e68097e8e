"""Test that processing long texts in windows bounds memory usage without changing results."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from climatally.llm.arrays import element_row_indices
from climatally.llm.language_id import NgramHasher
from climatally.llm.tokenizer import Encoding
from climatally.llm.wavelet import WaveletMatrix
from climatally.llm.word_grams import NGramIndex, NGramSpec
from tests.llm.corpora import EDGE_CASE_TEXTS, reference_token_ids, generate_prose

TEXTS = [
    *EDGE_CASE_TEXTS[1:],
    generate_prose(300, 1),
    "",
    "".join(random.Random(1).choices("ab  .\n'é", k=900)),
]


def measure_peak_memory_mb(func):
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("window", [1, 7, 100])
def test_token_ids_are_independent_of_window_size(monkeypatch, window):
    monkeypatch.setattr("climatally.llm.tokenizer._WINDOW_BYTES", window)
    ids, offsets = Encoding.default().encode(pa.array(TEXTS))
    actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
    assert actual == reference_token_ids(TEXTS, Encoding.default())


@pytest.mark.parametrize("window", [1, 7, 100])
def test_character_ngrams_are_independent_of_window_size(monkeypatch, window):
    def collect_ngrams():
        windows = NgramHasher().of(pa.array(TEXTS))
        row_hash_pairs = (
            zip(element_row_indices(np.diff(offsets)), hashes)
            for hashes, offsets in windows
        )
        return sorted(pair for pairs in row_hash_pairs for pair in pairs)

    expected = collect_ngrams()
    monkeypatch.setattr("climatally.llm.language_id._WINDOW", window)
    assert collect_ngrams() == expected


@pytest.mark.parametrize("window", [1, 7, 100])
@pytest.mark.parametrize("grams", [NGramSpec(), NGramSpec(1, 0), NGramSpec(5, 1)])
def test_word_ngrams_are_independent_of_window_size(monkeypatch, window, grams):
    texts = pa.array(["not read", *TEXTS, "Ⱥ、b、c、" * 40])[1:]

    def collect_ngrams():
        return sorted(
            pair
            for hashes, row_indices in grams.of(texts)
            for pair in zip(row_indices, hashes)
        )

    expected = collect_ngrams()
    index = NGramIndex(grams, np.unique([ngram for _, ngram in expected])[::2])
    expected_features = [part.tolist() for part in index.find(texts)]
    monkeypatch.setattr("climatally.llm.word_grams._WINDOW_BYTES", window)
    assert collect_ngrams() == expected
    assert [part.tolist() for part in index.find(texts)] == expected_features


def test_peak_memory_is_bounded_for_twenty_million_characters():
    text = pa.array([(generate_prose(20_000, "long") * 200)[:20_000_000]])
    assert (
        measure_peak_memory_mb(
            lambda: WaveletMatrix.of(Encoding.default().encode(text)[0])
        )
        < 200
    )
    assert measure_peak_memory_mb(lambda: sum(1 for _ in NgramHasher().of(text))) < 100
    vocab_index = NGramIndex(NGramSpec(), np.unique(next(NGramSpec().of(text))[0]))
    assert measure_peak_memory_mb(lambda: vocab_index.find(text)) < 100
