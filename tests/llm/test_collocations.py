"""Test collocation mining against brute-force n-gram counts."""

import logging
import random
import re
import string
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from climatally.llm.collocations import (
    MiningConfig,
    dice_score,
    find_frequent_phrases,
    mine_collocations,
)
from climatally.llm.jobs import top_collocations
from climatally.llm.phrase_counts import MATCH_ALL_FILTER, TextSegments
from climatally.llm.statements import load_corpus_query
from tests.building import make_df
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns

ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def count_ngrams(rows):
    counts = Counter()
    for _, text, lang in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").translate(ASCII_LOWER_TABLE)
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for start in range(len(words)):
                for end in range(start, min(start + 4, len(words)) + 1):
                    counts[
                        "und" if lang is None else lang, " ".join(words[start:end])
                    ] += 1
    return counts


def reference_collocations(rows, least_count, top):
    counts, scored = count_ngrams(rows), []
    candidates = {
        key: freq
        for key, freq in counts.items()
        if " " in key[1] and freq >= least_count
    }
    for (lang, phrase), freq in candidates.items():
        superphrase_counts = (
            count
            for (other_lang, other_phrase), count in candidates.items()
            if other_lang == lang
            and other_phrase != phrase
            and f" {phrase} " in f" {other_phrase} "
        )
        if all(100 * count < 80 * freq for count in superphrase_counts):
            split_points = [i for i, char in enumerate(phrase) if char == " "]
            split_counts = [
                (counts[lang, phrase[:i]], counts[lang, phrase[i + 1 :]])
                for i in split_points
            ]
            weakest_split = min(
                split_counts, key=lambda pair: 2_000_000 * freq // sum(pair)
            )
            score = 2_000_000 * freq // sum(weakest_split)
            scored.append((lang, phrase, freq, *weakest_split, counts[lang, ""], score))
    ranks = Counter()
    for lang, *fields in sorted(
        scored, key=lambda row: (-row[-1], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        if ranks[lang] <= top:
            yield lang, ranks[lang], *fields


def generate_small_vocab_corpus(seed):
    """Generate a small-vocabulary corpus with phrases of every length above and below a low count threshold."""
    rng = random.Random(seed)
    words = [
        "a",
        "A",
        "b",
        "c-d",
        "É",
        "é",
        "～",
        "😀",
        "x\xa0y",
        "new york",
        "New York\tTimes Co",
    ]
    separators = [" "] * 30 + ["\t", "  ", *".,;:!?\n\x0b\x0c\r"]
    texts = [
        "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(rng.randrange(60))
        )
        for _ in range(150)
    ]
    rows = [
        (n, text, rng.choice(["en", "en", "", "und", None]))
        for n, text in enumerate(texts)
    ]
    rows += [
        (200, "go go go go go go go go", "en"),
        (None, "～ 😀. 😀 ～. " * 5, "ties"),
    ]
    return rows + [(300, text, "odd") for text in EDGE_CASE_TEXTS] * 5


def test_counts_phrases_across_window_boundaries(monkeypatch):
    monkeypatch.setattr("climatally.llm.phrase_counts._WINDOW", 7)
    rows = [row for row in generate_small_vocab_corpus(1)[:40] if row[2] is not None]
    _, texts, languages = zip(*rows)
    counts = Counter()
    for batch in TextSegments(
        pa.record_batch({"lang": languages, "text": texts})
    ).parcels([MATCH_ALL_FILTER], longest=4, n_buckets=3):
        for record in batch.to_pylist():
            for phrase in record["phrases"].split("\n"):
                counts[record["lang"], phrase] += record["count"]
    assert counts == count_ngrams(rows)


@pytest.mark.parametrize(
    "settings, expansions",
    [
        ({"sample_share": 1.0}, [0]),
        ({"sample_share": 1e-9}, [3]),
        ({"sample_share": 0.4, "lowering": 2.0, "filter_bytes": 40}, [1, 2, 3]),
    ],
    ids=["all proposed", "nothing proposed", "crowded filters"],
)
def test_expansion_finds_phrases_missed_by_sampling(
    spark, caplog, settings, expansions
):
    caplog.set_level(logging.INFO, "climatally.llm.collocations")
    rows = generate_small_vocab_corpus(2)
    assert_same_rows(
        find_frequent_phrases(
            documents(spark, rows), MiningConfig(least_count=5, **settings)
        ),
        [(*key, count) for key, count in count_ngrams(rows).items() if count >= 5],
    )
    assert caplog.text.count("expansion pass") in expansions


@pytest.mark.usefixtures("nothing_fits")
def test_splits_subsumption_and_ranks_match_brute_force(spark):
    rows = [
        *generate_small_vocab_corpus(3),
        (400, "a very long text " * 200_000, "long"),
    ]
    rows += [(401, "p q r. " * 8 + "p q. " * 2 + "q r. " * 3, "edge")]
    docs = with_conflicting_columns(documents(spark, rows))
    expected = list(reference_collocations(rows, least_count=4, top=100))
    assert_same_rows(
        mine_collocations(docs, 100, MiningConfig(least_count=4)), expected
    )
    assert {row[2] for row in expected if row[0] == "edge"} == {"p q r", "q r"}


def test_dice_score_is_exact_beyond_64_bits(spark):
    counts = [(2**62 - 1, 2**62, 2**62), (2**63 - 1,) * 3, (1, 3, 3)]
    scores = make_df(spark, "a long, l long, r long", counts).select(
        dice_score(*map(col, "alr"))
    )
    assert_same_rows(scores, [(999_999,), (1_000_000,), (333_333,)])


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too few words")]])
def test_corpus_without_frequent_phrases_returns_no_rows(spark, rows):
    assert mine_collocations(documents(spark, rows), 10).collect() == []


def test_job_matches_reference_sql(spark, sample):
    query = load_corpus_query("top_collocations")
    assert_matches_sql(top_collocations(spark, sample), query, sample)
