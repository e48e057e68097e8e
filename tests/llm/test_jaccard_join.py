"""Test the Jaccard join and its building blocks against brute-force pairwise comparison."""

import random
import string
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest

from climatally.llm.arrays import lengths_to_offsets
from climatally.llm.components import connected_components
from climatally.llm.corpus import read_corpus_table
from climatally.llm.jaccard_join import drop_near_duplicates, link_documents
from climatally.llm.jobs import find_near_duplicate_components
from climatally.llm.set_meetings import SetJoin
from climatally.llm.set_skipping import BlockIndex, TokenSets, find_similar_sets
from climatally.llm.shingles import SimilarityConfig
from climatally.sources.scratch import scratch_tables
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
    split_words,
)

ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_jaccard_clusters(rows, width, percent):
    def extract_shingles(text):
        words = split_words((text or "").translate(ASCII_LOWER_TABLE))
        starts = range(max(len(words) - width + 1, bool(words)))
        return {tuple(words[i : i + width]) for i in starts}

    def is_similar(left, right):
        overlap = len(left & right)
        return overlap and 100 * overlap >= percent * (len(left) + len(right) - overlap)

    sets = [extract_shingles(text) for _, text in rows]
    adjacency = [
        {n for n, right in enumerate(sets) if is_similar(left, right)} for left in sets
    ]
    for node, (doc_id, _) in enumerate(rows):
        visited, frontier = set(), {node}
        while frontier:
            visited |= frontier
            frontier = set().union(*(adjacency[n] for n in frontier)) - visited
        component_id = min(
            (rows[n][0] for n in visited if rows[n][0] is not None), default=None
        )
        yield doc_id, len(sets[node]), component_id, len(adjacency[node] - {node})


def apply_random_edit(words, rng):
    pos = rng.randrange(len(words) + 1)
    inserted = [f"e{rng.randrange(30)}" for _ in range(rng.randrange(3))]
    return words[:pos] + inserted + words[pos + rng.randrange(3) :]


def generate_near_duplicate_corpus(seed):
    """Generate clusters and chains of edited texts, texts with shared passages, and edge cases."""
    rng = random.Random(seed)
    texts = [*EDGE_CASE_TEXTS, "One", "ONE ", "É", "é", "a b", "a  B"]
    for size in (3, 12, 30, 60, 100):
        base = edited = split_words(generate_prose(size, size))
        for _ in range(20):
            edited = apply_random_edit(edited, rng)
            texts += [" ".join(edited), " ".join(apply_random_edit(base, rng))]
    passages = [generate_prose(25, f"passage {n}") for n in range(4)]
    texts += [
        " ".join([*rng.sample(passages, 2), generate_prose(n % 5, n)])
        for n in range(50)
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -5))
    return (
        rows
        + rows[:10]
        + [(None, texts[20]), (None, "alone"), (7, generate_prose(20, "same id"))]
    )


def make_token_sets(sets, shared_tokens):
    token_lists = [sorted(token_set & shared_tokens) for token_set in sets]
    tokens = np.array(
        [token for token_list in token_lists for token in token_list], np.int64
    )
    return TokenSets(
        tokens,
        lengths_to_offsets([*map(len, token_lists)]),
        np.array([*map(len, sets)]),
    )


@pytest.mark.parametrize("percent", [30, 50, 80, 85, 100])
def test_skipping_finds_all_similar_pairs(percent):
    rng = random.Random(percent)
    for _ in range(60):
        bases = [set(rng.sample(range(80), rng.randint(1, 40))) for _ in range(3)]
        flips = (set(rng.sample(range(200), rng.randrange(5))) for _ in range(36))
        sets = [(bases[n // 6 % 3] ^ flip) or {0} for n, flip in enumerate(flips)]
        probes, indexed = sets[:18], sets[18:]
        shared = set().union(*probes) & set().union(*indexed)
        matches = find_similar_sets(
            make_token_sets(probes, shared),
            make_token_sets(indexed, shared),
            Fraction(percent, 100),
        )
        assert [indices.tolist() for _, indices in matches] == [
            [
                n
                for n, s in enumerate(indexed)
                if 100 * len(r & s) >= percent * len(r | s)
            ]
            for r in probes
        ]


def test_similar_sets_share_a_single_probe(monkeypatch):
    probes = []
    original_candidates = BlockIndex.candidates
    monkeypatch.setattr(
        BlockIndex,
        "candidates",
        lambda *args: probes.append(args) or original_candidates(*args),
    )
    sets = make_token_sets([set(range(50)) - {n} for n in range(20)], set(range(50)))
    assert all(
        len(matches) == 20
        for _, matches in find_similar_sets(sets, sets, Fraction(4, 5))
    )
    assert len(probes) == 1


def test_block_scan_stops_when_position_filter_fails():
    early = set(range(10, 20))
    late = set(range(5, 15))
    index = BlockIndex(make_token_sets([late, early], set(range(20))), 20)
    assert index.candidates(np.arange(10, 20), 10, 0.8).tolist() == [1]


def test_connected_components_of_long_chain_and_star(spark):
    chain = random.Random(1).sample(range(60), 60)
    pairs = [*zip(chain, chain[1:]), *((200, leaf) for leaf in range(100, 130))]
    edges = make_df(
        spark, "node long, parent long", [(max(pair), min(pair)) for pair in pairs]
    )
    with scratch_tables(spark) as store:
        assert_same_rows(
            connected_components(edges, store),
            [(n, 0) for n in range(1, 60)]
            + [(n, 100) for n in [*range(101, 130), 200]],
        )


@pytest.mark.parametrize("width, percent, count_links", [(4, 85, True), (2, 70, False)])
def test_links_and_components_match_brute_force(spark, width, percent, count_links):
    rows = generate_near_duplicate_corpus(width)
    config = SimilarityConfig(width, percent, part_sets=4)
    linked = link_documents(documents(spark, rows), config, count_links)
    expected = [
        row[: 3 + count_links]
        for row in reference_jaccard_clusters(rows, width, percent)
    ]
    assert_same_rows(linked.drop("text_key", "is_first"), expected)


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    comparison_counts = []
    original_meet = SetJoin._meet

    def spy_meet(join, assignments):
        comparison_counts.append(
            assignments.selectExpr("sum(last_met - first_met + 1)").first()[0]
        )
        return original_meet(join, assignments)

    monkeypatch.setattr(SetJoin, "_meet", spy_meet)
    docs = documents(spark, [(n, f"{generate_prose(60, 1)} {n}") for n in range(3000)])
    linked = link_documents(docs, SimilarityConfig(part_sets=30))
    assert_same_rows(linked.groupBy("component_id").count(), [(0, 3000)])
    assert sum(comparison_counts) < 5 * 3000


def test_texts_with_shared_lines_are_only_assigned_to_buckets_with_candidates(
    spark, monkeypatch
):
    rng = random.Random(1)
    lines = [generate_prose(28 + n % 5, f"line {n}") for n in range(40)]
    rows = [(n, "\n".join(rng.sample(lines, 5))) for n in range(700)]
    rows += [(-n, f"{text} and more") for n, text in rows[1:30]]
    buckets = defaultdict(set)
    sets = {}
    original_meet = SetJoin._meet

    def spy_meet(join, assignments):
        sets.update((row.set_id, row) for row in join._sets.collect())
        for row in assignments.collect():
            buckets[row.venue].add(row.set_id)
        return original_meet(join, assignments)

    def are_candidates(left, right):
        suffix_lengths = {
            shingle: len(right.shingles) - i for i, shingle in enumerate(right.shingles)
        }
        overlap_bounds = (
            min(len(left.shingles) - i, suffix_lengths.get(s, 0))
            for i, s in enumerate(left.shingles)
        )
        return 185 * max(overlap_bounds) >= 85 * (left["size"] + right["size"])

    monkeypatch.setattr(SetJoin, "_meet", spy_meet)
    linked = link_documents(documents(spark, rows), SimilarityConfig(4, 85))
    assert_same_rows(
        linked.drop("text_key", "is_first"),
        [r[:3] for r in reference_jaccard_clusters(rows, 4, 85)],
    )
    assert 0 < sum(map(len, buckets.values())) < 4 * len(rows)
    for members in buckets.values():
        for set_id in members:
            assert any(
                are_candidates(sets[set_id], sets[other_id])
                for other_id in members - {set_id}
            )


@pytest.mark.usefixtures("nothing_fits")
def test_deduplication_keeps_one_complete_row_per_cluster(spark):
    long_text = generate_prose(200_000, "long")
    words = [f"w{n}" for n in range(9)]
    threshold_pair = [(2, " ".join(words)), (1, " ".join(words[:8]))]
    expected = [
        threshold_pair[1],
        (3, long_text),
        (5, None),
        (6, ""),
        (7, "said twice"),
        (None, "x"),
    ]
    duplicates = [
        threshold_pair[0],
        (4, f"{long_text} and more"),
        (7, "said twice"),
        (None, "Said twice"),
    ]
    assert_same_rows(
        drop_near_duplicates(
            with_conflicting_columns(documents(spark, expected + duplicates))
        ),
        with_conflicting_columns(documents(spark, expected)),
    )


def test_empty_table_returns_no_rows(spark):
    assert link_documents(documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark, sample):
    rows = (
        read_corpus_table(spark, sample, "documents").select("doc_id", "text").collect()
    )
    expected = [row[:3] for row in reference_jaccard_clusters(rows, 4, 85)]
    assert_same_rows(find_near_duplicate_components(spark, sample), expected)
