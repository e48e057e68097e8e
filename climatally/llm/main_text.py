"""Main text extraction from web pages with a recurrent block labeller.

A page is parsed into a sequence of text leaves. Each leaf is encoded as a vector of its tag path
and hashed words, and a bidirectional LSTM labels the leaves using the whole page as context
(Leonhardt et al., "Boilerplate Removal using a Neural Sequence Labeling Model", 2020). A block is
kept if most of its text is labelled as article content.

No manual labels are needed. The labeller trains on a bounded sample of pages whose markup clearly
identifies the article, and on synthetic pages that reuse their words in other layouts with possibly
misleading names. Markup is randomly masked during training, so the model also learns to identify
an article from its structure and context.

Edge cases: null or empty HTML returns an empty string, and malformed markup is parsed as in a
browser. Long or deeply nested pages are not truncated. A block with a tied vote is kept. Every
input row produces one output row, including duplicates and rows with a null id or url. Empty input
returns no rows. Other columns are ignored.
"""

import json
from dataclasses import dataclass
from itertools import chain, compress, starmap
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from climatally.llm.arrays import lengths_to_offsets, element_row_indices, row_sums
from climatally.llm.bilstm import BiLSTM
from climatally.llm.corpus import id_column, text_column, downsample, uniform_draw
from climatally.llm.html_leaves import (
    ARTICLE_BITS,
    BOILERPLATE_BITS,
    HEADLINE_BITS,
    NAME_BITS,
    PATH_WIDTH,
    STEP_BITS,
    Leaf,
    Level,
    extract_block_texts,
    parse_leaves,
    step_mask,
)
from climatally.llm.learning import Adam
from climatally.llm.page_layouts import PageComposer
from climatally.llm.tasks import Batches, map_batches, slice_batches
from climatally.llm.words import Words

_WORD_BUCKETS = 64
_LENGTH_BIN_EDGES = np.array([2, 4, 8, 16, 32, 64])
_TREE_DISTANCE_BIN_EDGES = np.array([1, 2, 3])

_HEADER_BITS = step_mask("header", ".header")
_ARTICLE_KINDS = np.array(
    [step_mask("article", ".article"), step_mask("main", ".main")]
)
_LANDMARK_BITS = step_mask(
    "article", "main", "nav", "header", "footer", "aside", "dialog"
)
# Path bits to mask out of a page during training, and the probability of each mask.
_PATH_MASK_PROBABILITIES = {
    0: 0.6,
    ARTICLE_BITS: 0.1,
    _LANDMARK_BITS: 0.05,
    NAME_BITS: 0.05,
    NAME_BITS | _LANDMARK_BITS: 0.2,
}

# The leaves of a page, and whether each belongs to its article.
LabelledPage = tuple[list[Leaf], list[bool]]


@dataclass(frozen=True)
class LabellerTrainingConfig:
    """Training settings. At most `sample_pages` real pages are sampled, regardless of their size.

    Each page is labelled in full, but only the `sample_leaves` leaves closest to the article and
    page boundaries are collected, each truncated to `sample_characters`. A real page has
    `real_weight` times the weight of a synthetic one.
    """

    sample_pages: int = 200
    sample_leaves: int = 300
    sample_characters: int = 1500
    real_weight: int = 2
    composed_pages: int = 2500
    width: int = 32
    epochs: int = 10
    batch_pages: int = 24
    rate: float = 0.02
    seed: int = 0


def fit_block_labeller(
    pages: DataFrame, config: LabellerTrainingConfig = LabellerTrainingConfig()
) -> BiLSTM:
    """Train the labeller deterministically on a bounded sample of `pages (page_id, html)`."""

    def label_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "html"):
            labelled = (
                label_from_markup(html, config) for html in batch["html"].to_pylist()
            )
            yield pa.record_batch(
                {"draw": batch["draw"], "page": list(map(json.dumps, labelled))}
            )

    sample_key = uniform_draw(config.seed, id_column("page_id"))
    keyed_df = pages.select(sample_key.alias("draw"), text_column("html"))
    sample_df = map_batches(
        downsample(keyed_df, config.sample_pages),
        label_batches,
        "draw double, page string",
    )
    rows = sample_df.orderBy("draw", "page").limit(config.sample_pages).collect()
    parsed = (json.loads(row.page) for row in rows)
    real_pages = [(list(starmap(Leaf, leaves)), labels) for leaves, labels in parsed]
    return train_labeller(real_pages, config)


def extract_main_text(pages: DataFrame, labeller: BiLSTM) -> DataFrame:
    """Return page_id, url and text, with the article's blocks in page order, one per line."""

    def extract_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "html"):
            texts = pa.array(
                extract_main_text_batch(batch["html"].to_pylist(), labeller),
                pa.string(),
            )
            yield batch.drop_columns("html").append_column("text", texts)

    input_df = pages.select(
        id_column("page_id"), col("url").cast("string"), text_column("html")
    )
    return map_batches(
        input_df, extract_batches, "page_id long, url string, text string"
    )


def extract_main_text_batch(htmls: list[str], labeller: BiLSTM) -> list[str]:
    """Extract the main text of each page in a batch."""
    pages = [parse_leaves(html) for html in htmls]
    leaves = list(chain.from_iterable(pages))
    if not leaves:
        return [""] * len(pages)
    lengths = np.array([len(page) for page in pages])
    features = np.hstack(
        [_path_features(_paths(leaves), lengths), _text_features(leaves)]
    )
    probabilities = labeller.probabilities(features, lengths)
    votes = (probabilities - 0.5) * [len(leaf.text) for leaf in leaves]
    block_offsets = np.flatnonzero([*(leaf.opens_block for leaf in leaves), True])
    keep_mask = iter(row_sums(votes, block_offsets, np.float64) >= 0)
    return ["\n".join(compress(extract_block_texts(page), keep_mask)) for page in pages]


def train_labeller(
    real_pages: list[LabelledPage],
    config: LabellerTrainingConfig = LabellerTrainingConfig(),
) -> BiLSTM:
    """Train on the given pages and on synthetic pages generated from their words."""
    words = [
        word
        for leaves, _ in real_pages
        for leaf in leaves
        for word in leaf.text.split()
    ]
    composer = PageComposer(words, Random(config.seed))
    synthetic_pages = (composer.labelled_page() for _ in range(config.composed_pages))
    candidates = chain(real_pages * config.real_weight, synthetic_pages)
    pages = [(leaves, labels) for leaves, labels in candidates if labels]
    # Batch pages of similar length together to reduce the number of LSTM steps.
    pages.sort(key=lambda page: len(page[0]))
    batch_size = config.batch_pages
    batches = [
        _TrainingBatch(pages[start : start + batch_size])
        for start in range(0, len(pages), batch_size)
    ]
    rng = np.random.default_rng(config.seed)
    labeller = BiLSTM(batches[0].features(rng).shape[1], config.width, rng)
    optimiser = Adam(labeller.weights, decay=0.02)
    batch_order = np.concatenate(
        [rng.permutation(len(batches)) for _ in range(config.epochs)]
    )
    for step, batch_index in enumerate(batch_order):
        batch = batches[batch_index]
        gradients = labeller.gradients(batch.features(rng), batch.lengths, batch.labels)
        optimiser.step(gradients, config.rate * (1 - step / len(batch_order)))
    return labeller


def label_from_markup(
    html: str, config: LabellerTrainingConfig = LabellerTrainingConfig()
) -> LabelledPage:
    """Return a bounded sample of a page's leaves, with training labels derived from its markup.

    Names on wrappers and headings are ignored, and within a header only the headline counts as
    article content. Labels are empty if no article remains or a name inside it is ambiguous.
    """
    leaves = parse_leaves(html)
    tags, *names = _paths(leaves).T
    path_bits = (
        tags
        | names[Level.BODY]
        | names[Level.PART]
        | names[Level.WRAPPER] & ARTICLE_BITS
    )
    in_article = (path_bits & ARTICLE_BITS) != 0
    boilerplate_mask = np.where(
        path_bits & HEADLINE_BITS, BOILERPLATE_BITS & ~_HEADER_BITS, BOILERPLATE_BITS
    )
    labels = in_article & ((path_bits & boilerplate_mask) == 0)
    ambiguous_bits = (
        names[Level.BODY] & BOILERPLATE_BITS | path_bits & STEP_BITS[".topic"]
    )
    is_unambiguous = labels.any() and not ambiguous_bits[in_article].any()

    boundaries = np.flatnonzero(np.diff(labels.astype(int), prepend=-1, append=-1))
    run_ids = element_row_indices(np.diff(boundaries))
    positions = np.arange(len(leaves))
    boundary_distance = np.minimum(
        positions - boundaries[run_ids], boundaries[run_ids + 1] - positions
    )
    sample_indices = np.sort(
        np.argsort(boundary_distance, kind="stable")[: config.sample_leaves]
    )
    truncated_leaves = [
        leaves[i]._replace(text=leaves[i].text[-config.sample_characters :])
        for i in sample_indices
    ]
    return truncated_leaves, labels[sample_indices].tolist() if is_unambiguous else []


class _TrainingBatch:
    """A batch of training pages with their labels."""

    def __init__(self, pages: list[LabelledPage]) -> None:
        leaves = [leaf for page, _ in pages for leaf in page]
        self.lengths = np.array([len(page) for page, _ in pages])
        self.labels = np.concatenate([labels for _, labels in pages])
        self._paths = _paths(leaves)
        self._texts = _text_features(leaves)

    def features(self, rng: np.random.Generator) -> np.ndarray:
        """Return leaf features, masking semantic markup as generic containers on random pages."""
        masks = rng.choice(
            list(_PATH_MASK_PROBABILITIES),
            len(self.lengths),
            p=list(_PATH_MASK_PROBABILITIES.values()),
        )
        masked_bits = self._paths & np.repeat(masks, self.lengths)[:, None]
        paths = self._paths & ~masked_bits | np.where(
            masked_bits & _LANDMARK_BITS, STEP_BITS["box"], 0
        )
        return np.hstack([_path_features(paths, self.lengths), self._texts])


def _paths(leaves: list[Leaf]) -> np.ndarray:
    """Return one row per leaf: its path bits excluding names, then its name bits by level."""
    rows = [(leaf.path & ~NAME_BITS, *leaf.names) for leaf in leaves]
    return np.array(rows, np.int64).reshape(len(leaves), 1 + len(Level))


def _path_features(paths: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Encode each leaf's path bits and the article landmarks found only elsewhere on its page."""
    bit_positions = np.arange(PATH_WIDTH)
    is_name = (NAME_BITS >> bit_positions & 1).astype(bool)
    tags = paths[:, :1] >> bit_positions[~is_name]
    names = paths[:, 1:, None] >> bit_positions[is_name]
    in_landmark = (
        (paths[:, 0] | paths[:, 1 + Level.WRAPPER])[:, None] & _ARTICLE_KINDS
    ) != 0
    page_has_landmark = np.repeat(
        row_sums(in_landmark, lengths_to_offsets(lengths)) > 0, lengths, axis=0
    )
    columns = [tags, names.reshape(len(paths), -1), page_has_landmark & ~in_landmark]
    return (np.hstack(columns) & 1).astype(np.float32)


def _text_features(leaves: list[Leaf]) -> np.ndarray:
    """Encode hashed word frequencies, length, end punctuation and distance to the previous leaf."""
    texts, _, opens_block, levels_up, levels_down, _ = zip(*leaves)
    lowercased = pc.ascii_lower(pa.array(texts, pa.large_string()))
    words = Words.of(lowercased)
    flat_indices = element_row_indices(words.counts) * _WORD_BUCKETS + (
        words.hashes() % _WORD_BUCKETS
    ).astype(np.int64)
    counts = np.bincount(flat_indices, minlength=len(leaves) * _WORD_BUCKETS).reshape(
        len(leaves), -1
    )
    columns = [
        counts / (words.counts[:, None] + 1),
        words.counts[:, None] >= _LENGTH_BIN_EDGES,
        pc.match_substring_regex(lowercased, r"[.!?]\s*$").to_numpy(
            zero_copy_only=False
        ),
        opens_block,
        np.array(levels_up)[:, None] >= _TREE_DISTANCE_BIN_EDGES,
        np.array(levels_down)[:, None] >= _TREE_DISTANCE_BIN_EDGES,
    ]
    return np.column_stack(columns).astype(np.float32)
