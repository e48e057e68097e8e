"""Quality rules whose thresholds adapt to each language and source.

Metrics are computed once per text. Each signal and its denominator are then summarised in quantile
sketches per language and source, over the deduplicated texts. A document is rejected if any signal
is an outlier in its group. Small groups fall back to their language, then to the whole corpus, by
merging sketches. The outlier thresholds (fences) come from the sketches rather than manual tuning:

- The centre is the median, and the spread is the distance to the nearer of the 10th and 90th
  percentiles. Both are robust to one-sided outliers, and a clean group loses no rows, unlike with a
  fixed percentile cutoff.
- If nearly all texts have the same value, such as zero symbols, the spread is the smallest possible
  increment of the signal in a text of the group's median length.
- Ratios are noisier in short texts, so below that length the fence widens like a standard error.

Edge cases: a null or empty text has no words, fails the base rules and is excluded from the
sketches. Long texts are not truncated. A null language or source is treated as a distinct value.
Duplicate texts are sketched once and get the same result. A value exactly on a fence passes, as
does any value of a signal with too few observations to compute a fence. Empty input returns no
rows. Extra columns may have any name.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    nullifzero,
    size,
    sqrt,
    struct,
    try_divide,
    when,
)

from climatally.llm.corpus import (
    id_column,
    text_key,
    text_column,
    unwrap_rows,
    wrap_rows,
)
from climatally.llm.quantile_sketch import (
    merge_sketches,
    estimate_quantiles,
    build_sketches,
)
from climatally.llm.tasks import Batches, map_batches, slice_batches
from climatally.llm.words import Words
from climatally.operators.joins import join_null_safe, lookup
from climatally.operators.membership import anti_join
from climatally.sources.scratch import stored

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3

_GROUP_KEY = ["lang", "source"]
_METRICS_SCHEMA = (
    "doc_id long, text_key long, lang string, source string, n_words long, word_chars long, "
    "n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, n_capitals long"
)


@dataclass(frozen=True)
class Signal:
    """A ratio of two counts, checked for high outliers and, if `two_sided`, low ones too.

    A `rare` signal is 0 in most but not all good texts, so it is evaluated only over texts where it
    is non-zero.
    """

    count: str
    per: str
    two_sided: bool = False
    rare: bool = False

    def value(self) -> Column:
        ratio = try_divide(self.count, self.per)
        return nullifzero(ratio) if self.rare else ratio

    def is_outside(self, fence: Column) -> Column:
        """Return whether the signal lies outside a fence from `compute_thresholds`."""
        deviation = self.value() - fence["centre"]
        length_factor = sqrt(greatest(try_divide(fence["length"], self.per), lit(1.0)))
        return (F.abs(deviation) if self.two_sided else deviation) > fence[
            "reach"
        ] * length_factor


SIGNALS = {
    "word_length": Signal("word_chars", "n_words", two_sided=True),
    "symbols": Signal("n_symbols", "n_words"),
    "capitals": Signal("n_capitals", "word_chars"),
    "duplicate_lines": Signal("n_dup_lines", "n_lines", rare=True),
    "repeated_words": Signal("n_repeat_words", "n_words", rare=True),
}


@dataclass(frozen=True)
class QualityRules:
    """Configuration for the two global base rules and the adaptive outlier fences.

    A fence lies `reach` spreads from its centre. A group needs at least `least_group` observations
    of a signal to get its own fence for that signal.
    """

    least_words: int = 50
    most_repeated_percent: int = 50
    reach: float = 8.0
    least_group: int = 30
    signals: Mapping[str, Signal] = field(default_factory=SIGNALS.copy)


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return `doc_id, text_key, lang, source` and the following counts for each full text:

    n_words          tokens separated by ASCII whitespace
    word_chars       code points in those words
    n_symbols        characters matching `SYMBOL_PATTERN`
    n_dup_lines      non-blank lines that duplicate an earlier line
    n_repeat_words   words in a trigram that occurs at least twice
    n_lines          non-blank lines
    n_capitals       upper-case letters
    """
    group_cols = (col(name).cast("string").alias(name) for name in _GROUP_KEY)
    return map_batches(
        docs.select(id_column(), text_key(), *group_cols, text_column()),
        _compute_batch_metrics,
        _METRICS_SCHEMA,
    )


def sketch_signals(
    metrics_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build a value sketch and a length sketch for each language, source and signal.

    The `of` column identifies the sketch. The result can be unioned with those of earlier runs.
    """
    observations = [
        struct(
            lit(name).alias("signal"),
            lit(sketch_type).alias("of"),
            value.alias("figure"),
        )
        for name, signal in rules.signals.items()
        for sketch_type, value in (
            ("value", signal.value()),
            (
                "length",
                when(signal.value().isNotNull(), col(signal.per).cast("double")),
            ),
        )
    ]
    observations_df = (
        metrics_df.drop("doc_id")
        .distinct()
        .select(*_GROUP_KEY, inline(array(observations)))
    )
    return build_sketches(observations_df, [*_GROUP_KEY, "signal", "of"], "figure")


def compute_thresholds(
    sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return one row per language and source with each `<signal>_fence (centre, reach, length)`."""
    group_fences = _compute_fences(sketches, [*_GROUP_KEY, "signal"], rules, "own")
    language_fences = _compute_fences(sketches, ["lang", "signal"], rules, "language")
    # Safe to broadcast: there is only one row per signal.
    corpus_fences = broadcast(_compute_fences(sketches, ["signal"], rules, "corpus"))
    joined_df = join_null_safe(
        group_fences, language_fences, ["lang", "signal"], "inner"
    ).join(corpus_fences, "signal")
    fence = coalesce("own", "language", "corpus")

    def pivot_fence(name: str) -> Column:
        return F.max(when(col("signal") == name, fence)).alias(f"{name}_fence")

    return joined_df.groupBy(*_GROUP_KEY).agg(*map(pivot_fence, rules.signals))


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `compute_text_metrics` columns plus `base_failed`, `kept` and `outlying` signal names."""
    metrics_df = stored(compute_text_metrics(docs))
    fences = stored(
        compute_thresholds(stored(sketch_signals(metrics_df, rules)), rules)
    )

    def flag_outlier(name: str) -> Column:
        return when(rules.signals[name].is_outside(col(f"{name}_fence")), name)

    outlier_signals = array_compact(array(*map(flag_outlier, rules.signals)))
    n_words = col("n_words")
    too_repetitive = 100 * col("n_repeat_words") > rules.most_repeated_percent * n_words
    base_failed = (n_words < rules.least_words) | too_repetitive
    return lookup(metrics_df, fences, _GROUP_KEY, "left").select(
        *metrics_df.columns,
        base_failed.alias("base_failed"),
        (~base_failed & (size(outlier_signals) == 0)).alias("kept"),
        outlier_signals.alias("outlying"),
    )


def filter_by_rules(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows of `docs` that pass `apply_quality_rules`, unchanged."""
    join_keys = ["doc_id", "text_key", *_GROUP_KEY]
    rejected_df = stored(
        apply_quality_rules(docs, rules)
        .filter("not kept")
        .select(*join_keys)
        .distinct()
    )
    group_cols = (col(name).cast("string").alias(name) for name in _GROUP_KEY)
    return unwrap_rows(
        anti_join(
            wrap_rows(docs, id_column(), text_key(), *group_cols),
            rejected_df,
            join_keys,
        )
    )


def _compute_fences(
    sketches: DataFrame, by: Sequence[str], rules: QualityRules, output_col: str
) -> DataFrame:
    sketch_keys = [*by, "of"]
    deciles = estimate_quantiles(
        merge_sketches(sketches, sketch_keys),
        sketch_keys,
        {"lower": 0.1, "median": 0.5, "upper": 0.9},
    )

    def get_stat(sketch_type: str, column: str) -> Column:
        return F.max(when(col("of") == sketch_type, col(column)))

    centre = get_stat("value", "median")
    length = get_stat("length", "median")
    spread = least(
        centre - get_stat("value", "lower"), get_stat("value", "upper") - centre
    )
    max_deviation = rules.reach * when(spread > 0, spread).otherwise(1 / length)
    fence = struct(
        centre.alias("centre"), max_deviation.alias("reach"), length.alias("length")
    )
    has_enough_samples = get_stat("value", "count") >= rules.least_group
    return deciles.groupBy(*by).agg(when(has_enough_samples, fence).alias(output_col))


def _compute_batch_metrics(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text"):
        words = Words.of(batch["text"])
        raw_texts = batch["text"].cast(pa.large_binary()).to_pylist()
        n_lines, n_distinct_lines = np.array(
            [_count_lines(text) for text in raw_texts], np.int64
        ).T
        counts = {
            "n_words": words.counts,
            "word_chars": words.total(pc.utf8_length(words.vocabulary)),
            "n_symbols": words.total(
                pc.count_substring_regex(words.vocabulary, SYMBOL_PATTERN)
            ),
            "n_dup_lines": n_lines - n_distinct_lines,
            "n_repeat_words": words.repeated(REPEAT_WINDOW),
            "n_lines": n_lines,
            "n_capitals": words.total(
                pc.count_substring_regex(words.vocabulary, r"\p{Lu}")
            ),
        }
        passthrough_cols = {
            name: batch[name] for name in batch.column_names if name != "text"
        }
        yield pa.record_batch(passthrough_cols | counts)


def _count_lines(text: bytes) -> tuple[int, int]:
    """Return the total and distinct counts of non-blank lines."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(set(lines))
