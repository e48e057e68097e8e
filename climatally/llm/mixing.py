"""Source mixing to target weights by upsampling and downsampling documents.

Sizes are summed per source and converted to a sampling rate. Each document is then included
floor(rate) times, plus once more if a random draw seeded by its id is below the rate's fractional
part. Only DataFrame functions are used, and the documents are not shuffled unless the sources table
is too large to broadcast.

Edge cases: a null source is treated as a separate source. A null or empty text has size 0, and a
source of size 0 has target and rate 0. Rows with the same id, including null, are all counted and
share one draw. Long texts are counted in full and never partially sampled. Sources with equal size
or weight need no tie-breaking, and a draw equal to the fractional part adds no extra copy.
Empty input returns an empty mix. Other columns may have any name.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    regexp_count,
    when,
)

from climatally.llm.corpus import id_column, uniform_draw, unwrap_rows, wrap_rows
from climatally.operators.joins import lookup
from climatally.operators.ranking import with_global_row_number
from climatally.workspace import materialise

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Adds the column `weight` to a table with one row per `source`.
Weighting = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Recipe:
    """Configuration for a source mix.

    A total of `budget` times the corpus size is allocated to sources in proportion to their weights.
    Each is capped at `most_repeats` times its own size, and the excess is redistributed to the rest.
    """

    weighting: Weighting
    budget: float = 1.5
    most_repeats: float = 2.0
    seed: int = 0


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name, using `default` for unlisted sources."""
    _validate_weights([default, *weights.values()])

    def add_weights(sources_df: DataFrame) -> DataFrame:
        cases = (
            when(col("source").eqNullSafe(name), float(weights[name]))
            for name in weights
        )
        return sources_df.withColumn("weight", coalesce(*cases, lit(float(default))))

    return add_weights


def cycling_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted in code-point order, nulls last."""
    _validate_weights(weights)

    def add_weights(sources_df: DataFrame) -> DataFrame:
        ranked_df = with_global_row_number(sources_df, [col("source").asc_nulls_last()])
        weight_index = ((col("place") - 1) % len(weights)).cast("int")
        return ranked_df.withColumn(
            "weight", lit([*map(float, weights)])[weight_index]
        ).drop("place")

    return add_weights


def word_count(text_col: str = "text") -> Column:
    """Count the words in a text column, returning 0 for null."""
    count = regexp_count(col(text_col).cast("string"), lit(WORD_PATTERN))
    return coalesce(count, lit(0)).cast("long")


def compute_source_rates(sizes_df: DataFrame, recipe: Recipe) -> DataFrame:
    """Return source_size, weight, target and rate for each source in `sizes_df (source, size)`."""
    totals_df = sizes_df.groupBy("source").agg(
        coalesce(F.sum("size"), lit(0)).alias("source_size")
    )
    sources_df = materialise(recipe.weighting(materialise(totals_df)))
    size_cap = col("source_size") * float(recipe.most_repeats)
    target = least(
        size_cap,
        col("weight") * _solve_size_per_weight(sources_df, size_cap, recipe.budget),
    )
    rate = when(size_cap == 0, 0.0).when(target == size_cap, float(recipe.most_repeats))
    rate = rate.otherwise(target / col("source_size"))
    return sources_df.withColumns({"target": target, "rate": rate})


def plan_mix(docs: DataFrame, recipe: Recipe, size: Column | None = None) -> DataFrame:
    """Return the per-row sampling plan: doc_id, source, size, source_size, target, rate, copies.

    `size` is the document size expression, such as a token count. It defaults to the word count.
    """
    sizes_df = materialise(_get_document_sizes(docs, size))
    plan_df = _add_copy_counts(sizes_df, compute_source_rates(sizes_df, recipe), recipe)
    return plan_df.select(*sizes_df.columns, "source_size", "target", "rate", "copies")


def mix_sources(
    docs: DataFrame, recipe: Recipe, size: Column | None = None
) -> DataFrame:
    """Return the mixed corpus: each row of `docs`, unchanged, repeated by its `plan_mix` count."""
    rates_df = compute_source_rates(_get_document_sizes(docs, size), recipe)
    plan_df = _add_copy_counts(
        wrap_rows(docs, id_column(), _source()), rates_df, recipe
    )
    exploded_copies = explode(array_repeat(lit(0), col("copies").cast("int")))
    return unwrap_rows(plan_df.select("row", exploded_copies))


def _source() -> Column:
    return col("source").cast("string").alias("source")


def _get_document_sizes(docs: DataFrame, size: Column | None) -> DataFrame:
    size = word_count() if size is None else coalesce(size.cast("long"), lit(0))
    return docs.select(id_column(), _source(), size.alias("size"))


def _add_copy_counts(df: DataFrame, rates_df: DataFrame, recipe: Recipe) -> DataFrame:
    base_copies = floor("rate")
    has_extra_copy = uniform_draw(recipe.seed, "doc_id") < col("rate") - base_copies
    joined_df = lookup(df, rates_df, ["source"], "inner")
    return joined_df.withColumn("copies", base_copies + has_extra_copy.cast("long"))


def _solve_size_per_weight(
    sources_df: DataFrame, size_cap: Column, budget: float
) -> float:
    """Solve for the target size per unit of weight, redistributing the excess of capped sources.

    Each iteration caps at least one more source and collects a single row.
    """
    size_per_weight = 0.0
    while True:
        is_capped = col("weight") * size_per_weight >= size_cap
        remaining_budget, uncapped_weight = sources_df.select(
            F.sum("source_size") * float(budget)
            - F.sum(when(is_capped, size_cap).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if not uncapped_weight or remaining_budget / uncapped_weight <= size_per_weight:
            return size_per_weight
        size_per_weight = remaining_budget / uncapped_weight


def _validate_weights(weights: Sequence[float]) -> None:
    if not weights or min(weights) < 0:
        raise ValueError("weights must be given, and none may be negative")
