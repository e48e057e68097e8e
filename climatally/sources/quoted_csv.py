"""Splittable reader for CSV files whose quoted fields may contain line breaks.

Spark's built-in reader uses one task per multiline file, because a task that starts mid-file
cannot tell whether it is inside quotes. This module resolves the quote state in two scans:

1. Parse each line for both possible start states, outside and inside quotes, to get its end state
   in each case. Aggregate these into the same pair of end states for each input split.
2. Propagate the states through the file, one row per split, to find each split's actual start state.
3. Shuffle lines that complete a record from an earlier split to that split's task, and merge each
   task's lines into records. Splits without quoted line breaks are not shuffled.

The dialect is RFC 4180, with the leniency of Python's `csv`: a quote opens a field only at its
start, so a stray one, as in `5" pipe`, is literal and does not affect later records. Lines end in
LF or CRLF. Empty lines between records and a leading byte-order mark are skipped.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    isnotnull,
    lag,
    last,
    lead,
    left,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from climatally.functions.records import COMMA, QUOTED_CONTENT_PATTERN
from climatally.operators.joins import lookup
from climatally.sources.text_files import SPLIT_KEY, line_number, split_lines
from climatally.workspace import materialise


class UnclosedQuoteError(ValueError):
    """A file ends inside a quoted field because it is truncated or has an unbalanced quote."""


@contextmanager
def csv_records(
    spark: SparkSession, path: str, separator: str = COMMA
) -> Iterator[DataFrame]:
    """Yield a DataFrame with one row per CSV record in the UTF-8 files at or under `path`.

    file_name, line_no    the file's URI and the record's starting line number
    line_count            the number of lines the record spans
    is_heading            whether it is the first record of its file
    fields                its fields as strings, unquoted and otherwise unchanged

    The DataFrame is valid only in the `with` block.
    """
    if len(separator) != 1 or separator in '"\r\n':
        raise ValueError(f"{separator!r} cannot separate fields")
    sep_regex = rf"\x{{{ord(separator):x}}}"
    with split_lines(spark, path) as lines_df:
        records_df = _assemble_records(
            lines_df.withColumns(_end_quote_states(col("value"), sep_regex))
        )
        yield records_df.filter(~_is_empty()).select(
            "file_name",
            "line_no",
            "line_count",
            (col("line_no") == col("heading_no")).alias("is_heading"),
            _split_fields(col("value"), separator, sep_regex).alias("fields"),
        )


def trimmed(field: Column) -> Column:
    """Trim leading and trailing spaces and tabs from a field."""
    return btrim(field, lit(" \t"))


def _assemble_records(lines_df: DataFrame) -> DataFrame:
    splits_df = materialise(_propagate_split_states(_summarize_splits(lines_df)))
    is_plain = col("is_plain").eqNullSafe(True)
    unclosed_file, n_plain_splits, n_multiline_splits = splits_df.select(
        F.min(when(col("is_unclosed"), col("file_name"))),
        count_if(is_plain),
        count_if(~is_plain),
    ).first()
    if unclosed_file:
        raise UnclosedQuoteError(f"{unclosed_file} ends inside a quoted field")
    numbered_df = lookup(lines_df, splits_df, SPLIT_KEY, "left").withColumns(
        {"line_no": line_number(), "line_count": lit(1)}
    )
    if not n_multiline_splits:
        return numbered_df
    merged_df = _merge_lines(numbered_df.filter(~is_plain))
    return (
        merged_df.union(numbered_df.filter(is_plain).select(merged_df.columns))
        if n_plain_splits
        else merged_df
    )


def _end_quote_states(line: Column, separator: str) -> dict[str, Column]:
    """Return whether a line ends in quotes if it starts outside (`opens`) or inside (`stays_open`)."""
    field_regex = (
        f'(?>"{QUOTED_CONTENT_PATTERN}"[^{separator}]*+|(?!")[^{separator}]*+)'
    )
    opens_regex = rf'(?:{field_regex}{separator})*+"{QUOTED_CONTENT_PATTERN}\z'
    stays_open_regex = (
        rf'{QUOTED_CONTENT_PATTERN}(?:\z|"[^{separator}]*+{separator}{opens_regex})'
    )
    has_quote = line.contains('"')
    return {
        "opens": has_quote & line.rlike(rf"\A{opens_regex}"),
        "stays_open": ~has_quote | line.rlike(rf"\A{stays_open_regex}"),
    }


def _resets_quote_state() -> Column:
    """Return whether a line or split ends in the same quote state regardless of its start state."""
    return col("opens") == col("stays_open")


def _toggles_quote_state() -> Column:
    """Return whether a line or split always inverts the quote state."""
    return col("opens") & ~col("stays_open")


def _is_empty() -> Column:
    return col("value").isin("", "\r")


def _summarize_splits(lines_df: DataFrame) -> DataFrame:
    """Aggregate by split, deriving end states from the last reset and the parity of later toggles."""
    line_id = col("line_id")
    summaries_df = lines_df.groupBy(*SPLIT_KEY).agg(
        count("*").alias("length"),
        F.min(line_id).alias("first_id"),
        F.min(when(~_is_empty(), line_id)).alias("filled_id"),
        F.min(when(~col("stays_open"), line_id)).alias("closing_id"),
        bool_or("opens").alias("may_open"),
        F.max(when(_resets_quote_state(), struct(line_id, "opens"))).alias("settled"),
        collect_list(when(_toggles_quote_state(), line_id)).alias("flip_ids"),
    )
    last_reset_id = coalesce("settled.line_id", lit(-1))
    is_toggled = (
        size(F.filter("flip_ids", lambda toggle_id: toggle_id > last_reset_id)) % 2 == 1
    )
    end_states = {
        name: coalesce("settled.opens", lit(begins_open)) != is_toggled
        for name, begins_open in (("opens", False), ("stays_open", True))
    }
    return summaries_df.withColumns(end_states).drop("settled", "flip_ids")


def _propagate_split_states(summaries_df: DataFrame) -> DataFrame:
    """Propagate quote states and line offsets across splits. A `chunk` is a run of whole records."""
    file_window = Window.partitionBy("file_name")
    running_window = file_window.orderBy("split_start")
    begins_open = col("begins_open")
    first_no = col("first_no")
    first_nonempty_no = col("filled_id") - col("first_id") + first_no
    has_boundary = ~begins_open | isnotnull("closing_id")
    return (
        _with_quote_states(summaries_df, running_window)
        .withColumn(
            "first_no", F.sum("length").over(running_window) - col("length") + 1
        )
        .select(
            *SPLIT_KEY,
            "length",
            "first_id",
            first_no,
            F.min(first_nonempty_no).over(file_window).alias("heading_no"),
            count_if(has_boundary).over(running_window).alias("chunk"),
            when(begins_open, col("closing_id")).alias("closing_id"),
            (~begins_open & ~col("may_open")).alias("is_plain"),
            (col("ends_open") & lead("length").over(running_window).isNull()).alias(
                "is_unclosed"
            ),
        )
    )


def _with_quote_states(df: DataFrame, ordered_window: WindowSpec) -> DataFrame:
    """Add `begins_open` and `ends_open` to lines or splits. Each window starts outside quotes."""
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    toggle_parity = col("odd_flips")
    # The start state that would produce the current state through toggles alone, with no resets.
    implied_start_state = last(
        when(_resets_quote_state(), col("opens") != toggle_parity), ignorenulls=True
    ).over(running_window)
    return (
        df.withColumn(
            "odd_flips", count_if(_toggles_quote_state()).over(running_window) % 2 == 1
        )
        .withColumn(
            "ends_open", coalesce(implied_start_state, lit(False)) != toggle_parity
        )
        .withColumn("begins_open", lag("ends_open", default=False).over(ordered_window))
    )


def _merge_lines(lines_df: DataFrame) -> DataFrame:
    """Merge lines into records in one shuffle. A chunk is at most one split plus one record."""
    is_continuation = coalesce(col("line_id") <= col("closing_id"), lit(False))
    chunked_df = lines_df.withColumn(
        "chunk", col("chunk") - is_continuation.cast("int")
    )
    chunk_window = Window.partitionBy("file_name", "chunk").orderBy("line_no")
    start_line_no = F.max(when(~col("begins_open"), col("line_no"))).over(chunk_window)
    sorted_lines = sort_array(collect_list(struct("line_no", "value")))["value"]
    return (
        _with_quote_states(chunked_df, chunk_window)
        .withColumn("start", start_line_no)
        .groupBy("chunk", "file_name", "start", "heading_no")
        .agg(
            count("*").cast("int").alias("line_count"),
            array_join(sorted_lines, "\n").alias("value"),
        )
        .withColumnRenamed("start", "line_no")
        .drop("chunk")
    )


def _split_fields(record: Column, separator: str, sep_regex: str) -> Column:
    def unquote(field: Column) -> Column:
        content, suffix = (
            regexp_extract(field, f'(?s)"({QUOTED_CONTENT_PATTERN})"(.*)', n)
            for n in (1, 2)
        )
        text = concat(replace(content, lit('""'), lit('"')), suffix)
        return when(field.startswith('"'), text).otherwise(field)

    record = when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )
    field_regex = lit(f'((?:"{QUOTED_CONTENT_PATTERN}")?+[^{sep_regex}]*+){sep_regex}')
    raw_fields = regexp_extract_all(concat(record, lit(separator)), field_regex)
    unquoted_fields = when(record.contains('"'), transform(raw_fields, unquote))
    return unquoted_fields.otherwise(split(record, sep_regex))
