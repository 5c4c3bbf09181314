"""Ordered per-key event operations, chunked to spread skewed keys across many tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    lit,
    sequence,
    struct,
    when,
)

from footfall.functions.clock import DAY, period_index
from footfall.storage.scratch import materialize


def with_overlapping_chunks(
    events: DataFrame, before: int, after: int = 0, chunk_length: int = DAY
) -> DataFrame:
    """Assign events to overlapping chunks of `chunk_length` seconds by their `second` column.

    A window partitioned by key and `chunk` includes all rows from `before` seconds before to
    `after` seconds after each of the chunk's events. Events in an overlap are replicated; filter
    on `own` to keep exactly one copy.
    """
    second = col("second")
    chunks = sequence(
        period_index(second - after, chunk_length),
        period_index(second + before, chunk_length),
    )
    replicated = events.withColumn("chunk", explode(chunks))
    return replicated.withColumn(
        "own", col("chunk") == period_index(second, chunk_length)
    )


def with_session(intervals: DataFrame, key: str, max_gap: int) -> DataFrame:
    """Sessionize each key's `start`/`end` intervals, incrementing `session` at gaps over `max_gap`.

    All intervals for a key are processed in one task. Pre-aggregate events to one interval per
    `max_gap` seconds so the row count is bounded by the time range, regardless of event volume.
    """
    window = Window.partitionBy(key).orderBy("start", "end")
    max_prev_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = intervals.withColumn(
        "_opens", coalesce(col("start") - max_prev_end > max_gap, lit(True))
    )
    return flagged.withColumn("session", count_if("_opens").over(window)).drop("_opens")


def find_gaps(
    events: DataFrame, key: str, gap_threshold: int, open_ended: bool = False
) -> DataFrame:
    """Return the `start` and `end` of each gap over `gap_threshold` seconds in a key's events.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and last
    timestamps are sorted. With `open_ended`, the periods before a key's first event and after its
    last are also returned, with a null `start` and a null `end` respectively.
    """
    buckets = events.groupBy(
        key, period_index("second", gap_threshold).alias("cell")
    ).agg(F.min("second").alias("first"), F.max("second").alias("last"))
    prev_last = lag("last").over(Window.partitionBy(key).orderBy("cell"))
    gaps = buckets.select(key, prev_last.alias("start"), col("first").alias("end"))
    if open_ended:
        gaps = gaps.union(buckets.groupBy(key).agg(F.max("last"), lit(None)))
    return gaps.filter(
        coalesce(col("end") - col("start") > gap_threshold, lit(open_ended))
    )


def collapse_runs(
    events: DataFrame,
    keys: Sequence[str],
    position_col: str,
    label_col: str,
    chunk_length: int,
    max_gap: int | None = None,
) -> DataFrame:
    """Collapse distinct events into maximal runs with the same label and no gap over `max_gap`.

    Events are ordered by the integer `position_col`, then `label_col`. Each output row has the
    keys, the label, `run` (1-based per key), the `first` and `last` positions and the `events`
    count. Runs are computed per chunk, then merged across chunk boundaries. Keys must be non-null.
    """

    def continues_run(
        current_cols: tuple[str, str], prev_cols: tuple[str, str], window: WindowSpec
    ) -> Column:
        """Check whether a row extends the previous row's run, given (position, label) columns."""
        prev_position, prev_label = (lag(name).over(window) for name in prev_cols)
        gap = col(current_cols[0]) - prev_position
        within_gap = (
            gap.isNotNull() if max_gap is None else (gap <= max_gap).eqNullSafe(True)
        )
        return within_gap & prev_label.eqNullSafe(col(current_cols[1]))

    chunk_keys = [*keys, "_chunk"]
    chunk_window = Window.partitionBy(*chunk_keys).orderBy(position_col, label_col)
    running_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    partial_runs = materialize(
        events.withColumn("_chunk", period_index(position_col, chunk_length))
        .withColumn(
            "_opens",
            ~continues_run(
                (position_col, label_col), (position_col, label_col), chunk_window
            ),
        )
        .withColumn("_piece", count_if("_opens").over(running_window))
        .groupBy(*chunk_keys, "_piece", label_col)
        .agg(
            F.min(position_col).alias("first"),
            F.max(position_col).alias("last"),
            count("*").alias("events"),
        )
    )

    key_window = Window.partitionBy(*keys).orderBy("_chunk")
    chunk_bounds = partial_runs.groupBy(*chunk_keys).agg(
        F.min(struct("_piece", "first", label_col)).alias("_head"),
        F.max(struct("_piece", "last", label_col)).alias("_tail"),
    )
    continues_prev_chunk = continues_run(
        ("_head.first", f"_head.{label_col}"),
        ("_tail.last", f"_tail.{label_col}"),
        key_window,
    )
    run_count = col("_tail._piece")
    offsets = chunk_bounds.withColumn(
        "_new", run_count - continues_prev_chunk.cast("long")
    ).select(*chunk_keys, (F.sum("_new").over(key_window) - run_count).alias("_offset"))

    return (
        partial_runs.join(offsets, chunk_keys)
        .groupBy(*keys, (col("_offset") + col("_piece")).alias("run"), label_col)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("events").alias("events"),
        )
    )


def validity_periods(
    events: DataFrame,
    keys: Sequence[str],
    position_col: str,
    label_col: str,
    chunk_length: int,
) -> DataFrame:
    """Return same-label runs, each valid from `first` to `until`, the start of the next run."""
    runs = collapse_runs(events, keys, position_col, label_col, chunk_length)
    replicated = runs.withColumn("_to", explode(array(col("run"), col("run") - 1)))
    is_same_run = col("_to") == col("run")
    return (
        replicated.filter(col("_to") > 0)
        .groupBy(*keys, "_to")
        .agg(
            F.max(when(is_same_run, col(label_col))).alias(label_col),
            F.max(when(is_same_run, col("first"))).alias("first"),
            F.max(when(~is_same_run, col("first"))).alias("until"),
        )
        .withColumnRenamed("_to", "run")
    )
