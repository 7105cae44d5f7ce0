"""Skew-resistant ordered operations per key: lag, running aggregates and runs (gaps and islands).

A window partitioned only by ``station_id`` would sort all rows of the largest station in one task. A timeline
splits hot keys into consecutive slices instead and evaluates windows within each slice. Only one or two summary
rows per slice are then shuffled by key, to carry state across slice boundaries. Other keys are not sliced, and
cost no more than a plain window. The number of tasks scales with the row count.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from docklake.functions import utc
from docklake.operators.frames import union_all
from docklake.operators.tasks import repartition_by_size, required_task_count
from docklake.session import get_threshold

SLICE = "slice_start"

BUSY_ROWS_SETTING = "spark.docklake.timeline.busyRows"
DEFAULT_BUSY_ROWS = 10_000

# With more hot keys than this, all keys are sliced.
MAX_LISTED_KEYS = 1000
# Caps the broadcast table of stretches (fixed-width ranges of the order column). A stretch that is left out
# stays a single slice, which is harmless: it holds less than 1 / MAX_LISTED_STRETCHES of the rows.
MAX_LISTED_STRETCHES = 100_000


def _skew_threshold(rows: DataFrame) -> int:
    return get_threshold(rows, BUSY_ROWS_SETTING, DEFAULT_BUSY_ROWS)


def _hot_key_threshold(rows: DataFrame, total: int) -> int:
    """Return the row count above which a key is sliced. Slicing only helps above the average rows per task."""
    num_tasks = max(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        required_task_count(rows, total),
    )
    return get_threshold(
        rows, BUSY_ROWS_SETTING, max(DEFAULT_BUSY_ROWS, total // num_tasks)
    )


def _key_filter(key: Column, values: Collection) -> Column:
    """Return a predicate matching the given key values, or all rows if there are too many to inline in a plan."""
    return key.isin(sorted(values)) if len(values) <= MAX_LISTED_KEYS else F.lit(True)


def _plan_slices(
    rows: DataFrame, total: int, key: str, position: Column, stretch_start: Column
) -> tuple[Column, DataFrame]:
    """Return a predicate for the hot keys, and the slice ``_width`` for each of their skewed stretches.

    A stretch of n rows gets about sqrt(n) slices, which keeps both the slice size and the slice count small.
    """
    size = F.col("size")
    width = F.when(size > _skew_threshold(rows), F.ceil(F.col("extent") / F.sqrt(size)))
    hot_key_stretches = (
        rows.groupBy(key, stretch_start.alias("_stretch"))
        .agg(
            F.count("*").alias("size"),
            (F.max(position) - F.min(position) + 1).alias("extent"),
        )
        .withColumn("key_size", F.sum(size).over(Window.partitionBy(key)))
        .filter(F.col("key_size") > _hot_key_threshold(rows, total))
    )
    largest_stretches = hot_key_stretches.orderBy(size.desc()).limit(
        MAX_LISTED_STRETCHES
    )
    widths = largest_stretches.select(key, "_stretch", width.alias("_width")).toArrow()
    is_hot_key = _key_filter(F.col(key), set(widths[key].to_pylist())) | (
        len(widths) == MAX_LISTED_STRETCHES
    )
    return is_hot_key, rows.sparkSession.createDataFrame(widths)


@dataclass(frozen=True)
class Timeline:
    """Rows with a non-null ``key`` and ``order``, and a ``SLICE`` that increases with the order (null if unsliced).

    If ``prefer`` names columns, operations deduplicate on key and order, keeping the row with the largest values.
    ``size`` is the row count used to choose the number of partitions; if unset, that is left to Spark.
    """

    rows: DataFrame
    key: str
    order: str
    prefer: Sequence[str] = ()
    size: int = 0

    @classmethod
    def by_time(
        cls, rows: DataFrame, key: str, time: str, prefer: Sequence[str] = ()
    ) -> Self:
        """Slice hot keys by UTC day, and split skewed days further. ``rows`` should be cheap to recompute."""
        return cls(rows.drop(SLICE), key, time, prefer)._sliced(
            F.unix_micros(time), utc.DAY * utc.MICROS_PER_SECOND
        )

    @classmethod
    def by_number(
        cls,
        rows: DataFrame,
        key: str,
        number: str,
        prefer: Sequence[str] = (),
        stretch: int = 2**62,
    ) -> Self:
        """Like ``by_time`` for a sequence number, such as a message offset, using ranges of width ``stretch``."""
        return cls(rows.drop(SLICE), key, number, prefer)._sliced(
            F.col(number), stretch
        )

    def _sliced(self, position: Column, stretch: int) -> Self:
        stretch_offset = F.pmod(position, F.lit(stretch))
        row_count = self.rows.count()
        is_hot_key, widths = _plan_slices(
            self.rows, row_count, self.key, position, position - stretch_offset
        )
        # Spark can infer that this is non-nullable, so all consumers of the sliced rows reuse one shuffle.
        slice_start = F.coalesce(
            position - stretch_offset % F.coalesce("_width", F.lit(stretch)), F.lit(0)
        )
        sliced = (
            self._merge_ties(self.rows.filter(is_hot_key))
            .withColumn("_stretch", position - stretch_offset)
            .join(F.broadcast(widths), [self.key, "_stretch"], "left")
            .select(*self.rows.columns, slice_start.alias(SLICE))
        )
        return replace(
            self,
            rows=union_all([self.rows.filter(~is_hot_key), sliced]),
            size=row_count,
        )

    def _merge_ties(self, rows: DataFrame) -> DataFrame:
        """Deduplicate ties by aggregation, which costs an extra shuffle but scales to any number of duplicates."""
        if not self.prefer:
            return rows
        other_columns = [
            name
            for name in rows.columns
            if name not in (self.key, self.order, *self.prefer)
        ]
        preferred_row = F.max(F.struct(*self.prefer, *other_columns)).alias("best")
        return (
            rows.groupBy(self.order, self.key)
            .agg(preferred_row)
            .select(self.key, self.order, "best.*")
        )

    def _gather_slices(self, rows: DataFrame) -> DataFrame:
        """Repartition by key and slice, and deduplicate unsliced keys using the sort the operation already needs."""
        rows = repartition_by_size(rows, [self.key, SLICE], self.size)
        if not self.prefer:
            return rows
        dedup_window = Window.partitionBy(self.key, SLICE).orderBy(
            self.order, *map(F.desc, self.prefer)
        )
        is_duplicate = (
            F.lag(self.order).over(dedup_window) == F.col(self.order)
        ).eqNullSafe(True)
        return (
            rows.withColumn("_tied", is_duplicate).filter(~F.col("_tied")).drop("_tied")
        )

    @property
    def _inside_slice(self) -> WindowSpec:
        return Window.partitionBy(self.key, SLICE).orderBy(self.order)

    @property
    def _along_slices(self) -> WindowSpec:
        return Window.partitionBy(self.key).orderBy(SLICE)

    @property
    def _sliced_rows(self) -> DataFrame:
        return self.rows.filter(F.col(SLICE).isNotNull())

    def _per_slice(self, *aggregates: Column) -> DataFrame:
        return self._sliced_rows.groupBy(self.key, SLICE).agg(*aggregates)

    def _carry_in(self, carry_rows: DataFrame, columns: dict[str, Column]) -> Self:
        """Evaluate window columns after prepending to each slice one row of state from the earlier slices."""
        combined = self._gather_slices(
            union_all([self.rows, carry_rows.withColumn("_carried", F.lit(True))])
        )
        evaluated = (
            combined.withColumns(columns)
            .filter(F.col("_carried").isNull())
            .drop("_carried")
        )
        return replace(self, rows=evaluated, prefer=())

    def find_heavy_ties(self) -> Column | None:
        """Return a predicate covering the (key, order) groups above the skew threshold, or None if there are none."""
        tie_hash = F.xxhash64(self.key, self.order)
        skewed = (
            self._sliced_rows.groupBy(tie_hash.alias("tie"))
            .count()
            .filter(F.col("count") > _skew_threshold(self.rows))
        )
        skewed_hashes = [
            row.tie for row in skewed.orderBy("tie").take(MAX_LISTED_KEYS + 1)
        ]
        return _key_filter(tie_hash, skewed_hashes) if skewed_hashes else None

    def restarting_daily(self) -> Self:
        """Rekey a ``by_time`` timeline by key and UTC day. This is safe because no slice spans two days."""
        key_and_day = F.struct(self.key, utc.date_of(self.order).alias("date"))
        return replace(
            self,
            rows=self.rows.withColumn("key_and_day", key_and_day),
            key="key_and_day",
        )

    def with_columns(self, **columns: Column) -> Self:
        """Add columns that depend only on the current row."""
        return replace(self, rows=self.rows.withColumns(columns))

    def with_previous(self, *columns: str) -> Self:
        """Add a lagged ``previous_<name>`` for the order column and ``columns``. Requires no unresolved ties."""
        last_rows = self._per_slice(
            *(F.max_by(name, self.order).alias(name) for name in (self.order, *columns))
        )
        carry_rows = last_rows.withColumn(
            SLICE, F.lead(SLICE).over(self._along_slices)
        ).dropna(subset=SLICE)
        lags = {
            f"previous_{name}": F.lag(name).over(self._inside_slice)
            for name in (self.order, *columns)
        }
        return self._carry_in(carry_rows, lags)

    def with_running(self, agg_func: Callable[[str], Column], **values: Column) -> Self:
        """Add running aggregates per key up to the current row, including any rows tied with it.

        ``agg_func`` must be able to merge its own partial results, as ``F.sum``, ``F.min`` and ``F.max`` do.
        """
        timeline = self.with_columns(**values)
        slice_totals = timeline._per_slice(
            *(agg_func(name).alias(name) for name in values)
        )
        preceding_slices = self._along_slices.rowsBetween(Window.unboundedPreceding, -1)
        carry_rows = slice_totals.withColumns(
            {name: agg_func(name).over(preceding_slices) for name in values}
        )
        return timeline._carry_in(
            carry_rows,
            {name: agg_func(name).over(self._inside_slice) for name in values},
        )

    def runs(
        self,
        state: str,
        *,
        max_gap_seconds: int | None = None,
        lowest: Sequence[str] = (),
        keep: Column | None = None,
    ) -> Self:
        """Return one row per maximal run of consecutive rows with equal ``state``. Requires no unresolved ties.

        A run has ``started_at``, ``ended_at``, its number of ``readings``, the minimum of each ``lowest``
        column, and ``followed_at``: the timestamp of the key's next row, if any. A gap longer than
        ``max_gap_seconds`` ends a run. ``keep`` filters the runs, mostly before they are shuffled.
        """
        run_filter = F.lit(True) if keep is None else keep

        def continues_run(window: WindowSpec, end_col: str, start_col: str) -> Column:
            same_state = F.col(state).eqNullSafe(F.lag(state).over(window))
            gap = utc.seconds_between(F.lag(end_col).over(window), start_col)
            within_max_gap = (
                gap.isNotNull() if max_gap_seconds is None else gap <= max_gap_seconds
            )
            return (same_state & within_max_gap).eqNullSafe(True)

        def assign_run_ids(df: DataFrame, window: WindowSpec) -> DataFrame:
            cumulative_window = window.rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            )
            return df.withColumn(
                "_run", F.count_if(~F.col("_continues")).over(cumulative_window)
            )

        def build_aggregates(
            start_col: str, end_col: str, reading_count: Column
        ) -> list[Column]:
            return [
                F.min(start_col).alias("started_at"),
                F.max(end_col).alias("ended_at"),
                F.max_by("followed_at", end_col).alias("followed_at"),
                reading_count.alias("readings"),
                *(F.min(name).alias(name) for name in lowest),
            ]

        slice_window = self._inside_slice
        flagged = self._gather_slices(self.rows).withColumns(
            {
                "_continues": continues_run(slice_window, self.order, self.order),
                "followed_at": F.lead(self.order).over(slice_window),
            }
        )
        is_first_in_slice = F.col("_run") == 1
        is_at_boundary = is_first_in_slice | F.col("followed_at").isNull()
        partial_runs = (
            assign_run_ids(flagged, slice_window)
            .groupBy(self.key, SLICE, "_run", state)
            .agg(*build_aggregates(self.order, self.order, F.count("*")))
            .filter(is_at_boundary | run_filter)
            .withColumn("_lane", F.when(~is_at_boundary, F.col(SLICE)))
        )

        # A key's partial runs at slice boundaries share a null _lane and are merged; the others are already complete.
        merge_window = Window.partitionBy(self.key, "_lane").orderBy("started_at")
        flagged = partial_runs.withColumns(
            {
                "_continues": is_first_in_slice
                & continues_run(merge_window, "ended_at", "started_at"),
                "followed_at": F.coalesce(
                    "followed_at", F.lead("started_at").over(merge_window)
                ),
            }
        )
        merged_runs = (
            assign_run_ids(flagged, merge_window)
            .groupBy(self.key, "_lane", "_run", state)
            .agg(
                *build_aggregates("started_at", "ended_at", F.sum("readings")),
                F.min(SLICE).alias(SLICE),
            )
        )
        return replace(
            self,
            rows=merged_runs.filter(run_filter).drop("_lane", "_run"),
            order="started_at",
            prefer=(),
        )
