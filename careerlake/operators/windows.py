"""Skew-tolerant window functions for groups that are too large for one task.

A standard window sends each group to one task, which fails when one player, era or scenario holds a
large share of the rows. `SplitWindow` range-partitions such groups into slices by sort order,
evaluates the window within each slice, and then merges in partial aggregates from the other slices.
Results are exact. The sample used to choose slice boundaries affects only load balancing.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    first,
    from_json,
    get,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from careerlake.functions.values import prevent_inlining

SLICE_COLUMN = "_slice"
SLICES_PER_PARTITION = 4
MAX_SLICES = 8192
SAMPLES_PER_SLICE = 32

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class WindowFunction:
    """A window function that can be evaluated slice by slice.

    `scan` evaluates it over a window, `summarize` reduces a slice to a partial aggregate, and
    `combine` merges a row's slice-local result with the result from the other slices.
    """

    value: Column
    scan: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    backwards: bool = False

    def over(self, value: Column, by: Sequence[str], order: Sequence[str]) -> Column:
        direction = desc if self.backwards else asc
        return self.scan(value, Window.partitionBy(*by).orderBy(*map(direction, order)))


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_before(value: Column) -> WindowFunction:
    """Sum `value` over the group's preceding rows, defaulting to 0."""
    return WindowFunction(
        value,
        scan=lambda column, window: zeroifnull(
            F.sum(column).over(_preceding_frame(window))
        ),
        summarize=lambda column, _: F.sum(column),
        combine=lambda local, carry: local + zeroifnull(carry),
    )


def sum_after(value: Column) -> WindowFunction:
    """Sum `value` over the group's following rows, defaulting to 0."""
    return replace(sum_before(value), backwards=True)


def previous_non_null(value: Column) -> WindowFunction:
    """Get the last non-null `value` among the group's preceding rows."""
    return WindowFunction(
        value,
        scan=lambda column, window: last(column, True).over(_preceding_frame(window)),
        summarize=lambda column, order: max_by(column, when(column.isNotNull(), order)),
        combine=coalesce,
    )


def first_in_group(value: Column) -> WindowFunction:
    """Get `value` from the group's first row, or null on that row. `value` must not be null."""
    return WindowFunction(
        value,
        scan=lambda column, window: first(column).over(_preceding_frame(window)),
        summarize=min_by,
        combine=lambda local, carry: coalesce(carry, local),
    )


def next_in_group(value: Column) -> WindowFunction:
    """Get `value` from the group's next row. `value` must not be null."""
    return WindowFunction(
        value,
        scan=lambda column, window: lead(column).over(window),
        summarize=min_by,
        combine=coalesce,
    )


class SplitWindow:
    """A window partitioned on the `by` columns and sorted ascending on the `order` columns.

    `like` is sampled to detect skewed groups. It may be the input itself or a cheaper DataFrame
    with a similar key distribution. `order` must break all ties between rows whose order matters.
    """

    def __init__(self, like: DataFrame, by: Sequence[str], order: Sequence[str]):
        self.by = list(by)
        self.order = list(order)
        self._group = struct(*by) if by else lit(0)
        key = struct(self._group.alias("group"), struct(*order).alias("place"))
        keys_df = like.select(key.alias("key"))
        # Boundaries are fully nullable. Giving keys the same type avoids a cast per comparison.
        self._key_type = keys_df.schema.toNullable()["key"].dataType
        self._key = key.cast(self._key_type)
        self._cuts = _choose_slice_boundaries(keys_df)

    def _literal(self, boundaries: Sequence[str]) -> Column:
        return from_json(
            lit(f"[{','.join(boundaries)}]"),
            ArrayType(self._key_type),
            _TIMESTAMP_OPTIONS,
        )

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Add `_slice`, the number of boundaries at or below each row's key, if not yet present.

        The binary search uses one projection per bit, which keeps it in whole-stage codegen.
        """
        if not self._cuts or SLICE_COLUMN in df.columns:
            return df
        df = df.withColumn("_key", self._key)
        slice_id = lit(0)
        for bit in reversed(range(len(self._cuts).bit_length())):
            pivot = get(
                self._literal(self._cuts[2**bit - 1 :: 2 ** (bit + 1)]), "_found"
            )
            df = df.withColumn("_found", slice_id)
            slice_id = 2 * col("_found") + when(pivot <= col("_key"), 1).otherwise(0)
        return df.withColumn(SLICE_COLUMN, prevent_inlining(slice_id)).drop(
            "_key", "_found"
        )

    def distinct(self, df: DataFrame) -> DataFrame:
        """Deduplicate rows using the shuffle and sort that `over` already requires.

        Duplicates tie on `order`, so they share a slice, and sorting on all columns makes them
        adjacent. The result may include `_slice`, which `over` needs to avoid another shuffle.
        """
        partition_cols = [*self.by, SLICE_COLUMN] if self._cuts else self.by
        partitioned_df = (
            self._sliced(df).repartition(*partition_cols) if partition_cols else df
        )
        tie_window = Window.partitionBy(*partition_cols, *self.order).orderBy(
            *df.columns
        )
        is_duplicate = row_number().over(tie_window) > F.rank().over(tie_window)
        return (
            partitioned_df.withColumn("_is_copy", is_duplicate)
            .filter("NOT _is_copy")
            .drop("_is_copy")
        )

    def over(self, df: DataFrame, **functions: WindowFunction) -> DataFrame:
        """Add one column per window function, named after its keyword.

        The result may retain `_slice`, so that a subsequent call avoids another shuffle.
        """
        df = self._sliced(df)
        partition_cols = [*self.by, SLICE_COLUMN] if self._cuts else self.by
        local_df = df.withColumns(
            {
                name: fn.over(fn.value, partition_cols, self.order)
                for name, fn in functions.items()
            }
        )
        if not self._cuts:
            return local_df
        return self._corrected(local_df, df, functions, SLICE_COLUMN)

    def rank(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's rank: 1 plus the number of strictly earlier rows in its group.

        Ties are allowed. A heavily tied key is always chosen as a boundary. Its rows share one
        rank, so they form a separate segment that can be salted across any number of tasks.
        """
        if not self._cuts:
            window = Window.partitionBy(*self.by).orderBy(*self.order)
            return df.withColumn(output_col, F.rank().over(window).cast("bigint"))
        on_boundary = get(self._literal(self._cuts), col(SLICE_COLUMN) - 1).eqNullSafe(
            self._key
        )
        segmented_df = self._sliced(df).withColumn(
            "_piece", 2 * col(SLICE_COLUMN) - on_boundary.cast("int")
        )
        salt = when(col("_piece") % 2 == 1, xxhash64(*df.columns))
        window = Window.partitionBy(*self.by, "_piece", salt).orderBy(*self.order)
        local_df = segmented_df.withColumn(output_col, F.rank().over(window))
        ranked_df = self._corrected(
            local_df, segmented_df, {output_col: sum_before(lit(1))}, "_piece"
        )
        return ranked_df.drop(SLICE_COLUMN, "_piece")

    def _corrected(
        self,
        local_df: DataFrame,
        df: DataFrame,
        functions: dict[str, WindowFunction],
        segment_col: str,
    ) -> DataFrame:
        """Merge each segment's local results with the results from its group's other segments."""
        # At most two groups touch a slice's boundaries, so this has at most 3 * MAX_SLICES rows.
        carry_df = broadcast(self._other_pieces(df, functions, segment_col))
        join_condition = (col("_other_piece") == col(segment_col)) & (
            col("_group") == self._group
        )
        merged_cols = {
            name: fn.combine(col(name), col(f"_others.{name}"))
            for name, fn in functions.items()
        }
        joined_df = local_df.join(carry_df, join_condition, "left").withColumns(
            merged_cols
        )
        return joined_df.drop("_other_piece", "_group", "_others")

    def _other_pieces(
        self, df: DataFrame, functions: dict[str, WindowFunction], segment_col: str
    ) -> DataFrame:
        """For each segment of a split group, evaluate every function over the other segments."""
        split_groups = self._literal(self._cuts)["group"]
        boundary_groups = (
            get(split_groups, col(SLICE_COLUMN) - offset) for offset in (0, 1)
        )
        sort_key = struct(*self.order)
        partials_df = (
            df.filter(self._group.isin(*boundary_groups))
            .groupBy(*self.by, segment_col)
            .agg(
                *(
                    fn.summarize(fn.value, sort_key).alias(f"_{name}")
                    for name, fn in functions.items()
                )
            )
        )
        # Safe even when `by` is empty, as this window sees at most one row per segment.
        carry_cols = (
            fn.over(col(f"_{name}"), self.by, [segment_col]).alias(name)
            for name, fn in functions.items()
        )
        return partials_df.select(
            col(segment_col).alias("_other_piece"),
            self._group.alias("_group"),
            struct(*carry_cols).alias("_others"),
        )


def _choose_slice_boundaries(keys_df: DataFrame) -> list[str]:
    """Return JSON-encoded boundary keys that evenly split each group larger than one slice."""
    num_partitions = int(keys_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = SAMPLES_PER_SLICE * min(
        MAX_SLICES, SLICES_PER_PARTITION * num_partitions
    )
    sample = (
        keys_df.sample(fraction=sample_size / max(keys_df.count(), sample_size), seed=0)
        .orderBy("key")
        .limit(2 * sample_size)
        .select("key.group", to_json("key", _TIMESTAMP_OPTIONS).alias("key"))
        .collect()
    )
    quantiles = sample[::SAMPLES_PER_SLICE]
    return [
        end.key
        for start, end in zip(quantiles, quantiles[1:])
        if start.group == end.group
    ]


def collapse_runs(
    window: SplitWindow,
    df: DataFrame,
    value: str,
    time_col: str,
    counted: Column | None = None,
) -> DataFrame:
    """Collapse each run of consecutive rows with the same `value` to its first row (gaps and islands).

    Adds `run_no` (1-based), `run_rows`, `last_at` (the time of the run's last row) and `ended_at`
    (the time of the next row, if any). Runs whose first row fails `counted` still separate adjacent
    runs, but are neither numbered nor returned. `value` and `time_col` must not contain nulls.
    """
    current_value = col(value)
    lag_lead_df = window.over(
        df,
        _position=sum_before(lit(1)),
        _before=previous_non_null(current_value),
        _after=next_in_group(
            struct(current_value.alias("value"), col(time_col).alias("time"))
        ),
    )
    boundaries_df = lag_lead_df.withColumns(
        {
            "_starts": expr(f"NOT {value} <=> _before"),
            "_ends": expr(f"NOT {value} <=> _after.value"),
            "_edge": expr(
                f"struct(_position, {time_col} AS last_at, _after.time AS ended_at)"
            ),
        }
    )
    boundaries_df = boundaries_df.filter("_starts OR _ends").drop("_before", "_after")
    is_run_start = col("_starts") if counted is None else col("_starts") & counted
    return (
        window.over(
            boundaries_df,
            _runs=sum_before(is_run_start.cast("int")),
            _next=next_in_group(col("_edge")),
        )
        .filter(is_run_start)
        .withColumn("_end", expr("IF(_ends, _edge, _next)"))
        .selectExpr(
            *df.columns,
            "_runs + 1 AS run_no",
            "_end._position - _position + 1 AS run_rows",
            "_end.last_at",
            "_end.ended_at",
        )
    )
