"""Skew-safe latest-row, top-k, rank and quantile operators that never send a whole group to one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    row_number,
    when,
)

from careerlake.functions.values import descending_score_key
from careerlake.operators.joins import lookup
from careerlake.operators.windows import SLICE_COLUMN, SplitWindow, sum_before
from careerlake.sources.scratch import materialize


def get_latest_rows(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key in ascending `order_by` order, for batch or streaming input.

    Partial aggregation keeps one row per key in each task before the shuffle, so hot keys cause no skew.
    """
    value_cols = ", ".join(name for name in df.columns if name not in key_cols)
    latest_row = expr(
        f"max_by(struct({value_cols}), struct({', '.join(order_by)})) AS winner"
    )
    return df.groupBy(*key_cols).agg(latest_row).select(*key_cols, "winner.*")


def with_row_number(
    df: DataFrame, order_by: Sequence[str], name: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group, in ascending `order_by` order with nulls first."""
    numbered = SplitWindow(df, group_cols, order_by).over(
        df, _before=sum_before(lit(1))
    )
    return numbered.selectExpr(*df.columns, f"_before + 1 AS {name}")


def top_k(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows per group in ascending `order_by` order, with a 1-based `place`.

    Spark applies a small limit within each task before the shuffle. When `k` reaches the window
    group limit threshold, this falls back to numbering all rows.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if k < threshold:
        window = Window.partitionBy(*group_cols).orderBy(*order_by)
        return df.withColumn("place", row_number().over(window)).filter(f"place <= {k}")
    sort_keys = {f"_key{i}": key for i, key in enumerate(order_by)}
    keyed = df.select("*", *sort_keys.values()).toDF(*df.columns, *sort_keys)
    top_rows = with_row_number(keyed, list(sort_keys), "place", group_cols).filter(
        f"place <= {k}"
    )
    return top_rows.selectExpr(*df.columns, "int(place) AS place")


def value_counts(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """For each group and distinct non-null value, count rows `equal` to it, `below` it and in `total`."""
    non_null = df.filter(col(value_col).isNotNull())
    counts = materialize(
        non_null.groupBy(*group_cols, value_col).agg(count("*").alias("equal")),
        "counts",
    )
    cumulative = SplitWindow(counts, group_cols, [value_col]).over(
        counts, below=sum_before(col("equal"))
    )
    return lookup(
        cumulative.drop(SLICE_COLUMN),
        counts.groupBy(*group_cols).agg(F.sum("equal").alias("total")),
        group_cols,
    )


def rank_by_score(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    score_col: str = "score",
    name: str = "place",
) -> DataFrame:
    """Add each row's rank by descending score within its group, with gaps after ties.

    A null score gets a null rank. Rows are range-partitioned by score and sorted once, but the
    input is scanned several times.
    """
    keyed = df.withColumn(
        "_standing", coalesce(descending_score_key(score_col), lit(float("inf")))
    )
    ranked = (
        SplitWindow(keyed, group_cols, ["_standing"])
        .rank(keyed, name)
        .drop("_standing")
    )
    return ranked.withColumn(name, when(isnotnull(score_col), col(name)))


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute one column per named quantile, interpolating linearly between sorted non-null values."""
    counts = value_counts(df, group_cols, value_col)

    def quantile(probability: float) -> Column:
        position = f"{probability!r}D * (total - 1)"
        lower, upper = (
            f"max(IF({round_fn}({position}) BETWEEN below AND below + equal - 1, {value_col}, NULL))"
            for round_fn in ("floor", "ceil")
        )
        return expr(
            f"{lower} + max({position} - floor({position})) * ({upper} - {lower})"
        )

    return counts.groupBy(*group_cols).agg(
        *(quantile(p).alias(name) for name, p in probabilities.items())
    )
