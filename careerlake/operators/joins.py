"""Join operators that tolerate skewed keys."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
)

from careerlake.operators.windows import SplitWindow, previous_non_null
from careerlake.sources.scratch import materialize

MAX_BROADCAST_BYTES = 32 * 2**20
ROW_OVERHEAD_BYTES = 64
FILTER_WORD_BITS = 20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def lookup(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a lookup `table` that has one row per key, using null-safe equality.

    Adaptive query execution broadcasts `table` if it is small and otherwise splits the skewed
    partitions of `df`. Skew handling requires both sides to come directly from a shuffle, which is
    not the case for a table just grouped by the join key. Joining on a struct forces that shuffle.
    """
    value_cols = [name for name in table.columns if name not in on]
    lookup_df = table.select(struct(*on).alias("_lookup_key"), *value_cols)
    return df.join(lookup_df, struct(*on) == col("_lookup_key"), how).drop(
        "_lookup_key"
    )


def broadcast_if_small(table: DataFrame, row_bytes: Column | int = 0) -> DataFrame:
    """Add a broadcast hint if the table's estimated size is at most `MAX_BROADCAST_BYTES`.

    `row_bytes` is the size of a row's strings and arrays. A larger table is returned unchanged
    and falls back to a shuffle join.
    """
    size = (
        table.agg(F.sum(lit(ROW_OVERHEAD_BYTES) + zeroifnull(lit(row_bytes)))).first()[
            0
        ]
        or 0
    )
    return broadcast(table) if size <= MAX_BROADCAST_BYTES else table


def bloom_prefilter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter `df` to rows that match `keys_df`, plus some false positives, without shuffling it.

    Use this before an exact join. The key columns need the same names and types on both sides.
    The Bloom filter is capped at `2 ** FILTER_WORD_BITS` 64-bit words regardless of the key count,
    so the false positive rate climbs beyond roughly ten million keys.
    """
    key_hash = xxhash64(*keys_df.columns)
    word_index = shiftrightunsigned(key_hash, 64 - FILTER_WORD_BITS)
    one = lit(1).cast("bigint")
    bit_positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int") for i in range(4)
    )
    bitmask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        bitmask.bitwiseAND(col("_bits")) == bitmask
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")


def as_of_join(
    requests: DataFrame,
    states: DataFrame,
    key: str,
    time: str,
    tie_break: str,
    value: str,
) -> DataFrame:
    """Join each request to the `value` of its key's latest state at or before its `time`.

    Both sides need the columns `key`, `time` and `tie_break`. Ties on `time` resolve to the state
    with the greatest `tie_break`, and a state with a null time is treated as the oldest.
    Duplicate rows are dropped. The two sides are unioned and sorted into one timeline, so a hot
    key cannot cause a row explosion.
    """
    timeline = requests.withColumn("_is_request", lit(True)).unionByName(
        states.select(key, time, tie_break, value, lit(False).alias("_is_request")),
        allowMissingColumns=True,
    )
    window = SplitWindow(timeline, [key], [time, "_is_request", tie_break])
    matched_df = window.over(
        timeline.distinct(), _state=previous_non_null(col(value))
    ).filter("_is_request")
    return matched_df.select(*requests.columns, col("_state").alias(value))


def process_requests_in_batches(
    requests: DataFrame, size: int, answer: Callable[[Sequence[Row]], DataFrame]
) -> DataFrame:
    """Process batches of requests, such as probes or weight sets, that each apply to all players.

    `answer` receives at most `size` requests to send to the tasks of a single scan. Additional
    requests cost extra scans rather than extra memory.
    """
    head_rows = requests.limit(size + 1).collect()
    if len(head_rows) <= size:
        return answer(head_rows)
    batches = batched(
        requests.repartition(requests.count() // size).toLocalIterator(), size
    )
    return union_all(materialize(answer(batch), "portion") for batch in batches)
