"""Format conversations as training windows within a token budget, using only Spark SQL.

Each conversation's tokens are divided into overlapping frames at a fixed stride. A turn is assigned
to the first frame that contains its end, and is repeated as history in the next frame if it falls
entirely within their overlap. The assignment follows from the turn's token prefix sum, so no task
has to scan a whole conversation, however long it is.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    first,
    isnull,
    length,
    lit,
    regexp_count,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from careerlake.llm.chat_template import (
    ROLE_DELIMITERS,
    BOS_TOKEN,
    format_turn,
    parse_turns,
    unescape,
)
from careerlake.operators.windows import (
    SplitWindow,
    next_in_group,
    first_in_group,
    previous_non_null,
    sum_before,
)

SPECIAL_TOKENS_PER_TURN = 2
_SORT_KEY_CHARS = 32


def count_words_and_signs(text: Column) -> Column:
    """Estimate tokens without a tokenizer by counting alphanumeric runs and individual symbols."""
    return regexp_count(text, lit(r"[\p{L}\p{N}]++|\S"))


def format_windows(
    turns: DataFrame,
    budget: int = 1024,
    history: int = 256,
    count_tokens: Callable[[Column], Column] = count_words_and_signs,
    learn_stop: bool = False,
) -> DataFrame:
    """Group rows of `conv_id`, `turn`, `role` and `text` into windows of complete turns.

    Every window starts with the conversation's leading system turn, if any, and repeats up to
    `history` tokens of preceding turns. A response stays with its prompt whenever both fit. An
    exchange that no single frame contains gets its own window, without history. So does a single
    turn that exceeds `budget`: it is not truncated, and is flagged `over_budget`.

    Returns `conv_id`, `first_turn` (the number of turns introduced by earlier windows), `text`,
    `tokens`, `over_budget`, `n_repeated` (leading turns repeated from an earlier window) and
    `loss_spans`: the zero-based `start` and `length`, in code points, of each non-repeated
    assistant text, including its closing delimiter if `learn_stop` is set.

    A null text or role is treated as empty, and rows with a null `conv_id` form one conversation.
    Null turn numbers sort last, ties are broken by role and then content, and duplicate rows are
    kept as separate turns. Other columns are ignored, and empty input produces no windows.
    """
    if not 0 <= history < budget:
        raise ValueError("The history must be at least 0 and below the budget")
    framed_turns = _assign_frames(
        _with_prefix_sums(turns, count_tokens), budget, history
    )
    turn_struct = struct("position", "repeated", "tokens", "is_answer", "formatted")
    windows = (
        framed_turns.groupBy("conv_id", "frame")
        .agg(
            F.min(when(~col("repeated"), col("position"))).alias("first_turn"),
            sort_array(collect_list(turn_struct)).alias("members"),
            first("system").alias("system"),
        )
        .dropna(subset="first_turn")
    )
    members_with_system = expr(
        """IF(system.tokens = 0 OR first_turn = 0, members, array_prepend(members, named_struct(
            'position', 0L, 'repeated', true, 'tokens', system.tokens,
            'is_answer', false, 'formatted', system.formatted)))"""
    )
    token_count = expr("aggregate(members.tokens, 1L, (total, more) -> total + more)")
    return windows.withColumn("members", members_with_system).select(
        "conv_id",
        "first_turn",
        concat_ws("", lit(BOS_TOKEN), "members.formatted").alias("text"),
        token_count.alias("tokens"),
        (token_count > budget).alias("over_budget"),
        expr("size(filter(members, member -> member.repeated)) AS n_repeated"),
        _build_loss_spans(learn_stop).alias("loss_spans"),
    )


def _with_prefix_sums(
    turns: DataFrame, count_tokens: Callable[[Column], Column]
) -> DataFrame:
    """Format each turn and add its position, token prefix sum, adjacent turns and system turn."""
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    # Sort keys are sampled, so use a prefix and a hash of the text to keep them small.
    sort_key = struct(
        isnull("turn"),
        "turn",
        role,
        substring(text, 1, _SORT_KEY_CHARS),
        xxhash64(text),
    )
    formatted_turns = turns.select(
        "conv_id",
        sort_key.alias("order"),
        (role == "assistant").alias("is_answer"),
        (role == "system").alias("is_system"),
        (count_tokens(text) + SPECIAL_TOKENS_PER_TURN).cast("bigint").alias("tokens"),
        format_turn(role, text).alias("formatted"),
    )
    neighbour_struct = struct("is_answer", "is_system", "tokens")
    system_struct = expr(
        "struct(IF(is_system, tokens, 0) AS tokens, IF(is_system, formatted, '') AS formatted)"
    )
    enriched_turns = SplitWindow(formatted_turns, ["conv_id"], ["order"]).over(
        formatted_turns,
        position=sum_before(lit(1)),
        tokens_before=sum_before(col("tokens")),
        before=previous_non_null(neighbour_struct),
        after=next_in_group(neighbour_struct),
        system=first_in_group(system_struct),
    )
    return enriched_turns.withColumn("system", coalesce("system", system_struct))


def _assign_frames(turns: DataFrame, budget: int, history: int) -> DataFrame:
    """Assign each turn to a `frame`, and add a `repeated` copy if it is history in the next one.

    Frame `k` covers `room` tokens starting at `k * stride`, excluding the system turn. An exchange
    that needs its own window gets a negative frame number.
    """
    column_exprs = {
        "room": f"greatest({budget} - 1 - system.tokens, 1)",
        "stride": f"room - least({history}, room DIV 2)",
        "prompt": """IF(is_answer AND NOT before.is_answer AND NOT before.is_system
            AND before.tokens + tokens <= room, before.tokens, 0)""",
        "answer": """IF(after.is_answer AND NOT is_answer AND NOT is_system
            AND tokens + after.tokens <= room, after.tokens, 0)""",
        "start": "greatest(tokens_before - system.tokens - prompt, 0)",
        "end": "tokens_before - system.tokens + tokens + answer",
        "home": "greatest(end - room + stride - 1, 0) DIV stride",
    }
    for name, sql in column_exprs.items():
        turns = turns.withColumn(name, expr(sql))
    repeated_sql = (
        "explode(IF(start >= (home + 1) * stride, array(false, true), array(false)))"
    )
    return turns.withColumn("repeated", expr(repeated_sql)).withColumn(
        "frame", expr("IF(start >= home * stride, home + int(repeated), -1 - start)")
    )


def _build_loss_spans(learn_stop: bool) -> Column:
    opening_len, closing_len = map(len, ROLE_DELIMITERS["assistant"])
    masked_len = opening_len if learn_stop else opening_len + closing_len
    span_sql = f"struct(done.at + {opening_len} AS start, length(turn.formatted) - {masked_len} AS length)"
    return expr(f"""aggregate(
            members,
            struct({len(BOS_TOKEN)} AS at, array()::array<struct<start: int, length: int>> AS spans),
            (done, turn) -> struct(
                done.at + length(turn.formatted) AS at,
                IF(turn.is_answer AND NOT turn.repeated, array_append(done.spans, {span_sql}),
                    done.spans) AS spans),
            done -> done.spans)""")


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse each window into its non-repeated `turns` and the unescaped `loss_text` of its spans."""
    turns = F.filter(parse_turns("text"), lambda _, i: i >= col("n_repeated"))
    span_texts = transform(
        "loss_spans",
        lambda span: unescape(substring("text", span.start + 1, span["length"])),
    )
    return windows.withColumns({"turns": turns, "loss_text": concat_ws("", span_texts)})


def compute_conversation_digests(windows: DataFrame) -> DataFrame:
    """Compute counts and checksums per conversation, to reconcile the windows with their source.

    `turns_sha256` covers the role and text of every turn, each followed by a newline. SHA-256 has
    no partial aggregation, so unlike formatting, this collects each conversation into one row.
    """

    def ordered_sha256(text: Column | str) -> Column:
        parts = sort_array(
            collect_list(struct("first_turn", concat(text).alias("text")))
        )
        return sha2(concat_ws("", parts["text"]), 256)

    serialized_turns = expr(
        r"concat_ws('', transform(turns, t -> t.role || '\n' || t.text || '\n'))"
    )
    return (
        parse_windows(windows)
        .groupBy("conv_id")
        .agg(
            F.sum(size("turns")).alias("n_turns"),
            ordered_sha256(serialized_turns).alias("turns_sha256"),
            F.sum(length("loss_text")).alias("loss_chars"),
            ordered_sha256("loss_text").alias("loss_sha256"),
            F.sum(length("text")).alias("formatted_chars"),
            count("*").alias("n_windows"),
            F.max("tokens").alias("max_window_tokens"),
        )
    )
