r"""Build one training example per assistant turn, with all preceding turns as context.

Each turn is rendered as ``<turn>ROLE<says>TEXT</turn>`` followed by a newline. A marker inside a
role or text is escaped by inserting a backslash after its ``<``, in addition to any already there,
so ``</turn>`` becomes ``<\/turn>``. Other text is unchanged, and escaping is reversible.

Only built-in expressions are used. A short conversation needs one shuffle and produces one row per
example. A long one is split into parts with a bounded number of turns, and each example has one row
per part, so that no row, group or task has to hold the entire conversation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    bool_or,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    explode,
    expr,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from logwarden import settings
from logwarden.llm.corpus import sanitize_text
from logwarden.operators.joins import skew_join
from logwarden.scratch import materialize, materialize_with_metrics

ASSISTANT = "assistant"
TURNS_PER_PART = 256
TURN_START = "<turn>"
TEXT_START = "<says>"
TURN_END = "</turn>\n"

_EXAMPLE_COLUMNS = (
    "conv_id n_turns is_last in_parts part text loss_start loss_length".split()
)
_MARKER_SUFFIX_PATTERN = r"(\\*+(?:/?turn|says)>)"


def escape(text: Column) -> Column:
    """Escape any chat template markers in ``text``."""
    return regexp_replace(text, f"<{_MARKER_SUFFIX_PATTERN}", r"<\\$1")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return regexp_replace(text, rf"<\\{_MARKER_SUFFIX_PATTERN}", "<$1")


def expand_conversations(
    turns: DataFrame, keep_unanswered: bool = False, part_turns: int = TURNS_PER_PART
) -> DataFrame:
    """Expand conversations into one training example per assistant reply.

    ``turns`` has columns ``conv_id, turn, role, text``. The result has columns
    ``conv_id, n_turns, is_last, in_parts, part, text, loss_start, loss_length``.

    An example's ``text`` contains the first ``n_turns`` turns. The loss mask covers only the final
    reply: ``loss_length`` code points from zero-based offset ``loss_start``. ``is_last`` marks an
    example that contains the entire conversation. With ``keep_unanswered``, a conversation that
    does not end in a reply also gets such an example, with an empty mask, so that no turn is lost.

    Conversations longer than ``part_turns`` turns are split into parts of that size and flagged
    ``in_parts``. Each part is a row with its own loss mask, and concatenating the texts in ``part``
    order gives the full example.

    A null role or text is treated as an empty string. Turns are ordered by ``turn`` (nulls last),
    then by role and text; duplicate rows count as separate turns. Rows with a null ``conv_id`` form
    a single conversation. Empty input produces empty output.
    """
    if part_turns < 1:
        raise ValueError(f"a part needs at least one turn, not {part_turns}")
    turn = struct(
        isnull("turn").alias("unnumbered"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    keyed = turns.select(
        "conv_id", _conversation_join_key().alias("conv"), turn.alias("turn")
    )
    long_convs, metrics = materialize_with_metrics(
        keyed.groupBy("conv").count().filter(col("count") > part_turns).select("conv"),
        size=count("*"),
    )
    short_convs = (
        skew_join(keyed, long_convs, ["conv"], "left_anti")
        if metrics["size"]
        else keyed
    )
    unsplit = short_convs.groupBy("conv_id").agg(
        _collect_sorted_turns(),
        count("*").alias("size"),
        lit(0).cast("bigint").alias("part"),
    )
    examples = _build_reply_parts(
        _render_parts(unsplit, keep_unanswered, part_turns), part_turns, in_parts=False
    )
    if not metrics["size"]:
        return examples
    raw_parts = _split_into_parts(
        skew_join(keyed, long_convs, ["conv"], "left_semi"), part_turns
    )
    parts = materialize(_render_parts(raw_parts, keep_unanswered, part_turns))
    replies = _build_reply_parts(_spread(parts), part_turns, in_parts=True)
    return examples.unionByName(replies).unionByName(_build_context_parts(parts))


def parse_turns(text: Column | str) -> Column:
    """Parse an example into an array of unescaped ``role, text`` structs, one per turn."""

    def parse_turn(turn: Column) -> Column:
        role = substr(substring_index(turn, TEXT_START, 1), lit(len(TURN_START) + 1))
        content = substring_index(turn, TEXT_START, -1)
        return struct(unescape(role).alias("role"), unescape(content).alias("text"))

    return transform(array_remove(split(text, TURN_END), ""), parse_turn)


def reconstruct_conversations(examples: DataFrame) -> DataFrame:
    """Reconstruct ``conv_id, turns, trained, formatted_chars`` from example texts and loss masks.

    ``turns`` is parsed from the ``is_last`` example, or null if there is none. ``trained`` is all
    text covered by the loss masks, unescaped and in order. ``formatted_chars`` is the total length
    of all examples. Unlike the input, each output row holds an entire conversation.
    """
    reply = unescape(col("text").substr(col("loss_start") + 1, col("loss_length")))
    trainable = when(col("loss_length") > 0, struct("n_turns", reply.alias("text")))
    replies = sort_array(collect_list(trainable))["text"]
    last = sort_array(collect_list(when(col("is_last"), struct("part", "text"))))[
        "text"
    ]
    aggregations = [
        when(bool_or("is_last"), parse_turns(array_join(last, ""))).alias("turns"),
        array_join(replies, "").alias("trained"),
        F.sum(length("text")).alias("formatted_chars"),
    ]
    # Short conversations are already co-located, so aggregate them separately to avoid a shuffle.
    short_convs, long_convs = (
        examples.filter(col("in_parts") == in_parts)
        .groupBy("conv_id")
        .agg(*aggregations)
        for in_parts in (False, True)
    )
    return short_convs.unionByName(long_convs)


def _conversation_join_key() -> Column:
    """Build a non-null join key that is unique per ``conv_id``."""
    return concat_ws(":", lit(""), "conv_id")


def _collect_sorted_turns() -> Column:
    return sort_array(collect_list("turn")).alias("turns")


def _split_into_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Split conversations into ``conv_id, size, part, turns``; ``size`` is the total turn count.

    Turns are numbered within sorted range partitions, so only the per-partition counts are summed
    for each conversation. Rows are salted with their source partition ID, so that a large number of
    duplicates is also split across partitions.
    """
    partitioned = materialize(
        turns.withColumn("origin", spark_partition_id())
        .repartitionByRange("conv", "turn", "origin")
        .sortWithinPartitions("conv", "turn")
        .withColumns(
            {"range": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    )
    conv_window = Window.partitionBy("conv")
    offset = F.sum("n").over(conv_window.orderBy("range")) - col("n")
    partition_offsets = (
        partitioned.groupBy("conv", "range")
        .agg(count("*").alias("n"), F.min("serial").alias("first"))
        .withColumns({"earlier": offset, "size": F.sum("n").over(conv_window)})
    )
    part = expr(f"(earlier + serial - first) DIV {part_turns}").alias("part")
    numbered = partitioned.join(partition_offsets, ["conv", "range"])
    return numbered.groupBy("conv_id", "size", part).agg(_collect_sorted_turns())


def _render_parts(
    parts: DataFrame, keep_unanswered: bool, part_turns: int
) -> DataFrame:
    """Return each part's ``rendered`` turns and the ``endings`` of examples that end in it."""

    def render_turn(turn: Column) -> Column:
        role = escape(turn["role"])
        text = escape(turn["text"])
        return concat(lit(TURN_START), role, lit(TEXT_START), text, lit(TURN_END))

    def build_ending(turn: Column, index: Column) -> Column:
        n_turns = col("part") * part_turns + index + 1
        return struct(
            n_turns.alias("n_turns"),
            (n_turns == col("size")).alias("is_last"),
            (turn["role"] == ASSISTANT).alias("is_reply"),
        )

    def ends_example(ending: Column) -> Column:
        return ending["is_reply"] | (ending["is_last"] & keep_unanswered)

    return parts.select(
        "conv_id",
        "part",
        transform("turns", render_turn).alias("rendered"),
        F.filter(transform("turns", build_ending), ends_example).alias("endings"),
    )


def _build_reply_parts(parts: DataFrame, part_turns: int, in_parts: bool) -> DataFrame:
    """Build the final part of each example, which contains the reply."""
    position = (col("n_turns") - col("part") * part_turns).cast("int")
    template_length = len(TURN_START + ASSISTANT + TEXT_START + TURN_END)
    reply_length = length(element_at("rendered", position)) - template_length
    return (
        _explode_endings(parts, "rendered")
        .withColumn("in_parts", lit(in_parts))
        .withColumn("text", array_join(F.slice("rendered", 1, position), ""))
        .withColumn("loss_length", when(col("is_reply"), reply_length).otherwise(0))
        .withColumn("loss_start", length("text") - len(TURN_END) - col("loss_length"))
        .select(*_EXAMPLE_COLUMNS)
    )


def _build_context_parts(parts: DataFrame) -> DataFrame:
    """Build each example's preceding parts. Text is shuffled once, then replicated locally."""
    required = parts.filter("part > 0").selectExpr(
        "conv_id", "endings", "explode(sequence(0L, part - 1)) AS part"
    )
    texts = parts.select("conv_id", "part", array_join("rendered", "").alias("text"))
    joined = _spread(required).join(
        _spread(texts).drop("conv_id").hint("merge"), ["conv", "part"]
    )
    return (
        _explode_endings(joined, "text")
        .withColumns(
            {"in_parts": lit(True), "loss_start": lit(0), "loss_length": lit(0)}
        )
        .select(*_EXAMPLE_COLUMNS)
    )


def _explode_endings(parts: DataFrame, passthrough_col: str) -> DataFrame:
    columns = ["conv_id", "part", passthrough_col]
    return parts.select(*columns, explode("endings").alias("ending")).select(
        *columns, "ending.*"
    )


def _spread(parts: DataFrame) -> DataFrame:
    """Repartition to a fixed count so AQE cannot coalesce small parts that fan out later."""
    num_partitions = settings.SHUFFLE_PARTITIONS.of(parts.sparkSession)
    return parts.withColumn("conv", _conversation_join_key()).repartition(
        num_partitions, "conv", "part"
    )
