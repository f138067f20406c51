"""Build chat training examples by prefix-target expansion, with one example per assistant turn.

Each example contains all turns up to and including the reply, and loss is computed only on the reply. The turn format is

    <|im_start|>role NEWLINE text<|im_end|> NEWLINE

Roles and texts are escaped by inserting a backslash after every `<` that precedes `|` or a backslash. Escaped text never
contains `<|`, which prevents special token injection. Removing the inserted backslashes restores the original.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    array_remove,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    inline,
    lead,
    least,
    length,
    lit,
    pmod,
    regexp_replace,
    replace,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from millwright.llm.corpus import let, text_or_empty
from millwright.operators.frames import union_by_name
from millwright.session import get_shuffle_partitions

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"

_ESCAPED_LINE_BREAK = "<\\n"
# Total example size is quadratic in conversation length. Above this threshold, expansion is split across tasks.
_CHARS_PER_TASK = 16 << 20


def build_prefix_target_examples(
    turns: DataFrame, keep_unanswered: bool = False
) -> DataFrame:
    """Return one row per assistant turn: `conv_id`, cumulative `n_turns`, formatted `text`, `loss_start` and `loss_end`.

    The loss span covers the escaped reply, as zero-based code point offsets with an exclusive end. With
    `keep_unanswered`, a conversation that does not end with a reply also produces an example with all its turns and a
    null span, so no turn is dropped. `is_last` marks each conversation's longest example.

    Turns are ordered by `turn` (nulls last), then by role and text. Duplicate rows are kept as separate turns. A null
    role or text is treated as empty, and rows with a null `conv_id` form one conversation. Other columns are ignored,
    and empty input gives empty output. Each example is a single value, so a conversation must fit in a task's memory.
    """
    return union_by_name(*_build_short_and_long_examples(turns, keep_unanswered))


def round_trip_digests(turns: DataFrame) -> DataFrame:
    """Compute `conversation_digests` for the output of `build_prefix_target_examples`, including unanswered turns.

    Examples are parsed in the partition that builds them, so only long conversations need another shuffle.
    """
    return union_by_name(
        *map(
            conversation_digests,
            _build_short_and_long_examples(turns, keep_unanswered=True),
        )
    )


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Compute per-conversation counts and checksums for validating examples against their source.

    `n_turns` and `turns_sha256` (over each turn's role, newline, text and newline) come from parsing the last
    example. `loss_chars` and `loss_sha256` cover the text of all loss spans in order, and `formatted_chars` is
    the total length of all examples.
    """

    def digest_turns(turns: Column) -> Column:
        lines = transform(
            turns, lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
        )
        turns_hash = sha2(array_join(lines, ""), 256)
        return struct(
            size(turns).cast("bigint").alias("n_turns"),
            turns_hash.alias("turns_sha256"),
        )

    parsed = examples.select(
        "conv_id",
        when(col("is_last"), let(parse_turns(col("text")), digest_turns)).alias(
            "whole"
        ),
        struct("loss_start", extract_target_text().alias("reply")).alias("loss"),
        length("text").alias("chars"),
    )
    aggregated = parsed.groupBy("conv_id").agg(
        F.max("whole").alias("whole"),
        array_join(sort_array(collect_list("loss"))["reply"], "").alias("trained"),
        F.sum("chars").alias("formatted_chars"),
    )
    return aggregated.select(
        "conv_id",
        "whole.*",
        length("trained").cast("bigint").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def extract_target_text(
    text: str = "text", start: str = "loss_start", end: str = "loss_end"
) -> Column:
    """Return the unescaped text of an example's loss span, or null if it has no span."""
    return _unescape(
        substring(
            text, (col(start) + 1).cast("int"), (col(end) - col(start)).cast("int")
        )
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text into an array of structs with each turn's original `role` and `text`."""

    def parse_turn(formatted_turn: Column) -> Column:
        def to_struct(header_and_body: Column) -> Column:
            role = replace(
                replace(header_and_body[0], lit(TURN_START)),
                lit(_ESCAPED_LINE_BREAK),
                lit("\n"),
            )
            return struct(
                _unescape(role).alias("role"),
                _unescape(header_and_body[1]).alias("text"),
            )

        return let(split(formatted_turn, "\n", 2), to_struct)

    return transform(array_remove(split(text, rf"\Q{TURN_END}\E"), ""), parse_turn)


def _escape(text: Column) -> Column:
    return regexp_replace(text, r"<(?=[|\\])", r"<\\")


def _unescape(text: Column) -> Column:
    return replace(text, lit("<\\"), lit("<"))


def _build_short_and_long_examples(
    turns: DataFrame, keep_unanswered: bool
) -> tuple[DataFrame, DataFrame]:
    """Return examples for short conversations (still partitioned by `conv_id`) and long ones (split across tasks)."""
    expanded_chars = aggregate(
        "targets", lit(0).cast("bigint"), lambda acc, target: acc + target["end"]
    )
    num_partitions = get_shuffle_partitions(turns.sparkSession)
    num_tasks = least(
        ceil(expanded_chars / _CHARS_PER_TASK), size("targets"), lit(num_partitions)
    )
    transcripts = _build_transcripts(turns, keep_unanswered).withColumns(
        {"tasks": num_tasks, "last": array_max("targets.n_turns")}
    )
    long_transcripts = (
        transcripts.filter(col("tasks") > 1)
        .withColumn("task", explode(sequence(lit(0), col("tasks") - 1)))
        .repartitionById(
            num_partitions,
            pmod(F.hash("conv_id") + col("task"), num_partitions).cast("int"),
        )
        .withColumn(
            "targets",
            F.filter("targets", lambda _, index: index % col("tasks") == col("task")),
        )
    )
    return _explode_examples(transcripts.filter(col("tasks") <= 1)), _explode_examples(
        long_transcripts
    )


def _explode_examples(conversations: DataFrame) -> DataFrame:
    reply_end = col("end") - len(TURN_END)
    return conversations.select(
        "conv_id", "transcript", "last", inline("targets")
    ).select(
        "conv_id",
        "n_turns",
        substring("transcript", 1, col("end").cast("int")).alias("text"),
        (reply_end - col("reply_chars")).alias("loss_start"),
        when(col("reply_chars").isNotNull(), reply_end).alias("loss_end"),
        (col("n_turns") == col("last")).alias("is_last"),
    )


def _build_transcripts(turns: DataFrame, keep_unanswered: bool) -> DataFrame:
    """Build one formatted transcript per conversation, with each example's end offset in `targets`."""
    escaped_role = replace(_escape(col("role")), lit("\n"), lit(_ESCAPED_LINE_BREAK))
    turn_window = Window.partitionBy("conv_id").orderBy(
        col("turn").asc_nulls_last(), "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    formatted_turns = (
        turns.select(
            "conv_id",
            "turn",
            text_or_empty("role").alias("role"),
            text_or_empty().alias("text"),
        )
        .repartition("conv_id")
        .withColumn("body", _escape(col("text")))
        .withColumn(
            "written",
            concat(lit(TURN_START), escaped_role, lit("\n"), "body", lit(TURN_END)),
        )
        .select(
            "conv_id",
            "written",
            row_number().over(turn_window).cast("bigint").alias("n_turns"),
            F.sum(length("written")).over(cumulative_window).alias("end"),
            when(col("role") == TRAINED_ROLE, length("body")).alias("reply_chars"),
            lead("role").over(turn_window).isNull().alias("is_last"),
        )
    )
    ends_example = col("reply_chars").isNotNull() | (
        col("is_last") & lit(keep_unanswered)
    )
    return formatted_turns.groupBy("conv_id").agg(
        array_join(
            sort_array(collect_list(struct("n_turns", "written")))["written"], ""
        ).alias("transcript"),
        sort_array(
            collect_list(when(ends_example, struct("n_turns", "end", "reply_chars")))
        ).alias("targets"),
    )
