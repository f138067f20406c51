"""Repair conversations so user and assistant alternate after an optional system turn, ending with the assistant.

Each turn is assigned its first matching fault: *blank* if it contains only ASCII whitespace, *duplicate* if an earlier
turn has the same role and text, or *truncated* if it does not end with `.`, `!` or `?`. Keeping a turn costs 0, changing
its role or inserting an empty turn costs 2, and deleting a turn costs 3. Blank and duplicate turns must be deleted, and
retaining a truncated turn costs 1 extra. The cheapest repair is chosen, with ties broken by the smallest audit string
(see `edit_paths`).

A task processes one *segment* of turns at a time. Most conversations fit in one segment and are shuffled once. Longer
ones go through a distributed sort and are split into several. At most 16 edges per segment are aggregated to find each
segment's entry and end states in the optimal repair. Segments are then repaired independently, like short conversations.
"""

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    floor,
    get,
    inline,
    isnotnull,
    lag,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    row_number,
    rpad,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_subtract,
    unhex,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from millwright.functions.rules import any_of, first_failed_rule
from millwright.llm import edit_paths
from millwright.llm.corpus import text_or_empty
from millwright.operators.frames import union_by_name
from millwright.operators.joins import (
    hot_key_hashes,
    join_lookup,
    null_safe_join,
    materialize_if_large,
)
from millwright.operators.ranking import with_rank
from millwright.sources.scratch import materialize, write_scratch

SEGMENT_TURNS = 1000

_FAULTS = {
    "blank": edit_paths.BLANK,
    "duplicate": edit_paths.DUPLICATE,
    "truncated": edit_paths.TRUNCATED,
}
_COUNTS = ("gaps", *_FAULTS, "illegal", "cost")
_RESULT = pa.struct({"edit": pa.string(), "index": pa.int32(), "role": pa.string()})
_PLAN = pa.struct(
    {"cost": pa.int64(), "audit": pa.string(), "results": pa.list_(_RESULT)}
)
_TRANSITIONS = pa.list_(pa.struct(dict.fromkeys(edit_paths.Edge._fields, pa.int32())))
_ROUTE = pa.list_(
    pa.struct({"entry": pa.int32(), "end": pa.int32(), "first_turn": pa.int64()})
)
_REPORT = pa.schema(
    dict.fromkeys(("conv_id", *_COUNTS), pa.int64())
    | dict.fromkeys(("audit", "repaired_sha256"), pa.string())
)
_ROWS_PER_BATCH = 1000


def repair_conversations(
    turns: DataFrame, segment_turns: int = SEGMENT_TURNS
) -> DataFrame:
    """Return the repaired turns: `conv_id`, `turn` renumbered from 0, `role`, `text` and a one-letter `edit` code.

    Turns are ordered by `turn` (nulls first), then by role and text, so identical rows after the first are duplicates.
    Roles are compared by their first letter. A null role or text is treated as empty, and rows with a null `conv_id`
    form one conversation. Other columns are ignored, and empty input gives empty output. `segment_turns` does not
    affect the result.
    """
    segments = union_by_name(*_repair_short_and_long(turns, None, segment_turns))
    exploded = segments.select("conv_id", "first_turn", posexplode("repaired"))
    return exploded.select(
        "conv_id", (col("first_turn") + col("pos")).alias("turn"), "col.*"
    )


def repair_report(
    turns: DataFrame,
    expected: DataFrame | None = None,
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Report the faults found and edits made by `repair_conversations`, with one row per conversation.

    `gaps` counts missing numbers between the first and last `turn`; `blank`, `duplicate` and `truncated` count faulty
    turns; and `illegal` counts invalid role transitions between adjacent turns. These are followed by the repair's
    `cost` and `audit`, and `repaired_sha256`, computed over one `role:text` line per repaired turn. A `conv_id` in
    `expected` that has no turns is reported with zero counts, an empty audit and the hash of the empty string.

    Hashing is sequential, so the repaired segments of a long conversation are streamed through a single task.
    """
    lines = transform(
        "repaired", lambda turn: concat(turn["role"], lit(":"), turn["text"])
    )
    columns = (
        "conv_id",
        "segment",
        *_COUNTS,
        "audit",
        array_join(lines, "\n").cast("binary").alias("lines"),
    )
    short_df, *long_dfs = (
        segments.select(*columns)
        for segments in _repair_short_and_long(turns, expected, segment_turns)
    )
    sorted_dfs = [
        segments.repartition("conv_id").sortWithinPartitions("conv_id", "segment")
        for segments in long_dfs
    ]
    return union_by_name(short_df, *sorted_dfs).mapInArrow(
        _build_reports, from_arrow_schema(_REPORT)
    )


def _repair_short_and_long(
    turns: DataFrame, expected: DataFrame | None, segment_turns: int
) -> list[DataFrame]:
    """Return the repaired short conversations, followed by the repaired segments of long ones if any exist."""
    conv_id = col("conv_id").cast("bigint")
    rows = turns.select(
        conv_id,
        col("turn").cast("bigint"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    long_ids = write_scratch(
        rows.groupBy("conv_id").count().where(col("count") > segment_turns)
    )
    # Rows with a null role are placeholders for expected conversations, not real turns.
    all_rows = (
        rows
        if expected is None
        else union_by_name(rows, expected.select(conv_id).distinct())
    )
    if not long_ids.count:
        return [_apply_repairs(_segment_short_conversations(all_rows))]
    hot_hashes = hot_key_hashes(long_ids.rows, ["conv_id"], counted_in="count")
    short_df = join_lookup(
        all_rows, long_ids.rows, ["conv_id"], "left_anti", hot_hashes=hot_hashes
    )
    long_df = join_lookup(
        rows, long_ids.rows, ["conv_id"], "left_semi", hot_hashes=hot_hashes
    )
    return [
        _apply_repairs(_segment_short_conversations(short_df)),
        _apply_repairs(_segment_long_conversations(long_df, segment_turns)),
    ]


def _segment_short_conversations(turns: DataFrame) -> DataFrame:
    is_duplicate = (
        row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
        > 1
    )
    flagged = turns.repartition("conv_id").withColumns(
        {"is_repeat": is_duplicate, "segment": lit(0)}
    )
    route = {
        "entry": edit_paths.START,
        "end": edit_paths.DONE,
        "first_turn": 0,
        "turn_before": None,
        "role_before": "",
    }
    return _collect_segments(flagged).withColumns(
        {name: lit(value) for name, value in route.items()}
    )


def _segment_long_conversations(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Split long conversations into segments, adding optimal entry and end states and the previous turn's metadata."""
    with_ids = materialize(turns.withColumn("copy", monotonically_increasing_id()))
    content_hash = unhex(sha2(concat(sha2("role", 256), "text"), 256))
    ranked = with_rank(
        with_ids, "place", ["conv_id", "turn", "role", "text", "copy"]
    ).withColumn("said", content_hash)
    counts = ranked.groupBy("conv_id", "said").agg(
        F.min("place").alias("first_place"), count("*").alias("uses")
    )
    joined = join_lookup(
        ranked,
        materialize_if_large(counts.where(col("uses") > 1)),
        ["conv_id", "said"],
        "left",
        row_id="place",
    )
    derived_cols = {
        "is_repeat": col("place") > col("first_place"),
        "segment": floor(col("place") / segment_turns),
    }
    segments = materialize(_collect_segments(joined.withColumns(derived_cols)))

    transitions = arrow_udf(_compute_transitions, from_arrow_type(_TRANSITIONS))(
        "initials", "faults"
    ).alias("crossings")
    last_turn = element_at("rows", -1).dropFields("role", "text").alias("last")
    prev_turn = lag("last").over(Window.partitionBy("conv_id").orderBy("segment"))
    prev_turn_cols = prev_turn["turn"].alias("turn_before"), text_or_empty(
        prev_turn["initial"]
    ).alias("role_before")
    routes = (
        segments.select("conv_id", "segment", last_turn, transitions)
        .select(
            "conv_id", struct("segment", *prev_turn_cols, "crossings").alias("outline")
        )
        .groupBy("conv_id")
        .agg(sort_array(collect_list("outline")).alias("outline"))
        .withColumn(
            "route",
            arrow_udf(_compute_routes, from_arrow_type(_ROUTE))("outline.crossings"),
        )
        .select("conv_id", inline(arrays_zip("outline", "route")))
        .select("conv_id", "outline.*", "route.*")
    )
    return null_safe_join(segments, routes.drop("crossings"), ["conv_id", "segment"])


def _collect_segments(turns: DataFrame) -> DataFrame:
    """Aggregate each segment into sorted `rows`, plus role `initials` and `faults` strings with one letter per turn."""
    text = rtrim("text", lit(" \t\n\v\f\r"))
    fault_conditions = [
        text == "",
        col("is_repeat"),
        ~any_of(text.endswith(terminator) for terminator in ".!?"),
    ]
    fault = first_failed_rule(
        dict(zip(_FAULTS.values(), fault_conditions, strict=True)),
        otherwise=edit_paths.SOUND,
    )
    initial = rpad("role", 1, " ")
    row = struct(
        "turn",
        "role",
        "text",
        "is_repeat",
        initial.alias("initial"),
        fault.alias("fault"),
    )
    grouped = turns.withColumn("row", when(isnotnull("role"), row)).groupBy(
        "conv_id", "segment"
    )
    encoded_cols = {
        "initials": array_join("rows.initial", ""),
        "faults": array_join("rows.fault", ""),
    }
    return grouped.agg(sort_array(collect_list("row")).alias("rows")).withColumns(
        encoded_cols
    )


def _apply_repairs(segments: DataFrame) -> DataFrame:
    """Compute each segment's `repaired` turns, `audit` string and partial counts for the report."""

    def build_turn(result: Column) -> Column:
        source_turn = get("rows", result["index"])
        role = coalesce(result["role"], source_turn["role"])
        text = text_or_empty(source_turn["text"])
        return struct(
            role.alias("role"), text.alias("text"), result["edit"].alias("edit")
        )

    turn_numbers = array_distinct(
        array_compact(array_append("rows.turn", col("turn_before")))
    )
    gap_count = (
        try_subtract(array_max(turn_numbers), array_min(turn_numbers))
        - size(turn_numbers)
        + 1
    )
    illegal_count = regexp_count(
        concat("role_before", "initials"), lit("(?s)(?!su|ua|au).(?=.)")
    )
    plan = arrow_udf(_compute_repair_plans, from_arrow_type(_PLAN))(
        "initials", "faults", "entry", "end"
    )
    return segments.withColumn("plan", plan).select(
        *("conv_id", "segment", "first_turn", "plan.cost", "plan.audit"),
        zeroifnull(gap_count).alias("gaps"),
        *(
            regexp_count("faults", lit(code)).alias(name)
            for name, code in _FAULTS.items()
        ),
        illegal_count.alias("illegal"),
        transform("plan.results", build_turn).alias("repaired"),
    )


def _compute_repair_plans(
    initials: pa.Array, faults: pa.Array, entries: pa.Array, ends: pa.Array
) -> pa.Array:
    plan_keys = list(
        zip(
            *(column.to_pylist() for column in (initials, faults, entries, ends)),
            strict=True,
        )
    )
    index_by_key = {key: index for index, key in enumerate(set(plan_keys))}
    plans = pa.array([edit_paths.plan_repair(*key) for key in index_by_key], _PLAN)
    return plans.take(pa.array(map(index_by_key.get, plan_keys), pa.int32()))


def _compute_transitions(initials: pa.Array, faults: pa.Array) -> pa.Array:
    return pa.array(
        map(edit_paths.crossings, initials.to_pylist(), faults.to_pylist()),
        _TRANSITIONS,
    )


def _compute_routes(conversations: pa.Array) -> pa.Array:
    def compute_route(segments: pa.ListScalar) -> list[tuple]:
        return list(
            edit_paths.route_segments(
                [
                    [edit_paths.Edge(**edge) for edge in edges.as_py()]
                    for edges in segments
                ]
            )
        )

    return pa.array(map(compute_route, conversations), _ROUTE)


def _build_reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    segments = (segment for batch in batches for segment in batch.to_pylist())
    reports = []
    for conv_id, conv_segments in groupby(segments, itemgetter("conv_id")):
        counts = Counter()
        audits = []
        digest = hashlib.sha256()
        separator = b""
        for segment in conv_segments:
            counts.update({name: segment[name] for name in _COUNTS})
            audits.append(segment["audit"])
            if segment["lines"]:
                digest.update(separator + segment["lines"])
                separator = b"\n"
        reports.append(
            {
                "conv_id": conv_id,
                **counts,
                "audit": "".join(audits),
                "repaired_sha256": digest.hexdigest(),
            }
        )
        if len(reports) == _ROWS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(reports, _REPORT)
            reports = []
    yield pa.RecordBatch.from_pylist(reports, _REPORT)
