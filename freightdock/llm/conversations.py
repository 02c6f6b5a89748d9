"""Validate chat conversations and repair their structure with minimum-cost edits.

Faults are detected in Spark. The edit search (see ``edit_search``) receives only each row's role
and fault. A short conversation is shuffled once, then validated, searched and repaired in a single
task. A long one is split into chunks that are solved in parallel, and their solutions become the
stages of a search at the next level. No task holds more than one chunk of a conversation's rows,
and the result is identical to that of a single search over all of them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial, reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightdock.llm import edit_search
from freightdock.llm.edit_search import (
    BLANK,
    DELETE,
    DUPLICATE,
    INSERT,
    KEEP,
    TRUNCATED,
    EditCosts,
    Move,
    Stage,
)
from freightdock.llm.rows import sanitize_text
from freightdock.llm.tasks import Batches, map_batches
from freightdock.operators.ordering import with_group_sequence
from freightdock.operators.sieve import BloomFilter
from freightdock.operators.skew import skew_join
from freightdock.runtime import materialise, ship_library

# Allowed pairs of consecutive roles, written as role initials.
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_SENTENCE_ENDS = (".", "!", "?")
_MOVES_SPARK_TYPE = (
    "array<struct<entry: string, edits: string, cost: bigint, state: string>>"
)
_MOVE_ARROW_TYPE = pa.struct(
    {
        "entry": pa.string(),
        "edits": pa.string(),
        "cost": pa.int64(),
        "state": pa.string(),
    }
)
_TURNS_PER_BATCH = 50_000
_SORT_COLUMNS = ("turn", "role", "text")

# Conversations with more text than this are never collected into a single row.
_SHORT_CONVERSATION_BYTES = 1 << 18

# Merges a chunk's items into one stage, given whether it is the conversation's first and last chunk.
Solver = Callable[[list, bool, bool], Stage]


@dataclass(frozen=True)
class RepairResult:
    """Output of ``repair_conversations``.

    summary
        One row per ``conv_id``: the ``gaps`` in its turn numbers; the number of ``blank``,
        ``duplicate`` and ``truncated`` rows; the number of ``illegal`` role transitions; and the
        repair's ``cost`` and ``audit``, which is the sequence of one-letter edit codes.
    turns
        The repaired conversations: ``conv_id``, zero-based index ``place``, ``role``, ``text``, the
        ``edit`` that produced the row, and its original ``turn``.
    chats
        Summary and turns from a single search, with turns as ``messages`` arrays for training.
        ``part`` 0 holds a conversation's summary, plus all its messages if ``is_whole`` is true.
        Otherwise it may be too long for one row, and the messages follow from part 1 onwards.
    """

    summary: DataFrame
    turns: DataFrame
    chats: DataFrame


def repair_conversations(
    rows: DataFrame, costs: EditCosts = EditCosts(), *, chunk_size: int = 64
) -> RepairResult:
    """Repair ``rows`` (``conv_id``, ``turn``, ``role``, ``text``) so that their roles alternate.

    Each row is flagged with the first fault that applies: blank, duplicate (same role and text as
    an earlier row) or truncated (no sentence-ending punctuation). An edit can Keep, Rerole or
    Delete a row, or Insert an empty turn; blank and duplicate rows must be deleted. Roles are
    compared by their initials. Ties in cost are broken by the ASCII order of the audit string.
    Each search covers at most ``chunk_size`` rows.

    Rows are ordered by turn (nulls first), then by role and text. A null role or text is treated as
    empty, and very long texts are read in full. Rows with a null ``conv_id`` are dropped. Other
    columns are ignored, and empty input produces empty output.
    """
    if chunk_size < 2:
        raise ValueError("a stretch must have at least two rows")
    cleaned = rows.filter("conv_id IS NOT NULL").select(
        "conv_id", F.col("turn").cast("long"), sanitize_text("role"), sanitize_text()
    )
    ship_library(rows.sparkSession)
    is_long = f"count(*) > {chunk_size} OR sum(octet_length(role || text)) > {_SHORT_CONVERSATION_BYTES}"
    length_flags = cleaned.groupBy("conv_id").agg(F.expr(is_long).alias("is_long"))
    bloom_filter = BloomFilter.of(length_flags.filter("is_long").select("conv_id"))
    conv_id = F.col("conv_id")
    if bloom_filter.table.isEmpty():
        return _repair_short(cleaned, costs)
    short = _repair_short(bloom_filter.others(cleaned, conv_id), costs)
    long = _repair_in_chunks(
        bloom_filter.candidates(cleaned, conv_id), costs, chunk_size
    )
    return RepairResult(
        *map(DataFrame.unionByName, vars(short).values(), vars(long).values())
    )


def _repair_short(rows: DataFrame, costs: EditCosts) -> RepairResult:
    """Repair conversations that fit in one search, using a single shuffle on ``conv_id``."""
    turn_window = Window.partitionBy("conv_id").orderBy(*_SORT_COLUMNS)
    lag_columns = {
        f"previous_{name}": F.lag(name).over(turn_window) for name in ("turn", "role")
    }
    ordered = rows.withColumns(
        {"position": F.row_number().over(turn_window), **lag_columns}
    )
    first_position = F.min("position").over(
        Window.partitionBy("conv_id", "role", "text")
    )
    flagged = _flag_duplicates(
        ordered.select("*", *_validation_columns(), first_position.alias("first"))
    )
    grouped = flagged.groupBy("conv_id").agg(
        *_fault_counts(),
        _collect_by_position(F.struct("initial", "fault")).alias("stage"),
        _collect_by_position(F.struct(*_SORT_COLUMNS)).alias("said"),
    )
    best = _merge_chunk_stages(partial(_solve_rows, costs=costs), F.lit(1), F.lit(1))[0]
    solved = grouped.withColumns({"cost": best["cost"], "audit": best["edits"]}).drop(
        "stage"
    )
    messages = _apply_edits_to_array()
    turns = solved.select("conv_id", F.posexplode(messages).alias("place", "message"))
    chat_columns = {
        "part": F.lit(0).cast("long"),
        "is_whole": F.lit(True),
        "messages": messages,
    }
    chats = solved.withColumns(chat_columns).drop("said")
    return RepairResult(
        solved.drop("said"), turns.select("conv_id", "place", "message.*"), chats
    )


def _repair_in_chunks(
    rows: DataFrame, costs: EditCosts, chunk_size: int
) -> RepairResult:
    """Repair conversations of any length, detecting duplicate rows by content hash."""
    ordered = with_group_sequence(
        rows, ["conv_id"], _SORT_COLUMNS, previous=["turn", "role"]
    )
    digest = F.expr("unhex(sha2(sha2(role, 256) || text, 256)) AS digest")
    hashed = materialise(
        ordered.select(
            "conv_id", "position", "group_size", *_validation_columns(), digest
        )
    )
    dedup_keys = ["conv_id", "digest"]
    occurrences = hashed.groupBy(*dedup_keys).agg(
        F.min("position").alias("first"), F.count("*").alias("rows")
    )
    joined = skew_join(hashed, occurrences.filter("rows > 1"), dedup_keys, "left")
    flagged = materialise(_flag_duplicates(joined).drop("digest", "first", "rows"))
    plans = materialise(_find_min_cost_repairs(flagged, costs, chunk_size))
    counts = flagged.groupBy("conv_id").agg(*_fault_counts())
    summary = counts.join(plans, "conv_id")
    turns = _apply_repair_plans(plans, ordered)
    headers = summary.selectExpr(
        "*", "0L AS part", "false AS is_whole", "array() AS messages"
    )
    messages_expr = "array(struct(role, text, edit, turn)) AS messages"
    parts = turns.selectExpr(
        "conv_id", "place + 1 AS part", "false AS is_whole", messages_expr
    )
    return RepairResult(
        summary, turns, headers.unionByName(parts, allowMissingColumns=True)
    )


def _validation_columns() -> list[Column]:
    """Return the row-level checks used by the search and summary, except duplicate detection."""
    last_char = F.right(F.rtrim("text", F.lit(_WHITE_SPACE)), F.lit(1))
    transition = F.expr("left(previous_role, 1) || left(role, 1)")
    return [
        F.expr("left(role, 1) AS initial"),
        F.expr("greatest(try_subtract(turn, previous_turn) - 1, 0) AS gap"),
        (~transition.isin(*VALID_ROLE_TRANSITIONS)).alias("is_illegal"),
        F.when(last_char == "", BLANK)
        .when(~last_char.isin(*_SENTENCE_ENDS), TRUNCATED)
        .alias("fault"),
    ]


def _flag_duplicates(rows: DataFrame) -> DataFrame:
    """Flag non-blank rows that follow the ``first`` occurrence of their role and text."""
    is_duplicate = (F.col("position") > F.col("first")) & ~F.col("fault").eqNullSafe(
        BLANK
    )
    return rows.withColumn(
        "fault", F.when(is_duplicate, DUPLICATE).otherwise(F.col("fault"))
    )


def _fault_counts() -> list[Column]:
    return [
        F.try_sum("gap").alias("gaps"),
        *(
            F.count_if(F.col("fault") == name).alias(name)
            for name in (BLANK, DUPLICATE, TRUNCATED)
        ),
        F.count_if("is_illegal").alias("illegal"),
    ]


def _collect_by_position(value: Column) -> Column:
    """Collect a group's values into an array ordered by ``position``."""
    return F.sort_array(F.collect_list(F.struct("position", value.alias("value"))))[
        "value"
    ]


def _find_min_cost_repairs(
    flagged: DataFrame, costs: EditCosts, chunk_size: int
) -> DataFrame:
    """Compute each conversation's ``cost`` and ``audit`` by merging chunks until one remains."""
    max_group_size = flagged.agg(F.max("group_size")).first()[0] or 0
    stages = flagged.withColumn("stage", F.struct("initial", "fault"))
    solver = partial(_solve_rows, costs=costs)
    finished = []
    while True:
        stages = _solve_chunks(stages, chunk_size, solver)
        if max_group_size > chunk_size:
            stages = materialise(stages)
        finished.append(stages.filter("group_size = 1"))
        if max_group_size <= chunk_size:
            break
        stages = stages.filter("group_size > 1")
        solver = _solve_stages
        max_group_size = math.ceil(max_group_size / chunk_size)
    solutions = reduce(DataFrame.union, finished)
    return solutions.selectExpr(
        "conv_id", "stage[0].cost AS cost", "stage[0].edits AS audit"
    )


def _solve_chunks(stages: DataFrame, chunk_size: int, solver: Solver) -> DataFrame:
    """Reduce every ``chunk_size`` rows of a conversation to one row holding their merged stage."""

    def to_chunk_units(name: str) -> Column:
        return F.expr(f"({name} - 1) DIV {chunk_size} + 1 AS {name}")

    items = _collect_by_position(F.col("stage")).alias("stage")
    grouped = stages.groupBy(
        "conv_id", to_chunk_units("position"), to_chunk_units("group_size")
    ).agg(items)
    return grouped.withColumn(
        "stage", _merge_chunk_stages(solver, F.col("position"), F.col("group_size"))
    )


def _merge_chunk_stages(solver: Solver, position: Column, num_chunks: Column) -> Column:
    """Merge the items in ``stage`` into the moves for chunk ``position`` of ``num_chunks``."""

    def solve_batch(
        chunks: pa.Array, positions: pa.Array, chunk_counts: pa.Array
    ) -> pa.Array:
        rows = zip(chunks.to_pylist(), positions.to_pylist(), chunk_counts.to_pylist())
        solved = (
            solver(items, pos == 1, pos == last_pos) for items, pos, last_pos in rows
        )
        moves = [
            [(entry, *move) for entry in stage for move in stage[entry]]
            for stage in solved
        ]
        return pa.array(moves, pa.list_(_MOVE_ARROW_TYPE))

    return F.arrow_udf(solve_batch, _MOVES_SPARK_TYPE)("stage", position, num_chunks)


def _solve_rows(
    rows: list[dict], is_first: bool, is_last: bool, costs: EditCosts
) -> Stage:
    pattern = tuple((row["initial"], row["fault"]) for row in rows)
    return _solve_pattern(pattern, is_first, is_last, costs)


@lru_cache(maxsize=4096)
def _solve_pattern(
    pattern: tuple, is_first: bool, is_last: bool, costs: EditCosts
) -> Stage:
    """Solve a role/fault pattern. Cached because most conversations are short and share patterns."""
    stages = [
        edit_search.row_stage(initial, fault, costs) for initial, fault in pattern
    ]
    return edit_search.merge_stages(
        stages + [edit_search.closing_stage(costs)] * is_last, is_first
    )


def _solve_stages(solved: list[list[dict]], is_first: bool, is_last: bool) -> Stage:
    stages: list[dict[str, list[Move]]] = [{} for _ in solved]
    for stage, moves in zip(stages, solved):
        for move in moves:
            stage.setdefault(move.pop("entry"), []).append(Move(**move))
    return edit_search.merge_stages(stages, is_first)


def _apply_edits_to_array() -> Column:
    """Build the messages array by applying the edits in ``audit`` to the source rows in ``said``."""

    def with_source_row(edit: Column, edit_index: Column) -> Column:
        source_index = F.length(F.replace(F.left("audit", edit_index), F.lit(INSERT)))
        source_row = F.when(edit != INSERT, F.get("said", source_index))
        return F.struct(edit.alias("edit"), source_row.alias("own"))

    def to_message(step: Column, output_index: Column) -> Column:
        num_turns = F.length(F.replace("audit", F.lit(DELETE)))
        expected_role = F.when(
            (num_turns - output_index) % 2 == 1, "assistant"
        ).otherwise("user")
        return F.struct(
            *_repaired_turn_columns(step["edit"], step["own"], expected_role)
        )

    steps = F.transform(F.split("audit", ""), with_source_row)
    return F.transform(F.filter(steps, lambda step: step["edit"] != DELETE), to_message)


def _apply_repair_plans(plans: DataFrame, ordered: DataFrame) -> DataFrame:
    """Apply the edits with a row-level join, which spreads long conversations across partitions."""
    schema = f"{plans.select('conv_id').schema.toDDL()}, place bigint, position bigint"
    schema += ", edit string, due string"
    planned_turns = map_batches(plans.select("conv_id", "audit"), _places, schema)
    source_rows = ordered.select(
        "conv_id", "position", F.struct(*_SORT_COLUMNS).alias("own")
    )
    joined = planned_turns.join(source_rows, ["conv_id", "position"], "left")
    return joined.select(
        "conv_id", "place", *_repaired_turn_columns(*map(F.col, ("edit", "own", "due")))
    )


def _repaired_turn_columns(
    edit: Column, source_row: Column, expected_role: Column
) -> list[Column]:
    """Build a repaired turn from its edit, source row (null for inserts) and expected role."""
    role = F.when(edit == KEEP, source_row["role"]).otherwise(expected_role)
    text = F.coalesce(source_row["text"], F.lit(""))
    return [
        role.alias("role"),
        text.alias("text"),
        edit.alias("edit"),
        source_row["turn"].alias("turn"),
    ]


def _places(batches: Batches) -> Batches:
    for batch in batches:
        audits = enumerate(batch["audit"].to_pylist())
        turns = (
            (row_index, *turn)
            for row_index, audit in audits
            for turn in _iter_repaired_turns(audit)
        )
        while turn_batch := list(islice(turns, _TURNS_PER_BATCH)):
            row_indices, *columns = map(pa.array, zip(*turn_batch))
            names = ["conv_id", "place", "position", "edit", "due"]
            yield pa.record_batch([batch["conv_id"].take(row_indices), *columns], names)


def _iter_repaired_turns(audit: str) -> Iterator[tuple[int, int, str, str]]:
    """Yield the output index, source position, edit and expected role of each repaired turn.

    Inserted turns get a position that matches no source row. The last role is always assistant.
    """
    num_turns = len(audit) - audit.count(DELETE)
    output_index = 0
    position = 0
    for edit in audit:
        position += edit != INSERT
        if edit != DELETE:
            expected_role = "assistant" if (num_turns - output_index) % 2 else "user"
            yield output_index, (
                -output_index if edit == INSERT else position
            ), edit, expected_role
            output_index += 1
