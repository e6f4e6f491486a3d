"""Repair logged conversations so that user and assistant turns alternate after an optional system turn.

Spark sorts the turns, detects faults and applies the edits. The parser in ``role_grammar`` receives only a
role code and a fault code per turn. A conversation too long for one task is split into parts: each part is
parsed from every entry state, and a pass over those small per-part results selects the boundary states.
"""

import hashlib
from collections.abc import Iterator
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_distinct,
    expr,
    get,
    greatest,
    length,
    lit,
    posexplode,
    regexp_count,
    rtrim,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    unhex,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallyworks.llm.role_grammar import (
    BLANK,
    CLOSED,
    DUPLICATE,
    NEW_ROLES,
    OPENING,
    SOUND,
    TRUNCATED,
    PartTransition,
    EditCosts,
    find_best_state_path,
    cheapest_repairs,
    compute_part_transitions,
)
from tallyworks.llm.tasks import sanitize_text
from tallyworks.llm.words import WHITE_SPACE
from tallyworks.operators.joins import lookup_join, union_all
from tallyworks.operators.ordering import add_row_numbers
from tallyworks.sources.scratch import materialize, materialize_with_metrics

_PART_KEYS = ["conv_id", "part"]
_TURN_ORDER = ["turn", "role", "text"]
_SENTENCE_ENDS = list(".!?")
_VALID_TRANSITION_PATTERN = "s(?=u)|u(?=a)|a(?=u)"


def repair_conversations(
    turns_df: DataFrame, costs: EditCosts = EditCosts(), turns_per_part: int = 1024
) -> DataFrame:
    """Repair each conversation in ``turns_df`` (``conv_id, turn, role, text``) with minimum-cost edits.

    Each turn is assigned the first fault that applies: blank, duplicate (same role and text as an earlier turn)
    or truncated (no sentence-ending punctuation). Blank and duplicate turns are always deleted. Roles are
    identified by their first letter. Cost ties are broken by the ASCII order of the audit string.

    Returns one row per ``conv_id`` and ``part``, with the repaired ``turns`` (``role, text``), their ``cost`` and
    ``audit``, the detected ``roles`` and ``faults``, and ``is_whole`` (the part is the entire conversation). A part
    has at most ``turns_per_part`` input turns. Lower it for megabyte-sized turns; it does not affect the repair.

    Turns are sorted by number (nulls first), then by role and text. A null role or text is treated as empty,
    a repeated row counts as a duplicate, and text length is unlimited. Rows with a null ``conv_id`` are dropped.
    Other columns are ignored, and empty input produces empty output.
    """
    if turns_per_part < 1:
        raise ValueError("a part must hold at least one turn")
    cleaned_df = turns_df.where("conv_id IS NOT NULL").select(
        "conv_id",
        col("turn").cast("long"),
        sanitize_text("role").alias("role"),
        sanitize_text(),
    )
    sizes_df = (
        cleaned_df.groupBy("conv_id").count().where(col("count") > turns_per_part)
    )
    long_conv_ids_df, metrics = materialize_with_metrics(
        sizes_df.select("conv_id"), conversations=F.count("*")
    )
    short_convs_df = lookup_join(
        cleaned_df, long_conv_ids_df, ["conv_id"], "anti"
    ).withColumns({"part": lit(0), "is_repeat": lit(False)})
    part_dfs = [
        _collect_turns_by_part(short_convs_df).withColumns(
            {"entry": lit(OPENING), "exit": lit(CLOSED)}
        )
    ]
    if metrics["conversations"]:
        split_df = materialize(
            _collect_turns_by_part(
                _split_into_parts(
                    lookup_join(cleaned_df, long_conv_ids_df, ["conv_id"], "semi"),
                    turns_per_part,
                )
            )
        )
        part_dfs.append(
            split_df.join(_resolve_boundary_states(split_df, costs), _PART_KEYS)
        )
    return _apply_edits(union_all(part_dfs), costs)


def explode_repaired_turns(parts_df: DataFrame) -> DataFrame:
    """Explode the output of ``repair_conversations`` into one row per turn, numbered from 0."""
    num_turns = size("turns")
    offset = (
        F.sum(num_turns).over(Window.partitionBy("conv_id").orderBy("part")) - num_turns
    )
    offsets_df = parts_df.where("NOT is_whole").select(
        *_PART_KEYS, offset.alias("before")
    )
    exploded_df = parts_df.join(offsets_df, _PART_KEYS, "left").select(
        "conv_id", "before", posexplode("turns")
    )
    return exploded_df.selectExpr(
        "conv_id", "zeroifnull(before) + pos AS turn", "col.role", "col.text"
    )


def build_repair_report(turns_df: DataFrame, parts_df: DataFrame) -> DataFrame:
    """Build one report row per conversation in ``turns_df`` from its repaired parts in ``parts_df``.

    The report counts ``gaps`` in the turn numbers, ``blank``, ``duplicate`` and ``truncated`` turns, and
    ``illegal`` role transitions. It also includes ``cost``, ``audit`` and ``repaired_sha256``, the digest of the
    repaired turns as ``role:text`` lines. ``gaps`` is null if it overflows a 64-bit integer.
    """
    lines = when(
        size("turns") > 0,
        expr(r"array_join(transform(turns, t -> t.role || ':' || t.text), '\n')"),
    )
    is_whole = col("is_whole")
    digest = when(is_whole, sha2(lines, 256)).alias("digest")
    lines = when(~is_whole, lines).alias("lines")
    summaries_df = materialize(
        parts_df.select(*_PART_KEYS, "roles", "faults", "cost", "audit", digest, lines)
    )

    def concat_parts(column: str) -> Column:
        return array_join(sort_array(collect_list(struct("part", column)))[column], "")

    fault_codes = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
    illegal_count = (
        F.sum(length("roles"))
        - 1
        - regexp_count(concat_parts("roles"), lit(_VALID_TRANSITION_PATTERN))
    )
    totals_df = (
        union_all(
            [
                summaries_df.drop("lines"),
                _compute_conversation_digests(summaries_df.where("lines IS NOT NULL")),
            ]
        )
        .groupBy("conv_id")
        .agg(
            *(
                F.sum(regexp_count("faults", lit(code))).alias(name)
                for name, code in fault_codes.items()
            ),
            illegal_count.alias("illegal"),
            F.sum("cost").alias("cost"),
            concat_parts("audit").alias("audit"),
            coalesce(F.max("digest"), sha2(lit(""), 256)).alias("repaired_sha256"),
        )
    )
    missing_count = (
        F.max("turn").cast("decimal(20,0)") - F.min("turn") + 1 - count_distinct("turn")
    )
    gaps_df = turns_df.groupBy("conv_id").agg(
        zeroifnull(missing_count).try_cast("long").alias("gaps")
    )
    return gaps_df.join(totals_df, "conv_id")


def _collect_turns_by_part(turns_df: DataFrame) -> DataFrame:
    """Collect each part's ``logged`` turns in order, encoding their ``roles`` and ``faults`` as one letter per turn."""

    def encode_role(turn: Column) -> Column:
        first_letter = turn["role"].substr(1, 1)
        return when(first_letter.isin("s", *NEW_ROLES), first_letter).otherwise("?")

    def classify_fault(turn: Column, index: Column) -> Column:
        trimmed = rtrim(turn["text"], lit(WHITE_SPACE))
        is_duplicate = get("repeats", index) | (array_position("logged", turn) <= index)
        is_complete = greatest(*map(trimmed.endswith, _SENTENCE_ENDS))
        return (
            when(trimmed == "", BLANK)
            .when(is_duplicate, DUPLICATE)
            .when(is_complete, SOUND)
            .otherwise(TRUNCATED)
        )

    sorted_turns = sort_array(collect_list(struct(*_TURN_ORDER, "is_repeat")))
    grouped_df = turns_df.groupBy(*_PART_KEYS).agg(sorted_turns.alias("ordered"))
    messages = transform("ordered", lambda turn: turn.dropFields("turn", "is_repeat"))
    return grouped_df.select(
        *_PART_KEYS, messages.alias("logged"), col("ordered.is_repeat").alias("repeats")
    ).select(
        *_PART_KEYS,
        "logged",
        array_join(transform("logged", encode_role), "").alias("roles"),
        array_join(transform("logged", classify_fault), "").alias("faults"),
    )


def _split_into_parts(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign each turn of a long conversation to a ``part``, and flag duplicates across all parts as ``is_repeat``."""
    # Identical rows are interchangeable, so the input partition ID can salt the sort key to avoid skew.
    numbered = add_row_numbers(
        turns_df.withColumn("task", spark_partition_id()),
        ["conv_id", *_TURN_ORDER, "task"],
        "place",
    )
    numbered = numbered.rows.withColumn("digest", unhex(sha2("text", 256)))
    dedup_keys = ["conv_id", "role", "digest"]
    offsets_df = numbered.groupBy("conv_id").agg(F.min("place").alias("opening"))
    duplicates_df = (
        numbered.groupBy(*dedup_keys)
        .agg(F.min("place").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
    )
    return lookup_join(
        lookup_join(numbered, offsets_df, ["conv_id"]),
        duplicates_df,
        dedup_keys,
        "left",
    ).selectExpr(
        "conv_id",
        *_TURN_ORDER,
        f"int((place - opening) div {turns_per_part}) AS part",
        "(place > first) IS TRUE AS is_repeat",
    )


def _resolve_boundary_states(parts_df: DataFrame, costs: EditCosts) -> DataFrame:
    """Return each part's ``entry`` and ``exit`` parser states in the optimal repair of its conversation."""
    return_type = DataType.fromDDL(
        "array<struct<entry: int, exit: int, cost: long, audit_rank: int>>"
    )

    @arrow_udf(return_type)
    def compute_transitions_udf(roles: pa.Array, faults: pa.Array) -> pa.Array:
        encoded_parts = zip(roles.to_pylist(), faults.to_pylist(), strict=True)
        return pa.array(
            [compute_part_transitions(*part, costs) for part in encoded_parts],
            to_arrow_type(return_type),
        )

    def select_states(conversation: pa.Table) -> pa.Table:
        sorted_parts = conversation.sort_by("part")
        states = pa.array(
            find_best_state_path(
                [PartTransition(**fields) for fields in transitions.as_py()]
                for transitions in sorted_parts["ways"]
            ),
            "int32",
        )
        return (
            sorted_parts.select(_PART_KEYS)
            .append_column("entry", states[:-1])
            .append_column("exit", states[1:])
        )

    transitions_df = parts_df.select(
        *_PART_KEYS, compute_transitions_udf("roles", "faults").alias("ways")
    )
    return transitions_df.groupBy("conv_id").applyInArrow(
        select_states, parts_df.selectExpr(*_PART_KEYS, "0 entry", "0 exit").schema
    )


def _apply_edits(parts_df: DataFrame, costs: EditCosts) -> DataFrame:
    """Parse each part from its entry state to its exit state, and apply the resulting edits to its logged turns."""
    return_type = DataType.fromDDL(
        "struct<cost: long, audit: string, steps: array<struct<place: int, new_role: string>>>"
    )

    def plan_edits(roles: str, faults: str, entry_state: int, exit_state: int) -> tuple:
        repair = cheapest_repairs(roles, faults, entry_state, costs)[exit_state]
        source_indices = count()
        edits = [
            (edit, None if edit == "I" else next(source_indices))
            for edit in repair.audit
        ]
        output_turns = zip(
            (edit for edit in edits if edit[0] != "D"), repair.roles, strict=True
        )
        steps = [
            (index, None if edit == "K" else NEW_ROLES[role])
            for (edit, index), role in output_turns
        ]
        return repair.cost, repair.audit, steps

    @arrow_udf(return_type)
    def plan_edits_udf(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(plan_edits, *(column.to_pylist() for column in columns)),
            to_arrow_type(return_type),
        )

    def build_turn(step: Column) -> Column:
        source_turn = get("logged", step["place"])
        role = coalesce(step["new_role"], source_turn["role"])
        text = coalesce(source_turn["text"], lit(""))
        return struct(role.alias("role"), text.alias("text"))

    return parts_df.withColumn(
        "plan", plan_edits_udf("roles", "faults", "entry", "exit")
    ).select(
        *_PART_KEYS,
        transform("plan.steps", build_turn).alias("turns"),
        "plan.cost",
        "plan.audit",
        "roles",
        "faults",
        ((col("part") == 0) & (col("exit") == CLOSED)).alias("is_whole"),
    )


def _compute_conversation_digests(parts_df: DataFrame) -> DataFrame:
    """Compute the ``digest`` of each conversation's ``lines``. SHA-256 is sequential, so parts are hashed in order."""

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["conv_id"], batch["lines"], strict=True)
        )
        for conv_id, conv_rows in groupby(rows, itemgetter(0)):
            hasher = hashlib.sha256(next(conv_rows)[1].as_buffer())
            for _, lines in conv_rows:
                hasher.update(b"\n")
                hasher.update(lines.as_buffer())
            yield pa.record_batch(
                {"conv_id": pa.repeat(conv_id, 1), "digest": [hasher.hexdigest()]}
            )

    sorted_df = (
        parts_df.select(*_PART_KEYS, "lines")
        .repartition("conv_id")
        .sortWithinPartitions(*_PART_KEYS)
    )
    return sorted_df.mapInArrow(
        hash_partition, parts_df.select("conv_id", "digest").schema
    )
