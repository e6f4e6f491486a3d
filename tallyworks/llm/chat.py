"""Convert logged chat turns into training texts using only built-in DataFrame functions.

A service that logs the full history with every request stores each conversation many times, each
snapshot a prefix of the next. Training on all snapshots would overweight the early turns.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    lag,
    length,
    lit,
    max_by,
    md5,
    sort_array,
    spark_partition_id,
    struct,
    unhex,
    when,
    xxhash64,
)

from tallyworks.llm.columns import with_running_total
from tallyworks.sources.scratch import materialize

_PART_KEYS = ["conv_id", "part"]
_TURN_ORDER = ["turn", "digest"]


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``start``, its role, ``separator``, its text and ``end``."""

    start: str = "<|im_start|>"
    separator: str = "\n"
    end: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render each conversation in ``turns`` (``conv_id, turn, role, text``) that is not a proper prefix of another.

    Returns ``conv_id, n_turns, text``, the ``trained_spans`` (zero-based code point offsets, end exclusive) of
    the trained role's messages, and ``has_markers``, which is true if any input turn contains a template marker.

    Conversations are compared by role and text in turn order; turn numbers need not match. Duplicate
    conversations are dropped, keeping the smallest id. Each conversation is output as a single row, and
    its texts are never truncated.

    Rows with a null ``conv_id`` are dropped, and identical rows are deduplicated. A null text is treated as
    empty, a null role becomes the template's unknown role, and a null turn sorts first. Distinct rows with the
    same turn number are all kept, ordered by hash. Other columns are ignored, and empty input gives empty output.
    """
    cleaned = turns.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        expr("bigint(turn) AS turn"),
        coalesce("role", lit(template.unknown_role)).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    content = concat_ws(":", length("role"), "role", "text")
    cleaned = cleaned.withColumn("digest", unhex(md5(content)))
    prefixes = materialize(
        _compute_prefix_hashes(cleaned.select("conv_id", *_TURN_ORDER).distinct())
    )
    return _render_conversations(
        cleaned.join(_find_maximal_conversations(prefixes), "conv_id", "left_semi"),
        template,
    )


def _compute_prefix_hashes(digests: DataFrame) -> DataFrame:
    """Compute the rolling hash of each conversation prefix: a running sum of 96-bit hashes of position and content.

    The sums are computed over range partitions, so a long conversation is distributed across many tasks.
    """
    partitioned = digests.repartitionByRange("conv_id", *_TURN_ORDER).withColumn(
        "part", spark_partition_id()
    )
    indexed = with_running_total(
        materialize(partitioned), *_PART_KEYS, _TURN_ORDER, lit(1), "place"
    )
    turn_hash = xxhash64("place", "digest").cast("decimal(20,0)") * (1 << 32) + F.hash(
        "place", "digest"
    )
    return with_running_total(
        indexed, *_PART_KEYS, _TURN_ORDER, turn_hash, "prefix"
    ).select("conv_id", "place", "prefix")


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Return the smallest ``conv_id`` of each distinct conversation that is not a proper prefix of another."""
    full_hashes = prefixes.groupBy("conv_id").agg(
        F.max("place").alias("place"), max_by("prefix", "place").alias("prefix")
    )
    proper_prefixes = (
        prefixes.join(full_hashes, ["conv_id", "place"], "left_anti")
        .select("place", "prefix")
        .distinct()
    )
    deduplicated = full_hashes.groupBy("place", "prefix").agg(
        F.min("conv_id").alias("conv_id")
    )
    return deduplicated.join(proper_prefixes, ["place", "prefix"], "left_anti").select(
        "conv_id"
    )


def _render_conversations(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    turn_window = Window.partitionBy("conv_id").orderBy(*_TURN_ORDER)
    dedup_key = struct(*_TURN_ORDER)
    turn_body = concat("text", lit(template.end))
    rendered_turn = concat(
        lit(template.start), "role", lit(template.separator), turn_body
    )
    span = struct((col("end") - length(turn_body)).alias("start"), "end")
    sorted_turns = sort_array(collect_list(struct("end", rendered_turn.alias("text"))))
    return (
        turns.withColumn(
            "is_repeat", lag(dedup_key).over(turn_window).eqNullSafe(dedup_key)
        )
        .filter(~col("is_repeat"))
        .withColumn("end", F.sum(length(rendered_turn)).over(turn_window))
        .groupBy("conv_id")
        .agg(
            count("*").alias("n_turns"),
            array_join(sorted_turns["text"], "").alias("text"),
            sort_array(
                collect_list(when(col("role") == template.trained_role, span))
            ).alias("trained_spans"),
            bool_or(
                _has_marker("role", template) | _has_marker("text", template)
            ).alias("has_markers"),
        )
    )


def _has_marker(column: str, template: ChatTemplate) -> Column:
    found = lit(False)
    for marker in filter(None, (template.start.strip(), template.end.strip())):
        found |= col(column).contains(marker)
    return found
