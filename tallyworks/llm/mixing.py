"""Mix corpus sources to target weights using only DataFrame functions.

Each source is first repeated for as many full epochs as fit its target. The remaining budget is filled by
weighted sampling without replacement (Efraimidis and Spirakis, 2006): documents are sorted by an exponential
draw divided by their quality, and selected while their cumulative size is within the budget. The document
that crosses the budget boundary is either skipped in favor of later ones that fit, or swapped in for
the last ones selected, whichever ends closer to the target.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_repeat,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    log,
    min_by,
    monotonically_increasing_id,
    nanvl,
    regexp_count,
    sort_array,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tallyworks.llm.columns import (
    deduplicate_by_keys,
    deterministic_uniform,
    with_running_total,
)
from tallyworks.llm.words import WORD_PATTERN
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.ordering import add_row_numbers
from tallyworks.sources.scratch import materialize

# Symbol runs that are rare in prose, and the quality penalty at a density of one run per word.
_SYMBOL_RUN_PATTERN = r"[#*$%&|<>{}\\^~=_]+|[!?]{2,}"
_SYMBOL_PENALTY = 10
_SAMPLING_ORDER = ["key", "doc_id", "fingerprint", "row"]
# Grouping keys that split a source's documents into within-budget and over-budget sides.
_BUDGET_SIDE_KEYS = ["origin", "fits"]


def symbol_quality_weight(text: Column, word_count: Column) -> Column:
    """Return a quality weight in (0, 1] that decreases with the number of symbol runs per word."""
    return 1 / (
        1
        + _SYMBOL_PENALTY
        * regexp_count(text, lit(_SYMBOL_RUN_PATTERN))
        / greatest(word_count, lit(1))
    )


def mix_sources(
    docs_df: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    budget_share: float = 1.0,
    max_epochs: int = 3,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``times`` each row of ``docs_df`` (``doc_id, source, text``) appears in the mix.

    ``weights`` maps source names to weights (unlisted sources get 0), or is a sequence assigned round-robin to
    the sources in code-point order. The budget, ``budget_share`` of the total word count, is split by weight.
    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed to the other
    sources. ``quality`` is an expression over ``docs_df`` and defaults to ``symbol_quality_weight``.

    Returns ``doc_id, source, size, source_size, target, times`` (sizes in words), followed by the sampling
    ``key`` and a ``fingerprint`` of source and text. Documents are never truncated, so a source may miss
    its target by up to half of one document.

    A null source is treated as a separate source and sorts last. Null or empty texts have size 0 and are only
    included in full epochs. A document with null, NaN or non-positive quality is sampled only if all
    higher-quality ones are. Ties are broken by ascending id, and duplicate rows count as separate documents.
    Other columns are ignored, and empty input yields empty output. The result depends on ``seed`` but not on
    the partitioning.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or budget_share < 0
        or max_epochs < 1
    ):
        raise ValueError(
            "weights must be given, they and the budget must not be negative, and epochs at least 1"
        )
    keyed_df = materialize(_with_sampling_keys(docs_df, quality, seed))
    sources_df = _with_targets(
        _assign_source_weights(keyed_df, weights), budget_share, max_epochs
    )

    # Range boundaries are sampled, so materialize the partitions to keep them stable across task retries.
    partitioned_df = keyed_df.repartitionByRange("origin", "key", "doc_id")
    partitioned_df = materialize(
        partitioned_df.withColumns(
            {"slice": spark_partition_id(), "row": monotonically_increasing_id()}
        )
    )
    cumulative_df = with_running_total(
        partitioned_df, "origin", "slice", _SAMPLING_ORDER, col("size"), "reach"
    )
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    budget = col("target") - epochs * col("source_size")
    within_budget = (col("reach") <= budget) & (col("size") > 0)
    sampled_df = lookup_join(cumulative_df, sources_df, ["origin"]).withColumns(
        {"epochs": epochs, "budget": budget, "fits": within_budget}
    )
    sampled_df = materialize(sampled_df)

    is_selected = col("fits") != coalesce(
        array_contains("changed_rows", col("row")), lit(False)
    )
    repeat_count = (col("epochs") + is_selected.cast("int")).alias("times")
    adjusted_df = lookup_join(
        sampled_df, _find_budget_adjustments(sampled_df), ["origin"], "left"
    )
    return adjusted_df.select(
        "doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        repeat_count,
        "key",
        "fingerprint",
    )


def repeat_documents(docs_df: DataFrame, mix_df: DataFrame) -> DataFrame:
    """Repeat each row of ``docs_df``, with all its columns, the number of times computed by ``mix_sources``.

    Rows are matched on id, source and text, any of which may be null. Rows that share all three are
    represented by one deterministically chosen row. Texts are never truncated, and empty input yields empty output.
    """
    id_hash = xxhash64("doc_id").alias("id_hash")
    join_keys = ["id_hash", "fingerprint"]
    counts_df = (
        mix_df.groupBy(id_hash, "fingerprint")
        .agg(F.sum("times").alias("times"))
        .filter("times > 0")
    )
    selected_df = deduplicate_by_keys(
        docs_df.select(id_hash, _fingerprint(), struct("*").alias("row")).join(
            counts_df, join_keys
        ),
        join_keys,
    )
    return selected_df.select(inline(array_repeat("row", col("times").cast("int"))))


def _fingerprint() -> Column:
    return xxhash64(isnull("source"), "source", "text").alias("fingerprint")


def _with_sampling_keys(
    docs_df: DataFrame, quality: Column | None, seed: int
) -> DataFrame:
    """Compute each document's size and sampling key. ``origin`` wraps the source as a null-safe join key."""
    sized_df = docs_df.select(
        "doc_id",
        "text",
        _fingerprint(),
        struct(
            isnull("source").alias("is_null"), expr("string(source) AS source")
        ).alias("origin"),
        coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
        .cast("long")
        .alias("size"),
        lit(quality).cast("double").alias("quality"),
    )
    if quality is None:
        sized_df = sized_df.withColumn(
            "quality", symbol_quality_weight(col("text"), col("size"))
        )
    clamped_quality = greatest(nanvl("quality", lit(0.0)), lit(0.0))
    exponential_draw = -log(
        deterministic_uniform("mixing", seed, "doc_id", "fingerprint")
    )
    sampling_key = coalesce(
        try_divide(exponential_draw, clamped_quality), lit(float("inf"))
    )
    return sized_df.select(
        "doc_id", "fingerprint", "origin", "size", sampling_key.alias("key")
    )


def _assign_source_weights(
    docs_df: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    sources_df = docs_df.groupBy("origin").agg(F.sum("size").alias("source_size"))
    if isinstance(weights, Mapping):
        weight_cases = (
            when(col("origin.source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return materialize(
            sources_df.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
        )
    weight_array = array(*(lit(float(weight)) for weight in weights))
    numbered_df = add_row_numbers(sources_df, ["origin"], "place", after=-1).rows
    return numbered_df.withColumn(
        "weight", weight_array[(col("place") % len(weights)).cast("int")]
    )


def _with_targets(
    sources_df: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Allocate targets by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    cap = col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = col("weight") * level >= cap
        remaining_words = F.sum("source_size") * float(budget_share) - F.sum(
            when(is_capped, cap).otherwise(0.0)
        )
        next_level = sources_df.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources_df.select(
                "origin",
                "source_size",
                least(cap, col("weight") * level).alias("target"),
            )
        level = next_level


def _find_budget_adjustments(sampled_df: DataFrame) -> DataFrame:
    """Return each source's ``changed_rows``: over-budget rows to include and within-budget rows to exclude."""
    within_budget = col("fits")
    is_zero_quality = col("key") == float("inf")
    boundary_df = sampled_df.filter("reach > budget AND reach - size <= budget").select(
        "origin",
        expr("row AS straddling_row"),
        expr("budget - (reach - size) AS shortfall"),
        expr("reach - budget AS excess"),
        is_zero_quality.alias("no_better_left"),
    )
    # Both sides are scanned outward from the budget boundary, so reverse the order of the within-budget side.
    candidates_df = (
        lookup_join(sampled_df.filter("size > 0"), boundary_df, ["origin"])
        .filter(
            (col("row") != col("straddling_row"))
            & (is_zero_quality == col("no_better_left"))
        )
        .withColumns(
            {
                "gap": expr("if(fits, excess, shortfall)"),
                "key": expr("if(fits, -key, key)"),
            }
        )
    )
    gaps_df = boundary_df.selectExpr(
        "origin",
        "straddling_row",
        "stack(2, false, shortfall, true, excess) AS (fits, gap)",
    )
    row_ids = flatten(
        array_compact(
            array("filled.rows", when(within_budget, array("straddling_row")))
        )
    )
    abs_error = F.abs(coalesce("filled.gap", "gap"))
    adjustments_df = gaps_df.join(
        _fill_budget_gaps(_prune_gap_candidates(candidates_df)),
        _BUDGET_SIDE_KEYS,
        "left",
    )
    return adjustments_df.groupBy("origin").agg(
        min_by(row_ids, struct(abs_error, within_budget)).alias("changed_rows")
    )


def _prune_gap_candidates(df: DataFrame) -> DataFrame:
    """Drop candidates that are guaranteed to be too large for their side's remaining ``gap`` when reached.

    If a document still fits, so did every earlier one of equal or smaller size. A gap is smaller than one
    document, so the output size is bounded by that document's length regardless of the source size.
    """
    for partition_keys in (
        [*_BUDGET_SIDE_KEYS, "size", "slice"],
        [*_BUDGET_SIDE_KEYS, "size"],
    ):
        row_number = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy(*_SAMPLING_ORDER)
        )
        df = df.withColumn("place", row_number).filter("(place - 1) * size <= gap")
    df = df.withColumn("scale", length(F.bin("size")))
    running_size = F.sum("size").over(
        Window.partitionBy(*_BUDGET_SIDE_KEYS, "scale").orderBy(*_SAMPLING_ORDER)
    )
    smaller_scales = (
        Window.partitionBy(*_BUDGET_SIDE_KEYS)
        .orderBy("scale")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    overflow_key = F.min(expr("if(so_far > gap, key, NULL)")).over(smaller_scales)
    return (
        df.withColumn("so_far", running_size)
        .withColumn("overflow", overflow_key)
        .filter("(key > overflow) IS NOT TRUE")
    )


def _fill_budget_gaps(df: DataFrame) -> DataFrame:
    """Greedily add rows that fit each side's gap, then the first that reduces it. Return the rows and remaining gap."""

    def add_document(acc: Column, document: Column) -> Column:
        row_ids = array_append(acc["rows"], document["row"])
        return struct(
            (acc["gap"] - document["size"]).alias("gap"), row_ids.alias("rows")
        )

    def add_if_fits(acc: Column, document: Column) -> Column:
        return when(
            document["size"] <= acc["gap"], add_document(acc, document)
        ).otherwise(acc)

    def add_if_reduces_gap(acc: Column, document: Column) -> Column:
        reduces_gap = (document["size"] < 2 * acc["gap"]) & ~array_contains(
            acc["rows"], document["row"]
        )
        return when(reduces_gap, add_document(acc, document)).otherwise(acc)

    queue = sort_array(collect_list(struct(*_SAMPLING_ORDER, "size"))).alias("queue")
    initial_state = struct("gap", array().cast("array<long>").alias("rows"))
    final_state = aggregate(
        "queue", aggregate("queue", initial_state, add_if_fits), add_if_reduces_gap
    )
    return (
        df.groupBy(*_BUDGET_SIDE_KEYS, "gap")
        .agg(queue)
        .select(*_BUDGET_SIDE_KEYS, final_state.alias("filled"))
    )
