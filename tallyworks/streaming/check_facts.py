"""Track each check's outcome across the checks and check log streams, whose rows arrive in any order.

Spark's state store keeps a few counts per check. They indicate whether the check is listed, has passed its review
and has failed its test, which is all that is needed to evaluate its Starts and awards. Each flag becomes true at
most once. The Starts and awards themselves are never kept in state, so a check may have any number of them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnotnull, when

from tallyworks.operators.joins import lookup_join, union_all
from tallyworks.school.outcomes import PENDING
from tallyworks.school.records import FAILURE, START, SUCCESS, School

ATTEMPT_KEY = ["peer", "task"]

_FACTS = ("listed", "passed", "failed")
_ENTRY_KINDS = ("start", "award")


def track_check_state(
    checks: DataFrame, log: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Build the stateful stream for ``get_affected_checks`` and ``get_entries``.

    Input rows retain their ``passthrough_cols``.
    """
    stage, status = col("stage"), col("status")
    kind = (
        when(stage == "xp", "award")
        .when(
            (stage == "p2p") & (status == START) & isnotnull("checking_peer"), "start"
        )
        .when((stage == "p2p") & (status == SUCCESS), "passed")
        .when((stage == "auto") & (status == FAILURE), "failed")
    )
    log_events = log.select(
        "check_id",
        "log_id",
        "checking_peer",
        "xp_amount",
        kind.alias("kind"),
        *passthrough_cols,
    )
    check_events = checks.selectExpr(
        "check_id", *ATTEMPT_KEY, "'listed' AS kind", *passthrough_cols
    )
    events = union_all([check_events, log_events.dropna(subset="kind")])
    attempt_aggs = (F.max(column).alias(column) for column in ATTEMPT_KEY)
    return union_all(
        [
            events,
            events.dropna(subset="check_id")
            .groupBy("check_id")
            .agg(*attempt_aggs, *_count_columns()),
        ]
    )


def get_entries(batch: DataFrame) -> DataFrame:
    """Return the batch's deduplicated Starts and awards, distinguished by the ``kind`` column."""
    entries = batch.filter(col("kind").isin(*_ENTRY_KINDS))
    return entries.select(
        "check_id", "log_id", "kind", "checking_peer", "xp_amount"
    ).distinct()


def get_affected_checks(batch: DataFrame, school: School) -> DataFrame:
    """Return each affected check's outcome ``before`` and ``after`` the batch.

    ``is_redone`` flags the checks that have earlier entries to reprocess.
    """

    def derive_outcome(listed: Column, passed: Column, failed: Column) -> Column:
        return when(
            listed > 0,
            when(failed > 0, FAILURE).when(passed > 0, SUCCESS).otherwise(PENDING),
        )

    before = derive_outcome(*(col(fact) - col(f"new_{fact}") for fact in _FACTS))
    after = derive_outcome(*map(col, _FACTS))
    batch_counts = (
        batch.filter("kind IS NOT NULL")
        .groupBy("check_id")
        .agg(*_count_columns("new_"))
    )
    check_counts = batch.filter("kind IS NULL").join(batch_counts, "check_id")
    return lookup_join(check_counts, school.tasks, ["task"], "left").select(
        "check_id",
        *ATTEMPT_KEY,
        "max_xp",
        before.alias("before"),
        after.alias("after"),
        (~before.eqNullSafe(after) & expr("entries > new_entries")).alias("is_redone"),
    )


def _count_columns(prefix: str = "") -> list[Column]:
    """Build the aggregates that count a check's rows for each fact, and its entries."""
    kinds_by_column = {fact: [fact] for fact in _FACTS} | {
        "entries": list(_ENTRY_KINDS)
    }
    return [
        count_if(col("kind").isin(kinds)).alias(prefix + name)
        for name, kinds in kinds_by_column.items()
    ]
