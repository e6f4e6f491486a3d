"""Route submitted experience awards to the accepted table or to quarantine."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from tallyworks.operators.joins import lookup_join, union_all
from tallyworks.school.experience import validate_awards
from tallyworks.sources.scratch import materialize
from tallyworks.sources.store import Commit, Store

ACCEPTED = "accepted_awards"
REJECTED = "rejected_awards"


def route_awards(commit: Commit, awards: DataFrame, limits: DataFrame) -> None:
    """Append each award to ``ACCEPTED`` or, with a reason, to ``REJECTED``. Skip any ``log_id`` already in either."""
    if ACCEPTED in commit.store:
        processed = (
            commit.store.matching(table, awards, ["log_id"], span="log_id")
            for table in (ACCEPTED, REJECTED)
        )
        awards = lookup_join(awards, union_all(processed), ["log_id"], "anti")
    validated = materialize(validate_awards(awards, limits))
    commit.append_all(
        {
            ACCEPTED: validated.filter("accepted").select(*awards.columns),
            REJECTED: validated.filter(~col("accepted")).select(
                *awards.columns, "reason"
            ),
        }
    )


def submit_awards(store: Store, awards: DataFrame, limits: DataFrame) -> None:
    """Route a batch of awards in its own commit."""
    with store.commit() as commit:
        route_awards(commit, awards, limits)


def read_validated_awards(store: Store) -> DataFrame:
    """Return the union of accepted and rejected awards, with ``accepted`` and ``reason`` columns."""
    awards = union_all([store.read(ACCEPTED), store.read(REJECTED)])
    return awards.select(
        "log_id", "check_id", "xp_amount", isnull("reason").alias("accepted"), "reason"
    )
