"""Rebuild the points, recommendations and awards tables from the review log alone.

Each job overwrites its table and returns a DataFrame that reads it back.
"""

from pyspark.sql import DataFrame

from tallyworks.operators.ordering import add_row_numbers
from tallyworks.plans.ledger import LEDGER
from tallyworks.school import experience, points, social
from tallyworks.school.records import School
from tallyworks.sources.store import Store

RECOMMENDATIONS = "recommendations"
AWARDS = "awards"


def rebuild_ledger(store: Store, school: School) -> DataFrame:
    """Rebuild the ledger with one point per peer-reviewed check, assigning ids to pairs in name order."""
    numbered = add_row_numbers(
        points.derive_ledger(school), points.PAIR_KEYS, "link_id"
    ).rows
    with store.commit() as commit:
        return commit.replace(
            LEDGER, numbered.select("link_id", *points.PAIR_KEYS, "points_amount")
        )


def rebuild_recommendations(store: Store, school: School) -> DataFrame:
    """Rebuild the recommendations table, recommending the reviewer of every passed peer review."""
    with store.commit() as commit:
        return commit.replace(RECOMMENDATIONS, social.derive_recommendations(school))


def rebuild_awards(store: Store, school: School) -> DataFrame:
    """Rebuild the awards table, granting the task's maximum XP for every successful check."""
    with store.commit() as commit:
        return commit.replace(AWARDS, experience.derive_awards(school))
