"""Derive, validate and aggregate experience point (XP) awards."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, when

from tallyworks.operators.joins import lookup_join
from tallyworks.school.outcomes import check_outcomes, succeeded
from tallyworks.school.records import School


def award_limits(school: School) -> DataFrame:
    """Return the lookup table for award validation: each check's outcome and its task's ``max_xp``."""
    return lookup_join(check_outcomes(school), school.tasks, ["task"], "left").select(
        "check_id", "outcome", "max_xp"
    )


def rejection_reason() -> Column:
    """Return the rejection reason for ``xp_amount``, or null if valid. A null ``outcome`` means an unknown check."""
    amount = col("xp_amount")
    return (
        when(col("outcome").isNull(), "unknown_check")
        .when(amount < 0, "negative")
        .when(amount > col("max_xp"), "above_maximum")
        .when(~succeeded(), "not_successful")
    )


def validate_awards(awards: DataFrame, limits: DataFrame) -> DataFrame:
    """Validate each award independently, adding an ``accepted`` flag and a ``reason`` for rejected awards."""
    reason = rejection_reason()
    return lookup_join(awards, limits, ["check_id"], "left").select(
        *awards.columns, reason.isNull().alias("accepted"), reason.alias("reason")
    )


def derive_awards(school: School) -> DataFrame:
    """Derive an award of the task's ``max_xp`` for every successful check of a known task."""
    passed_checks = check_outcomes(school).filter(succeeded())
    return lookup_join(passed_checks, school.tasks, ["task"]).select(
        "check_id", col("max_xp").alias("xp_amount")
    )


def successful_check_xp(outcomes: DataFrame, awards: DataFrame) -> DataFrame:
    """Return one row per successful check and distinct XP amount submitted for it."""
    amounts = awards.select("check_id", col("xp_amount").alias("xp")).distinct()
    return lookup_join(amounts, outcomes.filter(succeeded()), ["check_id"]).select(
        "check_id", "peer", "task", "xp"
    )


def total_xp(school: School) -> DataFrame:
    """Sum the highest submitted XP amount per task for each peer with an award."""
    max_xp_per_check = (
        school.source("xp")
        .dropna(subset="xp_amount")
        .groupBy("check_id")
        .agg(F.max("xp_amount").alias("best"))
    )
    return (
        school.checks.join(max_xp_per_check, "check_id")
        .groupBy("peer", "task")
        .agg(F.max("best").alias("best"))
        .groupBy("peer")
        .agg(F.sum("best").alias("xp"), count("*").alias("tasks_rewarded"))
    )


def top_xp_peer(school: School) -> DataFrame:
    """Return the peer with the highest total XP."""
    return total_xp(school).orderBy(desc("xp"), "peer").limit(1).select("peer", "xp")
