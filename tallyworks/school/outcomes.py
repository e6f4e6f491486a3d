"""Check outcomes and check-level reports.

A check is one attempt at a task. A peer reviews it first (stage ``p2p``), and an automated test
may follow (stage ``auto``). Throughout the package, ``outcomes`` is the result of ``check_outcomes``.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asc_nulls_last,
    bool_or,
    col,
    count,
    count_if,
    day,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    month,
    when,
)

from tallyworks.functions.exact import percentage
from tallyworks.functions.times import SECONDS_PER_DAY
from tallyworks.operators.joins import lookup_join, union_all
from tallyworks.operators.ordering import with_previous_value
from tallyworks.operators.ranking import top_n_per_group
from tallyworks.school.records import FAILURE, START, SUCCESS, School

PENDING = "Pending"
OUTCOME_COLUMNS = ("check_id", "peer", "task", "check_date", "start_time", "outcome")

_STAGES = ("p2p", "auto")
_STATUS_COUNTS = {"starts": START, "successes": SUCCESS, "failures": FAILURE}


def check_outcomes(school: School) -> DataFrame:
    """Return every check with its ``outcome`` and a log summary, computed in a single pass over the log.

    A check succeeds if its peer review passed and no automated test failed. Otherwise it fails if
    either stage failed, and is pending if neither did.

    The summary has the counts ``p2p_starts``, ``p2p_successes``, ``p2p_failures``, ``p2p_rows``, their
    ``auto`` equivalents and ``awards``, plus the peer review's ``start_time`` and
    ``review_seconds``. Spark prunes any columns that a downstream report does not use.
    """
    conditions = {
        f"{stage}_{label}": f"stage = '{stage}' AND status = '{status}'"
        for stage in _STAGES
        for label, status in _STATUS_COUNTS.items()
    } | {
        "p2p_rows": "stage = 'p2p'",
        "auto_rows": "stage = 'auto'",
        "awards": "stage = 'xp'",
    }
    is_verdict = f"({conditions['p2p_successes']}) OR ({conditions['p2p_failures']})"
    summary = school.log.groupBy("check_id").agg(
        *(
            expr(f"count_if({condition}) AS {name}")
            for name, condition in conditions.items()
        ),
        expr(f"min(if({conditions['p2p_starts']}, time_of_day, NULL)) AS start_time"),
        # Taking verdict times modulo one day bounds the size of the set collected per check.
        expr(
            f"collect_set(if({is_verdict}, pmod(time_of_day, {SECONDS_PER_DAY}), NULL)) AS verdict_times"
        ),
    )
    outcome = (
        when(expr("p2p_successes > 0 AND auto_failures = 0"), SUCCESS)
        .when(_any_stage_failed(), FAILURE)
        .otherwise(PENDING)
    )
    durations = expr(
        f"transform(verdict_times, ended -> int(pmod(bigint(ended) - start_time, {SECONDS_PER_DAY})))"
    )
    return (
        school.checks.join(summary, "check_id", "left")
        .fillna(0, list(conditions))
        .withColumns({"outcome": outcome, "review_seconds": array_min(durations)})
        .drop("verdict_times")
    )


def succeeded() -> Column:
    """Return a predicate matching the successful rows of ``check_outcomes``."""
    return col("outcome") == SUCCESS


def check_success_rates(outcomes: DataFrame) -> DataFrame:
    """Compute pass and fail percentages, including pending checks in the denominator."""
    return outcomes.agg(
        count("*").alias("total_checks"),
        *_rates(succeeded(), col("outcome") == FAILURE),
    )


def birthday_check_rates(school: School) -> DataFrame:
    """Compute pass and fail rates for checks on the peer's birthday. Here a pass requires both stages to succeed."""
    on_birthday = (month("check_date") == month("birthday")) & (
        day("check_date") == day("birthday")
    )
    checks = lookup_join(school.checks, school.peers, ["peer"]).filter(on_birthday)
    passed = (col("p2p_successes") > 0) & (col("auto_successes") > 0)
    return check_outcomes(school.with_tables({"task_checks": checks})).agg(
        *_rates(passed, _any_stage_failed())
    )


def most_checked_task_per_day(school: School) -> DataFrame:
    """Return the most attempted task for each day, including ties."""
    attempts = school.checks.groupBy("check_date", "task").agg(
        count("*").alias("attempts")
    )
    return top_n_per_group(attempts, ["check_date"], [desc("attempts")], keep_ties=True)


def lucky_days(outcomes: DataFrame, min_run: int) -> DataFrame:
    """Return days with at least ``min_run`` consecutive successful checks, ignoring pending checks.

    Successes are grouped into runs by the most recent preceding failure.
    """
    finished_checks = outcomes.filter(col("outcome") != PENDING)
    runs = with_previous_value(
        finished_checks.select("check_id", "check_date", "start_time", "outcome"),
        ["check_date"],
        [asc_nulls_last("start_time"), "check_id"],
        when(~succeeded(), col("check_id")),
        "last_failure",
    )
    return (
        runs.filter(succeeded())
        .groupBy("check_date", "last_failure")
        .count()
        .groupBy("check_date")
        .agg(F.max("count").alias("longest_run"))
        .filter(col("longest_run") >= min_run)
    )


def last_review_duration(outcomes: DataFrame) -> DataFrame:
    """Return the duration of the completed peer review with the latest start time."""
    return (
        outcomes.dropna(subset="review_seconds")
        .orderBy(desc("check_date"), desc("start_time"), desc("check_id"))
        .limit(1)
        .select("check_id", col("review_seconds").alias("duration_seconds"))
    )


def reviewer_agreement(school: School) -> DataFrame:
    """Count the checks each reviewer judged and passed, and how many passes were then auto-tested and overturned.

    A high overturn rate suggests that the reviewer is too lenient.
    """
    verdicts = (
        school.source("p2p")
        .filter(col("status").isin(SUCCESS, FAILURE) & isnotnull("checking_peer"))
        .groupBy("check_id", "checking_peer")
        .agg(bool_or(col("status") == SUCCESS).alias("let_pass"))
    )
    return (
        lookup_join(verdicts, check_outcomes(school), ["check_id"])
        .groupBy("checking_peer")
        .agg(
            expr("count(*) AS judged"),
            expr("count_if(let_pass) AS passed"),
            expr("count_if(let_pass AND auto_successes + auto_failures > 0) AS tested"),
            expr("count_if(let_pass AND auto_failures > 0) AS overturned"),
        )
        .withColumn("overturned_percent", percentage(col("overturned"), col("tested")))
    )


def audit_review_log(school: School) -> DataFrame:
    """Find review procedure violations in the log, returning one row per check and violation type."""
    violation_conditions = {
        "no_start": col("p2p_starts") == 0,
        "repeated_start": col("p2p_starts") > 1,
        "unfinished": _in_either_stage(
            lambda starts, successes, failures: (starts > 0)
            & (successes + failures == 0)
        ),
        "repeated_verdict": _in_either_stage(
            lambda _, successes, failures: successes + failures > 1
        ),
        "conflicting_verdicts": _in_either_stage(
            lambda _, successes, failures: (successes > 0) & (failures > 0)
        ),
        "test_without_pass": (col("auto_rows") > 0) & (col("p2p_successes") == 0),
        "missing_award": succeeded() & (col("awards") == 0),
        "repeated_award": col("awards") > 1,
    }
    candidates = array(
        *(when(condition, name) for name, condition in violation_conditions.items())
    )
    violations = (
        check_outcomes(school)
        .select("check_id", explode(candidates).alias("problem"))
        .dropna()
    )
    reviewers = (
        school.source("p2p")
        .select("check_id", col("checking_peer").alias("peer"))
        .distinct()
    )
    self_reviews = school.checks.join(reviewers, ["check_id", "peer"], "semi")
    return union_all(
        [
            violations,
            self_reviews.select("check_id", lit("self_review").alias("problem")),
        ]
    )


def _in_either_stage(predicate: Callable[[Column, Column, Column], Column]) -> Column:
    """Return whether ``predicate`` holds for the start, success and failure counts of either stage."""
    p2p, auto = (
        predicate(*(col(f"{stage}_{label}") for label in _STATUS_COUNTS))
        for stage in _STAGES
    )
    return p2p | auto


def _any_stage_failed() -> Column:
    return expr("p2p_failures + auto_failures > 0")


def _rates(passed: Column, failed: Column) -> list[Column]:
    return [
        percentage(count_if(passed), count("*")).alias("successful_checks"),
        percentage(count_if(failed), count("*")).alias("unsuccessful_checks"),
    ]
