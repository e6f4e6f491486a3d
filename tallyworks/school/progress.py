"""Reports on peer progress through the curriculum, a tree of tasks whose titles are prefixed with their block.

A block is selected by a regular expression, which is case-sensitive and may match anywhere in a title.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    get,
    isnull,
    size,
    struct,
    when,
)

from tallyworks.functions.exact import percentage
from tallyworks.operators import trees
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.ranking import exact_median
from tallyworks.school.outcomes import check_outcomes, succeeded
from tallyworks.school.records import School
from tallyworks.sources.scratch import materialize


def task_depth(school: School) -> DataFrame:
    """Return the number of ancestors of each task that is connected to a root."""
    return trees.compute_depths(_task_hierarchy(school)).toDF("task", "prev_count")


def block_completion(school: School, block_pattern: str) -> DataFrame:
    """Return peers awarded XP for every task in the block, with the date of their latest such check."""
    in_block = col("task").rlike(block_pattern)
    block_tasks = school.tasks.filter(in_block).select("task")
    awarded_checks = (
        school.source("xp").dropna(subset="xp_amount").select("check_id").distinct()
    )
    return (
        lookup_join(school.checks.filter(in_block), block_tasks, ["task"], "semi")
        .join(awarded_checks, "check_id", "semi")
        .groupBy("peer")
        .agg(
            count_distinct("task").alias("tasks"),
            F.max("check_date").alias("completed_on"),
        )
        .filter(col("tasks") == block_tasks.agg(count("*")).scalar())
        .join(school.peers, "peer", "semi")
        .select("peer", "completed_on")
    )


def block_participation(
    school: School, block1_pattern: str, block2_pattern: str
) -> DataFrame:
    """Compute the percentages of all peers who started the first block, the second, both and neither."""
    task = col("task")
    started_flags = school.checks.groupBy("peer").agg(
        bool_or(task.rlike(block1_pattern)).alias("first"),
        bool_or(task.rlike(block2_pattern)).alias("second"),
    )
    started_block1 = col("first")
    started_block2 = col("second")
    conditions = {
        "started_block1": started_block1,
        "started_block2": started_block2,
        "started_both_blocks": started_block1 & started_block2,
        "started_no_blocks": ~started_block1 & ~started_block2,
    }
    return (
        school.peers.join(started_flags, "peer", "left")
        .fillna(False)
        .agg(
            *(
                percentage(count_if(condition), count("*")).alias(name)
                for name, condition in conditions.items()
            )
        )
    )


def passed_two_not_third(
    outcomes: DataFrame, first_task: str, second_task: str, third_task: str
) -> DataFrame:
    """Return peers who have passed the first two tasks but not the third."""
    task = col("task")
    is_match = (
        bool_or(task == first_task)
        & bool_or(task == second_task)
        & ~bool_or(task == third_task)
    )
    return (
        outcomes.filter(succeeded() & task.isin(first_task, second_task, third_task))
        .groupBy("peer")
        .agg(is_match.alias("wanted"))
        .filter("wanted")
        .select("peer")
    )


def attempts_per_peer(school: School) -> DataFrame:
    """Count each peer's checks and distinct tasks passed."""
    return (
        _summarize_attempts(school)
        .groupBy("peer")
        .agg(
            F.sum("attempts").alias("attempts"),
            count("passed_on").alias("tasks_completed"),
        )
    )


def unlocked_tasks(school: School) -> DataFrame:
    """Return the tasks for which a peer has passed the parent but not yet the task itself."""
    attempt_summary = materialize(_summarize_attempts(school))
    passed_parents = attempt_summary.dropna(subset="passed_on").selectExpr(
        "peer", "task AS parent_task", "passed_on AS unlocked_on"
    )
    return (
        lookup_join(passed_parents, school.tasks, ["parent_task"])
        .join(attempt_summary, ["peer", "task"], "left")
        .filter(isnull("passed_on"))
        .selectExpr("peer", "task", "unlocked_on", "coalesce(attempts, 0) AS attempts")
    )


def top_peer_by_tasks(school: School) -> DataFrame:
    """Return the peer who has passed the most tasks."""
    return (
        attempts_per_peer(school)
        .filter(col("tasks_completed") > 0)
        .orderBy(desc("tasks_completed"), "peer")
        .limit(1)
        .select("peer", "tasks_completed")
    )


def task_funnel(school: School) -> DataFrame:
    """Count the peers who tried each task, passed it and passed on the first try, and add the median review time."""
    checks = materialize(
        check_outcomes(school).select(
            "task",
            "peer",
            "check_date",
            "start_time",
            "check_id",
            "review_seconds",
            succeeded().alias("passed"),
        )
    )
    attempt = struct(
        "check_date", isnull("start_time"), "start_time", "check_id", "passed"
    )
    counts = (
        checks.groupBy("task", "peer")
        .agg(
            count("*").alias("attempts"),
            bool_or("passed").alias("passed"),
            F.min(attempt)["passed"].alias("passed_first"),
        )
        .groupBy("task")
        .agg(
            F.sum("attempts").alias("attempts"),
            count("*").alias("peers_tried"),
            count_if("passed").alias("peers_passed"),
            count_if("passed_first").alias("passed_first_try"),
        )
    )
    medians = exact_median(checks, "task", "review_seconds", "median_review_seconds")
    return (
        school.tasks.select("task")
        .join(counts, "task", "left")
        .fillna(0)
        .join(medians, "task", "left")
    )


def missing_prerequisites(school: School) -> DataFrame:
    """Find checks made before the peer had passed all of the task's ancestors in the curriculum.

    Each check is joined to two arrays: its task's ancestors and its peer's first passes. Both are
    bounded by the curriculum size, and checks are never exploded into one row per ancestor.
    """
    prerequisites = trees.compute_ancestors(_task_hierarchy(school)).toDF(
        "task", "prerequisites"
    )
    first_passes = (
        lookup_join(
            _summarize_attempts(school).dropna(subset="passed_on"),
            school.tasks,
            ["task"],
            "semi",
        )
        .groupBy("peer")
        .agg(collect_list(struct("task", "passed_on")).alias("passes"))
    )
    passed_by_check_date = F.filter(
        "passes", lambda entry: entry["passed_on"] <= col("check_date")
    )["task"]
    missing_tasks = coalesce(
        array_except("prerequisites", passed_by_check_date), "prerequisites"
    )
    return (
        lookup_join(
            lookup_join(school.checks, first_passes, ["peer"], "left"),
            prerequisites,
            ["task"],
        )
        .withColumn("missing", missing_tasks)
        .filter(size("missing") > 0)
        .select(
            "check_id",
            "peer",
            "task",
            size("missing").alias("missing_count"),
            get("missing", 0).alias("first_missing"),
        )
    )


def _summarize_attempts(school: School) -> DataFrame:
    """Return the number of ``attempts`` and the first pass date (``passed_on``) per peer and attempted task."""
    first_pass_date = F.min(when(succeeded(), col("check_date"))).alias("passed_on")
    return (
        check_outcomes(school)
        .groupBy("peer", "task")
        .agg(count("*").alias("attempts"), first_pass_date)
    )


def _task_hierarchy(school: School) -> DataFrame:
    return school.tasks.select("task", "parent_task").toDF("node", "parent")
