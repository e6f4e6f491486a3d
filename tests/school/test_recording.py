"""Check that resolving calls in a batch gives the same results as applying them sequentially."""

from tallyworks.school import recording
from tallyworks.sources.scratch import materialize
from tests import awkward
from tests.support import collect_sorted_rows, school, table


def replay_calls_sequentially(tables):
    """Replay the valid calls against the stored log, yielding ``(call_id, result, check_id)`` for each."""
    peers, tasks = (
        {row[0] for row in tables[name]} for name in ("peers", "study_tasks")
    )
    checks = {check_id: details for check_id, *details in tables["task_checks"]}
    p2p_log = [
        row for row in tables["check_log"] if row[2] == "p2p" and row[1] in checks
    ]
    open_checks, passed_checks = {}, {}
    for _, check_id, _, reviewer, status, _, _ in sorted(p2p_log):
        open_checks[(*checks[check_id][:2], reviewer)] = (
            check_id if status == "Start" else None
        )
    for _, check_id, _, _, status, _, _ in sorted(
        p2p_log, key=lambda r: (checks[r[1]][2], r[5] is not None, r[5], r[0])
    ):
        if status == "Success":
            passed_checks[tuple(checks[check_id][:2])] = check_id

    valid_calls = sorted(
        (called_at, stage == "auto", call_id, peer, task, reviewer, status)
        for call_id, stage, peer, reviewer, task, status, called_at in set(
            tables["review_calls"]
        )
        if called_at
        and status in ("Start", "Success", "Failure")
        and peer in peers
        and task in tasks
        if stage == "auto" or (stage == "p2p" and reviewer in peers)
    )
    max_check_id = max(checks)
    for _, is_auto_test, call_id, peer, task, reviewer, status in valid_calls:
        if is_auto_test:
            result, check_id = "attached", passed_checks.get((peer, task))
        elif status == "Start":
            max_check_id += 1
            result, check_id = "opened", max_check_id
            open_checks[peer, task, reviewer] = check_id
        else:
            result, check_id = "closed", open_checks.pop((peer, task, reviewer), None)
            if check_id and status == "Success":
                passed_checks[peer, task] = check_id
        yield call_id, result if check_id else "unmatched", check_id


def test_batch_resolution_matches_sequential_replay(scattered):
    tables = awkward.tables(seed=2)
    stored_school = school(scattered, **tables)
    validated_df = materialize(
        recording.validate_calls(
            table(scattered, "review_calls", tables["review_calls"]), stored_school
        )
    )
    reviews_df = materialize(
        recording.resolve_peer_reviews(validated_df, stored_school)
    )
    resolved_df = reviews_df.unionByName(
        recording.resolve_auto_tests(validated_df, reviews_df, stored_school)
    )

    expected = sorted(replay_calls_sequentially(tables))
    assert {result for _, result, _ in expected} == {
        "opened",
        "closed",
        "attached",
        "unmatched",
    }
    assert collect_sorted_rows(resolved_df, "call_id", "result", "check_id") == expected
