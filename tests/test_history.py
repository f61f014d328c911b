"""Changes of job state, however the responses are spread over days."""

import random

from folio.operators.history import state_changes


def test_state_changes_equal_a_plain_walk(spark):
    rng = random.Random(7)
    rows = [(i, f"j{rng.randint(0, 4)}", rng.randint(0, 12) * 30_000, rng.choice(["inprogress", "inprogress", "error", "completed"])) for i in range(200)]
    expected, last = set(), {}
    for poll_id, job_id, second, state in sorted(rows, key=lambda r: (r[2], r[0])):
        if last.get(job_id) != state:
            expected.add(poll_id)
        last[job_id] = state
    polls = spark.createDataFrame(rows, "poll_id long, job_id string, second long, state string").selectExpr("poll_id", "job_id", "timestamp_seconds(second) polled_at", "state")
    assert {r.poll_id for r in state_changes(polls).collect()} == expected
    assert len(expected) > 40
