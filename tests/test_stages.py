import pytest

from perdure.functions.backoff import NO_RETRY, FixedBackoff
from perdure.operators.journal import get_operation_outcomes
from perdure.plans.retries import ExecutionSemantics
from perdure.plans.stages import JobStopped, NonDeterministicJob, StagedJob, StageFailed
from tests.rows import values

TWO_ATTEMPT_RETRY = FixedBackoff(max_attempts=2, delay_seconds=30)


@pytest.fixture
def start(spark, tmp_path):
    """Return a factory for new runs of the same job. Sleep durations are recorded in `start.slept`."""

    def create_run(**options):
        return StagedJob(spark, str(tmp_path), sleep=create_run.slept.append, **options)

    create_run.slept = []
    return create_run


def entries(job):
    return [row[1:] for row in values(job.journal(), "seq", "op_name", "op_action")]


def fail_if_called():
    pytest.fail("a finished stage was computed again")


def simulate_crash(_entry):
    raise JobStopped("made-up crash")


def simulate_failure():
    raise KeyError("made-up failure")


def test_restart_reads_completed_stages_from_storage(spark, start):
    with pytest.raises(JobStopped):
        start(stop_after="load").run(
            lambda job: job.scope(
                "outer", lambda s: s.stage("load", lambda: spark.range(3))
            )
        )
    job = start()
    assert values(
        job.run(
            lambda root: root.scope("outer", lambda s: s.stage("load", fail_if_called))
        )
    ) == [0, 1, 2]
    assert entries(job) == [
        ("outer", "START"),
        ("load", "START"),
        ("load", "SUCCEED"),
        ("outer", "SUCCEED"),
    ]


@pytest.mark.parametrize(
    "changed",
    [lambda job: job.stage("renamed", fail_if_called), lambda job: job.wait("load", 1)],
)
def test_restart_with_different_calls_raises_nondeterminism_error(
    spark, start, changed
):
    start().run(lambda job: job.stage("load", lambda: spark.range(1)))
    with pytest.raises(NonDeterministicJob):
        start().run(changed)


def test_failure_propagates_to_parent_and_is_reraised_on_replay(start):
    for build in (simulate_failure, fail_if_called):
        job = start()
        with pytest.raises(StageFailed, match="outer failed with KeyError"):
            job.run(
                lambda root, build=build: root.scope(
                    "outer", lambda s: s.stage("load", build, retry=TWO_ATTEMPT_RETRY)
                )
            )
    assert start.slept == [pytest.approx(30, abs=5)]
    outcomes_df = get_operation_outcomes(job.journal())
    assert values(outcomes_df, "outcome", "error_type") == [
        ("CHILD_FAILED", "KeyError"),
        ("STEP_FAILED", "KeyError"),
    ]


@pytest.mark.parametrize(
    ("semantics", "actions"),
    [
        (ExecutionSemantics.AT_LEAST_ONCE, ["START", "SUCCEED"]),
        (ExecutionSemantics.AT_MOST_ONCE, ["START", "RETRY", "START", "SUCCEED"]),
    ],
)
def test_output_is_discarded_when_run_crashes_before_recording_outcome(
    spark, start, monkeypatch, semantics, actions
):
    crashing_job = start()

    def build_and_break_journal_writes():
        assert entries(crashing_job) == [("load", "START")]
        monkeypatch.setattr(crashing_job, "record", simulate_crash)
        return spark.range(100)

    with pytest.raises(JobStopped):
        crashing_job.run(
            lambda job: job.stage(
                "load", build_and_break_journal_writes, semantics, TWO_ATTEMPT_RETRY
            )
        )
    job = start()
    assert values(
        job.run(
            lambda root: root.stage(
                "load", lambda: spark.range(2), semantics, TWO_ATTEMPT_RETRY
            )
        )
    ) == [0, 1]
    assert [action for _, action in entries(job)] == actions


def test_with_retry_reruns_all_stages_in_block(spark, start):
    def run_copy_stages(scope, attempt):
        df = scope.stage("read", lambda: spark.range(attempt))
        return scope.stage(
            "write", simulate_failure if attempt == 1 else lambda: df, retry=NO_RETRY
        )

    for _ in range(2):
        job = start()
        assert values(
            job.run(
                lambda root: root.with_retry("copy", run_copy_stages, TWO_ATTEMPT_RETRY)
            )
        ) == [0, 1]
    assert [entry for entry in entries(job) if entry[1] != "START"] == [
        ("read", "SUCCEED"),
        ("write", "FAIL"),
        ("copy-backoff-1", "SUCCEED"),
        ("read", "SUCCEED"),
        ("write", "SUCCEED"),
    ]
