"""Compare every job with an exact result to the reference model and its SQL statement, using the messy shop dataset."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest
from tests.compare import CollectedResult
from tests.executed import physical_plan, stored_frames

UNSCALABLE_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.fixture(scope="module")
def intermediates():
    with stored_frames() as dfs:
        yield dfs


@pytest.fixture(scope="module")
def results(for_selected_jobs, spark, messy_dir, intermediates):
    return for_selected_jobs(lambda job: CollectedResult(job(spark, messy_dir)))


def test_written_and_checkpointed_plans_have_no_unscalable_nodes(
    results, intermediates
):
    wait(results.values())
    with ThreadPoolExecutor(max_workers=6) as pool:
        plans = list(pool.map(physical_plan, intermediates))
    assert len(plans) >= len(results) // 2
    assert not [
        plan for plan in plans if any(node in plan for node in UNSCALABLE_NODES)
    ]
