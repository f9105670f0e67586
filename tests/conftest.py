import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from pathlib import Path

import hypothesis
import pytest

from orderledger.operators.groups import TASK_ROWS_SETTING
from orderledger.rules import Rule, RuleBook
from tests.messy_shop import write_messy_shop
from tests.sessions import changed_settings, create_local_session
from tests.shop import make_rule_rows, write_shop

# Disable Hypothesis deadlines: Spark's background load makes per-example timings unreliable.
hypothesis.settings.register_profile("untimed", deadline=None)
hypothesis.settings.load_profile("untimed")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(spark, tmp_path_factory):
    return write_messy_shop(tmp_path_factory.mktemp("messy"), seed=1)


@pytest.fixture(scope="session")
def rules():
    return RuleBook(Rule(**row) for row in make_rule_rows())


@pytest.fixture
def shop(spark, tmp_path):
    """Return a function that writes the given tables to a data directory and returns its path."""
    return lambda **tables: write_shop(tmp_path / "data", **tables)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def configure(spark):
    """Return a function that overrides Spark settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(changed_settings(spark, settings))


@pytest.fixture
def task_rows(configure):
    """Return a function that lowers the per-task row limit, so small inputs exercise the hot-key code paths."""
    return lambda max_rows: configure({TASK_ROWS_SETTING: max_rows})


@pytest.fixture(scope="module")
def for_selected_jobs(request):
    """Return a function that submits ``run(job)`` to a thread pool for each job in this module's selected tests.

    The function returns the futures keyed by job.
    """
    tests = [
        test
        for test in request.session.items
        if test.module is request.module and hasattr(test, "callspec")
    ]
    jobs = dict.fromkeys(
        test.callspec.params["job"] for test in tests if "job" in test.callspec.params
    )
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield lambda run: {job: pool.submit(run, job) for job in jobs}
        pool.shutdown(cancel_futures=True)
