"""Tests that jobs with exact results match their reference SQL, which fills date gaps and uses plain aggregates."""

from collections import defaultdict

import pytest

from aislecast.jobs import discover_jobs, sql_statements
from aislecast.sources.workspace import Workspace
from tests.support import assert_same_rows, connect, physical_plan

STATEMENTS = sql_statements()
EXACT_JOBS = sorted(STATEMENTS.keys() & discover_jobs().keys())


@pytest.fixture(scope="module")
def stored_frames():
    """Capture stored DataFrames by output directory. Their plans show the computation; job results only scan files."""
    dfs_by_output_dir = defaultdict(list)

    def record_and_store(
        workspace, name, df, *args, original_store=Workspace.store, **kwargs
    ):
        dfs_by_output_dir[workspace.root].append(df)
        return original_store(workspace, name, df, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Workspace, "store", record_and_store)
        yield dfs_by_output_dir


@pytest.fixture(scope="module", autouse=True)
def start_selected_jobs(request, start_job, awkward_dir, stored_frames):
    for item in request.session.items:
        if item.module is request.module:
            start_job(item.callspec.params["name"], awkward_dir)


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_reference_sql(name, awkward_run, awkward_dir, stored_frames):
    run = awkward_run(name)
    assert run.table.num_rows > 0
    assert_same_rows(
        run.table, connect(awkward_dir).sql(STATEMENTS[name]).to_arrow_table()
    )
    plans = "".join(
        map(physical_plan, [run.frame, *stored_frames[str(run.output_dir)]])
    )
    for slow_operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"):
        assert slow_operator not in plans
