"""Physical plans: Python runs only in the document decoder, and no job pairs rows blindly."""

from inspect import signature

import pytest

from fleetfold.plans import backup_jobs, record_jobs, settings_jobs, template_jobs

# Jobs that write outputs as a side effect are left out; their operators are
# covered through the jobs that return the same DataFrames without writing.
WRITING = {
    "factor_hierarchy",
    "factor_hierarchy_compat",
    "write_inventory_files",
    "write_var_files",
    "export_matrix",
    "export_all_sheets",
    "load_session_records",
    "backups_to_sheet",
    "update_field_catalog",
    "flatten_templates",
}
PYTHON_ALLOWED = {"template_parse_errors", "template_references", "resource_types", "shared_template_resources"}
SHEET = 1  # for jobs that take one sheet

JOBS = []
for mod in (settings_jobs, record_jobs, backup_jobs, template_jobs):
    for name in dir(mod):
        fn = getattr(mod, name)
        if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != mod.__name__:
            continue
        if name in WRITING or name in ("filled_settings", "write_csv_sheets"):
            continue
        JOBS.append((name, fn))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,fn", JOBS, ids=[n for n, _ in JOBS])
def test_plan_shape(spark, sf001, name, fn):
    plan = _plan(fn(spark, sf001, SHEET) if "sheet_id" in signature(fn).parameters else fn(spark, sf001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    if name not in PYTHON_ALLOWED:
        assert "EvalPython" not in plan and "MapInPandas" not in plan, plan


def test_scans_are_pruned(spark, sf001):
    plan = _plan(record_jobs.session_rollup(spark, sf001))
    assert "PushedFilters: [IsNotNull(flag), EqualTo(flag,False)]" in plan
    assert "ReadSchema: struct<session_id:bigint,conn_type:string,subscriber:string,flag:string,bearers:string>" in plan
