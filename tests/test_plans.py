"""Physical plans of the central queries: one shuffle, a group limit, no Python."""

from compare import data_dir
from tidemark.plans import feed


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_state_is_one_shuffle_with_a_partial_group_limit(spark):
    plan = _plan(feed.current_policy_state(spark, f"{data_dir()}/sf0.01"))
    assert plan.count("Exchange hashpartitioning(id") == 1
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_as_of_filter_reaches_the_scan(spark):
    plan = _plan(feed.policy_state_as_of(spark, f"{data_dir()}/sf0.01"))
    assert "LessThanOrEqual(gwcbi___connector_ts_ms,1742083200000)" in plan


def test_deleted_policies_read_only_needed_columns(spark):
    plan = _plan(feed.deleted_policies(spark, f"{data_dir()}/sf0.01"))
    assert "holder_name" not in plan and "notes" not in plan


def test_no_query_uses_python_at_run_time(spark):
    import inspect

    for name, fn in inspect.getmembers(feed, inspect.isfunction):
        params = inspect.signature(fn).parameters
        if name.startswith("_") or list(params)[:2] != ["spark", "root"] or fn.__module__ != feed.__name__:
            continue
        plan = _plan(fn(spark, f"{data_dir()}/sf0.001"))
        assert "EvalPython" not in plan, name
