"""Helpers for capturing and inspecting a job's physical plans, including those of its writes."""

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, DataFrameWriter

_recorded_plans: ContextVar[list[str] | None] = ContextVar("recorded", default=None)
_original_writer_init = DataFrameWriter.__init__


def recording_writer(writer: DataFrameWriter, rows: DataFrame) -> None:
    """Wrap ``DataFrameWriter.__init__`` to record the physical plan for :func:`run_with_plans`."""
    if (plans := _recorded_plans.get()) is not None:
        plans.append(_get_physical_plan(rows))
    _original_writer_init(writer, rows)


def run_with_plans(job: Callable[..., DataFrame], *args) -> tuple[DataFrame, list[str]]:
    """Run a job and return its result and physical plans: one per write from this thread, then the result's."""
    token = _recorded_plans.set(plans := [])
    try:
        result_df = job(*args)
    finally:
        _recorded_plans.reset(token)
    return result_df, [*plans, _get_physical_plan(result_df)]


def assert_scalable(plans: list[str]) -> None:
    """Assert that no plan contains a Cartesian product, nested loop join or row-at-a-time Python UDF."""
    forbidden_nodes = "CartesianProduct", "NestedLoopJoin", "BatchEvalPython"
    assert not [node for node in forbidden_nodes for plan in plans if node in plan]


def _get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()
