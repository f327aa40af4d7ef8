"""Check that every plan runs on all four exports and matches its reference SQL in DuckDB."""

import os
import threading
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamWriter

from flightpulse.plans import sql
from flightpulse.plans.catalog import PLANS
from tests.compare import assert_same_result, get_explain_plan, run_sql

EXPORT_FIXTURES = ("sample_dir", "awkward_dir", "extreme_dir", "empty_dir")


@pytest.fixture(scope="module")
def notes(spark):
    """Record the query plans of a thread's actions and writes while its ``notes.plans`` is set."""
    thread_state = threading.local()
    dataframe_cls = type(spark.range(0))

    def with_plan_capture(action):
        def wrapper(target, *args, **kwargs):
            if getattr(thread_state, "plans", None) is not None:
                df = target if isinstance(target, dataframe_cls) else target._df
                thread_state.plans.append(get_explain_plan(df))
            return action(target, *args, **kwargs)

        return wrapper

    def with_capture_propagation(foreach_batch):
        """Share the caller's plan list with micro-batches, which run in a separate thread."""

        def wrapper(writer, batch_handler):
            plans = getattr(thread_state, "plans", None)

            def process_batch(batch_df, batch_id):
                thread_state.plans = plans
                batch_handler(batch_df, batch_id)

            return foreach_batch(writer, process_batch)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for action in ("checkpoint", "collect", "count", "toArrow"):
            patch.setattr(
                dataframe_cls, action, with_plan_capture(getattr(dataframe_cls, action))
            )
        patch.setattr(
            DataFrameWriter, "parquet", with_plan_capture(DataFrameWriter.parquet)
        )
        patch.setattr(
            DataStreamWriter,
            "foreachBatch",
            with_capture_propagation(DataStreamWriter.foreachBatch),
        )
        yield thread_state


@pytest.fixture(scope="module")
def run(request, spark, notes):
    """Yield a function that returns a plan's DataFrame, Arrow result and captured query plans.

    Query plans are captured only for the sample export. The selected plans are submitted to a
    thread pool up front to use every core.
    """

    def execute_plan(name, data_dir, capture_plans):
        notes.plans = [] if capture_plans else None
        df = PLANS[name](spark, data_dir)
        return df, df.toArrow(), notes.plans

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    plan_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    pool = ThreadPoolExecutor(os.cpu_count())
    futures = {
        (name, export): pool.submit(
            execute_plan, name, request.getfixturevalue(export), export == "sample_dir"
        )
        for name in plan_names
        for export in EXPORT_FIXTURES
    }
    yield lambda name, export: futures[name, export].result()
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("export", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("name", sql.names())
def test_plan_matches_reference_sql(request, run, name, export):
    expected = run_sql(request.getfixturevalue(export), sql.statement(name))
    _, result, _ = run(name, export)
    assert expected.num_rows > 0
    assert_same_result(result, expected)


@pytest.mark.parametrize("name", PLANS)
def test_plan_schema_is_consistent_across_inputs(run, name):
    assert len({tuple(run(name, export)[0].dtypes) for export in EXPORT_FIXTURES}) == 1


@pytest.mark.parametrize("name", PLANS)
def test_plan_avoids_cross_joins_nested_loop_joins_and_row_wise_udfs(run, name):
    plan_text = "".join(run(name, "sample_dir")[2])
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan_text
