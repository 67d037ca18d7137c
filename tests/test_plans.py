"""Physical plans: the shapes that keep the jobs cheap on large tables."""

import os

from candela.operators import bars as B
from candela.plans import features as fs
from candela.plans import jobs


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(df):
    df.count()
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_set_from_charts_shuffles_twice_and_parses_once(spark, data_root):
    """Records go once by bar key (after a partial aggregation), deduplicated
    bars once by series; every window and the recursive pass share the
    second exchange, and each body is parsed a single time."""
    root = os.path.join(data_root, "sf0.001")
    bars = jobs.minute_bars(spark, root)
    p = plan(fs.features_15min(jobs._tf(bars, "15m")))
    assert p.count("Exchange") == 2, p
    assert "hashpartitioning(symbol#" in p and "FlatMapGroupsInPandas" in p
    assert p.count("from_json") == 1, p


def test_no_row_at_a_time_python(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    for df in (jobs.aligned_frame(spark, root), jobs.features_daily(spark, root),
               jobs.tick_quality_report(spark, root)):
        assert "BatchEvalPython" not in plan(df)


def test_tick_scans_read_only_needed_columns(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    p = plan(jobs.tick_vwap_daily(spark, root))
    schema = p[p.index("ReadSchema"):].split("\n")[0]
    assert "side" not in schema and "price" in schema


def test_latest_bars_limit_per_task(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    p = plan(B.latest_bars(jobs.minute_bars(spark, root), 2))
    assert "WindowGroupLimit" in p


def test_quality_report_shuffles_prints_once(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    p = plan(jobs.tick_quality_report(spark, root))
    assert p.count("Exchange hashpartitioning(symbol") == 2, p
    assert "hashpartitioning(symbol#" in p
