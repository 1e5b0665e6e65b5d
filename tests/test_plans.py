"""Physical plan shape: pushdown, pruning, no Python evaluation."""

from __future__ import annotations

import pytest

from clickpath.config import range_preset
from clickpath.plans import catalog, reports


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_root):
    folder = data_root / "sf0.001"
    if not folder.exists():
        pytest.skip(f"{folder} is missing")
    return str(folder)


@pytest.mark.parametrize("name", ["range_device_report", "blended_report", "daily_device_report", "normalize_events",
                                  "event_param_key_inventory", "transaction_duplicates"])
def test_no_python_evaluation_or_pair_joins(spark, root, name):
    plan = _plan(getattr(catalog, name)(spark, root))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                 "CartesianProduct", "NestedLoopJoin"):
        assert node not in plan


def test_history_scan_pushes_the_padded_period_and_platform(spark, root):
    cfg = range_preset("2025-12-01", "2025-12-31")
    plan = _plan(reports.keyed_events(catalog.flat_events(spark, root), cfg))
    assert "GreaterThanOrEqual(event_date,2025-11-01)" in plan
    assert "LessThanOrEqual(event_date,2025-12-31)" in plan
    assert "EqualTo(platform,WEB)" in plan
    assert "IsNotNull(user_pseudo_id)" in plan


def test_metrics_scan_pushes_the_period(spark, root):
    plan = _plan(catalog.range_device_report(spark, root))
    assert "GreaterThanOrEqual(event_date,2025-12-01)" in plan
    assert "IsNotNull(ep_ga_session_id)" in plan


def test_report_scans_read_only_needed_columns(spark, root):
    cfg = range_preset("2025-12-01", "2025-12-31")
    for df in (catalog.range_device_report(spark, root), reports.keyed_events(catalog.flat_events(spark, root), cfg)):
        plan = _plan(df)
        for unused in ("privacy_info_ads_storage", "ep_page_title", "ec_tax_value", "browser"):
            assert unused not in plan


def test_shard_reads_push_the_suffix_range(spark, root):
    plan = _plan(catalog.read_event_shards(spark, root))
    assert "GreaterThanOrEqual(table_suffix,20251222)" in plan
    assert "LessThanOrEqual(table_suffix,20260104)" in plan


def test_flattening_has_no_exchange(spark, root):
    assert "Exchange" not in _plan(catalog.flatten_event_structs(spark, root))
    assert "Exchange" not in _plan(catalog.extract_event_params(spark, root))
