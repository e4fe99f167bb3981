"""Test multi-model builds: materialized tables, data tests and crash recovery."""

import json
from decimal import Decimal
from pathlib import Path

import pytest

from tests.comparing import collect_rows
from tests.faults import SimulatedCrash, stopping_at
from tests.rows import (
    make_ad,
    make_insight,
    make_named_entity,
    make_order,
    make_shipment,
)
from tillbook.plans import runs
from tillbook.plans.build import Build
from tillbook.plans.models import MODELS, get_required_columns, with_dependents
from tillbook.settings import Settings
from tillbook.sources.catalog import MissingSourceError, Sources
from tillbook.sources.warehouse import Warehouse


def stored_tables(target: str) -> set[str]:
    return {
        path.name for path in Path(target).iterdir() if not path.name.startswith("_")
    }


def test_rebuild_overwrites_tables_and_documents_every_model(spark, tables, target):
    Build(spark, tables(raw_orders=[make_order(1, on=40)]), target).run(
        ["daily_pnl", "monthly_pnl"]
    )
    runs.full_build(spark, tables(raw_market_shipments=[make_shipment("m")]), target)

    warehouse = Warehouse(spark, target)
    monthly_df = warehouse["monthly_pnl"].read()
    assert collect_rows(monthly_df, "platform") == [("all_platforms",), ("amazon",)]
    assert all(field.metadata["comment"] for field in monthly_df.schema)
    documented_relations = {
        row.relation for row in warehouse["data_dictionary"].read().collect()
    }
    assert documented_relations == {*MODELS, *get_required_columns(MODELS)}
    assert collect_rows(spark.sql("SELECT order_id FROM stg_marketplace_orders")) == [
        ("m",)
    ]
    assert not any(name.startswith("stg_") for name in stored_tables(target))


def test_build_writes_nothing_if_source_or_column_is_missing(spark, empty, target):
    sources = Sources(spark, empty)
    invalid_sources = sources.replacing(
        raw_ads="gone", raw_orders=sources["raw_orders"].drop("line_items")
    )
    with pytest.raises(
        MissingSourceError, match="raw_orders lacks line_items; raw_ads cannot be read"
    ):
        runs.full_build(spark, invalid_sources, target)
    assert not Path(target).exists()


def test_failed_data_tests_report_failing_rows_without_rollback(
    spark, tables, target, caplog
):
    source_dir = tables(
        raw_orders=[make_order(None), make_order(1)],
        raw_creatives=[make_named_entity("c")],
        raw_ads=[make_ad("a", "c")],
        raw_insights=[make_insight("a", value=-5)],
    )
    results_df = runs.data_tests(spark, source_dir, target)
    assert results_df.count() == 8
    assert collect_rows(results_df.filter("NOT passed"), "model", "failures") == [
        ("creative_performance", 1),
        ("stg_orders", 1),
    ]
    assert "FAILED for stg_orders, creative_performance" in caplog.text
    assert spark.table("failures_stg_orders_order_id_not_null").count() == 1

    failures = runs.data_test_failures(spark, source_dir, target).collect()
    failing_values = {
        failure.column_name: json.loads(failure.row)[failure.column_name]
        for failure in failures
    }
    assert failing_values == {"order_id": None, "roas": -0.5}


@pytest.mark.parametrize(
    ("bad_order", "failed", "skipped"),
    [
        (make_order(None), "stg_orders", {"daily_pnl", "monthly_pnl"}),
        (make_order(1, on=None), "daily_pnl", {"monthly_pnl"}),
    ],
)
def test_gated_build_skips_dependents_of_failed_model(
    spark, tables, target, bad_order, failed, skipped
):
    report_df = runs.gated_build(spark, tables(raw_orders=[bad_order]), target)
    expected = dict.fromkeys(MODELS, "passed") | dict.fromkeys(skipped, "skipped")
    assert dict(collect_rows(report_df, "model", "status")) == expected | {
        failed: "failed"
    }
    assert not skipped & stored_tables(target)


def test_resume_builds_only_remaining_models_with_original_settings(
    spark, tables, target
):
    source_dir = tables(raw_orders=[make_order(1, subtotal=110)])
    with stopping_at("daily_pnl"), pytest.raises(SimulatedCrash):
        runs.full_build(spark, source_dir, target, Settings(tax_rate=Decimal("0.1")))
    assert not Warehouse(spark, target)["daily_pnl"].exists()

    for _ in range(2):
        assert collect_rows(runs.resume_build(spark, source_dir, target)) == [
            ("creative_performance", 1, 0),
            ("daily_pnl", 2, 1),
            ("halo_correlations", 1, 0),
            ("monthly_pnl", 2, 2),
        ]
    assert collect_rows(
        Warehouse(spark, target)["daily_pnl"].read(), "iva_collected"
    ) == [(10,)]


def test_resume_rebuilds_stale_tables_from_previous_build(spark, tables, target):
    model_names = with_dependents("daily_pnl")
    updated_source_dir = tables(raw_orders=[make_order(1, subtotal=2)])
    Build(spark, tables(raw_orders=[make_order(1, subtotal=1)]), target).run(
        model_names
    )
    with stopping_at("monthly_pnl"), pytest.raises(SimulatedCrash):
        Build(spark, updated_source_dir, target).run(model_names)
    assert (
        Build(spark, updated_source_dir, target).read("monthly_pnl").first().net_revenue
        == 1
    )
    assert (
        Build(spark, updated_source_dir, target)
        .resume()
        .read("monthly_pnl")
        .first()
        .net_revenue
        == 2
    )


def test_tax_rate_change_rebuilds_only_daily_pnl_and_dependents(spark, tables, target):
    monthly_df = runs.pnl_rebuild_with_tax_rate(
        spark, tables(raw_orders=[make_order(1, 1, 108)]), target
    )
    assert collect_rows(monthly_df, "revenue_ex_iva", "iva_collected") == [
        (100, 8),
        (100, 8),
    ]
    assert stored_tables(target) == {"daily_pnl", "monthly_pnl"}


def test_models_are_selected_by_name():
    assert with_dependents("stg_refunds") == ["stg_refunds", "daily_pnl", "monthly_pnl"]
    with pytest.raises(ValueError, match="weekly_pnl"):
        with_dependents("weekly_pnl")


def test_settings_round_trip_preserves_exact_tax_rate():
    settings = Settings(tax_rate=0.08, strict=True)
    assert settings.tax_rate == Decimal("0.08")
    assert (
        Settings.from_record(json.loads(json.dumps(settings.to_record()))) == settings
    )
