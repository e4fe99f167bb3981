"""Test published build outputs: catalog views, the data dictionary and build diffs."""

from decimal import Decimal
from unittest.mock import patch

import pytest

from tests.comparing import collect_rows
from tests.rows import (
    make_ad,
    day,
    make_insight,
    line,
    make_named_entity,
    local_noon_utc,
    make_order,
    make_refund,
)
from tillbook.plans import diff, publish, runs
from tillbook.plans.build import Build
from tillbook.plans.models import MODELS, TABLES
from tillbook.quality.json_fields import json_field_inventory
from tillbook.settings import Settings
from tillbook.sources.catalog import Sources
from tillbook.sources.warehouse import Warehouse
from tillbook.staging import catalog_views
from tillbook.staging.readability import MalformedValuesError

# Synthetic data: valid JSON values followed by trailing content.
LINE_ITEMS_WITH_TRAILING_DATA = '[{"sku":"a","quantity":2,"subtotal":1}],"note":"x"'
SHIPPING_WITH_TRAILING_DATA = (
    '{"shop_money":{"amount":"5"}},"presentment_money":{"amount":"1"}'
)


def test_published_rows_and_descriptions_match_in_new_session(spark, awkward, target):
    runs.catalog_publish(spark, awkward, target, schema="awkward_shop")
    session = spark.newSession()
    build = Build(spark, awkward, target)
    session.conf.set("spark.sql.session.timeZone", "America/Lima")
    for name, model in MODELS.items():
        published_df = session.table(f"awkward_shop.{name}")
        assert published_df.dtypes == build.read(name).dtypes
        assert collect_rows(published_df) == collect_rows(build.read(name))
        assert (
            session.catalog.getTable(f"awkward_shop.{name}").description
            == model.description
        )
        assert all(field.metadata["comment"] for field in published_df.schema)


def test_views_reflect_source_changes_and_tables_refresh_on_rebuild(
    spark, tables, tmp_path
):
    seed_sources = Sources(spark, tables(raw_orders=[make_order(1)]))
    sources = seed_sources.replacing(raw_orders=str(tmp_path / "orders"))

    def get_order_counts():
        read_table = spark.newSession().table
        return (
            read_table("live.stg_orders").count(),
            read_table("live.daily_pnl").first().orders,
        )

    seed_sources["raw_orders"].write.parquet(str(tmp_path / "orders"))
    runs.catalog_publish(spark, sources, tmp_path / "reports", schema="live")
    spark.sql("CREATE VIEW live.own AS SELECT 1")
    seed_sources["raw_orders"].write.parquet(str(tmp_path / "orders"), "append")
    assert get_order_counts() == (2, 1)
    runs.catalog_publish(spark, sources, tmp_path / "reports", schema="live")
    assert get_order_counts() == (2, 2) and spark.table("live.own").count() == 1


def test_publish_runs_no_more_spark_jobs_than_build(spark, tables, tmp_path):
    source_dir = tables(raw_orders=[make_order(1, lines=[line("a")])])
    sc = spark.sparkContext

    def count_jobs(job_group, action) -> int:
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            action()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    # Disable AQE, which makes the job count depend on stage completion order.
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    warehouse = Warehouse(session, tmp_path / "reports", "lean")
    publish_job_count = count_jobs(
        "publish", lambda: runs.catalog_publish(session, source_dir, schema="lean")
    )
    assert (
        0
        < publish_job_count
        <= count_jobs("build", Build(session, source_dir, warehouse).run)
    )


def test_row_counts_are_captured_at_build_time(spark, tables, tmp_path):
    orders = [make_order(1, lines=[line("a"), line(None)])] * 2 + [
        make_order(None, line_items=None)
    ]
    seed_sources = Sources(spark, tables(raw_orders=orders))
    orders_path = str(tmp_path / "orders")
    seed_sources["raw_orders"].write.parquet(orders_path)
    counts_df = runs.full_build(spark, seed_sources.replacing(raw_orders=orders_path))
    seed_sources["raw_orders"].write.parquet(orders_path, "append")

    expected_counts = {
        "stg_orders": 3,
        "stg_line_items": 4,
        "daily_pnl": 1,
        "monthly_pnl": 2,
    }
    assert counts_df.collect() == [
        (name, model.materialization, expected_counts.get(name, 0))
        for name, model in MODELS.items()
    ]


def test_view_does_not_reparse_array_of_objects(spark, tables):
    orders = [
        make_order(1, lines=[line("a"), line("é", 2, tax_lines=[{"rate": 0.16}])]),
        make_order(2),
    ]
    sources = Sources(spark, tables(raw_orders=orders))
    with patch.object(
        catalog_views, "_spaced", return_value="string(raise_error('parsed again'))"
    ):
        query = catalog_views.build_view_query("stg_line_items", sources)
    assert collect_rows(spark.sql(query), "sku", "units") == [("a", 1), ("é", 2)]


def test_view_keeps_irregular_line_items_and_drops_malformed_json(spark, tables):
    # Synthetic data: arrays with irregular elements and keys, then values that are not a single JSON array.
    payloads = [
        '[7,null,{},"{\\"sku\\":\\"x\\"}",{"sku":"a"}]',
        '[{"sk\\u0075":"b","price":"x"}]',
        '[{"sku":"x","sku":"c","price":12345678901234.5678}]',
        *(
            None,
            "",
            '{"sku":"x"}',
            LINE_ITEMS_WITH_TRAILING_DATA,
            '[{"sku":"\\x"}]',
            '[{"sku":"\t}]},null]"}]',
        ),
    ]
    source_dir = tables(
        raw_orders=[
            make_order(n, line_items=payload) for n, payload in enumerate(payloads)
        ]
    )
    line_items_df = spark.sql(
        catalog_views.build_view_query("stg_line_items", Sources(spark, source_dir))
    )
    assert collect_rows(line_items_df, "order_id", "sku", "unit_price") == [
        *[(0, None, None)] * 4,
        (0, "a", None),
        (1, "b", None),
        (2, "c", Decimal("12345678901234.5678")),
    ]


def test_view_does_not_require_checkpoint_dir(spark, empty):
    with patch("tillbook.runtime.shared_folder", side_effect=RuntimeError):
        assert publish.stg_orders(spark, empty).isEmpty()


def test_build_logs_json_with_trailing_data_and_fails_in_strict_mode(
    spark, tables, caplog
):
    malformed_fields = {
        "line_items": LINE_ITEMS_WITH_TRAILING_DATA,
        "total_shipping_price_set": SHIPPING_WITH_TRAILING_DATA,
    }
    source_dir = tables(
        raw_orders=[make_order(1, **malformed_fields)],
        raw_refunds=[
            make_refund(1, 1, refund_line_items=LINE_ITEMS_WITH_TRAILING_DATA)
        ],
        raw_insights=[make_insight("a", actions=LINE_ITEMS_WITH_TRAILING_DATA)],
    )
    expected_message = (
        "1 in raw_insights.actions, 1 in raw_orders.line_items, "
        "1 in raw_orders.total_shipping_price_set, 1 in raw_refunds.refund_line_items"
    )
    counts = dict(
        collect_rows(runs.full_build(spark, source_dir), "model", "row_count")
    )
    assert (
        expected_message in caplog.text
        and counts["stg_line_items"] == counts["stg_refunds"] == 0
    )
    with pytest.raises(MalformedValuesError, match=expected_message):
        runs.full_build(spark, source_dir, settings=Settings(strict=True))


def test_data_dictionary_includes_descriptions_lineage_tests_and_completeness(
    spark, tables, target
):
    dictionary_df = runs.data_dictionary(
        spark, tables(raw_orders=[make_order(1), make_order(None)]), target
    )
    entries = {(row.relation, row.column_name): row for row in dictionary_df.collect()}
    assert len({relation for relation, _ in entries}) == 17
    assert all(row.description and row.relation_description for row in entries.values())
    assert (
        len(
            {row.description for row in entries.values() if row.column_name == "status"}
        )
        == 3
    )

    def get_metadata(*key):
        return entries[key][2:5] + entries[key][7:]

    assert get_metadata("raw_orders", "cancelled_at") == (
        "source",
        6,
        "timestamp_ntz",
        "",
        "",
        2,
        2,
    )
    assert get_metadata("stg_orders", "order_id") == (
        "view",
        1,
        "bigint",
        "raw_orders",
        "not_null",
        2,
        1,
    )
    assert entries["daily_pnl", "platform"].tests == "accepted_values,not_null"
    assert (
        get_metadata("creative_performance", "roas")[3]
        == "raw_ads,stg_creatives,stg_insights"
    )
    assert collect_rows(
        Warehouse(spark, target)["data_dictionary"].read()
    ) == collect_rows(dictionary_df)


def test_diff_reports_changed_keys_without_modifying_published_tables(
    spark, tables, target
):
    def write_sources(orders, creative_names):
        creatives = [
            make_named_entity("c", name=name, thumbnail_url=url)
            for name, url in zip(creative_names, "xy")
        ]
        return tables(
            raw_orders=orders, raw_creatives=creatives, raw_ads=[make_ad("a", "c")] * 2
        )

    published = Build(
        spark, write_sources([make_order(n, n) for n in (1, 2, 3)], "AB"), target
    ).run(TABLES)
    original_files = published.read("daily_pnl").inputFiles()
    restated_dir = write_sources(
        [make_order(1, 1), make_order(2, 2, total_discounts="5"), make_order(3, None)],
        "BA",
    )
    assert collect_rows(
        diff.build_diff(spark, restated_dir, target).filter("model != 'monthly_pnl'")
    ) == [
        ("creative_performance", "c", "changed", 4, 4, ""),
        ("daily_pnl", "2024-01-02|shopify", "changed", 1, 1, "discounts,gross_revenue"),
        ("daily_pnl", "2024-01-03|shopify", "removed", 1, 0, None),
        ("daily_pnl", "|shopify", "added", 0, 1, None),
    ]
    diff_rows = collect_rows(
        spark.table("diff_daily_pnl"), "date", "gross_revenue", "rows_after"
    )
    assert diff_rows == [
        (None, 100, 1),
        (day(2), 100, 0),
        (day(2), 105, 1),
        (day(3), 100, 0),
    ]
    assert Warehouse(spark, target)["daily_pnl"].read().inputFiles() == original_files
    assert diff.compare_builds(spark, target, target).isEmpty()


def test_json_field_inventory_lists_every_path_and_type(spark, tables):
    # Synthetic data: a field with a changed type, a duplicate key and four malformed JSON strings.
    drifted_json = '[{"sku":null,"quantity":{"x":1},"quantity":"2","\\u0070":[[true]]}]'
    valid_order = make_order(1, lines=[line("a"), line("b")])
    source_dir = tables(
        raw_orders=[valid_order, make_order(2, version=3, line_items=drifted_json)],
        raw_ads=[
            make_ad("a", creative=payload)
            for payload in ("", "{} {}", "[NaN]", "{'id':1}", None)
        ],
    )
    inventory_df = json_field_inventory(spark, source_dir)
    assert collect_rows(
        inventory_df, "path", "json_type", "occurrences", "row_count"
    ) == [
        ("$", "array", 2, 2),
        ("$", "malformed", 4, 4),
        ("$[]", "object", 3, 2),
        ("$[].p", "array", 1, 1),
        ("$[].p[]", "array", 1, 1),
        ("$[].p[][]", "boolean", 1, 1),
        ("$[].price", "number", 2, 1),
        ("$[].quantity", "number", 2, 1),
        ("$[].quantity", "string", 1, 1),
        ("$[].sku", "null", 1, 1),
        ("$[].sku", "string", 2, 1),
    ]
    root_path_df = inventory_df.filter("path = '$' AND column_name = 'line_items'")
    assert collect_rows(root_path_df, "first_seen", "last_seen") == [
        (local_noon_utc(401), local_noon_utc(404))
    ]
