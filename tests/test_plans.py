"""Physical plans: no Python on the hot path, filters at the scan, partial aggregation, bounded broadcasts."""

import pytest

from retailpulse.plans import activity, alerts, audit, cdc, logs, orders, sales, search

BATCH_JOBS = [
    logs.stamp_ingest_time, logs.route_logs, logs.parse_startup_logs, logs.parse_event_logs,
    logs.log_parse_rejects, audit.replayed_message_audit,
    activity.first_launch_per_day, activity.dau_total, activity.dau_by_hour, activity.running_dau_by_hour,
    activity.dau_change_from_yesterday, activity.new_devices, activity.dau_by_dimension,
    activity.launch_count_by_hour, activity.hourly_active_accounts, activity.approx_active_devices_by_hour,
    cdc.cdc_route_inserts, cdc.cdc_flatten_rows, cdc.binlog_to_order_messages, cdc.parse_orders,
    cdc.parse_order_details, cdc.mask_order_pii, cdc.order_parse_rejects, cdc.order_state_upsert,
    cdc.user_dimension_refresh, cdc.jdbc_dimension_scan,
    orders.order_amount_total, orders.order_amount_by_hour, orders.hourly_today_vs_yesterday,
    orders.hourly_dense_series, orders.kpi_summary, orders.sales_by_province, orders.product_daily_sales,
    orders.user_daily_orders,
    sales.order_detail_window_join, sales.dedupe_joined_pairs, sales.order_detail_match_status,
    sales.order_detail_buffered_join, sales.order_line_arrival_lag, sales.enrich_with_user,
    sales.project_sale_detail, sales.sale_details,
    search.sale_keyword_filter, search.sale_match_count, search.sale_gender_facet, search.sale_age_facet,
    search.sale_age_bands, search.sale_facet_shares, search.sale_page, search.sale_search_report,
    alerts.sliding_event_window, alerts.device_activity_profile, alerts.coupon_abuse_alerts,
    alerts.alert_throttle, alerts.approx_coupon_accounts_per_device,
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_in_plan(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    assert not any(node in text for node in PYTHON_NODES)


def test_date_bound_reaches_the_scan(spark, sf0001):
    text = formatted(activity.dau_by_hour(spark, sf0001, date="2025-11-05"))
    assert "GreaterThanOrEqual(received_at,2025-11-05" in text
    assert "LessThan(received_at,2025-11-06" in text


def test_scans_read_only_needed_columns(spark, sf0001):
    text = plan_text(activity.dau_by_hour(spark, sf0001))
    assert "ReadSchema: struct<post_id:bigint,received_at:timestamp,body:string>" in text
    text = plan_text(cdc.parse_orders(spark, sf0001))
    assert "schema_name" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_device_grouping_is_combined_before_the_shuffle(spark, sf0001):
    text = plan_text(activity.first_launch_per_day(spark, sf0001))
    assert "partial_min" in text


def test_only_the_fixed_province_list_is_hinted_for_broadcast(spark, sf0001):
    df = orders.sales_by_province(spark, sf0001)
    assert "BroadcastHashJoin" in plan_text(df)
    assert "broadcast" in df._jdf.queryExecution().logical().toString().lower()


def test_paging_is_a_bounded_top_k(spark, sf0001):
    text = plan_text(search.sale_page(spark, sf0001, page=3, size=20))
    assert "TakeOrderedAndProject(limit=60, offset=40" in text
