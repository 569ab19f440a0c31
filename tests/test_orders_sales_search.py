import pytest

from retailpulse.plans import orders, sales, search
from tests.compare import assert_same, duck

CASES = [
    ("order_amount_total", orders.order_amount_total, orders.ORDER_AMOUNT_TOTAL_SQL),
    ("order_amount_by_hour", orders.order_amount_by_hour, orders.ORDER_AMOUNT_BY_HOUR_SQL),
    ("hourly_today_vs_yesterday", orders.hourly_today_vs_yesterday, orders.HOURLY_TODAY_VS_YESTERDAY_SQL),
    ("hourly_today_vs_yesterday_amount", orders.hourly_today_vs_yesterday_amount,
     orders.HOURLY_TODAY_VS_YESTERDAY_AMOUNT_SQL),
    ("hourly_dense_series", orders.hourly_dense_series, orders.HOURLY_DENSE_SERIES_SQL),
    ("kpi_summary", orders.kpi_summary, orders.KPI_SUMMARY_SQL),
    ("order_amount_by_day_hour", orders.order_amount_by_day_hour, orders.ORDER_AMOUNT_BY_DAY_HOUR_SQL),
    ("sales_by_province", orders.sales_by_province, orders.SALES_BY_PROVINCE_SQL),
    ("user_daily_orders", orders.user_daily_orders, orders.USER_DAILY_ORDERS_SQL),
    ("product_daily_sales", orders.product_daily_sales, orders.PRODUCT_DAILY_SALES_SQL),
    ("order_status_funnel", orders.order_status_funnel, orders.ORDER_STATUS_FUNNEL_SQL),
    ("order_detail_window_join", sales.order_detail_window_join, sales.ORDER_DETAIL_WINDOW_JOIN_SQL),
    ("dedupe_joined_pairs", sales.dedupe_joined_pairs, sales.DEDUPE_JOINED_PAIRS_SQL),
    ("order_detail_match_status", sales.order_detail_match_status, sales.ORDER_DETAIL_MATCH_STATUS_SQL),
    ("order_detail_buffered_join", sales.order_detail_buffered_join, sales.ORDER_DETAIL_BUFFERED_JOIN_SQL),
    ("order_line_arrival_lag", sales.order_line_arrival_lag, sales.ORDER_LINE_ARRIVAL_LAG_SQL),
    ("enrich_with_user", sales.enrich_with_user, sales.ENRICH_WITH_USER_SQL),
    ("project_sale_detail", sales.project_sale_detail, sales.PROJECT_SALE_DETAIL_SQL),
    ("sale_details", sales.sale_details, sales.SALE_DETAILS_SQL),
    ("sale_keyword_filter", search.sale_keyword_filter, search.SALE_KEYWORD_FILTER_SQL),
    ("sale_match_count", search.sale_match_count, search.SALE_MATCH_COUNT_SQL),
    ("sale_gender_facet", search.sale_gender_facet, search.SALE_GENDER_FACET_SQL),
    ("sale_age_facet", search.sale_age_facet, search.SALE_AGE_FACET_SQL),
    ("sale_age_bands", search.sale_age_bands, search.SALE_AGE_BANDS_SQL),
    ("sale_facet_shares", search.sale_facet_shares, search.SALE_FACET_SHARES_SQL),
    ("sale_page", search.sale_page, search.SALE_PAGE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)
