"""The analyses equal their DuckDB statements on the sf0.01 and odd-row tables."""

from __future__ import annotations

import os

import pytest

from cartwheel import jobs
from cartwheel.plans import analytics
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_for

CASES = [
    (jobs.order_total_mismatches, analytics.ORDER_TOTAL_MISMATCHES_SQL),
    (jobs.orphan_references, analytics.ORPHAN_REFERENCES_SQL),
    (jobs.duplicate_customer_emails, analytics.DUPLICATE_CUSTOMER_EMAILS_SQL),
    (jobs.customer_rfm_scores, analytics.CUSTOMER_RFM_SCORES_SQL),
    (jobs.monthly_category_revenue, analytics.MONTHLY_CATEGORY_REVENUE_SQL),
    (jobs.customer_cohort_retention, analytics.CUSTOMER_COHORT_RETENTION_SQL),
    (jobs.repeat_purchase_gaps, analytics.REPEAT_PURCHASE_GAPS_SQL),
    (jobs.discount_cost_by_category, analytics.DISCOUNT_COST_BY_CATEGORY_SQL),
    (jobs.payment_shipping_mix_by_month, analytics.PAYMENT_SHIPPING_MIX_BY_MONTH_SQL),
    (jobs.order_status_by_month, analytics.ORDER_STATUS_BY_MONTH_SQL),
    (jobs.product_stock_cover, analytics.PRODUCT_STOCK_COVER_SQL),
    (jobs.revenue_by_state, analytics.REVENUE_BY_STATE_SQL),
    (jobs.product_pair_copurchase, analytics.PRODUCT_PAIR_COPURCHASE_SQL),
    (jobs.late_arriving_orders, analytics.LATE_ARRIVING_ORDERS_SQL),
    (jobs.new_vs_returning_monthly, analytics.NEW_VS_RETURNING_MONTHLY_SQL),
    (jobs.top_customers_per_state, analytics.TOP_CUSTOMERS_PER_STATE_SQL),
    (jobs.line_price_deviation, analytics.LINE_PRICE_DEVIATION_SQL),
    (jobs.order_size_distribution, analytics.ORDER_SIZE_DISTRIBUTION_SQL),
    (jobs.products_without_recent_sales, analytics.PRODUCTS_WITHOUT_RECENT_SALES_SQL),
    (jobs.overdue_customers, analytics.OVERDUE_CUSTOMERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_analysis_matches_duckdb(spark, folder, job, sql):
    root = os.path.join(data_dir(), folder)
    assert_same_rows(job(spark, root), duck_for(root).sql(sql))
