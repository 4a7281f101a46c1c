"""DuckDB SQL for the expected output of the publishing jobs."""

from tillsight.plans.shared_sql import (
    CASES_CTE,
    HEATMAP_CTE,
    PRICED_CHECKOUTS_CTE,
    PROFILES_CTE,
    cohort_cells_cte,
    round_half_even_sql,
    format_rupees_sql,
    segments_ctes,
    trend_cte,
)

PREPARED_ORDER_LINES = f"""
    WITH {PRICED_CHECKOUTS_CTE}
    SELECT order_id, customer_id, order_date, nullif(region, '') AS region,
           nullif(category, '') AS category, price::DOUBLE AS unit_price, quantity,
           discount_pct::DOUBLE AS discount_pct,
           round(price * quantity * (1 - discount_pct), 2)::DOUBLE AS revenue,
           margin_pct::DOUBLE AS margin_pct
    FROM priced LEFT JOIN customer_accounts USING (customer_id)"""

_LINES_FROM_CSV = """
    SELECT nullif(order_id, '') AS order_id, nullif(customer_id, '') AS customer_id, order_date,
           nullif(region, '') AS region, nullif(category, '') AS category,
           unit_price, quantity, discount_pct, revenue, margin_pct
    FROM order_lines"""

EXPORTED_ORDER_LINES = f"""
    SELECT * REPLACE (unit_price::DOUBLE AS unit_price, discount_pct::DOUBLE AS discount_pct,
                      revenue::DOUBLE AS revenue, margin_pct::DOUBLE AS margin_pct)
    FROM ({_LINES_FROM_CSV})"""

EXPORTED_CUSTOMERS = """
    SELECT nullif(customer_id, '') AS customer_id, nullif(segment_true, '') AS segment_true,
           nullif(region, '') AS region, signup_date
    FROM customer_accounts"""


def _breakdown_sql(section: str, group_col: str, amount_expr: str) -> str:
    total_expr = f"coalesce(sum({amount_expr}), 0)"
    return f"""
        SELECT '{section}', {group_col}, 'value', row_number() OVER (ORDER BY {total_expr} DESC, {group_col}),
               {round_half_even_sql(total_expr)}
        FROM lines WHERE {group_col} IS NOT NULL GROUP BY {group_col}"""


ANALYSIS_NUMBERS = f"""
    WITH lines AS ({_LINES_FROM_CSV}), accounts AS ({EXPORTED_CUSTOMERS}),
    {segments_ctes("lines")}, {trend_cte("lines")}, {cohort_cells_cte("baskets", "accounts")},
    {HEATMAP_CTE},
    totals AS (
        SELECT coalesce(sum(revenue), 0)::DOUBLE AS sold, count(DISTINCT order_id) AS placed,
               (SELECT count(*) FROM accounts) AS customers
        FROM lines),
    numbers (section, label, field, position, value) AS (
        SELECT 'kpis',
               unnest(['total_revenue', 'total_orders', 'total_customers', 'avg_order_value']),
               'value', unnest([1, 2, 3, 4]),
               unnest([sold, placed, customers, {round_half_even_sql("sold / nullif(placed, 0)", 2)}])
        FROM totals
        UNION ALL
        SELECT unnest(['monthly_revenue', 'monthly_orders']), label, 'value',
               row_number() OVER (ORDER BY month_end), unnest([{round_half_even_sql("revenue")}, orders])
        FROM trend
        UNION ALL {_breakdown_sql("category_revenue", "category", "revenue")}
        UNION ALL
        {_breakdown_sql("category_margin", "category", "revenue::DECIMAL(24, 2) * margin_pct")}
        UNION ALL {_breakdown_sql("region_revenue", "region", "revenue")}
        UNION ALL
        SELECT 'rfm_segments', segment,
               unnest(['customers', 'avg_monetary', 'avg_frequency', 'avg_recency']),
               row_number() OVER (ORDER BY avg_monetary DESC, segment),
               unnest([customers, {round_half_even_sql("avg_monetary")}, {round_half_even_sql("avg_frequency", 2)},
                       {round_half_even_sql("avg_recency", 1)}])
        FROM segment_means
        UNION ALL
        SELECT 'cohort_retention', cohort, cohort_index::VARCHAR,
               dense_rank() OVER (ORDER BY cohort), retention
        FROM heatmap)
    SELECT * REPLACE (position::INTEGER AS position) FROM numbers"""

DASHBOARD_TICKER = f"""
    WITH {PROFILES_CTE}, {CASES_CTE},
    sold AS (
        SELECT 1 AS section, category AS label, coalesce(sum(revenue), 0) AS amount
        FROM order_lines WHERE category IS NOT NULL GROUP BY category
        UNION ALL
        SELECT 2, region, coalesce(sum(revenue), 0)
        FROM order_lines WHERE region IS NOT NULL GROUP BY region),
    headlines AS (
        SELECT *, {round_half_even_sql("amount")} AS value, {format_rupees_sql("value")} AS display FROM sold
        UNION ALL
        SELECT 3, 'CHURN RISK', 0, {round_half_even_sql("avg(churned)", 4)} AS rate,
               round(rate::DECIMAL(9, 4) * 100, 1) || '%'
        FROM eligible
        UNION ALL
        SELECT 4, 'MODEL ROC-AUC', 0, max(roc_auc),
               rtrim(rtrim(max(roc_auc)::DECIMAL(9, 4)::VARCHAR, '0'), '.')
        FROM areas)
    SELECT (row_number() OVER (ORDER BY section, amount DESC, label))::INTEGER AS position,
           label, value, display
    FROM headlines"""
