"""DuckDB SQL equivalents of the revenue queries."""

from tillsight.plans.shared_sql import (
    ORDERS_CTE,
    round_half_even_sql,
    format_rupees_sql,
    trend_cte,
)


def _format_count_sql(count_expr: str) -> str:
    digit_groups = rf"regexp_replace(reverse(({count_expr} // 1000)::VARCHAR), '(\d\d)', '\1,', 'g')"
    return f"""CASE WHEN {count_expr} < 1000 THEN {count_expr}::VARCHAR
        ELSE ltrim(reverse({digit_groups}), ',') || ',' || right({count_expr}::VARCHAR, 3) END"""


def _season_sql(date_expr: str) -> str:
    return f"""CASE WHEN dayofyear({date_expr}) BETWEEN 278 AND 319 THEN 'festive'
        WHEN dayofyear({date_expr}) <= 10 THEN 'new_year' ELSE 'regular' END"""


DATASET_PROFILE = """
    SELECT (SELECT count(*) FROM customer_accounts) AS customer_rows, count(*) AS line_rows,
           count(DISTINCT order_id) AS orders, min(order_date) AS first_date,
           max(order_date) AS last_date, max(order_date) + 1 AS snapshot_date,
           coalesce(sum(revenue), 0)::DOUBLE AS total_revenue
    FROM order_lines"""

SALES_KPIS = f"""
    WITH totals AS (
        SELECT coalesce(sum(revenue), 0) AS amount, count(DISTINCT order_id) AS total_orders,
               (SELECT count(*) FROM customer_accounts) AS total_customers,
               {round_half_even_sql("amount::DOUBLE / nullif(total_orders, 0)", 2)} AS avg_order_value
        FROM order_lines)
    SELECT amount::DOUBLE AS total_revenue, total_orders, total_customers, avg_order_value,
           {format_rupees_sql("amount")} AS revenue_text,
           {_format_count_sql("total_orders")} AS orders_text,
           {_format_count_sql("total_customers")} AS customers_text,
           {format_rupees_sql("avg_order_value")} AS avg_order_text
    FROM totals"""

ORDER_BASKETS = f"""
    WITH {ORDERS_CTE}
    SELECT * REPLACE (order_value::DOUBLE AS order_value) FROM baskets"""

MONTHLY_TREND = f"""
    WITH {ORDERS_CTE}, {trend_cte("order_lines")}
    SELECT * FROM trend"""

CATEGORY_PERFORMANCE = """
    SELECT category, sold::DOUBLE AS revenue, earned::DOUBLE AS margin,
           (row_number() OVER (ORDER BY sold DESC, category))::INTEGER AS revenue_position,
           (row_number() OVER (ORDER BY earned DESC, category))::INTEGER AS margin_position
    FROM (
        SELECT category, coalesce(sum(revenue), 0) AS sold,
               coalesce(sum(revenue::DECIMAL(24, 2) * margin_pct), 0) AS earned
        FROM order_lines WHERE category IS NOT NULL GROUP BY category)"""

REGION_PERFORMANCE = f"""
    WITH {ORDERS_CTE},
    regions AS (
        SELECT region, coalesce(sum(revenue), 0) AS sold,
               (SELECT count(*) FROM baskets WHERE baskets.region = line.region) AS orders
        FROM order_lines AS line WHERE region IS NOT NULL GROUP BY region)
    SELECT region, sold::DOUBLE AS revenue, orders,
           (row_number() OVER (ORDER BY sold DESC, region))::INTEGER AS revenue_position,
           (row_number() OVER (ORDER BY orders DESC, region))::INTEGER AS orders_position
    FROM regions"""

REVENUE_MIX_DRILLDOWN = """
    SELECT month_end, region, category, count(*) AS line_count,
           coalesce(sum(revenue), 0)::DOUBLE AS revenue,
           coalesce(sum(revenue::DECIMAL(24, 2) * margin_pct), 0)::DOUBLE AS margin,
           count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS buyers
    FROM (SELECT *, last_day(order_date) AS month_end FROM order_lines)
    GROUP BY CUBE (month_end, region, category)
    HAVING count(*) > 0
       AND (grouping(month_end) = 1 OR month_end IS NOT NULL)
       AND (grouping(region) = 1 OR region IS NOT NULL)
       AND (grouping(category) = 1 OR category IS NOT NULL)"""

SEASONAL_LINE_TAGS = """
    SELECT order_id, order_date, revenue::DOUBLE AS revenue,
           dayofyear(order_date)::INTEGER AS day_of_year,
           day_of_year BETWEEN 278 AND 319 AS is_festive,
           (1 + 0.15 * sin(2 * pi() * (day_of_year - 80) / 365))
               * CASE WHEN is_festive THEN 2.4 WHEN day_of_year <= 10 THEN 1.6 ELSE 1 END
               AS seasonal_index,
           CASE WHEN order_date IS NOT NULL
                THEN least(seasonal_index, 1.8) / greatest(0.3 * seasonal_index, 1)
           END AS price_factor
    FROM order_lines"""

SEASON_COMPARISON = f"""
    WITH calendar AS (
        SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS day
        FROM order_lines),
    lengths AS (
        SELECT year(day) AS order_year, {_season_sql("day")} AS season, count(*)::INTEGER AS days
        FROM calendar GROUP BY ALL),
    sales AS (
        SELECT year(order_date)::INTEGER AS order_year, {_season_sql("order_date")} AS season, category,
               coalesce(sum(revenue), 0)::DOUBLE AS revenue, avg(discount_pct) AS avg_discount
        FROM order_lines WHERE order_date IS NOT NULL AND category IS NOT NULL GROUP BY ALL),
    daily AS (
        SELECT sales.order_year, season, category, days, revenue,
               revenue / days AS revenue_per_day, avg_discount
        FROM sales JOIN lengths USING (order_year, season))
    SELECT daily.*, daily.revenue_per_day / nullif(regular.revenue_per_day, 0) AS lift
    FROM daily LEFT JOIN (SELECT * FROM daily WHERE season = 'regular') AS regular
         USING (order_year, category)"""
