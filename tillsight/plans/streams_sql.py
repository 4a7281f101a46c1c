"""DuckDB SQL for the expected streaming job results after all order lines are processed."""

from tillsight.plans.shared_sql import ORDERS_CTE, cohort_cells_cte, round_half_even_sql

DAILY_REVENUE = """
    SELECT order_date, region, category, count(*) AS line_count,
           coalesce(sum(revenue), 0)::DOUBLE AS revenue,
           coalesce(sum(revenue::DECIMAL(24, 2) * margin_pct), 0)::DOUBLE AS margin
    FROM order_lines WHERE order_date IS NOT NULL GROUP BY order_date, region, category"""

SALES_KPIS = f"""
    SELECT coalesce(sum(revenue), 0)::DOUBLE AS total_revenue,
           count(DISTINCT order_id) AS total_orders,
           (SELECT count(*) FROM customer_accounts) AS total_customers,
           {round_half_even_sql("total_revenue / nullif(total_orders, 0)", 2)} AS avg_order_value,
           max(order_date) + 1 AS snapshot_date
    FROM order_lines"""

CUSTOMER_TOTALS = f"""
    WITH {ORDERS_CTE}
    SELECT customer_id, max(order_date) AS last_order, count(*) AS frequency,
           sum(order_value)::DOUBLE AS monetary
    FROM baskets WHERE customer_id IS NOT NULL GROUP BY customer_id"""

COHORT_BUYERS = f"""
    WITH {cohort_cells_cte("order_lines")}
    SELECT * FROM cells"""

LAPSE_ALERTS = """
    SELECT customer_id, order_date AS last_order, order_date + 91 AS lapsed_on,
           lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS returned_on
    FROM (
        SELECT DISTINCT customer_id, order_date FROM order_lines
        WHERE customer_id IS NOT NULL AND order_date IS NOT NULL)
    QUALIFY coalesce(returned_on, (SELECT max(order_date) + 1 FROM order_lines)) >= lapsed_on"""
