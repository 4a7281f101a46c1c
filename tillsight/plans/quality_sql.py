"""DuckDB SQL equivalents of the data quality queries."""

from tillsight.plans.shared_sql import ORDERS_CTE, PRICED_CHECKOUTS_CTE

ORDER_LINE_VALIDATION = """
    WITH conflicts AS (
        SELECT order_id FROM order_lines GROUP BY order_id
        HAVING greatest(count(DISTINCT customer_id), count(DISTINCT order_date),
                        count(DISTINCT region)) > 1),
    failures AS (
        SELECT count(*) AS rows_checked,
               count(*) FILTER (line.customer_id IS NULL OR order_date IS NULL
                   OR line.region IS NULL OR line.category IS NULL OR unit_price IS NULL
                   OR quantity IS NULL OR discount_pct IS NULL OR revenue IS NULL
                   OR line.margin_pct IS NULL) AS null_field,
               count(*) FILTER (line.customer_id IS NOT NULL AND account.customer_id IS NULL)
                   AS unknown_customer,
               count(*) FILTER (order_date < signup_date) AS before_signup,
               count(*) FILTER (line.region <> account.region) AS region_mismatch,
               count(conflicts.order_id) AS order_conflict,
               count(*) FILTER (line.category IS NOT NULL AND listed.category IS NULL)
                   AS unknown_category,
               count(*) FILTER (line.margin_pct <> listed.margin_pct) AS margin_mismatch,
               count(*) FILTER (unit_price < 0.8 * price_min::DECIMAL(24, 2)
                   OR unit_price > 1.3 * price_max::DECIMAL(24, 2)) AS price_out_of_range,
               count(*) FILTER (quantity < 1) AS quantity_below_one
        FROM order_lines AS line
             LEFT JOIN customer_accounts AS account USING (customer_id)
             LEFT JOIN product_categories AS listed USING (category)
             LEFT JOIN conflicts USING (order_id))
    SELECT check_name, rows_checked, rows_failed
    FROM (UNPIVOT failures ON COLUMNS(* EXCLUDE rows_checked)
          INTO NAME check_name VALUE rows_failed)
    UNION ALL
    SELECT 'no_orders', count(*), count(*) FILTER (NOT EXISTS (
        SELECT 1 FROM order_lines AS line WHERE line.customer_id = account.customer_id))
    FROM customer_accounts AS account"""

LINE_REVENUE_AUDIT = """
    SELECT order_id, order_date, category, unit_price::DOUBLE AS unit_price, quantity,
           discount_pct::DOUBLE AS discount_pct, revenue::DOUBLE AS revenue,
           expected::DOUBLE AS expected_revenue, (revenue - expected)::DOUBLE AS difference
    FROM (
        SELECT *, round(unit_price::DECIMAL(20, 2) * quantity * (1 - discount_pct), 2) AS expected
        FROM order_lines)
    WHERE expected IS NOT NULL AND revenue IS DISTINCT FROM expected"""

PRICE_CORRECTIONS = f"""
    WITH {PRICED_CHECKOUTS_CTE}
    SELECT order_id, customer_id, order_date, category, quoted_price::DOUBLE AS quoted_price,
           price::DOUBLE AS unit_price
    FROM priced WHERE price <> quoted_price"""

REVENUE_RECONCILIATION = f"""
    WITH {ORDERS_CTE},
    keyed AS (
        SELECT revenue, strftime(line.order_date, '%Y-%m') AS month, category, line.region,
               baskets.customer_id AS customer,
               if(baskets.order_date IS NULL, NULL, strftime(signup_date, '%Y-%m')) AS cohort
        FROM order_lines AS line JOIN baskets USING (order_id)
             LEFT JOIN customer_accounts AS account ON account.customer_id = baskets.customer_id)
    """ + " UNION ALL ".join(
    f"""
    SELECT '{key}' AS breakdown, count(DISTINCT {key}) AS group_count,
           coalesce(sum(revenue) FILTER ({key} IS NOT NULL), 0)::DOUBLE AS covered_revenue,
           count(*) FILTER ({key} IS NULL) AS omitted_lines,
           coalesce(sum(revenue) FILTER ({key} IS NULL), 0)::DOUBLE AS omitted_revenue,
           coalesce(sum(revenue), 0)::DOUBLE AS total_revenue
    FROM keyed""" for key in ("month", "category", "region", "customer", "cohort")
)
