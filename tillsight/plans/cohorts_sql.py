"""DuckDB reference SQL for the cohort queries."""

from tillsight.plans.shared_sql import (
    HEATMAP_CTE,
    ORDERS_CTE,
    cohort_cells_cte,
    round_half_even_sql,
)

_CELLS_CTE = f"{ORDERS_CTE}, {cohort_cells_cte('baskets')}"

COHORT_RETENTION = f"""
    WITH {_CELLS_CTE},
    base AS (SELECT * FROM cells WHERE cohort_index = (SELECT min(cohort_index) FROM cells))
    SELECT cells.*, {round_half_even_sql("cells.active_customers / base.active_customers", 3)} AS retention
    FROM cells LEFT JOIN base USING (cohort_month)"""

COHORT_HEATMAP = f"""
    WITH {_CELLS_CTE}, {HEATMAP_CTE}
    SELECT *,
           if(retention = 0, '–', round(retention::DECIMAL(18, 3) * 100, 0) || '%') AS display,
           if(retention = 0, NULL, 0.15 + 0.65 * least(retention, 1)) AS intensity
    FROM heatmap"""

COHORT_PIVOT_EXPORT = f"""
    WITH {_CELLS_CTE},
    grid AS (
        SELECT cohort_month,
               unnest((SELECT list(DISTINCT cohort_index) FROM cells)) AS cohort_index
        FROM (SELECT DISTINCT cohort_month FROM cells))
    SELECT * FROM grid LEFT JOIN cells USING (cohort_month, cohort_index)"""

COHORT_LIFETIME_VALUE = f"""
    WITH {_CELLS_CTE},
    cohorts AS (
        SELECT date_trunc('month', signup_date)::DATE AS cohort_month, count(*) AS signups
        FROM customer_accounts WHERE signup_date IS NOT NULL GROUP BY ALL),
    grid AS (
        SELECT *, unnest(range(date_diff('month', cohort_month,
                                         (SELECT day - 1 FROM snapshot)) + 1))::INTEGER
                  AS cohort_index
        FROM cohorts),
    earned AS (
        SELECT date_trunc('month', signup_date)::DATE AS cohort_month,
               date_diff('month', signup_date, order_date) AS age, sum(order_value) AS amount
        FROM baskets JOIN customer_accounts USING (customer_id) GROUP BY ALL)
    SELECT cohort_month, cohort_index, signups,
           coalesce(any_value(active_customers), 0) / signups AS active_share,
           coalesce(sum(amount) FILTER (age = cohort_index), 0)::DOUBLE AS revenue,
           coalesce(sum(amount) FILTER (age <= cohort_index), 0)::DOUBLE / signups
               AS value_per_signup
    FROM grid LEFT JOIN cells USING (cohort_month, cohort_index)
         LEFT JOIN earned USING (cohort_month)
    GROUP BY cohort_month, cohort_index, signups"""
