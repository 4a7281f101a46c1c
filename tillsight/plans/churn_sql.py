"""DuckDB reference SQL for the churn queries."""

from tillsight.plans.shared_sql import (
    ORDERS_CTE,
    PROFILES_CTE,
    round_half_even_sql,
    months_cte,
)

REPEAT_PURCHASE_GAPS = f"""
    WITH {ORDERS_CTE},
    gaps_of AS (
        SELECT customer_id, (order_date - lag(order_date)
               OVER (PARTITION BY customer_id ORDER BY order_date))::INTEGER AS gap_days
        FROM baskets WHERE customer_id IS NOT NULL AND order_date IS NOT NULL)
    SELECT gap_days, count(*) AS gaps, count(DISTINCT customer_id) AS customers,
           sum(count(*)) OVER (ORDER BY gap_days) / sum(count(*)) OVER () AS cumulative_share
    FROM gaps_of WHERE gap_days > 0 GROUP BY gap_days"""

REVENUE_BY_BUYER_STATUS = f"""
    WITH {ORDERS_CTE},
    spaced AS (
        SELECT *, last_day(order_date) AS month_end, order_date - lag(order_date)
               OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS gap
        FROM baskets WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
    opened AS (
        SELECT *, first_value(gap)
               OVER (PARTITION BY customer_id, month_end ORDER BY order_date, order_id) AS first_gap
        FROM spaced)
    SELECT month_end,
           CASE WHEN first_gap <= 90 THEN 'returning' WHEN first_gap > 90 THEN 'won_back'
                ELSE 'new' END AS status,
           count(DISTINCT customer_id) AS buyers, count(*) AS orders,
           sum(order_value)::DOUBLE AS revenue
    FROM opened GROUP BY month_end, status"""

CHURN_RATE_BREAKDOWN = f"""
    WITH {PROFILES_CTE},
    stacked AS (
        SELECT 'overall' AS dimension, 'all' AS label, churned FROM eligible
        UNION ALL SELECT 'region', region, churned FROM eligible
        UNION ALL SELECT 'cohort', strftime(signup_date, '%Y-%m'), churned FROM eligible
        UNION ALL SELECT 'type', segment_true, churned FROM eligible)
    SELECT dimension, label, count(*) AS n_eligible, sum(churned)::BIGINT AS n_churned,
           {round_half_even_sql("n_churned / n_eligible", 4)} AS churn_rate
    FROM stacked WHERE label IS NOT NULL GROUP BY dimension, label"""

CHURN_THRESHOLD_SENSITIVITY = f"""
    WITH {PROFILES_CTE}
    SELECT inactive_days, count(customer_id) AS n_eligible,
           count(*) FILTER (recency > inactive_days) AS n_churned,
           {round_half_even_sql("n_churned / nullif(n_eligible, 0)", 4)} AS churn_rate
    FROM (SELECT unnest([30, 60, 90, 120, 180]) AS inactive_days)
         LEFT JOIN profiles ON tenure_days >= inactive_days
    GROUP BY inactive_days"""


def churn_history(inactive_days: int) -> str:
    """Build monthly churn SQL for the given threshold, evaluating every customer in every month."""
    return f"""
    WITH {ORDERS_CTE}, {months_cte("order_lines")},
    dates AS (SELECT last_day(month) + 1 AS as_of FROM months),
    standing AS (
        SELECT as_of, customer_id, as_of - max(order_date) > {inactive_days} AS churned
        FROM baskets JOIN customer_accounts USING (customer_id)
             JOIN dates ON order_date < as_of AND as_of - signup_date >= {inactive_days}
        GROUP BY as_of, customer_id),
    compared AS (
        SELECT *, lag(churned, 1, false) OVER (PARTITION BY customer_id ORDER BY as_of) AS earlier
        FROM standing)
    SELECT as_of, count(customer_id) AS n_eligible, count(*) FILTER (churned) AS n_churned,
           n_churned / nullif(n_eligible, 0) AS churn_rate,
           count(*) FILTER (churned AND NOT earlier) AS newly_churned,
           count(*) FILTER (earlier AND NOT churned) AS won_back
    FROM dates LEFT JOIN compared USING (as_of) GROUP BY as_of"""


MONTHLY_CHURN_HISTORY = churn_history(90)

CHURN_FEATURES = f"""
    WITH {PROFILES_CTE}
    SELECT * EXCLUDE (segment_true) FROM profiles"""

CHURN_TRAINING_TABLE = f"""
    WITH {PROFILES_CTE}
    SELECT customer_id, frequency, monetary, avg_order_value, distinct_categories,
           avg_discount_used, tenure_days,
           (dense_rank() OVER (ORDER BY region NULLS LAST) - 1)::INTEGER AS region_enc, churned
    FROM eligible"""

CHURN_FORWARD_TABLE = f"""
    WITH {ORDERS_CTE},
    dated AS (SELECT *, (SELECT day - 90 FROM snapshot) AS cutoff FROM baskets),
    returners AS (SELECT DISTINCT customer_id AS returner FROM dated WHERE order_date >= cutoff)
    SELECT customer_id, cutoff, count(*) AS frequency, sum(order_value)::DOUBLE AS monetary,
           avg(order_value) AS avg_order_value, max(n_categories) AS distinct_categories,
           avg(avg_discount) AS avg_discount_used, (cutoff - signup_date)::INTEGER AS tenure_days,
           (cutoff - max(order_date))::INTEGER AS recency, account.region,
           (returner IS NULL)::INTEGER AS churned
    FROM dated JOIN customer_accounts AS account USING (customer_id)
         LEFT JOIN returners ON returner = customer_id
    WHERE order_date < cutoff AND cutoff - signup_date >= 90
    GROUP BY customer_id, cutoff, signup_date, account.region, returner"""
