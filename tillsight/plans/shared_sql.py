"""Shared DuckDB SQL expressions and CTEs."""


def round_half_even_sql(value_expr: str, scale: int = 0) -> str:
    """Build SQL that scales a double, rounds half to even and scales it back."""
    return f"(round_even(({value_expr})::DOUBLE * 1e{scale}, 0) / 1e{scale})"


def format_rupees_sql(amount_expr: str) -> str:
    """Build SQL that formats an amount in crores, lakhs, thousands or whole rupees."""
    decimal_expr = f"({amount_expr})::DECIMAL(28, 2)"
    return f"""'₹' || CASE
        WHEN {decimal_expr} >= 10000000 THEN round({decimal_expr} * 0.0000001, 2) || 'Cr'
        WHEN {decimal_expr} >= 100000 THEN round({decimal_expr} * 0.00001, 2) || 'L'
        WHEN {decimal_expr} >= 1000 THEN round({decimal_expr} * 0.001, 1) || 'K'
        ELSE round({decimal_expr}, 0)::VARCHAR END"""


def orders_ctes(lines_table: str) -> str:
    """Build the ``snapshot`` and ``baskets`` (one row per order) CTEs from order lines."""
    return f"""
    snapshot AS (SELECT max(order_date) + 1 AS day FROM {lines_table}),
    baskets AS (
        SELECT order_id, min(customer_id) AS customer_id, min(order_date) AS order_date,
               min(region) AS region, coalesce(sum(revenue), 0) AS order_value,
               count(DISTINCT category) AS n_categories, avg(discount_pct) AS avg_discount
        FROM {lines_table} WHERE order_id IS NOT NULL GROUP BY order_id)"""


def segments_ctes(lines_table: str) -> str:
    """Extend the order CTEs with ``buyers`` and ``segmented``, ranking every customer by RFM."""

    def quintile_sql(order_by: str) -> str:
        zero_based_rank = f"rank() OVER (ORDER BY {order_by}) - 1"
        return f"greatest(1, ceil(5 * ({zero_based_rank}) / greatest(count(*) OVER () - 1, 1)))::INTEGER"

    return f"""{orders_ctes(lines_table)},
    buyers AS (
        SELECT customer_id, max(order_date) AS last_order, count(*) AS frequency,
               sum(order_value) AS monetary,
               ((SELECT day FROM snapshot) - max(order_date))::INTEGER AS recency
        FROM baskets WHERE customer_id IS NOT NULL
        GROUP BY customer_id HAVING max(order_date) IS NOT NULL),
    scored AS (
        SELECT *, 6 - {quintile_sql("recency")} AS r_score,
               {quintile_sql("frequency, customer_id")} AS f_score, {quintile_sql("monetary")} AS m_score
        FROM buyers),
    segmented AS (
        SELECT *, CASE
            WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
            WHEN r_score >= 3 AND f_score >= 3 THEN 'Loyal Customers'
            WHEN r_score >= 4 AND f_score <= 2 THEN 'New / Promising'
            WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk'
            WHEN r_score <= 2 AND f_score <= 2 AND m_score <= 2 THEN 'Lost'
            ELSE 'Needs Attention' END AS segment
        FROM scored),
    segment_means AS (
        SELECT segment, count(*) AS customers, sum(monetary)::DOUBLE / count(*) AS avg_monetary,
               avg(frequency) AS avg_frequency, avg(recency) AS avg_recency
        FROM segmented GROUP BY segment)"""


def cohort_cells_cte(
    purchases_table: str, accounts_table: str = "customer_accounts"
) -> str:
    """Build the ``cells`` CTE: distinct buyers by signup cohort and months since signup."""
    return f"""
    cells AS (
        SELECT date_trunc('month', signup_date)::DATE AS cohort_month,
               date_diff('month', signup_date, order_date)::INTEGER AS cohort_index,
               count(DISTINCT customer_id) AS active_customers
        FROM {purchases_table} JOIN {accounts_table} USING (customer_id)
        WHERE signup_date IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL)"""


# Defines the cohort retention ``heatmap``. Requires the ``cells`` CTE.
HEATMAP_CTE = f"""
    first_ages AS (SELECT DISTINCT cohort_index FROM cells ORDER BY 1 LIMIT 7),
    grid AS (
        SELECT cohort_month, unnest((SELECT list(cohort_index) FROM first_ages)) AS cohort_index
        FROM (SELECT DISTINCT cohort_month FROM cells ORDER BY 1 LIMIT 12)),
    heatmap AS (
        SELECT strftime(cohort_month, '%Y-%m') AS cohort, cohort_index,
               coalesce({round_half_even_sql("active_customers / base", 3)}, 0) AS retention
        FROM (
            SELECT *, first(active_customers)
                      OVER (PARTITION BY cohort_month ORDER BY cohort_index) AS base
            FROM grid LEFT JOIN cells USING (cohort_month, cohort_index)))"""


def months_cte(lines_table: str) -> str:
    """Build the ``months`` CTE: the first day of each month in the order date range."""
    return f"""
    months AS (
        SELECT unnest(generate_series(date_trunc('month', min(order_date)),
                                      date_trunc('month', max(order_date)),
                                      INTERVAL 1 MONTH))::DATE AS month
        FROM {lines_table})"""


def trend_cte(lines_table: str) -> str:
    """Build the ``trend`` CTE: monthly revenue and order counts. Requires the ``baskets`` CTE."""
    return f"""{months_cte(lines_table)},
    trend AS (
        SELECT last_day(month) AS month_end, strftime(month, '%b %Y') AS label,
               (SELECT coalesce(sum(revenue), 0)::DOUBLE FROM {lines_table}
                WHERE date_trunc('month', order_date) = month) AS revenue,
               (SELECT count(*) FROM baskets
                WHERE date_trunc('month', order_date) = month) AS orders
        FROM months)"""


ORDERS_CTE = orders_ctes("order_lines")
SEGMENTS_CTE = segments_ctes("order_lines")

# Defines ``profiles`` (accounts with orders) and ``eligible`` (the subset with a churn label).
PROFILES_CTE = f"""{ORDERS_CTE},
    profiles AS (
        SELECT customer_id, count(*) AS frequency, sum(order_value)::DOUBLE AS monetary,
               avg(order_value) AS avg_order_value, max(n_categories) AS distinct_categories,
               avg(avg_discount) AS avg_discount_used,
               ((SELECT day FROM snapshot) - signup_date)::INTEGER AS tenure_days,
               max(order_date) AS last_order,
               ((SELECT day FROM snapshot) - max(order_date))::INTEGER AS recency,
               account.region, signup_date, segment_true
        FROM baskets JOIN customer_accounts AS account USING (customer_id)
        GROUP BY customer_id, account.region, signup_date, segment_true),
    eligible AS (
        SELECT *, coalesce(recency > 90, false)::INTEGER AS churned
        FROM profiles WHERE tenure_days >= 90)"""

# Defines ``cases`` (valid risk scores with churn labels) and ``areas`` (ROC AUC per scorer).
CASES_CTE = f"""
    cases AS (
        SELECT DISTINCT *, (NOT EXISTS (
            SELECT 1 FROM order_lines AS line
            WHERE line.customer_id = risk.customer_id
              AND order_date BETWEEN scored_on AND scored_on + 89))::INTEGER AS churned
        FROM risk_scores AS risk WHERE score BETWEEN 0 AND 1),
    mid_ranks AS (
        SELECT *, rank() OVER (PARTITION BY scorer ORDER BY score)
                  + (count(*) OVER (PARTITION BY scorer, score) - 1) / 2 AS mid_rank
        FROM cases),
    rank_sums AS (
        SELECT scorer, sum(churned)::BIGINT AS n_churned, sum(1 - churned)::BIGINT AS n_stayed,
               sum(mid_rank * churned) - n_churned * (n_churned + 1) / 2 AS pairs_won
        FROM mid_ranks GROUP BY scorer),
    areas AS (
        SELECT scorer, n_churned, n_stayed,
               {round_half_even_sql("pairs_won / nullif(n_churned * n_stayed, 0)", 4)} AS roc_auc
        FROM rank_sums)"""

# Defines ``priced``: checkout lines with their keys, clamped price and category margin rate.
PRICED_CHECKOUTS_CTE = """
    priced AS (
        SELECT 'ORD' || (100000 + order_no::HUGEINT) AS order_id,
               printf('CUST%05d', customer_no) AS customer_id, ordered_at::DATE AS order_date,
               category, quoted_price, quantity, discount_pct, margin_pct,
               CASE WHEN quoted_price IS NOT NULL THEN round(
                   least(greatest(quoted_price, 0.8 * price_min::DECIMAL(20, 2)),
                         1.3 * price_max::DECIMAL(20, 2)), 2) END AS price
        FROM checkout_lines LEFT JOIN product_categories USING (category))"""
