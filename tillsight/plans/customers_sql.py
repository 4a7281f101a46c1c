"""DuckDB reference SQL for the customer value queries."""

from tillsight.plans.shared_sql import (
    ORDERS_CTE,
    SEGMENTS_CTE,
    round_half_even_sql,
    segments_ctes,
)

RFM_SEGMENTS = f"""
    WITH {SEGMENTS_CTE}
    SELECT customer_id, last_order, frequency, monetary::DOUBLE AS monetary, recency,
           r_score, f_score, m_score, r_score + f_score + m_score AS rfm_sum,
           segment, region, segment_true
    FROM segmented LEFT JOIN customer_accounts USING (customer_id)"""

RFM_SEGMENT_SUMMARY = f"""
    WITH {SEGMENTS_CTE}
    SELECT * EXCLUDE (worth),
           (row_number() OVER (ORDER BY avg_monetary DESC, segment))::INTEGER AS position,
           CASE WHEN max(worth) OVER () > 0
                THEN try_cast(round(100 * worth / max(worth) OVER ()) AS INTEGER)
           END AS value_index
    FROM (SELECT *, {round_half_even_sql("avg_monetary")} AS worth FROM segment_means)"""

RFM_QUINTILE_EDGES = f"""
    WITH {SEGMENTS_CTE},
    measured AS (
        SELECT 'recency' AS measure, recency::DECIMAL(30, 2) AS value FROM buyers
        UNION ALL SELECT 'frequency', frequency::DECIMAL(30, 2) FROM buyers
        UNION ALL SELECT 'monetary', monetary::DECIMAL(30, 2) FROM buyers),
    sorted AS (
        SELECT measure, list(value ORDER BY value) AS ascending, unnest(range(6)) AS edge_no
        FROM measured GROUP BY measure),
    edges AS (
        SELECT measure, edge_no, edge_no * (len(ascending) - 1) AS fifths,
               ascending[fifths // 5 + 1] AS lower, ascending[(fifths + 4) // 5 + 1] AS upper,
               lower + (upper - lower) * (fifths % 5)::TINYINT * 0.2 AS exact
        FROM sorted)
    SELECT measure, edge_no::INTEGER AS edge_no, exact::DOUBLE AS edge,
           count(*) FILTER (value <= exact) AS customers_at_or_below
    FROM edges JOIN measured USING (measure) GROUP BY measure, edge_no, exact"""

FREQUENCY_RANK = f"""
    WITH {SEGMENTS_CTE}
    SELECT customer_id, frequency,
           row_number() OVER (ORDER BY frequency, customer_id) AS frequency_rank
    FROM buyers"""

RFM_AGAINST_KNOWN_TYPE = f"""
    WITH {SEGMENTS_CTE}
    SELECT segment, segment_true, count(*) AS customers,
           count(*) / sum(count(*)) OVER (PARTITION BY segment_true) AS share_of_type
    FROM segmented LEFT JOIN customer_accounts USING (customer_id)
    GROUP BY segment, segment_true"""

RFM_SEGMENT_MIGRATION = f"""
    WITH earlier_lines AS (
        SELECT * FROM order_lines
        WHERE order_date <= (SELECT max(order_date) - 90 FROM order_lines)),
    earlier AS (WITH {segments_ctes("earlier_lines")} SELECT * FROM segmented),
    later AS (WITH {SEGMENTS_CTE} SELECT * FROM segmented),
    moves AS (
        SELECT coalesce(earlier.segment, 'Unscored') AS from_segment,
               coalesce(later.segment, 'Unscored') AS to_segment, count(*) AS customers
        FROM earlier FULL JOIN later USING (customer_id) GROUP BY ALL)
    SELECT *, customers / sum(customers) OVER (PARTITION BY from_segment) AS share FROM moves"""

SEGMENT_CATEGORY_MIX = f"""
    WITH {SEGMENTS_CTE}
    SELECT segment, category, count(DISTINCT segmented.customer_id) AS buyers,
           coalesce(sum(revenue), 0)::DOUBLE AS revenue,
           coalesce(sum(revenue::DECIMAL(24, 2) * margin_pct), 0)::DOUBLE AS margin
    FROM order_lines JOIN baskets USING (order_id)
         JOIN segmented ON segmented.customer_id = baskets.customer_id
    WHERE category IS NOT NULL GROUP BY segment, category"""

CAMPAIGN_AUDIENCES = f"""
    WITH {SEGMENTS_CTE}
    SELECT customer_id, if(segment = 'Lost', 'no_retargeting', 'win_back') AS audience,
           recency, monetary::DOUBLE AS monetary, region
    FROM segmented LEFT JOIN customer_accounts USING (customer_id)
    WHERE segment IN ('At Risk', 'Lost')"""

TOP_CUSTOMERS_BY_REGION = f"""
    WITH {ORDERS_CTE},
    candidates AS (
        SELECT account.region, customer_id, count(*) AS frequency, sum(order_value) AS spend
        FROM baskets JOIN customer_accounts AS account USING (customer_id)
        WHERE account.region IS NOT NULL GROUP BY ALL)
    SELECT region,
           (row_number() OVER (home ORDER BY spend DESC, customer_id))::INTEGER AS position,
           customer_id, frequency, spend::DOUBLE AS monetary,
           CASE WHEN sum(spend) OVER home > 0
                THEN spend::DOUBLE / (sum(spend) OVER home)::DOUBLE END AS region_share
    FROM candidates WINDOW home AS (PARTITION BY region) QUALIFY position <= 100"""

REVENUE_CONCENTRATION = f"""
    WITH {ORDERS_CTE},
    spenders AS (
        SELECT customer_id, sum(order_value) AS spend
        FROM baskets WHERE customer_id IS NOT NULL GROUP BY customer_id),
    banded AS (
        SELECT spend, ceil(100 * row_number() OVER (ORDER BY spend DESC, customer_id)
                           / count(*) OVER ())::INTEGER AS band
        FROM spenders)
    SELECT band, count(*) AS customers, sum(spend)::DOUBLE AS revenue,
           min(spend)::DOUBLE AS min_monetary,
           (sum(sum(spend)) OVER (ORDER BY band))::DOUBLE
               / nullif(sum(sum(spend)) OVER (), 0)::DOUBLE AS cumulative_share
    FROM banded GROUP BY band"""
