"""DuckDB SQL equivalents of the queries on external wholesale data."""

from tillsight.plans.shared_sql import segments_ctes

# Cast via VARCHAR so doubles are rounded from their shortest decimal representation.
_CONFORMED_CTE = """
    conformed AS (
        SELECT o_orderkey AS order_id, o_custkey AS customer_id, o_orderdate::DATE AS order_date,
               r_name AS region, p_type AS category,
               try_cast(l_extendedprice::VARCHAR AS DECIMAL(18, 2))::DECIMAL(24, 2) AS amount,
               try_cast(trunc(l_quantity) AS INTEGER) AS quantity,
               try_cast(l_discount::VARCHAR AS DECIMAL(5, 4)) AS discount_pct,
               try_cast(round(amount * (1 - discount_pct), 2) AS DECIMAL(18, 2)) AS revenue
        FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN part ON l_partkey = p_partkey
             JOIN customer ON o_custkey = c_custkey JOIN nation ON c_nationkey = n_nationkey
             JOIN region ON n_regionkey = r_regionkey)"""

CONFORMED_LINES = f"""
    WITH {_CONFORMED_CTE}
    SELECT order_id, customer_id, order_date, region, category,
           ((amount * 100)::BIGINT // nullif(quantity, 0)) / 100 AS unit_price, quantity,
           discount_pct::DOUBLE AS discount_pct, revenue::DOUBLE AS revenue,
           CASE category WHEN 'ECONOMY' THEN 0.08 WHEN 'LARGE' THEN 0.12 WHEN 'MEDIUM' THEN 0.22
                         WHEN 'PROMO' THEN 0.18 WHEN 'SMALL' THEN 0.30 WHEN 'STANDARD' THEN 0.35
           END::DOUBLE AS margin_pct
    FROM conformed"""

CONFORMED_CUSTOMERS = f"""
    WITH {_CONFORMED_CTE}
    SELECT c_custkey AS customer_id, c_mktsegment AS segment_true, r_name AS region,
           (SELECT min(order_date) FROM conformed WHERE conformed.customer_id = c_custkey)
               AS signup_date
    FROM customer LEFT JOIN nation ON c_nationkey = n_nationkey
         LEFT JOIN region ON n_regionkey = r_regionkey"""

SEGMENT_SUMMARY = f"""
    WITH {_CONFORMED_CTE}, {segments_ctes("conformed")}
    SELECT * FROM segment_means"""
