"""DuckDB SQL equivalents of the churn scorer evaluation queries."""

from tillsight.plans.shared_sql import CASES_CTE, round_half_even_sql


def _rate_sql(numerator: str, denominator: str) -> str:
    return round_half_even_sql(
        f"coalesce(({numerator}) / nullif({denominator}, 0), 0)", 4
    )


_ROC_CURVE_CTE = f"""{CASES_CTE},
    reached AS (
        SELECT scorer, score, sum(sum(1 - churned)) OVER down AS fp,
               sum(sum(churned)) OVER down AS tp
        FROM cases GROUP BY scorer, score WINDOW down AS (PARTITION BY scorer ORDER BY score DESC)),
    corners AS (
        SELECT * FROM reached WINDOW down AS (PARTITION BY scorer ORDER BY score DESC)
        QUALIFY coalesce(lag(fp) OVER down + lead(fp) OVER down <> 2 * fp
                         OR lag(tp) OVER down + lead(tp) OVER down <> 2 * tp, true)
        UNION ALL SELECT scorer, NULL, 0, 0 FROM areas),
    curve AS (
        SELECT scorer,
               row_number() OVER (PARTITION BY scorer ORDER BY score DESC NULLS FIRST) - 1
                   AS position,
               score AS threshold, fp / nullif(n_stayed, 0) AS fpr, tp / nullif(n_churned, 0) AS tpr
        FROM corners JOIN areas USING (scorer))"""

SCORE_CLASSIFICATION_METRICS = f"""
    WITH {CASES_CTE}
    SELECT scorer,
           count(*) FILTER (churned = 0 AND score <= 0.5) AS tn,
           count(*) FILTER (churned = 0 AND score > 0.5) AS fp,
           count(*) FILTER (churned = 1 AND score <= 0.5) AS fn,
           count(*) FILTER (churned = 1 AND score > 0.5) AS tp,
           {_rate_sql("tp + tn", "count(*)")} AS accuracy, {_rate_sql("tp", "tp + fp")} AS "precision",
           {_rate_sql("tp", "tp + fn")} AS recall, {_rate_sql("2 * tp", "2 * tp + fp + fn")} AS f1
    FROM cases GROUP BY scorer"""

SCORE_ROC_AUC = f"""
    WITH {CASES_CTE}
    SELECT * FROM areas"""

SCORE_ROC_CURVE = f"""
    WITH {_ROC_CURVE_CTE}
    SELECT * FROM curve"""

SCORE_ROC_CHART_POINTS = f"""
    WITH {_ROC_CURVE_CTE},
    picks AS (
        SELECT scorer, count(*) AS m, least(50, m) AS k, unnest(range(k)) AS i
        FROM curve GROUP BY scorer)
    SELECT scorer, i::INTEGER AS position,
           {round_half_even_sql("fpr", 4)} AS fpr, {round_half_even_sql("tpr", 4)} AS tpr
    FROM picks JOIN curve USING (scorer)
    WHERE curve.position = if(i = k - 1, m - 1, floor(i * ((m - 1) / (k - 1))))"""

SCORE_DECILE_LIFT = f"""
    WITH {CASES_CTE},
    placed AS (
        SELECT *, ceil(10 * row_number() OVER (scoring ORDER BY score DESC, customer_id)
                       / count(*) OVER scoring)::INTEGER AS decile,
               nullif(sum(churned) OVER scoring, 0) AS all_churned,
               count(*) OVER scoring AS all_cases
        FROM cases WINDOW scoring AS (PARTITION BY scorer, scored_on))
    SELECT scorer, scored_on, decile, count(*) AS cases, sum(churned)::BIGINT AS n_churned,
           avg(score) AS avg_score, avg(churned) / (all_churned / all_cases) AS lift,
           sum(sum(churned)) OVER (PARTITION BY scorer, scored_on ORDER BY decile) / all_churned
               AS captured_share
    FROM placed GROUP BY scorer, scored_on, decile, all_churned, all_cases"""

SCORE_CALIBRATION = f"""
    WITH {CASES_CTE}
    SELECT scorer, if(score = 1, 10, floor(score * 10) + 1)::INTEGER AS band, count(*) AS cases,
           avg(score) AS avg_score, avg(churned) AS churn_rate,
           avg((score - churned) * (score - churned)) AS brier
    FROM cases GROUP BY scorer, band"""
