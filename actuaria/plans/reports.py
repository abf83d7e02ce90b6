"""Business reports built on the rule-based marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from actuaria.operators import forecast as FC
from actuaria.operators import reports as RP
from actuaria.plans import gold
from actuaria.plans.book import Book
from actuaria.plans.reference_sql import current_cte
from actuaria.plans.gold import fraud_mart, scores
from actuaria.plans.risk import FORECAST_TOTALS_SQL, RECOMMEND_PREMIUMS_SQL, forecast_frame, recommendations_frame


def executive_summary(spark: SparkSession, base: str) -> DataFrame:
    """One-row summary of churn risk, severe fraud, forecast and repricing impact."""
    book = Book(spark, base)
    return RP.executive_summary(scores(book), fraud_mart(book), FC.forecast_totals(forecast_frame(book)),
                                recommendations_frame(book))


def top_churn_risks(spark: SparkSession, base: str, k: int = 10, category: str | None = None,
                    state: str | None = None) -> DataFrame:
    """The k customers most likely to leave, optionally filtered."""
    return RP.top_churn_risks(scores(Book(spark, base)), k, category, state)


def top_fraud_cases(spark: SparkSession, base: str, k: int = 10, severe_only: bool = False) -> DataFrame:
    """The k claims with the highest overall fraud score."""
    return RP.top_fraud_cases(fraud_mart(Book(spark, base)), k, severe_only)


def top_pricing_moves(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k high-priority premium moves with the largest absolute impact."""
    return RP.top_pricing_moves(recommendations_frame(Book(spark, base)), k)


def churn_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Customers, mean churn probability and premium at risk per category and segment."""
    return RP.churn_breakdown(scores(Book(spark, base)))


def fraud_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Claims, mean score, claimed total and estimated fraud per category and claim type."""
    return RP.fraud_breakdown(fraud_mart(Book(spark, base)))


def pricing_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Policies, mean change and total impact per recommendation, priority and type."""
    return RP.pricing_breakdown(recommendations_frame(Book(spark, base)))


def retention_targets(spark: SparkSession, base: str) -> DataFrame:
    """High-value customers at high churn risk, in churn-score order."""
    return RP.retention_targets(scores(Book(spark, base)))




# DuckDB restatements of the reports over the rule-based marts.
def _churn_base() -> str:
    return (f"WITH cs AS ({gold.CHURN_RULE_SCORE_SQL}), pr AS ({gold.CUSTOMER_POLICY_ROLLUP_SQL}), "
            f"{current_cte('policyholders', 'customer_id')}, "
            "b AS (SELECT cs.*, h.customer_segment, h.state_code, coalesce(pr.annual_premium, 0) AS annual_premium "
            "FROM cs JOIN cur_policyholders h USING (customer_id) LEFT JOIN pr USING (customer_id))")


CHURN_BREAKDOWN_SQL = _churn_base() + """
SELECT churn_category, customer_segment, count(*) AS customers, avg(100 * churn_score) AS avg_probability,
       sum(annual_premium::DOUBLE) AS premium_at_risk
FROM b GROUP BY ALL
"""

TOP_CHURN_RISKS_SQL = _churn_base() + """
SELECT row_number() OVER (ORDER BY 100 * churn_score DESC, customer_id)::INT AS rank, customer_id,
       100 * churn_score AS churn_probability, churn_category, state_code
FROM b ORDER BY rank LIMIT 10
"""

RETENTION_TARGETS_SQL = f"""
WITH v AS ({gold.CUSTOMER_VALUE_SQL}), c AS ({gold.CHURN_RULE_SCORE_SQL})
SELECT row_number() OVER (ORDER BY churn_score DESC, customer_id)::INT AS position, customer_id, clv::DOUBLE AS clv,
       churn_score
FROM v JOIN c USING (customer_id) WHERE value_tier = 'High Value' AND churn_category = 'High'
"""

_FRAUD_WITH_CLAIM = f"""
WITH m AS ({gold.FRAUD_DETECTION_MART_SQL}), {current_cte("claims", "claim_id")},
f AS (SELECT m.*, c.claim_type, c.claimed_amount FROM m JOIN cur_claims c USING (claim_id))
"""

FRAUD_BREAKDOWN_SQL = _FRAUD_WITH_CLAIM + """
SELECT category, claim_type, count(*) AS claims, avg(overall_score) AS avg_score,
       coalesce(sum(claimed_amount::DOUBLE), 0.0) AS claimed_total, sum(exposure) AS estimated_fraud
FROM f GROUP BY ALL
"""

TOP_FRAUD_CASES_SQL = _FRAUD_WITH_CLAIM + """
SELECT row_number() OVER (ORDER BY overall_score DESC, claim_id)::INT AS rank, claim_id, overall_score, category, action
FROM f ORDER BY rank LIMIT 10
"""

PRICING_BREAKDOWN_SQL = f"""
WITH r AS ({RECOMMEND_PREMIUMS_SQL}), {current_cte("policies", "policy_id")}
SELECT recommendation, priority, p.policy_type, count(*) AS policies, avg(change_pct) AS avg_change_pct,
       sum(impact) AS total_impact
FROM r JOIN cur_policies p USING (policy_id) GROUP BY ALL
"""

TOP_PRICING_MOVES_SQL = f"""
WITH r AS ({RECOMMEND_PREMIUMS_SQL})
SELECT row_number() OVER (ORDER BY abs(impact) DESC, policy_id)::INT AS rank, policy_id, current_premium, recommended,
       impact, recommendation
FROM r WHERE priority = 'High' ORDER BY rank LIMIT 10
"""

EXECUTIVE_SUMMARY_SQL = f"""
WITH b AS (SELECT * FROM ({_churn_base()} SELECT * FROM b)),
f AS (SELECT * FROM ({_FRAUD_WITH_CLAIM} SELECT * FROM f)),
t AS ({FORECAST_TOTALS_SQL}), r AS ({RECOMMEND_PREMIUMS_SQL})
SELECT (SELECT count(*) FROM b WHERE churn_category = 'High') AS high_churn_customers,
       (SELECT coalesce(sum(annual_premium::DOUBLE), 0.0) FROM b WHERE churn_category = 'High') AS premium_at_risk,
       (SELECT count(*) FROM f WHERE category IN ('Critical', 'High')) AS severe_fraud_cases,
       (SELECT coalesce(sum(claimed_amount::DOUBLE), 0.0) FROM f WHERE category IN ('Critical', 'High'))
           AS severe_fraud_amount,
       (SELECT coalesce(sum(predicted), 0.0) FROM t WHERE claim_type = 'ALL_TYPES' AND days_ahead < 30)
           AS forecast_claims_30d,
       (SELECT coalesce(sum(predicted_amount), 0.0) FROM t WHERE claim_type = 'ALL_TYPES' AND days_ahead < 30)
           AS forecast_amount_30d,
       (SELECT count(*) FROM r WHERE priority = 'High') AS high_priority_moves,
       (SELECT coalesce(sum(impact), 0.0) FROM r WHERE priority = 'High') AS high_priority_impact
"""
