"""Gold marts: customer value, churn rules, cross-sell, 360 view, fraud mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actuaria.operators import fraud as FR
from actuaria.operators import marts as M
from actuaria.operators.geography import attach_region
from actuaria.plans.book import Book
from actuaria.plans.reference_sql import current_cte


def scores(book: Book) -> DataFrame:
    """Current customers with zero-filled rollups plus value, churn-rule and cross-sell columns."""
    return M.customer_scores(book.customers, book.policies, book.claims, book.as_of)


def customer_360(spark: SparkSession, base: str) -> DataFrame:
    """Wide customer mart: rollups, value, loss ratio, churn rules, cross-sell and demographics."""
    book = Book(spark, base)
    return M.customer_360(book.customers, book.policies, book.claims, book.states, book.as_of)


def customer_policy_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Per customer: policy counts by status and type with annual, lifetime and mean premium."""
    return M.customer_policy_rollup(Book(spark, base).policies).select(
        "customer_id", "total_policies", "active_policies", "lapsed_policies", "cancelled_policies",
        "auto_policies", "home_policies", "life_policies", "health_policies", "commercial_policies",
        "annual_premium", "lifetime_premium", "avg_premium")


def customer_value(spark: SparkSession, base: str) -> DataFrame:
    """Per current customer: lifetime premium, paid claims, loss ratio, lifetime value, tier and profit."""
    return scores(Book(spark, base)).select(
        "customer_id", "lifetime_premium", "total_paid", "loss_ratio", "clv", "value_tier", "profit",
        "total_claims")


def churn_rule_score(spark: SparkSession, base: str) -> DataFrame:
    """Per current customer: rule-based churn score, category and retention probability."""
    return scores(Book(spark, base)).select("customer_id", "churn_score", "churn_category",
                                            "retention_probability")


def cross_sell(spark: SparkSession, base: str) -> DataFrame:
    """Per current customer: cross-sell score, missing core products and upsell amount."""
    return scores(Book(spark, base)).select("customer_id", "cross_sell_score", "missing_products", "upsell")


def value_churn_matrix(spark: SparkSession, base: str) -> DataFrame:
    """How many customers, and how much premium, sit in each value tier and churn category."""
    return M.value_churn_matrix(scores(Book(spark, base)))


def fraud_mart(book: Book) -> DataFrame:
    """Claim fraud mart with indicators, composite scores, categories and actions."""
    return FR.fraud_mart(book.claims, book.policies)


def fraud_detection_mart(spark: SparkSession, base: str) -> DataFrame:
    """Per current claim: fraud flags, rule score, overall score, category, action and exposure."""
    return fraud_mart(Book(spark, base)).select(
        "claim_id", "customer_id", "flag_count", "rule_score", "overall_score", "category", "action", "exposure")


def customer_fraud_history(spark: SparkSession, base: str) -> DataFrame:
    """On each claim: the customer's claims, SIU referrals, denials and mean overall score."""
    return FR.customer_fraud_history(fraud_mart(Book(spark, base)))


def fraud_risk_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per fraud category: claims, share of claims, mean score, exposure and expected recovery."""
    return FR.fraud_risk_summary(fraud_mart(Book(spark, base)))


def fraud_rings(spark: SparkSession, base: str) -> DataFrame:
    """Every claim with its ring of customers who share repair shops, and the ring's network score."""
    return FR.fraud_rings(Book(spark, base).claims)


def customer_geography(spark: SparkSession, base: str) -> DataFrame:
    """Current customers with state name and region from the lookup (fixed map as fallback)."""
    book = Book(spark, base)
    return attach_region(book.customers.select("customer_id", "state_code"), book.states).select(
        "customer_id", "state_code", "state_name", "region")


# DuckDB restatement of the value / churn matrix (tests compare it with the Spark job).
VALUE_CHURN_MATRIX_SQL = f"""
WITH {current_cte("policyholders", "customer_id")}, {current_cte("policies", "policy_id")},
{current_cte("claims", "claim_id")},
pr AS (
  SELECT customer_id,
         coalesce(sum(annual_premium) FILTER (WHERE policy_status = 'Active'), 0) AS annual_premium,
         sum(annual_premium) AS lifetime_premium,
         count(*) FILTER (WHERE policy_status = 'Lapsed') AS lapsed,
         count(*) FILTER (WHERE policy_status = 'Cancelled') AS cancelled,
         count(*) FILTER (WHERE lower(regexp_replace(policy_type, '\\s+', '', 'g')) = 'auto') AS n_auto,
         count(*) FILTER (WHERE lower(regexp_replace(policy_type, '\\s+', '', 'g')) = 'home') AS n_home,
         count(*) FILTER (WHERE lower(regexp_replace(policy_type, '\\s+', '', 'g')) = 'life') AS n_life,
         count(*) FILTER (WHERE lower(regexp_replace(policy_type, '\\s+', '', 'g')) = 'health') AS n_health
  FROM cur_policies WHERE customer_id IS NOT NULL GROUP BY customer_id),
cr AS (
  SELECT customer_id, count(*) AS n_claims, sum(paid_amount) AS paid, max(loss_date) AS last_loss
  FROM cur_claims WHERE customer_id IS NOT NULL GROUP BY customer_id),
base AS (
  SELECT c.customer_id, c.customer_status, c.customer_segment,
         coalesce(pr.annual_premium, 0) AS annual_premium, coalesce(pr.lifetime_premium, 0) AS lifetime_premium,
         coalesce(cr.paid, 0) AS paid, coalesce(pr.lapsed, 0) AS lapsed, coalesce(pr.cancelled, 0) AS cancelled,
         coalesce(pr.n_auto, 0) AS n_auto, coalesce(pr.n_home, 0) AS n_home, coalesce(pr.n_life, 0) AS n_life,
         coalesce(pr.n_health, 0) AS n_health, coalesce(cr.n_claims, 0) AS n_claims, cr.last_loss
  FROM cur_policyholders c LEFT JOIN pr USING (customer_id) LEFT JOIN cr USING (customer_id)),
scored AS (
  SELECT *, lifetime_premium - paid AS clv,
         round((CASE WHEN lapsed > 0 THEN 0.30 ELSE 0 END + CASE WHEN cancelled > 0 THEN 0.25 ELSE 0 END
                + CASE WHEN n_claims > 3 THEN 0.15 ELSE 0 END
                + CASE WHEN customer_status = 'Inactive' THEN 0.20 ELSE 0 END
                + CASE WHEN date_diff('day', last_loss::DATE, DATE '2025-01-01') < 90 THEN 0.10 ELSE 0 END)::DOUBLE,
               4) AS churn_score,
         ((CASE WHEN n_auto = 0 THEN 20 ELSE 0 END + CASE WHEN n_home = 0 THEN 20 ELSE 0 END
           + CASE WHEN n_life = 0 THEN 15 ELSE 0 END + CASE WHEN n_health = 0 THEN 15 ELSE 0 END)
          * CASE WHEN customer_segment IN ('Platinum', 'Gold') THEN 1.5 ELSE 1.0 END)::DOUBLE AS cross_sell_score
  FROM base)
SELECT CASE WHEN clv > 50000 THEN 'High Value' WHEN clv > 20000 THEN 'Medium Value' ELSE 'Low Value' END
           AS value_tier,
       CASE WHEN churn_score > 0.60 THEN 'High' WHEN churn_score > 0.30 THEN 'Medium' ELSE 'Low' END
           AS churn_category,
       count(*) AS customer_count, avg(annual_premium::DOUBLE) AS avg_annual_premium, avg(clv::DOUBLE) AS avg_clv,
       avg(cross_sell_score) AS avg_cross_sell_score
FROM scored GROUP BY ALL
"""

CUSTOMER_VALUE_SQL = f"""
WITH {current_cte("policyholders", "customer_id")}, {current_cte("policies", "policy_id")},
{current_cte("claims", "claim_id")},
pr AS (SELECT customer_id, sum(annual_premium) AS lp FROM cur_policies GROUP BY customer_id),
cr AS (SELECT customer_id, sum(paid_amount) AS paid, count(*) AS n FROM cur_claims GROUP BY customer_id),
b AS (SELECT c.customer_id, coalesce(pr.lp, 0) AS lifetime_premium, coalesce(cr.paid, 0) AS total_paid,
             coalesce(cr.n, 0) AS total_claims
      FROM cur_policyholders c LEFT JOIN pr USING (customer_id) LEFT JOIN cr USING (customer_id))
SELECT customer_id, lifetime_premium::DECIMAL(38,2) AS lifetime_premium, total_paid::DECIMAL(38,2) AS total_paid,
       CASE WHEN lifetime_premium <> 0
            THEN round((total_paid::DOUBLE / lifetime_premium::DOUBLE)::DECIMAL(38,9), 4)::DOUBLE ELSE 0.0 END
           AS loss_ratio,
       (lifetime_premium - total_paid)::DECIMAL(38,2) AS clv,
       CASE WHEN lifetime_premium - total_paid > 50000 THEN 'High Value'
            WHEN lifetime_premium - total_paid > 20000 THEN 'Medium Value' ELSE 'Low Value' END AS value_tier,
       (0.7 * lifetime_premium - total_paid)::DECIMAL(38,2) AS profit, total_claims
FROM b
"""

FRAUD_DETECTION_MART_SQL = f"""
WITH {current_cte("claims", "claim_id")}, {current_cte("policies", "policy_id")},
cc AS (SELECT customer_id, count(*) AS n FROM cur_claims WHERE customer_id IS NOT NULL GROUP BY customer_id),
j AS (SELECT c.*, p.coverage_amount, p.state_code AS policy_state, coalesce(cc.n, 0) AS n_cust,
             date_diff('day', c.loss_date::DATE, c.report_date::DATE) AS d2r
      FROM cur_claims c LEFT JOIN cur_policies p USING (policy_id) LEFT JOIN cc ON cc.customer_id = c.customer_id),
f AS (SELECT *,
        coalesce(d2r > 7, false)::INT AS f1,
        coalesce(claimed_amount > 0.8 * coverage_amount, false)::INT AS f2,
        coalesce(loss_location_state <> policy_state, false)::INT AS f3,
        coalesce(n_cust > 3, false)::INT AS f4,
        coalesce(claim_type = 'Health' AND claimed_amount > 30000, false)::INT AS f5,
        coalesce(claim_type = 'Auto' AND claimed_amount > 20000 AND d2r > 5, false)::INT AS f6 FROM j),
s AS (SELECT *, (f1 + f2 + f3 + f4 + f5 + f6) AS flag_count,
             (15 * f1 + 20 * f2 + 10 * f3 + 20 * f4 + 15 * f5 + 20 * f6) AS rule_score FROM f),
o AS (SELECT *, 35 + 5 * flag_count AS beh,
             round(0.5 * rule_score + 0.3 * (35 + 5 * flag_count) + 0.2 * 20, 2)::DOUBLE AS overall_score FROM s)
SELECT claim_id, customer_id, flag_count::INT AS flag_count, rule_score::INT AS rule_score, overall_score,
       CASE WHEN overall_score >= 80 THEN 'Critical' WHEN overall_score >= 60 THEN 'High'
            WHEN overall_score >= 40 THEN 'Medium' ELSE 'Low' END AS category,
       CASE WHEN overall_score >= 80 THEN 'Refer to SIU' WHEN overall_score >= 60 THEN 'Investigate'
            WHEN overall_score >= 40 THEN 'Additional Review' ELSE 'Approve' END AS action,
       claimed_amount::DOUBLE * round((0.4 * rule_score + 0.3 * beh + 0.3 * 20) / 100, 4)::DOUBLE AS exposure
FROM o
"""

CUSTOMER_POLICY_ROLLUP_SQL = f"""
WITH {current_cte("policies", "policy_id")},
t AS (SELECT *, lower(regexp_replace(policy_type, '\\s+', '', 'g')) AS pt FROM cur_policies
      WHERE customer_id IS NOT NULL)
SELECT customer_id, count(*) AS total_policies,
       count(*) FILTER (WHERE policy_status = 'Active') AS active_policies,
       count(*) FILTER (WHERE policy_status = 'Lapsed') AS lapsed_policies,
       count(*) FILTER (WHERE policy_status = 'Cancelled') AS cancelled_policies,
       count(*) FILTER (WHERE pt = 'auto') AS auto_policies, count(*) FILTER (WHERE pt = 'home') AS home_policies,
       count(*) FILTER (WHERE pt = 'life') AS life_policies, count(*) FILTER (WHERE pt = 'health') AS health_policies,
       count(*) FILTER (WHERE pt = 'commercial') AS commercial_policies,
       coalesce(sum(annual_premium) FILTER (WHERE policy_status = 'Active'), 0)::DECIMAL(38,2) AS annual_premium,
       sum(annual_premium)::DECIMAL(38,2) AS lifetime_premium, avg(annual_premium::DOUBLE) AS avg_premium
FROM t GROUP BY customer_id
"""

CHURN_RULE_SCORE_SQL = f"""
WITH {current_cte("policyholders", "customer_id")}, {current_cte("policies", "policy_id")},
{current_cte("claims", "claim_id")},
pr AS (SELECT customer_id, count(*) FILTER (WHERE policy_status = 'Lapsed') AS lapsed,
              count(*) FILTER (WHERE policy_status = 'Cancelled') AS cancelled FROM cur_policies GROUP BY 1),
cr AS (SELECT customer_id, count(*) AS n, max(loss_date) AS last_loss FROM cur_claims GROUP BY 1),
s AS (SELECT c.customer_id,
             round((CASE WHEN coalesce(pr.lapsed, 0) > 0 THEN 0.30 ELSE 0 END
                    + CASE WHEN coalesce(pr.cancelled, 0) > 0 THEN 0.25 ELSE 0 END
                    + CASE WHEN coalesce(cr.n, 0) > 3 THEN 0.15 ELSE 0 END
                    + CASE WHEN c.customer_status = 'Inactive' THEN 0.20 ELSE 0 END
                    + CASE WHEN date_diff('day', cr.last_loss::DATE, DATE '2025-01-01') < 90 THEN 0.10 ELSE 0 END
                   )::DOUBLE, 4) AS churn_score
      FROM cur_policyholders c LEFT JOIN pr USING (customer_id) LEFT JOIN cr USING (customer_id))
SELECT customer_id, churn_score,
       CASE WHEN churn_score > 0.60 THEN 'High' WHEN churn_score > 0.30 THEN 'Medium' ELSE 'Low' END AS churn_category,
       round(1 - churn_score, 4) AS retention_probability
FROM s
"""

CROSS_SELL_SQL = f"""
WITH {current_cte("policyholders", "customer_id")}, {current_cte("policies", "policy_id")},
h AS (SELECT customer_id, bool_or(lower(trim(policy_type)) = 'auto') AS a, bool_or(lower(trim(policy_type)) = 'home') AS h,
             bool_or(lower(trim(policy_type)) = 'life') AS l, bool_or(lower(trim(policy_type)) = 'health') AS he,
             coalesce(sum(annual_premium) FILTER (WHERE policy_status = 'Active'), 0) AS ap
      FROM cur_policies GROUP BY customer_id),
j AS (SELECT c.customer_id, c.customer_segment, coalesce(h.a, false) AS a, coalesce(h.h, false) AS h,
             coalesce(h.l, false) AS l, coalesce(h.he, false) AS he, coalesce(h.ap, 0) AS ap
      FROM cur_policyholders c LEFT JOIN h USING (customer_id))
SELECT customer_id,
       ((CASE WHEN NOT a THEN 20 ELSE 0 END + CASE WHEN NOT h THEN 20 ELSE 0 END + CASE WHEN NOT l THEN 15 ELSE 0 END
         + CASE WHEN NOT he THEN 15 ELSE 0 END)
        * CASE WHEN customer_segment IN ('Platinum', 'Gold') THEN 1.5 ELSE 1.0 END)::DOUBLE AS cross_sell_score,
       concat_ws(', ', CASE WHEN NOT a THEN 'Auto' END, CASE WHEN NOT h THEN 'Home' END,
                 CASE WHEN NOT l THEN 'Life' END, CASE WHEN NOT he THEN 'Health' END) AS missing_products,
       (0.25 * ap)::DECIMAL(38,2) AS upsell
FROM j
"""

CUSTOMER_GEOGRAPHY_SQL = f"""
WITH {current_cte("policyholders", "customer_id")},
c AS (SELECT customer_id, state_code, upper(trim(state_code)) AS code FROM cur_policyholders)
SELECT c.customer_id, c.state_code, s.state_name,
       CASE WHEN s.state_code IS NOT NULL THEN s.region
            WHEN c.code IN ('CA', 'OR', 'WA', 'NV', 'AZ') THEN 'West'
            WHEN c.code IN ('TX', 'OK', 'AR', 'LA') THEN 'Southwest'
            WHEN c.code IN ('IL', 'IN', 'MI', 'OH', 'WI') THEN 'Midwest'
            WHEN c.code IN ('NY', 'PA', 'NJ', 'MA', 'CT') THEN 'Northeast'
            WHEN c.code IN ('FL', 'GA', 'NC', 'SC', 'VA') THEN 'Southeast' ELSE 'Other' END AS region
FROM c LEFT JOIN state_lookup s ON s.state_code = c.code
"""

FRAUD_RINGS_SQL = f"""
WITH RECURSIVE {current_cte("claims", "claim_id")},
visits AS (SELECT DISTINCT repair_shop_id AS shop, customer_id AS c FROM cur_claims WHERE repair_shop_id IS NOT NULL AND customer_id IS NOT NULL),
shops AS (SELECT shop FROM visits GROUP BY shop HAVING count(*) <= 5),
links AS (SELECT DISTINCT a.c AS u, b.c AS v FROM visits a JOIN visits b USING (shop) JOIN shops USING (shop)),
reach AS (SELECT DISTINCT customer_id AS c, customer_id AS ring FROM cur_claims WHERE customer_id IS NOT NULL
          UNION SELECT v, ring FROM reach JOIN links ON u = c),
rings AS (SELECT c AS customer_id, min(ring) AS ring_id FROM reach GROUP BY c),
totals AS (SELECT ring_id, count(DISTINCT customer_id) AS ring_customers, count(*) AS ring_claims,
                  count(*) FILTER (siu_referral) AS referred FROM cur_claims JOIN rings USING (customer_id) GROUP BY ring_id)
SELECT claim_id, customer_id, ring_id, coalesce(ring_customers, 0) AS ring_customers, coalesce(ring_claims, 0) AS ring_claims,
       CASE WHEN ring_customers > 1 THEN 10 + 20 * referred / ring_claims ELSE 10.0 END::DOUBLE AS network_score
FROM cur_claims LEFT JOIN rings USING (customer_id) LEFT JOIN totals USING (ring_id)
"""

FRAUD_RISK_SUMMARY_SQL = f"""
WITH m AS ({FRAUD_DETECTION_MART_SQL})
SELECT category, count(*) AS claim_count, 100.0 * count(*) / sum(count(*)) OVER () AS share_pct,
       avg(overall_score) AS avg_score, sum(exposure) AS total_exposure, 0.6 * sum(exposure) AS expected_recovery
FROM m GROUP BY category
"""

CUSTOMER_FRAUD_HISTORY_SQL = f"""
WITH m AS ({FRAUD_DETECTION_MART_SQL}), {current_cte("claims", "claim_id")},
j AS (SELECT m.claim_id, m.customer_id, m.overall_score, c.siu_referral, c.claim_status
      FROM m JOIN cur_claims c USING (claim_id)),
g AS (SELECT customer_id, count(*) AS n, count(*) FILTER (WHERE siu_referral) AS siu,
             count(*) FILTER (WHERE claim_status = 'Denied') AS denied, avg(overall_score) AS avg_o
      FROM j WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT j.claim_id,
       CASE WHEN j.customer_id IS NULL THEN 1 ELSE g.n END AS customer_claims,
       CASE WHEN j.customer_id IS NULL THEN coalesce(j.siu_referral, false)::INT ELSE g.siu END AS customer_siu_referrals,
       CASE WHEN j.customer_id IS NULL THEN coalesce(j.claim_status = 'Denied', false)::INT ELSE g.denied END
           AS customer_denials,
       CASE WHEN j.customer_id IS NULL THEN j.overall_score ELSE g.avg_o END AS customer_avg_overall
FROM j LEFT JOIN g ON g.customer_id = j.customer_id
"""
