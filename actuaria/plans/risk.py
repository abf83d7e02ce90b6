"""Lifecycle, intake, pricing, underwriting, forecasting and model jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actuaria.operators import forecast as FC
from actuaria.operators import intake as IN
from actuaria.operators import lifecycle as LC
from actuaria.operators import models as ML
from actuaria.operators import pricing as PR
from actuaria.operators import underwriting as UW
from actuaria.plans.book import Book
from actuaria.plans.reference_sql import current_cte
from actuaria.plans.telematics import DRIVER_SCORES_SQL, driver_scores_frame
from actuaria.sources.sinks import stored


def policy_lifecycle(spark: SparkSession, base: str) -> DataFrame:
    """Lifecycle fields of current policies."""
    book = Book(spark, base)
    return LC.policy_lifecycle(book.policies, book.as_of)


def claim_lifecycle(spark: SparkSession, base: str) -> DataFrame:
    """Lifecycle fields of current claims."""
    book = Book(spark, base)
    return LC.claim_lifecycle(book.claims, book.as_of)


def claim_intake_flags(spark: SparkSession, base: str) -> DataFrame:
    """Six intake red flags and an enhanced fraud score per current claim."""
    book = Book(spark, base)
    return LC.claim_intake_flags(book.claims, book.policies).select(
        "claim_id", "flag_large", "flag_late", "flag_weekend", "flag_frequent", "flag_new_policy", "flag_round",
        "flag_total", "enhanced_score")


def portfolio_profile(spark: SparkSession, base: str) -> DataFrame:
    """Portfolio profile in long form: top states, segments, policies and claims."""
    book = Book(spark, base)
    return LC.portfolio_profile(book.customers, book.policies, book.claims)


# ------------------------------------------------------------------ intake formulas

def price_quotes(spark: SparkSession, base: str) -> DataFrame:
    """Annual and monthly quote for every current policy treated as a request."""
    return IN.price_quotes(Book(spark, base).policies).select("policy_id", "annual_quote", "monthly_quote")


def route_claims(spark: SparkSession, base: str) -> DataFrame:
    """Adjuster level, resolution days and estimated payout of every open claim."""
    return IN.route_claims(Book(spark, base).claims).select("claim_id", "adjuster_level", "resolution_days",
                                                            "estimated_payout")


def screen_claims(spark: SparkSession, base: str) -> DataFrame:
    """Intake fraud screen of every open claim with reasons and action."""
    book = Book(spark, base)
    return IN.screen_claims(book.claims, book.policies).select("claim_id", "screen_score", "category", "action",
                                                                "is_high_risk", "reasons")


def reprice_renewals(spark: SparkSession, base: str) -> DataFrame:
    """Renewal price of every active policy with its retention impact."""
    book = Book(spark, base)
    return IN.reprice_renewals(book.policies, book.claims, book.customers, book.as_of).select(
        "policy_id", "current_premium", "recommended", "change_pct", "impact")


# ------------------------------------------------------------------ pricing

def risk_frame(book: Book) -> DataFrame:
    """Active policies with claim history, loss ratio and risk score (all columns)."""
    return PR.policy_risk(book.policies, book.claims, book.customers, book.as_of)


def policy_risk(spark: SparkSession, base: str) -> DataFrame:
    """Per active policy: loss ratio and a 0-100 risk score."""
    return risk_frame(Book(spark, base)).select("policy_id", "customer_id", "policy_type", "state_code",
                                                "annual_premium", "age_days", "claim_count", "loss_ratio",
                                                "risk_score")


def market_benchmark(spark: SparkSession, base: str) -> DataFrame:
    """Per policy type and state: premium statistics with exact quartiles."""
    return PR.market_benchmark(risk_frame(Book(spark, base)))


def market_benchmark_approx(spark: SparkSession, base: str) -> DataFrame:
    """Per policy type and state: premium statistics with approximate quartiles."""
    return PR.market_benchmark(risk_frame(Book(spark, base)), approximate=True)


def expected_clv_frame(book: Book, churn: DataFrame | None = None) -> DataFrame:
    """Expected lifetime value per customer, optionally adjusted by churn scores."""
    return PR.expected_clv(risk_frame(book), book.customers, churn, book.as_of)


def expected_clv(spark: SparkSession, base: str) -> DataFrame:
    """Expected customer lifetime value from premium, horizon, loss ratio and retention."""
    return expected_clv_frame(Book(spark, base)).select(
        "customer_id", "premium_sum", "avg_loss_ratio", "years", "retention", "churn_pct", "adjusted_retention",
        "expected_clv")


def recommendations_frame(book: Book, churn: DataFrame | None = None) -> DataFrame:
    """Premium recommendations, optionally using churn scores for retention.

    The benchmark, the lifetime values and the recommendations all read the risk frame, so it is stored once.
    """
    risk = stored(risk_frame(book).select("policy_id", "customer_id", "policy_type", "state_code", "annual_premium",
                                          "age_days", "claim_count", "loss_ratio", "risk_score"))
    return PR.recommend_premiums(risk, PR.market_benchmark(risk), PR.expected_clv(risk, book.customers, churn,
                                                                                  book.as_of))


def recommend_premiums(spark: SparkSession, base: str) -> DataFrame:
    """Recommended premium, change, impact and priority per active policy."""
    return recommendations_frame(Book(spark, base)).select(
        "policy_id", "customer_id", "current_premium", "recommended", "change_pct", "impact", "recommendation",
        "priority")


# ------------------------------------------------------------------ underwriting

def underwriting_frame(book: Book) -> DataFrame:
    """Underwriting scores with tiers, multipliers, decisions and review flags."""
    scores = UW.underwriting_scores(book.customers, book.claims, driver_scores_frame(book), book.as_of)
    return UW.underwriting_decisions(scores)


def underwriting_scores(spark: SparkSession, base: str) -> DataFrame:
    """Six-factor underwriting score per current customer."""
    return underwriting_frame(Book(spark, base)).select(
        "customer_id", "age_score", "credit_score_pts", "income_pts", "claims_3y", "driving_pts", "state_pts",
        "weighted", "overall")


def underwriting_decisions(spark: SparkSession, base: str) -> DataFrame:
    """Tier, multiplier, decision and review flag per customer."""
    return underwriting_frame(Book(spark, base)).select("customer_id", "tier", "multiplier", "decision",
                                                        "needs_review")


def underwriting_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per underwriting tier: customers, mean score and multiplier, approvals, reviews."""
    return UW.underwriting_summary(underwriting_frame(Book(spark, base)))


# ------------------------------------------------------------------ forecasting

def series_frame(book: Book) -> DataFrame:
    """Daily claim series of the book."""
    return FC.daily_claim_series(book.claims)


def forecast_frame(book: Book, days: int = 90) -> DataFrame:
    """Claim forecast per type and day from the seasonal baselines."""
    return FC.forecast_claims(FC.seasonal_baselines(series_frame(book)), book.as_of, days)


def daily_claim_series(spark: SparkSession, base: str) -> DataFrame:
    """Daily claim counts and amounts per claim type with calendar flags and trends."""
    return series_frame(Book(spark, base))


def seasonal_baselines(spark: SparkSession, base: str) -> DataFrame:
    """Per claim type: overall, weekday and month baselines with factors."""
    return FC.seasonal_baselines(series_frame(Book(spark, base)))


def forecast_claims(spark: SparkSession, base: str) -> DataFrame:
    """90-day claim count and amount forecast per claim type with a band."""
    return forecast_frame(Book(spark, base))


def forecast_backtest(spark: SparkSession, base: str, first: str = "2024-01-01", last: str = "2024-09-30") -> DataFrame:
    """Error and band coverage of the claim forecast, made every week from ``first`` to ``last``."""
    return FC.backtest_forecast(series_frame(Book(spark, base)), first, last)


def forecast_totals(spark: SparkSession, base: str) -> DataFrame:
    """The forecast plus an ALL_TYPES row per date."""
    return FC.forecast_totals(forecast_frame(Book(spark, base)))


def forecast_outlook(spark: SparkSession, base: str, days: int = 30) -> DataFrame:
    """Forecast totals per claim type over the next n days."""
    return FC.forecast_outlook(forecast_frame(Book(spark, base)), days)


# ------------------------------------------------------------------ models

def churn_feature_frame(book: Book) -> DataFrame:
    """Churn feature rows with label and status."""
    return ML.churn_features(book.customers, book.policies, book.claims, book.as_of)


def churn_features(spark: SparkSession, base: str) -> DataFrame:
    """Per current customer churn feature row with its label."""
    return churn_feature_frame(Book(spark, base)).drop("customer_status")


def churn_scores_frame(book: Book, trees: int = 100, depth: int = 10) -> DataFrame:
    """Train the churn forest and score active customers."""
    feats = churn_feature_frame(book)
    model = ML.train_churn(feats, trees, depth)
    return ML.score_churn(model, feats)


def churn_model(spark: SparkSession, base: str) -> DataFrame:
    """Train the churn forest and score every active customer."""
    return churn_scores_frame(Book(spark, base)).select("customer_id", "churn_probability", "risk_level", "action")


def churn_holdout_metrics(spark: SparkSession, base: str, trees: int = 100, depth: int = 10) -> DataFrame:
    """How well the churn forest ranks and flags the customers kept out of its training."""
    feats = churn_feature_frame(Book(spark, base))
    model = ML.train_churn(feats, trees, depth)
    held = feats.filter(ML.holdout_flag("customer_id") & F.col("customer_status").isin("Active", "Cancelled", "Inactive"))
    scored = stored(ML.positive_probability(model, held).select(F.round(100 * F.col("_p1"), 2).alias("score"), "label"))
    return ML.holdout_report(scored, "score", "label", 50.0)


def fraud_feature_frame(book: Book) -> DataFrame:
    """Fraud feature rows with label, status, amount and score."""
    return ML.fraud_features(book.claims, book.policies)


def fraud_features(spark: SparkSession, base: str) -> DataFrame:
    """Per current claim fraud feature row with its label."""
    return fraud_feature_frame(Book(spark, base)).drop("claim_status", "claimed_amount", "fraud_score")


def fraud_scores_frame(book: Book, trees: int = 100, depth: int = 10) -> DataFrame:
    """Train the fraud forest (or use the rule fallback) and score open claims."""
    feats = fraud_feature_frame(book)
    model = ML.train_fraud(feats, trees, depth)
    return ML.score_fraud(model, feats)


def fraud_model(spark: SparkSession, base: str) -> DataFrame:
    """Train the fraud forest (or fall back to the rule score) and score open claims."""
    return fraud_scores_frame(Book(spark, base)).select("claim_id", "model_score", "combined_score", "level",
                                                        "priority", "action", "estimated_fraud")


def fraud_holdout_metrics(spark: SparkSession, base: str, trees: int = 100, depth: int = 10) -> DataFrame:
    """How well the fraud forest (or the rule fallback) ranks and flags the claims kept out of its training."""
    feats = fraud_feature_frame(Book(spark, base))
    model = ML.train_fraud(feats, trees, depth)
    held = feats.filter(ML.holdout_flag("claim_id"))
    scored = (ML.fraud_fallback_score(held).select(F.col("fallback_score").alias("score"), "label") if model is None
              else ML.positive_probability(model, held).select((100 * F.col("_p1")).alias("score"), "label"))
    return ML.holdout_report(stored(scored), "score", "label", 50.0).drop("pr_auc", "accuracy")


def fraud_fallback_score(spark: SparkSession, base: str) -> DataFrame:
    """Rule fallback fraud score per claim."""
    return ML.fraud_fallback_score(fraud_feature_frame(Book(spark, base))).select("claim_id", "fallback_score")


def evaluate_fraud_rules(spark: SparkSession, base: str) -> DataFrame:
    """ROC area and confusion counts of the rule fallback score against the label."""
    scored = ML.fraud_fallback_score(fraud_feature_frame(Book(spark, base)))
    return ML.evaluate_classifier(scored, "fallback_score", "label", 50.0)


# DuckDB restatement of the claim lifecycle fields (tests compare it with the Spark job).
CLAIM_LIFECYCLE_SQL = f"""
WITH {current_cte("claims", "claim_id")}
SELECT claim_id, date_diff('day', report_date::DATE, DATE '2025-01-01') AS claim_age_days,
       date_diff('day', loss_date::DATE, report_date::DATE) AS days_to_report,
       coalesce(claim_status = 'Closed', false) AS is_closed,
       coalesce(claim_status IN ('Reported', 'Under Investigation'), false) AS is_pending,
       CASE WHEN claimed_amount >= 50000 THEN 'Large' WHEN claimed_amount >= 10000 THEN 'Medium' ELSE 'Small' END
           AS amount_band,
       CASE WHEN fraud_score / 100 >= 0.7 THEN 'High' WHEN fraud_score / 100 >= 0.4 THEN 'Medium' ELSE 'Low' END
           AS fraud_band,
       CASE WHEN claimed_amount > 0 THEN (paid_amount / claimed_amount)::DOUBLE END AS settlement_ratio
FROM cur_claims
"""

CLAIM_INTAKE_FLAGS_SQL = f"""
WITH {current_cte("claims", "claim_id")}, {current_cte("policies", "policy_id")},
cc AS (SELECT customer_id, count(*) AS n FROM cur_claims WHERE customer_id IS NOT NULL GROUP BY customer_id),
j AS (SELECT c.*, p.effective_date AS eff, coalesce(cc.n, 0) AS n_cust
      FROM cur_claims c LEFT JOIN cur_policies p USING (policy_id) LEFT JOIN cc ON cc.customer_id = c.customer_id),
f AS (SELECT claim_id, fraud_score,
        coalesce(claimed_amount > 100000, false) AS flag_large,
        coalesce(date_diff('day', loss_date::DATE, report_date::DATE) > 30, false) AS flag_late,
        coalesce(dayofweek(loss_date) IN (0, 6), false) AS flag_weekend,
        coalesce(n_cust > 3, false) AS flag_frequent,
        coalesce(loss_date < (eff + INTERVAL 6 MONTH)::TIMESTAMPTZ, false) AS flag_new_policy,
        coalesce(claimed_amount > 0 AND claimed_amount % 1000 = 0, false) AS flag_round
      FROM j)
SELECT claim_id, flag_large, flag_late, flag_weekend, flag_frequent, flag_new_policy, flag_round,
       (flag_large::INT + flag_late::INT + flag_weekend::INT + flag_frequent::INT + flag_new_policy::INT
        + flag_round::INT)::INT AS flag_total,
       (0.7 * coalesce(fraud_score, 0) + 5 * (flag_large::INT + flag_late::INT + flag_weekend::INT
        + flag_frequent::INT + flag_new_policy::INT + flag_round::INT))::DOUBLE AS enhanced_score
FROM f
"""

PRICE_QUOTES_SQL = f"""
WITH {current_cte("policies", "policy_id")},
b AS (SELECT policy_id, CASE WHEN lower(trim(policy_type)) = 'auto' AND vehicle_year < 2010
                             THEN 0.02 * coverage_amount * 1.2 ELSE 0.02 * coverage_amount END AS amt
      FROM cur_policies WHERE coverage_amount IS NOT NULL),
q AS (SELECT policy_id, round(CASE WHEN amt > 2000 THEN amt * 0.90 ELSE amt * 0.95 END, 2)::DECIMAL(20,2) AS annual_quote
      FROM b)
SELECT policy_id, annual_quote, round(annual_quote / 12, 2)::DECIMAL(20,2) AS monthly_quote FROM q
"""

ROUTE_CLAIMS_SQL = f"""
WITH {current_cte("claims", "claim_id")}
SELECT claim_id,
       CASE WHEN coalesce(claimed_amount > 25000, false) OR coalesce(injury_count > 0, false) THEN 'SENIOR_ADJUSTER'
            WHEN coalesce(claimed_amount > 10000, false) THEN 'EXPERIENCED_ADJUSTER' ELSE 'STANDARD_ADJUSTER' END
           AS adjuster_level,
       CASE WHEN coalesce(claimed_amount > 25000, false) OR coalesce(injury_count > 0, false) THEN 21
            WHEN coalesce(claimed_amount > 10000, false) THEN 14 ELSE 7 END AS resolution_days,
       (0.85 * claimed_amount)::DECIMAL(20,2) AS estimated_payout
FROM cur_claims WHERE claim_status IN ('Reported', 'Under Investigation')
"""

REPRICE_RENEWALS_SQL = f"""
WITH {current_cte("policies", "policy_id")}, {current_cte("policyholders", "customer_id")},
{current_cte("claims", "claim_id")},
cc AS (SELECT customer_id, count(*) AS n FROM cur_claims WHERE customer_id IS NOT NULL GROUP BY customer_id),
j AS (SELECT p.policy_id, p.annual_premium, h.credit_score, coalesce(cc.n, 0) AS n,
             floor(((2025 - year(h.customer_since_date)) * 12 + 1 - month(h.customer_since_date)
                    - CASE WHEN 1 < day(h.customer_since_date) THEN 1 ELSE 0 END) / 12) AS tenure
      FROM cur_policies p LEFT JOIN cur_policyholders h USING (customer_id) LEFT JOIN cc USING (customer_id)
      WHERE p.policy_status = 'Active' AND p.annual_premium IS NOT NULL AND p.annual_premium <> 0),
a AS (SELECT *, round(annual_premium * (CASE WHEN tenure > 5 THEN 0.90 WHEN tenure > 3 THEN 0.95 ELSE 1.00 END)
                      * (CASE WHEN n > 2 THEN 1.15 WHEN n = 0 THEN 0.90 ELSE 1.00 END)
                      * (CASE WHEN credit_score > 750 THEN 0.92 ELSE 1.00 END), 2)::DECIMAL(20,2) AS recommended
      FROM j)
SELECT policy_id, annual_premium AS current_premium, recommended,
       round((100 * (recommended - annual_premium) / annual_premium)::DOUBLE, 2) AS change_pct,
       CASE WHEN abs(round((100 * (recommended - annual_premium) / annual_premium)::DOUBLE, 2)) < 5 THEN 'NEUTRAL'
            WHEN recommended < annual_premium THEN 'POSITIVE' ELSE 'AT_RISK' END AS impact
FROM a
"""

POLICY_RISK_SQL = f"""
WITH {current_cte("policies", "policy_id")}, {current_cte("policyholders", "customer_id")},
{current_cte("claims", "claim_id")},
pc AS (SELECT policy_id, count(*) AS n, sum(paid_amount) AS paid, avg(fraud_score::DOUBLE / 100) AS af
       FROM cur_claims WHERE policy_id IS NOT NULL GROUP BY policy_id),
j AS (SELECT p.*, date_diff('day', p.effective_date, DATE '2025-01-01') AS age_days, coalesce(pc.n, 0) AS claim_count,
             coalesce(pc.paid, 0)::DOUBLE AS total_paid, coalesce(pc.af, 0) AS avg_fraud, h.credit_score AS cs
      FROM cur_policies p LEFT JOIN pc USING (policy_id) LEFT JOIN cur_policyholders h USING (customer_id)
      WHERE p.policy_status = 'Active'),
l AS (SELECT *, CASE WHEN annual_premium > 0 AND age_days > 0
                     THEN total_paid / (annual_premium::DOUBLE * age_days / 365) ELSE 0 END AS loss_ratio FROM j)
SELECT policy_id, customer_id, policy_type, state_code, annual_premium, age_days::INT AS age_days, claim_count,
       loss_ratio,
       least(100.0, 40 * loss_ratio + 15 * claim_count + 20 * avg_fraud
             + CASE WHEN cs >= 750 THEN 0 WHEN cs >= 700 THEN 5 WHEN cs >= 650 THEN 15 ELSE 25 END)::DOUBLE
           AS risk_score
FROM l
"""

POLICY_LIFECYCLE_SQL = f"""
WITH {current_cte("policies", "policy_id")}
SELECT policy_id, date_diff('day', effective_date, DATE '2025-01-01') AS policy_age_days,
       floor(date_diff('day', effective_date, DATE '2025-01-01') / 365)::INT AS policy_age_years,
       coalesce(policy_status = 'Active', false) AS is_active, expiration_date < DATE '2025-01-01' AS is_expired,
       date_diff('day', DATE '2025-01-01', expiration_date) AS days_to_expiry,
       CASE WHEN annual_premium >= 5000 THEN 'High' WHEN annual_premium >= 2000 THEN 'Medium' ELSE 'Low' END
           AS premium_tier,
       CASE WHEN coverage_amount >= 500000 THEN 'Premium' WHEN coverage_amount >= 250000 THEN 'Standard'
            ELSE 'Basic' END AS coverage_tier
FROM cur_policies
"""

MARKET_BENCHMARK_SQL = f"""
WITH r AS ({POLICY_RISK_SQL}),
b AS (SELECT * FROM r WHERE annual_premium IS NOT NULL),
c AS (SELECT policy_type, state_code, annual_premium,
             count(*) OVER (PARTITION BY policy_type, state_code ORDER BY annual_premium
                            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DOUBLE
             / count(*) OVER (PARTITION BY policy_type, state_code) AS cume
      FROM b)
SELECT g.policy_type, g.state_code, g.policy_count, g.avg_premium, q.p25, q.p75, g.avg_loss_ratio
FROM (SELECT policy_type, state_code, count(*) AS policy_count, avg(annual_premium::DOUBLE) AS avg_premium,
             avg(loss_ratio) AS avg_loss_ratio FROM b GROUP BY ALL) g
JOIN (SELECT policy_type, state_code, min(annual_premium) FILTER (WHERE cume >= 0.25) AS p25,
             min(annual_premium) FILTER (WHERE cume >= 0.75) AS p75 FROM c GROUP BY ALL) q
  ON g.policy_type IS NOT DISTINCT FROM q.policy_type AND g.state_code IS NOT DISTINCT FROM q.state_code
"""

DAILY_CLAIM_SERIES_SQL = f"""
WITH {current_cte("claims", "claim_id")},
d AS (SELECT report_date::DATE AS report_day, claim_type, count(*) AS claim_count,
             coalesce(sum(claimed_amount), 0)::DECIMAL(38,2) AS total_claimed, avg(claimed_amount::DOUBLE) AS avg_claimed
      FROM cur_claims WHERE report_date IS NOT NULL AND claim_type IS NOT NULL GROUP BY ALL)
SELECT report_day, claim_type, claim_count, total_claimed, avg_claimed, dayofweek(report_day) + 1 AS day_of_week,
       month(report_day) AS month, dayofweek(report_day) IN (0, 6) AS is_weekend,
       date_diff('day', report_day, last_day(report_day)) < 5 AS is_month_end,
       avg(claim_count) OVER (PARTITION BY claim_type ORDER BY report_day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
           AS ma7,
       avg(claim_count) OVER (PARTITION BY claim_type ORDER BY report_day ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
           AS ma30,
       claim_count - avg(claim_count) OVER (PARTITION BY claim_type ORDER BY report_day
                                            ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS trend
FROM d
"""

SCREEN_CLAIMS_SQL = f"""
WITH {current_cte("claims", "claim_id")}, {current_cte("policies", "policy_id")},
cc AS (SELECT customer_id, count(*) AS n FROM cur_claims WHERE customer_id IS NOT NULL GROUP BY customer_id),
j AS (SELECT c.claim_id, c.claimed_amount, c.injury_count, c.report_date, p.effective_date AS eff,
             coalesce(cc.n, 0) AS n
      FROM cur_claims c LEFT JOIN cur_policies p USING (policy_id) LEFT JOIN cc ON cc.customer_id = c.customer_id
      WHERE c.claim_status IN ('Reported', 'Under Investigation')),
f AS (SELECT claim_id, coalesce(claimed_amount > 25000, false) AS large,
             coalesce(claimed_amount > 50000, false) AS very_large,
             coalesce(date_diff('day', eff, report_date::DATE) < 90, false) AS recent,
             coalesce(n - 1 > 3, false) AS frequent, coalesce(injury_count > 2, false) AS injuries FROM j),
s AS (SELECT *, least(100, 10 + CASE WHEN very_large THEN 30 WHEN large THEN 20 ELSE 0 END
                      + CASE WHEN recent THEN 25 ELSE 0 END + CASE WHEN frequent THEN 20 ELSE 0 END
                      + CASE WHEN injuries THEN 15 ELSE 0 END)::DOUBLE AS screen_score FROM f)
SELECT claim_id, screen_score,
       CASE WHEN screen_score >= 80 THEN 'CRITICAL' WHEN screen_score >= 60 THEN 'HIGH'
            WHEN screen_score >= 40 THEN 'MEDIUM' ELSE 'LOW' END AS category,
       CASE WHEN screen_score >= 80 THEN 'IMMEDIATE_INVESTIGATION' WHEN screen_score >= 60 THEN 'DETAILED_REVIEW'
            WHEN screen_score >= 40 THEN 'STANDARD_VERIFICATION' ELSE 'STANDARD_PROCESSING' END AS action,
       screen_score > 70 AS is_high_risk,
       list_filter([CASE WHEN large THEN 'LARGE_AMOUNT' END, CASE WHEN recent THEN 'RECENT_POLICY' END,
                    CASE WHEN frequent THEN 'FREQUENT_CLAIMS' END, CASE WHEN injuries THEN 'MULTIPLE_INJURIES' END],
                   lambda x: x IS NOT NULL) AS reasons
FROM s
"""

SEASONAL_BASELINES_SQL = f"""
WITH s AS ({DAILY_CLAIM_SERIES_SQL}),
g AS (
  SELECT claim_type, 'all' AS grain, 0 AS bucket, avg(claim_count) AS avg_count, stddev_samp(claim_count) AS std_count,
         sum(total_claimed)::DOUBLE / sum(claim_count) AS avg_amount, avg(trend) AS avg_trend FROM s GROUP BY 1
  UNION ALL
  SELECT claim_type, 'weekday', day_of_week, avg(claim_count), stddev_samp(claim_count),
         sum(total_claimed)::DOUBLE / sum(claim_count), avg(trend) FROM s GROUP BY 1, 3
  UNION ALL
  SELECT claim_type, 'month', month, avg(claim_count), stddev_samp(claim_count),
         sum(total_claimed)::DOUBLE / sum(claim_count), avg(trend) FROM s GROUP BY 1, 3)
SELECT g.claim_type, g.grain, g.bucket::INT AS bucket, g.avg_count, g.std_count, g.avg_amount, g.avg_trend,
       g.avg_count / a.avg_count AS factor
FROM g JOIN g a ON a.claim_type = g.claim_type AND a.grain = 'all'
"""

FORECAST_CLAIMS_SQL = f"""
WITH b AS ({SEASONAL_BASELINES_SQL}),
a AS (SELECT * FROM b WHERE grain = 'all'),
h AS (SELECT a.*, x.h AS days_ahead, DATE '2025-01-01' + x.h::INT AS forecast_date
      FROM a, range(0, 90) x(h)),
p AS (SELECT h.*, greatest(0.0, h.avg_count * coalesce(wd.factor, 1.0) * coalesce(mo.factor, 1.0)
                                 + h.avg_trend * h.days_ahead / 30) AS pred
      FROM h LEFT JOIN b wd ON wd.claim_type = h.claim_type AND wd.grain = 'weekday'
                               AND wd.bucket = dayofweek(h.forecast_date) + 1
             LEFT JOIN b mo ON mo.claim_type = h.claim_type AND mo.grain = 'month'
                               AND mo.bucket = month(h.forecast_date))
SELECT forecast_date::DATE AS forecast_date, claim_type, days_ahead::INT AS days_ahead,
       round(pred::DECIMAL(38,9), 2)::DOUBLE AS predicted,
       round(greatest(0.0, pred - 1.96 * coalesce(std_count, 0.0))::DECIMAL(38,9), 2)::DOUBLE AS lower,
       round((pred + 1.96 * coalesce(std_count, 0.0))::DECIMAL(38,9), 2)::DOUBLE AS upper,
       round((pred * avg_amount)::DECIMAL(38,9), 2)::DOUBLE AS predicted_amount
FROM p
"""

FORECAST_BACKTEST_SQL = f"""
WITH s AS ({DAILY_CLAIM_SERIES_SQL}),
o AS (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2024-09-30', INTERVAL 7 DAY))::DATE AS origin),
k AS (SELECT * FROM s JOIN o ON report_day < origin),
a AS (SELECT origin, claim_type, avg(claim_count) AS mean, coalesce(stddev_samp(claim_count), 0) AS dev, avg(trend) AS trend
      FROM k GROUP BY ALL),
w AS (SELECT origin, claim_type, day_of_week, avg(claim_count) AS mean FROM k GROUP BY ALL),
m AS (SELECT origin, claim_type, month, avg(claim_count) AS mean FROM k GROUP BY ALL),
d AS (SELECT a.*, h, origin + h::INT AS day FROM a, range(0, 90) x(h)),
p AS (SELECT d.claim_type, h, day, dev, greatest(0.0, d.mean * coalesce(w.mean / d.mean, 1) * coalesce(m.mean / d.mean, 1) + d.trend * h / 30) AS p
      FROM d LEFT JOIN w ON w.origin = d.origin AND w.claim_type = d.claim_type AND w.day_of_week = dayofweek(day) + 1
             LEFT JOIN m ON m.origin = d.origin AND m.claim_type = d.claim_type AND m.month = month(day)),
e AS (SELECT p.*, coalesce(s.claim_count, 0) AS n FROM p LEFT JOIN s ON s.claim_type = p.claim_type AND s.report_day = day)
SELECT claim_type, (h // 30 + 1)::INT AS horizon_month, count(*) AS forecasts, avg(n) AS mean_actual, avg(p) AS mean_predicted,
       avg(abs(p - n)) AS mae, sum(abs(p - n)) / nullif(sum(n), 0) AS wape,
       avg((n BETWEEN greatest(0.0, p - 1.96 * dev) AND p + 1.96 * dev)::INT) AS coverage
FROM e GROUP BY ALL
"""

FORECAST_TOTALS_SQL = f"""
WITH f AS ({FORECAST_CLAIMS_SQL})
SELECT * FROM f
UNION ALL
SELECT forecast_date, 'ALL_TYPES', days_ahead, round(sum(predicted)::DECIMAL(38,9), 2)::DOUBLE,
       round(sum(lower)::DECIMAL(38,9), 2)::DOUBLE, round(sum(upper)::DECIMAL(38,9), 2)::DOUBLE,
       round(sum(predicted_amount)::DECIMAL(38,9), 2)::DOUBLE
FROM f GROUP BY forecast_date, days_ahead
"""

FORECAST_OUTLOOK_SQL = f"""
WITH f AS ({FORECAST_CLAIMS_SQL})
SELECT claim_type, count(*) AS dates, sum(predicted) AS predicted_total, sum(lower) AS lower_total,
       sum(upper) AS upper_total, sum(predicted_amount) AS amount_total
FROM f WHERE days_ahead <= 30 GROUP BY claim_type
"""

EXPECTED_CLV_SQL = f"""
WITH r AS ({POLICY_RISK_SQL}), {current_cte("policyholders", "customer_id")},
pc AS (SELECT customer_id, sum(annual_premium)::DOUBLE AS premium_sum, avg(loss_ratio) AS avg_loss_ratio
       FROM r WHERE customer_id IS NOT NULL GROUP BY 1),
j AS (SELECT pc.*, floor(((2025 - year(h.date_of_birth)) * 12 + 1 - month(h.date_of_birth)
                          - CASE WHEN 1 < day(h.date_of_birth) THEN 1 ELSE 0 END) / 12) AS age,
             (2025 - year(h.customer_since_date)) * 12 + 1 - month(h.customer_since_date)
                 - CASE WHEN 1 < day(h.customer_since_date) THEN 1 ELSE 0 END AS tenure
      FROM pc LEFT JOIN cur_policyholders h USING (customer_id)),
k AS (SELECT *, CASE WHEN age < 35 THEN 10 WHEN age < 50 THEN 8 WHEN age < 65 THEN 6 ELSE 4 END AS years,
             CASE WHEN tenure > 60 THEN 0.95 WHEN tenure > 36 THEN 0.90 WHEN tenure > 12 THEN 0.85 ELSE 0.75 END::DOUBLE
                 AS retention FROM j)
SELECT customer_id, premium_sum, avg_loss_ratio, years::INT AS years, retention, 20.0 AS churn_pct,
       retention AS adjusted_retention,
       round((premium_sum * years * greatest(0.0, 1 - avg_loss_ratio) * retention)::DECIMAL(38,9), 2)::DOUBLE
           AS expected_clv
FROM k
"""

RECOMMEND_PREMIUMS_SQL = f"""
WITH r AS ({POLICY_RISK_SQL}), m AS ({MARKET_BENCHMARK_SQL}), c AS ({EXPECTED_CLV_SQL}),
j AS (SELECT r.policy_id, r.customer_id, r.annual_premium, r.loss_ratio, r.risk_score, m.p25, m.p75,
             c.expected_clv, c.adjusted_retention, c.churn_pct
      FROM r LEFT JOIN m ON m.policy_type IS NOT DISTINCT FROM r.policy_type
                            AND m.state_code IS NOT DISTINCT FROM r.state_code
             LEFT JOIN c ON c.customer_id = r.customer_id
      WHERE r.annual_premium IS NOT NULL AND r.annual_premium <> 0 AND r.age_days IS NOT NULL AND r.age_days <> 0),
f AS (SELECT *, greatest(0.75, least(1.25,
            (CASE WHEN loss_ratio > 0.8 THEN 1.15 WHEN loss_ratio > 0.6 THEN 1.08 WHEN loss_ratio < 0.3 THEN 0.95
                  ELSE 1.0 END)
          * (CASE WHEN risk_score > 70 THEN 1.10 WHEN risk_score > 50 THEN 1.05 WHEN risk_score < 30 THEN 0.98
                  ELSE 1.0 END)
          * (CASE WHEN annual_premium > p75 THEN 0.92 WHEN annual_premium < p25 THEN 1.05 ELSE 1.0 END)
          * (CASE WHEN expected_clv > 50000 AND adjusted_retention < 0.85 THEN 0.95
                  WHEN churn_pct > 60 AND expected_clv > 30000 THEN 0.93 ELSE 1.0 END)))::DOUBLE AS factor FROM j),
g AS (SELECT *, annual_premium::DOUBLE AS cur, round((annual_premium::DOUBLE * factor)::DECIMAL(38,9), 2)::DOUBLE AS rec
      FROM f)
SELECT policy_id, customer_id, cur AS current_premium, rec AS recommended, 100 * (rec - cur) / cur AS change_pct,
       (rec - cur) * adjusted_retention AS impact,
       CASE WHEN 100 * (rec - cur) / cur > 10 THEN 'Increase' WHEN 100 * (rec - cur) / cur < -5 THEN 'Decrease'
            ELSE 'Maintain' END AS recommendation,
       CASE WHEN abs(100 * (rec - cur) / cur) > 15 AND expected_clv > 30000 THEN 'High'
            WHEN abs(100 * (rec - cur) / cur) > 10 OR expected_clv > 50000 THEN 'Medium' ELSE 'Low' END AS priority
FROM g
"""

CHURN_FEATURES_SQL = f"""
WITH {current_cte("policyholders", "customer_id")}, {current_cte("policies", "policy_id")},
{current_cte("claims", "claim_id")},
p AS (SELECT customer_id, count(*) AS total_policies, count(*) FILTER (WHERE policy_status = 'Active') AS active_policies,
             count(DISTINCT lower(trim(policy_type))) AS distinct_policy_types,
             sum(annual_premium::DOUBLE) AS total_premium
      FROM cur_policies WHERE customer_id IS NOT NULL GROUP BY 1),
c AS (SELECT customer_id, count(*) AS total_claims, count(*) FILTER (WHERE claim_status <> 'Closed') AS open_claims,
             sum(paid_amount::DOUBLE) AS total_paid, avg(fraud_score::DOUBLE / 100) AS avg_fraud
      FROM cur_claims WHERE customer_id IS NOT NULL GROUP BY 1),
j AS (SELECT h.customer_id, h.date_of_birth, h.customer_since_date, h.credit_score, h.customer_status,
             coalesce(p.total_policies, 0) AS total_policies, coalesce(p.active_policies, 0) AS active_policies,
             coalesce(p.distinct_policy_types, 0) AS distinct_policy_types, coalesce(p.total_premium, 0.0) AS total_premium,
             coalesce(c.total_claims, 0) AS total_claims, coalesce(c.open_claims, 0) AS open_claims,
             coalesce(c.total_paid, 0.0) AS total_paid, coalesce(c.avg_fraud, 0.0) AS avg_fraud
      FROM cur_policyholders h LEFT JOIN p USING (customer_id) LEFT JOIN c USING (customer_id))
SELECT customer_id,
       floor(((2025 - year(date_of_birth)) * 12 + 1 - month(date_of_birth)
              - CASE WHEN 1 < day(date_of_birth) THEN 1 ELSE 0 END) / 12)::INT AS age,
       ((2025 - year(customer_since_date)) * 12 + 1 - month(customer_since_date)
        - CASE WHEN 1 < day(customer_since_date) THEN 1 ELSE 0 END)::INT AS tenure_months,
       CASE WHEN credit_score >= 750 THEN 4 WHEN credit_score >= 700 THEN 3 WHEN credit_score >= 650 THEN 2 ELSE 1 END
           AS credit_score_num,
       total_policies, active_policies, distinct_policy_types, total_premium, total_claims, open_claims, total_paid,
       CASE WHEN total_premium <> 0 THEN total_paid / total_premium ELSE 0.0 END AS paid_ratio,
       CASE WHEN total_claims > 0 THEN total_policies / total_claims ELSE 999.0 END AS policies_per_claim,
       CASE WHEN total_policies > 0 THEN (total_policies - active_policies) / total_policies ELSE 0.0 END
           AS inactive_ratio,
       avg_fraud, CASE WHEN customer_status IN ('Cancelled', 'Inactive') THEN 1 ELSE 0 END AS label
FROM j
"""

FRAUD_FEATURES_SQL = f"""
WITH {current_cte("policies", "policy_id")}, {current_cte("claims", "claim_id")},
cu AS (SELECT customer_id, count(*) AS customer_claims, sum(claimed_amount::DOUBLE) AS customer_claimed_sum,
              avg(claimed_amount::DOUBLE) AS customer_claimed_avg FROM cur_claims WHERE customer_id IS NOT NULL GROUP BY 1),
ad AS (SELECT assigned_adjuster_id, count(*) AS adjuster_claims, avg(claimed_amount::DOUBLE) AS adjuster_claimed_avg
       FROM cur_claims WHERE assigned_adjuster_id IS NOT NULL GROUP BY 1),
j AS (SELECT c.*, p.annual_premium AS prem, p.coverage_amount AS cov, p.state_code AS pstate, p.effective_date AS eff,
             cu.customer_claims, cu.customer_claimed_sum, cu.customer_claimed_avg, ad.adjuster_claims,
             ad.adjuster_claimed_avg,
             CASE WHEN p.coverage_amount IS NOT NULL AND p.coverage_amount <> 0
                  THEN c.claimed_amount::DOUBLE / p.coverage_amount::DOUBLE END AS c2c
      FROM cur_claims c LEFT JOIN cur_policies p USING (policy_id) LEFT JOIN cu ON cu.customer_id = c.customer_id
           LEFT JOIN ad ON ad.assigned_adjuster_id = c.assigned_adjuster_id)
SELECT claim_id,
       coalesce(CASE WHEN prem IS NOT NULL AND prem <> 0 THEN claimed_amount::DOUBLE / prem::DOUBLE END, 0.0)
           AS claim_to_premium,
       coalesce(c2c, 0.0) AS claim_to_coverage,
       coalesce(c2c > 0.8, false)::INT AS excessive,
       coalesce(date_diff('day', loss_date::DATE, report_date::DATE) > 7, false)::INT AS late,
       coalesce(loss_location_state <> pstate, false)::INT AS other_state,
       coalesce(claimed_amount > 50000, false)::INT AS large,
       coalesce(date_diff('day', eff, report_date::DATE) < 5, false)::INT AS quick_open,
       coalesce(customer_claims > 3, false)::INT AS frequent,
       coalesce(customer_claims, 0) AS customer_claims, coalesce(customer_claimed_sum, 0.0) AS customer_claimed_sum,
       coalesce(customer_claimed_avg, 0.0) AS customer_claimed_avg, coalesce(adjuster_claims, 0) AS adjuster_claims,
       coalesce(adjuster_claimed_avg, 0.0) AS adjuster_claimed_avg,
       CASE WHEN coalesce(fraud_score > 70, false) OR coalesce(siu_referral, false) THEN 1 ELSE 0 END AS label
FROM j
"""

FRAUD_FALLBACK_SCORE_SQL = f"""
WITH f AS ({FRAUD_FEATURES_SQL}), {current_cte("claims", "claim_id")}
SELECT f.claim_id, greatest(0, least(100, 0.4 * coalesce(c.fraud_score, 0) + 25 * excessive + 20 * late
                                     + 15 * other_state + 20 * frequent))::DOUBLE AS fallback_score
FROM f JOIN cur_claims c USING (claim_id)
"""

EVALUATE_FRAUD_RULES_SQL = f"""
WITH s AS (SELECT f.claim_id, f.label, b.fallback_score
           FROM ({FRAUD_FEATURES_SQL}) f JOIN ({FRAUD_FALLBACK_SCORE_SQL}) b USING (claim_id)),
pairs AS (SELECT sum(CASE WHEN p.fallback_score > n.fallback_score THEN 1.0
                          WHEN p.fallback_score = n.fallback_score THEN 0.5 ELSE 0.0 END) AS u
          FROM s p JOIN s n ON p.label = 1 AND n.label = 0),
cm AS (SELECT count(*) FILTER (WHERE fallback_score >= 50 AND label = 1) AS tp,
              count(*) FILTER (WHERE fallback_score >= 50 AND label = 0) AS fp,
              count(*) FILTER (WHERE fallback_score < 50 AND label = 0) AS tn,
              count(*) FILTER (WHERE fallback_score < 50 AND label = 1) AS fn,
              count(*) FILTER (WHERE label = 1) AS np, count(*) FILTER (WHERE label = 0) AS nn FROM s),
r AS (SELECT cm.*, CASE WHEN np > 0 AND nn > 0 THEN pairs.u / (np * nn) END AS roc_auc,
             CASE WHEN tp + fp + tn + fn > 0 THEN (tp + tn)::DOUBLE / (tp + fp + tn + fn) ELSE 0.0 END AS accuracy,
             CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0.0 END AS precision,
             CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) ELSE 0.0 END AS recall
      FROM cm, pairs)
SELECT roc_auc, tp, fp, tn, fn, accuracy, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
FROM r
"""

UNDERWRITING_SCORES_SQL = f"""
WITH {current_cte("policyholders", "customer_id")}, {current_cte("claims", "claim_id")},
d AS (SELECT customer_id, avg(overall_score) AS drive FROM ({DRIVER_SCORES_SQL}) WHERE customer_id IS NOT NULL
      GROUP BY 1),
c AS (SELECT customer_id, count(*) AS n, sum(claimed_amount) AS amt FROM cur_claims
      WHERE loss_date >= TIMESTAMPTZ '2022-01-01 00:00:00+00' AND loss_date < TIMESTAMPTZ '2025-01-01 00:00:00+00'
        AND customer_id IS NOT NULL GROUP BY 1),
j AS (SELECT h.*, coalesce(c.n, 0) AS claims_3y, c.amt AS claimed_3y, d.drive,
             floor(((2025 - year(h.date_of_birth)) * 12 + 1 - month(h.date_of_birth)
                    - CASE WHEN 1 < day(h.date_of_birth) THEN 1 ELSE 0 END) / 12) AS age
      FROM cur_policyholders h LEFT JOIN c USING (customer_id) LEFT JOIN d USING (customer_id)),
p AS (SELECT customer_id, credit_score, claims_3y, claimed_3y,
        CASE WHEN age < 25 THEN 60 WHEN age <= 34 THEN 75 WHEN age <= 55 THEN 95 WHEN age <= 65 THEN 85 ELSE 70 END
            AS age_score,
        CASE WHEN credit_score >= 800 THEN 100 WHEN credit_score >= 750 THEN 90 WHEN credit_score >= 700 THEN 80
             WHEN credit_score >= 650 THEN 70 WHEN credit_score >= 600 THEN 60 ELSE 50 END AS credit_score_pts,
        CASE WHEN annual_income >= 150000 THEN 100 WHEN annual_income >= 100000 THEN 90
             WHEN annual_income >= 75000 THEN 80 WHEN annual_income >= 50000 THEN 70 ELSE 60 END AS income_pts,
        CASE claims_3y WHEN 0 THEN 100 WHEN 1 THEN 80 WHEN 2 THEN 60 WHEN 3 THEN 40 ELSE 20 END AS claims_pts,
        coalesce(trunc(drive)::INT, 75) AS driving_pts,
        CASE WHEN state_code IN ('VT', 'ME', 'NH', 'WY', 'IA') THEN 95 WHEN state_code IN ('CA', 'FL', 'TX', 'NY') THEN 70
             WHEN state_code IN ('MI', 'LA', 'DC') THEN 50 ELSE 75 END AS state_pts
      FROM j)
SELECT customer_id, age_score, credit_score_pts, income_pts, claims_3y, driving_pts, state_pts,
       (0.15 * age_score + 0.20 * credit_score_pts + 0.10 * income_pts + 0.25 * claims_pts + 0.20 * driving_pts
        + 0.10 * state_pts)::DOUBLE AS weighted,
       (10 * (0.15 * age_score + 0.20 * credit_score_pts + 0.10 * income_pts + 0.25 * claims_pts + 0.20 * driving_pts
              + 0.10 * state_pts))::DOUBLE AS overall,
       credit_score, claimed_3y
FROM p
"""

UNDERWRITING_DECISIONS_SQL = f"""
WITH s AS ({UNDERWRITING_SCORES_SQL})
SELECT customer_id,
       CASE WHEN weighted >= 90 THEN 'PREFERRED' WHEN weighted >= 80 THEN 'STANDARD_PLUS' WHEN weighted >= 70 THEN 'STANDARD'
            WHEN weighted >= 60 THEN 'NON_STANDARD' ELSE 'HIGH_RISK' END AS tier,
       CASE WHEN weighted >= 90 THEN 0.75 WHEN weighted >= 80 THEN 0.85 WHEN weighted >= 70 THEN 1.0
            WHEN weighted >= 60 THEN 1.2 ELSE 1.4 END::DOUBLE AS multiplier,
       CASE WHEN weighted >= 65 THEN 'AUTO_APPROVE' WHEN weighted >= 50 THEN 'MANUAL_REVIEW' ELSE 'AUTO_DECLINE' END
           AS decision,
       coalesce(claims_3y >= 3, false) OR coalesce(claimed_3y > 100000, false) OR coalesce(credit_score < 600, false)
           OR coalesce(driving_pts < 50, false) AS needs_review
FROM s
"""

UNDERWRITING_SUMMARY_SQL = f"""
WITH d AS ({UNDERWRITING_DECISIONS_SQL}), s AS ({UNDERWRITING_SCORES_SQL})
SELECT tier, count(*) AS customers, avg(overall) AS avg_overall, avg(multiplier) AS avg_multiplier,
       count(*) FILTER (WHERE decision = 'AUTO_APPROVE') AS approvals,
       count(*) FILTER (WHERE decision = 'MANUAL_REVIEW') AS manual_reviews, count(*) FILTER (WHERE needs_review) AS flagged
FROM d JOIN s USING (customer_id) GROUP BY tier
"""

UNDERWRITING_SCORE_ROWS_SQL = f"""
SELECT customer_id, age_score, credit_score_pts, income_pts, claims_3y, driving_pts, state_pts, weighted, overall
FROM ({UNDERWRITING_SCORES_SQL})
"""

PORTFOLIO_PROFILE_SQL = f"""
WITH {current_cte("policyholders", "customer_id")}, {current_cte("policies", "policy_id")},
{current_cte("claims", "claim_id")},
g AS (SELECT 'customer_state' AS section, coalesce(state_code, 'UNKNOWN') AS dim1, '' AS dim2, count(*) AS row_count
      FROM cur_policyholders GROUP BY 2
      UNION ALL SELECT 'customer_segment', coalesce(customer_segment, 'UNKNOWN'), '', count(*) FROM cur_policyholders
      GROUP BY 2
      UNION ALL SELECT 'policy', coalesce(policy_type, 'UNKNOWN'), coalesce(policy_status, 'UNKNOWN'), count(*)
      FROM cur_policies GROUP BY 2, 3
      UNION ALL SELECT 'claim', coalesce(claim_type, 'UNKNOWN'), coalesce(claim_status, 'UNKNOWN'), count(*)
      FROM cur_claims GROUP BY 2, 3),
r AS (SELECT *, 100.0 * row_count / sum(row_count) OVER (PARTITION BY section) AS share_pct,
             rank() OVER (PARTITION BY section ORDER BY row_count DESC, dim1, dim2)::INT AS rank_in_section FROM g)
SELECT * FROM r WHERE section <> 'customer_state' OR rank_in_section <= 10
"""
