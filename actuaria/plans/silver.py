"""Bronze-to-silver jobs: validate change feeds, keep current state or history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actuaria.functions.dates import DEFAULT_AS_OF, as_of_date, as_of_ts
from actuaria.operators import expectations as X
from actuaria.operators import silver as S
from actuaria.functions.text import EMAIL_PATTERN
from actuaria.plans.book import Book
from actuaria.plans.reference_sql import current_cte
from actuaria.sources.changefeed import distinct_changes, snapshot_at

CUSTOMER_HISTORY_COLUMNS = ["customer_id", "record_version", "effective_start", "effective_end", "is_current",
                            *S.HISTORY_VALUE_COLUMNS]


def validated_customer_changes(book: Book) -> X.ExpectationResult:
    """Customer change rows (pre-images and replays removed) checked against the customer rules."""
    changes = distinct_changes(book.raw("policyholders"), "customer_id")
    return X.apply_expectations(changes, X.customer_rules())


def customer_history(book: Book) -> DataFrame:
    """Validated customer changes turned into the type-2 history."""
    return S.customer_history(validated_customer_changes(book).kept).select(*CUSTOMER_HISTORY_COLUMNS)


def customers_bronze_to_silver(spark: SparkSession, base: str) -> DataFrame:
    """Type-2 customer dimension, one row per customer version."""
    return customer_history(Book(spark, base))


def policies_bronze_to_silver(spark: SparkSession, base: str) -> DataFrame:
    """Current validated policies with earned premium, status code and labels."""
    book = Book(spark, base)
    res = X.apply_expectations(book.policies, X.policy_rules())
    return S.enrich_policies(res.kept, book.as_of).select(
        "policy_id", "customer_id", "policy_type", "policy_status", "annual_premium", "days_in_force",
        "earned_premium", "unearned_premium", "status_code", "cancellation_category", "premium_tier")


def claims_bronze_to_silver(spark: SparkSession, base: str) -> DataFrame:
    """Current validated claims with lifecycle, severity and suspicion fields."""
    book = Book(spark, base)
    res = X.apply_expectations(book.claims, X.claim_rules(as_of_ts(book.as_of)))
    return S.enrich_claims(res.kept, book.as_of).select(
        "claim_id", "policy_id", "claim_status", "days_to_report", "days_to_close", "outstanding",
        "severity", "loss_category", "payment_ratio", "is_suspicious")


def agents_bronze_to_silver(spark: SparkSession, base: str) -> DataFrame:
    """Current validated agents with experience, rating and territory labels."""
    book = Book(spark, base)
    res = X.apply_expectations(book.agents, X.agent_rules())
    return S.enrich_agents(res.kept, book.as_of).select(
        "agent_id", "agent_name", "agent_status", "experience_years", "rating_band", "commission_band",
        "license_count", "territory_prefix", "territory_class")


def payments_bronze_to_silver(spark: SparkSession, base: str) -> DataFrame:
    """Current validated payments with fees, late fees and labels."""
    book = Book(spark, base)
    res = X.apply_expectations(book.payments, X.payment_rules(as_of_date(book.as_of)))
    return S.enrich_payments(res.kept).select(
        "payment_id", "policy_id", "payment_amount", "fee", "net_amount", "is_late", "late_fee",
        "size_band", "status_code", "payment_type")


SCD2_MERGE_VALUES = ["first_name", "last_name", "email", "phone", "address_line1", "city", "state_code",
                     "customer_status", "customer_segment", "annual_income"]


def customer_snapshot_scd2_merge(spark: SparkSession, base: str, first_at: str = "2024-07-01",
                                 second_at: str = "2025-01-01") -> DataFrame:
    """Merge mid-year and year-end customer snapshots into a type-2 dimension."""
    feed = Book(spark, base).raw("policyholders")
    first = snapshot_at(feed, "customer_id", first_at)
    second = snapshot_at(feed, "customer_id", second_at)
    dim = S.scd2_merge(None, first, "customer_id", SCD2_MERGE_VALUES, SCD2_MERGE_VALUES, first_at)
    out = S.scd2_merge(dim, second, "customer_id", SCD2_MERGE_VALUES, SCD2_MERGE_VALUES, second_at)
    return out.select("customer_id", "record_version", "effective_start", "effective_end", "is_current",
                      "email", "customer_status", "annual_income")


def customer_version_history(spark: SparkSession, base: str, customer_ids: list[str] | None = None) -> DataFrame:
    """All versions of chosen customers in start order.

    Without an explicit id list, the customers named in privacy requests are
    listed (the people who asked what is held about them)."""
    book = Book(spark, base)
    if customer_ids is None:
        ids = book.raw("privacy_requests").select(F.col("data_subject_id").alias("customer_id"))
    else:
        ids = spark.createDataFrame([(i,) for i in customer_ids], "customer_id string")
    hist = customer_history(book)
    return S.entity_history(hist, "customer_id", ids).select(
        "customer_id", "record_version", "effective_start", "effective_end", "is_current", "email",
        "customer_status")


def standardize_contacts(spark: SparkSession, base: str) -> DataFrame:
    """Current customers with cleaned names, email, phone and state."""
    return S.standardize_contacts(Book(spark, base).customers)


def stamp_and_conform_bronze(spark: SparkSession, base: str, source: str = "CRM") -> DataFrame:
    """Every raw customer row with lineage stamps and a record hash."""
    raw = Book(spark, base).raw("policyholders")
    return S.stamp_and_conform(raw, source, ["customer_id", "first_name", "last_name", "email", "phone"]).select(
        "customer_id", "full_name", "source_system", "ingestion_date", "record_hash")


def customer_quality_metrics(spark: SparkSession, base: str) -> DataFrame:
    """One-row profile of the current customers."""
    return S.customer_quality_metrics(Book(spark, base).customers)


def policy_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Policy counts, premium and coverage per type and status."""
    return S.policy_metrics(Book(spark, base).policies)


def claim_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Claim counts, amounts, fraud score and closing time per type and status."""
    return S.claim_metrics(Book(spark, base).claims)


def agent_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Active agents per region and type with premium, retention and rating."""
    return S.agent_metrics(Book(spark, base).agents)


def payment_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Payment counts, gross, fees, net and late fees per method and status."""
    return S.payment_metrics(Book(spark, base).payments)


def enrich_customers(spark: SparkSession, base: str) -> DataFrame:
    """Age, tenure, masked identifiers, email domain and bands per current customer."""
    book = Book(spark, base)
    return S.enrich_customers(book.customers, book.as_of).select(
        "customer_id", "full_name", "age", "tenure_months", "ssn_last4", "phone_last4", "email_domain",
        "is_active", "credit_tier", "income_band")


# DuckDB restatements of the side metrics (tests compare them with the Spark jobs).
POLICY_METRICS_SQL = f"""
WITH {current_cte("policies", "policy_id")}
SELECT policy_type, policy_status, count(*) AS policy_count, sum(annual_premium) AS total_premium,
       avg(annual_premium::DOUBLE) AS avg_premium, sum(coverage_amount) AS total_coverage,
       count(DISTINCT customer_id) AS distinct_customers
FROM cur_policies GROUP BY ALL
"""

CLAIM_METRICS_SQL = f"""
WITH {current_cte("claims", "claim_id")}
SELECT claim_type, claim_status, count(*) AS claim_count, sum(claimed_amount) AS total_claimed,
       sum(paid_amount) AS total_paid, avg(fraud_score::DOUBLE) AS avg_fraud_score,
       count(*) FILTER (WHERE fraud_score > 70 OR date_diff('day', loss_date::DATE, report_date::DATE) > 30
                        OR claimed_amount > 100000) AS suspicious_count,
       avg(CASE WHEN claim_status = 'Closed' THEN date_diff('day', report_date::DATE, closed_date::DATE) END)
           AS avg_days_to_close
FROM cur_claims GROUP BY ALL
"""

PAYMENT_METRICS_SQL = f"""
WITH {current_cte("payments", "payment_id")},
fees AS (
  SELECT *, CASE lower(trim(payment_method))
              WHEN 'credit card' THEN round(payment_amount * 0.029 + 0.30, 2)
              WHEN 'debit card' THEN round(payment_amount * 0.019 + 0.20, 2)
              WHEN 'bank transfer' THEN 0.25 ELSE 0 END AS fee,
            CASE WHEN days_overdue > 30 THEN 50 WHEN days_overdue > 15 THEN 25 WHEN days_overdue > 0 THEN 10
                 ELSE 0 END AS late_fee
  FROM cur_payments)
SELECT payment_method, payment_status, count(*) AS payment_count, sum(payment_amount) AS gross,
       sum(fee) AS total_fees, sum(payment_amount) - sum(fee) AS net, avg(payment_amount::DOUBLE) AS avg_amount,
       count(*) FILTER (WHERE days_overdue > 0) AS late_count, sum(late_fee) AS total_late_fees
FROM fees GROUP BY ALL
"""

CUSTOMER_QUALITY_METRICS_SQL = f"""
WITH {current_cte("policyholders", "customer_id")}
SELECT count(*) AS total_rows, count(email) AS with_email, count(DISTINCT customer_id) AS distinct_ids,
       avg(credit_score::DOUBLE) AS avg_credit_score, avg(annual_income::DOUBLE) AS avg_annual_income,
       count(*) FILTER (WHERE regexp_full_match(trim(email), '{EMAIL_PATTERN}')) AS valid_email_rows
FROM cur_policyholders
"""

POLICIES_BRONZE_TO_SILVER_SQL = f"""
WITH {current_cte("policies", "policy_id")},
kept AS (SELECT * FROM cur_policies WHERE policy_id IS NOT NULL AND policy_number IS NOT NULL
         AND customer_id IS NOT NULL AND policy_type IS NOT NULL AND state_code IS NOT NULL),
d AS (SELECT *, date_diff('day', effective_date, DATE '2025-01-01') AS days_in_force FROM kept)
SELECT policy_id, customer_id, policy_type, policy_status, annual_premium, days_in_force,
       CASE WHEN annual_premium IS NULL THEN NULL
            WHEN policy_status = 'Active'
                THEN round(annual_premium * least(greatest(days_in_force, 0), 365)::DECIMAL(10,0) / 365, 2)
            ELSE 0 END::DECIMAL(38,2) AS earned_premium,
       (annual_premium - CASE WHEN annual_premium IS NULL THEN NULL
            WHEN policy_status = 'Active'
                THEN round(annual_premium * least(greatest(days_in_force, 0), 365)::DECIMAL(10,0) / 365, 2)
            ELSE 0 END)::DECIMAL(38,2) AS unearned_premium,
       CASE policy_status WHEN 'Active' THEN 1 WHEN 'Lapsed' THEN 2 WHEN 'Cancelled' THEN 3 WHEN 'Pending' THEN 4
            ELSE 0 END AS status_code,
       CASE WHEN cancellation_reason IS NULL THEN NULL
            WHEN lower(cancellation_reason) LIKE '%non-payment%' THEN 'Non-Payment'
            WHEN lower(cancellation_reason) LIKE '%sold%' THEN 'Vehicle Sold'
            WHEN lower(cancellation_reason) LIKE '%better rate%' THEN 'Competitive Rate' ELSE 'Other' END
           AS cancellation_category,
       CASE WHEN annual_premium >= 5000 THEN 'High' WHEN annual_premium >= 2000 THEN 'Medium' ELSE 'Low' END
           AS premium_tier
FROM d
"""

CLAIMS_BRONZE_TO_SILVER_SQL = f"""
WITH {current_cte("claims", "claim_id")},
kept AS (SELECT *, upper(regexp_replace(loss_type, '\\s+', '', 'g')) AS lt,
                date_diff('day', loss_date::DATE, report_date::DATE) AS d2r
         FROM cur_claims WHERE claim_id IS NOT NULL AND claim_number IS NOT NULL AND policy_id IS NOT NULL
         AND claim_type IS NOT NULL)
SELECT claim_id, policy_id, claim_status, d2r AS days_to_report,
       date_diff('day', report_date::DATE, coalesce(closed_date::DATE, DATE '2025-01-01')) AS days_to_close,
       (claimed_amount - coalesce(paid_amount, 0))::DECIMAL(38,2) AS outstanding,
       CASE WHEN claimed_amount > 50000 THEN 'Critical' WHEN claimed_amount > 25000 THEN 'High'
            WHEN claimed_amount > 10000 THEN 'Medium' ELSE 'Low' END AS severity,
       CASE WHEN lt LIKE '%TOTALLOSS%' THEN 'Total Loss' WHEN lt LIKE '%THEFT%' THEN 'Theft'
            WHEN lt LIKE '%COLLISION%' THEN 'Collision' WHEN lt LIKE '%FIRE%' THEN 'Fire'
            WHEN lt LIKE '%WEATHER%' THEN 'Weather' ELSE 'Other' END AS loss_category,
       CASE WHEN claimed_amount > 0 THEN (paid_amount / claimed_amount)::DOUBLE ELSE 0 END AS payment_ratio,
       coalesce(fraud_score > 70, false) OR coalesce(d2r > 30, false) OR coalesce(claimed_amount > 100000, false)
           AS is_suspicious
FROM kept
"""

AGENTS_BRONZE_TO_SILVER_SQL = f"""
WITH {current_cte("agents", "agent_id")},
kept AS (SELECT * FROM cur_agents WHERE agent_id IS NOT NULL AND (first_name IS NOT NULL OR last_name IS NOT NULL))
SELECT agent_id, concat_ws(' ', trim(first_name), trim(last_name)) AS agent_name, agent_status,
       floor(((year(DATE '2025-01-01') - year(hire_date)) * 12 + month(DATE '2025-01-01') - month(hire_date)
              - CASE WHEN day(DATE '2025-01-01') < day(hire_date) THEN 1 ELSE 0 END) / 12)::INT AS experience_years,
       CASE WHEN performance_rating >= 4.5 THEN 'Excellent' WHEN performance_rating >= 3.5 THEN 'Good'
            WHEN performance_rating >= 2.5 THEN 'Average' ELSE 'Needs Improvement' END AS rating_band,
       CASE WHEN commission_rate >= 0.15 THEN 'High' WHEN commission_rate >= 0.10 THEN 'Standard' ELSE 'Low' END
           AS commission_band,
       CASE WHEN licensed_states IS NULL THEN 0
            ELSE len(list_filter(list_transform(string_split(licensed_states, ','), lambda x: trim(x)), lambda x: x <> ''))
       END::INT AS license_count,
       split_part(territory_code, '-', 1) AS territory_prefix,
       CASE WHEN upper(territory_type) LIKE '%SUBURBAN%' THEN 'Suburban' WHEN upper(territory_type) LIKE '%URBAN%'
            THEN 'Urban' WHEN upper(territory_type) LIKE '%RURAL%' THEN 'Rural' ELSE 'Mixed' END AS territory_class
FROM kept
"""

PAYMENTS_BRONZE_TO_SILVER_SQL = f"""
WITH {current_cte("payments", "payment_id")},
kept AS (SELECT *, CASE lower(trim(payment_method))
                     WHEN 'credit card' THEN round(payment_amount * 0.029 + 0.30, 2)
                     WHEN 'debit card' THEN round(payment_amount * 0.019 + 0.20, 2)
                     WHEN 'bank transfer' THEN 0.25 ELSE 0 END::DECIMAL(15,2) AS fee
         FROM cur_payments WHERE payment_id IS NOT NULL AND policy_id IS NOT NULL AND customer_id IS NOT NULL)
SELECT payment_id, policy_id, payment_amount, fee, (payment_amount - fee)::DECIMAL(15,2) AS net_amount,
       coalesce(days_overdue > 0, false) AS is_late,
       (CASE WHEN days_overdue > 30 THEN 50 WHEN days_overdue > 15 THEN 25 WHEN days_overdue > 0 THEN 10
             ELSE 0 END)::DECIMAL(15,2) AS late_fee,
       CASE WHEN payment_amount >= 1000 THEN 'Large' WHEN payment_amount >= 500 THEN 'Medium' ELSE 'Small' END
           AS size_band,
       CASE payment_status WHEN 'Completed' THEN 1 WHEN 'Pending' THEN 2 WHEN 'Failed' THEN 3 WHEN 'Refunded' THEN 4
            ELSE 0 END AS status_code,
       CASE WHEN lower(payment_reason) LIKE '%premium%' THEN 'Premium' WHEN lower(payment_reason) LIKE '%claim%'
            THEN 'Claim' WHEN lower(payment_reason) LIKE '%refund%' THEN 'Refund'
            WHEN lower(payment_reason) LIKE '%fee%' THEN 'Fee' ELSE 'Other' END AS payment_type
FROM kept
"""

ENRICH_CUSTOMERS_SQL = f"""
WITH {current_cte("policyholders", "customer_id")},
m AS (SELECT *,
        (2025 - year(date_of_birth)) * 12 + 1 - month(date_of_birth)
            - CASE WHEN 1 < day(date_of_birth) THEN 1 ELSE 0 END AS age_months,
        (2025 - year(customer_since_date)) * 12 + 1 - month(customer_since_date)
            - CASE WHEN 1 < day(customer_since_date) THEN 1 ELSE 0 END AS tenure_m,
        regexp_replace(ssn, '[^0-9]', '', 'g') AS ssn_d, regexp_replace(phone, '[^0-9]', '', 'g') AS phone_d
      FROM cur_policyholders)
SELECT customer_id, concat_ws(' ', first_name, last_name) AS full_name, floor(age_months / 12)::INT AS age,
       tenure_m::INT AS tenure_months, right(ssn_d, 4) AS ssn_last4, right(phone_d, 4) AS phone_last4,
       CASE WHEN contains(email, '@') THEN lower(split_part(email, '@', -1)) END AS email_domain,
       coalesce(customer_status = 'Active', false) AS is_active,
       CASE WHEN credit_score >= 750 THEN 'Excellent' WHEN credit_score >= 700 THEN 'Good'
            WHEN credit_score >= 650 THEN 'Fair' ELSE 'Poor' END AS credit_tier,
       CASE WHEN annual_income >= 100000 THEN '$100K+' WHEN annual_income >= 75000 THEN '$75K-$100K'
            WHEN annual_income >= 50000 THEN '$50K-$75K' WHEN annual_income >= 30000 THEN '$30K-$50K'
            ELSE 'Under $30K' END AS income_band
FROM m
"""

# Current policies with earned premium (shared by the financial restatement).
POLICIES_EARNED_SQL = f"""
WITH {current_cte("policies", "policy_id")}
SELECT *, CASE WHEN annual_premium IS NULL THEN NULL
               WHEN policy_status = 'Active'
                   THEN round(annual_premium * least(greatest(date_diff('day', effective_date, DATE '2025-01-01'), 0),
                                                     365)::DECIMAL(10,0) / 365, 2)
               ELSE 0 END::DECIMAL(38,2) AS earned_premium
FROM cur_policies
"""

AGENT_METRICS_SQL = f"""
WITH {current_cte("agents", "agent_id")}
SELECT region_code, agent_type, count(*) AS agent_count, sum(ytd_premium_volume) AS total_premium,
       avg(ytd_premium_volume::DOUBLE) AS avg_premium, avg(retention_rate::DOUBLE) AS avg_retention,
       avg(performance_rating) AS avg_rating
FROM cur_agents WHERE agent_status = 'Active' GROUP BY ALL
"""

STAMP_AND_CONFORM_BRONZE_SQL = """
SELECT customer_id, first_name || ' ' || last_name AS full_name, coalesce(source_system, 'CRM') AS source_system,
       ingestion_timestamp::DATE AS ingestion_date,
       lower(md5(concat_ws('|', coalesce(customer_id, ''), coalesce(first_name, ''), coalesce(last_name, ''),
                           coalesce(email, ''), coalesce(phone, '')))) AS record_hash
FROM policyholders
"""

STANDARDIZE_CONTACTS_SQL = f"""
WITH {current_cte("policyholders", "customer_id")}
SELECT customer_id,
       array_to_string(list_transform(string_split(lower(trim(first_name)), ' '),
                                      lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS first_name,
       array_to_string(list_transform(string_split(lower(trim(last_name)), ' '),
                                      lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS last_name,
       lower(trim(email)) AS email, nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS phone,
       upper(trim(state_code)) AS state_code
FROM cur_policyholders
"""

CUSTOMER_HISTORY_SQL = f"""
WITH ch AS (SELECT DISTINCT ON (customer_id, _commit_version, _change_type) * FROM policyholders
            WHERE _change_type <> 'update_preimage'),
kept AS (SELECT * FROM ch WHERE customer_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
         AND coalesce(regexp_full_match(email, '{EMAIL_PATTERN}'), false) AND coalesce(length(state_code) = 2, false)),
l AS (SELECT *, _change_type = 'delete' AS is_del,
             lag(struct_pack(first_name, last_name, email, phone, address_line1, city, state_code, customer_status,
                             customer_segment)) OVER (PARTITION BY customer_id ORDER BY _commit_version) AS prev
      FROM kept),
o AS (SELECT *, NOT is_del AND (prev IS NULL OR prev IS DISTINCT FROM
             struct_pack(first_name, last_name, email, phone, address_line1, city, state_code, customer_status,
                         customer_segment)) AS opens FROM l),
v AS (SELECT *, sum(opens::INT) OVER (PARTITION BY customer_id ORDER BY _commit_version
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS record_version FROM o),
g AS (SELECT customer_id, record_version, min(_commit_timestamp) FILTER (WHERE opens) AS effective_start,
             max(_commit_timestamp) FILTER (WHERE is_del) AS deleted_at,
             arg_max(struct_pack(first_name, last_name, email, phone, address_line1, city, state_code, customer_status,
                                 customer_segment, credit_score, annual_income), _commit_version)
                 FILTER (WHERE NOT is_del) AS x
      FROM v WHERE record_version >= 1 GROUP BY 1, 2),
e AS (SELECT *, coalesce(lead(effective_start) OVER (PARTITION BY customer_id ORDER BY record_version), deleted_at)
                 AS effective_end FROM g)
SELECT customer_id, record_version::INT AS record_version, effective_start, effective_end,
       effective_end IS NULL AS is_current, x.first_name, x.last_name, x.email, x.phone, x.address_line1, x.city,
       x.state_code, x.customer_status, x.customer_segment, x.credit_score, x.annual_income
FROM e
"""

CUSTOMER_VERSION_HISTORY_SQL = f"""
WITH h AS ({CUSTOMER_HISTORY_SQL})
SELECT customer_id, record_version, effective_start, effective_end, is_current, email, customer_status
FROM h WHERE customer_id IN (SELECT data_subject_id FROM privacy_requests)
"""

def _snapshot_sql(at: str, name: str) -> str:
    return (f"{name} AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY customer_id "
            f"ORDER BY _commit_version DESC) AS _rn FROM policyholders WHERE _change_type <> 'update_preimage' "
            f"AND _commit_timestamp < TIMESTAMPTZ '{at} 00:00:00+00') WHERE _rn = 1 AND _change_type <> 'delete')")


CUSTOMER_SNAPSHOT_SCD2_MERGE_SQL = f"""
WITH {_snapshot_sql('2024-07-01', 's1')}, {_snapshot_sql('2025-01-01', 's2')},
d1 AS (SELECT customer_id, 1 AS record_version, TIMESTAMPTZ '2024-07-01 00:00:00+00' AS effective_start,
              NULL::TIMESTAMPTZ AS effective_end, true AS is_current, first_name, last_name, email, phone,
              address_line1, city, state_code, customer_status, customer_segment, annual_income FROM s1),
ch AS (SELECT d1.customer_id FROM d1 JOIN s2 USING (customer_id)
       WHERE (d1.first_name, d1.last_name, d1.email, d1.phone, d1.address_line1, d1.city, d1.state_code,
              d1.customer_status, d1.customer_segment, d1.annual_income) IS DISTINCT FROM
             (s2.first_name, s2.last_name, s2.email, s2.phone, s2.address_line1, s2.city, s2.state_code,
              s2.customer_status, s2.customer_segment, s2.annual_income))
SELECT customer_id, record_version, effective_start,
       CASE WHEN customer_id IN (SELECT customer_id FROM ch) THEN TIMESTAMPTZ '2025-01-01 00:00:00+00' END
           AS effective_end,
       customer_id NOT IN (SELECT customer_id FROM ch) AS is_current, email, customer_status, annual_income
FROM d1
UNION ALL
SELECT customer_id, 2, TIMESTAMPTZ '2025-01-01 00:00:00+00', NULL, true, email, customer_status, annual_income
FROM s2 WHERE customer_id IN (SELECT customer_id FROM ch)
UNION ALL
SELECT customer_id, 1, TIMESTAMPTZ '2025-01-01 00:00:00+00', NULL, true, email, customer_status, annual_income
FROM s2 WHERE customer_id NOT IN (SELECT customer_id FROM s1)
"""
