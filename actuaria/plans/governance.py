"""Privacy, access-control and audit jobs."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actuaria.operators import audit as AU
from actuaria.plans import gold, silver
from actuaria.operators import fraud as FR
from actuaria.operators import governance as G
from actuaria.operators import privacy as P
from actuaria.functions.dates import as_of_ts
from actuaria.functions.text import CARD_PATTERN, LOOSE_EMAIL_PATTERN, PHONE_PATTERN, SSN_PATTERN
from actuaria.operators import quality as Q
from actuaria.plans.book import Book
from actuaria.plans.reference_sql import current_cte
from actuaria.plans.silver import customer_history
from actuaria.session import work_dir
from actuaria.sources.sinks import stored

# Time column of each log that the retention period applies to.
RETAINED_LOGS = {"access_log": "access_timestamp", "login_events": "auth_timestamp"}
ENTITY_TABLES = ["policyholders", "policies", "claims", "payments", "agents"]


def mask_pii(spark: SparkSession, base: str) -> DataFrame:
    """Current customers with personal fields masked by fixed rules."""
    return G.mask_pii(Book(spark, base).customers)


def mask_by_role(spark: SparkSession, base: str, role: str = "UNDERWRITER") -> DataFrame:
    """Current customers with columns clear, partly masked or hidden for a role."""
    return G.mask_by_role(Book(spark, base).customers, role)


def resolve_principals(spark: SparkSession, base: str) -> DataFrame:
    """Each user's effective role and scope from the newest valid grant (GUEST otherwise)."""
    book = Book(spark, base)
    return G.resolve_principals(book.raw("role_grants"), book.as_of)


def filter_rows_by_role(spark: SparkSession, base: str, user_id: str = "USR0000000002") -> DataFrame:
    """Current customers one user may see under the role-based row rules."""
    book = Book(spark, base)
    return G.filter_rows_by_role(book.customers, G.resolve_principals(book.raw("role_grants"), book.as_of), user_id)


def discover_frame(book: Book) -> DataFrame:
    """PII classification of every text column of the entity tables."""
    return Q.union_all([G.discover_pii(t, book.raw(t)) for t in ENTITY_TABLES])


def discover_pii(spark: SparkSession, base: str) -> DataFrame:
    """Classify every text column of the entity tables as a kind of personal data."""
    return discover_frame(Book(spark, base))


def pii_inventory_by_table(spark: SparkSession, base: str) -> DataFrame:
    """Per table: sorted personal-data columns, their count and high-confidence count."""
    return G.pii_inventory_by_table(discover_frame(Book(spark, base)))


def subject_access_export(spark: SparkSession, base: str) -> DataFrame:
    """Every stored field of the access-request subjects' records, in long form."""
    book = Book(spark, base)
    return P.subject_access_export(book.raw("privacy_requests"), book.customers, book.policies, book.claims)


def portability_export(spark: SparkSession, base: str) -> DataFrame:
    """One nested row per current customer with sorted policy and claim arrays."""
    book = Book(spark, base)
    return P.portability_export(book.customers, book.policies, book.claims)


def legal_hold_frame(book: Book) -> DataFrame:
    """Erasure requests with legal-hold counts and decisions (request date kept)."""
    fraud = FR.fraud_mart(book.claims, book.policies)
    return P.legal_hold(book.raw("privacy_requests"), book.policies, book.claims, fraud)


def legal_hold(spark: SparkSession, base: str) -> DataFrame:
    """Decide each erasure request: rejected under legal hold or approved."""
    return legal_hold_frame(Book(spark, base)).drop("request_date")


def erase_subjects(spark: SparkSession, base: str) -> DataFrame:
    """The customer history with every version of approved erasure subjects anonymised."""
    book = Book(spark, base)
    out = P.erase_subjects(customer_history(book), legal_hold_frame(book))
    return out.select("customer_id", "record_version", "first_name", "last_name", "email", "phone", "address_line1",
                      "city", "state_code", "is_anonymized", "request_id")


def rectify_subjects(spark: SparkSession, base: str) -> DataFrame:
    """Change log of the field corrections applied to current customers."""
    book = Book(spark, base)
    _, log = P.rectify_subjects(book.raw("privacy_requests"), book.customers)
    return log


def restrict_subjects(spark: SparkSession, base: str) -> DataFrame:
    """Current customers whose processing is restricted on request."""
    book = Book(spark, base)
    return P.restrict_subjects(book.raw("privacy_requests"), book.customers)


def privacy_request_sla(spark: SparkSession, base: str) -> DataFrame:
    """Days left and SLA status of every open privacy request."""
    book = Book(spark, base)
    return P.privacy_request_sla(book.raw("privacy_requests"), book.as_of)


def privacy_request_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Monthly privacy-request volume, outcomes, on-time rate and mean handling days."""
    return P.privacy_request_metrics(Book(spark, base).raw("privacy_requests"))


def score_access_log(spark: SparkSession, base: str) -> DataFrame:
    """Risk score of every data access from sensitivity, time, volume and role."""
    return AU.score_access_log(Book(spark, base).raw("access_log")).select("access_id", "user_id", "sensitive",
                                                                          "risk_score")


def suspicious_activity(spark: SparkSession, base: str) -> DataFrame:
    """Risky data accesses and recent failed logins in one feed."""
    book = Book(spark, base)
    return AU.suspicious_activity(AU.score_access_log(book.raw("access_log")), book.raw("login_events"), book.as_of)


def audit_summary(spark: SparkSession, base: str) -> DataFrame:
    """Monthly totals of data accesses."""
    return AU.audit_summary(Book(spark, base).raw("access_log"))


def apply_retention(spark: SparkSession, base: str, days: int = 2555) -> DataFrame:
    """Write each log without the rows past the retention period; rows kept and removed per log.

    A new folder ``retention-<run>`` under the work folder takes the logs.  The table
    ``retention_audit`` beside it gains one row for each log.
    """
    book = Book(spark, base)
    run = uuid.uuid4().hex
    reports = []
    for name, ts_col in RETAINED_LOGS.items():
        log = book.raw(name)
        retained = AU.rewrite_retained(log, ts_col, f"{work_dir(spark)}/retention-{run}/{name}", book.as_of, days)
        reports.append(AU.retention_report(name, log, retained, ts_col, book.as_of, days))
    report = stored(reduce(DataFrame.unionByName, reports))
    (report.select(F.lit(run).alias("run_id"), "*", as_of_ts(book.as_of).alias("performed_at"))
     .write.mode("append").parquet(f"{work_dir(spark)}/retention_audit"))
    return report


def phi_violations(spark: SparkSession, base: str) -> DataFrame:
    """Users with excessive recent health-data access or unjustified health-data access."""
    book = Book(spark, base)
    return AU.phi_violations(book.raw("access_log"), book.as_of)


# DuckDB restatement of the monthly audit summary (tests compare it with the Spark job).
AUDIT_SUMMARY_SQL = """
SELECT date_trunc('month', access_timestamp)::DATE AS month, count(*) AS operations,
       count(DISTINCT user_id) AS users, count(*) FILTER (WHERE data_type IN ('PII', 'PHI')) AS pii_accesses,
       count(*) FILTER (WHERE operation_status IS DISTINCT FROM 'SUCCESS') AS failures,
       avg(execution_time_ms::DOUBLE) AS avg_execution_ms
FROM access_log GROUP BY 1
"""

SCORE_ACCESS_LOG_SQL = """
SELECT access_id, user_id, coalesce(data_type IN ('PII', 'PHI'), false) AS sensitive,
       CASE WHEN coalesce(data_type IN ('PII', 'PHI'), false)
                 AND (hour(access_timestamp) < 6 OR hour(access_timestamp) > 22) THEN 90
            WHEN record_count > 10000 AND NOT coalesce(user_role IN ('ADMIN', 'AUDITOR'), false) THEN 80
            WHEN coalesce(data_type IN ('PII', 'PHI'), false) AND record_count > 1000 THEN 70
            WHEN coalesce(data_type IN ('PII', 'PHI'), false) THEN 50 ELSE 20 END AS risk_score
FROM access_log
"""

PHI_VIOLATIONS_SQL = """
WITH phi AS (SELECT * FROM access_log WHERE data_type = 'PHI'),
ex AS (SELECT user_id, user_role, 'EXCESSIVE_PHI_ACCESS' AS violation_type, count(*) AS access_count,
              sum(record_count) AS record_total
       FROM phi WHERE access_timestamp >= TIMESTAMPTZ '2024-12-31 00:00:00+00'
                  AND access_timestamp < TIMESTAMPTZ '2025-01-01 00:00:00+00'
       GROUP BY ALL HAVING count(*) > 100 OR sum(record_count) > 10000),
mj AS (SELECT user_id, user_role, 'MISSING_JUSTIFICATION' AS violation_type, count(*) AS access_count,
              sum(record_count) AS record_total
       FROM phi WHERE access_purpose IS NULL OR trim(access_purpose) = '' GROUP BY ALL)
SELECT * FROM ex UNION ALL SELECT * FROM mj
"""

PRIVACY_REQUEST_SLA_SQL = """
SELECT request_id, upper(trim(request_type)) AS request_type, data_subject_id,
       date_diff('day', DATE '2025-01-01', due_date) AS days_left,
       CASE WHEN date_diff('day', DATE '2025-01-01', due_date) < 0 THEN 'OVERDUE'
            WHEN date_diff('day', DATE '2025-01-01', due_date) <= 5 THEN 'URGENT'
            WHEN date_diff('day', DATE '2025-01-01', due_date) <= 10 THEN 'WARNING' ELSE 'ON_TRACK' END AS sla_status
FROM privacy_requests WHERE status IN ('PENDING', 'IN_PROGRESS')
"""

PRIVACY_REQUEST_METRICS_SQL = """
SELECT date_trunc('month', request_date)::DATE AS month, upper(trim(request_type)) AS request_type,
       count(*) AS total, count(*) FILTER (WHERE status = 'COMPLETED') AS completed,
       count(*) FILTER (WHERE status = 'REJECTED') AS rejected,
       count(*) FILTER (WHERE status = 'COMPLETED' AND completion_date::DATE <= due_date) AS on_time,
       avg(CASE WHEN status = 'COMPLETED' THEN date_diff('day', request_date::DATE, completion_date::DATE) END)
           AS avg_days,
       100.0 * count(*) FILTER (WHERE status = 'COMPLETED' AND completion_date::DATE <= due_date) / count(*)
           AS on_time_pct
FROM privacy_requests GROUP BY ALL
"""

RESOLVE_PRINCIPALS_SQL = """
WITH v AS (SELECT * FROM role_grants WHERE coalesce(is_active, false) AND effective_date <= DATE '2025-01-01'
                                      AND (expiration_date IS NULL OR expiration_date >= DATE '2025-01-01')),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY effective_date DESC,
                                                     grant_id DESC) AS rn FROM v) WHERE rn = 1),
users AS (SELECT DISTINCT user_id FROM role_grants)
SELECT u.user_id, coalesce(b.role, 'GUEST') AS role, b.region, b.state_code, b.branch_id, b.agent_id, b.grant_id
FROM users u LEFT JOIN best b USING (user_id)
"""

MASK_PII_SQL = f"""
WITH {current_cte("policyholders", "customer_id")}
SELECT customer_id,
       left(first_name, 1) || repeat('*', greatest(length(first_name) - 1, 0)) AS first_name,
       left(last_name, 1) || repeat('*', greatest(length(last_name) - 1, 0)) AS last_name,
       CASE WHEN NOT contains(email, '@') THEN repeat('*', length(email))
            ELSE repeat('*', strpos(email, '@') - 1) || substr(email, strpos(email, '@')) END AS email,
       'XXX-XXX-' || right(regexp_replace(phone, '[^0-9]', '', 'g'), 4) AS phone,
       'XXX-XX-' || right(ssn, 4) AS ssn,
       CASE WHEN address_line1 IS NOT NULL THEN '****' END AS address_line1,
       CASE WHEN address_line2 IS NOT NULL THEN '****' END AS address_line2,
       year(date_of_birth)::VARCHAR || '-XX-XX' AS date_of_birth, state_code
FROM cur_policyholders
"""


def secure_view(spark: SparkSession, base: str, entity: str = "claims", user_id: str = "USR0000000008") -> DataFrame:
    """Group-based secure view of one entity for one user (default: claims)."""
    book = Book(spark, base)
    principal = G.principal_row(G.resolve_principals(book.raw("role_grants"), book.as_of), user_id)
    frames = {"customers": book.customers, "policies": book.policies, "claims": book.claims,
              "payments": book.payments, "agents": book.agents}
    return G.secure_view(entity, frames, principal)


def access_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Field x role x access level for the fields and roles seen in the access log."""
    return G.access_matrix(Book(spark, base).raw("access_log"))


def phi_compliance_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Headline counts of health-data access from the access log."""
    book = Book(spark, base)
    return G.phi_compliance_metrics(book.raw("access_log"), book.as_of)

LEGAL_HOLD_SQL = f"""
WITH {current_cte("policies", "policy_id")}, {current_cte("claims", "claim_id")},
m AS ({gold.FRAUD_DETECTION_MART_SQL}),
e AS (SELECT * FROM privacy_requests WHERE upper(trim(request_type)) = 'ERASURE'),
a AS (SELECT customer_id, count(*) AS n FROM cur_policies WHERE policy_status = 'Active' GROUP BY 1),
o AS (SELECT c.customer_id, count(*) AS n, count(*) FILTER (WHERE m.category IN ('High', 'Critical')) AS f
      FROM cur_claims c LEFT JOIN m USING (claim_id)
      WHERE c.claim_status IN ('Reported', 'Under Investigation') GROUP BY 1),
j AS (SELECT e.request_id, e.data_subject_id, coalesce(a.n, 0) AS active_policies, coalesce(o.n, 0) AS open_claims,
             coalesce(o.f, 0) AS fraud_cases
      FROM e LEFT JOIN a ON a.customer_id = e.data_subject_id LEFT JOIN o ON o.customer_id = e.data_subject_id)
SELECT request_id, data_subject_id, active_policies, open_claims, fraud_cases,
       CASE WHEN active_policies + open_claims + fraud_cases > 0 THEN 'REJECTED' ELSE 'APPROVED' END AS decision,
       CASE WHEN active_policies + open_claims + fraud_cases > 0
            THEN 'Legal hold: Active policies (' || active_policies || '), Open claims (' || open_claims
                 || '), Fraud investigations (' || fraud_cases || ')' END AS reason
FROM j
"""

RESTRICT_SUBJECTS_SQL = f"""
WITH {current_cte("policyholders", "customer_id")},
r AS (SELECT data_subject_id AS customer_id, request_id, request_date FROM privacy_requests
      WHERE upper(trim(request_type)) = 'RESTRICTION' AND status <> 'REJECTED'
        AND data_subject_id IN (SELECT customer_id FROM cur_policyholders)),
f AS (SELECT customer_id, arg_min(request_id, (request_date, request_id)) AS request_id, min(request_date) AS d
      FROM r GROUP BY 1)
SELECT customer_id, true AS is_restricted, d::DATE AS restriction_date, request_id,
       'GDPR Article 18 restriction request' AS restriction_reason
FROM f
"""

RECTIFY_SUBJECTS_SQL = f"""
WITH {current_cte("policyholders", "customer_id")},
r AS (SELECT data_subject_id AS customer_id, correction_field AS field, trim(correction_value) AS new_value,
             request_id, request_date
      FROM privacy_requests
      WHERE upper(trim(request_type)) = 'RECTIFICATION' AND status <> 'REJECTED'
        AND correction_field IN ('email', 'phone', 'address_line1', 'last_name', 'city')
        AND data_subject_id IN (SELECT customer_id FROM cur_policyholders)),
l AS (SELECT customer_id, field, arg_max(new_value, (request_date, request_id)) AS new_value,
             max((request_date, request_id))[2] AS request_id FROM r GROUP BY 1, 2),
cur AS (UNPIVOT (SELECT customer_id, email, phone, address_line1, last_name, city FROM cur_policyholders)
        ON email, phone, address_line1, last_name, city INTO NAME field VALUE old_value)
SELECT l.customer_id, l.field, c.old_value, l.new_value, l.request_id,
       c.old_value IS DISTINCT FROM l.new_value AS changed
FROM l LEFT JOIN cur c ON c.customer_id = l.customer_id AND c.field = l.field
"""

SUSPICIOUS_ACTIVITY_SQL = f"""
WITH s AS ({SCORE_ACCESS_LOG_SQL}), a AS (SELECT * FROM access_log JOIN s USING (access_id, user_id))
SELECT 'access' AS kind, access_id AS event_id, access_timestamp AS event_time, user_id, risk_score AS risk,
       concat_ws('.', table_name, column_name) AS detail
FROM a WHERE risk_score >= 70 OR coalesce(is_anomaly, false)
UNION ALL
SELECT 'login', auth_id, auth_timestamp, user_id, risk_assessment_score, failure_reason
FROM login_events WHERE auth_status IN ('FAILED', 'LOCKED')
  AND auth_timestamp >= TIMESTAMPTZ '2024-12-31 00:00:00+00' AND auth_timestamp < TIMESTAMPTZ '2025-01-01 00:00:00+00'
"""

APPLY_RETENTION_SQL = """
SELECT 'access_log' AS table_name, TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 2555 DAY AS cutoff,
       count(*) FILTER (WHERE NOT coalesce(access_timestamp < TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 2555 DAY,
                                           false)) AS kept_rows,
       count(*) FILTER (WHERE access_timestamp < TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 2555 DAY) AS removed_rows
FROM access_log
UNION ALL
SELECT 'login_events', TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 2555 DAY,
       count(*) FILTER (WHERE NOT coalesce(auth_timestamp < TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 2555 DAY,
                                           false)),
       count(*) FILTER (WHERE auth_timestamp < TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 2555 DAY)
FROM login_events
"""

ERASE_SUBJECTS_SQL = f"""
WITH h AS ({silver.CUSTOMER_HISTORY_SQL}), d AS ({LEGAL_HOLD_SQL}),
a AS (SELECT d.data_subject_id AS customer_id, arg_min(d.request_id, (r.request_date, d.request_id)) AS rid
      FROM d JOIN privacy_requests r USING (request_id) WHERE decision = 'APPROVED' GROUP BY 1)
SELECT h.customer_id, h.record_version,
       CASE WHEN a.rid IS NOT NULL THEN 'ANONYMIZED' ELSE h.first_name END AS first_name,
       CASE WHEN a.rid IS NOT NULL THEN 'CUSTOMER' ELSE h.last_name END AS last_name,
       CASE WHEN a.rid IS NOT NULL THEN 'deleted_' || h.customer_id || '@anonymized.local' ELSE h.email END AS email,
       CASE WHEN a.rid IS NOT NULL THEN 'XXX-XXX-XXXX' ELSE h.phone END AS phone,
       CASE WHEN a.rid IS NOT NULL THEN 'DELETED' ELSE h.address_line1 END AS address_line1,
       CASE WHEN a.rid IS NOT NULL THEN 'DELETED' ELSE h.city END AS city,
       CASE WHEN a.rid IS NOT NULL THEN 'XX' ELSE h.state_code END AS state_code,
       a.rid IS NOT NULL AS is_anonymized, a.rid AS request_id
FROM h LEFT JOIN a USING (customer_id)
"""

MASK_BY_ROLE_SQL = f"""
WITH {current_cte("policyholders", "customer_id")}
SELECT customer_id,
       CASE WHEN ssn IS NULL THEN NULL ELSE 'XXX-XX-' || right(ssn, 4) END AS ssn,
       CASE WHEN email IS NULL THEN NULL
            ELSE left(email, 3) || '***' || coalesce(regexp_extract(email, '^[^@]*(@.*)$', 1), '') END AS email,
       CASE WHEN phone IS NULL THEN NULL ELSE 'XXX-XXX-' || right(regexp_replace(phone, '[^0-9]', '', 'g'), 4) END
           AS phone,
       strftime(date_of_birth, '%Y-%m-%d') AS date_of_birth, credit_score::VARCHAR AS credit_score
FROM cur_policyholders
"""

FILTER_ROWS_BY_ROLE_SQL = f"""
WITH {current_cte("policyholders", "customer_id")}, p AS (SELECT * FROM ({RESOLVE_PRINCIPALS_SQL})
                                                           WHERE user_id = 'USR0000000002')
SELECT c.customer_id, p.role
FROM cur_policyholders c, p
WHERE p.role IN ('EXECUTIVE', 'COMPLIANCE_OFFICER', 'AUDITOR', 'ANALYST')
   OR (p.role = 'AGENT' AND c.assigned_agent_id = p.agent_id)
   OR (p.role IN ('UNDERWRITER', 'CLAIMS_ADJUSTER') AND c.assigned_region = p.region)
   OR (p.role = 'CUSTOMER_SERVICE' AND c.branch_id = p.branch_id)
   OR (p.role = 'FRAUD_ANALYST' AND coalesce(c.fraud_flag, false))
"""

PORTABILITY_EXPORT_SQL = f"""
WITH {current_cte("policyholders", "customer_id")}, {current_cte("policies", "policy_id")},
{current_cte("claims", "claim_id")},
p AS (SELECT customer_id, list(struct_pack(policy_id, policy_type, policy_status, annual_premium) ORDER BY policy_id)
                              AS policies FROM cur_policies WHERE customer_id IS NOT NULL GROUP BY 1),
c AS (SELECT customer_id, list(struct_pack(claim_id, claim_status, claimed_amount) ORDER BY claim_id) AS claims
      FROM cur_claims WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT h.customer_id, h.first_name, h.last_name, h.email, coalesce(p.policies, []) AS policies,
       coalesce(c.claims, []) AS claims
FROM cur_policyholders h LEFT JOIN p USING (customer_id) LEFT JOIN c USING (customer_id)
"""

_PII_TABLES = ["policyholders", "policies", "claims", "payments", "agents"]


def _pii_sql(table: str) -> str:
    from actuaria.plans.quality import _column_types
    cols = [c for c, t in _column_types(table) if t == "string"]
    parts = []
    for c in cols:
        v = f"trim({c})"
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
            f"count(DISTINCT {v}) AS distinct_count, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
            f"count({c}) AS nn, count(*) FILTER (WHERE regexp_full_match({v}, '{SSN_PATTERN}')) AS ssn, "
            f"count(*) FILTER (WHERE regexp_full_match({v}, '{LOOSE_EMAIL_PATTERN}')) AS email, "
            f"count(*) FILTER (WHERE regexp_full_match({v}, '{PHONE_PATTERN}')) AS phone, "
            f"count(*) FILTER (WHERE regexp_full_match({v}, '{CARD_PATTERN}')) AS card FROM {table}")
    return " UNION ALL ".join(parts)


DISCOVER_PII_SQL = f"""
WITH s AS ({" UNION ALL ".join(_pii_sql(t) for t in _PII_TABLES)}),
k AS (SELECT *, CASE WHEN ssn > nn / 2 THEN 'SSN' WHEN email > nn / 2 THEN 'EMAIL' WHEN phone > nn / 2 THEN 'PHONE'
                     WHEN card > nn / 2 THEN 'CREDIT_CARD'
                     WHEN lower(column_name) LIKE '%birth%' OR lower(column_name) LIKE '%dob%' THEN 'DATE_OF_BIRTH'
                     WHEN lower(column_name) LIKE '%address%' OR lower(column_name) LIKE '%street%' THEN 'ADDRESS'
                     WHEN lower(column_name) LIKE '%name%' THEN 'NAME' ELSE 'NONE' END AS pii_type FROM s)
SELECT table_name, column_name, pii_type,
       CASE pii_type WHEN 'SSN' THEN 95 WHEN 'EMAIL' THEN 90 WHEN 'PHONE' THEN 90 WHEN 'CREDIT_CARD' THEN 95
            WHEN 'DATE_OF_BIRTH' THEN 85 WHEN 'ADDRESS' THEN 80 WHEN 'NAME' THEN 75 ELSE 0 END AS confidence,
       row_count, distinct_count, null_count
FROM k
"""

PII_INVENTORY_BY_TABLE_SQL = f"""
WITH d AS ({DISCOVER_PII_SQL})
SELECT table_name, list_sort(list(column_name)) AS pii_columns, count(*) AS pii_count,
       count(*) FILTER (WHERE confidence >= 90) AS high_confidence
FROM d WHERE pii_type <> 'NONE' GROUP BY table_name
"""
