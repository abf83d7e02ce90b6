"""Jobs that show policies and claims as roles may see them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from actuaria.operators import governance as G
from actuaria.operators import row_access as RA
from actuaria.operators.row_access import Principal
from actuaria.plans.book import Book
from actuaria.plans.governance import discover_pii
from actuaria.plans.reference_sql import current_cte

VIEWERS = (*map(Principal, ("EXECUTIVE", "CLAIMS_MANAGER", "FINANCE", "UNDERWRITER", "DATA_SCIENTIST")),
           Principal("AGENT", agent_id="AGT0000000001"))


def user_access_review(spark: SparkSession, base: str) -> DataFrame:
    """For every user, how many policies and claims their role opens."""
    book = Book(spark, base)
    return RA.count_visible(G.resolve_principals(book.raw("role_grants"), book.as_of),
                            RA.policy_scopes(book.policies, book.claims, book.customers), RA.claim_scopes(book.claims, book.customers))


def policy_role_extract(spark: SparkSession, base: str, principals: Sequence[Principal] = (
        Principal("AUDITOR"), Principal("FRAUD_ANALYST"), Principal("UNDERWRITER", region="West"))) -> DataFrame:
    """Policies as chosen roles may see them."""
    book = Book(spark, base)
    return RA.policy_extract(RA.policy_scopes(book.policies, book.claims, book.customers), principals)


def claim_role_extract(spark: SparkSession, base: str, principals: Sequence[Principal] = (
        Principal("FRAUD_ANALYST"), Principal("CLAIMS_ADJUSTER", region="West"), Principal("UNDERWRITER", region="West"))) -> DataFrame:
    """Claims as chosen roles may see them."""
    book = Book(spark, base)
    return RA.claim_extract(RA.claim_scopes(book.claims, book.customers), principals)


def secure_view_claims(spark: SparkSession, base: str, group: str = "ANALYST", agent_id: str | None = None) -> DataFrame:
    """The claims view of one group."""
    return RA.claims_for_group(Book(spark, base).claims, group, agent_id)


def secure_view_extracts(spark: SparkSession, base: str, viewers: Sequence[Principal] = VIEWERS) -> DataFrame:
    """Customers, policies, payments and agents as each viewer group may see them."""
    book = Book(spark, base)
    return RA.entity_extracts(book.customers, book.policies, book.payments, book.agents, viewers)


def pii_by_sensitivity(spark: SparkSession, base: str) -> DataFrame:
    """Columns with personal data per sensitivity level."""
    return RA.pii_by_sensitivity(discover_pii(spark, base))


# DuckDB restatement of the extracts for the default viewers (tests compare it with the Spark job).
SECURE_VIEW_EXTRACTS_SQL = f"""
WITH {current_cte("policyholders", "customer_id")}, {current_cte("policies", "policy_id")},
{current_cte("payments", "payment_id")}, {current_cte("agents", "agent_id")},
v AS (SELECT unnest(['EXECUTIVE', 'CLAIMS_MANAGER', 'FINANCE', 'UNDERWRITER', 'DATA_SCIENTIST', 'AGENT']) AS viewer, 'AGT0000000001' AS me)
SELECT viewer, 'customers' AS entity, customer_id AS record_id, annual_income::DECIMAL(15,2) AS amount,
       CASE WHEN viewer IN ('EXECUTIVE', 'UNDERWRITER', 'CLAIMS_MANAGER') THEN credit_score END::DECIMAL(15,4) AS restricted
FROM cur_policyholders, v WHERE viewer <> 'AGENT' OR assigned_agent_id = me
UNION ALL
SELECT viewer, 'policies', policy_id,
       CASE WHEN viewer = 'DATA_SCIENTIST' THEN round(annual_premium / 100.0) * 100 ELSE annual_premium END::DECIMAL(15,2),
       CASE WHEN viewer IN ('EXECUTIVE', 'FINANCE', 'AGENT') THEN commission_rate END::DECIMAL(15,4)
FROM cur_policies, v WHERE viewer NOT IN ('CLAIMS_MANAGER', 'AGENT') OR (viewer = 'AGENT' AND (writing_agent_id = me OR servicing_agent_id = me))
UNION ALL
SELECT viewer, 'payments', payment_id, payment_amount::DECIMAL(15,2), NULL
FROM cur_payments, v WHERE viewer IN ('EXECUTIVE', 'FINANCE', 'CLAIMS_MANAGER')
UNION ALL
SELECT viewer, 'agents', agent_id, ytd_premium_volume::DECIMAL(15,2),
       CASE WHEN viewer <> 'AGENT' OR agent_id = me THEN commission_rate END::DECIMAL(15,4)
FROM cur_agents, v WHERE viewer IN ('EXECUTIVE', 'FINANCE') OR (viewer = 'AGENT' AND (agent_id = me OR reports_to_agent_id = me))
"""
