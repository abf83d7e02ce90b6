"""Row rules and masks by role, against rows looked at one by one."""

import pytest

from actuaria.operators import governance as G
from actuaria.plans import row_access
from actuaria.plans.book import Book


def _rows(frame, *columns):
    return [r.asDict() for r in frame.select(*columns).collect()]


@pytest.fixture(scope="module")
def visible(spark, small_base):
    """For a principal, the ids of the policies and claims that its role opens."""
    book = Book(spark, small_base)
    owners = {r["customer_id"]: r for r in _rows(book.customers, "customer_id", "assigned_region", "assigned_agent_id", "fraud_flag")}
    policies = _rows(book.policies, "policy_id", "customer_id", "writing_agent_id", "servicing_agent_id")
    claims = _rows(book.claims, "claim_id", "policy_id", "customer_id", "assigned_adjuster_id", "fraud_score", "siu_referral")
    owner = lambda row: owners.get(row["customer_id"], {})
    same = lambda a, b: a is not None and a == b

    def find(role, region, agent, user):
        here = lambda row: same(owner(row).get("assigned_region"), region)
        if role in ("EXECUTIVE", "COMPLIANCE_OFFICER", "AUDITOR"):
            rules = lambda p: True, lambda c: True
        elif role == "AGENT":
            rules = (lambda p: same(p["writing_agent_id"], agent) or same(p["servicing_agent_id"], agent),
                     lambda c: same(owner(c).get("assigned_agent_id"), agent))
        elif role == "UNDERWRITER":
            rules = here, here
        elif role == "CLAIMS_ADJUSTER":
            claimed = {c["policy_id"] for c in claims if here(c)}
            rules = lambda p: p["policy_id"] in claimed, lambda c: here(c) or same(c["assigned_adjuster_id"], user)
        elif role == "FRAUD_ANALYST":
            rules = lambda p: owner(p).get("fraud_flag") is True, lambda c: (c["fraud_score"] or 0) >= 60 or c["siu_referral"] is True
        else:
            rules = lambda p: False, lambda c: False
        return {p["policy_id"] for p in policies if rules[0](p)}, {c["claim_id"] for c in claims if rules[1](c)}

    return find


def test_review_counts_what_each_user_sees(spark, small_base, visible):
    book = Book(spark, small_base)
    users = {r.user_id: r for r in G.resolve_principals(book.raw("role_grants"), book.as_of).collect()}
    review = row_access.user_access_review(spark, small_base).collect()
    assert len(review) == len(users)
    for row in review[:60]:
        user = users[row.user_id]
        policies, claims = visible(user.role, user.region, user.agent_id, user.user_id)
        assert (row.visible_policies, row.visible_claims) == (len(policies), len(claims)), row


def test_extracts_hold_the_visible_rows_and_mask_them(spark, small_base, visible):
    policies = row_access.policy_role_extract(spark, small_base).collect()
    claims = row_access.claim_role_extract(spark, small_base).collect()
    for role, region in (("AUDITOR", None), ("FRAUD_ANALYST", None), ("UNDERWRITER", "West")):
        assert sorted(r.policy_id for r in policies if r.role == role) == sorted(visible(role, region, None, None)[0])
    for role, region in (("FRAUD_ANALYST", None), ("CLAIMS_ADJUSTER", "West"), ("UNDERWRITER", "West")):
        assert sorted(r.claim_id for r in claims if r.role == role) == sorted(visible(role, region, None, None)[1])
    for row in policies:
        if row.role == "FRAUD_ANALYST":
            assert set(row.policy_number or "*") == {"*"} and row.annual_premium in (None, "***")
        elif row.role == "AUDITOR" and row.policy_number:
            assert set(row.policy_number[:-4]) <= {"*"} and row.policy_number[-4:] != "****"
    for row in claims:
        if row.role == "UNDERWRITER":
            assert row.fraud_score in (None, "REDACTED") and row.claim_description in (None, "RESTRICTED", "MEDICAL_INFO_REDACTED")
        elif row.role == "CLAIMS_ADJUSTER" and row.fraud_score:
            assert row.fraud_score == "Low Risk" or float(row.fraud_score) >= 60


def test_analysts_see_closed_claims_in_rounded_amounts(spark, small_base):
    rows = row_access.secure_view_claims(spark, small_base).collect()
    assert rows and all(r.claim_status == "Closed" and r.fraud_score is None and (r.claimed_amount or 0) % 1000 == 0 for r in rows)
    assert row_access.secure_view_claims(spark, small_base, "GUEST").count() == 0


def test_health_text_is_critical(spark, small_base):
    levels = {r.sensitivity: r for r in row_access.pii_by_sensitivity(spark, small_base).collect()}
    assert levels["CRITICAL"].special_category == ["claims.claim_description"] and levels["HIGH"].special_category == []
