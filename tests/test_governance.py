"""Role rules and masks on made-up customers, claims and grants."""

import datetime as dt
from decimal import Decimal

import pytest

from actuaria.operators import governance as G

# Made-up people for the test (identifiers, SSNs, emails and phones are not real).
CUSTOMERS = [
    # customer_id, ssn, email, phone, dob, credit, region, agent, branch, fraud_flag, first, last, state, income
    ("C1", "123-45-6789", "jane.doe@example.com", "(555) 123-4567", dt.date(1980, 5, 17), 760, "West", "A1", "B1",
     False, "Jane", "Doe", "CA", Decimal("90000.00")),
    ("C2", "987654321", "bob@ex.org", "555.987.6543", dt.date(1990, 1, 2), 600, "East", "A2", "B2", True, "Bob",
     "Li", "NY", Decimal("40000.00")),
    ("C3", None, None, None, None, None, None, None, None, None, "Ann", "Ng", None, None),
]
CUSTOMER_SCHEMA = ("customer_id string, ssn string, email string, phone string, date_of_birth date, credit_score int, "
                   "assigned_region string, assigned_agent_id string, branch_id string, fraud_flag boolean, "
                   "first_name string, last_name string, state_code string, annual_income decimal(15,2)")


@pytest.fixture(scope="module")
def customers(spark):
    return spark.createDataFrame(CUSTOMERS, CUSTOMER_SCHEMA)


def principals(spark, role, region=None, branch=None, agent=None):
    return spark.createDataFrame([("U1", role, region, None, branch, agent, 1)],
                                 "user_id string, role string, region string, state_code string, branch_id string, "
                                 "agent_id string, grant_id long")


@pytest.mark.parametrize("role,scope,expected", [
    ("EXECUTIVE", {}, {"C1", "C2", "C3"}), ("ANALYST", {}, {"C1", "C2", "C3"}),
    ("AGENT", {"agent": "A1"}, {"C1"}), ("UNDERWRITER", {"region": "East"}, {"C2"}),
    ("CLAIMS_ADJUSTER", {"region": "West"}, {"C1"}), ("CUSTOMER_SERVICE", {"branch": "B2"}, {"C2"}),
    ("FRAUD_ANALYST", {}, {"C2"}), ("MEDICAL_REVIEWER", {}, set()), ("GUEST", {}, set()),
    ("AGENT", {}, set()),
])
def test_row_rules_by_role(spark, customers, role, scope, expected):
    got = {r.customer_id for r in G.filter_rows_by_role(customers, principals(spark, role, **scope), "U1").collect()}
    assert got == expected


def test_masks_by_role(spark, customers):
    uw = {r.customer_id: r for r in G.mask_by_role(customers, "UNDERWRITER").collect()}
    assert uw["C1"].ssn == "XXX-XX-6789" and uw["C1"].email == "jan***@example.com"
    assert uw["C1"].phone == "XXX-XXX-4567" and uw["C1"].date_of_birth == "1980-05-17"
    assert uw["C3"].ssn is None and uw["C3"].credit_score is None
    ag = {r.customer_id: r for r in G.mask_by_role(customers, "AGENT").collect()}
    assert ag["C1"].credit_score == "Excellent" and ag["C2"].credit_score == "Fair" and ag["C1"].date_of_birth == "1980"
    other = {r.customer_id: r for r in G.mask_by_role(customers, "ANALYST").collect()}
    assert other["C1"].ssn == "XXX-XX-XXXX" and other["C1"].email == "***@example.com"
    assert other["C1"].credit_score == "REDACTED"


def test_fixed_pii_masks(spark, customers):
    customers = customers.withColumn("address_line1", customers.state_code).withColumn("address_line2",
                                                                                       customers.branch_id)
    r = {x.customer_id: x for x in G.mask_pii(customers).collect()}
    assert (r["C1"].first_name, r["C1"].email, r["C1"].ssn) == ("J***", "********@example.com", "XXX-XX-6789")
    assert r["C2"].ssn == "XXX-XX-4321" and r["C1"].date_of_birth == "1980-XX-XX"
    assert r["C3"].email is None and r["C3"].address_line1 is None


def test_secure_claims_view_rounds_amounts_and_filters(spark, customers):
    claims = spark.createDataFrame(
        [("K1", "P1", "C1", "Auto", "Closed", Decimal("12345.67"), Decimal("100.00"), Decimal("80.00"), "text"),
         ("K2", "P2", "C2", "Auto", "Reported", Decimal("555.55"), None, Decimal("20.00"), "text")],
        "claim_id string, policy_id string, customer_id string, claim_type string, claim_status string, "
        "claimed_amount decimal(15,2), paid_amount decimal(15,2), fraud_score decimal(5,2), claim_description string")
    frames = {"customers": customers, "claims": claims}
    analyst = G.principal_row(principals(spark, "ANALYST"), "U1")
    rows = G.secure_view("claims", frames, analyst).collect()
    assert [(r.claim_id, float(r.claimed_amount), r.claim_description) for r in rows] == [("K1", 12000.0, "REDACTED")]
    fraud = G.principal_row(principals(spark, "FRAUD_ANALYST"), "U1")
    assert [r.claim_id for r in G.secure_view("claims", frames, fraud).collect()] == ["K1"]
    unknown = G.principal_row(principals(spark, "ANALYST"), "U9")
    assert G.secure_view("claims", frames, unknown).count() == 0


def test_principal_uses_newest_valid_grant(spark):
    # made-up grants for the test
    grants = spark.createDataFrame([
        (1, "U1", "AGENT", "West", None, None, "A1", dt.date(2020, 1, 1), None, True),
        (2, "U1", "UNDERWRITER", "East", None, None, None, dt.date(2023, 1, 1), None, True),
        (3, "U1", "EXECUTIVE", None, None, None, None, dt.date(2024, 1, 1), dt.date(2024, 6, 1), True),
        (4, "U2", "AUDITOR", None, None, None, None, dt.date(2024, 1, 1), None, False)],
        "grant_id long, user_id string, role string, region string, state_code string, branch_id string, "
        "agent_id string, effective_date date, expiration_date date, is_active boolean")
    got = {r.user_id: (r.role, r.grant_id) for r in G.resolve_principals(grants).collect()}
    assert got == {"U1": ("UNDERWRITER", 2), "U2": ("GUEST", None)}


def test_adjuster_sees_policies_with_a_claim_in_region(spark, customers):
    policies = spark.createDataFrame(
        [("P1", "C2", "Auto", "Active", Decimal("100.00"), Decimal("1000.00"), None, None),
         ("P2", "C2", "Home", "Active", Decimal("100.00"), Decimal("1000.00"), None, None),
         ("P3", "C1", "Auto", "Active", Decimal("100.00"), Decimal("1000.00"), None, None)],
        "policy_id string, customer_id string, policy_type string, policy_status string, "
        "annual_premium decimal(12,2), coverage_amount decimal(15,2), writing_agent_id string, "
        "servicing_agent_id string")
    # the claim on P1 is filed by a West customer, although the policy holder lives in the East
    claims = spark.createDataFrame([("K1", "P1", "C1")], "claim_id string, policy_id string, customer_id string")
    frames = {"customers": customers, "policies": policies, "claims": claims}
    west_adjuster = G.principal_row(principals(spark, "CLAIMS_ADJUSTER", region="West"), "U1")
    assert [r.policy_id for r in G.secure_view("policies", frames, west_adjuster).collect()] == ["P1"]
    east_uw = G.principal_row(principals(spark, "UNDERWRITER", region="East"), "U1")
    assert sorted(r.policy_id for r in G.secure_view("policies", frames, east_uw).collect()) == ["P1", "P2"]
