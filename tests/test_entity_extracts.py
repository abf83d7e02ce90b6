"""Which entities each viewer sees, on small rows with missing ids."""

from actuaria.operators import row_access as RA
from actuaria.operators.row_access import Principal


def test_missing_agent_ids_open_nothing(spark):
    customers = spark.createDataFrame([("c1", "a1", 50, 700), ("c2", None, None, None)], "customer_id string, assigned_agent_id string, annual_income int, credit_score int")
    policies = spark.createDataFrame([("p1", None, "a1", 150, 0.1), ("p2", "a2", None, 250, None)],
                                     "policy_id string, writing_agent_id string, servicing_agent_id string, annual_premium int, commission_rate double")
    payments = spark.createDataFrame([("m1", 10)], "payment_id string, payment_amount int")
    agents = spark.createDataFrame([("a1", None, 5, 0.2), ("a2", "a1", 6, 0.3), ("a3", "a2", 7, 0.4)],
                                   "agent_id string, reports_to_agent_id string, ytd_premium_volume int, commission_rate double")

    def seen(viewer):
        return {r["record_id"]: (r["amount"], r["restricted"]) for r in RA.entity_extracts(customers, policies, payments, agents, [viewer]).collect()}

    assert seen(Principal("AGENT")) == {}
    own = seen(Principal("AGENT", agent_id="a1"))
    assert set(own) == {"c1", "p1", "a1", "a2"} and own["a1"][1] is not None and own["a2"][1] is None and own["c1"][1] is None
    assert set(seen(Principal("CLAIMS_MANAGER"))) == {"c1", "c2", "m1"}
    rounded = seen(Principal("DATA_SCIENTIST"))
    assert set(rounded) == {"c1", "c2", "p1", "p2"} and rounded["p1"][0] == 200 and rounded["p2"][0] == 300
