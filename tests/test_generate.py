"""Generated books are deterministic, keyed densely, and carry the planted patterns."""

from pyspark.sql import functions as F

from actuaria.sources.generate import generate_claims, generate_customers, generate_policies


def test_generators_are_deterministic_and_consistent(spark):
    c1 = generate_customers(spark, 2000, seed=7)
    c2 = generate_customers(spark, 2000, seed=7).repartition(5)
    assert c1.exceptAll(c2).count() == 0
    assert c1.select("customer_id").distinct().count() == 2000
    assert c1.filter(~F.col("credit_score").between(300, 850)).count() == 0
    plat = c1.filter(F.col("customer_segment") == "Platinum")
    assert plat.filter((F.col("annual_income") <= 100000) | (F.col("credit_score") <= 750)).count() == 0
    active = c1.filter(F.col("customer_status") == "Active").count() / 2000
    assert 0.88 < active < 0.96
    pol = generate_policies(c1, 5000, seed=7)
    assert pol.join(c1, "customer_id", "left_anti").count() == 0
    auto = pol.filter(F.col("policy_type") == "Auto").count() / 5000
    assert 0.36 < auto < 0.44
    clm = generate_claims(pol, seed=7)
    assert clm.join(pol.filter(F.col("policy_status") == "Pending"), "policy_id", "left_semi").count() == 0
    lag = F.datediff(F.to_date("report_date"), F.to_date("loss_date"))
    planted = clm.filter("planted_fraud")
    assert planted.filter((lag < 10) | (F.col("fraud_score") < 65)).count() == 0
    assert clm.filter(~F.col("planted_fraud") & ((lag > 5) | (F.col("fraud_score") > 50))).count() == 0
