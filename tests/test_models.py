"""Model quality floors on held-out rows, and agreement of derived columns."""

from pyspark.sql import functions as F

from actuaria.operators import models as ML
from actuaria.plans.book import Book
from actuaria.plans.risk import churn_feature_frame, fraud_feature_frame


def test_churn_forest_holdout_auc(spark, mid_base):
    feats = churn_feature_frame(Book(spark, mid_base))
    model = ML.train_churn(feats)
    held = ML.positive_probability(model, feats.filter(ML.holdout_flag("customer_id")))
    auc = ML.exact_auc(held.withColumn("s", F.round(F.col("_p1"), 6)), "s", "label").first().roc_auc
    assert auc >= 0.62
    scored = ML.score_churn(model, feats)
    bad = scored.filter(~F.col("churn_probability").between(0, 100)
                        | ((F.col("churn_probability") >= 70) != (F.col("risk_level") == "High Risk"))
                        | ((F.col("risk_level") == "Monitor")))
    assert bad.count() == 0
    assert scored.filter(F.col("customer_status") != "Active").count() == 0


def test_fraud_forest_holdout_auc_and_levels(spark, mid_base):
    feats = fraud_feature_frame(Book(spark, mid_base))
    model = ML.train_fraud(feats)
    assert model is not None
    held = ML.positive_probability(model, feats.filter(ML.holdout_flag("claim_id")))
    auc = ML.exact_auc(held.withColumn("s", F.round(F.col("_p1"), 6)), "s", "label").first().roc_auc
    assert auc >= 0.80
    scored = ML.score_fraud(model, feats)
    lvl = F.col("combined_score")
    bad = scored.filter(((lvl >= 70) != (F.col("level") == "Critical")) | ((lvl >= 70) != (F.col("priority") == 1)))
    assert bad.count() == 0


def test_fallback_used_when_labels_have_one_class(spark, mid_base):
    feats = fraud_feature_frame(Book(spark, mid_base)).withColumn("label", F.lit(0))
    assert ML.train_fraud(feats) is None
    scored = ML.score_fraud(None, feats)
    assert scored.filter(F.col("model_score") != F.col("fallback_score")).count() == 0
