"""Churn and fraud feature rows, random-forest models, rule fallback, evaluation.

Training and scoring run on Spark ML (distributed tree induction).  The exact
ROC area used for evaluation counts positives and negatives per distinct
score, so its ordered pass runs over the distinct scores only (bounded by the
score's rounding), never over all rows on one task.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from actuaria.functions import rules as R
from actuaria.functions.dates import DEFAULT_AS_OF, as_of_date, days_between, whole_months

CHURN_FEATURES = ["age", "tenure_months", "credit_score_num", "total_policies", "active_policies",
                  "distinct_policy_types", "total_premium", "total_claims", "open_claims", "total_paid",
                  "paid_ratio", "policies_per_claim", "inactive_ratio", "avg_fraud"]

FRAUD_FEATURES = ["claim_to_premium", "claim_to_coverage", "excessive", "late", "other_state", "large",
                  "quick_open", "frequent", "customer_claims", "customer_claimed_sum", "customer_claimed_avg",
                  "adjuster_claims", "adjuster_claimed_avg"]


def churn_features(customers: DataFrame, policies: DataFrame, claims: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    asof = as_of_date(as_of)
    pol = (policies.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("total_policies"),
                F.count_if(F.col("policy_status") == "Active").alias("active_policies"),
                F.count_distinct(F.lower(F.trim(F.col("policy_type")))).alias("distinct_policy_types"),
                F.sum(F.col("annual_premium").cast("double")).alias("total_premium")))
    clm = (claims.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("total_claims"),
                F.count_if(F.col("claim_status") != "Closed").alias("open_claims"),
                F.sum(F.col("paid_amount").cast("double")).alias("total_paid"),
                F.avg(F.col("fraud_score").cast("double") / 100).alias("avg_fraud")))
    df = customers.join(pol, "customer_id", "left").join(clm, "customer_id", "left")
    for c in ["total_policies", "active_policies", "distinct_policy_types", "total_claims", "open_claims"]:
        df = df.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("bigint"))
    for c in ["total_premium", "total_paid", "avg_fraud"]:
        df = df.withColumn(c, F.coalesce(F.col(c), F.lit(0.0)).cast("double"))
    credit = F.col("credit_score")
    return df.select(
        "customer_id",
        F.floor(whole_months(F.col("date_of_birth"), asof) / 12).cast("int").alias("age"),
        whole_months(F.col("customer_since_date"), asof).alias("tenure_months"),
        R.ladder_ge(credit, [(750, 4), (700, 3), (650, 2)], 1).cast("int").alias("credit_score_num"),
        "total_policies", "active_policies", "distinct_policy_types", "total_premium", "total_claims",
        "open_claims", "total_paid",
        R.nonzero_div(F.col("total_paid"), F.col("total_premium"), 0.0).cast("double").alias("paid_ratio"),
        F.when(F.col("total_claims") > 0, F.col("total_policies") / F.col("total_claims"))
        .otherwise(999.0).cast("double").alias("policies_per_claim"),
        F.when(F.col("total_policies") > 0, (F.col("total_policies") - F.col("active_policies"))
               / F.col("total_policies")).otherwise(0.0).cast("double").alias("inactive_ratio"),
        "avg_fraud",
        F.when(F.col("customer_status").isin("Cancelled", "Inactive"), 1).otherwise(0).alias("label"),
        "customer_status")


def holdout_flag(key: str, train_share: float = 0.8) -> F.Column:
    """Stable train / hold-out split by a hash of the key (True = hold-out)."""
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(1000))
    return bucket >= int(train_share * 1000)


def forest(features: list[str], seed: int = 42, trees: int = 100, depth: int = 10) -> Pipeline:
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
    rf = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=trees, maxDepth=depth,
                                seed=seed)
    return Pipeline(stages=[assembler, rf])


def fill_missing(df: DataFrame, features: list[str], value: float = -1.0) -> DataFrame:
    """Trees need numbers: a missing feature becomes a sentinel outside its range."""
    return df.fillna(value, subset=features)


def positive_probability(model: PipelineModel, df: DataFrame) -> DataFrame:
    features = model.stages[0].getInputCols()
    return (model.transform(fill_missing(df, features))
            .withColumn("_p1", vector_to_array(F.col("probability"))[1])
            .drop("features", "rawPrediction", "probability", "prediction"))


def train_churn(features: DataFrame, trees: int = 100, depth: int = 10, seed: int = 42) -> PipelineModel:
    train = features.filter(F.col("customer_status").isin("Active", "Cancelled") & ~holdout_flag("customer_id"))
    train = fill_missing(train.withColumn("label", F.col("label").cast("double")), CHURN_FEATURES)
    return forest(CHURN_FEATURES, seed, trees, depth).fit(train)


def score_churn(model: PipelineModel, features: DataFrame) -> DataFrame:
    active = features.filter(F.col("customer_status") == "Active")
    scored = positive_probability(model, active).withColumn("churn_probability", F.round(100 * F.col("_p1"), 2))
    p = F.col("churn_probability")
    return (scored.withColumn("risk_level", R.ladder_ge(p, [(70, "High Risk"), (40, "Medium Risk")], "Low Risk"))
            .withColumn("action", R.ladder_ge(p, [(70, "Immediate Retention Campaign"),
                                                  (40, "Proactive Engagement")], "Monitor")))


def _flag(cond: F.Column) -> F.Column:
    return R.is_true(cond).cast("int")


def fraud_features(claims: DataFrame, policies: DataFrame) -> DataFrame:
    pol = policies.select("policy_id", F.col("annual_premium").alias("_prem"), F.col("coverage_amount").alias("_cov"),
                          F.col("state_code").alias("_pstate"), F.col("effective_date").alias("_eff"))
    cust = (claims.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("customer_claims"),
                 F.sum(F.col("claimed_amount").cast("double")).alias("customer_claimed_sum"),
                 F.avg(F.col("claimed_amount").cast("double")).alias("customer_claimed_avg")))
    adj = (claims.filter(F.col("assigned_adjuster_id").isNotNull()).groupBy("assigned_adjuster_id")
           .agg(F.count(F.lit(1)).alias("adjuster_claims"),
                F.avg(F.col("claimed_amount").cast("double")).alias("adjuster_claimed_avg")))
    df = (claims.join(pol, "policy_id", "left").join(cust, "customer_id", "left")
          .join(adj, "assigned_adjuster_id", "left"))
    claimed = F.col("claimed_amount").cast("double")
    c2p = R.nonzero_div(claimed, F.col("_prem").cast("double"), 0.0)
    c2c = R.nonzero_div(claimed, F.col("_cov").cast("double"), 0.0)
    return df.select(
        "claim_id", F.coalesce(c2p, F.lit(0.0)).alias("claim_to_premium"),
        F.coalesce(c2c, F.lit(0.0)).alias("claim_to_coverage"),
        _flag(c2c > 0.8).alias("excessive"),
        _flag(days_between(F.col("loss_date"), F.col("report_date")) > 7).alias("late"),
        _flag(F.col("loss_location_state") != F.col("_pstate")).alias("other_state"),
        _flag(F.col("claimed_amount") > 50000).alias("large"),
        _flag(days_between(F.col("_eff"), F.col("report_date")) < 5).alias("quick_open"),
        _flag(F.col("customer_claims") > 3).alias("frequent"),
        F.coalesce("customer_claims", F.lit(0)).cast("bigint").alias("customer_claims"),
        F.coalesce("customer_claimed_sum", F.lit(0.0)).alias("customer_claimed_sum"),
        F.coalesce("customer_claimed_avg", F.lit(0.0)).alias("customer_claimed_avg"),
        F.coalesce("adjuster_claims", F.lit(0)).cast("bigint").alias("adjuster_claims"),
        F.coalesce("adjuster_claimed_avg", F.lit(0.0)).alias("adjuster_claimed_avg"),
        F.when(R.is_true(F.col("fraud_score") > 70) | R.is_true(F.col("siu_referral")), 1).otherwise(0).alias("label"),
        "claim_status", "claimed_amount", "fraud_score")


def fraud_fallback_score(features: DataFrame) -> DataFrame:
    """0.4 x fraud score + flag points, clipped to 0-100 (used when labels have one class)."""
    raw = (F.lit(0.4).cast("decimal(2,1)") * F.coalesce(F.col("fraud_score"), F.lit(0))
           + 25 * F.col("excessive") + 20 * F.col("late") + 15 * F.col("other_state") + 20 * F.col("frequent"))
    return features.withColumn("fallback_score", R.clamp(raw, 0, 100).cast("double"))


def train_fraud(features: DataFrame, trees: int = 100, depth: int = 10, seed: int = 42) -> PipelineModel | None:
    """Forest on the training split; None when the training labels have a single class."""
    train = features.filter(~holdout_flag("claim_id")).withColumn("label", F.col("label").cast("double"))
    classes = train.agg(F.count_distinct("label").alias("n")).first()["n"]
    if classes < 2:
        return None
    return forest(FRAUD_FEATURES, seed, trees, depth).fit(fill_missing(train, FRAUD_FEATURES))


FRAUD_LEVELS = [(70, "Critical", 1, "Immediate SIU Investigation"), (50, "High", 2, "Detailed Review Required"),
                (30, "Medium", 3, "Additional Documentation")]


def score_fraud(model: PipelineModel | None, features: DataFrame) -> DataFrame:
    open_claims = features.filter(~F.col("claim_status").isin("Closed", "Denied") | F.col("claim_status").isNull())
    if model is None:
        scored = fraud_fallback_score(open_claims).withColumn("model_score", F.col("fallback_score"))
    else:
        scored = positive_probability(model, open_claims).withColumn("model_score", 100 * F.col("_p1"))
    fs = F.col("fraud_score").cast("double")
    combined = F.when(fs.isNull(), F.col("model_score")).otherwise((F.col("model_score") + fs) / 2)
    c = F.col("combined_score")
    return (scored.withColumn("combined_score", combined)
            .withColumn("level", R.ladder_ge(c, [(t, n) for t, n, _, _ in FRAUD_LEVELS], "Low"))
            .withColumn("priority", R.ladder_ge(c, [(t, p) for t, _, p, _ in FRAUD_LEVELS], 4).cast("int"))
            .withColumn("action", R.ladder_ge(c, [(t, a) for t, _, _, a in FRAUD_LEVELS], "Standard Processing"))
            .withColumn("estimated_fraud", F.col("claimed_amount").cast("double") * c / 100))


def exact_auc(scored: DataFrame, score: str, label: str) -> DataFrame:
    """ROC area (Mann-Whitney, ties count one half) as a one-row frame.

    Counts positives and negatives per distinct score, then one ordered
    running sum of negatives over the distinct scores.  NULL when a class is
    empty.
    """
    per = (scored.groupBy(score)
           .agg(F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) != 1).alias("_neg")))
    w = Window.orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    ranked = per.withColumn("_neg_below", F.coalesce(F.sum("_neg").over(w), F.lit(0)))
    agg = ranked.agg(F.sum(F.col("_pos") * (F.col("_neg_below") + 0.5 * F.col("_neg"))).alias("_u"),
                     F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"))
    return agg.select(F.when((F.col("_P") > 0) & (F.col("_N") > 0),
                             F.col("_u") / (F.col("_P") * F.col("_N"))).alias("roc_auc"))


def confusion(scored: DataFrame, prediction: F.Column, label: str) -> DataFrame:
    """tp, fp, tn, fn and accuracy, precision, recall, F1 in one pass (0 on empty denominators)."""
    y = F.col(label) == 1
    agg = scored.agg(F.count_if(prediction & y).alias("tp"), F.count_if(prediction & ~y).alias("fp"),
                     F.count_if(~prediction & ~y).alias("tn"), F.count_if(~prediction & y).alias("fn"))
    tp, fp, tn, fn = (F.col(c) for c in ["tp", "fp", "tn", "fn"])
    p = R.safe_div(tp, tp + fp, 0.0)
    r = R.safe_div(tp, tp + fn, 0.0)
    return (agg.withColumn("accuracy", R.safe_div(tp + tn, tp + fp + tn + fn, 0.0).cast("double"))
            .withColumn("precision", p.cast("double")).withColumn("recall", r.cast("double"))
            .withColumn("f1", R.safe_div(2 * F.col("precision") * F.col("recall"),
                                         F.col("precision") + F.col("recall"), 0.0).cast("double")))


def evaluate_classifier(scored: DataFrame, score: str, label: str, threshold: float,
                        auc_digits: int = 4) -> DataFrame:
    """One-row evaluation: exact ROC area on the score rounded to ``auc_digits`` and confusion counts."""
    rounded = scored.withColumn("_s", F.round(F.col(score).cast("double"), auc_digits))
    auc = exact_auc(rounded, "_s", label)
    conf = confusion(scored, R.is_true(F.col(score) >= threshold), label)
    return _one_row_join(auc, conf)


def precision_recall_area(scored: DataFrame, score: str, label: str) -> DataFrame:
    """Mean precision at the scores of the positives, as a one-row frame; NULL when a class is empty."""
    per = scored.groupBy(score).agg(F.count_if(F.col(label) == 1).alias("_pos"), F.count(F.lit(1)).alias("_rows"))
    w = Window.orderBy(F.col(score).desc())
    reached = per.withColumn("_precision", F.sum("_pos").over(w) / F.sum("_rows").over(w))
    agg = reached.agg(F.sum(F.col("_pos") * F.col("_precision")).alias("_sum"), F.sum("_pos").alias("_P"),
                      F.sum("_rows").alias("_R"))
    return agg.select(F.when((F.col("_P") > 0) & (F.col("_P") < F.col("_R")), F.col("_sum") / F.col("_P")).alias("pr_auc"))


def holdout_report(scored: DataFrame, score: str, label: str, above: float) -> DataFrame:
    """One row on held-out scores: size, positives, both areas, and the confusion counts with their rates.

    Rows scored higher than ``above`` count as predicted positives.  The areas use scores
    rounded to four digits, which bounds the number of distinct values.
    """
    rounded = scored.withColumn("_s", F.round(F.col(score).cast("double"), 4))
    areas = _one_row_join(exact_auc(rounded, "_s", label), precision_recall_area(rounded, "_s", label))
    report = _one_row_join(areas, confusion(scored, R.is_true(F.col(score) > above), label))
    positives = F.col("tp") + F.col("fn")
    return report.select((positives + F.col("fp") + F.col("tn")).alias("holdout_rows"), positives.alias("positives"), "*")


def _one_row_join(a: DataFrame, b: DataFrame) -> DataFrame:
    """Side-by-side join of two one-row frames on a constant key."""
    return a.withColumn("_k", F.lit(1)).join(b.withColumn("_k", F.lit(1)), "_k").drop("_k")
