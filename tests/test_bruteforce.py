"""Distributed formulations checked against brute-force versions on small data."""

import itertools
import random

import pandas as pd
from pyspark.sql import functions as F

from actuaria.operators import models, telematics, warehouse


def test_agent_hierarchy_levels_paths_and_cycles(spark):
    # made-up hierarchy: a root chain, a self-manager, a two-agent cycle with a report under it,
    # and a manager id that names nobody
    rows = [("A", None), ("B", "A"), ("C", "B"), ("D", "C"), ("S", "S"), ("X", "Y"), ("Y", "X"), ("Z", "X"),
            ("G", "GHOST")]
    agents = spark.createDataFrame(rows, "agent_id string, reports_to_agent_id string")
    got = {r.agent_id: (r.manager_id, r.level, r.top_manager_id, r.path)
           for r in warehouse.agent_hierarchy(agents).collect()}
    assert got["A"] == (None, 1, "A", ["A"])
    assert got["D"] == ("C", 4, "A", ["A", "B", "C", "D"])
    assert got["S"] == (None, 1, "S", ["S"])
    assert got["G"] == (None, 1, "G", ["G"])
    for k in ["X", "Y", "Z"]:
        assert got[k][1:] == (None, None, None)


def test_exact_auc_matches_pairwise_count(spark):
    rnd = random.Random(3)
    data = [(round(rnd.random() * 10) / 2, int(rnd.random() < 0.4)) for _ in range(300)]
    pos = [s for s, y in data if y == 1]
    neg = [s for s, y in data if y == 0]
    want = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg)) / (len(pos) * len(neg))
    df = spark.createDataFrame(data, "score double, label int")
    got = models.exact_auc(df, "score", "label").first().roc_auc
    assert abs(got - want) < 1e-12
    one_class = spark.createDataFrame([(1.0, 1), (2.0, 1)], "score double, label int")
    assert models.exact_auc(one_class, "score", "label").first().roc_auc is None


def test_driver_rankings_match_brute_force(spark):
    rnd = random.Random(5)
    scores = [(f"C{i}", f"P{i}", rnd.randint(40, 100)) for i in range(120)]
    states = [(f"C{i}", rnd.choice(["ca", " NY", None, "TX "])) for i in range(120)]
    sdf = spark.createDataFrame(scores, "customer_id string, policy_id string, overall_score int")
    cdf = spark.createDataFrame(states, "customer_id string, state_code string")
    got = {r.customer_id: (r.national_rank, r.state_rank, r.percentile)
           for r in telematics.driver_rankings(sdf, cdf).collect()}
    st = {c: (s.strip().upper() if s else None) for c, s in states}
    for c, _, s in scores:
        nat = 1 + sum(1 for _, _, o in scores if o > s)
        same = 1 + sum(1 for c2, _, o in scores if o > s and st[c2] == st[c])
        pct = (100 * sum(1 for _, _, o in scores if o < s)) // len(scores)
        assert got[c] == (nat, same, pct)


def test_claim_peer_signals_match_pandas(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(80):
        claimed = rnd.choice([None, 0, 500, 1000, 1000, 2500, 9000])
        paid = None if claimed is None else rnd.choice([None, 0, claimed // 2])
        rows.append((f"K{i}", f"P{i % 7}", f"C{i % 5}", rnd.choice(["Auto", "Home"]),
                     (pd.Timestamp("2024-03-01") + pd.Timedelta(days=i % 3)).to_pydatetime(),
                     None if claimed is None else float(claimed), None if paid is None else float(paid),
                     rnd.choice([None, "S1", "S2"])))
    schema = ("claim_id string, policy_id string, customer_id string, claim_type string, loss_date timestamp, "
              "claimed_amount double, paid_amount double, repair_shop_id string")
    got = {r.claim_id: r for r in warehouse.claim_peer_signals(spark.createDataFrame(rows, schema)).collect()}
    pdf = pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])
    for r in pdf.itertuples():
        same = pdf[(pdf.claim_type == r.claim_type) & pdf.claimed_amount.notna()]
        if pd.isna(r.claimed_amount):
            assert got[r.claim_id].amount_pct is None
        else:
            below = (same.claimed_amount < r.claimed_amount).sum()
            want = below / (len(same) - 1) if len(same) > 1 else 0.0
            assert abs(got[r.claim_id].amount_pct - want) < 1e-12
        dup = ((pdf.policy_id == r.policy_id) & (pdf.claim_type == r.claim_type)
               & (pd.to_datetime(pdf.loss_date).dt.date == pd.Timestamp(r.loss_date).date())).sum() > 1
        assert got[r.claim_id].possible_duplicate == dup
        shop = pdf[pdf.repair_shop_id == r.repair_shop_id] if r.repair_shop_id else pdf.iloc[0:0]
        assert got[r.claim_id].shop_claims == len(shop)
        assert got[r.claim_id].shop_customers == shop.customer_id.nunique()


def test_trip_summary_matches_pandas(spark, small_base):
    readings = spark.read.parquet(f"{small_base}/telematics_readings.parquet").dropDuplicates(["trip_id", "timestamp"])
    scored = telematics.score_readings(readings)
    got = {r.trip_id: r for r in telematics.trip_summary(scored).collect()}
    pdf = scored.select("trip_id", "timestamp", "device_id", "mileage_total", "valid_speed", "risk_score",
                        "is_hard_braking", "is_night_driving").toPandas()
    for trip, g in pdf.groupby("trip_id"):
        g = g.sort_values("timestamp")
        r = got[trip]
        assert r.device_id == g.device_id.iloc[0]
        assert r.distance_miles == (g.mileage_total.max() - g.mileage_total.min())
        assert r.hard_braking_count == int(g.is_hard_braking.sum())
        assert r.trip_risk_score == int(g.risk_score.max())
        assert r.trip_safety_score == 100 - int(g.risk_score.mean() // 1)
        known = g.is_night_driving.dropna()
        assert r.is_night_trip == (int(known.astype(bool).sum()) * 2 > len(known))
        assert abs(r.duration_minutes - (g.timestamp.max() - g.timestamp.min()).total_seconds() / 60) < 1e-9


def test_queries_survive_odd_rows(spark, data_root):
    from actuaria.plans import gold, risk, telematics as tp
    odd = f"{data_root}/odd"
    for job in [gold.customer_360, gold.fraud_detection_mart, risk.recommend_premiums, tp.driver_scores]:
        assert job(spark, odd).count() >= 0
    cur = gold.customer_value(spark, odd)
    assert cur.groupBy("customer_id").count().filter(F.col("count") > 1).count() == 0


def test_approximate_quartiles_stay_within_rank_tolerance(spark, mid_base):
    from actuaria.plans import risk as RK
    from actuaria.plans.book import Book
    book = Book(spark, mid_base)
    frame = RK.risk_frame(book).filter(F.col("annual_premium").isNotNull())
    approx = {(r.policy_type, r.state_code): (r.p25, r.p75) for r in RK.market_benchmark_approx(spark, mid_base).collect()}
    groups = frame.select("policy_type", "state_code", "annual_premium").toPandas()
    for (ptype, state), g in groups.groupby(["policy_type", "state_code"], dropna=False):
        key = (None if pd.isna(ptype) else ptype, None if pd.isna(state) else state)
        values = sorted(g.annual_premium.tolist())
        n = len(values)
        tol = max(1, int(0.01 * n))
        for q, got in zip((0.25, 0.75), approx[key]):
            exact_rank = next(i for i, _ in enumerate(values, 1) if i / n >= q)
            ranks = [i for i, v in enumerate(values, 1) if v == got]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= tol
