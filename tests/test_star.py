"""Star schema and loss development: keys, references and hand-worked reserves."""

import datetime as dt

from pyspark.sql import functions as F

from actuaria.operators.development import ibnr_reserves
from actuaria.plans.book import Book
from actuaria.sources.changefeed import states_over_time


def test_states_over_time_follow_versions_and_deletes(spark):
    month = lambda m: dt.datetime(2024, m, 1)
    feed = spark.createDataFrame(
        [("k", 1, month(1), "insert", "old"), ("k", 2, month(3), "update_preimage", "old"), ("k", 2, month(3), "update_postimage", "new"),
         ("k", 2, month(3), "update_postimage", "new"), ("k", 3, month(5), "delete", "new")],
        "id string, _commit_version long, _commit_timestamp timestamp, _change_type string, value string")
    rows = states_over_time(feed, "id", F.col("_commit_timestamp"), F.lit(month(6)), months=1).collect()
    assert sorted((r["at"].month, r["value"]) for r in rows) == [(1, "old"), (2, "old"), (3, "new"), (4, "new")]


def test_reserves_follow_the_chain_ladder(spark):
    quarter = {1: dt.date(2024, 4, 1), 2: dt.date(2024, 7, 1), 3: dt.date(2024, 10, 1)}
    triangle = [(1, 0, 100), (1, 1, 150), (1, 2, 165), (2, 0, 200), (2, 1, 300), (3, 0, 80)]
    for claim_type in ("Auto", None):
        development = spark.createDataFrame([(claim_type, quarter[q], d, float(x)) for q, d, x in triangle],
                                            "claim_type string, accident_quarter date, development int, incurred double")
        got = {r.accident_quarter: (r.latest_development, round(r.ultimate, 6), round(r.ibnr, 6)) for r in ibnr_reserves(development).collect()}
        # 450 / 300 from the first quarter to the second, 165 / 150 from there to the third
        assert got == {quarter[1]: (2, 165.0, 0.0), quarter[2]: (1, 330.0, 30.0), quarter[3]: (0, 132.0, 52.0)}
