"""Entry jobs: resumable nightly refresh and a prediction refresh that survives a failed step."""

import uuid


def test_compaction_keeps_rows_and_sorts_each_file(spark, small_base, tmp_path):
    import glob

    from actuaria.sources.sinks import write_clustered
    raw = spark.read.parquet(f"{small_base}/telematics_readings.parquet")
    out = str(tmp_path / "compacted")
    write_clustered(raw, out, ["customer_id", "timestamp"], 3)
    files = sorted(glob.glob(f"{out}/*.parquet"))
    assert 1 <= len(files) <= 3
    back = spark.read.parquet(out)
    assert back.count() == raw.count() and back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0
    for f in files:
        rows = spark.read.parquet(f).select("customer_id", "timestamp").collect()
        keys = [("" if r.customer_id is None else r.customer_id, r.timestamp) for r in rows]
        nulls_first = [(r.customer_id is not None, k) for r, k in zip(rows, keys)]
        assert nulls_first == sorted(nulls_first)
