"""Streaming jobs: stream output equals the batch load across restarts and replays."""

import os

from pyspark.sql import functions as F

from alertlake.operators.views import alerts_view
from alertlake.plans import streaming
from alertlake.sources.tables import read_table


def _split_feed(spark, sf_dir, out_dir):
    """Write the feed as one Parquet folder per collector file, in file order."""
    lines = read_table(spark, sf_dir, "alert_lines")
    files = sorted(r[0] for r in lines.select("file_path").distinct().collect())
    paths = []
    for i, f in enumerate(files):
        path = os.path.join(out_dir, f"part-{i:04d}")
        lines.where(F.col("file_path") == f).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _rows(df):
    cols = streaming.STREAM_INGEST_COLUMNS
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.select(*cols).collect())


def test_fill_staging_keeps_scored_rows(spark, sf_dir, tmp_path):
    before = read_table(spark, sf_dir, "alert_staging")
    after = streaming.stream_fill_staging(spark, sf_dir, store_dir=str(tmp_path / "staging"))
    kept = before.where("risk_score IS NOT NULL").select("id", "risk_score", "risk_bucket")
    joined = kept.join(after.select("id", F.col("risk_score").alias("s2"), F.col("risk_bucket").alias("b2")), "id")
    assert joined.where("risk_score <> s2 OR NOT (risk_bucket <=> b2)").count() == 0
    assert after.count() == before.count()
    assert after.where("id IS NOT NULL AND risk_score IS NULL").count() == 0


def test_stream_score_restart_adds_nothing(spark, sf_dir, tmp_path):
    store = str(tmp_path / "scores")
    first = streaming.stream_score_alerts(spark, sf_dir, store_dir=store)
    rows = sorted((r.id, r.risk_score, r.risk_bucket) for r in first.collect())
    again = streaming.stream_score_alerts(spark, sf_dir, store_dir=store)
    assert sorted((r.id, r.risk_score, r.risk_bucket) for r in again.collect()) == rows
    published = read_table(spark, sf_dir, "alert_scores").where("model = 'published'")
    ids = {r.id for r in published.select("id").collect()}
    stored = {r._id for r in read_table(spark, sf_dir, "alert_events").where("_id IS NOT NULL").collect()}
    assert {r[0] for r in rows} == ids | stored
    for _, score, bucket in rows:
        assert score is None or 0.0 <= score <= 1.0


def test_burst_counts_follow_the_stream(spark, odd_dir, tmp_path):
    from alertlake.operators.features import burst_features

    events, feed, store = read_table(spark, odd_dir, "alert_events"), tmp_path / "feed", str(tmp_path / "store")
    feed.mkdir()
    # Rows of every hour, source and repeated id come in each part, so later parts change earlier counts.
    parts = events.randomSplit([1.0, 1.0, 1.0], seed=5)
    arrived = None
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(str(tmp_path / f"part{i}"))
        for name in os.listdir(tmp_path / f"part{i}"):
            if name.endswith(".parquet"):
                os.link(tmp_path / f"part{i}" / name, feed / f"{i}-{name}")
        got = streaming.stream_burst_features(spark, odd_dir, store_dir=store, events_path=str(feed))
        written = spark.read.schema(events.schema).parquet(str(tmp_path / f"part{i}"))
        arrived = written if arrived is None else arrived.unionByName(written)
        ids = arrived.where("_id is not null").select(F.col("_id").alias("id")).distinct()
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, burst_features(arrived, ids).collect()))


def test_online_model_is_fitted_on_a_sample_of_many_alerts(spark, sf_dir, tmp_path):
    alerts = alerts_view(read_table(spark, sf_dir, "alert_events"))
    assert alerts.count() > 2 * 2 * 256  # more than two trees sample from
    scores = streaming.anomaly_scorer(spark, str(tmp_path), alerts, n_trees=2)(alerts)
    assert scores.selectExpr("min(risk_score)", "max(risk_score)").first() == (0.0, 1.0)
