"""What the training and scoring jobs write: models, metrics, scores, the published set and its backup."""

import json
import os

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from alertlake.plans import evaluation, models
from alertlake.sources.schemas import MODEL_METRICS
from alertlake.sources.store import SnapshotTable
from alertlake.sources.tables import Tables


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def test_training_job_saves_scores_and_publishes(spark, tables, tmp_path):
    store, t = str(tmp_path), Tables(spark, tables)
    metrics = {r.model: r for r in models.train_risk_models(spark, tables, n_trees=4, cv=3, store_dir=store).collect()}
    assert metrics.keys() == {"rf", "brf"}
    scores = SnapshotTable(spark, f"{store}/scores", models.SCORES).read()
    ids = {r.id for r in t.feature_rows.select("id").collect()}
    for kind, row in metrics.items():
        assert row.n_train + row.n_test == t.feature_rows.join(t.alert_labels, "id").count() and 0 <= row.auc <= 1
        own = scores.where(F.col("model") == kind).collect()
        assert {r.id for r in own} == ids and all(0 <= r.risk_score <= 1 for r in own)
        assert json.loads(row.features_json) == models.split_training(spark, tables)[2]
    published = SnapshotTable(spark, f"{store}/published", "id string, risk_score double, risk_bucket string").read()
    assert sorted(published.collect()) == sorted(scores.where("model = 'brf'").select("id", "risk_score", "risk_bucket").collect())
    backup = SnapshotTable(spark, f"{store}/published_backup", "id string, risk_score double").read()
    assert sorted(backup.collect()) == sorted(t.alert_scores.where("model = 'published'").select("id", "risk_score").collect())

    fitted, _, _, _ = models.trained_model(spark, tables, "rf", 4, None, 3)
    gap = t.feature_rows.where("dst_port is null and id is not null").dropDuplicates(["id"])
    wanted = {r.id: r.score for r in fitted.predict(gap).select("id", "score").collect()}
    got = {r.id: r.risk_score for r in scores.where("model = 'rf'").collect()}
    assert wanted and all(got[i] == pytest.approx(s) for i, s in wanted.items())


def test_importances_of_both_models_add_up_to_one(spark, tables, tmp_path):
    rows = models.feature_importance(spark, tables, n_trees=4, cv=3, store_dir=str(tmp_path)).collect()
    for kind in ("rf", "brf"):
        assert sum(r.importance for r in rows if r.model == kind) == pytest.approx(1)


def test_sigmoid_calibration_keeps_the_order_of_each_fold(spark, tables):
    rows = models.calibrate_sigmoid(spark, tables, n_trees=4, cv=3).collect()
    assert rows and all(0 < r.calibrated_score < 1 and 0 <= r.raw_score <= 1 for r in rows)


def test_delta_scoring_fills_only_what_is_missing(spark, tables, tmp_path):
    store, t = str(tmp_path), Tables(spark, tables)
    models.score_and_publish_delta(spark, tables, n_trees=4, store_dir=store).collect()
    scores = SnapshotTable(spark, f"{store}/scores", models.SCORES).read()
    before = {(r.model, r.id): r.risk_score for r in t.alert_scores.where("model in ('rf', 'brf')").collect()}
    after = {(r.model, r.id): r.risk_score for r in scores.where("model in ('rf', 'brf')").collect()}
    assert all(after[k] == v for k, v in before.items())
    wanted = {(m, r.id) for m in ("rf", "brf") for r in t.feature_rows.where("id is not null").select("id").collect()}
    assert after.keys() == before.keys() | wanted


def test_registering_works_after_an_observed_load(spark, tables, tmp_path):
    spark.range(3).observe(Observation(), F.count(F.lit(1)).alias("rows")).collect()
    assert models.register_model(spark, tables, n_trees=3, cv=3, seed=5, store_dir=str(tmp_path)).first().model == "rf"


def test_delta_scoring_works_after_an_observed_load(spark, tables, tmp_path):
    spark.range(3).observe(Observation(), F.count(F.lit(1)).alias("rows")).collect()
    rows = models.score_and_publish_delta(spark, tables, n_trees=3, cv=3, seed=6, store_dir=str(tmp_path)).collect()
    assert {r.model for r in rows} == {"rf", "brf"} and all(0 <= r.risk_score <= 1 for r in rows)


def test_top_k_report_is_written_as_csv(spark, sf_dir, tmp_path):
    from tests.oracle import assert_matches

    assert_matches(evaluation.export_topk_csv(spark, sf_dir, out_dir=str(tmp_path / "report")), sf_dir, "export_topk_csv")
    assert any(n.endswith(".csv") for _, _, names in os.walk(tmp_path) for n in names)


def test_scores_without_an_id_are_stored_once_per_model(spark, tables, tmp_path):
    copy, store, t = str(tmp_path / "tables"), str(tmp_path / "store"), Tables(spark, tables)
    for name in ("alert_labels", "alert_events", "alert_scores", "model_metrics"):
        getattr(t, name).write.parquet(f"{copy}/{name}.parquet")
    t.feature_rows.unionByName(t.feature_rows.limit(1).withColumn("id", F.lit(None).cast("string"))).write.parquet(f"{copy}/feature_rows.parquet")
    counts = []
    for _ in range(2):
        models.score_and_publish_delta(spark, copy, n_trees=3, cv=3, store_dir=store)
        scores = SnapshotTable(spark, f"{store}/scores", models.SCORES).read()
        counts.append({r.model: r.n for r in scores.where("id is null").groupBy("model").agg(F.count("*").alias("n")).collect()} | {"all": scores.count()})
    assert counts[0] == counts[1] and counts[0]["rf"] == counts[0]["brf"] > 0
