"""Model jobs and splits: properties that hold whatever the exact values."""

import math

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from alertlake.models.training import bounded_rows
from alertlake.plans import models, training


def _auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    u = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return u / (len(pos) * len(neg))


def test_time_split_laws(spark, sf_dir):
    rows = training.time_split(spark, sf_dir).collect()
    n = len(rows)
    train = [r for r in rows if r.split == "train"]
    test_ts = [r.timestamp for r in rows if r.split == "test" and r.timestamp is not None]
    assert len(train) == math.floor(n * 0.8)
    assert max(r.timestamp for r in train if r.timestamp is not None) <= min(test_ts)


def test_stratified_split_laws(spark, sf_dir):
    rows = training.stratified_split(spark, sf_dir).collect()
    assert len({r.id for r in rows}) == len(rows)
    test = [r for r in rows if r.split == "test"]
    assert len(test) == math.ceil(len(rows) * 0.2)
    for cls in (0, 1):
        n_cls = sum(1 for r in rows if r.is_important == cls)
        t_cls = sum(1 for r in test if r.is_important == cls)
        assert abs(t_cls - 0.2 * n_cls) < 1
    again = sorted((r.id, r.split) for r in training.stratified_split(spark, sf_dir).collect())
    assert again == sorted((r.id, r.split) for r in rows)


def test_stratified_folds_laws(spark, sf_dir):
    rows = training.stratified_folds(spark, sf_dir).collect()
    for cls in (0, 1):
        sizes = [sum(1 for r in rows if r.is_important == cls and r.fold == f) for f in range(5)]
        assert max(sizes) - min(sizes) <= 1 and min(sizes) > 0
    assert {r.fold for r in rows} == set(range(5))


def test_balanced_forest_scores_strictly_inside(spark, sf_dir):
    train, test, cols = models.split_training(spark, sf_dir)
    fitted = models.fit_calibrated(train, cols, "brf", n_trees=20, cv=3)
    scored = fitted.predict(test).select("score", "is_important").collect()
    assert all(0.0 < r.score < 1.0 for r in scored)
    assert _auc([(r.score, r.is_important) for r in scored]) >= 0.65


@pytest.mark.parametrize("kind", ["rf", "brf"])
def test_models_fit_and_score_after_an_observed_load(spark, data_root, kind):
    loaded = Observation()
    spark.range(3).observe(loaded, F.count(F.lit(1)).alias("rows")).collect()
    assert loaded.get == {"rows": 3}
    train, test, cols = models.split_training(spark, f"{data_root}/sf0.001")
    fitted = models.fit_calibrated(train, cols, kind, n_trees=3, cv=3)
    assert fitted.predict(test).where("score between 0 and 1").count() == test.count() > 0


def test_isolation_forest_laws(spark, sf_dir, tmp_path):
    out = models.train_isolation_forest(spark, sf_dir, n_trees=50, store_dir=str(tmp_path))
    rows = out.collect()
    scores = [r.risk_score for r in rows]
    assert min(scores) == 0.0 and max(scores) == 1.0
    for r in rows:
        expected = ("Critical" if r.risk_score >= 0.95 else "High" if r.risk_score >= 0.80
                    else "Medium" if r.risk_score >= 0.50 else "Low")
        assert r.risk_bucket == expected
    from alertlake.sources.schemas import BASE_FEATURE_COLUMNS
    from alertlake.sources.tables import read_table

    feats = read_table(spark, sf_dir, "feature_rows")
    per_features = feats.join(out.select("id", "risk_score"), "id").groupBy(*BASE_FEATURE_COLUMNS).agg(
        F.countDistinct("risk_score").alias("k"))
    assert per_features.where("k > 1").count() == 0


def test_new_anomalies_keep_their_scores(spark, data_root, tmp_path, monkeypatch):
    from alertlake.models import anomaly
    from alertlake.operators.features import base_features
    from alertlake.sources.tables import Tables

    tables, store = f"{data_root}/odd", str(tmp_path)
    t = Tables(spark, tables)
    first = models.score_new_anomalies(spark, tables, store_dir=store, n_trees=20).collect()
    new = base_features(t.alert_events, t.feature_rows)
    assert sorted(r.id for r in first) == sorted(r.id for r in new.select("id").collect())
    for r in first:
        assert r.risk_bucket == ("Critical" if r.risk_score >= 0.95 else "High" if r.risk_score >= 0.80 else "Medium" if r.risk_score >= 0.50 else "Low")
    monkeypatch.setattr(anomaly, "fit_isolation_forest", None)  # a second fit would fail
    assert sorted(models.score_new_anomalies(spark, tables, store_dir=store).collect()) == sorted(first)
    model = anomaly.saved_or_fitted(anomaly.forest_table(spark, store, "features"), None, models.ISOLATION_FEATURES)
    stored = model.score(models.isolation_inputs(t.feature_rows))
    assert stored.agg(F.min("risk_score"), F.max("risk_score")).first() == (0.0, 1.0)
    both = stored.unionByName(model.score(models.isolation_inputs(new)))
    assert both.groupBy(*models.ISOLATION_FEATURES).agg(F.countDistinct("risk_score").alias("k")).where("k > 1").count() == 0
    kept = {r.id: r.risk_score for r in models.anomaly_scores(spark, store).read().collect()}
    assert kept == {r.id: r.risk_score for r in first}


def test_cv_summary(spark):
    per_fold = spark.createDataFrame([("rf", 0, 0.5, 0.4, 0.6), ("rf", 1, 0.7, 0.6, 0.8)],
                                     "model string, fold int, f1 double, precision double, recall double")
    rows = {r.row: r for r in models.cv_summary(per_fold).collect()}
    assert rows["mean"].f1 == pytest.approx(0.6) and rows["mean"].folds == 2
    assert rows["std"].f1 == pytest.approx(round(math.sqrt(0.02), 4))


def test_calibration_shows_scores_before_and_after(spark, data_root):
    tables = f"{data_root}/sf0.001"
    rows = models.calibrate_isotonic(spark, tables, n_trees=3, cv=3).collect()
    _, test, _ = models.split_training(spark, tables)
    assert sorted(r.id for r in rows) == sorted(r.id for r in test.select("id").collect())
    assert all(0 <= r.raw_score <= 1 and 0 <= r.calibrated_score <= 1 for r in rows)
    assert len({r.raw_score for r in rows}) > 1


@pytest.mark.parametrize("job", [models.calibrate_isotonic, models.calibrate_sigmoid])
def test_calibration_runs_each_forest_once(spark, data_root, job):
    plan = job(spark, f"{data_root}/sf0.001", n_trees=3, cv=3)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 3


def test_fitting_rows_are_bounded(spark):
    rows = spark.range(20_000)
    assert bounded_rows(rows, 20_000).count() == 20_000
    sample = bounded_rows(rows, 2_000)
    assert 1_700 < sample.count() < 2_300
    assert sample.exceptAll(bounded_rows(rows, 2_000)).count() == 0


def test_cross_validation_evaluates_all_rows_when_fitting_is_bounded(spark, data_root, tmp_path, monkeypatch):
    from alertlake.models.training import training_rows
    from alertlake.plans import models
    from alertlake.sources.tables import Tables

    folder = f"{data_root}/sf0.001"
    fitted, evaluated = [], []
    monkeypatch.setattr(models, "FIT_ROWS", 20)
    monkeypatch.setattr(models, "_fitter", lambda *_: lambda rows: fitted.append(rows.count()))
    monkeypatch.setattr(models.fo, "predict_proba", lambda model, rows, cols: evaluated.append(rows.count()) or rows.selectExpr("*", "0.5D AS p"))
    models.cross_validate_models(spark, folder, k=2, store_dir=str(tmp_path))
    tables = Tables(spark, folder)
    total = training_rows(tables.feature_rows, tables.alert_labels).count()
    assert total > 60 and sum(evaluated) == 2 * total and max(fitted) < 60
