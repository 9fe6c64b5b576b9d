"""Model jobs: train and calibrate the supervised risk models, the isolation forest,
cross-validation, feature importance, registration, calibration reports and
delta scoring.

Training rows are the stored feature rows joined to their triage labels,
without id, label, time and leaky columns; the time split orders them by the
alert timestamp. Jobs that persist models, metrics or scores take
``store_dir`` and default to a new folder under the checkpoint folder.
"""

from __future__ import annotations

import datetime as _dt
import json
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.functions.buckets import PROFILES, bucket, profile_bucket
from alertlake.models import forests as fo
from alertlake.models import isolation as iso
from alertlake.models.anomaly import forest_table, saved_or_fitted
from alertlake.models.balanced import fit_balanced_forest
from alertlake.models.registry import load_model, save_model
from alertlake.models.training import bounded_rows, feature_columns, stratified_folds, time_split, training_rows
from alertlake.operators import evaluation as ev
from alertlake.operators import scoring as sc
from alertlake.operators.features import base_features
from alertlake.sources import schemas
from alertlake.sources.sinks import write_report_csv
from alertlake.sources.store import PartedTable, SnapshotTable
from alertlake.sources.tables import Tables, checkpoint_dir, table_fingerprint, work_dir

SCORES = "model string, id string, risk_score double, risk_bucket string, scored_at string"
METHODS = {"rf": "isotonic", "brf": "sigmoid"}

# About as many labelled rows as a forest is fitted on at most.
FIT_ROWS = 5_000_000


def _now() -> str:
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S")


def split_training(spark: SparkSession, tables_dir: str, frac: float = 0.8) -> tuple[DataFrame, DataFrame, list]:
    """Training set split by alert time: (train, test, feature columns)."""
    t = Tables(spark, tables_dir)
    rows = training_rows(t.feature_rows, t.alert_labels)
    times = t.alert_events.where(F.col("_id").isNotNull()).groupBy(F.col("_id").alias("id")).agg(
        F.min("timestamp").alias("timestamp"))
    timed = rows.join(times, "id", "left")
    split = time_split(timed, frac).drop("timestamp").checkpoint(eager=True)
    cols = feature_columns(rows)
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    return train, test, cols


def _fitter(kind: str, cols, n_trees: int, max_depth, seed: int):
    if kind == "rf":
        return partial(fo.fit_weighted_forest, cols=cols, n_trees=n_trees, max_depth=max_depth, seed=seed)
    return partial(fit_balanced_forest, cols=cols, n_trees=n_trees, max_depth=max_depth or 20, min_leaf=10,
                   seed=seed)


def fit_calibrated(train: DataFrame, cols, kind: str, n_trees: int = 300, max_depth=None, cv: int = 5,
                   seed: int = 42, max_rows: int = FIT_ROWS) -> fo.CalibratedModel:
    """Fit and calibrate a forest on ``train``, or on a sample of about ``max_rows`` of it when it is larger."""
    fitter = _fitter(kind, cols, n_trees, max_depth, seed)
    return fo.calibrated_cv(bounded_rows(train, max_rows, seed), cols, lambda d: fitter(d), METHODS[kind], cv, seed)


# Fitted models of this process, keyed by the training tables' files and the
# training parameters, so jobs that need the same model train it once.
_FITTED: dict = {}
TRAINING_TABLES = ("feature_rows", "alert_labels", "alert_events")


def trained_model(spark: SparkSession, tables_dir: str, kind: str, n_trees: int = 300, max_depth=None,
                  cv: int = 5, seed: int = 42, frac: float = 0.8, split: tuple | None = None):
    """(calibrated model, train, test, feature columns) for the time split of ``tables_dir``; jobs that need several models
    give them one ``split``."""
    train, test, cols = split or split_training(spark, tables_dir, frac)
    key = (spark.sparkContext.applicationId, table_fingerprint(spark, tables_dir, TRAINING_TABLES), kind, n_trees, max_depth, cv, seed,
           frac)
    if key not in _FITTED:
        _FITTED[key] = fit_calibrated(train, cols, kind, n_trees, max_depth, cv, seed)
    return _FITTED[key], train, test, cols


def train_random_forest(spark: SparkSession, tables_dir: str, n_trees: int = 300, max_depth=None, cv: int = 5,
                        seed: int = 42) -> DataFrame:
    """Class-weighted forest with isotonic calibration; calibrated scores of the test rows."""
    model, _, test, _ = trained_model(spark, tables_dir, "rf", n_trees, max_depth, cv, seed)
    return model.predict(test).select("id", "score")


def train_balanced_forest(spark: SparkSession, tables_dir: str, n_trees: int = 300, max_depth: int = 20,
                          cv: int = 5, seed: int = 42) -> DataFrame:
    """Balanced forest with Platt calibration; calibrated scores of the test rows."""
    model, _, test, _ = trained_model(spark, tables_dir, "brf", n_trees, max_depth, cv, seed)
    return model.predict(test).select("id", "score")


def _calibration_view(spark, tables_dir, kind, n_trees, cv, seed) -> DataFrame:
    model, _, test, _ = trained_model(spark, tables_dir, kind, n_trees, None if kind == "rf" else 20, cv, seed)
    return model.predict(test, "calibrated_score", raw="raw_score").select("id", "is_important", "raw_score", "calibrated_score")


def calibrate_isotonic(spark: SparkSession, tables_dir: str, n_trees: int = 300, cv: int = 5,
                       seed: int = 42) -> DataFrame:
    """Weighted forest scores of the test rows before and after fold-wise isotonic calibration."""
    return _calibration_view(spark, tables_dir, "rf", n_trees, cv, seed)


def calibrate_sigmoid(spark: SparkSession, tables_dir: str, n_trees: int = 300, cv: int = 5,
                      seed: int = 42) -> DataFrame:
    """Balanced forest scores of the test rows before and after fold-wise Platt calibration."""
    return _calibration_view(spark, tables_dir, "brf", n_trees, cv, seed)


ISOLATION_FEATURES = schemas.BASE_FEATURE_COLUMNS


def train_isolation_forest(spark: SparkSession, tables_dir: str, n_trees: int = 200, sample: int = 256,
                           seed: int = 42, store_dir: str | None = None) -> DataFrame:
    """Anomaly score of every stored feature row, rescaled to [0, 1] and bucketed (anomaly profile);
    written as the anomaly model's score table."""
    store_dir = store_dir or work_dir(spark, "score_store")
    checkpoint_dir(spark)
    feats = isolation_inputs(Tables(spark, tables_dir).feature_rows)
    forest = iso.fit_isolation_forest(feats, ISOLATION_FEATURES, n_trees, sample, seed)
    raw = forest.score(feats).select("id", "raw_score").checkpoint()  # scored once, for the range and for the result
    scaled = sc.minmax_column(raw, "raw_score", "risk_score")
    table = anomaly_scores(spark, store_dir)
    table.replace(scaled.select("id", "risk_score", profile_bucket("risk_score", "anomaly").alias("risk_bucket")))
    return table.read()


def isolation_inputs(rows: DataFrame) -> DataFrame:
    """Feature rows as doubles; a missing port counts as -1, any other gap as 0."""
    return rows.select("id", *[F.coalesce(F.col(c).cast("double"), F.lit(-1.0 if c == "dst_port" else 0.0)).alias(c)
                               for c in ISOLATION_FEATURES])


def anomaly_scores(spark: SparkSession, store_dir: str) -> PartedTable:
    """The anomaly model's score table."""
    return PartedTable(spark, f"{store_dir}/scores_iforest", "id string, risk_score double, risk_bucket string")


def score_new_anomalies(spark: SparkSession, tables_dir: str, store_dir: str | None = None, n_trees: int = 200) -> DataFrame:
    """Anomaly scores of the alerts that have no feature row yet, by a model fitted once on the stored feature rows.

    The model stays in the store with its score range, so later runs fit nothing and an alert keeps its score. The
    scores go to the anomaly model's score table; an alert stored more than once has as many rows.
    """
    store_dir = store_dir or work_dir(spark, "score_store")
    checkpoint_dir(spark)
    t = Tables(spark, tables_dir)
    model = saved_or_fitted(forest_table(spark, store_dir, "features"), lambda: isolation_inputs(t.feature_rows), ISOLATION_FEATURES, n_trees)
    new = model.score(isolation_inputs(base_features(t.alert_events, t.feature_rows)))
    scored = new.select("id", "risk_score", profile_bucket("risk_score", "anomaly").alias("risk_bucket")).checkpoint()
    anomaly_scores(spark, store_dir).upsert(scored)
    return scored


def _fold_metrics(scored: DataFrame, thr: float = 0.5) -> DataFrame:
    pred = F.col("p") >= thr
    y = F.col("is_important") == 1
    c = scored.agg(F.count_if(pred & y).alias("tp"), F.count_if(pred & ~y).alias("fp"),
                   F.count_if(~pred & y).alias("fn"))
    p = F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp"))).otherwise(0.0)
    r = F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn"))).otherwise(0.0)
    return c.select(F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(0.0).alias("f1"), p.alias("precision"),
                    r.alias("recall"))


def cross_validate_models(spark: SparkSession, tables_dir: str, k: int = 5, n_trees: int = 300,
                          seed: int = 42, store_dir: str | None = None) -> DataFrame:
    """Stratified k-fold CV of both uncalibrated forests at 0.5: per-fold rows, then mean and std,
    also written as a CSV report."""
    t = Tables(spark, tables_dir)
    rows = training_rows(t.feature_rows, t.alert_labels)
    cols = feature_columns(rows)
    folds = stratified_folds(rows, k, seed).checkpoint(eager=True)

    def evaluate(part: tuple[str, int]) -> tuple:
        kind, f = part
        fitter = _fitter(kind, cols, n_trees, None, seed)
        model = fitter(bounded_rows(folds.where(F.col("fold") != f).drop("fold"), FIT_ROWS, seed))
        scored = fo.predict_proba(model, folds.where(F.col("fold") == f).drop("fold"), cols)
        m = _fold_metrics(scored).first()
        return kind, f, m.f1, m.precision, m.recall

    parts = fo.side_by_side(evaluate, [(kind, f) for kind in ("rf", "brf") for f in range(k)])
    per_fold = spark.createDataFrame(parts, "model string, fold int, f1 double, precision double, recall double")
    report = cv_summary(per_fold)
    write_report_csv(report, f"{store_dir or work_dir(spark, 'model_store')}/reports/cross_validation")
    return report


def cv_summary(per_fold: DataFrame) -> DataFrame:
    """Per-fold rows followed by each model's mean and sample standard deviation (4 decimals, half to even)."""
    metrics = ["f1", "precision", "recall"]
    folds = per_fold.select("model", F.concat(F.lit("fold "), F.col("fold").cast("string")).alias("row"),
                            *metrics, F.lit(None).cast("bigint").alias("folds"))
    agg = per_fold.groupBy("model").agg(*[F.avg(m).alias(f"mean_{m}") for m in metrics],
                                        *[F.stddev_samp(m).alias(f"std_{m}") for m in metrics],
                                        F.count(F.lit(1)).alias("folds"))
    mean = agg.select("model", F.lit("mean").alias("row"), *[F.bround(f"mean_{m}", 4).alias(m) for m in metrics],
                      "folds")
    std = agg.select("model", F.lit("std").alias("row"), *[F.bround(f"std_{m}", 4).alias(m) for m in metrics],
                     "folds")
    return folds.unionByName(mean).unionByName(std)


def feature_importance(spark: SparkSession, tables_dir: str, n_trees: int = 300, cv: int = 5, seed: int = 42,
                       store_dir: str | None = None) -> DataFrame:
    """Importances per (model, feature) averaged over each model's fitted folds, descending;
    each model's earlier rows in the importance table are replaced."""
    store_dir = store_dir or work_dir(spark, "model_store")
    trained_at = _now()
    split, rows = split_training(spark, tables_dir), []
    for kind in ("rf", "brf"):
        model, _, _, cols = trained_model(spark, tables_dir, kind, n_trees, None if kind == "rf" else 20, cv, seed, split=split)
        for name, value in fo.forest_importances(model.models, cols):
            rows.append((kind, name, value, trained_at))
    new = spark.createDataFrame(rows, schemas.FEATURE_IMPORTANCE)
    table = SnapshotTable(spark, f"{store_dir}/feature_importance", schemas.FEATURE_IMPORTANCE)
    current = table.read()
    merged = new if current is None else current.join(new.select("model").distinct(), "model", "left_anti") \
        .unionByName(new)
    version = table.commit(merged)
    return table.read(version).where(F.col("model").isin("rf", "brf")).orderBy(
        "model", F.col("importance").desc(), "feature")


def evaluate_scores(test_scored: DataFrame, model: str) -> dict:
    """AUC, AP, best F1 and its threshold of calibrated test scores."""
    scores = test_scored.select(F.lit(model).alias("model"), "id", F.col("score").alias("risk_score"))
    labels = test_scored.select("id", "is_important").dropDuplicates(["id"])
    auc = ev.roc_auc(scores, labels).first()
    ap = ev.average_precision(scores, labels).first()
    best = ev.best_f1_threshold(ev.pr_curve(scores, labels)).first()
    n = test_scored.count()
    pos = test_scored.where(F.col("is_important") == 1).count()
    return {"auc": auc.auc, "ap": ap.ap, "best_f1": best.best_f1 if best else None,
            "best_thr": best.best_thr if best else None, "n_test": n, "pos_rate_test": pos / n if n else None}


def _register(spark, store_dir, kind, model, train, test, cols) -> DataFrame:
    trained_at = _now()
    path = f"{store_dir}/models/{kind}/{trained_at.replace(':', '')}"
    save_model(spark, model, path, METHODS[kind])
    reloaded = load_model(spark, path)
    scored = reloaded.predict(test).checkpoint(eager=True)
    m = evaluate_scores(scored, kind)
    row = [(kind, trained_at, m["auc"], m["ap"], m["best_f1"], m["best_thr"], train.count(), m["n_test"],
            m["pos_rate_test"], json.dumps(cols))]
    metrics = spark.createDataFrame(row, schemas.MODEL_METRICS)
    table = SnapshotTable(spark, f"{store_dir}/model_metrics", schemas.MODEL_METRICS)
    current = table.read()
    version = table.commit(metrics if current is None else current.unionByName(metrics))
    return table.read(version).where((F.col("model") == kind) & (F.col("trained_at") == trained_at))


def register_model(spark: SparkSession, tables_dir: str, model: str = "rf", n_trees: int = 300, cv: int = 5,
                   seed: int = 42, store_dir: str | None = None) -> DataFrame:
    """Train, save (pipelines, calibrators, ordered feature list), reload, evaluate the reloaded
    model on the test rows and append its metrics row; returns that row."""
    store_dir = store_dir or work_dir(spark, "model_store")
    fitted, train, test, cols = trained_model(spark, tables_dir, model, n_trees, None if model == "rf" else 20,
                                              cv, seed)
    return _register(spark, store_dir, model, fitted, train, test, cols)


REPORT = "report string, key string, value double"


def calibration_report(spark: SparkSession, tables_dir: str, model: str = "rf", n_trees: int = 300, cv: int = 5,
                       seed: int = 42, store_dir: str | None = None) -> DataFrame:
    """Reliability bins and confusion matrices (at 0.5 and at the model's stored threshold) of a
    calibrated model on the time-split test rows, written as CSV reports; returned in long form."""
    store_dir = store_dir or work_dir(spark, "model_store")
    t = Tables(spark, tables_dir)
    fitted, train, test, cols = trained_model(spark, tables_dir, model, n_trees, None if model == "rf" else 20,
                                              cv, seed)
    path = f"{store_dir}/models/{model}/report"
    save_model(spark, fitted, path, METHODS[model])
    scored = load_model(spark, path).predict(test)
    # The fold models run once; every report below reads the scored rows.
    ls = scored.select(F.lit(model).alias("model"), "id", F.col("score").alias("s"),
                       F.col("is_important").alias("y")).checkpoint(eager=True)
    stored = sc.latest_threshold(t.model_metrics).where(F.col("model") == model).select("eval_thr").first()
    thr = float(stored.eval_thr) if stored else 0.5
    bins = ev.reliability_bins(ls)
    write_report_csv(bins, f"{store_dir}/reports/{model}/reliability")
    parts = [bins.select(F.lit("reliability").alias("report"), F.concat(F.lit("bin "), F.col("bin").cast("string"),
                                                                       F.lit(" "), F.lit(k)).alias("key"),
                         F.col(k).cast("double").alias("value"))
             for k in ("n", "mean_p", "hit_rate", "center")]
    for name, value in (("confusion@0.5", 0.5), ("confusion@stored", thr)):
        cm = ev.confusion_matrix(ls, value)
        write_report_csv(cm, f"{store_dir}/reports/{model}/{name.replace('@', '_at_')}")
        parts += [cm.select(F.lit(name).alias("report"), F.lit(k).alias("key"), F.col(k).cast("double").alias("value"))
                  for k in ("tn", "fp", "fn", "tp", "precision", "recall", "f1")]
        parts.append(spark.createDataFrame([(name, "threshold", float(value))], REPORT))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def score_features(model: fo.CalibratedModel, features: DataFrame) -> DataFrame:
    """Calibrated probability of every feature row. Gaps stay gaps: the model fills them as it learnt in training."""
    rows = features.select("id", *[F.col(c).try_cast("double").alias(c) for c in model.columns], F.lit(None).cast("int").alias("is_important"))
    return model.predict(rows, "risk_score").select("id", "risk_score")


def train_risk_models(spark: SparkSession, tables_dir: str, n_trees: int = 300, cv: int = 5, seed: int = 42,
                      store_dir: str | None = None) -> DataFrame:
    """Train, calibrate, evaluate and register rf and brf; score every feature row with quantile
    buckets; publish the balanced model's scores. Returns the two new metrics rows."""
    from alertlake.plans.scoring import previously_published, publish_scores

    store_dir = store_dir or work_dir(spark, "model_store")
    t = Tables(spark, tables_dir)
    metrics = None
    scored_at = _now()
    scores = SnapshotTable(spark, f"{store_dir}/scores", SCORES)
    all_scores = None
    split = split_training(spark, tables_dir)
    for kind in ("rf", "brf"):
        fitted, train, test, cols = trained_model(spark, tables_dir, kind, n_trees, None if kind == "rf" else 20,
                                                  cv, seed, split=split)
        row = _register(spark, store_dir, kind, fitted, train, test, cols)
        metrics = row if metrics is None else metrics.unionByName(row)
        s = score_features(fitted, t.feature_rows).select(F.lit(kind).alias("model"), "id", "risk_score",
                                                          F.lit(scored_at).alias("scored_at"))
        all_scores = s if all_scores is None else all_scores.unionByName(s)
    # Predict once; the quantile cut-offs below read the scores several times.
    all_scores = all_scores.checkpoint(eager=True)
    legacy = all_scores.select("model", "id", "risk_score", F.lit(None).cast("string").alias("risk_bucket"),
                               "scored_at", *[F.lit(None).cast(ty).alias(c) for c, ty in
                                              (("pred_proba", "double"), ("pred_class", "int"), ("actual", "int"),
                                               ("score", "double"), ("bucket", "string"))])
    bucketed = sc.quantile_buckets(legacy).select("model", "id", F.col("score").alias("risk_score"),
                                                  F.col("bucket").alias("risk_bucket"))
    version = scores.commit(bucketed.withColumn("scored_at", F.when(F.col("id").isNotNull(), F.lit(scored_at))))
    published = scores.read(version).where(F.col("model") == "brf")
    publish_scores(spark, store_dir, published, previously_published(spark, store_dir, t.alert_scores))
    return metrics


def score_and_publish_delta(spark: SparkSession, tables_dir: str, n_trees: int = 300,
                            cv: int = 5, seed: int = 42, publish: str = "brf",
                            store_dir: str | None = None) -> DataFrame:
    """Per model, score every feature row without a score of that model (nulls as 0), bucket with
    the delta profile (Medium at max(0.5, the model's stored threshold)), upsert into the score
    table, then publish one model. Returns the rows scored in this run."""
    from alertlake.plans.scoring import previously_published, publish_scores

    store_dir = store_dir or work_dir(spark, "model_store")
    t = Tables(spark, tables_dir)
    table = SnapshotTable(spark, f"{store_dir}/scores", SCORES)
    stored = table.read()
    thresholds = sc.latest_threshold(t.model_metrics)
    scored_at = _now()
    # Scores of earlier runs are in the store; the first run starts from the given table.
    current = (t.alert_scores if stored is None else stored).select("model", "id", "risk_score", "risk_bucket", "scored_at")
    new_rows = None
    split = split_training(spark, tables_dir)
    for kind in ("rf", "brf"):
        todo = sc.score_rows_unscored(t.feature_rows, current, kind)
        fitted, _, _, _ = trained_model(spark, tables_dir, kind, n_trees, None if kind == "rf" else 20, cv, seed, split=split)
        s = score_features(fitted, todo.fillna(0))
        thr = thresholds.where(F.col("model") == kind).select("best_thr").first()
        med = max(0.5, float(thr.best_thr)) if thr and thr.best_thr is not None else 0.5
        crit, high, _ = PROFILES["delta"]
        s = s.select(F.lit(kind).alias("model"), "id", "risk_score",
                     bucket("risk_score", crit, high, med).alias("risk_bucket"), F.lit(scored_at).alias("scored_at"))
        new_rows = s if new_rows is None else new_rows.unionByName(s)
    new_rows = new_rows.checkpoint(eager=True)
    # The new rows are those without a stored score, so only scores without an id can be stored already.
    again = current.where(F.col("id").isNull()).join(new_rows.where(F.col("id").isNull()).select("model"), "model", "left_anti")
    merged = current.where(F.col("id").isNotNull()).unionByName(again).unionByName(new_rows)
    version = table.commit(merged)
    published = table.read(version).where(F.col("model") == publish)
    publish_scores(spark, store_dir, published, previously_published(spark, store_dir, t.alert_scores))
    return new_rows


SCORED_CSV_KEEP = ["id", "timestamp", "rule_level", "rule_description", "srcip", "dstip"]


def score_table_to_csv(spark: SparkSession, tables_dir: str, model_dir: str, out_dir: str | None = None,
                       keep_cols=tuple(SCORED_CSV_KEEP), prob_column: str = "risk_score") -> DataFrame:
    """Score every stored alert with the saved model at ``model_dir`` after feature derivation,
    address enrichment and ATT&CK flags, aligned to the model's feature list (missing -> 0), and
    write the chosen columns, the score, the model path and the feature count as CSV.
    Returns the written table."""
    from alertlake.operators.features import event_features
    from alertlake.sources.sinks import CSV_TEXT, write_csv

    t = Tables(spark, tables_dir)
    model = load_model(spark, model_dir)
    frame = event_features(t.alert_events, t.mitre_lookup)
    present = set(frame.columns)
    # Zero fill: missing model columns are 0, nulls and infinities in present ones are 0.
    filled = []
    for c in model.columns:
        if c in present:
            v = F.col(c).try_cast("double")
            filled.append(F.coalesce(F.when(~F.isnan(v) & (F.abs(v) != float("inf")), v), F.lit(0.0)).alias(c))
        else:
            filled.append(F.lit(0.0).alias(c))
    inputs = frame.select(*[F.col(c).alias(f"_keep_{c}") for c in keep_cols], *filled,
                          F.lit(None).cast("int").alias("is_important"))
    scored = model.predict(inputs, prob_column)
    out = scored.select(*[F.col(f"_keep_{c}").alias(c) for c in keep_cols], prob_column,
                        F.lit(model_dir).alias("model_path"),
                        F.lit(len(model.columns)).alias("n_features"))
    path = write_csv(out, out_dir or work_dir(spark, "scored_csv"))
    schema = ", ".join([f"{c} {frame.schema[c].dataType.simpleString()}" for c in keep_cols]
                       + [f"{prob_column} double", "model_path string", "n_features int"])
    return spark.read.schema(schema).options(**CSV_TEXT, multiLine=True).csv(path)
