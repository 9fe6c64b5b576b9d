"""Hand-made edge cases with expected values worked out by hand."""

import pytest
from pyspark.sql import functions as F

from alertlake.operators import evaluation as ev
from alertlake.operators import features as ft
from alertlake.sources.schemas import ALERT_EVENTS, SURVEY_RESPONSES, struct_of


def _lines(spark, lines):
    rows = [("f", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_path string, line_no bigint, line string")


def _events(spark, rows):
    names = struct_of(ALERT_EVENTS).names
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, struct_of(ALERT_EVENTS))


def test_private_flags_and_ssh_rules(spark):
    addrs = ["172.31.0.1", "172.32.0.1", "127.0.0.1", "203.0.113.7", None]
    events = _events(spark, [{"_id": str(i), "srcip": a, "rule_description": "PAM: login failed", "_index": "",
                              "_version": 1, "rule_mail": 0} for i, a in enumerate(addrs)])
    base = {r.id: r for r in ft.base_features(events).collect()}
    delta = {r.id: r for r in ft.delta_features(events).collect()}
    assert [base[str(i)].src_private for i in range(5)] == [1, 0, 0, 0, 0]
    assert [delta[str(i)].src_private for i in range(5)] == [1, 0, 1, 1, None]
    assert base["0"].is_ssh == 1 and delta["0"].is_ssh == 0


def test_burst_counts_by_hand(spark):
    rows = [
        {"_id": "1", "srcip": "S", "dstip": "A", "dstport": "22", "timestamp": "2026-03-05T14:01:00"},
        {"_id": "2", "srcip": "S", "dstip": "A", "dstport": "80", "timestamp": "2026-03-05T14:20:00"},
        {"_id": "3", "srcip": "S", "dstip": None, "dstport": "22", "timestamp": "2026-03-05T14:59:59"},
    ]
    events = _events(spark, [dict(r, _index="", _version=1, rule_mail=0) for r in rows])
    got = {r._id: (r.src_hourly_count, r.src_distinct_dstport_hour, r.pair_hourly_count)
           for r in ft.burst_counts(events).collect()}
    assert got == {"1": (3, 2, 2), "2": (3, 2, 2), "3": (0, 0, 0)}


def test_topk_cut_rounds_half_to_even(spark):
    rows = [("baseline", i + 1, str(i), float(25 - i), 1 if i < 3 else 0) for i in range(25)]
    ranked = spark.createDataFrame(rows, "method string, rank bigint, id string, rank_key double, y int")
    out = {r.method: r for r in ev.topk_metrics(ranked).collect()}
    assert out["baseline"].topk_count == 2 and out["baseline"].topk_important == 2
    assert out["rf"].total == 0 and out["rf"].topk_count == 0 and out["rf"].recall == 0.0


def test_undefined_precision_is_null_or_zero(spark):
    scored = spark.createDataFrame([("a", 0.1, 1), ("b", 0.2, 0)], "id string, risk_score double, is_important int")
    window = spark.createDataFrame([("a", "2026-03-05"), ("b", "2026-03-06")], "id string, timestamp string")
    r = ev.precision_recall_at(scored, window, thr=0.5).first()
    assert r.precision is None and r.recall == 0.0 and r.f1 is None
    ls = scored.select(F.lit("m").alias("model"), "id", F.col("risk_score").alias("s"), F.col("is_important").alias("y"))
    c = ev.confusion_matrix(ls, 0.5).first()
    assert (c.precision, c.recall, c.f1) == (0.0, 0.0, 0.0)


def test_reliability_bin_of_one(spark):
    ls = spark.createDataFrame([("m", "a", 1.0, 1), ("m", "b", 0.05, 0)], "model string, id string, s double, y int")
    bins = {r.bin: r for r in ev.reliability_bins(ls).collect()}
    assert set(bins) == {0, 9} and bins[9].center == pytest.approx(0.95)


def test_survey_all_missing_is_balanced(spark):
    df = spark.createDataFrame([(1, "an", None, None, None, None, None, None)], struct_of(SURVEY_RESPONSES))
    r = ft.survey_styles(df).first()
    assert (r.analytic_score, r.intuitive_score, r.cognitive_balance, r.cognitive_style) == (1.5, 1.0, 0.5, "Balanced")


def test_rounding_ties_go_to_even(spark):
    # 1 of 32 is 0.03125 exactly: half-even gives 0.0312; 1 of 800 is 0.125 percent: 0.12
    rows = [("rf", i + 1, str(i), float(100 - i), 1 if i == 0 else 0) for i in range(320)]
    ranked = spark.createDataFrame(rows, "method string, rank bigint, id string, rank_key double, y int")
    out = {r.method: r for r in ev.topk_metrics(ranked, k=0.1).collect()}
    assert out["rf"].precision == 0.0312
    df = spark.createDataFrame([(1, 800)], "a long, b long")
    assert df.select(ev.percent_half_even(F.col("a"), F.col("b"))).first()[0] == 0.12
    df = spark.createDataFrame([(3, 800), (1, 3), (0, 0)], "a long, b long")
    assert [r[0] for r in df.select(ev.percent_half_even(F.col("a"), F.col("b"))).collect()] == [0.38, 33.33, 0.0]
