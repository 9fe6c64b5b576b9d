"""Feature and training-table jobs against their reference SQL."""

import ipaddress
import os

import pytest

from alertlake.plans import features, training

JOBS = {
    "build_base_features": features,
    "build_burst_features": features,
    "mitre_enrich": features,
    "mitre_missing": features,
    "survey_styles": features,
    "survey_style_counts": features,
    "encode_categories": features,
    "impute_features": features,
    "align_features": features,
    "training_set": training,
    "time_split": training,
}


def _python_ip(text):
    try:
        a = ipaddress.ip_address(text)
    except (ValueError, TypeError):
        return None, None
    return str(int(a)), int(a.is_private)


def test_enrich_ips_agrees_with_the_standard_library(spark, odd_dir):
    rows = features.enrich_ips(spark, odd_dir).collect()
    assert rows
    for r in rows:
        assert (r.src_ip_int, r.src_private) == _python_ip(r.srcip), r
        assert (r.dst_ip_int, r.dst_private) == _python_ip(r.dstip), r


def test_online_features_use_minus_one_for_invalid(spark, odd_dir):
    from alertlake.operators.views import alerts_view
    from alertlake.sources.tables import Tables

    def num(v):
        return float(v) if v is not None else -1.0

    expected = []
    for a in alerts_view(Tables(spark, odd_dir).alert_events).collect():
        if a.id is None:
            continue
        s_val, s_priv = _python_ip(a.source_ip)
        d_val, d_priv = _python_ip(a.destination_ip)
        hour = (a.timestamp or "")[11:13]
        nmap = 1.0 if "nmap" in (a.rule_description or "").lower() else 0.0
        expected.append((a.id, num(a.rule_level), nmap, num(s_priv), num(d_priv),
                         float(int(hour)) if len(hour) == 2 and hour.isdigit() else -1.0,
                         num(int(s_val) if s_val is not None else None), num(int(d_val) if d_val is not None else None)))
    got = [tuple(r) for r in features.online_features(spark, odd_dir).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_base_features_rerun_adds_nothing(spark, sf_dir, tmp_path):
    store = str(tmp_path / "store")
    first = features.build_base_features(spark, sf_dir, store_dir=store).count()
    second = features.build_base_features(spark, sf_dir, store_dir=store).count()
    assert first > 0 and second == 0


@pytest.mark.parametrize("small_top_k", [10, 10_000])
def test_delta_features_limit_takes_the_newest(spark, sf_dir, monkeypatch, small_top_k):
    from alertlake.operators import ranking
    from alertlake.operators.features import delta_features
    from alertlake.sources.tables import read_table

    monkeypatch.setattr(ranking, "SMALL_TOP_K", small_top_k)
    events = read_table(spark, sf_dir, "alert_events")
    existing = read_table(spark, sf_dir, "feature_rows")
    candidates = sorted(
        ((r.timestamp, r._id) for r in events.join(existing.select(existing.id.alias("_id")), "_id", "left_anti")
         .where("_id IS NOT NULL").select("timestamp", "_id").collect()),
        key=lambda t: ((t[0] is not None, t[0] or ""), t[1]), reverse=True)
    for k in (50, len(candidates) - 7, len(candidates) + 1):
        got = sorted(r.id for r in delta_features(events, existing, k).select("id").collect())
        assert got == sorted(c[1] for c in candidates[:k]), k


@pytest.mark.parametrize("policy,null_value", [("zero", 0.0), ("sentinel", -1.0)])
def test_align_features_by_hand(spark, sf_dir, policy, null_value):
    import json
    import os

    import duckdb

    metrics = os.path.join(sf_dir, "model_metrics.parquet")
    names = json.loads(duckdb.sql(f"SELECT features_json FROM '{metrics}' WHERE model = 'rf' "
                                  "ORDER BY trained_at DESC LIMIT 1").fetchall()[0][0])
    rows_path = os.path.join(sf_dir, "feature_rows.parquet")
    rel = duckdb.sql(f"SELECT * FROM '{rows_path}'")
    cols = rel.columns
    expected = []
    for r in rel.fetchall():
        d = dict(zip(cols, r))
        expected.append((d["id"], tuple(float(d[n]) if d.get(n) is not None else (null_value if n in d else 0.0)
                                        for n in names)))
    got = [(r.id, tuple(r.features)) for r in features.align_features(spark, sf_dir, policy=policy).collect()]
    assert sorted(got, key=_id_key) == sorted(expected, key=_id_key)


@pytest.mark.parametrize("policy,expected", [
    ("median", [(4.0, 0.0, 1.5), (2.0, 0.0, 1.0), (6.0, 0.0, 2.0)]),
    ("pipeline", [(None, None, None), (2.0, None, 1.0), (6.0, None, 2.0)]),
])
def test_align_features_with_learnt_or_left_gaps(spark, policy, expected):
    from alertlake.operators.features import align_features

    rows = spark.createDataFrame([("a", None, "n/a"), ("b", 2.0, "1"), ("c", 6.0, "2"), ("d", float("nan"), None)],
                                 "id string, level double, port string")
    got = [tuple(r.features) for r in align_features(rows, ["level", "gone", "port"], policy).orderBy("id").collect()]
    assert got == [*expected, expected[0]]


def _id_key(t):
    return t[0] is None, t[0] or "", t[1]


def _int_or_none(text):
    if text is None:
        return None
    if text and (text.isdigit() or (text[0] in "+-" and text[1:].isdigit())):
        return int(text)
    return None


def test_delta_features_by_hand(spark, odd_dir, tmp_path):
    import duckdb

    ev_path = os.path.join(odd_dir, "alert_events.parquet")
    fr_path = os.path.join(odd_dir, "feature_rows.parquet")
    rel = duckdb.sql(f"SELECT * FROM '{ev_path}' WHERE _id IS NOT NULL AND _id NOT IN "
                     f"(SELECT id FROM '{fr_path}' WHERE id IS NOT NULL)")
    cols = rel.columns
    expected = []
    for r in rel.fetchall():
        d = dict(zip(cols, r))
        desc = (d["rule_description"] or "").lower()
        http = int(any(m in desc for m in ("http ", "http-", "http:")))
        expected.append((
            d["_id"], d["timestamp"], d["rule_level"], d["rule_description"], d["srcip"], d["dstip"],
            _int_or_none(d["srcport"]), _int_or_none(d["dstport"]), d["proto"], d["agent_id"], d["agent_name"],
            d["decoder_name"], *[int(w in desc) for w in ("nmap", "ssh", "brute", "dns")], http, int("https" in desc),
            _python_ip(d["srcip"])[1], _python_ip(d["dstip"])[1],
        ))
    got = [tuple(r) for r in features.build_delta_features(spark, odd_dir, store_dir=str(tmp_path)).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
