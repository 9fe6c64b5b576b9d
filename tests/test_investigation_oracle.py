"""Investigation and tuning jobs against their reference SQL, and on rows made up for the test."""

import pytest

from alertlake.operators import investigation, tuning
from alertlake.plans import investigation as jobs

JOBS = ["feature_drift", "important_alert_context", "log_patterns", "rule_muting_plan", "source_profiles", "volume_spikes"]


@pytest.mark.parametrize("name", JOBS)
def test_job_on_empty_tables(spark, sf_dir, tmp_path, name):
    for table in ("alert_events", "alert_labels", "alert_scores", "mitre_lookup", "feature_rows"):
        spark.read.parquet(f"{sf_dir}/{table}.parquet").limit(0).write.parquet(str(tmp_path / f"{table}.parquet"))
    rows = getattr(jobs, name)(spark, str(tmp_path)).collect()
    assert len(rows) == (len(jobs.DRIFT_FEATURES) if name == "feature_drift" else 0)


EVENT = "_id string, srcip string, timestamp string, rule_id string, dstip string, rule_level int"


def test_context_counts_both_ends_and_other_copies(spark):
    # Made-up alerts around the important one, a, and its second copy.
    events = spark.createDataFrame([
        ("a", "s", "2026-03-01T12:00:00", "r1", "d1", 9), ("a", "s", "2026-03-01T12:00:00", "r1", "d1", 9),
        ("b", "s", "2026-03-01T11:00:00", "r2", "", 3), (None, "s", "2026-03-01T13:00:00", "r3", "d2", 4),
        ("c", "s", "2026-03-01T10:59:59", "r4", "d3", 15), ("d", "t", "2026-03-01T12:00:00", "r5", "d4", 15),
        ("e", "u", "2026-03-01T23:59:59", "r1", "d1", 2),
    ], EVENT)
    labels = spark.createDataFrame([("a", 1), ("b", 0), ("e", 1)], "id string, is_important int")
    rows = [tuple(r)[3:] for r in investigation.alert_context(events, labels).orderBy("id").collect()]
    assert rows == [(1, 2, 3, 2, 9), (1, 2, 3, 2, 9), (0, 0, 0, 0, None)]


def test_context_leaves_the_alert_itself_out(spark):
    # Made-up alerts on both sides of midnight, so in two blocks of time.
    events = spark.createDataFrame([
        ("a", "s", "2026-03-02T00:00:10", "r1", "d1", 12), ("b", "s", "2026-03-01T23:30:00", "r2", "d1", 5),
        ("c", "s", "2026-03-02T00:00:10", None, None, None),
    ], EVENT)
    labels = spark.createDataFrame([("a", 1)], "id string, is_important int")
    assert [tuple(r)[3:] for r in investigation.alert_context(events, labels).collect()] == [(1, 1, 1, 1, 5)]


def test_patterns_keep_everything_but_words_with_digits(spark):
    text = "Mar 5  web-03\tsshd[91]: denied\n"
    events = spark.createDataFrame([("x", text, "r", None), ("w", text.strip(), None, None), ("v", " \t", "r", None)],
                                   "_id string, full_log string, rule_id string, timestamp string")
    assert [tuple(r) for r in tuning.log_patterns(events).collect()] == [("Mar # # # denied", 2, 1, None, None, "w")]


def test_drift_is_symmetric_and_zero_for_equal_rows(spark):
    low = spark.createDataFrame([(1, None), (2, 3), (2, 3)], "a int, b int")
    high = spark.createDataFrame([(2, None), (5, None)], "a int, b int")
    there, back, same = ({r.feature: r["shift"] for r in tuning.feature_drift(x, y, ["a", "b"]).collect()}
                         for x, y in ((low, high), (high, low), (low, low)))
    assert there == back == {"a": 0.5, "b": None} and same == {"a": 0.0, "b": 0.0}
