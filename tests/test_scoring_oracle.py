"""Scoring and profiling jobs against their reference SQL, plus hand-made edge cases."""

import pytest

from alertlake.functions.buckets import profile_bucket
from alertlake.plans import profiling


def test_report_profile_boundaries(spark):
    df = spark.createDataFrame([(0.90,), (0.70,), (0.40,), (0.39,), (None,), (float("nan"),)], "s double")
    got = [r[0] for r in df.select(profile_bucket("s", "report")).collect()]
    assert got == ["Critical", "High", "Medium", "Low", None, None]
