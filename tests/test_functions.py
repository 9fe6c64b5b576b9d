"""Column expressions against hand-computed cases and the standard library."""

import ipaddress

import pytest
from alertlake.functions.time import in_window, normalized_ts, time_bucket

ADDRESSES = [
    "10.0.0.1", "::1", "missing", "", "172.31.0.1", "172.32.0.1", "127.0.0.1", "203.0.113.7", None, " 10.2.3.4",
    "999.10.1.1", "010.1.1.1", "2001:db8:d926::707e", "fe80::3d5a", "::", "ffff:ffff:ffff:ffff:ffff:ffff:ffff:ffff",
    "::ffff:10.1.2.3", "::ffff:8.8.8.8", "1::", "1:2:3:4:5:6:7:8", "1:2:3:4:5:6:7::", "::1:2:3:4:5:6:7",
    "1:2:3:4:5:6:7:8:9", ":::", "1::2::3", "::1.2.3.4", "fe80::1%eth0", "2001:1::1", "2001:1::3", "2001:3::5",
    "2001:20::1", "2001:200::1", "64:ff9b:1::9", "100::1", "2002::1", "fc00::1", "fdff::1", "fe00::1",
    "192.0.0.9", "192.0.0.8", "255.255.255.255", "8.8.8.8", "1:2:3:4:5:6:1.2.3.4", "FE80::A", "a::b::c", "%x",
]


def _expected(text):
    try:
        a = ipaddress.ip_address(text)
    except (ValueError, TypeError):
        return None, None
    return str(int(a)), int(a.is_private)


@pytest.mark.parametrize("since,until", [
    ("2026-03-05T08:00:00", "2026-03-05T08:00:00"), ("2026-03-05 08:00:00", "2026-03-05 08:00:00"),
    ("2026-03-05", "2026-03-05T08:00:00.5"), (None, "2026-03-05"), ("2026-03-05T07:59:59Z", None),
])
def test_time_window_compares_first_19_characters(spark, since, until):
    ts = ["2026-03-05T08:00:00.900+0000", "2026-03-05 08:00:00", "2026-03-05T08:00:01", "2026-03-05 08:00",
          "2026-03-04T23:59:59.999", None, "2026-03-05T07:59:59", "2026-03-05", "2026-03-05T08:00:00"]
    df = spark.createDataFrame([(t,) for t in ts], "timestamp string")
    got = sorted(r[0] for r in df.where(in_window("timestamp", since, until)).collect())
    expected = sorted(t for t in ts if t is not None and (since is None or t[:19] >= since[:19])
                      and (until is None or t[:19] <= until[:19]))
    assert got == expected


def test_time_buckets_and_normalised_text(spark):
    ts = ["2026-03-05T14:22:01.123+0000", "2026-03-05 14:22", "2026-02-30T10:00:00", "garbage", None,
          "2026-03-05T24:00:00"]
    df = spark.createDataFrame([(t,) for t in ts], "t string")
    rows = df.select(time_bucket("t", "hour"), time_bucket("t", "minute"), time_bucket("t", "day"),
                     normalized_ts("t")).collect()
    assert [tuple(r) for r in rows] == [
        ("2026-03-05 14", "2026-03-05 14:22", "2026-03-05", "2026-03-05 14:22:01"),
        ("2026-03-05 14", "2026-03-05 14:22", "2026-03-05", "2026-03-05 14:22"),
        (None, None, None, "2026-02-30T10:00:00"),
        (None, None, None, "garbage"),
        (None, None, None, None),
        (None, None, None, "2026-03-05T24:00:00"),
    ]
