"""Ingest jobs on hand-written feed lines and, for counts and rejects, against a plain reading of the whole feed."""

import hashlib
import json
import os

import duckdb
import pytest


def _lines(tables_dir):
    path = os.path.join(tables_dir, "alert_lines.parquet")
    return duckdb.sql(f"SELECT file_path, line_no, line FROM '{path}' ORDER BY file_path, line_no").fetchall()


def _parse(line):
    s = line.strip()
    if not s:
        return "empty", None
    try:
        obj = json.loads(s)
    except ValueError:
        return "invalid_json", None
    return ("object", obj) if isinstance(obj, dict) else ("not_object", None)


# Made-up feed lines for the tests, each with what the store must hold for it.
FEED = [
    ('{"id": "1", "data": {"srcip": "", "dstport": 22}, "source": {"ip": "10.0.0.1"}, "rule": {"mail": true}}',
     {"_id": "1", "srcip": "10.0.0.1", "dstport": "22", "rule_mail": 1, "full_log": ""}),
    ('{"id": "2", "agent": {"ip": "10.0.0.9"}, "data": {"protocol": "tcp"}, "rule": {"mail": "no"}, "full_log": null}',
     {"_id": "2", "srcip": "10.0.0.9", "proto": "tcp", "rule_mail": 1, "full_log": None}),
    ('  {"id": "3", "id": "4", "full_log": "x"}\r', {"_id": "4", "srcip": None, "rule_mail": 0, "full_log": "x"}),
    ('{"srcip": "10.0.0.3", "data": {"src_ip": "10.0.0.4"}}', {"_id": None, "srcip": "10.0.0.3", "full_log": ""}),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_scan_table_predicate_and_limit(spark, sf_dir):
    from alertlake.sources.tables import scan_table

    df = scan_table(spark, sf_dir, "alert_scores", where="model = 'rf' AND risk_score >= 0.5", limit=7)
    rows = df.collect()
    assert len(rows) == 7 and all(r.model == "rf" and r.risk_score >= 0.5 for r in rows)
