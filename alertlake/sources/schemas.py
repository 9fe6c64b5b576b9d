"""Declared schemas of every table the jobs read or write.

Schemas are never inferred: a reader applies the declared struct so that a
missing column reads as null and a type drift fails loudly.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import types as T


def _struct(ddl: str) -> str:
    # Schemas are kept as DDL text; ``struct_of`` turns them into a StructType
    # once a session exists.
    return " ".join(ddl.split())


@lru_cache(maxsize=None)
def struct_of(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)


ALERT_LINES = _struct("file_path string, line_no bigint, line string")

ALERT_EVENTS = _struct(
    "_id string, _index string, _version int, timestamp string, agent_ip string, agent_name string, "
    "agent_id string, manager_name string, srcip string, dstip string, data_id string, "
    "rule_firedtimes int, rule_mail int, rule_level int, rule_description string, "
    "rule_groups array<string>, rule_id string, location string, decoder_parent string, "
    "decoder_name string, alert_id string, full_log string, raw_timestamp string, sort bigint, "
    "srcport string, dstport string, proto string"
)

ALERT_LABELS = _struct("id string, is_important int")

ALERT_SCORES = _struct(
    "model string, id string, risk_score double, risk_bucket string, scored_at string, "
    "pred_proba double, pred_class int, actual int, score double, bucket string"
)

ALERT_INBOX = _struct(
    "id string, rule_level int, rule_description string, source_ip string, destination_ip string, "
    "timestamp string"
)

ALERT_STAGING = _struct(
    "id string, rule_level int, rule_description string, source_ip string, destination_ip string, "
    "timestamp string, risk_score double, risk_bucket string"
)

BASE_FEATURE_COLUMNS = [
    "rule_level", "dst_port", "is_suricata", "is_ssh", "is_nmap", "kw_malware", "kw_exploit",
    "kw_brute", "kw_ransom", "kw_shellcode", "proto_code", "hour", "src_private", "dst_private",
]
BURST_FEATURE_COLUMNS = ["src_hourly_count", "src_distinct_dstport_hour", "pair_hourly_count"]

FEATURE_ROWS = _struct(
    "id string, rule_level int, dst_port int, is_suricata int, is_ssh int, is_nmap int, "
    "kw_malware int, kw_exploit int, kw_brute int, kw_ransom int, kw_shellcode int, "
    "proto_code int, hour int, src_private int, dst_private int, src_hourly_count bigint, "
    "src_distinct_dstport_hour bigint, pair_hourly_count bigint"
)

MODEL_METRICS = _struct(
    "model string, trained_at string, auc double, ap double, best_f1 double, best_thr double, "
    "n_train bigint, n_test bigint, pos_rate_test double, features_json string"
)

MITRE_LOOKUP = _struct(
    "desc_key string, technique_id string, tactic string, technique string, subtechnique string, "
    "mitre_url string"
)

SURVEY_RESPONSES = _struct(
    "id bigint, analyst_id string, submitted_at string, statement_2_1 string, statement_2_2 string, "
    "statement_2_3 string, statement_2_4 string, statement_2_5 string"
)

MODEL_INPUTS = _struct("model string, position int, feature string, fill_value double")

MODEL_TREES = _struct(
    "model string, tree int, node int, feature string, threshold double, left_node int, right_node int, "
    "probability double"
)

MODEL_CATEGORIES = _struct("model string, feature string, value string, code int")

FEATURE_IMPORTANCE = _struct("model string, feature string, importance double, trained_at string")

TABLES: dict[str, str] = {
    "alert_lines": ALERT_LINES,
    "alert_events": ALERT_EVENTS,
    "alert_labels": ALERT_LABELS,
    "alert_scores": ALERT_SCORES,
    "alert_inbox": ALERT_INBOX,
    "alert_staging": ALERT_STAGING,
    "feature_rows": FEATURE_ROWS,
    "model_metrics": MODEL_METRICS,
    "mitre_lookup": MITRE_LOOKUP,
    "model_inputs": MODEL_INPUTS,
    "model_trees": MODEL_TREES,
    "model_categories": MODEL_CATEGORIES,
    "survey_responses": SURVEY_RESPONSES,
}

# The nested shape of one raw alert object, as the fixed field mapping reads it.
# Ports and ids arrive as JSON strings or numbers; reading them as string keeps
# the JSON text of a number.
RAW_ALERT = _struct(
    "id string, timestamp string, location string, full_log string, srcip string, dstip string, "
    "srcport string, dstport string, proto string, "
    "rule struct<id:string, level:int, description:string, groups:array<string>, firedtimes:int, "
    "mail:boolean>, "
    "agent struct<id:string, name:string, ip:string>, manager struct<name:string>, "
    "decoder struct<name:string, parent:string>, predecoder struct<timestamp:string>, "
    "source struct<ip:string, port:string>, destination struct<ip:string, port:string>, "
    "data struct<id:string, srcip:string, dstip:string, srcport:string, dstport:string, "
    "src_ip:string, dest_ip:string, src_port:string, dest_port:string, proto:string, "
    "protocol:string>"
)
