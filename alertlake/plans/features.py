"""Feature jobs: base, delta and burst features, address and ATT&CK enrichment, survey styles,
category codes, imputation and alignment to a model's feature list.

Jobs that add to the feature table take ``store_dir``, the folder of the
store that the loading jobs fill too: alerts loaded there are featurised with
those of ``tables_dir``. It defaults to a new folder under the session's
checkpoint folder, so a job run without one writes nothing shared.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.operators import features as ft
from alertlake.operators.views import alerts_view
from alertlake.plans.ingest import alert_store
from alertlake.sources import schemas
from alertlake.sources.store import AppendTable, SnapshotTable, upsert_by_id
from alertlake.sources.tables import Tables, work_dir

DELTA_FEATURES = (
    "id string, timestamp string, rule_level int, rule_description string, source_ip string, "
    "destination_ip string, src_port int, dst_port int, proto string, agent_id string, agent_name string, "
    "decoder_name string, is_nmap int, is_ssh int, is_brute int, is_dns int, is_http int, is_https int, "
    "src_private int, dst_private int"
)
BASE_FEATURES = (
    "id string, rule_level int, dst_port int, is_suricata int, is_ssh int, is_nmap int, kw_malware int, "
    "kw_exploit int, kw_brute int, kw_ransom int, kw_shellcode int, proto_code int, hour int, "
    "src_private int, dst_private int"
)


def feature_table(spark: SparkSession, tables_dir: str, store_dir: str) -> AppendTable:
    """The stored feature rows plus the base-feature batches appended under ``store_dir``."""
    base = Tables(spark, tables_dir).feature_rows.select(*[c for c in schemas.struct_of(BASE_FEATURES).names])
    return AppendTable(spark, f"{store_dir}/base_features", BASE_FEATURES, base=base)


def build_base_features(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                        batch_id: str | None = None) -> DataFrame:
    """Featurise every stored alert without a feature row and append the rows; return them.

    A rerun finds every alert featurised and appends an empty batch.
    """
    store_dir = store_dir or work_dir(spark, "feature_store")
    table = feature_table(spark, tables_dir, store_dir)
    new_rows = ft.base_features(alert_store(spark, tables_dir, store_dir).read(), table.read())
    return table.append(new_rows, batch_id or uuid.uuid4().hex)


def build_delta_features(spark: SparkSession, tables_dir: str, limit: int = 200_000,
                         store_dir: str | None = None) -> DataFrame:
    """Featurise the newest unfeaturised alerts and upsert them by id into the delta feature table.

    Returns the rows of this run.
    """
    store_dir = store_dir or work_dir(spark, "feature_store")
    t = Tables(spark, tables_dir)
    table = SnapshotTable(spark, f"{store_dir}/delta_features", DELTA_FEATURES)
    current = table.read()
    existing = t.feature_rows.select("id")
    if current is not None:
        existing = existing.unionByName(current.select("id"))
    rows = ft.delta_features(alert_store(spark, tables_dir, store_dir).read(), existing, limit)
    version_rows = rows if current is None else upsert_by_id(current, rows)
    version = table.commit(version_rows)
    return table.read(version).join(rows.select("id"), "id", "left_semi")


def build_burst_features(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Burst counts for every feature row, written into the feature table's three burst columns.

    Rows that ``build_base_features`` appended to the store are taken into the table and counted like the others.
    """
    store_dir = store_dir or work_dir(spark, "feature_store")
    table = SnapshotTable(spark, f"{store_dir}/feature_rows", schemas.FEATURE_ROWS)
    current = table.read() or Tables(spark, tables_dir).feature_rows
    appended = feature_table(spark, tables_dir, store_dir).appended().join(current.select("id"), "id", "left_anti")
    features = current.unionByName(
        appended.select("*", *[F.lit(0).cast("bigint").alias(c) for c in schemas.BURST_FEATURE_COLUMNS]))
    # Counted once, for the table and for the result.
    counts = ft.burst_features(alert_store(spark, tables_dir, store_dir).read(), features).checkpoint(eager=True)
    table.commit(upsert_by_id(features, counts.dropDuplicates(["id"]), "id", columns=schemas.BURST_FEATURE_COLUMNS))
    return counts


def online_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Online-scorer model input built from the six-column alert alone."""
    return ft.online_features(alerts_view(Tables(spark, tables_dir).alert_events))


def enrich_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer value and private flag of each alert's addresses."""
    return ft.enrich_ips(Tables(spark, tables_dir).alert_events)


def mitre_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ATT&CK-style technique and tactic by lower-cased description."""
    t = Tables(spark, tables_dir)
    return ft.mitre_enrich(t.alert_events, t.mitre_lookup)


def mitre_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flags for alerts without an ATT&CK-style mapping."""
    return ft.mitre_missing(mitre_enrich(spark, tables_dir))


def survey_styles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cognitive style of each questionnaire response."""
    return ft.survey_styles(Tables(spark, tables_dir).survey_responses)


def survey_style_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questionnaire responses per cognitive style."""
    return ft.survey_style_counts(survey_styles(spark, tables_dir))


CATEGORY_COLUMNS = ["agent_name", "decoder_name", "proto"]
CATEGORY_OUTPUT = {"agent_name": "agent_name_code", "decoder_name": "decoder_name_code", "proto": "proto_value_code"}


def encode_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer codes of agent, decoder and protocol, learnt from the labelled alerts."""
    t = Tables(spark, tables_dir)
    events = t.alert_events
    lab_ids = t.alert_labels.select(F.col("id").cast("string").alias("_id"))
    training = events.join(lab_ids, "_id", "left_semi")
    vocab = ft.category_vocabulary(training, CATEGORY_COLUMNS)
    rows = events.where(F.col("_id").isNotNull()).select(F.col("_id").alias("id"), *CATEGORY_COLUMNS)
    coded = ft.encode_categories(rows, vocab, CATEGORY_COLUMNS, suffix=CATEGORY_OUTPUT)
    return coded.select("id", *CATEGORY_OUTPUT.values())


IMPUTE_COLUMNS = [*schemas.BASE_FEATURE_COLUMNS, *schemas.BURST_FEATURE_COLUMNS]


def impute_features(spark: SparkSession, tables_dir: str, mode: str = "train") -> DataFrame:
    """Fill missing numeric features with the training median, or the batch's own median."""
    from alertlake.models.training import training_rows

    t = Tables(spark, tables_dir)
    features = t.feature_rows
    if mode == "train":
        source = training_rows(features, t.alert_labels, keep_leaky=True)
    elif mode == "batch":
        source = features
    else:
        raise ValueError(f"mode must be 'train' or 'batch': {mode!r}")
    return ft.impute(features, ft.median_fills(source, IMPUTE_COLUMNS))


def align_features(spark: SparkSession, tables_dir: str, model: str = "rf", policy: str = "zero") -> DataFrame:
    """Stored features arranged in the model's training order, gaps filled by policy."""
    t = Tables(spark, tables_dir)
    names = ft.feature_list(t.model_metrics, model)
    return ft.align_features(t.feature_rows, names, policy)
