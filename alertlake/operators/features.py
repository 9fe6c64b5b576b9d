"""Feature engineering on stored alerts.

All features are single ``select`` projections of built-in expressions except
the burst counts, which group by (source, hour) and (source, destination,
hour) and join the counts back: the grouping aggregates partially before its
shuffle and AQE splits a skewed (source, hour) group, which a window over the
same keys could not do.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertlake.functions.ip import prefix_private, with_parsed_ip
from alertlake.functions.time import hour_of
from alertlake.operators.joins import broadcast_if_small
from alertlake.operators.ranking import top_k
from alertlake.operators.triage import ascii_lower
from alertlake.sources.schemas import BASE_FEATURE_COLUMNS, BURST_FEATURE_COLUMNS

# Description keywords of the base features, each a 0/1 column.
BASE_KEYWORDS = {
    "is_nmap": "nmap",
    "kw_malware": "malware",
    "kw_exploit": "exploit",
    "kw_brute": "brute",
    "kw_ransom": "ransom",
    "kw_shellcode": "shellcode",
}
# Protocol codes of the base features; anything else is 0.
PROTO_CODES = {"tcp": 1, "udp": 2, "icmp": 3, "http": 4}
# Description flags of the delta features: plain substrings, and is_http which
# needs "http" followed by a space, "-" or ":".
DELTA_KEYWORDS = {"is_nmap": "nmap", "is_ssh": "ssh", "is_brute": "brute", "is_dns": "dns", "is_https": "https"}
HTTP_MARKERS = ["http ", "http-", "http:"]


def _flag(cond: Column) -> Column:
    return F.when(F.coalesce(cond, F.lit(False)), 1).otherwise(0)


def leading_int(c) -> Column:
    """Integer of the leading digits: null or "" give null, no leading digit gives 0."""
    s = F.col(c) if isinstance(c, str) else c
    digits = F.regexp_extract(s, r"^[0-9]+", 0)
    return F.when(s.isNull() | (s == ""), F.lit(None).cast("int")).otherwise(
        F.when(digits == "", F.lit(0)).otherwise(digits.try_cast("int"))
    )


def numeric_int(c) -> Column:
    """Integer of an all-digit text (optionally signed); null otherwise."""
    s = F.col(c) if isinstance(c, str) else c
    return F.when(s.rlike(r"^[+-]?[0-9]+\z"), s.try_cast("int"))


def unfeaturised(events: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Stored alerts with an id and no feature row yet."""
    rows = events.where(F.col("_id").isNotNull())
    if existing is not None:
        rows = rows.join(existing.select(F.col("id").alias("_id")), "_id", "left_anti")
    return rows


def base_features(events: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """The 14 base model features of every stored alert without a feature row."""
    rows = unfeaturised(events, existing)
    desc = ascii_lower("rule_description")
    suricata = F.exists(F.col("rule_groups"), lambda g: ascii_lower(g).contains("suricata")) | ascii_lower(
        "location"
    ).contains("/suricata/")
    ssh = desc.contains("ssh") | desc.startswith("pam:") | (F.col("dstport") == "22")
    proto = ascii_lower("proto")
    code = F.lit(0)
    for name, value in reversed(list(PROTO_CODES.items())):
        code = F.when(proto == name, value).otherwise(code)
    cols = {
        "rule_level": F.coalesce(F.col("rule_level"), F.lit(0)),
        "dst_port": leading_int("dstport"),
        "is_suricata": _flag(suricata),
        "is_ssh": _flag(ssh),
        **{name: _flag(desc.contains(word)) for name, word in BASE_KEYWORDS.items()},
        "proto_code": code,
        "hour": hour_of("timestamp"),
        "src_private": prefix_private("srcip"),
        "dst_private": prefix_private("dstip"),
    }
    return rows.select(F.col("_id").alias("id"), *[cols[c].cast("int").alias(c) for c in BASE_FEATURE_COLUMNS])


def delta_features(events: DataFrame, existing: DataFrame | None = None, limit: int = 200_000) -> DataFrame:
    """Newest unfeaturised alerts with integer ports, description flags and nullable private flags."""
    rows = unfeaturised(events, existing)
    newest = top_k(rows, [F.col("timestamp").desc_nulls_last(), F.col("_id").desc_nulls_last()], limit)
    desc = F.lower(F.coalesce(F.col("rule_description"), F.lit("")))
    http = F.lit(False)
    for marker in HTTP_MARKERS:
        http = http | desc.contains(marker)
    flags = {name: _flag(desc.contains(word)) for name, word in DELTA_KEYWORDS.items()}
    flags["is_http"] = _flag(http)
    newest, src = with_parsed_ip(newest, "srcip")
    newest, dst = with_parsed_ip(newest, "dstip")
    return newest.select(
        F.col("_id").alias("id"), "timestamp", "rule_level", "rule_description",
        F.col("srcip").alias("source_ip"), F.col("dstip").alias("destination_ip"),
        numeric_int("srcport").alias("src_port"), numeric_int("dstport").alias("dst_port"),
        "proto", "agent_id", "agent_name", "decoder_name",
        *[flags[c].alias(c) for c in ["is_nmap", "is_ssh", "is_brute", "is_dns", "is_http", "is_https"]],
        src.is_private().alias("src_private"),
        dst.is_private().alias("dst_private"),
    )


def burst_counts(events: DataFrame) -> DataFrame:
    """Per stored alert row: the three burst counts (0 for rows that do not qualify).

    Eligible rows have a non-empty source and a timestamp; the hour key is the
    first 13 timestamp characters. Rows with a null destination count toward
    their neighbours but get 0, 0, 0 themselves.
    """
    base = events.select(
        "_id", "srcip", "dstip", F.substring("timestamp", 1, 13).alias("hour_key"),
        numeric_int("dstport").alias("_port"),
        ((F.col("srcip").isNotNull()) & (F.col("srcip") != "") & F.col("timestamp").isNotNull()).alias("_ok"),
    )
    # One partial-aggregated pass at (source, hour, destination, port) grain
    # feeds both roll-ups; a hot source collapses to one row per port map-side.
    fine = base.where("_ok").groupBy("srcip", "hour_key", "dstip", "_port").agg(F.count(F.lit(1)).alias("_c"))
    per_src = fine.groupBy("srcip", "hour_key").agg(
        F.sum("_c").alias("src_hourly_count"),
        F.count_distinct("_port").alias("src_distinct_dstport_hour"),
    )
    per_pair = fine.where(F.col("dstip").isNotNull()).groupBy("srcip", "dstip", "hour_key").agg(
        F.sum("_c").alias("pair_hourly_count")
    )
    scored = (
        base.join(per_src, ["srcip", "hour_key"], "left")
        .join(per_pair, ["srcip", "dstip", "hour_key"], "left")
    )
    keep = F.col("_ok") & F.col("dstip").isNotNull()
    return scored.select(
        "_id", *[F.when(keep, F.coalesce(F.col(c), F.lit(0))).otherwise(0).cast("bigint").alias(c)
                 for c in BURST_FEATURE_COLUMNS]
    )


def burst_features(events: DataFrame, feature_ids: DataFrame) -> DataFrame:
    """One row per feature row: its id and the burst counts of its alert (0 when it has none)."""
    # Alerts without an id count toward their neighbours.
    counts = burst_counts(events).where(F.col("_id").isNotNull()).withColumnRenamed("_id", "id")
    # An id stored more than once takes the largest counts among its rows.
    counts = counts.groupBy("id").agg(*[F.max(c).alias(c) for c in BURST_FEATURE_COLUMNS])
    return feature_ids.select("id").join(counts, "id", "left").select(
        "id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in BURST_FEATURE_COLUMNS]
    )


def online_features(alerts: DataFrame) -> DataFrame:
    """Model input from the six-column alert alone; invalid or null values become -1."""
    rows = alerts.where(F.col("id").isNotNull())
    rows, src = with_parsed_ip(rows, "source_ip")
    rows, dst = with_parsed_ip(rows, "destination_ip")

    def d(c: Column) -> Column:
        return F.coalesce(c.cast("double"), F.lit(-1.0))

    return rows.select(
        "id",
        d(F.col("rule_level")).alias("rule_level"),
        d(_flag(F.lower(F.col("rule_description")).contains("nmap"))).alias("is_nmap"),
        d(src.is_private()).alias("src_private"),
        d(dst.is_private()).alias("dst_private"),
        d(hour_of("timestamp")).alias("hour"),
        d(src.as_double()).alias("srcip_int"),
        d(dst.as_double()).alias("dstip_int"),
    )


def enrich_ips(events: DataFrame) -> DataFrame:
    """Integer value and private flag of the source and destination address."""
    rows = events.where(F.col("_id").isNotNull()).select("_id", "srcip", "dstip")
    rows, src = with_parsed_ip(rows, "srcip")
    rows, dst = with_parsed_ip(rows, "dstip")
    return rows.select(
        F.col("_id").alias("id"), "srcip", "dstip",
        src.as_decimal_text().alias("src_ip_int"), dst.as_decimal_text().alias("dst_ip_int"),
        src.is_private().alias("src_private"), dst.is_private().alias("dst_private"),
    )


def mitre_enrich(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """Technique and tactic by lower-cased description (exact text match)."""
    lk = lookup.select(
        F.col("desc_key").alias("_key"), F.col("technique_id").alias("mitre_id"),
        F.col("tactic").alias("mitre_tactic"), F.col("technique").alias("mitre_technique"),
        F.col("subtechnique").alias("mitre_subtechnique"), "mitre_url",
    )
    rows = events.where(F.col("_id").isNotNull()).select(
        F.col("_id").alias("id"), "rule_description", F.lower("rule_description").alias("_key")
    )
    return rows.join(broadcast_if_small(lk), "_key", "left").select(
        "id", "rule_description", "mitre_id", "mitre_tactic", "mitre_technique", "mitre_subtechnique", "mitre_url"
    )


def mitre_missing_id(column: str) -> Column:
    """1 when a technique id is null, blank or the text "null", else 0."""
    mid = F.col(column)
    return _flag(mid.isNull() | (F.trim(F.regexp_replace(mid, r"\s", " ")) == "") | (F.lower(mid) == "null"))


def mitre_missing(enriched: DataFrame) -> DataFrame:
    """missing_id under the scorer's rule and missing_any under the trainer's rule."""
    def empty(c: str) -> Column:
        return F.col(c).isNull() | (F.col(c) == "")

    return enriched.select(
        "id", mitre_missing_id("mitre_id").alias("missing_id"),
        _flag(empty("mitre_tactic") | empty("mitre_technique") | empty("mitre_id")).alias("missing_any"),
    )


STATEMENT_COLUMNS = ["statement_2_1", "statement_2_2", "statement_2_3", "statement_2_4", "statement_2_5"]


def survey_styles(responses: DataFrame) -> DataFrame:
    """Analytic, intuitive or balanced style from five True/False statements."""

    def q(c: str) -> Column:
        return F.when(F.col(c) == "True", 1.0).when(F.col(c) == "False", 0.0).otherwise(0.5)

    q1, q2, q3, q4, q5 = (q(c) for c in STATEMENT_COLUMNS)
    analytic = q1 + q4 + q5
    intuitive = q2 + q3
    balance = analytic - intuitive
    return responses.select(
        "id", "analyst_id", analytic.alias("analytic_score"), intuitive.alias("intuitive_score"),
        balance.alias("cognitive_balance"),
        F.when(balance > 1, "Analytic").when(balance < -1, "Intuitive").otherwise("Balanced").alias("cognitive_style"),
    )


def survey_style_counts(styles: DataFrame) -> DataFrame:
    return styles.groupBy("cognitive_style").agg(F.count(F.lit(1)).alias("n"))


def category_vocabulary(values: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, value, code): distinct non-null values per column, coded by code-point order."""
    stacked = None
    for c in columns:
        part = values.select(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
        stacked = part if stacked is None else stacked.unionByName(part)
    distinct = stacked.where(F.col("value").isNotNull()).distinct()
    # Spark compares strings by their UTF-8 bytes, which is code-point order.
    from alertlake.operators.ranking import rank_rows

    ranked = rank_rows(distinct, ["column"], [F.col("value").asc()], "code")
    return ranked.select("column", "value", (F.col("code") - 1).cast("int").alias("code"))


def encode_categories(df: DataFrame, vocabulary: DataFrame, columns: Sequence[str], id_col: str = "id",
                      suffix: dict[str, str] | None = None) -> DataFrame:
    """Replace each categorical column by its code; null or unseen values give -1."""
    suffix = suffix or {}
    out = df
    for c in columns:
        v = vocabulary.where(F.col("column") == c).select(F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_c_{c}"))
        v = broadcast_if_small(v)
        out = out.join(v, out[c].cast("string") == v[f"_v_{c}"], "left")
        out = out.withColumn(suffix.get(c, f"{c}_code"), F.coalesce(F.col(f"_c_{c}"), F.lit(-1)).cast("int"))
        out = out.drop(f"_v_{c}", f"_c_{c}")
    return out


def median_fills(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Exact median of each column's non-null values (mean of the two middle ones), 0 when all are null.

    One aggregate over the table; only one number per column reaches the driver.
    """
    row = df.agg(*[F.percentile(F.col(c).cast("double"), 0.5).alias(c) for c in columns]).first()
    return {c: (0.0 if row[c] is None else float(row[c])) for c in columns}


def impute(df: DataFrame, fills: dict[str, float], id_col: str = "id") -> DataFrame:
    return df.select(id_col, *[F.coalesce(F.col(c).cast("double"), F.lit(fills[c])).alias(c) for c in fills])


def feature_list(metrics: DataFrame, model: str) -> list[str]:
    """The ordered feature names of the model's newest training run."""
    row = (
        metrics.where(F.col("model") == model)
        .orderBy(F.col("trained_at").desc_nulls_last())
        .select("features_json").first()
    )
    if row is None or row[0] is None:
        return []
    return [str(x) for x in json.loads(row[0])]


def align_features(df: DataFrame, names: Sequence[str], policy: str = "zero", id_col: str = "id") -> DataFrame:
    """One array of doubles per row in the listed order, gaps filled by policy.

    A gap is a null, NaN or text that is no number. ``zero`` fills it with 0, ``sentinel`` with -1 and ``median`` with the
    column's median over ``df``; under these a listed column that ``df`` lacks is 0. ``pipeline`` leaves both null, for a
    model saved with its own fills.
    """
    present = [n for n in dict.fromkeys(names) if n in df.columns]
    numbers = {n: F.nullif(F.col(n).try_cast("double"), F.lit(float("nan"))) for n in present}
    if policy == "median":
        fills = median_fills(df.select(*[v.alias(n) for n, v in numbers.items()]), present) if present else {}
    elif policy in ("zero", "sentinel", "pipeline"):
        fills = dict.fromkeys(present, {"zero": 0.0, "sentinel": -1.0, "pipeline": None}[policy])
    else:
        raise ValueError(f"policy must be 'zero', 'sentinel', 'median' or 'pipeline': {policy!r}")
    absent = F.lit(None if policy == "pipeline" else 0.0)
    items = [F.coalesce(numbers[n], F.lit(fills[n])) if n in numbers else absent for n in names]
    return df.select(id_col, F.array(*items).cast("array<double>").alias("features"))


def event_features(events: DataFrame, lookup: DataFrame | None = None) -> DataFrame:
    """Every stored alert row with all model inputs the store can derive, in one pass.

    Base features, burst counts (one grouped join-back), address integers and
    private flags, and ATT&CK mapping flags (a broadcast lookup). ``_id`` is kept
    as ``id``; id-less rows are scored too.
    """
    desc = ascii_lower("rule_description")
    suricata = F.exists(F.col("rule_groups"), lambda g: ascii_lower(g).contains("suricata")) | ascii_lower(
        "location").contains("/suricata/")
    proto = ascii_lower("proto")
    code = F.lit(0)
    for name, value in reversed(list(PROTO_CODES.items())):
        code = F.when(proto == name, value).otherwise(code)
    bursts = burst_counts(events.select("_id", "srcip", "dstip", "timestamp", "dstport")).select(
        F.col("_id").alias("_bid"), *BURST_FEATURE_COLUMNS)
    base = events.select(
        F.col("_id").alias("id"), "timestamp", "rule_level", "rule_description", "srcip", "dstip",
        F.coalesce(F.col("rule_level"), F.lit(0)).cast("int").alias("rule_level_f"),
        leading_int("dstport").alias("dst_port"),
        _flag(suricata).alias("is_suricata"),
        _flag(desc.contains("ssh") | desc.startswith("pam:") | (F.col("dstport") == "22")).alias("is_ssh"),
        *[_flag(desc.contains(word)).alias(name) for name, word in BASE_KEYWORDS.items()],
        code.alias("proto_code"), hour_of("timestamp").alias("hour"),
        prefix_private("srcip").alias("src_private"), prefix_private("dstip").alias("dst_private"),
    )
    base, src = with_parsed_ip(base, "srcip")
    base, dst = with_parsed_ip(base, "dstip")
    base = base.select(
        *[c for c in base.columns if c not in src.columns() + dst.columns()],
        src.as_double().alias("src_ip_int"), dst.as_double().alias("dst_ip_int"),
        src.is_private().alias("src_ip_private"), dst.is_private().alias("dst_ip_private"),
    )
    if lookup is not None:
        lk = lookup.select(F.col("desc_key").alias("_key"), F.col("technique_id").alias("mitre_id"))
        base = base.withColumn("_key", F.lower("rule_description")).join(broadcast_if_small(lk), "_key",
                                                                          "left").drop("_key")
        base = base.withColumn("mitre_missing", mitre_missing_id("mitre_id")).drop("mitre_id")
    with_bursts = base.join(bursts.dropDuplicates(["_bid"]), base["id"] == bursts["_bid"], "left").drop("_bid")
    return with_bursts.select(
        *[c for c in with_bursts.columns if c not in {"rule_level", "rule_level_f", *BURST_FEATURE_COLUMNS}],
        F.col("rule_level_f").alias("rule_level"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in BURST_FEATURE_COLUMNS],
    )
