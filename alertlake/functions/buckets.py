"""Risk buckets: Critical / High / Medium / Low by ``>=`` cut-offs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Named cut-off profiles (Critical, High, Medium). "delta" takes its Medium
# cut-off from the model's stored decision threshold, see scoring.bucketize_scores.
PROFILES: dict[str, tuple[float, float, float]] = {
    "report": (0.90, 0.70, 0.40),
    "online": (0.95, 0.85, 0.50),
    "anomaly": (0.95, 0.80, 0.50),
    "delta": (0.99, 0.90, 0.50),
}

SEVERITY_ORDER = ["Critical", "High", "Medium", "Low"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucket(score, crit, high, med, null_as: str | None = None) -> Column:
    """Bucket a score by cut-offs (numbers or columns); NaN counts as null."""
    s = _col(score)
    s = F.when(~F.isnan(s), s)
    b = (
        F.when(s >= crit, "Critical")
        .when(s >= high, "High")
        .when(s >= med, "Medium")
        .when(s.isNotNull(), "Low")
    )
    if null_as is not None:
        b = F.coalesce(b, F.lit(null_as))
    return b


def profile_bucket(score, profile: str = "report", null_as: str | None = None) -> Column:
    crit, high, med = PROFILES[profile]
    return bucket(score, crit, high, med, null_as)


def severity_rank(c) -> Column:
    """0 for Critical ... 3 for Low, 4 for any other value."""
    b = _col(c)
    expr = F.lit(4)
    for i, name in reversed(list(enumerate(SEVERITY_ORDER))):
        expr = F.when(b == name, i).otherwise(expr)
    return expr


def mean_rounded(c, digits: int) -> Column:
    """Mean of non-null values rounded half away from zero, computed in decimal.

    Summing decimals is exact and independent of row order, so a mean that
    lies exactly on a half rounds the same way on every run and cluster size.
    """
    return F.round(F.avg(_col(c).cast("decimal(30,18)")), digits).cast("double")
