"""Display labels and severity levels for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    concat,
    format_number,
    format_string,
    lit,
    when,
)

# Thresholds for anomalous and critical days, in standard deviations from the store's mean.
ANOMALY_Z_THRESHOLD = 2
CRITICAL_Z_THRESHOLD = 3

SEVERITIES = ("critical", "high", "medium", "unknown")


def severity(z_score_col: str = "z_score") -> Column:
    """Map the absolute z-score to one of SEVERITIES."""
    abs_z_score = F.abs(z_score_col)
    return (
        when(abs_z_score > CRITICAL_Z_THRESHOLD, "critical")
        .when(abs_z_score > ANOMALY_Z_THRESHOLD, "high")
        .when(abs_z_score.isNotNull(), "medium")
        .otherwise("unknown")
        .alias("severity")
    )


def store_label() -> Column:
    return concat(lit("Store "), "store_id").alias("store_label")


def product_label() -> Column:
    return concat(lit("Product "), "product_id").alias("product_label")


def product_code() -> Column:
    """Return 'P' followed by the product ID, zero-padded to three characters and never truncated."""
    return format_string("P%03d", "product_id").alias("product_code")


def format_with_thousands(column: str, decimals: int = 0) -> Column:
    """Format a numeric column with comma thousands separators, aliased as `<column>_text`.

    Rounds half to even and keeps trailing zeros. Values that round to zero have no sign.
    """
    return format_number(bround(column, decimals), decimals).alias(f"{column}_text")
