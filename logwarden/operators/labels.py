"""Derive IP address labels from analyst verdicts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when


def get_ip_labels(verdicts: DataFrame) -> DataFrame:
    """Return ``ip, label, first_review_id`` for every IP address with a decided verdict.

    ``label`` is the latest decided verdict: 1 for an attack, 0 for benign. ``first_review_id`` also
    considers undecided verdicts, so it never changes and is a stable key for a train/test split.
    """
    verdict = struct("reviewed_at", "review_id", "is_attack")
    latest_verdict = F.max(when(col("is_attack").isin(0, 1), verdict))
    return (
        verdicts.filter("ip IS NOT NULL")
        .groupBy("ip")
        .agg(
            latest_verdict["is_attack"].alias("label"),
            F.min("review_id").alias("first_review_id"),
        )
        .filter("label IS NOT NULL")
    )
