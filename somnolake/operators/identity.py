"""Pseudonymization of identifiers and the restricted identity map."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnolake.functions.hashing import salted_hash


def pseudonymize(df: DataFrame, salt: str, id_column: str = "patient_id", key_column: str = "patient_key") -> DataFrame:
    """Append the salted pseudonym of ``id_column`` and drop the identifier."""
    return df.withColumn(key_column, salted_hash(id_column, salt)).drop(id_column)


def identity_map(
    df: DataFrame,
    salt: str,
    id_column: str = "patient_id",
    key_column: str = "patient_key",
    created_at: str | None = None,
) -> DataFrame:
    """Distinct non-NULL identifiers as exact text with their pseudonym and a creation time.

    ``distinct`` runs first (partial aggregation before the shuffle), so the
    hash is computed once per identifier.  ``created_at`` fixes the clock;
    by default it is the query's ``current_timestamp()``.
    """
    clock = F.lit(created_at).cast("timestamp") if created_at else F.current_timestamp()
    ids = df.select(id_column).where(F.col(id_column).isNotNull()).distinct()
    return ids.select(
        F.col(id_column),
        salted_hash(id_column, salt).alias(key_column),
        clock.alias("_created_at_utc"),
    )
