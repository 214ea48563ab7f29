"""Quality checks on rows: verdict columns, clean/quarantine split, reject-rate gate."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASSED = "_dq_passed"


def verdict(name: str) -> str:
    """Column that holds the verdict of the check called ``name``."""
    return f"_dq_{name}"


@dataclass(frozen=True)
class Checks:
    """Conditions that rows should meet, by name and in the order of their verdict columns.

    Those named in ``advisory`` only flag a row; all others decide whether it
    passes.  A condition may use the verdict column of an earlier one.
    """

    conditions: dict[str, Column]
    advisory: frozenset[str] = frozenset()

    def __post_init__(self) -> None:
        if unknown := self.advisory - self.conditions.keys():
            raise ValueError(f"advisory checks without a condition: {sorted(unknown)}")

    def annotate(self, df: DataFrame) -> DataFrame:
        """All rows with a boolean verdict per check, then ``_dq_passed``, in one projection.

        ``_dq_passed`` is false if a deciding verdict is false, else NULL if one
        is NULL, else true; verdicts that ``df`` has already are replaced.
        """
        verdicts = [met.cast("boolean").alias(verdict(name)) for name, met in self.conditions.items()]
        deciding = " AND ".join(f"`{verdict(name)}`" for name in self.conditions if name not in self.advisory)
        bare = df.drop(*map(verdict, self.conditions), PASSED)
        return bare.select("*", *verdicts, F.expr(deciding or "true").alias(PASSED))

    def split(self, df: DataFrame, *, on_null: str = "quarantine", keep_warnings: bool = False) -> tuple[DataFrame, DataFrame]:
        """Rows that pass, without verdicts, and the others with all of them.

        ``keep_warnings`` leaves the advisory verdicts on the clean rows.  Rows
        whose overall verdict is NULL are quarantined, so both parts together
        are the input; ``on_null="drop"`` leaves them out of both.
        """
        if on_null not in ("quarantine", "drop"):
            raise ValueError("on_null must be 'quarantine' or 'drop'")
        annotated = self.annotate(df)
        hidden = self.conditions.keys() - (self.advisory if keep_warnings else set())
        rejected = ~is_clean() if on_null == "quarantine" else ~F.col(PASSED)
        return annotated.where(is_clean()).drop(*map(verdict, hidden), PASSED), annotated.where(rejected)


def is_clean(passed: Column | str = PASSED) -> Column:
    """True only for a true verdict; false and NULL both reject."""
    c = F.col(passed) if isinstance(passed, str) else passed
    return c.eqNullSafe(F.lit(True))


def reject_rate_summary(annotated: DataFrame, threshold: float, passed: str = PASSED) -> DataFrame:
    """One-row summary of an annotated frame in a single aggregation pass.

    total_rows, clean_rows (verdict true), rejected_rows (false or NULL),
    rate = rejected / total (0.0 on empty input), threshold and
    gate_passed = rate <= threshold.
    """
    agg = annotated.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(is_clean(passed)).alias("clean_rows"),
    )
    rate = F.when(F.col("total_rows") == 0, F.lit(0.0)).otherwise(
        F.col("rejected_rows").cast("double") / F.col("total_rows").cast("double")
    )
    return (
        agg.withColumn("rejected_rows", F.col("total_rows") - F.col("clean_rows"))
        .withColumn("rate", rate)
        .withColumn("threshold", F.lit(float(threshold)))
        .withColumn("gate_passed", F.col("rate") <= F.col("threshold"))
        .select("total_rows", "clean_rows", "rejected_rows", "rate", "threshold", "gate_passed")
    )


class QualityGateError(RuntimeError):
    """Raised when the reject rate exceeds the gate threshold."""
