"""Clinical indices recomputed from the device values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# AHI severity bands (events per hour): normal < 5 <= mild < 15 <= moderate < 30 <= severe.
AHI_BAND_EDGES = (5.0, 15.0, 30.0)
AHI_BAND_LABELS = ("normal", "mild", "moderate", "severe")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(x: Column | str) -> Column:
    """Strip leading and trailing whitespace, Unicode space separators (such as no-break space) included."""
    return F.regexp_replace(_col(x), r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def round_half_up(x: Column | str, digits: int = 2) -> Column:
    """Round a double to ``digits`` decimals, halves away from zero, on its decimal value.

    The double is first taken to 10 decimal places, which removes binary
    noise such as 16.294999999999998 for a mean that is exactly 16.295, and
    then rounded half up.  NaN stays NaN.
    """
    v = _col(x)
    exact = F.round(v.try_cast("decimal(38,10)"), digits).cast("double")
    return F.when(F.isnan(v), v).otherwise(F.coalesce(exact, F.round(v, digits)))


def severity_band(
    value: Column | str,
    edges: Sequence[float] = AHI_BAND_EDGES,
    labels: Sequence[str] = AHI_BAND_LABELS,
) -> Column:
    """Map a value to the label of the half-open band [edge_i, edge_i+1) it falls in.

    NULL, NaN and negative values give NULL.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("need exactly one more label than edges")
    v = _col(value)
    expr = None
    for edge, label in zip(edges, labels[:-1]):
        cond = v < F.lit(edge)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    expr = expr.otherwise(F.lit(labels[-1]))
    return F.when(v.isNull() | F.isnan(v) | (v < 0), F.lit(None).cast("string")).otherwise(expr)


def event_count(events: Column | str) -> Column:
    """Number of elements of an array; NULL for a NULL array."""
    e = _col(events)
    return F.when(e.isNotNull(), F.size(e))


def event_rate(count: Column | str, minutes: Column | str, digits: int = 2) -> Column:
    """Events per hour: count * 60 / minutes rounded half up; 0.0 for 0 minutes; NULL on NULL."""
    n, m = _col(count), _col(minutes)
    return (
        F.when(n.isNull() | m.isNull(), F.lit(None).cast("double"))
        .when(m == 0, F.lit(0.0))
        .otherwise(round_half_up(n.cast("double") * 60.0 / m.cast("double"), digits))
    )
