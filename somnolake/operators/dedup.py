"""Keep-latest de-duplication of replayed records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def keep_latest(
    df: DataFrame,
    keys: Sequence[str],
    order_desc: Sequence[Column | str],
) -> DataFrame:
    """Keep one row per key: the first by ``order_desc``, each descending, NULLs last.

    NULL keys group together.  A hash of the whole row is the final
    tie-breaker, so the survivor is deterministic even among rows that tie on
    every listed column (fully identical rows may stand for each other).

    Plan shape: ``row_number() == 1`` over a key-partitioned window, which
    Catalyst turns into a ``WindowGroupLimit`` on both sides of the shuffle, so
    a hot key (for example NULL keys of truncated lines, or a shared serial)
    is cut to one row per map partition before it is shuffled.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order_desc]
    tiebreak = scalar_fingerprint(df)
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(
        *[c.desc_nulls_last() for c in cols], tiebreak.desc()
    )
    rn = "__keep_latest_rn"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def scalar_fingerprint(df: DataFrame) -> Column:
    """64-bit hash of a row's atomic-typed columns and of which are NULL (arrays, maps and structs left out)."""
    atomic = [
        F.col(f.name)
        for f in df.schema.fields
        if not isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))
    ]
    return F.xxhash64(*atomic, *[c.isNull() for c in atomic]) if atomic else F.lit(0).cast("long")


def row_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of the named columns, nested ones and NULLs at every level included."""
    written = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    return F.sha2(F.to_json(F.struct(*columns), written), 256)


def rows_not_in(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """``rows`` without those in ``stored``, copy for copy; only digests of the stored rows are shuffled."""
    digest = row_digest(rows.columns).alias("_digest")
    had = stored.groupBy(digest).agg(F.count(F.lit(1)).alias("_had"))
    found = rows.groupBy(digest).agg(F.first(F.struct(*rows.columns)).alias("_row"), F.count(F.lit(1)).alias("_n"))
    missing = (F.col("_n") - F.coalesce("_had", F.lit(0))).cast("int")
    new = found.join(had, "_digest", "left").where(missing > 0)
    return new.select(F.explode(F.array_repeat("_row", missing)).alias("_row")).select("_row.*")
