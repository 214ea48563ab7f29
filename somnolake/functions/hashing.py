"""Salted SHA-256 pseudonyms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def salted_hash(value: Column | str, salt: str) -> Column:
    """64 lowercase hex digits of SHA-256 over UTF-8(value as text + salt).

    The salt is a plain suffix with no separator, so this is pseudonymization,
    not anonymization: anyone holding the salt can rebuild the mapping.  NULL
    input gives NULL.  A NULL or empty salt is refused.  The salt becomes a
    literal of the plan, so plans and event logs of jobs using it are sensitive.
    """
    if salt is None or salt == "":
        raise ValueError("a non-empty salt is required for pseudonymization")
    c = F.col(value) if isinstance(value, str) else value
    return F.sha2(F.concat(c.cast("string"), F.lit(salt)), 256)
