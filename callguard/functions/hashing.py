"""Salted SHA-256 pseudonyms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from callguard.functions.coerce import strip_ws


def salted_hash(c: Column | str, salt: str) -> Column:
    """Lower-case hex SHA-256 of ``salt + '|' + stripped value``; null hashes as ''."""
    value = F.coalesce(strip_ws(c), F.lit(""))
    return F.sha2(F.concat(F.lit(salt + "|"), value), 256)


def pseudonym(c: Column | str, salt: str, prefix: str, digits: int = 16) -> Column:
    """``prefix`` followed by the first ``digits`` hex digits of the salted hash."""
    return F.concat(F.lit(prefix), F.substring(salted_hash(c, salt), 1, digits))
