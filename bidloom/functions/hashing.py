"""Deterministic sampling based on a salted hash of an identifier, reproducible in any system that supports MD5."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    conv,
    floor,
    lit,
    lower,
    lpad,
    md5,
    substring,
    when,
)

from bidloom.functions.numeric import present


def salted_digest(identifier: Column | str, salt: Column | str) -> Column:
    """Return the MD5 hex digest of an identifier column concatenated with ``salt`` (a column or string literal)."""
    return md5(concat(identifier, lit(salt)))


def hash_fraction(identifier: Column | str, salt: Column | str) -> Column:
    """Return the salted digest as a fraction of 2^128, built from two 52-bit parts that each fit a double exactly."""
    digest = salted_digest(identifier, salt)
    high, low = (
        conv(substring(digest, start, 13), 16, 10).cast("long") for start in (1, 14)
    )
    return high / 2.0**52 + low / 2.0**104


def digest_threshold(fraction: Column | float) -> Column:
    """Return the hex string below which ``fraction`` of all digests sort, avoiding the cost of decoding them.

    If ``fraction`` is null or NaN, no digest sorts below the threshold.
    """
    fraction = present(lit(fraction))
    scaled = fraction * 2.0**52
    hex_parts = (
        lpad(lower(F.hex(floor(part))), 13, "0")
        for part in (scaled, scaled % 1 * 2.0**52)
    )
    return when(fraction >= 1, "g").when(fraction > 0, concat(*hex_parts)).otherwise("")


def is_in_hash_sample(identifier: Column | str, salt: str, fraction: float) -> Column:
    """Return whether the identifier's hash fraction is below the sampling ``fraction``."""
    return salted_digest(identifier, salt) < digest_threshold(fraction)
