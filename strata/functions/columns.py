"""Column expressions used across the jobs.

Every helper returns a built-in Spark ``Column`` so that it stays inside
whole-stage code generation; none of them evaluates Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.schema import MIN_KEY_LENGTH, UNKNOWN


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def too_short(c: str | Column, min_length: int = MIN_KEY_LENGTH) -> Column:
    """NULL, or shorter than ``min_length`` Unicode code points (no trimming)."""
    c = col(c)
    return c.isNull() | (F.char_length(c) < F.lit(min_length))


def invalid_key(
    cols: Sequence[str] = ("id", "name"), min_length: int = MIN_KEY_LENGTH
) -> Column:
    """True when any of ``cols`` is NULL or too short; never NULL itself."""
    out = F.lit(False)
    for c in cols:
        out = out | too_short(c, min_length)
    return out


def blank_to(c: str | Column, value: str = UNKNOWN) -> Column:
    """Read a NULL or empty string as ``value``; other text is kept as is."""
    c = col(c)
    return F.when(c.isNull() | (c == F.lit("")), F.lit(value)).otherwise(c)


def fill_locations(df, cols: Iterable[str] = ("country", "state", "city"), value: str = UNKNOWN):
    """Replace NULL or '' in the location columns, keeping column order."""
    cols = set(cols)
    return df.select(
        *[blank_to(c, value).alias(c) if c in cols else F.col(c) for c in df.columns]
    )


def same_values(columns: Sequence[str], left: str, right: str) -> Column:
    """Null-safe equality of all ``columns`` between two prefixed sides."""
    out = F.lit(True)
    for c in columns:
        out = out & F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}"))
    return out


def nulls_last_key(columns: Sequence[str]) -> list[Column]:
    """Sort key parts ordering values ascending in byte order, NULL last.

    Each part is ``struct(is_null, value)`` so that a plain ``min`` over a
    struct of these parts picks the row that sorts first.
    """
    return [F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v")) for c in columns]


def latest_first_key(c: str) -> Column:
    """Sort key part ordering a timestamp newest first, NULL last."""
    return F.struct(F.col(c).isNull().alias("n"), (-F.unix_micros(F.col(c))).alias("v"))


# Shape of the source's keys: five groups of 8, 4, 4, 4 and 12 hex digits.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"


def uuid_shaped(c: str | Column) -> Column:
    return col(c).rlike(UUID_PATTERN)


def website_host(c: str | Column) -> Column:
    """Host of a website URL: after '://', up to '/', '?', '#' or ':',
    ASCII-lower-cased, one leading 'www.' removed."""
    host = F.regexp_extract(col(c), r"(?s)^(?:.*?://)?([^/?#:]*)", 1)
    lowered = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_replace(lowered, r"^www\.", "")


def phone_key(c: str | Column, min_digits: int = 7) -> Column:
    """Digits of a phone number, or NULL when fewer than ``min_digits``."""
    digits = F.regexp_replace(col(c), r"[^0-9]", "")
    return F.when(F.length(digits) >= min_digits, digits)


EARTH_RADIUS_KM = 6371.0088


def haversine_km(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(col(lat1)), F.radians(col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(col(lon2)) - F.radians(col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * radius) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def valid_coordinates(lon: str = "longitude", lat: str = "latitude") -> Column:
    lo, la = F.col(lon), F.col(lat)
    return (
        lo.isNotNull() & la.isNotNull()
        & la.between(-90.0, 90.0) & lo.between(-180.0, 180.0)
    )
