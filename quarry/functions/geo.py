"""Coordinate parsing and geohash cells as native column expressions (no Python UDF)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base-32 alphabet of the standard geohash encoding.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

# A plain decimal number: optional sign, digits with an optional '.' part, or a leading '.'.
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coordinate_status(lat_text: str | Column, lng_text: str | Column) -> Column:
    """Classify a pair of coordinate texts as ok, missing, unparseable or out_of_range.

    The first class that applies to either value wins, in the order missing,
    unparseable, out_of_range. Locale forms like ``45,12`` and words like ``NaN``
    are unparseable.
    """
    lat, lng = F.trim(_col(lat_text)), F.trim(_col(lng_text))

    def missing(t: Column) -> Column:
        return t.isNull() | (t == "")

    def bad(t: Column) -> Column:
        return ~t.rlike(DECIMAL_TEXT)

    lat_d, lng_d = lat.try_cast("double"), lng.try_cast("double")
    return (
        F.when(missing(lat) | missing(lng), F.lit("missing"))
        .when(bad(lat) | bad(lng), F.lit("unparseable"))
        .when((lat_d < -90) | (lat_d > 90) | (lng_d < -180) | (lng_d > 180), F.lit("out_of_range"))
        .otherwise(F.lit("ok"))
    )


def parse_coordinate(text: str | Column) -> Column:
    """Coordinate text to double; null unless it is a plain decimal number."""
    t = F.trim(_col(text))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def _quantise(v: Column, lo: float, hi: float, bits: int) -> Column:
    """Cell index of ``v`` on an axis split into 2**bits cells; the top edge joins the last cell."""
    n = 1 << bits
    return F.least(F.floor((v - F.lit(lo)) / F.lit(hi - lo) * F.lit(n)), F.lit(n - 1)).cast("long")


def geohash(lat: str | Column, lng: str | Column, precision: int = 4) -> Column:
    """Standard base-32 geohash of the point, null for null, NaN or out-of-range input.

    Bits are interleaved from the top, longitude first; a point on a cell edge belongs
    to the upper cell. Built from shifts and ``substr`` so it stays inside whole-stage
    code generation.
    """
    if precision < 1 or precision > 12:
        raise ValueError("geohash precision must be between 1 and 12")
    lat_c, lng_c = _col(lat), _col(lng)
    total = 5 * precision
    lng_bits = (total + 1) // 2
    lat_bits = total // 2
    lng_i = _quantise(lng_c, -180.0, 180.0, lng_bits)
    lat_i = _quantise(lat_c, -90.0, 90.0, lat_bits)
    terms = []
    # Position j counted from the most significant bit: even j is longitude, odd j latitude.
    for j in range(total):
        shift_out = total - 1 - j
        if j % 2 == 0:
            src, bit = lng_i, lng_bits - 1 - j // 2
        else:
            src, bit = lat_i, lat_bits - 1 - j // 2
        terms.append(F.shiftleft(F.shiftright(src, bit).bitwiseAND(F.lit(1)), shift_out))
    code = reduce(lambda a, b: a.bitwiseOR(b), terms)
    chars = [
        F.substr(
            F.lit(GEOHASH_ALPHABET),
            (F.shiftright(code, 5 * (precision - 1 - k)).bitwiseAND(F.lit(31)) + 1).cast("int"),
            F.lit(1),
        )
        for k in range(precision)
    ]
    valid = (
        lat_c.isNotNull() & lng_c.isNotNull() & ~F.isnan(lat_c) & ~F.isnan(lng_c)
        & lat_c.between(-90.0, 90.0) & lng_c.between(-180.0, 180.0)
    )
    return F.when(valid, F.concat(*chars))


def geohash_center(code: str | Column, precision: int = 4) -> tuple[Column, Column]:
    """Latitude and longitude of the middle of a geohash cell; null for text that is no cell of this precision."""
    c = _col(code)
    digits = [F.instr(F.lit(GEOHASH_ALPHABET), F.substr(c, F.lit(k + 1), F.lit(1))).cast("long") - 1 for k in range(precision)]
    valid = c.rlike(f"^[{GEOHASH_ALPHABET}]{{{precision}}}$") & (F.length(c) == precision)
    axes = {0: [], 1: []}
    for j in range(5 * precision):
        axes[j % 2].append(F.shiftright(digits[j // 5], 4 - j % 5).bitwiseAND(F.lit(1)))
    middle = []
    for bits, low, size in ((axes[1], -90.0, 180.0), (axes[0], -180.0, 360.0)):
        index = reduce(lambda a, b: a * 2 + b, bits)
        middle.append(F.when(valid, (index + 0.5) / F.lit(float(1 << len(bits))) * size + low))
    return middle[0], middle[1]


EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance of two points on a sphere of radius 6371 km (haversine)."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2))
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lng1, lng2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))
