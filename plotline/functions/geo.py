"""Position text parsing and planar distance expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kilometres per degree used by the planar distance rule.
KM_PER_DEGREE = 111.32

# Half-widths of the bounding box that must hold, strictly, before the
# distance is tested: degrees of latitude and of longitude.
BOX_DLAT = "0.065"
BOX_DLON = "0.11"

COORD_TYPE = "decimal(10,7)"

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The position text as one pattern: 'N ', the latitude numeral between
# optional spaces, ' E ', the longitude numeral between optional spaces. A
# numeral holds no space and no 'E', so the ' E ' matched here is always the
# first one in the text, and each captured numeral is its part stripped of
# spaces.
_GPS_PATTERN = r"^N +(-?[0-9]+(?:\.[0-9]+)?) * E +(-?[0-9]+(?:\.[0-9]+)?) *$"


def gps_parts(c: Column | str, ignore_case: bool = False) -> tuple[Column, Column]:
    """Split 'N <lat> E <lon>' into two numeral texts, or two nulls.

    The text must start with 'N ' and contain ' E '; latitude is the text between
    them and longitude the text after the first ' E '. Each, stripped of spaces,
    must be a dot decimal numeral (optional minus). Otherwise both are null.
    With ignore_case the two letters may also be lower case.
    """
    pattern = ("(?i)" if ignore_case else "") + _GPS_PATTERN
    lat_txt = F.regexp_extract(_col(c), pattern, 1)
    lon_txt = F.regexp_extract(_col(c), pattern, 2)
    ok = lat_txt != F.lit("")
    return F.when(ok, lat_txt), F.when(ok, lon_txt)


def parse_gps(c: Column | str, ignore_case: bool = False) -> tuple[Column, Column]:
    """Parse position text into two decimal(10,7) values, rounded half up.

    Both are null when the text does not parse, or when either value does not
    fit the fixed-point type.
    """
    lat_txt, lon_txt = gps_parts(c, ignore_case)
    lat = lat_txt.try_cast(COORD_TYPE)
    lon = lon_txt.try_cast(COORD_TYPE)
    both = lat.isNotNull() & lon.isNotNull()
    return F.when(both, lat), F.when(both, lon)


def parse_gps_double(c: Column | str, ignore_case: bool = False) -> tuple[Column, Column]:
    """Parse position text into two doubles at full precision, or two nulls."""
    lat_txt, lon_txt = gps_parts(c, ignore_case)
    return lat_txt.try_cast("double"), lon_txt.try_cast("double")


def planar_distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Planar distance in km: sqrt((dlat*k)^2 + (dlon*k*cos(lat1))^2), k = 111.32.

    Not a great-circle distance; the cosine is taken at the first point's
    latitude, so the rule is not symmetric.
    """
    la1, lo1 = lat1.cast("double"), lon1.cast("double")
    la2, lo2 = lat2.cast("double"), lon2.cast("double")
    dy = (la2 - la1) * F.lit(KM_PER_DEGREE)
    dx = (lo2 - lo1) * F.lit(KM_PER_DEGREE) * F.cos(F.radians(la1))
    return F.sqrt(dy * dy + dx * dx)


def planar_distance_km_cos(lat1: Column, lon1: Column, cos_lat1: Column, lat2: Column, lon2: Column) -> Column:
    """planar_distance_km with the first point's cosine computed beforehand."""
    dy = (lat2.cast("double") - lat1.cast("double")) * F.lit(KM_PER_DEGREE)
    dx = (lon2.cast("double") - lon1.cast("double")) * F.lit(KM_PER_DEGREE) * cos_lat1
    return F.sqrt(dy * dy + dx * dx)


# The same rules as portable SQL text (DuckDB dialect), used to check results
# against an independent engine.


def sql_gps_parts(x: str, ignore_case: bool = False) -> tuple[str, str]:
    f = "(?is)" if ignore_case else "(?s)"
    lat = f"trim(regexp_extract({x}, '{f}^N (.*?) E ', 1))"
    lon = f"trim(regexp_extract({x}, '{f}^N .*? E (.*)$', 1))"
    num = "'-?[0-9]+(\\.[0-9]+)?'"
    ok = f"(regexp_matches({x}, '{f}^N .*? E ') AND regexp_full_match({lat}, {num}) AND regexp_full_match({lon}, {num}))"
    return f"(CASE WHEN {ok} THEN {lat} END)", f"(CASE WHEN {ok} THEN {lon} END)"


def sql_parse_gps(x: str, ignore_case: bool = False) -> tuple[str, str]:
    lat, lon = sql_gps_parts(x, ignore_case)
    la, lo = f"TRY_CAST({lat} AS DECIMAL(10,7))", f"TRY_CAST({lon} AS DECIMAL(10,7))"
    both = f"({la} IS NOT NULL AND {lo} IS NOT NULL)"
    return f"(CASE WHEN {both} THEN {la} END)", f"(CASE WHEN {both} THEN {lo} END)"


def sql_planar_distance(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return (
        f"sqrt(pow((CAST({lat2} AS DOUBLE) - CAST({lat1} AS DOUBLE)) * {KM_PER_DEGREE}, 2) + "
        f"pow((CAST({lon2} AS DOUBLE) - CAST({lon1} AS DOUBLE)) * {KM_PER_DEGREE} * cos(radians(CAST({lat1} AS DOUBLE))), 2))"
    )
