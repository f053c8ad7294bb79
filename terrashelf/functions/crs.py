"""Coordinate reference system (CRS) parsing.

The parsers convert a string column into a struct holding a projection ``method`` and its
parameters, for use by ``projections.to_lon_lat``. Unrecognised input returns null.
Matching is case-insensitive.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

GEOGRAPHIC = "geographic"
ALBERS = "albers"
TRANSVERSE_MERCATOR = "transverse_mercator"
LAMBERT_CONFORMAL = "lambert_conformal"
MERCATOR = "mercator"
POLAR_STEREOGRAPHIC = "polar_stereographic"
AZIMUTHAL_EQUAL_AREA = "azimuthal_equal_area"
CYLINDRICAL_EQUAL_AREA = "cylindrical_equal_area"
SINUSOIDAL = "sinusoidal"

STANDARD_METHODS = (ALBERS, TRANSVERSE_MERCATOR)
ALL_METHODS = (
    *STANDARD_METHODS,
    LAMBERT_CONFORMAL,
    MERCATOR,
    POLAR_STEREOGRAPHIC,
    AZIMUTHAL_EQUAL_AREA,
    CYLINDRICAL_EQUAL_AREA,
    SINUSOIDAL,
)

# Semi-major axis in metres and inverse flattening, which is 0 for a sphere.
GRS80 = {"axis": 6378137.0, "inverse_flattening": 298.257222101}
WGS84 = {"axis": 6378137.0, "inverse_flattening": 298.257223563}
WEB_SPHERE = {"axis": 6378137.0, "inverse_flattening": 0}

# Parameter defaults: standard parallels and origin in degrees, scale factor, false
# origin in metres, and metres per coordinate unit.
_DEFAULTS = {
    **WGS84,
    "lat_1": 0,
    "lat_2": 0,
    "lat_0": 0,
    "lon_0": 0,
    "k_0": 1,
    "x_0": 0,
    "y_0": 0,
    "unit": 1,
}


class EpsgRange(NamedTuple):
    """A range of EPSG codes sharing a projection method. Parameters may be SQL expressions over ``code``."""

    first: int
    last: int
    method: str
    parameters: Mapping[str, float | str]


def _single_code_range(code: int, method: str, **parameters: float) -> EpsgRange:
    return EpsgRange(code, code, method, parameters)


def utm_parameters(zone_sql: str, false_northing: int | str) -> dict[str, float | str]:
    """Return the projection parameters for a UTM zone, given a SQL expression for the zone number."""
    return {
        "lon_0": f"({zone_sql}) * 6 - 183",
        "k_0": 0.9996,
        "x_0": 500_000,
        "y_0": false_northing,
    }


def _utm_zones(
    first: int, last: int, ellipsoid: Mapping[str, float], false_northing: int
) -> EpsgRange:
    return EpsgRange(
        first,
        last,
        TRANSVERSE_MERCATOR,
        {**ellipsoid, **utm_parameters("code % 100", false_northing)},
    )


SOUTHERN_FALSE_NORTHING = 10_000_000

# EPSG codes accepted for dataset conversion when ``any_crs`` is disabled.
STANDARD_CODES = (
    _single_code_range(3577, ALBERS, **GRS80, lat_1=-18, lat_2=-36, lon_0=132),
    _single_code_range(4326, GEOGRAPHIC),
    _utm_zones(32701, 32760, WGS84, SOUTHERN_FALSE_NORTHING),
)

# EPSG codes that user-supplied code tables cannot override.
FIXED_CODES = (
    *STANDARD_CODES,
    _utm_zones(28348, 28358, GRS80, SOUTHERN_FALSE_NORTHING),
    _utm_zones(32601, 32660, WGS84, 0),
)

# Additional EPSG codes used in the region and by polar, continental and global imagery products.
ADDITIONAL_CODES = (
    _single_code_range(
        2193,
        TRANSVERSE_MERCATOR,
        **GRS80,
        lon_0=173,
        k_0=0.9996,
        x_0=1.6e6,
        y_0=SOUTHERN_FALSE_NORTHING,
    ),
    _single_code_range(3031, POLAR_STEREOGRAPHIC, lat_1=-71),
    _single_code_range(
        3032, POLAR_STEREOGRAPHIC, lat_1=-71, lon_0=70, x_0=6e6, y_0=6e6
    ),
    _single_code_range(
        3035,
        AZIMUTHAL_EQUAL_AREA,
        **GRS80,
        lat_0=52,
        lon_0=10,
        x_0=4_321_000,
        y_0=3_210_000,
    ),
    _single_code_range(
        3107,
        LAMBERT_CONFORMAL,
        **GRS80,
        lat_1=-28,
        lat_2=-36,
        lat_0=-32,
        lon_0=135,
        x_0=1e6,
        y_0=2e6,
    ),
    _single_code_range(
        3111,
        LAMBERT_CONFORMAL,
        **GRS80,
        lat_1=-36,
        lat_2=-38,
        lat_0=-37,
        lon_0=145,
        x_0=2.5e6,
        y_0=2.5e6,
    ),
    _single_code_range(
        3112, LAMBERT_CONFORMAL, **GRS80, lat_1=-18, lat_2=-36, lon_0=134
    ),
    _single_code_range(3395, MERCATOR),
    _single_code_range(3413, POLAR_STEREOGRAPHIC, lat_1=70, lon_0=-45),
    _single_code_range(3857, MERCATOR, **WEB_SPHERE),
    _single_code_range(4258, GEOGRAPHIC),
    _single_code_range(4269, GEOGRAPHIC),
    _single_code_range(4283, GEOGRAPHIC),
    _single_code_range(
        5070, ALBERS, **GRS80, lat_1=29.5, lat_2=45.5, lat_0=23, lon_0=-96
    ),
    _single_code_range(6931, AZIMUTHAL_EQUAL_AREA, lat_0=90),
    _single_code_range(6932, AZIMUTHAL_EQUAL_AREA, lat_0=-90),
    _single_code_range(6933, CYLINDRICAL_EQUAL_AREA, lat_1=30),
    _single_code_range(7844, GEOGRAPHIC),
    _single_code_range(
        7845, LAMBERT_CONFORMAL, **GRS80, lat_1=-18, lat_2=-36, lon_0=134
    ),
    _utm_zones(7846, 7859, GRS80, SOUTHERN_FALSE_NORTHING),
    _single_code_range(9473, ALBERS, **GRS80, lat_1=-18, lat_2=-36, lon_0=132),
    _utm_zones(25828, 25837, GRS80, 0),
    _utm_zones(26901, 26923, GRS80, 0),
)

# The six required parameters of standard Albers WKT.
_ALBERS_WKT_NAMES = {
    "lat_1": "standard_parallel_1",
    "lat_2": "standard_parallel_2",
    "lat_0": "latitude_of_center",
    "lon_0": "longitude_of_center",
    "x_0": "false_easting",
    "y_0": "false_northing",
}

NUMBER_PATTERN = r"[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?"
_NO_DATUM_SHIFT = "cast(NULL AS array<double>)"


def parse_standard_crs(column: str) -> Column:
    """Parse a code in ``STANDARD_CODES``, or Albers WKT with a spheroid and all six parameters."""
    spheroid_pattern = r'(?:spheroid|ellipsoid)\[\s*"[^"]*"\s*,\s*'
    parameters = {
        "axis": _extract_number_sql(spheroid_pattern),
        "inverse_flattening": _extract_number_sql(
            rf"{spheroid_pattern}{NUMBER_PATTERN}\s*,\s*"
        ),
        **{
            name: _extract_number_sql(rf'parameter\[\s*"{wkt_name}"\s*,\s*')
            for name, wkt_name in _ALBERS_WKT_NAMES.items()
        },
    }
    is_albers = r"""text RLIKE r'projection\[\s*"albers_conic_equal_area"'"""
    return _parse_crs(
        column,
        STANDARD_CODES,
        f"WHEN {is_albers} THEN {build_crs_sql(repr(ALBERS), parameters)}",
    )


def parse_epsg_crs(column: str, code_ranges: Sequence[EpsgRange]) -> Column:
    """Parse an EPSG code in ``code_ranges``, also accepting the URN and ``+init=`` forms."""
    return _parse_crs(
        column, code_ranges, code_mark=r"(?:\+init=|urn:ogc:def:crs:)?epsg::?"
    )


def build_crs_sql(
    method: str,
    parameters: Mapping[str, float | str],
    datum_shift: str = _NO_DATUM_SHIFT,
) -> str:
    """Build SQL for a CRS struct. ``datum_shift`` is the optional seven-parameter transformation to WGS 84."""
    fields = ", ".join(
        f"'{name}', double({value})"
        for name, value in {**_DEFAULTS, **parameters}.items()
    )
    return f"named_struct('method', {method}, {fields}, 'shift', {datum_shift})"


def _parse_crs(
    column: str,
    code_ranges: Sequence[EpsgRange],
    extra_cases: str = "",
    code_mark: str = "epsg:",
) -> Column:
    """Match EPSG codes first, then ``extra_cases``. Single-element arrays bind values to lambda variables."""
    epsg_cases = " ".join(
        f"WHEN code BETWEEN {code_range.first} AND {code_range.last} THEN {build_crs_sql(repr(code_range.method), code_range.parameters)}"
        for code_range in code_ranges
    )
    code = rf"try_cast(regexp_extract(text, r'\A{code_mark}([1-9]\d+)\z') AS int)"
    is_complete = " AND ".join(
        f"crs.{name} IS NOT NULL" for name in ("method", *_DEFAULTS)
    )
    match_sql = f"transform(array({code}), code -> CASE {epsg_cases} {extra_cases} END)"
    return F.expr(
        f"transform(array(lower({column})), text -> get(filter({match_sql}, crs -> {is_complete}), 0))[0]"
    )


def _extract_number_sql(pattern: str) -> str:
    return f"try_cast(regexp_extract(text, r'{pattern}({NUMBER_PATTERN})') AS double)"
