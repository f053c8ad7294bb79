"""Parsing of explicit CRS definitions given as PROJ strings or WKT1.

WKT is first converted to a PROJ string so that both formats share the same validation rules. Parsing is
strict: an unknown parameter, or a missing or invalid value, causes the definition to be rejected.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrashelf.functions import crs
from terrashelf.operators.evaluation import compute_once


class _Projection(NamedTuple):
    """A projection method with its WKT name pattern, additional PROJ parameters and SQL validation condition."""

    method: str
    wkt_names: str | None
    words: str
    condition: str = "true"


_ORIGIN_PARAMS = "lat_0 lon_0 x_0 y_0"
_VALID_CONIC_SQL = "n['lat_1'] IS NOT NULL AND system.lat_1 + system.lat_2 != 0"
_NON_POLAR_PARALLELS_SQL = "greatest(abs(system.lat_1), abs(system.lat_2)) < 90"
_PROJECTIONS = {
    "longlat": _Projection(crs.GEOGRAPHIC, None, ""),
    "aea": _Projection(
        crs.ALBERS,
        "albers(?:_conic_equal_area)?",
        f"{_ORIGIN_PARAMS} lat_1 lat_2",
        f"{_VALID_CONIC_SQL} AND n['lat_2'] IS NOT NULL",
    ),
    "lcc": _Projection(
        crs.LAMBERT_CONFORMAL,
        "lambert_conformal_conic(?:_[12]sp)?",
        f"{_ORIGIN_PARAMS} lat_1 lat_2 k",
        f"{_VALID_CONIC_SQL} AND {_NON_POLAR_PARALLELS_SQL}",
    ),
    "merc": _Projection(
        crs.MERCATOR,
        "mercator(?:_[12]sp)?",
        f"{_ORIGIN_PARAMS} lat_ts k",
        _NON_POLAR_PARALLELS_SQL,
    ),
    "tmerc": _Projection(
        crs.TRANSVERSE_MERCATOR,
        "transverse_mercator|gauss_kruger",
        f"{_ORIGIN_PARAMS} k",
    ),
    "utm": _Projection(
        crs.TRANSVERSE_MERCATOR,
        None,
        "zone south",
        "n['zone'] BETWEEN 1 AND 60 AND n['zone'] % 1 = 0",
    ),
    "stere": _Projection(
        crs.POLAR_STEREOGRAPHIC,
        "polar_stereographic",
        f"{_ORIGIN_PARAMS} lat_ts k",
        "abs(system.lat_0) = 90 AND system.lat_0 * system.lat_1 > 0",
    ),
    "laea": _Projection(
        crs.AZIMUTHAL_EQUAL_AREA, "lambert_azimuthal_equal_area", _ORIGIN_PARAMS
    ),
    "cea": _Projection(
        crs.CYLINDRICAL_EQUAL_AREA,
        "cylindrical_equal_area",
        f"{_ORIGIN_PARAMS} lat_ts k",
        _NON_POLAR_PARALLELS_SQL,
    ),
    "sinu": _Projection(crs.SINUSOIDAL, "sinusoidal", _ORIGIN_PARAMS),
}

# Flag added to converted PROJ strings to record that WKT expresses the false origin in coordinate units.
_ORIGIN_IN_UNITS = "origin_in_units"
_COMMON_PARAMS = f"proj ellps datum R a b rf f es towgs84 units to_meter no_defs wktext type {_ORIGIN_IN_UNITS}"
_METRES_PER_UNIT = {"m": 1.0, "km": 1000.0, "ft": 0.3048, "us-ft": 1200 / 3937}
# Allowed value patterns for non-numeric parameters. Flags take no value.
_ALLOWED_VALUE_PATTERNS = {
    "proj": ".*",
    "ellps": "GRS80|WGS84",
    "datum": "WGS84",
    "units": "|".join(_METRES_PER_UNIT),
    "type": "crs",
    "towgs84": f"{crs.NUMBER_PATTERN}(?:,{crs.NUMBER_PATTERN}){{2}}(?:(?:,{crs.NUMBER_PATTERN}){{4}})?",
    **dict.fromkeys(("south", "no_defs", "wktext", _ORIGIN_IN_UNITS), ""),
}
_DATUM_SHIFT_SQL = "slice(transform(split(t['towgs84'] || ',0,0,0,0', ','), text -> try_cast(text AS double)), 1, 7)"

_WKT_PARAMETERS = {
    "standard_parallel_1": "lat_1",
    "standard_parallel_2": "lat_2",
    "latitude_of_(?:origin|center)": "lat_0",
    "central_meridian|longitude_of_center": "lon_0",
    "scale_factor": "k",
    "false_easting": "x_0",
    "false_northing": "y_0",
}
_VALUE = r'([^\[\]"\s]*)'
_ZERO = r"0(?:\.0*)?"
_GEOGCS = (
    rf'geogcs\["",datum\["",spheroid\["",{_VALUE},{_VALUE}\](?:,towgs84\[{_VALUE}\])?\]'
    rf'(?:,primem\["",{_ZERO}\])?(?:,unit\["",0\.01745\d*\])?\]'
)
_PROJCS = rf'projcs\["",{_GEOGCS}(?:,(?:projection|parameter|unit)\["[^"]*"(?:,(?:"[^"]*"|[^\[\]"]*))?\])*+\]'


def with_parsed_crs(df: DataFrame, definition: Column) -> DataFrame:
    """Parse a trimmed CRS definition into ``system``. On failure, leave it null and set ``crs_fault``.

    The error codes are ``unreadable_crs`` (neither a PROJ string nor complete WKT in degrees from Greenwich),
    ``unknown_projection``, ``unknown_parameter`` and ``bad_parameter``.
    """
    proj_col = F.col("_proj")
    proj_expr = F.when(definition.startswith("+"), definition).otherwise(
        _bind_once(_normalize_wkt(definition), _wkt_to_proj)
    )
    tokens = F.when(
        proj_col.rlike(r"\A(?:\+\w++(?:=\S*+)?+(?:\s++|\z))++\z"),
        F.split(proj_col, r"\s+"),
    )
    tokenized_df = compute_once(
        compute_once(df, _proj=proj_expr), _terms=F.transform(tokens, _parse_proj_param)
    )
    parsed_df = compute_once(
        tokenized_df, _read=F.expr(_build_proj_parser_sql("_terms"))
    )
    error_code = F.when(F.col("_terms").isNull(), "unreadable_crs").otherwise(
        F.col("_read.fault")
    )
    output_columns = {
        "system": F.when(error_code.isNull(), F.col("_read.system")),
        "crs_fault": error_code,
    }
    return parsed_df.withColumns(output_columns).drop("_proj", "_terms", "_read")


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once."""
    return F.transform(F.array(value), func)[0]


def _parse_proj_param(word: Column) -> Column:
    name = F.regexp_replace(F.regexp_extract(word, r"\w+", 0), r"\Ak_0\z", "k")
    return F.struct(
        name.alias("name"), F.regexp_extract(word, "=(.*)", 1).alias("value")
    )


def _normalize_wkt(text: Column) -> Column:
    """Lowercase WKT and strip descriptive names, axes, authorities and whitespace between elements."""
    compact_wkt = F.regexp_replace(
        F.lower(text), r"(?:(?<!\s)\s++)?([\[\],])\s*+", "$1"
    )
    unnamed_wkt = F.regexp_replace(
        compact_wkt, r'(?<!parameter|projection)\[(?:"[^"]*+")++', '[""'
    )
    return F.regexp_replace(unnamed_wkt, r",(?:axis|authority)\[[^\[\]]*+\]", "")


def _wkt_to_proj(wkt: Column) -> Column:
    """Convert normalized WKT to a PROJ string. Return null unless it defines exactly one complete CRS."""
    replacements = [
        (r"\A(?=geogcs)", "+proj=longlat,"),
        (r'\Aprojcs\["",(.*)\]\z', f"+{_ORIGIN_IN_UNITS},$1"),
        (_GEOGCS, " +a=$1 +rf=$2 +towgs84=$3 "),
        (rf"\+a=(\S*) \+rf={_ZERO} ", "+R=$1 "),
        (r"\+towgs84= ", ""),
        (rf'unit\["",{_VALUE}\]', " +to_meter=$1 "),
        *(
            (rf'parameter\["(?:{wkt_names})",{_VALUE}\]', f" +{proj_param}=$1 ")
            for wkt_names, proj_param in _WKT_PARAMETERS.items()
        ),
        *(
            (rf'projection\["(?:{projection.wkt_names})"\]', f" +proj={name} ")
            for name, projection in _PROJECTIONS.items()
            if projection.wkt_names
        ),
        (
            rf'(?:unit\[|parameter\["(?:{"|".join(_WKT_PARAMETERS)})")[^\]]*\]',
            " +to_meter=? ",
        ),
        (r"parameter\[[^\]]*\]", " +unknown "),
        (r"projection\[[^\]]*\]", " +proj=unknown "),
        (r"[ ,]* [ ,]*", " "),
    ]
    text = wkt
    for pattern, replacement in replacements:
        text = F.regexp_replace(text, pattern, replacement)

    def remap_latitude_params(proj: Column) -> Column:
        non_polar_origin_pattern = r"\+lat_0=(-?)\+?(?!-|90(?:\.0*)?(?: |\z))(\S+)"
        return (
            F.when(wkt.contains("conic_1sp"), F.regexp_replace(proj, "lat_0", "lat_1"))
            .when(
                proj.rlike("proj=(?:merc|cea)"),
                F.regexp_replace(proj, "lat_1", "lat_ts"),
            )
            .when(
                proj.contains("proj=stere"),
                F.regexp_replace(
                    proj, non_polar_origin_pattern, r"+lat_0=$1\90 +lat_ts=$1$2"
                ),
            )
            .otherwise(proj)
        )

    return F.when(
        wkt.rlike(rf"\A(?:{_GEOGCS}|{_PROJCS})\z"),
        _bind_once(F.trim(text), remap_latitude_params),
    )


def _build_proj_parser_sql(params_col: str) -> str:
    """Build SQL that parses PROJ parameters into ``system`` and ``fault``, via maps ``t`` (text) and ``n`` (numeric)."""

    def build_projection_case(get_expr: Callable[[_Projection], str]) -> str:
        cases = (
            f"WHEN '{name}' THEN {get_expr(projection)}"
            for name, projection in _PROJECTIONS.items()
        )
        return f"CASE t['proj'] {' '.join(cases)} END"

    allowed_params = build_projection_case(
        lambda p: f"split('{_COMMON_PARAMS} {p.words}', ' ')"
    )
    format_cases = " ".join(
        f"WHEN '{name}' THEN term.value RLIKE r'\\A(?:{pattern})\\z'"
        for name, pattern in _ALLOWED_VALUE_PATTERNS.items()
    )
    is_valid = f"""size(t) = size({params_col})
        AND forall({params_col}, term -> CASE term.name {format_cases} ELSE abs(n[term.name]) < double('inf') END)
        AND (n['a'] IS NULL) = (coalesce(n['b'], n['rf'], n['f'], n['es']) IS NULL)
        AND system.axis > 0 AND (system.inverse_flattening > 1 OR system.inverse_flattening = 0)
        AND system.k_0 > 0 AND system.unit > 0
        AND greatest(abs(system.lat_0), abs(system.lat_1), abs(system.lat_2)) <= 90
        AND {build_projection_case(lambda p: p.condition)}"""
    error_code = f"""CASE
        WHEN system.method IS NULL THEN 'unknown_projection'
        WHEN size(array_except(map_keys(t), {allowed_params})) > 0 THEN 'unknown_parameter'
        WHEN NOT coalesce({is_valid}, false) THEN 'bad_parameter'
    END"""
    bindings = {
        "t": f"map_from_entries(filter({params_col}, (term, at) -> array_position({params_col}.name, term.name) = at + 1))",
        "n": rf"transform_values(t, (name, text) -> IF(text RLIKE r'\A{crs.NUMBER_PATTERN}\z', double(text), NULL))",
        "system": crs.build_crs_sql(
            build_projection_case(lambda p: repr(p.method)),
            _build_parameter_exprs(),
            _DATUM_SHIFT_SQL,
        ),
    }
    parser_sql = f"struct(system, {error_code} AS fault)"
    for name, value in reversed(bindings.items()):
        parser_sql = f"transform(array({value}), {name} -> {parser_sql})[0]"
    return parser_sql


def _build_parameter_exprs() -> dict[str, str]:
    flattening = "coalesce(n['f'], try_divide(n['a'] - n['b'], n['a']), 1 - sqrt(greatest(1 - n['es'], 0)))"
    unit_cases = " ".join(
        f"WHEN '{name}' THEN {metres}D" for name, metres in _METRES_PER_UNIT.items()
    )
    origin_unit = f"IF(t['{_ORIGIN_IN_UNITS}'] IS NULL, 1, coalesce(n['to_meter'], 1))"
    base_exprs = {
        "axis": f"coalesce(n['R'], n['a'], {crs.WGS84['axis']})",
        "inverse_flattening": f"""CASE
            WHEN n['R'] IS NOT NULL OR {flattening} = 0 THEN 0
            WHEN n['a'] IS NOT NULL THEN coalesce(nullif(n['rf'], 0), 1 / {flattening})
            WHEN t['ellps'] = 'GRS80' THEN {crs.GRS80["inverse_flattening"]}
            WHEN 'WGS84' IN (t['ellps'], t['datum']) THEN {crs.WGS84["inverse_flattening"]}
        END""",
        "lat_1": "coalesce(n['lat_1'], n['lat_ts'], IF(t['proj'] = 'stere', n['lat_0'], 0))",
        "lat_2": "coalesce(n['lat_2'], n['lat_1'], 0)",
        "lat_0": "coalesce(n['lat_0'], IF(n['lat_2'] IS NULL, n['lat_1'], NULL), 0)",
        "lon_0": "coalesce(n['lon_0'], 0)",
        "k_0": "IF(n['lat_ts'] IS NULL, coalesce(n['k'], 1), 1)",
        **{
            name: f"coalesce(n['{name}'], 0) * {origin_unit}" for name in ("x_0", "y_0")
        },
        "unit": f"coalesce(n['to_meter'], CASE t['units'] {unit_cases} ELSE 1 END)",
    }
    utm_exprs = crs.utm_parameters(
        "n['zone']", f"IF(t['south'] IS NULL, 0, {crs.SOUTHERN_FALSE_NORTHING})"
    )
    return base_exprs | {
        name: f"IF(t['proj'] = 'utm', {value}, {base_exprs[name]})"
        for name, value in utm_exprs.items()
    }
