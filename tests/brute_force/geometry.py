"""Exact planar geometry, and reference projections that use different formulas from the library's."""

import math
import re
from fractions import Fraction
from functools import partial

GRS80 = (6378137.0, 298.257222101)
WGS84 = (6378137.0, 298.257223563)
ALBERS_PARAMETERS = (
    "standard_parallel_1",
    "standard_parallel_2",
    "latitude_of_center",
    "longitude_of_center",
    "false_easting",
    "false_northing",
)


def edges(ring):
    return list(zip(ring, [*ring[1:], ring[0]], strict=True))


def centroid(ring):
    points = [(Fraction(str(x)), Fraction(str(y))) for x, y, *_ in ring]
    shoelace_terms = [(p, q, p[0] * q[1] - q[0] * p[1]) for p, q in edges(points)]
    twice_area = sum(cross for _, _, cross in shoelace_terms)
    if twice_area == 0:
        return tuple(
            float(sum(coords) / len(coords))
            for coords in zip(*set(points), strict=True)
        )
    return tuple(
        float(
            sum((p[axis] + q[axis]) * cross for p, q, cross in shoelace_terms)
            / (3 * twice_area)
        )
        for axis in (0, 1)
    )


def bounds(ring):
    xs = [point[0] for point in ring]
    ys = [point[1] for point in ring]
    return min(xs), min(ys), max(xs), max(ys)


def boxes_intersect(bbox_a, bbox_b):
    return (
        bbox_a[0] <= bbox_b[2]
        and bbox_b[0] <= bbox_a[2]
        and bbox_a[1] <= bbox_b[3]
        and bbox_b[1] <= bbox_a[3]
    )


def cross_product(p, q, r):
    return (q[0] - p[0]) * (r[1] - p[1]) - (q[1] - p[1]) * (r[0] - p[0])


def contains_point(ring, point):
    """Test whether the point is inside the ring by ray casting, counting edge crossings above it."""
    spanning_edges = [
        sorted(edge)
        for edge in edges(ring)
        if (edge[0][0] > point[0]) != (edge[1][0] > point[0])
    ]
    return sum(cross_product(p, q, point) < 0 for p, q in spanning_edges) % 2 == 1


def rings_intersect(ring_a, ring_b):
    return (
        contains_point(ring_a, ring_b[0])
        or contains_point(ring_b, ring_a[0])
        or any(
            cross_product(p, q, r) * cross_product(p, q, s) <= 0
            and cross_product(r, s, p) * cross_product(r, s, q) <= 0
            and boxes_intersect(bounds([p, q]), bounds([r, s]))
            for p, q in edges(ring_a)
            for r, s in edges(ring_b)
        )
    )


def eccentricity(ellipsoid):
    flattening = 1 / ellipsoid[1] if ellipsoid[1] else 0
    return math.sqrt(flattening * (2 - flattening))


def parallel_radius(e, lat):
    return math.cos(math.radians(lat)) / math.sqrt(
        1 - (e * math.sin(math.radians(lat))) ** 2
    )


def conic_projection(radius, cone_constant, lat_0, lon_0, x_0, y_0):
    def forward(lon, lat):
        angle = cone_constant * math.radians(lon - lon_0)
        return x_0 + radius(lat) * math.sin(angle), y_0 + radius(lat_0) - radius(
            lat
        ) * math.cos(angle)

    return forward


def zone_area(e, lat):
    s = math.sin(math.radians(lat))
    return (
        (1 - e * e)
        * (s / (1 - (e * s) ** 2) - math.log((1 - e * s) / (1 + e * s)) / (2 * e))
        if e
        else 2 * s
    )


def albers(ellipsoid, lat_1, lat_2, lat_0, lon_0, x_0=0, y_0=0):
    e = eccentricity(ellipsoid)
    q = partial(zone_area, e)
    m1 = parallel_radius(e, lat_1)
    m2 = parallel_radius(e, lat_2)
    n = (
        math.sin(math.radians(lat_1))
        if lat_1 == lat_2
        else (m1**2 - m2**2) / (q(lat_2) - q(lat_1))
    )
    c = m1**2 + n * q(lat_1)
    return conic_projection(
        lambda lat: ellipsoid[0] * math.sqrt(c - n * q(lat)) / n,
        n,
        lat_0,
        lon_0,
        x_0,
        y_0,
    )


def conformal_t(e, lat):
    s = e * math.sin(math.radians(lat))
    return math.tan(math.radians(45 - lat / 2)) / ((1 - s) / (1 + s)) ** (e / 2)


def lambert(ellipsoid, lat_1, lat_2, lat_0, lon_0, x_0=0, y_0=0, k_0=1):
    e = eccentricity(ellipsoid)
    m1 = parallel_radius(e, lat_1)
    m2 = parallel_radius(e, lat_2)
    t1 = conformal_t(e, lat_1)
    t2 = conformal_t(e, lat_2)
    n = (
        math.sin(math.radians(lat_1))
        if lat_1 == lat_2
        else math.log(m1 / m2) / math.log(t1 / t2)
    )
    return conic_projection(
        lambda lat: ellipsoid[0] * k_0 * m1 / n * (conformal_t(e, lat) / t1) ** n,
        n,
        lat_0,
        lon_0,
        x_0,
        y_0,
    )


def mercator(ellipsoid, lon_0=0, k_0=1):
    radius = ellipsoid[0] * k_0
    e = eccentricity(ellipsoid)
    return lambda lon, lat: (
        radius * math.radians(lon - lon_0),
        -radius * math.log(conformal_t(e, lat)),
    )


def polar_stereographic(ellipsoid, lat_1, lon_0=0, x_0=0, y_0=0, k_0=1):
    """Return the forward projection. A scale factor at the pole is approximated at a parallel very close to it."""
    e = eccentricity(ellipsoid)
    pole_sign = math.copysign(1, lat_1)
    lat_ts = min(abs(lat_1), 89.9995)
    scale = ellipsoid[0] * k_0 * parallel_radius(e, lat_ts) / conformal_t(e, lat_ts)
    return conic_projection(
        lambda lat: pole_sign * scale * conformal_t(e, pole_sign * lat),
        pole_sign,
        pole_sign * 90,
        lon_0,
        x_0,
        y_0,
    )


def azimuthal_equal_area(ellipsoid, lat_0, lon_0=0, x_0=0, y_0=0):
    semi_major = ellipsoid[0]
    e = eccentricity(ellipsoid)
    q = partial(zone_area, e)
    if abs(lat_0) == 90:
        pole_sign = lat_0 / 90
        return conic_projection(
            lambda lat: pole_sign * semi_major * math.sqrt(q(90) - q(pole_sign * lat)),
            pole_sign,
            lat_0,
            lon_0,
            x_0,
            y_0,
        )
    radius = semi_major * math.sqrt(q(90) / 2)
    beta_0 = math.asin(q(lat_0) / q(90))
    scale = semi_major * parallel_radius(e, lat_0) / (radius * math.cos(beta_0))

    def forward(lon, lat):
        beta = math.asin(q(lat) / q(90))
        delta_lon = math.radians(lon - lon_0)
        cos_term = math.cos(beta) * math.cos(delta_lon)
        b = radius * math.sqrt(
            2 / (1 + math.sin(beta_0) * math.sin(beta) + math.cos(beta_0) * cos_term)
        )
        north = math.cos(beta_0) * math.sin(beta) - math.sin(beta_0) * cos_term
        return (
            x_0 + b * scale * math.cos(beta) * math.sin(delta_lon),
            y_0 + b / scale * north,
        )

    return forward


def cylindrical_equal_area(ellipsoid, lat_1):
    semi_major = ellipsoid[0]
    e = eccentricity(ellipsoid)
    scale = parallel_radius(e, lat_1)
    return lambda lon, lat: (
        semi_major * scale * math.radians(lon),
        semi_major * zone_area(e, lat) / (2 * scale),
    )


def sinusoidal(ellipsoid, lon_0=0, steps=20_000):
    """Return the forward projection, integrating the meridian arc length with the midpoint rule."""
    semi_major = ellipsoid[0]
    e = eccentricity(ellipsoid)

    def forward(lon, lat):
        step = math.radians(lat) / steps
        arc = (
            sum(
                (1 - (e * math.sin((i + 0.5) * step)) ** 2) ** -1.5
                for i in range(steps)
            )
            * step
            * (1 - e * e)
        )
        return (
            semi_major * parallel_radius(e, lat) * math.radians(lon - lon_0),
            semi_major * arc,
        )

    return forward


def transverse_mercator(
    ellipsoid, lon_0, k_0=0.9996, x_0=500_000, y_0=10_000_000, lat_0=0
):
    """Return the forward projection using the classic longitude-difference series (accurate to 1 mm in a UTM zone)."""
    semi_major = ellipsoid[0]
    e2 = eccentricity(ellipsoid) ** 2
    e_prime2 = e2 / (1 - e2)

    def meridian_arc(phi):
        return semi_major * (
            (1 - e2 / 4 - 3 * e2**2 / 64 - 5 * e2**3 / 256) * phi
            - (3 * e2 / 8 + 3 * e2**2 / 32 + 45 * e2**3 / 1024) * math.sin(2 * phi)
            + (15 * e2**2 / 256 + 45 * e2**3 / 1024) * math.sin(4 * phi)
            - 35 * e2**3 / 3072 * math.sin(6 * phi)
        )

    def forward(lon, lat):
        phi = math.radians(lat)
        normal_radius = semi_major / math.sqrt(1 - e2 * math.sin(phi) ** 2)
        t = math.tan(phi) ** 2
        c = e_prime2 * math.cos(phi) ** 2
        a = math.radians(lon - lon_0) * math.cos(phi)
        east = (
            a
            + (1 - t + c) * a**3 / 6
            + (5 - 18 * t + t * t + 72 * c - 58 * e_prime2) * a**5 / 120
        )
        north = a * a / 2 + (5 - t + 9 * c + 4 * c * c) * a**4 / 24
        north += (61 - 58 * t + t * t + 600 * c - 330 * e_prime2) * a**6 / 720
        meridian_distance = meridian_arc(phi) - meridian_arc(math.radians(lat_0))
        return x_0 + k_0 * normal_radius * east, y_0 + k_0 * (
            meridian_distance + normal_radius * math.tan(phi) * north
        )

    return forward


def invert_projection(forward, lon_0):
    """Return the inverse of a forward projection, solved with Newton's method."""

    def inverse(x, y):
        lon, lat, step = lon_0, -25.0, 1e-6
        for _ in range(7):
            (px, py), (ax, ay), (bx, by) = (
                forward(lon, lat),
                forward(lon + step, lat),
                forward(lon, lat + step),
            )
            determinant = (ax - px) * (by - py) - (bx - px) * (ay - py)
            lon += step * ((x - px) * (by - py) - (y - py) * (bx - px)) / determinant
            lat += step * ((y - py) * (ax - px) - (x - px) * (ay - py)) / determinant
        return lon, lat

    return inverse


def get_inverse_projection(crs):
    """Return the (x, y) to (lon, lat) transform for a CRS, or None if item conversion does not support it."""
    crs = crs.lower()
    if crs == "epsg:4326":
        return lambda x, y: (float(x), float(y))
    if crs == "epsg:3577":
        return invert_projection(albers(GRS80, -18, -36, 0, 132), 132)
    if re.fullmatch(r"epsg:327\d\d", crs) and 1 <= int(crs[-2:]) <= 60:
        lon_0 = int(crs[-2:]) * 6 - 183
        return invert_projection(transverse_mercator(WGS84, lon_0), lon_0)
    spheroid = re.search(r'spheroid\["[^"]*",([^,]+),([^,\]]+)', crs)
    wkt_params = dict(re.findall(r'parameter\["(\w+)",([^\]]+)', crs))
    if (
        'projection["albers_conic_equal_area"' in crs
        and spheroid
        and set(ALBERS_PARAMETERS) <= set(wkt_params)
    ):
        values = [float(wkt_params[name]) for name in ALBERS_PARAMETERS]
        return invert_projection(
            albers((float(spheroid[1]), float(spheroid[2])), *values), values[3]
        )
    return None
