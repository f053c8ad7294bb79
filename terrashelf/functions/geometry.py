"""Planar geometry on rings, represented as arrays of [x, y]. Open rings are treated as closed."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bounding box fields, in GeoJSON order.
BBOX_FIELDS = ("west", "south", "east", "north")

# Below this area-to-length ratio a ring is degenerate: a line whose area is only floating-point noise.
_ZERO_AREA_TOLERANCE = 1e-12


def ring_bounds(ring: Column) -> Column:
    """Return the ring's bounding box as a ``west, south, east, north`` struct."""
    xs = F.transform(ring, lambda point: point[0])
    ys = F.transform(ring, lambda point: point[1])
    return F.struct(
        F.array_min(xs).alias("west"),
        F.array_min(ys).alias("south"),
        F.array_max(xs).alias("east"),
        F.array_max(ys).alias("north"),
    )


def boxes_intersect(left: Column, right: Column) -> Column:
    """Return whether two ``west, south, east, north`` bounding boxes overlap or touch."""
    return (
        (left["west"] <= right["east"])
        & (left["east"] >= right["west"])
        & (left["south"] <= right["north"])
        & (left["north"] >= right["south"])
    )


def ring_edges(ring: str) -> Column:
    """Return the ``x1, y1, x2, y2`` edges of the non-empty ring in a column, including the closing edge."""
    return F.expr(
        f"""
        zip_with({ring}, concat(slice({ring}, 2, size({ring})), slice({ring}, 1, 1)),
                 (p, q) -> named_struct('x1', p[0], 'y1', p[1], 'x2', q[0], 'y2', q[1]))"""
    )


def ring_centroid(ring: str) -> Column:
    """Return the area centroid of the non-empty ring in a column as an ``x, y`` struct.

    A zero-area ring falls back to the mean of its distinct points. The area is fan-triangulated
    from the first point, and coordinates are relative to that point to preserve precision.
    """
    triangles = f"""
        zip_with(slice({ring}, 1, size({ring}) - 1), slice({ring}, 2, size({ring})), (p, q) -> named_struct(
            'x1', p[0] - {ring}[0][0], 'y1', p[1] - {ring}[0][1],
            'x2', q[0] - {ring}[0][0], 'y2', q[1] - {ring}[0][1]))"""
    mean_point = f"""
        aggregate(array_distinct(transform({ring}, p -> slice(p, 1, 2))), named_struct('x', 0D, 'y', 0D, 'n', 0),
                  (s, p) -> named_struct('x', s.x + p[0], 'y', s.y + p[1], 'n', s.n + 1),
                  s -> named_struct('x', s.x / s.n, 'y', s.y / s.n))"""
    return F.expr(f"""
        aggregate({triangles}, named_struct('area', 0D, 'x', 0D, 'y', 0D, 'reach', 0D),
                  (total, t) -> named_struct(
                      'area', total.area + (t.x1 * t.y2 - t.x2 * t.y1),
                      'x', total.x + (t.x1 + t.x2) * (t.x1 * t.y2 - t.x2 * t.y1),
                      'y', total.y + (t.y1 + t.y2) * (t.x1 * t.y2 - t.x2 * t.y1),
                      'reach', greatest(total.reach, abs(t.x2), abs(t.y2))),
                  total -> if(abs(total.area) > {_ZERO_AREA_TOLERANCE} * total.reach,
                              named_struct('x', {ring}[0][0] + total.x / (3 * total.area),
                                           'y', {ring}[0][1] + total.y / (3 * total.area)),
                              {mean_point}))""")


def contains_point(edges: str, x: str, y: str) -> Column:
    """Return whether a point is inside a ring, by ray casting: an eastward ray crosses an odd number of edges."""
    return F.expr(f"""
        size(filter({edges}, e ->
            if((e.y1 > {y}) = (e.y2 > {y}), false, {x} < e.x1 + ({y} - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1))
        )) % 2 = 1""")


def rings_intersect(left_edges: str, right_edges: str) -> Column:
    """Return whether the areas enclosed by two rings, given as columns of edges, overlap or touch."""

    def straddles(line: str, edge: str) -> str:
        orientations = (
            f"sign(({line}.x2 - {line}.x1) * ({edge}.y{endpoint} - {line}.y1)"
            f" - ({line}.y2 - {line}.y1) * ({edge}.x{endpoint} - {line}.x1))"
            for endpoint in (1, 2)
        )
        return f"{' * '.join(orientations)} <= 0"

    def overlaps(axis: str) -> str:
        a = f"a.{axis}1, a.{axis}2"
        b = f"b.{axis}1, b.{axis}2"
        return f"least({a}) <= greatest({b}) AND least({b}) <= greatest({a})"

    edges_intersect = f"{overlaps('x')} AND {overlaps('y')} AND {straddles('a', 'b')} AND {straddles('b', 'a')}"
    return (
        contains_point(right_edges, f"{left_edges}[0].x1", f"{left_edges}[0].y1")
        | contains_point(left_edges, f"{right_edges}[0].x1", f"{right_edges}[0].y1")
        | F.expr(
            f"exists({left_edges}, a -> exists({right_edges}, b -> {edges_intersect}))"
        )
    )
