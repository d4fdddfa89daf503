"""Planar geometry on lon/lat polygons as column expressions.

A polygon is ``array<array<struct<lon, lat>>>``: closed rings, outer ring first, holes
after. Every test treats edges as straight lines in the plane of the coordinates and
rings by the even-odd rule, so holes are excluded and boundaries are included. The
tests are array functions that run in the JVM; callers first reduce candidate pairs with
an envelope join (see :mod:`verdant.functions.joins`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ring_edges(ring: Column) -> Column:
    """Consecutive point pairs ``struct(a, b)`` of a ring (a closed ring repeats its first point)."""
    n = F.greatest(F.size(ring) - 1, F.lit(0))
    return F.transform(F.arrays_zip(F.slice(ring, 1, n).alias("a"), F.slice(ring, 2, n).alias("b")),
                       lambda e: F.struct(e["a"].alias("a"), e["b"].alias("b")))


def polygon_edges(poly: str | Column) -> Column:
    """All edges of all rings of a polygon, as one array."""
    return F.flatten(F.transform(F.coalesce(_c(poly), F.array()), ring_edges))


def polygon_points(poly: str | Column) -> Column:
    """All points of all rings of a polygon, as one array."""
    return F.flatten(F.coalesce(_c(poly), F.array()))


def box_ring(xmin: Column, ymin: Column, xmax: Column, ymax: Column) -> Column:
    """Closed counter-clockwise ring of a lon/lat box."""
    def pt(x: Column, y: Column) -> Column:
        return F.struct(x.alias("lon"), y.alias("lat"))
    return F.array(pt(xmin, ymin), pt(xmax, ymin), pt(xmax, ymax), pt(xmin, ymax), pt(xmin, ymin))


def point_in_polygon(px: Column, py: Column, edges: Column) -> Column:
    """Even-odd rule: an odd number of edges crossed by the ray towards +lon.

    Points exactly on an edge may land either side; boundary contact is caught by the
    edge-crossing test of :func:`polygons_meet`.
    """
    def crosses(e: Column) -> Column:
        a, b = e["a"], e["b"]
        straddles = (a["lat"] > py) != (b["lat"] > py)
        at = (b["lon"] - a["lon"]) * (py - a["lat"]) / (b["lat"] - a["lat"]) + a["lon"]
        return straddles & (px < at)

    hits = F.aggregate(edges, F.lit(0), lambda acc, e: acc + F.when(crosses(e), 1).otherwise(0))
    return (hits % 2) == 1


def _orient(p: Column, q: Column, r: Column) -> Column:
    return (q["lon"] - p["lon"]) * (r["lat"] - p["lat"]) - (q["lat"] - p["lat"]) * (r["lon"] - p["lon"])


def segments_meet(e: Column, f: Column) -> Column:
    """Closed segments share a point (touching and collinear overlap included)."""
    p1, p2, q1, q2 = e["a"], e["b"], f["a"], f["b"]
    d1, d2 = _orient(q1, q2, p1), _orient(q1, q2, p2)
    d3, d4 = _orient(p1, p2, q1), _orient(p1, p2, q2)
    boxes = ((F.least(p1["lon"], p2["lon"]) <= F.greatest(q1["lon"], q2["lon"]))
             & (F.least(q1["lon"], q2["lon"]) <= F.greatest(p1["lon"], p2["lon"]))
             & (F.least(p1["lat"], p2["lat"]) <= F.greatest(q1["lat"], q2["lat"]))
             & (F.least(q1["lat"], q2["lat"]) <= F.greatest(p1["lat"], p2["lat"])))
    return (d1 * d2 <= 0) & (d3 * d4 <= 0) & boxes


def polygons_meet(a: str | Column, b: str | Column) -> Column:
    """Whether two polygons share at least one point.

    They do when an edge of one meets an edge of the other, or, with no boundary
    contact, when a point of one lies inside the other (containment).
    """
    ea, eb = polygon_edges(a), polygon_edges(b)
    cross = F.exists(ea, lambda e: F.exists(eb, lambda f: segments_meet(e, f)))
    a_in_b = F.exists(polygon_points(a), lambda p: point_in_polygon(p["lon"], p["lat"], eb))
    b_in_a = F.exists(polygon_points(b), lambda p: point_in_polygon(p["lon"], p["lat"], ea))
    return cross | a_in_b | b_in_a


def envelope(poly: str | Column) -> dict[str, Column]:
    """lon/lat envelope of all points of a polygon: xmin, ymin, xmax, ymax."""
    pts = polygon_points(poly)
    lons = F.transform(pts, lambda p: p["lon"])
    lats = F.transform(pts, lambda p: p["lat"])
    return {"xmin": F.array_min(lons), "ymin": F.array_min(lats),
            "xmax": F.array_max(lons), "ymax": F.array_max(lats)}
