"""Geometry expressions on longitude/latitude degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres used for great-circle lengths.
EARTH_RADIUS_M = 6_371_008.8


def cell_index(degrees: Column, cell: float) -> Column:
    """Grid cell index of a coordinate: floor(value / cell)."""
    return F.floor(degrees / F.lit(float(cell))).cast("bigint")


def has_position(lon: Column, lat: Column) -> Column:
    return lon.isNotNull() & lat.isNotNull()


def in_box(lon: Column, lat: Column, lon_min: Column, lat_min: Column,
           lon_max: Column, lat_max: Column) -> Column:
    """Vertex inside a box, edges included."""
    return lon.between(lon_min, lon_max) & lat.between(lat_min, lat_max)


def haversine_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance in metres between two vertices."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
