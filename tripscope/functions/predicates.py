"""Validity predicates shared by cleaning, audits and profiles.

Every predicate is a plain Column expression, so it stays inside whole-stage code
generation and reaches the Parquet scan as a pushed filter where Spark can push it.
A NULL input never makes a predicate true.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripscope.rules import CAPS, CITY_BOX, Caps, CityBox


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number(c: str | Column) -> Column:
    """True when the value is present and not NaN (NULL-safe: never NULL)."""
    c = col_of(c)
    return c.isNotNull() & ~F.isnan(c)


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; other values pass through."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def in_box(lat: str | Column = "pickup_latitude", lon: str | Column = "pickup_longitude",
           box: CityBox = CITY_BOX) -> Column:
    """Point inside the box, edges included; NULL when a coordinate is NULL."""
    lat, lon = col_of(lat), col_of(lon)
    return lat.between(box.lat_min, box.lat_max) & lon.between(box.lon_min, box.lon_max)


def outside_box(lat: str | Column = "pickup_latitude", lon: str | Column = "pickup_longitude",
                box: CityBox = CITY_BOX) -> Column:
    """Point outside the box. A NULL coordinate satisfies neither side test, so a row with
    one NULL coordinate is outside only if the other coordinate is; NaN compares above every
    number and so lies outside. NULL-safe: never NULL."""
    lat, lon = col_of(lat), col_of(lon)
    test = (lat < box.lat_min) | (lat > box.lat_max) | (lon < box.lon_min) | (lon > box.lon_max)
    return F.coalesce(test, F.lit(False))


def fare_distance_valid(fare: str | Column = "fare_amount", distance: str | Column = "trip_distance",
                        caps: Caps = CAPS) -> Column:
    """Fare and distance present, not NaN, positive and within their caps."""
    fare, distance = col_of(fare), col_of(distance)
    return (is_number(fare) & is_number(distance)
            & (fare > 0) & (fare <= caps.fare)
            & (distance > 0) & (distance <= caps.distance))


def coordinate_trip_kept(box: CityBox = CITY_BOX, caps: Caps = CAPS) -> Column:
    """Cleaning rule of coordinate trips: fare, distance, latitude and longitude present and
    not NaN, pickup in the city box, 0 < fare <= cap and 0 < distance <= cap. Never NULL."""
    lat, lon = F.col("pickup_latitude"), F.col("pickup_longitude")
    return (is_number(lat) & is_number(lon) & fare_distance_valid(caps=caps)
            & in_box(lat, lon, box))


def zone_trip_kept(caps: Caps = CAPS) -> Column:
    """Cleaning rule of zone trips, which carry no coordinates. Never NULL."""
    return fare_distance_valid(caps=caps)


def rejection_reason(box: CityBox = CITY_BOX, caps: Caps = CAPS) -> Column:
    """First cleaning rule a coordinate trip breaks, or ``kept``.

    Rules in order: missing, outside_box, non_positive, over_cap.
    """
    fare, dist = F.col("fare_amount"), F.col("trip_distance")
    lat, lon = F.col("pickup_latitude"), F.col("pickup_longitude")
    missing = ~(is_number(fare) & is_number(dist) & is_number(lat) & is_number(lon))
    return (F.when(missing, "missing")
            .when(~in_box(lat, lon, box), "outside_box")
            .when((fare <= 0) | (dist <= 0), "non_positive")
            .when((fare > caps.fare) | (dist > caps.distance), "over_cap")
            .otherwise("kept"))


def zone_rejection_reason(caps: Caps = CAPS) -> Column:
    """First cleaning rule a zone trip breaks, or ``kept``: missing, non_positive, over_cap."""
    fare, dist = F.col("fare_amount"), F.col("trip_distance")
    return (F.when(~(is_number(fare) & is_number(dist)), "missing")
            .when((fare <= 0) | (dist <= 0), "non_positive")
            .when((fare > caps.fare) | (dist > caps.distance), "over_cap")
            .otherwise("kept"))


def complete_cases(cols) -> Column:
    """All of ``cols`` present and not NaN."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & is_number(c)
    return cond
