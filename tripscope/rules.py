"""Cleaning bounds, caps and decision thresholds, with their documented defaults."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class CityBox:
    """Pickup bounding box of the city; points on an edge are inside."""

    lat_min: float = 40.49
    lat_max: float = 40.92
    lon_min: float = -74.27
    lon_max: float = -73.68


@dataclass(frozen=True)
class Caps:
    """Upper limits of a plausible trip; rows above them are dropped, not clipped."""

    fare: float = 200.0
    distance: float = 50.0


@dataclass(frozen=True)
class DriftRule:
    """A feature drifts when its mean moves by more than ``threshold`` of the baseline's
    magnitude; with a zero baseline any change is drift."""

    threshold: float = 0.10


@dataclass(frozen=True)
class HealthRule:
    """A model is Degraded, and needs retraining, when R squared falls below ``min_r2``
    or, if ``max_rmse`` is set, when RMSE exceeds it. A NULL R squared is Unknown."""

    min_r2: float = 0.50
    max_rmse: float | None = None


CITY_BOX = CityBox()
CAPS = Caps()
DRIFT = DriftRule()
HEALTH = HealthRule()

# Hours of day counted as peak demand: 8 to 10 and 17 to 20, inclusive, on every day.
PEAK_HOURS = (8, 9, 10, 17, 18, 19, 20)

# Number of pickup clusters: a cluster is the pickup zone id modulo this number.
N_CLUSTERS = 10

# The six demand-model inputs, in model order.
DEMAND_FEATURES = ("hour", "day_of_week", "pickup_cluster", "is_peak_hour", "lag_1", "lag_24")

# The three linear-model inputs, in model order, and its label.
LINEAR_FEATURES = ("trip_distance", "fare_amount", "tip_amount")
LINEAR_LABEL = "total_amount"

# Metric names of the evaluation log, after trimming and upper-casing.
LOGGED_METRICS = ("RMSE", "R2", "MAE")
