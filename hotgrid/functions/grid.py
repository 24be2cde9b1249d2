"""Column expressions for the space-time grid.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions, so it stays inside whole-stage code generation and never leaves
the JVM.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# A cell id is three signed integers joined by underscores: "<ix>_<iy>_<it>".
CELL_ID_PATTERN = r"^-?[0-9]+_-?[0-9]+_-?[0-9]+\z"

_INF = float("inf")


@dataclass(frozen=True)
class GridSpec:
    """Cell size of the space-time grid.

    ``step_x`` divides longitude, ``step_y`` divides latitude and
    ``step_minutes`` is the length of one time bucket.
    """

    step_x: float = 0.01
    step_y: float = 0.01
    step_minutes: int = 120

    def __post_init__(self) -> None:
        for name in ("step_x", "step_y", "step_minutes"):
            value = getattr(self, name)
            if value is None or not math.isfinite(value) or value <= 0:
                raise ValueError(f"grid {name} must be a positive finite number, got {value!r}")

    @property
    def bucket_seconds(self) -> int:
        return int(60 * self.step_minutes)


DEFAULT_GRID = GridSpec()

# Fixed time origin for incremental and streaming cell tables (2026-03-01 00:00 UTC),
# so that cells keep their index however much data has arrived.
FIXED_ORIGIN_S = 1772323200


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: str | Column) -> Column:
    """True for a non-null number that is neither NaN nor infinite.

    NaN compares greater than every number in Spark, so ``abs(x) < inf``
    rejects NaN and both infinities; the explicit null test makes the result
    false (not NULL) for missing values and reaches the Parquet scan as a
    pushed filter.
    """
    return col(c).isNotNull() & (F.abs(col(c)) < F.lit(_INF))


def is_point(lon: str | Column = "lon", lat: str | Column = "lat") -> Column:
    """A report can be placed on the grid when both coordinates are finite."""
    return is_finite(lon) & is_finite(lat)


def floor_div(numerator: str | Column, divisor: int) -> Column:
    """Exact integer floor division by a positive constant, also for negatives."""
    n = col(numerator).cast("long")
    # n - pmod(n, d) is an exact multiple of d, so the double quotient is exact.
    return ((n - F.pmod(n, F.lit(divisor))) / F.lit(divisor)).cast("long")


def time_index(epoch_s: str | Column, t0: str | Column | int, bucket_seconds: int) -> Column:
    """Bucket number counted from ``t0``; buckets are closed on the left."""
    t0c = t0 if isinstance(t0, Column) else (F.lit(t0) if isinstance(t0, int) else F.col(t0))
    return floor_div(col(epoch_s) - t0c, bucket_seconds)


def utc_day(epoch_s: str | Column = "epoch_s") -> Column:
    """UTC calendar date of a Unix time, whatever the session time zone."""
    return F.date_from_unix_date(floor_div(epoch_s, 86_400).cast("int"))


def scaled(coord: str | Column, step: float) -> Column:
    """Coordinate in cell units, divided in doubles (no reciprocal, no decimals)."""
    return col(coord).cast("double") / F.lit(float(step))


def snap(coord: str | Column, step: float) -> Column:
    """Cell index of a coordinate: cells are ``((i-1)*step, i*step]``."""
    return F.ceil(scaled(coord, step)).cast("long")


def point_weight(it: str | Column, u: Column, v: Column) -> Column:
    """Distance of the point from the grid origin in cell units.

    ``it`` is the whole bucket number, ``u`` and ``v`` the unrounded scaled
    coordinates.
    """
    t = col(it).cast("double")
    return F.sqrt(t * t + u * u + v * v)


def cell_id(ix: str | Column = "ix", iy: str | Column = "iy", it: str | Column = "it") -> Column:
    """Cell key as text, ``<ix>_<iy>_<it>`` in plain decimal."""
    return F.concat_ws("_", col(ix).cast("string"), col(iy).cast("string"), col(it).cast("string"))


def trimmed_id(id_col: str | Column = "id") -> Column:
    return F.trim(col(id_col))


def id_part(id_col: str | Column, index: int) -> Column:
    """One index of a cell id, or NULL when the part does not fit 64 bits."""
    return F.split(trimmed_id(id_col), "_").getItem(index).try_cast("long")


def is_usable_id(id_col: str | Column = "id") -> Column:
    """An id decodes when it is three signed integers, each fitting a long."""
    t = trimmed_id(id_col)
    shape = t.rlike(CELL_ID_PATTERN)
    fits = id_part(id_col, 0).isNotNull() & id_part(id_col, 1).isNotNull() & id_part(id_col, 2).isNotNull()
    return F.coalesce(shape & fits, F.lit(False))


def neighbour_count(
    ix: str | Column, iy: str | Column, it: str | Column,
    ix_min: Column, ix_max: Column, iy_min: Column, iy_max: Column, it_min: Column, it_max: Column,
    include_self: bool = False,
) -> Column:
    """Cells of the box within one step on every axis (closed form).

    The product over the axes of the clipped 3-wide window, minus the cell
    itself unless ``include_self``.
    """

    def span(i: Column, lo: Column, hi: Column) -> Column:
        return F.least(i + 1, hi) - F.greatest(i - 1, lo) + 1

    k = span(col(ix), ix_min, ix_max) * span(col(iy), iy_min, iy_max) * span(col(it), it_min, it_max)
    return (k if include_self else k - 1).cast("long")
