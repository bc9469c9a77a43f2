"""Geospatial expressions: four-character geohash cells and great-circle distances.

A four-character geohash identifies a cell in a 1024 x 1024 grid. Jobs use the 4-byte integer `cell`
as their grouping and join key, and encode it as a geohash string only for output.
"""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# The standard geohash base-32 alphabet.
GEOHASH_DIGITS = "0123456789bcdefghjkmnpqrstuvwxyz"

_AXIS_BITS = 10
_GRID_SIZE = 1 << _AXIS_BITS
_DIGIT_BITS = 5


def is_valid_position(lat: Column, lng: Column) -> Column:
    """Return whether both coordinates are non-null and within range."""
    return F.coalesce(lat.between(-90, 90) & lng.between(-180, 180), F.lit(False))


def _grid_index(degrees: Column, span: int) -> Column:
    # Divide before adding the offset so points just south or west of a boundary don't round over it.
    return F.least(
        F.floor(degrees / (span / _GRID_SIZE)) + _GRID_SIZE // 2, F.lit(_GRID_SIZE - 1)
    )


def grid_cell(lat: Column, lng: Column) -> Column:
    """Return the grid cell ID of a position, or null if the position is invalid.

    A point on a boundary belongs to the cell to its north or east.
    """
    cell_id = _grid_index(lat, 180) * _GRID_SIZE + _grid_index(lng, 360)
    return F.when(is_valid_position(lat, lng), cell_id.cast("int"))


def geohash(cell: Column) -> Column:
    """Encode a cell ID as a geohash string.

    Column and row bits are interleaved, most significant first, with five bits per character.
    """
    interleaved = [
        bit + axis for bit in reversed(range(_AXIS_BITS)) for axis in (0, _AXIS_BITS)
    ]
    characters = []
    for start in range(0, len(interleaved), _DIGIT_BITS):
        bits = reversed(interleaved[start : start + _DIGIT_BITS])
        terms = (
            F.getbit(cell, F.lit(bit)) * (1 << power) for power, bit in enumerate(bits)
        )
        characters.append(
            F.substring(F.lit(GEOHASH_DIGITS), reduce(operator.add, terms) + 1, 1)
        )
    return F.concat(*characters)


def neighbour_cells(cell: Column) -> Column:
    """Return the cells sharing an edge or corner with `cell`, wrapping at the antimeridian."""
    row = F.shiftright(cell, _AXIS_BITS)
    column = cell % _GRID_SIZE
    offsets = [(dy, dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1) if dy or dx]
    neighbours = [
        (row + dy) * _GRID_SIZE + F.pmod(column + dx, _GRID_SIZE) for dy, dx in offsets
    ]
    return F.filter(
        F.array(*neighbours), lambda x: x.between(0, _GRID_SIZE * _GRID_SIZE - 1)
    )


def distance_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Compute the great-circle distance between two positions using the haversine formula."""
    lat_term = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    lng_term = F.pow(F.sin(F.radians(lng_b - lng_a) / 2), 2)
    haversine = lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lng_term
    half_chord = F.when(haversine > 1, 1.0).otherwise(F.sqrt(haversine))
    return 2 * EARTH_RADIUS_KM * F.asin(half_chord)
