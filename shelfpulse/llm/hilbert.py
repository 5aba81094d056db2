"""Hilbert curve index of a grid cell, as a column expression."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    from_json,
    get,
    getbit,
    lit,
    sequence,
    shiftright,
    struct,
)

_MAX_DIMENSIONS = 6


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert index of the cell at ``coordinates``, each below ``2**bits``.

    Cells with consecutive indexes are adjacent. Bits are processed from most to least significant:
    the corner selected by the coordinates and the curve's current orientation determine the next
    digit and orientation.
    """
    n = len(coordinates)
    if not (1 <= n <= _MAX_DIMENSIONS and 1 <= bits * n <= 62):
        raise ValueError(
            f"The curve takes 1 to {_MAX_DIMENSIONS} dimensions and 62 bits in all"
        )
    transitions = from_json(lit(json.dumps(_build_transition_table(n))), "array<int>")

    def advance_state(state: Column, bit: Column) -> Column:
        corner = sum(
            getbit(coord, bit).cast("int") * 2**axis
            for axis, coord in enumerate(coordinates)
        )
        transition = get(transitions, state["orientation"] * 2**n + corner)
        index = state["index"] * 2**n + transition % 2**n
        return struct(
            shiftright(transition, n).alias("orientation"), index.alias("index")
        )

    initial_state = struct(
        lit(0).alias("orientation"), lit(0).cast("long").alias("index")
    )
    return aggregate(sequence(lit(bits - 1), lit(0)), initial_state, advance_state)[
        "index"
    ]


def _build_transition_table(n: int) -> list[int]:
    """Build a lookup table from (orientation, corner) to ``next_orientation * 2**n + digit``.

    An orientation is an axis and an entry corner, as in Hamilton's "Compact Hilbert Indices".
    """
    n_corners = 2**n
    gray_codes = [digit ^ (digit >> 1) for digit in range(n_corners)]

    def rotate_left(corner: int, shift: int) -> int:
        return (corner << shift % n | corner >> n - shift % n) % n_corners

    def encode_transition(axis: int, entry: int, corner: int) -> int:
        digit = gray_codes.index(rotate_left(corner ^ entry, -axis - 1))
        inner_entry = gray_codes[(digit - 1) & ~1] if digit else 0
        odd_digit = (digit - 1) | 1
        inner_axis = (odd_digit ^ (odd_digit + 1)).bit_length() - 1 if digit else 0
        next_axis = (axis + inner_axis + 1) % n
        next_entry = entry ^ rotate_left(inner_entry, axis + 1)
        return (next_axis * n_corners + next_entry) * n_corners + digit

    return [
        encode_transition(a, e, c)
        for a in range(n)
        for e in range(n_corners)
        for c in range(n_corners)
    ]
