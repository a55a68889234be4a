"""Exact Shapley values, computed by weighted least squares in rational arithmetic.

Among all allocations of the grand coalition's value, the Shapley values are the one whose sums
best fit the value of every other coalition, with errors weighted by the Shapley kernel
(Charnes et al., 1988; Lundberg and Lee, 2017). Coalitions are represented as player bitmasks.
"""

from __future__ import annotations

from fractions import Fraction
from math import comb, factorial


def shapley_weights(num_players: int) -> list[list[int]]:
    """Return each coalition's weight in each player's Shapley value, scaled by ``num_players!``.

    The result is indexed by player, then coalition. Only the right-hand side of the normal
    equations depends on the game, and it does so linearly. The system is therefore solved once for
    all games of this size, with one right-hand side per coalition. The empty coalition is assumed
    to have value 0.
    """
    grand_coalition = (1 << num_players) - 1
    players = range(num_players)
    kernel = [
        _kernel_weight(num_players, coalition.bit_count())
        for coalition in range(grand_coalition + 1)
    ]
    weighted_membership = [
        [w * (coalition >> i & 1) for coalition, w in enumerate(kernel)]
        for i in players
    ]
    # The unknowns are the Shapley values and the Lagrange multiplier of the efficiency constraint.
    equations = [
        [
            sum(w for coalition, w in enumerate(row) if coalition >> j & 1)
            for j in players
        ]
        + [1, *row]
        for row in weighted_membership
    ]
    equations.append([1] * num_players + [0] * (grand_coalition + 1) + [1])
    reduced = _row_reduce([[Fraction(entry) for entry in row] for row in equations])
    return [
        [int(w * factorial(num_players)) for w in row[num_players + 1 :]]
        for row in reduced[:num_players]
    ]


def _kernel_weight(num_players: int, size: int) -> Fraction:
    """Return the Shapley kernel weight for a coalition of the given size.

    The empty and grand coalitions get weight 0 because the constraints already fit them exactly.
    """
    if size in (0, num_players):
        return Fraction(0)
    return Fraction(
        num_players - 1, comb(num_players, size) * size * (num_players - size)
    )


def _row_reduce(rows: list[list[Fraction]]) -> list[list[Fraction]]:
    """Apply Gauss-Jordan elimination to the augmented matrix of a nonsingular system."""
    for column in range(len(rows)):
        pivot_index = next(i for i in range(column, len(rows)) if rows[i][column])
        pivot_row = rows.pop(pivot_index)
        pivot_row = [entry / pivot_row[column] for entry in pivot_row]
        rows = [
            [
                entry - row[column] * pivot_entry
                for entry, pivot_entry in zip(row, pivot_row)
            ]
            for row in rows
        ]
        rows.insert(column, pivot_row)
    return rows
