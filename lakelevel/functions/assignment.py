"""Linear assignment solver for small matrices, using shortest augmenting paths and exact fractions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

Matrix = Sequence[Sequence[Fraction]]


def find_stable_assignments(weights: Matrix, margin: Fraction) -> dict[int, int]:
    """Return the row-to-column assignments shared by all matchings within ``margin`` of the maximum weight.

    Weights must be non-negative, and a matching may leave rows and columns unassigned. A pair in the optimal
    matching is stable if excluding it costs more than the margin, which takes one extra augmenting path to check.
    """
    size = max([len(weights), *map(len, weights)])
    padded_weights = [
        [*row, *[0] * (size - len(row))]
        for row in [*weights, *[[]] * (size - len(weights))]
    ]
    solver = _AssignmentSolver(padded_weights, [None] * size, [0] * size)
    for row in range(size):
        solver.place(row)
    return {
        row: column
        for column, row in enumerate(solver.holders)
        if padded_weights[row][column] > margin
        and solver.score - solver.without(row, column).score > margin
    }


@dataclass
class _AssignmentSolver:
    """Solver state: the assigned row (``holders``) and dual price (``prices``) of each column.

    Invariant: every assigned row is matched to a column that maximises its weight minus the price.
    """

    weights: Matrix
    holders: list[int | None]
    prices: list[Fraction]

    @property
    def score(self) -> Fraction:
        return sum(self.weights[row][column] for column, row in enumerate(self.holders))

    def without(self, row: int, column: int) -> _AssignmentSolver:
        """Return the optimal matching with the weight of the matched pair ``(row, column)`` set to zero."""
        weights = list(self.weights)
        assigned_rows = list(self.holders)
        weights[row] = [
            0 if col == column else weight for col, weight in enumerate(weights[row])
        ]
        assigned_rows[column] = None
        solver = _AssignmentSolver(weights, assigned_rows, list(self.prices))
        solver.place(row)
        return solver

    def place(self, row: int) -> None:
        """Assign ``row`` to a column, reassigning other rows along the shortest augmenting path."""
        distances = {
            column: price - self.weights[row][column]
            for column, price in enumerate(self.prices)
        }
        predecessors = dict.fromkeys(distances)
        final_distances = {}
        while True:
            column = min(
                distances,
                key=lambda col: (distances[col], self.holders[col] is not None),
            )
            final_distances[column], assigned_row = (
                distances.pop(column),
                self.holders[column],
            )
            if assigned_row is None:
                break
            row_distance = (
                final_distances[column]
                + self.weights[assigned_row][column]
                - self.prices[column]
            )
            for col in distances:
                if (
                    distance := row_distance
                    - self.weights[assigned_row][col]
                    + self.prices[col]
                ) < distances[col]:
                    distances[col], predecessors[col] = distance, column
        for col, distance in final_distances.items():
            self.prices[col] += final_distances[column] - distance
        while (previous := predecessors[column]) is not None:
            self.holders[column], column = self.holders[previous], previous
        self.holders[column] = row
