"""Least squares from additive sums, so that many models come from one reading of the rows.

The products of all predictors and the label, summed over rows, are all that a
least-squares fit needs. Sums of groups of rows add up: the sums without a
fold are the whole minus that fold, and a model without some predictors uses
part of the same sums. A categorical predictor stands for one indicator per
value, compared exactly; products of indicators are counts of value pairs.

The sums grow with the square of the number of distinct values, not with the
rows, and only they reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INTERCEPT = "(intercept)"
# Added to each scaled sum of squares, so that columns that repeat others, or never occur, get a definite effect.
RIDGE = 1e-9


@dataclass
class SquareSums:
    """Summed products of all columns, the label last, for each group of rows."""

    columns: list[tuple[str, str | None]]  # predictor, and the value that an indicator stands for
    groups: dict[object, np.ndarray]

    def total(self) -> np.ndarray:
        return sum(self.groups.values())

    def places(self, predictors: list[str]) -> np.ndarray:
        """Columns of the intercept and the given predictors."""
        wanted = {INTERCEPT, *predictors}
        return np.array([i for i, (name, _) in enumerate(self.columns) if name in wanted])


def fit_effects(sums: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Least-squares effect of each of the columns at ``places``; one that is always zero has none."""
    scale = np.sqrt(np.diag(sums)[places])
    scale[scale == 0] = 1
    products = sums[np.ix_(places, places)] / np.outer(scale, scale)
    return np.linalg.solve(products + RIDGE * np.eye(len(places)), sums[places, -1] / scale) / scale


def squared_error(sums: np.ndarray, places: np.ndarray, effects: np.ndarray) -> float:
    """Summed squared error of the effects over the rows behind the sums."""
    own = sums[np.ix_(places, places)]
    return float(max(0.0, sums[-1, -1] - 2 * effects @ sums[places, -1] + effects @ own @ effects))


def square_sums(
    rows: DataFrame, label: str, numbers: list[str], categories: list[str], group: str | None = None
) -> SquareSums:
    """Sum the products of an intercept, numeric and categorical predictors, and the label; none may be null.

    ``rows`` is read twice, so it should be materialised.
    """
    group_by = [] if group is None else [group]
    measures = [*numbers, label]
    values = rows.select(*group_by, *categories, *(F.col(m).cast("double").alias(m) for m in measures))
    squares = list(combinations(range(len(measures)), 2)) + [(i, i) for i in range(len(measures))]
    totals = values.groupBy(*group_by).agg(
        F.count("*").alias("n"),
        *(F.sum(m).alias(f"s{i}") for i, m in enumerate(measures)),
        *(F.sum(F.col(measures[i]) * F.col(measures[j])).alias(f"p{i}_{j}") for i, j in squares),
    )
    totals = totals.toPandas()

    columns: list[tuple[str, str | None]] = [(INTERCEPT, None), *((name, None) for name in numbers)]
    by_value = pd.DataFrame()
    if categories:
        sets = [[*group_by, *pair] for pair in combinations(categories, 2)] + [[*group_by, c] for c in categories]
        # Values are marked, since a null in the result stands for a column that a set leaves out.
        by_value = values.groupingSets([[F.col(c) for c in s] for s in sets], *group_by, *categories).agg(
            F.count("*").alias("n"), *(F.sum(m).alias(f"s{i}") for i, m in enumerate(measures))
        ).toPandas()
        columns += [(c, value) for c in categories for value in sorted(by_value[c].dropna().unique())]
    place = {column: i for i, column in enumerate(columns)}
    size = len(columns) + 1
    spots = [*range(1, len(numbers) + 1), size - 1]

    groups = {}
    for row in totals.itertuples(index=False):
        sums = np.zeros((size, size))
        sums[0, 0] = row.n
        for i, spot in enumerate(spots):
            sums[0, spot] = sums[spot, 0] = getattr(row, f"s{i}") or 0.0
        for i, j in squares:
            sums[spots[i], spots[j]] = sums[spots[j], spots[i]] = getattr(row, f"p{i}_{j}") or 0.0
        groups[getattr(row, group) if group else None] = sums
    if categories:
        at = np.column_stack([by_value[c].map(lambda v, c=c: place.get((c, v), -1)) for c in categories])
        for key, part in by_value.groupby(group) if group else [(None, by_value)]:
            own, sums = at[part.index], groups[key]
            single = (own >= 0).sum(axis=1) == 1
            spot, counts = own[single].max(axis=1), part["n"].to_numpy()
            for others, found in ((0, counts[single]), (spot, counts[single])):
                sums[spot, others] = sums[others, spot] = found
            for i, other in enumerate(spots):
                sums[spot, other] = sums[other, spot] = part[f"s{i}"].to_numpy()[single]
            first, second = np.where(own[~single] < 0, size, own[~single]).min(axis=1), own[~single].max(axis=1)
            sums[first, second] = sums[second, first] = counts[~single]
    return SquareSums(columns, groups)


def predictor_gains(sums: SquareSums, predictors: list[str]) -> list[tuple[str, float, float]]:
    """Each predictor with the mean held-out RMSE of all predictors, and of all but this one.

    Every group of rows is held out once.
    """
    total = sums.total()

    def held_out_rmse(used: list[str]) -> float:
        places = sums.places(used)
        errors = [
            np.sqrt(squared_error(own, places, fit_effects(total - own, places)) / own[0, 0]) for own in sums.groups.values()
        ]
        return float(np.mean(errors))

    whole = held_out_rmse(predictors)
    return [(name, whole, held_out_rmse([p for p in predictors if p != name])) for name in predictors]
