"""Additive least squares against direct fits, scoring of new flights, and validation by year."""

from __future__ import annotations

import numpy as np
import pytest

from tarmac.modeling.additive_squares import fit_effects, predictor_gains, square_sums, squared_error
from tarmac.schema import FLIGHT_KEY


@pytest.fixture(scope="module")
def made_up_rows():
    rng = np.random.default_rng(3)
    x, fold = rng.normal(50, 20, (600, 2)), rng.integers(1, 4, 600)
    a, b = rng.choice(["p", "q", "P", "r "], 600), rng.choice(["p", "s", "t"], 600)
    y = 2 * x[:, 0] - x[:, 1] + 7.0 * (a == "P") + 3.0 * (b == "s") + rng.normal(0, 1, 600)
    return [(int(f), float(u), float(v), str(c), str(d), float(t)) for f, (u, v), c, d, t in zip(fold, x, a, b, y)]


def direct_rmse(rows, held_out, used):
    """Held-out error of a fit to one explicit column per number and value."""
    def design(part):
        columns = [np.ones(len(part))] + [np.array([r[i] for r in part]) for i in (1, 2) if i in used]
        for i in (3, 4):
            if i in used:
                columns += [np.array([float(r[i] == v) for r in part]) for v in sorted({r[i] for r in rows})]
        return np.column_stack(columns), np.array([r[5] for r in part])

    x, y = design([r for r in rows if r[0] != held_out])
    effects = np.linalg.lstsq(x, y, rcond=None)[0]
    x, y = design([r for r in rows if r[0] == held_out])
    return np.sqrt(np.mean((y - x @ effects) ** 2))


def test_gains_equal_separate_fits(spark, made_up_rows):
    names = ["u", "v", "a", "b"]
    rows = spark.createDataFrame(made_up_rows, "fold int, u double, v double, a string, b string, y double")
    sums = square_sums(rows, "y", ["u", "v"], ["a", "b"], "fold")
    for place, (name, whole, without) in enumerate(predictor_gains(sums, names), start=1):
        assert name == names[place - 1]
        others = {1, 2, 3, 4} - {place}
        assert whole == pytest.approx(np.mean([direct_rmse(made_up_rows, f, {1, 2, 3, 4}) for f in (1, 2, 3)]), abs=1e-6)
        assert without == pytest.approx(np.mean([direct_rmse(made_up_rows, f, others) for f in (1, 2, 3)]), abs=1e-6)


def test_sums_without_groups_or_numbers_and_with_unseen_values(spark, made_up_rows):
    rows = spark.createDataFrame(made_up_rows, "fold int, u double, v double, a string, b string, y double")
    sums = square_sums(rows, "y", [], ["a"]).total()
    places = np.arange(len(sums) - 1)
    means = [np.mean([r[5] for r in made_up_rows if r[3] == v]) for v in sorted({r[3] for r in made_up_rows})]
    effects = fit_effects(sums, places)
    assert effects[0] + effects[1:] == pytest.approx(means, abs=1e-5)
    assert squared_error(sums, places, effects) > 0
    unseen = np.zeros((len(sums) + 1, len(sums) + 1))
    unseen[np.ix_([*places, -1], [*places, -1])] = sums
    assert fit_effects(unseen, np.arange(len(sums)))[-1] == 0
