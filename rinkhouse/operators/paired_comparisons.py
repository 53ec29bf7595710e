"""Bradley-Terry model: a side of strength s beats one of strength o with probability s / (s + o).

As a prior, every side gets one win and one loss against a virtual opponent of strength 1. This
makes the solution unique and finite, even for an unbeaten or winless side.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

TOLERANCE = 1e-5
MAX_ITERATIONS = 2000

_RESULT_SCHEMA = (
    "league bigint, side bigint, games bigint, wins double, strength double"
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fit_bradley_terry(pairings: DataFrame) -> DataFrame:
    """Fit strengths to ``games`` and ``wins`` totals; return ``league, side, games, wins, strength``.

    ``pairings`` has one row per ``league``, ``side`` and ``opponent``, in both directions, so a
    league's size depends on its number of sides rather than games. Leagues are independent, and
    each is solved within a single task using Newton's method.
    """
    return pairings.groupBy("league").applyInPandas(_solve_league, _RESULT_SCHEMA)


def _solve_league(pairings: pd.DataFrame) -> pd.DataFrame:
    """Fit one league with damped Newton steps, using memory linear in the number of pairings."""
    sides = pairings.groupby(["league", "side"], as_index=False)[
        ["games", "wins"]
    ].sum()
    side_idx, opponent_idx = (
        sides["side"].searchsorted(pairings[name]) for name in ("side", "opponent")
    )
    games = pairings["games"].to_numpy()
    wins = sides["wins"].to_numpy()
    strength = np.ones(len(sides))
    for _ in range(MAX_ITERATIONS):
        prob = strength[side_idx] / (strength[side_idx] + strength[opponent_idx])
        prior_prob = strength / (strength + 1)
        gradient = wins + 1 - 2 * prior_prob - np.bincount(side_idx, games * prob)
        prior_curvature = 2 * prior_prob * (1 - prior_prob)
        step = _solve_newton_step(
            side_idx, opponent_idx, games * prob * (1 - prob), prior_curvature, gradient
        )
        step_norm = np.abs(step).max()
        if step_norm < TOLERANCE:
            return sides.assign(strength=strength * np.exp(step))
        # This damping guarantees that every step improves a logistic likelihood.
        strength *= np.exp(step * np.log1p(2 * step_norm) / (2 * step_norm))
    raise ArithmeticError("The strengths did not converge.")


def _solve_newton_step(
    side_idx: np.ndarray,
    opponent_idx: np.ndarray,
    weights: np.ndarray,
    prior: np.ndarray,
    rhs: np.ndarray,
) -> np.ndarray:
    """Solve (graph Laplacian + diagonal prior) x = rhs by preconditioned conjugate gradients."""
    diagonal = prior + np.bincount(side_idx, weights)
    solution, residual = np.zeros_like(rhs), rhs
    direction = residual / diagonal
    error = initial_error = residual @ direction
    while error > 1e-20 * initial_error:
        edge_diffs = direction[side_idx] - direction[opponent_idx]
        matvec = prior * direction + np.bincount(side_idx, weights * edge_diffs)
        step_size = error / (direction @ matvec)
        solution = solution + step_size * direction
        residual = residual - step_size * matvec
        error, previous_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / previous_error * direction
    return solution
