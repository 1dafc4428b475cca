"""Compute team strength as opponent-adjusted expected goal (xG) difference.

Each league-season forms a linear system with one equation per team. For a team with n matches:

    (n + 1) * strength - sum of its opponents' strengths = sum of its xG differences

The added 1 is a regularization term that shrinks teams with few matches toward 0. It also makes
the system symmetric positive definite, so the conjugate gradient method applies, and bounds the
error of every strength by the largest residual, so `tolerance` is a guaranteed error bound.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.domain import LEAGUE_SEASON, TEAM_SEASON
from touchline.operators.pools import split_into_pools
from touchline.operators.skew import HotKeySalter
from touchline.runtime import materialize

_STRENGTHS_SCHEMA = """
    league string, season string, team string, matches bigint, xg_diff_mean double,
    strength double"""
_SIDE_SCHEMA = "struct<team string, opponent string, margin double>"


def compute_opponent_adjusted_xg(
    matches: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Compute `strength` per team-season from matches between distinct teams with finite xG."""
    infinity = float("inf")
    valid_matches = matches.filter(
        (F.col("home_team") != F.col("away_team"))
        & (F.abs("xg_home") < infinity)
        & (F.abs("xg_away") < infinity)
    ).select(
        *LEAGUE_SEASON,
        "home_team",
        "away_team",
        (F.col("xg_home") - F.col("xg_away")).alias("margin"),
    )

    def solve_pool(pool: pa.Table) -> pa.Table:
        return _solve_in_task(pool, tolerance)

    pools, oversized = split_into_pools(valid_matches, LEAGUE_SEASON)
    strengths = pools.groupBy(*LEAGUE_SEASON, "pool").applyInArrow(
        solve_pool, _STRENGTHS_SCHEMA
    )
    if oversized is None:
        return strengths
    return strengths.unionByName(_solve_with_joins(oversized, tolerance))


def _solve_in_task(pool: pa.Table, tolerance: float) -> pa.Table:
    team_names = pa.concat_arrays(pool["home_team"].chunks + pool["away_team"].chunks)
    encoded = team_names.dictionary_encode()
    team_idx = encoded.indices.to_numpy()
    teams = encoded.dictionary
    margin = pool["margin"].to_numpy()
    opponent_idx = np.roll(team_idx, len(pool))
    match_counts = np.bincount(team_idx)
    total_margin = np.bincount(team_idx, np.concatenate([margin, -margin]))

    strength = np.zeros(len(teams))
    direction = np.zeros(len(teams))
    residual = total_margin
    prev_rho = 1.0
    while np.abs(residual).max() > tolerance:
        preconditioned = residual / (match_counts + 1)
        rho = residual @ preconditioned
        direction = preconditioned + rho / prev_rho * direction
        matvec = (match_counts + 1) * direction - np.bincount(
            team_idx, direction[opponent_idx]
        )
        alpha = rho / (direction @ matvec)
        strength = strength + alpha * direction
        residual = residual - alpha * matvec
        prev_rho = rho

    keys = {key: pa.repeat(pool[key][0], len(teams)) for key in LEAGUE_SEASON}
    metrics = {
        "matches": match_counts,
        "xg_diff_mean": total_margin / match_counts,
        "strength": strength,
    }
    return pa.table({**keys, "team": teams, **metrics})


def _solve_with_joins(matches: DataFrame, tolerance: float) -> DataFrame:
    """Solve all pools too large for one task as a distributed system, with a join per iteration.

    Uses the Chronopoulos and Gear (1989) conjugate gradient variant, which computes both `alpha`
    and `beta` from a single aggregation.
    """
    both_sides = F.array(
        F.struct("home_team", "away_team", "margin").cast(_SIDE_SCHEMA),
        F.struct("away_team", "home_team", -F.col("margin")).cast(_SIDE_SCHEMA),
    )
    matchups = materialize(
        matches.select(*LEAGUE_SEASON, F.inline(both_sides))
        .groupBy(*TEAM_SEASON, "opponent")
        .agg(F.count("*").alias("times"), F.sum("margin").alias("margin"))
    )
    state = materialize(
        matchups.groupBy(*TEAM_SEASON)
        .agg(F.sum("times").alias("matches"), F.sum("margin").alias("residual"))
        .withColumn("xg_diff_mean", F.col("residual") / F.col("matches"))
        .withColumns(dict.fromkeys(["strength", "direction", "effect"], F.lit(0.0)))
    )

    residual = F.col("residual")
    preconditioned = residual / (F.col("matches") + 1)
    preconditioned_matvec = residual - F.col("pull")
    opponent_salter = HotKeySalter(matchups, [*LEAGUE_SEASON, "opponent"])
    prev_rho = alpha = None
    while True:
        opponents = state.select(*TEAM_SEASON, preconditioned).toDF(
            *LEAGUE_SEASON, "opponent", "scaled"
        )
        opponent_sums = (
            opponent_salter.join(matchups, opponents)
            .groupBy(*TEAM_SEASON)
            .agg(F.sum(F.col("times") * F.col("scaled")).alias("pull"))
        )
        state = materialize(state.join(opponent_sums, TEAM_SEASON))
        max_residual, rho, curvature = state.agg(
            F.max(F.abs(residual)),
            F.sum(residual * preconditioned),
            F.sum(preconditioned_matvec * preconditioned),
        ).first()
        if not max_residual > tolerance:
            return state.select(*TEAM_SEASON, "matches", "xg_diff_mean", "strength")

        beta = rho / prev_rho if alpha else 0.0
        alpha = rho / (curvature - (beta * rho / alpha if alpha else 0.0))
        prev_rho = rho
        direction = preconditioned + beta * F.col("direction")
        matvec = preconditioned_matvec + beta * F.col("effect")
        state = state.withColumns({"direction": direction, "effect": matvec}).drop(
            "pull"
        )
        state = state.withColumns(
            {
                "strength": F.col("strength") + alpha * F.col("direction"),
                "residual": residual - alpha * F.col("effect"),
            }
        )
