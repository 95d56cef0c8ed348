"""Offense and defense ratings that adjust yards for opponent strength.

Each season is a ridge regression, ``total = mean + offense[team] + defense[opponent]``, with two
unknowns per team. MLlib would hold all unknowns in one vector on one machine, so the normal
equations are instead solved on DataFrames by successive over-relaxation (Young, 1954): offenses
are updated from defenses and vice versa, each with one join and one aggregation. The equation
terms are constant, so they are partitioned by the join key once and only ratings are shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    expr,
    greatest,
    monotonically_increasing_id,
    struct,
)

from yardmart.functions.aggregates import sum_if
from yardmart.model import TEAM_SEASON_KEY
from yardmart.operators.hot_keys import join_lookup
from yardmart.runtime import checkpoint, materialize_scratch_table, checkpoint_by_keys

_SWEEPS_PER_CHECKPOINT = 7
# Terms that join to one team's rating are salted into buckets (``lane``) of about this size.
_TERMS_PER_LANE = 1000


def opponent_adjusted_yards(
    metrics: DataFrame,
    penalty: float = 3.0,
    tolerance: float = 1e-6,
    max_sweeps: int = 2000,
) -> DataFrame:
    """Estimate the yards each team would gain and allow against an average opponent.

    ``penalty`` shrinks every rating toward the season mean with the weight of that many games.
    The solver stops once no update exceeds ``tolerance`` yards, usually after about twenty sweeps.
    """
    if penalty <= 0:
        raise ValueError("Without a positive penalty the ratings are not unique.")
    matchups = checkpoint(
        metrics.groupBy(*TEAM_SEASON_KEY, "opponent").agg(
            count("*").alias("games"), F.sum("team_total_yards").alias("yards")
        )
    )
    teams = checkpoint(_build_team_index(matchups, penalty))
    terms = materialize_scratch_table(_build_equation_terms(matchups, teams))
    offense_terms, defense_terms = (
        checkpoint_by_keys(
            terms.filter(col("unknown") == unknown).drop("unknown"), ["source", "lane"]
        )
        for unknown in ("offense", "defense")
    )
    relaxation = _estimate_relaxation_factor(offense_terms, defense_terms)
    team_lookup = teams.selectExpr("id AS source", *TEAM_SEASON_KEY, "mean")
    effects = teams.selectExpr(
        "id AS source", "lanes", "0D AS offense", "0D AS defense", "0D AS defense_step"
    )
    for _ in range(0, max_sweeps, _SWEEPS_PER_CHECKPOINT):
        for _ in range(_SWEEPS_PER_CHECKPOINT):
            effects = _apply_relaxation_step(
                offense_terms, effects, "offense", "defense", relaxation
            )
            effects = _apply_relaxation_step(
                defense_terms, effects, "defense", "offense", relaxation
            )
        effects = checkpoint(effects)
        if effects.filter(
            greatest("offense_step", "defense_step") > tolerance
        ).isEmpty():
            return effects.join(team_lookup, "source").selectExpr(
                *TEAM_SEASON_KEY,
                "mean + offense AS adjusted_offense",
                "mean + defense AS adjusted_defense",
            )
    raise RuntimeError(f"The ratings were still moving after {max_sweeps} sweeps.")


def _build_team_index(matchups: DataFrame, penalty: float) -> DataFrame:
    """Assign each team-season a surrogate key ``id`` and the constants of its two equations.

    ``weight`` is an unknown's game count plus the penalty, and ``base`` is its value when all
    other unknowns are 0. ``lanes`` is the number of salt buckets for the team's terms.
    """
    # Small enough to broadcast: one row per season.
    means = matchups.groupBy("season").agg(expr("sum(yards) / sum(games) AS mean"))
    unpivoted = matchups.join(broadcast(means), "season").selectExpr(
        "season",
        "mean",
        "games",
        "yards - games * mean AS surplus",
        "stack(2, 'offense', team, 'defense', opponent) AS (unknown, team)",
    )

    def build_constants(unknown: str) -> Column:
        condition = col("unknown") == unknown
        weight = sum_if(condition, col("games")) + float(penalty)
        base = sum_if(condition, col("surplus")) / weight
        return struct(weight.alias("weight"), base.alias("base")).alias(unknown)

    teams = unpivoted.groupBy(*TEAM_SEASON_KEY, "mean").agg(
        build_constants("offense"),
        build_constants("defense"),
        ceil(count("*") / _TERMS_PER_LANE).alias("lanes"),
    )
    return teams.withColumn("id", monotonically_increasing_id())


def _build_equation_terms(matchups: DataFrame, teams: DataFrame) -> DataFrame:
    """Express each team's ``unknown`` as a sum of ``base - pull * <the source's other unknown>``.

    There is one term per opponent. An extra term, flagged ``own``, has the team itself as its
    source and carries its current values, so each update reads the ratings only once.
    """
    self_terms = teams.selectExpr(
        "stack(2, 'offense', offense.base, 'defense', defense.base) AS (unknown, base)",
        "id",
        "id AS source",
        "0L AS lane",
        "0D AS pull",
        "true AS own",
    )
    offenses = teams.selectExpr(*TEAM_SEASON_KEY, "id AS attacker", "offense", "lanes")
    defenses = teams.selectExpr(
        "season",
        "team AS opponent",
        "id AS defender",
        "defense",
        "lanes AS defender_lanes",
    )
    opponent_terms = (
        matchups.join(offenses, list(TEAM_SEASON_KEY))
        .join(defenses, ["season", "opponent"])
        .selectExpr(
            """
            stack(2,
                'offense', attacker, defender, pmod(xxhash64(attacker), defender_lanes),
                games / offense.weight,
                'defense', defender, attacker, pmod(xxhash64(defender), lanes),
                games / defense.weight
            ) AS (unknown, id, source, lane, pull)
            """,
            "0D AS base",
            "false AS own",
        )
    )
    return self_terms.unionByName(opponent_terms)


def _estimate_relaxation_factor(
    offense_terms: DataFrame, defense_terms: DataFrame
) -> float:
    """Estimate the optimal relaxation factor from a bound on the Gauss-Seidel spectral radius."""
    defense_row_sums = defense_terms.groupBy(expr("id AS source")).agg(
        F.sum("pull").alias("onward")
    )
    (radius_bound,) = (
        join_lookup(offense_terms, defense_row_sums, ["source"])
        .groupBy("id")
        .agg(expr("sum(pull * onward) AS rate"))
        .agg(F.max("rate"))
        .first()
    )
    return 2 / (1 + math.sqrt(1 - (radius_bound or 0.0)))


def _apply_relaxation_step(
    terms: DataFrame,
    effects: DataFrame,
    target_col: str,
    fixed_col: str,
    relaxation: float,
) -> DataFrame:
    """Update ``target_col`` with ``fixed_col`` constant, scaling the step by ``relaxation``."""
    salted_effects = effects.selectExpr("*", "explode(sequence(0L, lanes - 1)) AS lane")
    terms = terms.join(salted_effects.hint("shuffle_hash"), ["source", "lane"])
    current_sql = f"max(if(own, {target_col}, NULL))"
    step_sql = f"{relaxation!r}D * (sum(base - pull * {fixed_col}) - {current_sql})"
    passthrough_cols = (fixed_col, f"{fixed_col}_step", "lanes")
    return terms.groupBy(expr("id AS source")).agg(
        expr(f"{current_sql} + {step_sql} AS {target_col}"),
        expr(f"abs({step_sql}) AS {target_col}_step"),
        *[expr(f"max(if(own, {name}, NULL)) AS {name}") for name in passthrough_cols],
    )
