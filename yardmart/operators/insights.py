"""The four insight rules: threshold checks on team-game metrics and their report templates."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from yardmart.functions.text import format_template
from yardmart.model import DEFAULT_THRESHOLDS, TEAM_GAME_KEY, WEEK_KEY, Thresholds
from yardmart.operators.leaderboards import (
    ROLLING_STD_COLUMN,
    TIE_BREAK,
    comparison_value,
)
from yardmart.operators.ranking import top_k

MAX_BULLETS = 3

# Bullet template for each rule, in priority order.
BULLET_TEMPLATES = {
    "high_dependency": (
        "- **{team}** had high dependency vs {opponent} "
        "({top_player_share:.0%} of offense via {top_player_name})."
    ),
    "pass_heavy": "- **{team}** was pass-heavy vs {opponent} (pass share {pass_share:.0%}).",
    "run_heavy": "- **{team}** leaned run-heavy vs {opponent} (pass share {pass_share:.0%}).",
    "consistent": (
        "- **{team}** has been very consistent over the last 3 weeks "
        "(stddev {rolling_std_total_yards:.1f} yards)."
    ),
}


@dataclass(frozen=True)
class MetricOrder:
    """A metric and the direction in which it is ranked."""

    metric: str
    highest: bool

    def degree(self) -> Column:
        """Return a score where higher means more extreme, or null if the metric is null."""
        value = comparison_value(self.metric).cast("double")
        return value if self.highest else -value


@dataclass(frozen=True)
class Rule:
    """A prioritized check of one metric against the threshold that shares the rule's name."""

    number: int
    name: str
    extreme: MetricOrder

    def holds(self, thresholds: Thresholds) -> Column:
        """Return whether the metric is at or beyond the threshold, or null if the metric is null."""
        value = comparison_value(self.extreme.metric)
        threshold = getattr(thresholds, self.name)
        return value >= threshold if self.extreme.highest else value <= threshold

    def bullet(self) -> Column:
        """Render the Markdown bullet for a team-game that matches the rule."""
        return format_template(BULLET_TEMPLATES[self.name])


HIGH_DEPENDENCY = Rule(
    1, "high_dependency", MetricOrder("top_player_share", highest=True)
)
PASS_HEAVY = Rule(2, "pass_heavy", MetricOrder("pass_share", highest=True))
RUN_HEAVY = Rule(3, "run_heavy", MetricOrder("pass_share", highest=False))
CONSISTENT = Rule(4, "consistent", MetricOrder(ROLLING_STD_COLUMN, highest=False))

RULES = (HIGH_DEPENDENCY, PASS_HEAVY, RUN_HEAVY, CONSISTENT)


def build_insight_alerts(
    mart: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one row per team-game and matching rule, with the metric value that was checked."""
    return _match_rules(mart, RULES, thresholds).select(
        *TEAM_GAME_KEY, col("name").alias("rule"), "value"
    )


def build_insight_bullets(
    mart: DataFrame,
    rules: Sequence[Rule] = RULES,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Render a bullet for the most extreme matching team-game per week and rule.

    ``shown`` flags the bullets within the report's limit. Thresholds are applied first, so only
    matching team-games are ranked, and the mart is read once for all rules.
    """
    matches = _match_rules(mart, rules, thresholds)
    top_matches = top_k(matches, [*WEEK_KEY, "rule"], [desc("degree"), *TIE_BREAK], 1)
    bullet = coalesce(
        *[when(col("rule") == rule.number, rule.bullet()) for rule in rules]
    )
    is_shown = (
        row_number().over(Window.partitionBy(*WEEK_KEY).orderBy("rule")) <= MAX_BULLETS
    )
    return top_matches.select(
        *WEEK_KEY,
        "rule",
        "team",
        "opponent",
        "value",
        bullet.alias("line"),
        is_shown.alias("shown"),
    )


def _match_rules(
    mart: DataFrame, rules: Sequence[Rule], thresholds: Thresholds
) -> DataFrame:
    rule_results = [
        struct(
            lit(rule.number).alias("rule"),
            lit(rule.name).alias("name"),
            col(rule.extreme.metric).alias("value"),
            rule.extreme.degree().alias("degree"),
            rule.holds(thresholds).alias("holds"),
        )
        for rule in rules
    ]
    return mart.select("*", inline(array(*rule_results))).filter("holds")
