"""Build weekly Markdown reports for any number of weeks in a single query plan."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    expr,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from yardmart.functions.text import format_template
from yardmart.model import DEFAULT_THRESHOLDS, WEEK_KEY, Thresholds
from yardmart.operators import insights as rules
from yardmart.operators.leaderboards import TIE_BREAK, rank_weekly_top_k
from yardmart.operators.ranking import top_k
from yardmart.weeks import Weeks

SECTION_TOP_K = 5

# Report templates, in output order. A field named after a section, or `bullets`, expands to the
# corresponding lines, each preceded by a newline.
REPORT_PATH = "season_{season}/week_{week:02d}.md"
HEADER_TEMPLATE = """# Weekly Insights Report
Season: **{season}** | Week: **{week:02d}**

## Top 5 Offenses (Total Yards)
{top_offenses}"""
BULLETS_SECTION_TEMPLATE = """## Insight Bullets
{bullets}"""
INSIGHTS_SECTION_TEMPLATE = """## Offensive Tendencies (Pass Share)

### Most Pass-Heavy{pass_heavy}

### Most Run-Heavy{run_heavy}

## Dependency Risk (Top Player Share)
{dependency}"""
VOLATILITY_SECTION_TEMPLATE = """## Consistency (Rolling 3-Week StdDev of Total Yards)
{consistency}"""
CONSISTENCY_PLACEHOLDER = "_(Not enough prior weeks yet — available starting Week 03.)_"
# Line template for each section.
LINE_TEMPLATES = {
    "top_offenses": "- **{team}** vs {opponent}: {team_total_yards} yards",
    "pass_heavy": "- **{team}** vs {opponent}: {pass_share:.2f}",
    "run_heavy": "- **{team}** vs {opponent}: {pass_share:.2f}",
    "dependency": (
        "- **{team}** vs {opponent}: {top_player_share:.2f} "
        "({top_player_name} — {top_player_yards} of {team_total_yards} yards)"
    ),
    "consistency": "- **{team}** vs {opponent}: {rolling_std_total_yards:.1f}",
}


@dataclass(frozen=True)
class Section:
    """A report section listing a week's top or bottom five team-games by a metric.

    ``details`` names the extra columns shown in each line. ``placeholder`` is the text shown when
    the section has no rows for a week.
    """

    name: str
    extreme: rules.MetricOrder
    details: tuple[str, ...] = ()
    placeholder: str | None = None

    @property
    def rule(self) -> rules.Rule | None:
        """The insight rule, if any, evaluated against this section's top-ranked row."""
        return next(
            (rule for rule in rules.RULES if rule.extreme == self.extreme), None
        )

    def line(self) -> Column:
        """Format a team-game as a Markdown line."""
        return format_template(LINE_TEMPLATES[self.name])

    def top(self, team_games: DataFrame) -> DataFrame:
        """Return this section's ranked team-games per week, each with its formatted ``line``."""
        metric = self.extreme.metric
        order = self.extreme.degree().desc()
        columns = ["opponent", metric, *self.details]
        ranked = rank_weekly_top_k(team_games, metric, order, SECTION_TOP_K, columns)
        return ranked.withColumn("line", self.line())


TOP_OFFENSES = Section(
    "top_offenses", rules.MetricOrder("team_total_yards", highest=True)
)
PASS_HEAVY = Section("pass_heavy", rules.PASS_HEAVY.extreme)
RUN_HEAVY = Section("run_heavy", rules.RUN_HEAVY.extreme)
DEPENDENCY = Section(
    "dependency",
    rules.HIGH_DEPENDENCY.extreme,
    details=("top_player_name", "top_player_yards", "team_total_yards"),
)
CONSISTENCY = Section(
    "consistency", rules.CONSISTENT.extreme, placeholder=CONSISTENCY_PLACEHOLDER
)


def weekly_reports(
    weeks: Weeks,
    metrics: DataFrame,
    insights: DataFrame | None = None,
    volatility: DataFrame | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Build ``season``, ``week``, ``path`` and ``markdown`` for each week, even one without data.

    Omitting a mart omits its sections and bullets. Each table is read once, and sections are
    limited to five rows before aggregation, which keeps each week's group small.
    """
    tables = {(TOP_OFFENSES,): metrics}
    parts = [
        format_template(HEADER_TEMPLATE),
        when(col("bullets") != "", format_template(BULLETS_SECTION_TEMPLATE)),
    ]
    if insights is not None:
        tables[PASS_HEAVY, RUN_HEAVY, DEPENDENCY] = insights
        parts.append(format_template(INSIGHTS_SECTION_TEMPLATE))
    if volatility is not None:
        tables[(CONSISTENCY,)] = volatility
        parts.append(format_template(VOLATILITY_SECTION_TEMPLATE))
    sections = [section for group in tables for section in group]
    return (
        _rank_section_entries(tables, weeks)
        .unionByName(weeks.to_frame(metrics.sparkSession), allowMissingColumns=True)
        .groupBy(*WEEK_KEY)
        .agg(
            _aggregate_bullets(sections, thresholds),
            *map(_aggregate_section_lines, sections),
        )
        .select(
            *WEEK_KEY,
            format_template(REPORT_PATH).alias("path"),
            concat_ws("\n\n", *parts).alias("markdown"),
        )
    )


def _rank_section_entries(
    tables: Mapping[tuple[Section, ...], DataFrame], weeks: Weeks
) -> DataFrame:
    """Explode team-games into one row per ``section`` and keep the top k per section and week."""

    def build_entry(section: Section) -> Column:
        score = section.extreme.degree()
        return struct(lit(section.name).alias("section"), score.alias("degree"))

    entries = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        [
            team_games.select("*", inline(array(*map(build_entry, sections))))
            for sections, team_games in tables.items()
        ],
    )
    scored = entries.filter(weeks.condition() & col("degree").isNotNull())
    return top_k(
        scored, ["section", *WEEK_KEY], [desc("degree"), *TIE_BREAK], SECTION_TOP_K
    )


def _aggregate_section_lines(section: Section) -> Column:
    entry = struct("rank", section.line().alias("line"))
    lines = sort_array(collect_list(when(col("section") == section.name, entry)))[
        "line"
    ]
    if section.placeholder:
        lines = when(size(lines) > 0, lines).otherwise(lit([section.placeholder]))
    return _join_with_leading_newline(lines).alias(section.name)


def _aggregate_bullets(sections: Sequence[Section], thresholds: Thresholds) -> Column:
    bullet_exprs = [
        when(
            expr(f"section = '{section.name}' AND rank = 1") & rule.holds(thresholds),
            struct(lit(rule.number).alias("priority"), rule.bullet().alias("line")),
        )
        for section in sections
        if (rule := section.rule)
    ]
    if not bullet_exprs:
        return lit("").alias("bullets")
    sorted_bullets = sort_array(collect_list(coalesce(*bullet_exprs)))["line"]
    return _join_with_leading_newline(
        F.slice(sorted_bullets, 1, rules.MAX_BULLETS)
    ).alias("bullets")


def _join_with_leading_newline(lines: Column) -> Column:
    return concat_ws("\n", lit(""), lines)
