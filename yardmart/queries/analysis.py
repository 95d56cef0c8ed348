"""Game, team and player summaries for every regular season in the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yardmart.analysis import dependency, games, players, teams
from yardmart.operators.marts import season_average
from yardmart.operators.normalize import normalize_player_stats
from yardmart.queries.core import PLAYER_STATS_SQL, REGULAR_SCHEDULE_SQL
from yardmart.queries.inputs import build_feed_marts, game_schedule, player_stats
from yardmart.queries.marts import METRICS_SQL, SEASON_AVERAGES_SQL, TEAM_GAMES_SQL

PLAYED_GAMES_SQL = f"""
SELECT season, week, home_team, away_team, home_score, away_score
FROM ({REGULAR_SCHEDULE_SQL})
WHERE home_team != away_team AND home_score IS NOT NULL AND away_score IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY season, week, home_team, away_team ORDER BY home_score DESC, away_score DESC
)
"""
RESULTS_SQL = f"""
WITH games AS ({PLAYED_GAMES_SQL})
SELECT season, week, home_team AS team, away_team AS opponent, true AS at_home,
    home_score AS scored, away_score AS conceded
FROM games
UNION ALL SELECT season, week, away_team, home_team, false, away_score, home_score FROM games
"""


def game_box_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the score of each played game with both teams' yards and pass shares."""
    return games.box_scores(
        game_schedule(spark, sf_dir), build_feed_marts(spark, sf_dir).yards()
    )


BOX_SCORES_SQL = f"""
WITH sides AS ({TEAM_GAMES_SQL})
SELECT game.*,
    home.team_total_yards AS home_total_yards, away.team_total_yards AS away_total_yards,
    home.pass_share AS home_pass_share, away.pass_share AS away_pass_share
FROM ({PLAYED_GAMES_SQL}) AS game
LEFT JOIN sides AS home ON home.season = game.season AND home.week = game.week
    AND home.team = home_team AND home.opponent = away_team
LEFT JOIN sides AS away ON away.season = game.season AND away.week = game.week
    AND away.team = away_team AND away.opponent = home_team
"""


def season_standings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return season standings with each team's average yards."""
    averages = season_average(build_feed_marts(spark, sf_dir).yards())
    return games.standings(games.played_games(game_schedule(spark, sf_dir)), averages)


STANDINGS_SQL = f"""
SELECT season, team,
    count(*) FILTER (scored > conceded) AS wins,
    count(*) FILTER (scored < conceded) AS losses,
    count(*) FILTER (scored = conceded) AS draws,
    sum(scored)::BIGINT AS points_for,
    sum(conceded)::BIGINT AS points_against,
    (wins + draws / 2) / count(*) AS win_share,
    avg_total_yards
FROM ({RESULTS_SQL}) LEFT JOIN ({SEASON_AVERAGES_SQL}) USING (season, team)
GROUP BY season, team, avg_total_yards
"""


def team_season_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize team-season yards, pass share, dependency, volatility and year-over-year change."""
    return teams.season_profiles(build_feed_marts(spark, sf_dir).team_weeks())


SEASON_PROFILES_SQL = f"""
WITH profiles AS (
    SELECT season, team, count(*) AS games,
        sum(team_total_yards) / count(*) AS avg_total_yards,
        sum(team_pass_yards) / nullif(sum(team_total_yards), 0) + 0.0 AS pass_share,
        count(*) FILTER (high_dependency_flag) AS high_dependency_games,
        avg(rolling_std_total_yards) AS avg_rolling_std,
        first(week ORDER BY team_total_yards DESC, week) AS best_week
    FROM ({TEAM_GAMES_SQL})
    GROUP BY season, team
)
SELECT profiles.*, profiles.avg_total_yards - earlier.avg_total_yards AS season_change
FROM profiles
LEFT JOIN profiles AS earlier
    ON earlier.team = profiles.team AND earlier.season = profiles.season - 1
"""


def season_to_date_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank teams by season-to-date average yards after each week, with the change in rank."""
    return teams.season_to_date_ranking(build_feed_marts(spark, sf_dir).yards())


SEASON_TO_DATE_SQL = f"""
WITH metrics AS ({METRICS_SQL}),
calendar AS (
    SELECT season, unnest(range(1, max(week) + 1))::INT AS week FROM metrics GROUP BY season
), ranked AS (
    SELECT calendar.season, calendar.week, team, count(*) AS games,
        sum(team_total_yards) / count(*) AS avg_total_yards,
        row_number() OVER (
            PARTITION BY calendar.season, calendar.week ORDER BY avg_total_yards DESC, team
        )::INT AS rank
    FROM calendar
    JOIN metrics ON metrics.season = calendar.season AND metrics.week <= calendar.week
    GROUP BY calendar.season, calendar.week, team
)
SELECT *, lag(rank) OVER (PARTITION BY season, team ORDER BY week) - rank AS places_gained
FROM ranked
"""


def defense_yards_allowed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each team's yards allowed per season with its opponents' yards against other teams."""
    return teams.defense_yards_allowed(build_feed_marts(spark, sf_dir).yards())


YARDS_ALLOWED_SQL = f"""
WITH metrics AS ({METRICS_SQL}),
attacks AS (
    SELECT *, (
        SELECT avg(team_total_yards) FROM metrics AS other
        WHERE other.season = metrics.season AND other.team = metrics.team
            AND other.opponent != metrics.opponent
    ) AS usual
    FROM metrics
)
SELECT season, opponent AS team, count(*) AS games,
    sum(team_pass_yards)::BIGINT AS pass_yards_allowed,
    sum(team_rush_yards)::BIGINT AS rush_yards_allowed,
    sum(team_total_yards) / count(*) AS avg_yards_allowed,
    avg(usual) AS avg_yards_expected
FROM attacks
GROUP BY season, opponent
"""


def player_season_leaders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each season's top ten players by passing, rushing, receiving and total yards."""
    return players.season_leaders(normalize_player_stats(player_stats(spark, sf_dir)))


SEASON_LEADERS_SQL = f"""
WITH lines AS (
    SELECT *, count(player_name) OVER (PARTITION BY season, player_id, player_name) AS name_uses
    FROM ({PLAYER_STATS_SQL})
    WHERE player_id IS NOT NULL
), entries AS (
    SELECT season, player_id,
        first(player_name ORDER BY name_uses DESC, player_name) AS player_name,
        count(DISTINCT week) AS weeks_played,
        unnest(['passing', 'rushing', 'receiving', 'total']) AS category,
        unnest([
            sum(passing_yards), sum(rushing_yards), sum(receiving_yards),
            sum(player_total_yards_official)
        ])::BIGINT AS yards
    FROM lines
    GROUP BY season, player_id
)
SELECT season, category,
    row_number() OVER (PARTITION BY season, category ORDER BY yards DESC, player_id)::INT AS rank,
    player_id, player_name, weeks_played, yards
FROM entries
QUALIFY rank <= 10
"""


def dependency_by_position(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize high-dependency flags by season and top player position."""
    return dependency.dependency_by_position(build_feed_marts(spark, sf_dir).insights())


DEPENDENCY_BY_POSITION_SQL = f"""
SELECT season, top_player_position AS position, count(*) AS team_weeks,
    count(*) FILTER (high_dependency_flag) AS flagged_weeks,
    avg(top_player_share) AS avg_top_player_share,
    flagged_weeks / nullif(sum(flagged_weeks) OVER (PARTITION BY season), 0) AS share_of_flags
FROM ({TEAM_GAMES_SQL})
GROUP BY season, top_player_position
"""


def dependency_streaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return streaks of three or more games in which a team depended on the same player."""
    return dependency.dependency_streaks(build_feed_marts(spark, sf_dir).insights())


DEPENDENCY_STREAKS_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY season, team ORDER BY week, opponent) AS game_no
    FROM ({TEAM_GAMES_SQL})
), flagged AS (
    SELECT *,
        game_no - row_number() OVER (PARTITION BY season, team, top_player_id ORDER BY game_no)
            AS other_games_before
    FROM numbered
    WHERE high_dependency_flag AND top_player_id IS NOT NULL
)
SELECT season, team,
    row_number() OVER (PARTITION BY season, team ORDER BY min(game_no))::INT AS streak_no,
    top_player_id AS player_id, min(week) AS first_week, max(week) AS last_week,
    count(*) AS games, avg(top_player_share) AS avg_share
FROM flagged
GROUP BY season, team, top_player_id, other_games_before
HAVING count(*) >= 3
"""
