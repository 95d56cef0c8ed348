"""Queries for CSV ingestion, consolidating three feed generations, and upserting revised stats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, percentile_approx, to_date

from yardmart.analysis.players import player_history
from yardmart.model import PLAYER_STATS, MEASURES
from yardmart.operators.revisions import summarize_revisions
from yardmart.plans.ingest import (
    LATEST_PLAYER_STATS,
    ingest_files,
    load_player_stats,
    upsert_latest_stats,
)
from yardmart.queries.core import (
    ARCHIVE_PLAYER_STATS_SQL,
    PLAYER_STATS_SQL,
    PUBLISHED_STATS_SQL,
    COERCE_INTEGER_SQL,
)
from yardmart.queries.inputs import create_empty_store, player_stats
from yardmart.sources.feeds import read_table
from yardmart.sources.stat_files import (
    audit_files,
    parse_player_stats,
    find_malformed_records,
)

# Parse each file into a list of header names and a list of records, each a list of field values.
PARSED_FILES_SQL = r"""
SELECT file_id, season, texts, parsed[1] AS header, parsed[2:] AS body
FROM (
    SELECT file_id, season, [
        line FOR line IN regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n')
        IF line != ''
    ] AS texts, [
        [
            nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ]
        FOR line IN texts
    ] AS parsed
    FROM stat_files
)
"""
# One row per record in accepted files. `week` is null for malformed records and invalid weeks.
FILE_RECORDS_SQL = f"""
SELECT *, len(fields) != len(header) AS malformed,
    CASE WHEN NOT malformed
        AND regexp_full_match(fields[list_position(header, 'week')], '0*([1-9]|1[0-8])')
    THEN fields[list_position(header, 'week')]::INT END AS week
FROM (
    SELECT file_id, season, header, unnest(body) AS fields,
        generate_subscripts(body, 1)::INT AS record_no, unnest(texts[2:]) AS record
    FROM ({PARSED_FILES_SQL})
    WHERE list_contains(header, 'week')
)
"""


def stat_file_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the status, record counts and missing measure columns for each fetched file."""
    return audit_files(read_table(spark, sf_dir, "stat_files"))


FILE_AUDIT_SQL = f"""
WITH counts AS (
    SELECT file_id, count(*) FILTER (malformed) AS malformed, count(week) AS usable
    FROM ({FILE_RECORDS_SQL})
    GROUP BY file_id
)
SELECT file_id,
    CASE WHEN header IS NULL THEN 'empty' WHEN list_contains(header, 'week') THEN 'accepted'
        ELSE 'no_week' END AS status,
    coalesce(len(body), 0) AS records,
    if(status = 'accepted', coalesce(malformed, 0), NULL) AS malformed_records,
    if(status = 'accepted', coalesce(usable, 0), NULL) AS usable_records,
    records - malformed_records - usable_records AS skipped_records,
    if(status = 'accepted', coalesce(array_to_string(
        [name FOR name IN {sorted(MEASURES)} IF NOT list_contains(header, name)], ','
    ), ''), NULL) AS missing_measures
FROM ({PARSED_FILES_SQL}) LEFT JOIN counts USING (file_id)
"""


def quarantined_stat_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the records quarantined because their field count does not match the header."""
    return find_malformed_records(read_table(spark, sf_dir, "stat_files"))


MALFORMED_RECORDS_SQL = f"""
SELECT season, file_id, record_no, len(fields)::INT AS field_count,
    len(header)::INT AS expected_field_count, record
FROM ({FILE_RECORDS_SQL})
WHERE malformed
"""


def ingest_stat_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the fetched files into a new store and return the core player stats table."""
    store = create_empty_store(spark)
    ingest_files(store, read_table(spark, sf_dir, "stat_files"))
    return store.read(PLAYER_STATS)


FILE_MEASURE_COLUMNS_SQL = ", ".join(
    COERCE_INTEGER_SQL.format(f"fields[list_position(header, '{name}')]")
    + f" AS {name}"
    for name in MEASURES
)
FILE_PLAYER_STATS_SQL = f"""
SELECT DISTINCT *, passing_yards + rushing_yards AS player_total_yards_official
FROM (
    SELECT season, week,
        fields[list_position(header, 'game_id')] AS game_id,
        fields[least(list_position(header, 'team'), list_position(header, 'recent_team'))] AS team,
        fields[
            least(list_position(header, 'opponent'), list_position(header, 'opponent_team'))
        ] AS opponent,
        fields[list_position(header, 'player_id')] AS player_id,
        fields[coalesce(
            list_position(header, 'player_display_name'), list_position(header, 'player_name')
        )] AS player_name,
        fields[list_position(header, 'position')] AS position,
        {FILE_MEASURE_COLUMNS_SQL}
    FROM ({FILE_RECORDS_SQL})
    WHERE week IS NOT NULL
)
"""


def consolidate_player_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the CSV files, archive and current feed into one table and return player season totals.

    When feeds overlap on a week, the newer feed overwrites it, so each week has a single source.
    """
    store = create_empty_store(spark)
    load_player_stats(
        store, parse_player_stats(read_table(spark, sf_dir, "stat_files"))
    )
    load_player_stats(store, read_table(spark, sf_dir, "archive_stats"))
    load_player_stats(store, player_stats(spark, sf_dir))
    return player_history(store.read(PLAYER_STATS))


PLAYER_HISTORY_SQL = f"""
WITH lines AS (
    SELECT * FROM (
        SELECT 1 AS generation, * FROM ({FILE_PLAYER_STATS_SQL})
        UNION ALL SELECT 2, * FROM ({ARCHIVE_PLAYER_STATS_SQL})
        UNION ALL SELECT 3, * FROM ({PLAYER_STATS_SQL})
    )
    QUALIFY generation = max(generation) OVER (PARTITION BY season, week)
)
SELECT player_id, season, count(*) AS line_count, count(DISTINCT team) AS team_count,
    sum(player_total_yards_official)::BIGINT AS total_yards,
    sum(total_yards) OVER (PARTITION BY player_id ORDER BY season)::BIGINT AS career_yards
FROM lines
WHERE player_id IS NOT NULL
GROUP BY player_id, season
"""


def upsert_latest_player_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the feed into the latest stats table in two batches, split by publication date."""
    stats = player_stats(spark, sf_dir)
    store = create_empty_store(spark)
    published_date = to_date("published_at")
    (median_date,) = stats.agg(percentile_approx(published_date, 0.5, 100)).first()
    is_after_median = coalesce(published_date > lit(median_date), lit(False))
    for batch in (stats.filter(~is_after_median), stats.filter(is_after_median)):
        upsert_latest_stats(store, batch)
    return store.read(LATEST_PLAYER_STATS)


LATEST_PLAYER_STATS_SQL = f"""
SELECT season, week, team, player_id, {", ".join(MEASURES)}, published_at
FROM ({PUBLISHED_STATS_SQL})
WHERE team IS NOT NULL AND player_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY season, week, team, player_id
    ORDER BY published_at DESC NULLS LAST, {", ".join(f"{name} DESC" for name in MEASURES)}
)
"""


def player_line_revisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the version count, publication times and yardage change for each revised stat row."""
    return summarize_revisions(player_stats(spark, sf_dir))


STAT_REVISIONS_SQL = f"""
WITH dated AS (
    SELECT season, week, team, player_id, game_id, opponent, {", ".join(MEASURES)},
        player_total_yards_official AS yards, min(published_at) AS since, max(published_at) AS until
    FROM ({PUBLISHED_STATS_SQL})
    WHERE team IS NOT NULL AND player_id IS NOT NULL
    GROUP BY ALL
)
SELECT season, week, team, player_id, game_id, opponent, count(*) AS versions,
    first(since ORDER BY since NULLS FIRST) AS first_published_at, max(until) AS last_published_at,
    first(yards ORDER BY since NULLS FIRST, {", ".join(MEASURES)}) AS original_yards,
    last(yards ORDER BY until NULLS FIRST, {", ".join(MEASURES)}) - original_yards AS yards_change
FROM dated
GROUP BY season, week, team, player_id, game_id, opponent
HAVING versions > 1
"""
