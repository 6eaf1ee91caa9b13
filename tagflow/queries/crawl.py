"""Queries that parse raw API responses and report on crawl runs."""

from pyspark.sql import DataFrame, SparkSession

from tagflow.operators import crawl_reports, timing
from tagflow.queries.common import strip_sql
from tagflow.sources import responses
from tagflow.sources.tables import scan_table


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "api_responses")


def _text_sql(json: str, path: str) -> str:
    return f"CASE WHEN json_type({json}, '{path}') = 'VARCHAR' THEN {json} ->> '{path}' END"


def _count_sql(json: str, path: str) -> str:
    text = strip_sql(f"json_extract_string({json}, '{path}')")
    return f"coalesce(try_cast(regexp_extract({text}, '^[+-]?[0-9]+$') AS BIGINT), 0)"


def usable_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response body and attempt number for each request that returned data."""
    return responses.get_successful_responses(_read_responses(spark, data_dir))


_SETTLED_SQL = """
SELECT run_id, phase, method, request_key, page, min(attempt) AS attempt,
       arg_min(body, attempt) AS body
FROM api_responses WHERE attempt BETWEEN 0 AND 3 AND http_status = 200 AND json_valid(body)
GROUP BY ALL"""

_HAS_DATA_SQL = (
    "len(json_keys(body)) > 0 AND NOT list_contains(json_keys(body), 'error')"
)

USABLE_RESPONSES_SQL = f"SELECT * FROM ({_SETTLED_SQL}) WHERE {_HAS_DATA_SQL}"


def _entries_sql(method: str, path: str) -> str:
    return f"""
    SELECT *, {strip_sql(_text_sql("entry", "$.name"))} AS name FROM (
        SELECT run_id, request_key, page, unnest(entries) AS entry,
               generate_subscripts(entries, 1)::INT AS pos
        FROM (SELECT *, json_extract(body, '{path}[*]') AS entries FROM ({USABLE_RESPONSES_SQL})
              WHERE phase = 'discovery' AND method = '{method}'))"""


def seed_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawl's seed tags with their page and position."""
    return responses.decode_top_tags(_read_responses(spark, data_dir))


SEED_TAGS_SQL = f"""
SELECT run_id, lower(name) AS tag, page, pos
FROM ({_entries_sql("tag.getTopTags", "$.toptags.tag")}) WHERE name <> ''
QUALIFY row_number() OVER (PARTITION BY run_id, lower(name) ORDER BY page, pos) = 1"""


def chart_seed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the untagged chart artists that seed each crawl, with their page and position."""
    return responses.seed_rows(responses.decode_chart(_read_responses(spark, data_dir)))


CHART_SEED_ROWS_SQL = f"""
SELECT run_id, page, pos, name AS artist_name, coalesce({_text_sql("entry", "$.mbid")}, '') AS mbid,
       {_count_sql("entry", "$.listeners")} AS listeners,
       {_count_sql("entry", "$.playcount")} AS playcount,
       []::VARCHAR[] AS tags, '' AS bio_summary, 'chart_seed' AS source,
       'chart_seed' AS discovery_tag
FROM ({_entries_sql("chart.getTopArtists", "$.artists.artist")})
WHERE name <> '' AND listeners >= 100
QUALIFY row_number() OVER (PARTITION BY run_id, lower(name) ORDER BY page, pos) = 1"""


def artist_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parsed artist records with corrected names, normalized tags and cleaned bios."""
    return responses.decode_artist_info(_read_responses(spark, data_dir))


ARTIST_DOCUMENTS_SQL = f"""
SELECT run_id, phase, request_key AS requested,
       {strip_sql("coalesce(name, request_key)")} AS artist_name,
       coalesce({_text_sql("body", "$.artist.mbid")}, '') AS mbid,
       {_count_sql("body", "$.artist.stats.listeners")} AS listeners,
       {_count_sql("body", "$.artist.stats.playcount")} AS playcount,
       [lower({strip_sql("t")}) FOR t IN tag_names IF t <> ''] AS tags,
       left({strip_sql("split_part(coalesce(bio, ''), '<a href', 1)")}, 2000) AS bio_summary
FROM (SELECT *, {_text_sql("body", "$.artist.name")} AS name,
             {_text_sql("body", "$.artist.bio.summary")} AS bio,
             [{_text_sql("t", "$.name")}
              FOR t IN json_extract(body, '$.artist.tags.tag[*]')] AS tag_names
      FROM ({USABLE_RESPONSES_SQL}) WHERE method = 'artist.getInfo' AND page = 1)"""


def tag_artist_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranked edges from each tag to its top artists, which discovery traverses."""
    return responses.decode_tag_artists(_read_responses(spark, data_dir))


TAG_ARTIST_EDGES_SQL = f"""
SELECT run_id, request_key AS tag, pos, name AS artist_name
FROM ({_entries_sql("tag.getTopArtists", "$.topartists.artist")})
WHERE page = 1 AND pos <= 100 AND name <> ''"""

_ARTIST_TAG_LINKS_SQL = f"""
SELECT DISTINCT * FROM (
    SELECT run_id, requested, unnest(tags) AS tag FROM ({ARTIST_DOCUMENTS_SQL})
    WHERE phase = 'discovery' AND listeners >= 100)
WHERE tag <> ''"""


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count request outcomes and throttled attempts per crawl and API method."""
    return crawl_reports.request_outcomes(_read_responses(spark, data_dir))


REQUEST_OUTCOMES_SQL = f"""
WITH asked AS (
    SELECT run_id, phase, method, request_key, page, count(DISTINCT attempt) AS tries,
           count(DISTINCT attempt) FILTER (http_status = 429) AS slowed
    FROM api_responses GROUP BY ALL)
SELECT run_id, method, count(*) AS requests, count(*) FILTER ({_HAS_DATA_SQL}) AS usable,
       count(*) FILTER (try_cast((body -> '$.error')::VARCHAR AS DOUBLE) = 6) AS not_found,
       count(body) - usable - not_found AS refused, count(*) - count(body) AS exhausted,
       sum(tries)::BIGINT AS attempts, sum(slowed)::BIGINT AS throttled
FROM asked LEFT JOIN ({_SETTLED_SQL}) USING (run_id, phase, method, request_key, page)
GROUP BY run_id, method"""


def crawl_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each crawl's elapsed time and its expected rate-limit delay and retry backoff."""
    return timing.crawl_timing(
        scan_table(spark, data_dir, "crawl_runs"), _read_responses(spark, data_dir)
    )


CRAWL_TIMING_SQL = f"""
WITH attempts AS (
    SELECT DISTINCT run_id, phase, method, request_key, page, a.attempt, fetched_at,
           CASE WHEN a.attempt < 0 OR a.attempt >= coalesce(s.attempt, 4) THEN 0
                WHEN http_status = 429 THEN 15 * (a.attempt + 1) ELSE 2 ** a.attempt END AS wait
    FROM api_responses a
    LEFT JOIN ({_SETTLED_SQL}) s USING (run_id, phase, method, request_key, page))
SELECT run_id,
       greatest(floor(round((epoch_us(max(fetched_at)) - epoch_us(run_ts)) / 1e5) / 10), 0)::BIGINT
           AS elapsed_seconds,
       count(DISTINCT (phase, method, request_key, page)) FILTER (page IS NOT NULL) / 4
           AS pause_seconds,
       coalesce(sum(wait), 0)::BIGINT AS backoff_seconds
FROM crawl_runs LEFT JOIN attempts USING (run_id) GROUP BY run_id, run_ts"""


def next_fetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawl frontier: discovered artists and tags that have no final response."""
    return crawl_reports.next_fetch_list(_read_responses(spark, data_dir))


NEXT_FETCH_LIST_SQL = f"""
WITH wanted (run_id, method, request_key) AS (
    SELECT run_id, 'artist.getInfo', artist_name FROM ({CHART_SEED_ROWS_SQL})
    UNION ALL SELECT run_id, 'artist.getInfo', artist_name FROM ({TAG_ARTIST_EDGES_SQL})
    UNION ALL SELECT run_id, 'tag.getTopArtists', tag FROM ({SEED_TAGS_SQL})
    UNION ALL SELECT run_id, 'tag.getTopArtists', tag FROM ({_ARTIST_TAG_LINKS_SQL})),
asked AS (SELECT DISTINCT run_id, method, request_key, 'exhausted' AS why FROM api_responses
          WHERE phase = 'discovery' AND page = 1),
answered AS (FROM ({_SETTLED_SQL}) WHERE phase = 'discovery' AND page = 1)
SELECT run_id, method, request_key, coalesce(why, 'never_asked') AS reason, count(*) AS mentions
FROM wanted ANTI JOIN answered USING (run_id, method, request_key)
LEFT JOIN asked USING (run_id, method, request_key)
GROUP BY ALL"""


def name_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the alias table mapping requested artist names to the API's corrected names."""
    return crawl_reports.extract_name_corrections(artist_documents(spark, data_dir))


NAME_CORRECTIONS_SQL = f"""
SELECT requested, artist_name,
       if(lower(requested) = lower(artist_name), 'case_only', 'renamed') AS kind,
       count(DISTINCT run_id) AS crawls, count(*) OVER (PARTITION BY artist_name) AS aliases
FROM ({ARTIST_DOCUMENTS_SQL}) WHERE artist_name NOT IN ('', requested)
GROUP BY requested, artist_name"""


def crawl_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hop count to every node reachable from a crawl's seeds, ignoring budgets."""
    return crawl_reports.crawl_reach(_read_responses(spark, data_dir))


CRAWL_REACH_SQL = f"""
WITH RECURSIVE links (run_id, kind, name, to_kind, to_name) AS MATERIALIZED (
    SELECT run_id, 'tag', tag, 'artist', artist_name FROM ({TAG_ARTIST_EDGES_SQL})
    UNION ALL SELECT run_id, 'artist', requested, 'tag', tag FROM ({_ARTIST_TAG_LINKS_SQL})),
reached (run_id, kind, name, hops) USING KEY (run_id, kind, name) AS (
    FROM (SELECT run_id, 'artist', artist_name, 0 FROM ({CHART_SEED_ROWS_SQL})
          UNION ALL SELECT run_id, 'tag', tag, 0 FROM ({SEED_TAGS_SQL}))
    UNION ALL
    SELECT DISTINCT l.run_id, l.to_kind, l.to_name, r.hops + 1
    FROM reached r JOIN links l USING (run_id, kind, name)
    ANTI JOIN recurring.reached s
        ON s.run_id = l.run_id AND s.kind = l.to_kind AND s.name = l.to_name)
SELECT * FROM reached"""
