"""Queries for per-tag statistics and relationships between tags."""

from pyspark.sql import DataFrame, SparkSession

from tagflow.operators import sketches, tag_relations, tag_stats
from tagflow.queries.catalogue import ARTISTS_CLEAN_SQL, TAG_CO_OCCURRENCE_SQL
from tagflow.queries.common import read_tagged
from tagflow.sources.tables import scan_table

_HELD_SQL = f"SELECT *, unnest(list_distinct(tags)) AS tag FROM ({ARTISTS_CLEAN_SQL})"

LINKS_SQL = f"""
SELECT unnest([tag_a, tag_b]) AS tag, unnest([tag_b, tag_a]) AS other, artist_count
FROM ({TAG_CO_OCCURRENCE_SQL})"""

_SIZED_LINKS_SQL = f"""
WITH sizes AS (SELECT tag, count(*) AS artists FROM ({_HELD_SQL}) GROUP BY tag)
SELECT l.*, a.artists, b.artists AS other_artists
FROM ({LINKS_SQL}) l JOIN sizes a ON a.tag = l.tag JOIN sizes b ON b.tag = l.other"""


def artist_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artist-to-tag bridge table used by the tag analyses."""
    return tag_stats.artist_tags(read_tagged(spark, data_dir))


ARTIST_TAGS_SQL = f"""
SELECT artist_name, generate_subscripts(tags, 1)::INT AS pos, unnest(tags) AS tag, listeners,
       popularity_tier
FROM ({ARTISTS_CLEAN_SQL})"""


def tag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate artist, listener, play and popularity tier counts per tag."""
    return tag_stats.tag_profile(read_tagged(spark, data_dir))


TAG_PROFILE_SQL = f"""
SELECT tag, count(*) AS artists, sum(listeners)::BIGINT AS total_listeners,
       coalesce(sum(playcount), 0)::BIGINT AS total_playcount,
       median(listeners::DOUBLE) AS median_listeners,
       count(*) FILTER (popularity_tier = 'mega') AS mega,
       count(*) FILTER (popularity_tier = 'major') AS major,
       count(*) FILTER (popularity_tier = 'mid') AS mid,
       count(*) FILTER (popularity_tier = 'niche') AS niche
FROM ({_HELD_SQL}) GROUP BY tag"""


def approx_listener_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate listener count quantiles per tag, for checking the fixed tier thresholds."""
    return sketches.approx_listener_quantiles(read_tagged(spark, data_dir))


def top_artists_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 artists per tag by listener count."""
    return tag_stats.top_artists_per_tag(read_tagged(spark, data_dir))


TOP_ARTISTS_PER_TAG_SQL = f"""
SELECT tag,
       (row_number() OVER (PARTITION BY tag ORDER BY listeners DESC, artist_name))::INT AS rank,
       artist_name, listeners, listeners / sum(listeners) OVER (PARTITION BY tag) AS listener_share
FROM ({_HELD_SQL}) QUALIFY rank <= 100"""


def tag_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map spelling variants to a canonical tag so they don't split co-occurrence counts."""
    return tag_stats.tag_spelling_variants(read_tagged(spark, data_dir))


TAG_SPELLING_VARIANTS_SQL = f"""
WITH held AS (SELECT *, regexp_replace(lower(tag), '[ _-]', '', 'g') AS folded FROM ({_HELD_SQL})),
spellings AS (
    SELECT folded, count(DISTINCT artist_name) AS group_artists FROM held WHERE folded <> ''
    GROUP BY folded HAVING count(DISTINCT tag) > 1)
SELECT tag, folded, count(*) AS artists,
       first(tag) OVER (PARTITION BY folded ORDER BY count(*) DESC, tag) AS canonical_tag,
       group_artists
FROM held JOIN spellings USING (folded) GROUP BY tag, folded, group_artists"""


def frequent_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four tags across artists."""
    return tag_stats.frequent_tag_sets(read_tagged(spark, data_dir))


FREQUENT_TAG_SETS_SQL = f"""
WITH RECURSIVE held AS MATERIALIZED (
    SELECT artist_name, listeners, tag, count(DISTINCT artist_name) OVER () AS tagged
    FROM ({_HELD_SQL}) QUALIFY count(*) OVER (PARTITION BY tag) >= greatest(3, tagged / 200)),
subsets AS (
    SELECT artist_name, listeners, tagged, [tag] AS tag_set FROM held
    UNION ALL
    SELECT artist_name, s.listeners, s.tagged, list_append(tag_set, tag)
    FROM subsets s JOIN held USING (artist_name) WHERE tag > tag_set[-1] AND len(tag_set) < 4)
SELECT tag_set, len(tag_set)::INT AS set_size, count(*) AS artist_count,
       sum(listeners)::BIGINT AS total_listeners, count(*) / tagged AS support
FROM subsets WHERE len(tag_set) > 1
GROUP BY tag_set, tagged HAVING count(*) >= greatest(3, tagged / 200)"""


def related_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag's top ten related tags by Jaccard similarity, which adjusts for frequency."""
    return tag_relations.related_tags(read_tagged(spark, data_dir))


RELATED_TAGS_SQL = f"""
WITH scored AS (
    SELECT tag, other AS related_tag, artist_count,
           artist_count / (artists + other_artists - artist_count) AS jaccard,
           artist_count * (SELECT count(DISTINCT artist_name) FROM ({_HELD_SQL}))
               / (artists * other_artists) AS lift
    FROM ({_SIZED_LINKS_SQL}))
SELECT tag,
       (row_number() OVER (
           PARTITION BY tag ORDER BY jaccard DESC, artist_count DESC, related_tag))::INT AS rank,
       * EXCLUDE (tag)
FROM scored QUALIFY rank <= 10"""


def tag_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a hierarchy of genres and sub-genres from the artist overlap between tags."""
    return tag_relations.tag_hierarchy(read_tagged(spark, data_dir))


TAG_HIERARCHY_SQL = f"""
WITH RECURSIVE parents AS MATERIALIZED (
    SELECT tag, artists,
           first(other ORDER BY other_artists, other)
               FILTER (other_artists > artists AND artist_count >= 0.8 * artists) AS parent
    FROM ({_SIZED_LINKS_SQL}) GROUP BY ALL),
tree AS (
    SELECT *, tag AS root, 0 AS depth FROM parents WHERE parent IS NULL
    UNION ALL SELECT p.*, root, depth + 1 FROM parents p JOIN tree ON p.parent = tree.tag)
SELECT * FROM tree"""


def similar_artists_by_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar artists for each request by tag overlap, without requiring a biography."""
    requests = scan_table(spark, data_dir, "search_requests")
    return tag_relations.similar_artists_by_tags(read_tagged(spark, data_dir), requests)


SIMILAR_ARTISTS_BY_TAGS_SQL = f"""
WITH held AS (SELECT *, len(list_distinct(tags)) AS size FROM ({_HELD_SQL})), scored AS (
    SELECT request_id, c.artist_name AS similar_name, c.listeners, count(*)::INT AS shared_tags,
           count(*) / (p.size + c.size - count(*)) AS jaccard
    FROM search_requests r JOIN held p ON upper(p.artist_name) = upper(r.artist_name)
    JOIN held c ON c.tag = p.tag AND c.artist_name <> p.artist_name
    GROUP BY request_id, c.artist_name, c.listeners, p.size, c.size)
SELECT request_id,
       (row_number() OVER (
           PARTITION BY request_id ORDER BY jaccard DESC, listeners DESC, similar_name))::INT
           AS rank,
       similar_name, shared_tags, jaccard
FROM scored QUALIFY rank <= 10"""
