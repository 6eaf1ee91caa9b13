"""Queries on the tag co-occurrence graph and the graph of artist names and external IDs."""

from pyspark.sql import DataFrame, SparkSession

from tagflow.operators.cooccurrence import tag_co_occurrence
from tagflow.operators.network import betweenness, centrality, communities, components
from tagflow.operators.network.graph import Network
from tagflow.plans.refresh import refresh_clean, refresh_merged
from tagflow.queries.audit import SEED_HIDDEN_TAGS_SQL
from tagflow.queries.catalogue import WINNERS_SQL
from tagflow.queries.common import (
    create_temp_warehouse,
    read_log,
    read_tagged,
    strip_sql,
)
from tagflow.queries.crawl import NAME_CORRECTIONS_SQL, artist_documents
from tagflow.queries.tags import LINKS_SQL, TAG_SPELLING_VARIANTS_SQL


def _build_network(spark: SparkSession, data_dir: str) -> Network:
    return Network.of_pairs(tag_co_occurrence(read_tagged(spark, data_dir)))


# Propagate the minimum label along the edges in `links` until convergence.
_LABELS_SQL = """
labels (tag, label) USING KEY (tag) AS (
    SELECT DISTINCT tag, tag FROM links
    UNION ALL
    SELECT l.other, min(changed.label)
    FROM labels changed JOIN links l USING (tag) JOIN recurring.labels known ON known.tag = l.other
    WHERE changed.label < known.label GROUP BY l.other)"""


def tag_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the tag graph."""
    return components.tag_components(_build_network(spark, data_dir))


TAG_COMPONENTS_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED ({LINKS_SQL}), {_LABELS_SQL}
SELECT tag, label AS component, count(*) OVER (PARTITION BY label) AS component_tags,
       (sum(count(*)) OVER (PARTITION BY label) // 2)::BIGINT AS component_links
FROM labels JOIN links USING (tag) GROUP BY tag, label"""


def artist_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster names by shared external IDs to find aliases and wrongly conflated artists."""
    return components.artist_identity_clusters(read_log(spark, data_dir))


ARTIST_IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE known_as AS MATERIALIZED (
    SELECT DISTINCT upper({strip_sql("artist_name")}) AS tag, {strip_sql("mbid")} AS id
    FROM artists_raw WHERE tag <> '' AND id <> ''),
links AS MATERIALIZED (SELECT a.tag, b.tag AS other FROM known_as a JOIN known_as b USING (id)),
{_LABELS_SQL}
SELECT DISTINCT tag AS name_key, label AS cluster_name,
       count(DISTINCT tag) OVER (PARTITION BY label) AS cluster_names,
       count(DISTINCT id) OVER (PARTITION BY label) AS cluster_ids
FROM labels JOIN known_as USING (tag)"""


def merged_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one canonical record per artist, with all its names and merged tags."""
    warehouse = create_temp_warehouse(spark, data_dir)
    log = read_log(spark, data_dir)
    refresh_clean(warehouse, log)
    refresh_merged(warehouse, log, artist_documents(spark, data_dir))
    return warehouse.merged.read()


MERGED_CATALOGUE_SQL = f"""
WITH clusters AS MATERIALIZED ({ARTIST_IDENTITY_CLUSTERS_SQL}),
confirmed AS MATERIALIZED (
    SELECT a.name_key AS tag, b.name_key AS other FROM ({NAME_CORRECTIONS_SQL})
    JOIN clusters a ON a.name_key = upper({strip_sql("requested")})
    JOIN clusters b ON b.name_key = upper({strip_sql("artist_name")})
    WHERE a.cluster_name = b.cluster_name),
aliases AS (
    WITH RECURSIVE links AS (FROM confirmed UNION SELECT other, tag FROM confirmed), {_LABELS_SQL}
    SELECT tag AS alias_key, label FROM labels),
members AS MATERIALIZED (
    SELECT w.*, coalesce(label, name_key) AS artist, list_concat(tag_list, recovered_tags) AS known
    FROM (SELECT *, upper({strip_sql("artist_name")}) AS name_key FROM ({WINNERS_SQL})) w
    LEFT JOIN aliases ON alias_key = name_key LEFT JOIN ({SEED_HIDDEN_TAGS_SQL}) USING (artist_name)
    WHERE source = 'chart_seed' OR len(tag_list) > 0),
united AS (
    SELECT artist, list_sort(list(DISTINCT coalesce(canonical_tag, tag))) AS united_tags
    FROM (SELECT artist, unnest(known) AS tag FROM members)
    LEFT JOIN ({TAG_SPELLING_VARIANTS_SQL}) USING (tag) WHERE tag IS NOT NULL GROUP BY artist)
SELECT artist_name, list_sort(list(artist_name) OVER (PARTITION BY artist)) AS names, listeners,
       playcount, popularity_tier, run_ts, coalesce(united_tags, []) AS tags
FROM members LEFT JOIN united USING (artist)
QUALIFY place = min(place) OVER (PARTITION BY artist)"""


def tag_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's PageRank, with edges weighted by shared artist count."""
    return centrality.tag_pagerank(_build_network(spark, data_dir))


def tag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of densely connected tags, which represent related genres."""
    return communities.tag_communities(_build_network(spark, data_dir))


def tag_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag's shortest-path distance and next hop to the highest-degree tag."""
    return centrality.tag_hops(_build_network(spark, data_dir))


TAG_HOPS_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED ({LINKS_SQL}),
routes (tag, hops, via_tag) USING KEY (tag) AS (
    FROM (SELECT tag, 0, NULL::VARCHAR FROM links GROUP BY tag ORDER BY count(*) DESC, tag LIMIT 1)
    UNION ALL
    SELECT other, min(r.hops) + 1, min(r.tag)
    FROM routes r JOIN links USING (tag) ANTI JOIN recurring.routes seen ON seen.tag = other
    GROUP BY other)
SELECT * FROM (SELECT DISTINCT tag FROM links) LEFT JOIN routes USING (tag)"""


def tag_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute triangle counts and clustering coefficients to separate subgenres from broad tags."""
    return centrality.tag_triangles(_build_network(spark, data_dir))


TAG_TRIANGLES_SQL = f"""
WITH links AS MATERIALIZED ({LINKS_SQL}), closed AS (
    SELECT a.tag, count(*) AS found
    FROM links a JOIN links b ON a.tag = b.tag AND a.other < b.other
    JOIN links c ON c.tag = a.other AND c.other = b.other GROUP BY a.tag)
SELECT tag, degree, coalesce(found, 0) AS triangles,
       triangles / nullif(degree * (degree - 1) / 2, 0) AS clustering
FROM (SELECT tag, count(*) AS degree FROM links GROUP BY tag) LEFT JOIN closed USING (tag)"""


def bridge_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate betweenness centrality to find tags that connect otherwise distant genres."""
    return betweenness.bridge_tags(_build_network(spark, data_dir))
