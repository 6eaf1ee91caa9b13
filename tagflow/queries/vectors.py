"""Biography embeddings: generation, maintenance and similarity search."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size

from tagflow.operators import phrase_search
from tagflow.operators.vectors import clusters, embedding, search
from tagflow.operators.vectors.evaluation import compare_encoders
from tagflow.operators.vectors.index import VectorIndex, all_neighbours
from tagflow.operators.vectors.packed import usable_vectors
from tagflow.operators.vectors.schedule import replay_merges
from tagflow.plans.embeddings import (
    bootstrap_embeddings,
    merge_actions,
    merge_embeddings,
)
from tagflow.queries.catalogue import ARTISTS_CLEAN_SQL, VALID_ROWS_SQL
from tagflow.queries.common import (
    AS_OF,
    AS_OF_SQL,
    create_temp_warehouse,
    read_clean,
    read_log,
    read_tagged,
)
from tagflow.schemas import DOUBLE, INT, STRING, columns
from tagflow.sources.scratch import create_temp_location
from tagflow.sources.stored import KeyedTable, new_batch_name
from tagflow.sources.tables import scan_table

NEIGHBOURS = columns(artist_name=STRING, rank=INT, similar_name=STRING, score=DOUBLE)


def _stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "artist_embeddings")


def _read_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "search_requests")


def embeddable_bios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean biographies and their hashes as input for an external encoder."""
    return embedding.embeddable_bios(read_clean(spark, data_dir))


EMBEDDABLE_BIOS_SQL = f"""
SELECT artist_name, bio_summary, sha256(bio_summary) AS bio_hash, run_id
FROM ({ARTISTS_CLEAN_SQL}) WHERE trim(bio_summary, ' ') <> ''"""


def embed_biographies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed every clean biography with the default encoder."""
    return embedding.embed_biographies(read_clean(spark, data_dir))


def embedding_bootstrap(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Embed artists missing from a copy of the embeddings table, and return the inserted rows."""
    table = create_temp_warehouse(spark, data_dir, "artist_embeddings").embeddings
    batch = new_batch_name()
    bootstrap_embeddings(table, read_clean(spark, data_dir), as_of, batch=batch)
    inserted = table.changes(batch).withColumn("dims", array_size("bio_embedding"))
    return inserted.select(
        "artist_name", "bio_hash", "embedded_at", "source_run_id", "dims"
    )


EMBEDDING_BOOTSTRAP_SQL = f"""
SELECT artist_name, bio_hash, {AS_OF_SQL} AS embedded_at, run_id AS source_run_id, 768 AS dims
FROM ({EMBEDDABLE_BIOS_SQL}) ANTI JOIN artist_embeddings USING (artist_name)"""


def embedding_merge(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Upsert new and changed biographies into a copy of the embeddings table; return all rows."""
    table = create_temp_warehouse(spark, data_dir, "artist_embeddings").embeddings
    batch = new_batch_name()
    merge_embeddings(table, read_clean(spark, data_dir), as_of, batch=batch)
    return merge_actions(table, batch)


EMBEDDING_MERGE_SQL = f"""
SELECT artist_name,
       CASE WHEN e.artist_name IS NULL THEN 'inserted' WHEN e.bio_hash <> b.bio_hash THEN 'updated'
            ELSE 'kept' END AS action,
       if(action = 'kept', e.bio_hash, b.bio_hash) AS bio_hash,
       if(action = 'kept', e.embedded_at, {AS_OF_SQL}) AS embedded_at,
       if(action = 'kept', e.source_run_id, b.run_id) AS source_run_id,
       if(action = 'kept', len(bio_embedding), 768)::INT AS dims
FROM artist_embeddings e FULL JOIN ({EMBEDDABLE_BIOS_SQL}) b USING (artist_name)"""


def embedding_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which biographies the next merge will embed and which rows a merge cannot repair."""
    return embedding.embedding_backlog(
        read_clean(spark, data_dir), _stored(spark, data_dir)
    )


_USABLE_SQL = """
SELECT artist_name, bio_embedding::DOUBLE[] AS vector FROM artist_embeddings
WHERE len(bio_embedding) = 768 AND len([x FOR x IN bio_embedding IF isfinite(x)]) = 768
  AND len([x FOR x IN bio_embedding IF x <> 0]) > 0"""

EMBEDDING_BACKLOG_SQL = f"""
SELECT artist_name,
       CASE WHEN e.artist_name IS NULL THEN 'missing' WHEN b.artist_name IS NULL THEN 'orphan'
            WHEN e.bio_hash IS NULL THEN 'unhashed' WHEN e.bio_hash <> b.bio_hash THEN 'stale'
            ELSE 'current' END AS state,
       b.bio_hash AS current_hash,
       artist_name IN (SELECT artist_name FROM ({_USABLE_SQL})) AS vector_usable
FROM artist_embeddings e FULL JOIN ({EMBEDDABLE_BIOS_SQL}) b USING (artist_name)"""


def embedding_schedule_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate daily, weekly and monthly merges, and report embedding volume and staleness."""
    return replay_merges(read_log(spark, data_dir))


EMBEDDING_SCHEDULE_REPLAY_SQL = f"""
WITH periods AS (
    SELECT DISTINCT cadence, date_trunc(cadence, timezone('UTC', run_ts))::DATE AS period_start,
           (period_start + ('1 ' || cadence)::INTERVAL)::DATE AS merged_at
    FROM artists_raw, (VALUES ('day'), ('week'), ('month')) AS cadences(cadence)),
nights AS (
    SELECT *, period_start + unnest(generate_series(1, merged_at - period_start))::INT AS midnight
    FROM periods),
winners AS (
    FROM (SELECT DISTINCT midnight FROM nights)
    JOIN ({VALID_ROWS_SQL}) ON timezone('UTC', run_ts) < midnight
    QUALIFY place = min(place) OVER (PARTITION BY midnight, artist_key)),
sources AS MATERIALIZED (
    SELECT nights.*, artist_name, sha256(bio_summary) AS bio_hash, length(bio_summary) AS chars
    FROM nights JOIN winners USING (midnight)
    WHERE (source = 'chart_seed' OR len(tag_list) > 0) AND trim(bio_summary, ' ') <> ''),
outdated AS (
    SELECT s.cadence, s.period_start, s.chars, s.midnight = s.merged_at AS is_merge,
           stored.bio_hash IS NULL AS is_new
    FROM sources s ASOF LEFT JOIN (FROM sources WHERE midnight = merged_at) stored
        ON s.cadence = stored.cadence AND s.artist_name = stored.artist_name
        AND s.midnight > stored.midnight
    WHERE s.bio_hash IS DISTINCT FROM stored.bio_hash),
merges AS (
    SELECT cadence, period_start, count(*) FILTER (is_merge AND is_new) AS inserted,
           count(*) FILTER (is_merge AND NOT is_new) AS updated,
           coalesce(sum(chars) FILTER (is_merge), 0)::BIGINT AS embedded_chars,
           count(*) FILTER (NOT is_merge) AS stale_days
    FROM periods LEFT JOIN outdated USING (cadence, period_start) GROUP BY ALL)
SELECT * EXCLUDE (stale_days),
       (sum(inserted) OVER (PARTITION BY cadence ORDER BY period_start))::BIGINT AS stored_rows,
       stale_days
FROM merges"""


def encoder_evaluation(
    spark: SparkSession,
    data_dir: str,
    candidate: embedding.Encoder = embedding.hashed_words,
) -> DataFrame:
    """Compare the stored embeddings with a candidate encoder by nearest-neighbour tag overlap."""
    return compare_encoders(
        read_clean(spark, data_dir), _stored(spark, data_dir), candidate
    )


def similar_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest stored embeddings for each request, using exact similarity search."""
    return search.similar_artists(
        _stored(spark, data_dir), _read_search_requests(spark, data_dir)
    )


_SCORES_SQL = f"""
WITH usable AS MATERIALIZED ({_USABLE_SQL})
SELECT request_id, p.artist_name AS requested, c.artist_name AS similar_name,
       list_cosine_similarity(p.vector, c.vector) AS score
FROM search_requests JOIN usable p USING (artist_name)
JOIN usable c ON c.artist_name <> p.artist_name"""

_RANK_SQL = """
(row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, similar_name))::INT"""

SIMILAR_ARTISTS_SQL = f"""
SELECT request_id, {_RANK_SQL} AS rank, similar_name, score FROM ({_SCORES_SQL})
QUALIFY rank <= 10"""


def similar_niche_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most similar niche-tier artists that share a tag with the requested artist."""
    clean = read_tagged(spark, data_dir)
    return search.similar_niche_artists(
        _stored(spark, data_dir), clean, _read_search_requests(spark, data_dir)
    )


SIMILAR_NICHE_ARTISTS_SQL = f"""
WITH clean AS MATERIALIZED ({ARTISTS_CLEAN_SQL})
SELECT request_id, {_RANK_SQL} AS rank, similar_name, score, c.listeners,
       len(list_intersect(list_distinct(p.tags), list_distinct(c.tags)))::INT AS shared_tags
FROM ({_SCORES_SQL}) JOIN clean p ON upper(p.artist_name) = upper(requested)
JOIN clean c ON c.artist_name = similar_name
WHERE c.artist_name <> p.artist_name AND c.popularity_tier = 'niche' AND shared_tags > 0
QUALIFY rank <= 10"""


def similar_artists_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all valid embeddings, and run an approximate nearest-neighbour search per request."""
    location = create_temp_location(spark, "vector-index")
    index = VectorIndex.build(usable_vectors(_stored(spark, data_dir)), location)
    requests = (
        _read_search_requests(spark, data_dir)
        .select("request_id", "artist_name")
        .toDF("query", "name")
    )
    queries = requests.join(index.vectors.drop("cell"), "name")
    return index.search(queries, count=10, recall=0.99).withColumnRenamed(
        "query", "request_id"
    )


def artist_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return ten approximate nearest neighbours per artist with a valid embedding."""
    neighbours = all_neighbours(usable_vectors(_stored(spark, data_dir)))
    location = create_temp_location(spark, "neighbours")
    table = KeyedTable(spark, location, NEIGHBOURS, ["artist_name", "rank"])
    table.replace(neighbours.withColumnRenamed("query", "artist_name"))
    return table.read()


def artist_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artists into twelve clusters by embedding, to approximate genres without tags."""
    return clusters.artist_clusters(_stored(spark, data_dir))


def tag_fit_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how well each artist's biography fits each of its tags, to detect incorrect tags."""
    return clusters.tag_fit_scores(
        _stored(spark, data_dir), read_tagged(spark, data_dir)
    )


TAG_FIT_SCORES_SQL = f"""
WITH usable AS MATERIALIZED ({_USABLE_SQL}), held AS (
    SELECT artist_name, vector, sqrt(list_dot_product(vector, vector)) AS norm,
           unnest(list_distinct(tags)) AS tag
    FROM ({ARTISTS_CLEAN_SQL}) JOIN usable USING (artist_name)),
parts AS (
    SELECT artist_name, tag, generate_subscripts(vector, 1) AS axis, unnest(vector) / norm AS own
    FROM held),
totals AS (SELECT tag, axis, sum(own) AS total, count(*) AS members FROM parts GROUP BY ALL)
SELECT artist_name, tag, members,
       sum(own * (total - own)) / nullif(sqrt(sum((total - own) ^ 2)), 0) AS fit
FROM parts JOIN totals USING (tag, axis) WHERE members >= 3 GROUP BY ALL"""


def bio_phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artists whose biographies best match each request's free-text phrase."""
    return phrase_search.bio_phrase_search(
        read_clean(spark, data_dir), _read_search_requests(spark, data_dir)
    )


def bio_vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the biographies nearest to each search phrase, using the default encoder for both."""
    return phrase_search.bio_vector_search(
        read_clean(spark, data_dir), _read_search_requests(spark, data_dir)
    )
