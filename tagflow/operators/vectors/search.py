"""Exact nearest-neighbour search by cosine similarity.

Tasks multiply a block of queries by a block of candidates and emit only each query's top matches,
so the cross product is never materialized as rows. Queries have `query`, `name` and `vector`
columns. A query never matches the candidate with the same name.
"""

import math
import os
import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from tempfile import SpooledTemporaryFile
from typing import IO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    array_size,
    arrow_udf,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    lit,
    pmod,
    rint,
    sequence,
    xxhash64,
)

from tagflow.config import NICHE
from tagflow.functions.compression import compress, decompress
from tagflow.functions.matrices import rechunk_batches, unit_rows, unpack_vectors
from tagflow.functions.tags import tag_set
from tagflow.functions.worker_memory import map_batches
from tagflow.operators.cleaning import artist_key
from tagflow.operators.skew import prefilter, auto_salted_join, top_per_group
from tagflow.operators.vectors.packed import (
    CHUNK_ROWS,
    VectorSource,
    array_vector_source,
    usable_vectors,
)
from tagflow.sources.scratch import materialize, write_scratch

# About 6 MB of queries. Above this threshold, both sides are shuffled in blocks instead.
MAX_BROADCAST_QUERIES = 2_048
BLOCK_ROWS = 8_192
# Maximum candidates buffered per task. The buffer spills to local disk above `_SHELF_BYTES`.
MAX_BLOCK_ROWS = 524_288
_SHELF_BYTES = 16 * 1024 * 1024
_SCORE_DECIMALS = 6
_MEETING = ("cell", "query_block", "candidate_block")

# Query row indices, the candidates to compare them with, and those candidates' vectors.
CandidateBlock = tuple[np.ndarray, pa.Table, np.ndarray]


def nearest(
    queries: DataFrame,
    candidates: DataFrame | VectorSource,
    count: int,
    max_broadcast: int = MAX_BROADCAST_QUERIES,
) -> DataFrame:
    """Return the top `count` candidates per query, as `query`, `rank`, `similar_name` and `score`.

    If both sides have a `tags` column, only candidates sharing a tag with the query are considered.
    A `VectorSource` computes its vectors in the same worker that scans them.
    """
    staged_queries = write_scratch(queries)
    is_source = isinstance(candidates, VectorSource)
    if staged_queries.count <= max_broadcast:
        rows, transform = candidates if is_source else (candidates, iter)
        # Spark broadcasts values captured in the closure and releases them with the plan.
        query_table = staged_queries.rows.toArrow()

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            query_indices = np.arange(query_table.num_rows)
            blocks = rechunk_batches(transform(batches), CHUNK_ROWS // 2)
            unit_queries = (
                unit_rows(unpack_vectors(query_table["vector"]))
                if query_table.num_rows
                else np.empty((0, 0))
            )
            candidate_blocks = (
                (query_indices, block, unpack_vectors(block["vector"]))
                for block in blocks
            )
            yield from _best_matches(query_table, unit_queries, candidate_blocks, count)

        return rank_matches(map_batches(rows, scan, _match_schema(queries)), count)

    staged_candidates = write_scratch(candidates.packed() if is_source else candidates)
    sizes = {
        "cell": lit(0),
        "queries": lit(staged_queries.count),
        "candidates": lit(staged_candidates.count),
    }
    sides = staged_queries.rows.withColumns(sizes), staged_candidates.rows.withColumns(
        sizes
    )
    # Each side is replicated per block of the other, so use the largest blocks that fill all cores.
    cores = queries.sparkSession.sparkContext.defaultParallelism
    block_rows = max(
        math.isqrt(staged_queries.count * staged_candidates.count // cores) + 1,
        BLOCK_ROWS,
    )
    return rank_matches(
        match_cells(*sides, count, min(block_rows, MAX_BLOCK_ROWS)), count
    )


def compressed(rows: DataFrame) -> DataFrame:
    """Replace the `vector` column, if present, with a `compressed` column for the shuffle."""

    @arrow_udf("binary")
    def compress_vectors(vectors: pa.Array) -> pa.Array:
        return pa.array(map(compress, vectors.to_pylist()), pa.binary())

    if "vector" not in rows.columns:
        return rows
    return rows.withColumn("compressed", compress_vectors("vector")).drop("vector")


def match_cells(
    queries: DataFrame,
    candidates: DataFrame,
    count: int,
    block_rows: int = BLOCK_ROWS,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Return each query's top matches among the candidates with the same `cell`.

    Both sides must have `queries` and `candidates` columns with their cell's row counts. Large
    cells are split into blocks of about `block_rows` per side, with one group per block pair.
    `excluded` lists a `query` with the `name` and `cell` of each candidate it must skip.
    If candidates have a `home` cell ID, a query probes only the IDs listed in its `visits`.
    """

    def count_blocks(size_col: str) -> Column:
        return ceil(col(size_col) / block_rows)

    def hash_to_block(size_col: str, key_col: str) -> Column:
        return pmod(xxhash64(key_col), count_blocks(size_col))

    def explode_blocks(size_col: str) -> Column:
        return explode(sequence(lit(0), count_blocks(size_col) - 1))

    if "home" not in candidates.columns:
        queries = queries.withColumn("visits", array(lit(0)))
        candidates = candidates.withColumn("home", lit(0))
    left = compressed(queries).withColumn(
        "query_block", hash_to_block("queries", "query")
    )
    left = left.withColumn("candidate_block", explode_blocks("candidates"))
    if excluded is not None:
        # Attach to each query only the excluded names that hash to its candidate block.
        join_keys = ["query", "cell", "candidate_block"]
        sizes = queries.select("query", "cell", "candidates")
        exclusions = (
            auto_salted_join(excluded, sizes, ["query", "cell"], spread_by="name")
            .withColumn("candidate_block", hash_to_block("candidates", "name"))
            .groupBy(*join_keys)
            .agg(collect_list("name").alias("barred"))
        )
        left = left.join(exclusions, join_keys, "left")
    right = compressed(candidates).withColumn(
        "candidate_block", hash_to_block("candidates", "name")
    )
    right = right.withColumn("query_block", explode_blocks("queries"))
    # Queries get `home` -1 to sort after the candidates; those probing the same cells stay together.
    combined = right.unionByName(
        left.withColumn("home", lit(-1)), allowMissingColumns=True
    )
    order = [*_MEETING, desc("home"), array_min("visits")]
    partitioned = combined.repartition(*_MEETING).sortWithinPartitions(*order)
    return map_batches(
        partitioned, partial(_search_groups, count=count), _match_schema(queries)
    )


def rank_matches(matches: DataFrame, count: int) -> DataFrame:
    """Return each query's top matches across blocks. Scores equal to six decimals rank by name."""
    order = [rint(col("score") * 10**_SCORE_DECIMALS).desc(), "similar_name"]
    ranked = top_per_group(matches, ["query"], order, count)
    return ranked.select("query", "rank", "similar_name", "score")


def _match_schema(queries: DataFrame) -> str:
    query_type = queries.schema["query"].dataType.simpleString()
    return f"query {query_type}, similar_name string, score double"


def _search_groups(
    batches: Iterator[pa.RecordBatch], count: int
) -> Iterator[pa.RecordBatch]:
    """Buffer each group's candidates in a spill file by cell, then stream its queries over them."""
    spill_dir = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
    for _, group in groupby(_split_on_key_change(batches), lambda segment: segment[0]):
        with SpooledTemporaryFile(_SHELF_BYTES, dir=spill_dir) as spill_file:
            offsets = defaultdict(list)
            for cell_id, segments in groupby(group, lambda segment: segment[1]):
                rows = (segment[2] for segment in segments)
                if cell_id >= 0:
                    for block in rechunk_batches(rows, CHUNK_ROWS):
                        labels = block.select(
                            sorted({"name", "tags"} & {*block.column_names})
                        )
                        offsets[cell_id].append(spill_file.tell())
                        # Copy the rows: pickling a slice would serialize its entire parent batch.
                        pickle.dump(
                            (labels.take(np.arange(len(block))), _to_matrix(block)),
                            spill_file,
                        )
                    continue
                for query_chunk in rechunk_batches(rows, 2 * CHUNK_ROWS):
                    unit_queries = unit_rows(_to_matrix(query_chunk).astype(np.float64))
                    yield from _best_matches(
                        query_chunk,
                        unit_queries,
                        _load_probed_blocks(query_chunk, spill_file, offsets),
                        count,
                    )


def _split_on_key_change(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list, int, pa.RecordBatch]]:
    """Split sorted batches where the group key or `home` changes, yielding both with each slice."""
    for batch in filter(len, batches):
        keys = np.column_stack([batch[name].to_numpy() for name in (*_MEETING, "home")])
        boundaries = np.flatnonzero(np.diff(keys, axis=0).any(axis=1)) + 1
        for start, stop in pairwise([0, *boundaries, len(batch)]):
            *group_key, cell_id = keys[start].tolist()
            yield group_key, cell_id, batch.slice(start, stop - start)


def _to_matrix(rows: pa.Table) -> np.ndarray:
    data = b"".join(map(decompress, rows["compressed"].to_pylist()))
    return np.frombuffer(data, np.float32).reshape(rows.num_rows, -1)


def _load_probed_blocks(
    queries: pa.Table, spill_file: IO[bytes], offsets: dict[int, list]
) -> Iterator[CandidateBlock]:
    probed_cells = queries["visits"].combine_chunks()
    cell_ids = pc.list_flatten(probed_cells).to_numpy()
    query_indices = pc.list_parent_indices(probed_cells).to_numpy()
    for cell_id in np.unique(cell_ids).tolist():
        for offset in offsets[cell_id]:
            spill_file.seek(offset)
            block, vectors = pickle.load(spill_file)
            yield query_indices[cell_ids == cell_id], block, vectors.astype(np.float64)


def _best_matches(
    queries: pa.Table,
    unit_queries: np.ndarray,
    candidate_blocks: Iterable[CandidateBlock],
    count: int,
) -> list[pa.RecordBatch]:
    """Return each query's top `count` matches across all blocks, plus at most one extra."""
    results, pending_rows = [], 0
    for block in candidate_blocks:
        for matches in _block_matches(queries, unit_queries, block, count + 1):
            results.append(matches)
            pending_rows += matches.num_rows
        if pending_rows > 8 * (count + 1) * queries.num_rows:
            results = [_top_k_per_row(pa.concat_tables(results), count + 1)]
            pending_rows = 0
    if not results:
        return []
    top_matches = _top_k_per_row(pa.concat_tables(results), count + 1)
    return top_matches.set_column(
        0, "query", queries["query"].take(top_matches["row"])
    ).to_batches()


def _block_matches(
    queries: pa.Table, unit_queries: np.ndarray, piece: CandidateBlock, count: int
) -> Iterator[pa.Table]:
    query_indices, block, vectors = piece
    unit_candidates = unit_rows(vectors)
    names = block["name"].combine_chunks()
    tiebreaker = pc.rank(names).to_numpy() / (len(names) + 1)
    top_k = min(count, len(names))
    for start in range(0, len(query_indices), CHUNK_ROWS // 4):
        chunk_indices = query_indices[start : start + CHUNK_ROWS // 4]
        similarities = unit_queries[chunk_indices] @ unit_candidates.T
        cost = tiebreaker - np.rint(similarities * 10**_SCORE_DECIMALS)
        if "tags" in block.column_names:
            cost[
                ~_tag_overlap_matrix(queries["tags"].take(chunk_indices), block["tags"])
            ] = np.inf
        if "barred" in queries.column_names:
            cost[
                _find_name_indices(queries["barred"].take(chunk_indices), block["name"])
            ] = np.inf
        rows = np.repeat(np.arange(len(chunk_indices)), top_k)
        columns = np.argpartition(cost, top_k - 1, axis=1)[:, :top_k].ravel()
        is_allowed = np.isfinite(cost[rows, columns])
        rows = rows[is_allowed]
        columns = columns[is_allowed]
        matches = [
            chunk_indices[rows],
            names.take(columns),
            similarities[rows, columns],
        ]
        is_not_self = pc.not_equal(queries["name"].take(matches[0]), matches[1])
        yield pa.table(matches, ["row", "similar_name", "score"]).filter(is_not_self)


def _top_k_per_row(matches: pa.Table, count: int) -> pa.Table:
    """Return the top `count` matches per `row`, using the same ordering as `rank_matches`."""
    cost = 0 - np.rint(matches["score"].to_numpy() * 10**_SCORE_DECIMALS)
    sort_keys = [(name, "ascending") for name in ("row", "cost", "similar_name")]
    order = pc.sort_indices(
        matches.append_column("cost", [cost]).combine_chunks(), sort_keys
    ).to_numpy()
    rows = matches["row"].to_numpy()[order]
    return matches.take(
        order[np.arange(len(rows)) - np.searchsorted(rows, rows) < count]
    )


def _find_name_indices(
    name_lists: pa.ChunkedArray, names: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the list's row index and the index in `names` for each listed name found there."""
    combined = name_lists.combine_chunks()
    name_indices = pc.index_in(pc.list_flatten(combined), names.combine_chunks())
    row_indices = pc.list_parent_indices(combined).filter(name_indices.is_valid())
    return row_indices.to_numpy(), name_indices.drop_null().to_numpy()


def _tag_overlap_matrix(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Return a boolean matrix marking which pairs of left and right tag lists overlap."""
    vocabulary = pc.unique(pc.list_flatten(left))

    def encode_multi_hot(tag_lists: pa.Array) -> np.ndarray:
        tag_indices = pc.index_in(pc.list_flatten(tag_lists), vocabulary).fill_null(
            len(vocabulary)
        )
        matrix = np.zeros((len(tag_lists), len(vocabulary) + 1), np.float32)
        matrix[pc.list_parent_indices(tag_lists).to_numpy(), tag_indices.to_numpy()] = 1
        return matrix[:, :-1]

    return (
        encode_multi_hot(left.combine_chunks())
        @ encode_multi_hot(right.combine_chunks()).T
        > 0
    )


def request_vectors(embeddings: DataFrame, requests: DataFrame) -> DataFrame:
    """Build queries from the requests whose exact artist name has a usable vector.

    For small request sets, the name filter is pushed down so the scan skips unrelated row groups.
    """
    queries = requests.select("request_id", "artist_name").toDF("query", "name")
    names = [row.name for row in queries.dropna().take(MAX_BROADCAST_QUERIES + 1)]
    if len(names) <= MAX_BROADCAST_QUERIES:
        embeddings = embeddings.filter(col("artist_name").isin(names))
    return queries.join(usable_vectors(embeddings), "name")


def similar_artists(
    embeddings: DataFrame, requests: DataFrame, count: int = 10
) -> DataFrame:
    """Return the nearest neighbours of each requested artist, based on the stored vectors."""
    matches = nearest(
        request_vectors(embeddings, requests), array_vector_source(embeddings), count
    )
    return matches.withColumnRenamed("query", "request_id")


def similar_niche_artists(
    embeddings: DataFrame, clean: DataFrame, requests: DataFrame, count: int = 10
) -> DataFrame:
    """Return the nearest niche artists that share a tag with each requested artist."""
    artists = materialize(
        clean.select(
            artist_key(),
            col("artist_name").alias("name"),
            tag_set("tags").alias("tags"),
            "listeners",
            "popularity_tier",
        )
    )
    # Use the clean table's artist name so a query cannot match itself under another spelling.
    requested = requests.select(col("request_id").alias("query"), artist_key())
    query_artists = materialize(
        requested.join(artists, "artist_key").select("query", "name", "tags")
    )
    queries = (
        request_vectors(embeddings, requests).drop("name").join(query_artists, "query")
    )
    niche = artists.filter(col("popularity_tier") == NICHE).select(
        "name", "tags", "listeners"
    )
    prefiltered = prefilter(
        embeddings, col("artist_name"), niche.select("name"), niche.count()
    )
    candidates = array_vector_source(prefiltered).join(niche.drop("listeners"))
    shared_tags = array_size(array_intersect("tags", "probe_tags"))
    return (
        nearest(queries, candidates, count)
        .join(niche.withColumnRenamed("name", "similar_name"), "similar_name")
        .join(query_artists.select("query", col("tags").alias("probe_tags")), "query")
        .select(
            col("query").alias("request_id"),
            "rank",
            "similar_name",
            "score",
            "listeners",
            shared_tags.alias("shared_tags"),
        )
    )
