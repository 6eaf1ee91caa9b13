"""Exact nearest-neighbour search over binary codes using incremental multi-index hashing."""

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count_if,
    get,
    lit,
    lpad,
    nullif,
    sequence,
    size,
    transform,
    unhex,
    when,
)

from tagflow.llm.cell_index import CellIndex, Layout
from tagflow.llm.multi_index import (
    MultiIndex,
    TilingConfig,
    to_code_matrix,
    build_matches_table,
    deduplicate_by_id,
)
from tagflow.operators.skew import top_per_group
from tagflow.sources.scratch import (
    ScratchTable,
    read_scratch_tables,
    releasing_shuffles,
    write_scratch,
)

_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "id": pa.int64(), "distance": pa.int32()}
)


def sign_code(vector: Column) -> Column:
    """Binarize a vector to one bit per component (1 if positive), packed into bytes MSB first."""

    def encode_hex_byte(offset: Column) -> Column:
        bits = (
            when(get(vector, offset + i) > 0, 128 >> i).otherwise(0) for i in range(8)
        )
        return lpad(F.hex(sum(bits)), 2, "0")

    offsets = sequence(lit(0), size(vector) - 1, lit(8))
    return when(
        size(vector) > 0, unhex(array_join(transform(offsets, encode_hex_byte), ""))
    )


def find_nearest_codes(
    items: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    id_column: str = "vec_id",
    code_column: str = "code",
    tiling: TilingConfig = TilingConfig(shard_rows=1 << 19, block_rows=1 << 16),
) -> DataFrame:
    """Return the exact `k` nearest items to each query by Hamming distance.

    The output columns are query_id, rank, `id_column` and distance.

    The search radius grows one substring at a time until it covers the distance of the k-th
    verified code. If the items fit in one shard, each query block is searched within one task;
    otherwise the index is partitioned by key across the cluster. Ties are broken by the smaller id.
    Self-matches (same id as the query) are excluded, and all items are returned if there are fewer
    than `k`.

    Rows with a null id or a null or empty code are dropped. Rows are deduplicated by id, keeping
    the smallest code. Codes of different lengths raise ValueError. Other columns are not read, and
    the result is empty if either input is empty.
    """
    code = nullif(col(code_column), lit(b""))
    code_length = F.length("code")
    tables = [
        write_scratch(
            deduplicate_by_id(df, id_column, code, "code"),
            low=F.min(code_length),
            high=F.max(code_length),
        )
        for df in (items, queries)
    ]
    if (
        len({length for table in tables for length in table.measured.values()} - {None})
        > 1
    ):
        raise ValueError("all codes must have the same length")
    if tables[0].count > tiling.shard_rows and tables[1].count:
        with releasing_shuffles(items.sparkSession):
            matches = _search_cells(*tables, k, tiling.shard_rows)
    else:
        matches = tiling.search(*tables, partial(_search_shard, k=k), _MATCH_SCHEMA)
    ranked = top_per_group(matches, ["query_id"], ["distance", "id"], k)
    return ranked.select("query_id", "rank", col("id").alias(id_column), "distance")


def _search_cells(
    items: ScratchTable, asked: ScratchTable, k: int, cell_rows: int
) -> DataFrame:
    """Search the distributed index in passes, expanding the step range for unresolved queries.

    A query's `bound` is its current k-th distance across all cells; steps beyond it are pruned.
    """
    num_bits = 8 * items.measured["high"]
    # Ties are broken by id, so keep the k smallest ids per code, plus one for a possible self-match.
    candidates = write_scratch(
        top_per_group(items.rows, ["code"], ["id"], k + 1).drop("rank")
    )
    index = CellIndex(candidates.rows, Layout.of(num_bits, candidates.count, cell_rows))
    candidates.discard()

    is_kth, bound = col("rank") == k, col("bound")
    kth_distance = F.max(when(is_kth, col("cost").cast("int"))).over(
        Window.partitionBy("query_id")
    )
    queries = asked.rows.withColumn("bound", lit(num_bits))
    num_pending = asked.count
    steps = range(2 * index.layout.tables)
    pass_results = []
    while True:
        matches = index.search(queries, steps, k, _hamming_cost)
        if pass_results:
            matches = matches.union(
                pass_results[-1].rows.filter(~col("covered")).select(matches.columns)
            )
        top_k = top_per_group(matches, ["query_id"], ["cost", "id"], k)
        top_k = top_k.withColumn("bound", coalesce(kth_distance, lit(num_bits)))
        with_coverage = top_k.withColumn("covered", bound <= steps[-1])
        pass_results.append(
            write_scratch(with_coverage, done=count_if(is_kth & col("covered")))
        )
        num_pending -= pass_results[-1].measured["done"]
        if not num_pending or steps[-1] >= num_bits:
            results = read_scratch_tables(pass_results).filter("covered")
            return results.select(
                "query_id", "id", col("cost").cast("int").alias("distance")
            )
        bounds = (
            pass_results[-1]
            .rows.filter(is_kth)
            .select(col("query_id").alias("id"), "bound")
        )
        updated_queries = (
            queries.drop("bound").join(bounds, "id", "left").fillna({"bound": num_bits})
        )
        queries = write_scratch(updated_queries.filter(bound > steps[-1])).rows
        steps = range(steps.stop, 2 * steps.stop)


def _hamming_cost(asked: pa.Table, items: pa.Table) -> Callable:
    return lambda query_rows, item_rows, distances: distances


def _search_shard(shard: pa.Table, block: pa.Table, k: int) -> pa.Table:
    ids = shard["id"].to_numpy()
    index = MultiIndex(to_code_matrix(shard["code"]))
    query_codes = to_code_matrix(block["code"])
    matches = []
    for query_id, code, keys in zip(
        block["id"].to_numpy(), query_codes, index.keys(query_codes)
    ):
        rows, distances = index.nearest(code, keys, k + 1)
        is_not_self = ids[rows] != query_id
        matches.append((ids[rows[is_not_self]][:k], distances[is_not_self][:k]))
    return build_matches_table(block, matches, _MATCH_SCHEMA)
