"""Breadth-first search over DataFrames, one level per Spark job."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tagflow.sources.scratch import ScratchTable, read_scratch_tables, write_scratch


def breadth_first_search(
    start: DataFrame,
    get_neighbors: Callable[[ScratchTable], DataFrame],
    key_cols: Sequence[str],
    undirected: bool = False,
) -> list[ScratchTable]:
    """Search from `start` and return the levels, each written to shared scratch storage.

    `get_neighbors` maps a level to one row per adjacent node, with the columns of `start`. Visited
    nodes are dropped, and the search ends when the frontier is empty. In an `undirected` graph,
    visited neighbors can only be in the last two levels, so only those are re-read.
    """
    levels = [write_scratch(start)]
    while levels[-1].count:
        visited = read_scratch_tables(levels[-2:] if undirected else levels).select(
            *key_cols
        )
        frontier = get_neighbors(levels[-1]).join(visited, list(key_cols), "left_anti")
        level = write_scratch(frontier.select(*start.columns))
        if not level.count:
            level.discard()
            break
        levels.append(level)
    return levels
