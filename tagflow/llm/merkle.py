"""Merkle manifests: a root hash for a whole table and an inclusion proof for each row.

Each source has its own tree, and their subroots form a top-level tree. Each level is built with a
pivot: conditional aggregates put a parent's children into one column per slot. The parent is the
hash of those columns, and a child's siblings are the other columns. Group size is bounded by the
fanout, and only native Spark expressions are used. Digests are SHA-256, as lowercase hex strings.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    first,
    isnotnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sha2,
    spark_partition_id,
    struct,
    transform,
    when,
)

from tagflow.llm.bypass import split_by_keys
from tagflow.sources.scratch import ScratchTable, materialize, write_scratch

FANOUT = 16

_PROOF = "array<struct<before: string, after: string>>"


def hash_leaf(*fields: Column | str) -> Column:
    """Hash a row, encoding each field as `<byte length>:<text>`, or `-` if it is null."""
    texts = [
        (col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    prefixed = (
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    )
    return _digest(*(coalesce(text, lit("-")) for text in prefixed))


def compute_root_from_proof(leaf: Column, proof: Column | str = "proof") -> Column:
    """Recompute the root from a leaf and its proof. Only the original leaf yields the true root."""
    return aggregate(
        proof, leaf, lambda node, step: _digest(step["before"], node, step["after"])
    )


def proof_digest(proof: Column | str = "proof") -> Column:
    """Hash all siblings in a proof, level by level and from left to right."""
    return _digest(transform(proof, lambda step: concat(step["before"], step["after"])))


def build_manifest(
    leaves: DataFrame,
    fanout: int = FANOUT,
    *,
    leaf_column: str = "leaf",
    source_column: str = "source",
    order_column: str = "doc_id",
) -> DataFrame:
    """Add the source's `subroot`, the overall `root` and an inclusion `proof` to each row.

    Leaves are sorted within each source, then every `fanout` consecutive nodes are hashed into a
    parent until one node remains. A partial last group is hashed too, even if it has one node.
    A source with a single leaf uses it as its subroot. The root is built from the subroots in the
    same way, sorted bytewise by source. For each level, a proof holds the concatenated siblings
    `before` and `after` the row's node.

    Null sources are treated as one source, which sorts first. Null ids sort first within a source,
    and ties on id are broken by leaf hash. Duplicate rows each get a position, a null leaf is
    treated as an empty string, and empty input returns no rows. Existing output columns are
    overwritten. All other columns are carried through the shuffles, so drop text columns first.
    """
    if fanout < 2:
        raise ValueError("fanout must be at least 2")
    input_df = leaves.drop("subroot", "root", "proof")
    tree = coalesce(concat(lit("+"), col(source_column).cast("string")), lit(""))
    leaf = coalesce(leaf_column, lit(""))
    forest = _MerkleForest(
        input_df.select(tree, col(order_column), leaf, struct("*")), fanout
    )

    payload = struct("tree", col("node").alias("subroot"))
    top_tree = _MerkleForest(
        forest.tops().select(lit(""), "tree", "node", payload), fanout
    )
    root_columns = {"root": col("node"), "proof": array().cast(_PROOF)}
    subroots = top_tree.descend(lambda root_df: root_df.withColumns(root_columns))
    subroot_proofs = materialize(subroots.select("row.*", "root", "proof"))
    leaf_proofs = forest.descend(lambda roots_df: roots_df.join(subroot_proofs, "tree"))
    return leaf_proofs.select("row.*", "subroot", "root", "proof")


def compare_manifests(
    old_df: DataFrame,
    new_df: DataFrame,
    *,
    leaf_column: str = "leaf",
    source_column: str = "source",
    order_column: str = "doc_id",
) -> DataFrame:
    """Return each id whose rows differ between two manifests, with its `change` type.

    The type is `added` if the id only gained rows, `removed` if it only lost rows, and otherwise
    `changed`, e.g. when it moved to another source. Sources with matching subroots are filtered out
    before any leaves are shuffled, and neither texts nor proofs are read.

    Ids and sources are compared null-safely, duplicate rows are counted individually, and every id
    differs from an empty manifest. Other columns are not read.
    """
    columns = order_column, source_column, leaf_column, "subroot"
    combined = old_df.select(*columns, lit(-1)).union(new_df.select(*columns, lit(1)))
    deltas = combined.toDF("id", "source", "leaf", "subroot", "gained")

    def get_net_changes(df: DataFrame, *keys: str) -> DataFrame:
        return (
            df.groupBy(*keys).agg(F.sum("gained").alias("gained")).filter("gained <> 0")
        )

    changed_sources = write_scratch(
        get_net_changes(deltas, "source", "subroot").select("source")
    )
    candidates, _ = split_by_keys(
        deltas, "source", changed_sources.rows, changed_sources.count
    )
    change = when(F.min("gained") > 0, "added").when(F.max("gained") < 0, "removed")
    by_id = get_net_changes(candidates, "id", "source", "leaf").groupBy("id")
    return by_id.agg(change.otherwise("changed")).toDF(order_column, "change")


class _MerkleForest:
    """Merkle trees built in parallel from rows of (tree key, sort key, leaf hash, payload).

    Each level has one row per sibling group (`run`). It holds the child hashes in `slots`, the
    parent hash in `node`, and the tree's node count at the children's level in `width`.
    """

    def __init__(self, leaves: DataFrame, fanout: int):
        self.fanout = fanout
        self.is_top = col("width") <= fanout
        ordered = _sort_leaves(leaves.toDF("tree", "order", "node", "row"))
        payloads = [
            first(self._in_slot(slot, "row"), ignorenulls=True)
            for slot in range(fanout)
        ]
        level = self._pivot(
            _with_leaf_positions(ordered.rows), array(*payloads).alias("rows")
        )
        ordered.discard()
        self.levels = [level.rows]
        while level.measured["unfinished"]:
            width = self._run_of(col("width") - 1) + 1
            parents = level.rows.filter(~self.is_top).select(
                "tree", "node", "run", width
            )
            level = self._pivot(parents.toDF("tree", "node", "place", "width"))
            self.levels.append(level.rows)

    def tops(self) -> DataFrame:
        """Return the root `node` of each `tree`."""
        roots = [
            level_df.filter(self.is_top).select("tree", "node")
            for level_df in self.levels
        ]
        return reduce(DataFrame.union, roots)

    def descend(self, annotate_roots: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Return each payload as `row`, with its `proof` extended from the root down to its leaf.

        Columns added by `annotate_roots` propagate to all leaves of the tree. Proofs are only
        shuffled at the grandparent level and above, i.e. once per `fanout` squared leaves.
        """
        upper_level = None
        for level_df in reversed(self.levels):
            annotated = annotate_roots(level_df.filter(self.is_top))
            if upper_level is not None:
                renames = {"run": "parent", "slots": "peers"}
                parents = upper_level.drop("node", "width").withColumnsRenamed(renames)
                non_roots = (
                    level_df.filter(~self.is_top)
                    .withColumn("parent", self._run_of(col("run")))
                    .join(parents, ["tree", "parent"])
                    .withColumn(
                        "proof", self._extended("peers", col("run") % self.fanout)
                    )
                )
                annotated = annotated.union(non_roots.select(annotated.columns))
            upper_level = annotated
        leaves = upper_level.select("*", posexplode("rows").alias("slot", "row")).drop(
            "rows"
        )
        proof = when(col("width") > 1, self._extended("slots", col("slot")))
        return leaves.filter(isnotnull("row")).withColumn(
            "proof", coalesce(proof, "proof")
        )

    def _pivot(self, nodes: DataFrame, *extra_aggs: Column) -> ScratchTable:
        slots = [
            F.max(self._in_slot(n, "node")).alias(f"s{n}") for n in range(self.fanout)
        ]
        groups = nodes.groupBy(
            "tree", self._run_of(col("place")).alias("run"), "width"
        ).agg(struct(*slots).alias("slots"), *extra_aggs)
        children = self._columns("slots")
        node = when(col("width") > 1, _digest(*children)).otherwise(children[0])
        return write_scratch(
            groups.withColumn("node", node), unfinished=count_if(~self.is_top)
        )

    def _extended(self, slots_column: str, node_slot: Column) -> Column:
        """Prepend a proof step containing the siblings on either side of `node_slot`."""
        children = list(enumerate(self._columns(slots_column)))
        before = concat_ws(
            "", *(when(node_slot > slot, child) for slot, child in children)
        )
        after = concat_ws(
            "", *(when(node_slot < slot, child) for slot, child in children)
        )
        return concat(
            array(struct(before.alias("before"), after.alias("after"))), "proof"
        )

    def _columns(self, slots_column: str) -> list[Column]:
        return [col(slots_column)[f"s{slot}"] for slot in range(self.fanout)]

    def _in_slot(self, slot: int, column: str) -> Column:
        return when(col("place") % self.fanout == slot, col(column))

    def _run_of(self, position: Column) -> Column:
        return call_function("div", position, lit(self.fanout))


def _sort_leaves(leaves: DataFrame) -> ScratchTable:
    """Range-partition leaves, then sort and number each partition. Duplicates may span several."""
    # Range partitioning needs a sampling pass, so materialize first to avoid hashing texts twice.
    hashed = write_scratch(leaves.withColumn("serial", monotonically_increasing_id()))
    sort_keys = ["tree", "order", "node", "serial"]
    sorted_df = hashed.rows.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    id_columns = {
        "range": spark_partition_id(),
        "serial": monotonically_increasing_id(),
    }
    ordered = write_scratch(sorted_df.withColumns(id_columns).drop("order"))
    hashed.discard()
    return ordered


def _with_leaf_positions(sorted_df: DataFrame) -> DataFrame:
    """Add each leaf's zero-based position (`place`) and its tree's leaf count (`width`).

    Each window only processes one row per range partition.
    """
    window = Window.partitionBy("tree")
    offset = F.sum("size").over(window.orderBy("range")) - col("size")
    partition_offsets = (
        sorted_df.groupBy("tree", "range")
        .agg(count("*").alias("size"), F.min("serial").alias("first"))
        .withColumns(
            {"shift": offset - col("first"), "width": F.sum("size").over(window)}
        )
    )
    joined_df = sorted_df.join(partition_offsets, ["tree", "range"])
    return joined_df.withColumn("place", col("serial") + col("shift"))


def _digest(*texts: Column) -> Column:
    return sha2(concat_ws("", *texts), 256)
