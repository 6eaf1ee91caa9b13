"""Row-level security policies that control which rows each role can read."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    explode,
    expr,
    lit,
    size,
    when,
)

# Privileged roles see every tag pair; other roles see only pairs with the minimum artist count.
PRIVILEGED_ROLES = ("ACCOUNTADMIN", "DSS_ROLE")
MIN_PUBLIC_ARTISTS = 10


@dataclass(frozen=True)
class RowPolicy:
    """A SQL predicate bound to table columns. A row is visible only if the predicate is true.

    In `rule`, `{0}`, `{1}`, ... are placeholders for the `columns`, and `{role}` is the reader's
    role, or null if the reader has none.
    """

    rule: str
    columns: tuple[str, ...]

    def condition(self, role_sql: str) -> str:
        """Render the rule as SQL using the given role expression."""
        return self.rule.format(*(f"`{name}`" for name in self.columns), role=role_sql)


def policy_with_privileged_bypass(rule: str, *columns: str) -> RowPolicy:
    """Build a policy that applies `rule` to all readers except those with a privileged role."""
    return RowPolicy(f"{{role}} IN {PRIVILEGED_ROLES} OR ({rule})", columns)


PAIR_VISIBILITY = policy_with_privileged_bypass(
    f"{{0}} >= {MIN_PUBLIC_ARTISTS}", "artist_count"
)


def apply_row_policy(query: str, policies: Iterable[RowPolicy], role_sql: str) -> str:
    """Wrap a SQL query so it returns only rows that pass every policy for the given role."""
    conditions = " AND ".join(
        f"({policy.condition(role_sql)}\n)" for policy in policies
    )
    # Without an explicit alias, Spark parses `WHERE (false)` as a table alias with a column list.
    return (
        f"SELECT * FROM ({query}) AS unguarded WHERE {conditions}"
        if conditions
        else query
    )


def policy_effects(
    df: DataFrame, policies: Mapping[str, RowPolicy], roles: Iterable[str | None]
) -> DataFrame:
    """Count visible and hidden rows per `policy` and `reader_role` in one scan of the rule columns.

    Of the table's `row_count`, `visible_rows` pass all policies. The policy rejects `hidden_rows`,
    of which `hidden_alone` would become visible if it were detached. A null role represents readers
    without a role. Each task shuffles one count per role and set of rejecting policies.
    """
    role_col = _explode_distinct(roles).alias("_role")
    rejections = (
        when(expr(f"({policy.condition('_role')}\n) IS NOT TRUE"), name)
        for name, policy in policies.items()
    )
    rejected_by = array_compact(array(*rejections).cast("array<string>")).alias(
        "rejecting"
    )
    counts = df.select("*", role_col).groupBy("_role", rejected_by).count()
    zero_counts = df.sparkSession.range(1).select(role_col, array(), lit(0))

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    is_hidden = array_contains("rejecting", col("policy"))
    by_policy = counts.union(zero_counts).withColumn(
        "policy", _explode_distinct(policies)
    )
    return by_policy.groupBy("policy", col("_role").alias("reader_role")).agg(
        F.sum("count").alias("row_count"),
        count_rows_where(size("rejecting") == 0).alias("visible_rows"),
        count_rows_where(is_hidden).alias("hidden_rows"),
        count_rows_where(is_hidden & (size("rejecting") == 1)).alias("hidden_alone"),
    )


def _explode_distinct(names: Iterable[str | None]) -> Column:
    return explode(lit(list(dict.fromkeys(names))).cast("array<string>"))
