"""Row-level access control: reader roles and table policies, stored alongside the tables.

Readers are identified by Spark's `current_user()`. Deployed views look up the reader's role on every
query, so sessions need no setup and cannot choose their own role. This is only a row filter: it does
not protect against anyone who can read the data files or write to the access control directory.
"""

from dataclasses import asdict
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by

from tagflow.operators.policy import PAIR_VISIBILITY, RowPolicy, apply_row_policy
from tagflow.sources.catalog import file_table_sql
from tagflow.sources.folders import Folder
from tagflow.sources.journal import Journal

# Default policies, keyed by (table, policy name). Used until a policy is attached or detached.
STANDARD_POLICIES = {("tag_co_occurrence", "pair_visibility"): PAIR_VISIBILITY}

MAX_LISTED_ROLES = 1_000

_GRANT_SCHEMA = "reader STRING, role STRING, change_no BIGINT, changed_at TIMESTAMP, changed_by STRING"


class AccessControl:
    """Manages a warehouse's roles and policies. Every change is logged with its time and author."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._grants = Journal(Folder(spark, f"{path}/roles"))
        self._policies = Journal(Folder(spark, f"{path}/policies"))

    @cached_property
    def own_name(self) -> str:
        """The name of this session's current user."""
        return self.spark.sql("SELECT current_user()").first()[0]

    def grant(self, role: str, *readers: str) -> None:
        """Assign a role to readers, replacing any existing one. Takes effect on their next query."""
        if not role:
            raise ValueError("a role needs a name")
        self._record(role, readers)

    def revoke(self, *readers: str) -> None:
        """Revoke the roles of the given readers."""
        self._record(None, readers)

    def role_history(self) -> DataFrame:
        """Return all grants and revocations. Revocations have a null `role`."""
        return self.spark.sql(self._history_sql())

    def roles(self) -> DataFrame:
        """Return the current `role` of each `reader` that has one."""
        latest_role = max_by("role", "change_no").alias("role")
        return self.role_history().groupBy("reader").agg(latest_role).dropna()

    def roles_in_use(self) -> list[str]:
        """Return the currently assigned roles. Raises ValueError above `MAX_LISTED_ROLES` roles."""
        role_rows = self.roles().select("role").distinct().take(MAX_LISTED_ROLES + 1)
        if len(role_rows) > MAX_LISTED_ROLES:
            raise ValueError(
                f"more than {MAX_LISTED_ROLES} roles are in use; name some of them"
            )
        return sorted(row.role for row in role_rows)

    def policies(self) -> dict[tuple[str, str], RowPolicy]:
        """Return the active policies, keyed by (table, policy name)."""
        stored = self._policies.last()
        if stored is None:
            return dict(STANDARD_POLICIES)
        return {
            (entry["table"], entry["name"]): RowPolicy(
                entry["rule"], tuple(entry["columns"])
            )
            for entry in stored["policies"]
        }

    def store_policies(self, policies: dict[tuple[str, str], RowPolicy]) -> None:
        """Replace the active policies. `Deployment` validates them and refreshes its views."""
        if self._policies.last() is None or policies != self.policies():
            entries = [
                {"table": t, "name": n, **asdict(policy)}
                for (t, n), policy in policies.items()
            ]
            self._policies.append({"policies": entries, **self._signature()})

    def guarded_sql(self, table: str, source_sql: str) -> str:
        """Return a query that filters `source_sql` by the table's policies for the querying user."""
        attached = [
            policy for (name, _), policy in self.policies().items() if name == table
        ]
        # rand() is optimized away, but its seed stops a query from reusing another's cached result.
        grants = f"FROM ({self._history_sql()}) WHERE reader = current_user() AND rand() >= 0"
        return apply_row_policy(
            source_sql, attached, f"(SELECT max_by(role, change_no) {grants})"
        )

    def _record(self, role: str | None, readers: tuple[str, ...]) -> None:
        if not readers or not all(readers):
            raise ValueError("name the readers")
        change = {"role": role, **self._signature()}
        self._grants.append(*({"reader": reader, **change} for reader in readers))

    def _signature(self) -> dict[str, str]:
        return {
            "changed_at": datetime.now(UTC).isoformat(),
            "changed_by": self.own_name,
        }

    def _history_sql(self) -> str:
        self._grants.folder.create()
        lines = file_table_sql("text", self._grants.folder.uri)
        return f"SELECT line.* FROM (SELECT from_json(value, '{_GRANT_SCHEMA}') AS line FROM {lines})"
