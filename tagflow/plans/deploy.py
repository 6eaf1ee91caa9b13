"""Set up a warehouse and register its tables in the Spark catalog for SQL users.

Each table is exposed only as a persistent view that applies its row policies, so any session sharing
the catalog gets filtered results automatically.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, create_map, lit, posexplode

from tagflow.operators.policy import RowPolicy, apply_row_policy, policy_effects
from tagflow.operators.quality import CLEAN_TABLE, LOG_TABLE
from tagflow.plans.refresh import refresh_derived
from tagflow.plans.warehouse import ANALYTICS, CLEAN, PAIRS, RAW, Warehouse
from tagflow.sources import catalog
from tagflow.sources.folders import Folder
from tagflow.sources.tables import empty_table

BASE_TABLES = ("artists_raw", "run_ledger", "artist_embeddings")
DERIVED_TABLES = (CLEAN, PAIRS)


class InvalidPolicy(ValueError):
    """Raised when a policy rule is not a valid predicate on its table in every session."""


class Deployment:
    """Exposes a warehouse's tables in the `raw` and `analytics` namespaces, optionally prefixed."""

    def __init__(self, warehouse: Warehouse, prefix: str = ""):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.access = warehouse.access
        self.prefix = prefix

    def deploy(self, data_dir: str | None = None) -> None:
        """Create missing objects, loading base tables from `data_dir`, and rebuild derived tables.

        Existing base tables, roles and policies are preserved, so this is safe to rerun.
        """
        if data_dir:
            self.warehouse.load(data_dir, *BASE_TABLES)
        self.warehouse.log.create()
        self.register(BASE_TABLES)
        refresh_derived(self.warehouse, self.warehouse.log.read())
        self.register(DERIVED_TABLES)

    def register(self, names: Sequence[str] = (*BASE_TABLES, *DERIVED_TABLES)) -> None:
        """Register stored tables in this session's catalog without reading or writing any rows."""
        self.access.store_policies(self.access.policies())
        self.warehouse.record_deployment(self.prefix)
        for layer in (RAW, ANALYTICS):
            path = catalog.quoted(
                Folder(self.spark, f"{self.warehouse.location}/{layer}").uri
            )
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{self.prefix}{layer}` LOCATION {path}"
            )
        for name in names:
            _, table = self.warehouse.published[name]
            table.check_schema()
            query = self.warehouse.view_sql(name)
            metrics = self._metric_properties(name)
            catalog.create_or_replace_view(
                self.spark, self.full_name(name), query, table.schema, metrics
            )

    def attach_policy(self, table: str, name: str, policy: RowPolicy) -> None:
        """Add a policy to a table, replacing any existing policy with the same name.

        Raises InvalidPolicy without making changes if the rule is not valid for the table.
        """
        self._check(table, policy)
        self.access.store_policies({**self.access.policies(), (table, name): policy})
        self.warehouse.renew_views(table)

    def detach_policy(self, table: str, name: str) -> None:
        """Remove a policy from a table. Redeploying does not restore it, even if it is a default."""
        policies = self.access.policies()
        if policies.pop((table, name), None) is None:
            raise KeyError(f"{table} has no policy {name}")
        self.access.store_policies(policies)
        self.warehouse.renew_views(table)

    def preview(
        self,
        proposed: Mapping[tuple[str, str], RowPolicy] | None = None,
        roles: Sequence[str | None] | None = None,
    ) -> DataFrame:
        """Return `policy_effects` for every table as if the `proposed` policies were also attached.

        `proposed` is keyed by (table, policy name) and validated as in `attach_policy`. This is a
        dry run and needs no role grants. `roles` defaults to the roles in use plus None (no role).
        """
        for (table, _), policy in (proposed or {}).items():
            self._check(table, policy)
        policies = {**self.access.policies(), **(proposed or {})}
        roles = [None, *self.access.roles_in_use()] if roles is None else roles
        effects = []
        for table, (_, stored) in self.warehouse.published.items():
            table_policies = {
                name: policy
                for (target, name), policy in policies.items()
                if target == table
            }
            df = (
                stored.read()
                if table_policies
                else empty_table(self.spark, stored.schema)
            )
            counts = policy_effects(df, table_policies, roles)
            effects.append(counts.select(lit(table).alias("table_name"), "*"))
        return reduce(DataFrame.union, effects)

    def full_name(self, name: str) -> str:
        """Return a table's qualified SQL name."""
        return self.warehouse.sql_name(self.prefix, name)

    def describe(self) -> DataFrame:
        """Return one row per catalog column, with its table's unfiltered row count."""
        descriptions = []
        for name, (layer, stored) in self.warehouse.published.items():
            dtypes = self.spark.table(self.full_name(name)).dtypes
            type_map = create_map(*(lit(text) for column in dtypes for text in column))
            count_df = stored.read().agg(count("*").alias("row_count"))
            descriptions.append(
                count_df.select(
                    lit(layer).alias("layer"),
                    lit(name).alias("table_name"),
                    posexplode(type_map).alias("place", "column_name", "data_type"),
                    "row_count",
                )
            )
        column_no = (col("place") + 1).alias("column_no")
        return reduce(DataFrame.unionByName, descriptions).select(
            "layer", "table_name", "column_name", column_no, "data_type", "row_count"
        )

    def _check(self, table: str, policy: RowPolicy) -> None:
        """Validate the rule in a new session, which has no temporary functions or variables."""
        if table not in self.warehouse.published:
            raise InvalidPolicy(f"there is no deployed table {table}")
        session = self.spark.newSession()
        role_sql = "(SELECT CAST(NULL AS STRING))"
        source_sql = catalog.empty_table_sql(self.warehouse.published[table][1].schema)
        try:
            session.sql(source_sql).select(*policy.columns).filter(
                policy.condition(role_sql)
            )
            session.sql(apply_row_policy(source_sql, [policy], role_sql))
        except (AnalysisException, LookupError, ValueError) as error:
            raise InvalidPolicy(
                f"{policy.rule!r} does not fit {table}: {error}"
            ) from error

    def _metric_properties(self, name: str) -> dict[str, str]:
        """Return table properties that tell SQL users which metrics the jobs measure."""
        metric_table = {"artists_raw": LOG_TABLE, CLEAN: CLEAN_TABLE}.get(name)
        return {
            f"tagflow.metric.{binding.metric.name}": ",".join(binding.columns)
            for binding in self.warehouse.metrics
            if binding.table_name == metric_table
        }
