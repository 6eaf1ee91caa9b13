"""The stored tables of one deployment, and the rules attached to them."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import SparkSession

from tagflow import schemas
from tagflow.operators.cooccurrence import PAIR_KEY_COLUMNS
from tagflow.operators.gates import STANDARD_ROW_RULES, RowCountRule
from tagflow.operators.quality import STANDARD_METRICS, AttachedMetric
from tagflow.plans.access import AccessControl
from tagflow.session import run_concurrently
from tagflow.sources.catalog import redefine_view
from tagflow.sources.folders import Folder
from tagflow.sources.run_log import RunLog
from tagflow.sources.stored import AppendLog, KeyedTable, StoredTable
from tagflow.sources.tables import scan_table

RAW = "raw"
ANALYTICS = "analytics"
INITIAL_LOAD = "initial"

# Derived table names and the listener count column of each.
CLEAN = "artists_clean"
PAIRS = "tag_co_occurrence"
LISTENER_COLUMNS = {CLEAN: "listeners", PAIRS: "total_listeners"}

_PREFIX_MARKER = "prefix="
# Records which run was restored to the log from which retraction batch.
_RESTORATIONS_SCHEMA = schemas.columns(retraction=schemas.STRING, run_id=schemas.STRING)


class Warehouse:
    """All tables under one storage location.

    The `raw` layer holds ingested data, `analytics` the derived tables, `quarantine` the rows
    removed from either, `access` the roles and policies of SQL readers, and `state` the data that
    jobs need to resume. Jobs bypass access policies and can read every row. Nothing is read or
    written until a job requests it.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        metrics: Sequence[AttachedMetric] = STANDARD_METRICS,
        row_rules: Mapping[str, RowCountRule] = STANDARD_ROW_RULES,
    ):
        self.spark = spark
        self.location = location
        self.metrics = metrics
        self.row_rules = row_rules
        self.access = AccessControl(spark, f"{location}/access")

        raw_dir = f"{location}/{RAW}"
        analytics_dir = f"{location}/{ANALYTICS}"
        self.log = RunLog(spark, f"{raw_dir}/artists_raw")
        self.ledger = AppendLog(spark, f"{raw_dir}/run_ledger", schemas.RUN_LEDGER)
        self.measurements = AppendLog(
            spark, f"{analytics_dir}/metric_results", schemas.METRIC_RESULTS
        )
        self.clean = KeyedTable(
            spark,
            f"{analytics_dir}/{CLEAN}",
            schemas.ARTISTS_CLEAN,
            ["upper(artist_name)"],
        )
        self.pairs = KeyedTable(
            spark,
            f"{analytics_dir}/{PAIRS}",
            schemas.TAG_CO_OCCURRENCE,
            PAIR_KEY_COLUMNS,
        )
        self.embeddings = KeyedTable(
            spark,
            f"{analytics_dir}/artist_embeddings",
            schemas.ARTIST_EMBEDDINGS,
            ["artist_name"],
        )
        self.merged = KeyedTable(
            spark,
            f"{analytics_dir}/merged_catalogue",
            schemas.MERGED_CATALOGUE,
            ["artist_name"],
        )
        quarantine_dir = f"{location}/quarantine"
        vector_schema = schemas.ARTIST_EMBEDDINGS
        self.retracted_rows = AppendLog(
            spark, f"{quarantine_dir}/retracted_rows", schemas.ARTISTS_RAW
        )
        self.retracted_vectors = AppendLog(
            spark, f"{quarantine_dir}/retracted_vectors", vector_schema
        )
        self.restorations = AppendLog(
            spark, f"{quarantine_dir}/restorations", _RESTORATIONS_SCHEMA
        )
        self.lost_vectors = AppendLog(
            spark, f"{quarantine_dir}/lost_vectors", vector_schema
        )
        self.published: dict[str, tuple[str, StoredTable]] = {
            "artists_raw": (RAW, self.log),
            "run_ledger": (RAW, self.ledger),
            "artist_embeddings": (ANALYTICS, self.embeddings),
            CLEAN: (ANALYTICS, self.clean),
            PAIRS: (ANALYTICS, self.pairs),
        }
        self.derived = {CLEAN: self.clean, PAIRS: self.pairs}
        self._deployments = Folder(spark, self.state_path("deployments"))
        for name, (_, table) in self.published.items():
            table.after_write = partial(self.renew_views, name)

    def sql_name(self, prefix: str, name: str) -> str:
        """Return the qualified name of a published table in the deployment with this prefix."""
        return f"`{prefix}{self.published[name][0]}`.{name}"

    def view_sql(self, name: str) -> str:
        """Return the view SQL for a published table's current rows, with its policies applied."""
        return self.access.guarded_sql(name, self.published[name][1].rows_sql())

    def record_deployment(self, prefix: str) -> None:
        """Register a deployment so that every write to a published table refreshes its view."""
        (self._deployments / f"{_PREFIX_MARKER}{prefix}").create()

    def renew_views(self, name: str) -> None:
        """Refresh a table's view in every deployment after its rows or policies change."""
        prefixes = (
            marker.removeprefix(_PREFIX_MARKER) for marker in self._deployments.names()
        )
        view_names = (self.sql_name(prefix, name) for prefix in prefixes)
        views = list(filter(self.spark.catalog.tableExists, view_names))
        definition = None
        # Repeat until the definition is stable, to avoid undoing a concurrently attached policy.
        while views and definition != (definition := self.view_sql(name)):
            for view in views:
                redefine_view(self.spark, view, definition)

    def state_path(self, name: str) -> str:
        """Return the path for a job's state table or checkpoint."""
        return f"{self.location}/state/{name}"

    def load(self, data_dir: str, *table_names: str) -> None:
        """Run the initial load of the given input tables into the warehouse.

        Non-empty tables are skipped, and a missing input loads no rows. The encoder of loaded
        vectors is treated as unknown.
        """
        run_concurrently(
            self.spark, *(partial(self._load, data_dir, name) for name in table_names)
        )

    def _load(self, data_dir: str, name: str) -> None:
        table, write = {
            "artists_raw": (self.log, self.log.append),
            "run_ledger": (self.ledger, self.ledger.append),
            "metric_results": (self.measurements, self.measurements.append),
            "artist_embeddings": (
                self.embeddings,
                partial(self.embeddings.replace, properties={}),
            ),
        }[name]
        if table.read().isEmpty():
            write(scan_table(self.spark, data_dir, name, missing_ok=True), INITIAL_LOAD)
