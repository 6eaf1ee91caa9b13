"""The command line: one sub-command per job."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tagflow import queries
from tagflow.operators.policy import RowPolicy
from tagflow.operators.vectors.evaluation import compare_encoders
from tagflow.plans.deploy import Deployment
from tagflow.plans.embeddings import (
    adopt_encoder,
    bootstrap_embeddings,
    merge_embeddings,
)
from tagflow.plans.ingest import append_observations
from tagflow.plans.migration import migrate_embeddings
from tagflow.plans.nightly import has_failed, nightly_run
from tagflow.plans.refresh import refresh_derived, refresh_merged
from tagflow.plans.retraction import quarantined_rows, restore_runs, retract_runs
from tagflow.plans.verification import repair_derived, verify_derived
from tagflow.plans.warehouse import Warehouse
from tagflow.schemas import API_RESPONSES, ARTISTS_RAW, STAGED_ARTISTS
from tagflow.session import build_session
from tagflow.sources.responses import decode_artist_info
from tagflow.sources.tables import scan_table
from tagflow.streaming import activity, catalogue, landing
from tagflow.streaming.follower import LogFollower, list_orphaned_state_folders
from tagflow.streaming.sinks import DEFAULT_TRIGGER_INTERVAL
from tagflow.streaming.sources import stream_folder

Query = Callable[[SparkSession, str], DataFrame]

# Each streaming job, and the schema of the files it follows.
STREAMS = {
    "catalogue": (catalogue.stream_catalogue, ARTISTS_RAW),
    "derived": (catalogue.stream_derived_tables, ARTISTS_RAW),
    "clean": (catalogue.stream_artists_clean, ARTISTS_RAW),
    "pairs": (catalogue.stream_tag_co_occurrence, ARTISTS_RAW),
    "metrics": (catalogue.stream_metrics, ARTISTS_RAW),
    "embeddings": (catalogue.stream_embedding_merge, ARTISTS_RAW),
    "events": (activity.stream_change_events, ARTISTS_RAW),
    "activity": (activity.stream_daily_activity, ARTISTS_RAW),
    "documents": (landing.stream_artist_documents, API_RESPONSES),
    "staged": (landing.stream_append_observations, STAGED_ARTISTS),
}
# The streams whose input is not in a stored log yet.
LANDING_STREAMS = ("catalogue", "documents", "staged")


def discover_queries() -> dict[str, Query]:
    """Every public function of `tagflow.queries` that takes just a session and a data folder."""
    found = {}
    for info in pkgutil.iter_modules(queries.__path__):
        if info.name == "common":
            continue
        module = importlib.import_module(f"{queries.__name__}.{info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_own = function.__module__ == module.__name__ and not name.startswith("_")
            if is_own and "data_dir" in inspect.signature(function).parameters:
                found[name] = function
    return found


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one sub-command and return the exit code: 1 if a gate or check failed, else 0."""
    options = _build_parser().parse_args(arguments)
    return options.run(options) or 0


def _deploy(options: argparse.Namespace) -> None:
    """Create the tables that are absent, and rebuild the derived ones."""
    deployment = Deployment(_open_warehouse(options), options.prefix)
    deployment.deploy(options.data)
    deployment.describe().select("layer", "table_name", "row_count").distinct().show(
        truncate=False
    )


def _grant(options: argparse.Namespace) -> None:
    """Give readers a role, in place of the one they have."""
    _open_warehouse(options).access.grant(options.role, *options.readers)


def _revoke(options: argparse.Namespace) -> None:
    """Leave readers without a role."""
    _open_warehouse(options).access.revoke(*options.readers)


def _attach(options: argparse.Namespace) -> None:
    """Put a row policy on a deployed table."""
    policy = RowPolicy(options.rule, tuple(options.columns))
    deployment = Deployment(_open_warehouse(options))
    if options.dry_run:
        _print_policy_effects(
            deployment.preview({(options.table, options.policy): policy})
        )
    else:
        deployment.attach_policy(options.table, options.policy, policy)


def _detach(options: argparse.Namespace) -> None:
    """Take a row policy off a deployed table."""
    Deployment(_open_warehouse(options)).detach_policy(options.table, options.policy)


def _access(options: argparse.Namespace) -> None:
    """List the readers' roles and the tables' policies."""
    access = _open_warehouse(options).access
    for reader, role in access.roles().orderBy("reader").toLocalIterator():
        print(f"{reader}: {role}")
    for (table, name), policy in access.policies().items():
        print(f"{table}, {name}: {policy.condition('role')}")


def _hidden(options: argparse.Namespace) -> None:
    """Count the rows that each policy hides from each role."""
    _print_policy_effects(
        Deployment(_open_warehouse(options)).preview(roles=options.roles)
    )


def _print_policy_effects(effects: DataFrame) -> None:
    for row in effects.orderBy("table_name", "policy", "reader_role").toLocalIterator():
        print(
            f"{row.table_name}, {row.policy}, {row.reader_role or 'no role'}: "
            f"hides {row.hidden_rows} of {row.row_count} rows, {row.hidden_alone} of them alone"
        )


def _nightly(options: argparse.Namespace) -> int:
    """Ingest landed crawls, rebuild the derived tables and apply the gates."""
    report = nightly_run(build_session(), options.data, options.location, options.clock)
    for step_no, step, status, value in report:
        print(f"{step_no} {step:<14}{status:<8}{'' if value is None else value}")
    return int(has_failed(report))


def _append(options: argparse.Namespace) -> None:
    """Validate the staged rows and append the good ones to the log."""
    warehouse = _open_warehouse(options)
    staged = scan_table(warehouse.spark, options.data, "staged_artists")
    outcome = append_observations(warehouse.log, staged, options.batch)
    print(f"appended {outcome.written} rows, discarded {outcome.discarded}")


def _refresh(options: argparse.Namespace) -> None:
    """Bring the clean and pair tables up to date with the stored log."""
    warehouse = _open_warehouse(options)
    if options.full:
        refresh_derived(warehouse, warehouse.log.read())
    else:
        LogFollower(warehouse).catch_up()


def _verify(options: argparse.Namespace) -> int:
    """Hold the clean and pair tables against the stored log, changing nothing."""
    warehouse = _open_warehouse(options)
    faults = verify_derived(warehouse, warehouse.log.read())
    counts = sorted(faults.groupBy("table_name", "fault").count().collect())
    for name, fault, count in counts:
        print(f"{name}: {count} {fault}")
    return int(bool(counts))


def _mend(options: argparse.Namespace) -> None:
    """Write again just the artists and pairs that differ from the stored log."""
    warehouse = _open_warehouse(options)
    for name, count in repair_derived(warehouse, warehouse.log.read()).items():
        print(f"{name}: {count} mended")


def _retract(options: argparse.Namespace) -> None:
    """Move the rows of some runs to quarantine, and repair the tables built on them."""
    retract_runs(_open_warehouse(options), options.runs).show(truncate=False)


def _quarantine(options: argparse.Namespace) -> None:
    """List the runs that have been retracted and not restored."""
    waiting = quarantined_rows(_open_warehouse(options)).groupBy("run_id").count()
    for run_id, count in waiting.orderBy("run_id").toLocalIterator():
        print(f"{run_id}: {count} rows")


def _restore(options: argparse.Namespace) -> None:
    """Put retracted runs back into the log, and repair the tables built on it."""
    restore_runs(_open_warehouse(options), options.runs).show(truncate=False)


def _merge(options: argparse.Namespace) -> None:
    """Store one record per real artist, joining clean rows that are confirmed aliases."""
    warehouse = _open_warehouse(options)
    documents = decode_artist_info(
        scan_table(warehouse.spark, options.data, "api_responses")
    )
    print(
        f"stored {refresh_merged(warehouse, warehouse.log.read(), documents)} artists"
    )


def _evaluate(options: argparse.Namespace) -> None:
    """Compare the stored vectors with those of another encoder, changing nothing."""
    warehouse = _open_warehouse(options)
    clean = warehouse.clean.read()
    stored = warehouse.embeddings.read()
    compare_encoders(clean, stored, options.encoder).orderBy(
        "popularity_tier", "encoder"
    ).show()


def _migrate(options: argparse.Namespace) -> None:
    """Embed every row of the vector table again with another encoder."""
    warehouse = _open_warehouse(options)
    clean = warehouse.clean.read()
    log = warehouse.log.read()
    origins = migrate_embeddings(warehouse, clean, log, options.clock, options.encoder)
    origins.groupBy("origin").count().show()


def _adopt(options: argparse.Namespace) -> None:
    """Prove that an encoder has made a loaded vector table, and refuse all others from then on."""
    warehouse = _open_warehouse(options)
    counts = adopt_encoder(warehouse.embeddings, warehouse.log.read(), options.encoder)
    for verdict, count in sorted(counts.items()):
        print(f"{verdict}: {count}")


def _embed(options: argparse.Namespace) -> None:
    """Embed the new and changed biographies of the stored clean table."""
    warehouse = _open_warehouse(options)
    write = bootstrap_embeddings if options.missing_only else merge_embeddings
    count = write(
        warehouse.embeddings, warehouse.clean.read(), options.clock, options.encoder
    )
    print(f"embedded {count} biographies")


def _stream(options: argparse.Namespace) -> None:
    """Keep a table current from the stored log, or from the files that arrive in a folder."""
    warehouse = _open_warehouse(options)
    start, schema = STREAMS[options.job]
    if options.source:
        rows = stream_folder(
            warehouse.spark, options.source, schema, options.files_per_batch
        )
    elif options.job in LANDING_STREAMS:
        raise SystemExit(f"the {options.job} stream needs a --source")
    else:
        rows = warehouse.log.stream(options.files_per_batch)
    own = {"encoder": options.encoder} if options.job == "embeddings" else {}
    start(
        rows, warehouse, lag=None if options.once else options.lag, **own
    ).awaitTermination()


def _superseded(options: argparse.Namespace) -> None:
    """List the folders that earlier runs left behind and nobody needs any more."""
    warehouse = _open_warehouse(options)
    tables = (warehouse.log, warehouse.clean, warehouse.pairs, warehouse.embeddings)
    for paths in (
        *(table.superseded_paths() for table in tables),
        list_orphaned_state_folders(warehouse),
    ):
        for path in paths:
            print(path)


def _query(options: argparse.Namespace) -> None:
    """Run a named query, and show its first rows or store all of them."""
    result = discover_queries()[options.name](build_session(), options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def _list(options: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in sorted(discover_queries().items()):
        print(f"{name:<28}{inspect.getdoc(query).splitlines()[0]}")


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), options.location)


def _clock(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tagflow", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    shared = {
        "--data": {"required": True, "help": "folder of the input tables"},
        "--location": {"required": True, "help": "folder of the stored tables"},
        "--clock": {
            "type": _clock,
            "default": datetime.now(UTC),
            "help": "ISO time; default now",
        },
        "readers": {
            "nargs": "+",
            "metavar": "reader",
            "help": "as current_user() names it",
        },
        "table": {"help": "a deployed table, without its namespace"},
        "policy": {"help": "the policy's name"},
        "--encoder": {
            "type": pkgutil.resolve_name,
            "default": "tagflow.operators.vectors.embedding:hashed_words",
            "help": "module:function that turns texts into vectors",
        },
    }

    def command(run: Callable, *options: str) -> argparse.ArgumentParser:
        added = commands.add_parser(run.__name__.strip("_"), help=run.__doc__)
        added.set_defaults(run=run)
        for option in options:
            added.add_argument(option, **shared[option])
        return added

    deploy = command(_deploy, "--location")
    deploy.add_argument(
        "--data", help="folder of tables to load into base tables that are empty"
    )
    deploy.add_argument(
        "--prefix", default="", help="put before the two namespaces' names"
    )
    command(_grant, "--location", "readers").add_argument("--role", required=True)
    command(_revoke, "--location", "readers")
    attach = command(_attach, "--location", "table", "policy")
    attach.add_argument(
        "--rule", required=True, help="SQL over {role} and columns {0}, {1}, ..."
    )
    attach.add_argument("--columns", nargs="*", default=[])
    attach.add_argument(
        "--dry-run", action="store_true", help="only count what it would hide"
    )
    command(_detach, "--location", "table", "policy")
    command(_access, "--location")
    command(_hidden, "--location").add_argument(
        "--roles", nargs="+", help="default those in use"
    )
    command(_nightly, "--data", "--location", "--clock")
    command(_append, "--data", "--location").add_argument(
        "--batch", help="a name under which the rows are appended at most once"
    )
    command(_refresh, "--location").add_argument(
        "--full", action="store_true", help="rebuild from the whole log"
    )
    command(_verify, "--location")
    command(_mend, "--location")
    chosen = command(_retract, "--location").add_mutually_exclusive_group(required=True)
    chosen.add_argument(
        "--runs", nargs="+", metavar="RUN_ID", help="the runs to retract"
    )
    chosen.add_argument(
        "--crashed", action="store_true", help="all runs that the ledger lacks"
    )
    command(_quarantine, "--location")
    chosen = command(_restore, "--location").add_mutually_exclusive_group(required=True)
    chosen.add_argument(
        "--runs", nargs="+", metavar="RUN_ID", help="the runs to restore"
    )
    chosen.add_argument("--all", action="store_true", help="all runs in quarantine")
    command(_merge, "--data", "--location")
    command(_embed, "--location", "--clock", "--encoder").add_argument(
        "--missing-only", action="store_true", help="leave stored names alone"
    )
    command(_adopt, "--location", "--encoder")
    command(_evaluate, "--location", "--encoder")
    command(_migrate, "--location", "--clock").add_argument(
        "--encoder", **shared["--encoder"], required=True
    )
    stream = command(_stream, "--location", "--encoder")
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--source", help="folder in which Parquet files arrive; default the log"
    )
    stream.add_argument(
        "--lag", default=DEFAULT_TRIGGER_INTERVAL, help="time between batches"
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--once", action="store_true", help="work off what is there, then stop"
    )
    query = command(_query, "--data")
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument("--output", help="a new folder for the result")
    command(_superseded, "--location")
    command(_list)
    return parser
