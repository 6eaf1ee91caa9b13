"""Tests for roles and row policies in unconfigured Spark sessions. All users are fictional."""

from contextlib import contextmanager
from uuid import uuid4

import pytest

from tagflow.operators.policy import (
    PAIR_VISIBILITY,
    RowPolicy,
    policy_with_privileged_bypass,
)
from tagflow.operators.quality import latest_measurements
from tagflow.plans.deploy import Deployment, InvalidPolicy
from tagflow.plans.refresh import refresh_derived
from tagflow.plans.warehouse import CLEAN, PAIRS, Warehouse
from tagflow.queries.serving import HIDE_NICHE
from tagflow.streaming.follower import LogFollower
from tests.rows import sighting, table, collect_sorted_tuples

# One tag pair shared by ten niche artists, and another shared by nine popular artists.
LOG = [sighting(f"a{n}", tags=["a", "b"]) for n in range(10)]
LOG += [
    sighting(f"b{n}", 0, ["c", "d"], listeners=50_000 + n, source="refresh")
    for n in range(9)
]


@pytest.fixture
def deployed(spark, warehouse):
    warehouse.log.append(table(spark, LOG))
    deployment = Deployment(warehouse, prefix=f"t{uuid4().hex}_")
    deployment.deploy()
    return deployment


@contextmanager
def logged_in_as(spark, reader):
    """Make `current_user()` return `reader`, as a SQL server does for each connection."""
    current_user = (
        spark._jvm.org.apache.spark.sql.catalyst.CurrentUserContext.CURRENT_USER()
    )
    current_user.set(reader)
    try:
        yield
    finally:
        current_user.remove()


def seen(deployment, table_name, reader="ann", session=None):
    with logged_in_as(deployment.spark, reader):
        session = session or deployment.spark.newSession()
        return session.sql(
            f"SELECT count(*) FROM {deployment.full_name(table_name)}"
        ).first()[0]


def test_open_session_resolves_role_on_every_read(spark, deployed):
    session, counts = spark.newSession(), []
    assert seen(deployed, PAIRS, session=session) == 1
    other_access = Warehouse(spark.newSession(), deployed.warehouse.location).access
    for role in ("ACCOUNTADMIN", "accountadmin", "x' OR true --", "DSS_ROLE"):
        other_access.grant(role, "ann")
        counts.append(seen(deployed, PAIRS, session=session))
    other_access.revoke("ann")
    assert [*counts, seen(deployed, PAIRS, session=session)] == [2, 1, 1, 2, 1]


def test_rows_cached_by_privileged_reader_do_not_leak(spark, deployed):
    deployed.access.grant("ACCOUNTADMIN", "bo")
    with logged_in_as(spark, "bo"):
        cached_df = spark.table(deployed.full_name(PAIRS)).cache()
        assert cached_df.count() == 2
    assert seen(deployed, PAIRS) == 1
    cached_df.unpersist()


def test_writer_preserves_concurrently_attached_policy(spark, deployed):
    writer = Warehouse(spark, deployed.warehouse.location)
    pending_policies = ["hide_niche"]

    def view_sql_with_concurrent_attach(table_name):
        query = deployed.warehouse.view_sql(table_name)
        if pending_policies:
            deployed.attach_policy(CLEAN, pending_policies.pop(), HIDE_NICHE)
        return query

    writer.view_sql = view_sql_with_concurrent_attach
    writer.clean.replace(writer.clean.read())
    assert seen(deployed, CLEAN) == 9


def test_reader_filter_is_pushed_down_to_file_scan(spark, deployed):
    filtered_df = spark.table(deployed.full_name(PAIRS)).filter("tag_a = 'a'")
    assert (
        "EqualTo(tag_a,a)"
        in filtered_df._jdf.queryExecution().executedPlan().toString()
    )


def test_each_reader_has_one_role_and_changes_are_audited(deployed):
    deployed.access.grant("DSS_ROLE", "ann", "bo", "cy")
    deployed.access.grant("ANALYST", "bo")
    deployed.access.revoke("cy")
    assert [seen(deployed, PAIRS, reader) for reader in ("ann", "Ann", "bo", "cy")] == [
        2,
        1,
        1,
        1,
    ]
    assert collect_sorted_tuples(deployed.access.roles()) == [
        ("ann", "DSS_ROLE"),
        ("bo", "ANALYST"),
    ]
    history_df = deployed.access.role_history().filter(
        "reader = 'cy' AND changed_at IS NOT NULL"
    )
    changed_by = deployed.access.own_name
    assert collect_sorted_tuples(history_df, "change_no", "role", "changed_by") == [
        (1, "DSS_ROLE", changed_by),
        (3, None, changed_by),
    ]


def test_policies_combine_and_can_be_attached_to_any_table(deployed):
    own_rows_policy = RowPolicy(
        "{role} = {0} AND {1} > 50004 -- a remark", ("source", "listeners")
    )
    for table_name in (CLEAN, "artists_raw"):
        deployed.attach_policy(table_name, "own_rows", own_rows_policy)
    assert seen(deployed, CLEAN) == seen(deployed, "artists_raw") == 0
    deployed.access.grant("refresh", "ann")
    deployed.attach_policy(
        CLEAN, "even", policy_with_privileged_bypass("{0} % 2 = 0", "listeners")
    )
    assert (seen(deployed, CLEAN), seen(deployed, "artists_raw")) == (2, 4)
    deployed.detach_policy(CLEAN, "own_rows")
    assert seen(deployed, CLEAN) == 15


def test_jobs_process_hidden_rows_and_preserve_policies(spark, deployed):
    deployed.attach_policy(CLEAN, "hide_niche", HIDE_NICHE)
    warehouse = Warehouse(spark, deployed.warehouse.location)
    warehouse.log.append(table(spark, [sighting("tenth", tags=["c", "d"])]))
    for update in (
        LogFollower(warehouse).catch_up,
        lambda: refresh_derived(warehouse, warehouse.log.read()),
        Deployment(warehouse, deployed.prefix).deploy,
    ):
        update()
        assert (seen(deployed, CLEAN), seen(deployed, PAIRS)) == (9, 2)
    metrics_df = latest_measurements(warehouse.measurements.read())
    assert (
        dict(collect_sorted_tuples(metrics_df, "metric_name", "value"))[
            "DMF_NICHE_RATE"
        ]
        == 55
    )
    assert (
        dict(collect_sorted_tuples(deployed.describe(), "table_name", "row_count"))[
            CLEAN
        ]
        == 20
    )


def test_second_deployment_uses_stored_roles_and_policies(spark, deployed):
    deployed.access.grant("ACCOUNTADMIN", "bo")
    deployed.attach_policy(CLEAN, "hide_niche", HIDE_NICHE)
    deployed.detach_policy(PAIRS, "pair_visibility")
    second = Deployment(
        Warehouse(spark, deployed.warehouse.location), f"b{deployed.prefix}"
    )
    second.register()
    assert [seen(second, CLEAN), seen(second, CLEAN, "bo"), seen(second, PAIRS)] == [
        9,
        19,
        2,
    ]
    deployed.attach_policy(PAIRS, "pair_visibility", PAIR_VISIBILITY)
    assert seen(second, PAIRS) == 1


def test_invalid_policy_is_rejected_without_side_effects(spark, deployed):
    spark.sql("DECLARE OR REPLACE VARIABLE threshold INT DEFAULT 1")
    for table_name, predicate, columns in [
        ("nowhere", "true", ()),
        (PAIRS, "{0} > 1", ("listeners",)),
        (PAIRS, "{0} + 1", ("artist_count",)),
        (PAIRS, "{1} > 1", ("artist_count",)),
        (PAIRS, "{0} > threshold", ("artist_count",)),
        (PAIRS, "false) OR (true", ()),
    ]:
        with pytest.raises(InvalidPolicy):
            deployed.attach_policy(
                table_name, "pair_visibility", RowPolicy(predicate, columns)
            )
    with pytest.raises(KeyError):
        deployed.detach_policy(CLEAN, "pair_visibility")
    assert list(deployed.access.policies().values()) == [PAIR_VISIBILITY]
    assert seen(deployed, PAIRS) == 1


def test_preview_predicts_visible_rows_without_side_effects(deployed):
    reader_by_role = {"refresh": "ann", "x' OR true --": "bo", None: "cy"}
    for role in filter(None, reader_by_role):
        deployed.access.grant(role, reader_by_role[role])
    deployed.attach_policy(CLEAN, "hide_niche", HIDE_NICHE)
    own_rows_policy = RowPolicy(
        "{role} = {0} AND {1} > 50004 -- a remark", ("source", "listeners")
    )
    preview = collect_sorted_tuples(
        deployed.preview({(CLEAN, "own_rows"): own_rows_policy})
    )
    assert [row for row in preview if row[2] == "refresh"] == [
        (CLEAN, "hide_niche", "refresh", 19, 4, 10, 0),
        (CLEAN, "own_rows", "refresh", 19, 4, 15, 5),
        (PAIRS, "pair_visibility", "refresh", 2, 1, 1, 1),
    ]
    assert len(preview) == 9 and seen(deployed, CLEAN) == 9
    deployed.attach_policy(CLEAN, "own_rows", own_rows_policy)
    for table_name, role, visible_count in {
        (row[0], row[2], row[4]) for row in preview
    }:
        assert seen(deployed, table_name, reader_by_role[role]) == visible_count


def test_preview_is_empty_without_policies_and_rejects_invalid_policy(warehouse):
    deployment = Deployment(warehouse)
    deployment.detach_policy(PAIRS, "pair_visibility")
    assert deployment.preview().isEmpty()
    with pytest.raises(InvalidPolicy):
        deployment.preview({(PAIRS, "large"): RowPolicy("{0} > 1", ("listeners",))})
