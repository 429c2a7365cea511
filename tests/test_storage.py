"""Tests for idempotent writes and failure recovery in persisted tables."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.sql import functions as F

from certfleet.operators import housekeeping, retention
from certfleet.operators.current_status import CurrentStatus
from certfleet.operators.endpoint_ids import EndpointRegistry
from certfleet.operators.host_list import HostListStore
from certfleet.operators.retention import ArchivingLog
from certfleet.plans.hosts import clean_host_list
from certfleet.sources import schemas, workspace
from certfleet.sources.agent_lines import AgentLineStore, parse_lines
from certfleet.sources.tables import replace_table
from certfleet.sources.upsert_table import UpsertTable
from tests.support.rows import (
    DAY,
    NOW,
    TIMEOUT_ERROR,
    make_attempt,
    create_attempts_df,
    collect_row_counts,
    create_checks_df,
    create_df,
    make_attempt_history,
    create_hosts_df,
    collect_sorted_rows,
    write_fleet,
)

KEY_VALUE_SCHEMA = "key int, value int"


def make_session_without_checkpoint_dir(master: str) -> SimpleNamespace:
    context = mock.Mock(master=master, **{"getCheckpointDir.return_value": None})
    return SimpleNamespace(sparkContext=context, conf={})


def test_intermediate_tables_use_configured_checkpoint_dir(spark, tmp_path):
    session = SimpleNamespace(
        sparkContext=spark.sparkContext, conf={"spark.checkpoint.dir": f"{tmp_path}/"}
    )
    assert Path(workspace.new_scratch_path(session, "step")).parent == tmp_path
    files = workspace.materialize(spark.range(3), "step").inputFiles()
    assert all(
        workspace.get_checkpoint_root(spark).removeprefix("file:") in file
        for file in files
    )


def test_checkpoint_dir_is_optional_only_in_local_mode():
    local_session = make_session_without_checkpoint_dir("local[4]")
    workspace.get_checkpoint_root(local_session)
    local_session.sparkContext.setCheckpointDir.assert_called_once()

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_root(make_session_without_checkpoint_dir("yarn"))


def test_workspace_cleanup_removes_only_intermediate_tables_created_in_scope(spark):
    def files_exist(df) -> bool:
        return all(workspace.find_paths(spark, file) for file in df.inputFiles())

    existing_df = workspace.materialize(spark.range(3), "before")
    with workspace.tidy_workspace(spark):
        intermediate_df = workspace.materialize(existing_df, "inside")
        output_df = replace_table(
            intermediate_df, workspace.new_scratch_path(spark, "output")
        )

    assert [files_exist(df) for df in (existing_df, intermediate_df, output_df)] == [
        True,
        False,
        True,
    ]


def test_materialize_step_keeps_input_and_result_and_removes_intermediate_tables(spark):
    def run_step():
        return workspace.materialize(input_df.filter("id > 0"), "tidied-working")

    def list_table_labels() -> list[str]:
        paths = workspace.find_paths(
            spark, f"{workspace.get_checkpoint_root(spark)}/tidied-*"
        )
        return sorted(path.split("-")[-2] for path in paths)

    with workspace.tidy_workspace(spark):
        input_df = workspace.materialize(spark.range(3), "tidied-input")
        assert collect_sorted_rows(
            workspace.materialize_step(spark, run_step, "tidied-result")
        ) == [(1,), (2,)]
        assert list_table_labels() == ["input", "result"]
    assert list_table_labels() == []


def test_uncommitted_upsert_is_ignored(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.upsert(create_df(spark, KEY_VALUE_SCHEMA, [(1, 10)]))
    table.upsert(create_df(spark, KEY_VALUE_SCHEMA, [(1, 11), (2, 21)]))
    # Simulate a crash between writing the data files and the _SUCCESS marker.
    max(tmp_path.glob("*/_SUCCESS")).unlink()
    assert collect_sorted_rows(table.read()) == [(1, 10)]

    table.upsert(create_df(spark, KEY_VALUE_SCHEMA, [(3, 30)]))
    assert collect_sorted_rows(table.read()) == [(1, 10), (3, 30)]


def test_revise_writes_only_changed_rows(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.upsert(
        create_df(spark, KEY_VALUE_SCHEMA, [(1, None), (2, 20), (3, 30), (9, 90)])
    )

    updated_df = create_df(spark, KEY_VALUE_SCHEMA, [(1, None), (2, None), (4, 40)])
    table.revise(table.read().filter("key < 9"), updated_df)

    assert collect_sorted_rows(table.read()) == [(1, None), (2, None), (4, 40), (9, 90)]
    assert collect_sorted_rows(
        spark.read.parquet(str(max(tmp_path.iterdir()))), "key"
    ) == [(2,), (3,), (4,)]


def test_upsert_compaction_reduces_files_read_and_preserves_tombstones(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], [F.desc("value")], fold_every=2
    )
    table.upsert(create_df(spark, KEY_VALUE_SCHEMA, [(1, 99)]), deleted=True)
    for value in (3, 7, 5, 4, 6, 2):
        table.upsert(
            create_df(
                spark, KEY_VALUE_SCHEMA, [(1, value), (2, value), (value + 10, value)]
            )
        )

    assert collect_sorted_rows(table.read()) == [(2, 7)] + [
        (value + 10, value) for value in range(2, 8)
    ]
    assert sorted({Path(file).parent.name for file in table.read().inputFiles()}) == [
        "upserts-000000001-000000004",
        "upserts-000000005-000000006",
        "upserts-000000007-000000007",
    ]


def test_writer_deletes_only_its_own_compacted_directories(spark, tmp_path):
    previous_writer, writer = (
        UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], fold_every=2)
        for _ in "ab"
    )
    previous_writer.upsert(create_df(spark, KEY_VALUE_SCHEMA, [(1, 1)]))
    for key in (2, 3, 4):
        writer.upsert(create_df(spark, KEY_VALUE_SCHEMA, [(key, key)]))

    assert collect_sorted_rows(writer.read(), "key") == [(1,), (2,), (3,), (4,)]
    version_ranges = [
        tuple(map(int, path.name.split("-")[1:])) for path in sorted(tmp_path.iterdir())
    ]
    assert version_ranges == [(1, 1), (1, 2), (1, 4), (3, 3), (4, 4)]


def test_late_upsert_does_not_restore_deleted_host(spark, tmp_path):
    store = HostListStore(spark, str(tmp_path))
    store.load(
        create_hosts_df(
            spark, [(1, "one.example"), (2, "two.example"), (3, "three.example")]
        )
    )

    def make_change(change_id, endpoint_id, change_type, hostname, changed_at):
        return (
            change_id,
            endpoint_id,
            change_type,
            hostname,
            None,
            None,
            None,
            changed_at,
        )

    on_time_changes = [
        make_change(5, 1, " Delete ", None, NOW),
        make_change(7, 2, "upsert", "new.example", NOW),
        make_change(8, 3, "rename", "ignored.example", NOW),
    ]
    late_changes = [
        make_change(9, 1, "upsert", "old.example", NOW - DAY),
        make_change(6, 2, "delete", None, NOW),
    ]
    for changes in (on_time_changes, late_changes, on_time_changes):
        store.apply(create_df(spark, schemas.HOST_CHANGES, changes))
        assert collect_sorted_rows(
            store.read(), "endpoint_id", "hostname", "changed_at"
        ) == [
            (2, "new.example", NOW),
            (3, "three.example", None),
        ]
    assert collect_sorted_rows(store.quarantine.read(), "change_id", "change_type") == [
        (8, "rename")
    ]


def test_current_status_is_independent_of_merge_order(spark, tmp_path):
    checks_df = create_checks_df(
        spark,
        make_attempt_history([{}, {}, TIMEOUT_ERROR])
        + make_attempt_history([TIMEOUT_ERROR], endpoint_id=2),
    )
    status = CurrentStatus(spark, str(tmp_path))

    for run_id in (0, 2, 1, 1):
        status.merge(checks_df.filter(F.col("run_id") == run_id))

    assert collect_sorted_rows(
        status.read(), "endpoint_id", "run_id", "cert_status", "last_success_at"
    ) == [
        (1, 2, "invalid", NOW + DAY),
        (2, 0, "invalid", None),
    ]


def test_clean_host_list_deduplicates_addresses_and_quarantines_raw_invalid_rows(
    spark, tmp_path
):
    raw_hosts = [
        (3, " HTTPS://A.example.:8443/x:1 ", None, "web"),
        (4, "a.example", 8443, "ops"),
        (5, "A_B.example ", 443, "web"),
        (6, "b.example", None, "web"),
    ]
    clean_host_list(
        spark, write_fleet(tmp_path, host_list=raw_hosts), output_dir=str(tmp_path)
    )

    columns = ("endpoint_id", "hostname", "port", "team")
    cleaned_df = spark.read.parquet(f"{tmp_path}/hosts")
    assert collect_sorted_rows(cleaned_df, *columns) == [(3, "a.example", 8443, "web")]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/quarantine"), *columns, "outcome"
    ) == [
        (*raw_hosts[2], "bad_hostname"),
        (*raw_hosts[3], "bad_port"),
    ]


def test_loading_agent_lines_is_idempotent(spark, tmp_path):
    # Synthetic log lines; the last two are intentionally invalid.
    valid_payload = (
        '{"observed_at": "2024-02-01T12:00:00Z", "cert": {"issuer": [[["a", "b"]]]}}'
    )
    string_port_payload = '{"observed_at": "2024-02-01T12:00:00Z", "port": "443"}'
    lines = [
        (1, "east", valid_payload),
        (1, "east", valid_payload),
        (2, "east", string_port_payload),
        (3, "west", "{"),
    ]
    store = AgentLineStore(spark, str(tmp_path))

    for _ in range(2):
        store.load(create_df(spark, schemas.AGENT_LINES, lines))

    assert collect_sorted_rows(
        store.attempts.read(), "line_id", "observed_at", "issuer"
    ) == [(1, NOW, [[{"key": "a", "value": "b"}]])]
    assert collect_sorted_rows(store.quarantine.read()) == [
        (*lines[2], "bad_field"),
        (*lines[3], "malformed"),
    ]


def test_duplicate_json_keys_are_rejected_only_inside_schema_fields(spark):
    # Synthetic JSON fields, each with an intentional duplicate key.
    fields = [
        '"cert": {"x": 1, "x": 2, "notAfter": "a"}',
        '"extra": {"x": 1, "x": 2}, "_unreadable": 1, "_end_of_text": {}',
        '"hostname": {"a": 1, "a": 2}',
        '"hostname": {"b": {"a": 1, "a": 2}, "hostname": "c"}',
        '"cert": {"issuer": [{"a": 1, "a": 2}]}',
    ]
    payloads = [
        f'{{{field}, "observed_at": "2024-02-01T12:00:00Z"}}' for field in fields
    ]
    lines_df = create_df(spark, "line_id bigint, payload string", enumerate(payloads))
    assert collect_sorted_rows(
        parse_lines(lines_df), "line_id", "outcome", "not_after"
    ) == [
        (0, "accepted", "a"),
        (1, "accepted", None),
        *((line_id, "bad_field", None) for line_id in (2, 3, 4)),
    ]


def test_archiving_retains_attempts_needed_for_history_and_recovers_from_crash(
    spark, tmp_path
):
    outcomes = [{}, {}, {}, TIMEOUT_ERROR, TIMEOUT_ERROR, TIMEOUT_ERROR, TIMEOUT_ERROR]
    rerun = make_attempt(
        7, run_id=1, attempt=2, error=TIMEOUT_ERROR, observed_at=NOW + 30 * DAY
    )
    retry = make_attempt(
        8, run_id=4, attempt=2, error=TIMEOUT_ERROR, observed_at=NOW + 4 * DAY
    )
    attempts_df = create_attempts_df(
        spark, [*make_attempt_history(outcomes), rerun, retry, retry]
    )
    log = ArchivingLog(spark, str(tmp_path))
    log.take_in(attempts_df)
    with mock.patch.object(retention, "swap_table", side_effect=OSError), pytest.raises(
        OSError
    ):
        log.retire(NOW + 30 * DAY)
    assert collect_row_counts(log.log()) == collect_row_counts(attempts_df.distinct())

    retention_report = collect_sorted_rows(
        log.retire(NOW + 30 * DAY).drop("endpoint_id")
    )

    assert retention_report == [
        (0, "period_start", 1, 0),
        (1, "recent", 2, 0),
        (2, "last_success", 1, 0),
        (3, "period_start", 1, 0),
        (4, "archived", 0, 2),
        (5, "archived", 0, 1),
        (6, "latest", 1, 0),
    ]
    assert collect_row_counts(
        log.log().unionByName(log.archive.read())
    ) == collect_row_counts(attempts_df.distinct())
    files = set(tmp_path.rglob("*"))
    log.take_in(attempts_df)
    assert (
        collect_sorted_rows(log.retire(NOW + 30 * DAY).drop("endpoint_id"))
        == retention_report
    )
    assert set(tmp_path.rglob("*")) == files


def test_endpoint_ids_are_stable_across_host_lists_and_never_reused(
    cramped_spark, tmp_path
):
    registry = EndpointRegistry(cramped_spark, str(tmp_path))

    def assign_ids(*addresses: tuple) -> list[tuple]:
        return collect_sorted_rows(
            registry.identify(
                create_df(cramped_spark, "hostname string, port int", addresses)
            )
        )

    duplicates = [("a.example", 443)] * 10
    edge_cases = [(None, None), ("A.example", 443), ("a.example", None)]
    initial_rows = assign_ids(*duplicates, *edge_cases)
    assert initial_rows == [
        (endpoint_id, *address)
        for endpoint_id, address in enumerate(edge_cases + duplicates, 1)
    ]
    assert assign_ids(("0.example", 443), duplicates[0]) == [
        (4, *duplicates[0]),
        (14, "0.example", 443),
    ]
    assert assign_ids(*edge_cases, *duplicates) == initial_rows


def test_compaction_preserves_distinct_rows_and_rerun_overwrites_only_its_partitions(
    spark, tmp_path
):
    late_attempt = make_attempt(1, observed_at=NOW - DAY, logged_at=NOW)
    attempts_df = create_attempts_df(
        spark,
        [
            late_attempt,
            late_attempt,
            make_attempt(2, run_id=2),
            make_attempt(3, run_id=2),
        ],
    )
    log_dir = str(tmp_path / "log")

    assert collect_sorted_rows(
        housekeeping.compact_attempt_log(attempts_df, log_dir)
    ) == [
        (date(2024, 1, 31), 2, 1, 1, 0),
        (date(2024, 2, 1), 2, 2, 0, 1),
    ]
    housekeeping.compact_attempt_log(attempts_df.filter("run_id = 2"), log_dir)

    assert collect_row_counts(
        spark.read.parquet(log_dir).drop("observed_date")
    ) == collect_row_counts(attempts_df.distinct())
    assert (tmp_path / "log" / "observed_date=2024-01-31").is_dir()


def test_migration_casts_valid_results_and_quarantines_invalid_rows_unchanged(
    spark, tmp_path
):
    valid_row = {
        "is_valid": True,
        "cert_issuer": "N/A",
        "valid_to": "9999-12-31",
        "cert_status": " VALID",
        "issue_category": "SSL_CERT_OK",
        "run_date": "2024-02-01 12:00:00",
    }
    results_df = create_df(
        spark, schemas.RESULTS, [valid_row, valid_row | {"valid_to": "2023-02-30"}]
    )

    housekeeping.migrate_results(results_df, str(tmp_path))

    columns = ("cert_issuer", "valid_to", "cert_status")
    migrated_df = spark.read.parquet(f"{tmp_path}/results/run_day=2024-02-01")
    assert collect_sorted_rows(migrated_df, *columns, "run_at") == [
        (None, date(9999, 12, 31), "valid", NOW)
    ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert collect_sorted_rows(quarantined_df, *columns, "problem") == [
        ("N/A", "2023-02-30", " VALID", "bad_date")
    ]
