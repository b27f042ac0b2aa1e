from datetime import UTC
from hashlib import sha256
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException, PythonException
from pyspark.sql.functions import col, length, lit, xxhash64

from perdure.sources.ingest import JournalIngest, write_json_lines
from perdure.sources.large_payloads import (
    OffloadedJournal,
    PathEncoding,
    PayloadFileStore,
)
from perdure.sources.ledger import Ledger, Partitioning, StateTable, publish
from perdure.sources.operation_store import OperationStore
from perdure.sources.storage import (
    bucketed,
    materialize,
    scratch_scope,
    get_checkpoint_dir,
)
from tests.compare import assert_same_rows
from tests.rows import timestamp_at, create_df, corrupt_parquet_files, update, values


def test_failed_append_commits_no_rows(spark, tmp_path):
    Ledger(spark, str(tmp_path)).append(spark.range(2))
    with pytest.raises(PySparkException):
        Ledger(spark, str(tmp_path)).append(
            spark.range(0, 8, 1, 4).filter("assert_true(id < 7) IS NULL")
        )
    assert values(Ledger(spark, str(tmp_path)).read()) == [0, 1]


def test_append_is_idempotent_per_label(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path), base=spark.range(1))
    for n in range(1, 19):
        ledger.append(spark.range(n, n + 1), f"load-{n}")
    reopened = Ledger(spark, str(tmp_path), base=spark.range(1))
    reopened.append(spark.range(50, 90), "load-1")
    assert values(reopened.read()) == list(range(19)) and len(reopened.commits) == 18


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = Ledger(spark, str(tmp_path))
    second_writer = Ledger(spark, str(tmp_path))
    first_writer.append(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.append(spark.range(5))


def test_publish_overwrites_even_with_empty_dataframe(spark, tmp_path):
    publish(spark.range(3), str(tmp_path))
    assert values(publish(spark.range(0), str(tmp_path))) == []


def test_upsert_keeps_latest_row_per_key(spark, tmp_path):
    table = StateTable(spark, str(tmp_path), ["key"], Partitioning(col("key") % 2))
    for version in range(7):
        table.upsert(create_df("key int, version int", [(version % 4, version)]))
    assert values(table.read()) == [(0, 4), (1, 5), (2, 6), (3, 3)]
    assert values(
        table.rows_in([1], create_df("key int", [(0,), (3,), (3,), (5,)]))
    ) == [(3, 3)]


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope(spark):
        files = [
            Path(file.removeprefix("file://"))
            for file in materialize(spark.range(1)).inputFiles()
        ]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files) and values(outer_df) == [0]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_operation_store_deduplicates_updates_across_loads(spark, tmp_path):
    loads = (
        [update(2, "RETRY"), update(5, "SUCCEED", payload="5")],
        [update(2, "RETRY"), update(1, "START", payload="1")],
    )
    for load_no in (1, 2, 2, 1):
        store = OperationStore(spark, str(tmp_path))
        store.apply(create_df("operation_updates", loads[load_no - 1]), load_no)
    assert values(store.read()) == [
        (1, "a", "SUCCEEDED", 5, timestamp_at(1), 3, 1, "5", 2)
    ]


def test_ingest_routes_records_by_validity_and_is_idempotent(spark, tmp_path):
    valid_rows = [
        update(1, "START", payload='"a\nb 😀"', ts=timestamp_at(0.000001)),
        update(2, "FAIL", payload="", error={"stack_trace": [None]}),
    ]
    invalid_rows = [
        update(3, "RETRY", op_type="step", sub_type="Step", op_name=""),
        update(4, "start", timeout_seconds=0),
    ]
    write_json_lines(
        create_df("operation_updates", valid_rows + valid_rows + invalid_rows),
        str(tmp_path / "inbox"),
    )
    # These lines are intentionally malformed.
    malformed_lines = [
        '{"execution_id": 1, "seq": 9}',
        '{"execution_id": 1, "seq"',
        "[]",
    ]
    (tmp_path / "inbox" / "corrupted.txt").write_text("\n".join([*malformed_lines, ""]))

    for _ in range(2):
        ingest = JournalIngest(spark, str(tmp_path))
        ingest.load(str(tmp_path / "inbox"))
    assert_same_rows(ingest.journal.read(), create_df("operation_updates", valid_rows))
    assert values(ingest.receipts(), "seq", "destination", "violations") == [
        (1, "journal", []),
        (2, "journal", []),
        (3, "quarantine", ["TYPE", "SUBTYPE", "NAME", "DURATION"]),
        (4, "quarantine", ["ACTION", "DURATION"]),
    ]
    assert values(ingest.unreadable.read()) == sorted(malformed_lines)
    assert [
        len(table.commits)
        for table in (ingest.journal, ingest.quarantine, ingest.unreadable)
    ] == [1, 1, 1]


def test_payloads_are_offloaded_by_byte_size_and_restored_on_read(spark, tmp_path):
    payloads = (None, "", "abc", "éé", "abcde")
    updates_df = create_df(
        "operation_updates",
        [update(seq, "SUCCEED", payload=text) for seq, text in enumerate(payloads)],
    )
    store = OffloadedJournal(spark, str(tmp_path), limit_bytes=4)
    store.append(updates_df.filter("seq < 4"))
    store.append(updates_df)
    assert values(store.side_table.read(), "payload") == ["abcde", "éé"]
    assert values(store.journal.read(), "payload") == ["", "abc", None, None, None]
    assert_same_rows(store.read().drop("is_offloaded"), updates_df)


def create_results_df(*rows):
    return create_df(
        "op_id string, execution_ref string, payload string", rows
    ).withColumn("execution_id", lit(7))


def test_only_oversized_payloads_are_written_to_files(spark, tmp_path):
    results_df = create_results_df(
        ("a", "wf/1", '"'), ("b", "wf/1", "éé"), ("c", "wf/1", None)
    )
    file_store = PayloadFileStore(spark, str(tmp_path / "with space"), limit_bytes=4)
    stored_df = file_store.store(results_df)
    path = (
        tmp_path
        / "with space"
        / "7"
        / sha256(b"wf/1").hexdigest()
        / sha256(b"b").hexdigest()
    )
    assert values(stored_df, "envelope") == [
        '{"data":"\\""}',
        f'{{"file":"{path}"}}',
        None,
    ]
    assert [file for file in tmp_path.rglob("*") if file.is_file()] == [path]
    assert_same_rows(
        file_store.resolve(stored_df).select(results_df.columns), results_df
    )


def test_always_mode_with_uri_encoded_paths_and_previews(spark, tmp_path):
    results_df = create_results_df(
        ("..", "wf:a b/1", ""), ("log.gz", "wf:a b/1", "text")
    )
    file_store = PayloadFileStore(
        spark, str(tmp_path), always=True, encoding=PathEncoding.URI
    )
    stored_df = file_store.store(results_df, preview=length("payload"))
    assert values(stored_df, "file_path", "get_json_object(envelope, '$.preview')") == [
        ("wf%3Aa%20b%2F1/%2E%2E", "0"),
        ("wf%3Aa%20b%2F1/log%2Egz", "4"),
    ]
    assert_same_rows(
        file_store.resolve(stored_df).select(results_df.columns), results_df
    )


def test_resolve_rejects_path_outside_base_dir(spark, tmp_path):
    forged_df = create_df("envelope string", [(f'{{"file":"{Path(__file__)}"}}',)])
    with pytest.raises(PythonException, match="lies outside"):
        PayloadFileStore(spark, str(tmp_path)).resolve(forged_df).collect()


def test_executions_with_same_ref_get_separate_files_read_in_byte_limited_batches(
    spark, tmp_path
):
    shared_columns = ("'a' AS op_id", "'wf' AS execution_ref")
    results_df = spark.range(5).selectExpr(
        *shared_columns, "'text ' || id AS payload", "id AS execution_id"
    )
    file_store = PayloadFileStore(spark, str(tmp_path), always=True, batch_bytes=10)
    stored_df = file_store.store(results_df)
    assert_same_rows(
        file_store.resolve(stored_df).select(results_df.columns), results_df
    )
    parsed_envelopes = (
        stored_df.selectExpr("from_json(envelope, 'file string') AS _inside")
        .toArrow()
        .combine_chunks()
    )
    assert [
        len(batch) for batch in file_store._files.read(parsed_envelopes.to_batches())
    ] == [2, 2, 1]


def test_payload_file_store_rejects_local_path_on_cluster(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "perdure.sources.large_payloads.is_one_machine", lambda _: False
    )
    with pytest.raises(ValueError, match="own disk"):
        PayloadFileStore(spark, str(tmp_path))


def test_operation_store_applies_new_rows_of_rerun_load_after_crash(
    spark, tmp_path, monkeypatch
):
    updates = [update(1, "START"), update(2, "RETRY"), update(3, "SUCCEED")]
    OperationStore(spark, str(tmp_path)).apply(
        create_df("operation_updates", updates[:1]), 3
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            "perdure.sources.operation_store.partial_states", lambda *_: 1 / 0
        )
        OperationStore(spark, str(tmp_path)).apply(
            create_df("operation_updates", updates[:2]), 3
        )
    store = OperationStore(spark, str(tmp_path))
    store.apply(create_df("operation_updates", updates), 3)
    assert values(store.read(), "status", "update_count", "failed_attempts") == [
        ("SUCCEEDED", 3, 1)
    ]


def test_ledger_loads_from_last_replace_commit_and_lists_retired_folders(
    spark, tmp_path
):
    ledger = Ledger(spark, str(tmp_path))
    replaced_commit = ledger.append(spark.range(9))
    ledger.replace(spark.range(1))
    for n in (1, 2, 3):
        ledger.append(spark.range(n, n + 1))
    # This commit record is intentionally corrupted.
    (tmp_path / "commits" / "00000000.json").write_text("?")
    reopened = Ledger(spark, str(tmp_path))
    assert values(reopened.read()) == [0, 1, 2, 3] and (
        reopened.commit_count,
        len(reopened.commits),
    ) == (5, 4)
    assert reopened.retired_folders() == [f"{tmp_path}/{replaced_commit.part}"]


def test_lookup_prunes_partitions_between_recent_and_late_rows(spark, tmp_path, capsys):
    ledger = Ledger(
        spark, str(tmp_path), partitioning=Partitioning.by_time("ts", seconds=10)
    )
    for offset in (0, 25):
        ledger.append(
            create_df(
                "ts timestamp", [(timestamp_at(n),) for n in range(offset, offset + 25)]
            )
        )
    pruned_df = ledger.rows_near(
        create_df(
            "ts timestamp",
            [(timestamp_at(3),), (timestamp_at(45),), (timestamp_at(999),)],
        )
    )
    pruned_df.explain("formatted")
    assert "PartitionFilters: [_cell" in capsys.readouterr().out
    corrupt_parquet_files(
        tmp_path,
        lambda table: timestamp_at(10)
        <= table["ts"][0].as_py().replace(tzinfo=UTC)
        < timestamp_at(40),
    )
    assert values(pruned_df) == [timestamp_at(n) for n in (*range(10), *range(40, 50))]


def test_load_skips_stored_state_and_reads_only_matching_time_partitions(
    spark, tmp_path
):
    def create_load_df(load_no):
        updates_df = create_df(
            "operation_updates",
            [update(100 * load_no, "RETRY", execution_id=n) for n in range(10)],
        )
        return updates_df.withColumn("execution_id", xxhash64("execution_id"))

    store = OperationStore(spark, str(tmp_path), partition_seconds=100, buckets=4)
    for load_no in range(3):
        store.apply(create_load_df(load_no), load_no)
    restore_files = corrupt_parquet_files(
        tmp_path,
        lambda table: "ts" not in table.column_names or table["seq"][0].as_py() < 200,
    )
    store.apply(create_load_df(2).union(create_load_df(3)), 3)
    restore_files()
    assert set(values(store.read(), "update_count", "last_seq", "last_load")) == {
        (4, 300, 3)
    }

    store.compact()
    store.apply(create_load_df(3), 4)
    lookup_df = create_load_df(0).limit(1)
    (target_id,) = values(lookup_df, "execution_id")
    assert Ledger(spark, str(tmp_path / "operations")).read().count() == 10
    corrupt_parquet_files(
        tmp_path, lambda table: target_id not in table["execution_id"].to_pylist()
    )
    assert values(store.read(lookup_df), "execution_id", "update_count") == [
        (target_id, 4)
    ]


def test_bucketed_table_aggregates_without_shuffle_and_leaves_catalog_unchanged(spark):
    tables_before = spark.catalog.listTables()
    with bucketed(spark.range(40).selectExpr("id % 8 AS key"), "key") as bucketed_df:
        counts_df = bucketed_df.groupBy("key").count()
        assert (
            "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()
        )
        assert sorted(counts_df.collect()) == [(key, 5) for key in range(8)]
    assert spark.catalog.listTables() == tables_before
