import json
import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error

from marketscreen import workspace
from marketscreen.functions.clock import DAY
from marketscreen.sources.files import Folder
from marketscreen.sources.outbox import Chat
from marketscreen.sources.store import Store
from marketscreen.sources.tables import DailyPartitioning, Table
from tests.builders import make_df
from tests.comparing import collect_sorted_rows

SCHEMA = "time bigint, value string"


@pytest.fixture
def table(spark, tmp_path):
    return Table(
        spark,
        str(tmp_path / "a table"),
        SCHEMA,
        ["time"],
        DailyPartitioning("day", "time"),
    )


@pytest.fixture
def rows(spark):
    return lambda values_by_time: make_df(spark, values_by_time.items(), SCHEMA)


def collect_table_rows(df):
    return collect_sorted_rows(df, "time", "value")


def list_superseded_writes(table):
    paths = (path for path in table.superseded() if "write=" in path)
    return [re.sub(r".*write=(\d+_[a-z]+)_\w+", r"\1", path) for path in paths]


def test_labelled_write_is_idempotent(table, rows):
    table.append(rows({0: "old"}))
    table.append(rows({1: "first"}), "batch-1")
    retried_df = table.append(rows({2: "second"}), "batch-1")
    assert collect_table_rows(retried_df) == [(1, "first")]
    assert collect_table_rows(table.read()) == [(0, "old"), (1, "first")]
    assert collect_table_rows(table.read(before="batch-1")) == [(0, "old")]


def test_failed_write_leaves_table_unchanged(spark, table, rows):
    table.append(rows({0: "kept"}))
    failing_df = spark.range(9).select(
        col("id").alias("time"), raise_error("stopped").cast("string").alias("value")
    )
    with pytest.raises(Exception, match="stopped"):
        table.replace(failing_df, "batch-1")
    uncommitted_path = Path(table.path, "write=000007_all_batch-1", "day=1970-01-01")
    rows({5: "half written"}).write.parquet(str(uncommitted_path))
    assert collect_table_rows(table.read()) == [(0, "kept")]

    table.replace(rows({1: "new"}), "batch-1")
    assert collect_table_rows(table.read()) == [(1, "new")]


def test_empty_replace_truncates_table_and_preserves_earlier_snapshots(table, rows):
    table.append(rows({0: "a", None: "undated"}))
    snapshot_df = table.read()
    table.replace(rows({}))
    assert table.read().isEmpty()
    assert collect_table_rows(snapshot_df) == [(0, "a"), (None, "undated")]


def test_upsert_rewrites_only_affected_partitions(table, rows):
    table.append(rows({0: "a", DAY: "b", DAY + 1: "c"}))
    table.upsert(rows({DAY: "B"}))
    assert collect_table_rows(table.read()) == [(0, "a"), (DAY, "B"), (DAY + 1, "c")]
    assert list_superseded_writes(table) == ["000001_append/day=1970-01-02"]


def test_compaction_rewrites_only_fragmented_partitions(table, rows):
    table.append(rows({0: "a", DAY: "b"}))
    table.append(rows({DAY + 1: "c"}))
    table.gather()
    assert collect_table_rows(table.read()) == [(0, "a"), (DAY, "b"), (DAY + 1, "c")]
    assert list_superseded_writes(table) == [
        "000001_append/day=1970-01-02",
        "000002_append",
    ]


def test_small_appends_are_compacted_and_retries_stay_idempotent(table, rows):
    for batch_id in range(8):
        table.append(rows({batch_id: "a"}), f"batch-{batch_id}")
    assert len(table.read().inputFiles()) == 1
    assert collect_table_rows(table.append(rows({99: "again"}), "batch-7")) == [
        (7, "a")
    ]
    assert (table.read(before="batch-7").count(), table.read().count()) == (7, 8)


def test_file_system_calls_do_not_grow_with_write_history(table, rows, monkeypatch):
    def simulate_writes(target_version):
        manifest_dir = Path(table.path, "_manifests")
        latest_version = table.version()
        manifest = json.loads((manifest_dir / f"{latest_version}.json").read_text())
        for version in range(latest_version + 1, target_version + 1):
            Path(table.path, f"write={version:06d}_append_000000").mkdir()
            (manifest_dir / f"{version}.json").write_text(
                json.dumps(manifest | {"number": version})
            )

    def trace_reopen_and_insert(time_ms):
        calls = []
        with monkeypatch.context() as patch:
            for method_name in ("names", "has", "read"):
                original_method = getattr(Folder, method_name)
                patch.setattr(
                    Folder,
                    method_name,
                    lambda *args, f=original_method: calls.append(f) or f(*args),
                )
            reopened_table = Table(
                table.spark, table.path, SCHEMA, table.key, table.by_day
            )
            reopened_table.insert_missing(rows({time_ms: "new"}))
        return calls

    table.append(rows({0: "first"}))
    simulate_writes(10)
    baseline_calls = trace_reopen_and_insert(1)
    simulate_writes(3000)
    assert trace_reopen_and_insert(2) == baseline_calls
    assert len(baseline_calls) < 12


def test_conflicting_commit_from_second_writer_is_rejected(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.publish("1.json", "second")
    assert folder.read("1.json") == "first"


def test_concurrent_jobs_do_not_lose_messages(spark, store, chat):
    def post_messages(job):
        job_chat = Chat(Store(spark, store.root).outbox, chat.chat_id, job)
        for as_of in range(6):
            job_chat.post(
                make_df(
                    spark,
                    [(job, as_of, "")],
                    "report string, as_of bigint, text string",
                )
            )

    jobs = ["digest", "spikes"]
    with ThreadPoolExecutor(2) as pool:
        list(pool.map(post_messages, jobs))
    assert collect_sorted_rows(chat.messages(), "report", "as_of") == [
        (j, n) for j in jobs for n in range(6)
    ]


def test_last_time_does_not_scan_older_partitions(table, rows):
    table.append(rows({0: "a", DAY + 5: "b", 3 * DAY + 5: "c", None: "undated"}))
    [oldest_file] = Path(table.path).glob("*/day=1970-01-01/*.parquet")
    oldest_file.write_text("deliberately corrupted")
    assert (table.last_time(), table.last_time(until=3 * DAY)) == (3 * DAY + 5, DAY + 5)


def test_reads_prune_partitions(table, rows):
    table.append(rows({0: "a", DAY: "b", DAY + 1: "c"}))
    for pruned_df in (
        table.read(since=DAY + 1),
        table.around(rows({DAY + 1: "probe"})),
    ):
        assert collect_table_rows(pruned_df) == [(DAY + 1, "c")]
        assert all("day=1970-01-02" in path for path in pruned_df.inputFiles())


def test_insert_missing_returns_only_new_rows(table, rows):
    table.append(rows({0: "a"}))
    assert collect_table_rows(table.insert_missing(rows({0: "other", 1: "b"}))) == [
        (1, "b")
    ]
    assert collect_table_rows(table.read()) == [(0, "a"), (1, "b")]


def test_intermediate_results_are_written_to_session_checkpoint_dir(spark):
    [path] = workspace.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_cleanup_removes_intermediate_files_but_keeps_input_and_result(spark):
    input_df = workspace.materialize(spark.range(3))
    intermediate_files = []

    def run_job():
        doubled_df = workspace.materialize(input_df.selectExpr("2 * id AS id"))
        intermediate_files.extend(doubled_df.inputFiles())
        return doubled_df.filter("id > 0")

    assert collect_sorted_rows(workspace.materialize_and_clean_up(run_job)) == [
        (2,),
        (4,),
    ]
    assert intermediate_files and not any(
        Path(path.removeprefix("file:")).exists() for path in intermediate_files
    )
    assert input_df.count() == 3
    assert spark.conf.get(workspace.SHUFFLE_CLEANUP_SETTING, None) is None


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
