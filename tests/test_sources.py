"""Tests for the table store, inventory dumps and usage history files."""

import re
from datetime import datetime
from itertools import product
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from fleetfit import runtime
from fleetfit.functions.sql import with_column_exprs
from fleetfit.schemas import ENTITIES, Inventory, SchemaError
from fleetfit.sources import history_files
from fleetfit.sources import store as store_module
from fleetfit.sources.files import SharedPath
from fleetfit.sources.inventory import read_inventory, write_inventory
from fleetfit.sources.store import Store
from fleetfit.sources.text_files import LineScan, write_mounted_file
from tests.odd_fleet import BAD_LINES, VALID_LINES
from tests.tables import make_df, host, usage_series, task, values, vm


def count_nonempty_partitions(df) -> int:
    return len(set(values(df.selectExpr("spark_partition_id()"))))


def test_failed_publish_preserves_previous_version(spark, tmp_path):
    store = Store(spark, tmp_path)
    with store.publish() as txn:
        txn.replace("numbers", spark.range(2))
    with pytest.raises(RuntimeError), store.publish() as txn:
        txn.write(replace={"numbers": spark.range(5)}, append={"more": spark.range(1)})
        txn.marks["done"] = True
        raise RuntimeError("stopped midway")
    for reader in (store, Store(spark, tmp_path)):
        assert values(reader.table("numbers")) == [(0,), (1,)]
        assert not reader.has("more") and not reader.marks


def test_append_upsert_and_compact_produce_expected_rows(spark, tmp_path):
    store = Store(spark, tmp_path)
    with store.publish() as txn:
        txn.append("rows", with_column_exprs(spark.range(2), text="'first'"))
        txn.append("rows", with_column_exprs(spark.range(2, 3), text="'second'"))
        txn.upsert(
            "rows", with_column_exprs(spark.range(1, 2), text="'changed'"), ["id"]
        )
    with store.publish() as txn:
        txn.compact("rows")
    assert store.names() == ["rows"] and len(store.table("rows").inputFiles()) == 1
    assert values(store.table("rows")) == [(0, "first"), (1, "changed"), (2, "second")]


def test_small_writes_are_compacted_and_keep_latest_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MERGE_FAN_IN", 3)
    monkeypatch.setattr(store_module, "VERSIONS_PER_SUBFOLDER", 4)
    expected = dict.fromkeys(range(6), -1)
    with Store(spark, tmp_path).publish() as txn:
        txn.replace("rows", with_column_exprs(spark.range(6), turn="-1"))
    for i in range(11):
        upsert_df, delete_df = (
            spark.range(key, key + 1, numPartitions=1) for key in (i % 4, i * 3 % 5)
        )
        with Store(spark, tmp_path).publish() as txn:
            txn.upsert(
                "rows",
                with_column_exprs(upsert_df, turn=str(i)),
                ["id"],
                removed=delete_df,
            )
            txn.append("log", upsert_df)
        expected.pop(i * 3 % 5, None)
        expected[i % 4] = i
    store = Store(spark, tmp_path)
    assert store.version == 12 and values(store.table("rows")) == sorted(
        expected.items()
    )
    assert values(store.table("rows", among=spark.range(2, 3))) == [(2, expected[2])]
    assert (
        store.table("log").count() == 11 and len(store.table("log").inputFiles()) == 3
    )


def test_deltas_larger_than_base_table_are_compacted(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(runtime.BUCKET_BYTES.setting, 12_000)
    store = Store(session, tmp_path)
    df = session.range(2_000, numPartitions=1)
    for i in range(5):
        with store.publish() as txn:
            upsert_df = with_column_exprs(
                df.where(f"id >= {i}"), value=f"xxhash64(id, {i})"
            )
            txn.upsert("rows", upsert_df, ["id"], removed=df.where(f"id < {i}"))
    stored_df = session.read.parquet(*store.table("rows").inputFiles())
    assert (
        values(store.table("rows")) == values(upsert_df)
        and stored_df.count() < 2 * 2_000
    )
    int_key_df = session.range(7, 8).selectExpr("int(id) AS id")
    assert values(store.table("rows", among=int_key_df)) == values(
        upsert_df.where("id = 7")
    )


def test_bucketed_compaction_shuffles_once(spark, tmp_path, monkeypatch, capsys):
    def explain_and_write(writer, *args, write=DataFrameWriter.parquet, **kwargs):
        writer._df.explain()
        write(writer, *args, **kwargs)

    session = spark.newSession()
    with Store(session, tmp_path).publish() as txn:
        for i, (start, end) in enumerate([(0, 900), (600, 1_200), (800, 1_000)]):
            df = with_column_exprs(session.range(start, end), turn=str(i))
            txn.upsert(
                "rows", df, ["id"], removed=session.range(start - 50, start + 50)
            )
        session.conf.set(runtime.BUCKET_BYTES.setting, 3_000)
        monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
        txn.compact("rows")
    assert capsys.readouterr().out.count("Exchange ") == 1
    expected_ranges = [(0, 550, 0), (600, 750, 1), (800, 1_000, 2), (1_000, 1_200, 1)]
    store = Store(session, tmp_path)
    assert values(store.table("rows")) == [
        (n, i) for *ids, i in expected_ranges for n in range(*ids)
    ]
    assert values(store.table("rows", among=session.range(799, 801))) == [(800, 2)]
    assert all("_bucket=" in path for path in store.table("rows").inputFiles())


def test_publish_from_stale_snapshot_is_rejected(spark, tmp_path):
    first = Store(spark, tmp_path)
    second = Store(spark, tmp_path)
    with first.publish() as txn:
        txn.marks["writer"] = "first"
    with pytest.raises(FileExistsError), second.publish() as txn:
        txn.marks["writer"] = "second"
    assert Store(spark, tmp_path).marks == {"writer": "first"}


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_SETTING):
        runtime.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_temporary_store_uses_configured_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: "hdfs:///shared/app-1"
    )
    settings = {runtime.CHECKPOINT_SETTING: "hdfs:///shared/"}
    session = SimpleNamespace(sparkContext=context, conf=settings)
    assert Store(session).root.startswith("hdfs:///shared/fleetfit-")


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    states = [
        "",
        " IDLE ",
        'a,"b"',
        "two\nlines",
        "\r\n%0A%",
        "null",
        "#",
        "back\\slash",
        "żółć",
    ]
    hosts = make_df(
        spark, "hosts", [host(n, -1) | {"state": s} for n, s in enumerate(states)]
    )
    inventory = Inventory(
        hosts, make_df(spark, "vms", [vm(1, 2, None)]), make_df(spark, "tasks", [])
    )
    write_inventory(inventory, str(tmp_path), "csv")
    restored = read_inventory(spark, str(tmp_path), "csv")
    assert [values(table) for table in restored] == [
        values(table) for table in inventory
    ]


def test_large_csv_file_is_split_across_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "900")
    hosts = make_df(
        spark, "hosts", [host(n, 1, state="a\n,b") for n in range(200)]
    ).coalesce(1)
    inventory = Inventory(hosts, make_df(spark, "vms", []), make_df(spark, "tasks", []))
    write_inventory(inventory, str(tmp_path), "csv")
    restored = read_inventory(session, str(tmp_path), "csv").hosts
    assert values(restored) == values(hosts) and count_nonempty_partitions(restored) > 3


def test_external_csv_dump_supports_quoted_newlines(spark, tmp_path):
    for table in ENTITIES.values():
        row = '1,1,"a\n%0A",1,1,1,1,1,1' if table.name == "hosts" else ""
        (tmp_path / f"{table.name}.csv").write_text(f"{','.join(table.columns)}\n{row}")
    restored = read_inventory(spark, str(tmp_path), "csv", multiLine="true")
    assert values(restored.hosts, "state") == [("a\n%0A",)]


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
@pytest.mark.parametrize(
    "spoil, complaint",
    [
        (lambda tasks: tasks.drop("ram"), "lacks the columns ram"),
        (
            lambda tasks: with_column_exprs(tasks, seq="bigint(NULL)"),
            "task_id 1 has no seq",
        ),
        (lambda tasks: tasks.union(tasks), "task_id 1 is repeated"),
    ],
)
def test_invalid_dumps_raise_schema_error(
    spark, tmp_path, file_format, spoil, complaint
):
    tasks = spoil(make_df(spark, "tasks", [task(1, 1)]))
    inventory = Inventory(make_df(spark, "hosts", []), make_df(spark, "vms", []), tasks)
    write_inventory(inventory, str(tmp_path), file_format)
    with pytest.raises(SchemaError, match=complaint):
        read_inventory(spark, str(tmp_path), file_format)


@pytest.fixture(params=["whole files", "split files"])
def reader(request, spark):
    session = spark.newSession()
    if request.param == "split files":
        session.conf.set("spark.sql.files.maxPartitionBytes", "97")
        session.conf.set(runtime.SLICE_ROWS.setting, "50")
    return session


def test_malformed_lines_and_unrecognized_files_are_reported(reader, tmp_path):
    (tmp_path / "ram_42_history.txt").write_bytes(
        "\r\n".join(BAD_LINES + VALID_LINES).encode()
    )
    (tmp_path / "cpu_42_history.txt").touch()
    (tmp_path / "gpu_42_history.txt").write_text(VALID_LINES[0])
    (tmp_path / "notes 12:30").touch()
    samples, bad_lines, skipped, _ = history_files.read_usage_history(
        reader, str(tmp_path)
    )
    assert values(samples) == [
        (42, "ram", datetime(2024, 2, 29, 23, 59, 59, 900_000), 1e7),
        (42, "ram", datetime(2025, 3, 8), 0.002),
        (42, "ram", datetime(2025, 3, 9, 2, 30), 3.0),
        (42, "ram", datetime(2025, 3, 9, 2, 30, 1, 123_456), -0.5),
    ]
    assert values(bad_lines) == [
        ("ram_42_history.txt", line) for line in sorted(BAD_LINES)
    ]
    assert values(skipped, "file_name") == [("gpu_42_history.txt",), ("notes 12:30",)]


def test_bom_and_trailing_carriage_return_invalidate_lines_at_any_split_size(
    reader, tmp_path
):
    # Synthetic data; the first and last lines are intentionally malformed.
    lines = ["\ufeff" + VALID_LINES[0], VALID_LINES[1], VALID_LINES[2] + "\r"]
    (tmp_path / "cpu_1_history.txt").write_bytes("\n".join(lines).encode())
    result = history_files.read_usage_history(reader, str(tmp_path))
    assert values(result.samples, "usage") == [(-0.5,)]
    assert values(result.bad_lines, "line") == [(lines[2],), (lines[0],)]


def test_line_scan_handles_line_endings_and_bom_across_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "7")
    session.conf.set("spark.sql.files.maxPartitionNum", "8")
    bodies = product(["", "\ufeff"], ["", "é\r\n\n\ufeffa\rb\r\r\nlonger than a split"])
    texts = [
        "".join(body) + ending for body in bodies for ending in ["", "\r", "\n", "\r\n"]
    ]
    expected = []
    for i, text in enumerate(texts):
        (tmp_path / f"day [{i}] +%").mkdir()
        (tmp_path / (path := f"day [{i}] +%/log")).write_bytes(text.encode())
        lines = re.split("\r?\n", text)
        expected += [
            (path, *line) for line in enumerate(lines if lines[-1] else lines[:-1], 1)
        ]
    files_df = SharedPath(session, str(tmp_path)).files()
    assert files_df.where("NOT hidden").count() == len(texts)
    paths = [path for (path,) in values(files_df, "path")]
    lines_df = LineScan(session, str(tmp_path), paths=paths).lines_of(files_df)
    assert values(lines_df, "path", "line_no", "line") == sorted(expected)
    assert count_nonempty_partitions(lines_df) > 3


def test_mounted_export_is_read_without_file_index(spark, tmp_path, monkeypatch):
    rows = [
        row
        for user in range(50)
        for row in usage_series([user, 0.5], user, first_seq=2 * user)
    ]
    history_files.write_usage_history(
        make_df(spark, "usage_samples", rows), str(tmp_path)
    )
    for reader_method in ("text", "load"):
        monkeypatch.delattr(DataFrameReader, reader_method)
    lines_df = history_files.read_exported_lines(spark, str(tmp_path))
    expected = [
        line for user in range(50) for line in [(user, 1, 0.5), (user, 2, user)]
    ]
    assert values(lines_df, "user_id", "line_no", "usage") == expected


def test_mounted_listing_and_scan_match_spark_file_source(spark, tmp_path, remote_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "7")
    session.conf.set("spark.sql.files.maxPartitionNum", "8")
    # Synthetic file contents; some are intentionally malformed.
    bom = "\ufeff".encode()
    contents = [
        b"",
        bom,
        bom + b"\n",
        b"\xff\xfe\r\n\n",
        bom + b"123\n456789\nover a split\r",
    ]
    files = {f"in/deep/{i} +%": content for i, content in enumerate(contents)}
    files |= dict.fromkeys(
        ["_c", "_a=1/b", "_a/b", ".a/b", "a._COPYING_", "a/_metadata"], b""
    )
    for path, content in files.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(content)

    def collect_files_and_lines(folder):
        files_df = SharedPath(session, folder).files()
        lines_df = with_column_exprs(
            LineScan(session, folder).lines_of(files_df), line="hex(line)"
        )
        return values(files_df), values(lines_df)

    assert collect_files_and_lines(str(tmp_path)) == collect_files_and_lines(remote_dir)


def test_line_scan_with_empty_paths_reads_nothing(spark, tmp_path):
    (tmp_path / "log").write_text("one line")
    files_df = SharedPath(spark, str(tmp_path)).files()
    assert values(LineScan(spark, str(tmp_path), paths=[]).lines_of(files_df)) == []


def test_small_files_are_packed_into_shared_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    for i in range(40):
        (tmp_path / f"log{i}").write_text("first\nsecond\n")
    lines_df = LineScan(session, str(tmp_path)).lines_of(
        SharedPath(session, str(tmp_path)).files()
    )
    assert (
        values(lines_df, "line_no", "line")
        == [(1, "first")] * 40 + [(2, "second")] * 40
    )
    assert count_nonempty_partitions(lines_df) <= runtime.shuffle_partitions(session)


def test_import_results_are_unaffected_by_later_file_changes(spark, tmp_path):
    file = tmp_path / "cpu_1_history.txt"
    # The second line is synthetic and intentionally truncated.
    file.write_text("2025-03-01T00:00;2.0\r\n2025-03\r\n")
    result = history_files.read_usage_history(spark, str(tmp_path))
    file.write_text("2025-03-01T00:00;7.0\n")
    assert values(result.samples, "usage") == [(2.0,)]
    assert values(result.bad_lines, "line") == [("2025-03",)]
    assert values(result.loaded_files, "n_valid", "n_bad", "last_usage") == [
        (1, 1, 2.0)
    ]


def test_reads_history_from_remote_filesystem(spark, tmp_path, remote_dir):
    (tmp_path / "_old").mkdir()
    ignored_paths = ["_old/cpu_3_history.txt", ".hidden", "torn.gz"]
    for name in ignored_paths:
        (tmp_path / name).write_text(VALID_LINES[0])
    # The trailing carriage return intentionally makes the last synthetic line malformed.
    contents = {
        "cpu_1_history.txt": f"{VALID_LINES[0]}\n{VALID_LINES[0]}\r",
        "a/b": None,
    }
    rows = [{"file_name": name, "content": text} for name, text in contents.items()]
    archive = make_df(
        spark, "history_files", [*rows, {"file_name": "ram_2_history.txt"}]
    )
    history_files.unpack_archive(archive, f"{remote_dir}/new")
    result = history_files.read_usage_history(spark, remote_dir)
    assert values(result.bad_lines, "line") == [(f"{VALID_LINES[0]}\r",)]
    assert values(result.loaded_files, "user_id", "n_valid", "n_bad") == [
        (1, 1, 1),
        (2, 0, 0),
    ]
    skipped = {name.rpartition("/")[2] for name in ignored_paths} | {"a/b"}
    assert {row.file_name for row in result.skipped_files.collect()} == skipped


def test_exports_series_to_remote_filesystem(spark, tmp_path, remote_dir):
    samples = make_df(
        spark,
        "usage_samples",
        usage_series(range(700)) + usage_series([9], 2, "ram", -1),
    )
    history_files.write_usage_history(samples.where("seq < 600"), remote_dir)
    history_files.write_usage_history(samples.where("seq >= 600"), remote_dir, "append")
    lines_df = history_files.read_exported_lines(spark, remote_dir).where("user_id = 1")
    assert values(lines_df, "line_no", "usage") == [
        (n, 700.0 - n) for n in range(1, 701)
    ]
    assert (tmp_path / "ram_2_history.txt").read_text() == "2025-03-01T00:00;9.0\n"
    assert len([path for path in tmp_path.iterdir() if path.suffix != ".crc"]) == 2


def test_read_by_name_supports_arbitrary_user_names(spark, tmp_path):
    users = [
        "lua1",
        "Lua1",
        "007",
        "a_b_history.txt",
        "é",
        "e\u0301",
        " a/b+\n",
        "%41",
        "n" * 400,
    ]
    rows = [
        {"file_name": f"cpu_{user}_history.txt", "content": VALID_LINES[0]}
        for user in users
    ]
    history_files.unpack_archive(make_df(spark, "history_files", rows), str(tmp_path))
    (tmp_path / "ram_%42_history.txt").write_text(VALID_LINES[0])
    (tmp_path / "ram__history.txt").write_text(VALID_LINES[0])
    result = history_files.read_usage_history(spark, str(tmp_path), by_name=True)
    assert values(result.samples, "user_name") == sorted(
        (user,) for user in [*users, "%42"]
    )
    assert values(result.skipped_files, "file_name") == [("ram__history.txt",)]


def test_long_series_round_trip_preserves_line_order(reader, tmp_path):
    samples = make_df(reader, "usage_samples", usage_series(range(700)))
    history_files.write_usage_history(samples, str(tmp_path))
    lines_df = history_files.read_exported_lines(reader, str(tmp_path))
    assert values(lines_df, "line_no", "usage") == [
        (n, 700.0 - n) for n in range(1, 701)
    ]


def test_overwrite_replaces_series_and_append_keeps_existing_lines(spark, tmp_path):
    def write_and_read(rows, mode):
        history_files.write_usage_history(
            make_df(spark, "usage_samples", rows), str(tmp_path), mode
        )
        return {path.name: path.read_text() for path in tmp_path.iterdir()}

    unchanged = {"ram_2_history.txt": "2025-03-01T00:00;9.0\n"}
    write_and_read(
        usage_series([7, 7, 7]) + usage_series([9], user=2, resource="ram"), "overwrite"
    )
    assert write_and_read(
        usage_series([1, 2], minutes_apart=1 / 240), "overwrite"
    ) == unchanged | {
        "cpu_1_history.txt": "2025-03-01T00:00:00.250;2.0\n2025-03-01T00:00;1.0\n"
    }
    assert write_and_read(
        usage_series([3, 4], minutes_apart=0.5)[1:], "append"
    ) == unchanged | {
        "cpu_1_history.txt": "2025-03-01T00:00:30;4.0\n"
        "2025-03-01T00:00:00.250;2.0\n2025-03-01T00:00;1.0\n"
    }


def test_interrupted_write_preserves_existing_file(spark, tmp_path):
    def failing_chunks():
        yield "cpu_1_history.txt", "half a li"
        raise ConnectionError("executor lost")

    (tmp_path / "cpu_1_history.txt").write_text("old\n")
    with pytest.raises(ConnectionError):
        list(write_mounted_file(str(tmp_path), failing_chunks()))
    files_df = history_files.list_folder_files(spark, str(tmp_path))
    assert values(files_df, "file_name", "size") == [("cpu_1_history.txt", 4)]


def test_unpack_archive_prevents_path_traversal(spark, tmp_path):
    archive = make_df(
        spark, "history_files", [{"file_name": "../escaped", "content": "x"}]
    )
    history_files.unpack_archive(archive, str(tmp_path / "inside"))
    assert [path.name for path in tmp_path.iterdir()] == ["inside"]
    files_df = history_files.list_folder_files(spark, str(tmp_path))
    assert values(files_df, "file_name", "size") == [("../escaped", 1)]
