import os
import time
from itertools import product
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from rodante.errors import LoadConflictError, NothingStoredError, TargetBusyError
from rodante.ingest.code_lists import read_sheet
from rodante.operators.sizing import create_local_dataframe
from rodante.session import new_scratch_path, session_settings, get_scratch_dir
from rodante.sources import csv_files
from rodante.sources.deliveries import read_lines, split_cells
from rodante.sources.files import repartition_if_needed
from rodante.sources.journal import Journal
from rodante.sources.lease import exclusive_lease
from rodante.sources.ledger import DeliveredFiles, Ledger, StreamBatch
from rodante.sources.loaded_table import PARTS_PER_MERGE, LoadedTable
from rodante.sources.tables import read_table, replace_table, write_table
from tests.awkward_data import EDGE_CASE_TEXTS
from tests.support import TINY_LIMITS_CONF, assert_rows_equal


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "test")


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("in_catalog", [False, True])
def test_write_modes(spark, tmp_path, in_catalog):
    location = "table:write_modes" if in_catalog else str(tmp_path / "table")
    steps = [
        ("if_empty", [], True, []),
        ("if_empty", [1], True, [1]),
        ("if_empty", [2], False, [1]),
        ("append", [1, 3], True, [1, 1, 3]),
        ("replace", [4], True, [4]),
    ]
    for mode, values, should_write, expected in steps:
        assert (
            write_table(
                create_local_dataframe(spark, [(n,) for n in values], "n int"),
                location,
                mode,
            )
            is should_write
        )
        assert_rows_equal(read_table(spark, location), [(n,) for n in expected])

    with pytest.raises(ValueError, match="cannot append"):
        write_table(spark.range(1), location, "append")
    assert replace_table(spark.range(3), location).row_count == 3
    assert read_table(spark, location).columns == ["id"]


def test_writers_do_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for write, path in product(
        [replace_table, csv_files.write_csv], [tmp_path, tmp_path / "notes.txt"]
    ):
        with pytest.raises(FileExistsError):
            write(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_csv_round_trip_is_lossless(spark, tmp_path):
    schema = "first string, number double, last string"
    rows = [
        (text, 0.1 * index, text)
        for index, text in enumerate([*EDGE_CASE_TEXTS, "#x", "\r", "\x00"])
    ]
    rows.append((None, None, None))
    csv_files.write_csv(create_local_dataframe(spark, rows, schema), str(tmp_path))
    assert_rows_equal(csv_files.read_written_csv(spark, str(tmp_path), schema), rows)


def test_schema_inference_is_opt_in(spark, tmp_path):
    (tmp_path / "codes.csv").write_text("code,value\n01,1.5\n")
    assert_rows_equal(csv_files.read_csv(spark, str(tmp_path)), [("01", "1.5")])
    assert_rows_equal(
        csv_files.read_csv(spark, str(tmp_path), infer_types=True), [(1, 1.5)]
    )


def test_missing_sheet_is_empty_but_missing_source_raises(spark, tmp_path, caplog):
    sheet_df = read_sheet(spark, str(tmp_path / "absent.csv"), ["code", None, "fuel"])
    assert (
        sheet_df.isEmpty()
        and sheet_df.columns == ["rec_no", "code", "fuel"]
        and "is absent" in caplog.text
    )
    with pytest.raises(AnalysisException):
        csv_files.read_csv(spark, str(tmp_path / "absent.csv"))


def test_read_sheet_parses_spreadsheet_csv_export(spark, tmp_path):
    path = tmp_path / "sheet.csv"
    path.write_bytes(
        'Valor;;Valor;\r01;;" a;""b""";\r02;;NA;\r;;;\r'.encode("utf-8-sig")
    )
    sheet_df = read_sheet(spark, str(path), ["code", None, "fuel"])
    assert [row[1:] for row in sorted(sheet_df.collect())] == [
        ("01", ' a;"b"'),
        ("02", None),
        (None, None),
    ]


def test_line_ids_follow_file_order_across_splits(spark, tmp_path):
    lines = [f"line {number:05}" for number in range(900)]
    for name, file_lines in (
        ("a ñ.txt", lines[:100]),
        ("b.txt", lines[100:800]),
        ("c%20.txt", lines[800:]),
    ):
        (tmp_path / name).write_text("\n".join(file_lines))
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        rows = read_lines(spark, str(tmp_path)).collect()
    assert [row.line_text for row in sorted(rows)] == lines


def test_repartitions_only_large_scans_with_few_splits(spark, tmp_path):
    (tmp_path / "small.csv").write_text("n\n1\n")
    (tmp_path / "large.csv").write_text(
        "\n".join(map(str, range(1_000_000))).replace("0", "n", 1)
    )

    def is_repartitioned(name: str, multi_line: bool) -> bool:
        df = csv_files.read_csv(spark, str(tmp_path / name), multi_line=multi_line)
        return repartition_if_needed(df, "n") is not df

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        assert not is_repartitioned("small.csv", True) and not is_repartitioned(
            "large.csv", False
        )
        assert is_repartitioned("large.csv", True) == (
            spark.sparkContext.defaultParallelism > 2
        )


def reference_split_cells(line: str, separator: str) -> list[str] | None:
    cells, rest = [], line + separator
    while rest:
        if not rest.startswith('"'):
            cell, _, rest = rest.partition(separator)
        else:
            cell, rest = "", rest[1:]
            while rest.startswith('""') or rest[:1] not in ('"', ""):
                cell = cell + rest[0]
                rest = rest[2 if rest[0] == '"' else 1 :]
            if not rest.startswith('"' + separator):
                return None
            rest = rest[2:]
        cells.append(cell)
    return cells


def test_split_cells_matches_reference_implementation(spark):
    lines = [
        "".join(chars)
        for length in range(7)
        for chars in product('a",;', repeat=length)
    ]
    lines += ['"' + 'x""' * 20_000 + '",' + '"y",' * 5_000]
    cases_df = create_local_dataframe(
        spark, list(product(lines, ",;")), "line string, separator string"
    )
    for row in cases_df.withColumn(
        "cells", split_cells(col("line"), col("separator"))
    ).collect():
        assert row.cells == reference_split_cells(row.line, row.separator), row.line


def test_lease_is_exclusive_until_released(spark, tmp_path):
    with exclusive_lease(spark, str(tmp_path), seconds=2):
        time.sleep(2.5)
        with pytest.raises(TargetBusyError), exclusive_lease(
            spark, str(tmp_path), seconds=2
        ):
            pass
    with exclusive_lease(spark, str(tmp_path)):
        pass


def test_expired_lease_is_ignored_but_not_deleted(spark, tmp_path):
    stale_lease = tmp_path / "_leases" / "crashed"
    stale_lease.parent.mkdir()
    stale_lease.touch()
    os.utime(stale_lease, (0, time.time() - 3600))
    with exclusive_lease(spark, str(tmp_path)):
        pass
    assert stale_lease.exists()


def test_journal_returns_latest_entry_and_rejects_stale_writer(spark, tmp_path):
    writer = Journal(spark, str(tmp_path))
    stale_writer = Journal(spark, str(tmp_path))
    assert writer.state() == stale_writer.state() == {}
    for step in range(11):
        writer.record({"step": step})
        assert Journal(spark, str(tmp_path)).state() == {"step": step}
    with pytest.raises(FileExistsError):
        stale_writer.record({"step": "lost"})


def test_loaded_table_writes_are_idempotent_in_any_order(spark, tmp_path):
    with pytest.raises(NothingStoredError):
        LoadedTable(spark, str(tmp_path)).read()
    for load_id in (3, 1, 3, 2, 1):
        LoadedTable(spark, str(tmp_path)).append(
            spark.range(load_id, load_id + 1), load_id
        )
    table = LoadedTable(spark, str(tmp_path))
    assert_rows_equal(table.read(), [(1,), (2,), (3,)])

    for load_id in (4, 4, 5):
        table.replace(table.read().select((col("id") * 10).alias("id")), load_id)
    assert_rows_equal(table.read(), [(100,), (200,), (300,)])
    assert table.measured().row_count == 3


def test_uncommitted_load_is_not_visible_to_readers(spark, tmp_path, monkeypatch):
    table = LoadedTable(spark, str(tmp_path))
    table.append(spark.range(1), 1)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Journal, "record", None)
        table.append(spark.range(5), 2)
    assert_rows_equal(table.read(), [(0,)])
    table.append(spark.range(2), 2)
    assert_rows_equal(table.read(), [(0,), (0,), (1,)])


def test_compaction_preserves_base_part_and_old_snapshots(spark, tmp_path):
    table = LoadedTable(spark, str(tmp_path))
    num_loads = 2 * PARTS_PER_MERGE + 3
    table.append(spark.range(-5, 0), load=0)
    snapshot_df = table.read()
    for load_id in range(1, num_loads + 1):
        table.append(spark.range(load_id, load_id + 1, numPartitions=1), load_id)
    assert table.part_count() == 1 + 2 + 3 and set(snapshot_df.inputFiles()) < set(
        table.read().inputFiles()
    )
    assert_rows_equal(
        table.read(), [(number,) for number in range(-5, num_loads + 1) if number]
    )

    for load_id in range(100, 103):
        table.replace(spark.range(1), load_id)
    assert snapshot_df.count() == 5
    assert len(table.unused_folders()) == len(list(tmp_path.glob("part-*"))) - 1


def test_read_near_prunes_buckets_by_key(spark, tmp_path):
    table = LoadedTable(spark, str(tmp_path), key=["id"])
    with session_settings(spark, TINY_LIMITS_CONF):
        table.append(spark.range(1000), load=1, expected_rows=1000)
        table.append(spark.range(1000, 1100), load=2, expected_rows=100)
    pruned_df = table.read_near(spark.range(7, 1100, 1000))
    assert {7, 1007} <= {row.id for row in pruned_df.collect()} and len(
        pruned_df.inputFiles()
    ) <= 4
    assert table.read().count() == 1100 and len(table.read().inputFiles()) == 32 + 4
    assert table.read_near(spark.range(0)).isEmpty()


def test_ledger_identifies_loads_by_content_or_origin(spark, tmp_path):
    def register_load(rows, origin=None):
        df = rows and create_local_dataframe(spark, rows, "a string, b string")
        return Ledger(spark, str(tmp_path)).admit(df, origin)[:2]

    rows = [("x", None), ("y", "z")]
    assert register_load(rows) == register_load(rows[::-1]) == (1, 1)
    assert register_load([(None, "x"), ("y", "z")]) == (2, 2)
    assert (
        register_load(rows, DeliveredFiles("t", "here"))
        == register_load(rows, DeliveredFiles("t", "copied"))
        == (3, 3)
    )
    assert register_load(None, DeliveredFiles("t", "here")) == (3, 3)
    batches = [("s", 0), ("s", 1), ("s", 1), ("other", 0)]
    assert [register_load(None, StreamBatch(*batch)) for batch in batches] == [
        (4, 4),
        (5, 4),
        (5, 4),
        (6, 5),
    ]
    for origin in (2, StreamBatch("s", 0)):
        with pytest.raises(LoadConflictError):
            register_load(rows, origin)
