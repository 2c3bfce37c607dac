from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hailyard.sources import warehouse as warehouses
from hailyard.sources.files import Folder
from hailyard.sources.warehouse import (
    APPEND,
    REMOVED,
    REPLACE,
    ConcurrentWriteError,
    Warehouse,
)
from tests.compare import collect_by_key, values
from tests.stops import run_with_crashes
from tests.tables import trip


@pytest.fixture
def warehouse(warehouse_over):
    return warehouse_over()


@pytest.fixture
def rows(spark):
    return lambda **amounts: spark.createDataFrame(
        list(amounts.items()), "name string, amount int"
    )


def contents(df):
    return collect_by_key(df, "name", "amount")


def test_appends_upserts_and_deletes_apply_in_order(spark, warehouse, rows):
    warehouse.run("first").append("totals", rows(a=1, b=1))
    warehouse.run("second").append("totals", rows(c=1))
    warehouse.run("third").upsert("totals", rows(a=2, d=2))
    warehouse.run("fourth").upsert(
        "totals", rows(a=3, b=None).selectExpr("*", f"amount IS NULL AS {REMOVED}")
    )
    warehouse.run("fifth").append("totals", rows(e=5))
    assert contents(Warehouse(spark, warehouse.folder.path)["totals"]) == {
        "a": 3,
        "c": 1,
        "d": 2,
        "e": 5,
    }


def test_run_reads_prior_snapshot_and_writes_idempotently(warehouse, rows):
    warehouse.run("first").replace("totals", rows(a=1))
    for amount in (2, 3):
        assert contents(warehouse.run("second")["totals"]) == {"a": 1}
        assert contents(warehouse.run("second").replace("totals", rows(a=amount))) == {
            "a": 2
        }
    assert contents(warehouse["totals"]) == {"a": 2}


def test_uncommitted_files_from_crashed_write_are_ignored(warehouse, rows):
    def run_job():
        warehouse.run("first").append("totals", rows(a=1))
        warehouse.run("second").append("totals", rows(b=2))

    run_with_crashes(run_job)
    assert len(list(Path(warehouse.folder.path, "totals").glob("*/*/_SUCCESS"))) == 3
    assert contents(warehouse["totals"]) == {"a": 1, "b": 2}


def test_commit_is_rejected_after_concurrent_write(warehouse, rows):
    def write_with_conflict(path):
        rows(a=1).write.parquet(path)
        warehouse.run("quick").replace("totals", rows(a=2))

    with pytest.raises(ConcurrentWriteError):
        warehouse.commit("totals", REPLACE, "slow", write_with_conflict)
    assert [write.label for write in warehouse.writes("totals")] == ["quick"]


def test_retry_reuses_journaled_result(warehouse, rows):
    warehouse.run("first").journal("log", lambda: rows(a=1))
    assert contents(warehouse.run("first").journal("log", lambda: rows(a=1, b=2))) == {
        "a": 1
    }


def test_upserts_and_deletes_are_compacted_periodically(warehouse, rows, monkeypatch):
    monkeypatch.setattr(warehouses, "FOLD_AFTER", 2)
    for batch_id in range(6):
        changes_df = rows(a=batch_id, gone=batch_id, **{f"k{batch_id}": 0}).filter(
            "name != 'gone' OR amount < 2"
        )
        for _retry in range(2):
            warehouse.run(f"batch-{batch_id}").upsert(
                "totals", changes_df.selectExpr("*", f"amount = 1 AS {REMOVED}")
            )
        assert len(warehouse.writes("totals")) <= 4
    assert contents(warehouse["totals"]) == {
        "a": 5,
        **{f"k{batch_id}": 0 for batch_id in range(6)},
    }
    assert contents(warehouse.run("batch-1")["totals"]) == {"a": 0, "gone": 0, "k0": 0}


def test_file_listing_and_reads_stay_bounded_for_late_row_after_many_batches(
    spark, warehouse, no_broadcast
):
    def write_batch(path):
        Path(path).mkdir(parents=True)
        pq.write_table(
            pa.table({"id": range(10 * batch_id, 10 * batch_id + 10)}),
            f"{path}/part.parquet",
        )

    for batch_id in range(300):
        warehouse.commit(
            "log", APPEND if batch_id else REPLACE, f"batch-{batch_id}", write_batch
        )
        if batch_id % warehouses.FOLD_AFTER == 0:
            warehouse.fold("log")

    # To verify data skipping, corrupt the rows in files between the late ID and the new IDs, leaving statistics intact.
    files = [
        file
        for write in warehouse.writes("log")
        for file in Path(write.path).glob("*.parquet")
    ]
    skippable_files = [
        file for file in files if 15 < pq.read_table(file)["id"][0].as_py() < 2990
    ]
    for file in skippable_files:
        file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
        file.write_bytes(b"PAR1" + b"\xff" * 30 + file.read_bytes()[34:])

    listings = []
    list_names = Folder.names
    run = warehouse.run("batch-300")
    with patch.object(
        Folder,
        "names",
        lambda *args: listings.append(list_names(*args)) or listings[-1],
    ):
        appended_df = run.append(
            "log",
            run.unseen("log", spark.range(2995, 3002).union(spark.range(15, 16)), "id"),
        )
    assert sorted(values(appended_df)) == [(3000,), (3001,)]
    assert 10 < len(skippable_files) < len(files) < 20
    assert max(map(len, listings)) <= 32 and len(listings) < 40


def test_source_is_copied_on_first_write_and_left_unchanged(
    spark, given, warehouse_over
):
    source = given(trips=[trip(1)])
    warehouse = warehouse_over(source)
    warehouse.run("first").append("trips", given(trips=[trip(2)])["trips"])
    assert Warehouse(spark, warehouse.folder.path)["trips"].count() == 2
    assert source["trips"].count() == 1


@pytest.mark.parametrize("label", ["", "a.b", "a/b", "initial"])
def test_rejects_labels_unsafe_for_directory_names(warehouse, label):
    with pytest.raises(ValueError, match="label"):
        warehouse.run(label)


def test_unknown_table_error_includes_table_name(warehouse):
    with pytest.raises(KeyError, match="totals"):
        warehouse.read("totals")
