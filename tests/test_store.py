"""Tests that multi-table transactions are atomic and constraints are enforced before commit."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path
from threading import Barrier

import pytest

from rimeway.warehouse.checks import (
    IntegrityError,
    enforce_constraints,
    find_violations,
)
from rimeway.warehouse.store import Warehouse
from rimeway.warehouse.tables import Table
from tests.support.compare import create_df, collect_sorted_rows

OWNER = Table("owner", "id bigint, name string", key=("id",), required=("name",))
VISIT = Table(
    "visit",
    "day int, place string, owner int",
    key=("day", "place"),
    parents={"owner": OWNER},
    day="day",
)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    with Warehouse(spark, tmp_path / "a warehouse").begin() as txn:
        txn.replace(OWNER, create_df(spark, OWNER.ddl, [(1, "one")]))
        txn.append(VISIT, create_df(spark, VISIT.ddl, [(1, "a", 1), (2, "a", None)]))
    return txn.warehouse


def test_missing_table_reads_as_empty_with_declared_schema(spark, tmp_path):
    df = Warehouse(spark, tmp_path / "nothing").read(VISIT)
    assert df.dtypes == [("day", "int"), ("place", "string"), ("owner", "int")]
    assert df.isEmpty()


def test_writes_are_isolated_until_commit(spark, warehouse):
    old_snapshot = warehouse.snapshot()
    txn = warehouse.begin()
    txn.replace(OWNER, create_df(spark, OWNER.ddl, [(2, "two")]))
    txn.clear(VISIT)
    assert collect_sorted_rows(txn.read(OWNER)) == [(2, "two")]
    assert collect_sorted_rows(warehouse.read(OWNER)) == [(1, "one")]
    txn.commit()
    assert (
        collect_sorted_rows(warehouse.read(OWNER)) == [(2, "two")]
        and warehouse.read(VISIT).isEmpty()
    )
    assert old_snapshot.read(VISIT).count() == 2


def test_aborted_transaction_leaves_only_an_orphaned_folder(spark, warehouse):
    with pytest.raises(IntegrityError, match="visit.owner is not in owner"):
        with warehouse.begin() as txn:
            txn.replace(OWNER, create_df(spark, OWNER.ddl, [(2, "two")]))
            enforce_constraints(txn, OWNER, VISIT)
    assert collect_sorted_rows(warehouse.read(OWNER)) == [(1, "one")]
    (orphaned_folder,) = warehouse.unused_folders()
    assert collect_sorted_rows(spark.read.parquet(orphaned_folder)) == [(2, "two")]


def test_conflicting_commit_is_rejected(warehouse):
    first_txn = warehouse.begin()
    second_txn = warehouse.begin()
    first_txn.marks["winner"], second_txn.marks["winner"] = "first", "second"
    first_txn.commit()
    with pytest.raises(FileExistsError):
        second_txn.commit()
    assert warehouse.snapshot().marks == {"winner": "first"}


def test_exactly_one_of_two_concurrent_commits_succeeds(warehouse):
    barrier = Barrier(2)

    def try_commit(writer: str) -> bool:
        txn = warehouse.begin()
        txn.marks["winner"] = writer
        barrier.wait()
        try:
            txn.commit()
        except FileExistsError:
            return False
        return True

    with ThreadPoolExecutor(2) as pool:
        for attempt in range(100):
            writers = [f"first {attempt}", f"second {attempt}"]
            winners = [
                writer
                for writer, committed in zip(writers, pool.map(try_commit, writers))
                if committed
            ]
            assert winners == [warehouse.snapshot().marks["winner"]]
    assert len(warehouse.commits.names()) == 101


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path):
    table = replace(VISIT, revisable=True)
    warehouse = Warehouse(spark, tmp_path)
    with warehouse.begin() as txn:
        txn.append(
            table, create_df(spark, table.ddl, [(1, "a", 1), (1, None, 1), (2, "a", 1)])
        )
    for rows in ([(1, "a", 2, False)], [(1, "a", 3, False), (1, None, None, True)]):
        with warehouse.begin() as txn:
            txn.revise(table, create_df(spark, f"{table.ddl}, deleted boolean", rows))
    for after_version, expected_folder_count in ((3, 4), (1, 3), (0, 2)):
        with warehouse.begin() as txn:
            txn.compact(table, after_version)
        assert len(txn.tables[table.name]) == expected_folder_count
        assert collect_sorted_rows(warehouse.read(table)) == [(1, "a", 3), (2, "a", 1)]


def test_noop_commit_does_not_increment_version(warehouse):
    for version in range(2, 20):
        for _ in range(2):
            with warehouse.begin() as txn:
                txn.marks["count"] = version
        assert warehouse.latest_version() == version


def test_replace_days_does_not_rewrite_other_partitions(spark, warehouse):
    original_files = warehouse.read(VISIT, [1]).inputFiles()
    with warehouse.begin() as txn:
        txn.replace_days(VISIT, create_df(spark, VISIT.ddl, [(3, "c", 1)]), [2, 3])
        with pytest.raises(ValueError, match="outside the given days"):
            txn.replace_days(VISIT, create_df(spark, VISIT.ddl, [(4, "d", 1)]), [3])
    assert collect_sorted_rows(warehouse.read(VISIT)) == [(1, "a", 1), (3, "c", 1)]
    assert warehouse.read(VISIT, [1]).inputFiles() == original_files
    assert {Path(file).parent.name for file in original_files} == {"day=1"}


def test_compaction_preserves_rows_and_rewrites_only_fragmented_partitions(
    spark, warehouse
):
    with warehouse.begin() as txn:
        txn.append(VISIT, create_df(spark, VISIT.ddl, [(2, "b", 1), (2, "c", 1)]))
        txn.append(OWNER, create_df(spark, OWNER.ddl, [(2, "two")]))
    old_snapshot = warehouse.snapshot()
    for _ in range(2):
        with warehouse.begin() as txn:
            txn.compact(VISIT)
            txn.compact(OWNER)

    assert warehouse.latest_version() == old_snapshot.version + 1
    assert (
        warehouse.read(VISIT, [1]).inputFiles()
        == old_snapshot.read(VISIT, [1]).inputFiles()
    )
    for table, days in ((VISIT, [2]), (OWNER, None)):
        assert len(warehouse.read(table, days).inputFiles()) == 1
        assert collect_sorted_rows(warehouse.read(table)) == collect_sorted_rows(
            old_snapshot.read(table)
        )


def test_find_violations_reports_each_constraint_type(spark, warehouse):
    txn = warehouse.begin()
    assert find_violations(txn, OWNER, VISIT) == []
    txn.append(OWNER, create_df(spark, OWNER.ddl, [(1, "again"), (5, None)]))
    txn.append(
        VISIT, create_df(spark, VISIT.ddl, [(1, "a", 5), (1, None, 8), (3, "a", 9)])
    )
    assert find_violations(txn, OWNER, VISIT) == [
        "owner lacks a required value (1, such as ['5'])",
        "owner repeats a key (1, such as ['1'])",
        "visit lacks a required value (1, such as ['1', None])",
        "visit repeats a key (1, such as ['1', 'a'])",
        "visit.owner is not in owner (2, such as ['8'])",
    ]
