"""Tables that change in part: untouched parts keep their files.  All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricebars import parts, storage

ROWS = "date date, value long"


def day(month: int, day: int = 1) -> dt.date:
    return dt.date(2025, month, day)


@pytest.fixture
def table(spark, tmp_path):
    return parts.PartedTable(spark, str(tmp_path), "t", lambda: parts.month(F.col("date")))


def values(frame) -> list:
    return sorted(map(tuple, frame.collect())) if frame is not None else []


def test_a_commit_touches_only_its_parts(spark, table):
    assert table.read() is None and table.current_version() is None
    assert table.commit(spark.createDataFrame([(day(1), 1), (day(2), 2), (day(3), 3)], ROWS))
    first = table.folders()
    table.commit(spark.createDataFrame([(day(2, 9), 9)], ROWS), replace=["2025-02"])
    table.commit(spark.createDataFrame([(day(3, 5), 5), (day(4), 4)], ROWS))
    now = table.folders()
    assert now["2025-01"] == first["2025-01"] and now["2025-03"][0] == first["2025-03"][0] and len(now["2025-03"]) == 2
    assert values(table.read()) == [(day(1), 1), (day(2, 9), 9), (day(3), 3), (day(3, 5), 5), (day(4), 4)]
    assert values(table.read(parts=lambda p: p > "2025-03")) == [(day(4), 4)]
    assert values(table.read(version=1)) == [(day(1), 1), (day(2), 2), (day(3), 3)]
    table.commit(None, replace=["2025-01"])
    assert "2025-01" not in table.folders() and len(values(table.read())) == 4


def test_a_numbered_version_is_committed_once(spark, table):
    rows = spark.createDataFrame([(day(1), 1)], ROWS)
    assert table.commit(rows, version=5) and not table.commit(rows, version=5)
    assert table.commit(rows.limit(0), version=6)
    assert values(table.read()) == [(day(1), 1)]
    assert not [n for n in storage.list_names(spark, table.path) if n.startswith("_tmp-")]


def test_columns_of_own_folders_are_known_without_a_job(spark, table, monkeypatch):
    rows = spark.createDataFrame([(day(1), 1), (None, 2)], ROWS).select("date", F.struct("value", F.lit("x").alias("text")).alias("pair"), F.lit(1).cast("decimal(9,2)").alias("amount"))
    table.part = lambda: F.coalesce(parts.month(F.col("date")), F.lit("none"))
    table.commit(rows)
    spark.sparkContext.setJobGroup("opened", "a table is opened")
    try:
        known = table.read()
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("opened")
        monkeypatch.setattr(parts, "_written", {})  # as in a process that did not write them
        found = table.read()
        assert spark.sparkContext.statusTracker().getJobIdsForGroup("opened")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert known.schema == found.schema and sorted(map(str, known.collect())) == sorted(map(str, found.collect()))


def test_a_failed_write_leaves_the_table_as_it_was(spark, table):
    table.commit(spark.createDataFrame([(day(1), 1)], ROWS))
    before = storage.list_names(spark, table.path)
    with pytest.raises(Exception):
        table.commit(spark.createDataFrame([(day(1), 1)], ROWS).withColumn("value", F.raise_error(F.lit("made-up failure")).cast("long")))
    assert storage.list_names(spark, table.path) == before


def test_another_writer_in_the_meantime_is_an_error(spark, table, monkeypatch):
    table.commit(spark.createDataFrame([(day(1), 1)], ROWS))
    write = table._write

    def overtaken(*args):
        monkeypatch.undo()
        table.commit(spark.createDataFrame([(day(1), 2)], ROWS))
        return write(*args)

    monkeypatch.setattr(table, "_write", overtaken)
    with pytest.raises(parts.ConflictError):
        table.commit(spark.createDataFrame([(day(1), 3)], ROWS))
    assert values(table.read()) == [(day(1), 1), (day(1), 2)]


def test_expire_keeps_what_newer_versions_name(spark, table):
    for i in range(4):
        table.commit(spark.createDataFrame([(day(1), i)] if i else [(day(1), i), (day(2), i)], ROWS), replace=["2025-01"])
    assert table.expire(keep=2) == [1, 2] and table.versions() == [3, 4]
    assert values(table.read(3)) == [(day(1), 2), (day(2), 0)]
    assert values(table.read()) == [(day(1), 3), (day(2), 0)]
    left = [n for n in storage.list_names(spark, table.path) if n.startswith("w-") and storage.list_names(spark, f"{table.path}/{n}/part=2025-01")]
    assert len(left) == 2
    with pytest.raises(ValueError):
        table.expire(keep=0)
