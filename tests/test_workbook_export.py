"""The schedule written as a workbook and read back. Slots are made up for these tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from slotsync.plans import workbooks
from slotsync.plans.workbooks import PLAN_LAYOUT, SHORTCUTS_LAYOUT, WORKDAYS_LAYOUT, export_plan_workbook
from slotsync.schema import PLAN_COLUMNS, PLAN_SCHEMA
from slotsync.sources.workbook import decode_large_sheet, decode_sheet
from slotsync.sources.workbook_writer import exported_folder
from tests.fixtures import SHORTCUTS, WORKDAYS, plan_row, tables, ts

DAY, NAME = "2025-05-15", "PCB_GANTT_2025-05-15"


def test_workbook_gives_the_schedule_back(spark, scratch):
    texts = [" blanks ", "line\r\nbreak\tand\rreturn", "<&>\"'", "Ærø 漢 𝔘", "", None, "12"]
    plan = spark.createDataFrame([plan_row(7 * i + 3, slot_id=f"S{i}", fab_name=t, opt_start=dt.date(2025, 1, 6), opt_wd=i, mfg_commit_date=ts("2025-06-30 13:45:10"))
                                  for i, t in enumerate(texts)], PLAN_SCHEMA).repartition(3)
    _, shortcuts, workdays, _ = tables(spark)
    got = export_plan_workbook(plan, shortcuts, workdays, DAY, scratch, most_rows=21).orderBy("slot_id").collect()
    assert [(r["file"], r["_pos"]) for r in got] == [(f"{NAME}{part}.xlsx", row) for part in ("", "_2", "_3") for row in (19, 20, 21)][:7]
    assert [r["fab_name"] for r in got] == [t or None for t in texts]
    assert {(r["opt_start"], r["mfg_commit_date"]) for r in got} == {(dt.date(2025, 1, 6), ts("2025-06-30 13:45:10"))} and got[3]["opt_wd"] == 3

    files = spark.read.format("binaryFile").load(f"{exported_folder(spark, scratch, NAME)}/{NAME}.xlsx")
    for layout, want in ((SHORTCUTS_LAYOUT, SHORTCUTS), (WORKDAYS_LAYOUT, WORKDAYS)):
        columns = [n for n, _ in layout.columns]
        assert [tuple(r) for r in decode_sheet(files, layout).orderBy("sheet_row").select(*columns).collect()] == [tuple(w[1:]) for w in want]


def test_slots_that_share_a_position_fill_the_files_in_turn(spark, scratch):
    plan = spark.createDataFrame([plan_row(5, slot_id=f"S{i}") for i in range(8)], PLAN_SCHEMA).repartition(3)
    _, shortcuts, workdays, _ = tables(spark)
    got = export_plan_workbook(plan, shortcuts, workdays, DAY, scratch, most_rows=21).orderBy("slot_id").collect()
    assert [(r["slot_id"], r["file"], r["_pos"]) for r in got] == [(f"S{i}", f"{NAME}{('', '_2', '_3')[i // 3]}.xlsx", 19 + i % 3) for i in range(8)]


def test_only_positions_are_ranked_and_slots_move_once(spark, scratch, monkeypatch):
    """Ranking whole slots would move them a second time before they reach their file."""
    ranked = []
    rank = workbooks.segmented_rank
    monkeypatch.setattr(workbooks, "segmented_rank", lambda df, *rest: ranked.append(df.columns) or rank(df, *rest))
    _, shortcuts, workdays, plan = tables(spark)
    export_plan_workbook(plan, shortcuts, workdays, DAY, scratch)
    assert ranked == [["_pos", "slot_id"]]


def test_failed_export_keeps_the_earlier_workbook(spark, scratch):
    _, shortcuts, workdays, plan = tables(spark)
    export_plan_workbook(plan, shortcuts, workdays, DAY, scratch)
    before = exported_folder(spark, scratch, NAME)
    with pytest.raises(PySparkException):
        export_plan_workbook(plan.withColumn("room", F.raise_error(F.lit("broken on purpose for this test")).cast("string")), shortcuts, workdays, DAY, scratch)
    assert exported_folder(spark, scratch, NAME) == before and os.listdir(before.removeprefix("file:")) == [f"{NAME}.xlsx"]
    assert export_plan_workbook(plan.limit(0), shortcuts, workdays, DAY, scratch).select(*PLAN_COLUMNS).count() == 0
    assert exported_folder(spark, scratch, NAME) != before


def test_several_tasks_read_one_workbook(spark, scratch):
    fabs = ["plain", "<&>\r\n", "\x07", " x ", None]
    plan = spark.range(4000).select(*[{"_pos": F.col("id"), "slot_id": F.concat(F.lit("S"), "id"), "opt_wd": F.col("id") % 9,
                                       "fab_name": F.element_at(F.array(*map(F.lit, fabs)), (F.col("id") % 5 + 1).cast("int")),
                                       "room": F.repeat(F.lit("long text "), 100)}.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in PLAN_SCHEMA])
    _, shortcuts, workdays, _ = tables(spark)
    export_plan_workbook(plan, shortcuts, workdays, DAY, scratch)
    files = spark.read.format("binaryFile").load(exported_folder(spark, scratch, NAME))
    length = files.first()["length"]
    got = decode_large_sheet(files, PLAN_LAYOUT, task_bytes=length // 3 + 1)
    assert got.select(F.spark_partition_id()).distinct().count() == 3
    want = [(19 + i, f"S{i}", i % 9, "_x0007_" if i % 5 == 2 else fabs[i % 5]) for i in range(4000)]
    for found in (got, decode_sheet(files, PLAN_LAYOUT)):
        assert [tuple(r) for r in found.orderBy("sheet_row").select("sheet_row", "slot_id", "opt_wd", "fab_name").collect()] == want
