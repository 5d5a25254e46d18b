"""Workbook decoding on hand-built files. All cell values are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from slotsync.plans.workbooks import (
    feed_from_workbooks,
    ingest_export_workbooks,
    ingest_plan_sheet,
    ingest_shortcuts_sheet,
    ingest_workdays_sheet,
    load_workbook_tables,
    loaded_table,
)
from tests.xlsx import workbook

HEADER = ["Slot ID/UTID", "Argo ID", "Division", "Plan Product Type", "Build Product", "Build Complete",
          "Build Qtr", "Ship Qtr", "MFG Commit Date", "Forecast Product", "Fab Name", "Product Family", "Extra"]


def export_file(rows, date1904=False):
    sheet = {1: HEADER}
    sheet.update(rows)
    return workbook({"Notes": {1: ["front sheet"]}, "SAPUI5 Export": sheet},
                    shared=["PCB", "<r><t>LUMINA</t></r><r><t> HS</t></r>"], date1904=date1904)


def files(spark, items):
    return spark.createDataFrame(items, "path string, content binary")


def test_cell_encodings(spark):
    rows = {
        2: [123, "A1", '<c r="REF" t="s"><v>0</v></c>', "Tool", '<c r="REF" t="s"><v>1</v></c>', True,
            "2025Q3", "2025Q4", 45699.5, 1.5, "N/A", '<c r="REF" t="e"><v>#N/A</v></c>', "x"],
        4: [None, None, None, None, None, '<c r="REF"><f>IF(1,1,0)</f><v>1</v></c>', None, None, None],
        5: [None] * 12 + ["only extra"],
        6: [None] * 13,
    }
    got = ingest_export_workbooks(files(spark, [("exports/a.xlsx", export_file(rows))])).collect()
    by_row = {r["sheet_row"]: r for r in got}
    assert sorted(by_row) == [2, 4, 5]
    r = by_row[2]
    assert (r["slot_id"], r["division"], r["build_product"], r["build_complete"]) == ("123", "PCB", "LUMINA HS", "TRUE")
    assert r["mfg_commit_date"] == dt.datetime(2025, 2, 11, 12, 0)
    assert (r["forecast_product"], r["fab_name"], r["product_family"]) == ("1.5", None, None)
    assert by_row[4]["build_complete"] == "1"


def test_1904_dates(spark):
    rows = {2: ["S1", None, None, None, None, None, None, None, 0]}
    got = ingest_export_workbooks(files(spark, [("exports/a.xlsx", export_file(rows, date1904=True))])).collect()
    assert got[0]["mfg_commit_date"] == dt.datetime(1904, 1, 1)


def test_text_commit_date_fails(spark):
    rows = {2: ["S1", None, None, None, None, None, None, None, "soon"]}
    with pytest.raises(Exception, match="soon"):
        ingest_export_workbooks(files(spark, [("exports/a.xlsx", export_file(rows))])).collect()


def test_missing_sheet_fails(spark):
    data = workbook({"Other": {1: ["x"]}})
    with pytest.raises(Exception, match="SAPUI5 Export"):
        ingest_export_workbooks(files(spark, [("exports/a.xlsx", data)])).collect()


def test_positions_across_files(spark):
    a = export_file({2: ["S1"], 3: ["S2"]})
    b = export_file({2: ["S3"], 5: ["S4"]})
    feed = feed_from_workbooks(files(spark, [("exports/b.xlsx", b), ("exports/a.xlsx", a), ("plan/p.xlsx", a)]))
    assert sorted((r["_pos"], r["slot_id"]) for r in feed.collect()) == [(1, "S1"), (2, "S2"), (3, "S3"), (4, "S4")]


def test_plan_sheet_banner_and_strays(spark):
    sched = {1: ["Build schedule"], 17: ["banner"], 18: [f"H{i}" for i in range(37)] + ["stray"]}
    sched[19] = ["S1", None, "2025Q3"] + [None] * 15 + [45658, 4.0] + [None] * 17 + ["ignored"]
    sched[20] = [None] * 37 + ["only stray"]
    data = workbook({"Product Shortcuts": {1: ["Build Product", "Product", "comment"], 2: ["LUMINA HP", "HP"],
                                          3: [None, None, "note"]},
                     "Schedule": sched})
    f = files(spark, [("plan/schedule.xlsx", data)])
    plan = ingest_plan_sheet(f).collect()
    assert [(r["_pos"], r["slot_id"], r["build_qtr"], r["opt_start"], r["opt_wd"]) for r in plan] == [
        (19, "S1", "2025Q3", dt.date(2025, 1, 1), 4)]
    assert [tuple(r) for r in ingest_shortcuts_sheet(f).collect()] == [(2, "LUMINA HP", "HP")]


def planning_file(first="Slot ID/UTID", pack="Pack"):
    return workbook({"Schedule": {18: [first], 19: ["S1"], 21: ["S2"]}, "Product Shortcuts": {1: ["Product", "Build Product"]},
                     "data for pp": {1: ["note", "Product", "Opt", "Ass &amp; Mech", "Debug", "Integration", pack], 2: [None, "HP", 1.5]}})


def test_tables_are_loaded_together_or_not_at_all(spark, scratch):
    good = files(spark, [("exports/a.xlsx", export_file({2: ["S1"], 3: ["S2"]})), ("exports/b.xlsx", export_file({})),
                         ("plan/p.xlsx", planning_file()), ("other/x.xlsx", b"not a workbook")])
    want = [("exports/a.xlsx", "SAPUI5 Export", "feed", 2), ("exports/b.xlsx", "SAPUI5 Export", "feed", 0),
            ("plan/p.xlsx", "Product Shortcuts", "shortcuts", 0), ("plan/p.xlsx", "Schedule", "plan", 2),
            ("plan/p.xlsx", "data for pp", "workdays", 1)]
    for _ in range(2):
        assert sorted(map(tuple, load_workbook_tables(good, scratch).collect())) == want

    def check_tables():
        for target, ingest in (("feed", ingest_export_workbooks), ("plan", ingest_plan_sheet),
                               ("shortcuts", ingest_shortcuts_sheet), ("workdays", ingest_workdays_sheet)):
            got, expected = loaded_table(spark, scratch, target), ingest(good)
            assert got.dtypes == expected.dtypes
            assert sorted(map(repr, got.collect())) == sorted(map(repr, expected.collect()))

    check_tables()
    export = ("exports/a.xlsx", export_file({2: ["S9"]}))
    for bad, words in ((planning_file(first="Slot"), ("Schedule", "Slot ID/UTID")), (planning_file(pack="pack"), ("data for pp", "'Pack'")),
                       (workbook({"Schedule": {18: ["Slot ID/UTID"]}}), ("no sheet named", "Product Shortcuts"))):
        with pytest.raises(Exception) as error:
            load_workbook_tables(files(spark, [export, ("plan/bad.xlsx", bad)]), scratch)
        assert all(word in str(error.value) for word in ("plan/bad.xlsx", *words))
    check_tables()
