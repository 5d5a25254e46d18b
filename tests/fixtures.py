"""Small hand-built tables for exact tests. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from slotsync.schema import FEED_SCHEMA, PLAN_COLUMNS, PLAN_SCHEMA, SHORTCUTS_SCHEMA, WORKDAYS_SCHEMA

AS_OF = dt.date(2025, 5, 15)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


# (_pos, slot_id, division, plan_product_type, build_product, build_complete, build_qtr, commit date, fab_name)
GOLDEN_FEED = [
    (1, "K1", "PCB", "Tool", "AOI FINE", "0", "2025Q2", "2025-04-01", "a"),
    (2, "K9", "PCB", "Tool", "AOI FINE HT", "1", "2027Q2", "2025-07-01", "b"),
    (3, "K8", "PCB", "Tool", "AOI FINE", "0", "2027Q3", "2027-07-01", "c"),
    (4, "K1", "PCB", "Tool", "LUMINA HT", "1", "2025Q3", "2025-06-30", None),
    (5, "K1", "OTHER", "Tool", "AOI FINE", "0", "2026Q1", "2026-01-01", "e"),
    (6, "K2", "PCB", "Tool", "AOI FINE", "1", "2025Q1", "2025-03-31", "f"),
    (7, "K7", "PCB", "Tool", "TORNADO", "0", "2026Q1", "2026-01-01", "g"),
    (8, "K6", "PCB", "Upgrade", "AOI FINE", "0", "2026Q1", "2026-01-01", "h"),
    (9, "K5", "PCB", "Tool", "UNLISTED", "2", "2026-Q1", None, "i"),
    (10, "K4", "PCB", "Tool", None, None, "FY25Q2", "2024-05-15", "j"),
    (11, None, "PCB", "Tool", "AOI FINE", "1", "2026Q1", "2026-01-01", "k"),
    (12, None, "PCB", "Tool", "AOI FINE", "0", "2026Q2", "2025-04-01", "l"),
    (13, "K3", "PCB", "Tool", "AOI FINE", "0", "2025-Q3", "2025-08-01", "m"),
]


def feed_rows(rows=GOLDEN_FEED, ship_qtr="2027Q4"):
    out = []
    for pos, slot, div, ptype, bp, bc, bq, commit, fab in rows:
        out.append((pos, slot, "A", div, ptype, bp, bc, bq, ship_qtr, ts(commit) if commit else None,
                    "FP", fab, "PF", None, None))
    return out


SHORTCUTS = [(1, "LUMINA HP", "OLD"), (2, "LUMINA HP", "HP"), (3, "LUMINA HS", "HS"), (4, None, "NK"),
             (5, "NO DAYS", "ND")]

WORKDAYS = [(1, "HP", "2.1", "5", "0.5", "3d", None), (2, "HS", "1", "1", "1", "1", "1"),
            (3, "HS", "4", "4.01", "TBD", "-1.5", "2"), (4, "OLD", "9", "9", "9", "9", "9")]


def plan_row(pos, **values):
    row = {c: None for c in PLAN_COLUMNS}
    row.update(values)
    return (pos, *[row[c] for c in PLAN_COLUMNS])


GOLDEN_PLAN = [
    plan_row(1, slot_id="K2", build_qtr="2025Q1", fab_name="x", product="HS", build_complete="NO",
             status="packed", opt_start=dt.date(2025, 1, 6), opt_wd=7, revenue="Y"),
    plan_row(2, status="note", opt_start=dt.date(2025, 2, 3)),
    plan_row(3, slot_id="K1", build_qtr="2025Q2", fab_name="y", product="HS", build_complete="NO",
             status="first", opt_start=dt.date(2025, 4, 7), opt_wd=8, revenue="N"),
    plan_row(4, slot_id="K1", build_qtr="2025Q2", fab_name="z", product="HS", build_complete="NO",
             status="second", opt_start=dt.date(2025, 5, 5), opt_wd=6, revenue="N"),
]

# Expected: _pos, slot_id, build_qtr, fab_name, product, build_complete, status, opt_start,
# opt_wd, assy_wd, debug_wd, int_wd, pack_wd, revenue
GOLDEN_RESULT = {
    (1, "K2", "2025Q1", "x", "HS", "NO", "packed", dt.date(2025, 1, 6), 7, None, None, None, None, "Y"),
    (3, "K1", "2025Q3", "", "HP", "YES", "first", dt.date(2025, 4, 7), 8, None, None, None, None, "Y"),
    (6, "K9", "2027Q2", "b", "HP", "YES", "", None, 3, 5, 1, 0, 0, "N"),
    (13, "K5", "2026-Q1", "i", "", "2", "", None, 0, 0, 0, 0, 0, "N"),
    (14, "K4", "FY25Q2", "j", "NK", "", "", None, 0, 0, 0, 0, 0, "N"),
    (16, "", "2026Q2", "l", "HS", "NO", "", None, 4, 5, 0, -1, 2, "Y"),
}
GOLDEN_COLUMNS = ("_pos", "slot_id", "build_qtr", "fab_name", "product", "build_complete", "status", "opt_start",
                  "opt_wd", "assy_wd", "debug_wd", "int_wd", "pack_wd", "revenue")


def tables(spark, feed=None, plan=None, shortcuts=SHORTCUTS, workdays=WORKDAYS):
    return (spark.createDataFrame(feed_rows() if feed is None else feed, FEED_SCHEMA),
            spark.createDataFrame(shortcuts, SHORTCUTS_SCHEMA),
            spark.createDataFrame(workdays, WORKDAYS_SCHEMA),
            spark.createDataFrame(GOLDEN_PLAN if plan is None else plan, PLAN_SCHEMA))
