"""Plain-SQL statements of what several jobs compute, used to check them.

Each ``<job>.sql`` file is a final query over the tables (registered as views
under their own names) that may use the common table expressions of
``refresh_chain.sql``. ``sql_for`` joins the two and fills in the
parameters. A file whose first line is ``-- schedule: <query>`` runs the chain
on that query's rows instead of ``prev_plan``. The text is written for DuckDB.
"""

from __future__ import annotations

import datetime as dt
from importlib import resources
from string import Template

from slotsync.functions.periods import as_date, period_of

CHAIN = "refresh_chain"
# A first line "-- schedule: <query>" makes the chain read its schedule from that query.
SCHEDULE_DIRECTIVE = "-- schedule:"


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and p.name[:-4] != CHAIN)


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--")).strip()


def sql_for(name: str, as_of: dt.date | str = "2025-05-15", ahead: int = 8, **params: object) -> str:
    """The SQL text of job ``name`` with the run date's periods filled in."""
    cur = period_of(as_of)
    end = cur.plus(ahead)
    values = {"as_of": as_date(as_of).isoformat(), "cy": cur.year, "cq": cur.quarter, "ey": end.year,
              "eq": end.quarter, **{k: (v.isoformat() if isinstance(v, dt.date) else v) for k, v in params.items()}}
    chain = _strip_comments(_text(CHAIN))
    raw = _text(name)
    first = raw.splitlines()[0] if raw else ""
    if first.startswith(SCHEDULE_DIRECTIVE):
        chain = chain.replace("FROM prev_plan", f"FROM ({first[len(SCHEDULE_DIRECTIVE):].strip()}) prev_plan")
    body = _strip_comments(raw)
    if body[:4].upper() == "WITH":
        sql = f"WITH {chain},\n{body[4:].lstrip()}"
    else:
        sql = f"WITH {chain}\n{body}"
    return Template(sql).substitute(values)
