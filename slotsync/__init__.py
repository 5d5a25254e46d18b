"""slotsync: keeps a manufacturing build schedule in step with an export feed of
build slots, as Spark jobs.

The feed is scoped, cleaned and limited to a nine-quarter horizon, enriched
from two lookups, and upserted into the existing schedule while the columns
planners own are kept; the result is published as a dated snapshot. Around
that refresh sit reports on what it changes, on feed quality, on workload and
on the history of published schedules, plus workbook ingestion and streaming
variants. See ``slotsync.jobs`` for runnable jobs.
"""
