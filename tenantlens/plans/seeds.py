"""Each account's latest month before the months that a refresh recomputes.

A refresh of the stored trend needs these counts as previous values.  They are
kept in a small table of one row per account beside the trend.  When the cutoff
moves on, the months that it passed since are read beside it, and once they are
more than ``MONTHS_BESIDE``, the table is made anew.  So the work of a refresh
does not grow with the stored history, and few refreshes write all accounts.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlens.functions.columns import date_literal
from tenantlens.sources.storage import PartitionedTable, read_record, write_text

_ROW = ["event_month", "total_events"]
MONTHS_BESIDE = 6


class AccountSeeds:
    """The latest dated month before a cutoff, per ``keys``, of a stored trend,
    and perhaps earlier ones.

    The table of seeds belongs to one version of the trend.  If anything else
    has written the trend since, the seeds are taken from all its history again.
    """

    def __init__(self, trend: PartitionedTable, keys: list[str]):
        self.trend, self.keys = trend, keys
        self.spark, self.folder = trend.spark, trend.path + "__seeds"
        self.record = None

    def before(self, stored: DataFrame, cutoff: dt.date) -> DataFrame:
        """The seeds for a refresh of ``stored`` from ``cutoff`` on: the keys, event_month and total_events.
        Besides its latest month before the cutoff, earlier months of an account may be among them."""
        known = read_record(self.spark, self.folder + "/current") or {}
        if known.get("version") != self.trend.version() or known["cutoff"] > cutoff.isoformat():
            known = {}
        if known.get("cutoff") != cutoff.isoformat():
            rows = stored.where(F.col("event_month") < date_literal(cutoff)).select(*self.keys, *_ROW)
            if known:
                made = dt.date.fromisoformat(known["cutoff"])
                rows = rows.where(F.col("event_month") >= date_literal(made)).unionByName(self._read(known, stored))
                if 12 * (cutoff.year - made.year) + cutoff.month - made.month <= MONTHS_BESIDE:
                    self.record = known
                    return rows
            latest = rows.groupBy(*self.keys).agg(
                F.max("event_month").alias("event_month"), F.max_by("total_events", "event_month").alias("total_events"))
            # The two places take turns, so the rows in use are never overwritten.
            known = {"cutoff": cutoff.isoformat(), "place": 1 - known.get("place", 1)}
            latest.write.mode("overwrite").parquet(f"{self.folder}/{known['place']}")
        self.record = known
        return self._read(known, stored)

    def keep(self) -> None:
        """Keep the seeds for the next refresh, after the trend was written."""
        write_text(self.spark, self.folder + "/current", json.dumps(self.record | {"version": self.trend.version()}))

    def _read(self, record: dict, stored: DataFrame) -> DataFrame:
        schema = stored.select(*self.keys, *_ROW).schema
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{record['place']}")
