"""Seeded generator of small, deliberately dirty raw tables.

Everything here is made up for the tests: ids, names and amounts are random,
values are drawn from small sets so ties are common, and every kind of dirt
the landing data can carry appears (NULL ids and dates, case and spacing
variants, unknown keys, repeated keys and rows, negative and zero money).
"""

from __future__ import annotations

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq

EVENT_TYPES = ["impression", "click", "form_fill", "meeting_booked", "Click", " form_fill", "MEETING_BOOKED",
               "webinar_attended", None]
CHANNELS = ["linkedin", "google", "email", "display", "content", "LinkedIn", "Email ", None]
INDUSTRIES = ["Technology", "Retail", "Healthcare", "tech", None]
MONEY = [None, 0.0, 100.0, 250.5, 250.5, 999.99, -5.0]


def _maybe(rng, value, p=0.05):
    return None if rng.random() < p else value


def generate(folder: str, seed: int, events: int = 1500) -> str:
    rng = random.Random(seed)
    os.makedirs(folder, exist_ok=True)
    clients = [f"client_{i}" for i in range(4)]
    campaigns, accounts = [], []
    for i in range(30):
        cid = f"camp_{i}"
        row = (cid, rng.choice(clients), rng.choice(CHANNELS), rng.choice(["Spring", "Ärger ", None]),
               dt.date(2024, 1, 1) + dt.timedelta(days=rng.randrange(900)), None, rng.choice(MONEY))
        campaigns.append(row)
        if rng.random() < 0.1:
            campaigns.append(row if rng.random() < 0.5 else row[:6] + (rng.choice(MONEY),))
    campaigns.append((None, "client_0", "email", "x", None, None, 1.0))
    campaigns.append(("camp_x", None, "email", "x", None, None, 1.0))
    for i in range(60):
        row = (f"acc_{i}", rng.choice(["Acme", "Beta Co", None, " Gamma"]), rng.choice(INDUSTRIES),
               rng.choice([None, -1, 0, 12, 500]), rng.choice(clients))
        accounts.append(row)
        if rng.random() < 0.08:
            accounts.append(row if rng.random() < 0.5 else (row[0], "Renamed") + row[2:])
    accounts.append((None, "Nobody", "Retail", 3, "client_1"))
    accounts.append(("acc_none", "Nobody", "Retail", 3, None))
    rows = []
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    for i in range(events):
        loaded = base + dt.timedelta(hours=rng.randrange(3 * 365 * 24))
        lateness = rng.choice([0, 0, 0, 1, 20, 120, 400])
        date = (loaded - dt.timedelta(days=lateness)).date()
        if rng.random() < 0.02:
            date = date.replace(year=date.year + 30)
        campaign = rng.choice([f"camp_{rng.randrange(32)}", "camp_ghost"])
        account = rng.choice([f"acc_{rng.randrange(64)}", "acc_ghost"])
        row = [f"evt_{i}", _maybe(rng, campaign), _maybe(rng, rng.choice(clients)), _maybe(rng, date),
               rng.choice(EVENT_TYPES), _maybe(rng, account), rng.choice(MONEY), loaded]
        rows.append(row)
        if rng.random() < 0.03:
            rows.append(list(row))
        if rng.random() < 0.02:
            rows.append(row[:6] + [rng.choice(MONEY), loaded + dt.timedelta(days=3)])
    spend = []
    for i in range(400):
        spend.append((rng.choice([f"camp_{rng.randrange(32)}", None, "camp_ghost"]),
                      _maybe(rng, dt.date(2025, 1, 1) + dt.timedelta(days=rng.randrange(300))),
                      _maybe(rng, rng.choice([10.0, 12.5, -3.0, 0.0]))))

    def write(name, schema, data):
        cols = list(zip(*data))
        table = pa.table({f.name: pa.array(list(c), type=f.type) for f, c in zip(schema, cols)}, schema=schema)
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))

    s, d, f, i32 = pa.string(), pa.date32(), pa.float64(), pa.int32()
    write("raw_events", pa.schema([("event_id", s), ("campaign_id", s), ("client_id", s), ("event_date", d),
                                   ("event_type", s), ("account_id", s), ("revenue_influenced", f),
                                   ("loaded_at", pa.timestamp("us", tz="UTC"))]), rows)
    write("raw_campaigns", pa.schema([("campaign_id", s), ("client_id", s), ("channel", s), ("campaign_name", s),
                                      ("start_date", d), ("end_date", d), ("budget", f)]), campaigns)
    write("raw_accounts", pa.schema([("account_id", s), ("account_name", s), ("industry", s),
                                     ("employee_count", i32), ("client_id", s)]), accounts)
    write("raw_ad_spend", pa.schema([("campaign_id", s), ("spend_date", d), ("spend_amount", f)]), spend)
    return folder
