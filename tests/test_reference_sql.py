"""Manifest and rollout jobs compared with their reference SQL, run by DuckDB on the same tables."""

import datetime as dt
import os

import duckdb
import pytest

from paystats.plans import bank_metrics, calendar, inventory, reports
from paystats.sources.pages import TEXT_RECORDS_SQL
from paystats.streaming import ingest

CASES = {
    "file_routing": (inventory.file_routing_job, inventory.FILE_ROUTING_SQL),
    "file_inventory": (inventory.file_inventory_job, inventory.FILE_INVENTORY_SQL),
    "month_from_filename": (bank_metrics.month_from_filename_job, bank_metrics.MONTH_FROM_FILENAME_SQL),
    "go_live_timeline": (calendar.go_live_timeline_job, calendar.GO_LIVE_TIMELINE_SQL),
    "text_records": (reports.text_records_job, TEXT_RECORDS_SQL),
    "stream_landing_audit": (ingest.stream_landing_audit_job, ingest.STREAM_LANDING_AUDIT_SQL),
}


def plain(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def duck_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("report_files", "rollout", "page_text"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, sorted((tuple(plain(v) for v in r) for r in cur.fetchall()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    job, sql = CASES[name]
    df = job(spark, root)
    cols, want = duck_rows(root, sql)
    got = sorted((tuple(plain(v) for v in r) for r in df.select(*cols).collect()), key=repr)
    assert got == want
