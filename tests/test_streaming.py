"""Each streaming ingestion, run to the end of its input, equals its batch counterpart."""

import datetime as dt
import os

import pytest

from paystats.plans import loads, portal, reports
from paystats.session import require_local
from paystats.sources.landing import Landing
from paystats.streaming import files as file_streams
from paystats.streaming import ingest

from helpers import GRID, files, sheet

PAIRS = {
    "page_records": (ingest.stream_page_records_job, reports.text_records_job),
    "portal_normalise": (ingest.stream_portal_normalise_job, portal.normalise_csv_job),
    "bank_ingest": (ingest.stream_bank_ingest_job, loads.incremental_bank_load_job),
}


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_stream_ends_equal_to_batch(spark, data_dir, name):
    sf = os.path.join(data_dir, "sf0.001")
    stream_job, batch_job = PAIRS[name]
    streamed = stream_job(spark, sf)
    batch = batch_job(spark, sf).select(*streamed.columns)
    got, want = streamed.collect(), batch.collect()
    assert want and len(got) == len(want) and sorted(got, key=repr) == sorted(want, key=repr)


BANKS = [f"landing/bank/r0/{i}/upi_member_performance_{month}_2026.xlsx" for i, month in enumerate(["apr", "apr", "xyz"])]


def test_workbooks_split_over_batches_equal_the_batch_load(spark, scratch):
    """Rows arrive one at a time, bodies before headers, with a restart half-way."""
    header = ["Sr. No.", "Bank Name", "Volume (Mn)", "Approved %"]
    first = sheet(BANKS[0], [["Statistics"], header, ["1", "HDFC Bank", "50", "95%"], ["2", "HDFC Bank", "9", "9%"]], 1, "Member banks")
    second = sheet(BANKS[1], [header, ["1", "HDFC Bank", "51", "95%"], ["2", "Axis Bank", "40", "94%"]], 1, "Member banks")
    bad = sheet(BANKS[2], [header, ["1", "HDFC Bank", "52", "95%"]], 1, "Member banks")
    # A sheet without a telling name, read only until the right one arrives
    notes = sheet(BANKS[0], [header, ["1", "Old Bank", "1", "1%"]], 0, "Notes")
    arrivals = notes + (second + bad + first)[::-1]
    landing_dir, store, checkpoint = (os.path.join(scratch, name) for name in ("landing", "store", "checkpoint"))
    table = os.path.join(landing_dir, "sheet_rows.parquet")
    manifest = files(spark, BANKS, start=dt.datetime(2026, 5, 1))
    for part in (arrivals[:5], arrivals[5:]):
        for row in part:
            spark.createDataFrame([row], GRID).coalesce(1).write.mode("append").parquet(table)
        rows = ingest.landing_stream(spark, landing_dir, "sheet_rows", max_files_per_trigger=2)
        ingest.run_to_end(ingest.start_bank_ingest(rows, store, checkpoint))
    # A batch that was repeated after a stop has written its rows twice
    for name in ("extracted", "files"):
        path = os.path.join(store, name)
        stored = spark.read.parquet(path)
        spark.createDataFrame(stored.collect(), stored.schema).write.mode("append").parquet(path)
    batch = loads.incremental_bank_load(Landing.of(
        spark, sheet_rows=spark.createDataFrame(arrivals, GRID), report_files=manifest), os.path.join(scratch, "batch"))
    streamed = ingest.ingested_banks(spark, store, manifest)
    assert sorted(streamed.collect()) == sorted(batch.select(*streamed.columns).collect())
    assert {(r.bank_name, r.volume_mn) for r in streamed.collect()} == {("HDFC Bank", 50.0), ("Axis Bank", 40.0)}
    assert [tuple(r) for r in file_streams.rejected_files(spark, store).collect()] == [(BANKS[2], "bad_month_token")]


def test_clusters_need_a_shared_work_folder():
    for master in ("local", "local[8]", "local[*]"):
        require_local(master)
    for master in ("yarn", "spark://host:7077", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            require_local(master)
