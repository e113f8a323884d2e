"""Converting legacy ARC archives to WARC, and reading WARC archives.

An ARC archive starts with a version block, whose last line names the fields of the header lines
that follow. Each record is such a line and as many bytes as the line declares. The converter gives
every record what WARC asks for: an identifier, a timestamp, a type and digests. Records whose payload
occurs earlier become ``revisit`` records that refer to the first.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from paystats.llm.tables import prepare_workers, stored
from paystats.session import work_dir

# Header fields by version, for archives whose version block doesn't name them.
ARC_FIELDS = {
    "1": ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"],
    "2": ["URL", "IP-address", "Archive-date", "Content-type", "Result-code", "Checksum", "Location", "Offset", "Filename", "Archive-length"],
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Archives are written in files of this many records at most. Larger records than FILE_BYTES / FILE_RECORDS go to
# files of their own, with fewer records, so that no file is much larger than FILE_BYTES.
FILE_RECORDS, FILE_BYTES = 5_000, 1_000_000_000
_END = "\r\n\r\n"


def digest(data: bytes) -> str:
    """SHA-1 in upper-case base 32."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_uri(archive_id: int | None, record: int, payload_digest: str) -> str:
    """The identifier of an archive's record; the same input always gives the same identifier.

    The digest tells records apart whose archives share an archive_id or have none.
    """
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{archive_id}/{record}/{payload_digest}')}>"


def arc_records(archive: bytes) -> Iterator[dict]:
    """The records of an ARC archive: url, date (ISO), ip, content_type, http (header) and payload.

    Raises ValueError if a header line doesn't have its version's fields or a record is cut short.
    """
    at, fields = 0, None
    while at < len(archive):
        end = archive.find(b"\n", at)
        if end == at:  # records are separated by line ends
            at += 1
            continue
        line = archive[at:end if end >= 0 else len(archive)].decode("utf-8", "replace")
        if fields is None or line.startswith("filedesc://"):
            parts = line.split(" ")
        else:  # a URL may hold spaces, the other fields can't
            parts = line.rsplit(" ", len(fields) - 1)
            if len(parts) != len(fields):
                raise ValueError(f"header line without {len(fields)} fields: {line[:200]!r}")
        if end < 0 or not parts[-1].isdigit() or end + 1 + int(parts[-1]) > len(archive):
            raise ValueError(f"record cut short: {line[:200]!r}")
        at = end + 1 + int(parts[-1])
        body = archive[end + 1:at]
        if line.startswith("filedesc://"):
            about = body.decode("utf-8", "replace").split("\n")
            fields = about[1].split() if len(about) > 1 and about[1].strip() else ARC_FIELDS[about[0].split(" ")[0]]
            continue
        if fields is None:
            raise ValueError("no version block at the start")
        header = dict(zip(fields, parts))
        split = re.search(rb"\r?\n\r?\n", body) if body.startswith(b"HTTP/") else None
        cut = split.end() if split else 0
        yield {"url": header["URL"], "ip": header["IP-address"], "content_type": header["Content-type"],
               "date": datetime.strptime(header["Archive-date"][:14].ljust(14, "0"), "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ"),
               "http": body[:cut], "payload": body[cut:]}


def _parse_arc(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [{"archive_id": archive_id, "record": n, **record, "payload_digest": digest(record["payload"])}
                for archive_id, content in zip(batch["archive_id"].astype("Int64"), batch["content"])
                for n, record in enumerate(arc_records(content))]
        columns = ["archive_id", "record", "url", "ip", "content_type", "date", "http", "payload", "payload_digest"]
        yield pd.DataFrame(rows, columns=columns).astype({"archive_id": "Int64"})


def warc_record(row: dict) -> bytes:
    """A WARC record without its closing line ends. ``first_id`` and ``first_record`` name what it revisits."""
    archive_id = None if pd.isna(row["archive_id"]) else int(row["archive_id"])
    revisit = not pd.isna(row["first_record"])
    kind = "revisit" if revisit else "response" if row["http"] else "resource"
    block = row["http"] if revisit else row["http"] + row["payload"]
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {record_uri(archive_id, row['record'], row['payload_digest'])}", f"WARC-Date: {row['date']}",
             f"WARC-Target-URI: {row['url']}", f"WARC-IP-Address: {row['ip']}", f"WARC-Payload-Digest: sha1:{row['payload_digest']}",
             f"WARC-Block-Digest: sha1:{digest(block)}", f"X-Source-Record: {'' if archive_id is None else archive_id}/{row['record']}"]
    if revisit:
        lines += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: {record_uri(int(row['first_id']), int(row['first_record']), row['payload_digest'])}"]
    kind_of_block = "application/http; msgtype=response" if row["http"] else row["content_type"]
    lines += [f"Content-Type: {kind_of_block}", f"Content-Length: {len(block)}"]
    return ("\r\n".join(lines) + _END).encode() + block


def _to_warc(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"record": [warc_record(row) for row in batch.to_dict("records")]})


def convert_arc(archives: DataFrame, least_revisit_bytes: int = 0) -> str:
    """Convert ARC archives (archive_id, content) to WARC files and return their folder.

    Of records with equal payloads of at least ``least_revisit_bytes``, the one with the smallest
    archive_id (then record number) is written in full, and the others refer to it. An archive that
    is delivered twice is written twice, with the same identifiers. Archives without content or
    records give nothing; those without an archive_id are written in full unless others hold
    the payload. A damaged archive stops the conversion.
    """
    spark = archives.sparkSession
    prepare_workers(spark)
    columns = ("archive_id long, record int, url string, ip string, content_type string, date string, "
               "http binary, payload binary, payload_digest string")
    records = archives.select(F.col("archive_id").cast("long").alias("archive_id"), "content").where("content is not null").mapInPandas(_parse_arc, columns)
    size = F.octet_length("http") + F.octet_length("payload")
    index = stored(records.select("payload_digest", "archive_id", "record", F.octet_length("payload").alias("payload_bytes"), size.alias("size")), "digests")
    largest = index.agg(F.max("size")).first()[0] or 0
    known = index.where(F.col("payload_bytes") >= least_revisit_bytes).select("payload_digest", "archive_id", "record")
    first = (known.where("archive_id is not null").groupBy("payload_digest")
             .agg(F.min("archive_id").alias("first_id"), F.count("*").alias("n")).where("n > 1"))
    first = (known.join(first, "payload_digest").where("archive_id = first_id").groupBy("payload_digest", "first_id")
             .agg(F.min("record").alias("first_record")))
    itself = F.col("archive_id").eqNullSafe(F.col("first_id")) & (F.col("record") == F.col("first_record"))
    again = stored(known.join(first, "payload_digest").where(~itself).select(
        "archive_id", "record", "payload_digest", "first_id", "first_record").distinct(), "revisits")
    same = (records["archive_id"].eqNullSafe(again["archive_id"]) & (records["record"] == again["record"])
            & (records["payload_digest"] == again["payload_digest"]))
    marked = records.join(again, same, "left").select(
        records["*"], "first_id", "first_record")
    folder = work_dir(spark, "warc")

    def write(rows: DataFrame, file_records: int) -> None:
        (rows.mapInPandas(_to_warc, "record binary").select(F.col("record").cast("string"))
         .write.mode("append").option("lineSep", _END).option("maxRecordsPerFile", file_records).text(folder))

    usual = FILE_BYTES // FILE_RECORDS
    write(marked.where(size <= usual) if largest > usual else marked, FILE_RECORDS)
    if largest > usual:
        write(marked.where(size > usual), max(1, FILE_BYTES // largest))
    return folder


def warc_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields in lower case, block) of each record of a WARC archive."""
    at = 0
    while at < len(archive):
        end = archive.index(b"\r\n\r\n", at)
        lines = archive[at:end].decode().split("\r\n")
        header = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
        at = end + 4 + int(header["content-length"])
        yield header, archive[end + 4:at]
        at += 4


def _read_warc(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for content in batch["content"]:
            rows = []
            for header, block in warc_records(content):
                archive_id, _, record = header["x-source-record"].partition("/")
                split = re.search(rb"\r?\n\r?\n", block) if block.startswith(b"HTTP/") else None
                payload = block[split.end() if split else 0:]
                full = header["warc-type"] != "revisit"
                if full and f"sha1:{digest(payload)}" != header["warc-payload-digest"]:
                    raise ValueError(f"payload of {header['warc-record-id']} doesn't match its digest")
                rows.append((int(archive_id) if archive_id else None, int(record), header["warc-record-id"], header["warc-type"], header["warc-target-uri"],
                             header["warc-date"], header["warc-payload-digest"].removeprefix("sha1:"), len(payload) if full else None, header.get("warc-refers-to")))
            columns = ["archive_id", "record", "record_id", "record_type", "url", "date", "payload_digest", "payload_bytes", "refers_to_record"]
            yield pd.DataFrame(rows, columns=columns).astype({"archive_id": "Int64", "payload_bytes": "Int64"})


def read_warc(spark, folder: str) -> DataFrame:
    """An index of the WARC files of a folder, one row per record, with payload digests verified.

    A revisit has the size of the payload that it refers to, and the archive_id of that record in
    ``refers_to``. Both are looked up by the identifier of the first record.
    """
    prepare_workers(spark)
    columns = ("archive_id long, record int, record_id string, record_type string, url string, date string, "
               "payload_digest string, payload_bytes long, refers_to_record string")
    index = stored(spark.read.format("binaryFile").load(folder).select("content").mapInPandas(_read_warc, columns), "index")
    wanted = index.select(F.col("refers_to_record").alias("record_id")).where("record_id is not null").distinct()
    first = index.where("record_type <> 'revisit'").join(wanted, "record_id", "left_semi").select(
        F.col("record_id").alias("refers_to_record"), F.col("archive_id").alias("refers_to"), F.col("payload_bytes").alias("full_bytes")).distinct()
    return index.join(first, "refers_to_record", "left").withColumn("payload_bytes", F.coalesce("payload_bytes", "full_bytes")).drop("full_bytes")
