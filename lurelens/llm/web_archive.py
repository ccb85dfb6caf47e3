"""Web archives in ZIP packages: write WARC records, read them back by byte range.

A package is a ZIP file whose members are stored as they are: an archive of WARC
records, each compressed on its own, and an index of their places. A reader finds both
through the central directory (ZIP64 included) and fetches single records by range,
without unpacking anything.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO, NamedTuple
from urllib.parse import quote, unquote

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurelens.sources.tables import materialize, new_work_dir, read_table

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
PACKAGE_BYTES = 1 << 30
READ_BYTES = 8 << 20
SALTS = 16
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def arrow_uri(uri: str) -> str:
    """The address of a file or folder as Arrow takes it; Spark's names for S3 are its own."""
    scheme, mark, rest = uri.partition("://")
    return f"s3://{rest}" if mark and scheme in ("s3a", "s3n") else uri


class Member(NamedTuple):
    name: str
    offset: int  # of the member's first byte in the file
    size: int


def stored_members(f: BinaryIO, size: int) -> list[Member]:
    """Members of a ZIP file that are stored uncompressed, from its directory at the end."""
    tail_at = max(0, size - 65557)  # the end record with the longest comment
    f.seek(tail_at)
    tail = f.read(size - tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    count, length, at = struct.unpack("<HII", tail[end + 10:end + 20])
    if 0xFFFF == count or 0xFFFFFFFF in (length, at):
        f.seek(tail_at + end - 20)
        locator = f.read(20)
        if locator[:4] != b"PK\6\7":
            raise ValueError("ZIP64 end locator is missing")
        f.seek(struct.unpack("<Q", locator[8:16])[0])
        count, length, at = struct.unpack("<QQQ", f.read(56)[32:56])
    f.seek(at)
    directory, place, members = f.read(length), 0, []
    for _ in range(count):
        method, = struct.unpack("<H", directory[place + 10:place + 12])
        packed, full, name_size, extra_size, comment_size = struct.unpack("<IIHHH", directory[place + 20:place + 34])
        header, = struct.unpack("<I", directory[place + 42:place + 46])
        name = directory[place + 46:place + 46 + name_size].decode()
        extra = directory[place + 46 + name_size:place + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, n = struct.unpack("<HH", extra[:4])
            if kind == 1:  # ZIP64: only the fields that don't fit above, in this order
                wide = iter(struct.unpack(f"<{n // 8}Q", extra[4:4 + n // 8 * 8]))
                full, packed, header = (next(wide) if v == 0xFFFFFFFF else v for v in (full, packed, header))
            extra = extra[4 + n:]
        if method == 0:
            f.seek(header + 26)
            own_name, own_extra = struct.unpack("<HH", f.read(4))
            members.append(Member(name, header + 30 + own_name + own_extra, packed))
        place += 46 + name_size + extra_size + comment_size
    return members


def warc_record(key: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One response, or one revisit that leaves out the payload but keeps the length in its HTTP header."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:record:{quote(key or '')}>", "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else None, "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": SAME_PAYLOAD if refers_to is not None else None, "WARC-Refers-To": f"<urn:record:{quote(refers_to)}>" if refers_to is not None else None,
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None).encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Header fields, payload and its length and digest; a revisit has the figures of the payload it stands for."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(next(line.split(b":")[1] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")))
    own, refers_to = (unquote(fields[f][12:-1]) or None if f in fields else None for f in ("WARC-Record-ID", "WARC-Refers-To"))
    revisit = fields["WARC-Type"] == "revisit"
    digest = fields["WARC-Payload-Digest"][5:] if revisit else base64.b32encode(hashlib.sha1(payload).digest()).decode()
    if not revisit and (len(payload) != size or f"sha1:{digest}" != fields["WARC-Payload-Digest"]):
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    return {"id": own, "url": fields.get("WARC-Target-URI"), "payload_bytes": size, "payload_digest": digest,
            "record_type": fields["WARC-Type"], "refers_to": refers_to, "payload": None if revisit else payload}


def write_packages(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", min_revisit_bytes: int = 0) -> DataFrame:
    """Write one record per row into packages under ``folder``; returns (path, records) of the packages.

    Of records with equal payloads of at least ``min_revisit_bytes`` bytes the one with
    the largest id is the response and the others are revisits of it; where several
    rows repeat that id, each is a response. A null payload is an empty one. Only
    packages of finished tasks are listed, so a retried task leaves no double records.
    """
    rows = pages.select(F.col(id_col).alias("_id"), F.col(url_col).cast("string").alias("url"), F.coalesce(payload_col, F.lit("")).alias("payload")).withColumn("digest", F.sha1("payload"))
    repeated = materialize(rows.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest").agg(F.max("_id").alias("response"), F.count("*").alias("n"))
                           .where("n > 1").select("digest", "response"), "repeated-payloads")
    # Salts spread a payload that very many pages share, in case the join has to shuffle.
    salted = repeated.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    typed = (rows.withColumn("salt", F.pmod(F.xxhash64("_id"), F.lit(SALTS)).cast("int")).join(salted, ["digest", "salt"], "left")
             .select(F.col("_id").cast("string").alias("id"), "url", "payload", "digest", F.when(~F.col("_id").eqNullSafe(F.col("response")), F.col("response")).cast("string").alias("refers_to")))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = pafs.FileSystem.from_uri(arrow_uri(folder))
        system.create_dir(root, recursive=True)
        package = None
        for batch in batches:
            for row in batch.itertuples(index=False):
                if package is None:
                    name, places, at = f"{uuid.uuid4().hex}.wacz", [], 0
                    out = system.open_output_stream(f"{root}/{name}")
                    package = zipfile.ZipFile(out, "w", zipfile.ZIP_STORED)
                    member = package.open(ARCHIVE, "w", force_zip64=True)
                digest = base64.b32encode(bytes.fromhex(row.digest)).decode()
                record = gzip.compress(warc_record(row.id, row.url, row.payload.encode(), digest, row.refers_to, date), 5, mtime=0)
                member.write(record)
                places.append(json.dumps({"id": row.id, "offset": at, "length": len(record)}))
                at += len(record)
                if at >= PACKAGE_BYTES:
                    yield finish(package, member, out, places, name)
                    package = None
        if package is not None:
            yield finish(package, member, out, places, name)

    def finish(package: zipfile.ZipFile, member: BinaryIO, out: BinaryIO, places: list[str], name: str) -> pd.DataFrame:
        member.close()
        package.writestr(INDEX, "\n".join(places))
        package.close()
        out.close()
        return pd.DataFrame({"path": [f"{folder}/{name}"], "records": [len(places)]})

    return materialize(typed.mapInPandas(write, "path string, records long"), "packages")


def locate_records(packages: DataFrame) -> DataFrame:
    """(path, start, length) of every record of the packages at ``path``, from their indexes."""
    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch["path"]):
            system, name = pafs.FileSystem.from_uri(arrow_uri(path))
            with system.open_input_file(name) as f:
                members = {m.name: m for m in stored_members(f, f.size())}
                index = f.read_at(members[INDEX].size, members[INDEX].offset)
            places = [json.loads(line) for line in index.splitlines()]
            yield pd.DataFrame({"path": path, "start": [members[ARCHIVE].offset + p["offset"] for p in places], "length": [p["length"] for p in places]})

    return packages.select("path").repartition("path").mapInPandas(locate, "path string, start long, length long")


def read_records(packages: DataFrame, with_payload: bool = True) -> DataFrame:
    """Every record of the packages: id, url, payload_bytes, payload_digest, record_type, refers_to, payload.

    Tasks share the records out by package and stretch of about READ_BYTES, and read
    neighbouring ones with one request. A revisit has no payload of its own. In ``url``,
    characters that a URI can't hold are percent-encoded.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.sort_values(["path", "start"])
            stretch = (batch["start"] // READ_BYTES).astype(str) + batch["path"]
            for _, rows in batch.groupby(stretch, sort=False):
                system, name = pafs.FileSystem.from_uri(arrow_uri(rows["path"].iloc[0]))
                low = int(rows["start"].iloc[0])
                with system.open_input_file(name) as f:
                    data = f.read_at(int(rows["start"].iloc[-1] + rows["length"].iloc[-1]) - low, low)
                found = [parse_record(gzip.decompress(data[s - low:s - low + n])) for s, n in zip(rows["start"], rows["length"], strict=True)]
                frame = pd.DataFrame(found, columns=["id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])
                yield frame if with_payload else frame.assign(payload=None)

    places = locate_records(packages).repartition("path", F.floor(F.col("start") / READ_BYTES))
    return places.mapInPandas(read, "id string, url string, payload_bytes long, payload_digest string, record_type string, refers_to string, payload binary")


def archive_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and read the archives back: page_id, payload_bytes, payload_digest, record_type, refers_to, url."""
    packages = write_packages(read_table(spark, data_dir, "pages"), new_work_dir(spark, "web-archive"))
    return read_records(packages, with_payload=False).select(
        F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to"), "url")
