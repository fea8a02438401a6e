"""WARC archives of web pages with a two-level capture index.

Pages are written as WARC 1.1 records, one gzip member each, by many tasks.
Captures are indexed by URL with the host reversed, so that pages of a domain
lie together. The sorted captures fill compressed blocks; a sparse directory
holds the first capture of each block. To read a page, the directory and then
the block are searched by bisection, and only the record's own bytes are read.

A folder holds ``records/`` (archives), ``blocks/`` (index) and ``directory/``
(Parquet). A task that is repeated writes a new file; files of lost attempts
are never referred to.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow.parquet as pq
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.written import new_folder, written

#: Captures in a block of the index.
BLOCK_CAPTURES = 2000
CAPTURE_SCHEMA = "url_key string, id string, file string, start long, length long"
_GZIP = 31


def url_key(url: str) -> Column:
    """The key that sorts a URL: host labels reversed, then path and query.

    Scheme, user, port and the fragment are dropped, and control characters and
    blanks are replaced. Null counts as an empty URL.
    """
    clean = F.regexp_replace(F.coalesce(url, F.lit("")), r"[\x00-\x20\x7F]", "%20")
    parts = r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)(?::[0-9]*)?([^#]*)"
    host = F.lower(F.regexp_extract(clean, parts, 1))
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.regexp_extract(clean, parts, 2))


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 of the SHA-1, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def first_copies(pages: DataFrame, key: str, payload: str, least_bytes: int = 0) -> DataFrame:
    """(``_copy``, ``_first``): pages whose payload of at least ``least_bytes`` equals that of a page with a smaller key."""
    body = F.coalesce(payload, F.lit(""))
    digests = pages.where(F.octet_length(body) >= least_bytes).select(F.col(key).alias("_copy"), F.sha1(body.cast("binary")).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("_copy").alias("_first"), F.count("*").alias("n")).where("n > 1")
    return digests.join(firsts, "digest").where(F.col("_copy") > F.col("_first")).select("_copy", "_first")


def _record(page_id: str, url: str, payload: bytes, first: str | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that refers to the first copy."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first else http + payload
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if first else 'response'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {''.join(c if c > ' ' and c != chr(127) else '%20' for c in url)}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if first:
        headers += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <urn:page:{first}>",
        ]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _packed(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, _GZIP)
    return packer.compress(data) + packer.flush()


def parse_record(data: bytes) -> dict[str, object]:
    """Type, refers_to, payload (None for a revisit), payload_bytes and payload_digest of a record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    out = {"record_type": headers["WARC-Type"], "refers_to": None, "payload": payload}
    if headers["WARC-Type"] == "revisit":
        sizes = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
        refers_to = headers["WARC-Refers-To"].removeprefix("<urn:page:").removesuffix(">")
        return out | {
            "refers_to": refers_to,
            "payload": None,
            "payload_bytes": int(sizes["Content-Length"]),
            "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
        }
    return out | {"payload_bytes": len(payload), "payload_digest": payload_digest(payload)}


@lru_cache(maxsize=64)
def _opened(path: str):
    system, own = arrow_fs.FileSystem.from_uri(path)
    return system.open_input_file(own)


def _read_range(path: str, start: int, length: int) -> bytes:
    file = _opened(path)
    return zlib.decompress(file.read_at(length, start), _GZIP)


def write_archive(pages: DataFrame, folder: str, date: str, key: str = "page_id", url: str = "url", payload: str = "html") -> None:
    """Write every page into archives below ``folder`` and index them.

    Of pages with equal payloads, the one with the smallest key is stored as a
    response and the others as revisits of it. Null payloads count as empty and
    null URLs as the empty URL. Keys are whole numbers without nulls; pages that
    repeat a key are separate records, of which reading finds the first.
    """
    repeats = first_copies(pages, key, payload).distinct()
    rows = (
        pages.select(F.col(key), F.coalesce(url, F.lit("")).alias("url"), url_key(url).alias("url_key"), F.coalesce(payload, F.lit("")).alias("payload"))
        .join(repeats, F.col(key) == F.col("_copy"), "left")
        .select(F.col(key).cast("string").alias("id"), "url", "url_key", "payload", F.col("_first").cast("string").alias("first"))
    )
    system, root = arrow_fs.FileSystem.from_uri(folder)
    for part in ("records", "blocks"):
        system.create_dir(f"{root}/{part}")

    def write_records(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path = f"{folder}/records/{uuid.uuid4().hex}.warc.gz"
        system, own = arrow_fs.FileSystem.from_uri(path)
        start = 0
        with system.open_output_stream(own, compression=None) as out:
            for frame in frames:
                captures = []
                for row in frame.itertuples(index=False):
                    first = None if pd.isna(row.first) else row.first
                    data = _packed(_record(row.id, row.url, row.payload.encode("utf-8", "surrogatepass"), first, date))
                    out.write(data)
                    captures.append((row.url_key, row.id, path, start, len(data)))
                    start += len(data)
                yield pd.DataFrame(captures, columns=["url_key", "id", "file", "start", "length"])

    def write_blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path = f"{folder}/blocks/{uuid.uuid4().hex}.gz"
        system, own = arrow_fs.FileSystem.from_uri(path)
        start = 0
        with system.open_output_stream(own, compression=None) as out:
            for frame in frames:
                blocks = []
                for begin in range(0, len(frame), BLOCK_CAPTURES):
                    part = frame.iloc[begin : begin + BLOCK_CAPTURES]
                    lines = ["\t".join(map(str, row)) for row in part.itertuples(index=False)]
                    data = _packed("\n".join(lines).encode("utf-8", "surrogatepass"))
                    out.write(data)
                    blocks.append((*part.iloc[0][["url_key", "id"]], *part.iloc[-1][["url_key", "id"]], path, start, len(data)))
                    start += len(data)
                yield pd.DataFrame(blocks, columns=["url_key", "id", "last_key", "last_id", "file", "start", "length"])

    captures = written(rows.mapInPandas(write_records, CAPTURE_SCHEMA), "captures")
    ordered = captures.repartitionByRange("url_key", "id").sortWithinPartitions("url_key", "id")
    directory = ordered.mapInPandas(write_blocks, "url_key string, id string, last_key string, last_id string, file string, start long, length long")
    directory.write.parquet(f"{folder}/directory")


def read_pages(wanted: DataFrame, folder: str, key: str = "page_id", url: str = "url") -> DataFrame:
    """Look up pages by URL and key: ``key``, record_type, refers_to, payload, payload_bytes, payload_digest.

    The wanted captures are sorted like the index, so a task opens each block
    once and loads only the part of the directory that its captures need.
    Captures that the archive lacks are left out. A revisit has no payload of its
    own; its size and digest are those of the page it refers to.
    """

    def look_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, directory_path = arrow_fs.FileSystem.from_uri(f"{folder}/directory")
        block_at, block = None, []
        for frame in frames:
            if frame.empty:
                continue
            needed = [("url_key", "<=", frame["url_key"].iloc[-1]), ("last_key", ">=", frame["url_key"].iloc[0])]
            table = pq.read_table(directory_path, filesystem=system, filters=needed).to_pandas().sort_values(["url_key", "id"])
            firsts, places = list(zip(table["url_key"], table["id"])), list(zip(table["file"], table["start"], table["length"]))
            for begin in range(0, len(frame), 200):
                found = []
                for capture in zip(*(frame[c].iloc[begin : begin + 200] for c in ("url_key", "id"))):
                    at = bisect_right(firsts, capture) - 1
                    if at < 0:
                        continue
                    if places[at] != block_at:
                        lines = _read_range(*places[at]).decode("utf-8", "surrogatepass").split("\n")
                        block_at, block = places[at], [tuple(line.split("\t")) for line in lines]
                    line = bisect_right(block, capture)
                    if line < len(block) and block[line][:2] == capture:
                        _, _, path, start, length = block[line]
                        found.append({"id": capture[1]} | parse_record(_read_range(path, int(start), int(length))))
                yield pd.DataFrame(found, columns=["id", "record_type", "refers_to", "payload", "payload_bytes", "payload_digest"])

    captures = wanted.select(url_key(url).alias("url_key"), F.col(key).cast("string").alias("id"))
    ordered = captures.repartitionByRange("url_key", "id").sortWithinPartitions("url_key", "id")
    schema = "id string, record_type string, refers_to string, payload binary, payload_bytes long, payload_digest string"
    kind = wanted.schema[key].dataType
    return ordered.mapInPandas(look_up, schema).select(
        F.col("id").cast(kind).alias(key), "record_type", F.col("refers_to").cast(kind).alias("refers_to"), "payload", "payload_bytes", "payload_digest"
    )


def archived(pages: DataFrame, date: str) -> DataFrame:
    """Write pages to a new archive in the shared folder and read all of them back."""
    folder = new_folder(pages.sparkSession, "archive")
    write_archive(pages, folder, date)
    return read_pages(pages, folder)
