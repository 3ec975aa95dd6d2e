"""Write web captures as WARC archives and read archives back, damaged ones too.

A capture whose payload is already stored becomes a revisit record that
refers to the stored one. The reader checks every record (compression
checksum, block length, payload digest). Where a check fails it searches for
the next gzip member or version line that starts a valid record, goes on from
there and reports the bytes between as a gap. The contents of a member are
searched in the same way, as far as it can be unpacked.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.llm.common import saved, with_group

RECORDS_PER_ARCHIVE = 5000
_PART = 1 << 16
_START = re.compile(rb"\x1f\x8b\x08|(?<![^\n])WARC/1\.[01]\r\n")
_LINE = re.compile(rb"(?<![^\n])WARC/1\.[01]\r\n")
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_BREAK = b"\r\n\r\n"
_ALGORITHMS = {"md5", "sha1", "sha224", "sha256", "sha384", "sha512"}

FOUND = (
    "archive string, start long, end long, record_type string, record_id string, url string, refers_to string, "
    "payload_bytes long, payload_digest string, payload binary, problem string"
)


@dataclass
class Record:
    """One record: its WARC headers (names in lower case), HTTP headers, payload, and whether a digest proves that."""

    headers: dict[str, str]
    http: dict[str, str]
    payload: bytes
    proven: bool = False


def digest(payload: bytes) -> str:
    """SHA-1 in base 32, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _agrees(payload: bytes, stated: str) -> bool | None:
    """Whether a payload has the stated digest (``algorithm:value``, in base 16, 32 or 64); None if that can't be told."""
    name, _, value = stated.partition(":")
    name = name.strip().lower().replace("-", "")
    if name not in _ALGORITHMS:
        return None
    own, value = hashlib.new(name, payload, usedforsecurity=False).digest(), value.strip().rstrip("=")
    coded = base64.b32encode(own).decode().rstrip("="), own.hex().upper()
    return value.upper() in coded or value == base64.b64encode(own).decode().rstrip("=")


def build_record(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """A response record, or a revisit record without the payload if it refers to another."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if refers_to else 'response'}",
        f"WARC-Record-ID: <{record_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        lines.append("WARC-Target-URI: " + quote(url, safe="!#$%&'()*+,/:;=?@[]~"))
    if refers_to:
        lines.append(f"WARC-Refers-To: <{refers_to}>")
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(lines).encode() + _BREAK + block + _BREAK


def _headers(data: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in data.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _parse(data: bytes, at: int) -> tuple[Record, int]:
    """The uncompressed record at a position, and where it ends; ValueError if a check fails."""
    if not _VERSION.match(data, at):
        raise ValueError("no version line")
    body = data.find(_BREAK, at)
    headers = _headers(data[at:body]) if body >= 0 else {}
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("no block length")
    body += len(_BREAK)
    end = body + int(headers["content-length"])
    if data[end : end + len(_BREAK)] != _BREAK:
        raise ValueError("wrong block length")
    block, http = data[body:end], {}
    if headers.get("content-type", "").startswith("application/http"):
        head, _, block = block.partition(_BREAK)
        http = _headers(head)
    agrees = _agrees(block, headers.get("warc-payload-digest", "")) if headers.get("warc-type") == "response" else None
    if agrees is False:
        raise ValueError("wrong payload digest")
    return Record(headers, http, block, bool(agrees)), end + len(_BREAK)


def _member(data: bytes, at: int) -> tuple[bytes, int, str]:
    """Contents of the gzip member at a position, where it ends, and what is wrong with it.

    Of a damaged member, the contents and the end are those before the place where that shows.
    """
    unpack, view, out = zlib.decompressobj(31), memoryview(data), []
    while not unpack.eof:
        if at >= len(data):
            return b"".join(out), at, "member is cut off"
        part, before = view[at : at + _PART], unpack.copy()
        try:
            out.append(unpack.decompress(part))
        except zlib.error:
            try:
                while True:
                    out.append(before.decompress(view[at : at + 1]))
                    at += 1
            except zlib.error:
                return b"".join(out), at, "damaged member"
        at += len(part)
    return b"".join(out), at - len(unpack.unused_data), ""


def _found_at(data: bytes, at: int, packed: bool) -> tuple[list[Record | str], int, str]:
    """Records and problems at a position, where they end, and the problem that calls for a search from here."""
    if not packed or data[at : at + 2] != b"\x1f\x8b":
        try:
            record, end = _parse(data, at)
        except ValueError as e:
            return [], at, str(e)
        return [record], end, ""
    inside, end, problem = _member(data, at)
    found = [f for _, _, f in salvage(inside, packed=False)]
    if problem:
        # Damage garbles all that follows it, so records are sound up to the last one that its digest proves.
        sound = [i for i, f in enumerate(found) if isinstance(f, Record) and (f.proven or problem != "damaged member")]
        found = found[: sound[-1] + 1] if sound else []
    elif found and not any(isinstance(f, Record) for f in found):
        return [], at, str(found[0])
    return found, end, problem


def salvage(data: bytes, packed: bool = True) -> Iterator[tuple[int, int, Record | str]]:
    """Every valid record of an archive with its first and last byte, and each gap with its problem.

    What a gzip member holds has the member's place. Records from a damaged
    member come before the gap that it leaves. Without ``packed`` no gzip
    members are looked for.
    """
    at, lost, problem, read = 0, None, "", 0
    while at < len(data):
        found, end, wrong = _found_at(data, at, packed)
        if (found or not wrong) and lost is not None:
            yield lost, at, problem
            lost = None
        for f in found:
            yield at, end, f
        if not wrong:
            at = end
            continue
        if lost is None:
            lost, problem = at, wrong
        if found:
            read = end  # version lines up to here were seen when the member was unpacked
        following = (_START if packed else _LINE).search(data, at + 1)
        while following and following.start() < read and following[0][:1] == b"W":
            following = _START.search(data, following.end())
        at = following.start() if following else len(data)
    if lost is not None:
        yield lost, len(data), problem


def plan_revisits(pages: DataFrame, key: str = "page_id", html: str = "html", least_bytes: int = 0) -> DataFrame:
    """``id``, ``url``, ``payload`` and ``refers_to`` of each page.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    smallest id is stored (``refers_to`` null) and the others refer to it. A
    null payload is empty; ``url`` may be null.
    """
    payload = F.coalesce(F.encode(html, "UTF-8"), F.lit(b""))
    rows = pages.select(F.col(key).alias("id"), "url", payload.alias("payload")).withColumn("content", F.sha2("payload", 256))
    large = rows.where(F.octet_length("payload") >= least_bytes)
    groups = large.groupBy("content").agg(F.min("id").alias("first"), F.count("*").alias("group_size"))
    return with_group(rows, saved(groups.where("group_size > 1")), "content", "id").select(
        "id", "url", "payload", F.when(F.col("id") != F.col("first"), F.col("first")).alias("refers_to")
    )


def write_archives(captures: DataFrame, path: str, date: str = "2025-01-01T00:00:00Z") -> None:
    """Write the rows of ``plan_revisits`` as archives with one gzip member per record.

    Records are named ``urn:page:<id>``; a page without an id gets a name of its own.
    """

    def build(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            members = []
            for row in batch.itertuples(index=False):
                record = build_record(row.name, row.url, bytes(row.payload), row.refers_to, date)
                member = gzip.compress(record, 3, mtime=0)
                # Members end with their length's high byte, which the line separator below supplies.
                members.append((member if member[-1] == 0 else member + gzip.compress(b"", mtime=0))[:-1])
            yield pd.DataFrame({"member": members})

    # Names are made here, as pandas turns whole numbers into fractions where one of them is missing.
    unnamed = F.concat(F.lit("urn:page:none:"), F.monotonically_increasing_id())
    name = F.coalesce(F.concat(F.lit("urn:page:"), "id"), unnamed).alias("name")
    captures = captures.select(name, "url", "payload", F.concat(F.lit("urn:page:"), "refers_to").alias("refers_to"))
    # The text writer puts bytes unchanged into any store that Spark can write to.
    captures.mapInPandas(build, "member binary").select(F.col("member").cast("string")).write.option("lineSep", "\0").option(
        "maxRecordsPerFile", RECORDS_PER_ARCHIVE
    ).text(path)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records and gaps of all archives in a folder, compressed or not (columns: ``FOUND``).

    ``problem`` is null for records. For gaps only ``archive``, ``start``,
    ``end`` and ``problem`` are set. An archive is read by one task as a
    whole. ``payloads=False`` leaves the payloads out of the result.
    """

    def read(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, content in zip(batch["path"], batch["content"], strict=True):
                rows, held = [], 0
                for start, end, found in salvage(bytes(content)):
                    if isinstance(found, str):
                        rows.append((archive, start, end, *[None] * 7, found))
                        continue
                    h, size = found.headers, len(found.payload)
                    if h.get("warc-type") == "revisit":
                        size = int(found.http.get("content-length", 0))
                    name = h.get("warc-record-id", "").strip("<>")
                    refers_to = h.get("warc-refers-to", "").strip("<>") or None
                    stated = h.get("warc-payload-digest", "").removeprefix("sha1:") or digest(found.payload)
                    rows.append(
                        (archive, start, end, h.get("warc-type"), name, h.get("warc-target-uri"), refers_to, size, stated)
                        + (found.payload if payloads else None, None)
                    )
                    held += size * payloads
                    if held > 1 << 24:
                        yield pd.DataFrame(rows, columns=names)
                        rows, held = [], 0
                yield pd.DataFrame(rows, columns=names)

    names = [c.split()[0] for c in FOUND.split(", ")]
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInPandas(read, FOUND)


def page_number(record_id: str) -> Column:
    """The page id in a record id written by ``write_archives``."""
    return F.regexp_extract(record_id, r"^urn:page:(-?\d+)$", 1).try_cast("long")
