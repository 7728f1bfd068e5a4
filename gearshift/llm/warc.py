"""Web archives compressed with Zstandard, one frame per record.

An archive begins with a skippable frame that holds the dictionary; every
record is a frame of its own, so it can be read alone.  Spark writes the
archives as text files whose lines are frames: the line separator is an empty
skippable frame, which readers of Zstandard pass over.  No task touches the
file system itself.

Pages with equal payloads are stored once: the one with the largest page_id is
a response, the others are revisits that refer to it.  A null payload is
empty, a null URL is replaced by the record's id.  Rows that repeat a page_id
are records of their own; one without page_id is always a response.  Reading checks the version
line, the lengths and, for responses, the payload digest, and fails on any
that is wrong.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F

from gearshift.llm.sampling import hashed_rows
from gearshift.session import ship_package

#: Magic numbers of the dictionary frame and of the empty frame between records.
DICTIONARY_FRAME = 0x184D2A5D
SEPARATOR = "P*M\x18\x00\x00\x00\x00"
RECORD = "urn:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FIELDS = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, "
          "payload binary")


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One uncompressed record; control characters and spaces in the URL are percent-encoded."""
    address = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or f"{RECORD}{page_id}")
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
            ).encode()
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <{RECORD}{page_id}>", f"WARC-Date: {date}", f"WARC-Target-URI: {address}",
             f"WARC-Payload-Digest: sha1:{digest(payload)}"]
    if refers_to is not None:
        lines += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <{RECORD}{refers_to}>"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def train_dictionary(records: list[bytes], size: int = 65_536) -> bytes:
    """A dictionary for records like these; too few of them serve as one themselves."""
    try:
        return zstandard.train_dictionary(size, records).as_bytes()
    except zstandard.ZstdError:
        return b"".join(records)[-size:] or record(0, None, b"", None, "")


def _originals(pages: DataFrame, least: int) -> DataFrame:
    """page_id, key and refers_to of every page whose payload of at least ``least`` bytes a later page repeats."""
    keys = pages.select("page_id", "key").where(F.coalesce(F.octet_length("html"), F.lit(0)) >= least)
    last = keys.groupBy("key").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return keys.join(last, "key").where("page_id <> refers_to").select("page_id", "key", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, least: int = 0, sample: int = 300,
                   date: str = "2000-01-01T00:00:00Z", most: int = 256 << 20) -> None:
    """Write ``pages`` (page_id, url, html) as .warc.zst data below ``folder``.

    A task begins a new archive, with a dictionary frame of its own, whenever one has ``most`` bytes.

    The dictionary is trained on up to ``sample`` pages, chosen by a hash of
    page_id.  ``date`` is the capture time of all records.
    """
    ship_package(pages.sparkSession)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", "html", F.sha1(payload).alias("key"))
    some = hashed_rows(rows, "page_id", sample).orderBy("page_id").collect()
    known = train_dictionary([record(r["page_id"], r["url"], (r["html"] or "").encode(), None, date) for r in some])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = zstandard.ZstdCompressor(level=6, dict_data=zstandard.ZstdCompressionDict(known), write_checksum=True)
        opening = struct.pack("<II", DICTIONARY_FRAME, len(known)) + known
        archive, held, count = -1, most, 0
        for batch in batches:
            frames, archives = [], []
            for page_id, url, html, refers_to in zip(*(batch[c] for c in ("page_id", "url", "html", "refers_to"))):
                payload = (html.as_py() or "").encode()
                if held >= most:
                    archive, held = archive + 1, 0
                    frames.append(opening)
                    archives.append(archive)
                frames.append(writer.compress(record(page_id.as_py(), url.as_py(), payload, refers_to.as_py(), date)))
                archives.append(archive)
                held += len(frames[-1])
            yield pa.record_batch({"archive": pa.array(archives, pa.int64()), "place": np.arange(count, count + len(frames)),
                                   "frame": pa.array(frames, pa.binary())})
            count += len(frames)

    # Sorted by place too, so that every archive keeps its dictionary in front.
    (rows.join(_originals(rows, least), ["page_id", "key"], "left").mapInArrow(run, "archive long, place long, frame binary")
     .sortWithinPartitions("archive", "place").select("archive", F.col("frame").cast("string"))
     .write.option("lineSep", SEPARATOR).option("maxRecordsPerFile", 0).partitionBy("archive").text(folder))


def frames(data: memoryview) -> Iterator[tuple[int, int, bool]]:
    """Start, end and skippability of every frame of an archive, from the frame and block headers."""
    at = 0
    while at < len(data):
        start, magic = at, int.from_bytes(data[at:at + 4], "little")
        if magic >> 4 == 0x184D2A5:
            at += 8 + int.from_bytes(data[at + 4:at + 8], "little")
            yield start, at, True
        else:
            checksum = zstandard.get_frame_parameters(data[at:at + 18]).has_checksum
            at += zstandard.frame_header_size(data[at:at + 18])
            last = False
            while not last:
                head = int.from_bytes(data[at:at + 3], "little")
                last, kind, size = bool(head & 1), head >> 1 & 3, head >> 3
                at += 3 + (1 if kind == 1 else size)
            at += 4 * checksum
            yield start, at, False
        if at > len(data):
            raise ValueError(f"the frame at byte {start} is cut off")


def parse(data: bytes) -> dict:
    """Fields of one record."""
    head, found, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    size = int(fields.get("Content-Length", -1))
    if version != "WARC/1.1" or not found or len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"bad record {fields.get('WARC-Record-ID', data[:40])}: version or length is wrong")
    http, _, payload = rest[:size].partition(b"\r\n\r\n")
    length = int(re.search(rb"\r\nContent-Length: (\d+)", http)[1])
    key, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
    if kind == "response" and (len(payload) != length or digest(payload) != key):
        raise ValueError(f"bad record {fields['WARC-Record-ID']}: the payload doesn't match its length or digest")
    names = {name: fields[name][len(RECORD) + 1:-1] for name in ("WARC-Record-ID", "WARC-Refers-To") if name in fields}
    number = {name: None if value == "None" else int(value) for name, value in names.items()}
    return {"page_id": number["WARC-Record-ID"], "url": fields["WARC-Target-URI"], "payload_bytes": length,
            "payload_digest": key, "record_type": kind, "refers_to": number.get("WARC-Refers-To"), "payload": payload}


def read_archives(source: DataFrame, with_payload: bool = True) -> DataFrame:
    """Records of archives given as binary ``content``; ``payload`` is null for revisits or if not wanted."""
    ship_package(source.sparkSession)
    kind = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                      ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                      ("payload", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                data, reader, rows, held = memoryview(content.as_buffer()), zstandard.ZstdDecompressor(), [], 0
                for start, end, skipped in frames(data):
                    if skipped:
                        if int.from_bytes(data[start:start + 4], "little") == DICTIONARY_FRAME and start == 0:
                            reader = zstandard.ZstdDecompressor(
                                dict_data=zstandard.ZstdCompressionDict(bytes(data[8:end])))
                        continue
                    row = parse(reader.decompress(data[start:end]))
                    if not with_payload or row["record_type"] == "revisit":
                        row["payload"] = None
                    rows.append(row)
                    held += len(row["payload"] or b"") + 200
                    if held > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, kind)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, kind)

    return source.select("content").mapInArrow(run, FIELDS)
