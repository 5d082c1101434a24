"""Web archives as seekable Zstandard bundles.

Each task writes one `.warc.zst` file of independent frames of several records. A skippable
frame at its end holds the seek table, so any reader can find the frame of a byte, and plain
`zstd -d` still restores the whole archive. An index table maps each record to its frame and
its place inside it. Files are written where the cluster can share them, through the file
system that the folder's address names; a repeated task writes a new file, and the index only
names files of tasks that ended.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.llm.stored import stored
from campusflow.session import ship_package
from campusflow.sources.tables import new_output_dir

#: A frame is closed once it holds this many bytes; a larger record has a frame of its own.
FRAME_BYTES = 1 << 18

_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_INDEX = "record_id long, file string, frame long, place long, length long"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None,
           date: datetime) -> bytes:
    """One WARC record, archived at the given time (UTC); a revisit names the record that holds its
    payload and has none. A record without a URL gets its own id as its target."""
    body = payload if refers_to is None else b""
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:record:{record_id}>", f"WARC-Date: {date:%Y-%m-%dT%H:%M:%SZ}",
             "WARC-Target-URI: " + (re.sub(r"[\x00-\x20]+", "%20", url) if url else f"urn:record:{record_id}"),
             f"WARC-Payload-Digest: sha1:{digest}",
             f"WARC-Payload-Length: {len(payload)}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:record:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines.append(f"Content-Length: {len(body)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """The headers and the payload of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[:int(headers["Content-Length"])]


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing frame, from the compressed and the plain size of every frame."""
    body = b"".join(struct.pack("<II", *sizes) for sizes in frames)
    body += struct.pack("<IBI", len(frames), 0, _SEEKABLE)
    return struct.pack("<II", _SKIPPABLE, len(body)) + body


def frame_starts(file: pa.NativeFile) -> list[int]:
    """Where each frame begins, and where the last one ends, read from the seek table."""
    size = file.size()
    file.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != _SEEKABLE:
        raise ValueError("the archive has no seek table")
    file.seek(size - 9 - 8 * count)
    table, starts = file.read(8 * count), [0]
    for compressed, _ in struct.iter_unpack("<II", table):
        starts.append(starts[-1] + compressed)
    return starts


def _open_folder(address: str) -> tuple[pa.fs.FileSystem, str]:
    if ":" not in address:
        return pa.fs.LocalFileSystem(), address
    return pa.fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", address))


def deduplicated(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add `payload_digest` and `refers_to`, the smallest record id with an equal payload.

    `pages` has the columns record_id, url and payload (text; null is empty). `refers_to` is null
    for the record with the smallest id, and for payloads under `least_bytes`.
    """
    ship_package(pages.sparkSession)
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(payload_digest(text), len(text))
                     for text in ((t or "").encode() for t in batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([d for d, _ in found], pa.string()),
                 pa.array([n for _, n in found], pa.int64())], ["record_id", "payload_digest", "size"])

    digests = stored(pages.select("record_id", "payload")
                     .mapInArrow(digest, "record_id long, payload_digest string, size long"), "warc-digests")
    first = digests.where(F.col("size") >= least_bytes).groupBy("payload_digest", "size") \
        .agg(F.min("record_id").alias("first"))
    refers = digests.join(first, ["payload_digest", "size"], "left").select(
        "record_id", "payload_digest", F.when(F.col("first") < F.col("record_id"), F.col("first")).alias("refers_to"))
    return pages.join(refers, "record_id")


def write_archives(pages: DataFrame, folder: str | None = None, least_bytes: int = 0,
                   date: datetime | None = None) -> DataFrame:
    """Archive every page and return the index: record_id, file, frame, place and length.

    `pages` has record_id (distinct whole numbers), url and payload, and may have other columns.
    Repeated payloads of `least_bytes` or more are stored once, under the smallest id, and
    revisited by the other records. Null payloads are empty. The folder defaults to a new
    one in the cluster's shared folder, `date` (UTC) to the time of the call. No pages give no index rows.
    """
    ship_package(pages.sparkSession)
    folder = folder or new_output_dir(pages.sparkSession, "warc")
    date = date or datetime.now(UTC)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (part for b in batches for part in ([b] if b.num_rows else []))
        first = next(batches, None)
        if first is None:
            return
        system, base = _open_folder(folder)
        system.create_dir(base, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.zst"
        packer, frames, index, waiting, held = zstandard.ZstdCompressor(level=3), [], [], [], 0
        with system.open_output_stream(f"{base}/{name}", compression=None) as out:
            def close() -> None:
                nonlocal waiting, held
                frame = packer.compress(b"".join(waiting))
                out.write(frame)
                frames.append((len(frame), held))
                waiting, held = [], 0

            for batch in (b for group in ([first], batches) for b in group):
                for row in batch.to_pylist():
                    data = record(row["record_id"], row["url"], (row["payload"] or "").encode(),
                                  row["payload_digest"], row["refers_to"], date)
                    if waiting and held + len(data) > FRAME_BYTES:
                        close()
                    index.append((row["record_id"], name, len(frames), held, len(data)))
                    waiting.append(data)
                    held += len(data)
            close()
            out.write(seek_table(frames))
        columns = [pa.array(c) for c in zip(*index, strict=True)]
        columns[1] = pa.array([f"{folder}/{name}"] * len(index))
        yield pa.RecordBatch.from_arrays(columns, ["record_id", "file", "frame", "place", "length"])

    rows = deduplicated(pages.select("record_id", "url", "payload"), least_bytes)
    return stored(rows.select("record_id", "url", "payload", "payload_digest", "refers_to")
                  .mapInArrow(write, _INDEX), "warc-index")


def read_archives(index: DataFrame) -> DataFrame:
    """Read indexed records: record_id, record_type, refers_to, payload_digest, payload_bytes, payload.

    Only the frames that the index names are read and unpacked. Digest and length are those of the
    payload as it was read, so damage shows. The payload of a revisit is null; its digest and
    length are what its headers state of the record that it refers to.
    """
    ship_package(index.sparkSession)
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, file, starts, frame_at, frame = None, None, [], None, b""
        for batch in batches:
            rows = []
            for record_id, name, number, place, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if name != opened:
                    system, path = _open_folder(name)
                    file, opened, frame_at = system.open_input_file(path), name, None
                    starts = frame_starts(file)
                if number != frame_at:
                    file.seek(starts[number])
                    frame = zstandard.ZstdDecompressor().decompress(file.read(starts[number + 1] - starts[number]))
                    frame_at = number
                headers, payload = parse_record(frame[place:place + length])
                refers = headers.get("WARC-Refers-To")
                if refers is None:
                    rows.append((record_id, headers["WARC-Type"], None, payload_digest(payload), len(payload), payload))
                else:
                    rows.append((record_id, headers["WARC-Type"], int(refers.strip("<>").rpartition(":")[2]),
                                 headers["WARC-Payload-Digest"].removeprefix("sha1:"),
                                 int(headers["WARC-Payload-Length"]), None))
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary())
            columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                ["record_id", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"])

    return index.repartition("file").sortWithinPartitions("file", "frame", "place") \
        .select("record_id", "file", "frame", "place", "length") \
        .mapInArrow(read, "record_id long, record_type string, refers_to long, payload_digest string, "
                          "payload_bytes long, payload binary")
