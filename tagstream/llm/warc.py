"""Web archives with dictionary-compressed records.

Each task writes the pages it reads to one ``.warc.zst`` file.  It trains a
Zstandard dictionary on the first records, puts that dictionary in a skippable
frame at the head of the file, and compresses every record as a frame of its
own, so any record can be read alone with the dictionary at hand.

Pages with equal content are stored once: the one with the largest page_id
keeps the payload, the others point to it.
"""

from __future__ import annotations

import base64
import hashlib
import posixpath
import struct
import uuid

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.session import stored

SKIPPABLE = 0x184D2A5D
DICTIONARY_BYTES = 64 * 1024
TRAINING_BYTES = 4 * 1024 * 1024
LEVEL = 3
REVISIT_FROM_BYTES = 1000
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
READ_BYTES = 1 << 20


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names another page's record."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    revisit = refers_to is not None
    block = _HTTP % len(payload) + (b"" if revisit else payload)
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + " ".join(url.split()))
    if revisit:
        head += [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> dict:
    """Read a record back: its page, type, payload and what it refers to."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    page = lambda name: (lambda x: int(x) if x else None)(fields.get(name, "")[len("<urn:page:"):-1])
    digest = base64.b32decode(fields["WARC-Payload-Digest"][len("sha1:"):]).hex()
    if fields["WARC-Type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"damaged record of page {page('WARC-Record-ID')}")
    return {"page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"),
            "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"), "payload": payload,
            "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]), "payload_digest": digest}


class ArchiveWriter:
    """Appends records to one archive; holds back the first ones to train its dictionary."""

    def __init__(self, out):
        self.out, self.waiting, self.held, self.frames = out, [], 0, None

    def add(self, data: bytes) -> None:
        if self.frames is not None:
            self.out.write(self.frames.compress(data))
            return
        self.waiting.append(data)
        self.held += len(data)
        if self.held >= TRAINING_BYTES:
            self._start()

    def _start(self) -> None:
        import zstandard as zstd

        size = min(DICTIONARY_BYTES, self.held // 8)
        try:
            trained = zstd.train_dictionary(size, self.waiting)
        except zstd.ZstdError:  # too few or too uniform records to learn from
            self.frames = zstd.ZstdCompressor(level=LEVEL)
        else:
            dictionary = trained.as_bytes()
            self.out.write(struct.pack("<II", SKIPPABLE, len(dictionary)) + dictionary)
            self.frames = zstd.ZstdCompressor(level=LEVEL, dict_data=trained)
        for data in self.waiting:
            self.out.write(self.frames.compress(data))
        self.waiting = []

    def close(self) -> None:
        if self.frames is None:
            self._start()
        self.out.close()


def read_archive(source):
    """Every record of one archive, decompressed, one at a time."""
    import zstandard as zstd

    head = source.read(8)
    trained = None
    if len(head) == 8 and struct.unpack("<II", head)[0] == SKIPPABLE:
        trained = zstd.ZstdCompressionDict(source.read(struct.unpack("<II", head)[1]))
        head = b""
    frames, data = zstd.ZstdDecompressor(dict_data=trained), head
    frame, parts = frames.decompressobj(), []
    while True:
        if not data:
            data = source.read(READ_BYTES)
            if not data:
                return
        parts.append(frame.decompress(data))
        data = b""
        if frame.eof:
            yield b"".join(parts)
            data, frame, parts = frame.unused_data, frames.decompressobj(), []


def with_first_copies(pages: DataFrame, smallest: int = REVISIT_FROM_BYTES) -> DataFrame:
    """``page_id, url, html, refers_to``: for repeated content, the page that keeps it.

    Content of at least ``smallest`` bytes counts, by SHA-1 of its UTF-8 form.
    Digests are counted before the join, and the join sees only those that
    repeat, so pages whose content is unique are never matched.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("digest"))
    repeated = (rows.where(F.octet_length("html") >= smallest).groupBy("digest")
                .agg(F.max("page_id").alias("keeper"), F.count("*").alias("copies"))
                .where("copies > 1").select(F.col("digest").alias("repeated"), "keeper"))
    kept = stored(repeated, "repeated-pages")
    return rows.join(kept, F.col("digest") == F.col("repeated"), "left").select(
        "page_id", "url", "html", F.when(F.col("keeper") != F.col("page_id"), F.col("keeper")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages(page_id, url, html)`` as archives under ``folder``; returns their file names.

    A null html is an empty payload, a null url leaves its field out, and a
    null page_id keeps an empty record id.  Each attempt of a task writes a
    file of its own; only the names returned count.  Other columns are ignored.
    """

    def write(batches):
        writer = None
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if writer is None:
                    system, root = FileSystem.from_uri(folder)
                    system.create_dir(root, recursive=True)
                    name = f"pages-{uuid.uuid4().hex}.warc.zst"
                    writer = ArchiveWriter(system.open_output_stream(posixpath.join(root, name)))
                writer.add(record(page_id, url, html.encode(), refers_to))
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pydict({"path": [name]})

    return stored(with_first_copies(pages).mapInArrow(write, "path string"), "archive-list")


_FIELDS = ("page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest")


def read_archives(spark: SparkSession, folder: str, files: DataFrame, payloads: bool = True) -> DataFrame:
    """One row per record of the named archives; a revisit has no payload of its own."""
    fields = _FIELDS + ("payload",) * payloads
    kinds = dict.fromkeys(fields, pa.string()) | dict.fromkeys(("page_id", "refers_to", "payload_bytes"), pa.int64())
    schema = pa.schema([(x, pa.binary() if x == "payload" else kinds[x]) for x in fields])

    def read(batches):
        system, root = FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, held = [], 0
                with system.open_input_stream(posixpath.join(root, path)) as source:
                    for data in read_archive(source):
                        rows.append({k: v for k, v in parse(data).items() if k in fields})
                        held += len(data) if payloads else 200
                        if held >= 16 * READ_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    ddl = ", ".join(f"{x} {'binary' if x == 'payload' else 'bigint' if kinds[x] == pa.int64() else 'string'}"
                    for x in fields)
    tasks = max(spark.sparkContext.defaultParallelism, files.count())
    return files.select("path").repartition(tasks).mapInArrow(read, ddl)
