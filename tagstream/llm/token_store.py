"""Token-id files with Elias-Fano coded document boundaries.

Documents are dealt out by ranges of doc_id, and each task writes its range,
in order, as one file:

    magic | ids of all documents in a row | coded boundaries | coded doc_ids | footer

An id takes two bytes when the tokenizer's vocabulary allows, else four.  The
boundaries say where each document ends; reading one document takes two
selects and one seek, with no table of 64-bit offsets.

Files get a name no other attempt uses, and only those named in the manifest
count, so a task that is run again does no harm.
"""

from __future__ import annotations

import posixpath
import struct
import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagstream.llm.elias_fano import EliasFano, encode
from tagstream.llm.encoding import ship_tokenizer, worker_word_ids
from tagstream.session import stored

MAGIC = b"IDSTORE1"
_FOOTER = struct.Struct("<QQQQB")  # bytes of ids, of boundaries, of doc_ids; leading null doc_ids; bytes an id
READ_TOKENS = 4_000_000
MANIFEST = "path string, first_id bigint, documents bigint, tokens bigint"


def open_folder(uri: str) -> tuple[FileSystem, str]:
    """The file system behind a folder's URI or plain path, and the path in it."""
    return FileSystem.from_uri(uri)


class TokenFileWriter:
    """Writes one file; holds only document lengths and ids of documents in memory."""

    def __init__(self, out, id_bytes: int):
        self.out, self.kind = out, f"<u{id_bytes}"
        self.lengths: list[int] = []
        self.doc_ids: list[int | None] = []
        out.write(MAGIC)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.out.write(ids.astype(self.kind).tobytes())
        self.lengths.append(len(ids))
        self.doc_ids.append(doc_id)

    def close(self) -> tuple[int, int]:
        """Write the index; returns the numbers of documents and tokens."""
        ends = np.cumsum(self.lengths, dtype=np.int64)
        known = [x for x in self.doc_ids if x is not None]
        bounds, names = encode(ends), encode(np.array(known, np.int64))
        width, tokens = int(self.kind[-1]), int(ends[-1]) if len(ends) else 0
        self.out.write(bounds + names)
        self.out.write(_FOOTER.pack(tokens * width, len(bounds), len(names), len(ends) - len(known), width))
        self.out.close()
        return len(ends), tokens


class TokenFile:
    """Reads documents of one file by their position."""

    def __init__(self, source):
        self.source = source
        source.seek(source.size() - _FOOTER.size)
        ids, bounds, names, self.nulls, self.width = _FOOTER.unpack(source.read(_FOOTER.size))
        source.seek(len(MAGIC) + ids)
        self.ends = EliasFano(source.read(bounds))
        self.names = EliasFano(source.read(names))

    def __len__(self) -> int:
        return len(self.ends)

    def doc_ids(self, start: int, stop: int) -> list[int | None]:
        nulls = max(0, min(stop, self.nulls) - start)
        known = np.arange(max(start, self.nulls), max(stop, self.nulls)) - self.nulls
        return [None] * nulls + self.names.select(known).tolist()

    def bounds(self, start: int, stop: int) -> np.ndarray:
        """Where documents ``start`` to ``stop - 1`` begin, and where the last ends."""
        ends = self.ends.select(np.arange(max(0, start - 1), stop))
        return ends if start else np.concatenate([[0], ends])

    def tokens(self, begin: int, end: int) -> np.ndarray:
        self.source.seek(len(MAGIC) + begin * self.width)
        return np.frombuffer(self.source.read((end - begin) * self.width), f"<u{self.width}")


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 1) -> DataFrame:
    """Encode ``docs(doc_id, text)`` into files under ``folder``; returns their manifest.

    Documents stand in ascending doc_id order, null ones first and repeated
    ones side by side; each ends with ``end_id``, so null and empty texts hold
    that id alone.  The manifest has ``path, first_id, documents, tokens`` and
    ``start``, the number of ids in all files before.  Other columns are
    ignored; an empty table gives an empty manifest.
    """
    from tokenizers import Tokenizer

    name = ship_tokenizer(docs.sparkSession, tokenizer_file)
    vocabulary = Tokenizer.from_file(tokenizer_file).get_vocab_size()
    id_bytes = 2 if max(vocabulary, end_id + 1) <= 1 << 16 else 4
    end = end_id.to_bytes(4, "little")

    def write(batches):
        words, writer, first = worker_word_ids(name), None, None
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if writer is None:
                    system, root = open_folder(folder)
                    system.create_dir(root, recursive=True)
                    path, first = posixpath.join(root, f"ids-{uuid.uuid4().hex}.bin"), doc_id
                    writer = TokenFileWriter(system.open_output_stream(path), id_bytes)
                writer.add(doc_id, np.frombuffer(words.encode(text) + end, "<u4"))
        if writer is not None:
            documents, tokens = writer.close()
            yield pa.RecordBatch.from_pylist([{
                "path": posixpath.basename(path), "first_id": first, "documents": documents, "tokens": tokens}],
                pa.schema([("path", pa.string()), ("first_id", pa.int64()),
                           ("documents", pa.int64()), ("tokens", pa.int64())]))

    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select(F.col("doc_id").cast("bigint"), "text")
               .repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id"))
    manifest = stored(ordered.mapInArrow(write, MANIFEST), "token-manifest")
    # One row per file, and one file per task: a window without keys stays small.
    before = Window.orderBy(F.asc_nulls_first("first_id")).rowsBetween(Window.unboundedPreceding, -1)
    return manifest.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(spark: SparkSession, folder: str, manifest: DataFrame) -> DataFrame:
    """One row per document of the manifest's files: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before.  The checksum is of the
    ids as little-endian unsigned 32-bit integers.  A file is read in runs of
    documents of bounded size.
    """

    def read(batches):
        system, root = open_folder(folder)
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with system.open_input_file(posixpath.join(root, path)) as source:
                    yield from _documents(TokenFile(source), start)

    files = spark.sparkContext.defaultParallelism
    return manifest.select("path", "start").repartition(max(files, manifest.count())).mapInArrow(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def _documents(file: TokenFile, start: int):
    for low in range(0, len(file), 10_000):
        high = min(low + 10_000, len(file))
        bounds = file.bounds(low, high)
        sums, at = [], 0
        while at < high - low:
            stop = max(at + 1, int(np.searchsorted(bounds, bounds[at] + READ_TOKENS, side="right")) - 1)
            ids = file.tokens(int(bounds[at]), int(bounds[stop])).astype("<u4")
            cuts = (bounds[at:stop + 1] - bounds[at]).tolist()
            sums += [zlib.crc32(ids[a:b]) for a, b in zip(cuts, cuts[1:])]
            at = stop
        yield pa.RecordBatch.from_arrays(
            [pa.array(file.doc_ids(low, high), pa.int64()), pa.array(bounds[:-1] + start),
             pa.array(np.diff(bounds)), pa.array(sums, pa.int64())],
            ["doc_id", "start", "n_tokens", "ids_crc32"])
