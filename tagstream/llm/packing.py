"""Pack documents into training sequences of power-of-two length.

A document of n tokens is cut into whole sequences of the largest length and
then into one piece per set bit of the rest, longest first.  Every piece is a
sequence of its own, so none crosses a document and none needs padding.
Training draws each batch from one bucket of equal lengths.

Each document is handled alone, in the partition that reads it: no shuffle,
and memory for one Arrow batch of texts at a time.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagstream.llm.encoding import ship_tokenizer, worker_word_ids


def binary_pieces(tokens: int, longest: int) -> list[int]:
    """Lengths of a document's pieces: full ones, then the binary digits of the rest."""
    whole, rest = divmod(tokens, longest)
    return [longest] * whole + [1 << bit for bit in range(longest.bit_length() - 2, -1, -1) if rest >> bit & 1]


def pack_documents(docs: DataFrame, tokenizer_file: str, sequence_length: int = 2048,
                   end_id: int = 1) -> DataFrame:
    """One row per sequence of ``docs(doc_id, text)``; other columns are ignored.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens, ids, sequence_id,
    offset``.  ``length`` is also the bucket.
    Every document ends with ``end_id``, so a null or empty text gives one
    sequence of one token.  Repeated rows are packed each for itself, and a
    null doc_id stays null.  ``sequence_length`` must be a power of two.
    """
    if sequence_length < 1 or sequence_length & (sequence_length - 1):
        raise ValueError("sequence_length must be a power of two")
    name = ship_tokenizer(docs.sparkSession, tokenizer_file)
    end = end_id.to_bytes(4, "little")
    schema = "doc_id {}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, ids array<int>".format(
        docs.schema["doc_id"].dataType.simpleString())

    def pack(batches):
        words = worker_word_ids(name)
        for batch in batches:
            rows, lengths, starts, sums, totals, ids = [], [], [], [], [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                data = words.encode(text) + end
                ids.append(data)
                total, start = len(data) // 4, 0
                for length in binary_pieces(total, sequence_length):
                    piece = data[4 * start:4 * (start + length)]
                    rows.append(row)
                    starts.append(start)
                    lengths.append(length)
                    sums.append(zlib.crc32(piece))
                    totals.append(total)
                    start += length
            columns = [batch.column(0).take(pa.array(rows, pa.int64()))]
            columns += [pa.array(x, pa.int64()) for x in (starts, lengths, sums, totals)]
            # The pieces follow each other, so the documents' ids in a row are also those of all pieces.
            ends = pa.array(np.cumsum([0] + lengths), pa.int32())
            columns.append(pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(ids), "<i4"))))
            yield pa.RecordBatch.from_arrays(
                columns, ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"])

    return (
        docs.select("doc_id", "text").mapInArrow(pack, schema)
        .withColumn("sequence_id", F.monotonically_increasing_id())
        .withColumn("offset", F.lit(0).cast("bigint"))
    )


def ids_checksum(ids: Column) -> Column:
    """The CRC-32 of each sequence's ids as little-endian 32-bit integers."""

    @F.arrow_udf("bigint")
    def checksum(lists: pa.Array) -> pa.Array:
        values = lists.values.to_numpy().astype("<i4", copy=False)
        ends = lists.offsets.to_numpy()
        return pa.array([zlib.crc32(values[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())

    return checksum(ids)
