"""I-Match fingerprints: hashes of a document's telling terms.

Terms found in too many or too few documents say little about a text, so only
those within a band of inverse document frequency are kept (the lexicon).  A
document's distinct lexicon terms, sorted, are hashed once for each of several
random subsets of the lexicon.  An edit changes only the hashes of subsets
that hold a changed term.  Subsets come in several sizes: the small ones
survive large edits, the large ones tell similar texts apart.

The band is relative to the number of documents.  A term of the band is in at
least a fixed share of them, so the lexicon holds at most (mean distinct terms
of a document) / (that share) terms, whatever the size of the corpus, and can
be sent to every task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Terms in 1 of 5 to 1 of 2,000 documents.
IDF_BAND = (math.log(5), math.log(2_000))
#: A lexicon term is in subset i with probability SHARES[i].
SHARES = tuple(0.5 ** (3 + i / 4) for i in range(40))
EMPTY = "0" * 8
#: All that Python's str.split takes for white space.
SPACES = r"[\x09-\x0D\x1C-\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]+"


def terms(text: Column) -> Column:
    """The different lower-cased words of a text, parted by white space."""
    return F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), SPACES))


@dataclass
class Lexicon:
    """Terms of the band in sorted order, with a hash each and the subsets they are in."""

    index: dict[str, int]
    hashes: np.ndarray
    subsets: np.ndarray


def lexicon_of(words: Sequence[str], shares: Sequence[float] = SHARES, seed: int = 7) -> Lexicon:
    from xxhash import xxh64_intdigest

    words = sorted(words)
    hashes = np.array([xxh64_intdigest(w.encode(), 0) for w in words], np.uint64)
    draws = [[xxh64_intdigest(w.encode(), seed + i) for w in words] for i in range(len(shares))]
    limits = np.array([int(s * (1 << 64)) for s in shares], np.uint64)
    return Lexicon({w: i for i, w in enumerate(words)}, hashes,
                   np.array(draws, np.uint64).reshape(len(shares), len(words)) < limits[:, None])


def build_lexicon(docs: DataFrame, idf_band: tuple[float, float] = IDF_BAND,
                  shares: Sequence[float] = SHARES) -> Lexicon:
    """The lexicon of all of ``docs(text)``.

    Document frequencies are counted over every document; only terms of the
    band reach the driver.  Small corpora, where the rarest terms of the band
    would be in fewer than two documents, start at two.
    """
    total = docs.count()
    most, fewest = total * math.exp(-idf_band[0]), max(2.0, total * math.exp(-idf_band[1]))
    counted = (docs.select(F.explode(terms(F.col("text"))).alias("term")).where("term != ''")
               .groupBy("term").agg(F.count("*").alias("documents")))
    band = counted.where((F.col("documents") >= fewest) & (F.col("documents") <= most))
    return lexicon_of([r.term for r in band.select("term").toLocalIterator()], shares)


def fingerprint(text: str | None, lexicon: Lexicon) -> str:
    """One 8-digit hexadecimal hash for each subset; ``EMPTY`` where no term is in it."""
    from xxhash import xxh32_hexdigest

    index = lexicon.index
    own = sorted({index[w] for w in set((text or "").lower().split()) if w in index})
    if not own:
        return EMPTY * len(lexicon.subsets)
    hashes, held = lexicon.hashes[own], lexicon.subsets[:, own]
    return "".join(xxh32_hexdigest(hashes[row].tobytes()) if any_ else EMPTY
                   for row, any_ in zip(held, held.any(axis=1).tolist()))


def fingerprint_column(docs: DataFrame, text: Column, lexicon: Lexicon) -> Column:
    """The fingerprints of a text column; equal texts have equal ones.

    Null, empty and blank texts, and those without any lexicon term, have a
    fingerprint of zeros.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    @F.pandas_udf("string")
    def marks(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([fingerprint(t, shared.value) for t in batch], dtype=object)

    return marks(text)


def likeness(left: Column, right: Column) -> Column:
    """Share of subsets with equal hashes, from 0 to 1, among those where a side has terms.

    Equal fingerprints have likeness 1, also if both are without terms.
    """
    starts = lambda x: F.transform(F.sequence(F.lit(1), F.length(x), F.lit(8)), lambda i: F.substr(
        x, i, F.lit(8)))
    pairs = F.arrays_zip(starts(left).alias("a"), starts(right).alias("b"))
    used = F.filter(pairs, lambda p: (p["a"] != EMPTY) | (p["b"] != EMPTY))
    same = F.filter(used, lambda p: p["a"] == p["b"])
    return F.when(left == right, F.lit(1.0)).otherwise(F.size(same) / F.size(used))
