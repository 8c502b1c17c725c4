"""Token ids of whole texts from a tokenizer file that drops white space.

Such a tokenizer never joins characters across a space, so a text's ids are
its words' ids in a row.  Natural text repeats its words, so each Python
worker remembers the ids of words it has seen, in a bounded part of its memory,
and calls the tokenizers library only for others.
"""

from __future__ import annotations

import os
import string

from pyspark import SparkFiles
from pyspark.sql import SparkSession

#: Memory for remembered words, and what one takes besides its letters and ids.
REMEMBERED_BYTES, WORD_BYTES = 144 << 20, 180


class WordIds(dict):
    """Maps a word to its ids, as little-endian unsigned 32-bit bytes."""

    def __init__(self, tokenizer_file: str):
        import numpy as np
        from tokenizers import Tokenizer

        super().__init__()
        self.room = REMEMBERED_BYTES
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.pack = lambda ids: np.array(ids, "<u4").tobytes()
        # Does the tokenizer lower-case a run of ASCII letters, keep it whole, and cut a mark behind it?
        letters = string.ascii_lowercase
        seen = self.tokenizer.normalizer.normalize_str(letters.upper() + ",") if self.tokenizer.normalizer else ""
        cut = self.tokenizer.pre_tokenizer.pre_tokenize_str(seen) if seen and self.tokenizer.pre_tokenizer else []
        self.plain_letters = [piece for piece, _ in cut] == [letters, ","]

    def __missing__(self, word: str) -> bytes:
        if self.plain_letters and word.isascii() and word.isalpha():
            ids = self.pack([token.id for token in self.tokenizer.model.tokenize(word.lower())])
        elif self.plain_letters and word[-1:] in (",", ".") and word.isascii() and word[:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1]]
        else:
            ids = self.pack(self.tokenizer.encode(word, add_special_tokens=False).ids)
        size = WORD_BYTES + len(word) + len(ids)
        if size <= self.room:
            self.room -= size
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """All ids of one whole text; a null text has none."""
        if not text:
            return b""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_loaded: dict[str, WordIds] = {}


def worker_word_ids(name: str) -> WordIds:
    """This worker's encoder for a tokenizer file shipped by ``ship_tokenizer``."""
    if name not in _loaded:
        _loaded[name] = WordIds(SparkFiles.get(name))
    return _loaded[name]


def ship_tokenizer(spark: SparkSession, tokenizer_file: str) -> str:
    """Send a tokenizer file to every executor; returns the name to load it by."""
    spark.sparkContext.addFile(tokenizer_file)
    return os.path.basename(tokenizer_file)
