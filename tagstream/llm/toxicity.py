"""Toxicity of whole texts from subword embeddings and a linear softmax.

A word is the mean of the vectors of its character n-grams, a passage the mean
of its words, and a softmax layer on top gives the odds that it is toxic.
Vectors and layer are trained together in numpy, on a bounded number of
labelled documents.  A misspelling shares most n-grams with the word it
stands for, so it scores alike without having been seen.

A few bad words vanish in the mean of a long text.  So passages are a few words
long and a text is judged by its worst one.  In training all passages carry
their document's label; first they weigh alike, later the worse ones weigh more.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagstream.llm.subwords import subword_buckets

PASSAGE_WORDS = 3
BUCKETS = 1 << 17
DIMENSIONS = 4
#: An n-gram of this share of the fitted documents learns at half speed, rarer ones slower still.
HALF_SPEED_SHARE = 0.04
#: At most so many labelled documents of each class are used to fit the model.
FIT_PER_CLASS = 600
REMEMBERED_WORDS = 200_000


def _sums(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Sums of consecutive rows, starting at each of ``cuts``; no group is empty."""
    return np.add.reduceat(values, cuts, axis=0)


class _Groups:
    """Adds up rows by key, fast, for keys that stay the same over many calls."""

    def __init__(self, keys: np.ndarray):
        self.order = np.argsort(keys, kind="stable")
        self.keys, self.cuts = np.unique(keys[self.order], return_index=True)

    def add_to(self, out: np.ndarray, rows: np.ndarray) -> np.ndarray:
        out[self.keys] = _sums(rows[self.order], self.cuts)
        return out


@dataclass
class ToxicityModel:
    """A trained model, folded to one number per n-gram bucket: its pull towards toxic."""

    pull: np.ndarray
    bias: float
    slope: float
    offset: float

    def probability(self, worst: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * worst + self.offset, -30, 30)))


def passages(words: int) -> np.ndarray:
    """Starts of a text's passages: equal parts of about PASSAGE_WORDS words."""
    parts = max(1, round(words / PASSAGE_WORDS))
    return np.arange(parts) * words // parts


def _adam(parameters: list[np.ndarray], rate: float):
    first, second, step = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters], 0

    def update(gradients: list[np.ndarray]) -> None:
        nonlocal step
        step += 1
        for p, g, m, v in zip(parameters, gradients, first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)

    return update


def fit(texts: list[str], toxic: list[int], rounds: int = 60, seed: int = 0) -> ToxicityModel:
    """Train on labelled texts; a quarter is kept aside to turn margins into probabilities.

    With labels of one class only, or none, every text scores that class's
    share (0 without labels).
    """
    split = [t.lower().split() for t in texts]
    labels = np.array([y for y, words in zip(toxic, split) if words], np.int64)
    split = [words for words in split if words]
    rng = np.random.default_rng(seed)
    aside = rng.random(len(split)) < 0.25
    if len(set(labels[~aside].tolist())) < 2:
        share = float(np.clip(labels.mean(), 1e-6, 1 - 1e-6)) if len(labels) else 1e-6
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 0.0, 0.0, float(np.log(share / (1 - share))))

    vocabulary = {w: i for i, w in enumerate(dict.fromkeys(w for words in split for w in words))}
    owner, bucket = subword_buckets(list(vocabulary), BUCKETS)
    by_word = np.argsort(owner, kind="stable")
    owner, bucket = owner[by_word], bucket[by_word]
    grams = np.bincount(owner, minlength=len(vocabulary)).astype(np.float32)[:, None]
    word_cuts = np.searchsorted(owner, np.arange(len(vocabulary)))
    tokens = np.array([vocabulary[w] for words in split for w in words])
    starts = [passages(len(words)) for words in split]
    doc_cuts = np.cumsum([0] + [len(words) for words in split[:-1]])
    cuts = np.concatenate([s + d for s, d in zip(starts, doc_cuts)])
    lengths = np.diff(np.append(cuts, len(tokens))).astype(np.float32)[:, None]
    doc = np.repeat(np.arange(len(split)), [len(s) for s in starts])
    first = np.concatenate([[0], np.cumsum([len(s) for s in starts])[:-1]])
    passage_of = np.repeat(np.arange(len(cuts)), lengths[:, 0].astype(np.int64))
    to_words, to_buckets = _Groups(tokens), _Groups(bucket)
    # An n-gram of few documents may only tell which documents they were, so its vector stays smaller.
    in_documents = np.bincount(np.unique(np.repeat(np.arange(len(split)), [len(x) for x in split]) * len(vocabulary)
                                         + tokens) % len(vocabulary), minlength=len(vocabulary))
    documents = np.bincount(bucket, in_documents[owner], BUCKETS)[:, None]
    trust = (1 / (1 + (HALF_SPEED_SHARE * len(split) / np.maximum(documents, 1)) ** 2)).astype(np.float32)

    vectors = np.zeros((BUCKETS, DIMENSIONS), np.float32)
    layer = rng.normal(0, 1, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    update = _adam([vectors, layer, bias], 0.05)
    target = np.eye(2, dtype=np.float32)[labels[doc]]
    learns = ~aside[doc]
    for step in range(rounds):
        words = _sums((vectors * trust)[bucket], word_cuts) / grams
        means = _sums(words[tokens], cuts) / lengths
        logits = means @ layer + bias
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        odds /= odds.sum(axis=1, keepdims=True)
        margin = logits[:, 1] - logits[:, 0]
        heat = np.exp(np.clip(margin - np.maximum.reduceat(margin, first)[doc], -30, 0) * (step >= rounds // 4))
        weight = learns * heat / _sums(heat, first)[doc]
        for y in (0, 1):  # both classes weigh the same
            weight[labels[doc] == y] /= max(1.0, weight[labels[doc] == y].sum())
        pull = (odds - target) * weight[:, None]
        from_words = to_words.add_to(np.zeros_like(words), (pull @ layer.T / lengths)[passage_of]) / grams
        update([to_buckets.add_to(np.zeros_like(vectors), from_words[owner]) * trust, means.T @ pull, pull.sum(axis=0)])

    difference = layer[:, 1] - layer[:, 0]
    model = ToxicityModel((vectors * trust) @ difference, float(bias[1] - bias[0]), 1.0, 0.0)
    words = _sums(model.pull[bucket], word_cuts) / grams[:, 0]
    worst = np.maximum.reduceat(_sums(words[tokens], cuts) / lengths[:, 0] + model.bias, first)
    return _calibrated(model, worst[aside], labels[aside])


def _calibrated(model: ToxicityModel, worst: np.ndarray, labels: np.ndarray) -> ToxicityModel:
    """Fit a logistic curve through margins of documents the vectors have not seen."""
    if len(set(labels.tolist())) < 2:
        return model
    centre, scale = float(worst.mean()), float(worst.std()) + 1e-6
    x, curve = np.stack([(worst - centre) / scale, np.ones(len(worst))], axis=1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        pull = x.T @ (labels - p) - 0.1 * curve * [1, 0]
        curve += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag([0.1, 1e-6]), pull)
    slope = max(0.0, float(curve[0])) / scale
    return ToxicityModel(model.pull, model.bias, slope, float(curve[1]) - slope * centre)


class _WordPulls(dict):
    """Mean pull of a word's n-grams, remembered per worker up to a fixed number of words."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model = model

    def learn(self, words) -> None:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        new = [w for w in words if w not in self]
        owner, bucket = subword_buckets(new, len(self.model.pull))
        sums = np.bincount(owner, self.model.pull[bucket], len(new))
        self.update(zip(new, (sums / np.maximum(1, np.bincount(owner, minlength=len(new)))).tolist()))

    def worst(self, text: str | None) -> float:
        """The margin of a text's worst passage; a text without words is as harmless as can be."""
        words = (text or "").lower().split()
        if not words:
            return -1e9
        self.learn(set(words))
        starts = passages(len(words))
        pulls = np.fromiter(map(self.__getitem__, words), np.float64, len(words))
        sizes = np.diff(np.append(starts, len(words)))
        return float((np.add.reduceat(pulls, starts) / sizes).max()) + self.model.bias


def fit_on_labels(docs: DataFrame, labels: DataFrame, usable: Column | None = None,
                  per_class: int = FIT_PER_CLASS) -> ToxicityModel:
    """Fit on up to ``per_class`` documents of each class of ``labels(doc_id, toxic)``.

    Which documents are used follows a hash of their id.  Rows without a label
    or id are not used, nor are those for which ``usable`` does not hold.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)")
    if usable is not None:
        known = known.where(usable)
    known = known.select(F.col("doc_id").alias("labelled_id"), F.col("toxic").cast("int").alias("toxic"))
    by_hash = lambda df: df.orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(per_class)
    chosen = by_hash(known.where("toxic = 1")).union(by_hash(known.where("toxic = 0")))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(2 * per_class).select("text", "toxic").collect())
    return fit([r.text or "" for r in rows], [r.toxic for r in rows])


def toxicity(docs: DataFrame, model: ToxicityModel) -> Column:
    """The score of each whole text of ``docs(text)``, from 0 to 1.

    Null and empty texts score 0, or the toxic share where there was nothing to
    learn from; repeated rows score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = _WordPulls(shared.value)
        for batch in batches:
            yield pd.Series(shared.value.probability(np.array([words.worst(t) for t in batch], np.float64)))

    return score(docs["text"])
