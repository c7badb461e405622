"""A quality classifier on supervised subword embeddings.

A text is the average of learned vectors, one for each of its words, its pairs
of words and the character n-grams inside words, all hashed into ``BUCKETS``
buckets. A softmax
over the average gives the class probabilities. Vectors and output weights are
trained together by stochastic gradient descent.

Training takes at most ``SAMPLE_PER_CLASS`` labelled documents of each class,
chosen by a hash of their ids, and the whole text of each. Scoring then needs
one number per bucket, because the classes differ by a linear function of the
average, so every document is scored whole in one pass without a shuffle.

Defined cases: a text without n-grams, null ones included, gets the share of
good labels; so does every text when a class has no labelled document. Null ids
and repeated rows are scored like others.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.texts import id_and_text, id_field

BUCKET_BITS = 17
BUCKETS = 1 << BUCKET_BITS
NGRAMS = (3, 4)
SAMPLE_PER_CLASS = 1000
DIMENSIONS = 8
EPOCHS = 5
LEARNING_RATE = 0.5
#: Bytes hashed at once; only whole texts are added to a block.
BLOCK_BYTES = 1 << 21

IS_WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Odd multipliers that make a word's hash depend on the place of each byte.
PLACES = np.random.default_rng(7).integers(0, 1 << 31, 64).astype(np.uint32) * np.uint32(2) + np.uint32(1)


def feature_blocks(texts: list[bytes]) -> Iterator[tuple[int, list[tuple[np.ndarray, np.ndarray]]]]:
    """The buckets of all words and n-grams, in blocks of texts.

    A block is its number of texts and, for each sort of feature, the
    buckets and the text of the block that each belongs to.
    """
    start, size = 0, 0
    for k, text in enumerate(texts):
        size += len(text) + 1
        if size >= BLOCK_BYTES or k + 1 == len(texts):
            yield k + 1 - start, _features(texts[start : k + 1])
            start, size = k + 1, 0


def _features(texts: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) + 1 for t in texts])
    white = IS_WHITE[data]
    values = data.astype(np.uint32) + np.uint32(1)
    found = []

    def add(hashes: np.ndarray, at: np.ndarray, salt: int) -> None:
        mixed = (hashes ^ np.uint32(salt)) * np.uint32(2654435769)
        found.append(((mixed >> np.uint32(32 - BUCKET_BITS)).astype(np.int32), owner[at]))

    begins = np.flatnonzero(~white & np.append(True, white[:-1]))
    if len(begins):
        place = np.arange(len(data)) - np.repeat(np.append(0, begins), np.diff(np.concatenate([[0], begins, [len(data)]])))
        weighted = np.where(white, np.uint32(0), values * PLACES[place % len(PLACES)])
        words = np.add.reduceat(weighted, begins, dtype=np.uint32)
        add(words, begins, 1)
        follows = np.flatnonzero(owner[begins[1:]] == owner[begins[:-1]]) + 1
        add(words[follows] - words[follows - 1], begins[follows], 2)  # a word said again always has the same hash
    whites = np.cumsum(np.append(0, white))
    for n in NGRAMS:
        if len(data) < n:
            continue
        rolling = np.zeros(len(data) - n + 1, np.uint32)
        for k in range(n):
            rolling = rolling * np.uint32(16777619) + values[k : k + len(rolling)]
        inner = whites[n - 1 : n - 1 + len(rolling)] - whites[1 : 1 + len(rolling)]  # white bytes between the first and last
        at = np.flatnonzero((inner == 0) & (owner[: len(inner)] == owner[n - 1 :]))  # none runs on into the next text
        add(rolling[at], at, n)
    return found


class Model(NamedTuple):
    """``margins``: what each bucket adds to the log odds of a good text; ``prior``: the log odds without any."""

    margins: np.ndarray
    bias: float
    prior: float


def _sampled_features(docs: DataFrame, labels: DataFrame) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """``(class, buckets, shares)`` of the training sample."""
    chosen = None
    for value in (0, 1):
        some = labels.filter(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_PER_CLASS)
        chosen = some if chosen is None else chosen.unionAll(some)

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for label, text in zip(batch.column("label").to_pylist(), batch.column("text")):
                ((_, features),) = feature_blocks([text.as_buffer().to_pybytes()])
                if not features:  # without words there is nothing to learn
                    continue
                buckets, counts = np.unique(np.concatenate([b for b, _ in features]), return_counts=True)
                shares = (counts / counts.sum()).astype(np.float32)
                rows.append((label, buckets.astype(np.int32).tobytes(), shares.tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], schema=schema)

    schema = pa.schema([("label", pa.int32()), ("buckets", pa.binary()), ("shares", pa.binary())])
    sample = docs.join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text")  # two bounded samples
    rows = sample.mapInArrow(counted, "label int, buckets binary, shares binary").collect()
    rows.sort(key=lambda r: (r["buckets"], r["label"]))
    return [(r["label"], np.frombuffer(r["buckets"], np.int32), np.frombuffer(r["shares"], np.float32)) for r in rows]


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fits the classifier. ``docs``: ``doc_id, text``; ``labels``: ``doc_id, label`` with 1 for good and 0 for bad."""
    labels = labels.filter("label IN (0, 1)").select("doc_id", F.col("label").cast("int").alias("label"))
    share = labels.agg(F.avg("label")).first()[0]
    share = min(max(0.5 if share is None else share, 1e-3), 1 - 1e-3)
    prior = float(np.log(share / (1 - share)))
    sample = [x for x in _sampled_features(docs, labels) if len(x[1])]
    n_good = sum(label for label, _, _ in sample)
    if n_good in (0, len(sample)):
        return Model(np.zeros(BUCKETS, np.float32), prior, prior)
    random = np.random.default_rng(0)
    vectors = random.uniform(-1, 1, (BUCKETS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    output, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    steps = EPOCHS * len(sample)
    for step, k in enumerate(np.concatenate([random.permutation(len(sample)) for _ in range(EPOCHS)])):
        label, buckets, shares = sample[k]
        rate = LEARNING_RATE * (1 - step / steps)
        own = vectors[buckets]
        average = shares @ own
        logits = average @ output + bias
        wrong = np.exp(logits - logits.max())
        wrong /= wrong.sum()
        wrong[label] -= 1
        back = output @ wrong
        output -= rate * np.outer(average, wrong)
        bias -= rate * wrong
        # scaled by the number of buckets, as each holds a small share of the average
        vectors[buckets] = own - rate * np.outer(shares * min(len(buckets), 100), back)
    sampled_odds = np.log(n_good / (len(sample) - n_good))
    return Model(vectors @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0] - sampled_odds + prior), prior)


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score``: the probability that each text is good."""

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = []
            for n, features in feature_blocks(batch.column("text").cast(pa.binary()).to_pylist()):
                total, count = np.zeros(n), np.zeros(n)
                for buckets, owner in features:
                    total += np.bincount(owner, model.margins[buckets], n)
                    count += np.bincount(owner, minlength=n)
                odds.append(np.where(count > 0, total / np.maximum(count, 1) + model.bias, model.prior))
            if odds:
                good = 1 / (1 + np.exp(-np.clip(np.concatenate(odds), -50, 50)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(good)], ["doc_id", "score"])

    return id_and_text(docs, id_col, text_col).mapInArrow(scored, f"{id_field(docs, id_col)}, score double")

