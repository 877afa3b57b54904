"""Linear softmax over averaged subword embeddings, trained in numpy by one task and applied to whole texts in all.

A text is the mean of the embeddings of all its character n-grams. Words carry a mark at both ends, so
an n-gram knows whether it begins or ends one. N-grams share a table by their hash, which gives
words that were never seen the vectors of the parts they have in common with known ones.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.hashing import text_bytes

SIZES = (3, 4, 5)
TABLE_BITS = 18
SLICE_BYTES = 1 << 20

_LETTERS = np.zeros(256, dtype=np.uint8)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


@dataclass(frozen=True)
class Grams:
    """Hashed n-grams of texts `first` up to `last`, in text order; text i has ids[offsets[i]:offsets[i + 1]] of each size."""

    first: int
    last: int
    ids: list[np.ndarray]
    offsets: list[np.ndarray]


def hashed_grams(column: pa.Array) -> Iterator[Grams]:
    """N-grams of the letters of each text; everything but letters only separates words."""
    if not len(column):
        return
    data, ends = text_bytes(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + SLICE_BYTES, side="right")) - 1)
        lengths = np.diff(ends[first : last + 1])
        begins = np.concatenate([[0], np.cumsum(lengths + 1)])
        stream = np.zeros(begins[-1] + 1, dtype=np.uint8)
        shift = np.repeat(np.arange(1, len(lengths) + 1), lengths)
        stream[np.arange(len(shift)) + shift] = _LETTERS[data[ends[first] : ends[last]]]
        gaps = np.cumsum(stream == 0, dtype=np.int32)
        value = stream.astype(np.uint32)
        ids, offsets = [], []
        for size in SIZES:
            count = max(0, len(stream) - size + 1)
            hashed = np.full(count, size, dtype=np.uint32)
            for i in range(size):
                hashed = hashed * np.uint32(0x01000193) ^ value[i : i + count]
            hashed = (hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x9E3779B1) >> np.uint32(32 - TABLE_BITS)
            inner = np.flatnonzero(gaps[size - 2 : size - 2 + count] == gaps[:count]) if size > 2 else np.arange(count)
            starts_in_gap = stream[inner] == 0
            inner = inner[~starts_in_gap | (stream[inner + 1] != 0)]
            ids.append(hashed[inner])
            offsets.append(np.searchsorted(inner, begins))
        yield Grams(first, last, ids, offsets)
        first = last


@dataclass(frozen=True)
class SubwordModel:
    """`scores` is the linear layer applied to every embedding beforehand: one row per n-gram, one column per label.

    Every text is taken to have `neutral` n-grams without a meaning besides its own, so that a few chance
    ones don't decide short texts.
    """

    labels: tuple
    scores: np.ndarray
    bias: np.ndarray
    neutral: int

    def probabilities(self, column: pa.Array) -> np.ndarray:
        """Label probabilities of each text. A text without letters gets those of the bias alone."""
        out = [np.zeros((0, len(self.labels)))]
        for grams in hashed_grams(column):
            total = np.zeros((grams.last - grams.first, len(self.labels)))
            count = np.zeros(grams.last - grams.first)
            for ids, offsets in zip(grams.ids, grams.offsets, strict=True):
                count += np.diff(offsets)
                for label in range(len(self.labels)):
                    sums = np.concatenate([[0.0], np.cumsum(self.scores[ids, label], dtype=np.float64)])
                    total[:, label] += sums[offsets[1:]] - sums[offsets[:-1]]
            out.append(softmax(total / np.maximum(count + self.neutral, 1)[:, None] + self.bias))
        return np.concatenate(out)


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def gram_counts(column: pa.Array, neutral: int) -> Iterator[tuple[bytes, bytes]]:
    """Distinct n-grams of each text and the share that each has in it, packed for a trip to the trainer."""
    for grams in hashed_grams(column):
        for i in range(grams.last - grams.first):
            own = np.concatenate([ids[o[i] : o[i + 1]] for ids, o in zip(grams.ids, grams.offsets, strict=True)])
            ids, counts = np.unique(own, return_counts=True)
            yield ids.astype(np.uint32).tobytes(), (counts / max(1, len(own) + neutral)).astype(np.float32).tobytes()


def learn(rows: DataFrame, label: Column, per_label: dict | int, neutral: int,
          fit: Callable[[list, list], SubwordModel], text_hash: Column | None = None) -> SubwordModel | None:
    """Fit a model to about `per_label` texts of each label, a number or one for each; None without any.

    `rows` has a text column. Copies of a text with the same label count once. The sample follows a hash of the text, so it
    is the same in every run. One task gets the n-gram shares of the whole sample and fits; only the model reaches the
    driver. Null texts and labels are left out. `text_hash` is the xxhash64 of the text if `rows` has it already; taken before
    a join, it spares the texts the way through the join for counting.
    """
    text_hash = F.xxhash64("text") if text_hash is None else text_hash
    rows = rows.select("text", label.alias("label"), text_hash.alias("hash")).where("text is not null and label is not null")
    counts = {r["label"]: r["count"] for r in rows.select("label", "hash").distinct().groupBy("label").count().collect()}
    wanted = F.lit(False)
    for value, count in counts.items():
        most = per_label[value] if isinstance(per_label, dict) else per_label
        wanted |= (F.col("label") == value) & (F.pmod("hash", F.lit(1 << 30)) < int((1 << 30) * min(1, most / count)))

    def pack(batches):
        for batch in batches:
            packed = list(gram_counts(batch.column("text"), neutral))
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), *(pa.array([x[k] for x in packed], pa.binary()) for k in (0, 1))],
                ["label", "ids", "shares"])

    def run(batches):
        texts, labels = [], []
        for batch in batches:
            texts += zip(batch.column("ids").to_pylist(), batch.column("shares").to_pylist(), strict=True)
            labels += batch.column("label").to_pylist()
        order = sorted(range(len(texts)), key=lambda i: texts[i])
        model = fit([texts[i] for i in order], [labels[i] for i in order]) if texts else None
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], ["model"])

    kind = rows.schema["label"].dataType.simpleString()
    sample = rows.where(wanted).dropDuplicates(["label", "hash"]).select("text", "label")
    found = sample.mapInArrow(pack, f"label {kind}, ids binary, shares binary").repartition(1).mapInArrow(run, "model binary")
    return pickle.loads(found.first()["model"]) if counts else None


def train(texts: list[tuple[bytes, bytes]], answers: list, neutral: int, *, dimensions: int = 4, epochs: int | None = None,
          batch: int = 32, rate: float = 1.0, scale: float = 100.0, seed: int = 7) -> SubwordModel:
    """Fit embeddings and linear layer together by stochastic gradient descent with per-row step sizes.

    `texts` come from gram_counts(). Small samples are gone through more often than the eight times of large ones.
    `scale` multiplies the mean vector, whose entries are small in long texts.
    """
    labels = tuple(sorted(set(answers)))
    known = {label: k for k, label in enumerate(labels)}
    target = np.array([known[a] for a in answers])
    random = np.random.default_rng(seed)
    embeddings = random.normal(0, 0.1, (1 << TABLE_BITS, dimensions)).astype(np.float32)
    layer = random.normal(0, 0.5, (dimensions, len(labels))).astype(np.float32)
    bias = np.log(np.bincount(target, minlength=len(labels)) / len(target)).astype(np.float32)
    seen, seen_layer = np.full(1 << TABLE_BITS, 1e-6, np.float32), np.full_like(layer, 1e-6)
    epochs = epochs or max(8, min(60, 600 * batch // len(texts)))
    for _ in range(epochs if len(labels) > 1 else 0):
        order = random.permutation(len(texts))
        for chosen in np.array_split(order, -(-len(order) // batch)):
            ids = [np.frombuffer(texts[i][0], np.uint32) for i in chosen]
            owner = np.repeat(np.arange(len(chosen)), [len(x) for x in ids])
            ids = np.concatenate(ids)
            weight = np.concatenate([np.frombuffer(texts[i][1], np.float32) for i in chosen]) * np.float32(scale)
            vectors = embeddings[ids]
            mean = np.stack([np.bincount(owner, vectors[:, k] * weight, len(chosen)) for k in range(dimensions)], axis=1)
            error = softmax(mean @ layer + bias)
            error[np.arange(len(chosen)), target[chosen]] -= 1
            error /= len(chosen)
            back = error @ layer.T
            rows, where = np.unique(ids, return_inverse=True)
            step = np.stack([np.bincount(where, back[owner, k] * weight, len(rows)) for k in range(dimensions)], axis=1)
            seen[rows] += (step**2).mean(axis=1)
            embeddings[rows] -= rate * 0.2 * step / np.sqrt(seen[rows])[:, None]
            step = mean.T @ error
            seen_layer += step**2
            layer -= rate * 0.2 * step / np.sqrt(seen_layer)
            bias -= rate * 0.2 * error.sum(axis=0)
    return SubwordModel(labels, (embeddings @ layer * np.float32(scale)).astype(np.float32), bias, neutral)
