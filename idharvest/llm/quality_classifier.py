"""Text quality from a factorisation machine over hashed words, the text's structure and metadata.

The machine adds to a linear score the products of all pairs of features, each weighted by the
dot product of two short vectors. The sum over all pairs equals half the difference between the
square of the weighted sum and the sum of the weighted squares, so a text is scored in time
that is linear in its words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idharvest.llm.textarrays import Texts, by_slice, slices

BUCKETS = 1 << 15
FACTORS = 8
MAX_EXAMPLES = 8_000  # labelled texts that a model learns from, those with the lowest hashes
THRESHOLD = 0.3
EPOCHS = 12
HELD_OUT = 5  # one in so many labelled ids is never learnt from

#: Bytes by kind: capitals, digits, sentence marks, signs of markup and tables, line ends, parts of letters beyond ASCII.
_KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:", b"!?", b"#*$%&|<>{}[]\\^~=_+", b"\n", bytes(range(128, 256))]
_KIND_OF = np.full(256, len(_KINDS), np.uint8)
for _k, _members in enumerate(_KINDS):
    _KIND_OF[list(_members)] = _k


def text_features(batch: pa.RecordBatch, metadata: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashed words as (first place of each text, bucket, value), and a row of numbers for each text; unknown metadata are NaN."""
    texts = Texts(batch.column("text"))
    words, before = texts.word_hashes()
    n, size, length = len(texts), np.diff(before), np.diff(texts.offsets)
    text = np.repeat(np.arange(n), size)
    pairs, count = np.unique(text * BUCKETS + (words % np.uint64(BUCKETS)).astype(np.int64), return_counts=True)
    text, bucket = np.divmod(pairs, BUCKETS)
    first = np.searchsorted(text, np.arange(n + 1))
    value = np.log1p(count)
    value /= np.sqrt(np.maximum(np.bincount(text, value**2, n), 1e-9))[text]

    kinds = _KIND_OF[texts.data]
    shares = []
    for kind in range(len(_KINDS)):
        sums = np.r_[0, np.cumsum(kinds == kind)]
        shares.append((sums[texts.offsets[1:]] - sums[texts.offsets[:-1]]) / np.maximum(length, 1))
    most = np.zeros(n)
    np.maximum.at(most, text, count)
    again = np.r_[False, (words[1:] == words[:-1])] if len(words) else np.zeros(0, bool)
    again = np.r_[0, np.cumsum(again)]
    structure = [
        *(np.sqrt(s) for s in shares),
        np.log1p(size),
        length / np.maximum(size, 1),
        np.diff(first) / np.maximum(size, 1),
        most / np.maximum(size, 1),
        (again[before[1:]] - again[before[:-1]]) / np.maximum(size, 1),
    ]
    for name in metadata:
        known = batch.column(name).cast(pa.float64()).to_numpy(zero_copy_only=False)
        structure.append(np.log1p(np.maximum(np.where(np.isfinite(known), known, np.nan), 0)))
    return first, bucket, value, np.stack(structure, 1)


@dataclass
class FactorisationMachine:
    """bias + w.x + sum over pairs of <v_i, v_j> x_i x_j, as a probability. Structure features follow the buckets."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    metadata: tuple[str, ...]

    def rows(self, first: np.ndarray, bucket: np.ndarray, value: np.ndarray, structure: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All features of each text in one list: (first places, features, values)."""
        n, more = structure.shape
        scaled = np.nan_to_num(np.clip((structure - self.centre) / self.spread, -4, 4) / 2)  # what isn't known counts as average
        place = np.r_[np.repeat(np.arange(n), np.diff(first)), np.repeat(np.arange(n), more)]
        order = np.argsort(place, kind="stable")
        features = np.r_[bucket, np.tile(np.arange(BUCKETS, BUCKETS + more), n)][order]
        return np.r_[0, np.cumsum(np.diff(first) + more)], features, np.r_[value, scaled.ravel()][order]

    def raw(self, first: np.ndarray, features: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The score before the logistic function, and the weighted sums of the factors. Every text has features."""
        weighted = self.factors[features] * values[:, None]
        sums = np.add.reduceat(weighted, first[:-1])
        squares = np.add.reduceat(weighted**2, first[:-1])
        linear = np.add.reduceat(self.weights[features] * values, first[:-1])
        return self.bias + linear + 0.5 * (sums**2 - squares).sum(1), sums

    def score(self, batch: pa.RecordBatch) -> np.ndarray:
        """The probability of the label 1 for each row."""
        return 1 / (1 + np.exp(-np.clip(self.raw(*self.rows(*text_features(batch, self.metadata)))[0], -30, 30)))


def fit(examples: pa.RecordBatch, labels: np.ndarray, metadata: tuple[str, ...], seed: int = 7) -> FactorisationMachine:
    """Learn from texts and labels of 0 and 1 by gradient steps of adaptive size (Adam) on the logistic loss."""
    parts = [text_features(part, metadata) for part in slices(examples, "text")]
    sizes, bucket, value, structure = (np.concatenate(x) for x in zip(*((np.diff(f), *rest) for f, *rest in parts), strict=True))
    first = np.r_[0, np.cumsum(sizes)]
    rng = np.random.default_rng(seed)
    total = BUCKETS + structure.shape[1]
    share = np.clip(labels.mean(), 0.01, 0.99)
    known = np.ma.masked_invalid(structure)
    centre, spread = (np.ma.filled(x, 0) for x in (known.mean(0), known.std(0)))
    model = FactorisationMachine(float(np.log(share / (1 - share))), np.zeros(total), rng.normal(0, 0.01, (total, FACTORS)), centre, spread + 1e-6, metadata)
    first, features, values = model.rows(first, bucket, value, structure)
    moments = [np.zeros((total, FACTORS + 1)), np.zeros((total, FACTORS + 1))]
    step = 0
    for epoch in range(EPOCHS):
        rate = 0.02 / (1 + epoch / 3)
        for some in np.array_split(rng.permutation(len(labels)), max(1, len(labels) // 128)):
            step += 1
            sizes = first[some + 1] - first[some]
            own = np.r_[0, np.cumsum(sizes)]
            at = np.repeat(first[some] - own[:-1], sizes) + np.arange(own[-1])
            feature, x = features[at], values[at]
            raw, sums = model.raw(own, feature, x)
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[some]) / len(some)
            slope = np.repeat(error, sizes) * x
            gradient = np.empty((len(x), FACTORS + 1))
            gradient[:, 0] = slope
            gradient[:, 1:] = slope[:, None] * (np.repeat(sums, sizes, 0) - model.factors[feature] * x[:, None])
            touched, which = np.unique(feature, return_inverse=True)
            sorted_by = np.argsort(which, kind="stable")
            gradient = np.add.reduceat(gradient[sorted_by], np.searchsorted(which[sorted_by], np.arange(len(touched))))
            gradient[:, 0] += 1e-5 * model.weights[touched]
            gradient[:, 1:] += 1e-4 * model.factors[touched]
            for moment, decay, new in zip(moments, (0.9, 0.999), (gradient, gradient**2), strict=True):
                moment[touched] = decay * moment[touched] + (1 - decay) * new
            change = rate * (moments[0][touched] / (1 - 0.9**step)) / (np.sqrt(moments[1][touched] / (1 - 0.999**step)) + 1e-8)
            model.weights[touched] -= change[:, 0]
            model.factors[touched] -= change[:, 1:]
            model.bias -= rate * error.sum()
    return model


def train(docs: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = (), max_examples: int = MAX_EXAMPLES) -> FactorisationMachine:
    """A model of `labels` (doc_id, quality of 0 or 1) on the texts of `docs` (doc_id, text and the metadata columns).

    Ids whose crc32, as text, is a multiple of HELD_OUT are left out. At most `max_examples` labelled
    ids are used, those with the lowest hashes, so the sample that reaches the driver has a bound.
    Rows without id, text or label are not learnt from; labels that contradict each other count as 0.
    With no labelled text at all, every text scores 1.
    """
    known = labels.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("quality").cast("int").alias("quality")).where("doc_id is not null and quality in (0, 1)")
    known = known.where(~held_out("doc_id")).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"), *metadata).where("text is not null")
    table = texts.join(F.broadcast(known), "doc_id").toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")])
    if not len(table):
        none = np.zeros(12 + len(metadata))
        return FactorisationMachine(30.0, np.zeros(BUCKETS + len(none)), np.zeros((BUCKETS + len(none), FACTORS)), none, none + 1, metadata)
    return fit(table.combine_chunks().to_batches()[0], table["quality"].to_numpy(), metadata)


def held_out(doc_id: str):
    """Whether a labelled id is kept for tests."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % HELD_OUT == 0, F.lit(False))


def _run(model, finish: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from by_slice(lambda batch: finish(batch, model.value.score(batch)))(batches)

    return run


def score(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of `docs`; null texts are scored as empty ones."""

    def finish(batch: pa.RecordBatch, scores: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"), "score": scores})

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), held_out("doc_id").alias("held_out"), F.col("text").cast("string").alias("text"), *model.metadata)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    scored = rows.mapInArrow(_run(shared, finish), "doc_id bigint, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def accepted(docs: DataFrame, model: FactorisationMachine, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of `docs`, with all their columns, that score at least `threshold`."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.mapInArrow(_run(shared, lambda batch, scores: batch.filter(pa.array(scores >= threshold))), docs.schema)
