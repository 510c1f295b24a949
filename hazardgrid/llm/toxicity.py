"""A convolutional text classifier for toxic documents, trained on all labelled ones.

Words are first counted over the whole training set. The documents are then dealt into parts of bounded size; each
part trains a copy of the same starting model, and the copies are averaged. Only the model, whose size is fixed,
and counts reach Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import lookup, staged

#: A part that one task trains on holds about so many documents, or so many bytes of text, at most.
PART_DOCUMENTS, PART_BYTES = 4000, 64 << 20
#: One in so many labelled documents is kept from training, to calibrate the thresholds.
CALIBRATION_SHARE = 4
#: Scores are rounded to one in so many steps when thresholds are chosen.
SCORE_STEPS = 10_000
THRESHOLD = 0.7
MIN_CALIBRATION = 20

HASH_BITS = 18
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
EPOCHS = 4
CACHED_WORDS = 200_000

_MASK = (1 << HASH_BITS) - 1
#: Changes of parameters are added up as integers of this unit, so that the order of the parts doesn't matter.
_UNIT = 2.0 ** -32


class _Words(dict):
    """Hashes of a word and of its first four and five letters, packed into one integer; bounded in size."""

    def __missing__(self, chunk: bytes) -> int:
        from xxhash import xxh64_intdigest

        word = chunk.decode().strip(".,;:!?\"'()[]«»¡¿*#$%&|<>").lower()
        packed = 0
        for feature in (word, f"4{word[:4]}", f"5{word[:5]}"):
            packed = packed << HASH_BITS | xxh64_intdigest(feature) & _MASK
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[chunk] = packed
        return packed


_words = _Words()


def hashed_words(text: bytes) -> np.ndarray:
    """One packed integer per word of a UTF-8 text."""
    return np.fromiter(map(_words.__getitem__, text.split()), np.int64)


def _rows(packed: np.ndarray) -> np.ndarray:
    """Embedding rows of each word, shape (words, 3)."""
    return np.stack([packed >> 2 * HASH_BITS & _MASK, packed >> HASH_BITS & _MASK, packed & _MASK], axis=1)


@dataclass
class ToxicityModel:
    """Hashed embeddings, filters of several widths, max pooling and a logistic output."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    biases: list[np.ndarray]
    output: np.ndarray
    thresholds: dict[str | None, float] = field(default_factory=dict)

    def parameters(self) -> list[np.ndarray]:
        """All trained arrays."""
        return [self.embeddings, *self.filters, *self.biases, self.output]

    def pooled(self, words: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The largest response of each filter over the whole text, and where it is."""
        values, places = [], []
        for width, (weights, bias) in enumerate(zip(self.filters, self.biases), 1):
            places_here = len(words) - width + 1
            if places_here < 1:
                values.append(np.zeros(FILTERS, np.float32))
                places.append(np.full(FILTERS, -1))
                continue
            response = sum(words[k:k + places_here] @ weights[k] for k in range(width)) + bias
            at = response.argmax(axis=0)
            values.append(np.maximum(response[at, np.arange(FILTERS)], 0))
            places.append(at)
        return np.concatenate(values), places

    def embedded(self, packed: np.ndarray) -> np.ndarray:
        """One vector per word, the sum of those of its three features."""
        return sum(np.take(self.embeddings, packed >> shift & _MASK, axis=0) for shift in (2 * HASH_BITS, HASH_BITS, 0))

    def score(self, packed: np.ndarray) -> float:
        """Between 0 and 1, higher for toxic texts; texts without words get the lowest score that the model gives."""
        features, _ = self.pooled(self.embedded(packed))
        return float(1 / (1 + np.exp(-(features @ self.output[:-1] + self.output[-1]))))


def _start(counts: np.ndarray, documents: np.ndarray, seed: int = 0) -> ToxicityModel:
    """A model whose first embedding dimension is how much likelier toxic documents hold a word.

    ``counts`` says how many documents of each class, clean first, hold each feature; ``documents`` how many there are.
    """
    share = (counts + 1) / (documents[:, None] + 2)
    embeddings = np.zeros((1 << HASH_BITS, DIMENSIONS), np.float32)
    # The word and its two beginnings add up; a feature seen in few documents says little.
    seen = counts.sum(axis=0)
    embeddings[:, 0] = np.log(share[1] / share[0]) * seen / (seen + 5) / 3
    random = np.random.default_rng(seed)
    filters = [random.normal(0, 0.1, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
    for weights in filters:
        weights[:, 0, :] += 1 / len(weights)
    output = np.full(FILTERS * len(WIDTHS) + 1, 1 / (FILTERS * len(WIDTHS)), np.float32)
    output[-1] = -1
    return ToxicityModel(embeddings, filters, [np.zeros(FILTERS, np.float32) for _ in WIDTHS], output)


def fit(start: ToxicityModel, texts: list[np.ndarray], toxic: np.ndarray, clean_weight: float, seed: int = 0, rate: float = 0.05) -> ToxicityModel:
    """Train a copy of ``start`` on packed words and 0/1 labels by adaptive gradient steps, one document at a time."""
    model = deepcopy(start)
    weight = np.where(toxic == 1, 1.0, clean_weight)
    squares = {name: np.full_like(getattr(model, name), 1e-2) for name in ("embeddings", "output")}
    squares["filters"] = [np.full_like(f, 1e-2) for f in model.filters]
    squares["biases"] = [np.full_like(b, 1e-2) for b in model.biases]

    def step(value, total, gradient, at=slice(None)):
        total[at] += gradient * gradient
        value[at] -= rate * gradient / np.sqrt(total[at])

    random = np.random.default_rng(seed)
    for _ in range(EPOCHS):
        for number in random.permutation(len(texts)):
            packed = texts[number]
            words = model.embedded(packed)
            features, places = model.pooled(words)
            logit = features @ model.output[:-1] + model.output[-1]
            error = np.float32(weight[number] * (1 / (1 + np.exp(-logit)) - toxic[number]))
            back = np.where(features > 0, error * model.output[:-1], 0).astype(np.float32).reshape(len(WIDTHS), FILTERS)
            step(model.output, squares["output"], error * np.append(features, np.float32(1)))
            for k, at in enumerate(places):
                if at[0] < 0 or not back[k].any():
                    continue
                for offset in range(WIDTHS[k]):
                    moved = back[k][:, None] * model.filters[k][offset].T
                    step(model.filters[k], squares["filters"][k], (words[at + offset] * back[k][:, None]).T, offset)
                    used = _rows(packed[at + offset])
                    unique, where = np.unique(used, return_inverse=True)
                    gradient = np.zeros((len(unique), DIMENSIONS), np.float32)
                    np.add.at(gradient, where.reshape(used.shape), moved[:, None, :])
                    step(model.embeddings, squares["embeddings"], gradient, unique)
                step(model.biases[k], squares["biases"][k], back[k])
    return model


def best_threshold(scores: np.ndarray, toxic: np.ndarray, documents: np.ndarray | None = None) -> float:
    """The threshold of the highest F1 score, as near to ``THRESHOLD`` as the scores allow.

    Each score stands for one document, or for ``documents`` of which ``toxic`` are toxic.
    """
    order = np.argsort(-scores)
    scores, toxic = scores[order], toxic[order]
    reached = np.arange(1, len(toxic) + 1) if documents is None else np.cumsum(documents[order])
    f1 = 2 * np.cumsum(toxic) / (reached + toxic.sum())
    best = len(f1) - 1 - int(np.argmax(f1[::-1]))
    below = scores[best + 1] if best + 1 < len(scores) else 0.0
    return float(np.clip(THRESHOLD, (scores[best] + below) / 2 if below < scores[best] < THRESHOLD else below, scores[best]))


def labelled_documents(docs: DataFrame, labels: DataFrame, training_row=None) -> DataFrame:
    """``doc_id``, ``toxic``, ``lang`` and ``text`` of every document with a label; of contradicting labels, toxic counts."""
    known = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).where("toxic in (0, 1) and doc_id is not null")
    known = known.where(training_row(F.col("doc_id"))) if training_row else known
    texts = docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.join(lookup(known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))), "doc_id").select("doc_id", "toxic", "lang", "text")


def _feature_counts(rows: DataFrame) -> np.ndarray:
    """How many clean and how many toxic documents hold each feature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << HASH_BITS), np.int64)
        for batch in batches:
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                counts[label, np.unique(_rows(hashed_words(text.as_py())))] += 1
        held = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(held), *map(pa.array, counts[:, held])], names=["feature", "clean", "toxic"])

    found = rows.select("toxic", "text").mapInArrow(run, "feature long, clean long, toxic long")
    # One row for each feature, 2 ** HASH_BITS at most.
    table = found.groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow()
    counts = np.zeros((2, 1 << HASH_BITS), np.float32)
    counts[:, table["feature"].to_numpy()] = table["clean"].to_numpy(), table["toxic"].to_numpy()
    return counts


def _fit_parts(rows: DataFrame, start: ToxicityModel, parts: int, clean_weight: float) -> ToxicityModel:
    """Train a copy of ``start`` on each part of the rows; a parameter becomes the mean over the copies that changed it."""
    sizes = [array.size for array in start.parameters()]
    # Parameters lie in rows of DIMENSIONS numbers; the last row is filled up.
    padding = np.zeros(-sum(sizes) % DIMENSIONS, np.float32)
    columns = [f"d{k}" for k in range(DIMENSIONS)]

    def matrix(model: ToxicityModel) -> np.ndarray:
        return np.concatenate([*(array.ravel() for array in model.parameters()), padding]).reshape(-1, DIMENSIONS)

    def run(part: pa.Table) -> pa.Table:
        part = part.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        texts = [hashed_words(text.as_py()) for text in part["text"]]
        change = matrix(fit(start, texts, part["toxic"].to_numpy().astype(np.int64), clean_weight)).astype(np.float64) - matrix(start)
        moved = np.flatnonzero(change.any(axis=1))
        units = np.rint(change[moved] / _UNIT).astype(np.int64)
        return pa.table([pa.array(moved), *map(pa.array, units.T)], names=["row", *columns])

    dealt = rows.select("doc_id", "toxic", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).alias("part"))
    changes = dealt.groupBy("part").applyInArrow(run, ", ".join(f"{name} long" for name in ["row", *columns]))
    # One row for each row of parameters, whatever the number of documents.
    table = changes.groupBy("row").agg(F.count("*").alias("copies"), *[F.sum(c).alias(c) for c in columns]).toArrow()
    trained = matrix(start).astype(np.float64)
    trained[table["row"].to_numpy()] += np.stack([table[c].to_numpy() for c in columns], axis=1) * _UNIT / table["copies"].to_numpy()[:, None]
    arrays = np.split(trained.ravel().astype(np.float32)[:sum(sizes)], np.cumsum(sizes)[:-1])
    embeddings, *others, output = [array.reshape(old.shape) for array, old in zip(arrays, start.parameters())]
    return ToxicityModel(embeddings, others[:len(WIDTHS)], others[len(WIDTHS):], output)


def _thresholds(rows: DataFrame, model: ToxicityModel) -> dict[str | None, float]:
    """The best threshold of each language with enough documents of both classes, and of all under null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = [round(model.score(hashed_words(text.as_py())) * SCORE_STEPS) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(steps, pa.int64())], names=["toxic", "lang", "step"])

    scored = rows.select("toxic", "lang", "text").mapInArrow(run, "toxic int, lang string, step long")
    # At most SCORE_STEPS + 1 rows for each language.
    table = scored.groupBy("lang", "step").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("documents")).toArrow()
    languages = np.array(table["lang"].to_pylist(), object)
    scores, toxic, documents = table["step"].to_numpy() / SCORE_STEPS, table["toxic"].to_numpy(), table["documents"].to_numpy()
    thresholds: dict[str | None, float] = {}
    for language in [None, *sorted({*languages} - {None})]:
        at = languages == language if language is not None else np.ones(len(scores), bool)
        enough = min(toxic[at].sum(), (documents - toxic)[at].sum()) >= MIN_CALIBRATION
        thresholds[language] = best_threshold(scores[at], toxic[at], documents[at]) if enough else thresholds.get(None, THRESHOLD)
    return thresholds


def train(docs: DataFrame, labels: DataFrame, training_row=None) -> ToxicityModel | None:
    """Fit a model on all labelled documents but one in ``CALIBRATION_SHARE``, which set its thresholds; None without both classes.

    ``training_row`` maps the ``doc_id`` column to a condition that restricts the
    labels. Language serves to set a threshold, never to score.
    """
    held = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(CALIBRATION_SHARE)) == 0
    rows = staged(labelled_documents(docs, labels, training_row).withColumn("held", held))
    # At most four rows.
    sizes = rows.groupBy("held", "toxic").agg(F.count("*").alias("n"), F.sum(F.length("text")).alias("bytes")).collect()
    if len({size.toxic for size in sizes}) < 2:
        return None
    fitted, calibration = rows.where("not held"), rows.where("held")
    if len({size.toxic for size in sizes if not size.held}) < 2:
        fitted, calibration = rows, rows.limit(0)
    else:
        sizes = [size for size in sizes if not size.held]
    documents = np.array([sum(size.n for size in sizes if size.toxic == label) for label in (0, 1)])
    parts = max(-(-int(documents.sum()) // PART_DOCUMENTS), -(-sum(size.bytes for size in sizes) // PART_BYTES), 1)
    start = _start(_feature_counts(fitted), documents)
    model = _fit_parts(fitted, start, parts, min(1.0, 2 * documents[1] / documents[0]))
    model.thresholds = _thresholds(calibration, model)
    return model


def toxicity_scores(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``doc_id``, ``score`` and ``rejected`` of every row of ``docs``.

    Whole texts are scored, null ones as empty. A document is rejected if its
    score reaches the threshold of its language; an unknown or null language
    has the threshold of all. Without a model every score is 0. Repeated rows are scored each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(hashed_words(t.as_py())) if model else 0.0 for t in batch.column(2)]
            limits = [model.thresholds.get(x, model.thresholds[None]) if model else 2.0 for x in batch.column(1).to_pylist()]
            rejected = [s >= limit for s, limit in zip(scores, limits)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())], names=["doc_id", "score", "rejected"])

    source = docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return source.mapInArrow(run, "doc_id long, score double, rejected boolean")


def without_toxic(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """The rows of ``docs`` that the model does not reject, all columns unchanged."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, lang = (batch.column(batch.schema.get_field_index(c)) for c in ("text", "lang"))
            kept = [
                not model or model.score(hashed_words((t.as_py() or "").encode())) < model.thresholds.get(x.as_py(), model.thresholds[None])
                for t, x in zip(text, lang)
            ]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
