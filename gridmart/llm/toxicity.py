"""Toxicity scores from a small convolutional text classifier, trained here in numpy.

Words and their stems (first 4 and 5 bytes, for inflected forms) share one table of hashed
embeddings. Filters of one, two and three words slide over the whole text, each keeps its largest
response, and a logistic layer turns those into a score. Because a filter is linear in the
embeddings, scoring looks up ready products of both tables instead of multiplying per word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.llm import tokens

# Labelled documents that the model is fitted on at most, half of them toxic; a tenth more calibrate it.
TRAINING_ROWS = 4000
BUCKETS = 1 << 18
DIMENSIONS = 12
WIDTHS = (1, 2, 3)
FILTERS = 6  # of each width
STEMS = (4, 5)
EPOCHS = 6
MIN_STEPS = 100  # small samples take more epochs
BATCH = 64
SEED = 1
MIN_DOCUMENTS = 3  # words and stems in fewer training documents carry no weight
# The score at which the calibrated model separates the classes best.
CUT = 0.7
# Steps of a logit in which scores are counted to find the languages' cuts.
LOGIT_STEPS = 20


class Model(NamedTuple):
    """Trained parameters, and per language the score from which a text counts as toxic."""

    slots: np.ndarray  # bucket -> row of products; row 0 is for words without weight
    products: np.ndarray  # row x filter column; a filter of n words has n columns
    bias: np.ndarray
    output: np.ndarray
    intercept: float
    thresholds: dict[str | None, float]

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Scores of 0 to 1 for whole texts; NULL and texts without words score like an empty text."""
        best = np.zeros((len(texts), len(self.bias)), np.float32)
        for ids, rows, pieces in _features(texts):
            values = self.products[self.slots[ids[0]]]
            for more in ids[1:]:
                values += self.products[self.slots[more]]
            _pool(values, self.bias, rows, pieces, best)
        return _sigmoid(best @ self.output + self.intercept).astype(float)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _features(texts: pa.Array) -> Iterator[tuple[list[np.ndarray], np.ndarray, np.ndarray]]:
    for chunk in tokens.words(texts, overlap=4096, stems=STEMS):
        for a in range(0, len(chunk.hashes), 1 << 17):  # two more words, so that no filter position is lost
            part = slice(a, a + (1 << 17) + max(WIDTHS) - 1)
            ids = [(h[part] % np.uint64(BUCKETS)).astype(np.int32) for h in (chunk.hashes, *chunk.stems.values())]
            yield ids, chunk.rows[part], chunk.pieces[part]


def _responses(values: np.ndarray, pieces: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Per filter width the filters and their response at each word; minus infinity across texts."""
    column = 0
    for k, width in enumerate(WIDTHS):
        total = max(0, len(values) - width + 1)
        out = np.zeros((total, FILTERS), np.float32)
        for j in range(width):
            out += values[j:j + total, column:column + FILTERS]
            column += FILTERS
        out[pieces[:total] != pieces[width - 1:]] = -np.inf
        yield slice(k * FILTERS, (k + 1) * FILTERS), out


def _pool(values: np.ndarray, bias: np.ndarray, rows: np.ndarray, pieces: np.ndarray, best: np.ndarray) -> None:
    for filters, out in _responses(values, pieces):
        if len(out):
            first = np.flatnonzero(np.diff(rows[:len(out)], prepend=-1))
            top = np.maximum.reduceat(out, first, axis=0) + bias[filters]
            best[rows[first], filters] = np.maximum(best[rows[first], filters], top)


def train(texts: list[str | None], labels: list[int], langs: list[str | None], seed: int = SEED) -> Model:
    """Fits the classifier with Adam, then sets the cut and the language thresholds on rows kept aside."""
    random = np.random.default_rng(seed)
    y = np.array(labels, np.float32)
    docs = []
    for text in texts:
        parts = [np.stack(ids, axis=1) for ids, _, _ in _features(pa.array([text], pa.string()))]
        docs.append(np.concatenate(parts) if parts else np.zeros((0, 1 + len(STEMS)), np.int32))
    aside, order = _split(y, random)
    columns = FILTERS * sum(WIDTHS)
    params = {"embed": random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32),
              "filters": random.normal(0, 0.3, (DIMENSIONS, columns)).astype(np.float32),
              "bias": np.zeros(FILTERS * len(WIDTHS), np.float32),
              "output": random.normal(0, 0.3, FILTERS * len(WIDTHS)).astype(np.float32),
              "intercept": np.zeros(1, np.float32)}
    toxic, clean = (sum((np.bincount(np.unique(docs[i]), minlength=BUCKETS) for i in order if y[i] == k),
                        np.zeros(BUCKETS, np.int64)) for k in (1, 0))
    seen = toxic + clean
    # The first dimension starts as the log odds of the class counts, read by one filter: a start that small
    # samples can learn from.
    odds = np.log((toxic + 0.5) / (y[order].sum() + 1)) - np.log((clean + 0.5) / (len(order) - y[order].sum() + 1))
    params["embed"][:, 0] = odds
    params["filters"][:, 0], params["filters"][0, :] = 0, 0
    params["filters"][0, 0], params["output"][0] = 1, 1
    params["embed"][seen < MIN_DOCUMENTS] = 0
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in params.items()}
    step = 0
    for _ in range(max(EPOCHS, -(-MIN_STEPS * BATCH // max(1, len(order))))):
        random.shuffle(order)
        for at in range(0, len(order), BATCH):
            batch, step = order[at:at + BATCH], step + 1
            grads = _gradients(params, [docs[i] for i in batch], y[batch])
            grads["embed"][1][seen[grads["embed"][0]] < MIN_DOCUMENTS] = 0
            for name, (rows, grad) in grads.items():
                first, second = moments[name]
                first[rows] = 0.9 * first[rows] + 0.1 * grad
                second[rows] = 0.99 * second[rows] + 0.01 * grad * grad
                params[name][rows] -= 0.01 * (first[rows] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[rows] / (1 - 0.99 ** step)) + 1e-6)
    used = np.flatnonzero(seen >= MIN_DOCUMENTS)
    slots = np.zeros(BUCKETS, np.int32)
    slots[used] = np.arange(1, len(used) + 1)
    embed = np.concatenate([np.zeros((1, DIMENSIONS), np.float32), params["embed"][used]])
    model = Model(slots, embed @ params["filters"], params["bias"], params["output"],
                  float(params["intercept"][0]), {})
    return _calibrated(model, [texts[i] for i in aside], y[aside], [langs[i] for i in aside])


def _gradients(params: dict[str, np.ndarray], docs: list[np.ndarray], y: np.ndarray) -> dict[str, tuple]:
    """Logistic-loss gradients of one batch: ``(rows, gradient)`` by parameter.

    Only the words at which a filter responds most carry a gradient back.
    """
    ids = np.concatenate([np.zeros((max(WIDTHS), ids.shape[1]), np.int32) if len(ids) < max(WIDTHS) else ids
                          for ids in docs])
    sizes = np.array([max(len(d), max(WIDTHS)) for d in docs])
    owner = np.repeat(np.arange(len(docs)), sizes)
    begins = np.cumsum(sizes) - sizes
    words = params["embed"][ids].sum(axis=1)
    pooled, at = np.zeros((len(docs), len(params["bias"])), np.float32), []
    for filters, out in _responses(words @ params["filters"], owner):
        peak = np.array([a + out[a:a + n].argmax(axis=0) for a, n in zip(begins, sizes)])
        pooled[:, filters] = np.take_along_axis(out, peak, axis=0)
        at.append(peak)
    pooled += params["bias"]
    active = np.maximum(pooled, 0)
    error = (_sigmoid(active @ params["output"] + params["intercept"]) - y) / len(docs)
    back = error[:, None] * params["output"] * (pooled > 0)
    filters_grad, column = np.zeros_like(params["filters"]), 0
    touched, pushed = [], []
    for k, width in enumerate(WIDTHS):
        part = back[:, k * FILTERS:(k + 1) * FILTERS]
        for j in range(width):
            where = at[k] + j
            filters_grad[:, column:column + FILTERS] = np.einsum("df,dfe->ef", part, words[where])
            touched.append(ids[where].reshape(-1, ids.shape[1]))
            pushed.append((part[:, :, None] * params["filters"].T[None, column:column + FILTERS]).reshape(
                -1, DIMENSIONS))
            column += FILTERS
    rows, inverse = np.unique(np.concatenate(touched), return_inverse=True)
    embed_grad = np.zeros((len(rows), DIMENSIONS), np.float32)
    for part in inverse.reshape(-1, ids.shape[1]).T:
        np.add.at(embed_grad, part, np.concatenate(pushed))
    every = slice(None)
    return {"embed": (rows, embed_grad), "filters": (every, filters_grad), "bias": (every, back.sum(axis=0)),
            "output": (every, active.T @ error), "intercept": (every, error.sum(keepdims=True))}


def _split(y: np.ndarray, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Rows kept aside, a fifth of each class, and rows to fit."""
    order = random.permutation(len(y))
    order = order[np.argsort(y[order], kind="stable")]
    return order[::5], np.delete(order, slice(None, None, 5))


def _logit(score: float) -> float:
    return float(np.log(score / (1 - score)))


def _best_cut(logits: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> float:
    """The logit that splits the labels counted at each logit with the fewest errors, in the middle of the gap."""
    values, at = np.unique(logits, return_inverse=True)
    below, above = np.bincount(at, toxic).cumsum(), np.bincount(at, clean)[::-1].cumsum()[::-1]
    wrong = np.concatenate([[0], below]) + np.concatenate([above, [0]])
    edges = np.concatenate([[values[0] - 2], values, [values[-1] + 2]])
    best = np.flatnonzero(wrong == wrong.min())
    k = best[(edges[best + 1] - edges[best]).argmax()]
    return float((edges[k] + edges[k + 1]) / 2)


def _thresholds(langs: list[str | None], logits: np.ndarray, toxic: np.ndarray,
                clean: np.ndarray) -> dict[str | None, float]:
    """Each language's own cut as a score, from the labels counted at each logit.

    The common cut weighs as much as 100 rows of the language, so few rows change little.
    """
    if not toxic.sum() or not clean.sum():
        return {}
    overall, places, found = _best_cut(logits, toxic, clean), defaultdict(list), {}
    for k, lang in enumerate(langs):
        places[lang].append(k)
    for lang, own in places.items():
        both = toxic[own].sum() and clean[own].sum()
        cut = _best_cut(logits[own], toxic[own], clean[own]) if both else overall
        rows = toxic[own].sum() + clean[own].sum()
        found[lang] = float(_sigmoid((rows * cut + 100 * overall) / (rows + 100)))
    return found


def _calibrated(model: Model, texts: list[str | None], y: np.ndarray, langs: list[str | None]) -> Model:
    """Moves the intercept so that the best cut lies at a score of CUT; then finds each language's own cut."""
    raw = model.scores(pa.array(texts, pa.string()))
    logits = np.log(np.clip(raw, 1e-9, 1 - 1e-9) / np.clip(1 - raw, 1e-9, 1))
    if y.min() == y.max():
        return model
    shift = _logit(CUT) - _best_cut(logits, y, 1 - y)
    return model._replace(intercept=model.intercept + shift, thresholds=_thresholds(langs, logits + shift, y, 1 - y))


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
        lang_column: str = "lang", rows: int = TRAINING_ROWS) -> Model:
    """Trains on up to ``rows`` labelled documents (``labels``: id, ``toxic`` 0 or 1), half of each class.

    The sample is the labelled rows with the smallest hashed ids, so reruns agree. The languages' thresholds
    come from all labelled documents that were not used to fit. Only the sample and counts of scores
    reach the driver. Without both classes the model scores every text alike.
    """
    docs = docs.select(F.col(id_column).alias("__doc"), F.col(text_column).alias("text"), F.col(lang_column).alias("lang"))
    known = labels.filter("toxic in (0, 1)").select(F.col(id_column).alias("__id"), "toxic")
    seeded = F.xxhash64(F.lit("toxicity"), F.col("__id"))
    picked = [known.filter(F.col("toxic") == k).orderBy(seeded, "__id").limit(rows // 2) for k in (0, 1)]
    picked = picked[0].unionByName(picked[1])
    sample = docs.join(F.broadcast(picked), F.col("__doc") == F.col("__id")).select(
        "text", "lang", F.col("toxic").cast("int"), "__id")
    found = sorted(sample.collect(), key=lambda r: r["__id"])
    if len({r["toxic"] for r in found}) < 2:
        return Model(np.zeros(BUCKETS, np.int32), np.zeros((1, FILTERS * sum(WIDTHS)), np.float32),
                     *np.zeros((2, FILTERS * len(WIDTHS)), np.float32), -4.0, {})
    y = np.array([r["toxic"] for r in found])
    model = train([r["text"] for r in found], y.tolist(), [r["lang"] for r in found])
    fitted = docs.sparkSession.createDataFrame(
        [(found[k]["__id"],) for k in _split(y, np.random.default_rng(SEED))[1]], known.select("__id").schema)
    others = known.join(F.broadcast(fitted), "__id", "left_anti")
    logit = -F.log(1 / F.greatest(F.least(score("text", model), F.lit(1 - 1e-9)), F.lit(1e-9)) - 1)
    # All documents are scored before the join, so that it moves scores and not texts.
    scored = docs.select("__doc", "lang", F.round(logit * LOGIT_STEPS).alias("step"))
    counts = scored.join(others, F.col("__doc") == F.col("__id")).groupBy("lang", "step").agg(
        F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("clean")).collect()
    steps, toxic, clean = (np.array([r[c] for r in counts], float) for c in ("step", "toxic", "clean"))
    return model._replace(thresholds=_thresholds([r["lang"] for r in counts], steps / LOGIT_STEPS, toxic, clean))


def score(text: Column | str, model: Model) -> Column:
    """Toxicity score of a string column, from 0 to 1."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return scored(text)


def is_toxic(score_column: Column | str, lang: Column | str, model: Model) -> Column:
    """Whether a score reaches the threshold of its language; languages the model has not seen use CUT."""
    threshold = F.lit(CUT)
    for known, value in model.thresholds.items():
        threshold = F.when(F.col(lang).eqNullSafe(F.lit(known)), value).otherwise(threshold)
    return F.col(score_column) >= threshold


def remove_toxic(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 lang_column: str = "lang") -> DataFrame:
    """The documents that a model trained on ``labels`` finds clean; their columns stay as they are.

    NULL and empty texts count as clean.
    """
    model = fit(docs, labels, id_column, text_column, lang_column)
    scored = docs.withColumn("__toxicity", score(text_column, model))
    return scored.filter(~is_toxic("__toxicity", lang_column, model)).drop("__toxicity")
