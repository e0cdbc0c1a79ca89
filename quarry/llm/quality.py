"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its own features and those of the lines around it speak for
either, and neighbouring lines tend to agree. The forward-backward algorithm gives each
line's probability of being good; a document's quality is their mean, weighted by length,
and a logistic curve turns it into the chance of the label 1. Line labels are not given, so
training takes a document's label for each of its lines."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.codepoints import character_table, chunks, code_points, held_out
from quarry.sources.tables import input_table

TRAINING_DOCUMENTS = 5_000
GOOD_FROM = 0.3
STEPS, RATE, SHRINK = 300, 0.1, 1e-3
SIZE_FEATURE = 7  # column of a line's own size among its features


@dataclass
class ChainModel:
    """``weights`` of the features (bias first), how strongly neighbours ``agree``, and the
    ``curve`` (intercept, slope) from mean line quality to the chance of a good document."""

    weights: np.ndarray
    agree: float
    curve: tuple[float, float] = (-2.0, 4.0)


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, its length, and the number of lines of each text (an empty
    text is one empty line). Columns: 1, then for the line, the one before and the one
    after: shares of capitals, digits and other signs, share of words that repeat the word
    before, words without a lower-case letter, commas and full stops per word, size."""
    codes, starts = code_points(texts)
    breaks = codes == 10
    ends = np.flatnonzero(breaks)
    begins = np.concatenate([[0], ends[:-1] + 1])
    lines = np.diff(np.searchsorted(begins, starts))
    letter, upper, digit, blank = (character_table(t)[codes] for t in ("isalpha", "isupper", "isdigit", "isspace"))
    stops = (codes == 44) | (codes == 46)
    first = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))
    last = np.flatnonzero(~blank & np.concatenate([blank[1:], [True]]))
    per_line = lambda mask: np.add.reduceat(mask.astype(np.int32), begins)

    powers = np.cumprod(np.full(64, 0x9E3779B97F4A7C15, np.uint64))
    sums = np.concatenate([[np.uint64(0)], np.cumsum((codes.astype(np.uint64) + np.uint64(7)) ** 2 * np.uint64(0xBF58476D1CE4E5B9))])
    word = (sums[last + 1] - sums[first]) * powers[0] + codes[first] * powers[1] + codes[last] * powers[2]
    repeats, starts_at = np.zeros(len(codes), bool), np.zeros(len(codes), bool)
    starts_at[first] = True
    repeats[first[1:][word[1:] == word[:-1]]] = True
    lower = np.concatenate([[0], np.cumsum(letter & ~upper)])
    no_lower = np.zeros(len(codes), bool)
    no_lower[first[lower[last + 1] == lower[first]]] = True

    size = ends - begins
    chars, words = np.maximum(size, 1), np.maximum(per_line(starts_at), 1)
    own = np.stack([
        per_line(upper) / chars, per_line(digit) / chars, per_line(~(letter | digit | blank | stops)) / chars,
        per_line(repeats) / words, per_line(no_lower) / words, np.minimum(per_line(stops) / words, 1), np.log1p(size) / 8,
    ], 1)
    top = np.concatenate([[0], np.cumsum(lines)])[:-1]
    before, after = np.roll(own, 1, 0), np.roll(own, -1, 0)
    before[top] = 0
    after[top + lines - 1] = 0
    return np.concatenate([np.ones((len(own), 1)), own, before, after], 1), size, lines


def good_lines(evidence: np.ndarray, lines: np.ndarray, agree: float) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all texts at once: each line's probability of being good, and
    of agreeing with the line after it (0 for a text's last line). ``evidence``: log-odds
    from features. Messages are log-odds too, as there are two labels."""
    pass_on = lambda odds: np.logaddexp(0, agree + odds) - np.logaddexp(agree, odds)
    top = np.cumsum(lines) - lines
    order = np.argsort(-lines, kind="stable")
    top, count = top[order], lines[order]
    forward, backward = evidence.copy(), np.zeros_like(evidence)
    active = [np.searchsorted(-count, -k, "left") for k in range(1, count[0])] if len(count) else []
    for k, n in enumerate(active, 1):
        at = top[:n] + k
        forward[at] += pass_on(forward[at - 1])
    for k, n in reversed(list(enumerate(active, 1))):
        at = top[:n] + k
        backward[at - 1] = pass_on(evidence[at] + backward[at])
    together = np.zeros_like(evidence)
    inner = np.ones(len(evidence), bool)
    inner[np.cumsum(lines) - 1] = False
    left = np.flatnonzero(inner)
    a, b = forward[left], evidence[left + 1] + backward[left + 1]
    same, differ = np.logaddexp(0, a + b) + agree, np.logaddexp(a, b)
    together[left] = 1 / (1 + np.exp(np.clip(differ - same, -50, 50)))
    return 1 / (1 + np.exp(np.clip(-(forward + backward), -50, 50))), together


def fit_chain(features: np.ndarray, lines: np.ndarray, labels: np.ndarray) -> ChainModel:
    """Maximum-likelihood weights by gradient ascent (Adam). ``labels``: one per text."""
    good = np.repeat(labels, lines)
    weight = np.repeat(1 / lines, lines) / len(lines)  # every document counts the same
    inner = np.ones(len(good))
    inner[np.cumsum(lines) - 1] = 0
    values = np.zeros(features.shape[1] + 1)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        chance, together = good_lines(features @ values[:-1], lines, values[-1])
        slope = np.append(features.T @ (weight * (good - chance)), (weight * (inner - together)).sum()) - SHRINK * values
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        values += RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    model = ChainModel(values[:-1], float(values[-1]))
    sizes = np.expm1(features[:, SIZE_FEATURE] * 8)
    return ChainModel(model.weights, model.agree, fit_curve(mean_quality(features, sizes, lines, model), labels))


def fit_curve(quality: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one variable by Newton's method, slightly shrunk."""
    inputs = np.stack([np.ones_like(quality), quality], 1)
    values = np.zeros(2)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-(inputs @ values)))
        slope = inputs.T @ (labels - chance) - 0.1 * values
        bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 0.1 * np.eye(2)
        values += np.linalg.solve(bend, slope)
    return float(values[0]), float(values[1])


def mean_quality(features: np.ndarray, size: np.ndarray, lines: np.ndarray, model: ChainModel) -> np.ndarray:
    """Each text's mean probability of a good line, weighted by the lines' length."""
    good, _ = good_lines(features @ model.weights, lines, model.agree)
    top = np.cumsum(lines) - lines
    weight = size + 1e-6
    return np.add.reduceat(good * weight, top) / np.add.reduceat(weight, top)


def score_texts(texts: list[str], model: ChainModel) -> np.ndarray:
    intercept, slope = model.curve
    return 1 / (1 + np.exp(-(intercept + slope * mean_quality(*line_features(texts), model))))


def train_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    label_col: str = "quality", sample: int = TRAINING_DOCUMENTS,
) -> ChainModel:
    """Fit the model on at most ``sample`` labelled documents, chosen by a hash of their id.
    Rows without a label are left out; with no labelled document every score is one half."""
    chosen = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("id"), "id", "label").limit(sample)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in chunks(batch.column(0)):
                values, _, lines = line_features(part)
                offsets = pa.array(np.concatenate([[0], np.cumsum(lines)]) * values.shape[1], pa.int32())
                listed = pa.ListArray.from_arrays(offsets, pa.array(values.ravel(), pa.float64()))
                yield pa.RecordBatch.from_arrays([listed, batch.column(1)[done : done + len(part)]], ["features", "label"])
                done += len(part)

    found = texts.select("text", "label").mapInArrow(features, "features array<double>, label double").toArrow()
    width = line_features([""])[0].shape[1]
    if not found.num_rows:
        return ChainModel(np.zeros(width), 0.0)
    column = found["features"].combine_chunks()
    lines = np.diff(column.offsets.to_numpy()) // width
    return fit_chain(column.flatten().to_numpy().reshape(-1, width), lines, found["label"].to_numpy())


def score_batches(model: ChainModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [score_texts(texts, model) for texts in chunks(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate([[], *scores]))], ["id", "score"])

    return run


def score_quality(docs: DataFrame, model: ChainModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``score`` (0 to 1, higher is better). Each row is
    judged by its own text; null and empty texts are scored as one empty line."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, score double"
    return rows.mapInArrow(score_batches(model), schema).withColumnRenamed("id", id_col)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from the labels that are not held out."""
    docs = input_table(spark, root, "documents")
    labels = input_table(spark, root, "labels").where(~held_out(F.col("doc_id")))
    scored = score_quality(docs, train_quality(docs, labels))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )
