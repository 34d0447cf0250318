"""Language identification with a string kernel.

Two texts are alike as far as they contain the same character n-grams of several lengths
(a blended-spectrum presence kernel, normalised to 1 for equal texts).  A Nystroem map over
landmark texts turns the kernel into a few hundred numbers per text, and one ridge
regression per language separates it from the rest.  Texts are scored in batches by two
matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicbayes.llm.grams import fold_case, gram_cells
from topicbayes.llm.samples import stratified
from topicbayes.llm.texts import blocks, bound_batches

GRAMS, CELLS = (1, 2, 3, 4), 1 << 13
UNKNOWN = "und"


def presence(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """One row per text that tells which n-gram cells occur anywhere in it, as 0 and 1."""
    found = np.zeros((len(offsets) - 1) * CELLS, np.uint8)
    folded = fold_case(data)
    for n in GRAMS:
        rows, cells = gram_cells(offsets, folded, n, CELLS)
        found[rows * CELLS + cells] = 1
    return found.reshape(-1, CELLS)


def kernel(texts: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Shared n-grams of each text and landmark, divided by the geometric mean of their own numbers."""
    x, z = texts.astype(np.float32), landmarks.astype(np.float32)
    norms = np.sqrt(np.maximum(x.sum(1), 1))[:, None] * np.sqrt(np.maximum(z.sum(1), 1))
    return (x @ z.T) / norms


@dataclass
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def margins(self, texts: np.ndarray) -> np.ndarray:
        """For each text and language about 1 if the text is in it and -1 if not."""
        return kernel(texts, self.landmarks) @ self.weights


def fit(texts: np.ndarray, languages: list[str], landmarks: int, ridge: float) -> LanguageModel:
    """Kernel ridge regression in the space that evenly chosen landmark texts span."""
    names = sorted(set(languages))
    order = np.argsort(np.array(languages), kind="stable")
    chosen = texts[order[np.unique(np.linspace(0, len(order) - 1, landmarks).astype(int))]]
    values, vectors = np.linalg.eigh(kernel(chosen, chosen).astype(np.float64))
    kept = values > 1e-6 * values.max()
    root = vectors[:, kept] / np.sqrt(values[kept])
    mapped = kernel(texts, chosen) @ root
    goal = np.where(np.array(languages)[:, None] == np.array(names), 1.0, -1.0)
    share = np.array([languages.count(name) for name in languages])
    scaled = mapped * (1 / share)[:, None]
    solved = np.linalg.solve(scaled.T @ mapped + ridge * np.eye(mapped.shape[1]), scaled.T @ goal)
    return LanguageModel(names, chosen, (root @ solved).astype(np.float32))


def train(labelled: DataFrame, per_language: int = 500, landmarks: int = 192, ridge: float = 1e-3) -> LanguageModel | None:
    """Learns from the ``text`` and ``lang`` of about ``per_language`` documents of each language.

    Only their n-gram presence, a kilobyte a text, reaches the driver.  Rows without text or
    language are not used; without any other rows there is no model.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in blocks(batch["text"]):
                bits = np.packbits(presence(offsets, data), axis=1)
                yield pa.record_batch([batch["lang"].slice(row, len(bits)), pa.array([b.tobytes() for b in bits], pa.binary())], names=["lang", "bits"])

    bound_batches(labelled.sparkSession)
    usable = labelled.where(F.col("text").rlike(r"\p{L}"))
    sample = stratified(usable, "lang", F.col("doc_id"), per_language).select(F.col("text").cast("string"), F.col("lang").cast("string"))
    rows = sorted(sample.mapInArrow(packed, "lang string, bits binary").collect())
    if not rows:
        return None
    bits = np.frombuffer(b"".join(bytes(row["bits"]) for row in rows), np.uint8).reshape(len(rows), -1)
    return fit(np.unpackbits(bits, axis=1), [row["lang"] for row in rows], landmarks, ridge)


def predicted_language(docs: DataFrame, model: LanguageModel | None) -> Column:
    """A struct of lang_pred and score (0 to 1) for the ``text`` of each row.

    A null text and one without a letter are ``und`` with score 0, as is every text when there
    is no model.  Whole texts count, however long.
    """
    kind = "struct<lang_pred: string, score: double>"
    nothing = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score")).cast(kind)
    if model is None:
        return nothing
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(kind)
    def predict(texts: pa.Array) -> pa.Array:
        model, best, score = shared.value, [], []
        for _, offsets, data in blocks(texts):
            margins = model.margins(presence(offsets, data))
            best.append(margins.argmax(1))
            score.append(margins.max(1))
        names = pa.array(model.languages).take(pa.array(np.concatenate(best) if best else [], pa.int64()))
        scores = np.clip((np.concatenate(score) if score else np.zeros(0)) / 2 + 0.5, 0, 1).astype(np.float64)
        return pa.StructArray.from_arrays([names, pa.array(scores)], names=["lang_pred", "score"])

    text = F.col("text").cast("string")
    # Spark repeats a deterministic function wherever its result is used, and each repetition has a worker of its own.
    return F.when(text.rlike(r"\p{L}"), predict.asNondeterministic()(text)).otherwise(nothing)
