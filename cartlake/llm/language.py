"""Language identification by nearest centroid.

A text is the normalised TF-IDF vector of its letter n-grams (one to three characters,
hashed into a fixed number of places). Each language is described by several centroids,
since one language has several kinds of text; a text has the language of the nearest one
by cosine, and is rejected where even that is farther than the language's own texts of
that length are. Short texts have few n-grams and are less like any centroid.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlake.llm.batches import small_batches

PLACES_LOG2 = 12
PLACES = 1 << PLACES_LOG2
UNDETERMINED = "und"
_PIECE = 1 << 20
#: lengths in characters for which a language's own similarities are known
_LENGTHS = 2 ** np.arange(3, 11)
_ODD = np.uint64(0x9E3779B97F4A7C15)


@cache
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Counts of the hashed n-grams of a whole text, or None where it has no letter.
    Everything but letters reads as a space."""
    counts, found = np.zeros(PLACES), False
    text = (text or "").lower()
    for at in range(0, len(text), _PIECE):
        codes = np.frombuffer(text[at:at + _PIECE].encode("utf-32-le", "replace"), "<u4")
        letters = _letters()[codes]
        found = found or bool(letters.any())
        grams = np.where(letters, codes, 32).astype(np.uint64)
        single = grams
        for size in (1, 2, 3):
            if size > 1:
                grams = grams[:-1] * np.uint64(0x110001) + single[size - 1:]
            counts += np.bincount((grams * _ODD >> np.uint64(64 - PLACES_LOG2)).astype(np.int64),
                                  minlength=PLACES)
    return counts if found else None


@dataclass(frozen=True)
class LanguageModel:
    """``centroids[i]`` belongs to ``languages[i]`` and reaches texts of ``_LENGTHS[j]``
    characters with at least ``reach[i, j]`` similarity; ``idf`` weighs the n-grams."""

    languages: list[str]
    centroids: np.ndarray
    reach: np.ndarray
    idf: np.ndarray

    def vector(self, counts: np.ndarray) -> np.ndarray:
        weights = np.log1p(counts) * self.idf
        return weights / max(np.linalg.norm(weights), 1e-12)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, similarity from 0 to 1, and whether the text is too far from all."""
        counts = ngram_counts(text)
        if counts is None or not self.languages:
            return UNDETERMINED, 0.0, True
        similar = self.centroids @ self.vector(counts)
        best = int(similar.argmax())
        score = float(min(max(similar[best], 0.0), 1.0))
        least = np.interp(np.log2(len(text)), np.log2(_LENGTHS), self.reach[best])
        return self.languages[best], score, bool(score < least)


def _cluster(vectors: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means, started from vectors that lie far apart."""
    centres = vectors.mean(axis=0, keepdims=True)
    while len(centres) < min(count, len(vectors)):
        centres = np.vstack([centres, vectors[(vectors @ centres.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        centres = np.vstack([vectors[nearest == i].mean(axis=0) for i in range(len(centres))
                             if (nearest == i).any()])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    return centres


def _own_similarity(model: LanguageModel, starts: list[str], centres: np.ndarray) -> list[float]:
    """How similar a language's texts are to its centroids when cut to each length: what
    all but a twentieth reach, since some begin with a notice in another language."""
    found = [0.0]
    for length in _LENGTHS:
        counts = [ngram_counts(text[:length]) for text in starts if len(text) >= length]
        similar = [float((centres @ model.vector(x)).max()) for x in counts if x is not None]
        found.append(float(np.quantile(similar, 0.05)) if similar else found[-1])
    return found[1:]


def train_languages(docs: DataFrame, per_language: int = 500, centroids: int = 4,
                    tolerance: float = 0.6) -> LanguageModel:
    """Fit on at most ``per_language`` rows of each label in ``docs(doc_id, text, lang)``,
    those with the smallest hash of doc_id. Rows without text or label teach nothing. A
    language reaches down to ``tolerance`` times the similarity that its own training texts
    have at a text's length."""
    labelled = small_batches(docs).where("lang is not null and text is not null")
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (labelled.select("doc_id", "lang").withColumn("n", F.row_number().over(by_hash))
              .where(F.col("n") <= per_language).select("doc_id").distinct())

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = [(lang, counts.astype("<f4").tobytes(), text.as_py()[:_LENGTHS[-1]])
                     for lang, text in zip(batch.column(0).to_pylist(), batch.column(1))
                     if (counts := ngram_counts(text.as_py())) is not None]
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in found], pa.string()),
                                              pa.array([x[1] for x in found], pa.binary()),
                                              pa.array([x[2] for x in found], pa.string())], ["lang", "counts", "start"])

    # the sample's size is bounded by per_language, so it can be sent to every task
    sample = (labelled.join(F.broadcast(chosen), "doc_id", "left_semi").select("lang", "text")
              .mapInArrow(batches, "lang string, counts binary, start string").toPandas())
    sample = sample.sort_values(["lang", "counts", "start"], ignore_index=True)
    if sample.empty:
        return LanguageModel([], np.zeros((0, PLACES)), np.zeros((0, len(_LENGTHS))), np.ones(PLACES))
    counts = np.vstack([np.frombuffer(x, "<f4") for x in sample.pop("counts")])
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1
    model = LanguageModel([], np.zeros((0, PLACES)), np.zeros((0, len(_LENGTHS))), idf)
    vectors = counts  # the driver's memory holds one such table
    for i, own in enumerate(counts):
        vectors[i] = model.vector(own)
    languages, centres, reach = [], [], []
    for lang, rows in sample.groupby("lang").groups.items():
        found = _cluster(vectors[rows], centroids)
        least = tolerance * np.array(_own_similarity(model, sample["start"][rows].tolist(), found))
        languages += [lang] * len(found)
        centres.append(found)
        reach += [least] * len(found)
    return LanguageModel(languages, np.vstack(centres).astype(np.float32), np.array(reach), idf)


def language_of(model: LanguageModel):
    """A function of a text column: ``(lang_pred, score, rejected)`` of each whole text."""

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(text) for text in texts], columns=["lang_pred", "score", "rejected"])

    return predict


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score, rejected)`` per row of ``docs(doc_id, text)``, from
    the whole text alone. Texts that are null or hold no letter are ``und``, score 0 and
    rejected. Repeated rows are returned as often as they occur."""
    found = language_of(model)(F.col("text").cast("string"))
    return docs.select(F.col("doc_id").cast("long"), found.alias("found")).select("doc_id", "found.*")
