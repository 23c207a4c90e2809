"""Language identification by the nearest of several centroids.

A text becomes a vector of its character n-grams: counts, damped by a
logarithm, weighted by how rare the n-gram is, and scaled to length one.
Every language has several centroids, found by clustering its training texts, so
that prose, lists and short notes of one language need not share one mean.  The
nearest centroid by cosine names the language.  Texts far from all centroids,
compared with the training texts of the nearest, are flagged as rejected.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolake.llm.tables import map_texts, read_corpus

DIMENSIONS = 8192
GRAMS = (2, 3)
UNKNOWN = "und"
# Training texts for each language, and how many centroids they form.
TEXTS_PER_LANGUAGE = 400
CENTROIDS = 4
# Share of a centroid's own training texts that its limit would turn away.
REJECTED_SHARE = 0.005
CHUNK = 1 << 20
NOT_LETTERS = re.compile(r"[\W\d_]+")


@dataclass(frozen=True)
class LanguageModel:
    rarity: np.ndarray  # of each n-gram
    centroids: np.ndarray  # one row each, length one
    languages: tuple[str, ...]  # of each centroid
    limits: np.ndarray  # least cosine that each centroid accepts


def gram_counts(text: str) -> np.ndarray | None:
    """Damped counts of a text's hashed n-grams; None without a letter."""
    letters = " " + NOT_LETTERS.sub(" ", text.lower()).strip() + " "
    if not any(map(str.isalpha, letters)):
        return None  # signs like a half or a raised two count as word characters, too
    raw = np.frombuffer(letters.encode(), dtype=np.uint8)
    counts = np.zeros(DIMENSIONS)
    for start in range(0, len(raw), CHUNK):
        for n in GRAMS:
            # Each chunk ends with the start of the next, so no n-gram is lost.
            part = raw[start : start + CHUNK + n - 1].astype(np.uint32)
            if len(part) >= n:
                code = part[: len(part) - n + 1]
                for i in range(1, n):
                    code = code * 257 + part[i : len(part) - n + 1 + i]
                counts += np.bincount((code * np.uint32(2654435761)) >> 19, minlength=DIMENSIONS)
    return np.log1p(counts)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


def cluster(vectors: np.ndarray, count: int, passes: int = 20) -> np.ndarray:
    """Centroids of vectors of length one, by cosine.  Starts from vectors that
    are far apart, so the result depends on the data alone."""
    chosen = [int(np.argmax(vectors @ vectors.mean(axis=0)))]
    while len(chosen) < min(count, len(vectors)):
        chosen.append(int(np.argmin((vectors @ vectors[chosen].T).max(axis=1))))
    centroids = vectors[chosen]
    for _ in range(passes):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        centroids = unit(np.stack([vectors[nearest == i].mean(axis=0) if (nearest == i).any() else centroids[i] for i in range(len(centroids))]))
    return centroids


def training_sample(labelled: DataFrame, per_language: int) -> DataFrame:
    """Up to ``per_language`` texts of each ``lang``, those with the smallest
    hashes of their ids.  The ids are chosen first, from narrow columns."""
    order = F.xxhash64("doc_id")
    chosen = labelled.select("lang", "doc_id", order.alias("order")).groupBy("lang")
    # Only rows below the sample's share of the hash range compete for a place.
    sizes = chosen.agg(F.count("*").alias("n")).withColumn("below", 4.0 * per_language / F.col("n"))
    share = (order.cast("double") / 2.0**64) + 0.5
    few = labelled.join(F.broadcast(sizes), "lang").where(share <= F.col("below")).select("lang", "doc_id", "text", order.alias("order"))
    ranked = few.selectExpr("*", "row_number() over (partition by lang order by `order`, doc_id, text) as place")
    return ranked.where(F.col("place") <= per_language).select("lang", "text")


def fit_languages(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE, centroids: int = CENTROIDS) -> LanguageModel:
    """Learn from ``labelled`` (``doc_id``, ``text``, ``lang``; no nulls in the
    last two).  The sample is bounded by ``per_language``; texts without a letter
    teach nothing."""
    rows = training_sample(labelled, per_language).toLocalIterator()
    counted = sorted(((row.lang, row.text, v) for row in rows if (v := gram_counts(row.text)) is not None), key=lambda x: x[:2])
    if not counted:
        return LanguageModel(np.zeros(DIMENSIONS), np.zeros((0, DIMENSIONS)), (), np.zeros(0))
    counts = np.stack([v for _, _, v in counted])
    rarity = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 0.1
    vectors, labels = unit(counts * rarity), np.array([lang for lang, _, _ in counted])
    found, names, limits = [], [], []
    for lang in sorted(set(labels)):
        own = vectors[labels == lang]
        middle = cluster(own, centroids)
        cosines = own @ middle.T
        for i in range(len(middle)):
            near = cosines[cosines.argmax(axis=1) == i, i]
            limits.append(np.quantile(near, REJECTED_SHARE) if len(near) else 1.0)
            names.append(lang)
        found.append(middle)
    return LanguageModel(rarity, np.concatenate(found), tuple(names), np.array(limits))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``text`` replaced by ``lang_pred``, ``score`` and ``rejected``.

    ``score`` is the cosine to the nearest centroid (0 to 1); ties go to the
    language that sorts first.  Null texts and those without a letter are
    ``und`` with score 0, and so is everything if the model knows no language.
    ``rejected`` marks texts farther from the centroid than nearly all that it
    was made of, and those that are ``und``.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    def identify(text: str) -> tuple[str, float, bool]:
        model = known.value
        counts = gram_counts(text) if text and model.languages else None
        if counts is None:
            return UNKNOWN, 0.0, True
        cosines = model.centroids @ unit(counts * model.rarity)
        best = int(cosines.argmax())
        return model.languages[best], float(np.clip(cosines[best], 0, 1)), bool(cosines[best] < model.limits[best])

    added = {"lang_pred": "string", "score": "double", "rejected": "boolean"}
    return map_texts(docs, "text", added, lambda: lambda texts: list(map(identify, texts)))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document.  A fifth of the documents, chosen by a
    checksum of the id, never teaches the model and so measures it."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = fit_languages(docs.where(~held_out & F.col("doc_id").isNotNull() & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang"))
    return identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
