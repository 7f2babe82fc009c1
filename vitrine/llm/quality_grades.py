"""Quality grades by ordinal regression on hashed text.

Labelled documents have graded ratings: 0 abusive, 1 poorly written, 2 good. A
cumulative-link model gives each text one score from weights shared by all
grades, and ordered thresholds on that score give the probability of reaching
each grade. Selection can so ask for an expected grade or for the chance of a
good text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.storage import documents
from vitrine.llm.words import Words, lists, map_texts, mix, range_hashes

FEATURES = 1 << 18
GRADES = 3
#: Labelled documents that the model learns from, about; they pass through the driver.
SAMPLE_ROWS = 10_000


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed features of each text, and their number before each
    text: words and their first four bytes with A-Z lower-cased, their last
    two bytes, and how many of the words are distinct, in tenths."""
    words = Words.of(column)
    data, text = words.texts.data, words.text_of
    lower = words.hashes(lower=True)
    head = range_hashes(data | (((data >= 65) & (data <= 90)) * np.uint8(32)), words.start, np.minimum(words.start + 4, words.end))
    tail = range_hashes(data, np.maximum(words.end - 2, words.start), words.end)
    rows, seen = text.astype(np.uint64) << np.uint64(32), []
    for kind, hashes in enumerate((lower, head, tail)):
        coded = mix(hashes + np.uint64(kind)) & np.uint64(0xFFFFFFFF)
        keys = np.sort(rows | coded)
        seen.append(keys[np.diff(keys, prepend=np.uint64(0)) > 0] if len(keys) else keys)
    distinct = np.bincount((seen[0] >> np.uint64(32)).astype(np.int64), minlength=len(column))
    tenths = 10 * distinct // np.maximum(words.counts, 1)
    share = np.arange(len(column), dtype=np.uint64) << np.uint64(32) | mix(tenths.astype(np.uint64)) & np.uint64(0xFFFFFFFF)
    keys = np.sort(np.concatenate([*seen, share]))
    first = np.searchsorted(keys, np.arange(len(column) + 1, dtype=np.uint64) << np.uint64(32))
    return (keys & np.uint64(FEATURES - 1)).astype(np.int32), first


@dataclass
class GradeModel:
    """Weights of the features and ordered thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, ids: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability of at least grade 1, 2, ... for each text."""
        score = np.add.reduceat(self.weights[ids], first[:-1]) if len(first) > 1 else np.zeros(0)
        return 1 / (1 + np.exp(np.clip(self.thresholds - score[:, None], -30, 30)))


def fit_grades(ids: np.ndarray, first: np.ndarray, grades: np.ndarray, epochs: int = 12, seed: int = 0) -> GradeModel:
    """Maximum likelihood with a small penalty, by adaptive gradient steps.
    Every text needs a feature; ``features`` gives each at least one."""
    model = GradeModel(np.zeros(FEATURES), np.linspace(-2, 0, GRADES - 1))
    squares, threshold_squares = np.full(FEATURES, 1e-2), np.full(GRADES - 1, 1e-2)
    rng, size = np.random.default_rng(seed), np.diff(first)
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(grades)), max(1, len(grades) // 64)):
            if not len(batch):
                continue
            at = np.append(0, np.cumsum(size[batch]))
            own = ids[np.repeat(first[batch] - at[:-1], size[batch]) + np.arange(at[-1])]
            tails = model.tails(own, at)
            padded = np.column_stack([np.ones(len(batch)), tails, np.zeros(len(batch))])
            row, grade = np.arange(len(batch)), grades[batch]
            likelihood = np.maximum(padded[row, grade] - padded[row, grade + 1], 1e-9)
            # Slope of each tail probability, and of the loss by it.
            slope = padded * (1 - padded)
            by_score = -(slope[row, grade] - slope[row, grade + 1]) / likelihood
            by_threshold = np.zeros((len(batch), GRADES + 1))
            by_threshold[row, grade] += slope[row, grade] / likelihood
            by_threshold[row, grade + 1] -= slope[row, grade + 1] / likelihood
            touched, place = np.unique(own, return_inverse=True)
            step = np.bincount(place, np.repeat(by_score, size[batch])) / len(batch) + 1e-5 * model.weights[touched]
            squares[touched] += step**2
            model.weights[touched] -= 0.05 * step / np.sqrt(squares[touched])
            step = by_threshold[:, 1:-1].mean(axis=0)
            threshold_squares += step**2
            model.thresholds = np.maximum.accumulate(model.thresholds - 0.05 * step / np.sqrt(threshold_squares))
            model.thresholds += np.arange(GRADES - 1) * 1e-6
    return model


def train_grades(docs: DataFrame, ratings: DataFrame, sample_rows: int = SAMPLE_ROWS) -> GradeModel:
    """Fit on documents (doc_id, text) with ``ratings`` (doc_id, grade).

    Of more than ``sample_rows`` ratings a share is taken by a hash of the
    ids, so that about as many remain. Ratings without a grade or a document
    teach nothing; without any, every text gets the same probabilities.
    """
    ratings = ratings.select(F.col("doc_id").cast("long"), F.col("grade").cast("int")).where("grade is not null")
    share = min(1.0, sample_rows / max(1, ratings.count()))
    chosen = ratings.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def extract(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, first = features(batch.column("text"))
        return pa.record_batch([batch.column("grade"), lists(ids, first)], ["grade", "features"])

    # The sample is bounded, and so is what is broadcast.
    rated = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id")
    table = map_texts(rated, extract, "grade int, features array<int>").toArrow().combine_chunks()
    held = table.column("features").combine_chunks()
    held = held.chunk(0) if isinstance(held, pa.ChunkedArray) else held
    grades = table.column("grade").to_numpy()
    return fit_grades(held.values.to_numpy(), held.offsets.to_numpy().astype(np.int64), grades)


def grade_documents(docs: DataFrame, model: GradeModel, least: float = 0.5) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``expected_grade``, the
    probabilities ``p_acceptable`` (grade 1 or 2) and ``p_good`` (grade 2),
    and ``kept``: whether the text is good with probability ``least``.

    Null and empty texts are graded by their lack of words. Rows with a null
    or repeated id are graded like any other; other columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def grade(batch: pa.RecordBatch) -> pa.RecordBatch:
        tails = sent.value.tails(*features(batch.column("text")))
        columns = [tails.sum(axis=1), tails[:, 0], tails[:, 1], tails[:, 1] >= least]
        names = ["doc_id", "expected_grade", "p_acceptable", "p_good", "kept"]
        return pa.record_batch([batch.column("doc_id"), *map(pa.array, columns)], names)

    schema = "doc_id long, expected_grade double, p_acceptable double, p_good double, kept boolean"
    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), grade, schema)


def ratings_of(labels: DataFrame) -> DataFrame:
    """Grades from ``labels`` (doc_id, quality, toxic): abusive texts are
    worst, then those of low quality; unlabelled ones have no grade."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.expr("quality = 1 and toxic = 0"), 2)
    return labels.select("doc_id", grade.alias("grade"))


def graded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Learn from the ``labels`` table and grade every document."""
    docs = documents(spark, source_dir)
    labels = spark.read.parquet(f"{source_dir.rstrip('/')}/labels.parquet")
    return grade_documents(docs, train_grades(docs, ratings_of(labels)))
