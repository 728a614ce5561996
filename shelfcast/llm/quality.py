"""Text quality grading with an ordinal (cumulative-link) regression.

Graded ratings are ordered: 0 toxic, 1 junk, 2 good. One weight vector over
hashed text features is shared by all grades and two ordered thresholds cut its
score into the three grades::

    P(grade > k) = sigmoid(score - threshold_k)

so every document gets an expected grade and a tail probability
``P(grade = good)``, by which documents are selected.

The model is fitted in NumPy on a bounded sample of rated documents (about
``SAMPLE_ROWS`` of each grade at most, picked by a hash of the id, so the same
rows give the same model); scoring runs over every whole text in Arrow batches.

Null and empty texts have no words, hence no faults, and are kept. Ratings with
a null id or without any grade are not used. Repeated rows are scored alike.
"""

from __future__ import annotations

import math
import operator
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.sources.tables import read_table

#: Most rated documents of one grade that a fit uses.
SAMPLE_ROWS = 3_000
#: Hashed feature slots (weights of the model).
SLOTS = 1 << 18
#: Documents are selected when P(grade = good) is at least this.
KEEP_PROBABILITY = 0.5
GRADES = 3
LETTERS = re.compile(r"[^\W\d_]+")
#: Words longer than this are read as text without spaces: by the words between punctuation and by character runs.
LONG_WORD = 64
BETWEEN_PUNCTUATION = re.compile(r"[^\W_]+")
#: Letters of scripts that put no spaces between words: Thai to Burmese, Khmer, kana and ideographs.
UNSPACED = re.compile("[\u0e00-\u109f\u1780-\u17ff\u2e80-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
#: Scores of words kept by a scoring task; the table starts anew when full.
CACHED_WORDS = 400_000


def character_runs(word: str) -> set[str]:
    """A short run from each character on, marked by a space: two characters from ideographs and kana, four from other letters."""
    return {" " + word[i:i + (2 if word[i] >= "\u2e80" else 4)] for i in range(len(word))}


def word_features(word: str) -> list[int]:
    """Slots of one lower-case word: itself, its first four letters, its last three characters and its shape.

    A character run is one feature. Words in a script without spaces also have those of their runs.
    """
    if word[0] == " ":
        parts = [f"r{word}"]
    else:
        shape = LETTERS.sub("a", word)
        parts = [f"w {word}", f"p {word[:4]}", f"e {word[-3:]}", f"s {shape[:8]}"]
        if UNSPACED.search(word):
            parts += [f"r{run}" for run in character_runs(word)]
    return [zlib.crc32(part.encode("utf-8", "surrogatepass")) % SLOTS for part in parts]


def text_words(text: str | None) -> set[str]:
    """Distinct lower-case words of a text, and marks for shouting and for words said again and again.

    Words longer than ``LONG_WORD`` are given by their parts.
    """
    said = (text or "").split()
    distinct = set(said)
    words = {w.lower() for w in distinct}
    for long in [w for w in words if len(w) > LONG_WORD]:
        words.remove(long)
        words |= character_runs(long)
        words.update(w for w in BETWEEN_PUNCTUATION.findall(long) if len(w) <= LONG_WORD)
    if any(len(w) > 3 and w.isupper() for w in distinct):
        words.add("^shouts")
    repeats = sum(map(operator.eq, said, said[1:]))
    if 10 * repeats >= len(said) > 0:
        words.add(f"^repeats {min(4, 5 * repeats // len(said))}")
        words.add("^repeats")
    return words


@dataclass
class OrdinalModel:
    """Shared weights of the feature slots that have one, and ordered thresholds."""

    weights: dict[int, float]
    thresholds: tuple[float, ...]

    def tail_probabilities(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > k) for each score (rows) and threshold (columns)."""
        return _sigmoid(scores[:, None] - np.array(self.thresholds)[None, :])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40, 40)))


def fit_ordinal(slot: np.ndarray, lengths: np.ndarray, grades: np.ndarray, steps: int = 400, rate: float = 0.3,
                least_evidence: float = 3.0) -> OrdinalModel:
    """Fit to the slots of all texts in a row, ``lengths[i]`` of them for text ``i``, by proximal gradient steps on the mean negative log-likelihood.

    Weights are never positive: a feature can only lower the grade, so a short
    text isn't marked down for what it lacks. The penalty on their sum keeps at
    zero every weight that doesn't tell grades apart, so the many neutral words
    of a long text don't drown a few telling ones; it amounts to the evidence of
    ``least_evidence`` texts, so a feature of one or two texts counts for nothing. Features whose weight would
    not leave zero in the first step are left out. Without rated texts the
    weights stay zero.
    """
    shares = [(np.count_nonzero(grades > k) + 1) / (len(grades) + 2) for k in range(GRADES - 1)]
    cuts = np.array([math.log((1 - share) / share) for share in shares])
    if not len(slot):
        return OrdinalModel({}, tuple(map(float, cuts)))
    penalty = least_evidence / len(grades)
    doc = np.repeat(np.arange(len(grades), dtype=np.int32), lengths)
    by_score, _ = _slopes(np.zeros(len(grades)), cuts, grades)
    telling = np.flatnonzero(np.bincount(slot, by_score[doc], minlength=SLOTS) > penalty)
    used = np.isin(slot, telling)
    feature, doc = np.searchsorted(telling, slot[used]), doc[used]

    weights, steepness = np.zeros(len(telling)), np.full(len(telling), 1e-12)
    for _ in range(steps):
        by_score, by_cut = _slopes(np.bincount(doc, weights[feature], minlength=len(grades)), cuts, grades)
        gradient = np.bincount(feature, by_score[doc], minlength=len(telling))
        steepness += gradient**2
        weights = np.minimum(weights - rate / np.sqrt(steepness) * (gradient - penalty), 0)
        cuts = np.maximum.accumulate(cuts - 2.0 * by_cut)
    return OrdinalModel({int(telling[k]): float(weights[k]) for k in np.flatnonzero(weights)}, tuple(map(float, cuts)))


def _slopes(score: np.ndarray, cuts: np.ndarray, grades: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient of the mean negative log-likelihood by each text's score and by each cut."""
    # Grade g lies between cut g-1 and cut g: P = above[g] - above[g+1], padded with 1 and 0 at the ends.
    above = np.column_stack([np.ones(len(score)), _sigmoid(score[:, None] - cuts), np.zeros(len(score))])
    rows = np.arange(len(score))
    high, low = above[rows, grades], above[rows, grades + 1]
    chance = np.maximum(high - low, 1e-9) * len(score)
    by_high, by_low = high * (1 - high) / chance, low * (1 - low) / chance
    by_cut = [by_high[grades == k + 1].sum() - by_low[grades == k].sum() for k in range(len(cuts))]
    return by_low - by_high, np.array(by_cut)


class WordSlots(dict):
    """The slots of each word, looked up when first asked for; with ``weights``, only those that have one."""

    def __init__(self, weights: dict[int, float] | None = None):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= CACHED_WORDS:
            self.clear()
        slots = self[word] = tuple(s for s in word_features(word) if self.weights is None or s in self.weights)
        return slots

    def of_text(self, text: str | None) -> set[int]:
        """Slots of all features that a text has, however many of its words show them."""
        return set(chain.from_iterable(map(self.__getitem__, text_words(text))))

    def score(self, text: str | None) -> float:
        return math.fsum(map(self.weights.__getitem__, self.of_text(text)))


def text_slots(text: Column) -> Column:
    """Slots of all features of a text column."""

    @F.pandas_udf("array<int>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        slots = WordSlots()
        for texts in batches:
            yield texts.map(lambda t: np.array(sorted(slots.of_text(t)), dtype=np.int32))

    return found(text)


def rating(model: OrdinalModel, text: Column) -> Column:
    """``struct(expected_grade, tail_probability)`` of a text column."""
    weights = model.weights

    @F.pandas_udf("expected_grade double, tail_probability double")
    def rate(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        slots = WordSlots(weights)
        for texts in batches:
            tails = model.tail_probabilities(np.array([slots.score(t) for t in texts], dtype=float))
            yield pd.DataFrame({"expected_grade": tails.sum(axis=1), "tail_probability": tails[:, -1]})

    return rate(text)


def graded_labels(labels: DataFrame) -> DataFrame:
    """Ordered grade of each rated document: toxic 0, junk 1, good 2."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", grade.alias("grade")).dropna()


def train(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> OrdinalModel:
    """Fit on about ``sample_rows`` rated documents of each grade at most."""
    graded = graded_labels(labels)
    counts = {r["grade"]: r["count"] for r in graded.groupBy("grade").count().collect()}
    draw = F.pmod(F.xxhash64(F.lit("quality sample"), "doc_id"), F.lit(1_000_000)) / 1_000_000
    share = F.lit(0.0)
    for grade, count in counts.items():
        share = F.when(F.col("grade") == grade, min(1.0, sample_rows / count)).otherwise(share)
    # The sample is bounded by sample_rows for each of three grades, so it can be sent to every task.
    rated = documents.join(F.broadcast(graded.filter(draw < share)), "doc_id")
    sample = rated.select("doc_id", "grade", text_slots(F.col("text")).alias("slots")).toArrow().sort_by(
        [("doc_id", "ascending"), ("grade", "ascending")])
    slots = sample.column("slots").combine_chunks()
    return fit_ordinal(slots.flatten().to_numpy(), slots.value_lengths().to_numpy(),
                       sample.column("grade").to_numpy().astype(np.int64))


def grade_documents(documents: DataFrame, model: OrdinalModel) -> DataFrame:
    """``doc_id, expected_grade, tail_probability, kept`` of every document."""
    rated = documents.select("doc_id", rating(model, F.col("text")).alias("rating")).select("doc_id", "rating.*")
    return rated.withColumn("kept", F.col("tail_probability") >= KEEP_PROBABILITY)


def keep_good(documents: DataFrame, model: OrdinalModel) -> DataFrame:
    """The documents whose probability of being good reaches ``KEEP_PROBABILITY``, all columns as they were."""
    return documents.filter(rating(model, F.col("text"))["tail_probability"] >= KEEP_PROBABILITY)


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the rated documents of ``data_dir`` and grade all of its documents."""
    documents = read_table(spark, data_dir, "documents")
    return grade_documents(documents, train(documents, read_table(spark, data_dir, "labels")))
