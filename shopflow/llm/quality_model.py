"""A quality classifier learnt without hand-made labels.

Simple rules each vote on a document or abstain.  Expectation-maximisation
estimates how accurate each rule is from how the votes agree, over all
documents, and so gives every pattern of votes a probability of being good.
These probabilities are the labels that a linear model on hashed word shapes is
trained with.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from operator import eq

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.words import WordCodes, arrow_schema, slices
from shopflow.session import job_folder
from shopflow.sources.sinks import save_table

GOOD, BAD, ABSTAIN = 1, 0, -1
# About this many documents train the linear model; all documents train the rules' accuracies.
TRAINING_ROWS = 20_000
# Word shapes are hashed into this many features; the rules' measures follow them.
SHAPE_FEATURES = 256

# Per measure, a rule votes bad on the far side of the first value and good on that of the second.
# Rules that only recognise a fault have no second value.
RULES = {
    "symbols": (0.05, None),    # words with characters that prose hardly uses
    "capitals": (0.3, None),    # words in capitals only
    "repeats": (0.2, None),     # words equal to the word before them
    "alike": (0.7, None),       # words that occurred before in the same stretch of 200
    "plain": (0.7, 0.9),        # words of letters, with a sentence mark at most
    "marked": (0.01, 0.03),     # words that end in a single full stop or comma
}
SYMBOL = re.compile(r"[#*$%&|<>{}\\^~=]|!!")
PLAIN = re.compile(r"[^\W\d_]+[.,;:!?]?")
STRETCH_WORDS = 200
_RUNS = ((re.compile(r"[^\W\d_A-Z]+"), "a"), (re.compile(r"[A-Z]+"), "A"), (re.compile(r"\d+"), "9"))


def word_code(word: str) -> bytes:
    """One number per word: its hashed shape, then four bits for what the rules look at."""
    shape = word
    for run, sign in _RUNS:
        shape = run.sub(sign, shape)
    seen = (bool(SYMBOL.search(word)), len(word) > 1 and word.isupper(), bool(PLAIN.fullmatch(word)),
            word[-1] in ".," and word[-2:-1].isalnum())
    code = xxhash.xxh3_64_intdigest(shape.encode()) % SHAPE_FEATURES
    return np.uint16(code | sum(flag << 12 + i for i, flag in enumerate(seen))).tobytes()


def features_of(words: list[str], codes: np.ndarray) -> np.ndarray:
    """Share of each word shape in a text, then the measures in the order of RULES."""
    n = max(len(words), 1)
    # Longer texts repeat more words, so each stretch of a text is counted by itself.
    different = sum(len(set(words[i:i + STRETCH_WORDS])) for i in range(0, len(words), STRETCH_WORDS))
    symbols, capitals, plain, marked = ((codes >> 12 + i & 1).sum() / n for i in range(4))
    measures = [symbols, capitals, sum(map(eq, words, words[1:])) / n, (len(words) - different) / n, plain, marked]
    return np.r_[np.bincount(codes & 0xFFF, minlength=SHAPE_FEATURES) / n, measures].astype(np.float32)


def votes_of(measures: np.ndarray) -> list[int]:
    """The vote of every rule."""
    votes = []
    for value, (bad, good) in zip(measures.tolist(), RULES.values(), strict=True):
        rising = good is None or bad > good
        votes.append(BAD if (value >= bad if rising else value <= bad) else
                     GOOD if good is not None and (value <= good if rising else value >= good) else ABSTAIN)
    return votes


def measured(docs: DataFrame) -> DataFrame:
    """Votes and features of each document."""
    columns = "doc_id long, votes array<int>, features binary"
    schema = arrow_schema(columns)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes(lambda words: list(map(word_code, words)))
        for part in slices(batches):
            split = [(t or "").split() for t in part["text"].to_pylist()]
            rows = []
            for doc_id, words, packed in zip(part["doc_id"].to_pylist(), split, codes.join(split), strict=True):
                features = features_of(words, np.frombuffer(packed, np.uint16).astype(np.int64))
                rows.append({"doc_id": doc_id, "votes": votes_of(features[SHAPE_FEATURES:]), "features": features.tobytes()})
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, columns)


def pattern_quality(patterns: np.ndarray, counts: np.ndarray, steps: int = 200) -> np.ndarray:
    """The probability that documents with each pattern of votes are good, by expectation-maximisation.

    `patterns` has a row per pattern and a column per rule, `counts` the number
    of documents with it.  An abstention counts as a third answer, since a rule
    that recognises a fault tells something by its silence too.  Rules count as
    independent given the true class.  It starts from the votes: good without
    any bad one.
    """
    good = np.where((patterns == BAD).any(axis=1), 0.1, 0.9)
    for _ in range(steps):
        logs = []
        for share in (good, 1 - good):
            weight = share * counts
            log = np.full(len(patterns), np.log((weight.sum() + 1) / (counts.sum() + 2)))
            for answer in (GOOD, BAD, ABSTAIN):
                rate = ((weight[:, None] * (patterns == answer)).sum(axis=0) + 1) / (weight.sum() + 3)
                log += ((patterns == answer) * np.log(rate)).sum(axis=1)
            logs.append(log)
        before, good = good, 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
        if np.abs(good - before).max() < 1e-6:
            break
    return good


def fit_linear(features: np.ndarray, good: np.ndarray, steps: int = 600, decay: float = 1e-5) -> np.ndarray:
    """Weights of a logistic model (the last one is its constant) for probabilities as labels."""
    scale, good = features.std(axis=0) + np.float32(1e-3), good.astype(np.float32)
    x = np.c_[features / scale, np.ones(len(features), np.float32)].astype(np.float32)
    weights, speed = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32)
    rate = 4 / float(np.square(x).sum(axis=1).mean())
    for _ in range(steps):
        wrong = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) - good
        speed = 0.9 * speed - rate * (x.T @ wrong / len(x) + decay * weights)
        weights = weights + speed
    return np.r_[weights[:-1] / scale, weights[-1]]


def quality_scores(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Learn what good documents look like from `docs` (`doc_id`, `text`) and score each of its rows.

    Returns `doc_id`, `quality` from 0 to 1, and `kept`, which is true from
    `least` on.  A null text counts as empty; it has no fault that a rule could
    see.  Rows that repeat are scored one by one, other columns are ignored, and
    an empty table gives an empty result.
    """
    folder = job_folder(docs.sparkSession, "quality-model")
    table = save_table(measured(docs), f"{folder}/features")
    patterns = table.groupBy("votes").count().collect()  # at most 3 ** rules
    columns = "doc_id long, quality double, kept boolean"
    schema = arrow_schema(columns)
    if not patterns:
        return table.select("doc_id", F.lit(0.5).alias("quality"), F.lit(True).alias("kept"))
    counts = np.array([r["count"] for r in patterns], float)
    good = dict(zip((tuple(r["votes"]) for r in patterns),
                    pattern_quality(np.array([r["votes"] for r in patterns]), counts), strict=True))
    share = min(1.0, TRAINING_ROWS / counts.sum())
    sample = table.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) <= int(share * 1_000_000)).select(
        "votes", "features").limit(2 * TRAINING_ROWS).toArrow()
    x = np.frombuffer(b"".join(sample["features"].to_pylist()), np.float32).reshape(-1, SHAPE_FEATURES + len(RULES))
    if not len(x):
        return table.select("doc_id", F.lit(0.5).alias("quality"), F.lit(True).alias("kept"))
    weights = fit_linear(x, np.array([good[tuple(v)] for v in sample["votes"].to_pylist()]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 4096):
            x = np.frombuffer(b"".join(part["features"].to_pylist()), np.float32).reshape(-1, len(weights) - 1)
            quality = 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -50, 50)))
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(quality, pa.float64()), pa.array(quality >= least)],
                                             schema=schema)

    return table.select("doc_id", "features").mapInArrow(run, columns)
