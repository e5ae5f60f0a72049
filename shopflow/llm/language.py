"""Language identification by rank-order profiles.

A language's profile lists its most frequent letter n-grams by rank.  A document
is given the language whose profile its own most frequent n-grams are least out
of place in.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.words import arrow_schema, slices

PROFILE_SIZE = 400
UNKNOWN = "und"


def letter_table() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def letter_ngrams(text: str, letters: np.ndarray) -> np.ndarray:
    """Every run of one to three letters in a text, words padded with a blank; 21 bits per letter."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32).astype(np.int64)
    points[~letters[points]] = 32
    points = points[np.r_[True, (points[1:] != 32) | (points[:-1] != 32)]]
    blank = points == 32
    two = points[:-1] << 21 | points[1:]
    return np.concatenate([points[~blank], two, (two[:-1] << 21 | points[2:])[~blank[1:-1]]])


def learn_profiles(labelled: DataFrame, size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """The `size` most frequent n-grams of each `lang` over all its texts, most frequent first."""
    columns = "lang string, ngram long, n long"
    schema = arrow_schema(columns)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_table()
        for part in slices(batches, 1024):
            found = defaultdict(list)
            for lang, text in zip(part["lang"].to_pylist(), part["text"].to_pylist(), strict=True):
                found[lang].append(letter_ngrams(text, letters))
            for lang, ngrams in found.items():
                ngram, n = np.unique(np.concatenate(ngrams), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(ngram), pa.string()), ngram, n], schema=schema)

    counts = (labelled.select(F.col("lang").cast("string"), F.col("text").cast("string"))
              .where("lang is not null and text is not null").mapInArrow(run, columns)
              .groupBy("lang", "ngram").agg(F.sum("n").alias("n")))
    best = Window.partitionBy("lang").orderBy(F.desc("n"), "ngram")
    profiles = defaultdict(list)
    for row in counts.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= size).orderBy(
            "lang", "rank").collect():
        profiles[row["lang"]].append(row["ngram"])
    return dict(profiles)


def identify_language(docs: DataFrame, profiles: dict[str, list[int]], size: int = PROFILE_SIZE) -> DataFrame:
    """The language of each text of `docs` (`doc_id`, `text`), as `lang_pred`, and a `score` from 0 to 1.

    The score is 1 if all of the document's most frequent n-grams stand at their
    rank in the profile, and 0 if it has none of them.  Of equally near
    languages the first by name is taken.

    A text that is null or has no letter is `und` with score 0, as is every text
    if there is no profile.  Rows that repeat are judged one by one, other
    columns are ignored, and an empty table gives an empty result.
    """
    columns = "doc_id long, lang_pred string, score double"
    schema = arrow_schema(columns)
    names = sorted(profiles)
    known = np.unique(np.array([g for p in profiles.values() for g in p], np.int64))
    # Rank of each known n-gram per language; those a profile lacks are out of place by its whole length.
    ranks = np.full((len(names), len(known) + 1), -1, np.int64)
    for i, name in enumerate(names):
        ranks[i, np.searchsorted(known, profiles[name])] = np.arange(len(profiles[name]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_table()
        for part in slices(batches):
            rows = []
            for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist(), strict=True):
                ngrams, n = np.unique(letter_ngrams(text or "", letters), return_counts=True)
                row = {"doc_id": doc_id, "lang_pred": UNKNOWN, "score": 0.0}
                if len(known) and (ngrams > 32).any():
                    top = ngrams[np.argsort(-n, kind="stable")[:size]]
                    at = np.searchsorted(known, top)
                    at[(at == len(known)) | (known[np.minimum(at, len(known) - 1)] != top)] = len(known)
                    own = ranks[:, at]
                    away = np.where(own < 0, size, np.abs(own - np.arange(len(top)))).sum(axis=1)
                    best = int(np.argmin(away))
                    row |= {"lang_pred": names[best], "score": float(1 - away[best] / (size * len(top)))}
                rows.append(row)
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, columns)
