"""Quality rules from tokeniser fertility.

Public vocabularies were built from ordinary prose, so text they split in an
unusual way is rarely prose.  For each document this measures characters per
token under two vocabularies, the share of tokens that fall back to single
bytes, and the entropy of its tokens.  Each measure has a rejection band per
language (per script where the language is unknown) and length class, learnt
from the whole corpus.  A few counts that need no vocabulary come first.
"""

from __future__ import annotations

import os
import unicodedata
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.token_counts import WORD, byte_letters
from shopflow.llm.words import WordCodes, arrow_schema, slices, window_hashes, word_hashes
from shopflow.session import job_folder
from shopflow.sources.sinks import save_table

# Stands for one token; larger than any id of the first vocabulary.
TOKEN_MARK = b"\xff\xff"
BLANKS = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

COUNTS = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
FERTILITY = "chars_per_piece double, chars_per_token double, fallback_share double, token_entropy double"
MEASURES = f"{COUNTS}, band string, size_class int, {FERTILITY}"

# The least spread of each measure's band, as a share of its median and as such.  It keeps a band
# open when near copies of one text make up most of its documents.
FLOORS = {"chars_per_piece": (0.02, 0.0), "chars_per_token": (0.02, 0.0), "fallback_share": (0.5, 0.01),
          "token_entropy": (0.02, 0.0)}
MAX_DEVIATION = 4.0
MAX_MEAN_DEVIATION = 2.75
# Documents that a band is learnt from at least.
MIN_BAND = 30


def repeated_words(hashes: np.ndarray, width: int = 3) -> int:
    """Number of words that lie in a window of `width` words found twice or more."""
    windows = window_hashes(hashes, width)
    if not len(windows):
        return 0
    _, place, count = np.unique(windows, return_inverse=True, return_counts=True)
    repeated = count[place] > 1
    covered = np.zeros(len(hashes), bool)
    for i in range(width):
        covered[i:i + len(windows)] |= repeated
    return int(covered.sum())


def script_of(text: str) -> str:
    """The script most letters of a text belong to, as the first word of their Unicode names."""
    found: Counter = Counter()
    for char, n in Counter(text).items():
        if char.isalpha():
            found[unicodedata.name(char, "OTHER").split(" ")[0]] += n
    return min(found, key=lambda s: (-found[s], s)) if found else "NONE"


def _entropy(ids: np.ndarray) -> float:
    counts = np.bincount(ids)
    share = counts[counts > 0] / len(ids)
    return float(-(share * np.log2(share)).sum())


def measure_documents(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Counts and fertility measures of each document; the measures are null where it has no words."""
    schema = arrow_schema(MEASURES)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece
        from tokenizers import Tokenizer
        pieces = sentencepiece.SentencePieceProcessor(
            model_file=os.path.join(tokenizer_dir, "piece_bpe_32k.model"))
        tokens = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
        merge = tokens.model.tokenize
        is_byte = np.array([pieces.is_byte(i) for i in range(pieces.get_piece_size())])

        # A word's code: its ids under the first vocabulary, then a mark for each token under the second.
        def encode(words: list[bytes]) -> list[bytes]:
            texts = [w.decode() for w in words]
            return [array("H", ids).tobytes() + TOKEN_MARK * sum(len(merge(byte_letters(part))) for part in WORD.findall(" " + t))
                    for ids, t in zip(pieces.encode(texts, num_threads=1), texts, strict=True)]

        codes = WordCodes(encode)
        for part in slices(batches):
            texts = [t or "" for t in part["text"].to_pylist()]
            split = [t.encode().split() for t in texts]
            rows = []
            for doc_id, lang, text, found, packed in zip(
                    part["doc_id"].to_pylist(), part["lang"].to_pylist(), texts, split, codes.join(split), strict=True):
                lines = [x for x in text.split("\n") if x.strip(BLANKS)]
                chars = len(text) - sum(map(text.count, BLANKS))
                row = {"doc_id": doc_id, "n_words": len(found), "word_chars": chars,
                       "n_symbols": sum(map(text.count, SYMBOLS)), "n_dup_lines": len(lines) - len(set(lines)),
                       "n_repeat_words": repeated_words(word_hashes(found))}
                both = np.frombuffer(packed, np.uint16)
                own = both[both < len(is_byte)]
                if 0 < len(own) < len(both):
                    row |= {"band": lang if lang is not None else script_of(text),
                            "size_class": len(own).bit_length(), "chars_per_piece": chars / len(own),
                            "chars_per_token": chars / (len(both) - len(own)), "fallback_share": float(is_byte[own].mean()),
                            "token_entropy": _entropy(own)}
                rows.append(row)
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                       F.col("lang").cast("string")).mapInArrow(run, MEASURES)


def fertility_bands(measured: DataFrame) -> DataFrame:
    """Median and spread of each measure for every band and size class, from the documents long enough to judge.

    A size class with fewer than MIN_BAND of them takes in the nearest classes
    of its band until there are enough.  Where the whole band has too few, its
    documents are held against the range that the other bands span together, or
    against their own if no band has enough.  Documents with equal measures
    (copies of one text) count once.
    """
    known = measured.where(F.col("band").isNotNull())
    judged = known.where(F.col("n_words") >= MIN_WORDS).select("band", "size_class", *FLOORS).distinct()
    sizes = judged.groupBy("band", "size_class").agg(F.count(F.lit(1)).alias("n_size"))
    nearer = Window.partitionBy("band", "target").orderBy("distance").rangeBetween(Window.unboundedPreceding, -1)
    sources = (known.select("band", F.col("size_class").alias("target")).distinct().join(sizes, "band")
               .withColumn("distance", F.abs(F.col("target") - F.col("size_class")))
               .withColumn("n_nearer", F.coalesce(F.sum("n_size").over(nearer), F.lit(0)))
               .where(F.col("n_nearer") < MIN_BAND).select("band", "size_class", "target"))
    own = judged.join(sources, ["band", "size_class"]).groupBy("band", F.col("target").alias("size_class")).agg(
        (F.count(F.lit(1)) >= MIN_BAND).alias("enough"),
        *(F.percentile_approx(m, [0.25, 0.5, 0.75], 1000).alias(f"q_{m}") for m in FLOORS))
    span = own.groupBy("enough").agg(*(
        F.array(F.min(F.col(f"q_{m}")[0]), F.avg(F.col(f"q_{m}")[1]), F.max(F.col(f"q_{m}")[2])).alias(f"all_{m}")
        for m in FLOORS)).orderBy(F.desc("enough")).limit(1).drop("enough")
    out = known.select("band", "size_class").distinct().join(own, ["band", "size_class"], "left").crossJoin(F.broadcast(span))
    for m, (share, least) in FLOORS.items():
        q = F.when(F.col("enough"), F.col(f"q_{m}")).otherwise(F.col(f"all_{m}"))
        out = out.withColumn(f"mid_{m}", q[1]).withColumn(
            f"spread_{m}", F.greatest((q[2] - q[0]) / 1.349, q[1] * share, F.lit(least))).drop(f"q_{m}", f"all_{m}")
    return out


def quality_rules(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Counts, measures and the verdict for each row of `docs` (`doc_id`, `text`, `lang`).

    `base_failed` marks texts that are short or mostly repeat themselves.  Other
    documents are kept unless a measure leaves its band by more than
    MAX_DEVIATION spreads, or the three that fall together in damaged text lie
    MAX_MEAN_DEVIATION spreads low on average.  Rare languages and sizes are
    judged by what is nearest to them, see `fertility_bands`.

    A null text counts as empty, and an empty one fails.  Rows that repeat are
    judged one by one.  Other columns are ignored, and an empty table gives an
    empty result.
    """
    folder = job_folder(docs.sparkSession, "quality-rules")
    measured = save_table(measure_documents(docs, tokenizer_dir), f"{folder}/measures")
    bands = fertility_bands(measured)

    def deviation(m: str) -> Column:
        return (F.col(m) - F.col(f"mid_{m}")) / F.col(f"spread_{m}")

    low = [deviation(m) for m in ("chars_per_piece", "chars_per_token", "token_entropy")]
    outside = (F.greatest(*(F.abs(deviation(m)) for m in ("chars_per_piece", "chars_per_token")),
                          deviation("fallback_share"), -deviation("token_entropy")) > MAX_DEVIATION)
    unusual = outside | (sum(low) / len(low) < -MAX_MEAN_DEVIATION)
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    return (measured.join(bands, ["band", "size_class"], "left")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & ~F.coalesce(unusual, F.lit(False)))
            .select(*(c.split(" ")[0] for c in COUNTS.split(", ")), "base_failed", "kept", "band",
                    *(c.split(" ")[0] for c in FERTILITY.split(", "))))
