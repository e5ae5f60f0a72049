"""Byte-level BPE encoding with a compiled lexicon of frequent words, and decoding.

The most frequent words of the corpus are compiled, with their token ids, into a
minimal acyclic transducer: words share the states of their beginnings and of
their endings, and each step adds the number of words it passes over, so that a
complete walk ends on the word's own number, which leads to its ids.  The
transducer is a flat file that tasks map into memory.  Words that it lacks are
merged exactly.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shopflow.llm.token_counts import BYTE_LETTERS, WORD, byte_letters
from shopflow.llm.words import WordCodes, arrow_schema, slices
from shopflow.session import job_folder
from shopflow.sources.sinks import save_table, write_file

LEXICON_WORDS = 200_000
MAX_WORD_CHARS = 40


def word_frequencies(docs: DataFrame) -> DataFrame:
    """How often each word of the tokeniser's splitting occurs in `docs`, over all texts."""
    schema = arrow_schema("word string, n long")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(list(count), pa.string()), pa.array(list(count.values()), pa.int64())], schema=schema)

        count: Counter = Counter()
        for part in slices(batches):
            for text in part["text"].to_pylist():
                count.update(WORD.findall(text or ""))
            if len(count) > 500_000:
                yield counted()
                count = Counter()
        yield counted()

    return docs.select(F.col("text").cast("string")).mapInArrow(run, "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n"))


def frequent_words(docs: DataFrame, limit: int) -> list[str]:
    """At most `limit` of the most frequent words, counted over all texts.

    Words of more than MAX_WORD_CHARS characters are left out, so what reaches the driver is bounded.
    """
    counts = save_table(word_frequencies(docs).where(F.length("word") <= MAX_WORD_CHARS),
                        f"{job_folder(docs.sparkSession, 'word-frequencies')}/words")
    chosen, least = 0, None
    for n, words in counts.groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        if chosen + words > limit:
            break
        chosen, least = chosen + words, n
    return [] if least is None else [r["word"] for r in counts.where(F.col("n") >= least).select("word").collect()]


def compile_transducer(words: list[bytes], ids: list[list[int]]) -> dict[str, np.ndarray]:
    """The minimal acyclic transducer of distinct words with their token ids, as flat arrays.

    `step` holds each transition as state * 256 + byte, sorted, `to` its target
    and `skip` the number of words it passes over; `final` marks states where a
    word ends.  The ids of word number i lie between offset[i] and offset[i + 1].
    """
    order = sorted(range(len(words)), key=words.__getitem__)
    states: dict[tuple, int] = {}
    reach: list[int] = []

    def close(final: bool, steps: list[tuple[int, int]]) -> int:
        """The number of the state with these transitions, shared with an equal one if there is any."""
        key = (final, *steps)
        if key not in states:
            states[key] = len(states)
            reach.append(final + sum(reach[to] for _, to in steps))
        return states[key]

    # The open path holds the states of the word before; those past the shared beginning are complete.
    path: list[list] = [[False, []]]
    before = b""
    for word in [*(words[i] for i in order), None]:
        shared = len(os.path.commonprefix((before, word))) if word is not None else 0
        while len(path) > shared + 1:
            last = close(*path.pop())
            path[-1][1].append((before[len(path) - 1], last))
        if word is not None:
            path += [[False, []] for _ in word[shared:]]
            path[-1][0] = True
            before = word
    root = close(*path[0])
    step, to, skip = [], [], []
    for (final, *steps), state in states.items():
        passed = int(final)
        for byte, target in steps:
            step.append(state * 256 + byte)
            to.append(target)
            skip.append(passed)
            passed += reach[target]
    sort = np.argsort(np.array(step, np.int64))
    final = np.zeros(len(states), np.int64)
    final[[number for key, number in states.items() if key[0]]] = 1
    ordered = [ids[i] for i in order]
    return {"root": np.array([root]), "final": final, "step": np.array(step, np.int64)[sort],
            "to": np.array(to, np.int64)[sort], "skip": np.array(skip, np.int64)[sort],
            "offset": np.cumsum([0, *map(len, ordered)]),
            "ids": np.array([x for one in ordered for x in one], np.int64)}


def find_words(lexicon: dict[str, np.ndarray], words: list[bytes]) -> np.ndarray:
    """The number of each word in the transducer, or -1; all words are walked together, byte by byte."""
    if not len(lexicon["step"]) or not words:
        return np.full(len(words), -1)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    letters, start = np.frombuffer(b"".join(words), np.uint8), np.cumsum(lengths) - lengths
    state = np.full(len(words), lexicon["root"][0])
    number = np.zeros(len(words), np.int64)
    active, depth = np.flatnonzero(lengths > 0), 0
    while len(active):
        wanted = state[active] * 256 + letters[start[active] + depth]
        at = np.minimum(np.searchsorted(lexicon["step"], wanted), len(lexicon["step"]) - 1)
        known = lexicon["step"][at] == wanted
        state[active[~known]] = -1
        active, at = active[known], at[known]
        state[active], depth = lexicon["to"][at], depth + 1
        number[active] += lexicon["skip"][at]
        active = active[lengths[active] > depth]
    return np.where((state >= 0) & (lexicon["final"][state] == 1), number, -1)


def _share(docs: DataFrame, lexicon: dict[str, np.ndarray]) -> Callable[[], dict[str, np.ndarray]]:
    """Write the transducer to shared storage, hand it to all executors, and return how a task maps it."""
    spark = docs.sparkSession
    folder = job_folder(spark, "bpe-lexicon")
    name = folder.rsplit("/", 1)[-1] + ".bin"
    write_file(spark, f"{folder}/{name}", b"".join(a.astype(np.int64).tobytes() for a in lexicon.values()))
    spark.sparkContext.addFile(f"{folder}/{name}")
    sizes = {k: len(v) for k, v in lexicon.items()}

    def load() -> dict[str, np.ndarray]:
        flat = np.memmap(SparkFiles.get(name), np.int64, "r")
        return dict(zip(sizes, np.split(flat, np.cumsum(list(sizes.values()))[:-1]), strict=True))

    return load


def encode_documents(docs: DataFrame, vocabulary: str, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """Token ids of each text of `docs` (`doc_id`, `text`), as `doc_id` and `ids`.

    `vocabulary` is the path of a byte-level BPE file of the tokenizers library,
    readable on every machine.  The `lexicon_words` most frequent words of
    all texts are looked up and all others merged; which words those are changes no result.

    A null text counts as empty and has no ids.  Special strings inside a text
    become their special token.  Rows that repeat are encoded one by one, other
    columns are ignored, and an empty table gives an empty result.
    """
    from tokenizers import Tokenizer
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    frequent = frequent_words(docs, lexicon_words)
    tokenizer = _plain(Tokenizer.from_file(vocabulary))
    lexicon = compile_transducer([w.encode() for w in frequent],
                                 [e.ids for e in tokenizer.encode_batch(frequent, add_special_tokens=False)])
    load = _share(docs, lexicon)
    schema = arrow_schema("doc_id long, ids array<int>")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, lexicon = _plain(Tokenizer.from_file(vocabulary)), load()
        special = re.compile("|".join(re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values())
                             or r"(?!)")
        offset, stored, merge = lexicon["offset"].tolist(), np.asarray(lexicon["ids"], np.int32), tokenizer.model.tokenize

        def encode(words: list[str]) -> list[bytes]:
            number = find_words(lexicon, [w.encode() for w in words]).tolist()
            return [stored[offset[n]:offset[n + 1]].tobytes() if n >= 0
                    else array("i", [t.id for t in merge(byte_letters(w))]).tobytes()
                    for w, n in zip(words, number, strict=True)]

        codes = WordCodes(encode)
        for part in slices(batches):
            texts = [t or "" for t in part["text"].to_pylist()]
            packed = codes.join([[] if special.search(t) else WORD.findall(t) for t in texts])
            ids = [np.frombuffer(p, np.int32) if p or not t
                   else np.array(tokenizer.encode(t, add_special_tokens=False).ids, np.int32)
                   for t, p in zip(texts, packed, strict=True)]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.ListArray.from_arrays(ends, np.concatenate(ids))], schema=schema)

    return docs.mapInArrow(run, "doc_id long, ids array<int>")


def _plain(tokenizer):
    """The tokenizer without truncation and padding."""
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Add to a table with `ids` the text they stand for, special tokens included.

    Bytes that are no valid UTF-8 become the replacement character.  Null ids give a null text.
    """
    from tokenizers import Tokenizer

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_file(vocabulary)
        added = {i: t.content.encode() for i, t in tokenizer.get_added_tokens_decoder().items()}
        byte = {letter: bytes([b]) for b in range(256) for letter in [chr(BYTE_LETTERS.get(b, b))]}
        size = max(tokenizer.get_vocab().values()) + 1
        letters = [added[i] if i in added else b"".join(map(byte.__getitem__, tokenizer.id_to_token(i) or ""))
                   for i in range(size)]
        sizes = np.fromiter(map(len, letters), np.int64, size)
        begins, letters = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(letters), np.uint8)
        for part in slices(batches):
            ids, counts = part["ids"].flatten().to_numpy(), pc.list_value_length(part["ids"]).to_pylist()
            # The bytes of all tokens of the slice, one after the other.
            ends = np.cumsum(sizes[ids])
            content = letters[np.repeat(begins[ids] - ends + sizes[ids], sizes[ids]) + np.arange(ends[-1] if len(ids) else 0)]
            ends = np.concatenate([[0], ends])[np.cumsum([0, *(n or 0 for n in counts)])]
            texts = [None if n is None else content[start:end].tobytes().decode("utf-8", "replace")
                     for n, start, end in zip(counts, ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                             [*part.schema.names, "decoded"])

    return encoded.mapInArrow(run, StructType([*encoded.schema, StructField("decoded", StringType())]))
