"""Exact token counts at every prefix of a text, by dynamic programming.

Under byte-level BPE, each prefix of a word ends in exactly one token that can
follow the encoding of what stands before it.  Finding that token for every
prefix in turn gives the token count of all prefixes in one walk, so the count
of a whole text, of a truncated one, and the longest prefix within a budget are
all read off without encoding anything again.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.words import WordCodes, arrow_schema, slices

# How byte-level BPE vocabularies split text into words before merging.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
BLANK_RUN = regex.compile(r"\s{2,}")


# Such vocabularies write a byte as its Latin-1 letter if that is visible, and the others in turn
# as the letters from 256 on.
_HIDDEN = [*range(33), *range(127, 161), 173]
BYTE_LETTERS = {byte: 256 + i for i, byte in enumerate(_HIDDEN)}


def byte_letters(word: str) -> str:
    """A word in the letters of the vocabulary, one per byte."""
    if word[0] == " " and word[1:].isalpha() and word.isascii():
        return chr(BYTE_LETTERS[32]) + word[1:]
    return word.encode().decode("latin-1").translate(BYTE_LETTERS)


class PrefixCounter:
    """Token counts of text prefixes under the vocabulary in a tokenizers file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_file(path)
        self.model = tokenizer.model
        special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        self.tokens = {t for t in vocabulary if t not in special}
        self.longest = max(map(len, self.tokens))
        self.fits: dict[tuple[str, str], bool] = {}
        self.words = WordCodes(self._encode)

    def _follows(self, before: str, token: str) -> bool:
        """Whether merging the two tokens' letters gives the same two tokens back."""
        known = self.fits.get((before, token))
        if known is None:
            known = [t.value for t in self.model.tokenize(before + token)] == [t for t in (before, token) if t]
            self.fits[before, token] = known
        return known

    def _encode(self, words: list[str]) -> list[bytes]:
        """Token count of each prefix of each word, by code points, as 32-bit numbers.

        In sorted order a word takes over the counts of the prefix it shares with the word before it.
        """
        tokens, fits, follows = self.tokens, self.fits, self._follows
        found, before, last, count = {}, "", [""], [0]
        for word in sorted(words):
            letters = word if word.isalpha() and word.isascii() else byte_letters(word)
            size, shared = len(letters), 0
            while shared < size and letters[shared] == before[shared:shared + 1]:
                shared += 1
            del last[shared + 1:], count[shared + 1:]
            for end in range(shared + 1, size + 1):
                # One token can end the encoding of this prefix.  Most often it is the last token of the
                # prefix before, one letter longer, or that letter alone, so these are tried first.
                for start in chain((end - 1 - len(last[-1]), end - 1), range(max(0, end - self.longest), end - 1)):
                    token = letters[start:end]
                    if token in tokens:
                        pair = last[start], token
                        if fits[pair] if pair in fits else follows(*pair):
                            break
                last.append(token)
                count.append(count[start] + 1)
            before = letters
            own = array("I", count[1:])
            if word in ("'re", "'ve", "'ll"):
                own[1] = 2  # cut short, these are an apostrophe and a letter
            if len(word) < size:
                own = array("I", [own[at - 1] for at in accumulate(len(c.encode()) for c in word)])
            found[word] = own.tobytes()
        return [found[w] for w in words]

    def _plain(self, text: str, words: list[str], packed: bytes) -> np.ndarray:
        inside = np.frombuffer(packed, np.uint32).astype(np.int64)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        whole = inside[np.cumsum(lengths) - 1]
        counts = inside + np.repeat(np.cumsum(whole) - whole, lengths)
        # A text cut off among blanks ends in one word of blanks, whatever follows in the whole text.
        for run in BLANK_RUN.finditer(text):
            before = counts[run.start() - 1] if run.start() else 0
            counts[run.start():run.end()] = before + np.frombuffer(self.words.join([[run[0]]])[0], np.uint32)
        return counts

    def _with_special(self, text: str) -> np.ndarray:
        """As `count`, for a text with special strings: each is one token once it is complete."""
        out, total, start = [], 0, 0
        for found in self.special.finditer(text):
            part = text[start:found.end() - 1]
            words = WORD.findall(part)
            counts = self._plain(part, words, self.words.join([words])[0])
            length = found.start() - start
            out += [counts + total, [total := total + 1 + (int(counts[length - 1]) if length else 0)]]
            start = found.end()
        rest = text[start:]
        return np.concatenate([*out, *(self.count([rest])[0] + total for _ in rest[:1])])

    def count(self, texts: list[str]) -> list[np.ndarray]:
        """For each text the token counts of its prefixes of 1, 2, ... code points."""
        split = [WORD.findall(t) for t in texts]
        return [np.empty(0, np.int64) if not t else self._with_special(t) if self.special.search(t)
                else self._plain(t, words, packed)
                for t, words, packed in zip(texts, split, self.words.join(split), strict=True)]


def token_counts(docs: DataFrame, vocabulary: str, limit: int = 512) -> DataFrame:
    """Size of each text of `docs` (`doc_id`, `text`) in bytes and tokens, and where `limit` tokens end.

    `over_limit` says whether the text has more than `limit` tokens, and
    `chars_in_limit` how many code points its longest prefix within the limit
    has.  `vocabulary` is the path of a byte-level BPE file of the tokenizers
    library, readable on every machine.

    A null text counts as empty and has no tokens.  Rows that repeat are counted
    one by one, other columns are ignored, and an empty table gives an empty
    result.
    """
    columns = "doc_id long, n_bytes long, n_tokens long, over_limit boolean, chars_in_limit long"
    schema = arrow_schema(columns)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PrefixCounter(vocabulary)
        for part in slices(batches):
            texts = [t or "" for t in part["text"].to_pylist()]
            rows = []
            for doc_id, text, counts in zip(part["doc_id"].to_pylist(), texts, counter.count(texts), strict=True):
                total = int(counts[-1]) if text else 0
                within = np.flatnonzero(counts <= limit)
                rows.append({"doc_id": doc_id, "n_bytes": len(text.encode()), "n_tokens": total,
                             "over_limit": total > limit, "chars_in_limit": int(within[-1]) + 1 if len(within) else 0})
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, columns)
