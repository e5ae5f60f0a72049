"""Best-fit packing of token sequences, by a grouping genetic algorithm on islands.

Pieces of documents are dealt to islands of bounded size.  Each island evolves
whole packings: crossover injects well-filled sequences of one parent into the
other, removes the sequences that hold the same pieces twice, and best-fits the
displaced pieces.  Full sequences are then closed; pieces of the others are
dealt anew to fewer islands, together with the length patterns of the best
sequences found anywhere, until one island is left.
"""

from __future__ import annotations

import random
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shopflow.llm.token_counts import byte_letters
from shopflow.llm.words import WordCodes, arrow_schema, slices
from shopflow.session import job_folder
from shopflow.sources.sinks import save_table

SEQUENCE_TOKENS = 2048
END_ID = 0
ISLAND_PIECES = 4000
POPULATION = 6
GENERATIONS = 30
# Sequences with at most this share of free room are closed before the last round.
SLACK = 0.001
# Pieces are dealt anew only while a round closes sequences with at least this share of them.
MIN_CLOSED = 0.1
# Number of length patterns that migrate between islands.
ELITES = 256


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut each text of `docs` (`doc_id`, `text`) into pieces of at most `capacity` token ids.

    A document is its ids followed by END_ID; `start` counts its ids before the
    piece, and `ids` holds the piece's own as little-endian 32-bit numbers.
    `vocabulary` is the path of a tokenizers file whose words never span a blank.
    A null text counts as empty and gives one piece with END_ID alone.
    """
    columns = "doc_id long, piece int, start long, length long, ids binary"
    schema = arrow_schema(columns)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_file(vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        special = [t.content.encode().lower() for t in tokenizer.get_added_tokens_decoder().values()]
        lower = tokenizer.encode("A", add_special_tokens=False).ids == tokenizer.encode("a", add_special_tokens=False).ids

        def ids(texts: list[str]) -> list[bytes]:
            return [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

        def merged(words: list[bytes]) -> list[bytes]:
            """The ids of each word.  Words of small letters, with or without marks after them, need merging only."""
            found, others = {}, []
            for packed in words:
                word = packed.decode()
                core = word.rstrip(".,;:!?")
                if core.isalpha() and (core.isascii() or (core == core.lower() and is_normalized("NFC", core))) and lower:
                    tokens = merge(byte_letters(core)) + (merge(word[len(core):]) if len(core) < len(word) else [])
                    found[packed] = array("I", [t.id for t in tokens]).tobytes()
                else:
                    others.append(packed)
            found |= zip(others, ids([w.decode() for w in others]), strict=True)
            return [found[w] for w in words]

        merge, codes = tokenizer.model.tokenize, WordCodes(merged)
        for part in slices(batches):
            texts = [t or "" for t in part["text"].to_pylist()]
            plain = [t.encode().lower() if lower else t.encode() for t in texts]
            whole = [any(s in p.lower() for s in special) for p in plain]
            found = codes.join([[] if w else p.split() for p, w in zip(plain, whole, strict=True)])
            rows = []
            for doc_id, text, packed, special_inside in zip(part["doc_id"].to_pylist(), texts, found, whole, strict=True):
                packed = (ids([text])[0] if special_inside else packed) + np.array([END_ID], "<u4").tobytes()
                rows += [{"doc_id": doc_id, "piece": i, "start": at // 4, "length": len(packed[at:at + 4 * capacity]) // 4,
                          "ids": packed[at:at + 4 * capacity]} for i, at in enumerate(range(0, len(packed), 4 * capacity))]
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, columns)


def best_fit(bins: list[list[int]], pieces: Iterable[int], lengths: list[int], capacity: int) -> list[list[int]]:
    """Add pieces to `bins`, longest first, each to the fullest bin that has room for it, or else to a new one."""
    by_room, rooms = defaultdict(list), 0  # `rooms` has bit r set if a bin with room r is open

    def open_bin(at: int, room: int) -> int:
        by_room[room].append(at)
        return 1 << room if room else 0

    for at, own in enumerate(bins):
        rooms |= open_bin(at, capacity - sum(lengths[i] for i in own))
    for piece in sorted(pieces, key=lengths.__getitem__, reverse=True):
        need = lengths[piece]
        if fitting := rooms >> need:
            room = need + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, at = capacity, len(bins)
            bins.append([])
        bins[at].append(piece)
        rooms |= open_bin(at, room - need)
    return bins


def evolve(lengths: list[int], capacity: int, patterns: list[list[int]], seed: int) -> list[list[int]]:
    """Pack pieces into few bins: a small population of packings improved by grouping crossover."""
    chance, everything = random.Random(seed), range(len(lengths))

    def filled(own: list[int]) -> float:
        return sum(lengths[i] for i in own) / capacity

    def fitness(bins: list[list[int]]) -> float:
        return sum(filled(b) ** 4 for b in bins) / len(bins) - len(bins)

    def immigrant() -> list[list[int]]:
        own = defaultdict(list)
        for i in everything:
            own[lengths[i]].append(i)
        bins = []
        for pattern in chance.sample(patterns, len(patterns)):
            if all(len(own[n]) >= pattern.count(n) for n in set(pattern)):
                bins.append([own[n].pop() for n in pattern])
        return best_fit(bins, [i for rest in own.values() for i in rest], lengths, capacity)

    def crossover(one: list[list[int]], two: list[list[int]]) -> list[list[int]]:
        injected = [list(b) for b in one if filled(b) >= 1 - SLACK and chance.random() < 0.5]
        taken = {i for b in injected for i in b}
        kept = [list(b) for b in two if taken.isdisjoint(b) and chance.random() < 0.95]
        placed = taken.union(*kept)
        return best_fit(injected + kept, [i for i in everything if i not in placed], lengths, capacity)

    people = [best_fit([], everything, lengths, capacity), immigrant()]
    while len(people) < POPULATION:
        loose = [[i] for i in chance.sample(everything, len(lengths) // 10)]
        placed = {b[0] for b in loose}
        people.append(best_fit(loose, [i for i in everything if i not in placed], lengths, capacity))
    people.sort(key=fitness, reverse=True)
    fewest = -(-sum(lengths) // capacity)
    for _ in range(GENERATIONS):
        if len(people[0]) == fewest:
            break
        one, two = chance.sample(people, 2)
        people[-1] = crossover(one, two)
        people.sort(key=fitness, reverse=True)
    return people[0]


def _packer(capacity: int, patterns: list[list[int]], step: int) -> Callable:
    """The function that packs one island; its sequences are numbered by step, island and place."""

    def pack(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        island = key[0].as_py()
        group = group.drop_columns(["_island"]).sort_by("_row")
        lengths = group["length"].to_pylist()
        loose = [i for i, n in enumerate(lengths) if n < capacity]
        bins = [[i] for i, n in enumerate(lengths) if n >= capacity]
        if loose:
            own = evolve([lengths[i] for i in loose], capacity, patterns, island)
            bins += [[loose[i] for i in b] for b in own]
        sequence, offset, room = ([0] * len(lengths) for _ in range(3))
        for number, own in enumerate(bins):
            at = 0
            for i in own:
                sequence[i], offset[i] = step << 56 | island << 20 | number, at
                at += lengths[i]
            for i in own:
                room[i] = capacity - at
        for name, values in (("sequence_id", sequence), ("offset", offset), ("room", room)):
            group = group.append_column(name, pa.array(values, pa.int64()))
        return group

    return pack


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give each row of `pieces` a `sequence_id` and its `offset` there, in few sequences of at most `capacity`.

    Rows need a `length` from 1 to `capacity`; all other columns are carried
    along, so leave out wide ones and join them later.  Sequences have no gaps,
    and rows that repeat are placed one by one.  An empty table gives an empty
    result.
    """
    folder = job_folder(pieces.sparkSession, "packing")
    places = [StructField(name, LongType()) for name in ("sequence_id", "offset", "room")]
    left = save_table(pieces.withColumn("_row", F.monotonically_increasing_id()), f"{folder}/pieces")
    patterns, parts, step, n_left = [], [], 0, left.count()
    while True:
        islands = max(-(-n_left // ISLAND_PIECES), 1)
        island = F.pmod(F.xxhash64("_row", F.lit(step)), F.lit(islands))
        placed = save_table(left.withColumn("_island", island).groupBy("_island").applyInArrow(
            _packer(capacity, patterns, step), StructType([*left.schema, *places])), f"{folder}/placed-{step}")
        closed = F.col("room") <= int(capacity * SLACK)
        n_open = 0 if islands == 1 else placed.where(~closed).count()
        # Some lengths cannot fill a sequence however they are dealt; their packings stand as they are.
        last = islands == 1 or n_open > (1 - MIN_CLOSED) * n_left
        parts.append(placed.where(F.lit(True) if last else closed).select(*pieces.columns, "sequence_id", "offset"))
        if last:
            break
        patterns = [r["pattern"] for r in placed.where(closed & (F.col("length") < capacity)).groupBy("sequence_id").agg(
            F.max("room").alias("room"), F.sort_array(F.collect_list("length")).alias("pattern")).groupBy("pattern").agg(
            F.min("room").alias("room"), F.count(F.lit(1)).alias("n")).orderBy("room", F.desc("n"), "pattern").limit(
            ELITES).collect()]
        left, n_left = placed.where(~closed).select(*left.columns), n_open
        step += 1
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack the texts of `docs` into training sequences: every piece with its `ids` and its place.

    See `token_pieces` for the columns of a piece and `place_pieces` for its place.
    """
    folder = job_folder(docs.sparkSession, "packed-documents")
    pieces = save_table(token_pieces(docs, vocabulary, capacity).withColumn("row", F.monotonically_increasing_id()),
                        f"{folder}/pieces")
    return pieces.join(place_pieces(pieces.select("row", "length"), capacity).drop("length"), "row").drop("row")
