"""Jaccard join of documents on their word n-grams, by a prefix tree.

Every document's set of n-grams is a sequence in one global order, rare n-grams
first.  Two sets that are similar enough must share an n-gram near the start of
both sequences, so only those starts are compared at first.  The sets that may
match one document are then laid out as a prefix tree: sorted sequences,
walked in depth-first order, where a set takes over the overlap already counted
for the start it shares with the set before it, and is skipped as soon as the
n-grams that remain cannot reach the needed overlap.

Copies of a text are one node from the start.  Most near copies are then found
by a few sampled n-grams per document and tied to one common partner each.
Documents that are already connected are not compared with each other, so a
large group costs links in proportion to its size, and the starts of the
sequences are kept only where different groups meet.  No link between
different groups is skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import groupby, tee

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.components import connected_components
from shopflow.llm.words import MIX, arrow_schema, slices, window_hashes, word_hashes
from shopflow.session import job_folder
from shopflow.sources.sinks import save_table

NGRAM_WORDS = 5
MIN_PERCENT = 75

# The frequency table has one cell per value of the first CELL_BITS bits of an n-gram's hash.
CELL_BITS = 20
_RANK_BITS = 5
# Rounds with one partner per set end when at most this share of them is similar enough.
MIN_YIELD = 0.05
# Sampled n-grams per set; two sets with 75 % in common share one of four with a chance of 99.6 %.
MARKS = 4
# Partners of one hub that are compared with it in one go.
BRANCH_SETS = 500
# The last pairs are compared in parts of at most about this many per set, since both whole sets of a pair are shuffled.
PART_PAIRS = 0.25
# Start-of-sequence n-grams that one group of the first comparison holds, about 12 MB.
GROUP_KEYS = 500_000


def ngram_hashes(text: str | None, width: int = NGRAM_WORDS) -> np.ndarray:
    """Distinct n-grams of a text as sorted hashes; a text with fewer words has its whole sequence as one."""
    words = word_hashes((text or "").encode().lower().split())
    if 0 < len(words) < width:
        return window_hashes(words, len(words)) + np.uint64(len(words))
    return np.unique(window_hashes(words, width))


def ordered_keys(hashes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The n-grams as keys whose numeric order is the global order: frequency rank first, then hash."""
    rank = ranks[hashes >> np.uint64(64 - CELL_BITS)].astype(np.uint64)
    return np.sort((rank << np.uint64(64 - _RANK_BITS)) | (hashes >> np.uint64(_RANK_BITS)))


def set_id(hashes: np.ndarray) -> int | None:
    """A 64-bit name for a set of n-grams; equal sets share it, the empty set has none."""
    return xxhash.xxh3_64_intdigest(hashes.tobytes()) - 2**63 if len(hashes) else None


def marks_of(hashes: np.ndarray) -> list[int]:
    """MARKS n-grams of a set, each the smallest in an order of its own, so that similar sets often share one."""
    return [xxhash.xxh3_64_intdigest(int((hashes * MIX[i]).min()).to_bytes(8), i) - 2**63
            for i in range(MARKS)] if len(hashes) else []


def _document_sets(docs: DataFrame, width: int) -> DataFrame:
    """Per document its set's name, size and marks; and, in rows without a document, how often n-grams repeat.

    An n-gram found in two or more documents of one batch adds to its cell of
    the frequency table.  The table only sets the global order: it decides how
    fast the join is and never what it finds.
    """
    columns = "doc_id long, text_key long, set long, n_shingles long, marks array<long>, cell int, n_docs long"
    schema = arrow_schema(columns)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 512):
            sets = [ngram_hashes(t, width) for t in part["text"].to_pylist()]
            yield pa.RecordBatch.from_pylist(
                [{"doc_id": d, "text_key": k, "set": set_id(s), "n_shingles": len(s), "marks": marks_of(s)}
                 for d, k, s in zip(part["doc_id"].to_pylist(), part["text_key"].to_pylist(), sets, strict=True)],
                schema=schema)
            found, count = np.unique(np.concatenate(sets), return_counts=True)
            cells, place = np.unique(found[count > 1] >> np.uint64(64 - CELL_BITS), return_inverse=True)
            total = np.bincount(place, weights=count[count > 1], minlength=len(cells)).astype(np.int64)
            yield pa.RecordBatch.from_pylist(
                [{"cell": c, "n_docs": n} for c, n in zip(cells.tolist(), total.tolist(), strict=True)], schema=schema)

    return docs.mapInArrow(run, columns)


def _frequency_ranks(counts: DataFrame) -> np.ndarray:
    """Logarithm of the number of documents per cell: 2 ** CELL_BITS small numbers, whatever the corpus."""
    ranks = np.zeros(2**CELL_BITS, np.uint8)
    rows = counts.groupBy("cell").agg(F.sum("n_docs").alias("n")).select(
        "cell", F.least(F.floor(F.log2("n")), F.lit(2**_RANK_BITS - 1)).cast("int").alias("rank")).toArrow()
    ranks[rows["cell"].to_numpy()] = rows["rank"].to_numpy()
    return ranks


def _shared_starts(texts: DataFrame, ranks, groups: int, width: int, percent: int) -> DataFrame:
    """Keys at the start of sets in two or more components: key, set, its size, component and least depth of the key.

    `texts` holds `text`, `set` and `component`, in one row or a few equal ones per set.
    """
    packed = "part int, keys binary, sets binary, sizes binary, depths binary, components binary"
    packed_schema = arrow_schema(packed)
    columns = "key long, set long, size int, depth int, component long"
    schema = arrow_schema(columns)
    kinds = {"keys": np.int64, "sets": np.int64, "sizes": np.int32, "depths": np.uint8, "components": np.int64}

    def starts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank, seen = ranks.value, set()
        for part in slices(batches, 512):
            rows = []
            for text, own, component in zip(*(part[c].to_pylist() for c in ("text", "set", "component")), strict=True):
                if own in seen:
                    continue
                seen.add(own)
                found = ngram_hashes(text, width)
                n = len(found)
                start = n - -(-percent * n // 100) + 1
                rows.append((ordered_keys(found, rank)[:start], np.full(start, own), np.full(start, n, np.int32),
                             (np.arange(start) * 256 // n).astype(np.uint8), np.full(start, component)))
            if not rows:
                continue
            values = dict(zip(kinds, map(np.concatenate, zip(*rows, strict=True)), strict=True))
            place = (values["keys"] % np.uint64(groups)).astype(np.int32)
            order = np.argsort(place, kind="stable")
            cuts = np.flatnonzero(np.diff(place[order])) + 1
            yield pa.RecordBatch.from_pylist(
                [{"part": int(place[at[0]])} | {name: v[at].tobytes() for name, v in values.items()}
                 for at in np.split(order, cuts)], schema=packed_schema)

    def shared(group: pa.Table) -> pa.Table:
        key, own, size, depth, component = (
            np.frombuffer(b"".join(group[c].to_pylist()), kind) for c, kind in kinds.items())
        order = np.lexsort((own, component, key))
        first = np.r_[True, (np.diff(key[order]) != 0) | (np.diff(own[order]) != 0)]
        order = order[first]
        opens = np.flatnonzero(np.r_[True, np.diff(key[order]) != 0])
        length = np.diff(np.r_[opens, len(order)])
        mixed = component[order[opens]] != component[order[opens + length - 1]]
        order = order[np.repeat(mixed, length)]
        return pa.table({"key": key[order], "set": own[order], "size": size[order],
                         "depth": depth[order].astype(np.int32), "component": component[order]}, schema=schema)

    return texts.mapInArrow(starts, packed).groupBy("part").applyInArrow(shared, columns)


def _possible(percent: int) -> str:
    """Whether sets a and b can be similar enough if a key at these depths is the first they share."""
    return (f"least(a.size - a.depth * a.size div 256, b.size - b.depth * b.size div 256) * {100 + percent}"
            f" >= {percent} * (a.size + b.size)")


def similar_to_hub(hub: np.ndarray, sets: Iterable[np.ndarray], percent: int) -> Iterator[bool]:
    """Whether each of `sets`, which come in the depth-first order of their prefix tree, is similar enough to `hub`.

    A set takes over the overlap counted along the path it shares with the set
    before it.  A node from which no set of any length can reach the needed
    overlap closes its whole subtree.
    """
    before, overlap, closed = hub[:0], np.zeros(1, np.int64), None
    for keys in sets:
        short = min(len(keys), len(before))
        differ = np.flatnonzero(keys[:short] != before[:short])
        shared = int(differ[0]) if len(differ) else short
        if closed is not None and shared >= closed:
            yield False
            continue
        rest = keys[shared:]
        place = np.searchsorted(hub, rest)
        found = hub[np.minimum(place, len(hub) - 1)] == rest
        overlap = np.r_[overlap[:shared + 1], overlap[shared] + np.cumsum(found)]
        # Below a node the overlap grows at most by the hub's n-grams that come later, each adding one to the set.
        later = len(hub) - place - found
        depth = np.arange(shared + 1, len(keys) + 1)
        hopeless = (100 + percent) * (overlap[shared + 1:] + later) < percent * (len(hub) + depth + later)
        closed = shared + 1 + int(hopeless.argmax()) if hopeless.any() else None
        before = keys
        yield bool((100 + percent) * overlap[-1] >= percent * (len(hub) + len(keys)))


def _verified(pairs: DataFrame, with_texts: Callable[[DataFrame], DataFrame], ranks, width: int,
              percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough, checked on the whole sets.

    `with_texts` adds each set's `text` to a table with a column `set`.
    """
    schema = arrow_schema("a long, b long")
    columns = "a long, branch long, b long, keys binary"
    keys_schema = arrow_schema(columns)
    # One hub may have very many partners, so they are dealt to branches, each with the hub's own set.
    n_branches = pairs.groupBy("a").agg((1 + F.floor(F.count(F.lit(1)) / BRANCH_SETS)).alias("n_branches"))
    dealt = pairs.join(n_branches, "a").select("a", F.expr("pmod(xxhash64(b), n_branches)").alias("branch"), "b")
    wanted = dealt.select("a", "branch", "b", F.col("b").alias("set")).unionByName(
        dealt.select("a", "branch").distinct().select("a", "branch", F.lit(None).cast("long").alias("b"),
                                                      F.col("a").alias("set")))

    def keys_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank, seen, last, packed = ranks.value, set(), None, b""
        for part in slices(batches):
            rows = []
            for row in part.to_pylist():
                if (name := (row["a"], row["branch"], row["b"])) in seen:
                    continue
                seen.add(name)
                if row["set"] != last:
                    last, packed = row["set"], ordered_keys(ngram_hashes(row["text"], width), rank).astype(">u8").tobytes()
                rows.append({"a": row["a"], "branch": row["branch"], "b": row["b"], "keys": packed})
            yield pa.RecordBatch.from_pylist(rows, schema=keys_schema)

    def walk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((a, b, np.frombuffer(packed, ">u8").astype(np.uint64)) for part in slices(batches) for a, b, packed in
                zip(*(part[c].to_pylist() for c in ("a", "b", "keys")), strict=True))
        hub = np.empty(0, np.uint64)
        # Each branch starts with its hub's own set, once or more, in rows without b.
        for is_hub, group in groupby(rows, key=lambda row: row[1] is None):
            if is_hub:
                *_, (_, _, hub) = group
                continue
            ends, sets = tee(group)
            found = [{"a": a, "b": b} for (a, b, _), similar in
                     zip(ends, similar_to_hub(hub, (keys for *_, keys in sets), percent), strict=True) if similar]
            yield pa.RecordBatch.from_pylist(found, schema=schema)

    return (with_texts(wanted).select("a", "branch", "b", "set", "text").mapInArrow(keys_of, columns)
            .repartition("a", "branch").sortWithinPartitions("a", "branch", F.col("b").isNotNull(), "keys")
            .select("a", "b", "keys").mapInArrow(walk, "a long, b long"))


def ngram_components(docs: DataFrame, width: int = NGRAM_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """Group the rows of `docs` (`doc_id`, `text`) whose n-gram sets have a Jaccard similarity of `percent` or more.

    Returns per row `doc_id`, `n_shingles` (size of its set) and `component_id`,
    the smallest doc_id it reaches by links, itself included.

    Words are separated by ASCII blanks and compared without the case of A-Z.  A
    null, empty or blank text has an empty set and is linked with nothing, not
    even with another one.  Rows that repeat are returned as often as they
    occur; a null doc_id is linked like any other and is never a component's
    name unless it stands alone.  Other columns are ignored, and an empty table
    gives an empty result.  Sets are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    folder = job_folder(spark, "ngram-join")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    docs = docs.withColumn("text_key", F.xxhash64("doc_id", "text"))
    counted = save_table(_document_sets(docs, width), f"{folder}/documents")
    members = counted.where("cell is null").select("doc_id", "set", "n_shingles")
    ranks = spark.sparkContext.broadcast(_frequency_ranks(counted.where("cell is not null")))
    sets = save_table(counted.where("set is not null").groupBy("set").agg(
        F.min(F.struct("text_key", "n_shingles", "marks")).alias("one")).select("set", "one.*"), f"{folder}/sets")

    def with_texts(wanted: DataFrame) -> DataFrame:
        """Add the text to rows that name a set."""
        keys = wanted.join(sets.select("set", "text_key"), "set")
        return docs.select("text_key", "text").join(keys, "text_key").drop("text_key")

    def labelled(rows: DataFrame, joined: DataFrame | None) -> DataFrame:
        """The rows with each set's component, which is the set itself while it has no links."""
        if joined is None:
            return rows.withColumn("component", F.col("set"))
        return rows.drop("component").join(joined.withColumnRenamed("node", "set"), "set", "left").withColumn(
            "component", F.coalesce("component", "set"))

    def tied_to_hubs(shared: DataFrame, joined: DataFrame | None, name: str) -> tuple[DataFrame, DataFrame]:
        """Compare each set with one partner at a time: of one set per key, the one it shares most keys with.

        In the first round a key's set is the one in which it comes first, which
        has the fewest n-grams of its own and so lies in the middle of its
        copies; later rounds pick others.  Returns the keys whose sets are still
        in different components, and the components.
        """
        rows, step = shared, 0
        while True:
            first = F.struct("depth", "set") if step == 0 else F.xxhash64("set", F.lit(step))
            hubs = rows.groupBy("key").agg(F.min_by(F.struct("set", "size", "depth", "component"), first).alias("hub"))
            tied = (rows.alias("b").join(hubs.select("key", "hub.*").alias("a"), "key")
                    .where("a.component != b.component").where(_possible(percent))
                    .groupBy(F.col("b.set").alias("b"), F.col("a.set").alias("a")).count()
                    .groupBy("b").agg(F.max_by("a", F.struct("count", "a")).alias("a")).select("a", "b"))
            tied = save_table(tied, f"{folder}/{name}-tied-{step}")
            found = save_table(verified(tied), f"{folder}/{name}-links-{step}")
            n_tied, n_found = tied.count(), found.count()
            if n_found:
                links = found if joined is None else found.unionByName(joined.toDF("a", "b"))
                joined = connected_components(links, f"{folder}/{name}-components-{step}")
                grouped = labelled(rows, joined)
                mixed = grouped.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                rows = save_table(grouped.join(mixed.where("low < high").select("key"), "key", "left_semi"),
                                  f"{folder}/{name}-open-{step}")
            if n_found <= MIN_YIELD * n_tied:
                return rows, joined
            step += 1

    def verified(pairs: DataFrame) -> DataFrame:
        return _verified(pairs, with_texts, ranks, width, percent)

    marked = save_table(sets.select(F.explode("marks").alias("key"), "set", F.col("n_shingles").cast("int").alias("size"),
                                    F.lit(0).alias("depth"), F.col("set").alias("component")), f"{folder}/marks")
    _, joined = tied_to_hubs(marked, None, "marks")

    total = sets.agg(F.sum("n_shingles")).first()[0] or 0
    groups = 1 + total * (100 - percent) // 100 // GROUP_KEYS
    starts = _shared_starts(with_texts(labelled(sets.select("set"), joined)), ranks, groups, width, percent)
    rows, joined = tied_to_hubs(save_table(starts, f"{folder}/shared"), joined, "starts")

    # Then every pair that shares a key and is not connected yet.
    pairs = (rows.alias("a").join(rows.alias("b"), "key")
             .where("a.set < b.set and a.component != b.component").where(_possible(percent))
             .select(F.col("a.set").alias("a"), F.col("b.set").alias("b")).distinct())
    pairs = save_table(pairs, f"{folder}/pairs")
    parts = 1 + int(pairs.count() / (PART_PAIRS * max(1, sets.count())))
    last = [save_table(verified(pairs.where(f"pmod(xxhash64(a, b), {parts}) = {part}")), f"{folder}/last-links-{part}")
            for part in range(parts)]
    last = reduce(DataFrame.unionByName, last if joined is None else [*last, joined.toDF("a", "b")])
    joined = connected_components(last, f"{folder}/components")

    grouped = labelled(members, joined)
    names = grouped.where("set is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(names, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
