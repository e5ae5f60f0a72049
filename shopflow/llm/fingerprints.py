"""Locality-sensitive fingerprints of documents: a digest of byte-triplet quartiles.

Triplets of neighbouring bytes are hashed into 128 buckets.  The digest holds,
for each bucket, the quartile its count lies in, and the text's length on a
logarithmic scale.  Texts that share most of their content fall into the same
quartiles almost everywhere, so digests are compared bucket by bucket.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.words import arrow_schema, slices

BUCKETS = 128
# Which bytes of a window of four make a triplet.
TRIPLETS = ((0, 1, 2), (0, 1, 3), (0, 2, 3))
# What a difference of 0, 1, 2 or 3 quartiles costs, and its mean between unrelated random digests.
COST = np.array([0, 1, 2, 6])
UNRELATED = 1.625


def fingerprint(text: str) -> str:
    """Hexadecimal digest of a text: one byte for its length, then two bits per bucket."""
    data = np.frombuffer(text.encode().ljust(4, b"\0"), np.uint8).astype(np.uint32)
    n = len(data) - 3
    counts = np.zeros(BUCKETS, np.int64)
    for i, (a, b, c) in enumerate(TRIPLETS):
        mixed = data[a:a + n] * np.uint32(0x9E3779B1)
        mixed += data[b:b + n] * np.uint32(0x85EBCA77)
        mixed ^= mixed >> np.uint32(15)
        mixed += data[c:c + n] * np.uint32(0xC2B2AE3D) + np.uint32(i * 0x27D4EB2F)
        mixed *= np.uint32(0x165667B1)
        counts += np.bincount(mixed >> np.uint32(25), minlength=BUCKETS)
    cuts = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    quartile = np.searchsorted(cuts, counts, side="left").reshape(-1, 4)
    packed = (quartile << np.array([6, 4, 2, 0])).sum(axis=1).astype(np.uint8)
    return bytes([min(255, int(8 * np.log2(n + 1)))]).hex() + packed.tobytes().hex()


def likeness(a: str, b: str) -> float:
    """How alike two digests are: 1 for equal ones, about 0 for those of unrelated texts."""
    one, two = (np.frombuffer(bytes.fromhex(x), np.uint8) for x in (a, b))
    quartiles = [(x[1:, None] >> np.array([6, 4, 2, 0])) & 3 for x in (one, two)]
    cost = COST[np.abs(quartiles[0] - quartiles[1])].mean() / UNRELATED
    longer = abs(int(one[0]) - int(two[0])) / 255
    return float(max(0.0, 1.0 - cost - longer))


def _with_neighbours(docs: DataFrame) -> DataFrame:
    """Deal `docs` into runs of ascending doc_id, each followed by a copy of the next run's first rows.

    The runs' limits are quantiles, one per shuffle partition.  The last run is
    followed by the first one's first rows.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    place = F.coalesce("doc_id", F.lit(-2**63))
    runs = int(spark.conf.get("spark.sql.shuffle.partitions"))
    limits = docs.select(F.percentile_approx(place, [i / runs for i in range(1, runs)] or [0.5], 10_000)).first()[0]
    run = F.size(F.filter(F.array(*map(F.lit, sorted(set(limits or [])))), lambda limit: limit <= F.col("place")))
    dealt = docs.withColumn("place", place).withColumn("run", run)
    first = dealt.groupBy("run").agg(F.min("place").alias("place")).orderBy("run").collect()
    # One row per run, which bounds what is broadcast.
    heads = spark.createDataFrame([(r["place"], first[i - 1]["run"]) for i, r in enumerate(first)],
                                  "place long, also int")
    return (dealt.join(F.broadcast(heads), "place", "left")
            .withColumn("copy", F.explode(F.array_compact(F.array(
                F.struct("run", F.lit(False).alias("borrowed")),
                F.when(F.col("also").isNotNull(), F.struct(F.col("also").alias("run"), F.lit(True).alias("borrowed")))))))
            .select("doc_id", "text", "place", "copy.*")
            .repartition(runs, "run").sortWithinPartitions("run", "borrowed", "place", "text"))


def fingerprints_of_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text of `docs` (`doc_id`, `text`) and an edited form of it, and compare.

    The edited form has its second half replaced by as much of the next
    document's start, in ascending doc_id; the last document is followed by the
    first.  `near_edited` and `near_next` are the likeness of a text's
    fingerprint to the edited form's and to the next document's.

    A null text counts as empty.  Rows without a doc_id come first, and rows
    with the same doc_id follow each other by text; each row gets a result.
    Other columns are ignored, and an empty table gives an empty result.
    """
    columns = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
               "near_edited double, near_next double")
    schema = arrow_schema(columns)

    def row(doc_id: int | None, text: str, own: str, after: str, next_own: str) -> dict:
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        changed = fingerprint(edited)
        return {"doc_id": doc_id, "n_chars": len(text), "edited_sha256": hashlib.sha256(edited.encode()).hexdigest(),
                "fingerprint": own, "edited_fingerprint": changed, "near_edited": likeness(own, changed),
                "near_next": likeness(own, next_own)}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for part in slices(batches):
            rows = []
            for doc_id, text, borrowed in zip(*(part[c].to_pylist() for c in ("doc_id", "text", "borrowed")), strict=True):
                if borrowed and waiting is None:
                    continue
                own = fingerprint(text)
                if waiting is not None:
                    rows.append(row(*waiting, text, own))
                waiting = None if borrowed else (doc_id, text, own)
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return _with_neighbours(docs).select("doc_id", "text", "borrowed").mapInArrow(run, columns)
