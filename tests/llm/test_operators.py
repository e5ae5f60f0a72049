"""The corpus operators on small tables against brute force, exact round trips and held-out texts.

All texts are made up for the tests, the personal data in them included.
"""

from __future__ import annotations

import glob
import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from shopflow.llm import packing
from shopflow.llm.bpe_lexicon import compile_transducer, decode_documents, encode_documents, find_words, frequent_words
from shopflow.llm.components import connected_components
from shopflow.llm.fingerprints import fingerprint, fingerprints_of_edits, likeness
from shopflow.llm.language import identify_language, learn_profiles
from shopflow.llm.ngram_join import ngram_components, similar_to_hub
from shopflow.llm.packing import pack_documents
from shopflow.llm.personal_data import mask_personal_data, personal_data
from shopflow.llm.quality_model import RULES, features_of, quality_scores
from shopflow.llm.quality_rules import quality_rules
from shopflow.llm.token_counts import PrefixCounter
from shopflow.sources.sinks import save_table

TOKENIZERS = os.environ["TOKENIZER_DIR"]
BYTE_BPE = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
WORD_BPE = os.path.join(TOKENIZERS, "word_bpe_49k.json")
# The last column's name clashes with names that operators use inside.
SCHEMA = "doc_id long, text string, lang string, n_chars long, spans string, component_id string"


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    syllables = ["ra", "to", "mi", "len", "sor", "ti", "ka", "ve", "nu", "po", "shi", "gar"]
    return " ".join("".join(pick.choices(syllables, k=pick.randint(1, 4))) for _ in range(words)).capitalize() + "."


ODD_TEXTS = [None, "", " \n\t ", "one", "a b c", "A b  C", "x" * 5000, "日本語のテキスト 🎉", "<|endoftext|> it's  we're\n\n x",
             "\x85 \xa0\x1c y", prose(1, 900), prose(1, 900), prose(2, 60) + "\n" + prose(3, 60)]


def docs_of(spark, texts, lang="en"):
    return spark.createDataFrame([(i, t, lang, None, "x", None) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, one row twice and one without an id or a language."""
    rows = [(i, t, "en", 1, None, "x") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[10], (None, prose(4, 80), None, None, None, None)], SCHEMA)


def test_token_counts_of_every_prefix():
    tokenizer, counter = Tokenizer.from_file(BYTE_BPE), PrefixCounter(BYTE_BPE)
    texts = [t[:300] for t in ODD_TEXTS if t] + ["a  b\n\n c", "they'll x'really  ", "-" * 200 + " x"]
    for text, counts in zip(texts, counter.count(texts), strict=True):
        assert counts.tolist() == [len(tokenizer.encode(text[:i + 1], add_special_tokens=False).ids) for i in range(len(text))]


def test_encoding_is_exact_and_reversible(spark):
    docs = docs_of(spark, ODD_TEXTS)
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    for words in (3, 10_000):
        for row in decode_documents(encode_documents(docs, BYTE_BPE, words), BYTE_BPE).collect():
            text = ODD_TEXTS[row["doc_id"]] or ""
            assert row["ids"] == tokenizer.encode(text, add_special_tokens=False).ids
            assert row["decoded"] == text


def test_transducer_finds_its_words_only():
    words = [w.encode() for w in ("tap", "taps", "top", "tops", "stop", "é")]
    lexicon = compile_transducer(words, [[i] for i in range(len(words))])
    numbers = find_words(lexicon, [*words, b"", b"ta", b"tapss", b"x"])
    ids = lexicon["ids"][lexicon["offset"][numbers[:len(words)]]]
    assert ids.tolist() == list(range(len(words))) and (numbers[len(words):] == -1).all()
    assert len(lexicon["final"]) < 1 + sum(map(len, words))


def test_frequent_words_are_counted_over_all_texts(spark):
    docs = spark.range(30_000).select(F.concat(F.lit("w"), F.translate("id", "0123456789", "abcdefghij")).alias("text"))
    assert len(frequent_words(docs, 40_000)) == 30_000


def test_similar_documents_against_all_pairs(spark):
    pick, texts = random.Random(5), list(ODD_TEXTS)
    for base in range(12):
        words = prose(100 + base, pick.randint(6, 120)).split()
        for _ in range(8):
            copy = list(words)
            for _ in range(pick.randint(0, max(1, len(words) // 12))):
                copy[pick.randrange(len(copy))] = prose(pick.random(), 1)
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    name = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(name[a], name[b]), min(name[a], name[b])
                name = [new if n == old else n for n in name]
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_components(docs_of(spark, texts)).collect()}
    assert found == {i: (len(sets[i]), name[i]) for i in range(len(texts))}


def test_similar_documents_without_an_id_are_linked(spark):
    text = prose(41, 40)
    edited = text + " zz"
    docs = spark.createDataFrame([(5, text), (None, edited), (None, text), (5, text), (None, None)], "doc_id long, text string")
    found = sorted((r["n_shingles"], r["component_id"]) for r in ngram_components(docs).where("n_shingles > 0").collect())
    assert found == [(36, 5), (36, 5), (36, 5), (37, 5)]


def test_sets_of_a_prefix_tree_are_compared_as_one_by_one():
    pick = random.Random(3)
    for _ in range(200):
        hub = set(pick.sample(range(60), pick.randint(1, 40)))
        sets = [hub ^ set(pick.sample(range(60), pick.randint(0, 12))) for _ in range(30)]
        sets = sorted(sorted(s) for s in sets if s)
        found = similar_to_hub(np.array(sorted(hub), np.uint64), [np.array(s, np.uint64) for s in sets], 75)
        assert list(found) == [100 * len(hub & set(s)) >= 75 * len(hub | set(s)) for s in sets]


def test_components_of_a_long_chain_and_a_star(spark, tmp_path):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (3, 2)]
    found = {r["node"]: r["component"] for r in connected_components(
        spark.createDataFrame(links, "a long, b long"), str(tmp_path)).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100)}


def test_personal_data_spans_and_masks(spark):
    texts = ["é🎉 x.y@mail.example and a@b.c+d@e.f", "call +1 (656) 555-0100 or 4111 1111 1111 1111", "4111 1111 1111 1112",
             "host 10.0.0.1, 300.1.1.1", "IBAN DE89 3704 0044 0532 0130 00 and DE88 3704 0044 0532 0130 00",
             "ssn 078-05-1120", "part 078-05-1120", "1" * 50_000 + "@"]
    rows = {r["doc_id"]: [(s["kind"], texts[r["doc_id"]][s["start"]:s["end"]]) for s in r["spans"]]
            for r in personal_data(docs_of(spark, texts)).collect()}
    assert rows == {0: [("email", "x.y@mail.example"), ("email", "a@b.c"), ("email", "+d@e.f")],
                    1: [("card", "4111 1111 1111 1111"), ("phone", "+1 (656) 555-0100")], 2: [],
                    3: [("ip", "10.0.0.1")], 4: [("iban", "DE89 3704 0044 0532 0130 00")],
                    5: [("national_id", "078-05-1120")], 6: [], 7: []}
    masked = {r["doc_id"]: r["text"] for r in mask_personal_data(docs_of(spark, texts)).collect()}
    assert masked[1] == "call [PHONE] or [CARD]" and masked[6] == texts[6]


def test_fingerprints_follow_content(spark):
    texts = [prose(i, 200) for i in range(9)]
    rows = {r["doc_id"]: r for r in fingerprints_of_edits(docs_of(spark, texts)).collect()}
    for i, text in enumerate(texts):
        after, half = texts[(i + 1) % len(texts)], len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[i]["fingerprint"] == fingerprint(text) and rows[i]["edited_fingerprint"] == fingerprint(edited)
    assert likeness(fingerprint(texts[0]), fingerprint(texts[0])) == 1
    assert likeness(fingerprint(texts[0]), fingerprint(texts[0] + " more")) > 0.8


def test_packing_keeps_every_token(spark):
    texts = [*ODD_TEXTS, *(prose(i, i * 7) for i in range(1, 150))]
    tokenizer, pieces = Tokenizer.from_file(WORD_BPE), defaultdict(dict)
    sequences = defaultdict(list)
    for r in pack_documents(docs_of(spark, texts), WORD_BPE, 256).collect():
        pieces[r["doc_id"]][r["start"]] = np.frombuffer(r["ids"], "<u4").tolist()
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [x for _, part in sorted(pieces[i].items()) for x in part] == ids
        assert all(len(p) == 256 for s, p in pieces[i].items() if s != max(pieces[i]))
    for places in sequences.values():
        ends = [0, *(o + n for o, n in sorted(places))]
        assert [o for o, _ in sorted(places)] == ends[:-1] and ends[-1] <= 256
    total = sum(n for places in sequences.values() for _, n in places)
    assert len(sequences) <= 1.02 * total / 256 + 1


def test_packing_ends_when_no_sequence_can_be_filled(spark, monkeypatch):
    tables = []

    def save(table, location):
        tables.append(location)
        assert len(tables) < 10
        return save_table(table, location)

    monkeypatch.setattr(packing, "save_table", save)
    monkeypatch.setattr(packing, "ISLAND_PIECES", 100)
    pieces = spark.range(500).select("id", F.when(F.col("id") < 400, 1500).otherwise(300).cast("long").alias("length"))
    placed = packing.place_pieces(pieces).collect()
    filled = defaultdict(int)
    for r in placed:
        filled[r["sequence_id"]] += r["length"]
    assert sorted(r["id"] for r in placed) == list(range(500))
    assert max(filled.values()) <= 2048 and len(filled) == 400


def test_languages_and_quality_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    found = identify_language(docs.where(held_out), learn_profiles(docs.where(~held_out)))
    right = found.join(docs.select("doc_id", "lang"), "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null").withColumnRenamed("quality", "good")
    for verdict, least in ((quality_scores(docs), 0.95), (quality_rules(docs, TOKENIZERS).where("n_words >= 50"), 0.9)):
        right = verdict.join(labels, "doc_id").agg(F.avg((F.col("kept").cast("int") == F.col("good")).cast("int")))
        assert right.first()[0] > least


def test_repeated_words_count_wherever_they_stand_in_a_text():
    fresh, stale = [f"w{i}" for i in range(200)], ["spam"] * 200
    alike = [features_of(words, np.zeros(400, np.int64))[-len(RULES):][list(RULES).index("alike")]
             for words in (fresh + stale, stale + fresh)]
    assert alike == pytest.approx([199 / 400] * 2)


def test_quality_rules_judge_rare_sizes_and_languages(spark):
    # Damaged texts made up for the test: random letters in place of words.
    pick = random.Random(3)
    damaged = " ".join("".join(pick.choices("bcdfghjkqvwxz", k=6)) for _ in range(3000))
    rows = [(i, prose(i, 200), "en") for i in range(60)]
    rows += [(60, damaged, "en"), (61, damaged[:2000], "xx"), (62, prose(62, 3000), "en"), (63, prose(63, 200), "yy")]
    found = quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string"), TOKENIZERS).collect()
    assert {r["doc_id"] for r in found if not r["kept"]} == {60, 61}
