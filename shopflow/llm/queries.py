"""Jobs of the language-model operators over a folder of tables; each takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.bpe_lexicon import decode_documents, encode_documents
from shopflow.llm.fill_in_middle import fill_in_middle, restored_text
from shopflow.llm.fingerprints import fingerprints_of_edits
from shopflow.llm.language import identify_language, learn_profiles
from shopflow.llm.ngram_join import ngram_components
from shopflow.llm.packing import place_pieces, token_pieces
from shopflow.llm.personal_data import personal_data
from shopflow.llm.quality_model import quality_scores
from shopflow.llm.quality_rules import quality_rules
from shopflow.llm.token_counts import token_counts
from shopflow.llm.warc import captures, read_warc, with_original, write_warc
from shopflow.session import job_folder


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def _tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts, tokeniser fertility and the verdict for every document."""
    return quality_rules(_documents(spark, tables_dir), _tokenizer_dir())


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return ngram_components(_documents(spark, tables_dir))


def token_counts_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return token_counts(_documents(spark, tables_dir), os.path.join(_tokenizer_dir(), "byte_bpe_50k.json"))


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    vocabulary = os.path.join(_tokenizer_dir(), "byte_bpe_50k.json")
    encoded = encode_documents(_documents(spark, tables_dir), vocabulary)
    return decode_documents(encoded, vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, with a fifth of them held out from learning."""
    docs = _documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = identify_language(docs, learn_profiles(docs.where(~held_out)))
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint beside that of an edited form and the next document's."""
    return fingerprints_of_edits(_documents(spark, tables_dir))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document stands in the packed training sequences."""
    pieces = token_pieces(_documents(spark, tables_dir), os.path.join(_tokenizer_dir(), "word_bpe_49k.json"))
    return place_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = personal_data(_documents(spark, tables_dir).select("doc_id", "text")).select("doc_id", "spans")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    base = ("email", "ip", "card", "phone")
    return found.select(
        "doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(listed(of(*base)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The learnt quality of every document."""
    return quality_scores(_documents(spark, tables_dir))


def fill_in_middle_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is cut for filling in the middle, with digests of the result and of the text restored from it."""
    return fill_in_middle(_documents(spark, tables_dir)).select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("form"), F.col("output")), 256).alias("restored_sha256"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as it stands in web archives written from the pages: stored in full, or as a revisit of another."""
    folder = job_folder(spark, "page-archives")
    files = write_warc(spark.read.parquet(f"{tables_dir}/pages.parquet"), f"{folder}/archives")
    found = captures(read_warc(files).drop("payload")).select(
        F.col("metadata.fields")["page-id"].cast("long").alias("page_id"), "main.payload_bytes", "main.payload_digest",
        F.col("main.type").alias("record_type"))
    return with_original(found, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
