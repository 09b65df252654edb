"""Runnable training-data jobs: (spark, folder of input tables) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartet.llm.context_tree import score_documents
from quartet.llm.cube_sampling import mix_sources
from quartet.llm.decision_list import apply_quality_rules
from quartet.llm.exact_dedup import mark_exact_duplicates
from quartet.llm.html_text import extract_main_text
from quartet.llm.ngram_join import link_similar_texts
from quartet.llm.packing import pack_documents
from quartet.llm.pairwise_quality import classify_quality
from quartet.llm.record_files import read_token_records, with_token_starts, write_token_records
from quartet.llm.token_alignment import align_tokenizers
from quartet.llm.token_counts import count_tokens
from quartet.session import job_folder
from quartet.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def text_scores(spark: SparkSession, base: str) -> DataFrame:
    """How probable a model of six sevenths of the documents finds each document."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_documents(read_table(spark, base, "documents"), held_out)


def similar_texts(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return link_similar_texts(read_table(spark, base, "documents"), shingle_words=3, percent=90)


def token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Words and tokens of every document."""
    return count_tokens(read_table(spark, base, "documents"),
                        tokenizer_file("piece_bpe_32k.model"))


def exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the copy that stays for its text."""
    return mark_exact_duplicates(read_table(spark, base, "documents"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = pack_documents(read_table(spark, base, "documents"),
                            tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document the weighted mix of sources takes."""
    return mix_sources(read_table(spark, base, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Text measurements of every document and whether the quality rules keep it."""
    checked = apply_quality_rules(read_table(spark, base, "documents"),
                                  read_table(spark, base, "labels"))
    return checked.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                          "n_repeat_words", "base_failed", "kept")


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    return classify_quality(read_table(spark, base, "documents"),
                            read_table(spark, base, "labels"), held_out)


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(read_table(spark, base, "pages"))


def aligned_tokens(spark: SparkSession, base: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    aligned = align_tokenizers(read_table(spark, base, "documents"),
                               tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                          digest.alias("groups_sha256"))


def token_records(spark: SparkSession, base: str) -> DataFrame:
    """Where each document's tokens lie in the record files, as read back from them."""
    folder = job_folder(spark, "token_records")
    index = write_token_records(read_table(spark, base, "documents"),
                                tokenizer_file("word_bpe_49k.json"), folder)
    records = read_token_records(index, folder).select(
        "doc_id", "file", "tokens_before", "offset", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
    return with_token_starts(records, index).select(
        "doc_id", "start", "n_tokens", "ids_crc32", "file", "offset")
