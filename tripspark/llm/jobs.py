"""The corpus operators applied to a folder's tables.

Each job is a function of ``(spark, data_dir)`` that covers the whole
``documents`` table.  ``tokenizers`` names the folder of tokenizer files,
which every executor must see; it defaults to ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripspark.llm import (byte_bpe, collocations, exact_dedup, jaccard_join, line_dedup, mixing, personal_data, quality_classifier,
                           quality_rules, token_counts, token_files, web_archives)
from tripspark.llm.cells import by_ids
from tripspark.llm.tables import read_table, written
from tripspark.session import new_run_dir

#: Token that ends a document in token files.
END_ID = 2


def tokenizer_file(name: str, tokenizers: str | None = None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, good`` of the labelled documents."""
    return read_table(spark, data_dir, "labels").select(F.col("doc_id").alias("id"), (F.col("quality") == 1).alias("good"))


def byte_bpe_digests(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Per document, the number of its byte-level BPE tokens, and SHA-256 of
    the ids (decimal, joined by spaces) and of the bytes they decode to."""
    coded = byte_bpe.encode(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken", tokenizers),
                            decoded=True)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the counts behind the quality rules and their verdict."""
    return quality_rules.apply_rules(read_table(spark, data_dir, "documents"), quality_labels(spark, data_dir))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the lines that nearly repeat an earlier line of the corpus."""
    return line_dedup.duplicate_lines(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its group of near duplicates."""
    return jaccard_join.near_duplicates(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its quality score and whether it is kept."""
    return quality_classifier.classify(read_table(spark, data_dir, "documents"), quality_labels(spark, data_dir))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, which row stays of those with the same text."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words the mix of sources takes."""
    return mixing.mix(read_table(spark, data_dir, "documents"))


def token_file_contents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Writes the corpus as token files, and reads back each document's place,
    length and checksum (CRC-32 of its ids as little-endian 32-bit numbers)."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json", tokenizers),
                                  path, END_ID)
    return token_files.read_token_files(spark.read.parquet(path)).select(
        "doc_id", "start", F.expr("octet_length(tokens) div 4").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))


def unigram_token_counts(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Per document, its tokens under a unigram tokenizer."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"),
                                     tokenizer_file("byte_bpe_50k.tiktoken", tokenizers))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the number of fixed-form identifiers by kind, SHA-256 of
    their spans, and all spans, found by context or not, as ``kind:start:end``
    joined by commas."""
    seeds = F.filter("spans", lambda s: s["seed"])

    def listed(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(seeds, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return personal_data.find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id", *map(count, personal_data.KINDS), F.sha2(listed(seeds), 256).alias("base_sha256"), listed("spans").alias("spans"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the folder's ``pages`` as web archives and reads them back: per
    page, its content's length and SHA-256, and the page that it repeats."""
    pages, path = read_table(spark, data_dir, "pages"), new_run_dir(spark, "web-archives")
    web_archives.write_archives(pages, path)
    kind = pages.schema["page_id"].dataType
    found = written(web_archives.read_archives(spark, path).select(
        F.col("id").cast(kind).alias("page_id"), F.octet_length("payload").cast("long").alias("own_bytes"), "payload_digest",
        "record_type", F.col("refers_to").cast(kind).alias("refers_to")), "archived-pages")
    # A revisit's content is that of the response it refers to.
    repeated = found.select("refers_to").distinct().dropna()
    lengths = by_ids(found.where("record_type = 'response'").withColumn("refers_to", F.col("page_id")), repeated, "left_semi", "refers_to")
    lengths = lengths.groupBy("refers_to", "payload_digest").agg(F.first("own_bytes").alias("first_bytes"))
    return by_ids(found, written(lengths, "archived-lengths"), "left", ["refers_to", "payload_digest"]).select(
        "page_id", F.coalesce("own_bytes", "first_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's phrases that occur far more often than their parts would let expect."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))
