"""From raw documents to training tokens, in five stages.

Each stage is a function of ``(spark, docs, data_dir)``.  Its result is written
to the cluster's shared store and read again as the next stage's ``docs``.  All
but the last return the columns of ``documents``.

Defined results: rows with null or repeated ids are judged, kept and drawn one
by one; a null text counts as empty; an empty table passes through all stages;
other columns are carried along, but none may be named ``_key``, ``_draw`` or
``_shard``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripspark.llm import byte_bpe, exact_dedup, jaccard_join, mixing, quality_classifier
from tripspark.llm.cells import by_ids
from tripspark.llm.jobs import quality_labels, tokenizer_file
from tripspark.llm.tables import read_table, written


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``_key`` that no two rows share: the ``doc_id``, or
    where one is null or repeated, a stored number for every row."""
    shared = docs.groupBy("doc_id").agg(F.count("*").alias("rows")).where("doc_id is null or rows > 1")
    if shared.isEmpty():
        return docs.withColumn("_key", F.col("doc_id"))
    return written(docs.withColumn("_key", F.monotonically_increasing_id()), "pipeline-keyed")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose ``_key`` isn't among ``dropped``, without that column."""
    return by_ids(docs, dropped.select("_key"), "left_anti", "_key").drop("_key")


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the co-trained classifier takes for good ones.  A label
    counts for every row with its ``doc_id``."""
    keyed = _keyed(docs)
    labels = quality_labels(spark, data_dir).withColumnRenamed("id", "doc_id")
    labels = by_ids(keyed.select("doc_id", F.col("_key").alias("id")), labels, "inner", "doc_id").select("id", "good")
    return _without(keyed, quality_classifier.classify(keyed, labels, "_key").where("not kept"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with equal texts."""
    keyed = _keyed(docs)
    return _without(keyed, exact_dedup.exact_duplicates(keyed, "_key").where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest key."""
    keyed = _keyed(docs)
    return _without(keyed, jaccard_join.near_duplicates(keyed, "_key").where("component_id <> _key"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, by shard, shuffled within each."""
    keyed = _keyed(docs)
    drawn = mixing.mix(keyed, "_key").where("size(shards) > 0").select("_key", F.posexplode("shards").alias("_draw", "_shard"))
    return (by_ids(keyed, drawn, "inner", "_key").repartition("_shard")
            .sortWithinPartitions("_shard", F.xxhash64("_key", "_draw")).select(docs.columns))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's byte-level BPE token ids."""
    return byte_bpe.encode(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("byte-level BPE encoding and decoding", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stages applied to the folder's ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), "pipeline-" + name.replace(" ", "-"))
    return docs
