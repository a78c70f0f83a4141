"""The corpus pipeline: from raw documents to the token ids of a training mix.

Each stage takes ``(spark, docs, tables_dir)`` and returns the rows that go on:
documents that pass the quality rules, documents that the learned classifier
accepts, one document of each group of near-duplicates, the blocks of text that
the source mix draws from them, and at last the piece ids of each block.

Rows with equal ``doc_id`` are one document: the first two stages keep or drop
them together, and the third leaves one.  From the fourth stage on ``doc_id`` is
the block's place in the mix.  Rows without ``doc_id`` cannot be
traced and end at the first stage.  An empty table passes through as one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapline.llm import divergence, mixing, pieces, ranking, simhash
from tapline.session import new_workspace
from tapline.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop short, repetitive and odd texts (``tapline.llm.divergence``)."""
    return docs.join(divergence.quality_verdicts(docs).where("kept"), "doc_id", "left_semi")


def quality_classifier(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts that the preference ranking puts below its cut (``tapline.llm.ranking``).

    It learns from all labelled documents, those that the rules dropped included.
    """
    labels = read_table(spark, tables_dir, "labels").where(~ranking.held_out("doc_id", 5, 0))
    learned = ranking.learn_ranking(read_table(spark, tables_dir, "documents"), labels)
    return docs.join(ranking.quality_scores(docs, learned).where("predicted = 1"), "doc_id", "left_semi")


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-duplicates (``tapline.llm.simhash``)."""
    first = simhash.near_duplicates(docs).where("doc_id = component_id")
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draw whole blocks of each source to its target weight (``tapline.llm.mixing``)."""
    return mixing.mixed_documents(docs)


def piece_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the mixed texts (``tapline.llm.pieces``)."""
    return pieces.encode_documents(docs, pieces.model_file())


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("near-duplicates", near_duplicates),
    ("source mix", source_mix),
    ("piece ids", piece_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written as Parquet to the shared folder and read again by the next."""
    folder = new_workspace(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
