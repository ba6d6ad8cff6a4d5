"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, folder)``,
works on what the step before has kept, and returns a table with the columns
of ``documents``; the last one returns the packing. ``folder`` holds the input
tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm import line_dedup, sequence_packing, simhash_dedup, source_mixing, toxicity
from podium.llm.common import read, reliable
from podium.llm.queries import END_OF_DOCUMENT, tokenizer_file, toxicity_model


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score under one half for toxicity."""
    scored = toxicity.score(docs, toxicity_model(docs, read(spark, folder, "labels")))
    return scored.where("toxicity < 0.5").select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that five or more sources share."""
    short = line_dedup.remove_shared_lines(docs).select(*docs.columns)
    return short.withColumn("n_chars", F.char_length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as a 1:2:3 mix of the sources takes them."""
    return source_mixing.take_mix(docs, source_mixing.mix_sources(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1024 tokens."""
    return sequence_packing.pack_documents(docs, tokenizer_file(), END_OF_DOCUMENT)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``. What a stage keeps is written to the
    shared checkpoint folder before the next one reads it, more than once."""
    docs = read(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = reliable(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
