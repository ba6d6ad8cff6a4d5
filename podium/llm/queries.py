"""The corpus operators over a folder of input tables.

Each function takes ``(spark, folder)``. ``folder`` holds ``documents``,
``labels``, ``pages`` and ``embeddings``, one Parquet table each.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm import (
    centroid_clustering,
    html_extraction,
    language_id,
    line_dedup,
    lm_scoring,
    minhash_dedup,
    nearest_neighbours,
    sequence_packing,
    simhash_dedup,
    source_mixing,
    token_alignment,
    toxicity,
)
from podium.llm.common import read

#: Closes every document in a training sequence.
END_OF_DOCUMENT = 2


def tokenizer_file() -> str:
    """Ranks of the byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def piece_file() -> str:
    """Model of the piece tokenizer in the same folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def held_out() -> F.Column:
    """True for the fifth of the documents that no classifier learns from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0


def shared_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that five or more sources share."""
    return line_dedup.remove_shared_lines(read(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a 1:2:3 mix of the sources takes from each document."""
    mix = source_mixing.mix_sources(read(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Neighbours:
    """Examples from the labelled documents outside the held-out fifth."""
    learnt = labels.where(~held_out()).select("doc_id", F.col("toxic").alias("label"))
    return toxicity.fit(docs, learnt)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with the labelled examples nearest to it."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, toxicity_model(docs, read(spark, folder, "labels")))
    predicted = (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), predicted, "evidence")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near-duplicates."""
    groups = simhash_dedup.near_duplicates(read(spark, folder, "documents"))
    fingerprint = F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1024 tokens."""
    return sequence_packing.pack_documents(read(spark, folder, "documents"), tokenizer_file(), END_OF_DOCUMENT)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang")
    network = language_id.fit(docs.where(~held_out()))
    found = language_id.predict(docs.select("doc_id", "text"), network)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    texts = html_extraction.extract_text(read(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much more every document resembles well-rated ones than the corpus.

    The target model learns from the documents rated good outside the
    held-out fifth, the background model from all documents.
    """
    docs = read(spark, folder, "documents").select("doc_id", "text")
    good = read(spark, folder, "labels").where("quality = 1").where(~held_out()).select("doc_id")
    # The ids grow with the corpus, so they are never broadcast: one plan at every size.
    models = lm_scoring.fit(docs.join(good.hint("shuffle_hash"), "doc_id", "left_semi"), docs)
    return lm_scoring.score(docs, models).drop("text")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth vector."""
    vectors = read(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How every document's tokens line up between two tokenizers."""
    return token_alignment.align_tokens(read(spark, folder, "documents"), tokenizer_file(), piece_file())


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's cluster among 40, with a hash that identifies the centroid."""
    clusters = centroid_clustering.cluster(read(spark, folder, "embeddings"))
    centroid = F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256")
    return clusters.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", centroid)


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of texts that share four fifths of their shingles."""
    return minhash_dedup.near_duplicates(read(spark, folder, "documents"))
