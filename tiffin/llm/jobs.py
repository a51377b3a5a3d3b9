"""One entry point per corpus job, taking (spark, base_dir).

Each reads its table from ``<base_dir>/<table>.parquet``, runs its operator with the settings
used in production and returns the whole result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm import (
    bpe,
    fill_in_middle,
    language,
    licenses,
    main_text,
    near_duplicates,
    neighbours,
    packing,
    personal_data,
    quality,
    simhash,
    toxicity,
)
from tiffin.llm.columns import written
from tiffin.session import run_folder

# Bytes of text in one training sequence.
SEQUENCE_BYTES = 8_192


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def pack_training_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents packed into sequences of 8 KiB, near-duplicates and equal sources kept apart."""
    return packed_sequences(_table(spark, base_dir, "documents"))


def packed_sequences(docs: DataFrame) -> DataFrame:
    """``docs`` packed by bytes of text; near-duplicates never share a sequence."""
    # Keys can be null or repeated with another text, which a hash of both tells apart.
    rows = docs.select("doc_id", "source", "text", F.xxhash64("doc_id", "text").alias("row"))
    groups = near_duplicates.near_duplicate_components(rows, "row").where("n_shingles > 0")
    sized = rows.select("doc_id", "source", "row", F.octet_length("text").alias("size"))
    grouped = written(
        sized.join(groups.select("row", "component_id").distinct(), "row", "left"), run_folder(docs.sparkSession, "packing"), "documents"
    )
    return packing.pack_documents(grouped, SEQUENCE_BYTES, "doc_id", F.col("size"), F.col("source"), F.col("component_id"))


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spans of personal data in every document, with a digest of those of the fixed patterns."""
    found = personal_data.find_personal_data(_table(spark, base_dir, "documents"))
    counts = [f"n_{kind}" for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2("base", 256).alias("base_sha256"), "spans")


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of what they decode to.

    The vocabulary is ``byte_bpe_multi_50k.tiktoken`` in the folder that ``TOKENIZER_DIR`` names.
    """
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return _table(spark, base_dir, "documents").select("doc_id", bpe.token_digests(F.col("text"), ranks).alias("t")).select("doc_id", "t.*")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, distances from ordinary prose and verdict of every document."""
    return quality.quality_report(_table(spark, base_dir, "documents"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is never learned from."""
    docs = _table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    prototypes = language.fit_languages(docs.where(~held_out))
    predicted = language.predicted_language(F.col("text"), prototypes)
    return docs.select("doc_id", held_out.alias("held_out"), predicted.alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score")
    )


def near_duplicates_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document."""
    return near_duplicates.near_duplicate_components(_table(spark, base_dir, "documents"))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    docs = _table(spark, base_dir, "documents")
    return docs.select("doc_id", licenses.license_notices(F.col("text")).alias("l")).select("doc_id", "l.*")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected severity of abuse in every document (0 to 2), learned from ``labels``.

    From an expected severity of 0.5 on a document counts as toxic.
    """
    docs = _table(spark, base_dir, "documents")
    # The few texts to learn from are chosen by their labels, so that no other text is moved.
    labels = toxicity.chosen(_table(spark, base_dir, "labels").select("doc_id", "toxic").where("toxic is not null"), "doc_id")
    labelled = written(docs.select("doc_id", "text").join(labels, "doc_id"), run_folder(spark, "toxicity"), "labelled")
    model = toxicity.fit_severity(toxicity.grades_from_labels(labelled))
    severity = toxicity.expected_severity(F.col("text"), model).alias("severity")
    return docs.select("doc_id", severity).withColumn("toxic", F.col("severity") >= 0.5)


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = _table(spark, base_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, F.col("vec_id") % 50 == 0, 5)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract_main_text(_table(spark, base_dir, "pages"))


def fill_in_middle_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each document is cut for fill-in-the-middle training, and digests of the example and of its text."""
    made = fill_in_middle.fill_in_middle(_table(spark, base_dir, "documents"))
    restored = fill_in_middle.restored_text(F.col("output"), F.col("form"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"),
    )


def near_copies_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and component of near copies of every document."""
    found = simhash.simhash_components(_table(spark, base_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
