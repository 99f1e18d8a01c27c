"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return the columns of ``docs``, recomputing ``n_chars`` if they modify the text.
The quality stage drops null and empty texts, and the near-duplicate stage drops duplicate rows.
Nulls in other columns pass through. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import jobs, pii, quality, simhash, toxicity
from riskloom.sources.sinks import write_table
from riskloom.sources.tables import DataFolder
from riskloom.sources.workspace import resolve_output_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return toxicity.drop_toxic(
        docs, jobs.train_toxicity_model(DataFolder(spark, sf_dir))
    )


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove low-quality lines and drop short, repetitive or mostly low-quality documents."""
    return _recompute_char_count(quality.clean_documents(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=2)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII (addresses and account numbers) with placeholders. No documents are dropped."""
    return _recompute_char_count(pii.mask_pii(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents, returning one row per chunk with its ids and position."""
    return jobs.pack_for_training(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", clean_lines),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output to ``NAME.parquet``."""
    output_folder = resolve_output_folder(spark, output_dir)
    docs = DataFolder(spark, sf_dir).table("documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), output_folder, name)
    return docs


def _recompute_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )
