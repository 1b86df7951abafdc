"""Turn raw documents into packed training sequences: ``python corpus_pipeline.py DATA OUTPUT``.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels``
and ``benchmark`` tables. All stages but the last preserve the columns of ``docs``, whatever their
names. Null text is treated as empty and stays null, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corridora.functions.columns import make_unique_name
from corridora.llm.decontamination import drop_contaminated
from corridora.llm.packing import split_into_pieces, pack_pieces
from corridora.llm.pii import fit_span_classifier, mask_personal_data
from corridora.llm.queries import read_corpus, toxicity_model
from corridora.llm.simhash import drop_near_duplicates
from corridora.llm.tokens import encode_documents
from corridora.llm.toxicity import drop_toxic
from corridora.session import build_session, new_scratch_path
from corridora.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the labelled documents."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicate documents, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or slightly edited."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute ``n_chars``, if present, for rows whose text changed."""
    classifier = fit_span_classifier(docs)
    if "n_chars" not in docs.columns:
        return mask_personal_data(docs, classifier)
    original_col = make_unique_name("original", docs.columns)
    masked_df = mask_personal_data(
        docs.withColumn(original_col, F.col("text")), classifier
    )
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    n_chars = F.when(F.col("text") != F.col(original_col), length).otherwise(
        F.col("n_chars")
    )
    return masked_df.withColumn("n_chars", n_chars).drop(original_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each document chunk and its position in a packed sequence."""
    return pack_pieces(split_into_pieces(encode_documents(docs))).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the stages on ``documents`` in order, each reading the previous stage's saved output.

    Outputs are written to ``output_dir/<stage>`` as Parquet. ``output_dir`` defaults to a new
    directory under ``spark.checkpoint.dir``.
    """
    output_dir = output_dir or new_scratch_path(spark)
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Filter, mask and pack a corpus.")
    parser.add_argument(
        "data", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the result of every stage")
    arguments = parser.parse_args()
    run_pipeline(build_session(), arguments.data, arguments.output)
