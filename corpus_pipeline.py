"""From raw documents to token ids: language ID, line dedup, near-dedup, decontamination and encoding.

Each stage takes the SparkSession, the previous stage's output and the table directory.
All stages except the last preserve their input columns, including extra ones. Empty input yields empty output.

    spark-submit corpus_pipeline.py TABLE_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.llm.byte_bpe import round_trip
from cuadra.llm.decontamination import drop_contaminated
from cuadra.llm.language import filter_by_language
from cuadra.llm.language_model import fit_language_model
from cuadra.llm.line_dedup import drop_repeated_lines
from cuadra.llm.near_duplicates import drop_near_duplicates
from cuadra.llm.tables import MULTILINGUAL_VOCABULARY, read_table, read_vocabulary
from cuadra.operators.lineage import snapshot
from cuadra.session import build_session


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the corpus languages. Null and empty texts are dropped."""
    return filter_by_language(
        docs, fit_language_model(read_table(spark, sf_dir, "documents"))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in an earlier document, and recompute `n_chars` for modified documents.

    A document is dropped if the removal leaves only whitespace. Rows with a null id pass through unchanged.
    """
    deduped = drop_repeated_lines(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("rest"))
    )
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(
        F.col("rest.n_chars")
    )
    updated_cols = {"text": F.col("text"), "n_chars": n_chars}
    remaining = deduped.filter((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S"))
    return remaining.select(
        [
            updated_cols.get(name, F.col("rest")[name]).alias(name)
            for name in docs.columns
        ]
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (five-word shingles, 0.8 similarity threshold).

    Texts without words and rows with a null id are never clustered.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into `doc_id`, `n_tokens`, `ids` and a `lossless` round-trip flag. Null text has no ids."""
    return round_trip(docs, read_vocabulary(MULTILINGUAL_VOCABULARY)).drop("decoded")


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing intermediate results as Parquet in shared cluster storage."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, final_stage = (stage for _name, stage in STAGES)
    for stage in filter_stages:
        docs = snapshot(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "table_dir",
        help="the folder that holds documents.parquet and benchmark.parquet",
    )
    parser.add_argument("output_dir", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.table_dir).write.parquet(arguments.output_dir)
