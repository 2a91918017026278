"""Readers for the corpus job inputs: Parquet tables in one directory and vocabulary files in another."""

import os

from pyspark.sql import DataFrame, SparkSession

from cuadra.llm.byte_bpe import Vocabulary

ENGLISH_VOCABULARY = "byte_bpe_50k.json"
MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table: `documents`, `labels`, `benchmark`, `pages` or `embeddings`."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_vocabulary(path: str) -> Vocabulary:
    """Read a vocabulary from an absolute path, or a path relative to the `TOKENIZER_DIR` environment variable."""
    return Vocabulary.read(
        path if os.path.isabs(path) else os.path.join(os.environ["TOKENIZER_DIR"], path)
    )
