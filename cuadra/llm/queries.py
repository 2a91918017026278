"""Jobs that run each operator over a full table and return one compact, comparable row per item."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.llm.byte_bpe import round_trip
from cuadra.llm.decontamination import find_contamination
from cuadra.llm.html_text import extract_main_text
from cuadra.llm.language import (
    detect_document_languages,
    detect_page_languages,
    is_accepted_language,
)
from cuadra.llm.language_model import fit_language_model
from cuadra.llm.license_rules import FAMILY_RULES, RULES
from cuadra.llm.licenses import scan_licenses
from cuadra.llm.line_dedup import drop_repeated_lines
from cuadra.llm.near_duplicates import find_near_duplicate_groups
from cuadra.llm.quality import fit_quality_model, score_quality
from cuadra.llm.superminhash import SimilarityConfig
from cuadra.llm.tables import (
    ENGLISH_VOCABULARY,
    MULTILINGUAL_VOCABULARY,
    read_table,
    read_vocabulary,
)
from cuadra.llm.token_files import read_token_files, write_token_files
from cuadra.llm.top_k import top_k_by_inner_product
from cuadra.llm.words import text_or_empty
from cuadra.sources.folders import make_scratch_path

GOOD_QUALITY_THRESHOLD = 0.7
# Embeddings are compared in fixed point so that scores and rankings are reproducible across machines.
EMBEDDING_SCALE = 1024


def run_near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 2
) -> DataFrame:
    """Return each document's near-duplicate group at a similarity threshold of 0.8, and whether it is kept."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words)
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def run_nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Find the exact top-k neighbours by inner product for each embedding whose id is a multiple of `query_every`."""

    def to_fixed_point(value: Column) -> Column:
        scaled = value.cast("double") * EMBEDDING_SCALE
        return F.when(F.abs(scaled) < math.inf, F.floor(scaled))

    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", F.transform("embedding", to_fixed_point).alias("embedding")
    )
    return top_k_by_inner_product(
        vectors, vectors.filter(F.col("vec_id") % query_every == 0), k
    )


def run_line_dedup(
    spark: SparkSession, data_dir: str, min_length: int = 10
) -> DataFrame:
    """Drop lines seen in earlier documents, and return each document's line counts and a hash of the remaining text."""
    deduplicated = drop_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), min_length
    )
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained without the labels of the 25% holdout set."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    model = fit_quality_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out), ["n_chars"]
    )
    predicted = (
        (F.col("score") >= GOOD_QUALITY_THRESHOLD).cast("int").alias("predicted")
    )
    return score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def run_token_files(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    vocabulary: str = ENGLISH_VOCABULARY,
    end_id: int = 2,
) -> DataFrame:
    """Write the corpus as binary token files, then read back each document's offset, token count and checksum."""
    folder = folder or make_scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        folder,
        read_vocabulary(vocabulary),
        end_id,
    )
    stored = read_token_files(spark, folder, packed=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def run_contamination(
    spark: SparkSession, data_dir: str, window: int = 10
) -> DataFrame:
    """Report how many of each document's words overlap the benchmark, with a count and hash of the matched items."""
    documents, benchmark = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    items = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return find_contamination(documents, benchmark, window).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def run_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the language of each document (by `doc_id`) and web page (by `page_id`), flagging confident results.

    The documents' `lang` column is used only to train the text model. Documents are classified from their
    text and source, and pages from their main text, markup and URL.
    """
    documents = read_table(spark, data_dir, "documents")
    model = fit_language_model(documents)
    page_languages = detect_page_languages(read_table(spark, data_dir, "pages"), model)
    languages = detect_document_languages(documents, model).unionByName(
        page_languages, allowMissingColumns=True
    )
    return languages.select(
        "doc_id",
        "page_id",
        "lang",
        "confidence",
        "text_lang",
        is_accepted_language().alias("accepted"),
    )


def run_bpe_round_trip(
    spark: SparkSession, data_dir: str, vocabulary: str = MULTILINGUAL_VOCABULARY
) -> DataFrame:
    """Return each document's byte-level BPE token count, with hashes of the token ids and the decoded text."""
    tokenized = round_trip(
        read_table(spark, data_dir, "documents"),
        read_vocabulary(vocabulary),
        packed=True,
    )
    digests = (
        F.sha2(column, 256).alias(f"{column}_sha256") for column in ("ids", "decoded")
    )
    return tokenized.select("doc_id", "n_tokens", *digests)


def run_license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels and where it mentions the four most common licence families.

    These base mentions are always counted and keep their label, even when a more specific rule overrides them.
    """
    family_rule_ids = [RULES.index(rule) for rule in FAMILY_RULES]
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    scanned = scanned.withColumn(
        "base",
        F.filter(
            "detections", lambda detection: detection["rule"].isin(family_rule_ids)
        ),
    )

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first").cast("long").alias("first_word"),
        F.array_max("base.first").cast("long").alias("last_word"),
        format_labels(F.col("base.label")).alias("base_labels"),
        format_labels(F.concat("base.label", "labels")).alias("labels"),
        "score",
    )


def run_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
