"""Predefined jobs that each apply one operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from factorloom.llm import (
    boilerplate,
    hamming,
    licenses,
    mixing,
    near_duplicates,
    packing,
    pii,
    quality,
    substrings,
    warc,
)
from factorloom.llm.pii_examples import generate_labelled_examples
from factorloom.llm.pii_patterns import BASE_KINDS
from factorloom.llm.tokens import read_tokenizer
from factorloom.sources.storage import make_temp_path

DEFAULT_MIX_CONFIG = mixing.MixConfig(weights=(5, 2, 1), volume=1.5, max_repeats=2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, read them back, and return an index of the pages."""
    archive_dir = out_dir or make_temp_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.index_pages(warc.read_archives(spark, archive_dir)).drop(
        "file", "offset"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with counts and a digest of the pattern-based matches."""

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    tagger = pii.train_tagger(generate_labelled_examples(spark))
    base_spans = F.filter("spans", lambda span: span["base"])
    return pii.find_personal_data(
        read_table(spark, data_dir, "documents"), tagger
    ).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2,048 tokens, and list each chunk with a checksum."""
    chunks = packing.pack_documents(
        read_table(spark, data_dir, "documents"), read_tokenizer()
    )
    placement_columns = "doc_tokens", "sequence_id", "offset", "size_class"
    return chunks.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), *placement_columns
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbors of every 50th embedding by Hamming distance of sign bits."""
    embeddings = read_table(spark, data_dir, "embeddings")
    code = hamming.sign_code(col("embedding"))
    codes = embeddings.select(col("vec_id").alias("id"), code.alias("code"))
    return hamming.find_nearest_codes(codes, codes.filter("id % 50 = 0"), k=10)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the default source mix."""
    return mixing.compute_copy_counts(
        read_table(spark, data_dir, "documents"), DEFAULT_MIX_CONFIG
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    texts = boilerplate.extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return texts.select(
        "page_id", "url", "text", n_chars, "n_template_words", "n_marked_words"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated passages of 35 or more words, and return a digest of the remaining text."""
    deduplicated = substrings.remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), window=35
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses that each document declares."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for each document and evaluate the quality rules."""
    return quality.assess_quality(read_table(spark, data_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster."""
    return near_duplicates.find_duplicate_clusters(
        read_table(spark, data_dir, "documents")
    )
