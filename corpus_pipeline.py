"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last preserve their input
columns, including any extra ones, and every stage accepts an empty DataFrame.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from factorloom.llm import mixing, near_duplicates, packing, pii, quality
from factorloom.llm.jobs import DEFAULT_MIX_CONFIG, read_table
from factorloom.llm.pii_examples import generate_labelled_examples
from factorloom.llm.tokens import read_tokenizer
from factorloom.llm.workspace import Workspace, low_resource_conf, prefer_small_batches
from factorloom.session import build_session
from factorloom.sources import storage


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text.

    There is no maximum length, thresholds are inclusive, and duplicate rows get the same result.
    """
    return quality.keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id (nulls last) in each near-duplicate cluster.

    Duplicate rows form one cluster, as do all null and blank texts. Texts are compared in full.
    """
    return near_duplicates.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII in the full text of each document with placeholders and recompute ``n_chars``.

    All rows are preserved, including duplicates. A null text stays null and gets a null length.
    """
    prefer_small_batches(spark)
    redacted_df = pii.redact(docs, pii.train_tagger(generate_labelled_examples(spark)))
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the target source weights. Copies keep their id.

    A null source is its own group, a null text has no words, and duplicate rows share one random
    draw.
    """
    return mixing.mix(docs, DEFAULT_MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, including duplicates, and return segments with their token ids.

    A null or empty text yields only the EOS token, and a long text spans multiple sequences.
    """
    prefer_small_batches(spark)
    return packing.pack_documents(docs, read_tokenizer()).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with low_resource_conf(spark), Workspace(spark) as workspace:
        for _, stage in STAGES:
            docs = workspace.save(stage(spark, docs, sf_dir), replacing=docs)
        workspace.keep(docs)
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, out_dir: str) -> DataFrame:
    """Like ``run``, but checkpoint each stage's output to ``<out_dir>/<stage name>``.

    A checkpoint directory only appears once it is complete, so rerunning an interrupted job with
    the same input and ``out_dir`` resumes from the first missing stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    with low_resource_conf(spark):
        for name, stage in STAGES:
            checkpoint_dir = f"{out_dir}/{name}"
            if not storage.exists(spark, checkpoint_dir):
                with storage.staged(spark, checkpoint_dir) as staging_dir:
                    stage(spark, docs, sf_dir).write.parquet(staging_dir)
            docs = spark.read.parquet(checkpoint_dir)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "out_dir", help="gets a folder per stage; name it again to resume"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    run_with_checkpoints(spark, args.data_dir, args.out_dir)
    for name, _ in STAGES:
        print(f"{name}: {spark.read.parquet(f'{args.out_dir}/{name}').count()} rows")


if __name__ == "__main__":
    main()
