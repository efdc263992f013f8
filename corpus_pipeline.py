"""Pipeline that converts raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the input tables. Every stage except the
last preserves the columns of `docs`, including any extra ones. All stages accept empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.llm import queries
from tapeline.llm.columns import (
    row_order,
    text_or_empty,
    alias_to_placeholders,
    restore_column_names,
    word_count,
)
from tapeline.llm.line_dedup import drop_boilerplate
from tapeline.llm.mixing import mix_by_curriculum
from tapeline.llm.simhash import drop_near_duplicates
from tapeline.session import build_session
from tapeline.sources.workspace import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the toxicity model on the documents and their labels, and drop the documents classified as toxic.

    Null text is scored as an empty string, and duplicate rows get the same prediction.
    """
    return queries.toxicity_model(docs, sf_dir).keep_clean(docs)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines and recompute `n_chars` for the documents that changed.

    No rows are dropped, even if their text becomes empty. Null text stays null, and null sources form one group.
    """
    aliased_df = alias_to_placeholders(
        docs, **{name: F.col(name) for name in ("doc_id", "source", "text", "n_chars")}
    )
    cleaned_df = drop_boilerplate(aliased_df, F.col("source"))
    n_chars = F.when(F.col("dropped_lines") > 0, F.char_length("text")).otherwise(
        F.col("n_chars")
    )
    return restore_column_names(
        cleaned_df.withColumn("n_chars", n_chars), docs, "text", "n_chars"
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the row with the smallest ID in each near-duplicate cluster.

    Exact duplicates fall into the same cluster. All texts that are null or have no words also form one cluster.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents in curriculum order, each sampled zero, one or two times.

    Documents without words are never sampled. The null source is weighted like any other.
    """
    df = alias_to_placeholders(
        docs,
        doc_id=F.col("doc_id"),
        source=F.col("source"),
        size=word_count(text_or_empty()),
    )
    return restore_column_names(
        mix_by_curriculum(
            df, queries.scheduled_targets(df, F.col("size")), F.col("size")
        ),
        docs,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a training sequence.

    Sequence numbers follow the input row order, so ascending order preserves the curriculum. An upsampled document
    is packed once per copy. Null or empty text is encoded as just the end-of-document token.
    """
    return queries.packing_plan(docs, row_order(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `sf_dir/documents.parquet`. Each result is written to the shared folder and read back."""
    return _apply_stages(STAGES, spark, sf_dir)


def run_to_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the sequences described by the output of `run`, one row per sequence with its token IDs."""
    mixed_df = _apply_stages(STAGES[:-1], spark, sf_dir)
    return queries.training_sequences(mixed_df, row_order(mixed_df))


def _apply_stages(stages: list, spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = queries.load_documents(spark, sf_dir)
    for name, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack a corpus."
    )
    parser.add_argument(
        "--tables",
        required=True,
        help="folder that holds documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="new Parquet folder for the packed pieces"
    )
    parser.add_argument(
        "--sequences",
        action="store_true",
        help="write whole sequences with their token ids instead",
    )
    args = parser.parse_args()
    job = run_to_sequences if args.sequences else run
    job(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
