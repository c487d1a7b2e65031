"""Corpus pipeline: quality filtering, near-duplicate removal, decontamination, secret redaction and tokenization.

Every stage takes ``(spark, docs, sf_dir)``, processes all input rows, and returns an empty result for empty input.
All stages except the last preserve the input columns, including any extra ones. Rows with duplicate or null ids are
evaluated on their own text. Texts are processed in full and are never truncated or skipped because of their length.
"""

import argparse
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from fairnight.execution import new_scratch_path, session_builder
from fairnight.llm import bpe
from fairnight.llm.decontamination import drop_contaminated
from fairnight.llm.jaccard import SimilarityRule, drop_near_duplicates
from fairnight.llm.quality import drop_low_quality
from fairnight.llm.queries import VOCABULARY_FILE
from fairnight.llm.secret_scan import mask_secrets
from fairnight.llm.tasks import release_session_memory
from fairnight.sources.files import temporary_folder
from fairnight.sources.inputs import Inputs

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_memory_release(work: Stage) -> Stage:
    """Release unused memory before running a stage, so memory usage does not grow over a long session."""

    @wraps(work)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        release_session_memory(spark)
        return work(spark, docs, sf_dir)

    return run_stage


@_with_memory_release
def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive, or outside the perplexity range for its language."""
    return drop_low_quality(docs)


@_with_memory_release
def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id. Texts with no words are always kept."""
    return drop_near_duplicates(docs, SimilarityRule(shingle_words=5, threshold=0.8))


@_with_memory_release
def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Texts with no words are kept."""
    return drop_contaminated(docs, Inputs(spark, sf_dir)["benchmark"])


@_with_memory_release
def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and update ``n_chars`` if present. No rows are dropped, and null text stays null."""
    return mask_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


@_with_memory_release
def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens`` for each row. Null text produces no tokens."""
    tokens_df = bpe.encode(docs, bpe.get_tokenizer_uri(VOCABULARY_FILE))
    return tokens_df.withColumn("n_tokens", size("token_ids").cast("bigint"))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized as Parquet in the shared directory. Only the final output is retained.
    """
    docs = Inputs(spark, sf_dir)["documents"]
    with temporary_folder(spark, "corpus") as scratch_dir:
        output_paths = [
            *(f"{scratch_dir}/{name}" for name, _ in STAGES[:-1]),
            new_scratch_path(spark, "tokens"),
        ]
        for (_, stage), output_path in zip(STAGES, output_paths):
            stage(spark, docs, sf_dir).write.parquet(output_path)
            docs = spark.read.parquet(output_path)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "--input",
        required=True,
        help="a folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument("--output", required=True, help="a new folder for the tokens")
    options = parser.parse_args()
    run(session_builder("corpus-pipeline").getOrCreate(), options.input).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
