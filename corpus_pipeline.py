"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the data directory. All but the last
preserve their input columns, whatever their names. Every stage processes texts without truncation
and returns an empty DataFrame for empty input.
"""

import argparse
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from tallyhouse.llm.decontamination import remove_contamination
from tallyhouse.llm.language import drop_rejected, train_identifier
from tallyhouse.llm.packing import pack_pieces
from tallyhouse.llm.queries import read_table, tokenize_into_pieces
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.llm.substrings import remove_duplicate_spans
from tallyhouse.llm.tasks import low_disk_write_conf
from tallyhouse.session import get_session
from tallyhouse.sources import files
from tallyhouse.sources.scratch import materialize_with_cleanup, release, scratch_scope

log = logging.getLogger(__name__)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the `lang` labels and drop documents that match none of them.

    Null texts and texts without letters are also dropped. Rows are not dropped for having a null
    `lang` or id, or for being duplicates.
    """
    return drop_rejected(docs, train_identifier(docs))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each near-duplicate cluster.

    Exact duplicates share a cluster, as do all null and empty texts.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 50+ words that also occur in a lower-id document, and recompute `n_chars`.

    Documents with no words left are dropped. Null texts, rows with null ids and spans repeated
    under a single id are preserved.
    """
    deduplicated = remove_duplicate_spans(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return deduplicated.withColumn("n_chars", coalesce(length, "n_chars"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item or contain a shorter item in full.

    Null and empty texts are preserved, and ids are ignored.
    """
    return remove_contamination(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its `token_ids`, `sequence_id` and `offset`.

    Every row is packed, including duplicates and rows with null ids. A null or empty text yields
    only the end-of-text token.
    """
    return pack_pieces(tokenize_into_pieces(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    for _, stage in STAGES:
        with low_disk_write_conf(spark):
            docs = materialize_with_cleanup(stage, spark, docs, sf_dir)
        release(*previous_outputs)
        previous_outputs = [docs]
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """Run the pipeline like `run`, checkpointing stages in `folder` and skipping completed ones.

    Output is staged in `_unfinished` and moved to `<folder>/<stage name>` once complete, so an
    interrupted run resumes at the incomplete stage. Its partial output stays in `_unfinished`.
    Use a new `folder` when the input documents change.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        staging_path = f"{folder}/_unfinished/{name}-{uuid.uuid4().hex}"
        if not files.exists(spark, path):
            with scratch_scope(), low_disk_write_conf(spark):
                stage(spark, docs, sf_dir).write.parquet(staging_path)
            files.move(spark, staging_path, path)
        docs = spark.read.parquet(files.escape_glob(path))
        log.info("%s: %d rows", name, docs.count())
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a text corpus."
    )
    parser.add_argument(
        "data", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "results", help="the folder for each stage's result; reuse it to resume"
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    run_with_checkpoints(get_session(), args.data, args.results)


if __name__ == "__main__":
    main()
