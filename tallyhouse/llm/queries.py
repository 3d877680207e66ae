"""Queries that apply the corpus operators to a data directory and return compact summary columns.

The directory contains `<name>.parquet` for `documents` (doc_id, text, lang), `labels` (doc_id,
quality), `benchmark` (item_id, text) and `embeddings` (vec_id, embedding).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from tallyhouse.llm import chat, katz, language, neighbours, quality
from tallyhouse.llm.decontamination import mark_contamination
from tallyhouse.llm.packing import SEQUENCE_TOKENS, pack_pieces
from tallyhouse.llm.reply_trees import chain_turns
from tallyhouse.llm.sharding import assign_shards
from tallyhouse.llm.simhash import group_near_duplicates
from tallyhouse.llm.substrings import mark_duplicate_spans
from tallyhouse.llm.tokens import tokenize_into_chunks
from tallyhouse.sources.files import escape_glob

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 0
NEIGHBOURS = 5
QUERY_ID_INTERVAL = 50
QUALITY_THRESHOLD = 0.7
SHARDS = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize with the standard tokenizer in `tokenizer_dir` (default: $TOKENIZER_DIR)."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return tokenize_into_chunks(docs, path, SEQUENCE_TOKENS, EOS_TOKEN_ID)


def _is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the one fold out of `num_folds` held out from training."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(2)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(4)
    predictions = language.identify_languages(
        docs, language.train_identifier(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document log10 probabilities under a trigram model trained on 6/7 of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(7)
    return katz.score_corpus(docs, ~held_out).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each piece's position in the training sequences and a checksum of its token ids."""
    pieces = tokenize_into_pieces(read_table(spark, data_dir, "documents"))
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words duplicated from earlier documents and hash the remaining text."""
    marked = mark_duplicate_spans(read_table(spark, data_dir, "documents"))
    normalized_text = trim(regexp_replace("kept_text", r"[\t-\r ]{2,}|[\t-\r]", " "))
    digest = sha2(coalesce(normalized_text, lit("")), 256)
    return marked.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 5 nearest neighbours of each id divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_ID_INTERVAL == 0)
    index = neighbours.build_index(vectors)
    # Tune on a sample of all vectors, since a small table has too few queries to measure recall.
    ratio = neighbours.tune_pruning_ratio(index, vectors, NEIGHBOURS)
    return neighbours.search(index, queries, NEIGHBOURS, ratio)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is good, holding out a quarter of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(4)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scored = quality.score_quality(docs, quality.train_quality_model(docs, labels))
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format linear conversations, then parse and hash the resulting turns and target text."""
    formatted = col("formatted")
    parsed = chat.format_conversations(chain_turns(turns)).select(
        "conv_id",
        chat.parse_turns(formatted).alias("turns"),
        chat.extract_target_text(formatted, col("loss_spans")).alias("learned"),
        length(formatted).cast("long").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("learned").cast("long").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id among its near duplicates."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot.

    Shards are balanced by row count. Adding a shard would require a full reassignment.
    """
    text = coalesce("text", lit(""))
    return assign_shards(read_table(spark, data_dir, "documents"), SHARDS).select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the leaked item ids."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return mark_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )
