"""Export the card dimension for analysts, with masked card numbers and no security codes."""

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, length, lpad, right, sha2, unhex, when

from tallyhouse.functions.text import null_if_empty
from tallyhouse.schemas import LONG, MONEY, TEXT, TableSpec
from tallyhouse.sources import files
from tallyhouse.sources.scratch import create_small_df

VISIBLE_DIGITS = 4

MASKED_CARDS = TableSpec(
    "export",
    "masked_cards",
    dict(
        id=LONG,
        client_id=LONG,
        card_brand=TEXT,
        card_type=TEXT,
        masked_number=TEXT,
        card_token=TEXT,
        credit_limit=MONEY,
        card_on_dark_web=TEXT,
        issuer_bank_name=TEXT,
    ),
)


def hmac_sha256(spark: SparkSession, message: Column, secret: bytes) -> Column:
    """Return the hex-encoded HMAC-SHA-256 (RFC 2104) of `message`.

    The key is passed as a one-row table, as a literal would leak into query plans and event logs.
    """
    block_size = hashlib.sha256().block_size
    key = (
        hashlib.sha256(secret).digest() if len(secret) > block_size else secret
    ).ljust(block_size, b"\0")
    pads = [bytes(byte ^ pad for byte in key) for pad in (0x36, 0x5C)]
    padded_keys = create_small_df(spark, [(pads,)], "pads array<binary>").scalar()
    inner_hash = unhex(sha2(concat(padded_keys[0], message.cast("binary")), 256))
    return sha2(concat(padded_keys[1], inner_hash), 256)


def mask_cards(cards: DataFrame, secret: bytes) -> DataFrame:
    """Mask all but the last four characters of each card number and add a token as a join key.

    Tokens are deterministic per secret. Numbers of four characters or fewer are fully masked.
    """
    if not secret:
        raise ValueError(
            "Card tokens need a secret: without one, numbers can be found by trial."
        )
    card_number = null_if_empty(col("card_number"))
    visible_length = when(
        length(card_number) > VISIBLE_DIGITS, VISIBLE_DIGITS
    ).otherwise(0)
    return cards.withColumns(
        {
            "masked_number": lpad(
                right(card_number, visible_length), length(card_number), "*"
            ),
            "card_token": hmac_sha256(cards.sparkSession, card_number, secret),
        }
    ).select(*MASKED_CARDS.columns)


def get_export_path(destination: str) -> str:
    """Return the path of the plain Parquet directory that analysts read."""
    return f"{destination}/{MASKED_CARDS.name}"


def export_masked_cards(cards: DataFrame, destination: str, secret: bytes) -> DataFrame:
    """Overwrite the export at `get_export_path` with one row per card, and read it back.

    The new export is staged and then swapped in, so a failed write leaves the previous export
    intact. The previous export is archived under `_replaced`, outside the analysts' directory.
    """
    spark = cards.sparkSession
    export_path = get_export_path(destination)
    run_id = uuid.uuid4().hex
    staging_path = f"{destination}/_staged/{run_id}"
    mask_cards(cards, secret).write.parquet(staging_path)
    if files.exists(spark, export_path):
        files.move(spark, export_path, f"{destination}/_replaced/{run_id}")
    files.move(spark, staging_path, export_path)
    return spark.read.schema(MASKED_CARDS.schema).parquet(
        files.escape_glob(export_path)
    )
