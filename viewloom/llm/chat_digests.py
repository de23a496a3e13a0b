"""Content digests for validating transcripts against their source turns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat,
    length,
    lit,
    sha2,
    transform,
)

from viewloom.llm.chat import merge_segments, extract_trained_texts, parse_turns
from viewloom.llm.conversations import CONVERSATION_ID


def digest_transcripts(segments: DataFrame) -> DataFrame:
    """Compute counts and digests for each conversation using only its transcript and loss mask.

    Returns one row per ``conv_id`` with ``n_turns``, ``turns_sha256`` (over every turn's role and text,
    each followed by a newline), ``loss_chars`` and ``loss_sha256`` (over all trained text), and
    ``formatted_chars``. With no trained text, the loss columns are 0 and the digest of the empty string.
    A null transcript produces null metrics, and empty input produces no rows.

    SHA-256 digests cannot be merged across segments, so each full transcript must fit in one row.
    """
    trained_text = array_join(
        extract_trained_texts(col("transcript"), col("loss_spans")), ""
    )
    merge_exprs = {
        name: array_join(f"segments.{name}", "") for name in ("transcript", "trained")
    }
    merged_df = merge_segments(
        segments.withColumn("trained", trained_text), merge_exprs
    )
    newline = lit("\n")
    lines = transform(
        "turns", lambda turn: concat(turn["role"], newline, turn["text"], newline)
    )
    return merged_df.withColumn("turns", parse_turns(col("transcript"))).select(
        CONVERSATION_ID,
        array_size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        length("transcript").cast("long").alias("formatted_chars"),
    )
