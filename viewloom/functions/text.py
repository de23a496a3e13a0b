"""Tokenization of free text."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, regexp_extract_all

# A word is a run of two or more letters, digits or underscores, in any Unicode script.
WORD_PATTERN = r"[\p{L}\p{N}_]{2,}"


def words(text: Column) -> Column:
    """Tokenize text into lowercase words, preserving their order."""
    return regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)
