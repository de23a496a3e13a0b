"""Input validation and normalization for conversation operators."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from viewloom.sources.tables import require_columns

CONVERSATION_ID = "conv_id"


def select_turns(df: DataFrame) -> DataFrame:
    """Select turns with a non-null ``conv_id``, replacing null ``role`` and ``text`` with empty strings."""
    require_columns(df, [CONVERSATION_ID, "turn", "role", "text"], "conversations")
    string_cols = (
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    )
    return df.filter(col(CONVERSATION_ID).isNotNull()).select(
        CONVERSATION_ID, "turn", *string_cols
    )
