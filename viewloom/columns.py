"""Key column names shared across tables and operators."""

USER = "adventurer_id"
ITEM = "content_id"
PUBLISHER = "publisher_id"
METHOD = "method_name"
DAY = "day_number"

# Key columns of an item pair.
SOURCE = "source_id"
TARGET = "target_id"


def get_slot_columns(length: int) -> list[str]:
    """Return the slot column names for a wide-format recommendation list."""
    return [f"rec{slot}" for slot in range(1, length + 1)]
