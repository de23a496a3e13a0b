"""Declared schemas of the input tables."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_DATE_FIELDS = {"year": _INT, "month": _TEXT, "day_of_month": _INT}


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "content_views": _schema(
        view_id=_LONG,
        adventurer_id=_TEXT,
        content_id=_TEXT,
        publisher_id=_TEXT,
        playlist_id=_TEXT,
        seconds_viewed=_INT,
        rating=_DOUBLE,
        **_DATE_FIELDS,
    ),
    "content_metadata": _schema(
        content_id=_TEXT,
        title=_TEXT,
        description=_TEXT,
        studio=_TEXT,
        genre_id=_TEXT,
        language_code=_TEXT,
        minutes=_INT,
        **_DATE_FIELDS,
    ),
    "adventurer_metadata": _schema(
        adventurer_id=_TEXT,
        age=_INT,
        gender=_TEXT,
        region=_TEXT,
        primary_language=_TEXT,
        favorite_genre=_TEXT,
    ),
    "subscriptions": _schema(adventurer_id=_TEXT, publisher_id=_TEXT, **_DATE_FIELDS),
    "cancellations": _schema(adventurer_id=_TEXT, publisher_id=_TEXT, **_DATE_FIELDS),
    "rec_lists": _schema(
        method_name=_TEXT, adventurer_id=_TEXT, rec1=_TEXT, rec2=_TEXT
    ),
    "ranking_lines": _schema(line_id=_LONG, line_text=_TEXT),
    "submission_files": _schema(file_name=_TEXT, body=_TEXT),
    "stop_words": _schema(word=_TEXT),
}

# Tables produced by the service, as opposed to those submitted by external teams.
EVENT_TABLES = ("content_views", "subscriptions", "cancellations")
RAW_TABLES = (*EVENT_TABLES, "content_metadata", "adventurer_metadata")

# Descriptive columns that are optional unless a job explicitly requires them.
OPTIONAL_COLUMNS = frozenset(
    {"playlist_id", "title", "description", "studio", "favorite_genre"}
)
