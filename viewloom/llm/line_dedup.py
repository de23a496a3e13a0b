"""Remove lines duplicated across documents, such as menus, footers and licences."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from viewloom.errors import ParameterError
from viewloom.functions.numeric import total
from viewloom.llm.documents import (
    DOC,
    TEXT,
    ascii_lower,
    deduplicate_by_doc_id,
    select_texts,
)
from viewloom.llm.runtime import broadcast_if_small, checkpoint_and_clean_shuffle
from viewloom.operators.distributed.joins import lookup
from viewloom.sources.scratch import materialize

_ASCII_WHITESPACE = " \t\n\v\f\r"

# Use two independent 64-bit hashes, since a single one would collide at 10**12 lines.
_HASH_COLUMNS = ["hash_high", "hash_low"]


def dedup_lines(
    docs: DataFrame, min_length: int = 10, min_documents: int = 2
) -> DataFrame:
    """Deduplicate lines across documents, keeping each in the document with the smallest ``doc_id``.

    Lines are normalized for comparison by trimming ASCII whitespace and lowercasing A-Z. A normalized
    line is a duplicate if it has at least ``min_length`` characters and occurs in at least
    ``min_documents`` documents. Repeats within one document count once.

    Returns one row per document with the original ``n_lines``, ``n_dropped`` and the remaining ``text``,
    whose lines keep their content and order. An empty or null text counts as one empty line. If all
    lines are dropped, the text is empty.
    """
    return _remove_duplicate_lines(select_texts(docs), min_length, min_documents)


def drop_duplicate_lines(
    docs: DataFrame, min_length: int = 10, min_documents: int = 2
) -> DataFrame:
    """Deduplicate lines as in :func:`dedup_lines`, preserving all documents and input columns.

    If an integer ``n_chars`` column exists, it is updated for the texts that changed. Other columns
    are left as they are, and null texts stay null.
    """
    text = coalesce(col(TEXT).cast("string"), lit(""))
    rows = deduplicate_by_doc_id(docs).select(
        DOC, struct("*").alias("row"), text.alias(TEXT)
    )
    # The text is carried in its own column, so the struct only needs a not-null flag.
    rows = rows.withColumn(
        "row", col("row").withField(TEXT, col("row")[TEXT].isNotNull())
    )
    row = col("row").withField(TEXT, when(col("row")[TEXT], col(TEXT)))
    if (dtype := dict(docs.dtypes).get("n_chars")) in ("int", "bigint"):
        length = F.length(TEXT).cast(dtype)
        row = row.withField(
            "n_chars", when(col("n_dropped") > 0, length).otherwise(col("row.n_chars"))
        )
    return (
        _remove_duplicate_lines(rows, min_length, min_documents)
        .select(row.alias("row"))
        .select("row.*")
    )


def _remove_duplicate_lines(
    texts: DataFrame, min_length: int, min_documents: int
) -> DataFrame:
    if min_documents < 2:
        raise ParameterError("a shared line needs at least two documents")
    lines, dropped = col("lines"), col("dropped")
    kept_lines = transform(
        array_except(sequence(lit(0), size(lines) - 1), dropped), lambda i: lines[i]
    )
    joined = texts.join(
        _find_duplicate_line_positions(texts, min_length, min_documents), DOC, "left"
    )
    return joined.withColumn("lines", split(TEXT, "\n")).select(
        *texts.drop(TEXT).columns,
        size(lines).cast("long").alias("n_lines"),
        coalesce(array_size(dropped), lit(0)).cast("long").alias("n_dropped"),
        when(dropped.isNull(), col(TEXT))
        .otherwise(array_join(kept_lines, "\n"))
        .alias(TEXT),
    )


def _find_duplicate_line_positions(
    texts: DataFrame, min_length: int, min_documents: int
) -> DataFrame:
    """Return the line positions to drop from each document. Shuffles only hashes, never line text."""
    key = col("key")
    hashes = materialize(
        texts.select(DOC, posexplode(split(TEXT, "\n")).alias("position", "line"))
        .select(DOC, "position", btrim("line", lit(_ASCII_WHITESPACE)).alias("key"))
        .filter(F.length(key) >= min_length)
        .withColumn("key", ascii_lower(key))
        .select(DOC, "position", xxhash64(key), xxhash64(lit(1), key))
        .toDF(DOC, "position", *_HASH_COLUMNS)
    )
    docs_by_hash = hashes.select(*_HASH_COLUMNS, DOC).distinct().groupBy(*_HASH_COLUMNS)
    counts = docs_by_hash.agg(
        count("*").alias("n_documents"), F.min(DOC).alias("first_id")
    )
    duplicates = lookup(
        hashes,
        counts.filter(col("n_documents") >= min_documents),
        _HASH_COLUMNS,
        "inner",
    )
    to_drop = duplicates.filter(col(DOC) > col("first_id"))
    positions = checkpoint_and_clean_shuffle(
        to_drop.groupBy(DOC).agg(collect_list("position").alias("dropped"))
    )
    return broadcast_if_small(
        positions, positions.agg(total(size("dropped") + 1)).first()[0]
    )
