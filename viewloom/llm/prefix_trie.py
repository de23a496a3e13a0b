"""Build a trie of conversation prefixes and count the tokens saved by prefix sharing.

Conversations are sorted by their turn digests and split into shards. Each shard computes metrics for
its part of the trie using a balanced-parentheses representation, and the few nodes that span shards are
then merged. This handles skew: a very common prefix or conversation is spread over as many tasks as needed.

The trie is also partitioned by depth, into bands with a fixed number of turns. A conversation has one
segment in each band it reaches, and a segment's descendants are rolled up into its band as three totals.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    count_if,
    explode,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    unhex,
    when,
)

from viewloom.functions.numeric import total, integer_divide
from viewloom.limits import Limit
from viewloom.llm.conversations import CONVERSATION_ID, select_turns
from viewloom.llm.kernels.batches import iter_chunks
from viewloom.llm.kernels.trie_shards import (
    DIGEST_BYTES,
    SHARD_NODE_SCHEMA,
    shard_nodes,
)
from viewloom.llm.runtime import checkpoint_and_clean_shuffle
from viewloom.operators.distributed.joins import lookup, anti_join
from viewloom.operators.distributed.ordering import (
    add_global_row_numbers,
    with_group_row_numbers,
)
from viewloom.sources.scratch import materialize

# Maximum number of a conversation's turns stored in one row.
MAX_BAND_TURNS = Limit("spark.viewloom.maxBandTurns", 64)

NODE_KEY = [CONVERSATION_ID, "depth"]
_METRIC_COLUMNS = ["n_convs", "n_children", "n_leaves", "saved_tokens", "n_tokens"]
_DESCENDANT_COLUMNS = ["children", "branches", "savings"]

# A multi-band prefix is identified by summing its segments' hashes part by part.
# These set the number of parts and the hex digits per part.
_HASH_PARTS, _HEX_DIGITS = 5, 7


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct prefix of turns. A node's members are the conversations with that prefix.

    ``nodes`` has one row per node, keyed by its smallest member ``conv_id`` and its ``depth``. The other
    columns are ``parent_conv_id``, null for the root; ``n_convs``; ``n_children``; ``n_leaves`` in its
    subtree; ``n_tokens``, the word count of its last turn; and ``saved_tokens``, the words saved by
    processing each node in its subtree once instead of once per member.

    ``endings`` holds each node's ``ended_ids``, the members that end at that node, in ascending order.
    Long lists are split across rows, and ``is_part`` is set on rows that may hold a partial list.
    """

    nodes: DataFrame
    endings: DataFrame

    def summary(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, the digest of their comma-joined ``ended_ids``."""
        ids = col("ended_ids")
        id_lists = self.endings.withColumns(
            {"first": ids[0], "ids": array_join(ids, ",")}
        )
        complete = id_lists.filter(~col("is_part")).select(
            *NODE_KEY, sha2("ids", 256).alias("ends_sha256")
        )
        parts = (
            id_lists.filter("is_part")
            .repartition(*NODE_KEY)
            .sortWithinPartitions(*NODE_KEY, "first")
        )
        digests = complete.union(
            parts.select(*NODE_KEY, "ids").mapInArrow(_hash_node_parts, complete.schema)
        )
        nodes = self.nodes.join(digests, NODE_KEY, "left").fillna(
            {"ends_sha256": sha256().hexdigest()}
        )
        return nodes.select(
            *self.nodes.drop("n_tokens").columns, "ends_sha256", "n_tokens"
        )


def build_prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None
) -> PrefixTrie:
    """Build a prefix trie from rows with an integer ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are ordered by ``turn``, nulls first, with ties broken by role and text. Turns are compared by
    a SHA-256 hash of their role and text, truncated to 128 bits. Words are delimited by ASCII
    whitespace. Duplicate rows are kept, a null role or text is treated as empty, and texts and
    conversations are never truncated. Rows with a null ``conv_id`` are dropped, and other columns
    are not read.

    ``conversations`` can supply additional ids. Those without turns are members of the root and end there.
    If there are no conversations, the trie has no nodes, not even a root.
    """
    band_turns = MAX_BAND_TURNS.of(turns)
    segments = checkpoint_and_clean_shuffle(
        _pieces(select_turns(turns), conversations, band_turns)
    )
    segments = segments.withColumns(
        {
            "top": lit(bytes(DIGEST_BYTES)),
            **dict.fromkeys(_DESCENDANT_COLUMNS, _long_literal(0)),
        }
    )
    multi_band = segments.filter("is_deep")
    if not multi_band.isEmpty():
        multi_band = materialize(_with_prefix_digests(multi_band))
        segments = segments.filter(~col("is_deep")).unionByName(
            _with_descendant_totals(multi_band, band_turns)
        )
    nodes, endings = _build_band_tries(segments, band_turns)
    depth = (col("band") * band_turns + col("level")).alias("depth")
    # Drop the roots of deeper bands, which duplicate nodes in the preceding band.
    nodes = nodes.filter((col("level") > 0) | (col("band") == 0))
    return PrefixTrie(
        nodes.select(CONVERSATION_ID, depth, "parent_conv_id", *_METRIC_COLUMNS),
        endings.select(CONVERSATION_ID, depth, "ended_ids", "is_part"),
    )


def _pieces(
    turns: DataFrame, conversations: DataFrame | None, band_turns: int
) -> DataFrame:
    """Split conversations into one segment per ``band``, with turn digests (``steps``) and ``n_tokens``.

    A conversation's last segment always has fewer than ``band_turns`` turns and may be empty.
    """
    turns = turns.withColumn(CONVERSATION_ID, col(CONVERSATION_ID).cast("long"))
    # Shuffle text only for conversations that need it to break ties in turn order.
    tied = turns.groupBy(CONVERSATION_ID, "turn").count().filter(col("count") > 1)
    tied = materialize(
        tied.select(CONVERSATION_ID, lit(True).alias("is_tied")).distinct()
    )
    digests = lookup(turns, tied, CONVERSATION_ID).select(
        CONVERSATION_ID,
        "turn",
        when(col("is_tied"), struct("role", "text")).alias("tie"),
        _truncated_sha256(concat_ws(":", length("role"), "role", "text")).alias("step"),
        regexp_count("text", lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("n_tokens"),
    )
    numbered = with_group_row_numbers(
        digests, [CONVERSATION_ID], {"position": ["turn", "tie"]}, source=turns
    )
    band = integer_divide(col("position") - 1, band_turns).alias("band")
    grouped = numbered.groupBy(CONVERSATION_ID, "group_size", band).agg(
        sort_array(collect_list(struct("position", "step", "n_tokens"))).alias("turns")
    )
    steps = aggregate("turns.step", lit(b""), lambda acc, step: concat(acc, step))
    segment = struct(
        "band", steps.alias("steps"), col("turns.n_tokens").alias("n_tokens")
    )
    ends_at_boundary = col("group_size") == (col("band") + 1) * band_turns
    segment_array = when(
        ends_at_boundary, array(segment, _empty_segment(col("band") + 1))
    ).otherwise(array(segment))
    is_deep = (col("group_size") >= band_turns).alias("is_deep")
    segments = grouped.select(CONVERSATION_ID, is_deep, inline(segment_array))
    if conversations is None:
        return segments
    conversation_ids = (
        conversations.select(col(CONVERSATION_ID).cast("long")).dropna().distinct()
    )
    empty_conversations = anti_join(
        conversation_ids, turns.select(CONVERSATION_ID).distinct(), CONVERSATION_ID
    )
    root_segment = inline(array(_empty_segment(_long_literal(0))))
    return segments.union(
        empty_conversations.select(CONVERSATION_ID, lit(False), root_segment)
    )


def _empty_segment(band: Column) -> Column:
    empty_counts = array().cast("array<long>")
    return struct(
        band.alias("band"), lit(b"").alias("steps"), empty_counts.alias("n_tokens")
    )


def _with_prefix_digests(segments: DataFrame) -> DataFrame:
    """Set ``top`` to the digest of all preceding turns for each segment after the first band."""
    segment_hash = sha2(concat_ws(":", "band", F.hex("steps")), 256)
    hash_parts = {
        f"part{i}": conv(
            segment_hash.substr(i * _HEX_DIGITS + 1, _HEX_DIGITS), 16, 10
        ).cast("long")
        for i in range(_HASH_PARTS)
    }
    summed = _with_exclusive_prefix_sums(
        segments.withColumns(hash_parts), col("band"), list(hash_parts)
    )
    prefix_digest = _truncated_sha256(
        concat_ws(":", *(f"{name}_before" for name in hash_parts))
    )
    root_digest = when(col("band") > 0, prefix_digest).otherwise(col("top"))
    return summed.withColumn("top", root_digest).select(*segments.columns)


def _with_descendant_totals(segments: DataFrame, band_turns: int) -> DataFrame:
    """Attribute each node in a deeper band to its smallest member, and roll the totals up to earlier segments."""
    deeper_nodes, _ = _build_band_tries(segments.filter(col("band") > 0), band_turns)
    band_totals = deeper_nodes.groupBy(
        CONVERSATION_ID, (col("band") - 1).alias("band")
    ).agg(
        total("n_children", col("level") == 0).alias("children"),
        total(greatest(col("n_children") - 1, lit(0))).alias("branches"),
        total((col("n_convs") - 1) * col("n_tokens")).alias("savings"),
    )
    joined = (
        segments.drop(*_DESCENDANT_COLUMNS)
        .join(band_totals, [CONVERSATION_ID, "band"], "left")
        .fillna(0, _DESCENDANT_COLUMNS)
    )
    summed = _with_exclusive_prefix_sums(joined, -col("band"), _DESCENDANT_COLUMNS[1:])
    cumulative_totals = {
        name: col(name) + col(f"{name}_before") for name in _DESCENDANT_COLUMNS[1:]
    }
    return summed.withColumns(cumulative_totals).select(*segments.columns)


def _with_exclusive_prefix_sums(
    segments: DataFrame, order: Column, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_before``, the sum over a conversation's preceding segments. Values must be non-negative."""
    running_sums = {f"{column}_before": column for column in columns}
    rows = add_global_row_numbers(
        segments, [CONVERSATION_ID, order], "place", running_sums
    ).rows
    rows = rows.withColumns(
        {name: col(name) - col(column) for name, column in running_sums.items()}
    )
    offsets = rows.groupBy(CONVERSATION_ID).agg(
        struct(*(F.min(n).alias(n) for n in running_sums)).alias("start")
    )
    conversation_sums = {name: col(name) - col("start")[name] for name in running_sums}
    return lookup(rows, offsets, CONVERSATION_ID).withColumns(conversation_sums)


def _build_band_tries(
    segments: DataFrame, band_turns: int
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes and endings of every band's tries, by ``band`` and ``level``."""
    paths = segments.select(
        concat("top", "steps").alias("path"),
        array_prepend("n_tokens", _long_literal(0)).alias("n_tokens"),
        (size("n_tokens") < band_turns).alias("ends"),
        CONVERSATION_ID,
        "band",
        *_DESCENDANT_COLUMNS,
    )

    def compute_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(shard_nodes, iter_chunks(batches, column="path"))

    raw_nodes = checkpoint_and_clean_shuffle(
        paths.orderBy("path", CONVERSATION_ID).mapInArrow(
            compute_nodes, SHARD_NODE_SCHEMA
        )
    )
    on_spine = col("spine").isNotNull()
    spine_nodes = materialize(_merge_spine_nodes(raw_nodes.filter(on_spine)))
    min_conv_ids = spine_nodes.select("spine", col(CONVERSATION_ID).alias("smallest"))
    nodes = raw_nodes.filter(~on_spine).unionByName(
        spine_nodes, allowMissingColumns=True
    )
    nodes = lookup(
        nodes, min_conv_ids.withColumnRenamed("spine", "parent_spine"), "parent_spine"
    )
    endings = lookup(raw_nodes.filter(size("ended_ids") > 0), min_conv_ids, "spine")
    return (
        nodes.withColumn("parent_conv_id", coalesce("smallest", "parent_conv_id")),
        endings.withColumns(
            {
                CONVERSATION_ID: coalesce("smallest", CONVERSATION_ID),
                "is_part": on_spine,
            }
        ),
    )


def _merge_spine_nodes(partial_nodes: DataFrame) -> DataFrame:
    """Merge each spine node's per-shard aggregates, then count the node once towards each of its ancestors."""
    summed = partial_nodes.groupBy("spine", "band", "level", "n_tokens").agg(
        *(F.min(name).alias(name) for name in (CONVERSATION_ID, "is_leaf")),
        *(F.sum(name).alias(name) for name in _METRIC_COLUMNS[:-1]),
    )
    with_ancestors = summed.withColumn(
        "ancestor", explode(sequence(_long_literal(0), "level"))
    )
    is_self = col("level") == col("ancestor")
    is_child = col("level") == col("ancestor") + 1
    ancestor_key = substr("spine", lit(1), (col("ancestor") + 1) * DIGEST_BYTES).alias(
        "spine"
    )
    nodes = with_ancestors.groupBy(
        ancestor_key, "band", col("ancestor").alias("level")
    ).agg(
        F.min(CONVERSATION_ID).alias(CONVERSATION_ID),
        total("n_convs", is_self).alias("n_convs"),
        (total("n_children", is_self) + count_if(is_child)).alias("n_children"),
        (total("n_leaves", is_self) + count_if("is_leaf")).alias("n_leaves"),
        (total("saved_tokens", is_self) - total("n_tokens")).alias("saved_tokens"),
        total("n_tokens", is_self).alias("n_tokens"),
    )
    return nodes.withColumn(
        "parent_spine", substr("spine", lit(1), col("level") * DIGEST_BYTES)
    )


def _hash_node_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each node's id lists incrementally and in order, since partial SHA-256 digests cannot be merged."""
    rows = (row for batch in batches for row in zip(*batch.columns))
    for node_key, parts in groupby(rows, key=lambda row: row[:-1]):
        digest = sha256()
        for i, (*_, ids) in enumerate(parts):
            digest.update(b"," if i else b"")
            digest.update(ids.as_buffer())
        yield pa.record_batch(
            [*([value] for value in node_key), [digest.hexdigest()]],
            [*NODE_KEY, "ends_sha256"],
        )


def _truncated_sha256(text: Column) -> Column:
    return unhex(sha2(text, 256).substr(1, 2 * DIGEST_BYTES))


def _long_literal(value: int) -> Column:
    return lit(value).cast("long")
