"""Hard negative mining for contrastive training: find rows with a different label that score close to a positive.

Candidates are split into shards, each indexed once with a cover tree. A task holds one size-bounded
batch of anchors (a *band*) and searches a group of trees in sequence, so results from one tree prune
the next. Each task emits only the top-k results per anchor window. The search is exact. It is cheaper
for well-clustered vectors and degrades to O(anchors * candidates) for uniform high-dimensional data.

Trees and bands are both sorted by label, and a tree is replicated only to the bands that may need one
of its labels. Bands are searched in rounds, which bounds shuffle data on disk to a fixed multiple of
the index size regardless of the number of anchors.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from functools import reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from viewloom.errors import ParameterError
from viewloom.functions.numeric import integer_divide
from viewloom.functions.randomness import random_key, random_bucket
from viewloom.kernels.arrays import to_numpy_array, iter_row_slices
from viewloom.limits import Limit
from viewloom.llm.kernels.cover_tree import CoverTree
from viewloom.llm.kernels.shortlists import (
    INT64_MAX,
    CANDIDATE_SCHEMA,
    WindowedTopK,
    to_padded_matrix,
)
from viewloom.llm.runtime import checkpoint_and_clean_shuffle
from viewloom.operators.distributed.joins import spread
from viewloom.operators.distributed.ordering import (
    add_global_row_numbers,
    top_n_per_group,
)
from viewloom.sources.literals import create_small_df
from viewloom.sources.scratch import materialize
from viewloom.sources.tables import require_columns

VECTOR_ID = "vec_id"

# Limit on the total number of anchor vector components held by one task.
MAX_ANCHOR_COMPONENTS = Limit("spark.viewloom.maxAnchorComponents", 2**21)

# Maximum number of copies of the full index that one search round may shuffle.
MAX_TREE_COPIES = Limit("spark.viewloom.maxTreeCopies", 8)

# Limit the trees searched per task so that retrying a failed task takes minutes at most.
_TREES_PER_TASK = 64

# The inner product of two vectors with squared norms below this value fits in a long.
_MAX_SQUARED_NORM = 2.0**62


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    scale: float = 256,
    n_positives: int = 5,
    n_negatives: int = 3,
    window_pct: tuple[int, int] = (50, 95),
) -> DataFrame:
    """Mine triplets from rows with an integer ``vec_id``, an ``embedding`` and an integer ``label``.

    Each component x is quantized to ``floor(scale * x)``, and a row's score is its exact inner product
    with the anchor. Rows are ranked by descending score, with ties broken by ascending id. An anchor's
    positives are the top ``n_positives`` other rows with the same label. Each positive is paired with
    the top ``n_negatives`` rows with a different label whose scores fall in the inclusive range
    ``window_pct``, given as percentages of the positive's score. Rows above that range are probably
    mislabelled. A positive with a negative score therefore gets no negatives.

    Returns one row per triplet: ``anchor_id``, ``positive_id``, the negative's 1-based ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    A row is dropped if its id, label, vector or any component is null or non-finite, or if its norm is
    large enough for scores to overflow a long. Duplicate ids are resolved by keeping the greatest
    (label, vector). Shorter or empty vectors are zero-padded. Only ``is_anchor`` reads other columns,
    and empty input produces an empty result.
    """
    low_pct, high_pct = window_pct
    if not (
        0 <= low_pct <= high_pct <= 100
        and scale > 0
        and min(n_positives, n_negatives) >= 1
    ):
        raise ParameterError(
            "needs a window within 0 to 100 percent, and a positive scale and counts"
        )
    points = _points(rows, is_anchor, scale)
    # Sorting by label lets the search for an anchor's positives skip most trees.
    sorted_points = points.orderBy("label", random_key(VECTOR_ID))
    trees = checkpoint_and_clean_shuffle(
        sorted_points.mapInArrow(
            _build_trees, "shard long, least long, greatest long, tree binary"
        )
    )
    anchors = materialize(points.filter("is_anchor").drop("is_anchor"))

    unbounded_window = {"lows": array(lit(-INT64_MAX)), "highs": array(lit(INT64_MAX))}
    positives = _search_trees(
        trees, anchors.withColumns(unbounded_window), n_positives, own_label=True
    ).select(
        "anchor_id",
        (col("rank") - 1).alias("window"),
        col("found_id").alias("positive_id"),
        col("score").alias("positive_score"),
    )
    score_per_pct = col("positive_score").cast("decimal(19, 0)") / 100
    window = struct(
        "window", ceil(score_per_pct * low_pct), floor(score_per_pct * high_pct)
    )
    sorted_windows = sort_array(
        collect_list(window.cast("struct<window: int, low: long, high: long>"))
    )
    windows = positives.groupBy(col("anchor_id").alias(VECTOR_ID)).agg(
        sorted_windows["low"].alias("lows"), sorted_windows["high"].alias("highs")
    )
    negatives = _search_trees(
        trees,
        materialize(anchors.join(windows, VECTOR_ID)),
        n_negatives,
        own_label=False,
    )
    return negatives.join(positives, ["anchor_id", "window"]).select(
        "anchor_id",
        "positive_id",
        "rank",
        col("found_id").alias("negative_id"),
        "positive_score",
        col("score").alias("negative_score"),
    )


def _points(rows: DataFrame, is_anchor: Column, scale: float) -> DataFrame:
    """Drop invalid rows, quantize each embedding to an integer ``vector`` and deduplicate by id."""
    require_columns(rows, [VECTOR_ID, "embedding", "label"], "embeddings")
    components = col("embedding").cast("array<double>")
    # The norm filter also drops vectors containing null, infinity or NaN.
    squared_norm = aggregate(components, lit(0.0), lambda acc, x: acc + x * x)
    points = rows.filter(squared_norm < _MAX_SQUARED_NORM / scale**2).select(
        col(VECTOR_ID).cast("long"),
        col("label").cast("long"),
        transform(components, lambda x: floor(x * scale)).alias("vector"),
        is_anchor.alias("is_anchor"),
    )
    points = points.dropna(subset=[VECTOR_ID, "label"])
    if rows.groupBy(VECTOR_ID).count().filter(col("count") > 1).isEmpty():
        return points
    max_row = F.max(struct(*points.drop(VECTOR_ID).columns)).alias("row")
    return materialize(
        points.groupBy(VECTOR_ID).agg(max_row).select(VECTOR_ID, "row.*")
    )


def _build_trees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_row_slices(
            len(batch), to_numpy_array(batch["vector"].value_lengths()).max(initial=0)
        ):
            ids, labels, vectors = (
                batch[row_slice].select([VECTOR_ID, "label", "vector"]).columns
            )
            tree = CoverTree.build(
                to_numpy_array(ids), to_numpy_array(labels), to_padded_matrix(vectors)
            )
            columns = [tree.ids[:1], *tree.label_ranges[:1].T, [tree.to_bytes()]]
            yield pa.record_batch(columns, ["shard", "least", "greatest", "tree"])


def _search_trees(
    trees: DataFrame, anchors: DataFrame, k: int, own_label: bool
) -> DataFrame:
    """Return the top ``k`` candidates per anchor and ``window``, with their ``score`` and ``rank``."""
    bands = checkpoint_and_clean_shuffle(_bands(anchors, k))
    n_needed = dict(
        sorted(_copies(trees, bands, own_label).groupBy("band").count().collect())
    )
    search_rounds = _plan_search_rounds(
        n_needed, MAX_TREE_COPIES.of(trees) * trees.count()
    )
    return reduce(
        DataFrame.union,
        (
            checkpoint_and_clean_shuffle(
                _search_wave(trees, bands, search_round, k, own_label)
            )
            for search_round in search_rounds
        ),
    )


def _bands(anchors: DataFrame, k: int) -> DataFrame:
    """Batch ``anchors`` in label order into size-bounded bands, with their ``least`` and ``greatest`` labels."""
    sized_anchors = anchors.withColumn("size", size("vector") + size("lows") * k)
    numbered_anchors = add_global_row_numbers(
        sized_anchors, ["label", VECTOR_ID], "place", {"through": "size"}
    ).rows
    band = integer_divide(
        col("through") - col("size"), MAX_ANCHOR_COMPONENTS.of(anchors)
    )
    return numbered_anchors.groupBy(band.alias("band")).agg(
        F.min("label").alias("least"),
        F.max("label").alias("greatest"),
        collect_list(struct(*anchors.columns)).alias("anchors"),
    )


def _copies(trees: DataFrame, bands: DataFrame, own_label: bool) -> DataFrame:
    """Replicate each tree for every band that may need one of its labels, adding the band's metadata."""

    def may_match_labels(band: Column) -> Column:
        if own_label:
            return (band["least"] <= col("greatest")) & (
                col("least") <= band["greatest"]
            )
        return least(band["least"], "least") < greatest(band["greatest"], "greatest")

    band_metadata = bands.agg(
        collect_list(struct(*bands.drop("anchors").columns))
    ).scalar()
    return trees.withColumn("bands", band_metadata).select(
        inline(F.filter("bands", may_match_labels)), "shard", "tree"
    )


def _plan_search_rounds(
    n_needed: Mapping[int, int], max_copies: int
) -> list[dict[int, int]]:
    """Group consecutive bands into rounds within a budget of ``max_copies`` tree copies each.

    Each round maps its band ids to the number of trees they need.
    """
    search_rounds, n_copies = [{}], 0
    for band, n_trees in n_needed.items():
        if search_rounds[-1] and n_copies + n_trees > max_copies:
            search_rounds, n_copies = [*search_rounds, {}], 0
        search_rounds[-1][band], n_copies = n_trees, n_copies + n_trees
    return search_rounds


def _search_wave(
    trees: DataFrame,
    bands: DataFrame,
    n_needed: Mapping[int, int],
    k: int,
    own_label: bool,
) -> DataFrame:
    """Run one search round, bucketing each band's trees into groups and replicating the band to every group."""
    spark = trees.sparkSession
    trees_per_task = min(
        math.ceil(sum(n_needed.values()) / spark.sparkContext.defaultParallelism),
        _TREES_PER_TASK,
    )
    group_counts = [
        (band, math.ceil(n_trees / trees_per_task))
        for band, n_trees in n_needed.items()
    ]
    group_counts_df = create_small_df(spark, group_counts, "band long, n_groups long")

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        for _, group_rows in groupby(rows, key=lambda row: row[:2]):
            *_, band_anchors, _ = next(group_rows)
            top_k = WindowedTopK(band_anchors.values, k, own_label)
            for *_, tree in group_rows:
                CoverTree.from_bytes(tree.as_py()).search(top_k)
            yield top_k.listed()

    in_round = col("band").between(min(n_needed, default=0), max(n_needed, default=-1))
    bands = bands.filter(in_round).join(group_counts_df, "band")
    group = random_bucket(col("n_groups"), "shard")
    tree_copies = _copies(trees, bands, own_label).select(
        "band", group, lit(None), "tree"
    )
    group_ids = explode(sequence(lit(0).cast("long"), col("n_groups") - 1)).alias(
        "group"
    )
    search_inputs = bands.select("band", group_ids, "anchors", lit(None).alias("tree"))
    search_inputs = spread(search_inputs.union(tree_copies), "band", "group")
    candidates = search_inputs.sortWithinPartitions(
        "band", "group", col("tree").isNotNull()
    ).mapInArrow(search_partition, CANDIDATE_SCHEMA)
    return top_n_per_group(
        candidates, ["anchor_id", "window"], [-col("score"), "found_id"], k, "rank"
    )
