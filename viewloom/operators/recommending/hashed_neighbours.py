"""Approximate nearest neighbour search by cosine similarity, avoiding an all-pairs comparison.

Items are assigned to the nearest k-means cell, fitted on a bounded sample (k-means hashing;
Paulevé et al., 2010). They are then sorted by cell and locality-sensitive hash (LSH) signature, and split
into equal-sized blocks. This splits dense cells and merges sparse ones, so every item has candidates.
The first hash table searches an item's own block, and each further table searches the next nearest block.
All similarities are exact. A sample of probe items is compared with every block to estimate how many
tables are needed to reach the target recall.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    try_divide,
    xxhash64,
)

from viewloom.columns import ITEM, SOURCE, TARGET
from viewloom.errors import ParameterError
from viewloom.functions.numeric import (
    compared,
    total,
    l2_normalize_entries,
    integer_divide,
)
from viewloom.functions.randomness import (
    DEFAULT_SEED,
    random_fraction,
    random_key,
    random_bucket,
)
from viewloom.kernels.arrays import to_list_array, to_numpy_array, lookup_indices
from viewloom.kernels.hashing import (
    NEAREST_SCHEMA,
    fit_cells,
    select_probe_blocks,
    nearest_cells,
    nearest_in_block,
    compute_lsh_signatures,
)
from viewloom.operators.distributed.joins import lookup, spread
from viewloom.operators.distributed.ordering import (
    add_global_row_numbers,
    top_n_per_group,
)
from viewloom.operators.distributed.tiles import cogroup_tiles
from viewloom.sources.literals import create_small_df
from viewloom.sources.scratch import materialize

N_PROBES = 512

# Hash tables searched per pass. This limits how many times each vector is replicated in a shuffle.
_HASH_TABLES_PER_BATCH = 16

# Approximate sample size for fitting the k-means cells: items per block, and the overall cap.
_SAMPLES_PER_BLOCK, _MOST_SAMPLES = 256, 2**16

# Block size grows with the square root of the catalogue size, capped at what fits in one task.
# This keeps the number of hash tables low.
_BLOCK_GROWTH, _LARGEST_BLOCK = 6, 2**15

# Query items compared with a block in one task.
_ITEMS_PER_BAND = 2**15

# Sentinel below any possible cosine similarity.
_NO_THRESHOLD = -2.0


@dataclass(frozen=True)
class LshResult:
    """Neighbour ``pairs`` (source, target, ``similarity``, ``neighbor_rank``) and a ``quality`` summary row."""

    pairs: DataFrame
    quality: DataFrame


def build_unit_vectors(features: DataFrame) -> DataFrame:
    """Collect each item's ``feature_name`` and ``feature_value`` rows into a sparse ``vector`` of norm 1 or 0."""
    entry = struct(
        xxhash64("feature_name").alias("index"), col("feature_value").alias("value")
    )
    vectors = features.groupBy(ITEM).agg(
        sort_array(collect_list(entry)).alias("vector")
    )
    return vectors.withColumn("vector", l2_normalize_entries("vector"))


def find_lsh_neighbours(
    vectors: DataFrame,
    k: int,
    min_hit_share: float = 0.95,
    block_items: int = 1024,
    seed: int = DEFAULT_SEED,
) -> LshResult:
    """Find ``k`` neighbours for each item's unit ``vector``, or all other items if there are fewer.

    ``min_hit_share`` is the target recall, where a hit is a neighbour at least as similar as the true
    ``k``-th. If the probe items need one table per block to reach it, the search is exhaustive. The block
    size is ``block_items``, and grows for large catalogues.
    """
    if not (1 <= k < block_items // 2 and 0 <= min_hit_share <= 1):
        raise ParameterError(
            "needs a share of hits from 0 to 1, and blocks of over twice the neighbours"
        )
    spark = vectors.sparkSession
    vectors = materialize(vectors)
    n_items = vectors.count()
    scaled_block_size = min(_BLOCK_GROWTH * math.isqrt(n_items), _LARGEST_BLOCK)
    n_blocks = math.ceil(n_items / max(block_items, scaled_block_size))
    pairs = create_small_df(spark, [], f"{NEAREST_SCHEMA}, neighbor_rank int")
    n_tables = 0
    recall = None
    if n_items:
        index = _LshBlocks(vectors, n_items, n_blocks, seed)
        items = index.items.withColumn("bar", lit(_NO_THRESHOLD))
        probe_pairs = materialize(
            index.search(sample_probe_items(items, n_items, seed), range(n_blocks), k)
        )
        n_tables, recall = _estimate_num_hash_tables(probe_pairs, k, min_hit_share)
        pairs = materialize(rank_neighbours(index.search_own(k), k))
        for start in range(1, n_tables, _HASH_TABLES_PER_BATCH):
            cutoffs = pairs.filter(col("neighbor_rank") == k).select(
                SOURCE, compared("similarity")
            )
            queries = index.items.join(cutoffs.toDF(ITEM, "bar"), ITEM, "left").fillna(
                {"bar": _NO_THRESHOLD}
            )
            matches = index.search(
                queries, range(start, min(start + _HASH_TABLES_PER_BATCH, n_tables)), k
            )
            pairs = materialize(
                rank_neighbours(
                    matches.drop("table").union(pairs.drop("neighbor_rank")), k
                )
            )
    quality = [(n_items, n_tables, 1 < n_tables == n_blocks, recall)]
    schema = (
        "n_items long, n_tables int, is_exhaustive boolean, estimated_hit_share double"
    )
    return LshResult(pairs, create_small_df(spark, quality, schema))


def sample_probe_items(items: DataFrame, n_items: int, seed: int) -> DataFrame:
    """Sample about :data:`N_PROBES` items, or return all items of a small catalogue."""
    return items.filter(random_fraction(ITEM, seed=seed) * n_items <= N_PROBES)


def compute_recall(retrieved: DataFrame, ground_truth: DataFrame) -> float:
    """Return recall over the sources in ``ground_truth``, counting equally similar neighbours as hits."""
    cutoffs = ground_truth.groupBy(SOURCE).agg(
        F.min(compared("similarity")).alias("bar")
    )
    is_hit = compared("similarity") >= col("bar")
    n_true = ground_truth.agg(count("*")).scalar()
    hits = lookup(retrieved, broadcast(cutoffs), SOURCE, "inner").agg(
        total(lit(1), is_hit).alias("n_hits")
    )
    (recall,) = hits.select(try_divide("n_hits", n_true)).first()
    return 1.0 if recall is None else recall


def rank_neighbours(pairs: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(
        pairs, [SOURCE], [-compared("similarity"), TARGET], k, "neighbor_rank"
    )


def _estimate_num_hash_tables(
    probe_pairs: DataFrame, k: int, min_hit_share: float
) -> tuple[int, float]:
    """Return the fewest tables that reach the target recall, and the recall they achieve.

    ``probe_pairs`` must come from searching every block for the probe items.
    """
    cutoffs = (
        rank_neighbours(probe_pairs, k)
        .groupBy(SOURCE)
        .agg(F.min(compared("similarity")).alias("bar"))
    )
    hits = probe_pairs.join(broadcast(cutoffs), SOURCE).filter(
        compared("similarity") >= col("bar")
    )
    counts = sorted(
        top_n_per_group(hits, [SOURCE], ["table"], k, "place")
        .groupBy("table")
        .count()
        .collect()
    )
    cum_hits = list(accumulate(n_hits for _, n_hits in counts))
    recall_curve = (
        (table + 1, n_hits / cum_hits[-1])
        for (table, _), n_hits in zip(counts, cum_hits)
    )
    return next(
        (point for point in recall_curve if point[1] >= min_hit_share), (1, 1.0)
    )


class _LshBlocks:
    """Index of all ``items`` with their ``vector`` and ``block``. Building it sorts hashes, not vectors."""

    def __init__(self, vectors: DataFrame, n_items: int, n_blocks: int, seed: int):
        n_samples = min(_SAMPLES_PER_BLOCK * n_blocks, _MOST_SAMPLES)
        sample = vectors.filter(
            random_fraction(ITEM, seed=seed + 1) * n_items <= n_samples
        )
        cells = fit_cells(sample.toArrow().sort_by(ITEM)["vector"], seed)

        def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hashes = nearest_cells(batch["vector"], cells), compute_lsh_signatures(
                    batch["vector"], 0, seed
                )
                yield pa.record_batch(
                    [batch[ITEM], *hashes], [ITEM, "cell", "signature"]
                )

        hashed = materialize(
            vectors.mapInArrow(
                hash_vectors, f"{ITEM} string, cell long, signature long"
            )
        )
        ordered = add_global_row_numbers(
            hashed, ["cell", "signature", random_key(ITEM, seed=seed), ITEM], "place"
        )
        item_blocks = ordered.rows.withColumn(
            "block", integer_divide((col("place") - 1) * n_blocks, n_items)
        )
        cell_ranges = sorted(
            item_blocks.groupBy("block").agg(F.min("cell"), F.max("cell")).collect()
        )
        self._cells = cells
        self._spans = [(first, last) for _, first, last in cell_ranges]
        self.items = materialize(
            vectors.select(ITEM, "vector").join(item_blocks.select(ITEM, "block"), ITEM)
        )

    def search_own(self, k: int) -> DataFrame:
        """Return candidate pairs that include each item's top ``k`` neighbours within its own block."""
        items = spread(self.items, "block", at_least=len(self._spans))
        blocks = items.withColumn("bar", lit(_NO_THRESHOLD)).groupBy("block")
        return blocks.applyInArrow(
            lambda block: nearest_in_block(block, block, k), NEAREST_SCHEMA
        )

    def search(self, queries: DataFrame, tables: range, k: int) -> DataFrame:
        """Return candidate pairs that include each query's top ``k`` neighbours per ``table``.

        Neighbours below the query's similarity cutoff, ``bar``, may be omitted.
        """
        cells, cell_ranges = self._cells, self._spans

        def assign_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                blocks = select_probe_blocks(
                    batch["vector"],
                    to_numpy_array(batch["block"]),
                    cells,
                    cell_ranges,
                    tables,
                )
                yield batch.append_column("blocks", to_list_array(blocks))

        def search_tile(band: pa.Table, block: pa.Table) -> pa.Table:
            pairs = nearest_in_block(band, block, k)
            return pairs.append_column(
                "table", band["table"].take(lookup_indices(pairs[SOURCE], band[ITEM]))
            )

        schema = queries.withColumn("blocks", lit(None).cast("array<long>")).schema
        assigned = materialize(queries.mapInArrow(assign_blocks, schema))
        block_queries = assigned.select(
            ITEM, "vector", "bar", posexplode("blocks").alias("table", "block")
        )
        bands = block_queries.groupBy("block").agg(
            ceil(count("*") / _ITEMS_PER_BAND).alias("n_bands")
        )
        bands = materialize(bands)
        (n_tiles,) = bands.agg(total("n_bands")).first()
        bands = broadcast(bands)
        n_bands = col("n_bands")
        query_cols = {
            "band": random_bucket(n_bands, ITEM),
            "table": col("table") + tables.start,
        }
        salted_queries = block_queries.join(bands, "block").withColumns(query_cols)
        all_bands = explode(sequence(lit(0), n_bands - 1))
        candidates = self.items.join(bands, "block").withColumn("band", all_bands)
        keys = ["block", "band"]
        return cogroup_tiles(
            salted_queries,
            candidates,
            keys,
            search_tile,
            f"{NEAREST_SCHEMA}, table int",
            n_tiles,
        )
