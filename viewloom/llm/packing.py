"""Build training batches using length buckets that minimize padding."""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    lit,
    posexplode,
    row_number,
    size,
    xxhash64,
)

from viewloom.errors import ParameterError
from viewloom.functions.numeric import integer_divide
from viewloom.functions.randomness import DEFAULT_SEED
from viewloom.kernels.arrays import to_numpy_array, to_contiguous_array
from viewloom.llm.documents import DOC
from viewloom.llm.kernels.batches import flatten_to_bytes, lists, sizes_to_offsets
from viewloom.llm.runtime import MAX_BROADCAST_VALUES, share
from viewloom.llm.tokenizing import DEFAULT_TOKENIZER, tokenize_to_sequences
from viewloom.operators.distributed.joins import spread
from viewloom.operators.distributed.ordering import add_global_row_numbers
from viewloom.sources.output import JobOutput
from viewloom.sources.scratch import materialize

_SORT_COLUMNS = ["bucket", "draw", DOC, "token_start"]
_BATCH_SCHEMA = (
    "batch_id long, bucket int, padded_length long, doc_ids array<long>, token_starts array<long>, "
    "lengths array<long>, input_ids array<array<int>>"
)

# Keep row groups small: the arrays are long, and readers decode a whole row group at once.
_ROW_GROUP_BYTES = 2**23


def pack_batches(
    docs: DataFrame,
    tokenizer: str = DEFAULT_TOKENIZER,
    max_length: int = 2048,
    n_buckets: int = 16,
    token_budget: int = 65_536,
    pad_id: int = 0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tokenize documents and pack them into batches of at most ``token_budget`` tokens, including padding.

    Each document, including its end token, is split into sequences of ``max_length`` tokens plus a
    remainder, so nothing is truncated and an empty or null text becomes a one-token sequence. Texts are
    tokenized once and token ids are shuffled once. See :func:`build_padded_batches` for the output schema.
    """
    if not 1 <= max_length <= token_budget or n_buckets < 1:
        raise ParameterError(
            "needs 1 <= max_length <= token_budget and at least one bucket"
        )
    sequences = materialize(tokenize_to_sequences(docs, max_length, tokenizer))
    return build_padded_batches(
        plan_batches(sequences, n_buckets, token_budget, seed), pad_id
    )


def plan_batches(
    sequences: DataFrame, n_buckets: int, token_budget: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each materialized sequence a ``padded_length`` and zero-based ``bucket``, ``batch_id`` and ``slot``.

    Buckets are derived from the ``n_tokens`` histogram, whose size is bounded by the token budget. Within
    a bucket, sequences are ordered randomly using ``seed``, and only the last batch can be partial.

    A distributed sort of just the keys finds the boundaries of a bounded number of runs, each a range of
    whole batches. Each sequence is then shuffled directly to its ``run`` and numbered within it.
    """
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    buckets = compute_optimal_buckets(histogram, n_buckets) or {token_budget: 0}
    batch_sizes = [token_budget // length for length in buckets]
    n_batches = [
        -(-bucket_size // batch_size)
        for bucket_size, batch_size in zip(buckets.values(), batch_sizes)
    ]

    def get_for_bucket(values) -> Column:
        return lit(list(values)).cast("array<long>")[F.col("bucket")]

    def assign_batch_slots(df: DataFrame) -> DataFrame:
        offset = (
            F.col("position")
            - 1
            - get_for_bucket(accumulate(buckets.values(), initial=0))
        )
        batch_id = get_for_bucket(accumulate(n_batches, initial=0)) + integer_divide(
            offset, get_for_bucket(batch_sizes)
        )
        slot = offset % get_for_bucket(batch_sizes)
        return df.withColumns(
            {
                "padded_length": get_for_bucket(buckets),
                "batch_id": batch_id,
                "slot": slot,
            }
        )

    bucket = size(
        F.filter(lit(list(buckets)), lambda length: length < F.col("n_tokens"))
    )
    keyed = sequences.withColumns(
        {"bucket": bucket, "draw": xxhash64(DOC, "token_start", lit(seed))}
    )
    batches_per_run = (
        sum(n_batches)
        * (len(_SORT_COLUMNS) + 1)
        // max(MAX_BROADCAST_VALUES.of(keyed), 1)
        + 1
    )
    run_starts = assign_batch_slots(
        add_global_row_numbers(
            keyed.select(*_SORT_COLUMNS), _SORT_COLUMNS, "position"
        ).rows
    )
    run_starts = run_starts.filter(
        (F.col("slot") == 0) & (F.col("batch_id") % batches_per_run == 0)
    )
    position = (
        F.col("run")
        + row_number().over(Window.partitionBy("run").orderBy(*_SORT_COLUMNS))
        - 1
    )
    return assign_batch_slots(
        spread(_assign_runs(keyed, run_starts), "run").withColumn("position", position)
    )


def build_padded_batches(plan: DataFrame, pad_id: int = 0) -> DataFrame:
    """Build padded batches from a batch plan that includes ``packed_ids``.

    Returns one row per ``batch_id`` with its ``bucket`` and ``padded_length``, plus ``doc_ids``,
    ``token_starts``, unpadded ``lengths`` and padded ``input_ids`` in slot order. Row size is bounded by
    the token budget. Sequences with null ids are dropped, and an empty plan returns no rows.
    """

    def pad_batch(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("slot")
        lengths = to_numpy_array(rows["n_tokens"])
        padded_length = rows["padded_length"][0].as_py()
        byte_widths = to_numpy_array(pc.binary_length(rows["packed_ids"])) // lengths
        ids = np.full((len(rows), padded_length), pad_id, np.int32)
        for width in np.unique(byte_widths):
            token_mask = (
                np.arange(padded_length) < (lengths * (byte_widths == width))[:, None]
            )
            ids[token_mask] = flatten_to_bytes(
                rows["packed_ids"].filter(byte_widths == width)
            )[0].view(f"<u{width}")
        slot_cols = {
            "doc_ids": rows[DOC],
            "token_starts": rows["token_start"],
            "lengths": rows["n_tokens"],
        }
        slot_cols["input_ids"] = lists(
            np.arange(len(rows) + 1) * padded_length, ids.ravel()
        )
        batch_cols = {
            name: rows[name][:1] for name in ("batch_id", "bucket", "padded_length")
        }
        return pa.table(
            batch_cols
            | {
                name: lists([0, len(rows)], to_contiguous_array(col))
                for name, col in slot_cols.items()
            }
        )

    return (
        plan.dropna(subset="packed_ids")
        .groupBy("run", "batch_id")
        .applyInArrow(pad_batch, _BATCH_SCHEMA)
    )


def write_batches(batches: DataFrame, output: JobOutput) -> DataFrame:
    """Write the ``batches`` Parquet dataset and return a DataFrame that reads it back."""
    return output.parquet("batches", batches, row_group_bytes=_ROW_GROUP_BYTES)


def unpack_sequences(batches: DataFrame) -> DataFrame:
    """Explode batches back into one plan row per sequence, with its unpadded ``ids``."""
    slots = posexplode(arrays_zip("doc_ids", "token_starts", "lengths", "input_ids"))
    return batches.select("bucket", "batch_id", slots.alias("slot", "own")).select(
        F.col("own.doc_ids").alias(DOC),
        F.col("own.token_starts").alias("token_start"),
        F.col("own.lengths").alias("n_tokens"),
        "bucket",
        size("own.input_ids").cast("long").alias("padded_length"),
        "batch_id",
        F.col("slot").cast("long"),
        F.slice("own.input_ids", 1, F.col("own.lengths").cast("int")).alias("ids"),
    )


def compute_optimal_buckets(
    histogram: dict[int, int], n_buckets: int
) -> dict[int, int]:
    """Return the padded lengths that minimize padding, in ascending order, mapped to their sequence counts."""
    lengths = sorted(histogram)
    cum_counts = sizes_to_offsets([histogram[length] for length in lengths])
    padded_lengths = np.array([0, *lengths])
    cost = padded_lengths * cum_counts
    splits = [np.zeros(len(cum_counts), int)]
    for _ in range(min(n_buckets, len(lengths)) - 1):
        cost, split = _add_bucket(cost, padded_lengths, cum_counts)
        splits.append(split)
    buckets, end = {}, len(lengths)
    while end:
        start = splits.pop()[end]
        buckets[lengths[end - 1]] = int(cum_counts[end] - cum_counts[start])
        end = start
    return dict(reversed(buckets.items()))


def _assign_runs(sequences: DataFrame, run_starts: DataFrame) -> DataFrame:
    """Add a ``run`` column with the position of the last run start that sorts at or before each sequence."""
    boundaries = (
        run_starts.select(*_SORT_COLUMNS, "position").toArrow().sort_by("position")
    )
    broadcast_boundaries = share(
        run_starts.sparkSession,
        (_keys(boundaries), to_numpy_array(boundaries["position"])),
    )

    def add_run_column(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, positions = broadcast_boundaries.value
        for batch in batches:
            run_indices = keys.searchsorted(_keys(batch), "right") - 1
            yield batch.append_column("run", pa.array(positions[run_indices]))

    return sequences.mapInArrow(add_run_column, f"{sequences.schema.toDDL()}, run long")


def _keys(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.rec.fromarrays([to_numpy_array(rows[name]) for name in _SORT_COLUMNS])


def _add_bucket(
    cost: np.ndarray, padded_lengths: np.ndarray, cum_counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """For each prefix of the sorted lengths, return the minimum cost with one more bucket and its split point.

    Uses divide-and-conquer dynamic programming: the optimal split is non-decreasing in the prefix
    length, so solving a midpoint narrows the search for both halves.
    """
    new_cost = np.zeros_like(cost)
    split = np.zeros(len(cost), int)
    stack = [(1, len(cost), 0, len(cost))]
    while stack:
        low, high, min_split, max_split = stack.pop()
        if low < high:
            end = (low + high) // 2
            starts = slice(min_split, min(max_split + 1, end))
            totals = cost[starts] + padded_lengths[end] * (
                cum_counts[end] - cum_counts[starts]
            )
            new_cost[end], split[end] = totals.min(), min_split + totals.argmin()
            stack += [
                (low, end, min_split, split[end]),
                (end + 1, high, split[end], max_split),
            ]
    return new_cost, split
