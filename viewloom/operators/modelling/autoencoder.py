"""Non-linear row embeddings from an autoencoder trained on the full dataset with Spark.

Rows are hash-partitioned by key into shards of bounded size. In each epoch, one task per shard trains
the current network on its rows in mini-batches, and the results are averaged (local SGD; Stich, 2019).
Only a few thousand parameters are transferred per task and epoch. Shards, batches and sums depend only
on the data, so training is deterministic across clusters and retries.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    flatten,
    lit,
    sort_array,
    struct,
)

from viewloom.errors import ParameterError
from viewloom.functions.numeric import compared
from viewloom.functions.randomness import DEFAULT_SEED, random_key, random_bucket
from viewloom.kernels.arrays import to_list_array, as_matrix
from viewloom.kernels.autoencoder import Network, shard_pass
from viewloom.operators.distributed.folding import BatchAggregator
from viewloom.sources.literals import create_small_df
from viewloom.sources.scratch import materialize

HIDDEN_WIDTHS = (32, 16, 8, 16, 32)
EPOCHS = 50

_INITIAL_LEARNING_RATE = 0.01
_SHARD_ROWS = 2**15
_MIN_SHARDS = 4

# Training amplifies floating-point noise, so round features to a precision that is stable under summation.
_TRAINING_DECIMALS = 4


@dataclass(frozen=True)
class Autoencoder:
    """A fitted network with its training and validation mean squared error after each epoch."""

    columns: Sequence[str]
    network: Network
    errors: list[tuple[float | None, float | None]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        key: str,
        columns: Sequence[str],
        is_held_out: Column,
        passes: int = EPOCHS,
        seed: int = DEFAULT_SEED,
    ) -> "Autoencoder":
        """Fit on standardised ``columns``, using held-out rows only for validation.

        If there are no training rows, the network is returned untrained.
        """
        if passes < 1:
            raise ParameterError("training needs at least one pass")
        network = Network.initial((len(columns), *HIDDEN_WIDTHS, len(columns)), seed)
        split_sizes = {False: 0, True: 0} | dict(
            df.groupBy(is_held_out).count().collect()
        )
        if not split_sizes[False]:
            return cls(columns, network, [])
        shards = BatchAggregator(
            _pack_into_shards(df, key, columns, is_held_out, sum(split_sizes.values()))
        )
        state = np.pad(network.parameters[None], ((0, 2), (0, 0)))
        errors = []
        # Loss is computed before each update, so an extra epoch with learning rate 0 evaluates the final network.
        for epoch in range(passes + 1):
            learning_rate = (
                _INITIAL_LEARNING_RATE * (1 + math.cos(math.pi * epoch / passes)) / 2
            )
            train_shard = partial(
                shard_pass,
                network.widths,
                state,
                split_sizes,
                learning_rate,
                epoch,
                seed,
            )
            losses, updated_state = np.split(
                shards.fold(train_shard, size=state.size), [2]
            )
            errors.append(
                (float(losses[0]), float(losses[1]) if split_sizes[True] else None)
            )
            state = updated_state.reshape(state.shape) if learning_rate else state
        return cls(columns, Network(network.widths, state[0]), errors[1:])

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with ``embedding``, ``reconstruction`` and ``squared_error``."""
        network = self.network
        passthrough_cols = df.drop(*self.columns).columns
        placeholders = {
            "embedding": col("_point"),
            "reconstruction": col("_point"),
            "squared_error": lit(0.0),
        }

        def embed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                embedding, decoded = network.apply(inputs := as_matrix(batch["_point"]))
                outputs = (
                    to_list_array(embedding),
                    to_list_array(decoded),
                    np.square(decoded - inputs).mean(axis=1),
                )
                yield pa.record_batch([*batch.columns[:-1], *outputs], output_cols)

        assembled = df.select(
            *passthrough_cols, array(*map(compared, self.columns)).alias("_point")
        )
        output_cols = [*passthrough_cols, *placeholders]
        return assembled.mapInArrow(
            embed,
            assembled.withColumns(placeholders)
            .select(*output_cols)
            .schema.toNullable(),
        )

    def learning_curve(self, spark: SparkSession) -> DataFrame:
        rows = [(epoch, *errors) for epoch, errors in enumerate(self.errors, start=1)]
        return create_small_df(
            spark, rows, "pass_no int, train_error double, validation_error double"
        )

    def weights(self, spark: SparkSession) -> DataFrame:
        """Return one row per layer with its ``weights`` (one array per input) and ``biases``."""
        layers = enumerate(self.network.layers(), start=1)
        rows = [
            (layer_no, weights.tolist(), biases.tolist())
            for layer_no, (weights, biases) in layers
        ]
        return create_small_df(
            spark, rows, "layer int, weights array<array<double>>, biases array<double>"
        )


def _pack_into_shards(
    df: DataFrame, key: str, columns: Sequence[str], is_held_out: Column, n_rows: int
) -> DataFrame:
    n_shards = max(_MIN_SHARDS, math.ceil(n_rows / _SHARD_ROWS))
    feature_vector = array(
        *(F.round(column, _TRAINING_DECIMALS).cast("float") for column in columns)
    )
    ordered_samples = sort_array(
        collect_list(struct(random_key(key), feature_vector.alias("point")))
    )
    shards = df.groupBy(
        random_bucket(lit(n_shards), key).alias("shard"),
        is_held_out.alias("is_held_out"),
    )
    packed = shards.agg(flatten(ordered_samples["point"]).alias("values"))
    return materialize(packed.repartitionById(n_shards, col("shard").cast("int")))
