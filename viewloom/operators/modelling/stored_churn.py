"""Save and load a trained churn forest to score later days, and derive alerts from its scores."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array_position, col, lag, lit, when

from viewloom.errors import InputError
from viewloom.functions.numeric import holds
from viewloom.kernels.arrays import as_matrix
from viewloom.kernels.forest import probabilities
from viewloom.operators.distributed.joins import spread
from viewloom.operators.modelling.churn_features import CUTOFF, FEATURES
from viewloom.operators.modelling.churn_models import (
    PROBABILITY,
    ForestChurn,
    predicts_churn,
    saved_nodes,
)
from viewloom.operators.preparing.subscriptions import PAIR_KEY
from viewloom.sources.filesystem import Location
from viewloom.sources.literals import create_small_df
from viewloom.sources.output import JobOutput

_MANIFEST_SCHEMA = "features array<string>, training_day long, horizon long"


@dataclass(frozen=True)
class LoadedForest(ForestChurn):
    """A forest that scores from its saved ``nodes``, with the same probabilities as its pipeline.

    The pipeline evaluates all trees for each row, and the full forest does not fit in the CPU cache.
    This class evaluates one tree at a time on a batch of rows.
    """

    nodes: Broadcast

    @classmethod
    def at(cls, model_dir: Location, pipeline: PipelineModel) -> "LoadedForest":
        nodes = saved_nodes(
            model_dir.spark, f"{model_dir.pattern}/stages/*_{pipeline.stages[-1].uid}"
        )
        return cls(pipeline, model_dir.spark.sparkContext.broadcast(nodes))

    def with_probability(self, rows: DataFrame) -> DataFrame:
        nodes = self.nodes
        depth = self.model.getMaxDepth()

        def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                scores = probabilities(as_matrix(batch["features"]), nodes.value, depth)
                yield batch.drop_columns("features").append_column(
                    PROBABILITY, pa.array(scores)
                )

        assembled = self.pipeline.stages[0].transform(spread(rows, *PAIR_KEY))
        assembled = assembled.withColumn("features", vector_to_array(col("features")))
        return assembled.mapInArrow(
            predict, rows.withColumn(PROBABILITY, lit(None).cast("double")).schema
        )


@dataclass(frozen=True)
class StoredForest:
    """A Spark ML pipeline saved to a directory with a ``manifest`` of its features and training cutoff.

    The manifest is written last, so a model without one is incomplete and is never loaded.
    """

    forest: ForestChurn
    training_day: int
    horizon: int

    def save(self, output: JobOutput, name: str) -> Location:
        """Save the model under ``name`` and return its directory."""
        model_dir = output.claim(name)
        self.forest.pipeline.write().overwrite().save(model_dir.path)
        manifest = create_small_df(
            model_dir.spark,
            [(list(FEATURES), self.training_day, self.horizon)],
            _MANIFEST_SCHEMA,
        )
        manifest.write.json((model_dir / "manifest").path)
        return model_dir

    @classmethod
    def load(cls, model_dir: Location) -> "StoredForest":
        """Load a model. Raises :class:`InputError` if it is missing or does not match :data:`FEATURES`."""
        if not (model_dir / "manifest").holds_data():
            raise InputError(f"no finished churn model at {model_dir.path}")
        features, *metadata = (
            model_dir.spark.read.schema(_MANIFEST_SCHEMA)
            .json((model_dir / "manifest").pattern)
            .first()
        )
        pipeline = PipelineModel.load(model_dir.pattern)
        for expected in (features, pipeline.stages[0].getInputCols()):
            if expected != list(FEATURES):
                raise InputError(
                    f"{model_dir.path} expects the features {expected}, not {list(FEATURES)}"
                )
        return cls(LoadedForest.at(model_dir, pipeline), *metadata)


def with_alerts(scores: DataFrame, days: Sequence[int]) -> DataFrame:
    """Add each pair's ``previous_probability`` (from the preceding day in ``days``) and ``is_new_alert``."""
    day_index = array_position(lit(sorted(set(days))).cast("array<long>"), col(CUTOFF))
    window = Window.partitionBy(*PAIR_KEY).orderBy(CUTOFF)
    previous = when(
        lag(day_index).over(window) == day_index - 1, lag(PROBABILITY).over(window)
    )
    is_new = predicts_churn() & ~holds(predicts_churn("previous_probability"))
    return scores.withColumn("previous_probability", previous).withColumn(
        "is_new_alert", is_new
    )
