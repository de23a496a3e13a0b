"""Save and load a trained secret tagger so that later batches of a corpus are scanned consistently."""

from hashlib import sha256
from string import printable

import numpy as np
import pyarrow as pa

from viewloom.errors import InputError
from viewloom.llm.kernels.crf import TAGS, ChainModel
from viewloom.llm.kernels.token_features import TokenBatch
from viewloom.sources.filesystem import Location
from viewloom.sources.literals import create_small_df
from viewloom.sources.output import JobOutput

_TAGGER_SCHEMA = "features_sha256 string, weights binary, transitions binary"
_WEIGHT = np.dtype("<f4")
_TRANSITION = np.dtype("<f8")

# Synthetic texts covering many token types. If their features change, saved weights are incompatible.
_PROBE_TEXTS = (
    printable,
    "Plain prose, über naïve 言語.",
    'user = "app"\nKey: ab_12.Cd3fGh5jKl7mN/09==\n',
)


def save_secret_tagger(tagger: ChainModel, output: JobOutput, name: str) -> Location:
    """Save the tagger under ``name`` as a single Parquet row of a few megabytes, and return its folder."""
    parameters = (
        tagger.weights.astype(_WEIGHT).tobytes(),
        tagger.transitions.astype(_TRANSITION).tobytes(),
    )
    output.parquet(
        name,
        create_small_df(
            output.folder.spark, [(_features_digest(), *parameters)], _TAGGER_SCHEMA
        ),
    )
    return output.folder / name


def load_secret_tagger(folder: Location) -> ChainModel:
    """Load a saved tagger. Raise :class:`InputError` if it is missing or was trained on different features."""
    rows = (
        folder.spark.read.schema(_TAGGER_SCHEMA).parquet(folder.pattern).take(2)
        if folder.holds_data()
        else []
    )
    if len(rows) != 1 or None in tuple(rows[0]):
        raise InputError(f"no secret tagger at {folder.path}")
    digest, *parameters = rows[0]
    if digest != _features_digest():
        raise InputError(
            f"the tagger at {folder.path} expects other token features; train it again"
        )
    arrays = map(np.frombuffer, parameters, (_WEIGHT, _TRANSITION))
    return ChainModel(*(array.reshape(-1, len(TAGS)) for array in arrays))


def _features_digest() -> str:
    return sha256(
        np.array(list(TokenBatch(pa.array(_PROBE_TEXTS)).features()), "<i8").tobytes()
    ).hexdigest()
