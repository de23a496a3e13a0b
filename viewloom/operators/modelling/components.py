"""Principal component analysis (PCA) for a small number of standardised columns."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame

from viewloom.functions.numeric import SCORE_DECIMALS, linear_combination


@dataclass(frozen=True)
class PrincipalComponents:
    """Unit ``directions`` in descending order of variance, each signed so its largest loading is positive."""

    columns: Sequence[str]
    directions: np.ndarray
    variances: np.ndarray

    @classmethod
    def fit(cls, centred: DataFrame, columns: Sequence[str]) -> "PrincipalComponents":
        """Compute the small covariance matrix of zero-mean columns in one aggregation, then eigendecompose it."""
        lower_triangle = np.tril_indices(len(columns))
        cov_exprs = [
            f"coalesce(avg(`{columns[i]}` * `{columns[j]}`), 0)"
            for i, j in zip(*lower_triangle)
        ]
        covariance = np.zeros((len(columns), len(columns)))
        covariance[lower_triangle] = centred.selectExpr(*cov_exprs).first()
        variances, eigenvectors = np.linalg.eigh(covariance)
        directions = eigenvectors.T[::-1]
        max_loading_indices = np.abs(directions).round(SCORE_DECIMALS).argmax(axis=1)
        signs = np.sign(directions[np.arange(len(columns)), max_loading_indices])
        return cls(columns, directions * signs[:, None], np.maximum(variances[::-1], 0))

    def coordinates(self, n: int) -> list[Column]:
        """Return expressions that project a row onto the first ``n`` components."""
        return [
            linear_combination(self.columns, direction)
            for direction in self.directions[:n]
        ]

    def variance_share(self, index: int) -> float:
        total_variance = self.variances.sum()
        return float(self.variances[index] / total_variance) if total_variance else 0.0

    def reconstruction_error(self, n: int) -> float:
        """Return the mean squared error per value when rows are reconstructed from ``n`` components."""
        return float(self.variances[n:].sum() / len(self.columns))
