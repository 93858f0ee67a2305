"""Operators over DataFrames: cleaning, versions, splits, features, models, inspection, metrics."""

from tabula.operators import (
    cleaning,
    features,
    inspection,
    metrics,
    models,
    quarantine,
    split,
)

__all__ = [
    "cleaning",
    "features",
    "inspection",
    "metrics",
    "models",
    "quarantine",
    "split",
]
