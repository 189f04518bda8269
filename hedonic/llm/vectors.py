"""Shared handling of vector columns."""

from __future__ import annotations

import numpy as np
import pandas as pd


def matrix(vectors: pd.Series, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows as doubles, shorter ones padded with zeros, and which of them are whole: not null, all components finite."""
    out, whole = np.zeros((len(vectors), dim)), np.zeros(len(vectors), bool)
    for i, vector in enumerate(vectors):
        if vector is not None:
            values = np.asarray(vector, np.float64)
            if np.isfinite(values).all():
                out[i, :len(values)], whole[i] = values, True
    return out, whole


def unpacked(data: bytes, dim: int) -> np.ndarray:
    return np.frombuffer(data, "<f8").reshape(-1, dim)
