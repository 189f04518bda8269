"""Text normalisation for categorical values.

Spark SQL has no Unicode normalisation function, so NFC runs in Python, but
only over *distinct* raw values (see ``operators.towns``): the per-row work
stays a JVM join against a small mapping table.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_WS = re.compile(r"\s+")

# Java regex for white space at either end, Unicode-aware.
_EDGE_WS = r"(?U)^\s+|\s+$"


def nfc_trim(value: str | None) -> str | None:
    """Trim white space and compose to Unicode NFC; empty text becomes None."""
    if value is None:
        return None
    text = unicodedata.normalize("NFC", value.strip()).strip()
    return text or None


def match_key(value: str | None) -> str | None:
    """Key for comparing names ignoring case and white space."""
    text = nfc_trim(value)
    if text is None:
        return None
    return _WS.sub("", text).lower()


def normalise_batches(batches: Iterator[pd.DataFrame], column: str) -> Iterator[pd.DataFrame]:
    """mapInPandas body: add ``text`` (trimmed NFC) and ``key`` for ``column``."""
    for pdf in batches:
        raw = pdf[column]
        out = pdf.copy()
        out["text"] = [nfc_trim(v) for v in raw]
        out["key"] = [match_key(v) for v in raw]
        yield out


def clean_token(col: Column | str) -> Column:
    """Trim (any white space), lower-case; empty becomes NULL.  JVM-side."""
    c = F.col(col) if isinstance(col, str) else col
    t = F.lower(F.regexp_replace(c, _EDGE_WS, ""))
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)
