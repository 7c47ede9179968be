"""Document fingerprints that keep every word shingle whose hash lies below a fixed share of all hashes.

A long text keeps more hashes than a short one, so two fingerprints tell how much
of the smaller text the larger one holds, however unequal they are. The fingerprint
of several texts together follows from their own ones.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import words
from tidewater.llm.repeated_spans import span_hashes

SHINGLE_WORDS = 5
#: One of so many hashes is kept.
KEPT_ONE_IN = 8
#: Hashes are below 2^63; the kept ones below this.
LIMIT = (1 << 63) // KEPT_ONE_IN


def sketch(text: str | None) -> np.ndarray:
    """Sorted hashes of a text's shingles below LIMIT, each once; the least one if none is; nothing without words.

    Letter case counts, white space doesn't. A text of fewer words than a shingle has is one shingle.
    """
    tokens = words(text)
    if not tokens:
        return np.zeros(0, np.int64)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.append(0, ends[:-1] + 1)
    size = min(SHINGLE_WORDS, len(tokens))
    hashes = span_hashes(b" ".join(tokens), starts[:len(tokens) - size + 1], ends[size - 1:])
    hashes = (hashes >> np.uint64(1)).astype(np.int64)
    kept = hashes[hashes < LIMIT]
    return np.unique(kept) if len(kept) else hashes.min(keepdims=True)


def with_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``docs`` with the fingerprint (array<bigint>) of each text column in the new column that ``columns`` names for it.

    Null, empty and blank texts have an empty fingerprint. A column of the new name is replaced.
    """
    @F.pandas_udf("array<bigint>")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([sketch(t) for t in texts], dtype=object)

    return docs.withColumns({new: fingerprint(F.col(text)) for text, new in columns.items()})


def merged(a: str, b: str) -> Column:
    """Fingerprint of the texts of ``a`` and ``b`` together."""
    both = F.array_sort(F.array_union(a, b))
    below = F.filter(both, lambda h: h < LIMIT)
    return F.when(F.size(below) > 0, below).otherwise(F.slice(both, 1, 1))


def containment(a: str, b: str) -> Column:
    """Estimated part of the smaller text's shingles that the larger one has: 0 to 1, and 1 for two texts without words."""
    least = F.least(F.size(a), F.size(b))
    return F.when(least > 0, F.size(F.array_intersect(a, b)) / least).otherwise((F.size(a) == F.size(b)).cast("double"))


def as_text(fingerprint: str) -> Column:
    """A fingerprint as hexadecimal digits, 16 for each hash."""
    return F.array_join(F.transform(fingerprint, lambda h: F.lower(F.lpad(F.hex(h), 16, "0"))), "")
