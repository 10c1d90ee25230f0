"""Bitmap encoding for sets of integer ids, with 64 ids per word.

A set is stored as rows of ``word`` (index) and ``bits`` (bitmask), and a union is a ``bit_or`` per word.
Registries assign ids sequentially, so map-side aggregation reduces them to a few words before the shuffle,
even if all ids are distinct. Counts are always exact: sparse ids just take one word each.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pack_ids(id_col: str) -> dict[str, Column]:
    """Return the ``word`` index and ``bits`` mask expressions that encode the id in ``id_col``."""
    return {
        "word": F.expr(f"shiftright({id_col}, 6)"),
        "bits": F.expr(f"shiftleft(1L, int({id_col} & 63))"),
    }
