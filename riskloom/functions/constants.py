"""Embed model parameters and other small Python values in a query plan as literals."""

from __future__ import annotations

import json
import zlib
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import crc32, from_json, get, lit, try_element_at


def constant(value: Any, data_type: str) -> Column:
    """Convert a nested list or dict to a single literal, parsed once during constant folding."""
    return from_json(lit(json.dumps(value)), data_type)


def lookup_position(name: Column, positions: Mapping[str, int]) -> Column:
    """Look up the position of ``name`` in constant time, returning null if it is not found.

    Spark map lookups are linear scans, so the keys are hashed into many small buckets by CRC32.
    """
    buckets: list[dict[str, int]] = [{} for _ in range(len(positions) + 1)]
    for key, position in positions.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = position
    bucket_index = (crc32(name.cast("binary")) % len(buckets)).cast("int")
    return try_element_at(
        get(constant(buckets, "array<map<string,int>>"), bucket_index), name
    )
