"""Helpers for quoting column names for Spark and sanitizing them for storage."""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit

# Characters not allowed in stored column names. Each run is replaced with a single underscore.
UNSAFE_CHARS_PATTERN = "[^A-Za-z0-9_]+"


def quoted(name: str) -> str:
    """Quote a column name so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def string_array(values: Iterable[str]) -> Column:
    """Build a constant array of arbitrary strings from one JSON literal, regardless of length."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def sanitize_names(names: Iterable[str], max_length: int) -> list[str]:
    """Return sanitized, case-insensitively unique names of at most ``max_length`` characters.

    Duplicates are suffixed with ``_1``, ``_2`` and so on. The suffix counts towards the length.
    """
    seen: set[str] = set()
    collision_counts: Counter[str] = Counter()
    result = []
    for name in names:
        stem = candidate = re.sub(UNSAFE_CHARS_PATTERN, "_", name)[:max_length]
        while candidate.lower() in seen:
            collision_counts[stem.lower()] += 1
            suffix = f"_{collision_counts[stem.lower()]}"
            candidate = stem[: max_length - len(suffix)] + suffix
        seen.add(candidate.lower())
        result.append(candidate)
    return result
