"""Names of saved results.

A result is saved under ``stem + key header + request (+ value header)``: the stem is the source
file name up to its first dot, the headers are the names of the key and value columns, and the
request is ``count``, ``ave``, ``top``, ``aveon`` or ``topaveon``. Derived names are lower-cased
and every character outside ``a-z``, ``0-9`` and ``_`` becomes ``_``, so that a name is always a
safe, case-insensitive table identifier.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five requests and the value column each one produces ("aveon"/"topaveon" take the value
# column's header as a suffix).
REQUESTS = ("count", "ave", "top", "aveon", "topaveon")

VALID_NAME = r"\A[a-z0-9_]+\z"
_INVALID_CHARS = r"[^a-z0-9_]"

# Key column names that would clash with the saved table's own columns get this suffix.
CLASHING_KEYS = ("id", "count")


def clean_name(name: Column) -> Column:
    """Lower-case and replace every character outside a-z, 0-9 and _ with _."""
    return F.regexp_replace(F.lower(name), _INVALID_CHARS, "_")


def is_valid_name(name: Column) -> Column:
    """True when the text is already a clean name (only a-z, 0-9 and _)."""
    return name.rlike(VALID_NAME)


def file_stem(file_name: Column) -> Column:
    """The file name's last path component up to its first dot (``/up/club1.2024.csv`` gives ``club1``)."""
    return F.substring_index(F.substring_index(file_name, "/", -1), ".", 1)


def result_name(stem: Column, key_header: Column, request: str, value_header: Column | None = None) -> Column:
    """The derived name of a saved result, cleaned."""
    parts = [stem, key_header, F.lit(request)]
    if request in ("aveon", "topaveon"):
        if value_header is None:
            raise ValueError(f"request {request!r} needs a value column")
        parts.append(value_header)
    return clean_name(F.concat(*parts))


def key_column_name(key_header: Column) -> Column:
    """The saved key column's name: the cleaned header, with ``_key`` appended on a clash."""
    cleaned = clean_name(key_header)
    return F.when(cleaned.isin(*CLASHING_KEYS), F.concat(cleaned, F.lit("_key"))).otherwise(cleaned)


def clean_name_text(name: str) -> str:
    """Python-side twin of :func:`clean_name`, for names given as arguments."""
    return re.sub(_INVALID_CHARS, "_", name.lower())


def check_name(name: str) -> str:
    """Return the name if it is a valid result name; raise ``ValueError`` otherwise."""
    if not isinstance(name, str) or re.fullmatch(r"[a-z0-9_]+", name) is None:
        raise ValueError(f"invalid result name {name!r}: use only a-z, 0-9 and _")
    return name
