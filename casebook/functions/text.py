"""Column expressions for cleaning hand-typed operational text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Null for null, blank text or the text 'null' in any case; else trimmed text."""
    t = F.trim(_c(c))
    return F.when(t.isNull() | (t == "") | (F.lower(t) == "null"), F.lit(None).cast("string")).otherwise(t)


def id_list_pieces(c: Column | str) -> Column:
    """Comma-separated list as an array of trimmed, non-empty pieces.

    Missing values (see :func:`blank_to_null`) give an empty array. Order and
    repeats are kept.
    """
    cleaned = blank_to_null(c)
    pieces = F.transform(F.split(cleaned, ","), lambda p: F.trim(p))
    kept = F.filter(pieces, lambda p: p != "")
    return F.when(cleaned.isNull(), F.array().cast("array<string>")).otherwise(kept)


def pieces_are_ints(pieces: Column) -> Column:
    """True when every piece of a string array is an integer that fits an int."""
    return F.forall(pieces, lambda p: p.rlike(r"^[+-]?[0-9]+$") & p.try_cast("int").isNotNull())


def pieces_to_ints(pieces: Column) -> Column:
    """Cast each piece of a string array to int (null where not an integer)."""
    return F.transform(pieces, lambda p: p.try_cast("int"))
