"""Table-level entry points to the cleaning levels."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pagelens.functions import text as X

LEVELS = ("basica", "completa")


def parse_level(level: str) -> str:
    """The cleaning level name in lower case; unknown names raise ValueError."""
    name = str(level).strip().lower()
    if name not in LEVELS:
        raise ValueError(f"unknown cleaning level {level!r}; expected one of {LEVELS}")
    return name


def preprocess(df: DataFrame, level: str = "basica", column: str = "body", out: str | None = None) -> DataFrame:
    """Append the cleaned text of ``column`` at ``level`` ('basica' or
    'completa', any case) as ``out`` (default ``body_<level>``).

    The level is checked before any plan is built; nothing is computed until
    an action runs.
    """
    name = parse_level(level)
    target = out or f"body_{name}"
    if name == "basica":
        return X.with_basic_clean(df, column, target)
    return X.with_full_clean(df, column, target)
