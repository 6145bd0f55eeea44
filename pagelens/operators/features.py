"""Per-page feature jobs: lengths, noise shares, tokens, truncation.

All of these are narrow projections: they keep the partitioning of their
input and run inside whole-stage code generation, except the higher-order
array filters, which are interpreted but stay in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelens.functions import patterns as P
from pagelens.functions import text as X
from pagelens.functions.stopwords import profiling_stopwords

NOISE_COLUMNS = ("special_ratio", "digit_ratio", "upper_ratio")
LENGTH_COLUMNS = ("num_chars", "num_words", "num_sentences")


def with_length_metrics(df: DataFrame, text: str = "body") -> DataFrame:
    """Code points, whitespace tokens and sentence-mark runs; null for null text."""
    return df.withColumns(
        {
            "num_chars": X.length_chars(text),
            "num_words": X.count_tokens(text),
            "num_sentences": X.count_sentences(text),
        }
    )


def with_noise_metrics(df: DataFrame, text: str = "body") -> DataFrame:
    """Shares of special characters, decimal digits and capitals per code point.

    Null or empty text gives 0.0 for all three.
    """
    return df.withColumns(
        {
            "special_ratio": X.share_of(text, P.SPECIAL),
            "digit_ratio": X.share_of(text, P.DIGIT),
            "upper_ratio": X.share_of(text, P.UPPER),
        }
    )


def with_profile_features(df: DataFrame, text: str = "body") -> DataFrame:
    return with_noise_metrics(with_length_metrics(df, text), text)


def with_profiling_words(
    df: DataFrame, text: str = "body", out: str = "tokens", stopwords: Sequence[str] | None = None
) -> DataFrame:
    """Profiling word tokens of the raw text (lower-cased, never repaired)."""
    words = profiling_stopwords() if stopwords is None else stopwords
    return df.withColumn(out, X.profiling_words(text, words))


def explode_tokens(df: DataFrame, tokens: str, out: str = "term", position: str | None = None) -> DataFrame:
    """One row per token.

    ``explode_outer`` followed by a null filter is used on purpose: a plain
    ``explode`` of a computed array makes Catalyst infer a ``size > 0`` filter
    and inline the whole array computation into it, which runs the text
    pipeline twice.
    """
    keep = [c for c in df.columns if c != tokens]
    if position:
        exploded = df.select(*keep, F.posexplode_outer(tokens).alias(position, out))
    else:
        exploded = df.select(*keep, F.explode_outer(tokens).alias(out))
    return exploded.where(F.col(out).isNotNull())


def with_uppercase_words(df: DataFrame, text: str = "body") -> DataFrame:
    """All-capital words of two or more letters, and all words (letter runs)."""
    return df.withColumns(
        {
            "upper_words": F.regexp_count(F.col(text), F.lit(P.UPPER_WORD)).cast("bigint"),
            "words": F.regexp_count(F.col(text), F.lit(P.LETTER_WORD)).cast("bigint"),
        }
    )


def with_head_tail(df: DataFrame, text: str, head: int = 128, tail: int = 384) -> DataFrame:
    """Fit a text to ``head + tail`` whitespace tokens, keeping both ends.

    Adds ``n_tokens`` (int), ``truncated`` and ``text`` (the kept tokens joined
    by single spaces; '' when there are none).
    """
    if head < 0 or tail < 0:
        raise ValueError("head and tail must be non-negative")
    tok = "__pl_tokens"
    df = df.withColumn(tok, F.coalesce(X.whitespace_tokens(text), F.array().cast("array<string>")))
    n = F.size(tok)
    parts = []
    if head:
        parts.append(F.slice(tok, 1, head))
    if tail:
        parts.append(F.slice(tok, -tail, tail))
    cut = F.concat(*parts) if parts else F.array().cast("array<string>")
    truncated = n > F.lit(head + tail)
    return df.withColumns(
        {
            "n_tokens": n.cast("int"),
            "truncated": truncated,
            "text": F.array_join(F.when(truncated, cut).otherwise(F.col(tok)), " "),
        }
    ).drop(tok)
