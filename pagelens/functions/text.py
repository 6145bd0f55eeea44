"""Text jobs over a string column, as native Spark expressions.

Every function takes a DataFrame, the name of an input column and the name of
the output column, and returns the DataFrame with that column added. Multi-step
rules stage their intermediate values in temporary columns, so that each
regular expression runs once per row instead of once per reference; the
temporary columns are dropped again before returning. Nothing here triggers a
Spark action, and nothing leaves the JVM.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelens.functions import patterns as P
from pagelens.functions.stopwords import cleaning_stopwords

_counter = itertools.count()


def _tmp(label: str) -> str:
    return f"__pl_{label}_{next(_counter)}"


def _c(name: str | Column) -> Column:
    return F.col(name) if isinstance(name, str) else name


# ---------------------------------------------------------------------------
# Scalar expressions (one reference to the input each)
# ---------------------------------------------------------------------------


def strip_ws(col: str | Column) -> Column:
    """Remove leading and trailing Unicode white space (str.strip())."""
    return F.btrim(_c(col), F.lit(P.SPACES))


def collapse_ws(col: str | Column) -> Column:
    """Turn each white-space run into one space and trim the ends."""
    return F.trim(F.regexp_replace(_c(col), F.lit(P.WS_RUN), F.lit(" ")))


def remove_urls(col: str | Column) -> Column:
    return F.regexp_replace(_c(col), F.lit(P.URL), F.lit(" "))


def remove_emails(col: str | Column) -> Column:
    return F.regexp_replace(_c(col), F.lit(P.EMAIL), F.lit(" "))


def remove_folio_refs(col: str | Column) -> Column:
    return F.regexp_replace(_c(col), F.lit(P.FOLIO), F.lit(" "))


def rejoin_lines(col: str | Column) -> Column:
    """Undo line breaks in mid-sentence: one space instead, or none after a hyphen."""
    return F.regexp_replace(F.regexp_replace(_c(col), F.lit(P.WRAPPED_HYPHEN), F.lit("")), F.lit(P.WRAPPED), F.lit(" "))


def blank_ocr_noise(col: str | Column) -> Column:
    """Replace every character outside the kept alphabet by one space."""
    return F.regexp_replace(_c(col), F.lit(P.OCR_NOISE), F.lit(" "))


def whitespace_tokens(col: str | Column) -> Column:
    """Whitespace tokens of a text; null stays null, '' gives []."""
    return F.regexp_extract_all(_c(col), F.lit(P.TOKEN), 0)


def count_tokens(col: str | Column) -> Column:
    """Number of whitespace tokens as bigint; null stays null."""
    return F.regexp_count(_c(col), F.lit(P.TOKEN)).cast("bigint")


def kept_tokens(col: str | Column) -> Column:
    """Tokens of noise-stripped text, without all-digit or one-character ones."""
    tokens = F.regexp_extract_all(_c(col), F.lit(P.FULL_TOKEN), 0)
    return F.filter(tokens, lambda t: ~t.rlike(P.NUMERIC))


def drop_words(tokens: Column, words: Sequence[str]) -> Column:
    """Drop tokens that equal one of ``words``, keeping order and repeats."""
    words = list(dict.fromkeys(words))
    if not words:
        return tokens
    return F.filter(tokens, lambda t: ~t.isin(words))


def profiling_words(col: str | Column, stopwords: Sequence[str]) -> Column:
    """Whole lower-case Portuguese words of 3+ letters, stopwords removed.

    Null text gives an empty list.
    """
    words = F.regexp_extract_all(F.lower(_c(col)), F.lit(P.WORD), 0)
    return F.coalesce(drop_words(words, stopwords), F.array().cast("array<string>"))


def length_chars(col: str | Column) -> Column:
    return F.length(_c(col)).cast("bigint")


def count_sentences(col: str | Column) -> Column:
    return F.regexp_count(_c(col), F.lit(P.SENTENCE)).cast("bigint")


def share_of(col: str | Column, pattern: str) -> Column:
    """Matches of ``pattern`` per code point; 0.0 for null or empty text."""
    c = _c(col)
    return F.coalesce(
        F.try_divide(F.regexp_count(c, F.lit(pattern)), F.length(c)).cast("double"),
        F.lit(0.0),
    )


# ---------------------------------------------------------------------------
# Unicode normalization
# ---------------------------------------------------------------------------


# ICU4J ships with Spark; its static Normalizer.compose(text, false) is NFC.
ICU_NORMALIZER = "com.ibm.icu.text.Normalizer"


def nfc(col: str | Column) -> Column:
    """Unicode NFC of a text column; null stays null.

    Only texts holding a character that NFC can change are normalized at all (two cheap
    regular-expression tests rule out the rest, which is nearly every page), by ICU4J
    through ``reflect``, staying inside the JVM.
    """
    c = _c(col)
    needs = c.rlike(P.ABOVE_SPACING_MODIFIERS) & c.rlike(P.nfc_sensitive_class())
    return F.when(needs, F.reflect(F.lit(ICU_NORMALIZER), F.lit("compose"), c, F.lit(False))).otherwise(c)


# ---------------------------------------------------------------------------
# Staged DataFrame transforms
# ---------------------------------------------------------------------------


def with_unwrapped(df: DataFrame, col: str, out: str) -> DataFrame:
    """Strip the pseudo-JSON wrapper ``{"..."}`` and undo doubled quotes.

    Null or blank text gives ''. Otherwise the text is stripped; if it starts
    with '{' and ends with '}', those are dropped, the rest is stripped again,
    one enclosing pair of double quotes is dropped if present, and every '""'
    becomes '"'. No JSON is parsed, so nested wrappers lose one layer only.
    """
    s, inner = _tmp("strip"), _tmp("inner")
    wrapped = F.col(s).startswith("{") & F.col(s).endswith("}")
    df = df.withColumn(s, F.coalesce(strip_ws(col), F.lit("")))
    df = df.withColumn(
        inner,
        F.when(wrapped, strip_ws(F.col(s).substr(F.lit(2), F.length(s) - 2))),
    )
    quoted = F.col(inner).startswith('"') & F.col(inner).endswith('"')
    dequoted = F.when(quoted, F.col(inner).substr(F.lit(2), F.length(inner) - 2)).otherwise(
        F.col(inner)
    )
    unwrapped = F.replace(dequoted, F.lit('""'), F.lit('"'))
    df = df.withColumn(out, F.when(wrapped, unwrapped).otherwise(F.col(s)))
    return df.drop(s, inner)


def repaired(col: str | Column) -> Column:
    """Undo UTF-8 bytes read as Latin-1, or keep the text whole.

    The repair applies only when every character fits in Latin-1 and those
    bytes decode as valid UTF-8; one correct accent or one character above
    U+00FF leaves the whole text unchanged. Null stays null.
    """
    c = _c(col)
    fixed = F.try_validate_utf8(F.encode(c, "ISO-8859-1").cast("string"))
    return F.coalesce(F.when(~c.rlike(P.NON_LATIN1), fixed), c)


def with_basic_clean(df: DataFrame, col: str, out: str) -> DataFrame:
    """The basic cleaning level.

    Unwrap, repair the encoding, NFC, lower case, replace web addresses, then
    e-mail addresses, then folio references by one space, and collapse white
    space. Stopwords, digits, punctuation and citation tokens stay. Never null.
    """
    u, r, n, w, m = (_tmp(step) for step in ("unwrap", "repair", "nfc", "web", "mail"))
    df = with_unwrapped(df, col, u)
    df = df.withColumn(r, repaired(u))
    df = df.withColumn(n, F.lower(nfc(r)))
    # Most texts hold no address at all, which a plain search for its fixed part tells.
    web = F.col(n).contains("://") | F.col(n).contains("www.")
    df = df.withColumn(w, F.when(web, remove_urls(n)).otherwise(F.col(n)))
    df = df.withColumn(m, F.when(F.col(w).contains("@"), remove_emails(w)).otherwise(F.col(w)))
    return df.withColumn(out, collapse_ws(remove_folio_refs(m))).drop(u, r, n, w, m)


def full_tokens(basic: str | Column, stopwords: Sequence[str] | None = None) -> Column:
    """Tokens of the full cleaning level, computed from basic-cleaned text."""
    words = cleaning_stopwords() if stopwords is None else stopwords
    return drop_words(kept_tokens(basic), words)


def full_text(basic: str | Column, stopwords: Sequence[str] | None = None) -> Column:
    """The full cleaning level from basic-cleaned text: tokens joined by ' '."""
    return F.array_join(full_tokens(basic, stopwords), " ")


def with_full_clean(
    df: DataFrame,
    col: str,
    out: str,
    basic_out: str | None = None,
    stopwords: Sequence[str] | None = None,
) -> DataFrame:
    """Basic cleaning, then noise, number, short-token and stopword removal.

    When ``basic_out`` is given, the basic level is kept in that column; the
    full level is always derived from it, so text is cleaned only once.
    """
    b = basic_out or _tmp("basic")
    df = with_basic_clean(df, col, b)
    df = df.withColumn(out, full_text(b, stopwords))
    return df if basic_out else df.drop(b)


def with_stages(df: DataFrame, col: str, basic: str, full: str) -> DataFrame:
    """Add both cleaning levels of ``col`` side by side."""
    return with_full_clean(df, col, full, basic_out=basic)
