"""Stopword lists used by the cleaning and profiling jobs.

The general Portuguese list is Spark's bundled Snowball list
(``StopWordsRemover.loadDefaultStopWords('portuguese')``, 203 words), loaded
from the JVM so that it never has to be copied into this package.
"""

from __future__ import annotations

import functools

# Court-specific words removed by full cleaning on top of the Portuguese list:
# court acronyms, folio abbreviations and contact-field labels.
COURT_STOPWORDS = (
    "stf", "stj", "trf", "tst", "tse", "tj", "tre",
    "fl", "fls", "pg",
    "email", "cep", "fone", "fax",
)

# Negation words that the negation-preserving variant of full cleaning keeps.
NEGATION_WORDS = (
    "não", "nem", "sem", "nunca", "jamais", "nada", "nenhum", "nenhuma", "ninguém",
)


@functools.lru_cache(maxsize=None)
def snowball_stopwords(language: str = "portuguese") -> tuple[str, ...]:
    """Spark's bundled Snowball stopword list for ``language``.

    Needs an active SparkContext, because the list ships inside Spark's JVM
    libraries.
    """
    from pyspark.ml.feature import StopWordsRemover

    return tuple(StopWordsRemover.loadDefaultStopWords(language))


def cleaning_stopwords() -> tuple[str, ...]:
    """The list full cleaning removes: Snowball Portuguese plus court words."""
    words = list(snowball_stopwords("portuguese"))
    words += [w for w in COURT_STOPWORDS if w not in words]
    return tuple(words)


def profiling_stopwords() -> tuple[str, ...]:
    """The list the profiling tokenizer removes: Snowball Portuguese only."""
    return snowball_stopwords("portuguese")
