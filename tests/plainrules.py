"""The text rules told character by character, to check the Spark jobs against.

Texts are walked, not matched: a text is a row of *runs*, stretches of characters
that all satisfy one test. Only the e-mail and folio rules are defined by patterns.
"""

from __future__ import annotations

import re
import unicodedata
from itertools import groupby

EMAIL = re.compile(r"\b[\w.+-]+@[\w-]+\.[\w.]+\b", re.IGNORECASE)
FOLIO = re.compile(r"\b(f\.?l\.?s?\.?|p\.?g\.?)\s*\d*\b", re.IGNORECASE)

LATIN = set(map(chr, range(ord("a"), ord("z") + 1)))
ACCENTED = set("áéíóúâêîôûãõàèìòùç")
PLAIN_MARKS = set(".,;:!?()'\"°%/-")


def runs(text, test):
    """The stretches of characters that satisfy ``test``, in order."""
    return ["".join(own) for holds, own in groupby(text or "", test) if holds]


def words(text):
    return runs(text, lambda c: not c.isspace())


def one_spaced(text):
    return None if text is None else " ".join(words(text))


def in_word(c):
    return c.isalnum() or c == "_"


def inside(text, opening, closing):
    """The text between two marks, or None if it doesn't stand between them."""
    return text[1:-1] if text[:1] == opening and text[-1:] == closing else None


def unwrapped(text):
    outer = (text or "").strip()
    inner = inside(outer, "{", "}")
    if inner is None or outer == "{":
        return outer
    quoted = inside(inner.strip(), '"', '"')
    return '"'.join((inner.strip() if quoted is None else quoted).split('""'))


def repaired(text):
    """Read code points as bytes, if all of them fit and come out as whole text."""
    codes = [ord(c) for c in text or ""]
    if max(codes, default=0) > 0xFF:
        return text
    reading = bytes(codes).decode("utf-8", "replace")
    return reading if text is not None and reading.encode() == bytes(codes) else text


def composed_lower(text):
    return None if text is None else unicodedata.normalize("NFC", text).lower()


def without_web(text):
    """An address runs from its start to the next white space."""
    if text is None:
        return None
    out, at, low = [], 0, text.lower() if len(text.lower()) == len(text) else text
    while at < len(text):
        start = next((s for s in ("https://", "http://", "www.") if low.startswith(s, at)), None)
        end = at + len(start or "")
        if start and end < len(text) and not text[end].isspace():
            while end < len(text) and not text[end].isspace():
                end += 1
            out.append(" ")
            at = end
        else:
            out.append(text[at])
            at += 1
    return "".join(out)


def without(pattern, text):
    return None if text is None else pattern.sub(" ", text)


def lightly_cleaned(text):
    steps = (unwrapped, repaired, composed_lower, without_web)
    for step in steps:
        text = step(text)
    return one_spaced(without(FOLIO, without(EMAIL, text)))


def without_noise(cleaned):
    keeps = lambda c: c in LATIN or "à" <= c <= "ü" or c.isspace() or c.isdecimal() or c == "_"
    return "".join(c if keeps(c) else " " for c in cleaned)


def telling_words(cleaned):
    return [w for w in words(without_noise(cleaned)) if len(w) > 1 and not w.isdecimal()]


def fully_cleaned(text, stopwords):
    return " ".join(w for w in telling_words(lightly_cleaned(text)) if w not in stopwords)


def sizes(text):
    """Characters, words and runs of sentence marks."""
    return (None,) * 3 if text is None else (len(text), len(words(text)), len(runs(text, lambda c: c in ".!?")))


def noise_shares(text):
    """Shares of unusual marks, digits and capitals."""
    odd = lambda c: not (in_word(c) or c.isspace() or c in PLAIN_MARKS)
    capital = lambda c: c.lower() != c and c.lower() in LATIN | ACCENTED
    return tuple(sum(map(test, text or "")) / max(1, len(text or "")) for test in (odd, str.isdecimal, capital))


def corpus_words(text, stopwords):
    """Whole words of three or more Portuguese letters."""
    own = runs((text or "").lower(), in_word)
    return [w for w in own if len(w) > 2 and set(w) <= LATIN | ACCENTED and w not in stopwords]


def capital_words(text):
    """All-capital words of two or more letters, and all words."""
    if text is None:
        return (None, None)
    own = runs(text, lambda c: unicodedata.category(c)[0] == "L")
    return (sum(len(w) > 1 and {unicodedata.category(c) for c in w} == {"Lu"} for w in own), len(own))
