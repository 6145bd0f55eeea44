"""Java regular expressions that reproduce Python's Unicode-aware text classes.

Spark evaluates regular expressions with ``java.util.regex``. Its ``\\s``, ``\\w``
and ``\\b`` are ASCII-only by default, and even with ``(?U)`` they differ from the
Unicode semantics the cleaning rules are written in (``(?U)\\s`` misses
U+001C-U+001F, ``(?U)\\w`` misses superscript digits that mojibake produces).
The classes below are therefore spelled out explicitly and spliced into every
pattern as text.
"""

from __future__ import annotations

import functools
import unicodedata

# Body of a character class matching Python's str.isspace(): tab to carriage
# return, the four information separators, NEXT LINE and every Unicode space,
# line or paragraph separator.
WS = r"\t-\r\x1c-\x1f\x85\p{Z}"

# Body of a character class matching Python's \w: letters, numbers, underscore.
W = r"\p{L}\p{N}_"

# A Python \b word boundary.
B = rf"(?:(?<=[{W}])(?![{W}])|(?<![{W}])(?=[{W}]))"

# Every character of that class, for trimming without a regular expression.
SPACES = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())

# Any character that does not fit in one Latin-1 byte.
NON_LATIN1 = r"[^\x00-\xff]"

# Web addresses: http://, https:// or www. and everything up to white space.
URL = rf"(?iu)(?:https?://|www\.)[^{WS}]+"

# E-mail addresses, bounded by Unicode word boundaries. The leading boundary is written
# for the first character, and the name before '@' is never given back: no part of it
# can be followed by '@'.
EMAIL = rf"(?:(?<![{W}])[{W}]|(?<=[{W}])[.+-])[{W}.+-]*+@[{W}-]+\.[{W}.]+{B}"

# Folio and page references ('fl', 'fls.', 'pg') and an optional number. The
# leading boundary is written as a look-behind: the next character is 'f' or
# 'p', a word character, so a boundary there just means no word character
# before it. Few characters are 'f' or 'p', so that is tested first.
FOLIO = rf"(?iu)(?=[fp])(?<![{W}])(?:f\.?l\.?s?\.?|p\.?g\.?)[{WS}]*\p{{Nd}}*{B}"

# Characters the full cleaning level blanks out: everything except a-z,
# U+00E0-U+00FC, decimal digits, underscore and white space.
OCR_NOISE = rf"[^a-z\xe0-\xfc\p{{Nd}}_{WS}]"

# A token made only of decimal digits.
NUMERIC = r"\A\p{Nd}+\z"

# A maximal run of kept, non-space characters of length two or more: the
# tokens that survive noise stripping, splitting and the one-character rule.
FULL_TOKEN = r"[a-z\xe0-\xfc\p{Nd}_]{2,}"

# A whitespace token: a maximal run of characters that are not white space.
TOKEN = rf"[^{WS}]+"

# A run of white space.
WS_RUN = rf"[{WS}]+"

# White space with exactly one line break in it, before a lower-case letter and not
# after the end of a sentence: a line wrapped in mid-sentence. In the second form the
# break follows a hyphenated letter.
_ONE_BREAK = rf"[{WS}&&[^\n]]*\n[{WS}&&[^\n]]*(?=\p{{Ll}})"
WRAPPED = rf"(?<=[^{WS}.!?:;]){_ONE_BREAK}"
WRAPPED_HYPHEN = rf"(?<=\p{{L}}-){_ONE_BREAK}"

# Runs of sentence marks.
SENTENCE = r"[.!?]+"

# Profiling word: a whole word of three or more lower-case Portuguese letters.
WORD = rf"(?<![{W}])[a-záéíóúâêîôûãõàèìòùç]{{3,}}(?![{W}])"

# Characters counted as special in the noise measures: not a word character,
# not white space and not common punctuation.
SPECIAL = rf"""[^{W}{WS}.,;:!?()'"°%/-]"""

# Decimal digits.
DIGIT = r"\p{Nd}"

# Capital letters counted by the noise measures.
UPPER = r"[A-ZÁÉÍÓÚÂÊÎÔÛÃÕÀÈÌÒÙÇ]"

# A word for the capital-word count: a maximal run of Unicode letters.
LETTER_WORD = r"\p{L}+"

# A maximal run of two or more letters that are all upper-case.
UPPER_WORD = r"(?<!\p{L})\p{Lu}{2,}(?!\p{L})"


# Every character NFC can change lies at or above U+0300; this class rules
# out the rest with a single range test.
ABOVE_SPACING_MODIFIERS = r"[^\x00-\x{2FF}]"

MERGE_GAP = 256


@functools.lru_cache(maxsize=1)
def nfc_sensitive_class() -> str:
    """Character class of code points that may change under NFC normalization.

    A text none of whose characters is in this class is already in NFC, so only
    texts that match it need to be normalized. The class is conservative: it
    holds every combining character, every character that is not NFC on its
    own, and every character that can be the second half of a canonical
    composition, or whose decomposition starts with one.
    """
    # Hangul vowel and trailing jamo compose algorithmically with a preceding
    # syllable; they are not listed in the decomposition data.
    trailing = set(range(0x1161, 0x1176)) | set(range(0x11A8, 0x11C3))
    for cp in range(0x110000):
        decomposition = unicodedata.decomposition(chr(cp))
        if decomposition and not decomposition.startswith("<"):
            parts = decomposition.split()
            if len(parts) == 2:
                trailing.add(int(parts[1], 16))
    flagged = []
    for cp in range(0x110000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        if (
            unicodedata.combining(ch)
            or cp in trailing
            or unicodedata.normalize("NFC", ch) != ch
            or ord(unicodedata.normalize("NFD", ch)[0]) in trailing
        ):
            flagged.append(cp)
    # Runs closer than MERGE_GAP code points are merged: Java tests a class
    # range by range, so fewer, wider ranges are faster, and a few extra
    # candidates only cost a Python call for an exact check.
    ranges = []
    start = prev = flagged[0]
    for cp in flagged[1:]:
        if cp <= prev + MERGE_GAP:
            prev = cp
            continue
        ranges.append((start, prev))
        start = prev = cp
    ranges.append((start, prev))
    body = "".join(
        rf"\x{{{a:X}}}" if a == b else rf"\x{{{a:X}}}-\x{{{b:X}}}" for a, b in ranges
    )
    return f"[{body}]"
