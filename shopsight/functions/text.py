"""Product-name cleaning as native column expressions.

The cleaning prepares catalogue names for the word model. It runs as
``regexp_replace``/``translate`` inside whole-stage code generation, so no
Python function is called per row. Character classes are spelled out because
Java, Python and other engines disagree on ``\\s`` and on ``\\w`` outside ASCII.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopsight.functions.codes import col_of

# White space as the cleaning defines it: space, tab, line feed, carriage
# return, vertical tab and form feed.
WHITESPACE = " \\t\\n\\r\\u000B\\f"
_WS_CLASS = f"[{WHITESPACE}]"

# Letters of the Latin-1 Supplement and Latin Extended-A blocks that do not fold
# to their base letter by canonical decomposition, with their plain spelling.
FOLD_EXCEPTIONS = {
    "ß": "ss", "æ": "ae", "Æ": "AE", "œ": "oe", "Œ": "OE",
    "ø": "o", "Ø": "O", "ð": "d", "đ": "d", "Ð": "D", "Đ": "D",
    "ł": "l", "Ł": "L", "þ": "th", "Þ": "Th", "ı": "i",
    "ħ": "h", "Ħ": "H", "ŧ": "t", "Ŧ": "T", "ŋ": "ng", "Ŋ": "NG", "ĸ": "k", "µ": "u",
}
NO_BREAK_SPACE = "\u00a0"


def _latin_fold_table() -> dict[str, str]:
    """Map every letter of U+00C0..U+017F to plain ASCII letters.

    The rule: decompose (NFKD) and keep the ASCII letters, so ``á`` gives
    ``a`` and ``ĳ`` gives ``ij``; the exceptions above cover letters that do
    not decompose, and the micro sign.
    """
    table = dict(FOLD_EXCEPTIONS)
    for code in range(0x00C0, 0x0180):
        ch = chr(code)
        if ch in table or not unicodedata.category(ch).startswith("L"):
            continue
        base = "".join(c for c in unicodedata.normalize("NFKD", ch) if c.isascii() and c.isalpha())
        if base:
            table[ch] = base
    for ch in ("ª", "º"):
        table[ch] = unicodedata.normalize("NFKD", ch)
    table[NO_BREAK_SPACE] = " "
    return table


FOLD_TABLE = _latin_fold_table()


def fold_accents(c: str | Column) -> Column:
    """Latin accented letters to ASCII base letters, keeping case.

    One-to-one letters go through a single ``translate``; the few letters that
    become two characters (``ß``, ``æ``, ``þ``, ...) use ``replace``. Every other
    character is left unchanged.
    """
    single = {k: v for k, v in FOLD_TABLE.items() if len(v) == 1}
    multi = {k: v for k, v in FOLD_TABLE.items() if len(v) > 1}
    out = F.translate(col_of(c), "".join(single), "".join(single.values()))
    for src, dst in sorted(multi.items()):
        out = F.replace(out, F.lit(src), F.lit(dst))
    return out


# Step patterns of the cleaning (Java regex syntax).
NOT_WORD_OR_SPACE = f"[^A-Za-z0-9_{WHITESPACE}]"
# Only ASCII letters, digits and underscores make words, unlike in Java's word boundary.
NUMBER_OR_LONE_LOWER = "(?<![A-Za-z0-9_])([0-9]+|[a-z])(?![A-Za-z0-9_]) *"
DIGITS = "[0-9]+"
OUTER_SPACE = f"^{_WS_CLASS}+|{_WS_CLASS}+$"


def _replace_first(c: Column, pattern: str, replacement: str, limit: int | None) -> Column:
    """regexp_replace, optionally stopping after the first ``limit`` matches.

    ``split`` with a limit of n + 1 cuts at the first n matches only; joining
    the pieces with the replacement rebuilds the string with those n replaced.
    """
    if limit is None:
        return F.regexp_replace(c, pattern, replacement)
    return F.array_join(F.split(c, pattern, limit + 1), replacement)


def clean_text(c: str | Column, max_replacements: int | None = None) -> Column:
    """The seven cleaning steps, in order.

    1. line feed to space; 2. fold accents; 3. delete everything that is not an
    ASCII letter, digit, underscore or white space; 4. delete whole numbers and
    lone lower-case letters with the spaces after them; 5. delete remaining
    digits; 6. lower case; 7. strip outer white space.

    ``max_replacements`` caps steps 1, 3 and 4 at that many replacements each,
    leftmost first. A cap of 32 reproduces cleaning code that passed the regex
    flag value 32 where a replacement count belongs; the default is no cap.
    """
    out = F.coalesce(col_of(c), F.lit(""))
    out = _replace_first(out, "\n", " ", max_replacements)
    out = fold_accents(out)
    out = _replace_first(out, NOT_WORD_OR_SPACE, "", max_replacements)
    out = _replace_first(out, NUMBER_OR_LONE_LOWER, "", max_replacements)
    out = F.regexp_replace(out, DIGITS, "")
    out = F.lower(out)
    return F.regexp_replace(out, OUTER_SPACE, "")


def tokens(c: str | Column) -> Column:
    """Maximal runs of non-white-space characters, in order, repeats kept."""
    return F.filter(F.split(col_of(c), f"{_WS_CLASS}+"), lambda t: t != F.lit(""))


def full_text(category: str | Column, name: str | Column) -> Column:
    """Category, one space, then the name; NULL parts read as empty."""
    return F.concat(F.coalesce(col_of(category), F.lit("")), F.lit(" "), F.coalesce(col_of(name), F.lit("")))


def numeric_id(c: str | Column) -> Column:
    """Base-10 64-bit id from text: optional sign and ASCII digits, outer space ignored.

    Anything else (empty, letters, inner spaces, out of range) gives NULL.
    """
    trimmed = F.regexp_replace(col_of(c), OUTER_SPACE, "")
    return F.when(trimmed.rlike("^[+-]?[0-9]+$"), trimmed.try_cast("bigint"))
