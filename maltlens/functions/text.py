"""Splitting and trimming text."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    replace,
    size,
    translate,
    when,
)

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
# Word delimiters: ASCII punctuation, ASCII whitespace and the no-break space.
SEPARATORS = string.punctuation + string.whitespace + NO_BREAK_SPACE
# The characters with Unicode's White_Space property.
UNICODE_WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
# A footer such as "575 charactershandle, Apr 2, 2020" splits into this many words.
FOOTER_WORD_COUNT = 5

# Listing the characters lets Java test them in one bit set, several times faster than \p{Punct}.
_WORD_PATTERN = (
    "[^" + "".join(f"\\x{ord(character):02x}" for character in SEPARATORS) + "]+"
)


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def is_ascii(text: Column) -> Column:
    """Check whether the text contains only single-byte (ASCII) characters."""
    return octet_length(text) == length(text)


def split_words(text: Column) -> Column:
    """Split text on `SEPARATORS` into non-empty words, in order. Null yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(_WORD_PATTERN), 0)


def normalize_for_splitting(text: Column) -> Column:
    """Replace no-break spaces with spaces and lowercase ASCII, preserving word boundaries.

    Most reviews are pure ASCII after the replacement, so they can use `lower`, which is much faster
    than `translate`.
    """
    normalized = replace(text, lit(NO_BREAK_SPACE), lit(" "))
    return when(is_ascii(normalized), lower(normalized)).otherwise(
        ascii_lower(normalized)
    )


def drop_last(items: Column, count: int) -> Column:
    """Drop the last `count` elements of an array. Shorter arrays become empty."""
    return F.slice(items, 1, greatest(size(items) - count, lit(0)))


def trim_whitespace(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace, including no-break spaces."""
    return btrim(text, lit(UNICODE_WHITESPACE))
