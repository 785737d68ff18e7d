"""Word tokenizers as built-in Spark expressions (no Python per row).

Two word classes are offered because they disagree on accented text:

* Unicode: lower-case first, then split on every maximal run of characters
  that are not Unicode letters, decimal digits or underscore.  ``café``
  stays one word; a decomposed accent (a combining mark) separates.
* ASCII: split on runs outside ``[A-Za-z0-9_]`` first, then lower-case, so
  every non-ASCII letter is a separator and ``café`` becomes ``caf``.

Both keep the empty token that a leading or trailing separator, or an empty
line, leaves behind; callers drop it when they want words only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Separator runs: anything but a Unicode letter, decimal digit or underscore.
UNICODE_SEPARATORS = r"[^\p{L}\p{Nd}_]+"
#: Separator runs: anything but an ASCII letter, digit or underscore.
ASCII_SEPARATORS = r"[^A-Za-z0-9_]+"


def unicode_tokens(text: Column | str) -> Column:
    """Array of tokens with Unicode word boundaries, lower-cased."""
    c = F.col(text) if isinstance(text, str) else text
    return F.split(F.lower(c), UNICODE_SEPARATORS, -1)


def ascii_tokens(text: Column | str) -> Column:
    """Array of tokens with ASCII word boundaries, lower-cased after splitting."""
    c = F.col(text) if isinstance(text, str) else text
    return F.transform(F.split(c, ASCII_SEPARATORS, -1), lambda t: F.lower(t))


def has_word_character(text: Column | str) -> Column:
    """True when the text holds at least one Unicode letter or decimal digit."""
    c = F.col(text) if isinstance(text, str) else text
    return c.rlike(r"[\p{L}\p{Nd}]")
