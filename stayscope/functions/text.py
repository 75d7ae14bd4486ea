"""Text normalisation shared by the scorers and the text-quality queries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of characters that are not Unicode letters, numbers or underscore.
# Combining marks are not letters, so decomposed accents turn into spaces.
_NON_WORD = r"[^\p{L}\p{N}_]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c) -> Column:
    """Lower-case, non-word runs to one space, no outer spaces. NULL stays NULL."""
    return F.trim(F.regexp_replace(F.lower(_col(c)), _NON_WORD, " "))


def text_tokens(normalized) -> Column:
    """Tokens of normalised text; empty text gives an empty array."""
    n = _col(normalized)
    return F.when(n.isNull() | (n == ""), F.array().cast("array<string>")).otherwise(F.split(n, " "))


def token_count(normalized) -> Column:
    """Number of tokens of normalised text (0 for NULL or empty)."""
    return F.size(text_tokens(normalized)).cast("int")
