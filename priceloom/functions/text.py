"""Column expressions on listing titles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ASCII_SPACE = r"[ \t\n\x0B\f\r]+"


def title_words(title: Column) -> Column:
    """Tokenize a full title into distinct lowercase words; empty for a null title.

    Punctuation and accents are preserved, because they are part of model numbers and sizes.
    """
    tokens = F.split(F.lower(F.coalesce(title, F.lit(""))), _ASCII_SPACE)
    return F.array_distinct(F.array_remove(tokens, ""))
