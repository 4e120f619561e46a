"""Text cleaning rules for product names, keywords and column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNICODE_SPACE_RUN = r"(?U)\s+"
_UNICODE_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs included)."""
    return F.regexp_replace(c, _UNICODE_EDGE_SPACE, "")


def clean_product_name(name: Column) -> Column:
    """Normalise a raw product name.

    In order: strip, lower-case, ``-`` and ``_`` to space, ``&amp;`` to ``&``,
    literal escape text ``\\uXXXX`` to space, runs of white space to one space,
    strip again.
    """
    c = strip_space(name)
    c = F.lower(c)
    c = F.translate(c, "-_", "  ")
    c = F.replace(c, F.lit("&amp;"), F.lit("&"))
    c = F.regexp_replace(c, r"\\u[0-9a-f]{4}", " ")
    c = F.regexp_replace(c, _UNICODE_SPACE_RUN, " ")
    return strip_space(c)


# Keyword cleaning, as accepted by the keyword service.
# Apostrophe-like characters folded into a plain apostrophe: backtick, U+2018, U+2019.
KEYWORD_APOSTROPHES = "[`‘’]+"
# Non-ASCII runs become a space ...
KEYWORD_NON_ASCII = r"[^\x00-\x7F]+"
# ... except that German (language 1001) keeps Ä ä Ö ö Ü ü ß.
KEYWORD_NON_ASCII_GERMAN = r"[^\x00-\x7F\xC4\xE4\xD6\xF6\xDC\xFC\xDF]+"
# Punctuation runs that become a space (apostrophe and $ survive).
KEYWORD_PUNCTUATION = r"""[!¡⁄@%^()={}:;,.+\-–—_±~“"#<>?/|*¶•ªº&\[\]\\]+"""
# White space runs (the ASCII white space characters) become one space.
KEYWORD_SPACE = r"[\t\n\x0B\f\r\x1C-\x1F ]+"
GERMAN_LANGUAGE_ID = "1001"
DEFAULT_LANGUAGE_ID = "1000"


def clean_keyword(keyword: Column, language_id: Column) -> Column:
    """Clean a keyword into the form the keyword service accepts.

    ``language_id`` may be null, which is treated as the default language.
    """
    c = F.lower(keyword)
    c = F.regexp_replace(c, KEYWORD_APOSTROPHES, "'")
    c = F.when(
        F.coalesce(language_id, F.lit(DEFAULT_LANGUAGE_ID)) == GERMAN_LANGUAGE_ID,
        F.regexp_replace(c, KEYWORD_NON_ASCII_GERMAN, " "),
    ).otherwise(F.regexp_replace(c, KEYWORD_NON_ASCII, " "))
    c = F.regexp_replace(c, KEYWORD_PUNCTUATION, " ")
    c = F.regexp_replace(c, KEYWORD_SPACE, " ")
    return F.regexp_replace(c, r"^ +| +$", "")


def keyword_word_count(cleaned: Column) -> Column:
    """Number of space-separated words of a cleaned keyword (0 for '')."""
    return F.when(cleaned == "", F.lit(0)).otherwise(F.size(F.split(cleaned, " ")))


def snake_case(name: Column) -> Column:
    """Underscore before every non-initial capital A-Z, then lower-case."""
    return F.lower(F.regexp_replace(name, r"(?!^)([A-Z])", "_$1"))


def remove_ga_prefix(name: Column) -> Column:
    """Drop a leading ``ga:`` from an older-generation header name."""
    return F.regexp_replace(name, r"^ga:", "")
