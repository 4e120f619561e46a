"""Search-intent rules on queries.

All three rules test the lower-cased query and match inside words, so
"costume" is transactional and "almost" is investigational.  A null query
gives a null flag.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Question openers: these words at the start with no word boundary needed ...
QUESTION_STARTS = ["what", "why", "how", "does", "where", "which", "when"]
# ... these followed by a space ...
QUESTION_STARTS_WITH_SPACE = ["can", "do", "who", "whose", "whos", "who's", "is", "are"]
# Transactional words, matched anywhere.
TRANSACTIONAL_WORDS = ["buy", "cost", "price", "cheap", "pricing", "affordable"]
# Investigation words matched anywhere, plus " vs" and " v.s." with the leading space.
INVESTIGATION_WORDS = ["best", "most", "cheapest"]
INVESTIGATION_COMPARISONS = [" vs", " v.s."]

QUESTION_PATTERN = "^(?:" + "|".join(QUESTION_STARTS + [w + " " for w in QUESTION_STARTS_WITH_SPACE]) + ")"
TRANSACTIONAL_PATTERN = "|".join(TRANSACTIONAL_WORDS)
INVESTIGATION_PATTERN = "|".join(INVESTIGATION_WORDS + [w.replace(".", r"\.") for w in INVESTIGATION_COMPARISONS])


def is_question(query: Column) -> Column:
    q = F.lower(query)
    return q.rlike(QUESTION_PATTERN) | q.endswith("?")


def is_transactional(query: Column) -> Column:
    return F.lower(query).rlike(TRANSACTIONAL_PATTERN)


def is_investigation(query: Column) -> Column:
    return F.lower(query).rlike(INVESTIGATION_PATTERN)


def starts_with_pattern(text: Column, pattern: str) -> Column:
    """True when the Java regex matches at the start of ``text``; false for null."""
    return F.coalesce(text.rlike("^(?:" + pattern + ")"), F.lit(False))
