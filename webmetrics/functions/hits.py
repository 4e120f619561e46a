"""Rules on analytics hits: channel split and boolean hit flags.

Every flag compares exactly and is never null: a null input gives false.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from webmetrics.functions.text import strip_space

GOOGLE_SOURCE = "google"
ORGANIC_MEDIUM = "organic"
NEW_VISITOR = "New Visitor"
ALL_VISITS_STAGE = "ALL_VISITS"
SITE_SEARCH_USED = "Visits With Site Search"


def source_of(source_medium: Column) -> Column:
    """Part 0 of ``source / medium`` split on ``/``, white space stripped."""
    return strip_space(F.split_part(source_medium, F.lit("/"), F.lit(1)))


def medium_of(source_medium: Column) -> Column:
    """Part 1 of ``source / medium``, white space stripped; null without a ``/``."""
    return F.when(
        F.instr(source_medium, "/") > 0, strip_space(F.split_part(source_medium, F.lit("/"), F.lit(2)))
    )


def _equals(c: Column, value: str) -> Column:
    return c.eqNullSafe(F.lit(value))


def is_google_organic(source: Column, medium: Column) -> Column:
    return _equals(source, GOOGLE_SOURCE) & _equals(medium, ORGANIC_MEDIUM)


def is_new_user(user_type: Column) -> Column:
    return _equals(user_type, NEW_VISITOR)


def is_shopping_stage_all(stage: Column) -> Column:
    return _equals(stage, ALL_VISITS_STAGE)


def has_site_search(search_used: Column) -> Column:
    return _equals(search_used, SITE_SEARCH_USED)


def has_item(item_quantity: Column) -> Column:
    return F.coalesce(item_quantity > 0, F.lit(False))


def flag_to_int(flag: Column) -> Column:
    """True to 1; false and null to 0."""
    return F.when(flag, F.lit(1)).otherwise(F.lit(0))


def zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))
