"""Rule-based labels: brands and categories from product names or queries.

Rules are ordered ``(label, Java regex)`` pairs tested at the start of the text
(the pattern is anchored, not required to match the whole text).  They compile
into one ``CASE WHEN`` chain, so labelling stays inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

OTHER = "other"

Rules = Sequence[tuple[str, str]]


def _anchored(pattern: str) -> str:
    return "^(?:" + pattern + ")"


def first_word(text: Column) -> Column:
    """Text before the first space, the whole text when it has none."""
    return F.substring_index(text, " ", 1)


def first_matching_label(text: Column, rules: Rules, default: str = OTHER) -> Column:
    """Label of the first rule whose pattern matches at the start of ``text``.

    A null ``text`` gives null.
    """
    expr = F.lit(default)
    for label, pattern in reversed(list(rules)):
        expr = F.when(text.rlike(_anchored(pattern)), F.lit(label)).otherwise(expr)
    return F.when(text.isNotNull(), expr)


def nested_rules(categories: Mapping[str, Mapping[str, str]]) -> list[tuple[str, str, str]]:
    """Flatten ``{category: {subcategory: pattern}}`` into ordered triples."""
    return [(cat, sub, pat) for cat, subs in categories.items() for sub, pat in subs.items()]


def category_and_subcategory(text: Column, categories: Mapping[str, Mapping[str, str]]) -> Column:
    """Struct ``(category, subcategory)`` of the first nested rule matching at the start.

    No match gives ``other`` for both.
    """
    expr = F.struct(F.lit(OTHER).alias("category"), F.lit(OTHER).alias("subcategory"))
    for cat, sub, pattern in reversed(nested_rules(categories)):
        expr = F.when(
            text.rlike(_anchored(pattern)),
            F.struct(F.lit(cat).alias("category"), F.lit(sub).alias("subcategory")),
        ).otherwise(expr)
    return F.when(text.isNotNull(), expr)


def separate_category_rules(categories: Mapping[str, Mapping[str, str]]) -> tuple[Rules, Rules]:
    """Two independent ordered lists: categories (patterns joined per category) and subcategories."""
    cat_rules = [(cat, "|".join(f"(?:{p})" for p in subs.values())) for cat, subs in categories.items()]
    sub_rules = [(sub, pat) for subs in categories.values() for sub, pat in subs.items()]
    return cat_rules, sub_rules


# Brand rules for the product catalogue, in order: label, pattern at the start.
PRODUCT_BRAND_RULES: Rules = [
    ("alderbrook", "alderbrook"),
    ("brindle", "brindle"),
    ("halden", "halden"),
    ("mossvale", ".*mossvale"),
    ("ostrany", ".*ostrany"),
]

# Category rules for the product catalogue: category -> subcategory -> pattern.
PRODUCT_CATEGORY_RULES: dict[str, dict[str, str]] = {
    "outdoor": {
        "bags": ".*(rucksack|sleeping bag)",
        "shelter": ".*(tent|tarp|hammock)",
        "lighting": ".*(lantern|headlamp)",
    },
    "apparel": {
        "outerwear": ".*(jacket|poncho|gaiter)",
        "footwear": ".*(shoe|boot|sock)",
    },
    "kitchen": {
        "cookware": ".*(knife|kettle|stove|cast iron)",
    },
}
