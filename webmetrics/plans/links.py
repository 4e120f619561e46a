"""Rank the pages of each site by the links between them.

Inspections report which URLs refer to a page. Those links make a graph per site, and a page ranks high when pages that
rank high lead to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webmetrics.operators.dedupe import latest_by
from webmetrics.sources.inspection import parse_inspections
from webmetrics.sources.tables import INSPECTION_PAGES, read_table
from webmetrics.storage import checkpoint_dir

DAMPING = 0.85
# Bound on the relative error of a page's rank.
TOLERANCE = 2e-4
# Steps between two looks at how much the ranks still change.
STEPS = 6


def referring_urls(pages: DataFrame) -> DataFrame:
    """The latest known referring URLs of every inspected page: ``site_id``, ``url``, ``referring_urls``."""
    found = parse_inspections(pages).where(F.col("_i.indexStatusResult").isNotNull())
    found = found.withColumn("referring_urls", F.col("_i.indexStatusResult.referringUrls"))
    return latest_by(found, ["site_id", "url"], ["fetched_at", "request_id"], ["referring_urls"])


def link_weights(links: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE, steps: int = STEPS) -> DataFrame:
    """For each page that links lead to, 1 plus ``damping`` times what the pages before it pass on.

    ``links`` has distinct rows of ``site_id``, ``src`` and ``dst``. A page passes its weight on in equal parts, so the
    weights solve ``w = 1 + damping * sum(w(src) / links out of src)``. They are found step by step and only grow on the
    way. Once no weight grows by more than ``tolerance`` in a step, none is off by more than that part of itself: weights
    larger by this part would already shrink. Each step is one join and one aggregation over the links.
    """
    out = links.groupBy("site_id", "src").agg(F.count("*").alias("links_out"))
    shares = links.join(out, ["site_id", "src"]).select("site_id", "src", "dst", (damping / F.col("links_out")).alias("share"))
    shares = shares.checkpoint()

    def passed_on(weights: DataFrame) -> DataFrame:
        of_src = weights.select("site_id", F.col("url").alias("src"), "weight")
        given = F.col("share") * F.coalesce("weight", F.lit(1.0))
        return shares.join(of_src, ["site_id", "src"], "left").select(
            "site_id", F.col("dst").alias("url"), given.alias("given"), F.lit(None).cast("double").alias("before")
        )

    def summed(given: DataFrame) -> DataFrame:
        return given.groupBy("site_id", "url").agg((1 + F.sum("given")).alias("weight"), F.max("before").alias("before"))

    weights = summed(shares.select("site_id", F.col("dst").alias("url"), F.col("share").alias("given"), F.lit(1.0).alias("before")))
    while True:
        for _ in range(steps - 1):
            weights = summed(passed_on(weights))
        last = weights.checkpoint()
        kept = last.select("site_id", "url", F.lit(0.0).alias("given"), F.col("weight").alias("before"))
        weights = summed(passed_on(last).union(kept)).checkpoint()
        growth = weights.agg(F.max(F.col("weight") - F.col("before"))).first()[0]
        if growth is None or growth <= tolerance:
            return weights.select("site_id", "url", "weight")


def internal_link_rank(pages: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Every page of every site with its links in and out and its share of the site's rank.

    A page is a URL that was inspected or that refers to one; links from a page to itself are left out. ``link_rank`` is
    how often a reader is on the page who follows links at random and, one time in ``1 / (1 - damping)`` or where no link
    leads on, starts anew at any page of the site. The ranks of a site add up to 1.
    """
    checkpoint_dir(pages.sparkSession)
    referred = referring_urls(pages).checkpoint()
    found = referred.select("site_id", F.explode("referring_urls").alias("src"), F.col("url").alias("dst"))
    found = found.where(F.col("src").isNotNull()).distinct()
    links = found.where("src != dst")
    ends = links.select(
        "site_id", F.explode(F.array(F.struct(F.col("src").alias("url"), F.lit(1).alias("out"), F.lit(0).alias("in")),
                                     F.struct(F.col("dst").alias("url"), F.lit(0).alias("out"), F.lit(1).alias("in")))).alias("e")
    ).select("site_id", "e.*")
    alone = referred.select("site_id", "url", F.lit(0).alias("out"), F.lit(0).alias("in"))
    counted = ends.union(alone).groupBy("site_id", "url").agg(F.sum("in").alias("links_in"), F.sum("out").alias("links_out"))
    weighted = counted.join(link_weights(links, damping), ["site_id", "url"], "left").fillna(1.0, ["weight"])
    totals = weighted.groupBy("site_id").agg(F.sum("weight").alias("total"))
    return weighted.join(totals, "site_id").select(
        "site_id", "url", "links_in", "links_out", (F.col("weight") / F.col("total")).alias("link_rank")
    )


def run_internal_link_rank(spark: SparkSession, folder: str) -> DataFrame:
    return internal_link_rank(read_table(spark, folder, INSPECTION_PAGES))
