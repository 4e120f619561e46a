"""Web, search and keyword analytics as lazy Spark DataFrame jobs.

The package reads landed analytics, search-performance, URL-inspection,
keyword-service and ads data, normalises it to shared dimensions (dates,
countries, landing pages, source and medium), labels it by intent, brand and
category, and joins and aggregates it across sources.  Every job takes and
returns DataFrames built from native Spark expressions so that Catalyst can
prune, push down and pipeline the whole plan.

Layout:

- ``functions``: column expressions (URLs, dates, text cleaning, intent rules,
  hit flags, labels, keyword series measures).
- ``sources``: readers of landed tables and parsers of their JSON payloads.
- ``operators``: reusable table operators (deduplication, latest-per-key,
  null-safe joins, ranking, banding, connected components).
- ``plans``: the end-to-end jobs, one function per report or table.
- ``streaming``: Structured Streaming versions of the ingest jobs.
"""

__version__ = "0.1.0"
