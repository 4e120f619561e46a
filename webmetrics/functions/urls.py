"""URL rules shared by analytics, search and inspection tables.

Three parts are derived from a URL or page path:

- *path*: the URL cut before its first ``?``, then stripped of scheme and host;
- *parameter*: the text between the first and second ``?`` (to the end when
  there is no second), null when there is no ``?``;
- *no-domain*: the whole URL stripped of scheme and host, query kept.

Stripping uses :data:`HOST_PREFIX_PATTERN` (leftmost match, group 1).  Text
that does not match, such as ``(not set)``, is kept unchanged, and a bare host
such as ``https://example.com`` becomes ``//example.com`` because the host part
may be empty and backtracking leaves the slashes to the path group.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional scheme, then everything up to the first slash is the host; group 1
# is the path.  Java regex semantics, matched from the start.
HOST_PREFIX_PATTERN = r"^(?:https?://)?[^/]*(/.*)"


def strip_host(url: Column) -> Column:
    """Drop scheme and host; text without a path is returned unchanged.

    The path group always starts with ``/``, so an empty extract means no match.
    """
    path = F.regexp_extract(url, HOST_PREFIX_PATTERN, 1)
    return F.when(path != "", path).otherwise(url)


def cut_query(url: Column) -> Column:
    """Everything before the first ``?`` (the whole text when there is none)."""
    return F.substring_index(url, "?", 1)


def url_parameter(url: Column) -> Column:
    """Text between the first and second ``?``; null without a ``?``."""
    return F.when(F.instr(url, "?") > 0, F.split_part(url, F.lit("?"), F.lit(2)))


def url_path(url: Column) -> Column:
    """Path: cut at the first ``?``, then drop scheme and host."""
    return strip_host(cut_query(url))


def path_section(path: Column, n: int) -> Column:
    """The n-th (zero-based) ``/``-separated part of a path, ``''`` when missing."""
    return F.split_part(path, F.lit("/"), F.lit(n + 1))
