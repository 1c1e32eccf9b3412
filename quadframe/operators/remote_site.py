"""All files of a remote site, found by following its index pages through all directories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadframe.session import checked_broadcast, materialize
from quadframe.sources.listings import index_entries, url_path


def decoded_path(path: Column) -> Column:
    """A URL path as text; what is no valid escape stays as written, and ``+`` is no space."""
    return F.coalesce(F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), path)


def page_links(pages: DataFrame) -> DataFrame:
    """``(url, child, directory)``: what the newest copy of every HTML page links to directly below itself.

    A link that leads deeper counts as one to the directory on its way.
    """
    newest = pages.groupBy("url").agg(F.max_by(F.struct("fetched_at", "kind", "body"), "fetched_at").alias("page")).select("url", "page.*")
    below = F.substring(url_path(F.col("entry_url")), F.length(url_path(F.col("url"))) + 1, F.lit(1 << 30))
    base = F.regexp_extract("url", r"^([^?#]*)", 1)
    links = index_entries(newest).select("url", base.alias("base"), F.regexp_extract(below, r"^([^/]+/?)", 1).alias("name"))
    return links.select("url", F.concat("base", "name").alias("child"), F.col("name").endswith("/").alias("directory")).distinct()


def remote_files(pages: DataFrame, tops: DataFrame, max_depth: int = 1_000) -> tuple[DataFrame, DataFrame]:
    """Files below the pages ``tops (url)``, and the linked directories that have no page.

    Files come as ``(top, path, depth)`` with the path below the top page and
    the number of directories in it; missing directories as ``(top, url)``.
    ``pages`` is a table of fetched pages ``(url, kind, fetched_at, body)``.
    Only links that lead below their own page are followed, and a directory
    reached twice is opened once, so links back and loops end there. Each
    round follows all directories of one depth; no page is read again.
    """
    links = materialize(page_links(pages))
    folders = links.where("directory").drop("directory")
    frontier = materialize(tops.select(F.col("url").alias("top"), "url").distinct())
    reached, depth = frontier, 0
    while depth < max_depth:
        found = folders.join(checked_broadcast(frontier), "url").select("top", F.col("child").alias("url")).distinct()
        frontier = materialize(found.join(reached, ["top", "url"], "left_anti"))
        if frontier.isEmpty():
            break
        reached, depth = reached.unionByName(frontier), depth + 1
    reached = materialize(reached)
    missing = reached.join(pages.select("url").distinct(), "url", "left_anti").select("top", "url")
    below = F.substring(url_path(F.col("child")), F.length(url_path(F.col("top"))) + 1, F.lit(1 << 30))
    files = links.where("not directory").join(checked_broadcast(reached), "url").select("top", below.alias("path"))
    parts = F.split("path", "/", -1)
    return files.select("top", F.array_join(F.transform(parts, decoded_path), "/").alias("path"), (F.size(parts) - 1).alias("depth")), missing
