"""Entries of fetched remote index pages: HTML directory indexes and FTP name lists.

``remote_listings(url, kind, fetched_at, body)`` holds one fetched page per
row. Both readers work row by row with JVM string functions: links are
found by regular expression (HTML indexes are rarely well-formed XML),
resolved against the page URL by RFC 3986, and numbered with
``posexplode`` so that every page keeps its own order.
"""

from __future__ import annotations

from html.entities import html5

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadframe.functions.terms import interleave

ENTRY_COLUMNS = ("url", "fetched_at", "pos", "entry_url", "basename", "type")

# An <a> tag's href value with its quotes; tag and attribute names in any case.
HREF_RE = r"(?is)<a(?=[\s/])(?:[^>\"']|\"[^\"]*\"|'[^']*')*?(?<=[\s/\"'])href\s*=\s*(\"[^\"]*\"|'[^']*')"
# Any character reference, numeric or named.
ENTITY_RE = r"&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|[A-Za-z][A-Za-z0-9]*);"
URL_RE = r"^([A-Za-z][A-Za-z0-9+.\-]*):(?://([^/?#]*))?([^?#]*)(\?[^#]*)?(#.*)?$"


def unique_pages(remote_listings: DataFrame) -> DataFrame:
    """One row per fetched page; rows equal in (url, fetched_at) are copies."""
    return remote_listings.dropDuplicates(["url", "fetched_at"])


def decode_entities(text: Column) -> Column:
    """Decode all HTML character references in one pass; unknown names stay as written."""
    # One literal for all names: a literal for each takes many seconds to plan.
    listed = "\x01".join(f"{name[:-1]}\x02{char}" for name, char in html5.items() if name.endswith(";"))
    names = F.str_to_map(F.lit(listed), F.lit("\x01"), F.lit("\x02"))
    refs = F.regexp_extract_all(text, F.lit(ENTITY_RE), 0)

    def char(ref):
        body = F.regexp_replace(ref, r"^&#?|;$", "")
        code = F.when(F.lower(F.substring(body, 1, 1)) == "x", F.conv(F.substring(body, 2, 8), 16, 16)).otherwise(
            F.conv(body, 10, 16))
        number = F.coalesce(F.decode(F.unhex(F.lpad(code, 8, "0")), "UTF-32"), F.lit("\uFFFD"))
        return F.when(ref.startswith("&#"), number).otherwise(F.coalesce(F.try_element_at(names, body), ref))

    decoded = interleave(F.split(text, ENTITY_RE, -1), F.transform(refs, char))
    return F.when(F.instr(text, "&") > 0, decoded).otherwise(text)


def remove_dot_segments(path: Column) -> Column:
    """RFC 3986 section 5.2.4 on a path: drop '.' segments, fold '..' into its parent."""
    segs = F.split(path, "/", -1)
    last = F.element_at(segs, -1)
    folded = F.aggregate(
        segs,
        F.array().cast("array<string>"),
        lambda acc, x: F.when(x == ".", acc)
        .when(x == "..", F.when(F.size(acc) > 1, F.slice(acc, 1, F.size(acc) - 1)).otherwise(acc))
        .otherwise(F.array_append(acc, x)),
    )
    # A path ending in '.' or '..' still names a directory.
    tail = F.when(last.isin(".", ".."), F.lit("/")).otherwise(F.lit(""))
    return F.concat(F.array_join(folded, "/"), tail)


def resolve_url(base: Column, ref: Column) -> Column:
    """Resolve reference ``ref`` against absolute URL ``base`` (RFC 3986 section 5.2)."""
    b_scheme = F.regexp_extract(base, URL_RE, 1)
    b_auth = F.regexp_extract(base, URL_RE, 2)
    b_path = F.regexp_extract(base, URL_RE, 3)
    b_query = F.regexp_extract(base, URL_RE, 4)
    r_path = F.regexp_extract(ref, r"^([^?#]*)", 1)
    r_rest = F.regexp_extract(ref, r"^[^?#]*(.*)$", 1)
    origin = F.concat(b_scheme, F.lit("://"), b_auth)
    merged_dir = F.regexp_extract(b_path, r"^(.*/)", 1)
    merged = F.when((b_auth != "") & (b_path == ""), F.concat(F.lit("/"), r_path)).otherwise(
        F.concat(merged_dir, r_path))
    absolute = ref.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:")

    def with_clean_path(url: Column) -> Column:
        auth_part = F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.\-]*:(?://[^/?#]*)?)", 1)
        p = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*:(?://[^/?#]*)?([^?#]*)", 1)
        rest = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*:(?://[^/?#]*)?[^?#]*(.*)$", 1)
        return F.concat(auth_part, remove_dot_segments(p), rest)

    return (
        F.when(absolute, with_clean_path(ref))
        .when(ref.startswith("//"), with_clean_path(F.concat(b_scheme, F.lit(":"), ref)))
        .when(ref.startswith("/"), F.concat(origin, remove_dot_segments(r_path), r_rest))
        .when(r_path == "", F.concat(origin, b_path, F.when(ref.startswith("?"), F.lit("")).otherwise(b_query), r_rest))
        .otherwise(F.concat(origin, remove_dot_segments(merged), r_rest))
    )


def url_host(url: Column) -> Column:
    """Host of an absolute URL, without user information and port."""
    auth = F.regexp_extract(url, URL_RE, 2)
    return F.regexp_replace(F.regexp_replace(auth, r"^.*@", ""), r":[0-9]*$", "")


def url_path(url: Column) -> Column:
    return F.regexp_extract(url, URL_RE, 3)


def last_segment(path: Column) -> Column:
    """Last non-empty segment of a path."""
    return F.regexp_extract(path, r"([^/]+)/*$", 1)


def index_entries(remote_listings: DataFrame) -> DataFrame:
    """Links of HTML index pages that lie below the page, numbered per page.

    A link is kept if it resolves to the page's host and to a path that
    continues the page's path with a non-empty segment; it is a directory
    when that segment is followed by '/'. A page's links are resolved,
    filtered and numbered inside its own row (array functions), so no
    shuffle is needed to number them.
    """
    pages = unique_pages(remote_listings).filter(F.col("kind") == "html").select("url", "fetched_at", "body")
    page_path = url_path(F.col("url"))
    page_host = url_host(F.col("url"))

    def resolve(quoted):
        return resolve_url(F.col("url"), decode_entities(F.substring(quoted, F.lit(2), F.length(quoted) - 2)))

    def below(entry):
        return F.substring(url_path(entry), F.length(page_path) + 1, F.lit(1 << 30))

    def keep(entry):
        path = url_path(entry)
        return ((url_host(entry) == page_host) & path.startswith(page_path)
                & (F.length(path) > F.length(page_path)) & below(entry).rlike(r"^[^/]"))

    links = F.transform(F.regexp_extract_all(F.col("body"), F.lit(HREF_RE), 1), resolve)
    kept = pages.select("url", "fetched_at", F.posexplode(F.filter(links, keep)).alias("p", "entry_url"))
    return kept.select(
        "url", "fetched_at", (F.col("p") + 1).cast("int").alias("pos"), "entry_url",
        last_segment(url_path(F.col("entry_url"))).alias("basename"),
        F.when(below(F.col("entry_url")).rlike(r"^[^/]+/"), F.lit("directory")).otherwise(F.lit("file")).alias("type"),
    )


def listing_entries(remote_listings: DataFrame) -> DataFrame:
    """Names of FTP listing pages, one per non-empty line, numbered per page."""
    pages = unique_pages(remote_listings).filter(F.col("kind") == "ftp").select("url", "fetched_at", "body")
    # Empty lines are dropped from the array before numbering, so positions count kept lines.
    kept = pages.select(
        "url", "fetched_at",
        F.posexplode(
            F.transform(
                F.filter(F.split(F.col("body"), r"\r\n|\n|\r", -1), lambda x: x != ""),
                lambda x: F.regexp_replace(x, "@$", ""),
            )
        ).alias("p", "name"),
    )
    return kept.select(
        "url", "fetched_at", (F.col("p") + 1).cast("int").alias("pos"),
        F.concat(F.col("url"), F.col("name")).alias("entry_url"),
        F.regexp_replace(F.col("name"), "/$", "").alias("basename"),
        F.when(F.col("name").endswith("/"), F.lit("directory")).otherwise(F.lit("file")).alias("type"),
    )


def listing_pages(remote_listings: DataFrame) -> DataFrame:
    """Distinct fetched pages ``(url, fetched_at)``."""
    return remote_listings.select("url", "fetched_at").distinct()


def all_entries(remote_listings: DataFrame) -> DataFrame:
    """Entries of HTML and FTP pages together."""
    return index_entries(remote_listings).unionByName(listing_entries(remote_listings))
