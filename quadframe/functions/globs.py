"""Glob and ``/regex/`` patterns as Java regular expressions.

Globs are anchored and case-sensitive: ``*`` and ``?`` stay within one path
segment. In recursive globs, as graph maps have them, a segment ``**`` spans
zero or more directories and any other ``**`` spans anything. A pattern written ``/re/`` or ``/re/i`` is an unanchored regular
expression (``i``: case-insensitive).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_REGEX_SPECIALS = set(".+(){}[]^$|\\")
_SLASHED = re.compile(r"^/(.*)/(i?)$", re.S)


def glob_to_regex(glob: str) -> str:
    """Translate one glob without ``**`` to an anchored Java regex (Python side, for literal parameters)."""
    out = []
    i = 0
    while i < len(glob):
        ch = glob[i]
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        elif ch in _REGEX_SPECIALS:
            out.append("\\" + ch)
        else:
            out.append(ch)
        i += 1
    return "^" + "".join(out) + "$"


def pattern_to_regex(pattern: str) -> str:
    """A glob or ``/re/[i]`` parameter as one Java regex."""
    m = _SLASHED.match(pattern)
    if m and len(pattern) >= 2:
        return ("(?i)" if m.group(2) else "") + m.group(1)
    return glob_to_regex(pattern)


def glob_regex(pattern: Column, recursive: bool = True) -> Column:
    """The regex of globs stored in a table; with ``recursive``, ``**`` spans path segments."""
    escaped = F.regexp_replace(pattern, r"([.+(){}\[\]^$|\\])", r"\\$1")
    out = F.regexp_replace(escaped, r"\?", "[^/]")
    if recursive:
        out = F.regexp_replace(out, r"(?<![^/])\*\*/", "\u0001")
        out = F.regexp_replace(out, r"\*\*", "\u0002")
    out = F.regexp_replace(out, r"\*", "[^/]*")
    out = F.replace(out, F.lit("\u0001"), F.lit("(?:.*/)?"))
    out = F.replace(out, F.lit("\u0002"), F.lit(".*"))
    return F.concat(F.lit("^"), out, F.lit("$"))


def is_slashed_regex(pattern: Column) -> Column:
    return pattern.rlike(r"^/.*/i?$") & (F.length(pattern) >= 2)


def pattern_regex(pattern: Column) -> Column:
    """Column form of :func:`pattern_to_regex`."""
    body = F.regexp_extract(pattern, r"^/(.*)/(i?)$", 1)
    flag = F.regexp_extract(pattern, r"^/(.*)/(i?)$", 2)
    return F.when(
        is_slashed_regex(pattern),
        F.concat(F.when(flag == "i", F.lit("(?i)")).otherwise(F.lit("")), body),
    ).otherwise(glob_regex(pattern, recursive=False))
