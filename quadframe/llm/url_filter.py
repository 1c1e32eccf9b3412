"""Allow and block lists for web addresses, as one trie over reversed host labels and path segments."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_RULE_BYTES = 64 << 20


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, below a path prefix such as ``/`` or ``/en/1``."""

    verdict: str
    host: str
    path: str


@dataclass
class Node:
    """A place in the trie: further labels or segments, and rules that end within the next segment."""

    next: dict[str, Node] = field(default_factory=dict)
    paths: Node | None = None
    ends: dict[str, Rule] = field(default_factory=dict)
    end_lengths: list[int] = field(default_factory=list)


def build_trie(rules: list[Rule]) -> Node:
    """The trie of ``rules``; where a host and path are both allowed and blocked, the block stays."""
    root = Node()
    for rule in sorted(rules, key=lambda rule: rule.verdict == "block"):
        node = root
        for label in reversed(rule.host.split(".")):
            node = node.next.setdefault(label, Node())
        node.paths = node.paths or Node()
        node = node.paths
        *segments, last = rule.path.removeprefix("/").split("/")
        for segment in segments:
            node = node.next.setdefault(segment, Node())
        node.ends[last] = rule
        if len(last) not in node.end_lengths:
            node.end_lengths = sorted([*node.end_lengths, len(last)], reverse=True)
    return root


def longest_match(root: Node, host: str, path: str) -> Rule | None:
    """The longest rule, host and path together, that fits; on a tie the one with the longer host."""
    best: Rule | None = None
    node: Node | None = root
    segments = path[1:].split("/") if path.startswith("/") else []
    for label in reversed(host.split(".")):
        if (node := node.next.get(label)) is None:
            break
        below = node.paths
        for segment in segments if below else ():
            for length in below.end_lengths:
                rule = below.ends.get(segment[:length])
                if rule:
                    if best is None or len(rule.host + rule.path) >= len(best.host + best.path):
                        best = rule
                    break
            if (below := below.next.get(segment)) is None:
                break
    return best


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with the columns ``host``, ``path``, ``rule`` and ``verdict`` of every url.

    The host stands between the first ``://`` and the next ``/``, ``?``,
    ``#`` or the end, with A-Z in lower case; the path goes on to ``?``,
    ``#`` or the end. A null url, or one without ``://``, has both empty. A
    rule fits its host and all subdomains where the path starts with the
    rule's; the longest one decides, and without one ``default`` does. Every
    row stays; columns of the four names are replaced.

    The trie is broadcast, so ``rules`` may hold 64 MiB of text at most.
    """
    if sum(len(rule.host) + len(rule.path) for rule in rules) > MAX_RULE_BYTES:
        raise ValueError(f"the rules hold more than {MAX_RULE_BYTES} characters, too many to broadcast")
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judge(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        root = trie.value
        for hosts, paths in parts:
            found = [longest_match(root, host, path) for host, path in zip(hosts, paths, strict=True)]
            yield pd.DataFrame({"rule": [r and r.host + r.path for r in found], "verdict": [r.verdict if r else default for r in found]})

    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    split = pages.withColumns({"host": F.translate(part(1), upper, lower), "path": part(2)})
    judged = split.withColumn("judged", judge("host", "path"))
    return judged.withColumns({"rule": F.col("judged.rule"), "verdict": F.col("judged.verdict")}).drop("judged")
