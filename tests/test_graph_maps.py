"""Files matched to the patterns of a graph map, against one test per pair (paths made up for the test)."""

from __future__ import annotations

import random
import re

from quadframe.operators.loads import assign_graphs


def matches(pattern: str, path: str) -> bool:
    """Whether a glob selects a path, told by splitting both into segments."""
    plain = lambda text: re.escape(text).replace(r"\*", "[^/]*").replace(r"\?", "[^/]")

    def fits(globs: list[str], names: list[str]) -> bool:
        if not globs:
            return not names
        if globs[0] == "**" and len(globs) > 1:
            return fits(globs[1:], names) or bool(names[1:]) and fits(globs, names[1:])
        return bool(names) and re.fullmatch(plain(globs[0]), names[0]) is not None and fits(globs[1:], names[1:])

    return fits(pattern.split("/"), path.split("/"))


def test_patterns_are_found_by_their_literal_start(spark):
    rng = random.Random(4)
    name = lambda letters: "".join(rng.choices(letters, k=rng.randint(1, 3)))
    path = lambda letters, more=(): "/".join(rng.choice([name(letters), *more]) for _ in range(rng.randint(1, 3)))
    files = sorted({(f"{d}/{rel}", d, rel) for d in "xy" for rel in (path("ab.") for _ in range(150))})
    patterns = [(d, 0, k, path("ab.*?", ["**"]).removesuffix("**") + rng.choice(["a", "*", ".b"]), f"g{k}") for d in "xz" for k in range(400)]
    patterns += [("y", 1, 0, "", "g"), ("y", 1, 1, None, "g"), ("y", 1, 2, files[-1][2], "g"), ("y", 1, 2, files[-1][2], "g")]
    table = spark.createDataFrame(patterns, "dataset string, dataset_pos int, row_pos int, pattern string, graph string")
    got = assign_graphs(spark.createDataFrame(files, "file string, dataset string, rel string"), table).select("file", "row_pos").collect()
    # Two wildcards in a row span segments wherever they stand; only whole segments of them are checked here.
    clear = {(d, k) for d, _, k, pattern, _ in patterns if pattern is not None and not re.search(r"[^/]\*\*|\*\*(?!/)", pattern)}
    expected = {(file, k) for file, d, rel in files for e, _, k, pattern, _ in patterns if d == e and (d, k) in clear and matches(pattern, rel)}
    found = [(row.file, row.row_pos) for row in got if (row.file[0], row.row_pos) in clear]
    assert len(found) == len(set(found)) and set(found) == expected and len(expected) > 300
