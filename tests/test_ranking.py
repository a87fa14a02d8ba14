"""Block-wise ranking against one row at a time, and jobs whose rows are worked out by hand."""

from __future__ import annotations

import random
from datetime import datetime

import pyarrow as pa
from culdesac.operators.history import entry_history
from culdesac.sources.log import parse_log
from logs import entry, lines, marker


def test_history_across_segments(spark):
    first = lines(spark, [marker("b"), entry("a", "x"), entry("a", "y", path="p"), "broken"], "s1")
    later = lines(spark, [entry("a", "y", path="p"), marker("a"), entry("b"), entry("a", "z", path="p")], "s2")
    rows = entry_history(parse_log(first.unionByName(later))).orderBy("id", "revision").collect()
    assert [(r["id"], r["revision"], r["event"], r["changed"], r["resolved"]) for r in rows] == [
        ("a", 1, "created", [], False), ("a", 2, "rewritten", ["approach", "path"], False), ("a", 3, "rewritten", [], False),
        ("a", 4, "resolved", [], True), ("a", 5, "rewritten", ["approach"], True),
        ("b", 1, "resolved", [], None), ("b", 2, "created", [], True),
    ]
