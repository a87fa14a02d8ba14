"""Helpers that build small logs and request tables for tests."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from culdesac.operators.replay import current_state
from culdesac.sources.log import parse_log


def entry(id_, approach="x", repo="r/a", created_at="2026-04-19T00:00:00+00:00", **extra) -> str:
    obj = {"id": id_, "repo": repo, "approach": approach, "created_at": created_at}
    obj.update(extra)
    return json.dumps(obj, ensure_ascii=False)


def marker(id_, at="2026-04-20T00:00:00+00:00") -> str:
    obj = {"id": id_, "_resolved": True}
    if at is not None:
        obj["_resolved_at"] = at
    return json.dumps(obj)


def lines(spark: SparkSession, texts: list[str], segment: str = "s1") -> DataFrame:
    rows = [(segment, i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "segment string, line_no bigint, line string")


def state_of(spark: SparkSession, texts: list[str]) -> DataFrame:
    return current_state(parse_log(lines(spark, texts)))


def requests(spark: SparkSession, rows: list[dict]) -> DataFrame:
    full = []
    for i, r in enumerate(rows):
        full.append((
            r.get("query_id", i + 1), r.get("approach"), r.get("repo"), r.get("all_repos", True),
            r.get("configured_repo"), r.get("path"), r.get("agent"), r.get("result_limit"),
            r.get("include_resolved"),
        ))
    return spark.createDataFrame(full, (
        "query_id bigint, approach string, repo string, all_repos boolean, configured_repo string, "
        "path string, agent string, result_limit int, include_resolved boolean"
    ))
