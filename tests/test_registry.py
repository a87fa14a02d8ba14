"""A lasting registry: writes stopped anywhere are finished by whichever run comes next."""
from __future__ import annotations

import pytest

from culdesac.operators import ingest
from culdesac.operators.replay import current_state
from culdesac.plans.ingest import run_registry_store
from culdesac.sources.log import parse_log
from culdesac.sources.store import LogStore
from logs import entry, lines, marker

REQUESTS = (
    "request_id bigint, repo_arg string, configured_repo string, remote_url string, work_dir string, path string, approach string, "
    "reason string, turns_wasted bigint, agent string, version string, task_id string"
)


class Stopped(Exception):
    pass


def write_requests(spark, store, ids):
    # Made-up requests; every third has no approach and is refused.
    rows = [(i, "o/r", None, None, "/w", None, None if i % 3 == 0 else f"approach {i}", None, i, None, None, None) for i in ids]
    return ingest.ingest_log_requests(spark.createDataFrame(rows, REQUESTS), store)


def write_payloads(spark, store, ids):
    texts = ["{}" if i % 3 == 0 else f'{{"repo": "o/r", "approach": "approach {i}", "turns_wasted": {i}}}' for i in ids]
    return ingest.import_seed(spark.createDataFrame(list(zip(ids, texts, strict=True)), "line_no long, line string"), store)


def write_markers(spark, store, ids):
    rows = [(i, "unknown" if i % 3 == 0 else f"e{i}") for i in ids]
    return ingest.resolve_entries(spark.createDataFrame(rows, "request_id long, entry_id string"), store)


def test_seed_files_are_told_apart(spark, tmp_path):
    store = LogStore(spark, str(tmp_path / "store"))
    payload = '{"repo": "o/r", "approach": "x"}'
    table = lambda *texts: spark.createDataFrame(list(enumerate(texts, 1)), "line_no long, line string")
    assert tuple(ingest.import_seed(table(payload, payload, " ", "[]"), store, "one.jsonl").first()) == (2, 1)
    assert tuple(ingest.import_seed(table(payload), store, "two.jsonl").first()) == (1, 0)
    assert tuple(ingest.import_seed(table(payload, payload, " ", "[]", payload), store, "one.jsonl").first()) == (3, 1)
    assert store.lines().count() == 4


def test_stamps_stay_when_new_requests_come(spark, tmp_path):
    table = lambda ids: spark.createDataFrame([(i, "o/r", None, None, "/w", None, "x", None, None, None, None, None) for i in ids], REQUESTS)
    first = {tuple(r) for r in ingest.stamps(table([1, 2]), LogStore(spark, str(tmp_path))).collect()}
    later = {tuple(r) for r in ingest.stamps(table([1, 2, 3]), LogStore(spark, str(tmp_path))).collect()}
    assert first < later and len({r[1] for r in later}) == 3


def test_a_registry_from_log_to_report(spark, tmp_path):
    folder = str(tmp_path / "tables")
    texts = [entry("a", repo="o/r", turns_wasted=4), entry("b", repo="o/r"), entry("c", repo="o/x"), marker("c"), "not json", "", entry("a", "again", repo="o/r", turns_wasted=2)]
    lines(spark, texts).write.parquet(f"{folder}/log_lines.parquet")
    payloads = ['{"repo": "o/new", "approach": "seed", "turns_wasted": 5}', '{"repo": "o/r", "approach": "seed"}', "{"]
    spark.createDataFrame(list(enumerate(payloads, 1)), "line_no long, line string").write.parquet(f"{folder}/payload_lines.parquet")
    request = (1, "o/r", None, None, "/w", None, "logged", None, 3, None, None, None)
    spark.createDataFrame([request, (2, *request[1:]), (3, *request[1:6], None, *request[7:])], REQUESTS).write.parquet(f"{folder}/log_requests.parquet")
    spark.createDataFrame([(1, "b"), (2, "B"), (3, "b")], "request_id long, entry_id string").write.parquet(f"{folder}/resolve_requests.parquet")
    expected = {("o/r", 5, 4, 3, 8), ("o/x", 1, 0, 0, 0), ("o/new", 1, 1, 1, 5)}
    for _ in range(2):
        assert {tuple(r) for r in run_registry_store(spark, folder, str(tmp_path / "store")).collect()} == expected
    assert LogStore(spark, str(tmp_path / "store")).lines().count() == 7 + 2 + 2 + 2
