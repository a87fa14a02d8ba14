"""Writes append once and replay back; streams equal batch results across restarts."""

from __future__ import annotations

import glob
import os
import random
import tempfile

from logs import entry, lines, marker
from culdesac.operators import ingest
from culdesac.operators.insights import repo_totals
from culdesac.operators.replay import current_state
from culdesac.sources.log import parse_log
from culdesac.sources.store import LogStore
from culdesac.streaming import state as state_streams
from culdesac.streaming.turns import read_turns, stream_turn_counter

REQ_DDL = (
    "request_id bigint, requested_at timestamp, repo_arg string, configured_repo string, remote_url string, "
    "work_dir string, path string, approach string, reason string, turns_wasted bigint, agent string, "
    "version string, task_id string"
)


def _store(spark, base_texts):
    root = tempfile.mkdtemp(prefix="culdesac-store-")
    base = lines(spark, base_texts)
    base.write.mode("overwrite").parquet(f"{root}/base")
    return LogStore(spark, f"{root}/store", [f"{root}/base"])


def test_ingest_appends_once_and_replays(spark):
    store = _store(spark, [entry("old")])
    # Made-up write requests; the approach holds U+2028, which must survive the write
    # and the replay.
    reqs = spark.createDataFrame([
        (1, None, "o/r", None, None, "/w/r", "src/a.py", "raising the timeout", None, 3, "cursor", None, None),
        (2, None, None, None, "git@host:o/x.git", "/w/x", None, "ok", None, None, None, None, None),
        (3, None, None, None, None, "/w/y/", None, None, None, 0, "bogus", None, None),
    ], REQ_DDL)
    first = {r["request_id"]: r for r in ingest.ingest_log_requests(reqs, store).collect()}
    assert first[1]["accepted"] and first[2]["repo"] == "o/x" and not first[3]["accepted"]
    assert first[3]["errors"] == ["agent_unknown", "approach_missing", "turns_below_1"]
    again = {r["request_id"]: r["id"] for r in ingest.ingest_log_requests(reqs, store).collect()}
    assert again[1] == first[1]["id"]
    st = current_state(parse_log(store.lines()))
    assert st.count() == 3
    row = st.where(st.id == first[1]["id"]).first()
    assert row["approach"] == "raising the timeout" and row["resolved"] is False


def test_resolve_marks_known_ids_only(spark):
    store = _store(spark, [entry("abc"), entry("def")])
    reqs = spark.createDataFrame([(1, "abc"), (2, " abc"), (3, "nonexistentid"), (4, "abc")],
                                 "request_id bigint, entry_id string")
    found = {r["request_id"]: r["found"] for r in ingest.resolve_entries(reqs, store).collect()}
    assert found == {1: True, 2: False, 3: False, 4: True}
    st = {r["id"]: r["resolved"] for r in current_state(parse_log(store.lines())).collect()}
    assert st == {"abc": True, "def": False}
    assert parse_log(store.lines()).where("kind = 'resolution'").count() == 2


def test_state_stream_survives_restart(spark):
    texts = [entry(f"e{i}", f"approach {i}") for i in range(12)] + [marker("e3"), entry("e5", "rewrite")]
    df = lines(spark, texts)
    root = tempfile.mkdtemp(prefix="culdesac-stream-")
    src = f"{root}/src"
    os.makedirs(src)
    schema = df.schema
    halves = [df.where("line_no <= 7"), df.where("line_no > 7")]
    for i, part in enumerate(halves):
        part.coalesce(1).write.mode("overwrite").parquet(f"{root}/stage{i}")
    for i in range(2):
        for f in glob.glob(f"{root}/stage{i}/part-*.parquet"):
            os.rename(f, f"{src}/part-{i}.parquet")
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
        state_streams.stream_state(stream, f"{root}/out", f"{root}/checkpoint").awaitTermination()
    got = {tuple(r) for r in state_streams.read_stream_state(spark, f"{root}/out").collect()}
    want = {tuple(r) for r in current_state(parse_log(df)).collect()}
    assert got == want


def test_streams_read_appended_changes_before_and_after_compaction(spark, tmp_path):
    # Rewrites move entries to another repo, one marker comes before its entry, and the last batch repeats an old line.
    batches = [
        [entry("a", repo="o/x", turns_wasted=2), entry("b", repo="o/x"), marker("c")],
        [entry("a", repo="o/y", turns_wasted=5), entry("c", repo="o/y", turns_wasted=1)],
        [marker("b"), entry("a", repo="o/y", turns_wasted=5)],
    ]
    source, out, totals = (str(tmp_path / name) for name in ("log", "state", "totals"))
    seen = []
    for n, texts in enumerate(batches):
        part = lines(spark, texts, f"s{n}")
        part.coalesce(1).write.mode("append").parquet(source)
        seen.append(part)
        for start, folder in ((state_streams.stream_state, out), (state_streams.stream_repo_totals, totals)):
            start(spark.readStream.schema(part.schema).parquet(source), folder, f"{folder}-checkpoint").awaitTermination()
        log = seen[0]
        for more in seen[1:]:
            log = log.union(more)
        expected = current_state(parse_log(log))
        for _ in range(2):
            assert sorted(map(tuple, state_streams.read_stream_state(spark, out).collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
            if n == 1:
                state_streams.compact_state(spark, out)
        got = state_streams.read_stream_repo_totals(spark, totals)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, repo_totals(expected).select(*got.columns).collect()))
