"""Jobs that keep a registry tidy, on small made-up logs: lost entries, outdated ones, recurring ones, harvests and logs by repo."""
from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from culdesac.operators.harvest import harvest_sessions
from culdesac.operators.publishing import WITHOUT_ENTRY, log_name, repo_logs, write_repo_logs
from culdesac.operators.recovery import recover_entries, still_rejected
from culdesac.operators.releases import outdated_entries
from culdesac.operators.replay import current_state
from culdesac.sources.log import parse_log, read_text_log
from culdesac.sources.store import LogStore
from logs import entry, lines, marker, state_of


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_releases_compare_by_number(spark):
    versions = {
        "a": "1.9", "b": "v1.10", "c": "1.10.0", "d": "1.10.0.0-rc", "e": "main", "f": " 1.1", "g": None, "h": "1..2", "i": "0.0", "j": "1.2\n",
        "k": "V01.002", "l": "1." + "9" * 40, "m": "", "n": "v", "o": "1.2.", "p": "１.1",
    }
    texts = [entry(k, version=v) for k, v in versions.items()] + [marker("l"), marker("a"), entry("z", repo="r/A", version="1")]
    top = "1." + "9" * 40
    # The repo's releases: 0, 1.2, 1.9, 1.10 and the long one, which only a resolved entry names.
    assert rows(outdated_entries(state_of(spark, texts))) == [
        ("b", "r/a", "v1.10", top, 1), ("c", "r/a", "1.10.0", top, 1), ("i", "r/a", "0.0", top, 4), ("k", "r/a", "V01.002", top, 3)
    ]
    spelled = state_of(spark, [entry("a", version="v2.0"), entry("b", version="2"), entry("c", version="1")])
    assert rows(outdated_entries(spelled)) == [("c", "r/a", "1", "2", 1)]


def test_each_repo_log_replays_to_its_own_entries(spark, tmp_path):
    r = random.Random(3)
    repos = ["o/a", "o/A", "x/a", "", "." * 300, "o/ü\n"]
    texts = [entry(f"e{r.randrange(40)}", approach=f"try {i} ", repo=r.choice(repos)) for i in range(120)]
    texts += [marker(f"e{i}") for i in range(0, 50, 3)] + ["", "no json", '{\n"id": "e1",\r\n"_resolved": true}\n']
    r.shuffle(texts)
    log = lines(spark, texts[:60], "s1").union(lines(spark, texts[60:], "s2"))
    parsed = parse_log(log)
    logs = repo_logs(log, parsed).cache()
    folder = str(tmp_path / "logs")
    write_repo_logs(logs, folder)
    assert logs.count() == parsed.where("kind <> 'rejected'").count() == len(texts) - 2
    state = current_state(parsed).cache()
    for repo in {x["repo"] for x in state.collect()}:
        name = spark.range(1).select(log_name(F.lit(repo))).first()[0]
        own = read_text_log(spark, [f"{folder}/log={name}"], F.lit("s"))
        assert rows(current_state(parse_log(own))) == rows(state.where(F.col("repo") == repo))
        assert sorted(x["position"] for x in logs.where(F.col("repo") == repo).collect()) == list(range(1, own.count() + 1))
    left = spark.read.text(f"{folder}/log={WITHOUT_ENTRY}").collect()
    assert left and all("_resolved" in x["value"] for x in left)


def by_hand(**fields) -> str:
    return json.dumps({"repo": "o/r", "approach": "by hand", **fields})


def test_lost_entries_come_back_once(spark, tmp_path, monkeypatch):
    texts = [
        entry("kept"), by_hand(id="kept"), by_hand(id="a", approach="old"), by_hand(id="a", created_at="yesterday", turns_wasted=3, path="src"),
        by_hand(), " " + by_hand() + " ", by_hand(id=None, resolved=1, resolved_at="2026-01-02"), marker("b"), by_hand(id="b", created_at=5),
        by_hand(id=7), by_hand(agent="nobody"), '{"repo": "o/r"}', by_hand(_resolved=True), "[]", by_hand(id="", created_at=""),
    ]
    root = str(tmp_path / "store")
    LogStore(spark, root).load(lines(spark, texts))
    before = rows(current_state(parse_log(LogStore(spark, root).lines())))

    class Stopped(Exception):
        pass

    def stop(*_):
        raise Stopped

    with monkeypatch.context() as patched:
        patched.setattr(LogStore, "_write_segment", stop)
        with pytest.raises(Stopped):
            recover_entries(LogStore(spark, root))
    found = recover_entries(LogStore(spark, root))
    first = rows(found.select("line_no", F.coalesce("given_id", F.lit("-")), "repo", "resolved"))
    assert first == [(4, "a", "o/r", False), (6, "-", "o/r", False), (7, "-", "o/r", True), (9, "b", "o/r", True), (15, "", "o/r", False)]
    for _ in range(2):
        again = recover_entries(LogStore(spark, root))
        assert rows(again.select("line_no", "id")) == rows(found.select("line_no", "id"))
    store = LogStore(spark, root)
    state = current_state(parse_log(store.lines()))
    ids = {r["id"]: r["resolved"] for r in found.collect()}
    assert rows(state.where(~F.col("id").isin(*ids))) == before
    assert {r["id"]: r["resolved"] for r in state.where(F.col("id").isin(*ids)).collect()} == ids and len(ids) == 5
    assert state.where("id = 'a' and turns_wasted = 3 and path = 'src'").count() == 1
    assert state.where("resolved_at = timestamp'2026-01-02 00:00:00'").count() == 1
    assert store.lines().count() == len(texts) + 5
    rejected = {r["line_no"] for r in still_rejected(parse_log(lines(spark, texts)), found.select(F.lit("s1").alias("segment"), "line_no")).collect()}
    assert rejected == {2, 3, 5, 10, 11, 12, 13, 14}


def test_sessions_are_harvested_once(spark, tmp_path):
    # Made-up sessions: one gives up something on record, two give up the same new thing, one nothing.
    said = {
        "s1": "Let me try mocking the clock in tests.", "s2": "Let me try caching the lexer output on disk.",
        "s3": "Let me try CACHING the lexer output, on disk.", "s4": "All is well.",
    }
    turns = [(f, 1, "assistant", t, None, None, None, "o/r") for f, t in said.items()]
    turns += [(f, 2, "assistant", "That didn't work.", None, None, None, "o/r") for f in ("s1", "s2", "s3")]
    turns = spark.createDataFrame(turns, "file string, turn bigint, role string, text string, action string, path string, task_id string, repo string")
    root = str(tmp_path / "store")
    LogStore(spark, root).load(lines(spark, [entry("known", "in tests: mocking the clock", repo="o/r"), entry("other", said["s2"], repo="o/x")]))
    first = rows(harvest_sessions(turns, LogStore(spark, root)).select("file", "entry_id", "added"))
    assert [(f, added) for f, _, added in first] == [("s1", False), ("s2", True), ("s3", True)]
    assert first[0][1] == "known" and first[1][1] == first[2][1]
    assert rows(harvest_sessions(turns, LogStore(spark, root)).select("file", "entry_id", "added")) == first
    assert current_state(parse_log(LogStore(spark, root).lines())).count() == 3
