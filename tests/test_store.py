"""Appends, snapshot pointers and result files, with rows worked out by hand."""
from __future__ import annotations

from pyspark.sql import functions as F

from culdesac.functions.text import tokens
from culdesac.operators.ingest import assign_repo
from culdesac.sources.log import read_text_log
from culdesac.sources.store import LogStore


def decided(rows):
    """Ledger rows that append each row's text as it is."""
    nothing = F.lit(None).cast("string")
    return rows.select(
        "key", F.col("key").cast("long").alias("place"), F.lit(True).alias("accepted"), F.array().cast("array<string>").alias("errors"),
        nothing.alias("id"), nothing.alias("repo"), F.current_timestamp().alias("at"), "line", nothing.alias("input"),
    )


def test_many_appends_keep_short_names_in_order(spark, tmp_path):
    base = str(tmp_path / "base")
    spark.createDataFrame([("log-0007.jsonl", 1, "{}")], "segment string, line_no long, line string").write.parquet(base)
    for i in range(12):
        store = LogStore(spark, str(tmp_path / "store"), [base])
        store.append("ingest", spark.createDataFrame([(str(i), str(i))], "key string, line string"), decided)
    rows = store.lines().orderBy("segment").collect()
    assert [r["line"] for r in rows] == ["{}", *map(str, range(12))]
    names = [r["segment"] for r in rows]
    assert names == sorted(names) and names[0] == "log-0007.jsonl" and len({len(n) for n in names[1:]}) == 1
    assert [r["line"] for r in store.lines(after=names[-2]).collect()] == ["11"] and store.lines(after=names[-1]).isEmpty()


def test_text_files_number_their_lines_over_many_splits(spark, tmp_path):
    texts = [f"{i} " + "é\u2028" * (i % 40) for i in range(3000)]
    (tmp_path / "a.jsonl").write_text("\r\n".join(texts), encoding="utf-8", newline="")
    (tmp_path / "b.jsonl").write_text("\n\nlast\n", encoding="utf-8", newline="")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        log = read_text_log(spark, [str(tmp_path)])
        assert log.rdd.getNumPartitions() > 10
        rows = {(r["segment"], r["line_no"]): r["line"] for r in log.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert rows == {("a.jsonl", i): t for i, t in enumerate(texts, 1)} | {("b.jsonl", 1): "", ("b.jsonl", 2): "", ("b.jsonl", 3): "last"}


def test_repo_from_remote_urls(spark):
    cases = {"git@host:a/b.git": "a/b", "file:///srv/git/api": "git/api", " https://h.org/Own/x.y.git\n": "Own/x.y", "a/b": "dir", "host:b": "dir", "": "dir"}
    rows = [(url, None, None, "/w/dir/") for url in cases]
    found = assign_repo(spark.createDataFrame(rows, "remote_url string, repo_arg string, configured_repo string, work_dir string"))
    assert {r["remote_url"]: r["repo"] for r in found.collect()} == cases


def test_dotted_capital_i_stays_in_its_word(spark):
    assert spark.range(1).select(tokens(F.lit("İstanbul Café"))).first()[0] == ["istanbul", "cafe"]
