"""Writes: choose the repo, validate, stamp, append entries; append resolution markers.

Validation and stamping are narrow projections.  Appends go through a
:class:`~culdesac.sources.store.LogStore`: each run first records what it decided, log lines
included, and then writes one new segment from there, so a run repeated after a stop
neither loses nor repeats anything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from culdesac import schema
from culdesac.functions import json_values as J
from culdesac.functions.text import trim_space
from culdesac.sources.log import entry_json, marker_json, sql_whitespace
from culdesac.sources.snapshots import registry_state
from culdesac.sources.store import LogStore


def _non_empty(c: Column) -> Column:
    return F.when(F.coalesce(c, F.lit("")) != "", c)


def _last_two_segments(url: Column) -> Column:
    """``owner/name`` at the end of a remote URL, without a final '.git'.

    NULL unless something separates the owner from what stands before it."""
    bare = F.when(url.endswith(".git"), F.left(url, F.length(url) - 4)).otherwise(url)
    parts = F.split(F.translate(bare, ":", "/"), "/")
    owner, name = F.get(parts, F.size(parts) - 2), F.get(parts, F.size(parts) - 1)
    return F.when((F.size(parts) > 2) & (owner != "") & (name != ""), F.concat_ws("/", owner, name))


def assign_repo(requests: DataFrame) -> DataFrame:
    """Add ``repo``: the explicit value, else the configured default, else the last two
    segments of the remote URL without '.git', else the last folder of the working
    directory.  Values are used as written."""
    remote = _last_two_segments(trim_space(F.col("remote_url")))
    dir_name = F.regexp_extract(F.col("work_dir"), r"([^/]*)/*$", 1)
    repo = F.coalesce(_non_empty(F.col("repo_arg")), _non_empty(F.col("configured_repo")), _non_empty(remote), dir_name)
    return requests.withColumn("repo", repo)


def entry_rule_errors(repo: Column, approach: Column, reason: Column, turns: Column, agent: Column) -> Column:
    """Sorted list of the write rules a payload breaks (empty when valid)."""
    checks = [
        F.when(agent.isNotNull() & ~agent.isin(*schema.AGENTS), F.lit("agent_unknown")),
        F.when(approach.isNull(), F.lit("approach_missing")),
        F.when(F.length(approach) > schema.MAX_APPROACH_CHARS, F.lit("approach_too_long")),
        F.when(F.length(reason) > schema.MAX_REASON_CHARS, F.lit("reason_too_long")),
        F.when(F.coalesce(repo, F.lit("")) == "", F.lit("repo_missing")),
        F.when(turns.isNotNull() & (turns < 1), F.lit("turns_below_1")),
    ]
    joined = F.concat_ws(",", *checks)
    return F.when(joined == "", F.array().cast("array<string>")).otherwise(F.split(joined, ","))


def validate_entries(requests: DataFrame) -> DataFrame:
    """``(request_id, valid, errors)`` for each write request, repo as assigned."""
    with_repo = assign_repo(requests)
    errors = entry_rule_errors(F.col("repo"), F.col("approach"), F.col("reason"), F.col("turns_wasted"), F.col("agent"))
    return with_repo.select("request_id", "repo", errors.alias("errors")).select(
        "request_id", (F.size("errors") == 0).alias("valid"), "errors", "repo"
    )


def stamp_entries(valid: DataFrame) -> DataFrame:
    """Add a new ``id`` (a random UUID, 32 hex digits), ``created_at`` (the job's time)
    and ``resolved = false``.  Both stamps are non-deterministic: write the result
    once and read it back before using it twice."""
    return valid.select(
        "*",
        F.replace(F.expr("uuid()"), F.lit("-"), F.lit("")).alias("id"),
        F.current_timestamp().alias("created_at"),
        F.lit(False).alias("resolved"),
    )


def stamps(requests: DataFrame, store: LogStore, job: str = "stamp") -> DataFrame:
    """``(request_id, id, created_at, resolved)`` of the valid log requests, drawn once and kept in ``store``.

    Stamping doesn't write to the log.  Requests stamped by an earlier run keep their ids and times."""
    def decide(new: DataFrame) -> DataFrame:
        nothing = F.lit(None).cast("string")
        return stamp_entries(new).select(
            "key", "place", F.lit(True).alias("accepted"), "errors", "id", "repo", F.col("created_at").alias("at"),
            nothing.alias("line"), nothing.alias("input"),
        )

    ledger = store.append(job, _keyed(validate_entries(requests)).where("valid"), decide)
    return ledger.select(F.col("place").alias("request_id"), "id", F.col("at").alias("created_at"), F.lit(False).alias("resolved"))


def decided_payloads(checked: DataFrame, given: list[str]) -> DataFrame:
    """Ledger rows of payloads with ``key``, ``place`` and ``errors``; valid ones get their stamps and their log line.

    ``given`` names the columns that are kept of a rejected payload."""
    valid = F.size("errors") == 0
    stamped = stamp_entries(checked.withColumn("accepted", valid))
    line = F.when(F.col("accepted"), entry_json())
    return stamped.select(
        "key", "place", "accepted", "errors", F.when(F.col("accepted"), F.col("id")).alias("id"), "repo",
        F.when(F.col("accepted"), F.col("created_at")).alias("at"), line.alias("line"),
        F.when(~F.col("accepted"), F.to_json(F.struct(*given))).alias("input"),
    )


def _keyed(requests: DataFrame) -> DataFrame:
    return requests.withColumns({"key": F.col("request_id").cast("string"), "place": F.col("request_id").cast("bigint")})


def ingest_log_requests(requests: DataFrame, store: LogStore, job: str = "ingest") -> DataFrame:
    """Assign repo, validate, stamp and append log requests; return what became of them.

    Output ``(request_id, accepted, errors, id, repo, created_at)`` for every request
    ever ingested by ``job`` in this store.  Accepted requests become entry lines of
    one new segment per run; ``store.rejected(job)`` has the others with their errors.
    Requests that an earlier run took are skipped, so re-running appends nothing twice.
    """
    given = ["request_id", "repo_arg", "configured_repo", "remote_url", "work_dir", *schema.PAYLOAD_FIELDS[1:]]

    def decide(new: DataFrame) -> DataFrame:
        errors = entry_rule_errors(F.col("repo"), F.col("approach"), F.col("reason"), F.col("turns_wasted"), F.col("agent"))
        return decided_payloads(assign_repo(new).withColumn("errors", errors), given)

    store.append(job, _keyed(requests.select(*given)), decide)
    return ingested(store, job)


def ingested(store: LogStore, job: str = "ingest") -> DataFrame:
    """What became of every log request that ``job`` has taken."""
    return store.ledger(job).select(
        F.col("place").alias("request_id"), "accepted", "errors", "id", "repo", F.col("at").alias("created_at")
    )


def resolve_entries(requests: DataFrame, store: LogStore, job: str = "resolve") -> DataFrame:
    """Append one marker per resolve request whose id (as stored) is a current entry.

    Output ``(request_id, entry_id, found)``.  Unknown ids write nothing; a repeated
    request appends another marker.  Ids are looked up in the store's saved state, which is first
    brought up to date with new segments.
    """
    def decide(new: DataFrame) -> DataFrame:
        ids = registry_state(store).select(F.col("id").alias("entry_id"), F.lit(True).alias("hit"))
        found = new.join(ids, "entry_id", "left").withColumns({"found": F.coalesce("hit", F.lit(False)), "at": F.current_timestamp()})
        return found.select(
            "key", "place", F.col("found").alias("accepted"),
            F.when(F.col("found"), F.array().cast("array<string>")).otherwise(F.array(F.lit("id_unknown"))).alias("errors"),
            F.col("entry_id").alias("id"), F.lit(None).cast("string").alias("repo"), "at",
            F.when(F.col("found"), marker_json(F.col("entry_id"), F.col("at"))).alias("line"),
            F.when(~F.col("found"), F.to_json(F.struct("request_id", "entry_id"))).alias("input"),
        )

    store.append(job, _keyed(requests.select("request_id", "entry_id")), decide)
    return resolved(store, job)


def resolved(store: LogStore, job: str = "resolve") -> DataFrame:
    """Which requests of ``job`` named an existing entry."""
    return store.ledger(job).select(F.col("place").alias("request_id"), F.col("id").alias("entry_id"), F.col("accepted").alias("found"))


def registry_report(state: DataFrame, store: LogStore) -> DataFrame:
    """``(repo, entries, unresolved, added, turns_wasted)``: each repo's entries, and those that imports and requests added."""
    written = store.ledger("import").unionByName(store.ledger("ingest")).where("accepted").select("id", F.lit(1).alias("written"))
    return state.join(written, "id", "left").groupBy("repo").agg(
        F.count(F.lit(1)).alias("entries"), F.count_if(~F.col("resolved")).alias("unresolved"),
        F.count("written").alias("added"), F.coalesce(F.sum("turns_wasted"), F.lit(0)).alias("turns_wasted"),
    )


def parse_payloads(payload_lines: DataFrame) -> DataFrame:
    """Parse an import file of write payloads: its columns, the payload's and ``errors``.

    Blank lines are skipped.  A line has no errors when it is one JSON object whose
    fields have the right types and pass the write rules, with repo read from the
    payload.  Unknown keys (``id`` and ``created_at`` included) are ignored.
    """
    text = trim_space(F.col("line"))
    base = payload_lines.select(F.struct("*").alias("given"), text.alias("t")).where(F.col("t") != "")
    keys = schema.PAYLOAD_FIELDS
    parsed = base.select("given", J.parse_object(F.col("t"), keys).alias("o"))
    vals = parsed.select(
        "given", F.col("o").isNotNull().alias("is_object"), *[J.field(F.col("o"), k).alias(f"v_{k}") for k in keys]
    )
    text_keys = [k for k in keys if k != "turns_wasted"]
    typed = vals.select(
        "given", "is_object",
        *[J.as_string(F.col(f"v_{k}")).alias(k) for k in text_keys],
        J.whole_number(F.col("v_turns_wasted")).alias("turns_wasted"),
        F.concat_ws(",", *[
            F.when(~J.is_absent_or_null(F.col(f"v_{k}")) & ~J.is_string(F.col(f"v_{k}")), F.lit(f"{k}_not_string"))
            for k in text_keys
        ], F.when(~J.is_absent_or_null(F.col("v_turns_wasted")) & J.whole_number(F.col("v_turns_wasted")).isNull(),
                  F.lit("turns_not_integer"))).alias("type_errors"),
    )
    rules = entry_rule_errors(F.col("repo"), F.col("approach"), F.col("reason"), F.col("turns_wasted"), F.col("agent"))
    errors = (
        F.when(~F.col("is_object"), F.array(F.lit("not_one_json_object")))
        .when(F.col("type_errors") != "", F.array_union(F.split("type_errors", ","), rules))
        .otherwise(rules)
    )
    return typed.select("given.*", *schema.PAYLOAD_FIELDS, errors.alias("errors"))


def import_seed(payload_lines: DataFrame, store: LogStore, source: str = "seed", job: str = "import") -> DataFrame:
    """Load a seed file into the log: one row ``(accepted, rejected)`` about its lines.

    Accepted payloads are stamped and appended as one segment; ``store.rejected(job)`` has the other lines with their errors.
    A line counts as imported if the same ``source`` had the same text on the same line before, so a file
    can be imported again after a stop, and a file that grew brings its new lines only.
    """
    text = F.sha2(F.col("line").cast("binary"), 256)
    keyed = payload_lines.select("line_no", "line", F.concat_ws(":", F.lit(source), "line_no", text).alias("key"))

    def decide(new: DataFrame) -> DataFrame:
        checked = parse_payloads(new).withColumn("place", F.col("line_no").cast("bigint"))
        return decided_payloads(checked, ["line_no", "line"])

    ledger = store.append(job, keyed.where(trim_space(F.col("line")) != ""), decide)
    return ledger.join(keyed.select("key"), "key", "left_semi").agg(
        F.count_if("accepted").alias("accepted"), F.count_if(~F.col("accepted")).alias("rejected")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over ``log_requests``.

_REPO_SQL = f"""coalesce(nullif(repo_arg, ''), nullif(configured_repo, ''),
    list_transform([string_split(translate(regexp_replace(trim(remote_url, {sql_whitespace()}), '[.]git$', ''), ':', '/'), '/')],
      lambda p: CASE WHEN len(p) > 2 AND p[-1] <> '' AND p[-2] <> '' THEN p[-2] || '/' || p[-1] END)[1],
    regexp_extract(work_dir, '([^/]*)/*$', 1))"""

ASSIGN_REPO_SQL = f"SELECT request_id, {_REPO_SQL} AS repo FROM log_requests\n"

VALIDATE_ENTRIES_SQL = f"""
WITH r AS (SELECT *, {_REPO_SQL} AS assigned FROM log_requests),
e AS (
  SELECT request_id, list_filter([
    CASE WHEN agent IS NOT NULL AND agent NOT IN
      ('claude-code', 'openclaw', 'cursor', 'copilot', 'aider', 'windsurf', 'other') THEN 'agent_unknown' END,
    CASE WHEN approach IS NULL THEN 'approach_missing' END,
    CASE WHEN length(approach) > 500 THEN 'approach_too_long' END,
    CASE WHEN length(reason) > 1000 THEN 'reason_too_long' END,
    CASE WHEN coalesce(assigned, '') = '' THEN 'repo_missing' END,
    CASE WHEN turns_wasted IS NOT NULL AND turns_wasted < 1 THEN 'turns_below_1' END
  ], lambda x: x IS NOT NULL) AS errors FROM r
)
SELECT request_id, len(errors) = 0 AS valid, errors FROM e
"""
