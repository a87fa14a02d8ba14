"""The entry log: physical lines in, typed entries, markers and rejects out.

A log is a table of ``(segment, line_no, line)`` rows; log order is ascending
``(segment, line_no)`` with segments compared as binary text.  Writers add whole new
segments whose names sort after every existing one, so a log can live in one or more
Parquet folders (or JSON-lines files, see :func:`read_text_log`) and be read as
their union.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from culdesac import schema
from culdesac.functions import json_values as J
from culdesac.functions.text import trim_space

LOG_COLUMNS = (
    "segment", "line_no", "kind", "id", "repo", "path", "approach", "reason", "turns_wasted",
    "agent", "version", "task_id", "created_at", "resolved", "resolved_at", "error",
)

_OPTIONAL_TEXT = ("path", "reason", "agent", "version", "task_id")


def read_log_tables(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Union of log-line tables stored as Parquet, in ``(segment, line_no, line)`` form.

    Missing folders are skipped, so a log made of a base table plus appended segments
    can be read before anything was appended.
    """
    frames = []
    for p in paths:
        try:
            frames.append(spark.read.parquet(p).select("segment", "line_no", "line"))
        except Exception as exc:  # a folder that was never written
            if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
                raise
    if not frames:
        return spark.createDataFrame([], schema.LOG_LINES_DDL)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_text_log(spark: SparkSession, paths: list[str], segment: Column | None = None) -> DataFrame:
    """Read JSON-lines files into ``(segment, line_no, line)`` rows.

    The segment is the file's name unless ``segment`` names it by the file's metadata; files of one segment follow
    each other by path.  Only LF and CR LF end lines.  Each split of a file numbers its own lines, and counts of
    the splits before it give where they start, so a file of any size is read by many tasks.
    """
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(paths).select(
        (F.col("_metadata.file_name") if segment is None else segment).alias("segment"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_row"),  # rises by one within a split
        F.regexp_replace("value", "\r$", "").alias("line"),
    )
    splits = raw.groupBy("segment", "_file", "_split").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    before = F.sum("_lines").over(
        Window.partitionBy("segment").orderBy("_file", "_split").rowsBetween(Window.unboundedPreceding, -1)
    )
    starts = splits.select("_file", "_split", (F.coalesce(before, F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return raw.join(starts, ["_file", "_split"]).select("segment", (F.col("_row") + F.col("_shift")).alias("line_no"), "line")


_KEYS = (
    "id", "repo", "path", "approach", "reason", "turns_wasted", "agent", "version", "task_id",
    "created_at", "resolved", "resolved_at", "_resolved", "_resolved_at",
)


def _entry_errors() -> Column:
    """Comma-separated entry rules a line breaks ('' when none), over the flat columns."""

    def t(k: str) -> Column:
        return F.col(f"t_{k}")

    def is_str(k: str) -> Column:
        return F.coalesce(t(k) == "STRING", F.lit(False))

    def absent(k: str) -> Column:
        return t(k).isNull() | (t(k) == "VOID")

    checks = [
        F.when(~is_str("id"), F.lit("id_not_string")),
        F.when(~is_str("repo"), F.lit("repo_missing")),
        F.when(~is_str("approach"), F.lit("approach_missing")),
        F.when(F.length("s_approach") > schema.MAX_APPROACH_CHARS, F.lit("approach_too_long")),
        F.when(F.length("s_reason") > schema.MAX_REASON_CHARS, F.lit("reason_too_long")),
        F.when(F.col("created_ts").isNull(), F.lit("created_at_invalid")),
        F.when(
            ~absent("agent") & ~F.coalesce(F.col("s_agent").isin(*schema.AGENTS), F.lit(False)),
            F.lit("agent_unknown"),
        ),
        F.when(~absent("turns_wasted") & ~F.coalesce(F.col("turns") >= 1, F.lit(False)), F.lit("turns_invalid")),
    ]
    for name in _OPTIONAL_TEXT:
        checks.append(F.when(~absent(name) & ~is_str(name), F.lit(f"{name}_not_string")))
    # concat_ws skips NULLs and, unlike array_compact, stays inside generated code.
    return F.concat_ws(",", *checks)


def _checked_lines(lines: DataFrame) -> DataFrame:
    """Every non-blank line with its JSON types ``t_*``, its typed values and the entry rules it breaks.

    The work is a chain of narrow projections: no shuffle.  Each stage reads the flat columns of the one before, so
    every key is looked up once.
    """
    text = trim_space(F.col("line"))
    base = lines.select("segment", "line_no", text.alias("_text")).where(F.col("_text") != "")
    parsed = base.select("segment", "line_no", J.parse_object(F.col("_text"), _KEYS).alias("_obj"))
    # One lookup per key: the value as a variant and its JSON type.
    values = parsed.select(
        "segment", "line_no", F.col("_obj").isNotNull().alias("is_object"),
        *[J.field(F.col("_obj"), k).alias(f"v_{k}") for k in _KEYS],
    )
    typed_cols = [F.col("segment"), F.col("line_no"), F.col("is_object")]
    for k in _KEYS:
        typed_cols += [F.col(f"v_{k}"), J.json_type(F.col(f"v_{k}")).alias(f"t_{k}")]
    types = values.select(*typed_cols)

    def string_of(k: str) -> Column:
        return F.when(F.col(f"t_{k}") == "STRING", F.try_variant_get(F.col(f"v_{k}"), "$", "string"))

    flat = types.select(
        "segment", "line_no", "is_object",
        *[F.col(f"t_{k}") for k in _KEYS],
        *[string_of(k).alias(f"s_{k}") for k in ("id", "repo", "path", "approach", "reason", "agent",
                                                  "version", "task_id")],
        J.parse_iso_time(string_of("created_at")).alias("created_ts"),
        J.parse_iso_time(string_of("resolved_at")).alias("resolved_ts"),
        J.parse_iso_time(string_of("_resolved_at")).alias("marker_ts"),
        J.whole_number(F.col("v_turns_wasted")).alias("turns"),
        F.coalesce(J.is_truthy(F.col("v__resolved")), F.lit(False)).alias("marker_flag"),
        F.coalesce(J.is_truthy(F.col("v_resolved")), F.lit(False)).alias("resolved_flag"),
    )
    return flat.select("*", _entry_errors().alias("errors"))


def parse_log(lines: DataFrame) -> DataFrame:
    """Classify every non-blank log line as an entry, a resolution marker or a reject.

    Output columns are :data:`LOG_COLUMNS`.  A line is a marker when it is one JSON
    object whose ``_resolved`` is truthy and whose ``id`` is a string; an entry when it
    is an object without a truthy ``_resolved`` that passes the entry rules; anything
    else is rejected with a reason in ``error``.  Absent keys read as NULL and unknown
    keys are ignored.
    """
    checked = _checked_lines(lines)
    has_id = F.col("s_id").isNotNull()
    kind = (
        F.when(~F.col("is_object"), F.lit("rejected"))
        .when(F.col("marker_flag") & has_id, F.lit("resolution"))
        .when(F.col("marker_flag"), F.lit("rejected"))
        .when(F.col("errors") == "", F.lit("entry"))
        .otherwise(F.lit("rejected"))
    )
    error = (
        F.when(~F.col("is_object"), F.lit("invalid_json_object"))
        .when(F.col("marker_flag") & ~has_id, F.lit("marker_id_missing"))
        .when(~F.col("marker_flag") & (F.col("errors") != ""), F.col("errors"))
    )
    classified = checked.select("*", kind.alias("kind"), error.alias("error"))
    is_entry = F.col("kind") == "entry"
    is_marker = F.col("kind") == "resolution"

    def entry_only(c: str) -> Column:
        return F.when(is_entry, F.col(c))

    columns = [
        F.col("segment"),
        F.col("line_no"),
        F.col("kind"),
        F.when(is_entry | is_marker, F.col("s_id")).alias("id"),
        entry_only("s_repo").alias("repo"),
        entry_only("s_path").alias("path"),
        entry_only("s_approach").alias("approach"),
        entry_only("s_reason").alias("reason"),
        entry_only("turns").alias("turns_wasted"),
        entry_only("s_agent").alias("agent"),
        entry_only("s_version").alias("version"),
        entry_only("s_task_id").alias("task_id"),
        entry_only("created_ts").alias("created_at"),
        F.when(is_entry, F.col("resolved_flag")).when(is_marker, F.lit(True)).alias("resolved"),
        F.when(is_marker, F.col("marker_ts")).when(is_entry, F.col("resolved_ts")).alias("resolved_at"),
        F.col("error"),
    ]
    # The generator is an optimizer barrier: later filters on ``kind`` or ``id`` stay
    # above it instead of being rewritten into copies of the JSON work below.
    return classified.select(F.inline(F.array(F.struct(*columns))))


def unstamped_entries(lines: DataFrame) -> DataFrame:
    """Entries that :func:`parse_log` rejects only for want of an id or of a valid ``created_at``.

    Output: ``segment``, ``line_no``, the entry's fields with a NULL ``id`` where it has none, ``resolved`` and ``resolved_at`` as
    the line gives them, and the trimmed ``text`` of lines without an id.
    """
    stamp_rules = F.array(F.lit("id_not_string"), F.lit("created_at_invalid"))
    no_id = F.coalesce(F.col("t_id") == "VOID", F.lit(True))
    only_stamps = (F.col("errors") != "") & (F.size(F.array_except(F.split("errors", ","), stamp_rules)) == 0)
    found = _checked_lines(lines).where(
        F.col("is_object") & ~F.col("marker_flag") & only_stamps & (no_id | F.col("s_id").isNotNull())
    ).select(
        "segment", "line_no", F.col("s_id").alias("id"), F.col("s_repo").alias("repo"), F.col("s_path").alias("path"),
        F.col("s_approach").alias("approach"), F.col("s_reason").alias("reason"), F.col("turns").alias("turns_wasted"),
        F.col("s_agent").alias("agent"), F.col("s_version").alias("version"), F.col("s_task_id").alias("task_id"),
        F.col("resolved_flag").alias("resolved"), F.col("resolved_ts").alias("resolved_at"),
    )
    texts = lines.select("segment", "line_no", trim_space(F.col("line")).alias("text"))
    return found.join(texts, ["segment", "line_no"]).withColumn("text", F.when(F.col("id").isNull(), F.col("text")))


def count_log_entries(lines: DataFrame) -> DataFrame:
    """One row, ``entry_lines``: non-blank lines that are not resolution markers.

    Malformed lines, non-objects, rejected entries, rewrites and repeated lines all
    count; a line is a marker only when it is a JSON object with a truthy
    ``_resolved`` (no id needed).  A global aggregate with partial counts per task.
    """
    text = trim_space(F.col("line"))
    obj = J.parse_object(text, ["_resolved"])
    marker = F.coalesce(J.is_truthy(J.field(obj, "_resolved")), F.lit(False))
    return lines.agg(F.count_if((text != "") & ~marker).cast(T.LongType()).alias("entry_lines"))


def entry_json(*more: Column) -> Column:
    """JSON text of an entry row without NULL fields (``ignoreNullFields``); ``more`` fields follow its own."""
    struct = F.struct(
        "id", "repo", "path", "approach", "reason", "turns_wasted", "agent", "version", "task_id",
        J.iso_text(F.col("created_at")).alias("created_at"),
        *more,
    )
    return F.to_json(struct, {"ignoreNullFields": "true"})


def marker_json(id_col: Column, resolved_at: Column) -> Column:
    """JSON text of a resolution marker line."""
    return F.to_json(
        F.struct(
            id_col.alias("id"),
            F.lit(True).alias("_resolved"),
            J.iso_text(resolved_at).alias("_resolved_at"),
        ),
        {"ignoreNullFields": "true"},
    )


def sql_whitespace() -> str:
    from culdesac.functions.text import whitespace_chars

    return " || ".join(f"chr({ord(c)})" for c in whitespace_chars())


# Reference SQL (DuckDB) for the parsed log: one row per non-blank line with its kind,
# typed fields and error flag.  Other reference queries build on it as a CTE.
PARSED_LOG_SQL = f"""
WITH src AS (
  SELECT segment, line_no, trim(line, {sql_whitespace()}) AS t FROM log_lines
), nb AS (
  SELECT segment, line_no, t, (left(t, 1) = '{{' AND json_valid(t)) AS ok FROM src WHERE t <> ''
), js AS (
  SELECT segment, line_no, ok, CASE WHEN ok THEN t::JSON END AS o FROM nb
), f AS (
  SELECT segment, line_no, ok, o,
    json_type(o, '$.id') AS t_id, json_type(o, '$.repo') AS t_repo, json_type(o, '$.path') AS t_path,
    json_type(o, '$.approach') AS t_approach, json_type(o, '$.reason') AS t_reason,
    json_type(o, '$.agent') AS t_agent, json_type(o, '$.version') AS t_version,
    json_type(o, '$.task_id') AS t_task_id, json_type(o, '$.created_at') AS t_created_at,
    json_type(o, '$.turns_wasted') AS t_turns, json_type(o, '$.resolved') AS t_resolved,
    json_type(o, '$.resolved_at') AS t_resolved_at, json_type(o, '$._resolved') AS t_mark,
    json_type(o, '$._resolved_at') AS t_mark_at,
    json_extract_string(o, '$.turns_wasted') AS x_turns,
    json_extract_string(o, '$.resolved') AS x_resolved,
    json_extract_string(o, '$._resolved') AS x_mark
  FROM js
), g AS (
  SELECT *,
    CASE WHEN t_id = 'VARCHAR' THEN json_extract_string(o, '$.id') END AS s_id,
    CASE WHEN t_repo = 'VARCHAR' THEN json_extract_string(o, '$.repo') END AS s_repo,
    CASE WHEN t_path = 'VARCHAR' THEN json_extract_string(o, '$.path') END AS s_path,
    CASE WHEN t_approach = 'VARCHAR' THEN json_extract_string(o, '$.approach') END AS s_approach,
    CASE WHEN t_reason = 'VARCHAR' THEN json_extract_string(o, '$.reason') END AS s_reason,
    CASE WHEN t_agent = 'VARCHAR' THEN json_extract_string(o, '$.agent') END AS s_agent,
    CASE WHEN t_version = 'VARCHAR' THEN json_extract_string(o, '$.version') END AS s_version,
    CASE WHEN t_task_id = 'VARCHAR' THEN json_extract_string(o, '$.task_id') END AS s_task_id,
    CASE WHEN t_created_at = 'VARCHAR' THEN json_extract_string(o, '$.created_at') END AS s_created_at,
    CASE WHEN t_resolved_at = 'VARCHAR' THEN json_extract_string(o, '$.resolved_at') END AS s_resolved_at,
    CASE WHEN t_mark_at = 'VARCHAR' THEN json_extract_string(o, '$._resolved_at') END AS s_mark_at,
    CASE WHEN t_turns IN ('UBIGINT', 'BIGINT') THEN try_cast(x_turns AS BIGINT)
         WHEN t_turns = 'DOUBLE' AND try_cast(x_turns AS DOUBLE) = floor(try_cast(x_turns AS DOUBLE))
           THEN try_cast(try_cast(x_turns AS DOUBLE) AS BIGINT)
         WHEN t_turns = 'VARCHAR' AND regexp_full_match(x_turns, '[0-9]+') THEN try_cast(x_turns AS BIGINT)
    END AS turns,
    coalesce(CASE t_mark WHEN 'BOOLEAN' THEN x_mark = 'true'
         WHEN 'UBIGINT' THEN try_cast(x_mark AS DOUBLE) <> 0 WHEN 'BIGINT' THEN try_cast(x_mark AS DOUBLE) <> 0
         WHEN 'DOUBLE' THEN try_cast(x_mark AS DOUBLE) <> 0
         WHEN 'VARCHAR' THEN length(x_mark) > 0
         WHEN 'ARRAY' THEN json_array_length(o, '$._resolved') > 0
         WHEN 'OBJECT' THEN len(json_keys(o, '$._resolved')) > 0 ELSE false END, false) AS marker_flag,
    coalesce(CASE t_resolved WHEN 'BOOLEAN' THEN x_resolved = 'true'
         WHEN 'UBIGINT' THEN try_cast(x_resolved AS DOUBLE) <> 0 WHEN 'BIGINT' THEN try_cast(x_resolved AS DOUBLE) <> 0
         WHEN 'DOUBLE' THEN try_cast(x_resolved AS DOUBLE) <> 0
         WHEN 'VARCHAR' THEN length(x_resolved) > 0
         WHEN 'ARRAY' THEN json_array_length(o, '$.resolved') > 0
         WHEN 'OBJECT' THEN len(json_keys(o, '$.resolved')) > 0 ELSE false END, false) AS resolved_flag
  FROM f
), h AS (
  SELECT *,
    {{iso_created}} AS created_ts, {{iso_resolved}} AS resolved_ts, {{iso_mark}} AS marker_ts
  FROM g
), k AS (
  SELECT *,
    concat_ws(',',
      CASE WHEN t_id IS DISTINCT FROM 'VARCHAR' THEN 'id_not_string' END,
      CASE WHEN t_repo IS DISTINCT FROM 'VARCHAR' THEN 'repo_missing' END,
      CASE WHEN t_approach IS DISTINCT FROM 'VARCHAR' THEN 'approach_missing' END,
      CASE WHEN length(s_approach) > 500 THEN 'approach_too_long' END,
      CASE WHEN length(s_reason) > 1000 THEN 'reason_too_long' END,
      CASE WHEN created_ts IS NULL THEN 'created_at_invalid' END,
      CASE WHEN NOT (t_agent IS NULL OR t_agent = 'NULL') AND NOT coalesce(s_agent IN
        ('claude-code', 'openclaw', 'cursor', 'copilot', 'aider', 'windsurf', 'other'), false) THEN 'agent_unknown' END,
      CASE WHEN NOT (t_turns IS NULL OR t_turns = 'NULL') AND NOT coalesce(turns >= 1, false) THEN 'turns_invalid' END,
      CASE WHEN t_path NOT IN ('NULL', 'VARCHAR') THEN 'path_not_string' END,
      CASE WHEN t_reason NOT IN ('NULL', 'VARCHAR') THEN 'reason_not_string' END,
      CASE WHEN t_agent NOT IN ('NULL', 'VARCHAR') THEN 'agent_not_string' END,
      CASE WHEN t_version NOT IN ('NULL', 'VARCHAR') THEN 'version_not_string' END,
      CASE WHEN t_task_id NOT IN ('NULL', 'VARCHAR') THEN 'task_id_not_string' END
    ) AS errors
  FROM h
), parsed_log AS (
  SELECT segment, line_no,
    CASE WHEN NOT ok THEN 'rejected' WHEN marker_flag AND s_id IS NOT NULL THEN 'resolution'
         WHEN marker_flag THEN 'rejected' WHEN errors = '' THEN 'entry' ELSE 'rejected' END AS kind,
    CASE WHEN NOT ok THEN 'invalid_json_object' WHEN marker_flag AND s_id IS NULL THEN 'marker_id_missing'
         WHEN NOT marker_flag AND errors <> '' THEN errors END AS error,
    s_id, s_repo, s_path, s_approach, s_reason, turns, s_agent, s_version, s_task_id,
    created_ts, resolved_flag, resolved_ts, marker_ts
  FROM k
)"""


def _iso_sql(col: str) -> str:
    """DuckDB expression: ISO-8601 text to a UTC timestamp, NULL when not ISO."""
    return (
        f"CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}(?:[T ]\\d{{2}}:\\d{{2}}(?::\\d{{2}}"
        f"(?:[.,]\\d{{1,9}})?)?(?:[Zz]|[+-]\\d{{2}}(?::?\\d{{2}})?)?)?') THEN timezone('UTC', try_cast("
        f"CASE WHEN NOT regexp_matches({col}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]') THEN {col} || 'T00:00:00+00:00' "
        f"WHEN regexp_matches({col}, '[T ]\\d{{2}}:\\d{{2}}.*(?:[Zz]|[+-]\\d{{2}}(?::?\\d{{2}})?)$') "
        f"THEN replace({col}, ',', '.') ELSE replace({col}, ',', '.') || '+00:00' END AS TIMESTAMPTZ)) END"
    )


PARSED_LOG_SQL = PARSED_LOG_SQL.replace("{iso_created}", _iso_sql("s_created_at")).replace(
    "{iso_resolved}", _iso_sql("s_resolved_at")
).replace("{iso_mark}", _iso_sql("s_mark_at"))

# Reference SQL (DuckDB): the parsed log as the read_log query returns it.
READ_LOG_SQL = PARSED_LOG_SQL + """
SELECT segment, line_no, kind,
  CASE WHEN kind IN ('entry', 'resolution') THEN s_id END AS id,
  CASE WHEN kind = 'entry' THEN s_repo END AS repo, CASE WHEN kind = 'entry' THEN s_path END AS path,
  CASE WHEN kind = 'entry' THEN s_approach END AS approach, CASE WHEN kind = 'entry' THEN s_reason END AS reason,
  CASE WHEN kind = 'entry' THEN turns END AS turns_wasted, CASE WHEN kind = 'entry' THEN s_agent END AS agent,
  CASE WHEN kind = 'entry' THEN s_version END AS version, CASE WHEN kind = 'entry' THEN s_task_id END AS task_id,
  CASE WHEN kind = 'entry' THEN created_ts END AS created_at,
  CASE WHEN kind = 'entry' THEN resolved_flag WHEN kind = 'resolution' THEN true END AS resolved,
  CASE WHEN kind = 'entry' THEN resolved_ts WHEN kind = 'resolution' THEN marker_ts END AS resolved_at,
  error
FROM parsed_log
"""

# CTE ``entry_count``: the status-line count, appended to the parsed-log CTEs.  Every
# non-blank line that is not a JSON object with a truthy ``_resolved`` counts.
ENTRY_COUNT_SQL_CTE = """, entry_count AS (
  SELECT count(*) FILTER (WHERE NOT marker_flag)::BIGINT AS entry_lines FROM g
)"""

# Reference SQL (DuckDB): the status-line count of non-marker lines.
COUNT_LOG_ENTRIES_SQL = PARSED_LOG_SQL + ENTRY_COUNT_SQL_CTE + "\nSELECT entry_lines FROM entry_count\n"
