"""Log replay: from parsed log rows to the current state of every entry.

Replay is one hash aggregation by ``id``.  ``max_by`` over the log position picks each
id's last entry line (all fields at once, NULLs included) and its last marker; both are
partial aggregates, so even an id repeated across a third of the log is combined
map-side before the shuffle.  Log order is ``(segment, line_no)``; the physical file
and partition layout plays no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from culdesac import schema
from culdesac.sources.log import PARSED_LOG_SQL

_ENTRY_FIELDS = (
    "repo", "path", "approach", "reason", "turns_wasted", "agent", "version", "task_id",
    "created_at", "resolved", "resolved_at",
)


def _position() -> Column:
    return F.struct(F.col("segment"), F.col("line_no"))


def _entry_struct(with_position: bool = False) -> Column:
    fields = [F.col(c) for c in _ENTRY_FIELDS]
    if with_position:
        fields += [F.col("segment"), F.col("line_no")]
    return F.struct(*fields)


def latest_entries(log: DataFrame) -> DataFrame:
    """Upsert by id: each id's last entry line in log order replaces every field.

    ``resolved`` and ``resolved_at`` are that line's inline values; markers and
    rejected lines are ignored.  Also returns the winning ``segment`` and ``line_no``.
    """
    entries = log.where(F.col("kind") == "entry")
    last = entries.groupBy("id").agg(F.max_by(_entry_struct(True), _position()).alias("e"))
    return last.select(
        "id",
        *[F.col(f"e.{c}").alias(c) for c in _ENTRY_FIELDS[:9]],
        F.coalesce(F.col("e.resolved"), F.lit(False)).alias("resolved"),
        F.col("e.resolved_at").alias("resolved_at"),
        F.col("e.segment").alias("segment"),
        F.col("e.line_no").alias("line_no"),
    )


def latest_resolutions(log: DataFrame) -> DataFrame:
    """Each id's last marker in log order, whatever its time, and how many markers it has.

    Orphan markers (ids without entries) are kept.
    """
    markers = log.where(F.col("kind") == "resolution")
    return markers.groupBy("id").agg(
        F.max_by(F.col("resolved_at"), _position()).alias("resolved_at"),
        F.count(F.lit(1)).alias("markers"),
    )


def replay_aggregate(log: DataFrame) -> DataFrame:
    """Per id: the last entry (as struct ``e``, with its position), whether any marker
    exists, and the last marker's position and time.

    This is the mergeable form of replay: two partial results for the same id combine
    by keeping the later entry, OR-ing the marker flags and keeping the later marker.
    """
    is_entry = F.col("kind") == "entry"
    is_marker = F.col("kind") == "resolution"
    pos = _position()
    return (
        log.where(is_entry | is_marker)
        .groupBy("id")
        .agg(
            F.max_by(F.when(is_entry, _entry_struct()), F.when(is_entry, pos)).alias("e"),
            F.max(F.when(is_entry, pos)).alias("e_pos"),
            F.max_by(F.when(is_marker, F.col("resolved_at")), F.when(is_marker, pos)).alias("m_at"),
            F.max(F.when(is_marker, pos)).alias("m_pos"),
        )
    )


def state_from_aggregate(agg: DataFrame) -> DataFrame:
    """Apply the sticky markers of :func:`replay_aggregate` rows and keep ids with an entry."""
    has_marker = F.col("m_pos").isNotNull()
    return agg.where(F.col("e_pos").isNotNull()).select(
        "id",
        *[F.col(f"e.{c}").alias(c) for c in _ENTRY_FIELDS[:9]],
        F.when(has_marker, F.lit(True)).otherwise(F.coalesce(F.col("e.resolved"), F.lit(False))).alias("resolved"),
        F.when(has_marker, F.col("m_at")).otherwise(F.col("e.resolved_at")).alias("resolved_at"),
    )


def current_state(log: DataFrame) -> DataFrame:
    """Replay the whole log into one row per id that has at least one entry line.

    Fields come from the id's last entry line.  If any marker for the id exists,
    before or after its entries, the row is resolved with the last marker's time;
    otherwise the last entry's inline values hold.  Orphan markers give no row.
    One shuffle by ``id``.
    """
    return state_from_aggregate(replay_aggregate(log)).select(*schema.STATE_COLUMNS)


def filter_unresolved(state: DataFrame, include_resolved: bool = False) -> DataFrame:
    """Hide resolved rows (NULL counts as unresolved) unless ``include_resolved``."""
    if include_resolved:
        return state
    return state.where(~F.coalesce(F.col("resolved"), F.lit(False)))


def merge_replay(snapshot_agg: DataFrame | None, new_log: DataFrame) -> DataFrame:
    """Merge the replay aggregate of newly added log lines into an existing one.

    Both inputs use the :func:`replay_aggregate` layout; the result does too.  Later
    positions win, so merging the same lines twice changes nothing, and a marker
    kept from before its entry arrived still applies once the entry shows up.
    """
    if snapshot_agg is None:
        return replay_aggregate(new_log)
    combined = snapshot_agg.unionByName(replay_aggregate(new_log))
    return combined.groupBy("id").agg(
        F.max_by("e", "e_pos").alias("e"),
        F.max("e_pos").alias("e_pos"),
        F.max_by("m_at", "m_pos").alias("m_at"),
        F.max("m_pos").alias("m_pos"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the ``log_lines`` table, used to test the replay.


# The current state as a CTE named ``state``, built on the parsed log.
STATE_SQL_CTE = PARSED_LOG_SQL + """, last_entry AS (
  SELECT * FROM parsed_log WHERE kind = 'entry'
  QUALIFY row_number() OVER (PARTITION BY s_id ORDER BY segment DESC, line_no DESC) = 1
), marker_rows AS (
  SELECT s_id, marker_ts, count(*) OVER (PARTITION BY s_id) AS markers,
         row_number() OVER (PARTITION BY s_id ORDER BY segment DESC, line_no DESC) AS rn
  FROM parsed_log WHERE kind = 'resolution'
), last_marker AS (
  SELECT s_id, marker_ts, markers FROM marker_rows WHERE rn = 1
), state AS (
  SELECT e.s_id AS id, e.s_repo AS repo, e.s_path AS path, e.s_approach AS approach, e.s_reason AS reason,
         e.turns AS turns_wasted, e.s_agent AS agent, e.s_version AS version, e.s_task_id AS task_id,
         e.created_ts AS created_at,
         CASE WHEN m.s_id IS NOT NULL THEN true ELSE e.resolved_flag END AS resolved,
         CASE WHEN m.s_id IS NOT NULL THEN m.marker_ts ELSE e.resolved_ts END AS resolved_at
  FROM last_entry e LEFT JOIN last_marker m ON e.s_id = m.s_id
)"""

CURRENT_STATE_SQL = STATE_SQL_CTE + "\nSELECT * FROM state\n"

LATEST_ENTRIES_SQL = STATE_SQL_CTE + """
SELECT s_id AS id, s_repo AS repo, s_path AS path, s_approach AS approach, s_reason AS reason,
       turns AS turns_wasted, s_agent AS agent, s_version AS version, s_task_id AS task_id,
       created_ts AS created_at, resolved_flag AS resolved, resolved_ts AS resolved_at, segment, line_no
FROM last_entry
"""

LATEST_RESOLUTIONS_SQL = STATE_SQL_CTE + """
SELECT s_id AS id, marker_ts AS resolved_at, markers::BIGINT AS markers FROM last_marker
"""

FILTER_UNRESOLVED_SQL = STATE_SQL_CTE + "\nSELECT * FROM state WHERE NOT coalesce(resolved, false)\n"
