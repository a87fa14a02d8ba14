"""Row filters and lookups over the current state."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from culdesac import schema
from culdesac.functions.text import matches_path_prefix
from culdesac.operators.replay import STATE_SQL_CTE, filter_unresolved


def filter_entries(state: DataFrame, repo: str | None = None, agent: str | None = None) -> DataFrame:
    """Rows whose repo and agent equal the given values exactly (case-sensitive, no
    trimming).  A NULL or empty argument sets no filter; NULL values never match."""
    out = state
    if repo:
        out = out.where(F.col("repo") == F.lit(repo))
    if agent:
        out = out.where(F.col("agent") == F.lit(agent))
    return out


def filter_path_prefix(state: DataFrame, prefix: str | None) -> DataFrame:
    """Rows whose path matches the loose prefix pattern: ASCII case ignored, '_' one
    character, '%' any run, backslash literal, no directory boundaries.  NULL paths
    never match; an empty or NULL prefix keeps every row."""
    if not prefix:
        return state
    return state.where(matches_path_prefix(F.col("path"), F.lit(prefix)))


def get_entries(lookups: DataFrame, state: DataFrame) -> DataFrame:
    """Exact-id lookups, resolved rows included: ``(request_id, <state columns>)``.

    ``lookups`` has ``request_id`` and ``entry_id``; ids are compared as stored, so
    padded or re-cased ids find nothing.  An inner equi-join on the id.
    """
    return lookups.select("request_id", F.col("entry_id").alias("id")).join(state, "id").select(
        "request_id", *schema.STATE_COLUMNS
    )


def recent_entries(state: DataFrame, n: int = schema.DEFAULT_LIST_LIMIT) -> DataFrame:
    """The ``n`` newest unresolved entries of all repos, ties by id, ranked from 1.

    A global top-n: each partition keeps its own n best before one small final sort.
    """
    w = Window.orderBy(F.desc("created_at"), F.asc("id"))
    top = filter_unresolved(state).orderBy(F.desc("created_at"), F.asc("id")).limit(n)
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "id", "repo", "approach", "created_at"
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over ``log_lines`` and ``resolve_requests``.

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

FILTER_ENTRIES_SQL = STATE_SQL_CTE + """
SELECT * FROM state WHERE repo = 'tesselworks/monorepo'
"""

# The default prefix 'Services/billing' has no wildcard, so the loose match is a
# prefix test on ASCII-lower-cased paths.
FILTER_PATH_PREFIX_SQL = STATE_SQL_CTE + f"""
SELECT * FROM state
WHERE starts_with(translate(path, '{_UPPER}', '{_UPPER.lower()}'), 'services/billing')
"""

GET_ENTRIES_SQL = STATE_SQL_CTE + """
SELECT r.request_id, s.* FROM resolve_requests r JOIN state s ON s.id = r.entry_id
"""

RECENT_ENTRIES_SQL = STATE_SQL_CTE + """
SELECT (row_number() OVER (ORDER BY created_at DESC, id ASC))::INTEGER AS rank, id, repo, approach, created_at
FROM state WHERE NOT coalesce(resolved, false)
ORDER BY created_at DESC, id ASC LIMIT 20
"""
