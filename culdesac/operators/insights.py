"""Per-repository reports over the current state, resolved entries included.

Every report is a grouped aggregate with partial (map-side) aggregation, followed
where needed by a top-k window per repo.  The windows filter on a literal rank, so
Spark plans a ``WindowGroupLimit`` that keeps only the top rows of each repo before
the shuffle; a repo holding a third of all rows costs one task no more than k rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from culdesac import schema
from culdesac.functions.numeric import round_half_even_exact
from culdesac.operators.replay import STATE_SQL_CTE


def _turns():
    """Sum of non-NULL turns, 0 when there are none."""
    return F.coalesce(F.sum("turns_wasted"), F.lit(0)).cast("bigint")


def repo_totals(state: DataFrame) -> DataFrame:
    """Per repo: entries, total turns wasted (0 if none) and mean turns per entry
    over non-NULL turns, rounded to 1 decimal half to even (0 if none)."""
    return state.groupBy("repo").agg(
        F.count(F.lit(1)).alias("total_dead_ends"),
        _turns().alias("total_turns_wasted"),
        round_half_even_exact(F.coalesce(F.avg("turns_wasted"), F.lit(0.0)), 1).alias("avg_turns_per_dead_end"),
    )


def top_approaches(state: DataFrame, k: int = schema.TOP_K_REPORT) -> DataFrame:
    """Per repo, the k most repeated (approach, reason) groups, case-sensitive, NULL
    reason its own group, with occurrences, turn sum and the sorted distinct non-empty
    paths (kept whole, commas included).  Paths are only gathered for the groups that are reported."""
    groups = state.groupBy("repo", "approach", "reason").agg(
        F.count(F.lit(1)).alias("occurrences"),
        _turns().alias("total_turns_wasted"),
    )
    order = Window.partitionBy("repo").orderBy(
        F.desc("occurrences"), F.desc("total_turns_wasted"),
        F.asc("approach"), F.asc_nulls_first("reason"),
    )
    ranked = groups.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"s.{c}")) for c in ("repo", "approach", "reason")]
    places = state.where(F.col("path") != "").select("repo", "approach", "reason", "path")
    paths = ranked.alias("r").join(places.alias("s"), same).groupBy("r.repo", "rank").agg(
        F.array_sort(F.collect_set("path")).alias("paths")
    )
    return ranked.join(paths, ["repo", "rank"], "left").select(
        "repo", "rank", "approach", "reason", "occurrences", "total_turns_wasted",
        F.coalesce("paths", F.array().cast("array<string>")).alias("paths"),
    )


def hot_paths(state: DataFrame, k: int = schema.TOP_K_REPORT) -> DataFrame:
    """Per repo, the k paths (non-NULL, exact, the empty path included) with the most
    entries, ties by path, with their turn sums.  No roll-up to parent folders."""
    groups = state.where(F.col("path").isNotNull()).groupBy("repo", "path").agg(
        F.count(F.lit(1)).alias("dead_end_count"),
        _turns().alias("total_turns_wasted"),
    )
    order = Window.partitionBy("repo").orderBy(F.desc("dead_end_count"), F.asc("path"))
    ranked = groups.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("repo", "rank", "path", "dead_end_count", "total_turns_wasted")


def agent_breakdown(state: DataFrame) -> DataFrame:
    """Per repo and agent (NULL agent as 'unknown'), the number of entries."""
    return state.groupBy("repo", F.coalesce(F.col("agent"), F.lit("unknown")).alias("agent")).agg(
        F.count(F.lit(1)).alias("entries")
    )


def repo_insights(state: DataFrame, k: int = schema.TOP_K_REPORT) -> DataFrame:
    """The nested per-repo report for all repos at once.

    The four parts are aggregated separately, then collected per repo (at most k
    rows each for the ranked lists, one entry per agent for the map) and joined on
    ``repo``; every joined side has one row per repo.
    """
    totals = repo_totals(state)
    tops = top_approaches(state, k).groupBy("repo").agg(
        F.array_sort(F.collect_list(F.struct(
            "rank",
            F.struct("approach", "reason", "occurrences", "total_turns_wasted", "paths").alias("v"),
        ))).alias("t")
    ).select("repo", F.col("t.v").alias("top_dead_ends"))
    paths = hot_paths(state, k).groupBy("repo").agg(
        F.array_sort(F.collect_list(F.struct(
            "rank", F.struct("path", "dead_end_count", "total_turns_wasted").alias("v"),
        ))).alias("p")
    ).select("repo", F.col("p.v").alias("most_common_paths"))
    agents = agent_breakdown(state).groupBy("repo").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("agent", "entries")))).alias("agent_breakdown")
    )
    empty_paths = F.array().cast(
        "array<struct<path:string,dead_end_count:bigint,total_turns_wasted:bigint>>"
    )
    return (
        totals.join(tops, "repo", "left")
        .join(paths, "repo", "left")
        .join(agents, "repo", "left")
        .select(
            "repo", "total_dead_ends", "total_turns_wasted", "avg_turns_per_dead_end",
            "top_dead_ends",
            F.coalesce(F.col("most_common_paths"), empty_paths).alias("most_common_paths"),
            "agent_breakdown",
        )
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over ``log_lines``, used to test the reports.

REPO_TOTALS_SQL = STATE_SQL_CTE + """
SELECT repo, count(*)::BIGINT AS total_dead_ends, coalesce(sum(turns_wasted), 0)::BIGINT AS total_turns_wasted,
       printf('%.1f', coalesce(avg(turns_wasted), 0))::DOUBLE AS avg_turns_per_dead_end
FROM state GROUP BY repo
"""

TOP_APPROACHES_SQL = STATE_SQL_CTE + """, approach_groups AS (
  SELECT repo, approach, reason, count(*)::BIGINT AS occurrences,
         coalesce(sum(turns_wasted), 0)::BIGINT AS total_turns_wasted,
         coalesce(list(DISTINCT path ORDER BY path) FILTER (WHERE path <> ''), []) AS paths
  FROM state GROUP BY repo, approach, reason
)
SELECT repo, rank::INTEGER AS rank, approach, reason, occurrences, total_turns_wasted, paths FROM (
  SELECT *, row_number() OVER (PARTITION BY repo ORDER BY occurrences DESC, total_turns_wasted DESC,
                                approach ASC, reason ASC NULLS FIRST) AS rank FROM approach_groups
) WHERE rank <= 10
"""

HOT_PATHS_SQL = STATE_SQL_CTE + """, path_groups AS (
  SELECT repo, path, count(*)::BIGINT AS dead_end_count, coalesce(sum(turns_wasted), 0)::BIGINT AS total_turns_wasted
  FROM state WHERE path IS NOT NULL GROUP BY repo, path
)
SELECT repo, rank::INTEGER AS rank, path, dead_end_count, total_turns_wasted FROM (
  SELECT *, row_number() OVER (PARTITION BY repo ORDER BY dead_end_count DESC, path ASC) AS rank FROM path_groups
) WHERE rank <= 10
"""

AGENT_BREAKDOWN_SQL = STATE_SQL_CTE + """
SELECT repo, coalesce(agent, 'unknown') AS agent, count(*)::BIGINT AS entries FROM state GROUP BY ALL
"""
