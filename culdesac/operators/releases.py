"""Releases named by entries, and open entries that their repository has moved past."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from culdesac.operators.replay import STATE_SQL_CTE


def release_key(version: Column) -> Column:
    """What releases compare by: their numbers as structs of length and digits, without zeros at the end.

    A release is one or more groups of ASCII digits joined by single dots, with or without a 'v' or 'V' in front.  NULL for
    anything else.  Numbers may have any length, and '1.2' has the key of 'v1.2.0'.
    """
    bare = F.when(F.lower(F.left(version, F.lit(1))) == "v", F.substring(version, 2, 2**31 - 1)).otherwise(version)
    groups = F.split(bare, r"\.", -1)
    is_release = F.forall(groups, lambda g: (g != "") & ~g.rlike("[^0-9]"))
    digits = F.transform(groups, lambda g: F.ltrim(g, F.lit("0")))
    numbers = F.transform(digits, lambda d: F.struct(F.length(d).alias("length"), d.alias("digits")))
    used = F.array_max(F.transform(digits, lambda d, i: F.when(d != "", i + 1).otherwise(0)))
    return F.when(is_release, F.slice(numbers, F.lit(1), used))


def outdated_entries(state: DataFrame) -> DataFrame:
    """``(id, repo, version, latest_version, releases_behind)`` for open entries on an older release than their repo's latest.

    A repo's releases are those that any of its entries names, resolved ones included; entries on anything but a release are
    left out.  ``latest_version`` is as stored, the first in binary order if spelled in several ways.  Entries are combined to distinct releases
    before these are numbered, and the numbering goes by first numbers, so no task holds all entries of a repo.
    """
    named = state.select("id", "repo", "version", "resolved", release_key(F.col("version")).alias("release")).where("release is not null")
    releases = named.groupBy("repo", "release").agg(F.min("version").alias("spelling")).withColumn("major", F.get("release", F.lit(0)))
    majors = releases.groupBy("repo", "major").agg(F.count(F.lit(1)).alias("n"), F.max_by("spelling", "release").alias("newest"))
    newest_first = Window.partitionBy("repo").orderBy(F.desc("major"))
    above = F.coalesce(F.sum("n").over(newest_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    majors = majors.select("repo", "major", above.alias("above"), F.first("newest").over(newest_first).alias("latest_version"))
    place = F.row_number().over(Window.partitionBy("repo", "major").orderBy(F.desc("release"))) - 1
    passed = releases.withColumn("place", place).join(
        majors.withColumnRenamed("repo", "r").withColumnRenamed("major", "m"), (F.col("repo") == F.col("r")) & F.col("major").eqNullSafe(F.col("m"))
    ).select("repo", "release", "latest_version", (F.col("place") + F.col("above")).cast("bigint").alias("releases_behind"))
    still_open = named.where(~F.coalesce("resolved", F.lit(False)))
    return still_open.join(passed.where("releases_behind > 0"), ["repo", "release"]).select(
        "id", "repo", "version", "latest_version", "releases_behind"
    )


# Reference SQL (DuckDB): numbers are padded to the longest one, and each entry counts the distinct releases above its own.
OUTDATED_ENTRIES_SQL = STATE_SQL_CTE + r""", named AS (
  SELECT id, repo, version, resolved, string_split(regexp_replace(version, '^[vV]', ''), '.') AS parts
  FROM state WHERE regexp_full_match(version, '[vV]?[0-9]+([.][0-9]+)*')
), size AS (SELECT max(len(version)) AS digits, max(len(parts)) AS parts FROM named), keyed AS (
  SELECT id, repo, version, resolved, list_transform(range(1, size.parts + 1), lambda i: lpad(coalesce(named.parts[i], '0'), size.digits::INT, '0')) AS release
  FROM named, size
), latest AS (
  SELECT repo, min(version) AS latest_version FROM keyed k WHERE release = (SELECT max(release) FROM keyed o WHERE o.repo = k.repo) GROUP BY repo
)
SELECT e.id, e.repo, e.version, latest_version, count(DISTINCT o.release) AS releases_behind
FROM keyed e JOIN keyed o ON o.repo = e.repo AND o.release > e.release JOIN latest l ON l.repo = e.repo
WHERE NOT coalesce(e.resolved, false) GROUP BY ALL
"""
