"""A log store on shared storage: an append-only log of JSON-lines text and what each write decided.

Layout under the store's root folder::

    log/<batch>/<attempt>/   a segment of the log as text files, one JSON object a line
    ledgers/<batch>/         what a write decided on each request, with the line to append
    batches/, segments/      empty files that name the finished ledgers and segments

A write first commits its ledger, by creating the file that names it, and then copies the lines
from there to a new segment.  The ledger holds all that the segment needs, so whichever run comes next
finishes a write that was stopped, and requests already in a ledger are never taken twice.  Nothing is
written over or removed: what a stopped run left behind has no name and is not read.

One run writes to a store at a time; any number may read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from culdesac.sources.log import read_log_tables, read_text_log

#: One row for each request.  ``key`` tells requests of a job apart, ``place`` orders their lines, ``line`` is what
#: the log gets, and ``input`` keeps a rejected request, or where an accepted one came from, as JSON.
LEDGER_DDL = (
    "key string, place bigint, accepted boolean, errors array<string>, id string, repo string, at timestamp, "
    "line string, input string"
)
COUNTER_DIGITS = 12
#: Stands between the last segment name of the base tables and those appended here, and sorts after letters and digits.
APPENDED = "~"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def committed_folders(spark: SparkSession, parent: str) -> list[str]:
    """Sub-folders of ``parent`` that hold a ``_SUCCESS`` marker, sorted by name."""
    fs, hpath = _fs(spark, parent)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        if status.isDirectory():
            p = status.getPath()
            if fs.exists(p.suffix("/_SUCCESS")):
                out.append(p.toString())
    return sorted(out)


class LogStore:
    """An entry log made of read-only base tables, if any, and the segments appended here."""

    def __init__(self, spark: SparkSession, root: str, base_tables: Sequence[str] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_tables = list(base_tables)

    # -- reading ---------------------------------------------------------------

    def lines(self, after: str | None = None) -> DataFrame:
        """All log lines ``(segment, line_no, line)``, or those of segments after ``after``."""
        base = read_log_tables(self.spark, self.base_tables)
        before = self._before_appended()
        folders = [f"{self.root}/log/{name}/{attempt}" for name, attempt in self._segments().items() if before + name > (after or "")]
        if after is not None:
            base = base.where(F.col("segment") > after)
        if not folders:
            return base
        name = F.element_at(F.split("_metadata.file_path", "/"), -3)
        return base.unionByName(read_text_log(self.spark, folders, F.concat(F.lit(before), name)))

    def _before_appended(self) -> str:
        """What the names of appended segments start with, so that they sort after those of the base tables."""
        if not self.base_tables:
            return ""
        last = read_log_tables(self.spark, self.base_tables).agg(F.max("segment")).first()[0]
        return last + APPENDED if last else ""

    def ledger(self, job: str) -> DataFrame:
        """What every finished write of ``job`` decided, in the columns of :data:`LEDGER_DDL`."""
        paths = [f"{self.root}/ledgers/{name}" for name in self._names("batches") if name.split("-")[1] == job]
        return self.spark.read.schema(LEDGER_DDL).parquet(*paths) if paths else self.spark.createDataFrame([], LEDGER_DDL)

    def rejected(self, job: str) -> DataFrame:
        """``(key, errors, input)``: the quarantine of ``job``, requests it refused with the reasons."""
        return self.ledger(job).where("not accepted").select("key", "errors", "input")

    # -- writing ---------------------------------------------------------------

    def load(self, lines: DataFrame) -> None:
        """Start the log with ``(segment, line_no, line)`` rows in their order, unless that was done before."""
        if not any(name.split("-")[1] == "load" for name in self._segments()):
            self._write_segment(self._new_name("load", number=0), lines.orderBy("segment", "line_no"))

    def append(self, job: str, requests: DataFrame, decide: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Write the requests that ``job`` hasn't seen yet and return its whole ledger.

        ``requests`` has a distinct ``key`` for each row.  ``decide`` turns new ones into ledger rows; it may draw ids
        and times, as its result is written once and only read from then on.
        """
        self.finish()
        new = requests.join(self.ledger(job).select("key"), "key", "left_anti")
        if not new.isEmpty():
            name = self._new_name(job)
            decide(new).select(*self.spark.createDataFrame([], LEDGER_DDL).columns).write.parquet(f"{self.root}/ledgers/{name}")
            self._add_name("batches", name)
            self.finish()
        return self.ledger(job)

    def finish(self) -> None:
        """Write the segment of every ledger that has none yet."""
        written = self._segments()
        for name in self._names("batches"):
            if name not in written:
                decided = self.spark.read.schema(LEDGER_DDL).parquet(f"{self.root}/ledgers/{name}")
                self._write_segment(name, decided.where("line is not null").orderBy("place", "key"))

    def _write_segment(self, name: str, lines: DataFrame) -> None:
        attempt = uuid.uuid4().hex[:8]
        lines.select("line").write.text(f"{self.root}/log/{name}/{attempt}")
        self._add_name("segments", f"{name}.{attempt}")

    def _new_name(self, job: str, number: int | None = None) -> str:
        """A batch name that sorts after all earlier ones: a counter, the job and a random part."""
        if number is None:
            number = max([int(name[:COUNTER_DIGITS]) for name in [*self._names("batches"), *self._segments()]], default=0) + 1
        return f"{number:0{COUNTER_DIGITS}d}-{job}-{uuid.uuid4().hex[:8]}"

    def _segments(self) -> dict[str, str]:
        """The attempt that wrote each segment."""
        return dict(reversed([name.split(".") for name in self._names("segments")]))

    def _names(self, kind: str) -> list[str]:
        fs, path = _fs(self.spark, f"{self.root}/{kind}")
        return sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []

    def _add_name(self, kind: str, name: str) -> None:
        fs, path = _fs(self.spark, f"{self.root}/{kind}/{name}")
        fs.create(path, False).close()
