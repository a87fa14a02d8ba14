"""culdesac: a Spark analytics engine for registries of abandoned coding approaches.

Coding agents log approaches they tried and gave up on ("dead ends") to an append-only
JSON-lines log.  This package validates and appends those records, replays the log
into current state in batch or as a stream, answers tables of searches with BM25 and
keyword ranking, matches past failures to changed files, reports wasted effort per
repository, path and agent, and compares experiment arms.  Every operator is a
function from DataFrames to DataFrames.
"""

__version__ = "0.1.0"
