"""String expressions shared by the parsers, the search index and the filters.

Everything here returns a Spark ``Column`` built from built-in functions, so the
work stays inside whole-stage code generation on the executors.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# A search token is a maximal run of Unicode letters, numbers and private-use characters.
TOKEN_PATTERN = r"[\p{L}\p{N}\p{Co}]+"

# Characters a query word keeps: letters, numbers, '_' and white space.  Everything else
# becomes a space before the text is split into words.
QUERY_SEPARATOR_PATTERN = r"(?U)[^\p{L}\p{N}_\s\x1c-\x1f]"
WHITESPACE_RUN_PATTERN = r"(?U)[\s\x1c-\x1f]+"


@lru_cache(maxsize=1)
def whitespace_chars() -> str:
    """Every character that counts as white space when trimming text.

    The rule is Unicode's notion of space as text tooling commonly applies it:
    characters whose ``str.isspace()`` is true.
    """
    return "".join(chr(c) for c in range(0x3001) if chr(c).isspace())


def trim_space(col: Column) -> Column:
    """Remove white space (any Unicode space, tabs and line breaks) from both ends."""
    return F.btrim(col, F.lit(whitespace_chars()))


@lru_cache(maxsize=1)
def accent_table() -> tuple[str, str]:
    """Latin letters with diacritics and the base letters they fold to.

    Built from the Unicode decomposition of the Latin blocks: a letter folds to the
    first character of its canonical decomposition when that is an ASCII letter.
    """
    src, dst = [], []
    blocks = [(0x00C0, 0x0250), (0x1E00, 0x1F00)]
    for lo, hi in blocks:
        for cp in range(lo, hi):
            ch = chr(cp)
            if not unicodedata.category(ch).startswith("L"):
                continue
            decomposed = unicodedata.normalize("NFD", ch)
            base = decomposed[0]
            if len(decomposed) > 1 and base.isascii() and base.isalpha():
                src.append(ch)
                dst.append(base.lower())
    return "".join(src), "".join(dst)


def fold_text(col: Column) -> Column:
    """Lower-case text and strip diacritics from Latin letters ('Café' -> 'cafe')."""
    src, dst = accent_table()
    # Accents go first: lower-casing turns 'İ' into two characters, one of which isn't a letter.
    return F.translate(F.lower(F.translate(col, src, dst)), src, dst)


def tokens(col: Column) -> Column:
    """Array of search tokens of a text column; NULL text gives an empty array."""
    return F.regexp_extract_all(fold_text(F.coalesce(col, F.lit(""))), F.lit(TOKEN_PATTERN), 0)


def query_words(col: Column) -> Column:
    """Split search text into words: non-word characters become spaces, then split.

    Words shorter than two characters are dropped.  The result keeps case and order.
    """
    spaced = F.regexp_replace(col, QUERY_SEPARATOR_PATTERN, " ")
    parts = F.split(trim_space(spaced), WHITESPACE_RUN_PATTERN)
    return F.filter(parts, lambda w: F.length(w) >= 2)


def keywords(col: Column) -> Column:
    """Lower-cased text split on white space, keeping punctuation, short words and repeats."""
    parts = F.split(trim_space(F.lower(col)), WHITESPACE_RUN_PATTERN)
    return F.filter(parts, lambda w: F.length(w) > 0)


def fold_ascii_case(col: Column) -> Column:
    """Lower-case ASCII letters only, leaving every other character as it is."""
    return F.translate(col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def like_prefix_regex(prefix: Column) -> Column:
    """Regular expression for a loose path-prefix pattern.

    ASCII letters match regardless of case (the caller folds the subject too), '_'
    matches one character, '%' any run, and everything else, backslash included,
    matches itself.  The pattern is anchored at the start only.
    """
    folded = fold_ascii_case(prefix)
    # Quote every character except the two wildcards, then translate the wildcards.
    quoted = F.regexp_replace(folded, r"([^_%])", r"\\Q$1\\E")
    with_one = F.regexp_replace(quoted, "_", ".")
    with_any = F.regexp_replace(with_one, "%", ".*")
    return F.concat(F.lit("(?s)^"), with_any)


def matches_path_prefix(path: Column, prefix: Column) -> Column:
    """True when ``path`` starts with the loose ``prefix`` pattern; NULL path never matches.

    An empty or NULL prefix keeps every row, NULL paths included.
    """
    no_filter = prefix.isNull() | (prefix == "")
    hit = path.isNotNull() & F.regexp_like(fold_ascii_case(path), like_prefix_regex(prefix))
    return no_filter | F.coalesce(hit, F.lit(False))


def preview(col: Column, size: int = 80) -> Column:
    """The first ``size`` characters of a text."""
    return F.substring(col, 1, size)

