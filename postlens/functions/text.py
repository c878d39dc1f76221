"""Text expressions: white space, cleaning, tags, tokens and truncation.

All patterns are Java regular expressions evaluated inside the JVM, so these
functions stay within whole-stage code generation and never call Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() defines it: tab to carriage return,
# the four information separators U+001C-U+001F, space, NEXT LINE (U+0085) and
# every Unicode space, line or paragraph separator.  Spark's trim() only
# removes ASCII spaces, so stripping uses this class instead.
WS = r"\t-\r\x1c-\x20\x85\p{Z}"

# Word characters for tags and tokens: Unicode letters, digits and underscore.
# Java's \w is ASCII-only, so the class is spelled out.
WORD = r"\p{L}\p{N}_"

HASHTAG_PATTERN = rf"#[{WORD}]+"
MENTION_PATTERN = rf"@[{WORD}]+"
TOKEN_PATTERN = rf"[{WORD}]{{2,}}"
SEARCH_WORD_PATTERN = rf"[{WORD}]+"

# The eight ordered steps of the labelling job's text cleaner, as
# (pattern, replacement).  Order matters and nothing is lower-cased:
#   1 'http' and the run of non-space characters after it
#   2 'bit' + any character but line feed + 'ly/' and the run after it
#   3 the characters [ ] l i n k stripped from both ends ('nice' -> 'ce')
#   4 'RT', one space character and a handle
#   5 handles: '@', an ASCII letter, then letters, digits, '_' or '-'
#   6 runs of ASCII punctuation except '#' and backslash, or of '•' or 'â',
#     become one space
#   7 ASCII digits
#   8 '#' plus two or more ASCII letters
CLEANING_STEPS: tuple[tuple[str, str], ...] = (
    (rf"http[^{WS}]+", ""),
    (rf"bit[^\n]ly/[^{WS}]+", ""),
    (r"\A[\[\]link]+|[\[\]link]+\z", ""),
    (rf"RT[{WS}]@[A-Za-z][A-Za-z0-9_-]+", ""),
    (r"@[A-Za-z][A-Za-z0-9_-]+", ""),
    (r"[\x21\x22\x24-\x2f\x3a-\x40\x5b\x5d-\x60\x7b-\x7e•â]+", " "),
    (r"[0-9]+", ""),
    (r"#[A-Za-z]{2,}", ""),
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (Unicode spaces included)."""
    return F.regexp_replace(_col(c), rf"\A[{WS}]+|[{WS}]+\z", "")


def cleaned(c: Column | str, literal_link_token: bool = False) -> Column:
    """Clean post text for classification; NULL stays NULL.

    With ``literal_link_token`` the third step removes only whole ``[link]``
    markers at either end instead of stripping the characters ``[]link``.
    """
    out = _col(c)
    for i, (pattern, repl) in enumerate(CLEANING_STEPS):
        if i == 2 and literal_link_token:
            pattern = r"\A(?:\[link\])+|(?:\[link\])+\z"
        out = F.regexp_replace(out, pattern, repl)
    return out


def _find_all(c: Column | str, pattern: str) -> Column:
    # regexp_extract_all gives NULL for NULL input; callers want an empty list.
    return F.coalesce(F.regexp_extract_all(_col(c), F.lit(pattern), 0), F.array().cast("array<string>"))


def hashtags(c: Column | str) -> Column:
    """Every '#tag' in order, keeping '#', case and repeats; [] for NULL."""
    return _find_all(c, HASHTAG_PATTERN)


def mentions(c: Column | str) -> Column:
    """Every '@name' in order, keeping '@', case and repeats; [] for NULL.

    Matches inside e-mail addresses count, as the collector's rule has it.
    """
    return _find_all(c, MENTION_PATTERN)


def tokens(c: Column | str) -> Column:
    """Lower-case tokens of two or more word characters; NULL for NULL."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(TOKEN_PATTERN), 0)


def search_words(c: Column | str) -> Column:
    """Lower-case maximal runs of word characters, single characters included."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(SEARCH_WORD_PATTERN), 0)


def link_mentions(c: Column | str) -> Column:
    """Keep the link texts of a list that start with '@' (NULL list stays NULL)."""
    return F.filter(_col(c), lambda x: x.startswith("@"))


def truncate(c: Column | str, max_len: int = 100, marker: str = " ...") -> Column:
    """Cut text longer than ``max_len`` code points and append ``marker``."""
    c = _col(c)
    return F.when(F.length(c) > max_len, F.concat(F.substring(c, 1, max_len), F.lit(marker))).otherwise(c)


def keyword_words(c: Column | str) -> Column:
    """Split a space-separated keyword string into distinct lower-case words."""
    return F.array_distinct(F.filter(F.split(F.lower(_col(c)), " "), lambda w: w != ""))
