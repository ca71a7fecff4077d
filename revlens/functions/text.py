"""Text expressions: cleaning, whitespace handling, tokenising and keywords."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's str.isspace() sees it: tab, LF, VT, FF, CR,
# U+001C..U+001F, U+0085 and Unicode category Z.
WS = r"\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}"
# Word characters: Unicode letters, numbers and underscore.
WORD = r"\p{L}\p{N}_"

_TAG = r"<[^>]+>"
_LINK = rf"(?:http|www)[^{WS}]+"
_SYMBOL = rf"[^{WORD}{WS}.,!?'-]"
_WS_RUN = rf"[{WS}]+"
_EDGE_WS = rf"^[{WS}]+|[{WS}]+$"

# Stopwords removed from simple keywords (words of four or more letters).
KEYWORD_STOPWORDS = (
    "this that with have from they will been were when what your more some "
    "than just also very there their which about would could should after"
).split()

# Stopwords removed from word-cloud term counts.
TERM_STOPWORDS = (
    "the and is it this that with have from they will been were when what "
    "your more some app just"
).split()


def clean_text(text: Column) -> Column:
    """Strip tags, links and symbols, collapse whitespace and trim.

    Null becomes ''. Steps, in order: each tag becomes a space; each run
    starting with ``http`` or ``www`` up to whitespace is removed; each
    character that is not a word character, whitespace or one of ``.,!?'-``
    becomes a space; whitespace runs become one space; then trim.
    """
    t = F.coalesce(text, F.lit(""))
    t = F.regexp_replace(t, _TAG, " ")
    t = F.regexp_replace(t, _LINK, "")
    t = F.regexp_replace(t, _SYMBOL, " ")
    t = F.regexp_replace(t, _WS_RUN, " ")
    return F.trim(t)


def strip_ws(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace (like Python's str.strip)."""
    return F.regexp_replace(text, _EDGE_WS, "")


def words(text: Column) -> Column:
    """Maximal runs of Unicode letters, numbers and underscore, in text order."""
    return F.regexp_extract_all(text, F.lit(rf"[{WORD}]+"), 0)


def _whole_words(word: str, exclude: list[str], boundary: str = WORD) -> str:
    """A regex for maximal runs of ``[boundary]`` characters that match ``word`` and are not in ``exclude``."""
    edge_l, edge_r = rf"(?<![{boundary}])", rf"(?![{boundary}])"
    skip = rf"(?!(?:{'|'.join(exclude)}){edge_r})" if exclude else ""
    return rf"{edge_l}{skip}{word}{edge_r}"


# Whole words of 4+ letters a-z, minus the keyword stopwords; and the same with stopwords kept.
_KEYWORD = _whole_words("[a-z]{4,}", KEYWORD_STOPWORDS)
_LONG_WORD = _whole_words("[a-z]{4,}", [])
# Whole runs of letters and numbers of 2+ characters, minus the word-cloud stopwords.
_CLOUD_TERM = _whole_words(r"[\p{L}\p{N}]{2,}", TERM_STOPWORDS, boundary=r"\p{L}\p{N}")


def keywords_simple(text: Column, limit: int = 5) -> Column:
    """First ``limit`` lower-cased words of 4+ letters a-z that are not stopwords.

    Words are maximal runs of letters, numbers and underscore; one regular
    expression selects the qualifying runs, so the rule runs inside generated code.
    """
    return F.slice(F.regexp_extract_all(F.lower(text), F.lit(_KEYWORD), 0), 1, limit)


def leading_words(text: Column, n: int = 3) -> Column:
    """First ``n`` lower-cased words made of 4+ letters a-z, stopwords kept."""
    return F.slice(F.regexp_extract_all(F.lower(text), F.lit(_LONG_WORD), 0), 1, n)


def keywords_leading(text: Column, n: int = 4) -> Column:
    """First ``n`` whitespace-separated tokens of the lower-cased text."""
    tokens = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(rf"[^{WS}]+"), 0)
    return F.slice(tokens, 1, n)


def cloud_terms(text: Column) -> Column:
    """Lower-cased words (letters and numbers) of 2+ characters, minus stopwords."""
    return F.regexp_extract_all(F.lower(text), F.lit(_CLOUD_TERM), 0)


def contains_literal(text: Column, needle: Column) -> Column:
    """True when ``needle`` occurs in ``text`` as a literal substring."""
    return F.instr(text, needle) > 0


def truncate(text: Column, n: int, suffix: str | None = None) -> Column:
    """First ``n`` characters; with ``suffix``, append it when text was longer."""
    cut = F.substring(text, 1, n)
    if suffix is None:
        return cut
    return F.when(F.length(text) > n, F.concat(cut, F.lit(suffix))).otherwise(text)
