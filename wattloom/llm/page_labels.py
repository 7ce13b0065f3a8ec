"""Cheap heuristic labels for crawled pages, used to train a URL filter that skips junk pages in later crawls."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattloom.functions.evaluation import once

# Matches HTML comments, boilerplate elements, tags and character references.
_MARKUP_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<(script|style|head|nav|footer)\b.*?(?:</\1>|\z)|<[^<>]*+>|&#?\w++;"

_MIN_WORDS = 5
_MAX_SYMBOL_SHARE = 0.2
_MAX_SHOUTED_SHARE = 0.4
_MIN_DISTINCT_SHARE = 0.15


def is_junk_page(html: Column) -> Column:
    """Return whether a page's text is too short, symbol-heavy, uppercase-heavy or repetitive. Null if HTML is null."""

    def is_junk_text(text: Column) -> Column:
        def matches_per_word(pattern: str, words: Column) -> Column:
            return F.try_divide(F.regexp_count(text, F.lit(pattern)), F.size(words))

        return once(
            F.array_remove(F.split(text, r"\s+"), ""),
            lambda words: (F.size(words) < _MIN_WORDS)
            | (matches_per_word(r"[#$%*|~^=]+", words) > _MAX_SYMBOL_SHARE)
            | (matches_per_word(r"\p{Lu}{2,}", words) > _MAX_SHOUTED_SHARE)
            | (F.size(F.array_distinct(words)) < _MIN_DISTINCT_SHARE * F.size(words)),
        )

    return once(F.regexp_replace(html, _MARKUP_PATTERN, " "), is_junk_text)
