"""Keyword matching and categorization rules.

Each rule references its input once per keyword, so it takes the name of a precomputed text column.
Rules are generated as a single SQL expression, which is far cheaper to build than hundreds of
Column calls, and every regex is guarded by a plain substring check.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfpulse import vocabulary
from shelfpulse.functions.text import WORD_CHARACTERS

Categories = Mapping[str, Iterable[str]]

# Java lookbehind works on whole code points only if the pattern contains a supplementary
# character, so one is included explicitly even though the character class already covers it.
_WORD_CHAR_CLASS = f"{WORD_CHARACTERS}\U00010000"


def contains_any_word(column: str, keywords: Iterable[str]) -> Column:
    """Check whether any keyword, after lowercasing, occurs in the column as a whole word."""
    return F.expr(
        _any_of_sql(_contains_word_sql(column, keyword.lower()) for keyword in keywords)
    )


def contains_word(text: Column | str, word: Column | str) -> Column:
    """Check whether ``text`` contains the value of the ``word`` column as a whole word."""
    escaped = F.regexp_replace(word, r"\p{Punct}", r"\\$0")
    pattern = F.concat(
        escaped,
        F.lit(f"(?<![{_WORD_CHAR_CLASS}]"),
        escaped,
        F.lit(f")(?![{_WORD_CHAR_CLASS}])"),
    )
    return F.regexp_like(text, pattern)


def categorize_by_word(
    column: str, categories: Categories = vocabulary.WORD_CATEGORIES
) -> Column:
    """Return the first category with a whole-word keyword match, or null if none matches."""
    return _first_matching_category(
        categories, lambda keyword: _contains_word_sql(column, keyword.lower()), "null"
    )


def categorize_by_substring(
    column: str, categories: Categories = vocabulary.SUBSTRING_CATEGORIES
) -> Column:
    """Return the first category with a case-sensitive substring match, or ``UNKNOWN``."""
    return _first_matching_category(
        categories,
        lambda keyword: _contains_substring_sql(column, keyword),
        _sql_literal(vocabulary.UNKNOWN),
    )


def extract_attributes(
    column: str,
    tokens: Iterable[str] = vocabulary.COLOURS + vocabulary.MATERIALS,
    substrings: Iterable[str] = vocabulary.SIZES,
) -> Column:
    """Extract a sorted array of attributes from normalized text.

    Hyphens count as part of a token, so "blue" does not match "navy-blue".
    """
    conditions = {
        token: _contains_word_sql(column, token, joiners="-") for token in tokens
    }
    conditions.update(
        {
            substring: _contains_substring_sql(column, substring)
            for substring in substrings
        }
    )
    matches_sql = ", ".join(
        f"if({conditions[name]}, {_sql_literal(name)}, NULL)"
        for name in sorted(conditions)
    )
    return F.expr(f"array_compact(array({matches_sql}))").cast("array<string>")


def _first_matching_category(
    categories: Categories, build_condition: Callable[[str], str], default: str
) -> Column:
    cases = " ".join(
        f"WHEN {_any_of_sql(map(build_condition, keywords))} THEN {_sql_literal(category)}"
        for category, keywords in categories.items()
    )
    return F.expr(f"CASE {cases} ELSE {default} END" if cases else f"string({default})")


def _contains_word_sql(column: str, word: str, joiners: str = "") -> str:
    word_char = f"[{_WORD_CHAR_CLASS}{joiners}]"
    escaped = re.escape(word)
    pattern = f"{escaped}(?<!{word_char}{escaped})(?!{word_char})"
    return f"({_contains_substring_sql(column, word)} AND `{column}` RLIKE {_sql_literal(pattern)})"


def _contains_substring_sql(column: str, substring: str) -> str:
    return f"contains(`{column}`, {_sql_literal(substring)})"


def _any_of_sql(conditions: Iterable[str]) -> str:
    return " OR ".join(conditions) or "false"


def _sql_literal(text: str) -> str:
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", text) + "'"
