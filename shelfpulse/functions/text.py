"""Text cleaning. Whitespace and word characters are Unicode-aware, unlike Spark's defaults."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"
WORD_CHARACTERS = r"\p{L}\p{N}_"

_UNCASED = r"[^ \p{Lu}\p{Lt}\p{Ll}]"
_TITLE_CASE = rf"(?:[\p{{Lu}}\p{{Lt}}]\p{{Ll}}*+(?:{_UNCASED}++|(?= )))++"
_UPPER_CASE = r"\p{Lu}[^ \p{Ll}\p{Lt}]*+"


def trim_text(text: Column | str) -> Column:
    """Strip leading and trailing whitespace, preserving nulls."""
    return F.regexp_replace(
        text,
        rf"\A{WHITESPACE_PATTERN}++|{WHITESPACE_PATTERN}(?<!{WHITESPACE_PATTERN}{{2}}){WHITESPACE_PATTERN}*+\z",
        "",
    )


def has_text(text: Column | str) -> Column:
    """Check whether the value contains a non-whitespace character; null input returns null."""
    return ~F.regexp_like(text, F.lit(rf"\A{WHITESPACE_PATTERN}*+\z"))


def normalize_text(text: Column | str) -> Column:
    """Lowercase, collapse whitespace to single spaces and trim; null becomes an empty string."""
    irregular_space = rf"{WHITESPACE_PATTERN}(?:{WHITESPACE_PATTERN}++|(?<! ))"
    return F.coalesce(
        F.trim(F.regexp_replace(F.lower(text), irregular_space, " ")), F.lit("")
    )


def concat_fields(*fields: Column | str) -> Column:
    """Concatenate the fields verbatim with spaces, skipping null and empty values."""
    return F.array_join(F.array_remove(F.array(*fields), ""), " ")


def token_set(text: Column | str) -> Column:
    """Return the distinct whitespace-delimited tokens, sorted and joined by single spaces."""
    tokens = F.array_remove(F.split(text, f"{WHITESPACE_PATTERN}+"), "")
    return F.array_join(F.sort_array(F.array_distinct(tokens)), " ")


def words(text: Column | str) -> Column:
    """Tokenize the text into lowercase runs of word characters, preserving order."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"[{WORD_CHARACTERS}]+"), 0)


def extract_hashtags(text: Column | str) -> Column:
    """Extract the word after each ``#``, keeping case, order and duplicates; null gives ``[]``."""
    return F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(f"#([{WORD_CHARACTERS}]+)"), 1
    )


def distinct_hashtags(text: Column | str) -> Column:
    """Return the lowercased, deduplicated hashtags."""
    tags = F.split(F.lower(F.array_join(extract_hashtags(text), " ")), " ")
    return F.array_distinct(F.array_remove(tags, ""))


def split_hashtags(text: Column | str) -> Column:
    """Split on commas into trimmed, non-blank values; null gives ``[]``."""
    padded = F.concat(F.lit(","), F.coalesce(text, F.lit("")), F.lit(","))
    return F.array_remove(
        F.split(
            padded,
            rf"(?:(?<!{WHITESPACE_PATTERN}){WHITESPACE_PATTERN}++)?,{WHITESPACE_PATTERN}*+",
        ),
        "",
    )


def detect_model(text: Column | str) -> Column:
    """Return the first title-case or uppercase space-delimited token, or an empty string."""
    padded = F.concat(F.lit(" "), text, F.lit(" "))
    return F.regexp_extract(
        padded, f" (?![a-z])({_UNCASED}*+(?:{_TITLE_CASE}|{_UPPER_CASE})) ", 1
    )


def product_key(
    category: Column | str, brand: Column | str, model: Column | str
) -> Column:
    """Build the grouping key for posts about the same product."""
    return F.trim(F.concat_ws(" | ", category, brand, model))
