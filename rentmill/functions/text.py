"""Text cleaning and normalization."""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    get,
    initcap,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    substring,
    translate,
    trim,
    upper,
    when,
)

# Strings treated as null. Matched case-sensitively against the entire untrimmed field.
NULL_TOKENS = (
    "",
    "N/A",
    "n/a",
    "null",
    "NULL",
    "None",
    "-",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "NA",
    "NaN",
    "nan",
)

# Unicode White_Space characters plus U+001C to U+001F. The highest code point is U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# A markup tag: everything from "<" to the next ">".
TAG = "<[^>]*>"

_literal = cache(lit)


def is_filled(text: Column) -> Column:
    """Return true if the text is neither null nor empty. Never returns null."""
    return text.isNotNull() & (text != "")


def is_blank(text: Column) -> Column:
    """Return true if the text is null, empty or only spaces. Never returns null."""
    return text.isNull() | (trim(text) == "")


def is_token(text: Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Return true if the text exactly matches one of ``tokens``."""
    return text.isin(*map(_literal, tokens))


def null_if_token(text: Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Replace values that exactly match one of ``tokens`` with null."""
    return when(~is_token(text, tokens), text)


def delete_tags(text: Column, only_if: Column | None = None) -> Column:
    """Remove markup tags without inserting separators or decoding entities."""
    has_tag = text.contains("<") if only_if is None else only_if & text.contains("<")
    # Capture and preserve a trailing unclosed tag, or each "<" in it would rescan to the end.
    return _apply_when(
        has_tag, lambda value: regexp_replace(value, f"{TAG}|(<[^>]*)", "$1"), text
    )


def strip_ends(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    last_byte = substring(text.cast("binary"), -1, 1)
    has_visible_ends = text.between("!", "~") & last_byte.between(b"!", b"~")
    return _apply_when(
        ~has_visible_ends, lambda value: btrim(value, _literal(WHITE_SPACE)), text
    )


def trim_text(text: Column) -> Column:
    """Trim leading and trailing spaces, preserving other whitespace."""
    return trim(text)


def lower_text(text: Column) -> Column:
    """Trim and lowercase the text."""
    return lower(trim(text))


def upper_text(text: Column) -> Column:
    """Trim and uppercase the text."""
    return upper(trim(text))


def title_case(text: Column) -> Column:
    """Trim the text and capitalize each alphanumeric sequence: ``O'Connor``, ``3rd Ave``.

    ``initcap`` treats only spaces as word boundaries, so a space is temporarily inserted after
    each non-space separator. Simple names already in title case skip this step.
    """
    trimmed = trim(text)
    separator = r"([^\p{L}\p{Nd} ])"
    capitalized = initcap(regexp_replace(trimmed, separator, "$1 "))
    is_title_case = trimmed.rlike(r"\A[A-Z][a-z]*+(?: [A-Z][a-z]*+)*+\z")
    return when(is_title_case, trimmed).otherwise(
        regexp_replace(capitalized, separator + " ", "$1")
    )


def normalized_name(name: Column) -> Column:
    """Normalize a header name: replace spaces with underscores, lowercase, then strip."""
    return strip_ends(lower(translate(name, " ", "_")))


def words(text: Column) -> Column:
    """Tokenize into lowercase Unicode letter sequences, in order. Null yields an empty array."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"\p{L}+"), 0)


def prose(text: Column) -> Column:
    """Replace HTML tags and entities with spaces, preserving a standalone ``<`` or ``>``."""
    cleaned = regexp_replace(text, r"</?[A-Za-z][^<>]*+>|&#?\w++;", " ")
    return when(text.contains("<") | text.contains("&"), cleaned).otherwise(text)


def _apply_when(
    condition: Column, transform: Callable[[Column], Column], text: Column
) -> Column:
    """Apply an expensive transform only to values that satisfy a cheap condition.

    Passing it as a lambda also excludes it from codegen. Inlining it for a dozen columns would
    generate a method too large for the JVM to compile, which halves load throughput.
    """
    return when(condition, get(F.transform(array(text), transform), 0)).otherwise(text)
