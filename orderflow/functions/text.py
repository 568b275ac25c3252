"""Text expressions."""

import re
import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property: six control characters plus the separators, which end at U+3000.
_UNICODE_SEPARATORS = "".join(
    filter(lambda char: unicodedata.category(char)[0] == "Z", map(chr, range(0x3001)))
)
WHITESPACE_CHARS = "\t\n\v\f\r\x85" + _UNICODE_SEPARATORS


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(WHITESPACE_CHARS))


def trim_to_null(text: Column | str) -> Column:
    """Trim spaces and convert an empty result to null, matching the ERP's behavior."""
    return F.nullif(F.trim(text), F.lit(""))


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of whitespace to a single space and trim the result."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def split_literal(text: Column | str, separator: str, max_parts: int = -1) -> Column:
    """Split on a literal separator. The last of ``max_parts`` holds the rest; ``F.get`` is null for a missing part."""
    return F.split(text, re.escape(separator), max_parts)


def remove_substrings(text: Column | str, *substrings: Column | str) -> Column:
    """Remove all occurrences of each literal substring, in the order given."""
    for substring in substrings:
        text = F.replace(text, F.lit(substring))
    return text


def matches(text: Column | str, pattern: str) -> Column:
    """Check whether the entire text matches a regular expression, where ``\\s`` matches Unicode whitespace."""
    return F.regexp_like(text, F.lit(rf"(?U)^(?:{pattern})\z"))


def starts_with_any(text: Column | str, prefixes: Sequence[str]) -> Column:
    """Check whether the text starts with any of the prefixes (case-sensitive)."""
    if not prefixes:
        return F.lit(False)
    return F.regexp_like(text, F.lit(f"^(?:{'|'.join(map(re.escape, prefixes))})"))


def is_utf8(content: Column) -> Column:
    """Check whether the bytes are valid UTF-8."""
    return F.is_valid_utf8(content.cast("string"))


def decode_text(content: Column) -> Column:
    """Decode bytes as UTF-8 if valid, otherwise fall back to Latin-1, which is lossless."""
    return F.when(is_utf8(content), content.cast("string")).otherwise(
        F.decode(content, "ISO-8859-1")
    )


def split_lines(text: Column | str) -> Column:
    """Split on CRLF, LF or CR. A trailing line ending produces an empty last element."""
    for line_ending in ("\r\n", "\r"):
        text = F.replace(text, F.lit(line_ending), F.lit("\n"))
    return F.split(text, "\n")


def fingerprint(*columns: Column | str) -> Column:
    """Return a 32-byte SHA-256 digest to shuffle in place of long values. Null and empty strings hash differently."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))


def to_safe_filename(text: Column | str) -> Column:
    """Build a portable file or directory name. A hash suffix distinguishes inputs that differ only in case."""
    slug = F.btrim(
        F.left(F.regexp_replace(text, "[^A-Za-z0-9]+", "_"), F.lit(40)), F.lit("_")
    )
    name = F.coalesce(F.nullif(slug, F.lit("")), F.lit("unnamed"))
    return F.concat_ws("-", name, F.left(F.sha2(text, 256), F.lit(16)))
