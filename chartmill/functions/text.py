"""Text cleaning for clinical notes and diagnosis codes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Named regex patterns that mark the start of boilerplate in lowercased text.
BOILERPLATE_MARKERS = {
    "confidential": r"this document is confidential",
    "signed": r"electronically signed by",
    "printed": r"printed on \p{Nd}{1,2}/\p{Nd}{1,2}/\p{Nd}{4}",
    "auto_generated": r"\[auto-generated\]",
}
ANY_MARKER_PATTERN = f"(?:{'|'.join(BOILERPLATE_MARKERS.values())})"

# Only a line feed ends a line; `.` would also stop at carriage returns and Unicode line breaks.
REST_OF_LINE_PATTERN = r"[^\n]*"

# Unicode whitespace plus the separators U+001C to U+001F, as a regex and as literal characters.
WHITESPACE_PATTERN = r"[\t-\r\x1c-\x20\x85\p{Z}]"
WHITESPACE_CHARACTERS = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip_whitespace(text: Column | str) -> Column:
    """Strip all leading and trailing whitespace, unlike `trim`, which only removes spaces."""
    return F.btrim(text, F.lit(WHITESPACE_CHARACTERS))


def canonical_code(code: Column | str) -> Column:
    """Normalize a diagnosis code to the code list format: no dots, trimmed and uppercase."""
    return F.upper(strip_whitespace(F.replace(code, F.lit("."))))


def normalize_label(label: Column | str) -> Column:
    """Trim and lowercase a categorical value such as the visit type; return null if empty."""
    return F.nullif(F.lower(F.trim(label)), F.lit(""))


def normalize_text(text: Column | str) -> Column:
    """Lowercase using Unicode rules and strip leading and trailing whitespace."""
    return strip_whitespace(F.lower(text))


def strip_boilerplate(
    lowercase_text: Column, markers: Iterable[str] = BOILERPLATE_MARKERS.values()
) -> Column:
    """Remove the text from each marker to the end of its line.

    One pass per marker is about twice as fast as a single alternation, because the regex engine
    can skip ahead when a pattern has a literal prefix.
    """
    for marker in markers:
        lowercase_text = F.regexp_replace(
            lowercase_text, marker + REST_OF_LINE_PATTERN, ""
        )
    return lowercase_text


def collapse_whitespace(text: Column | str) -> Column:
    """Collapse each run of whitespace to one space and trim; return null if the result is empty.

    Each match copies a whole run of single-spaced words, which is about twice as fast as replacing
    each space individually. The ASCII range comes first because it is the cheapest to test.
    """
    non_whitespace = f"[!-~[^{WHITESPACE_PATTERN}]]"
    word_run_pattern = (
        f"({non_whitespace}*(?: {non_whitespace}+)*+){WHITESPACE_PATTERN}*"
    )
    return F.nullif(F.trim(F.regexp_replace(text, word_run_pattern, "$1 ")), F.lit(""))


def clean_note(text: Column | str) -> Column:
    """Lowercase a note, strip boilerplate and collapse whitespace; return null if empty."""
    return collapse_whitespace(strip_boilerplate(F.lower(text)))


def survives_cleaning(text: Column | str) -> Column:
    """Check whether `clean_note` would return any text, without running it.

    This is true if and only if some line's first non-whitespace character does not start a marker.
    Matching stops at the first such line, so filters stay cheap when predicate pushdown duplicates
    them.
    """
    indent = rf"[{WHITESPACE_PATTERN}&&[^\n]]*+"
    line_with_content = rf"(?i)(?:\A|\n){indent}(?!{ANY_MARKER_PATTERN})[^\n]"
    return F.coalesce(F.rlike(text, F.lit(line_with_content)), F.lit(False))


def extract_boilerplate(text: Column | str) -> Column:
    """Extract the lowercased boilerplate spans that cleaning removes, at most one per line."""
    return F.regexp_extract_all(
        F.lower(text), F.lit(ANY_MARKER_PATTERN + REST_OF_LINE_PATTERN), 0
    )
