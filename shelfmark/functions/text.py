"""String normalization for manually entered metadata.

Whitespace, letter and case handling is ASCII-only. Other characters pass through unchanged.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip(text: Column | str) -> Column:
    """Remove all leading and trailing ASCII whitespace."""
    return F.btrim(text, F.lit(string.whitespace))


def fold_case(text: Column | str) -> Column:
    """Lowercase ASCII letters only, so that identifier comparisons are locale-independent."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def tidy(text: Column | str) -> Column:
    """Trim whitespace, collapse repeated spaces, and remove spaces after a slash."""
    return F.regexp_replace(strip(text), "(?<=[ /]) +", "")


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def is_empty(text: Column | str) -> Column:
    """Check whether the text is null or empty."""
    return F.coalesce(text, F.lit("")) == ""


def title_case(text: Column | str) -> Column:
    """Capitalise every run of letters: 'abc-DEF 3d' becomes 'Abc-Def 3D'."""
    runs = F.regexp_extract_all(fold_case(text), F.lit("[a-z]+[^a-z]*|[^a-z]+"), 0)
    return F.array_join(F.transform(runs, _capitalise), "")


def _capitalise(run: Column) -> Column:
    initial = F.translate(
        F.substring(run, 1, 1), string.ascii_lowercase, string.ascii_uppercase
    )
    return F.overlay(run, initial, 1)


def to_identifier(text: Column | str) -> Column:
    """Normalize whitespace and replace spaces with underscores, returning null for blank text."""
    return empty_to_null(F.translate(tidy(text), " ", "_"))


def title_from_identifier(identifier: Column | str) -> Column:
    """Derive a default title from an identifier: 'fx_spot' becomes 'Fx Spot'."""
    return title_case(F.translate(identifier, "_", " "))


def tidy_or_default(text: Column | str, default: Column | str) -> Column:
    """Normalize whitespace, falling back to ``default`` if the text is null or exactly ''."""
    return F.coalesce(tidy(empty_to_null(text)), default)


def split_list(text: Column | str) -> Column:
    """Split on commas and trim each element, preserving empty elements."""
    return F.transform(F.split(text, ","), strip)


def to_flag(text: Column | str) -> Column:
    """Return false for blank text, 'F', 'FALSE' and '0' (case-insensitive), and true for any other text."""
    return ~fold_case(strip(text)).isin("", "f", "false", "0")


def parse_yes_no(text: Column | str) -> Column:
    """Parse 'yes' or 'no' as a boolean, ignoring case and surrounding whitespace. Other values return null."""
    normalized = fold_case(strip(text))
    return F.when(normalized == "yes", True).when(normalized == "no", False)


def snake_case(name: Column | str) -> Column:
    """Convert to snake case: 'isRawData' becomes 'is_raw_data', and 'HTTPCode' becomes 'http_code'."""
    return fold_case(
        F.regexp_replace(name, r"(?!\A)(?=[A-Z][a-z])|(?<=[a-z0-9])(?=[A-Z])", "_")
    )


def camel_case(snake_name: Column | str) -> Column:
    """Convert to camel case: 'is_raw_data' becomes 'isRawData'."""
    underscore_pos = F.instr(snake_name, "_")
    suffix = F.when(
        underscore_pos > 0,
        F.replace(title_case(F.substr(snake_name, underscore_pos + 1)), F.lit("_")),
    )
    return F.concat_ws("", fold_case(F.substring_index(snake_name, "_", 1)), suffix)
