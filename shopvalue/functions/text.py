"""Text cleaning, and rows as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (tab, line breaks, space, no-break space and the other
# White_Space code points), stripped from both ends of transaction ids.
WHITE_SPACE_CLASS = (
    r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_TRIM_PATTERN = f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"


def strip_white_space(text: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(text, _TRIM_PATTERN, "")


def clean_id(text: Column) -> Column:
    """Stripped text, with the empty string read as missing."""
    return F.nullif(strip_white_space(text), F.lit(""))


def row_digest(columns: list[str]) -> Column:
    """SHA-256 of the columns' values, nested ones field by field, with nulls in their places."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), 256))
