"""Text rules shared by listings, boundaries and requests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept in listing text: letters of any script, ASCII word
# characters (letters, digits, underscore), ASCII whitespace, apostrophe,
# dot and hyphen.  Java's \w and \s are ASCII-only, \p{L} is any letter.
KEEP_TEXT_PATTERN = r"[^\w\s'.\-\p{L}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Trim leading/trailing spaces, then delete every character outside the
    kept set.  Nothing is trimmed afterwards, so '★ Loft' gives ' Loft'."""
    return F.regexp_replace(F.trim(_col(c)), KEEP_TEXT_PATTERN, "")


def normalize_area_name(c: Column | str) -> Column:
    """Join key for neighbourhood names: the same character deletion with no
    trimming, then lower case ("L'Almar (Nord)" gives "l'almar nord")."""
    return F.lower(F.regexp_replace(_col(c), KEEP_TEXT_PATTERN, ""))


# Whitespace stripped around amenity items: the characters Python's
# str.isspace() accepts.
_STRIP_SPACE = (
    r"\t\n\x{0B}\f\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)


# The same whitespace as literal characters, for trim().
STRIP_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def normalize_amenity(c: Column | str) -> Column:
    """Normalise one amenity item.

    In order: delete double and single quotes; replace each non-overlapping
    pair of spaces by one space in a single left-to-right pass; delete '[',
    ']' and backslashes; strip surrounding whitespace; lower-case.
    """
    x = F.translate(_col(c), "\"'", "")
    x = F.replace(x, F.lit("  "), F.lit(" "))
    x = F.translate(x, "[]\\", "")
    x = F.regexp_replace(x, f"^[{_STRIP_SPACE}]+|[{_STRIP_SPACE}]+$", "")
    return F.lower(x)

