"""Text helpers: header normalisation and the tidy form of a status text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_NOT_NAME = re.compile(r"[^a-z0-9_]")


def normalize_name(header: str) -> str:
    """Strip, lower-case, turn each space into ``_`` and drop anything outside ``[a-z0-9_]``."""
    return _NOT_NAME.sub("", header.strip().lower().replace(" ", "_"))


def normalized_names(headers: list[str]) -> list[str]:
    """Normalise every header and fail when two end up with the same name."""
    names = [normalize_name(h) for h in headers]
    seen: dict[str, str] = {}
    for raw, name in zip(headers, names):
        if name in seen:
            raise ValueError(f"headers {seen[name]!r} and {raw!r} both normalise to {name!r}")
        seen[name] = raw
    return names


# Leading or trailing Unicode white space: separators, tabs and line breaks, the
# information separators U+001C to U+001F and the next-line character U+0085.
_EDGE_SPACE = r"^[\s\p{Z}\x1C-\x1F\x85]+|[\s\p{Z}\x1C-\x1F\x85]+$"


def strip_unicode(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def title_case(c: Column) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    Matches Python's ``str.title``: ``on-time o'neil`` becomes ``On-Time O'Neil``.
    The text is cut before each letter that follows a non-letter, each piece
    is capitalised, and the pieces are joined back.
    """
    pieces = F.split(c, r"(?<=\P{L})(?=\p{L})")
    capped = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))
    )
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(capped, ""))


def tidy_status(c: Column) -> Column:
    """Delivery status without edge white space, title-cased."""
    return title_case(strip_unicode(c))
