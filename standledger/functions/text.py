"""SQL expressions for string manipulation."""

from __future__ import annotations

import string


def lower_ascii(text: str) -> str:
    """Return SQL that lowercases A to Z and leaves all other characters unchanged."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def lower(text: str) -> str:
    """Return SQL that lowercases a string.

    An ASCII fast path bypasses Spark's Unicode tables, which take seconds to load.
    """
    return (
        f"if(octet_length({text}) > length({text}), lower({text}), {lower_ascii(text)})"
    )
