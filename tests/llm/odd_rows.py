"""Made-up documents that are unlike most."""

from __future__ import annotations

#: Rows with nulls in every column but the id, blank and very long texts, and repeated rows.
ODD = [
    (1, "one two three four five six seven", "en", "a"),
    (2, None, "en", "a"),
    (3, "", None, None),
    (4, " \n\t ", "en", "a"),
    (5, "Wörter über Wörter " * 4000, "de", None),
    (6, "x", None, "b"),
    (7, "same text in two rows", "en", "a"),
    (7, "same text in two rows", "en", "a"),
    (8, "y" * 50_000, "en", "c"),
    (9, "!!! ### 123", "en", "a"),
]
