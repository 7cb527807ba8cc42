"""Case- and accent-insensitive keys for grouping and uniqueness rules."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented letters of alphabets (Latin, Greek, Cyrillic and others) lie below this.
_LETTERS = range(0x00C0, 0x2000)
# Combining diacritical marks, dropped when text arrives already decomposed.
_COMBINING = (0x0300, 0x0370)


def _accent_table() -> tuple[str, str]:
    """Build the accent map by rule: a letter whose canonical decomposition is
    a letter followed only by combining diacritical marks maps to that letter."""
    src, dst = [], []
    for cp in _LETTERS:
        base, *marks = unicodedata.normalize("NFD", chr(cp))
        if marks and base.isalpha() and all(ord(m) in range(*_COMBINING) for m in marks):
            src.append(chr(cp))
            dst.append(base)
    # Characters beyond the end of ``dst`` are deleted by translate.
    src.extend(chr(cp) for cp in range(*_COMBINING))
    return "".join(src), "".join(dst)


_ACCENT_SRC, _ACCENT_DST = _accent_table()


def fold_accents(col: str | Column) -> Column:
    """Replace accented letters of any alphabet by their base letters."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(c, _ACCENT_SRC, _ACCENT_DST)


def fold_key(col: str | Column, trim: bool = False) -> Column:
    """Lower-case, accent-free form of a text value; optionally trimmed.

    Null stays null. Used as a grouping or uniqueness key when case and
    accents must not matter (city names, e-mail addresses).
    """
    c = F.col(col) if isinstance(col, str) else col
    if trim:
        c = F.trim(c)
    return fold_accents(F.lower(c))


def collated(col: str | Column) -> Column:
    """The value under Spark's case- and accent-insensitive collation, for
    comparing or grouping without building a key. Equality and grouping on
    it ignore case and accents, but filters on it are not pushed into the
    Parquet scan and grouping is sort-based, so ``fold_key`` is preferred
    for large inputs."""
    c = F.col(col) if isinstance(col, str) else col
    return F.collate(c, "UNICODE_CI_AI")
