"""Text folding and identifier rules, as Spark column expressions.

Everything here runs inside the JVM: accents are removed with one
``translate`` over a table derived from Unicode's canonical decompositions,
followed by a regex that drops any combining mark left in already-decomposed
text.  The same rules exist as plain Python for metadata such as column
labels and file names, which never leave the driver.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _accent_table() -> tuple[str, str]:
    """Map every precomposed BMP letter to its base letter.

    A character qualifies when its canonical decomposition (NFD) is a base
    character followed only by combining marks, e.g. ``Ã`` -> ``A`` + U+0303.
    """
    src, dst = [], []
    for cp in range(0x80, 0x10000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        dec = unicodedata.normalize("NFD", ch)
        if len(dec) > 1 and not unicodedata.combining(dec[0]) and all(
            unicodedata.combining(x) for x in dec[1:]
        ):
            src.append(ch)
            dst.append(dec[0])
    return "".join(src), "".join(dst)


ACCENTED, UNACCENTED = _accent_table()


def strip_accents(c: Column) -> Column:
    """Remove diacritics: precomposed letters to base letters, marks dropped."""
    return F.regexp_replace(F.translate(c, ACCENTED, UNACCENTED), r"\p{M}+", "")


def fold(c: Column) -> Column:
    """Upper-case with full Unicode rules, then remove accents."""
    return strip_accents(F.upper(c))


def is_blank(c: Column) -> Column:
    """True when the text is null or only white space."""
    return c.isNull() | (F.trim(c) == "")


def whole_word_pattern(words: list[str], word_chars: str) -> str:
    """Regex matching any of ``words`` as a whole word.

    ``word_chars`` is a regex character class body: a word is a maximal run
    of those characters, so a match may not touch another one on either side.
    """
    alt = "|".join(re.escape(w) for w in words)
    return rf"(?<![{word_chars}])(?:{alt})(?![{word_chars}])"


# ---------------------------------------------------------------- labels


def python_strip_accents(text: str) -> str:
    dec = unicodedata.normalize("NFD", text)
    return "".join(ch for ch in dec if not unicodedata.combining(ch))


def normalize_label(label: object) -> str:
    """Safe identifier for a free-form label (may be empty).

    Trim, spaces to ``_``, strip accents, drop anything outside
    ``[A-Za-z0-9_]``, lower-case.
    """
    text = "" if label is None else str(label)
    text = text.strip().replace(" ", "_")
    text = python_strip_accents(text)
    text = re.sub(r"[^A-Za-z0-9_]", "", text)
    return text.lower()


def normalize_labels(labels: list[object]) -> list[str]:
    """Normalise a header row: blanks become ``unnamed_<pos>``, collisions get ``_2``, ``_3``."""
    out: list[str] = []
    seen: dict[str, int] = {}
    taken: set[str] = set()
    for pos, label in enumerate(labels):
        name = normalize_label(label) or f"unnamed_{pos}"
        if name in taken:
            n = seen.get(name, 1)
            while True:
                n += 1
                candidate = f"{name}_{n}"
                if candidate not in taken:
                    break
            seen[name] = n
            name = candidate
        taken.add(name)
        out.append(name)
    return out
