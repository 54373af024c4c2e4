"""Text cleaning for column values and column names.

Column functions use ``translate`` and ``regexp_replace`` so they run in the
JVM. The accent table is built once, by rule, from Unicode decompositions of
the Latin blocks; letters without a decomposition are listed explicitly.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latin letters with no Unicode decomposition, and their ASCII spellings.
EXTRA_LATIN_FOLDS = {
    "ß": "ss",
    "ẞ": "SS",
    "æ": "ae",
    "Æ": "AE",
    "œ": "oe",
    "Œ": "OE",
    "ø": "o",
    "Ø": "O",
    "đ": "d",
    "Đ": "D",
    "ð": "d",
    "Ð": "D",
    "ł": "l",
    "Ł": "L",
    "ı": "i",
    "þ": "th",
    "Þ": "Th",
    "ħ": "h",
    "Ħ": "H",
    "ŧ": "t",
    "Ŧ": "T",
    "ŋ": "ng",
    "Ŋ": "NG",
    "ĸ": "k",
}


def _latin_folds() -> dict[str, str]:
    """ASCII spelling of every letter of the Latin blocks, ordinal signs included, that decomposes into ASCII letters."""
    folds = dict(EXTRA_LATIN_FOLDS)
    for code in [0x00AA, 0x00BA, *range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)]:
        parts = unicodedata.normalize("NFKD", chr(code))
        letters = "".join(c for c in parts if c.isascii() and c.isalpha())
        if letters and chr(code) not in folds:
            folds[chr(code)] = letters
    return folds


_FOLDS = _latin_folds()
_ONE_TO_MANY = {k: v for k, v in _FOLDS.items() if len(v) > 1}
_TRANSLATE_SRC = "".join(k for k, v in _FOLDS.items() if len(v) == 1)
_TRANSLATE_DST = "".join(v for v in _FOLDS.values() if len(v) == 1)

# Characters kept by strip_special_characters: letters, digits, underscore and
# white space (Unicode separators plus the ASCII and C1 space controls) except
# the line feed, which is deleted along with everything else in the same pass.
SPECIAL_CHARACTERS_JAVA = r"[^\p{L}\p{N}_\p{Z}\t\x{0B}\f\r\x{1C}-\x{1F}\x{85}]"


def fold_accents(col: Column) -> Column:
    """Replace accented Latin letters by their ASCII base letters (ß -> ss, æ -> ae, œ -> oe)."""
    single = F.translate(col, _TRANSLATE_SRC, _TRANSLATE_DST)
    out = single
    for ch, repl in _ONE_TO_MANY.items():
        out = F.replace(out, F.lit(ch), F.lit(repl))
    return F.when(F.regexp_like(col, F.lit(f"[{''.join(_ONE_TO_MANY)}]")), out).otherwise(single)


def fold_accents_sql(expression: str) -> str:
    """The rule of :func:`fold_accents` as SQL text."""
    out = f"translate({expression}, '{_TRANSLATE_SRC}', '{_TRANSLATE_DST}')"
    for ch, repl in _ONE_TO_MANY.items():
        out = f"replace({out}, '{ch}', '{repl}')"
    return out


def strip_special_characters(col: Column) -> Column:
    """Delete line feeds and every character that is not a letter, digit, ``_`` or white space, in one pass."""
    return F.regexp_replace(col, SPECIAL_CHARACTERS_JAVA, "")


def clean_text(col: Column) -> Column:
    """Fold accents, then strip line feeds and special characters; NULL stays NULL."""
    return strip_special_characters(fold_accents(col))


def fold_accents_py(text: str) -> str:
    """Python twin of :func:`fold_accents`, for column names and other metadata."""
    table = str.maketrans(_TRANSLATE_SRC, _TRANSLATE_DST)
    out = text.translate(table)
    for ch, repl in _ONE_TO_MANY.items():
        out = out.replace(ch, repl)
    return out


_PY_SPECIAL = re.compile(r"[^\w\s]")


def clean_column_name(name: str) -> str:
    """Fold accents, drop newlines and punctuation, lower-case, trim, and turn each space into ``_``.

    Runs of spaces are not collapsed, so ``'a - b'`` becomes ``'a__b'``.
    """
    out = fold_accents_py(name).replace("\n", "")
    out = _PY_SPECIAL.sub("", out)
    return out.lower().strip().replace(" ", "_")


def normalized_names(names: list[str]) -> list[str]:
    """Clean every name; raise if one becomes empty or two collide."""
    cleaned = [clean_column_name(n) for n in names]
    empty = [raw for raw, new in zip(names, cleaned) if not new]
    if empty:
        raise ValueError(f"column names clean to nothing: {empty}")
    seen: dict[str, str] = {}
    for raw, new in zip(names, cleaned):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {raw!r} both clean to {new!r}")
        seen[new] = raw
    return cleaned
