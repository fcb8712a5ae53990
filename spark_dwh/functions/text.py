"""String helpers that reproduce database and Python string semantics with built-in functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: Unicode white space plus the four
# information separators U+001C..U+001F that str.isspace() also accepts.
PY_WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

_WORD_OR_OTHER = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"


def title_case(col: Column | str) -> Column:
    """PostgreSQL-style INITCAP.

    A word is a maximal run of letters and digits in any script; its first character is
    upper-cased and the rest lower-cased.  Every other character (hyphen, apostrophe,
    blanks, tabs) is kept and starts a new word, so ``anne-marie o'NEIL`` becomes
    ``Anne-Marie O'Neil``.  Spark's own ``initcap`` only splits on spaces.
    """
    c = F.col(col) if isinstance(col, str) else col
    parts = F.regexp_extract_all(c, F.lit(_WORD_OR_OTHER), 0)
    capped = F.transform(
        parts,
        lambda p: F.when(p.rlike(r"^[\p{L}\p{N}]"),
                         F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))))
        .otherwise(p),
    )
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(capped, ""))


def py_strip(col: Column | str) -> Column:
    """Python ``str.strip()``: drop leading and trailing white space of any kind.

    Spark's ``trim`` removes spaces only, so tabs, line breaks and no-break spaces survive it.
    """
    c = F.col(col) if isinstance(col, str) else col
    ws = PY_WHITESPACE_CLASS
    return F.regexp_replace(c, f"^{ws}+|{ws}+\\z", "")


def url_quote(col: Column | str) -> Column:
    """Python ``urllib.parse.quote`` with its default safe character ``/``.

    UTF-8 bytes other than ASCII letters, digits and ``_.-~/`` become ``%XX`` (upper-case
    hex).  Built from ``url_encode`` (form encoding) by mapping its differences back.
    """
    c = F.col(col) if isinstance(col, str) else col
    enc = F.url_encode(c)
    enc = F.replace(enc, F.lit("+"), F.lit("%20"))
    enc = F.replace(enc, F.lit("*"), F.lit("%2A"))
    enc = F.replace(enc, F.lit("%2F"), F.lit("/"))
    enc = F.replace(enc, F.lit("%7E"), F.lit("~"))
    return enc
