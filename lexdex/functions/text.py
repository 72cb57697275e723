"""Column expressions for lines, tokens and names.

All of them are built-in Spark SQL expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The word tokenizer cuts at exactly these 22 characters: space, tab, LF and
# ! , . ? : ; ' ( ) * " [ ] - / < > & #.  CR is added because it ends a line
# (a line reader never hands it to the tokenizer).  Everything else, digits,
# _ = @ { } $ % |, backslash, form feed and all non-ASCII, belongs to words.
TOKEN_PATTERN = r"""[^ \t\n\r!,.?:;'()*"\[\]\-/<>&#]+"""

# LF, CR and CRLF each end a line; a line end at the very end of a text adds
# no line.
LINE_END_PATTERN = r"\r\n|\r|\n"
FINAL_LINE_END_PATTERN = r"(?:\r\n|\r|\n)\z"

# Characters that a document name may not hold in the word<TAB>postings text
# form, with the reason reported for each, checked in this order.
UNSAFE_NAME_CHARS = [("semicolon", ";"), ("tab", "\t"), ("cr", "\r"), ("lf", "\n")]


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower_text(text) -> Column:
    """Full, locale-independent Unicode lower-casing (final sigma, dotted I)."""
    return F.lower(col_(text))


def tokens_of(text) -> Column:
    """Array of the lower-cased word tokens of a text or line, in order."""
    return F.regexp_extract_all(lower_text(text), F.lit(TOKEN_PATTERN), 0)


def lines_of(text) -> Column:
    """Array of the lines of a text; null for null text.

    Empty text must be filtered out by the caller: it has no lines, while
    ``split`` would return one empty line.
    """
    trimmed = F.regexp_replace(col_(text), FINAL_LINE_END_PATTERN, "")
    return F.split(trimmed, LINE_END_PATTERN, -1)


def line_count(text) -> Column:
    """Number of lines of a text, without building them: 0 for null or empty text.

    Each line end closes a line, and a last line without one counts too.
    """
    c = col_(text)
    ends = F.regexp_count(c, F.lit(LINE_END_PATTERN))
    open_last = F.when(c.rlike(FINAL_LINE_END_PATTERN), F.lit(0)).otherwise(F.lit(1))
    return F.when(has_text(c), ends + open_last).otherwise(F.lit(0)).cast("bigint")


def has_text(text) -> Column:
    """True for a text that has at least one line (not null, not empty)."""
    return col_(text).isNotNull() & (col_(text) != F.lit(""))


def base_name(path) -> Column:
    """The text after the last '/' of a path (the whole path without one)."""
    return F.substring_index(col_(path), "/", -1)


def unsafe_name_reason(name) -> Column:
    """First reason a document name cannot be exported as text, else null."""
    expr = F.lit(None).cast("string")
    for reason, ch in reversed(UNSAFE_NAME_CHARS):
        expr = F.when(F.instr(col_(name), ch) > 0, F.lit(reason)).otherwise(expr)
    return expr


def normalized_mode(mode) -> Column:
    """'all' when the logged mode, trimmed and lower-cased, is 'all'; else 'any'."""
    return F.when(F.lower(F.trim(col_(mode))) == F.lit("all"), F.lit("all")).otherwise(F.lit("any"))
