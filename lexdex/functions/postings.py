"""Column expressions for the word<TAB>doc,line,pos;... text form of an index."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One stored entry: the document name (which may hold commas and spaces),
# then the line number and the position, both all decimal digits.
ENTRY_PATTERN = r"(?s)^(.*),([0-9]+),([0-9]+)\z"

POSTING_STRUCT = "struct<doc:string,line_no:bigint,pos:bigint>"


def posting(doc="doc", line_no="line_no", pos="pos") -> Column:
    """A (doc, line_no, pos) struct; its natural order is doc, line_no, pos."""
    return F.struct(
        F.col(doc).alias("doc") if isinstance(doc, str) else doc.alias("doc"),
        F.col(line_no).cast("bigint").alias("line_no") if isinstance(line_no, str) else line_no.alias("line_no"),
        F.col(pos).cast("bigint").alias("pos") if isinstance(pos, str) else pos.alias("pos"),
    )


def entry_text(p: Column) -> Column:
    """'doc,line_no,pos' for one posting struct."""
    return F.concat_ws(",", p["doc"], p["line_no"].cast("string"), p["pos"].cast("string"))


def postings_text(sorted_postings: Column) -> Column:
    """'doc,line,pos;' for each posting of an array, one ';' after each."""
    return F.array_join(F.transform(sorted_postings, lambda p: F.concat(entry_text(p), F.lit(";"))), "")


def report_lines(sorted_postings: Column) -> Column:
    """'doc,line,pos\\n' for each posting of an array."""
    return F.array_join(F.transform(sorted_postings, lambda p: F.concat(entry_text(p), F.lit("\n"))), "")


def line_word(line) -> Column:
    """Text before the first tab of a stored line."""
    return F.substring_index(F.col(line) if isinstance(line, str) else line, "\t", 1)


def line_value(line) -> Column:
    """Text after the first tab of a stored line ('' when nothing follows)."""
    c = F.col(line) if isinstance(line, str) else line
    return F.substr(c, F.instr(c, "\t") + F.lit(1))


def has_tab(line) -> Column:
    c = F.col(line) if isinstance(line, str) else line
    return F.instr(c, "\t") > 0


def entry_doc(piece: Column) -> Column:
    return F.regexp_extract(piece, ENTRY_PATTERN, 1)


def entry_number(piece: Column, group: int) -> Column:
    """Line (group 2) or position (group 3) of an entry; null when it does not fit 64 bits."""
    return F.regexp_extract(piece, ENTRY_PATTERN, group).try_cast("bigint")


def entry_is_valid(piece: Column) -> Column:
    return piece.rlike(ENTRY_PATTERN) & entry_number(piece, 2).isNotNull() & entry_number(piece, 3).isNotNull()
