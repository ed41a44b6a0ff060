"""Text cutting and formatting as Spark Column expressions.

Every function here returns a built-in Spark expression, so the work stays in
the JVM and inside generated code where Spark can generate it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A section marker: four equals signs, exactly one whitespace character, then
# the body or references heading, case-sensitive.
SECTION_MARKER = r"====\s(?:Body|Refs)"

# Any line end: CRLF counts as one break, a lone CR or LF as one break.
ANY_LINE_END = r"\r\n|\r|\n"

# Abstract line end: LF or CRLF; a lone CR stays inside the line.
ABSTRACT_LINE_END = r"\r?\n"

# A sentence stop: a full stop followed by ASCII whitespace or the end of the
# text, unless it closes " et al". The stop itself is consumed, the whitespace
# after it stays at the start of the next sentence.
SENTENCE_STOP = r"(?<!\set\sal)\.(?=\s|\z)"

# Characters kept in a folder key; every other code point becomes "_".
KEY_UNSAFE = r"[^A-Za-z0-9.\-]"

# The five predefined XML entities and the characters they stand for; "&amp;"
# is decoded last so that "&amp;lt;" becomes "&lt;" and not "<".
XML_ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"), ("&amp;", "&")]


def body(text: Column) -> Column:
    """Text between the first section marker and the next one, or to the end.

    Without any marker the body is the empty string.
    """
    return F.coalesce(F.get(F.split(text, SECTION_MARKER, 3), 1), F.lit(""))


def has_marker(text: Column) -> Column:
    """True when the text holds a body or references marker."""
    return text.rlike(SECTION_MARKER)


def unwrap_lines(text: Column) -> Column:
    """Turn every CRLF, CR or LF into one space, without collapsing runs."""
    return F.regexp_replace(text, ANY_LINE_END, " ")


def sentences(text: Column) -> Column:
    """Array of sentences; empty pieces stay in place so that numbering is kept."""
    return F.split(text, SENTENCE_STOP, -1)


def physical_lines(text: Column) -> Column:
    """Array of physical lines cut at CRLF, CR or LF."""
    return F.split(text, ANY_LINE_END, -1)


def abstract_lines(text: Column) -> Column:
    """Array of abstract lines cut at LF or CRLF."""
    return F.split(text, ABSTRACT_LINE_END, -1)


def token_key(token: Column) -> Column:
    """Path-safe folder key: every code point but ASCII letters, digits, '.' and '-' becomes '_'."""
    return F.regexp_replace(token, KEY_UNSAFE, "_")


def run_stamp(ts: Column) -> Column:
    """Run stamp `yyyy-MM-dd-HHmm` of a timestamp, used in report folder names."""
    return F.date_format(ts, "yyyy-MM-dd-HHmm")


def snippet(segment: Column, column_no: Column, radius: int = 50) -> Column:
    """Window of `radius` code points either side of a match start.

    The window runs from max(1, s - radius) through min(L, s + radius - 1);
    '...' marks each side that was cut, and double quotes are removed.
    """
    seg_len = F.length(segment)
    start = F.greatest(F.lit(1), column_no - radius)
    stop = F.least(seg_len, column_no + (radius - 1))
    core = F.substring(segment, start, stop - start + 1)
    lead = F.when(column_no > radius + 1, F.lit("...")).otherwise(F.lit(""))
    tail = F.when(column_no + (radius - 1) < seg_len, F.lit("...")).otherwise(F.lit(""))
    return F.replace(F.concat(lead, core, tail), F.lit('"'), F.lit(""))


def decode_xml_entities(text: Column) -> Column:
    """Decode the five predefined XML entities."""
    out = text
    for entity, char in XML_ENTITIES:
        out = F.replace(out, F.lit(entity), F.lit(char))
    return out


def strip_markup(text: Column) -> Column:
    """Remove inline XML tags, keeping the text between them."""
    return F.regexp_replace(text, r"<[^>]*>", "")
