"""Fields of MEDLINE-style citation records, taken from the raw element text.

Records are parsed with regular expressions rather than an XML parser: a
record that is cut short or holds an undeclared entity must not stop a job
over millions of records, and the abstract reader needs the raw element
content (entities still escaped) anyway.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from idharvest.functions.text import decode_xml_entities, strip_markup

# From the opening MedlineCitation tag to the first PMID element that comes
# before any list of cited works and before the citation ends: the citation's
# own PMID, which the MEDLINE format places first.
OWN_PMID_HEAD = (
    r"(?s)<MedlineCitation\b[^>]*>(?:(?!<CommentsCorrections|</MedlineCitation>).)*?<PMID\b[^>]*>[^<]*</PMID>"
)
PMID_AT_END = r"<PMID\b([^>]*)>([^<]*)</PMID>$"
VERSION_ATTR = r"\bVersion\s*=\s*[\"']([^\"']*)[\"']"

# Every AbstractText element, OtherAbstract included; group 1 is the raw
# content, empty for a self-closing element.
ABSTRACT_TEXT = r"(?s)<AbstractText\b[^>]*?(?:/>|>(.*?)</AbstractText>)"

DATE_REVISED = r"(?s)<DateRevised\b[^>]*>.*?</DateRevised>"
PUB_YEAR = r"(?s)<JournalIssue\b[^>]*>.*?<PubDate\b[^>]*>\s*<Year>\s*([^<]*?)\s*</Year>"
ANY_PMID = r"<PMID\b[^>]*>([^<]*)</PMID>"


def is_delete(xml: Column) -> Column:
    """True for a DeleteCitation element."""
    return F.ltrim(xml).startswith("<DeleteCitation")


def is_citation(xml: Column) -> Column:
    """True when the record holds a MedlineCitation element."""
    return xml.contains("<MedlineCitation")


def own_pmid_element(xml: Column) -> Column:
    """The raw text from the MedlineCitation tag through its own PMID element, or null when it has none."""
    return F.regexp_substr(xml, F.lit(OWN_PMID_HEAD))


def own_pmid(head: Column) -> Column:
    """Text of the own PMID, from `own_pmid_element`; null when there is none."""
    return F.regexp_extract(head, PMID_AT_END, 2)


def own_pmid_version(head: Column) -> Column:
    """Version attribute of the own PMID, from `own_pmid_element`, as an integer."""
    attrs = F.regexp_extract(head, PMID_AT_END, 1)
    return F.regexp_extract(attrs, VERSION_ATTR, 1).try_cast("int")


def date_revised(citation: Column) -> Column:
    """DateRevised of the citation as a DATE, null when absent or malformed."""
    block = F.regexp_extract(citation, DATE_REVISED, 0)
    y = F.regexp_extract(block, r"<Year>\s*(\d+)\s*</Year>", 1)
    m = F.regexp_extract(block, r"<Month>\s*(\d+)\s*</Month>", 1)
    d = F.regexp_extract(block, r"<Day>\s*(\d+)\s*</Day>", 1)
    return F.try_to_date(F.concat(y, F.lit("-"), m, F.lit("-"), d), "yyyy-M-d")


def publication_year(citation: Column) -> Column:
    """Integer of Article/Journal/JournalIssue/PubDate/Year, null when absent."""
    return F.regexp_extract(citation, PUB_YEAR, 1).try_cast("int")


def abstract_parts(citation: Column) -> Column:
    """Raw content of every AbstractText element in document order."""
    return F.regexp_extract_all(citation, F.lit(ABSTRACT_TEXT), 1)


def last_plain_part(parts: Column) -> Column:
    """The reader's default text: the last part that starts with neither '<' nor '&', cut at its first '<' or '&'."""
    plain = F.filter(parts, lambda p: p.rlike(r"^[^<&]"))
    last = F.try_element_at(plain, F.lit(-1))
    return F.coalesce(F.regexp_extract(last, r"^[^<&]*", 0), F.lit(""))


def all_parts_text(parts: Column) -> Column:
    """Every part with markup removed and entities decoded, joined with LF."""
    return F.array_join(F.transform(parts, lambda p: decode_xml_entities(strip_markup(p))), "\n")


def pmid_elements(xml: Column) -> Column:
    """Text of every PMID element of the record, in order."""
    return F.regexp_extract_all(xml, F.lit(ANY_PMID), 1)
