"""Licence texts in a corpus, found by the digest of their canonical form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.llm.licence_texts import LICENCES
from riskweave.llm.rows import texts

#: The canonical form of every known text and notice has one of these, so a text
#: without any of them can't match.
MARKERS = r"(?i)licen[cs]e|permission|redistribution|public[^\p{L}\p{N}]+domain|creative[^\p{L}\p{N}]+commons"
#: "Copyright" with a sign, year or name after it, or a sign with a year, up to the end
#: of the line or the licence's own words.  "Copyright notice" and the like stay.
COPYRIGHT_STATEMENT = (
    r"(?m)(?:(?i:copyright(?: by)?[^\p{L}\n]*(?:\(c\)|©|\b(?:19|20)\d\d\b)|(?:\(c\)|©)\s*(?:19|20)\d\d)|©"
    r"|^[^\p{L}\n]*Copyright (?:by |the )?(?!(?i:notice|holder|owner|licen|law|disclaimer|statement))\p{Lu})"
    r"[^\n]*?(?=(?i:permission is hereby|permission to use|redistribution and use|everyone is permitted"
    r"|all rights reserved|licen[cs]ed under|released under|this (?:program|library|software|work|source code))|$)"
)
RIGHTS_RESERVED = r"(?i)\ball rights reserved\b"
#: Names of short licences before their first words, in canonical form.
HEADING = (
    r"^(?:the )?(?:mit|expat|isc|0bsd|(?:new |modified |revised |simplified )?bsd(?: zero clause| [023] clause)?|[23] clause bsd)"
    r"(?: (?:new|revised|modified|simplified|or))* license(?: (?:mit|expat|isc|0bsd|bsd(?: [023] clause)?))? (?=permission |redistribution )"
)
HEADING += r"|^(?:the )?zlib(?: libpng)? license (?=this software )|^boost software license version 1 0 august 17th 2003 (?=permission )"
#: A number or letter before a list item, at the start of a line or after a clause.
LIST_MARK = r"(?m)(?:^[^\p{L}\p{N}\n]*|(?<=[.:;]\s)\(?)(?:\d{1,2}|[a-z])[.)](?=\s+\p{Lu})"
#: BSD's third clause in canonical form, which may name the holder.
NAMED_HOLDER = r"neither the names? of (?:\S+ ){1,15}?nor the names of (?:its |their |any |other )*contributors"
ANY_HOLDER = "neither the name of the copyright holder nor the names of its contributors"
#: A line without letters and digits; in source files it may hold comment signs.
PARAGRAPH_END = r"\n[^\p{L}\p{N}\n]*\n"
#: Spellings that licence guidelines treat as equal, each with its canonical form.
SPELLINGS = {
    "licence": "license",
    "licences": "licenses",
    "sub-license": "sublicense",
    "sub license": "sublicense",
    "sub licence": "sublicense",
    "acknowledgement": "acknowledgment",
    "authorisation": "authorization",
    "authorised": "authorized",
    "and or": "and",
    "copyright owner": "copyright holder",
    "copyright owners": "copyright holder",
    "copyright holders": "copyright holder",
    "favour": "favor",
    "favourite": "favorite",
    "fulfil": "fulfill",
    "fulfilment": "fulfillment",
    "initialise": "initialize",
    "judgement": "judgment",
    "labour": "labor",
    "merchantability": "merchantability",
    "modelled": "modeled",
    "noncommercial": "non commercial",
    "organisation": "organization",
    "organisations": "organizations",
    "per cent": "percent",
    "practise": "practice",
    "programme": "program",
    "realise": "realize",
    "recognise": "recognize",
    "signalling": "signaling",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
    "https": "http",
}


def canonical(text: Column) -> Column:
    """Text without case, punctuation, list marks, heading, copyright statements or variant spellings."""
    for left_out in (COPYRIGHT_STATEMENT, RIGHTS_RESERVED, LIST_MARK):
        text = F.regexp_replace(text, left_out, " ")
    bare = F.lower(text)
    bare = F.concat(F.lit(" "), F.regexp_replace(bare, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for variant, usual in SPELLINGS.items():
        bare = F.replace(bare, F.lit(f" {variant.replace('-', ' ')} "), F.lit(f" {usual} "))
    return F.regexp_replace(F.regexp_replace(F.trim(bare), HEADING, ""), NAMED_HOLDER, ANY_HOLDER)


def known_digests(known: DataFrame) -> DataFrame:
    """``digest`` and ``licence_id`` of ``known(licence_id, text)``; of equal texts the first id."""
    digest = F.sha2(canonical(F.col("text")), 256)
    return known.groupBy(digest.alias("digest")).agg(F.min("licence_id").alias("licence_id"))


def scan(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Which known licences each document is or cites.

    Returns ``doc_id``, ``licence_id`` (the licence whose text the whole
    document is, or null), ``canonical_sha256`` (digest of the whole text's
    canonical form, null for a text that can't be a licence) and ``notices``,
    the sorted ids of licences whose text or notice stands in the document as
    a line, sentence or paragraph of its own.  ``known(licence_id, text)`` replaces the
    built-in list; its texts must hold one of ``MARKERS``.  Null and empty
    texts have no licence.  Rows with the same ``doc_id`` are reported as one.
    """
    if known is None:
        known = docs.sparkSession.createDataFrame(LICENCES, "licence_id string, text string")
    rows = texts(docs)
    parts = F.filter(F.split("text", r"\n|(?<=\p{L}{3}[.]|\d[.])\s+"), lambda part: part.rlike(MARKERS))
    paragraphs = F.filter(F.split("text", PARAGRAPH_END), lambda part: part.rlike(MARKERS))
    parts = F.array_distinct(F.concat(parts, paragraphs))
    unit = lambda text, whole: F.struct(text.alias("text"), F.lit(whole).alias("whole"))
    units = F.concat(F.array(unit(F.col("text"), True)), F.transform(parts, lambda part: unit(part, False)))
    marked = F.when(F.col("text").rlike(MARKERS), units)
    digests = (
        rows.select("doc_id", F.explode_outer(marked).alias("unit"))
        .select("doc_id", "unit.whole", F.sha2(canonical(F.col("unit.text")), 256).alias("digest"))
    )
    # The known texts are a fixed list, of which only the digests are sent.
    found = digests.join(F.broadcast(known_digests(known)), "digest", "left")
    return found.groupBy("doc_id").agg(
        F.min(F.when(F.col("whole"), F.col("licence_id"))).alias("licence_id"),
        F.min(F.when(F.col("whole"), F.col("digest"))).alias("canonical_sha256"),
        F.array_sort(F.collect_set("licence_id")).alias("notices"),
    )
