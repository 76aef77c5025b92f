"""Recognise licences by looking up digests of whole texts in canonical form.

Licence texts are copied with other letter case, punctuation, line breaks, names
and years.  The canonical form drops those and settles spellings that mean the
same, so that equal licences have equal digests and one hash join finds them.
Both a document as a whole and each of its lines are looked up, as notices stand on
a line of their own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.llm.known_licences import known_texts

# Notices that name the holder and the years, up to the end of their sentence or line, or to where a licence begins.
# Text about copyright has no sign or year after the word, and begins no line with a capital and a name.
_COPYRIGHT_NOTICE = (
    r"(?im)(?:\bcopyright[ \t:]*(?:\(c\)|©)|©|\(c\)(?=[ \t]*[0-9]{4})|\bcopyright[ \t:]+(?=[\[<]?(?:[0-9]{4}|yyyy))"
    r"|^[^\p{L}\p{N}\n]*(?-i:Copyright[ \t]+(?=(?:by |[Tt]he )*\p{Lu})))"
    r"[^\n]*?(?:(?<!\b\p{L}|\b(?:co|dr|jr|mr|ms|sr|st))\.(?=\s|$)"
    r"|(?=\b(?:all rights reserved|permission (?:is hereby|to use)|redistribution and use|(?:released|licen[cs]ed|distributed|available|published) under)\b)|$)")
# Signs in lower-case text without which there is no such notice.
_COPYRIGHT_SIGNS = ["copyright", "(c)", "©"]
# Spellings that mean the same: a sign that all of them hold, a pattern over lower-case text, and what they become.
_EQUIVALENT = [
    ("licenc", r"\blicenc(e[ds]?|ing)\b", "licens$1"),
    ("https://", r"\bhttps://", "http://"),
    ("v", r"\bv(?:ersion|er\.?)? ?(?=[0-9])", "version "),
    ("under", r"\b(?:this (?:work|software|document|file|project) is )?(?:released|licensed|distributed|made available|available|published) under (?:the terms of )?(?:the |a |an )?", "licensed under "),
]


def canonical(rows: DataFrame, column: str) -> DataFrame:
    """Rows with a text column in lower case, without copyright notices, in one spelling, and with one
    space for punctuation and blanks; line breaks stay.

    A costly pattern only runs on texts that hold its sign.
    """
    text = F.col(column)
    signs = reduce(Column.__or__, [F.col("_small").contains(sign) for sign in _COPYRIGHT_SIGNS])
    rows = rows.withColumn("_small", F.lower(text)).withColumn(
        column, F.when(signs, F.lower(F.regexp_replace(text, _COPYRIGHT_NOTICE, ""))).otherwise(F.col("_small"))).drop("_small")
    for sign, pattern, spelling in _EQUIVALENT:
        rows = rows.withColumn(column, F.when(text.contains(sign), F.regexp_replace(text, pattern, spelling)).otherwise(text))
    return rows.withColumn(column, F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " "))


def canonical_whole(rows: DataFrame, column: str) -> DataFrame:
    """Rows with a text column in canonical form as a whole, the same however its lines are broken."""
    rows = canonical(rows.withColumn(column, F.trim(F.regexp_replace(column, r"\s+", " "))), column)
    return rows.withColumn(column, F.trim(column))


def _digest(canonical_text: Column) -> Column:
    return F.xxhash64(F.md5(canonical_text), F.length(canonical_text))


def licence_digests(known: DataFrame) -> DataFrame:
    """``licence`` and ``digest`` of known texts, given as ``licence`` and ``text``."""
    return canonical_whole(known.select("licence", "text"), "text").select(_digest(F.col("text")).alias("digest"), "licence").groupBy("digest").agg(F.min("licence").alias("licence"))


def licence_scan(
    documents: DataFrame,
    known: DataFrame | None = None,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Licences that documents state.

    ``known`` holds ``licence`` and ``text``; without it, common notices and
    licences are looked for.  Returns one row per document: its id, ``licence`` if
    its whole text is a known one, and ``notices``, the licences that lines of it
    state, each once, in order of name.

    Null and empty texts state nothing.  Rows that share an id count as one
    document, and so do rows without an id.  Other columns are ignored.
    """
    if known is None:
        known = documents.sparkSession.createDataFrame(known_texts(), "licence string, text string")
    digests = licence_digests(known)
    text = F.col(text_column).cast("string")
    docs = canonical(canonical_whole(documents.select(F.col(id_column).alias("doc"), text.alias("text"), text.alias("whole")), "whole"), "text")
    lines = F.transform(F.split("text", "\n"), lambda x: F.trim(x))
    looked_up = docs.select("doc", F.explode(F.concat(
        F.array(F.struct(F.lit(True).alias("whole"), _digest(F.col("whole")).alias("digest"))),
        F.transform(F.array_distinct(F.filter(lines, lambda x: x != "")), lambda x: F.struct(F.lit(False).alias("whole"), _digest(x).alias("digest"))),
    )).alias("unit")).select("doc", "unit.*")
    found = looked_up.join(digests, "digest").groupBy("doc").agg(
        F.min(F.when(F.col("whole"), F.col("licence"))).alias("licence"),
        F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("licence")))).alias("notices"))
    ids = documents.select(F.col(id_column).alias("id")).distinct()
    return ids.join(found, F.col("id").eqNullSafe(F.col("doc")), "left").select(
        F.col("id").alias(id_column), "licence", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))
