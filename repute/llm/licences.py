"""Licence scans by canonical digests.

A text is brought to a canonical form: lower case, one spelling for variants,
no copyright statements, no punctuation, single spaces.  Its digest is then looked
up among the digests of known licences in the same form.  Whole documents are
looked up, and so is each of their lines, since a notice is a text of its own.
All steps are DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce
from itertools import product
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repute.llm.tables import read_table

TEXTS = Path(__file__).with_name("licence_texts")  # whole licences, one file each, named by identifier

# Names that notices give to a licence.
NAMES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3", "GPLv3"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU LGPL v3", "LGPLv3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU AGPL v3", "AGPLv3"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "CC0-1.0": ["CC0 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
}
SUBJECTS = ["", "This work is ", "This file is ", "This project is ", "This software is ", "This program is "]
VERBS = ["licensed under ", "released under ", "distributed under ", "available under "]

# Spellings that count as equal.
SPELLINGS = {"licence": "license", "organisation": "organization", "favour": "favor", "merchantibility": "merchantability",
             "non infringement": "noninfringement", "sub license": "sublicense", "https": "http", "v3": "version 3"}

# A copyright statement at the start of a line: its mark, then all up to the end of the sentence or line.  Lines of a
# wrapped licence that begin with "copyright" or "(c)" as part of a sentence are none.
STATEMENT = (
    r"(?m)^[^\p{L}\p{N}\n]*?(?:©|\(c\)(?=[ \t]*(?:copyright|[<\[\d])|[^.\n]*\b(?:19|20)\d\d\b|(?:[ \t]+\S+){1,4}[ \t\r]*$)"
    r"|copyright(?=:|[ \t]*[(©<\[\d]|[ \t]+\p{L})(?![ \t]+(?:also|and|are|as|disclaimers?|doctrines|for|if|in|including|interests?|is"
    r"|laws?|licen[sc]es?|line|notices?|on|or|owners?|ownership|holders?|permission|resulting|statements?|that|the software|to|treaty)\b))"
    # A full stop after an initial or title, or before the rest of a name, ends no sentence.
    r"[^.\n]*+(?:(?:(?<=\b(?:\p{L}|dr|mr|mrs|ms|st))\.|\.(?![ \t]+\p{L})|\.(?=[ \t]+(?:and|co|http|https|inc|llc|ltd|or)\b))[^.\n]*+){0,50}\.?")
RESERVED = r"\ball rights reserved\b|<copyright notice>"

# Parties that the BSD licences name, between the words around them.
PARTIES = (r"\b(neither the names? of|software is provided by|in no event shall)(?: \S+){1,12}? "
           r"(nor the names of|and contributors|or contributors)\b")
# Numbers of the BSD conditions, which some copies print as bullets, and former and present addresses of the FSF.
CHANGING = r"\b(?:[123] (?=redistributions |neither the name)|(?:51 franklin|59 temple|675 mass)(?: \S+){1,10}? usa\b ?)"
TERMS_END = "END OF TERMS AND CONDITIONS"


def canonical(text: Column) -> Column:
    """The form in which texts are compared."""
    lines = F.regexp_replace(F.lower(text), f"{STATEMENT}|{RESERVED}", " ")
    words = F.trim(F.regexp_replace(lines, r"[^\p{L}\p{N}]+", " "))
    words = F.regexp_replace(F.regexp_replace(words, PARTIES, "$1 $2"), CHANGING, "")
    return reduce(lambda t, pair: F.replace(t, F.lit(pair[0]), F.lit(pair[1])), SPELLINGS.items(), words)


def digest(text: Column) -> Column:
    return F.coalesce(F.sha2(canonical(text), 256), F.lit(""))  # never NULL, so joins need not compute it twice


def copies(licence: str, text: str) -> list[str]:
    """A whole licence as it is passed on: with or without a title and the advice that follows its terms."""
    names = [f"{licence} License", *NAMES.get(licence, [])]
    titles = [f"{the}{name}{short}" for the, name, short in product(["", "The "], names, ["", f" ({licence})"])]
    first, _, rest = text.partition("\n")
    body = rest if first.strip() in titles else text
    terms, end, advice = body.partition(TERMS_END)
    if advice:  # the title is part of the terms
        return [text, terms, terms + end]
    return [f"{title}\n{body}" for title in ["", *titles]]


def known_licences(spark: SparkSession) -> DataFrame:
    """Rows (licence, digest) of the licences in ``licence_texts`` and of common notices."""
    texts = [(path.stem, copy) for path in sorted(TEXTS.glob("*.txt"))
             for copy in copies(path.stem, path.read_text(encoding="utf-8"))]
    notices = [(licence, f"{subject}{verb}{article}{name}")
               for licence, names in NAMES.items()
               for subject, verb, article, name in product(SUBJECTS, VERBS, ["", "the "], names)]
    table = spark.createDataFrame(texts + notices, "licence string, text string")
    return table.select("licence", digest(F.col("text")).alias("digest")).dropDuplicates(["digest"])


def scan_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Where documents hold a known licence.

    Takes doc_id and text, and ``known`` with one row (licence, digest) per
    digest.  Returns doc_id, line (0 for the whole text, else the line's number
    from 1), licence and n_chars of the matched text, for every match.  NULL,
    empty texts and texts of copyright statements alone match nothing.  A one-line
    document matches as a whole and as line 1.  Repeated rows repeat their
    matches.
    """
    parts = F.concat(F.array(F.col("text")), F.split("text", "\n"))
    found = docs.where("text IS NOT NULL").select("doc_id", F.posexplode(parts).alias("line", "part"))
    digests = found.select("doc_id", "line", F.length("part").alias("n_chars"), digest(F.col("part")).alias("digest"))
    return digests.join(known, "digest").select("doc_id", "line", "licence", "n_chars")


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licences found in every document and line."""
    known = F.broadcast(known_licences(spark))  # a fixed list, some hundred rows
    return scan_licences(read_table(spark, folder, "documents"), known)
