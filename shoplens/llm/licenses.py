"""Licence statements in texts, found by ordered signature rules.

Built from DataFrame functions only.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

from shoplens.sources.workspace import Workspace
from shoplens.llm.url_rules import LOWER, UPPER

#: Licences: label, identifier, full name and a word of that name, all as they
#: read once every run of other characters than letters and digits is one space.
LICENSES = [
    ("mit", "mit", "mit licen[cs]e", "mit"),
    ("mit-0", "mit 0", "mit no attribution( licen[cs]e)?", "mit no"),
    ("x11", "x11", "x11 licen[cs]e", "x11"),
    ("apache-2", "apache 2 0", "apache( software)? licen[cs]e( version)? (v )?2( 0)?", "apache"),
    ("apache-1.1", "apache 1 1", "apache software licen[cs]e( version)? 1 1", "apache"),
    ("gpl-3", "gpl 3 0( only| or later)?", "gnu general public licen[cs]e( version| v)? ?3( 0)?", "gnu general"),
    ("gpl-2", "gpl 2 0( only| or later)?", "gnu general public licen[cs]e( version| v)? ?2( 0)?", "gnu general"),
    ("gpl", "gpl", "gnu general public licen[cs]e", "gnu general"),
    ("lgpl-3", "lgpl 3 0( only| or later)?", "gnu lesser general public licen[cs]e( version| v)? ?3( 0)?", "gnu lesser"),
    ("lgpl-2.1", "lgpl 2 1( only| or later)?", "gnu lesser general public licen[cs]e( version| v)? ?2 1", "gnu lesser"),
    ("lgpl", "lgpl", "gnu (lesser|library) general public licen[cs]e", "gnu"),
    ("agpl-3", "agpl 3 0( only| or later)?", "gnu affero general public licen[cs]e( version 3)?", "gnu affero"),
    ("gfdl", "gfdl 1 [123]", "gnu free documentation licen[cs]e", "gnu free"),
    ("mpl-2", "mpl 2 0", "mozilla public licen[cs]e( version| v)? ?2 0", "mozilla"),
    ("mpl-1.1", "mpl 1 1", "mozilla public licen[cs]e( version| v)? ?1 1", "mozilla"),
    ("bsd-2", "bsd 2 clause", "(simplified|2 clause|two clause) bsd licen[cs]e", "bsd"),
    ("bsd-3", "bsd 3 clause", "(new|modified|revised|3 clause|three clause) bsd licen[cs]e", "bsd"),
    ("bsd-4", "bsd 4 clause", "(original|4 clause|four clause) bsd licen[cs]e", "bsd"),
    ("bsd", "0bsd", "bsd( style)? licen[cs]e", "bsd"),
    ("isc", "isc", "isc licen[cs]e", "isc"),
    ("zlib", "zlib", "zlib( libpng)? licen[cs]e", "zlib"),
    ("boost-1", "bsl 1 0", "boost software licen[cs]e", "boost"),
    ("unlicense", "unlicense", "the unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "do what the fuck you want to public licen[cs]e", "what the fuck"),
    ("artistic-2", "artistic 2 0", "artistic licen[cs]e( version)? 2( 0)?", "artistic"),
    ("artistic-1", "artistic 1 0", "artistic licen[cs]e( version)? 1( 0)?", "artistic"),
    ("epl-2", "epl 2 0", "eclipse public licen[cs]e( version| v)? ?2( 0)?", "eclipse"),
    ("epl-1", "epl 1 0", "eclipse public licen[cs]e( version| v)? ?1( 0)?", "eclipse"),
    ("edl-1", "edl 1 0", "eclipse distribution licen[cs]e", "eclipse"),
    ("cddl-1", "cddl 1 [01]", "common development and distribution licen[cs]e", "common"),
    ("cpl-1", "cpl 1 0", "common public licen[cs]e", "common"),
    ("ipl-1", "ipl 1 0", "ibm public licen[cs]e", "ibm"),
    ("ms-pl", "ms pl", "microsoft public licen[cs]e", "microsoft"),
    ("ms-rl", "ms rl", "microsoft reciprocal licen[cs]e", "microsoft"),
    ("eupl-1.2", "eupl 1 2", "european union public licen[cs]e", "european"),
    ("ofl-1.1", "ofl 1 1", "sil open font licen[cs]e", "sil"),
    ("python-2", "python 2 0", "python software foundation licen[cs]e", "python"),
    ("php-3", "php 3 0[01]?", "php licen[cs]e", "php"),
    ("ruby", "ruby", "ruby licen[cs]e", "ruby"),
    ("openssl", "openssl", "openssl licen[cs]e", "openssl"),
    ("postgresql", "postgresql", "postgresql licen[cs]e", "postgresql"),
    ("ncsa", "ncsa", "university of illinois( ncsa)? open source licen[cs]e", "illinois"),
    ("afl-3", "afl 3 0", "academic free licen[cs]e", "academic free"),
    ("osl-3", "osl 3 0", "open software licen[cs]e", "open"),
    ("ecl-2", "ecl 2 0", "educational community licen[cs]e", "educational"),
    ("upl-1", "upl 1 0", "universal permissive licen[cs]e", "universal"),
    ("vim", "vim", "vim licen[cs]e", "vim"),
    ("beerware", "beerware", "beer ?ware licen[cs]e", "beer"),
    ("sspl-1", "sspl 1 0", "server side public licen[cs]e", "server"),
    ("elastic-2", "elastic 2 0", "elastic licen[cs]e( version)? 2( 0)?", "elastic"),
    ("busl-1.1", "busl 1 1", "business source licen[cs]e", "business"),
    ("odbl-1", "odbl 1 0", "open (data commons open )?database licen[cs]e", "database"),
    ("odc-by-1", "odc by 1 0", "open data commons attribution licen[cs]e", "open data"),
    ("cc0", "cc0", "cc0 1 0", "cc0"),
    ("cc-by", "cc by [1-4] 0", "cc by [1-4] 0", "cc by"),
    ("pddl-1", "pddl 1 0", "public domain dedication and licen[cs]e", "dedication"),
]

#: Creative Commons terms: label, short and long form after "cc" or "creative commons".
COMMONS = [
    ("cc-by-nc-sa", "by nc sa", "attribution non ?commercial share ?alike"),
    ("cc-by-nc-nd", "by nc nd", "attribution non ?commercial no ?deriv[a-z]*"),
    ("cc-by-nc", "by nc", "attribution non ?commercial"),
    ("cc-by-sa", "by sa", "attribution share ?alike"),
    ("cc-by-nd", "by nd", "attribution no ?deriv[a-z]*"),
    ("cc-by", "by", "attribution"),
    ("cc0", "(0|zero)", "(public domain dedication|zero)"),
]

#: How a licence is stated: confidence, a word that all such statements have, and
#: the pattern around an identifier or a name.  The most reliable form comes first.
FORMS = [
    (1.0, "spdx", "spdx licen[cs]e identifier {identifier}"),
    (0.9, "under", "(licensed|released|distributed|published|available|covered) under (the )?(terms of )?(the )?{name}"),
    (0.8, "under", "(licensed|released|distributed|published|available) under (the )?(terms of )?(the )?{identifier}"),
    (0.6, "", "{name}"),
]

_MIT = "permission is hereby granted free of charge( to any person obtaining a copy)?"
_BSD = "redistribution and use in source and binary forms"

#: Any words between two parts of a licence's text, but not the start of another one.
FAR = "(?:(?! permission is hereby granted| redistribution and use in)[^\n])*?"
_ENDORSE = "endorse or promote products derived from this software"
_ISC = "permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted"
_FSF = "licen[cs]e as published by the free software foundation( either)? version"

#: Sentences of the licences' own texts and notices: label, pattern, and two
#: pieces that the sentence always has.  Where one licence's wording goes on
#: as another's, the longer match stands; of equally long ones, the first.
WORDINGS = [
    ("mit-0", f"{_MIT}{FAR} furnished to do so the software is provided as is", "hereby granted", "to do so the software is"),
    ("x11", f"{_MIT}{FAR} except as contained in this notice", "hereby granted", "except as contained in"),
    ("ncsa", f"{_MIT}{FAR} to deal with the software without restriction", "hereby granted", "to deal with the software"),
    ("boost-1", "permission is hereby granted free of charge to any person or organization obtaining a copy",
     "hereby granted", "person or organization"),
    ("mit", _MIT, "hereby granted", "free of charge"),
    ("bsd-4", f"{_BSD}{FAR} all advertising materials mentioning features( or use)?({FAR} {_ENDORSE})?",
     "redistribution and use", "all advertising materials"),
    ("apache-1.1", f"{_BSD}{FAR} the end user documentation included with the redistribution({FAR} {_ENDORSE})?",
     "redistribution and use", "the end user documentation"),
    ("bsd-3", f"{_BSD}{FAR} {_ENDORSE}", "redistribution and use", "endorse or promote"),
    ("bsd-2", f"{_BSD}{FAR} provided with the distribution this software is provided by",
     "redistribution and use", "distribution this software is provided"),
    ("bsd", _BSD, "redistribution and use", "binary forms"),
    ("bsd", f"{_ISC} the software is provided as is", "hereby granted", "granted the software is"),
    ("isc", _ISC, "hereby granted", "with or without fee"),
    ("postgresql", "permission to use copy modify and distribute this software and its documentation for any purpose "
     "without fee and without a written agreement is hereby granted", "hereby granted", "without a written agreement"),
    ("apache-2", "unless required by applicable law or agreed to in writing software distributed under the licen[cs]e "
     "is distributed on an as is basis", "unless required by", "applicable law"),
    ("apache-2", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free "
     "irrevocable (copyright|patent|except)", "each contributor", "no charge royalty free"),
    ("agpl-3", f"gnu affero general public {_FSF} 3", "as published by", "gnu affero"),
    ("lgpl-3", f"gnu lesser general public {_FSF} 3", "as published by", "gnu lesser"),
    ("lgpl-2.1", f"gnu lesser general public {_FSF} 2 1", "as published by", "gnu lesser"),
    ("gpl-3", f"gnu general public {_FSF} 3", "as published by", "gnu general"),
    ("gpl-2", f"gnu general public {_FSF} 2", "as published by", "gnu general"),
    ("agpl-3", "the gnu affero general public licen[cs]e is a free copyleft licen[cs]e", "copyleft", "gnu affero"),
    ("gpl-3", "the gnu general public licen[cs]e is a free copyleft licen[cs]e", "copyleft", "gnu general"),
    ("gpl-2", "designed to take away your freedom to share and change it by contrast the gnu general public licen[cs]e is",
     "designed to take away", "by contrast"),
    ("lgpl-2.1", "designed to take away your freedom to share and change it by contrast the gnu general public "
     "licen[cs]es are", "designed to take away", "by contrast"),
    ("mpl-2", "if a copy of the mpl was not distributed with this file", "copy of the mpl", "with this file"),
    ("zlib", "in no event will the authors be held liable for any damages arising from the use of this software",
     "in no event will", "authors be held liable"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered", "public domain"),
    ("wtfpl", "you just do what the fuck you want to", "you just do", "what the fuck"),
    ("cc0", "waived all copyright and related or neighbou?ring rights", "waived all copyright", "related or"),
    ("ofl-1.1", "allows the licensed fonts to be used studied modified and redistributed freely", "licensed fonts", "studied"),
    ("beerware", "as long as you retain this notice you can do whatever you want with this stuff",
     "retain this notice", "whatever you want"),
    ("python-2", "psf is making python available to licensee on an as is basis", "psf is making", "python"),
    ("openssl", "this product includes software developed by the openssl project", "includes software", "openssl project"),
]

#: A name of ordinary words: it counts only where a sentence states a licence, as do "cc by" and "cc 0".
ORDINARY = "ruby licen[cs]e"

#: Phrases that are always reported, whatever else is found around them.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


@dataclass(frozen=True)
class Signature:
    """A detection rule.  Both ``keywords`` must occur in a text before its ``pattern`` is tried."""

    label: str
    pattern: str
    keywords: tuple[str, str]
    confidence: float
    phrase: bool = False


def license_signatures(phrases: dict[str, str] = PHRASES) -> list[Signature]:
    """All signatures in order of priority: the licences' own wordings, every licence in every form, the phrases."""
    wordings = [Signature(label, pattern, (first, second), 0.95) for label, pattern, first, second in WORDINGS]
    def parts(form: str, clue: str, identifier: str, name: str, keyword: str) -> tuple[str, str]:
        if "{identifier}" in form:
            return clue, f" {identifier.split()[0]}"
        always = re.sub(r"\([^()]*\)\?", "", name)
        return clue or ("licen" if "licen" in always else f" {keyword}"), f" {keyword}"

    licenses = LICENSES + [(label, f"{prefix} {short}", f"{prefix} ({short}|{long})", prefix)
                           for label, short, long in COMMONS for prefix in ("cc", "creative commons")]
    unclear = {ORDINARY, *(f"cc ({short}|{long})" for _, short, long in COMMONS if " " not in short)}
    rules = [Signature(label, form.format(identifier=f"({identifier})", name=f"({name})"),
                       parts(form, clue, identifier, name, keyword), confidence)
             for confidence, clue, form in FORMS for label, identifier, name, keyword in licenses
             if form != "{name}" or name not in unclear]
    return wordings + rules + [Signature(label, phrase, (phrase, ""), 0.7, True) for phrase, label in phrases.items()]


def _words(text: Column) -> Column:
    """How many spaces, and so words, a normalised piece of text has."""
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def find_licenses(docs: DataFrame, work: Workspace, signatures: list[Signature] | None = None) -> DataFrame:
    """Licence statements of each document.

    ``docs`` has ``doc_id, text``; null texts count as empty.  Returns a row per
    document: ``doc_id, n_words, phrases, detections``.  Words are runs of
    digits, letters and non-ASCII characters.  ``phrases`` holds every place of
    a phrase and ``detections`` the signatures that stand after suppression,
    each as ``label, confidence, first_word`` (counted from 0); both are null
    where nothing is found.

    A signature's pattern is only tried on texts that have its keywords.  A
    detection that lies inside another one is suppressed; of equal ones the
    signature listed first stands.  Partly overlapping ones both stand.
    """
    rules = license_signatures() if signatures is None else signatures
    text = F.coalesce("text", F.lit(""))
    lower = F.translate(text, UPPER, LOWER)
    plain = F.concat(F.lit(" "), F.trim(F.regexp_replace(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")), F.lit(" "))
    # a signature is worth trying on texts with both keywords; most texts lack nearly all first ones
    by_first = defaultdict(list)
    for i, r in enumerate(rules):
        by_first[r.keywords[0]].append(F.struct(F.lit(r.keywords[1]).alias("second"), F.lit(i).alias("rank")))
    groups = F.array(*(F.struct(F.lit(first).alias("first"), F.array(*found).alias("rules"))
                       for first, found in by_first.items()))
    searched = F.transform(F.array(plain), lambda p: F.struct(p.alias("plain"), F.flatten(F.transform(
        F.filter(groups, lambda g: F.contains(p, g["first"])), lambda g: F.transform(
            F.filter(g["rules"], lambda r: F.contains(p, r["second"])), lambda r: r["rank"]))).alias("ranks")))[0]
    texts = work.store(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id",
        F.regexp_count(text, F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")).cast("long").alias("n_words"),
        searched.alias("searched"))
        .select("row", "doc_id", "n_words", "searched.ranks",
                F.when(F.size("searched.ranks") > 0, F.col("searched.plain")).alias("plain")))

    listed = F.array(*(F.struct(
        F.lit(i).alias("rank"), F.lit(r.label).alias("label"), F.lit(r.confidence).alias("confidence"),
        F.lit(r.phrase).alias("phrase"), F.lit(f"(?<= )({r.pattern})(?= )").alias("pattern"))
        for i, r in enumerate(rules)))
    tried = (texts.select("row", "plain", F.explode("ranks").alias("rank"))
             .select("row", "plain", F.get(listed, F.col("rank")).alias("rule"))
             .where(F.rlike("plain", F.col("rule.pattern"))))
    pieces = tried.select("row", "rule", F.posexplode(F.arrays_zip(
        F.split("plain", F.col("rule.pattern")).alias("gap"),
        F.regexp_extract_all("plain", F.col("rule.pattern"), F.lit(0)).alias("hit"))).alias("n", "piece"))
    so_far = Window.partitionBy("row", "rule.rank").orderBy("n")
    length = F.length("piece.gap") + F.length("piece.hit")
    hits = (pieces.where(F.col("piece.hit").isNotNull())
            .select("row", "rule.label", "rule.confidence", "rule.phrase", "rule.rank",
                    F.sum(length).over(so_far).alias("end"), F.length("piece.hit").alias("length"),
                    (F.sum(_words(F.col("piece.gap")) + _words(F.col("piece.hit"))).over(so_far)
                     - _words(F.col("piece.hit")) - 1).alias("first_word"))
            .withColumn("start", F.col("end") - F.col("length")))
    earlier = (Window.partitionBy("row", "phrase").orderBy("start", F.desc("end"), "rank")
               .rowsBetween(Window.unboundedPreceding, -1))
    standing = hits.withColumn("inside", F.coalesce(F.max("end").over(earlier) >= F.col("end"), F.lit(False)))
    found = F.struct("label", "confidence", "first_word")
    merged = standing.groupBy("row").agg(
        F.collect_list(F.when(F.col("phrase"), found)).alias("phrases"),
        F.collect_list(F.when(~F.col("phrase") & ~F.col("inside"), found)).alias("detections"))
    return texts.select("row", "doc_id", "n_words").join(merged, "row", "left").drop("row")
