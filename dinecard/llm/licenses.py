"""License notices found by an ordered list of signature patterns.

A text is reduced to its words (ASCII letters lower-cased).  Patterns are
regular expressions over those words, separated by single spaces, and each is
filed under every word it can start with.  Work is gated twice: only texts that
contain one of a few telling strings are cut into words, and at each word only
the patterns filed under it are tried.

Detections overlap: "Apache License, Version 2.0" matches both the bare name
and the versioned one.  One that lies within another's words is dropped, and of
two over the same words the pattern listed first stays.  Plain phrases in
BASE_PHRASES are always reported, whatever covers them.

Everything is built-in column functions within the document's own row: no
shuffle, no join, no Python on the executors.

Odd rows: a NULL or empty text has no words, no labels and score 0.  Repeated
rows each get their own result, an empty table gives an empty result, and other
columns of the input are ignored.
"""

from __future__ import annotations

import re
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinecard.llm.frames import PLAIN_WORD, read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Phrases whose every occurrence counts, with their labels.
BASE_PHRASES = (
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
)

# Every signature's text contains at least one of these.  They are parts of single
# words, as any marks or line ends can stand between two words.
TELLING = (
    "licen", "gpl", "cc", "commons", "wtfpl", "dedication", "spdx", "clause",
    "hereby", "permission", "compliance", "contained", "redistribution", "advertising", "misrepresented", "plainly", "unencumbered", "verbatim",
    "warranties", "promote", "called", "openssl", "dedicated", "released", "placed", "stuff", "evil", "fuck", "remotely",
    "textbook", "package", "hosted", "functionality", "jpeg", "library", "restriction",
)

# How a license is named, and the versions it has: label, name pattern, versions.
FAMILIES = (
    ("gpl", "gnu general public licen[cs]e", ("1", "2", "3")),
    ("gpl", "gnu gpl", ("1", "2", "3")),
    ("gpl", "gpl", ("1", "2", "3")),
    ("gpl", "general public licen[cs]e", ("1", "2", "3")),
    ("lgpl", "gnu (?:lesser|library) general public licen[cs]e", ("2", "2 1", "3")),
    ("lgpl", "lesser general public licen[cs]e", ("2 1", "3")),
    ("lgpl", "lgpl", ("2", "2 1", "3")),
    ("agpl", "gnu affero general public licen[cs]e", ("1", "3")),
    ("agpl", "affero general public licen[cs]e", ("1", "3")),
    ("agpl", "agpl", ("1", "3")),
    ("gfdl", "gnu free documentation licen[cs]e", ("1 1", "1 2", "1 3")),
    ("apache", "apache licen[cs]e", ("1 0", "1 1", "2 0", "2")),
    ("apache", "apache software licen[cs]e", ("1 0", "1 1", "2 0")),
    ("mit", "mit licen[cs]e", ()),
    ("mit", "expat licen[cs]e", ()),
    ("x11", "x11 licen[cs]e", ()),
    ("bsd", "bsd licen[cs]e", ()),
    ("bsd", "(?:new|modified|revised|simplified|original) bsd licen[cs]e", ()),
    ("mpl", "mozilla public licen[cs]e", ("1 0", "1 1", "2 0")),
    ("epl", "eclipse public licen[cs]e", ("1 0", "2 0")),
    ("edl", "eclipse distribution licen[cs]e", ("1 0",)),
    ("cpl", "common public licen[cs]e", ("1 0",)),
    ("cpal", "common public attribution licen[cs]e", ("1 0",)),
    ("cddl", "common development and distribution licen[cs]e", ("1 0", "1 1")),
    ("ipl", "ibm public licen[cs]e", ("1 0",)),
    ("eupl", "european union public licen[cs]e", ("1 0", "1 1", "1 2")),
    ("artistic", "artistic licen[cs]e", ("1 0", "2 0")),
    ("afl", "academic free licen[cs]e", ("1 1", "1 2", "2 0", "2 1", "3 0")),
    ("osl", "open software licen[cs]e", ("1 0", "1 1", "2 0", "2 1", "3 0")),
    ("ofl", "sil open font licen[cs]e", ("1 0", "1 1")),
    ("bsl", "boost software licen[cs]e", ("1 0",)),
    ("busl", "business source licen[cs]e", ("1 1",)),
    ("sspl", "server side public licen[cs]e", ("1",)),
    ("elastic", "elastic licen[cs]e", ("1 0", "2 0")),
    ("isc", "isc licen[cs]e", ()),
    ("zlib", "zlib licen[cs]e", ()),
    ("unlicense", "unlicen[cs]e", ()),
    ("wtfpl", "wtfpl", ("1", "2")),
    ("psf", "python software foundation licen[cs]e", ("2", "2 0")),
    ("php", "php licen[cs]e", ("3 0", "3 01")),
    ("ruby", "ruby licen[cs]e", ()),
    ("openssl", "openssl licen[cs]e", ()),
    ("zpl", "zope public licen[cs]e", ("1 1", "2 0", "2 1")),
    ("lppl", "latex project public licen[cs]e", ("1 0", "1 1", "1 2", "1 3")),
    ("ms-pl", "microsoft public licen[cs]e", ()),
    ("ms-rl", "microsoft reciprocal licen[cs]e", ()),
    ("odbl", "open database licen[cs]e", ("1 0",)),
    ("odc-by", "open data commons attribution licen[cs]e", ("1 0",)),
    ("cecill", "cecill(?: [bc])? licen[cs]e", ("1", "2", "2 1")),
    ("upl", "universal permissive licen[cs]e", ("1 0",)),
    ("vim", "vim licen[cs]e", ()),
    ("w3c", "w3c software(?: notice and)? licen[cs]e", ()),
    ("ncsa", "ncsa open source licen[cs]e", ()),
    ("public-domain", "public domain dedication", ()),
)
CC_TERMS = {
    "by sa": "(?:sa|share ?alike)",
    "by nc sa": "(?:nc|non ?commercial) (?:sa|share ?alike)",
    "by nc nd": "(?:nc|non ?commercial) (?:nd|no ?deriv(?:ative)?s?)",
    "by nc": "(?:nc|non ?commercial)",
    "by nd": "(?:nd|no ?deriv(?:ative)?s?)",
    "by": "",
}
CC_VERSIONS = ("1 0", "2 0", "2 5", "3 0", "4 0")
# What licenses say, for texts that don't name theirs: pattern, label, and how sure a match is.
_USE = "permission to use copy modify and(?: or)? distribute this software"
_ANY = "permission is hereby granted free of charge to any person"
WORDINGS = (
    (f"{_ANY} obtaining a copy of this software and associated documentation files", "mit", 0.9),
    (f"{_ANY} or organi[sz]ation obtaining a copy of the software and accompanying documentation", "bsl", 0.9),
    (f"{_ANY} obtaining a copy of the font software", "ofl", 0.9),
    (f"{_ANY} obtaining a copy of(?: the)? unicode data files", "unicode", 0.9),
    ("permission is hereby granted free of charge", "mit", 0.6),
    ("deal in the software without restriction", "mit", 0.8),
    ("deal with the software without restriction", "ncsa", 0.8),
    ("except as contained in this notice the names? of", "x11", 0.7),
    (f"{_USE} for any purpose with or without fee is hereby granted provided that", "isc", 0.9),
    (f"{_USE} for any purpose with or without fee is hereby granted", "0bsd", 0.8),
    (f"{_USE} for any purpose", "isc", 0.6),
    (f"{_USE} and its documentation for any purpose(?: and)? without fee and without a written agreement is hereby granted", "postgresql", 0.9),
    (f"{_USE} and its documentation", "hpnd", 0.8),
    ("permission to use copy modify distribute and sell this software and its documentation", "hpnd", 0.8),
    ("redistribution and use(?: of this software)? in source and binary forms(?: with or without modification(?: are permitted)?)?", "bsd", 0.8),
    ("neither the names? of (?:[^ ]+ ){1,12}?contributors may be used to endorse or promote products", "bsd-3-clause", 0.9),
    ("advertising materials mentioning features or use of this software must display the following acknowledge?ment", "bsd-4-clause", 0.9),
    ("contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable", "apache-2.0", 0.9),
    ("distributed on an as is basis without warranties or conditions of any kind", "apache-2.0", 0.7),
    ("products derived from this software may not be called apache", "apache-1.1", 0.9),
    ("products derived from this software may not be called php", "php", 0.9),
    ("covered software is provided under this license on an as is basis", "mpl-2.0", 0.9),
    ("covered code is provided under this license on an as is basis", "mpl-1.1", 0.8),
    ("contributor hereby grants recipient a non exclusive worldwide royalty free", "epl", 0.7),
    ("compliance with section 3 1 below and subject to third party intellectual property claims", "cddl", 0.8),
    ("licensor hereby grants you a worldwide royalty free non exclusive sub licensable licen[cs]e", "eupl", 0.9),
    ("licensor hereby grants you a worldwide royalty free non sublicensable non exclusive irrevocable licen[cs]e", "cc", 0.8),
    ("licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use", "busl", 0.9),
    ("everyone is permitted to copy and distribute verbatim copies of this license document", "gpl", 0.7),
    ("everyone is permitted to copy and distribute verbatim or modified copies of this license document", "wtfpl", 0.9),
    ("what the fuck you want to", "wtfpl", 0.7),
    ("licenses for most software(?: and other practical works)? are designed to take away your freedom", "gpl", 0.8),
    ("derivative of any portion of the library but is designed to work with the library", "lgpl", 0.8),
    ("interacting with it remotely through a computer network", "agpl", 0.8),
    ("manual textbook or other functional and useful document free in the sense of freedom", "gfdl", 0.9),
    ("functionality of the program or a modified version available to third parties as a service", "sspl", 0.9),
    ("provide the software to third parties as a hosted or managed service", "elastic-2.0", 0.9),
    ("origin of this software must not be misrepresented", "zlib", 0.9),
    ("altered source versions must be plainly marked as such", "zlib", 0.9),
    ("unencumbered software released into the public domain", "unlicense", 0.9),
    ("(?:released|placed) (?:into|in) the public domain", "public-domain", 0.7),
    ("dedicated (?:the work )?to the public domain", "public-domain", 0.7),
    ("affirmer hereby overtly fully permanently irrevocably and unconditionally waives", "cc0", 0.9),
    ("psf hereby grants licensee a nonexclusive royalty free world wide licen[cs]e", "psf", 0.9),
    ("software developed by the openssl project for use in the openssl toolkit", "openssl", 0.9),
    ("retain this notice you can do whatever you want with this stuff", "beerware", 0.9),
    ("shall be used for good not evil", "json", 0.9),
    ("conditions under which a package may be copied", "artistic-1.0", 0.8),
    ("terms under which a given free software package may be copied modified distributed", "artistic-2.0", 0.9),
    ("based in part on the work of the independent jpeg group", "ijg", 0.9),
)
# A pattern's parts: groups (with groups inside), sets of letters and single characters, each with its question mark.
_PARTS = re.compile(r"(\(\?:(?:[^()]|\([^()]*\))*\)|\[[a-z]+\]|.)(\?)?")
# Words looked at from a signature's first word on.
SPAN = 32


def signatures() -> list[tuple[str, str, float]]:
    """The ordered rules: pattern over words, label, and how sure a match is (0 to 1)."""
    rules = []
    for label, name, versions in FAMILIES:
        for v in versions:
            number = v.replace(" ", " ?")
            tail = r"(?: or (?:any )?later(?: version)?| only)?"
            rules.append((rf"{name}(?: version| v)? ?v?{number}(?: 0)?{tail}", f"{label}-{v.replace(' ', '.')}", 1.0))
    for (terms, words), v in product(CC_TERMS.items(), CC_VERSIONS):
        label = f"cc-{terms.replace(' ', '-')}-{v.replace(' ', '.')}"
        more = f" {words}" if words else ""
        rules.append((f"cc by{more}(?: version| v)? ?{v}", label, 1.0))
        rules.append((f"creative commons attribution{more}(?: licen[cs]e)?(?: version| v)? ?{v}", label, 1.0))
    for terms, words in CC_TERMS.items():
        more = f" {words}" if words else ""
        rules.append((f"cc by{more}", f"cc-{terms.replace(' ', '-')}", 0.7))
        rules.append((f"creative commons attribution{more}", f"cc-{terms.replace(' ', '-')}", 0.8))
    rules += [
        ("cc0(?: 1 0)?(?: universal)?", "cc0", 0.9),
        ("creative commons zero", "cc0", 0.9),
        ("bsd (?:0|zero) clause", "0bsd", 0.9),
        ("bsd 2 clause", "bsd-2-clause", 0.9),
        ("bsd 3 clause", "bsd-3-clause", 0.9),
        ("spdx licen[cs]e identifier [^ ]+(?: [0-9]+)*", "spdx", 1.0),
    ]
    rules += [(name, label, 0.7) for label, name, _ in FAMILIES]
    return [*rules, *WORDINGS]


def _first_words(pattern: str) -> list[str]:
    """The words that a signature can start with: all readings of its pattern up to the first space."""
    words, begun = set(), {""}
    for part, optional in _PARTS.findall(pattern):
        choices = part[3:-1].split("|") if part.startswith("(?:") else list(part.strip("[]"))
        if optional:
            choices.append("")
        longer = {start + choice for start in begun for choice in choices}
        words |= {w.split(" ")[0] for w in longer if " " in w}
        begun = {w for w in longer if " " not in w}
        if not begun:
            break
    return sorted(words | begun)


def _rule_book() -> Column:
    """First word -> the rules filed under it, in their order, as one literal map."""
    filed: dict[str, list[Column]] = {}
    for place, (pattern, label, sure) in enumerate(signatures()):
        rule = F.struct(
            F.lit(place).alias("place"),
            F.lit(f"^(?:{pattern})(?= |$)").alias("pattern"),
            F.lit(label).alias("label"),
            F.lit(sure).alias("sure"),
        )
        for word in _first_words(pattern):
            filed.setdefault(word, []).append(rule)
    return F.create_map(*[x for word, rules in filed.items() for x in (F.lit(word), F.array(*rules))])


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with its license labels.

    Columns: ``n_words``; ``n_base``, the places of all base phrases;
    ``first_word`` and ``last_word``, the smallest and largest word index where
    one starts; ``base_labels``; ``labels``, those and the detected ones;
    ``n_detections`` after overlaps are resolved; ``score``, the surest match.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    telling = F.lit(False)
    for needle in TELLING:
        telling = telling | F.contains(F.col("folded"), F.lit(needle))
    book = _rule_book()

    # Texts that can hold no signature get no word list at all.
    gated = docs.select(F.col(key), content.alias("content"), F.lower(content).alias("folded"))
    cut = gated.select(
        key,
        F.regexp_count("content", F.lit(PLAIN_WORD)).cast("long").alias("n_words"),
        F.when(telling, F.regexp_extract_all(F.translate("content", UPPER, LOWER), F.lit(PLAIN_WORD), F.lit(0)))
        .otherwise(F.array().cast("array<string>")).alias("words"),
    )
    # Places of words that begin a signature, with the words from there on.
    starts = F.filter(
        F.transform("words", lambda word, at: F.struct(at.alias("at"), F.try_element_at(book, word).alias("rules"))),
        lambda start: start["rules"].isNotNull(),
    )
    cut = cut.withColumn("starts", starts)
    cut = cut.withColumn(
        "starts",
        F.transform(
            "starts",
            lambda s: F.struct(s["at"].alias("at"), F.array_join(F.slice("words", s["at"] + 1, SPAN), " ").alias("ahead"), s["rules"].alias("rules")),
        ),
    )
    found = F.flatten(
        F.transform(
            "starts",
            lambda s: F.transform(
                F.filter(s["rules"], lambda r: F.rlike(s["ahead"], r["pattern"])),
                lambda r: F.struct(
                    s["at"].alias("start"),
                    (-s["at"] - F.size(F.split(F.regexp_substr(s["ahead"], r["pattern"]), " "))).alias("minus_end"),
                    r["place"].alias("place"),
                    r["label"].alias("label"),
                    r["sure"].alias("sure"),
                ),
            ),
        )
    )
    phrases = F.array(*[F.struct(F.lit(p).alias("phrase"), F.lit(label).alias("label")) for p, label in BASE_PHRASES])
    base = F.flatten(
        F.transform(
            "starts",
            lambda s: F.transform(
                F.filter(phrases, lambda p: F.startswith(F.concat(s["ahead"], F.lit(" ")), F.concat(p["phrase"], F.lit(" ")))),
                lambda p: F.struct(s["at"].alias("at"), p["label"].alias("label")),
            ),
        )
    )
    cut = cut.withColumns({"found": F.sort_array(found), "base": base})

    # In order of start, longest first, a detection is inside another one
    # exactly when it ends no later than some detection before it.
    empty = F.struct(
        F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("score"), F.array().cast("array<string>").alias("labels")
    )
    outer = F.aggregate(
        "found",
        empty,
        lambda acc, d: F.when(-d["minus_end"] <= acc["end"], acc).otherwise(
            F.struct(
                (-d["minus_end"]).alias("end"),
                (acc["n"] + 1).alias("n"),
                F.greatest(acc["score"], d["sure"]).alias("score"),
                F.array_union(acc["labels"], F.array(d["label"])).alias("labels"),
            )
        ),
    )
    cut = cut.withColumn("outer", outer)
    base_labels = F.array_distinct(F.col("base.label"))
    return cut.select(
        key,
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.at").cast("long").alias("first_word"),
        F.array_max("base.at").cast("long").alias("last_word"),
        F.array_join(F.sort_array(base_labels), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(base_labels, F.col("outer.labels"))), ",").alias("labels"),
        F.col("outer.n").alias("n_detections"),
        F.col("outer.score").alias("score"),
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License labels of every document, for keeping text by the terms it was published under."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
