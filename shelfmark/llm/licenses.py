"""Licence recognition by sentences and rules, in built-in SQL functions alone.

A text is cut into sentences. Those about rights are normalised and mapped to the identifiers of known licence
sentences, and ordered rules are matched against the sequence of identifiers (German, Manabe and Inoue, "A
Sentence-Matching Method for Automatic License Identification of Source Code Files", 2010).
"""

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.frames import with_columns_computed_once
from shelfmark.llm.license_rules import (
    CATEGORIES,
    LEGAL_STEMS,
    OTHER_STEMS,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

UNKNOWN = "unknown"

# Notices are often wrapped, so a single line break ends no sentence, except before a line such as 'License: MIT'.
_SENTENCE_END_PATTERN = (
    r"[.!?](?<!\bv\.|\bver\.)\s|\n[^\w\n]*\n|\n(?=[^\w\n]*licen[sc]e:)"
)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Add what each whole ``text`` says about its licence, without a shuffle.

    - ``sentence_ids``: the identifiers of its sentences about rights, in order; 'unknown' for one that is not known.
      An unknown sentence breaks a rule's sequence, while sentences about other things are passed over.
    - ``licenses``: the distinct licences that the rules find, in order of appearance, by their SPDX names where the
      notice allows. A notice that is negated names no licence.
    - ``license_category``: the least free of their categories. Without a licence it is 'unknown' if there are
      sentences about rights, and otherwise 'none', as for a null or empty text.

    Every row, repeated or not, gives one row, and input columns named like a result are replaced.
    """
    docs = docs.drop("sentence_ids", "licenses", "license_category")
    relevant = F.filter(F.array(F.lower("text")), _has_license_keywords)
    sentences = F.flatten(
        F.transform(relevant, lambda text: F.split(text, _SENTENCE_END_PATTERN))
    )
    normalised = F.transform(F.filter(sentences, _has_license_keywords), _normalise)
    docs = with_columns_computed_once(
        docs, sentence_ids=F.flatten(F.transform(normalised, _classify_sentence))
    )

    has_sentences = F.size("sentence_ids") > 0
    docs = with_columns_computed_once(
        docs,
        licenses=F.when(
            has_sentences, _match_license_rules(F.col("sentence_ids"))
        ).otherwise(F.array()),
    )
    strictest = F.array_max(
        F.transform(
            "licenses", lambda finding: F.substring_index(finding, "/", -1).cast("int")
        )
    )
    category = F.coalesce(
        F.get(F.lit(list(CATEGORIES)), strictest),
        F.when(has_sentences, UNKNOWN),
        F.lit("none"),
    )
    names = F.array_distinct(
        F.transform("licenses", lambda finding: F.substring_index(finding, "/", 1))
    )
    return docs.withColumns({"licenses": names, "license_category": category})


def _contains_any(text: Column, stems: Sequence[str]) -> Column:
    return reduce(or_, (text.contains(stem) for stem in stems))


def _has_license_keywords(text: Column) -> Column:
    return _contains_any(text, LEGAL_STEMS + OTHER_STEMS)


def _normalise(sentence: Column) -> Column:
    for pattern, replacement in (
        ("©", " copyright "),
        (r"(?<=\d)\+", " or later"),
        ("licenc", "licens"),
    ):
        sentence = F.regexp_replace(sentence, pattern, replacement)
    return F.trim(F.regexp_replace(sentence, "[^a-z0-9]+", " "))


def _classify_sentence(sentence: Column) -> Column:
    """Usually one identifier. Sentences that run on without a full stop give theirs in order."""

    def occurrence(identifier: str, pattern: str) -> Column:
        name = F.lit(identifier)
        if re.search(r"\((?!\?)", pattern):
            version = F.regexp_replace(
                F.regexp_extract(sentence, pattern, 1), r"^\d$", "$0 0"
            )
            name = F.concat(name, F.regexp_replace(version, r"(\d) (\d)", "@$1.$2"))
        position = F.regexp_instr(sentence, F.lit(pattern))
        return F.when(
            sentence.rlike(pattern),
            F.struct(position.alias("position"), name.alias("name")),
        )

    found = F.filter(
        F.array(*(occurrence(*known) for known in SENTENCE_PATTERNS.items())),
        lambda each: each.isNotNull(),
    )
    unknown = F.when(
        _contains_any(sentence, LEGAL_STEMS), F.array(F.lit(UNKNOWN))
    ).otherwise(F.array())
    return _first_non_empty(F.sort_array(found)["name"], unknown)


def _match_license_rules(identifiers: Column) -> Column:
    """'licence/rank of its category' per match. Each rule in turn replaces what it matches by its finding."""
    sequence = F.concat(F.lit(" "), F.array_join(identifiers, " "), F.lit(" "))
    for rule in RULES:
        finding = f"{rule.license.format('$1')}/{CATEGORIES.index(rule.category)}"
        sequence = F.regexp_replace(
            sequence,
            _sequence_pattern(rule),
            f" {'~' if rule.fallback else '='}{finding}",
        )
    sequence = F.translate(sequence, "@", "-")
    return _first_non_empty(
        *(F.regexp_extract_all(sequence, F.lit(rf"{mark}(\S+)")) for mark in "=~")
    )


def _sequence_pattern(rule: LicenseRule) -> str:
    """A sentence may be repeated, as when a notice names its licence twice. Group 1 is the version of the first."""
    first, *others = rule.sequence.split()
    later = "".join(
        f"(?: {name.rstrip('?')}){{{int(not name.endswith('?'))},3}}" for name in others
    )
    return rf" {first}(@[\d.]+)?{later}(?= )"


def _first_non_empty(preferred: Column, otherwise: Column) -> Column:
    return F.coalesce(
        F.get(F.filter(F.array(preferred), lambda values: F.size(values) > 0), 0),
        otherwise,
    )
