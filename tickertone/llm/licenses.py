"""Detect licences by matching known sentences, in a single projection of SQL functions.

Text is split into normalised fragments at sentence ends, brackets and line breaks. A known sentence
can span any number of fragments, so it may wrap across lines or contain an abbreviation. The text
is encoded as a string with one symbol per known sentence and a dot per unmatched fragment. Each
rule is a regular expression over this encoded sequence.
"""

import re
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.llm.expressions import collection_literal, first_matching_label, let
from tickertone.llm.license_rules import COMMON_LICENSES, LicenseCatalog

# Maximum number of unmatched fragments allowed between two sentences of a rule.
MAX_RULE_GAP = 40
_FRAGMENT_END = r"[.!?;:][\"')]?\s|[()\r\n]"
_SPDX_TAG = "spdx-license-identifier:"
# Applied before splitting: join a line that ends in a negation to the next line, and put each
# licence of an SPDX expression on its own line.
_TEXT_REPLACEMENTS = (
    (
        r"(n(?:(?<!\p{L}n)(?:ot|or|ever|o longer)|['’]t))[^\w.!?;:\r\n]*+[\r\n]\W*",
        "$1 ",
    ),
    (rf"((?:{_SPDX_TAG}|\G(?!\A)).*?) (?:or|and|with) ", f"$1\n{_SPDX_TAG} "),
)
# Applied to lower-case text. The patterns behave the same in Python and Java.
_WORD_REPLACEMENTS = (
    (r"[^a-z0-9À-῿぀-힣]+", " "),
    (r"licenc", "licens"),
    (
        r"v(?=[0-9])|(?<=[0-9]) 0\b|\b(?:the|an?|v|version|license|international|unported)\b",
        " ",
    ),
    (r" +", " "),
    (r"^ | $", ""),
)
_GRANT_VERBS = "licensed|released|distributed|published|available"
# Words that negate a statement or make it conditional; "t" is left over from normalising "isn't".
_NEGATION_AND_CONDITION_WORDS = (
    "not|no|none|nothing|never|neither|nor|t|if|unless|whether"
)
_AFFIRMATIVE_TEXT = rf"(?:(?!\b(?:{_NEGATION_AND_CONDITION_WORDS})\b)[^\n])*?"
# Prefixes allowed before a known sentence: a copyright holder, or a subject and its verb.
_HOLDER = rf"(?=copyright |[12][0-9]{{3}} ){_AFFIRMATIVE_TEXT} (?!under\s)"
_GRANT = rf"(?:{_AFFIRMATIVE_TEXT}\b(?:is|are)\s)?(?:{_GRANT_VERBS})\s(?=under\s)"
# Variable parts of a known sentence, mapped from their catalog form to the pattern matched in text.
_VARIABLE_PARTS = {
    "under ": r"under\s(?:terms\sof\s)?",
    "neither name nor ": r"neither\sname\sof\s[\s\S]{1,80}?\snor\s",
}
_SENTENCE_REPLACEMENTS = (
    (f"^{_GRANT}", ""),
    *((f"^{pattern}", canonical) for canonical, pattern in _VARIABLE_PARTS.items()),
)
_FIRST_SYMBOL = 0x4E00


def _normalize_sentence(sentence: str) -> str:
    steps = (*_WORD_REPLACEMENTS, *_SENTENCE_REPLACEMENTS)
    return reduce(lambda text, step: re.sub(*step, text), steps, sentence.lower())


def _apply_replacements(text: Column, steps: Iterable[tuple[str, str]]) -> Column:
    return reduce(lambda column, step: F.regexp_replace(column, *step), steps, text)


def _map_lookup(table: Mapping[str, str], key: Column) -> Column:
    return F.try_element_at(collection_literal(table, "map<string, string>"), key)


def _select_prefilter_keywords(sentences: Iterable[str]) -> list[str]:
    """Select keywords that cover every sentence, so texts without any of them can be skipped."""
    keywords = []
    for sentence in sorted(sentences, key=len):
        if not any(keyword in sentence for keyword in keywords):
            keywords.append(re.sub("(?<=licen).*", "", max(sentence.split(), key=len)))
    return keywords


def _build_sentence_pattern(sentences: Iterable[str]) -> str:
    """Build a regex for normalised sentences, longest first, allowing line breaks between words."""

    def to_pattern(sentence: str) -> str:
        prefix = next(filter(sentence.startswith, _VARIABLE_PARTS), "")
        return _VARIABLE_PARTS.get(prefix, "") + sentence.removeprefix(prefix).replace(
            " ", r"\s"
        )

    return "|".join(map(to_pattern, sorted(sentences, key=len, reverse=True)))


def _encode_sentence_sequence(text: Column, symbols: Mapping[str, str]) -> Column:
    """Encode lower-case text as a symbol sequence, given the symbol of each normalised sentence."""
    parts = F.split(_apply_replacements(text, _TEXT_REPLACEMENTS), _FRAGMENT_END)
    fragments = F.array_remove(
        F.transform(parts, lambda part: _apply_replacements(part, _WORD_REPLACEMENTS)),
        "",
    )
    known_or_other = rf"\G(?:(?:{_HOLDER})??(?:{_GRANT})?({_build_sentence_pattern(symbols)})|.+)(?:\n|\z)"
    matches = F.regexp_extract_all(
        F.array_join(fragments, "\n"), F.lit(known_or_other), 1
    )

    def to_symbol(sentence: Column) -> Column:
        single_line = F.translate(sentence, "\n", " ")
        return F.when(
            sentence != "",
            _map_lookup(
                symbols, _apply_replacements(single_line, _SENTENCE_REPLACEMENTS)
            ),
        )

    has_keyword = reduce(or_, map(text.contains, _select_prefilter_keywords(symbols)))
    return F.when(
        has_keyword, F.array_join(F.transform(matches, to_symbol), "", ".")
    ).otherwise("")


def scan_licenses(
    docs: DataFrame, catalog: LicenseCatalog = COMMON_LICENSES
) -> DataFrame:
    """Scan the full `text` of each row for licences and add three columns.

    - `license_sentences`: the identifiers of the matched sentences, in text order.
    - `licenses`: the distinct licences whose rules match, in text order. If several rules start at
      the same sentence, the one with the most sentences is used, with ties broken by catalog order.
    - `license_category`: the first catalog category that contains a matched licence, or null.

    Null or empty text has no sentences and no licences. Duplicate rows get the same result, and
    empty input returns no rows. Other columns are preserved unless a new column has the same name.
    """
    symbol_by_name = {
        name: chr(_FIRST_SYMBOL + index) for index, name in enumerate(catalog.sentences)
    }
    symbol_by_sentence = {
        _normalize_sentence(variant): symbol_by_name[name]
        for name, variants in catalog.sentences.items()
        for variant in variants
    }
    license_by_sequence = {}
    for rule in sorted(catalog.rules, key=lambda rule: -len(rule.sentences)):
        license_by_sequence.setdefault(
            "".join(symbol_by_name[name] for name in rule.sentences), rule.license
        )
    rules_pattern = "|".join(
        rf"\.{{0,{MAX_RULE_GAP}}}".join(sequence) for sequence in license_by_sequence
    )

    def extract_matches(encoded: Column) -> Column:
        name_by_symbol = {symbol: name for name, symbol in symbol_by_name.items()}
        sentences = F.regexp_extract_all(encoded, F.lit("[^.]"), 0)
        matches = F.regexp_extract_all(encoded, F.lit(rules_pattern), 0)
        licenses = F.transform(
            matches,
            lambda match: _map_lookup(license_by_sequence, F.translate(match, ".", "")),
        )
        return F.struct(
            F.transform(
                sentences, lambda symbol: _map_lookup(name_by_symbol, symbol)
            ).alias("sentences"),
            F.array_distinct(licenses).alias("names"),
        )

    category = first_matching_label(
        (F.arrays_overlap("licenses.names", F.lit(list(license_names))), name)
        for name, license_names in catalog.categories.items()
    )
    encoded = let(
        F.lower("text"),
        lambda text: _encode_sentence_sequence(text, symbol_by_sentence),
    )
    return docs.withColumn("licenses", let(encoded, extract_matches)).withColumns(
        {
            "licenses": F.col("licenses.names"),
            "license_sentences": F.col("licenses.sentences"),
            "license_category": category,
        }
    )
