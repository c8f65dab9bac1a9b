"""Reference license matcher that looks up every span of tokenized fragments in the catalog."""

import re
from itertools import accumulate, pairwise

from tickertone.llm.license_rules import COMMON_LICENSES
from tickertone.llm.licenses import MAX_RULE_GAP

STOP_WORDS = {"the", "a", "an", "v", "version", "license", "international", "unported"}
GRANT_VERBS = {"licensed", "released", "distributed", "published", "available"}
NEGATION_AND_CONDITION_WORDS = set(
    "not no none nothing never neither nor t if unless whether".split()
)
SPDX_TAG = "spdx-license-identifier:"
FRAGMENT_END = re.compile(r"""[.!?;:]["')]?\s|[()]""")
# Exceeds the word count, and therefore the fragment count, of every catalog sentence.
MAX_RUN_LENGTH = 100


def words_of(fragment):
    tokens = re.findall(
        r"[^\W_]+", re.sub(r"v(\d)", r" \1", fragment.replace("licenc", "licens"))
    )
    return [
        word
        for previous, word in pairwise(["", *tokens])
        if word not in STOP_WORDS and not (word == "0" and previous[-1:].isdigit())
    ]


def normalize_sentence(words):
    """Return the sentence as a tuple of words with its variable parts removed."""
    if words[:3] == ["under", "terms", "of"]:
        return ("under", *words[3:])
    if words[:3] == ["neither", "name", "of"] and "nor" in words:
        return ("neither", "name", *words[words.index("nor") :])
    return tuple(words)


KNOWN_SENTENCES = {
    normalize_sentence(words_of(wording.lower().removeprefix("licensed "))): name
    for name, wordings in COMMON_LICENSES.sentences.items()
    for wording in wordings
}
SENTENCE_START_WORDS = {sentence[0] for sentence in KNOWN_SENTENCES}


def split_lines(text):
    buffer = ""
    for line in re.split("[\r\n]", text.lower()):
        buffer = f"{buffer} {line}"
        if not re.search(r"(\b(not|nor|never|no longer)|n['’]t)[^\w.!?;:]*$", buffer):
            prefix, tag, expression = buffer.partition(SPDX_TAG)
            first, *rest = re.split(" or | and | with ", expression)
            yield from (prefix + tag + first, *(f"{tag} {operand}" for operand in rest))
            buffer = ""
    yield buffer


def split_fragments(text):
    parts = (part for line in split_lines(text) for part in FRAGMENT_END.split(line))
    return [words for words in map(words_of, parts) if words]


def is_valid_sentence_start(position, words, first_fragment):
    """Check whether a license sentence can start at `position`.

    Any preceding words must be a copyright holder or a grant verb with an optional subject,
    starting in `first_fragment`.
    """

    def is_copyright_holder(end):
        return 0 < end < len(first_fragment) and bool(
            re.fullmatch(r"copyright|[12]\d{3}", words[0])
        )

    if position == 0:
        return True
    if NEGATION_AND_CONDITION_WORDS.intersection(words[:position]):
        return False
    if words[position] != "under":
        return is_copyright_holder(position)
    verb_index = position - 1
    has_subject = 0 < verb_index <= len(first_fragment) and words[verb_index - 1] in (
        "is",
        "are",
    )
    return words[verb_index] in GRANT_VERBS and (
        verb_index == 0 or has_subject or is_copyright_holder(verb_index)
    )


def match_leading_sentence(fragments):
    """Return the leading catalog sentence's name (or None) and the number of fragments consumed."""
    words = [word for fragment in fragments for word in fragment]
    first_fragment = fragments[0]
    fragment_ends = list(enumerate(accumulate(map(len, fragments)), 1))
    for position, word in enumerate(words[: len(first_fragment) + 2]):
        if word in SENTENCE_START_WORDS and is_valid_sentence_start(
            position, words, first_fragment
        ):
            for consumed, end in reversed(fragment_ends):
                if name := KNOWN_SENTENCES.get(normalize_sentence(words[position:end])):
                    return name, consumed
    return None, 1


def detect_licenses(text):
    """Return the matched sentence names, licenses and license category for `text`."""
    fragments, sentence_names, gaps, position = split_fragments(text or ""), [], [0], 0
    while position < len(fragments):
        name, consumed = match_leading_sentence(
            fragments[position : position + MAX_RUN_LENGTH]
        )
        position += consumed
        if name:
            sentence_names.append(name)
            gaps.append(0)
        else:
            gaps[-1] += 1

    def matches_rule(rule, start):
        end = start + len(rule.sentences)
        within_max_gap = max(gaps[start + 1 : end], default=0) <= MAX_RULE_GAP
        return tuple(sentence_names[start:end]) == rule.sentences and within_max_gap

    licenses, position = {}, 0
    while position < len(sentence_names):
        matching_rules = [
            rule for rule in COMMON_LICENSES.rules if matches_rule(rule, position)
        ]
        if rule := max(
            matching_rules, key=lambda rule: len(rule.sentences), default=None
        ):
            licenses[rule.license] = True
        position += len(rule.sentences) if rule else 1
    categories = (
        name
        for name, members in COMMON_LICENSES.categories.items()
        if licenses.keys() & members
    )
    return sentence_names, list(licenses), next(categories, None)
