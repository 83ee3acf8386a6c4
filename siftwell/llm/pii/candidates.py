"""Candidate span generation and feature extraction for the PII classifier.

Rule-based spans match a strict format and pass its validation; they are always reported. The candidate patterns favor
recall: they also match order numbers, times and prices, often as several kinds at once. Every pattern is written
to run in linear time on any input.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

RULE_BASED_KINDS = ("email", "ip", "card", "phone")
KINDS = (*RULE_BASED_KINDS, "national_id", "iban", "birth_date", "address", "secret")
# Context keywords indicate a kind of PII; negative keywords indicate a likely false positive.
CONTEXT_KEYWORDS = {
    "email": "contact email mail reach write",
    "ip": "client host ip ipv6 login",
    "card": "amex card cc credit debit mastercard visa",
    "phone": "call cell dial fax mobile phone ring tel telefon telephone téléphone teléfono whatsapp",
    "national_id": "insurance passport security social ssn taxpayer",
    "iban": "account bank iban konto transfer wire",
    "birth_date": "birth birthday born dob geboren nacido né née",
    "address": "address deliver home lives moved resides ship",
    "secret": "apikey authorization bearer credential key passwd password secret token",
}
NEGATIVE_KEYWORDS = """build checksum commit digest invoice isbn item order part population price published serial sku ticket
    total version"""
FEATURE_LIMIT = 63

_CONTEXT_KEYWORD_SETS = {
    kind: frozenset(words.split()) for kind, words in CONTEXT_KEYWORDS.items()
}
_NEGATIVE_KEYWORD_SET = frozenset(NEGATIVE_KEYWORDS.split())
_CONTEXT_CHARACTERS = 48
_DIGIT = re.compile("[0-9]")
_GROUP = re.compile(r"[^\W_]+")
# Letter/digit and lowercase-to-uppercase transitions are rare in words but frequent in random keys.
_CHAR_CLASS_TRANSITION = re.compile(
    "[0-9](?=[A-Za-z])|[a-z](?=[0-9A-Z])|[A-Z](?=[0-9])"
)
# API key prefixes of widely used services, as documented by their providers.
_KEY_PREFIX = re.compile("AIza|AKIA|gh[oprsu]_|glpat-|[rs]k_live_|xox[abp]-")
_GLUED_BEFORE, _GLUED_AFTER = re.compile(r"(?:[\w$€£#=/]|\w[.,-])\Z"), re.compile(
    r"[\w%/]|[.,:-]\w"
)
# The domain is optional so that a local part without one is consumed in a single match rather than rescanned.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_ANY_EMAIL = re.compile(r"(?<![\w.%+-])[\w.%+-]++@[\w-]++(?:\.[\w-]++)*+")
_OBFUSCATED_EMAIL_HINT = re.compile(r"at[\])]| dot |\[dot\]")
_OBFUSCATED_EMAIL = re.compile(
    r"(?<![\w.+-])[\w.+-]++(?: ?[\[(]at[\])] ?| at )[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?| dot )[\w-]++)++"
)
_DIGIT_GROUPS = re.compile(r"\(?[0-9](?:[ ().-]{0,2}[0-9])++")
_DIGIT_COUNTS_BY_KIND = {
    "phone": range(7, 16),
    "card": range(12, 20),
    "national_id": range(8, 12),
}
_NUMERIC_PATTERNS = {
    "ip": re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}"),
    "iban": re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"),
    "birth_date": re.compile(
        r"\b(?:[0-9]{1,4}[./-][0-9]{1,2}[./-][0-9]{2,4}|[0-9]{1,2} [A-Z][a-z]{2,8} [0-9]{4})\b"
    ),
    "address": re.compile(
        r"\b[0-9]{1,5} (?:[A-Z][a-z]{1,20} ){1,3}(?:Avenue|Boulevard|Drive|Lane|Road|Street|Way)\b"
    ),
    "secret": re.compile(
        r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{20,}+(?:\.[A-Za-z0-9_-]{20,}+)*+={0,2}"
    ),
}


class Span(NamedTuple):
    """A PII span with its kind and code point offsets; the end is exclusive."""

    kind: str
    start: int
    end: int


def find_rule_based_spans(text: str) -> Iterator[Span]:
    """Find the leftmost non-overlapping matches for each kind and yield those that pass validation."""
    if "@" in text:
        yield from (
            Span("email", *match.span()) for match in _EMAIL.finditer(text) if match[1]
        )
    if not _DIGIT.search(text):
        return
    for match in _IP.finditer(text):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            yield Span("ip", *match.span())
    for match in _CARD.finditer(text):
        if 12 <= len(digits := _DIGIT.findall(match[0])) <= 19 and passes_luhn(digits):
            yield Span("card", *match.span())
    for match in _PHONE.finditer(text):
        if 9 <= len(_DIGIT.findall(match[0])) <= 15:
            yield Span("phone", *match.span())


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield all candidate spans for the classifier; spans may overlap."""
    if "@" in text:
        yield from (Span("email", *match.span()) for match in _ANY_EMAIL.finditer(text))
    if _OBFUSCATED_EMAIL_HINT.search(text):
        yield from (
            Span("email", *match.span()) for match in _OBFUSCATED_EMAIL.finditer(text)
        )
    if not _DIGIT.search(text):
        return
    for match in _DIGIT_GROUPS.finditer(text):
        n_digits = len(_DIGIT.findall(match[0]))
        yield from (
            Span(kind, *match.span())
            for kind, counts in _DIGIT_COUNTS_BY_KIND.items()
            if n_digits in counts
        )
    for kind, pattern in _NUMERIC_PATTERNS.items():
        yield from (Span(kind, *match.span()) for match in pattern.finditer(text))


def features(text: str, span: Span) -> list[int]:
    """Encode a span's kind, format and context as integer features from 0 to ``FEATURE_LIMIT``."""
    value = text[span.start : span.end]
    digits = _DIGIT.findall(value)
    group_lengths = [len(group) for group in _GROUP.findall(value)] or [0]
    checksum_valid = (
        passes_iban_check(value)
        if span.kind == "iban"
        else span.kind == "card" and passes_luhn(digits)
    )
    format_features = [
        len(value),
        len(digits),
        len(set(digits)),
        len(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        max(group_lengths),
        checksum_valid,
    ]
    format_features += [
        value.count(separator) for separator in (" ", "-", ".", "(", "[", "::", "dot")
    ]
    format_features += [
        len(_CHAR_CLASS_TRANSITION.findall(value)),
        bool(_KEY_PREFIX.match(value)),
    ]
    left_context = text[max(span.start - _CONTEXT_CHARACTERS, 0) : span.start]
    words = _GROUP.findall(left_context.lower())[::-1]
    context_features = [
        _keyword_proximity(words, _CONTEXT_KEYWORD_SETS[span.kind]),
        _keyword_proximity(words, _NEGATIVE_KEYWORD_SET),
    ]
    context_features += [
        bool(_GLUED_BEFORE.search(left_context[-2:])),
        bool(_GLUED_AFTER.match(text, span.end)),
    ]
    return [
        min(int(feature), FEATURE_LIMIT)
        for feature in [
            *(span.kind == kind for kind in KINDS),
            *format_features,
            *context_features,
        ]
    ]


def passes_luhn(digits: list[str] | str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    numbers = [int(digit) for digit in reversed(digits)]
    return (
        sum(numbers[::2]) + sum(sum(divmod(2 * number, 10)) for number in numbers[1::2])
    ) % 10 == 0


def passes_iban_check(value: str) -> bool:
    """Return whether the value passes the IBAN mod-97 checksum."""
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def _keyword_proximity(words: list[str], keywords: frozenset[str]) -> int:
    """Score the nearest keyword from 4 (first word) to 1 (fourth word), or 0 if none is among the first four."""
    return next(
        (4 - distance for distance, word in enumerate(words[:4]) if word in keywords), 0
    )
