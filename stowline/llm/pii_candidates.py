"""Rule-based PII matching, candidate generation and feature extraction.

Every pattern runs in time linear in the text length, even on long runs of letters or digits.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import regex

# Rule-based kinds are detected by a regex plus validation. Learned kinds are classified by the
# model: obfuscated email addresses, IPv6 addresses, other card and phone number formats, social
# security numbers, bank accounts, and keys or passwords.
RULE_BASED_KINDS = ("email", "ip", "card", "phone")
LEARNED_KINDS = ("mailbox", "host", "payment", "telephone", "ssn", "iban", "secret")
KINDS = RULE_BASED_KINDS + LEARNED_KINDS

# Texts that do not match this pattern contain no spans of any kind and can be skipped.
PREFILTER_PATTERN = r"[0-9@]|(?i:[ (\[]dot[ )\]]|[(\[]at[)\]])"

# A match starts at the beginning of a run of local-part characters, or where the last match ended.
EMAIL = regex.compile(
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_AT = r"(?: ?[(\[]at[)\]] ?| at | ?@ ?)"
_DOT = r"(?: ?[(\[]dot[)\]] ?| dot |\.)"
OBFUSCATED_EMAIL_HINT = re.compile(r"[ (\[]dot[ )\]]|[(\[]at[)\]]| @|@ ", re.IGNORECASE)
OBFUSCATED_EMAIL = re.compile(
    rf"(?<![\w.+-])[\w.+-]{{1,64}}+{_AT}[\w-]{{1,63}}+(?:{_DOT}[\w-]{{2,63}}+){{1,4}}",
    re.IGNORECASE,
)
DIGIT = re.compile("[0-9]")
DIGIT_GROUP = re.compile(r"\([0-9]++\)|\+?[0-9]++")
IPV6_ADDRESS = re.compile(
    r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"
)
IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
SECRET_KEY = re.compile(r"[A-Za-z0-9_+/-]{8,}+={0,2}")
# Maximum distance in characters a candidate extends from a digit, and maximum digit groups in one.
REACH, MOST_GROUPS = 256, 7

# Context keywords that indicate each kind, and negative keywords that indicate a false positive.
CONTEXT_KEYWORDS = {
    "mailbox": "email e-mail mail contact write reach",
    "host": "ip ipv6 address host client server login",
    "payment": "card visa mastercard amex credit debit karte carte tarjeta",
    "telephone": "phone tel telephone call mobile cell fax telefon téléphone teléfono",
    "ssn": "ssn social security taxpayer",
    "iban": "iban account bank transfer konto compte cuenta",
    "secret": "token key secret password passwd bearer authorization credential",
}
NEGATIVE_KEYWORDS = """order invoice isbn serial version build commit checksum sha md5 ticket tracking
    item part total price date score figure id uuid revision"""
_CONTEXT_KEYWORD_SETS = {
    kind: frozenset(words.split()) for kind, words in CONTEXT_KEYWORDS.items()
}
_NEGATIVE_KEYWORD_SET = frozenset(NEGATIVE_KEYWORDS.split())
CONTEXT_CHARACTERS = 40
LETTERS = re.compile(r"[^\W\d_]+")
DATE = re.compile(r"(?:19|20)\d\d([-./])\d\d?\1\d\d?|\d\d?([-./])\d\d?\2(?:19|20)\d\d")

# The most common format of each learned kind.
COMMON_FORMATS = {
    "mailbox": re.compile(
        r".*\W(?:com|org|net|edu|gov|info|io|de|fr|es|uk)", re.IGNORECASE
    ),
    "host": re.compile(r"(?:\w{1,4}:){7}\w{1,4}|\w{4}(?::\w{1,4})*::[\w:]+"),
    "payment": re.compile(
        r"[2-6]\d{3}([ .-]?)(?:\d{4}\1\d{4}\1\d{1,4}|\d{6}\1\d{4,5})"
    ),
    "telephone": re.compile(
        r"(\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|0\d{1,4}([ ./-]\d{2,8})+"
    ),
    "ssn": re.compile(r"\d{3}([ -])\d\d\1\d{4}"),
    "iban": re.compile(r"(?:DE|FR|ES|GB|IT|NL|BE|CH|AT|PL).*"),
    "secret": re.compile(r"(?:AKIA|ASIA|AIza|gh[opsu]_|sk[-_]|xox[abp]-).{12,}"),
}
NUM_FEATURES = 26


class Span(NamedTuple):
    """A range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def find_rule_based_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each rule-based kind that pass validation."""
    matches = {
        "email": EMAIL.finditer(text) if "@" in text else (),
        "ip": (
            match
            for match in IP.finditer(text)
            if all(map(_is_octet, match[0].split(".")))
        ),
        "card": (
            match
            for match in CARD.finditer(text)
            if _is_card(_extract_digits(match[0]))
        ),
        "phone": (
            match
            for match in PHONE.finditer(text)
            if 8 <= len(_extract_digits(match[0])) <= 15
        ),
    }
    return [
        Span(kind, *match.span())
        for kind in RULE_BASED_KINDS
        for match in matches[kind]
    ]


def generate_candidates(text: str) -> Iterator[Span]:
    """Yield candidate spans for the learned kinds. They overlap, and most are false positives."""
    if OBFUSCATED_EMAIL_HINT.search(text):
        yield from (
            Span("mailbox", *match.span()) for match in OBFUSCATED_EMAIL.finditer(text)
        )
    for window in _find_digit_windows(text):
        yield from _generate_digit_candidates(text, *window)
        for kind, pattern in (
            ("host", IPV6_ADDRESS),
            ("iban", IBAN),
            ("secret", SECRET_KEY),
        ):
            for match in pattern.finditer(text, *window):
                if DIGIT.search(match[0]) and (
                    kind != "secret" or LETTERS.search(match[0])
                ):
                    yield Span(kind, *match.span())


def extract_features(text: str, span: Span) -> list[float]:
    """Return the ``NUM_FEATURES`` values that describe a candidate's format and context."""
    kind, start, end = span
    value = text[start:end]
    digits = _extract_digits(text[start:end])
    group_lengths = [len(group) for group in re.findall(r"[^\W_]+", value)] or [0]
    char_freqs = [count / len(value) for count in Counter(value).values()]
    left_context = text[max(0, start - CONTEXT_CHARACTERS) : start]
    right_context = text[end : end + CONTEXT_CHARACTERS]
    words_before = LETTERS.findall(left_context.lower())[::-1]
    return [
        *(kind == learned_kind for learned_kind in LEARNED_KINDS),
        len(value),
        len(digits),
        len(digits) / len(value),
        sum(map(str.isupper, value)) / len(value),
        len(group_lengths),
        min(group_lengths),
        max(group_lengths),
        len(set(re.findall(r"[\W_]", value))),
        -sum(freq * math.log2(freq) for freq in char_freqs),
        bool(COMMON_FORMATS[kind].fullmatch(value)),
        (
            passes_mod_97(value)
            if kind == "iban"
            else kind == "payment" and passes_luhn(digits)
        ),
        bool(DATE.match(value)),
        bool(re.fullmatch("[0-9A-Fa-f-]+", value)),
        _keyword_proximity(words_before, _CONTEXT_KEYWORD_SETS[kind]),
        _keyword_proximity(words_before, _NEGATIVE_KEYWORD_SET),
        _keyword_proximity(
            LETTERS.findall(right_context.lower()), _CONTEXT_KEYWORD_SETS[kind]
        ),
        left_context.rstrip(" \"'").endswith((":", "=")),
        _adjacency_score(left_context[::-1]),
        _adjacency_score(right_context),
    ]


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(account: str) -> bool:
    account = account.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in account[4:] + account[:4])) % 97 == 1
    )


def _extract_digits(value: str) -> str:
    return "".join(DIGIT.findall(value))


def _is_octet(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def _is_card(digits: str) -> bool:
    return 16 <= len(digits) <= 19 and passes_luhn(digits)


def _find_digit_windows(text: str) -> list[list[int]]:
    """Return the disjoint ranges of ``text`` that are within ``REACH`` characters of a digit."""
    windows = []
    for match in re.finditer("[0-9]+", text):
        if windows and match.start() - REACH <= windows[-1][1]:
            windows[-1][1] = match.end() + REACH
        else:
            windows.append([max(0, match.start() - REACH), match.end() + REACH])
    return windows


def _generate_digit_candidates(text: str, start: int, end: int) -> Iterator[Span]:
    """Yield each run of adjacent digit groups whose digit count fits a phone, SSN or card number."""
    run, run_end = [], -1
    for group in DIGIT_GROUP.finditer(text, start, end):
        if not run or text[run_end : group.start()] not in ("", " ", "-", ".", "/"):
            run = []
        run = [(group.start(), len(_extract_digits(group[0]))), *run][:MOST_GROUPS]
        run_end = group.end()
        total_digits = 0
        for group_start, group_digits in run:
            total_digits += group_digits
            for kind, min_digits, max_digits in (
                ("telephone", 7, 15),
                ("ssn", 9, 9),
                ("payment", 13, 19),
            ):
                if min_digits <= total_digits <= max_digits:
                    yield Span(kind, group_start, run_end)


def _keyword_proximity(words: list[str], cues: frozenset[str]) -> float:
    return next(
        (1 / distance for distance, word in enumerate(words, 1) if word in cues), 0.0
    )


def _adjacency_score(context: str) -> int:
    """Score how likely a span is part of a longer token, given ``context`` read outward from it.

    Returns 2 if a letter or digit is directly adjacent, 1 if the token continues after a
    separator, and 0 otherwise.
    """
    if context[:1].isalnum():
        return 2
    return int(bool(re.match(r" ?[-./:()]? ?[0-9]|[-_/]\w", context)))
