"""Candidate PII span extraction, and the regex, gazetteer and context labeling functions that vote on the spans."""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

FOR, ABSTAIN, AGAINST = 1, 0, -1

# A well-formed span of a base kind is always reported. Other kinds depend on the classifier's score.
BASE_KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = (
    "spelled_email",
    "ipv6",
    "local_phone",
    "national_id",
    "iban",
    "secret",
    "name",
    "address",
    "date",
)
KINDS = BASE_KINDS + ADDED_KINDS

# Number of characters before a span to search for cue words.
CONTEXT_CHARS = 40

MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++")
SPELLED_AT_DOMAIN = re.compile(
    r"[\[(]at[\])] ?[A-Za-z0-9-]+(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]+)++"
)
DIGIT = re.compile(r"[0-9]")

# Only applied to texts containing a digit, which skips most texts. A capture group, if present, is the span.
NUMERIC_PATTERNS = [
    (kind, re.compile(pattern))
    for kind, pattern in [
        ("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
        ("card", r"[0-9](?:[ -]?[0-9]){11,}+"),
        ("phone", r"\+[0-9][ ().0-9-]+[0-9]"),
        (
            "local_phone",
            r"[(0-9](?<![0-9].)(?:[0-9]{3}\) ?|[0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        ),
        (
            "local_phone",
            r"0(?<![0-9].)[1-9][0-9]{0,3}(?:[ /-][0-9]{2,8}){1,4}(?![0-9])",
        ),
        ("national_id", r"[0-9](?<![0-9].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9])"),
        ("iban", r"[A-Z][A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?"),
        ("secret", r"(?:AKIA|ASIA|AIza|gh[pousr]_|xox[abp]-|sk[-_])[A-Za-z0-9_-]{16,}"),
        ("address", r"[0-9](?<![0-9].)[0-9]{0,4}(?: [A-Z][a-z]+){2,4}"),
        (
            "date",
            r"[0-9](?<![0-9].)(?:[0-9]{3}-[0-9]{2}-[0-9]{2}|[0-9]?[./][0-9]{1,2}[./][0-9]{4})(?![0-9])",
        ),
    ]
]
IPV6_TAIL = re.compile(r":(?:[0-9A-Fa-f]{0,4}:){1,6}[0-9A-Fa-f]{1,4}")
ASSIGNED_VALUE = re.compile(
    r"""[=:] ?["']?((?=[^\s0-9]{0,40}[0-9])[A-Za-z0-9_][A-Za-z0-9_+/!#$%-]{7,})"""
)
# Two or three capitalised words, or up to three after a title.
NAME = re.compile(
    r"[A-Z](?:(?:(?<=M)(?:rs?|s|me)|(?<=[DS])ra?|(?<=P)rof)\.? ([A-Z][a-zà-ÿ]+(?: [A-Z][a-zà-ÿ]+){0,2})"
    r"|[a-zà-ÿ]++(?: [A-Z][a-zà-ÿ]+){1,2})"
)


def _words(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Gazetteers: common given names in English, French, German and Spanish; street suffixes; organisation and licence
# terms; common top-level domains; payment card and API key prefixes.
GIVEN_NAMES = _words(
    """alice ana andrea andrew anna anne antonio barbara bob carlos carmen charles claire daniel david elena elizabeth
    emily emma francisco françois george hans isabel james jane javier jean jennifer jessica john josé joseph juan
    julia karen klaus laura linda luis lukas manuel maria marie mary michael michel monika nathalie nicolas olivia
    patricia paul peter pierre richard robert sabine sarah sophie stefan susan thomas ursula william wolfgang"""
)
STREET_WORDS = _words(
    "ave avenue blvd boulevard court drive lane place rd road square street terrace way"
)
ORGANISATION_WORDS = _words(
    "apache commons company corporation foundation general inc institute license policy public reserved university"
)
TOP_LEVEL_DOMAINS = _words(
    "at au be br ca ch cn co com de edu es eu fr gov in info io it jp mx net nl org ru uk us"
)
CARD_PREFIXES = (
    "34",
    "35",
    "37",
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6011",
    "62",
    "65",
)
KEY_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "gho_",
    "ghp_",
    "ghr_",
    "ghs_",
    "ghu_",
    "sk-",
    "sk_",
    "xoxa-",
    "xoxb-",
    "xoxp-",
)
LOCAL_NETWORKS = ("0.", "10.", "127.", "192.168.", "255.")

# Cue words preceding a span: positive cues for each kind, and negative cues that apply to all kinds.
_MAIL_CUES = _words("contact correo courriel email mail mailto write")
_NETWORK_CUES = _words("address client host ip ipv login server")
_PHONE_CUES = _words("call cell fax mobile phone tel telefon teléfono téléphone")
CUES = {
    "email": _MAIL_CUES,
    "ip": _NETWORK_CUES,
    "card": _words("amex card carte credit debit karte mastercard tarjeta visa"),
    "phone": _PHONE_CUES,
    "spelled_email": _MAIL_CUES,
    "ipv6": _NETWORK_CUES,
    "local_phone": _PHONE_CUES,
    "national_id": _words("security social ssn taxpayer"),
    "iban": _words("account bank compte cuenta iban konto"),
    "secret": _words("apikey auth bearer key passwd password pwd secret token"),
    "name": _words(
        "author dear dr dra frau herr mme mr mrs ms name patient prof signed sr sra"
    ),
    "address": _words("address deliver lives resides ship"),
    "date": _words("birth birthday born dob geboren"),
}
NEGATIVE_CUES = _words(
    "build checksum commit doi invoice isbn order release serial sha sku version"
)
CUE_WORD = re.compile(r"[^\W\d_]+")


class Candidate(NamedTuple):
    kind: str
    start: int
    end: int
    value: str
    before: str
    after: str

    @property
    def is_base(self) -> bool:
        return self.kind in BASE_KINDS and vote_on_format(self) == FOR


def candidates(text: str) -> Iterator[Candidate]:
    """Yield every candidate PII span. All searches run in time linear in the text length."""
    for kind, start, end in dict.fromkeys(_find_candidate_spans(text)):
        yield Candidate(
            kind,
            start,
            end,
            text[start:end],
            text[max(start - CONTEXT_CHARS, 0) : start],
            text[end : end + 2],
        )


def _find_candidate_spans(text: str) -> Iterator[tuple[str, int, int]]:
    if "@" in text:
        yield from (
            ("email", *offsets)
            for offsets in _match_with_prefix(text, AT_DOMAIN, MAILBOX_CHARACTERS)
        )
    if "]" in text or ")" in text:
        spelled_emails = _match_with_prefix(
            text, SPELLED_AT_DOMAIN, MAILBOX_CHARACTERS, gap=" "
        )
        yield from (("spelled_email", *offsets) for offsets in spelled_emails)
    if any(digit in text for digit in string.digits):
        for kind, pattern in NUMERIC_PATTERNS:
            yield from ((kind, *match.span()) for match in pattern.finditer(text))
        yield from (
            ("ipv6", *offsets)
            for offsets in _match_with_prefix(text, IPV6_TAIL, string.hexdigits)
        )
        yield from (
            ("secret", *match.span(1)) for match in ASSIGNED_VALUE.finditer(text)
        )
    for match in NAME.finditer(text):
        start, end = match.span(match.lastindex or 0)
        first, *rest = text[start:end].lower().split()
        # The first word may be capitalised only because it starts a sentence.
        skip_first = (
            rest
            and first not in GIVEN_NAMES
            and (rest[0] in GIVEN_NAMES or first in CUES["name"])
        )
        yield "name", start + len(first) + 1 if skip_first else start, end


def _match_with_prefix(
    text: str, suffix_pattern: re.Pattern, prefix_chars: str, gap: str = ""
) -> Iterator[tuple[int, int]]:
    """Yield leftmost non-overlapping spans matching a run of `prefix_chars`, an optional `gap`, and `suffix_pattern`.

    The suffix is matched first because searching for the prefix would rescan from every letter of every word.
    """
    min_start = 0
    for match in suffix_pattern.finditer(text):
        before = text[min_start : match.start()].removesuffix(gap)
        prefix_offset = len(before.rstrip(prefix_chars))
        if prefix_offset < len(before):
            yield min_start + prefix_offset, match.end()
            min_start = match.end()
        else:
            min_start = match.start()


def vote_on_format(span: Candidate) -> int:
    """Regex labeler: validate the length, value ranges and check digits for the span's kind."""
    digits = "".join(DIGIT.findall(span.value))
    match span.kind:
        case "email" | "spelled_email":
            is_valid = True
        case "ip":
            is_valid = all(
                (len(stripped := octet.lstrip("0")), stripped) <= (3, "255")
                for octet in span.value.split(".")
            )
        case "card":
            is_valid = 12 <= len(digits) <= 19 and _passes_luhn(digits)
        case "phone" | "local_phone":
            is_valid = 9 <= len(digits) <= 15
        case "ipv6":
            is_valid = _is_ipv6(span.value)
        case "national_id":
            is_valid = not re.match(r"000|666|9|...00|.....0000", digits)
        case "iban":
            compact = span.value.replace(" ", "")
            is_valid = (
                int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4]))
                % 97
                == 1
            )
        case _:
            return ABSTAIN
    return FOR if is_valid else AGAINST


def vote_on_variety(span: Candidate) -> int:
    """Regex labeler: vote against repeated characters or words, which indicate placeholder or filler text."""
    return AGAINST if re.search(r"(\w)\1{6}|^([^\W\d]+) \2\b", span.value) else ABSTAIN


def vote_by_gazetteer(span: Candidate) -> int:
    words = CUE_WORD.findall(span.value.lower())
    match span.kind:
        case "email" | "spelled_email" if words and words[-1] in TOP_LEVEL_DOMAINS:
            return FOR
        case "ip" if span.value.startswith(LOCAL_NETWORKS):
            return AGAINST
        case "card":
            return FOR if span.value.startswith(CARD_PREFIXES) else AGAINST
        case "secret" if span.value.startswith(KEY_PREFIXES):
            return FOR
        case "name" | "address" if not ORGANISATION_WORDS.isdisjoint(words):
            return AGAINST
        case "name" if words[0] in GIVEN_NAMES:
            return FOR
        case "address" if not STREET_WORDS.isdisjoint(words[1:]):
            return FOR
    return ABSTAIN


def vote_by_cue_words(span: Candidate) -> int:
    """Context labeler: vote using the nearest cue among the three words before the span."""
    for word in CUE_WORD.findall(span.before.lower())[:-4:-1]:
        if word in CUES[span.kind]:
            return FOR
        if word in NEGATIVE_CUES:
            return AGAINST
    return ABSTAIN


def vote_on_edges(span: Candidate) -> int:
    """Context labeler: vote against spans embedded in a longer word or number."""
    is_embedded = re.search(r"(?:\w|[0-9][.-])\Z", span.before[-2:]) or re.match(
        r"\w|[.-][0-9]", span.after
    )
    return AGAINST if is_embedded else ABSTAIN


LABELERS: dict[str, Callable[[Candidate], int]] = {
    "format": vote_on_format,
    "variety": vote_on_variety,
    "gazetteer": vote_by_gazetteer,
    "cue_words": vote_by_cue_words,
    "edges": vote_on_edges,
}


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True
