"""PII span detection and the weak-supervision labeling functions that vote on each candidate span.

A vote is 1 for PII, -1 for not PII and 0 to abstain. Individual labelers may be noisy: `pii` learns a weight
for each of them.
"""

import ipaddress
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "iban", "secret", "name", "address")

# Gazetteers: common email TLDs, card issuer and access key prefixes, IBAN country codes,
# given names, titles and street suffixes.
EMAIL_TLDS = (
    "com",
    "org",
    "net",
    "edu",
    "gov",
    "info",
    "io",
    "de",
    "es",
    "fr",
    "it",
    "nl",
    "uk",
)
CARD_ISSUERS = ("34", "35", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
KEY_PREFIXES = (
    "AKIA",
    "AIza",
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)
IBAN_COUNTRIES = (
    "AT",
    "BE",
    "CH",
    "DE",
    "DK",
    "ES",
    "FI",
    "FR",
    "GB",
    "HU",
    "IE",
    "IT",
    "NL",
    "NO",
    "PL",
    "PT",
    "SE",
)
GIVEN_NAMES = (
    "Alice Anna Barbara Carlos Carmen Charles Daniel David Elizabeth Emma Hans James Jane Jean Jennifer John José "
    "Juan Julia Klaus Laura Linda Maria Marie Mary Michael Patricia Paul Peter Pierre Richard Robert Sarah Sophie "
    "Susan Thomas William"
).split()
TITLES = ("Dr", "Frau", "Herr", "Mme", "Mr", "Mrs", "Ms", "Prof", "Sr", "Sra")
STREET_SUFFIXES = ("Avenue", "Boulevard", "Drive", "Lane", "Road", "Street")

_CONTEXT_CHARS = 40
_LOCAL_PART_CHARS = frozenset(
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Prefilter: every IP, card or phone number lies within one match, so their patterns can skip the rest of the text.
_NUMERIC_PATTERN = re.compile(r"[0-9+][ ().0-9+-]{6,}")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A range of code points from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class Candidate:
    """A span's text and its lowercased context on the same line."""

    kind: str
    value: str
    before: str
    after: str

    @classmethod
    def at(cls, text: str, span: Span) -> "Candidate":
        before = text[max(0, span.start - _CONTEXT_CHARS) : span.start].rpartition(
            "\n"
        )[2]
        after = text[span.end : span.end + _CONTEXT_CHARS].partition("\n")[0]
        return cls(
            span.kind, text[span.start : span.end], before.lower(), after.lower()
        )


def find_base_spans(text: str) -> Iterator[Span]:
    """Yield spans that count as PII without voting: for each kind, the leftmost matches that pass validation."""
    prev_end = 0
    for match in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = match.start()
        while start > prev_end and text[start - 1] in _LOCAL_PART_CHARS:
            start -= 1
        if start < match.start():
            prev_end = match.end()
            yield Span("email", start, match.end())

    checks = (
        ("ip", _IP_PATTERN, _has_valid_octets),
        (
            "card",
            _CARD_PATTERN,
            lambda value: 14 <= len(_extract_digits(value)) <= 19
            and _passes_luhn(value),
        ),
        (
            "phone",
            _PHONE_PATTERN,
            lambda value: 10 <= len(_extract_digits(value)) <= 15,
        ),
    )
    for numeric_match in _NUMERIC_PATTERN.finditer(text):
        for kind, pattern, is_valid in checks:
            matches = pattern.finditer(text, *numeric_match.span())
            yield from (
                Span(kind, *match.span()) for match in matches if is_valid(match[0])
            )


_AT = r"(?:@| ?[\[(](?:at|AT)[\])] ?)"
_DOT = r"(?:\.| ?[\[(](?:dot|DOT)[\])] ?)"
_CAPITALISED_WORD_PATTERN = r"[A-ZÀ-Þ][a-zß-ÿ]++"
_TITLE_PATTERN = rf"(?:{'|'.join(TITLES)})\.?"

# Permissive patterns for each kind, grouped under a cheap prefilter that skips most lines.
_CANDIDATE_PATTERNS = [
    (r"[@\[(]", {"email": rf"(?<![\w.%+-])[\w.%+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)++"}),
    (
        r":[0-9a-fA-F]{0,4}:",
        {"ip": r"(?<![\w:])(?:[0-9a-fA-F]{0,4}:){2,7}[0-9a-fA-F]{1,4}(?![\w:])"},
    ),
    (
        r"[0-9]",
        {
            "card": r"(?<![0-9])[0-9](?:[ .-]?[0-9]){12,18}(?![0-9])",
            "phone": r"(?<![\w+.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{2,8}(?:[ .-][0-9]{2,4}){0,3}(?![0-9])",
            "national_id": r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
            "iban": r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
            "secret": r"(?<![\w+-])(?=[A-Za-z_+-]*+[0-9])(?=[0-9_+-]*+[A-Za-z])[A-Za-z0-9_+-]{20,}+={0,2}",
            "address": rf"\b[0-9]{{1,5}}(?: {_CAPITALISED_WORD_PATTERN}){{1,3}} (?:{'|'.join(STREET_SUFFIXES)}|Ave|Rd)\b",
        },
    ),
    (
        rf" (?<=[a-zß-ÿ] )[A-ZÀ-Þ]|{'|'.join(rf' (?<={title}[.] )' for title in TITLES)}",
        {
            "name": rf"\b(?:{_TITLE_PATTERN}|{'|'.join(GIVEN_NAMES)})(?: {_CAPITALISED_WORD_PATTERN}){{1,2}}"
        },
    ),
]
_COMPILED_CANDIDATE_PATTERNS = [
    (
        re.compile(prefilter),
        {kind: re.compile(pattern) for kind, pattern in patterns.items()},
    )
    for prefilter, patterns in _CANDIDATE_PATTERNS
]


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield every span that matches a permissive PII pattern."""
    for prefilter, patterns in _COMPILED_CANDIDATE_PATTERNS:
        end = 0
        while hit := prefilter.search(text, end):
            start, end = text.rfind("\n", 0, hit.start()) + 1, text.find(
                "\n", hit.end()
            ) % (len(text) + 1)
            for kind, pattern in patterns.items():
                yield from (
                    Span(kind, *match.span())
                    for match in pattern.finditer(text, start, end)
                )


_STANDARD_FORMAT_PATTERNS = {
    "email": rf"[\w.%+-]{{2,64}}{_AT}.*{_DOT}[A-Za-z]{{2,12}}",
    "ip": r"[0-9]{1,3}(\.[0-9]{1,3}){3}|(?=(.*:){3})[0-9a-fA-F]{4}:.*",
    "card": r"[0-9]{4}([ .-])[0-9]{4,6}\1[0-9]{4,5}(\1[0-9]{1,4})?",
    "phone": r"\+.*|(\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}|\(?0[1-9]([ ()./-]*[0-9]){8,10}",
    "national_id": r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}",
    "iban": r"[A-Z]{2}[0-9]{2}( ?[A-Z0-9]){11,30}",
    "secret": r"(?=.*[a-z])(?=.*[A-Z])[^_-]*([_-][^_-]*){0,2}|[A-Z0-9]{20}",
    "name": rf"{_TITLE_PATTERN} .*|(\w+) (?!\1$)\w{{3,}}",
    "address": r"[1-9][0-9]{0,3}( \w+){2,3}",
}
_FALSE_POSITIVE_PATTERN = re.compile(
    r"(19|20)[0-9]{2}([ ./-][0-9]{2,4})+|[0-9]{2}[./-][0-9]{2}[./-](19|20)?[0-9]{2}.*|[0-9]+\.[0-9]+"
    r"|[0-9]{1,3}([ .][0-9]{3})+|[0-9]{1,2}:[0-9]{2}:[0-9]{2}|(?P<digit>[0-9])([ .-]?(?P=digit))+"
)
# Context keywords that indicate each PII kind, and keywords that indicate a non-PII number or code.
_POSITIVE_CONTEXT_PATTERNS = {
    "email": "e-?mail|mail|contact|write to|courriel|correo",
    "ip": "ip|host|server|client|login",
    "card": "card|visa|mastercard|amex|credit|karte|carte|tarjeta",
    "phone": "phone|tel|telephone|call|mobile|cell|fax|telefon|téléphone|teléfono",
    "national_id": "ssn|social security|tax id",
    "iban": "iban|account|bank|konto|compte|cuenta",
    "secret": "token|key|apikey|secret|password|passwd|bearer|credentials?",
    "name": "name|dear|signed|regards|sincerely|contact",
    "address": "address|lives? at|ship to|send to",
}
_NEGATIVE_CONTEXT_PATTERN = "version|order|invoice|isbn|serial|sku|commit|sha[0-9]*|md5|checksum|hash|uuid|doi|page|pp"


def vote_by_form(span: Candidate) -> int:
    return 1 if re.fullmatch(_STANDARD_FORMAT_PATTERNS[span.kind], span.value) else 0


def vote_by_lookalike(span: Candidate) -> int:
    """Vote against dates, times, decimals, grouped thousands, a single repeated digit and too-short phone numbers."""
    is_short = span.kind == "phone" and len(_extract_digits(span.value)) < 7
    return -1 if is_short or _FALSE_POSITIVE_PATTERN.fullmatch(span.value) else 0


def vote_by_checksum(span: Candidate) -> int:
    validator = {
        "card": _passes_luhn,
        "iban": _passes_mod_97,
        "ip": _is_non_loopback_ip,
    }.get(span.kind)
    return 0 if validator is None else 1 if validator(span.value) else -1


def vote_by_gazetteer(span: Candidate) -> int:
    if span.kind in ("card", "iban"):
        return 1 if span.value.startswith(CARD_ISSUERS + IBAN_COUNTRIES) else -1
    in_gazetteer = {
        "email": span.value.lower().endswith(EMAIL_TLDS),
        "secret": span.value.startswith(KEY_PREFIXES),
        "name": any(word in GIVEN_NAMES for word in span.value.split()),
        "address": span.value.endswith(STREET_SUFFIXES),
    }
    return 1 if in_gazetteer.get(span.kind) else 0


def vote_by_cue(span: Candidate) -> int:
    """Vote according to the nearest context keyword before the span."""
    cues = re.findall(
        rf"(?<![^\W_])(?:({_POSITIVE_CONTEXT_PATTERNS[span.kind]})|{_NEGATIVE_CONTEXT_PATTERN})(?![^\W_])",
        span.before,
    )
    return 0 if not cues else 1 if cues[-1] else -1


def vote_by_setting(span: Candidate) -> int:
    """Vote for a quoted value in an assignment, and against part of a path, an amount or a longer number."""
    if re.search(r"[=:] ?[\"']$", span.before):
        return 1
    return (
        -1
        if re.search(r"([\w/$€#]|[0-9][.,-])$", span.before)
        or re.match(r"[\w/]|[.,-][0-9]", span.after)
        else 0
    )


LABELERS: dict[str, Callable[[Candidate], int]] = {
    "form": vote_by_form,
    "lookalike": vote_by_lookalike,
    "checksum": vote_by_checksum,
    "gazetteer": vote_by_gazetteer,
    "cue": vote_by_cue,
    "setting": vote_by_setting,
}


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _has_valid_octets(value: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in value.split(".")
    )


def _passes_luhn(value: str) -> bool:
    digits = map(int, reversed(_extract_digits(value)))
    return (
        sum(sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)) % 10
        == 0
    )


def _passes_mod_97(value: str) -> bool:
    iban = value.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def _is_non_loopback_ip(value: str) -> bool:
    try:
        return not ipaddress.ip_address(value).is_loopback
    except ValueError:
        return False
