"""Find strict and candidate PII spans, and extract the features used to classify the candidates.

All patterns have bounded backtracking, so a scan is linear in the length of the text.
"""

import ipaddress
import re
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

# Every PII pattern below requires one of these tokens, so texts without a match can be skipped.
PREFILTER_PATTERN = r"(?i)[0-9@]|[\[({] ?(at|dot|\.) ?[\])}]| dot |:[a-f]*:"

# Context keywords that indicate each PII kind or a likely false positive, in English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    "email": ("email", "mail", "contact", "write", "kontakt", "courriel", "correo"),
    "ip": ("ip", "host", "server", "client", "address", "adresse", "servidor"),
    "card": ("card", "visa", "amex", "payment", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
}
NON_PII_KEYWORDS = (
    "order",
    "invoice",
    "isbn",
    "serial",
    "version",
    "id",
    "total",
    "rechnung",
    "commande",
    "factura",
)

_CONTEXT_CHARS = 32
_MAX_LOCAL_PART_CHARS = 96
_OBFUSCATED_DOT = r"(?: ?[\[({] ?(?:dot|\.) ?[\])}] ?| dot )"
_DOT = rf"(?:{_OBFUSCATED_DOT}|\.)"
# A bare "at" is a common word, so it only matches when followed by an obfuscated dot.
_AT = rf"(?:@ ?|[\[({{] ?at ?[\])}}] ?| at (?=[\w.-]{{1,63}}+{_OBFUSCATED_DOT}))"
_EMAIL_DOMAIN = re.compile(
    rf"{_AT}[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{1,8}}", re.IGNORECASE
)
_EMAIL_LOCAL_PART = re.compile(
    rf"(?<![\w%+-])[\w%+-]++(?:{_DOT}[\w%+-]++)*+ ?\Z", re.IGNORECASE
)
_IPV4 = re.compile(
    rf"[0-9](?<![0-9].)(?=([0-9]{{0,2}}(?:{_DOT}[0-9]{{1,3}}){{3}})(?![0-9]))",
    re.IGNORECASE,
)
_IPV6 = re.compile(
    r"(?<![\w:])[0-9a-f]{0,4}(?::[0-9a-f]{0,4}){2,7}(?![\w:])", re.IGNORECASE
)
_NUMBER = re.compile(r"[0-9]++(?:[ ()./-]{1,3}+[0-9]++)*+")
_DIGIT_GROUP = re.compile(r"[+(]?([0-9]+)")
_DATE = re.compile(
    r"(?:19|20)\d\d[./-][01]\d[./-][0-3]\d\b|\b[0-3]?\d[./-][0-3]?\d[./-](?:19|20)\d\d"
)
_WORD = re.compile(r"[^\W\d_]+")
_DIGIT_COUNTS = {"card": range(13, 20), "phone": range(7, 16)}
_MAX_DIGIT_GROUPS = 6


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def passes_luhn(number: str) -> bool:
    """Return whether the digits in ``number`` pass the Luhn checksum."""
    digits = _extract_digits(number)
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]+", "", text)


def _is_octet(part: str) -> bool:
    return int(part.lstrip("0")[:4] or 0) <= 255


# A (pattern, validator) pair for each strict format. The email pattern also consumes character runs that are
# not part of an address, to avoid retrying the match from every position in them.
_STRICT_FORMATS = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
        lambda value: "@" in value,
    ),
    "ip": (
        re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        lambda value: all(map(_is_octet, value.split("."))),
    ),
    "card": (
        re.compile(r"[0-9](?:[ -]?[0-9])++"),
        lambda value: 16 <= len(_extract_digits(value)) < 20 and passes_luhn(value),
    ),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 8 <= len(_extract_digits(value)) <= 15,
    ),
}


def find_strict_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each strict format that pass its validator."""
    for kind, (pattern, is_valid) in _STRICT_FORMATS.items():
        if kind != "email" or "@" in text:
            yield from (
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            )


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield possible PII spans, including loosely formatted and obfuscated values. Candidates may overlap."""
    for domain in _EMAIL_DOMAIN.finditer(text):
        if local_part := _EMAIL_LOCAL_PART.search(
            text, max(domain.start() - _MAX_LOCAL_PART_CHARS, 0), domain.start()
        ):
            yield Span("email", local_part.start(), domain.end())
    yield from (
        Span("ip", match.start(), match.end(1)) for match in _IPV4.finditer(text)
    )
    if ":" in text:
        yield from (Span("ip", *match.span()) for match in _IPV6.finditer(text))
    for number in _NUMBER.finditer(text):
        yield from _find_digit_group_spans(
            list(_DIGIT_GROUP.finditer(text, max(number.start() - 1, 0), number.end()))
        )


def _find_digit_group_spans(groups: list[re.Match]) -> Iterator[Span]:
    """Yield each run of up to ``_MAX_DIGIT_GROUPS`` groups whose digit count fits a card or phone number."""
    max_digits = max(valid_counts[-1] for valid_counts in _DIGIT_COUNTS.values())
    for index, first in enumerate(groups):
        n_digits = 0
        for last in groups[index : index + _MAX_DIGIT_GROUPS]:
            n_digits += len(last[1])
            if n_digits > max_digits:
                break
            for kind, valid_counts in _DIGIT_COUNTS.items():
                if n_digits in valid_counts:
                    yield Span(
                        kind, first.start(0 if kind == "phone" else 1), last.end()
                    )


def features(text: str, span: Span) -> list[float]:
    """Return a candidate's feature vector: format features followed by context features."""
    value = text[span.start : span.end]
    digits = _extract_digits(text[span.start : span.end])
    group_lengths = [len(group) for group in re.findall(r"[^\W_]+", value)] or [0]
    before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + _CONTEXT_CHARS]
    words_before = _WORD.findall(before.lower())[-3:]
    return [
        *(span.kind == kind for kind in PII_KINDS),
        _is_well_formed(span.kind, value),
        len(value),
        len(digits),
        len(set(digits)),
        int(digits[:2] or -1),
        len(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        min(group_lengths),
        max(group_lengths),
        len(set(re.findall(r"[\W_]", value))),
        *(char in value for char in " .-+@"),
        any(char in value for char in "([{"),
        bool(_DATE.search(before[-10:] + value + after[:10])),
        bool(re.search(r"[\w/=#$€-]\Z", before)),
        bool(re.match(r"[\w/%]", after)),
        bool(re.search(r"[0-9][ ().:,/-]{1,3}\Z", before)),
        bool(re.match(r"[ ().:,/-]{1,3}[0-9]", after)),
        any(word in CONTEXT_KEYWORDS[span.kind] for word in words_before),
        any(word in NON_PII_KEYWORDS for word in words_before),
    ]


def _is_well_formed(kind: str, value: str) -> bool:
    if kind == "card":
        return passes_luhn(value)
    if kind == "phone":
        return value.count("(") == value.count(")")
    normalized = re.sub(_DOT, ".", value.lower())
    if kind == "email":
        return bool(re.search(r"\.[^\W\d_]{2,}\Z", normalized))
    try:
        return not ipaddress.ip_address(normalized).is_unspecified
    except ValueError:
        return False
