"""PII detectors for email addresses, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple


class Mention(NamedTuple):
    """The span of a protected entity in a text. Offsets are code points; ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    entity: str


@dataclass(frozen=True)
class Detector:
    """A regex-based detector for one entity type.

    Attributes:
        pattern: Regex whose first group captures the candidate. Matches without that group only
            skip text where no candidate can start, which keeps the search linear on long runs.
        triggers: Texts with none of these characters are skipped. If empty, all texts are searched.
        canonical: Normalizes a candidate, or returns ``None`` if it fails validation.
    """

    kind: str
    pattern: re.Pattern
    triggers: str
    canonical: Callable[[str], str | None]

    def mentions(self, text: str) -> Iterator[Mention]:
        """Yield the leftmost non-overlapping candidates, skipping those that fail validation."""
        if self.triggers and not any(map(text.__contains__, self.triggers)):
            return
        for match in self.pattern.finditer(text):
            if match[1] and (entity := self.canonical(match[1])):
                yield Mention(self.kind, *match.span(1), entity)


def build_dictionary_detector(kind: str, terms: Sequence[str]) -> Detector:
    """Build a case-insensitive, whole-word detector for terms such as names or diagnoses."""
    choices = "|".join(map(re.escape, sorted(terms, key=len, reverse=True)))
    return Detector(
        kind, re.compile(rf"(?<!\w)({choices})(?!\w)", re.IGNORECASE), "", str.lower
    )


def _normalize_ip_address(candidate: str) -> str | None:
    octets = [octet.lstrip("0") or "0" for octet in candidate.split(".")]
    return (
        ".".join(octets)
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
        else None
    )


def _normalize_card_number(candidate: str) -> str | None:
    digits = _extract_digits(candidate)
    if not 16 <= len(digits) <= 19:
        return None
    weighted = (
        int(digit) << position % 2 for position, digit in enumerate(reversed(digits))
    )
    passes_luhn = sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0
    return digits if passes_luhn else None


def _normalize_phone_number(candidate: str) -> str | None:
    digits = _extract_digits(candidate)
    return digits if 8 <= len(digits) <= 15 else None


def _extract_digits(candidate: str) -> str:
    return re.sub("[^0-9]", "", candidate)


_EMAIL = r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)|[A-Za-z0-9._%+-]+"

PII_DETECTORS = (
    Detector("email", re.compile(_EMAIL), "@", str.lower),
    Detector(
        "ip",
        re.compile(r"([0-9]++(?:\.[0-9]++){3})|[0-9]+"),
        "0123456789",
        _normalize_ip_address,
    ),
    Detector(
        "card",
        re.compile(r"([0-9](?:[ -]?[0-9])++)"),
        "0123456789",
        _normalize_card_number,
    ),
    Detector(
        "phone", re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"), "+", _normalize_phone_number
    ),
)
