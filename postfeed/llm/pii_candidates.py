"""Rule-based PII detection, candidate generation and feature extraction.

Every pattern runs in linear time, even on a megabyte of digits or letters.
"""

import ipaddress
import re
from collections.abc import Callable, Iterator

from postfeed.llm.boosting import LEVELS
from postfeed.llm.spans import Span

_DIGIT_RUN = re.compile("[0-9]+")


def extract_digits(value: str) -> str:
    """Return only the ASCII digits in ``value``."""
    return "".join(_DIGIT_RUN.findall(value))


def is_card_number(value: str) -> bool:
    """Return whether ``value`` has 13 to 19 digits and passes the Luhn check."""
    digits = [int(digit) for digit in reversed(extract_digits(value)[:20])]
    checksum = sum(digits[::2]) + sum(
        2 * digit % 10 + digit // 5 for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and checksum % 10 == 0


def iban_remainder(value: str) -> int:
    """Return the mod-97 checksum remainder, which is 1 for a valid IBAN."""
    compact = value.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def _has_valid_octets(value: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))


def _has_phone_length(value: str) -> bool:
    return 9 <= len(extract_digits(value)) <= 15


def _is_ip_address(value: str) -> bool:
    try:
        return bool(ipaddress.ip_address(value.replace("[.]", ".")))
    except ValueError:
        return False


# (pattern, validator) pairs whose valid matches are always reported. To avoid rescanning, the email
# pattern also consumes runs without an @, which the validator then rejects.
BASE_RULES: dict[str, tuple[re.Pattern, Callable[[str], bool]]] = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
        lambda value: "@" in value,
    ),
    "ip": (re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"), _has_valid_octets),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9]){12,}+"), is_card_number),
    "phone": (re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _has_phone_length),
}

_AT = r"(?:@| @ | ?[\[({](?:at|AT)[\])}] ?| (?:at|AT) )"
_DOT = r"(?:\.| ?[\[({](?:dot|DOT|\.)[\])}] ?| (?:dot|DOT) )"
_MONTH = r"(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}\.?"
_NAME = r"[A-ZÀ-Þ][^\W\d]{1,20}"
_STREET = r"(?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Blvd|Court|Way|Square)"

# High-recall patterns by kind. They are tried at every word start, so matches may overlap.
_PATTERNS_BY_KIND = {
    "email": [rf"[\w.%+-]{{1,64}}+{_AT}[\w-]{{1,30}}+(?:{_DOT}[\w-]{{1,20}}+){{1,3}}"],
    "ip": [
        r"(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}",
        r"[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}",
    ],
    "card": [
        r"[0-9]{13,19}",
        r"[0-9]{4}(?:[ .-][0-9]{4}){3}",
        r"[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}",
    ],
    "phone": [
        r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\)|[0-9]{3})[ .-]?[0-9]{3}[ .-]?[0-9]{4}",
        r"(?:\(0[0-9]{1,4}\)|0[0-9]{1,4})(?:[ ./-]?[0-9]{2,4}){2,4}",
        r"(?:\+|00)[0-9]{1,3}(?:[ ./-][0-9]{1,8}){2,5}",
        r"[0-9]{3}[.-][0-9]{4}",
    ],
    "ssn": [r"[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}|[0-9]{9}"],
    "iban": [r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?"],
    "birth_date": [
        r"[0-9]{1,2}[./-][0-9]{1,2}[./-][12][0-9]{3}|[12][0-9]{3}-[0-9]{2}-[0-9]{2}",
        rf"(?:[0-9]{{1,2}} {_MONTH}|{_MONTH} [0-9]{{1,2}},) [12][0-9]{{3}}",
    ],
    "address": [
        rf"[0-9]{{1,5}} (?:{_NAME} ){{1,3}}{_STREET}",
        rf"[0-9]{{1,4}},? (?:rue|avenue|boulevard) (?:de la |des |du |de )?{_NAME}",
        rf"(?:{_NAME}(?:straße|strasse|weg|platz)|(?:Calle|Avenida) {_NAME},?) [0-9]{{1,4}}",
    ],
}
KINDS = tuple(_PATTERNS_BY_KIND)
_CANDIDATE_PATTERNS = [
    (kind, re.compile(rf"(?<!\w)(?=({pattern})(?!\w))"))
    for kind, patterns in _PATTERNS_BY_KIND.items()
    for pattern in patterns
]
# Every candidate contains an anchor and is shorter than _ANCHOR_RADIUS.
_ANCHOR = re.compile(
    r"[0-9@]+|[\[({](?:at|AT|dot|DOT|\.)[\])}]| (?:dot |DOT |(?:at|AT) [\w-]{1,30}+\.[\w-])"
)
_ANCHOR_RADIUS = 200

_FORMAT_VALIDATORS: dict[str, Callable[[str], object]] = {
    "email": re.compile(
        r"@|[\[({]|(?i: dot ).*(?:com|org|net|edu|de|fr|es)$|(?:[._]\w+ at| AT) .*\.[A-Za-z]{2,}$"
    ).search,
    "ip": _is_ip_address,
    "card": is_card_number,
    "phone": _has_phone_length,
    "ssn": lambda value: re.match(
        "(?!000|666|9)...(?!00)..(?!0000)", extract_digits(value)
    ),
    "iban": lambda value: iban_remainder(value) == 1,
    "birth_date": re.compile(r"\b(?:19[0-9]|20[01])[0-9]\b").search,
    "address": re.compile("^[1-9A-Z]").match,
}

# Context keywords for each PII kind, in English, French, German and Spanish.
_CUES = {
    "email": "email mail mailto contact write courriel correo",
    "ip": "ip ipv host client login logged connected",
    "card": "card visa mastercard amex credit debit carte karte kreditkarte tarjeta",
    "phone": "phone telephone tel call mobile cell fax téléphone appelez telefon handy teléfono",
    "ssn": "ssn social security taxpayer tin",
    "iban": "iban account transfer bank compte virement konto cuenta",
    "birth_date": "born birth birthday dob né née naissance geboren geburtsdatum nacido nacimiento",
    "address": "address live lives resides home ship habite adresse wohnt anschrift vive dirección",
}
# Keywords that precede or follow a non-PII number.
_NON_PII_CUES = """order invoice tracking serial isbn ean sku part model version build release ref
    reference ticket timestamp total price sum pages population published updated commit error
    commande facture bestellung rechnung pedido factura"""
_UNITS = frozenset(
    "usd eur dollars euros km kg ms bytes units points views people".split()
)
# Words after which "at" introduces a website, as in "contact us at example.com".
_WEBSITE_LEAD_IN = re.compile(
    r"(?i:us|me|them|him|her|it|online|available|form|page|details) at "
)
_KIND_OF_CUE = {word: kind for kind, words in _CUES.items() for word in words.split()}
_KIND_OF_CUE |= dict.fromkeys(_NON_PII_CUES.split(), "harmless")

_CONTEXT_CHARS, _CONTEXT_WORDS = 48, 4
_WORD = re.compile(r"[^\W\d_]+")
_NUMBER_BEFORE = re.compile(r"[0-9)]([ .,:/-])\Z")
_NUMBER_AFTER = re.compile("([ .,:/-])[0-9]")


def find_base_spans(text: str) -> list[Span]:
    """Return each base rule's leftmost matches that pass validation, ordered by kind and start."""
    has_at = "@" in text
    has_digit = any(digit in text for digit in "0123456789")
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in BASE_RULES.items()
        if (has_at if kind == "email" else has_digit)
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def find_candidates(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield (kind, start, end) for every candidate PII span."""
    for window_start, window_end in _iter_anchor_windows(text):
        for kind, pattern in _CANDIDATE_PATTERNS:
            for match in pattern.finditer(text, window_start, window_end):
                if _ANCHOR.search(match[1]):
                    yield kind, *match.span(1)


def _iter_anchor_windows(text: str) -> Iterator[tuple[int, int]]:
    """Yield merged (start, end) windows extending ``_ANCHOR_RADIUS`` around each anchor."""
    start = end = 0
    for anchor in _ANCHOR.finditer(text):
        if anchor.start() - _ANCHOR_RADIUS > end:
            if end:
                yield start, end
            start = anchor.start() - _ANCHOR_RADIUS
        end = anchor.end() + _ANCHOR_RADIUS
    if end:
        yield start, end


def features(text: str, kind: str, start: int, end: int) -> list[int]:
    """Build a candidate's feature vector from its kind, format and surrounding context."""
    before = text[max(start - _CONTEXT_CHARS, 0) : start]
    after = text[end : end + _CONTEXT_CHARS]
    span_features = [*map(kind.__eq__, KINDS), *_format(kind, text[start:end])]
    return [
        min(int(value), LEVELS - 1)
        for value in span_features + _context_features(kind, before, after)
    ]


def _format(kind: str, value: str) -> list[int]:
    digit_groups = _DIGIT_RUN.findall(value) or [""]
    digits = "".join(digit_groups)
    return [
        bool(_FORMAT_VALIDATORS[kind](value)),
        bool(_WEBSITE_LEAD_IN.match(value)),
        len(value),
        len(digits),
        len(set(digits)),
        int(digits[:1] or 0),
        len(digit_groups),
        len(digit_groups[0]),
        len(digit_groups[-1]),
        *map(value.count, " .-/(+:"),
    ]


def _context_features(kind: str, before: str, after: str) -> list[int]:
    words_before = _WORD.findall(before.lower())[::-1][:_CONTEXT_WORDS]
    words_after = _WORD.findall(after.lower())[:_CONTEXT_WORDS]
    cues = [_KIND_OF_CUE.get(word) for word in words_before]
    adjacent_numbers = _NUMBER_BEFORE.search(before[-2:]), _NUMBER_AFTER.match(after)
    return [
        *(
            cues.index(cue) if cue in cues else _CONTEXT_WORDS
            for cue in (kind, "harmless")
        ),
        next(filter(None, cues), kind) == kind,
        kind in map(_KIND_OF_CUE.get, words_after),
        not _UNITS.isdisjoint(words_after[:1]),
        before.rstrip().endswith(tuple("$€£#=")),
        before.endswith(tuple(".+-/")),
        # Adjacent number on each side: 0 = none, 1 = space-separated, 2 = other separator.
        *(
            0 if not match else 1 if match[1] == " " else 2
            for match in adjacent_numbers
        ),
        # Adjacent token lengths: a short group continues the number, a long one is a separate one.
        *map(len, (before[:-1].rpartition(" ")[2], after[1:].partition(" ")[0])),
    ]
