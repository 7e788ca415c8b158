"""Format-preserving pseudonymization of personally identifiable information (PII).

Each value that matches a known pattern and passes validation is encrypted by cycle walking: a keyed permutation
is applied until it yields a value of the same PII type, such as a Luhn-valid card number or a real date. The
mapping needs no lookup table or shuffle, is consistent across documents, and is reversible with the same key.
"""

import ipaddress
import logging
import math
import re
import string
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from latentshelf.llm.arrays import to_strings
from latentshelf.llm.feistel import FeistelPermutation
from latentshelf.llm.frames import map_texts

log = logging.getLogger(__name__)

SECRET_KEY_CONF = "spark.latentshelf.pseudonyms.secret"
_INSECURE_DEFAULT_KEY = "for trials only"

# A word character. Excludes Thai, Lao, Chinese, Japanese and Korean, where no space separates words from PII values.
_WORD = r"[^\W\u0e00-\u0eff\u3000-\u9fff\uac00-\ud7ff]"
_HEX_GROUP = "[0-9A-Fa-f]{1,4}"
_MONTH = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}"

# Characters and octets are only substituted within their own class.
_LETTERS_AND_DIGITS = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
_HEX_AND_OTHERS = (
    string.digits,
    "abcdef",
    "ABCDEF",
    string.ascii_lowercase[6:],
    string.ascii_uppercase[6:],
)
_OCTETS = tuple(
    [str(octet) for octet in range(*bounds)]
    for bounds in ((0, 10), (10, 100), (100, 256))
)

# Country codes by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FO|GL|NL",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "PT|ST",
    26: "IS|TR",
    27: "FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU",
    31: "MT|SC",
    32: "LC",
}

_NUMERIC_DATES = (
    "%Y-%m-%d",
    "%Y/%m/%d",
    "%d.%m.%Y",
    "%m/%d/%Y",
    "%d/%m/%Y",
    "%d-%m-%Y",
    "%m-%d-%Y",
)
_WRITTEN_DATES = (
    "%d %B %Y",
    "%d %b %Y",
    "%B %d, %Y",
    "%b %d, %Y",
    "%B %d %Y",
    "%b %d %Y",
)
_FIRST_DAY = datetime(1900, 1, 1)
_END_DAY = datetime(2100, 1, 1)

# Applies one step of the keyed permutation to an integer, given the domain size.
PermuteFn = Callable[[int, int], int]
# Returns the allowed replacements for a token, or an empty sequence if it must stay unchanged.
CharClassLookup = Callable[[str], Sequence[str]]


def _make_class_lookup(*classes: Sequence[str]) -> CharClassLookup:
    return lambda token: next(
        (alphabet for alphabet in classes if token in alphabet), ()
    )


def _get_alphabet(character: str) -> Sequence[str]:
    """Return same-category alphanumerics in the character's 128-code-point block. Unicode 3.2 is stable across Python versions."""
    if character.isascii():
        return _make_class_lookup(*_LETTERS_AND_DIGITS)(character)
    get_category = unicodedata.ucd_3_2_0.category
    category = get_category(character)
    block_start = ord(character) // 128 * 128
    block_chars = (
        map(chr, range(block_start, block_start + 128)) if category[0] in "LN" else ()
    )
    return [
        other
        for other in block_chars
        if get_category(other) == category and other.isalnum()
    ]


def _make_mixed_radix_permuter(
    class_lookup: CharClassLookup, tokenize: Callable[[str], list[str]] = list
) -> Callable[[str, PermuteFn], str]:
    """Build a function that permutes a value's tokens as one mixed-radix number. Tokens with no class are unchanged."""

    def permute_value(value: str, step: PermuteFn) -> str:
        tokens = tokenize(value)
        slots = [
            (pos, alphabet)
            for pos, token in enumerate(tokens)
            if (alphabet := class_lookup(token))
        ]
        number = 0
        for pos, alphabet in slots:
            number = number * len(alphabet) + alphabet.index(tokens[pos])
        number = step(number, math.prod(len(alphabet) for _, alphabet in slots))
        for pos, alphabet in reversed(slots):
            number, digit = divmod(number, len(alphabet))
            tokens[pos] = alphabet[digit]
        return "".join(tokens)

    return permute_value


def _format_date(date: datetime, date_format: str, template: str) -> str | None:
    """Format `date` with the same field widths as `template`, or return None if it does not fit."""
    widths = [len(part) for part in re.split(r"\b", template)]
    parts = zip(re.split(r"\b", date.strftime(date_format)), widths)
    fields = [part.removeprefix("0") if width == 1 else part for part, width in parts]
    return "".join(fields) if list(map(len, fields)) == widths else None


def _parse_date(value: str) -> tuple[datetime, str] | None:
    for date_format in _WRITTEN_DATES if " " in value else _NUMERIC_DATES:
        try:
            date = datetime.strptime(value, date_format)
        except ValueError:
            continue
        return (date, date_format) if _FIRST_DAY <= date < _END_DAY else None
    return None


def _permute_date(value: str, step: PermuteFn) -> str:
    date, date_format = _parse_date(value)
    while True:
        date = _FIRST_DAY + timedelta(
            step((date - _FIRST_DAY).days, (_END_DAY - _FIRST_DAY).days)
        )
        if (formatted := _format_date(date, date_format, value)) and _parse_date(
            formatted
        )[1] == date_format:
            return formatted


def passes_luhn(number: str) -> bool:
    """Return whether `number` passes the Luhn checksum used by payment cards."""
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def is_iban(value: str) -> bool:
    """Return whether `value` passes the IBAN mod-97 checksum."""
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def _iban_pattern() -> str:
    """Build the IBAN regex, using per-country lengths to avoid capturing a trailing amount.

    Unlisted countries match at variable length, but a code followed by four digit groups is treated as a card label.
    """
    known_patterns = (
        f"(?:{codes})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, codes in _IBAN_COUNTRIES.items()
    )
    other_country = f"(?!{'|'.join(_IBAN_COUNTRIES.values())})[A-Z]{{2}}"
    generic_body = "[0-9]{2}(?!(?: [0-9]{4}){4}(?! [0-9]))(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)"
    return f"(?=[A-Z]{{2}}[0-9])({'|'.join([*known_patterns, other_country + generic_body])})"


def _is_social_security_number(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_ipv4_address(value: str) -> bool:
    return all(
        str(int(octet)) == octet and int(octet) < 256 for octet in value.split(".")
    )


def _is_ipv6_address(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return any(map(str.isdigit, value))


@dataclass(frozen=True)
class _PiiPattern:
    """A regex whose single group captures a PII value, with a type classifier (None if invalid) and a permuter."""

    pattern: str
    kind_of: Callable[[str], str | None]
    step_value: Callable[[str, PermuteFn], str] = _make_mixed_radix_permuter(
        _make_class_lookup(string.digits)
    )


def _make_classifier(
    pii_type: str, is_valid: Callable[[str], bool] = bool
) -> Callable[[str], str | None]:
    return lambda value: pii_type if is_valid(value) else None


_PII_PATTERNS = (
    _PiiPattern(
        rf"((?:{_WORD}|[.%+-]){{1,64}})@(?:[\w-]{{1,63}}\.){{1,8}}[A-Za-z]{{2,24}}",
        _make_classifier(
            "email",
            lambda value: any(len(_get_alphabet(character)) > 1 for character in value),
        ),
        _make_mixed_radix_permuter(_get_alphabet),
    ),
    _PiiPattern(
        r"(?:AKIA|gh[opsu]_|sk[-_]live[-_]|xox[bp]-)([A-Za-z0-9-]{16,255})",
        _make_classifier("secret"),
        _make_mixed_radix_permuter(_make_class_lookup(*_HEX_AND_OTHERS)),
    ),
    _PiiPattern(
        r"(?i:(?:api|access|secret)[_-]?(?:key|token)|token|secret|password)"
        r"""["']? ?[=:] ?["']?([A-Za-z0-9+/_-]{12,255})""",
        _make_classifier("secret", lambda value: any(map(str.isdigit, value))),
        _make_mixed_radix_permuter(_make_class_lookup(*_HEX_AND_OTHERS)),
    ),
    _PiiPattern(_iban_pattern(), _make_classifier("iban", is_iban)),
    _PiiPattern(
        r"((?:[0-9]{1,3}\.){3}[0-9]{1,3})(?!\.[0-9])",
        _make_classifier("ip_address", _is_ipv4_address),
        _make_mixed_radix_permuter(
            _make_class_lookup(*_OCTETS), re.compile(r"(\.)").split
        ),
    ),
    _PiiPattern(
        f"(?=[0-9A-Fa-f]{{4}}:)((?:{_HEX_GROUP}:){{7}}{_HEX_GROUP}|(?:{_HEX_GROUP}:){{1,6}}(?::{_HEX_GROUP}){{1,6}})",
        _make_classifier("ip_address", _is_ipv6_address),
        _make_mixed_radix_permuter(_make_class_lookup(*_HEX_AND_OTHERS)),
    ),
    _PiiPattern(
        r"([0-9]{4}[/-][0-9]{1,2}[/-][0-9]{1,2}|[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{4})(?:T[0-9]{2})?",
        _make_classifier("date", _parse_date),
        _permute_date,
    ),
    _PiiPattern(
        f"((?:[0-9]{{1,2}} {_MONTH}|{_MONTH} [0-9]{{1,2}},?) [0-9]{{4}})",
        _make_classifier("date", _parse_date),
        _permute_date,
    ),
    _PiiPattern(
        r"([0-9]{3}-[0-9]{2}-[0-9]{4})",
        _make_classifier("social_security", _is_social_security_number),
    ),
    _PiiPattern(
        r"([0-9]{13,19}|[0-9]{4}(?:[ .-][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5})",
        lambda value: "card" if passes_luhn(value) else "account",
    ),
    _PiiPattern(
        r"(?:\+[0-9][ .-]?)?((?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4})",
        _make_classifier("phone"),
    ),
    _PiiPattern(
        r"\+[0-9]([0-9]{0,2}[ .-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[ .-]?[0-9]{2,4}){2,4})",
        _make_classifier(
            "phone", lambda value: 8 <= sum(map(str.isdigit, value)) <= 14
        ),
    ),
)


def _compile_with_boundaries(pattern: str) -> re.Pattern:
    return re.compile(rf"(?<!{_WORD})(?<![0-9]\.)(?:{pattern})(?!{_WORD})")


_COMPILED_PII_PATTERNS = [
    (pii_pattern, _compile_with_boundaries(pii_pattern.pattern))
    for pii_pattern in _PII_PATTERNS
]
_ANY_PII_REGEX = _compile_with_boundaries(
    "|".join(pii_pattern.pattern for pii_pattern in _PII_PATTERNS)
)
_PII_PREFILTER_REGEX = re.compile("[0-9@_-]|AKIA")
_ADDED_SCHEMA = (
    "text STRING, findings ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>"
)


class _PiiCandidate(NamedTuple):
    """A text span that matches a PII pattern but may fail validation."""

    shape: _PiiPattern
    match: re.Match

    def kind_with(self, value: str, start: int) -> str | None:
        """Return the PII type this candidate would have if `value` overwrote the text at `start`."""
        replacements = dict(enumerate(value, start))
        original_chars = enumerate(self.match[1], self.match.start(1))
        return self.shape.kind_of(
            "".join(
                replacements.get(pos, character) for pos, character in original_chars
            )
        )


def _find_candidates(text: str, start: int) -> Iterator[_PiiCandidate]:
    """Yield every pattern match at `start`, including shorter matches that drop possibly unrelated trailing words."""
    for pii_pattern, regex in _COMPILED_PII_PATTERNS:
        end = len(text)
        while end > start and (match := regex.match(text, start, end)):
            yield _PiiCandidate(pii_pattern, match)
            end = text.rfind(" ", start, match.end())


def _find_valid_matches(
    text: str,
) -> Iterator[tuple[str, _PiiCandidate, list[_PiiCandidate]]]:
    """Yield (PII type, candidate, overlapping invalid candidates) for each valid match, from left to right."""
    pos, invalid_candidates = 0, []
    while match := _ANY_PII_REGEX.search(text, pos):
        pos = match.start() + 1
        invalid_candidates = [
            other for other in invalid_candidates if other.match.end() >= pos
        ]
        for candidate in _find_candidates(text, match.start()):
            if pii_type := candidate.shape.kind_of(candidate.match[1]):
                yield pii_type, candidate, invalid_candidates
                pos = candidate.match.end()
                break
            invalid_candidates.append(candidate)


def substitute(
    text: str, key: bytes, direction: int = 1
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the text with PII replaced and the (kind, start, end) of each finding. Use `direction=-1` to reverse.

    Pseudonyms that would make an overlapping invalid candidate valid are skipped, so the output parses the same way.
    """
    chunks, findings, end = [], [], 0
    for pii_type, (pii_pattern, match), invalid_candidates in (
        _find_valid_matches(text) if _PII_PREFILTER_REGEX.search(text) else ()
    ):
        value, start = match[1], match.start(1)
        while True:
            value = pii_pattern.step_value(
                value,
                lambda number, size: FeistelPermutation(key, pii_type, size).step(
                    number, direction
                ),
            )
            if pii_pattern.kind_of(value) == pii_type and not any(
                other.kind_with(value, start) for other in invalid_candidates
            ):
                break
        chunks += [text[end:start], value]
        end = match.end(1)
        findings.append((pii_type, start, end))
    return "".join([*chunks, text[end:]]), findings


def get_secret_key(spark: SparkSession) -> bytes:
    """Read the key from the session's `SECRET_KEY_CONF`. If unset, warn and fall back to an insecure default."""
    key = spark.conf.get(SECRET_KEY_CONF, None)
    if not key:
        log.warning("%s is not set: anyone can undo these pseudonyms", SECRET_KEY_CONF)
    return (key or _INSECURE_DEFAULT_KEY).encode()


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace PII throughout `text` and add `findings` with the type and character range of each value.

    Covers card and other long account numbers, IBANs, social security and phone numbers, IP addresses, dates from
    1900 to 2099 (numeric or with English month names), email local parts, and access tokens. Lengths and separators
    are preserved, and no value maps to itself. Values that fail validation are unchanged, except for valid values
    nested in them. Two formats of a date share a pseudonym only if that pseudonym fits the field widths of both.
    A number inside an invalid IBAN gets a different pseudonym if its usual one would make the IBAN valid.

    Null and empty texts are unchanged and have no findings. Duplicate rows are preserved. Other columns pass
    through, except an existing `findings` column. Empty input returns an empty DataFrame.
    """
    return _substitute_pii(docs, key, 1)


def depseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Reverse `pseudonymize` using the same key."""
    return _substitute_pii(docs, key, -1)


def _substitute_pii(docs: DataFrame, key: bytes, direction: int) -> DataFrame:
    def substitute_batch(batch: pa.RecordBatch) -> dict[str, Sequence]:
        texts, findings = zip(
            *(substitute(text, key, direction) for text in to_strings(batch["text"]))
        )
        not_null_mask = batch["text"].is_valid().to_pylist()
        return {
            "text": [
                text if not_null else None
                for text, not_null in zip(texts, not_null_mask)
            ],
            "findings": findings,
        }

    return map_texts(docs, substitute_batch, _ADDED_SCHEMA, docs.columns)
