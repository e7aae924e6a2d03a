"""PII detection and redaction by anchor expansion.

A single Aho-Corasick pass over a text finds its anchors: at-signs, URL schemes, digit groups and
keywords. A small parser for each kind of PII then expands the anchor into a span and validates it.
Text without an anchor needs no further processing, and no shuffle is required.
"""

import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from rodante.llm.arrays import as_list
from rodante.llm.tasks import make_batch_udf, whole_text

# Anchors are matched against a normalized copy of the text, with A-Z lowercased and every digit mapped to 0.
_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits).encode(),
    string.ascii_lowercase.encode() + b"0" * 10,
)

_DIGITS = frozenset(string.digits)
_EMAIL_LOCAL_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_IPV6_CHARS = frozenset(string.hexdigits + ":")
_MAX_IPV6_LENGTH = 39
_MAX_STREET_LENGTH = 80

# Patterns for the text around an anchor. Each is matched at a fixed position, never searched for.
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_OBFUSCATED_DOMAIN = re.compile(
    r" ?[a-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]++)++", re.I | re.A
)
_DOTTED_QUAD = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_INTERNATIONAL_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LEADING_PHONE_GROUPS = re.compile(r"\+[0-9](?:[ ().-]{0,3}[0-9]){9,14}(?=\.? )")
_CARD_LAYOUT = re.compile(
    r"\b[3-6][0-9]{3}([ -]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{4,5})\b"
)
_GROUP_SEPARATOR = re.compile(r"(?<=[0-9])[ -][0-9]")
_NATIONAL_NUMBER = re.compile(r"\(?[0-9][ ().0-9-]{5,22}[0-9]")
_HEX_GROUPS = re.compile(rf"[0-9A-Fa-f:]{{2,{_MAX_IPV6_LENGTH}}}+(?![\w:])")
_USER_AND_PASSWORD = re.compile(r"[^\s/:@]++:[^\s/@]++(?=@)")
_LABEL_END = re.compile(r"\.?(?: (?:number|num|no|nr|id)\b\.?)?[ \t:#=]{1,8}", re.I)
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
_ACCOUNT_NUMBER = re.compile(r"[A-Z]{0,4}-?[0-9](?:[ -]?[0-9]){5,19}\b")
_SOCIAL_SECURITY_NUMBER = re.compile(
    r"(?!000|666|9)[0-9]{3}([ -]?)(?!00)[0-9]{2}\1(?!0000)[0-9]{4}\b"
)
_ASSIGNMENT = re.compile(r"""["']?[ \t]{0,4}[:=][ \t]{0,4}["']?|(?<=[Bb]earer) """)
_SECRET = re.compile(r"[A-Za-z0-9_+/=~!@#$%^&*-]++(?:\.[A-Za-z0-9_+/=-]++)*+")
_BOX_NUMBER = re.compile(r" #?[0-9]{1,6}\b")
_HOUSE_NUMBER = re.compile(r"[0-9]{1,5}[A-Za-z]?")
_STREET_WORD = re.compile(r"[A-Z][\w.'-]*|[0-9]+(?:st|nd|rd|th)")


class ParseResult(NamedTuple):
    """The span parsed from an anchor. An invalid result still consumes its text."""

    start: int
    end: int
    valid: bool = True


class Anchor(NamedTuple):
    """An anchor match in `text`. A parser may look back as far as `floor`, the end of its previous result."""

    text: str
    start: int
    end: int
    floor: int

    def run_start(
        self, allowed_chars: frozenset[str], end: int | None = None, floor: int = 0
    ) -> int:
        position = self.start if end is None else end
        floor = max(floor, self.floor)
        while position > floor and self.text[position - 1] in allowed_chars:
            position -= 1
        return position

    def value(
        self, pattern: re.Pattern, separator: re.Pattern = _LABEL_END
    ) -> re.Match | None:
        """Match the value after this keyword, unless the keyword is only the suffix of a longer word."""
        if (
            self.start
            and self.text[self.start - 1].isalpha()
            and not self.text[self.start].isupper()
        ):
            return None
        separator_match = separator.match(self.text, self.end)
        return separator_match and pattern.match(self.text, separator_match.end())


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in _DIGITS]


def _parse_email(anchor: Anchor) -> ParseResult | None:
    start = anchor.run_start(_EMAIL_LOCAL_CHARS)
    domain = _DOMAIN.match(anchor.text, anchor.end)
    return ParseResult(start, domain.end()) if domain and start < anchor.start else None


def _parse_obfuscated_email(anchor: Anchor) -> ParseResult | None:
    local_part_end = anchor.start - anchor.text.endswith(" ", 0, anchor.start)
    start = anchor.run_start(_EMAIL_LOCAL_CHARS, local_part_end)
    domain = _OBFUSCATED_DOMAIN.match(anchor.text, anchor.end)
    return (
        ParseResult(start, domain.end()) if domain and start < local_part_end else None
    )


def _parse_ipv4(anchor: Anchor) -> ParseResult | None:
    match = _DOTTED_QUAD.match(anchor.text, anchor.run_start(_DIGITS))
    # Four significant digits already exceed 255, so the rest of a long octet need not be parsed.
    return match and ParseResult(
        *match.span(),
        all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")),
    )


def _parse_ipv6(anchor: Anchor) -> ParseResult | None:
    start = anchor.run_start(_IPV6_CHARS, floor=anchor.start - _MAX_IPV6_LENGTH)
    match = _HEX_GROUPS.match(anchor.text, start)
    if (
        not match
        or anchor.text[start - 1 : start].isalnum()
        or sum(map(bool, match[0].split(":"))) < 3
    ):
        return None
    try:
        ipaddress.IPv6Address(match[0])
    except ValueError:
        return ParseResult(*match.span(), valid=False)
    return ParseResult(*match.span())


def _is_card_number(candidate: str) -> bool:
    digits = _extract_digits(candidate)
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _parse_card(anchor: Anchor) -> ParseResult:
    match = _DIGIT_GROUPS.match(anchor.text, anchor.start)
    return ParseResult(*match.span(), _is_card_number(match[0]))


def _parse_embedded_card(anchor: Anchor) -> ParseResult | None:
    """Parse a standard-format card number that `_parse_card` merges with an adjacent number, such as an expiry date."""
    match = _CARD_LAYOUT.match(anchor.text, anchor.start)
    has_adjacent_number = match and any(
        _GROUP_SEPARATOR.match(anchor.text, boundary)
        for boundary in (match.start() - 1, match.end())
    )
    return (
        ParseResult(*match.span())
        if has_adjacent_number and _is_card_number(match[0])
        else None
    )


def _parse_phone(anchor: Anchor) -> ParseResult | None:
    match = _INTERNATIONAL_NUMBER.match(anchor.text, anchor.start)
    return match and ParseResult(
        *match.span(), 10 <= len(_extract_digits(match[0])) <= 15
    )


def _parse_leading_phone(anchor: Anchor) -> ParseResult | None:
    """Parse the longest valid prefix of whole digit groups when `_parse_phone` also consumes the following number."""
    match = _LEADING_PHONE_GROUPS.match(anchor.text, anchor.start)
    return match and ParseResult(*match.span(), not _parse_phone(anchor).valid)


def _parse_local_phone(anchor: Anchor) -> ParseResult | None:
    match = anchor.value(_NATIONAL_NUMBER)
    return match and ParseResult(
        *match.span(), 7 <= len(_extract_digits(match[0])) <= 15
    )


def _parse_url_credentials(anchor: Anchor) -> ParseResult | None:
    match = _USER_AND_PASSWORD.match(anchor.text, anchor.end)
    return match and ParseResult(
        *match.span(), anchor.text[anchor.start - 1 : anchor.start].isalnum()
    )


def _parse_iban(anchor: Anchor) -> ParseResult | None:
    """Parse the longest prefix of whole groups that passes the IBAN mod-97 check."""
    match = anchor.value(_IBAN)
    candidate = match[0] if match else ""
    while len(iban := candidate.replace(" ", "")) >= 15:
        if (
            int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4]))
            % 97
            == 1
        ):
            return ParseResult(match.start(), match.start() + len(candidate))
        candidate = candidate.rpartition(" ")[0]
    return None


def _parse_account_number(anchor: Anchor) -> ParseResult | None:
    match = anchor.value(_ACCOUNT_NUMBER)
    return match and ParseResult(*match.span())


def _parse_ssn(anchor: Anchor) -> ParseResult | None:
    match = anchor.value(_SOCIAL_SECURITY_NUMBER)
    return match and ParseResult(*match.span())


def _parse_secret(anchor: Anchor) -> ParseResult | None:
    """Parse an assigned secret. To exclude ordinary words and names, it must contain a digit or be a long quoted literal."""
    match = anchor.value(_SECRET, _ASSIGNMENT)
    if not match:
        return None
    is_long_literal = anchor.text[match.start() - 1] in "\"'" and len(match[0]) >= 16
    return ParseResult(
        *match.span(),
        is_long_literal or (len(match[0]) >= 8 and not _DIGITS.isdisjoint(match[0])),
    )


def _parse_street_address(anchor: Anchor) -> ParseResult | None:
    """Parse a house number and one to three capitalised words before the street suffix."""
    if anchor.text[anchor.end : anchor.end + 1].isalnum():
        return None
    preceding_words = re.split(
        r"[\s(]",
        anchor.text[
            max(anchor.floor, anchor.start - _MAX_STREET_LENGTH) : anchor.start
        ],
    )
    for word_count in range(1, min(4, len(preceding_words))):
        if not _STREET_WORD.fullmatch(preceding_words[-word_count]):
            break
        if _HOUSE_NUMBER.fullmatch(preceding_words[-word_count - 1]):
            return ParseResult(
                anchor.start - len(" ".join(preceding_words[-word_count - 1 :])),
                anchor.end,
            )
    return None


def _parse_po_box(anchor: Anchor) -> ParseResult | None:
    match = _BOX_NUMBER.match(anchor.text, anchor.end)
    return match and ParseResult(anchor.start, match.end())


class Rule(NamedTuple):
    kind: str
    anchors: Sequence[str]
    parse: Callable[[Anchor], ParseResult | None]


RULES = (
    Rule("email", ["@"], _parse_email),
    Rule("ip", ["0.0"], _parse_ipv4),
    Rule("card", ["00", "0 0", "0-0"], _parse_card),
    Rule("phone", ["+0"], _parse_phone),
    Rule("adjoined_card", ["0000"], _parse_embedded_card),
    Rule("adjoined_phone", ["+0"], _parse_leading_phone),
    Rule("masked_email", ["[at]", "(at)"], _parse_obfuscated_email),
    Rule("ipv6", ["::", "0:", ":0"], _parse_ipv6),
    Rule(
        "local_phone",
        ["tel", "phone", "telephone", "mobile", "fax"],
        _parse_local_phone,
    ),
    Rule("url_login", ["://"], _parse_url_credentials),
    Rule("iban", ["iban"], _parse_iban),
    Rule("account", ["account", "acct"], _parse_account_number),
    Rule("ssn", ["ssn", "social security"], _parse_ssn),
    Rule(
        "secret",
        [
            "token",
            "secret",
            "password",
            "passwd",
            "api_key",
            "apikey",
            "access_key",
            "bearer",
        ],
        _parse_secret,
    ),
    Rule(
        "address",
        [
            " street",
            " avenue",
            " road",
            " boulevard",
            " lane",
            " drive",
            " ave",
            " blvd",
        ],
        _parse_street_address,
    ),
    Rule("address", ["po box", "p.o. box"], _parse_po_box),
)

_SPANS = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class Scanner:
    """A PII scanner that matches the anchors of all rules with a single Aho-Corasick automaton."""

    def __init__(self, rules: Sequence[Rule] = RULES):
        self._rules = rules
        rule_ids_by_anchor = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            for anchor in rule.anchors:
                rule_ids_by_anchor[anchor].append(rule_id)
        self._automaton = ahocorasick.Automaton()
        for anchor, rule_ids in rule_ids_by_anchor.items():
            self._automaton.add_word(anchor, (len(anchor), rule_ids))
        self._automaton.make_automaton()

    def spans(self, text: str) -> list[Span]:
        previous_ends = [0] * len(self._rules)
        matches = []
        for last_index, (length, rule_ids) in self._automaton.iter(
            text.encode().translate(_NORMALIZATION_TABLE).decode()
        ):
            start = last_index + 1 - length
            for rule_id in rule_ids:
                if start < previous_ends[rule_id]:
                    continue
                if result := self._rules[rule_id].parse(
                    Anchor(text, start, last_index + 1, previous_ends[rule_id])
                ):
                    previous_ends[rule_id] = result.end
                    if result.valid:
                        matches.append((result.start, rule_id, result.end))
        return [
            Span(self._rules[rule_id].kind, start, end)
            for start, rule_id, end in sorted(matches)
        ]

    def redacted(self, text: str) -> str:
        parts, cursor = [], 0
        for kind, start, end in self.spans(text):
            if start >= cursor:
                parts += [text[cursor:start], f"<{kind.upper()}>"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    def find_all(self, texts: pa.Array) -> pa.Array:
        return pa.array(map(self.spans, as_list(texts)), _SPANS)

    def redact_all(self, texts: pa.Array) -> pa.Array:
        return pa.array(map(self.redacted, as_list(texts)), pa.string())


def find_personal_data(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add or replace the `spans` column, listing the `kind`, `start` and `end` of each PII match in the full `text`.

    Offsets are in code points, and the end is exclusive. Spans are ordered by start, then by rule.
    Spans from the same rule never overlap, but spans from different rules may. A null or empty text
    has no spans. All rows are otherwise unchanged, including duplicates and rows with nulls.
    """
    return docs.withColumn(
        "spans",
        make_batch_udf(docs.sparkSession, Scanner(rules).find_all, _SPANS)(
            whole_text()
        ),
    )


def redact_personal_data(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, such as `<EMAIL>`.

    Overlapping spans are merged and use the first span's placeholder. A null text stays null,
    and all rows and other columns are preserved.
    """
    redacted = make_batch_udf(
        docs.sparkSession, Scanner(rules).redact_all, pa.string()
    )(whole_text())
    return docs.withColumn("text", when(col("text").isNotNull(), redacted))
