"""Column expressions for detecting personal data (PII) and secrets in text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_union,
    coalesce,
    concat,
    concat_ws,
    left,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    transform,
    when,
)

_WORD_START = r"(?<![\p{L}\p{N}])"
_WORD_END = r"(?![\p{L}\p{N}])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = "[0-9A-Fa-f]"
_PHONE_DIGITS = r"\d(?:[ .()-]{0,2}\d){6,14}"

# Honorifics, name particles, and stop words that often start a sentence but are not names.
_TITLES = "Mr Mrs Ms Dr Prof Herr Frau Mme Sr Sra".split()
_PARTICLES = "al bin da de del der di la van von".split()
_FUNCTION_WORDS = (
    "after all an and are as at but by for from had has he her here his how if in is it its my no "
    "not now of on or our please she so that the their then there these they this to was we what "
    "when where which who why with yes you your das der die ein eine und le les un une el los una"
).split()

_NAME_PART = r"\p{Lu}(?:\p{Ll}++|\p{Lu}++)"
_NAME_WORD = rf"(?:\p{{Lu}}['’]|Ma?c(?=\p{{Lu}}))?{_NAME_PART}(?:-{_NAME_PART})?"
_TITLE = rf"(?:(?:{'|'.join(_TITLES)})\.?|(?:{'|'.join(_TITLES).upper()})\.)"
_ADDITIONAL_NAMES = (
    rf"(?: (?:\p{{Lu}}\. |(?:{'|'.join(_PARTICLES)}) ){{0,3}}"
    rf"(?!(?i:{'|'.join(_FUNCTION_WORDS + _TITLES)}){_WORD_END}){_NAME_WORD}{_WORD_END}){{1,4}}"
)

# Patterns that identify each PII type without context. The first match determines the type.
_PII_PATTERNS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,127}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    "ip_address": rf"(?=\d)(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    # Only global and link-local addresses, since those can identify a person.
    "ipv6_address": (
        rf"(?=[23Ff])(?:[23]{_HEX}{{3}}|(?i:fe80))"
        rf"(?:(?::{_HEX}{{1,4}}){{7}}|(?::{_HEX}{{1,4}}){{0,5}}:(?::{_HEX}{{1,4}}){{1,6}})"
    ),
    "mac_address": rf"(?=..:)(?<!\b{_HEX}{{2}}:){_HEX}{{2}}(?::{_HEX}{{2}}){{5}}(?!:{_HEX})",
    # Sixteen digits, or another length if the first digit matches an issuer that uses it. The Luhn
    # checksum is not validated, because a mistyped card number is still personal data.
    "card": (
        r"(?=\d)(?<!\d\.)"
        r"(?:\d{16}|[46]\d{18}|3\d{13,14}|\d{4}(?:[ -]\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{4,5})"
    ),
    "social_security": r"\d{3}-\d{2}-\d{4}",
    "bank_account": r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4})(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
}
_CONTEXTUAL_PII_PATTERNS = {"phone": _PHONE_DIGITS, "name": _NAME_WORD}

_PHONE = (
    r"(?=\d)(?:\d{3}(?:\) ?|[ .-])\d{3}[ .-]\d{4}"
    rf"|(?<=\+\d{{1,3}}[ .-]\(?){_PHONE_DIGITS}|(?<=\+)\d{{8,15}}"
    r"|(?<!\d[ .,-])0[1-9](?:\d{0,3}\)?[ -]\d{3,4}[ -]\d{4}|\d{3} \d{6}|(?:[ .]\d\d){4}(?!.\d)))"
)


def _build_assignment_pattern(keywords: str, unquoted_pattern: str) -> str:
    """Build a regex for the value assigned to one of ``keywords``.

    A quoted value ends at its closing quote, and an unquoted one at its last letter or digit.
    """
    key = rf"(?i:{keywords})[\"']? ?[=:] ?"
    return (
        rf"(?<={key}\")[^\"\n]{{4,}}+(?=\")|(?<={key}')[^'\n]{{4,}}+(?=')"
        rf"|(?<={key}[\"']?)(?![\"']){unquoted_pattern}[\p{{L}}\p{{N}}]"
    )


_PASSWORD = _build_assignment_pattern("password|passwd|passphrase", r"\S{3,}")
_TOKEN = _build_assignment_pattern(
    "token|secret|[_-]key|apikey", r"(?=\S{0,64}\d)\S{7,}"
)
_PRIVATE_KEY = (
    r"(?<=-)(?<=PRIVATE KEY-----|PRIVATE KEY BLOCK-----)(?<!END [A-Z ]{11,24}-----)"
    r"(?:(?:[^-]++|-(?!----)){1,20}+(?=-----END)|(?:\s++[A-Za-z0-9+/=]{16,}+)++)"
)
_SECRET = (
    rf"(?<=[=:\"']|[=:] )(?:{_PASSWORD}|{_TOKEN})|{_PRIVATE_KEY}"
    r"|AKIA[0-9A-Z]{16}|(?:gh[pousr]_|sk-|xox[abp]-)[\w-]{20,}+"
)
_MENTION_PATTERN = "|".join([_SECRET, *_PII_PATTERNS.values(), _PHONE])


def extract_capitalised_words(text: Column) -> Column:
    """Return the distinct words in ``text`` that are capitalised like part of a name."""
    pattern = rf"(?=\p{{Lu}}){_WORD_START}{_NAME_PART}{_WORD_END}"
    return array_distinct(regexp_extract_all(text, lit(pattern), 0))


def has_mention(text: Column) -> Column:
    """Return whether ``text`` contains a mention that is detectable without a list of names."""
    return text.rlike(
        f"{_WORD_START}(?:(?:{_MENTION_PATTERN}){_WORD_END}|{_TITLE}{_ADDITIONAL_NAMES})"
    )


def extract_name_words(text: Column, given_names: Column) -> Column:
    """Return ``given_names`` plus the consecutive name words following a given name or title."""
    prefixes = concat_ws("|", lit(_TITLE), given_names)
    start = rf"(?=\p{{Lu}}){_WORD_START}(?:"
    end = f")((?:-{_NAME_PART})?{_ADDITIONAL_NAMES})"
    matches = regexp_extract_all(text, concat(lit(start), prefixes, lit(end)), 1)
    additional_names = regexp_extract_all(array_join(matches, " "), lit(_NAME_WORD), 0)
    return array_union(coalesce(given_names, array()), additional_names)


def build_mention_pattern(names: Column) -> Column:
    """Build a regex matching all mentions in a text, given its ``extract_name_words`` result."""
    alternatives = concat_ws("|", lit(_MENTION_PATTERN), sort_array(names, asc=False))
    return concat(lit(f"{_WORD_START}(?:"), alternatives, lit(f"){_WORD_END}"))


def classify_mention(mention: Column) -> Column:
    patterns = {**_PII_PATTERNS, **_CONTEXTUAL_PII_PATTERNS}
    matched_kinds = (
        when(mention.rlike(rf"^(?:{pattern})\z"), kind)
        for kind, pattern in patterns.items()
    )
    return coalesce(*matched_kinds, lit("secret"))


def extract_significant_chars(mention: Column, kind: Column) -> Column:
    """Return the characters that identify the entity, each with any trailing separators."""
    allows_separators = kind.isin("card", "phone", "social_security", "bank_account")
    return regexp_extract_all(
        mention, when(allows_separators, r"\w\W*").otherwise("(?s)."), 0
    )


def normalize_mention(mention: Column, kind: Column) -> Column:
    """Return the canonical form of a mention: its significant characters in lowercase."""
    chars = transform(
        extract_significant_chars(mention, kind), lambda char: left(lower(char), lit(1))
    )
    return array_join(chars, "")
