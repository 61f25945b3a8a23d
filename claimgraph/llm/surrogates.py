"""Replacing personal data by keyed surrogates of the same kind, with built-in functions only.

One entity has one surrogate throughout the corpus, however it is cased or grouped. Two entities
never share one, and no surrogate is a real value of the corpus. Given names are the exception to
the last rule: they trade places with others of their gender and script.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    count_if,
    format_string,
    left,
    length,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    repeat,
    reverse,
    right,
    row_number,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    translate,
    upper,
    when,
    xxhash64,
    zip_with,
)

from claimgraph.llm.documents import join_by_document_key, bind_once, unpack_rows
from claimgraph.llm.given_names import (
    load_default_given_names,
    find_given_names,
    build_name_mapping,
)
from claimgraph.llm.personal_data import (
    has_mention,
    normalize_mention,
    classify_mention,
    build_mention_pattern,
    extract_name_words,
    extract_significant_chars,
)
from claimgraph.operators.joins import probe_join, skew_join, union_all
from claimgraph.scratch import materialize, materialize_measured

_ENTITY_KEY = ["kind", "identity"]
_ATTEMPTS_PER_WIDTH = 4
_MAX_ATTEMPTS = 100


def _char_range(first: str, last: str) -> str:
    return "".join(map(chr, range(ord(first), ord(last) + 1)))


# Classes of characters, and the alphabet that stands in for each. The first that fits applies.
_ALPHABETS = {
    r"\p{N}": "0123456789",
    "[aeiou]": "aeiou",
    "[à-åè-ïò-öù-ü]": "áéíóú",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрст",
    "[αεηιουωάέήίόύώ]": "αεηιο",
    r"\p{IsGreek}": "βγδκλμνπρτ",
    r"\p{IsArabic}": _char_range("ت", "غ"),
    r"\p{IsHebrew}": _char_range("א", "ת"),
    r"\p{IsDevanagari}": _char_range("क", "न"),
    r"\p{IsHiragana}": _char_range("か", "も"),
    r"\p{IsKatakana}": _char_range("カ", "モ"),
    r"\p{IsHangul}": "가나다라마바사아자하",
    r"\p{IsHan}": "山川田中木林森本大小明文华平安和",
    r"\p{L}": "bcdfghklmnprstvz",
}
# The start and the end of a value that show its format, or a surname's gender, and therefore stay.
_PRESERVED_PREFIXES = {
    "secret": "^(?:akia|gh[pousr]_|sk-|xox[abp]-)",
    "bank_account": "^..",
    "card": "^.",
}
_PRESERVED_SUFFIXES = {
    "email": r"\.[^.]+$",
    "name": "(?<=..)(?:[ое]ва?|ина?|ая|ий|ο[ςυ]|[ηή]ς?)$",
}


def _sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _split_chars(text: Column) -> Column:
    return regexp_extract_all(text, lit("(?s)."), 0)


def _seeded_random_index(position: Column, choices: Column) -> Column:
    return pmod(xxhash64("seed", position), choices).cast("int")


def _randomize_chars(text: Column) -> Column:
    """``text`` with each digit and letter drawn anew from its alphabet; hex stays hex."""
    may_be_hex = col("kind").isin("secret", "ipv6_address", "mac_address")
    is_hex = may_be_hex & col("identity").rlike("^[0-9a-f:-]+$")

    def redraw(character: Column, position: Column, hexadecimal: Column) -> Column:
        alphabet = coalesce(
            when(hexadecimal & (character >= "a"), "abcdef"),
            *(
                when(character.rlike(kind), letters)
                for kind, letters in _ALPHABETS.items()
            ),
            character,
        )
        return bind_once(
            alphabet,
            lambda own: substring(
                own, _seeded_random_index(position, length(own)) + 1, 1
            ),
        )

    characters = _split_chars(text)
    drawn = bind_once(
        is_hex, lambda flag: transform(characters, lambda c, at: redraw(c, at, flag))
    )
    return array_join(drawn, "")


def _with_luhn_check_digit(number: Column) -> Column:
    """``number`` with the last digit that makes it pass the Luhn test."""
    body = left(number, length(number) - 1)

    def weighted(character: Column, position: Column) -> Column:
        doubled = translate(character, "0123456789", "0246813579")
        return when(position % 2 == 0, doubled).otherwise(character).cast("int")

    digits = transform(_split_chars(reverse(body)), weighted)
    total = aggregate(digits, lit(0), lambda a, b: a + b)
    return concat(body, pmod(-total, 10).cast("string"))


def _with_iban_check_digits(account: Column) -> Column:
    """``account`` with the two digits after its country that make it pass the test modulo 97."""
    country = left(account, lit(2))
    rest = substr(account, lit(5))

    def extended(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    remainder = aggregate(
        _split_chars(concat(rest, country, lit("00"))), lit(0), extended
    )
    return concat(country, format_string("%02d", 98 - remainder), rest)


def _with_valid_checksum(value: Column) -> Column:
    kind = col("kind")
    card = when(kind == "card", _with_luhn_check_digit(value))
    return card.when(kind == "bank_account", _with_iban_check_digits(value)).otherwise(
        value
    )


def _generate_ip_address(widened: bool) -> Column:
    def octet(original: Column, position: Column) -> Column:
        low, high = (
            lit(ends)[length(original) - 1] for ends in ([0, 10, 100], [10, 100, 256])
        )
        return (
            _seeded_random_index(position, lit(256))
            if widened
            else low + _seeded_random_index(position, high - low)
        )

    return array_join(
        transform(split("identity", r"\."), octet).cast("array<string>"), "."
    )


def _generate_candidates(entities: DataFrame, secret: str, attempt: int) -> DataFrame:
    """A ``surrogate`` for each entity. Where a format runs out of free values, it gets longer."""
    kind = col("kind")
    identity = col("identity")
    extra = attempt // _ATTEMPTS_PER_WIDTH

    def kept(patterns: dict[str, str]) -> Column:
        parts = (
            when(kind == k, regexp_extract(identity, p, 0)) for k, p in patterns.items()
        )
        return coalesce(*parts, lit(""))

    seed = sha2(concat_ws(" ", lit(f"{secret} {attempt}"), kind, identity), 384)
    seeded = entities.withColumns(
        {
            "seed": seed,
            "start": kept(_PRESERVED_PREFIXES),
            "end": kept(_PRESERVED_SUFFIXES),
        }
    )
    n_kept = length("start") + length("end")
    middle = substring(identity, length("start") + 1, length(identity) - n_kept)
    widened = concat(repeat(left(middle, lit(1)), extra), middle)
    alike = concat("start", _randomize_chars(widened), "end")
    address = when(kind == "ip_address", _generate_ip_address(widened=extra > 0))
    surrogate = address.otherwise(bind_once(alike, _with_valid_checksum))
    return seeded.select(*_ENTITY_KEY, surrogate.alias("surrogate"))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """A ``surrogate`` for each distinct ``kind`` and ``identity``, free of collisions.

    A proposal fails if it is a real value, is already given out, or is also made for a smaller
    identity. Only the entities whose proposal failed draw again.
    """
    real = entities.selectExpr("kind", "identity AS surrogate")
    rivals = Window.partitionBy("kind", "surrogate").orderBy(
        col("identity").asc_nulls_first()
    )
    waiting, settled = entities, []
    for attempt in range(_MAX_ATTEMPTS):
        proposed = materialize(_generate_candidates(waiting, _sha256_hex(key), attempt))
        taken = union_all([real, *(given.drop("identity") for given in settled)])
        contested = taken.join(proposed, ["kind", "surrogate"], "left_semi")
        judged, found = materialize_measured(
            union_all([proposed, contested])
            .withColumn("won", row_number().over(rivals) == 1)
            .filter("identity IS NOT NULL"),
            n_lost=count_if(~col("won")),
        )
        settled.append(judged.filter("won").drop("won"))
        if not found["n_lost"]:
            return union_all(settled)
        waiting = judged.filter("NOT won").select(*_ENTITY_KEY)
    raise RuntimeError(f"no unused surrogate is left for {found['n_lost']} entities")


def _match_mention_format(mention: Column, kind: Column, surrogate: Column) -> Column:
    """``surrogate`` with the capitals and the grouping of ``mention``."""

    def spell(sign: Column, character: Column) -> Column:
        model = coalesce(sign, right(mention, lit(1)))
        cased = when(model != lower(model), upper(character)).otherwise(character)
        return concat_ws("", cased, substr(sign, lit(2)))

    return array_join(
        zip_with(
            extract_significant_chars(mention, kind), _split_chars(surrogate), spell
        ),
        "",
    )


def _extract_mentions(docs: DataFrame, swaps: DataFrame) -> DataFrame:
    """Each ``mention`` with its ``place`` in a text, its entity and, for a given name, its swap."""
    text = col("row.text")
    given_names = col("given_names")
    mention = col("mention")
    found = regexp_extract_all(text, build_mention_pattern(col("names")), 0)
    mentions = (
        join_by_document_key(docs, find_given_names(docs, swaps))
        .filter(given_names.isNotNull() | has_mention(text))
        .withColumn("names", extract_name_words(text, given_names))
        .select("key", "names", posexplode(found).alias("place", "mention"))
        .withColumn("names", when(col("place") == 0, col("names")))
        .withColumn("kind", classify_mention(mention))
        .withColumn("identity", normalize_mention(mention, col("kind")))
    )
    swapped = swaps.selectExpr("'name' AS kind", "identity", "surrogate AS swap")
    return probe_join(materialize(mentions), swapped, _ENTITY_KEY, "left")


def _build_replacements(docs: DataFrame, key: str, given_names: DataFrame) -> DataFrame:
    """For each document with mentions, its ``names`` and its ``replacements`` in order."""
    mentions = _extract_mentions(
        docs.select("doc_id", "text"), build_name_mapping(given_names, _sha256_hex(key))
    )
    entities = materialize(
        mentions.filter("swap IS NULL").select(*_ENTITY_KEY).distinct()
    )
    spelled = _match_mention_format(
        col("mention"), col("kind"), coalesce("swap", "surrogate")
    )
    replacement = struct("place", "kind", spelled.alias("surrogate"))
    assigned = skew_join(
        mentions, assign_surrogates(entities, key), _ENTITY_KEY, "left"
    )
    return assigned.groupBy("key").agg(
        F.first("names", ignorenulls=True).alias("names"),
        sort_array(collect_set(replacement)).alias("replacements"),
    )


def replace_personal_data(
    docs: DataFrame,
    key: str,
    report: str | None = None,
    given_names: DataFrame | None = None,
) -> DataFrame:
    """All rows and columns of ``docs``, with surrogates for the personal data in ``text``.

    It covers email, IP and MAC addresses, phone, card, bank account and social security numbers,
    access keys, private keys and assigned secrets, and people's names. A name starts with a title
    or with one of ``given_names``, a table of ``name`` and ``gender`` that replaces the built-in
    one. Its words are then replaced wherever the text has them.

    The same ``key`` and corpus give the same result. Whoever has the key, or the job's query plans,
    can test guesses at the originals. If ``report`` is given, a column of that name lists the
    ``place``, ``kind`` and ``surrogate`` of each mention, but never the original. It replaces any
    column of that name, except that ``text`` is refused.

    Texts of any length are searched whole. Those without a mention, null and empty ones too, stay
    as they are. Null ids and repeated rows are treated like any others, further columns may have
    any name, and an empty table gives an empty one.
    """
    if report and report.lower() == "text":
        raise ValueError("the report cannot take the place of the text")
    if given_names is None:
        given_names = load_default_given_names(docs.sparkSession)
    found = materialize(_build_replacements(docs, key, given_names))
    text = col("row.text")
    replacements = col("replacements")
    gaps = split(text, build_mention_pattern(col("names")))
    parts = zip_with(
        gaps, replacements["surrogate"], lambda gap, new: concat_ws("", gap, new)
    )
    rewritten = when(replacements.isNotNull(), array_join(parts, "")).otherwise(text)
    listed = {report: coalesce(replacements, array())} if report else {}
    return unpack_rows(join_by_document_key(docs, found), text=rewritten, **listed)
