"""Pseudonymize PII with keyed, format-preserving surrogates, using only DataFrame operations.

A surrogate is derived from a hash of a secret key and the entity, and preserves the entity's kind
and format: names keep their script and gender, numbers their digit grouping, card and account
numbers a valid checksum, and addresses their street type.

Each entity maps to the same surrogate across the corpus, which preserves coreference. To keep
entities distinct, a surrogate is regenerated if it collides with another one or with a real entity.

Common given names are exempt from the last rule: they are permuted so that none maps to itself.
"""

import hmac
import json
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    floor,
    from_json,
    get,
    greatest,
    initcap,
    left,
    length,
    lit,
    lower,
    lpad,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    row_number,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from armslength.llm import entities
from armslength.llm.entities import FEMALE, GIVEN_NAMES, MALE
from armslength.llm.rows import ROW_COLUMN, pack_rows, unpack_rows
from armslength.operators.skew import join_large, salted_join
from armslength.sources.storage import materialize

# Allow longer surrogates after this many collisions, as the format may have no unused values left.
FORMAT_ATTEMPTS = 6
MAX_ATTEMPTS = 100


class ScriptSpec(NamedTuple):
    """A script's letters and (female, male) endings for synthetic given names and surnames."""

    consonants: str
    vowels: str
    given_endings: tuple[str, str]
    surname_endings: tuple[str, str]


_SCRIPTS = {
    "Latin": ScriptSpec("bcdfghklmnprstvz", "aeiou", ("na", "ro"), ("ton", "ton")),
    "Cyrillic": ScriptSpec("бвгдзклмнпрстфхш", "аеиоу", ("на", "н"), ("лова", "лов")),
    "Greek": ScriptSpec("βγδζθκλμνπρστφχ", "αεηιο", ("νία", "ρος"), ("λάκη", "λάκης")),
}
_FEMALE_SURNAME = "[аяαάηήυύ]$"

# Replacement letters for other scripts found in email addresses and passwords.
_OTHER_LETTERS = {
    "Arabic": "ابتجدرسعفكلمنهوي",
    "Devanagari": "कगचजतदनपबमयरलवसह",
    "Han": "王李张刘陈杨黄赵周吴明华文平安林",
    "Hangul": "김이박최정강조윤장임민서준하지우",
    "Hebrew": "אבגדהוזחטילמנסרת",
    "Hiragana": "あかさたなはまやらわきしちにみり",
    "Katakana": "アカサタナハマヤラワキシチニミリ",
}

# Character classes as (pattern matching the lowercased character, replacement alphabet) pairs.
_DIGITS = [("[0-9]", "0123456789")]
_HEXADECIMAL = [("[0-9a-f]", "0123456789abcdef")]
_CHARACTER_CLASSES = [
    *_DIGITS,
    *[(f"[{script.vowels}]", script.vowels) for script in _SCRIPTS.values()],
    *[(rf"\p{{Is{name}}}", script.consonants) for name, script in _SCRIPTS.items()],
    *[(rf"\p{{Is{name}}}", letters) for name, letters in _OTHER_LETTERS.items()],
    (r"\p{L}", _SCRIPTS["Latin"].consonants),
]
_STREET_CLASSES = [("[0-9]", "123456789"), *_CHARACTER_CLASSES]

DrawFn = Callable[[Column | int, Column | int], Column]


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII in ``text`` with surrogates and add the replacement count as ``n_mentions``.

    Texts without mentions, including null and empty ones, pass through unchanged with no shuffle.
    Duplicate rows are preserved. Anyone with ``key`` can test guesses at the original values, and
    it appears in query plans, so treat event logs and the shared folder as being as sensitive as
    the source texts.
    """
    text = col("text")
    clean_docs = pack_rows(
        docs.filter(~entities.has_mention(text)), text=text, n_mentions=lit(0)
    )
    pii_docs = pack_rows(
        docs.filter(entities.has_mention(text)), number=monotonically_increasing_id()
    )
    text = col(ROW_COLUMN)["text"]
    pii_docs = materialize(
        pii_docs.withColumn("names", entities.extract_name_words(text))
    )
    pattern = entities.build_mention_pattern(col("names"))

    mentions = materialize(_extract_mentions(pii_docs, text, pattern))
    entities_df = mentions.groupBy("kind", "value").agg(F.min("gender").alias("gender"))
    with_surrogates = salted_join(
        mentions, assign_surrogates(entities_df, key), ["kind", "value"]
    )
    sorted_surrogates = sort_array(
        collect_list(struct("position", _format_surrogate().alias("new")))
    )
    replacements = with_surrogates.groupBy("number").agg(
        sorted_surrogates["new"].alias("new")
    )

    fragments = split(text, pattern)
    interleaved = zip_with(
        fragments, "new", lambda fragment, surrogate: concat_ws("", fragment, surrogate)
    )
    pseudonymized = join_large(pii_docs, replacements, ["number"]).select(
        ROW_COLUMN,
        array_join(interleaved, "").alias("text"),
        F.size("new").alias("n_mentions"),
    )
    return unpack_rows(clean_docs.unionByName(pseudonymized), "text", "n_mentions")


def assign_surrogates(entities_df: DataFrame, key: str) -> DataFrame:
    """Assign a ``surrogate`` to each distinct ``kind`` and ``value``.

    Given names may also have a ``gender``. Each attempt generates a candidate for every pending
    entity. If several entities generate the same candidate, the smallest ``value`` gets it.
    Candidates that match a real entity or an assigned surrogate are rejected. Entities left
    without a surrogate are retried.
    """
    entities_df = materialize(entities_df)
    name_mapping = from_json(
        lit(json.dumps(_build_given_name_mapping(key))), "MAP<STRING, STRING>"
    )
    mapped_name = when(col("kind") == "name", name_mapping[col("value")])
    assigned = entities_df.select(
        "kind", "value", mapped_name.alias("surrogate")
    ).dropna()
    pending = entities_df.filter(mapped_name.isNull())
    real_values = entities_df.select("kind", col("value").alias("surrogate"))

    collision_window = Window.partitionBy("kind", "surrogate").orderBy(
        asc_nulls_first("value")
    )
    is_accepted = (row_number().over(collision_window) == 1) & name_mapping[
        col("surrogate")
    ].isNull()
    for attempt in range(MAX_ATTEMPTS):
        candidates = _with_candidate(pending, key, attempt)
        with_reserved = candidates.unionByName(
            real_values.union(assigned.drop("value")), allowMissingColumns=True
        )
        checked = materialize(
            with_reserved.withColumn("wins", is_accepted).filter("value IS NOT NULL")
        )
        assigned = assigned.union(checked.filter("wins").select(*assigned.columns))
        pending = checked.filter("NOT wins").select(*entities_df.columns)
        if pending.isEmpty():
            return assigned
    raise RuntimeError(
        f"Some entities found no free surrogate in {MAX_ATTEMPTS} attempts."
    )


def _extract_mentions(pii_docs: DataFrame, text: Column, pattern: Column) -> DataFrame:
    """Return each mention's row ``number``, ``position``, entity and gender implied by its title."""
    mention_arrays = pii_docs.select(
        "number",
        regexp_extract_all(text, pattern, 0).alias("mentions"),
        *[
            entities.extract_titled_given_names(text, gender).alias(gender)
            for gender in (FEMALE, MALE)
        ],
    )

    def with_gender(mention: Column) -> Column:
        genders = [
            when(array_contains(gender, mention), gender) for gender in (FEMALE, MALE)
        ]
        return struct(mention.alias("mention"), coalesce(*genders).alias("gender"))

    explode_expr = posexplode(transform("mentions", with_gender)).alias(
        "position", "own"
    )
    exploded = mention_arrays.select("number", explode_expr).select(
        "number", "position", "own.*"
    )
    return entities.parse_mentions(exploded).drop("mention")


def _build_given_name_mapping(key: str) -> dict[str, str]:
    """Build a keyed cyclic permutation of the common given names within each script and gender."""
    name_mapping = {}
    for names in GIVEN_NAMES.values():
        cycle = sorted(
            names, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256")
        )
        name_mapping.update(zip(cycle, cycle[1:] + cycle[:1]))
    return name_mapping


def _with_candidate(pending: DataFrame, key: str, attempt: int) -> DataFrame:
    kind, value = col("kind"), col("value")
    extra_length = max(0, attempt + 1 - FORMAT_ATTEMPTS)
    local_part = substring_index(value, "@", 1)
    host = regexp_extract(value, r"(@.*)\.", 1)
    seeds = {
        "seed": sha2(concat_ws("\0", lit(key), lit(attempt), kind, value), 256),
        "host_seed": sha2(concat_ws("\0", lit(key), host), 256),
    }
    draw = _make_seeded_draw("seed")
    padded = concat(
        when(kind == "email", local_part).otherwise(value), lit("0" * extra_length)
    )
    tld = regexp_extract(value, r"\.[^.]*$", 0)
    # Email addresses with the same host get the same surrogate host.
    domain = concat(_scramble(host, _make_seeded_draw("host_seed")), tld)
    is_hexadecimal = kind.isin("ipv6", "mac") | value.rlike(
        "^(?=.*[a-f])[0-9a-f]{16,}$"
    )
    candidate = (
        when(kind == "name", _generate_name(value, col("gender"), draw, extra_length))
        .when(
            kind == "ip", _generate_ip_address(value, draw, any_width=extra_length > 0)
        )
        .when(kind == "card", _generate_card_number(padded, draw))
        .when(kind == "iban", _generate_iban(padded, draw))
        .when(kind == "street", _generate_street_address(value, draw, extra_length))
        .when(kind == "email", concat(_scramble(padded, draw), domain))
        .when(is_hexadecimal, _scramble(padded, draw, _HEXADECIMAL))
        .otherwise(_scramble(padded, draw))
    )
    return pending.withColumns(seeds).withColumn("surrogate", candidate).drop(*seeds)


def _make_seeded_draw(seed_col: str) -> DrawFn:
    """Return a function that hashes ``seed_col`` and an index to an integer in ``[0, size)``."""
    return lambda index, size: pmod(xxhash64(seed_col, lit(index)), lit(size)).cast(
        "int"
    )


def _pick_letter(letters: str, draw: DrawFn, index: Column) -> Column:
    return substr(lit(letters), draw(index, len(letters)) + 1, lit(1))


def _scramble(
    text: Column,
    draw: DrawFn,
    char_classes: Sequence[tuple[str, str]] = _CHARACTER_CLASSES,
) -> Column:
    """Replace each character with one drawn from its first matching character class, if any."""

    def replace_character(character: Column, index: Column) -> Column:
        branches = [
            when(lower(character).rlike(pattern), _pick_letter(letters, draw, index))
            for pattern, letters in char_classes
        ]
        return _match_case(character, coalesce(*branches, character))

    return array_join(transform(split(text, ""), replace_character), "")


def _generate_name(
    name: Column, gender: Column, draw: DrawFn, extra_syllables: int
) -> Column:
    """Generate a name in the same script, with a gender-matched given name or surname ending."""
    indices = sequence(
        lit(1), greatest(floor(length(name) / 3), lit(2)) + extra_syllables
    )

    def build_name(script: ScriptSpec) -> Column:
        def build_syllable(i: Column) -> Column:
            return concat(
                _pick_letter(script.consonants, draw, i),
                _pick_letter(script.vowels, draw, -i),
            )

        ending = (
            when(gender == FEMALE, script.given_endings[0])
            .when(gender == MALE, script.given_endings[1])
            .when(name.rlike(_FEMALE_SURNAME), script.surname_endings[0])
            .otherwise(script.surname_endings[1])
        )
        return initcap(
            concat(array_join(transform(indices, build_syllable), ""), ending)
        )

    branches = [
        when(name.rlike(rf"^\p{{Is{script_name}}}"), build_name(spec))
        for script_name, spec in _SCRIPTS.items()
    ]
    return coalesce(*branches, build_name(_SCRIPTS["Latin"]))


def _generate_street_address(
    address: Column, draw: DrawFn, extra_digits: int
) -> Column:
    """Replace the street name and house number, keeping affixes. Only the number can get longer."""
    address = regexp_replace(address, r"\d+", "$0" + r"\0" * extra_digits)
    affixes = regexp_extract_all(address, lit(entities.STREET_AFFIX_PATTERN), 0)

    def replace_part(part: Column, part_index: Column) -> Column:
        def draw_for_part(index: Column, size: int) -> Column:
            return draw(xxhash64(part_index, index), size)

        return concat_ws(
            "",
            _scramble(part, draw_for_part, _STREET_CLASSES),
            get(affixes, part_index),
        )

    return array_join(
        transform(split(address, entities.STREET_AFFIX_PATTERN), replace_part), ""
    )


def _generate_ip_address(address: Column, draw: DrawFn, any_width: bool) -> Column:
    """Generate an IPv4 address, preserving each octet's digit count unless ``any_width`` is set."""

    def replace_octet(octet: Column, index: Column) -> Column:
        if any_width:
            return draw(index, 256).cast("string")
        range_start, range_size = (
            lit(by_width)[length(octet) - 1]
            for by_width in ([0, 10, 100], [10, 90, 156])
        )
        return (range_start + draw(index, range_size)).cast("string")

    return array_join(transform(split(address, r"\."), replace_octet), ".")


def _generate_card_number(number: Column, draw: DrawFn) -> Column:
    """Generate a card number with the same first digit and Luhn checksum, preserving validity."""
    middle = _scramble(substr(number, lit(2), length(number) - 2), draw, _DIGITS)
    payload = concat(left(number, lit(1)), middle)
    check_digit = pmod(
        _luhn_sum(number) - _luhn_sum(concat(payload, lit("0"))), lit(10)
    )
    return concat(payload, check_digit.cast("string"))


def _luhn_sum(number: Column) -> Column:
    digits = reverse(split(number, "")).cast("ARRAY<INT>")
    terms = transform(
        digits, lambda d, i: when((i % 2 == 1) & (d < 9), 2 * d % 9).otherwise(d)
    )
    return aggregate(terms, lit(0), lambda acc, term: acc + term)


def _generate_iban(iban: Column, draw: DrawFn) -> Column:
    """Generate a valid IBAN with the same country code and format."""
    country = left(iban, lit(2))
    account = _scramble(substr(iban, lit(5)), draw)
    remainder = aggregate(
        split(concat(account, country, lit("00")), ""),
        lit(0),
        lambda acc, character: concat_ws("", acc, conv(character, 36, 10)).cast("int")
        % 97,
    )
    return concat(country, lpad(98 - remainder, 2, "0"), account)


def _format_surrogate() -> Column:
    """Format a surrogate with the original mention's prefix, digit grouping and capitalization."""
    kind = col("kind")
    original = col("written")
    surrogate = col("surrogate")
    characters = split(surrogate, "")
    grouped = zip_with(
        split(original, r"\w"), characters, lambda a, b: concat_ws("", a, b)
    )
    case_matched = zip_with(split(original, ""), characters, _match_case)
    formatted = (
        when(kind.isin(entities.GROUPED_KINDS), array_join(grouped, ""))
        .when(~kind.isin("name", *entities.CASE_INSENSITIVE_KINDS), surrogate)
        .when(
            original.rlike(r"^\P{Ll}*$") & (original != lower(original)),
            upper(surrogate),
        )
        .when(kind == "name", surrogate)
        .otherwise(array_join(case_matched, ""))
    )
    return concat("lead", formatted)


def _match_case(model: Column, character: Column) -> Column:
    return when(model != lower(model), upper(character)).otherwise(character)
