"""Detect mentions of personal data (PII) in text using Spark SQL regular expressions.

A mention consists of a non-identifying prefix that is preserved (``lead``), such as a country code
or ``token = "``, followed by the entity's surface form (``written``). Different surface forms of
one entity, such as a card number with and without spaces, have the same ``kind`` and ``value``.

Person names are detected by a leading title or common given name. Each word of a name is a separate
entity and is then matched throughout that text, including in uppercase, to catch later standalone
surnames. Initials and particles such as "van" are treated as formatting and preserved.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    initcap,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substr,
    transform,
    upper,
    when,
)

FEMALE, MALE = "female", "male"

# Entity kinds normalized by stripping separators and by lower-casing, respectively.
GROUPED_KINDS = ["card", "iban", "ssn", "phone"]
CASE_INSENSITIVE_KINDS = ["email", "ipv6", "mac"]

# Common given names, by script and gender.
GIVEN_NAMES = {
    ("Latin", FEMALE): (
        "Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Fatima Hannah Isabel "
        "Jane Jennifer Julia Laura Linda Lucía Maria María Marie Mary Olivia Priya Sabine Sarah "
        "Sophie Susan Ursula"
    ).split(),
    ("Latin", MALE): (
        "Ahmed Antonio Carlos Daniel David Diego François Friedrich George Hans Jacques James "
        "Javier John José Joseph Juan Klaus Luis Michael Miguel Paul Peter Pierre Rahul Richard "
        "Robert Thomas William Wolfgang"
    ).split(),
    (
        "Cyrillic",
        FEMALE,
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "Cyrillic",
        MALE,
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
    ("Greek", FEMALE): "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία".split(),
    ("Greek", MALE): "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος".split(),
}

# Honorifics, by implied gender.
TITLES = {
    FEMALE: "Mrs Ms Miss Frau Madame Mme Señora Sra госпожа κυρία".split(),
    MALE: "Mr Sir Herr Herrn Monsieur Señor Sr господин κύριος".split(),
    None: "Dr Prof Professor".split(),
}

# Particles that occur in person and street names.
_PARTICLES = (
    "al bin da de del della den der des di dos du la las le los van von zu".split()
)

# Street types, by language. The German ones are suffixes of compound words.
_STREET_WORDS = {
    "en": "Avenue Ave Boulevard Blvd Drive Lane Road Rd Street St".split(),
    "de": "allee gasse platz strasse straße weg".split(),
    "fr": "allée avenue boulevard chemin impasse quai rue".split(),
    "es": "Avenida Calle Paseo Plaza".split(),
}


class Rule(NamedTuple):
    """Regexes for the prefix (``lead``) and surface form (``written``) of an entity ``kind``."""

    kind: str
    lead: str
    written: str


_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}+"
_SECRET_NAME = (
    r"(?i:(?:[a-z]{1,20}+_){0,3}(?:token|secret|password|passwd|apikey|(?<=_)key))"
)
_NAME = r"\p{Lu}\p{Ll}{1,30}+(?:\p{Lu}\p{Ll}{1,30}+)?"
_PARTICLE = f"(?:{'|'.join(_PARTICLES)})"
_SURNAME = rf"(?:{_PARTICLE}[ -]){{0,2}}(?:[ODdLl]['’])?{_NAME}(?:-{_NAME})?"
_STREET = {
    language: f"(?:{'|'.join(words)})" for language, words in _STREET_WORDS.items()
}
_HOUSE_NUMBER = r"[1-9]\d{0,4}+[A-Fa-f]?"

# Non-identifying parts of an address: particles, street types and house number suffixes.
STREET_AFFIX_PATTERN = (
    rf"(?:(?<!\p{{L}})(?:{_PARTICLE}|[ODdLl](?=['’]))|{'|'.join(_STREET.values())}|(?<=\d)\p{{L}})"
    r"(?!\p{L})"
)

RULES = (
    Rule(
        "email",
        "",
        r"[\p{L}\d_][\p{L}\d._%+-]{0,127}+@(?:[\p{L}\d-]{1,63}+\.){1,8}\p{L}{2,24}",
    ),
    Rule("secret", _SECRET_NAME + r"""["']? ?[=:] ?["']""", r"""[^\s"']{6,}+"""),
    Rule("secret", _SECRET_NAME + r" ?[=:] ?", r"(?=[\w+/-]{0,64}\d)[\w+/-]{8,}+"),
    Rule("secret", r"AKIA|gh[pousr]_|sk-", r"[A-Za-z0-9]{16,}+"),
    Rule("ip", "", rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)"),
    Rule(
        "ipv6",
        "",
        rf"(?:{_HEXTET}:){{7}}{_HEXTET}|(?:{_HEXTET}:){{2,6}}(?::{_HEXTET}){{1,5}}",
    ),
    Rule("mac", "", r"(?:[0-9A-Fa-f]{2}:){5}[0-9A-Fa-f]{2}"),
    Rule("iban", "", r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?\d[A-Z\d]{3}){2,6}(?: ?\d{1,3})?"),
    Rule(
        "card", "", r"(?<!\d\.)\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}"
    ),
    Rule("ssn", "", r"\d{3}-\d{2}-\d{4}"),
    Rule("phone", r"(?:\+\d{1,3}[ .-]?)?", r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"),
    Rule("phone", r"\+(?:\d{1,3}[ .-]|[17]|\d\d)", r"\d(?:[ -]?\d){6,11}"),
    Rule("street", "", rf"{_HOUSE_NUMBER} (?:{_SURNAME} ){{1,3}}{_STREET['en']}"),
    Rule(
        "street",
        "",
        rf"\p{{Lu}}\p{{Ll}}{{6,40}}+ (?=\d)(?<={_STREET['de']} ){_HOUSE_NUMBER}",
    ),
    Rule("street", "", rf"{_HOUSE_NUMBER},? {_STREET['fr']}(?: {_SURNAME}){{1,2}}"),
    Rule("street", "", rf"{_STREET['es']}(?: {_SURNAME}){{1,3}},? {_HOUSE_NUMBER}"),
)

_START = r"(?<![\p{L}\d_])"
_END = r"(?![\p{L}\d_])"
_TITLES = [title for titles in TITLES.values() for title in titles]
_ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]
_ANY_TITLE = rf"(?:{'|'.join(_TITLES)})\.? "
_ANY_GIVEN = f"(?:{'|'.join(_ALL_GIVEN_NAMES)}) "
_REST_OF_NAME = rf"(?:\p{{Lu}}\. ?){{0,3}}+{_SURNAME}(?: (?!{_ANY_TITLE}){_SURNAME})?"
_INITIAL = r"[\p{Lu}" + "".join(title[0] for title in _TITLES if title.islower()) + "]"

# The two lookaheads are only an optimization: they skip the long alternations at most positions.
_FULL_NAME = (
    rf"(?={_INITIAL})(?=\p{{L}}{{2,12}}+\.? (?:{_PARTICLE}[ -]|[dl]['’]){{0,3}}\p{{Lu}}){_START}"
    f"(?:(?:{_ANY_TITLE}){{1,3}}+((?:{_NAME} )?{_REST_OF_NAME})"
    f"|((?:{_ANY_GIVEN}){{1,2}}{_REST_OF_NAME})){_END}"
)
_RULES_PATTERN = "|".join(f"(?:{rule.lead})(?:{rule.written})" for rule in RULES)


def has_mention(text: Column) -> Column:
    """Return whether the text mentions any entity, or false if it is null."""
    # Cheap prefilter: every rule requires at least one of these substrings.
    is_candidate = text.rlike("[0-9@=:_-]") | text.contains("AKIA")
    matches_rule = is_candidate & text.rlike(f"{_START}(?:{_RULES_PATTERN}){_END}")
    return coalesce(matches_rule | text.rlike(_FULL_NAME), lit(False))


def extract_name_words(text: Column) -> Column:
    """Extract the words of person names in the text, along with their uppercase variants."""
    full_name = lit(_FULL_NAME)
    names = concat(*[regexp_extract_all(text, full_name, group) for group in (1, 2)])
    words = array_distinct(regexp_extract_all(array_join(names, " "), lit(_NAME), 0))
    # Skip short names, which are indistinguishable from abbreviations in uppercase.
    uppercase = transform(
        F.filter(words, lambda word: length(word) > 3), lambda w: upper(w)
    )
    return concat(words, uppercase)


def build_mention_pattern(names: Column) -> Column:
    """Build a regex matching every mention in a text, given its ``extract_name_words`` output."""
    return concat(
        concat_ws("|", lit(f"{_START}(?:{_RULES_PATTERN}"), names), lit(f"){_END}")
    )


def extract_titled_given_names(text: Column, gender: str) -> Column:
    """Extract the given names that appear between a title for ``gender`` and a surname."""
    title = "(?:" + "|".join(TITLES[gender]) + rf")\.? (?:{_ANY_TITLE})?+"
    pattern = f"{_START}{title}({_NAME}) {_REST_OF_NAME}"
    return array_distinct(regexp_extract_all(text, lit(pattern)))


def parse_mentions(mentions: DataFrame) -> DataFrame:
    """Parse each ``mention`` and add ``kind``, ``lead``, ``written`` and ``value`` columns."""
    mention = col("mention")

    def match_rule(rule: Rule) -> Column:
        pattern = f"^({rule.lead})(?:{rule.written})$"
        prefix = regexp_extract(mention, pattern, 1)
        return when(mention.rlike(pattern), array(lit(rule.kind), prefix))

    parsed = coalesce(*map(match_rule, RULES), lit(["name", ""]))
    kind = col("kind")
    surface_form = col("written")
    value = (
        when(kind.isin(GROUPED_KINDS), regexp_replace(surface_form, r"\W", ""))
        .when(kind.isin(CASE_INSENSITIVE_KINDS), lower(surface_form))
        .when(kind == "name", initcap(surface_form))
        .otherwise(surface_form)
    )
    return (
        mentions.withColumn("parsed", parsed)
        .withColumns({"kind": col("parsed")[0], "lead": col("parsed")[1]})
        .withColumn("written", substr(mention, length("lead") + 1))
        .withColumn("value", value)
        .drop("parsed")
    )
