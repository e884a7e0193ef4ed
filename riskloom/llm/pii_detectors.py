"""PII detectors: regexes that extract candidate spans, and the gazetteers and context cues used to label them."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    conv,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    transform,
    when,
)

# Common given and family names in English, German, French and Spanish.
GIVEN_NAMES = (
    "alice amanda andreas andrew anna anne antonio barbara bob carlos carmen charles christopher claire daniel "
    "david elizabeth emily emma francisco george hans isabel jack james jane javier jean jennifer jessica john "
    "josé joseph juan julia karen klaus laura linda lisa lucía luis manuel maria maría marie mary matthew michael "
    "michel nathalie nicolas olivia patricia paul peter petra philippe pierre richard robert sabine sarah sophie "
    "stefan susan thomas ursula william wolfgang"
)
FAMILY_NAMES = (
    "anderson becker bernard brown clark davis doe dubois dupont durand fernández fischer garcia garcía gómez "
    "gonzález harris hernández hoffmann jackson johnson jones laurent lee lefebvre leroy lewis lópez martin "
    "martínez meyer miller moore moreau müller pérez robinson rodríguez sánchez schmidt schneider schulz smith "
    "taylor thompson wagner walker weber williams wilson"
)
# Words indicating that a capitalised phrase names a place, organisation or document.
PUBLIC_WORDS = (
    "agency airport association avenue bank church city college commons company corporation council county "
    "department foundation group hospital inc institute library licence license ltd ministry museum national "
    "office park policy public republic reserved river road school service states street team united university"
)
# Titles that precede a name, and capitalised sentence openers that are not part of a name.
TITLES = (
    "dear doña dr frau herr madame miss mme monsieur mr mrs ms prof señor señora sr sra"
)
NAME_LEAD_WORDS = "ask by call contact email from hello hi meet name thanks the to"
STREET_TYPES = "ave avenue blvd boulevard court drive lane place rd road square st street terrace way"
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud outlook proton yahoo"
ROLE_MAILBOXES = (
    "abuse admin contact help info no-reply noreply postmaster sales support webmaster"
)
IBAN_COUNTRIES = "at be ch de dk es fi fr gb ie it lu nl no pl pt se"
# Documented access key prefixes for well-known services.
KEY_PREFIXES = (
    "aiza akia asia gho_ ghp_ github_pat_ glpat- hf_ sk- sk_live_ xoxb- xoxp-"
)
# Words indicating that the following number or code is a non-personal identifier.
NEGATIVE_CUES = "build checksum commit doi hash invoice isbn item md5 order release revision sha1 sha256 sku version"


def regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _build_cue_pattern(words: str) -> str:
    """Build a regex that matches any of the cue words with at most two other words between it and the span."""
    return (
        rf"(?<!\p{{L}}){regex_alternation(words)}(?:\P{{L}}+\p{{L}}+){{0,2}}\P{{L}}*$"
    )


def _digit_count(value: Column) -> Column:
    return regexp_count(value, lit("[0-9]"))


def _is_valid_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(reverse(regexp_extract_all(value, lit("[0-9]"), 0)), luhn_term)
    return _digit_count(value).between(12, 19) & (
        aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0
    )


def _is_valid_iban(value: Column) -> Column:
    rotated = regexp_extract_all(
        regexp_replace(value, "^(.{4})(.*)", "$2$1"), lit("[0-9A-Z]"), 0
    )
    numbers = transform(rotated, lambda char: conv(char, 36, 10).cast("int"))
    return (
        aggregate(
            numbers,
            lit(0),
            lambda acc, n: (acc * when(n > 9, 100).otherwise(10) + n) % 97,
        )
        == 1
    )


@dataclass(frozen=True)
class Detector:
    """A rule whose candidate spans are the leftmost non-overlapping ``pattern`` matches that pass ``valid``.

    ``needs`` is a prefilter: texts that do not match it are skipped. Spans from a ``certain`` detector are
    always treated as PII. The remaining fields configure the labelers. Their patterns are matched
    case-insensitively against the span, except ``cue``, which is matched against the preceding text.
    """

    kind: str
    pattern: str
    needs: str = "[0-9]"
    certain: bool = False
    valid: Callable[[Column], Column] | None = None
    checksum: Callable[[Column], Column] | None = None
    canonical: str | None = None
    listed_start: str | None = None
    listed_end: str | None = None
    public: str | None = None
    cue: str | None = None


_MAIL_CUE = _build_cue_pattern("contact correo courriel e-mail email mail reach write")
_PHONE_CUE = _build_cue_pattern(
    "call cell fax mobile phone tel telefon teléfono telephone téléphone"
)
_IP_CUE = _build_cue_pattern("address client host ip ipv6 login")
_CARD_CUE = _build_cue_pattern(
    "account amex card carte compte cuenta karte konto mastercard passport tarjeta visa"
)
# Four groups of four digits, excluding numbers whose groups are all identical.
_CARD_FORMAT = r"^([0-9]{4})(?!(?:[ -]?\1){3})(?:[ -]?[0-9]{4}){3}$"
_CARD_ISSUER = "^(?:4|5[1-5]|3[47]|6011)(?=(?:[ -]?[0-9]){11})"
_NON_NAME_LOOKAHEAD = (
    rf"(?!(?iu:{regex_alternation(TITLES + ' ' + NAME_LEAD_WORDS)})(?!\p{{L}}))"
)

# The patterns use possessive quantifiers and only match from the start of a character run. They find the same
# spans as their backtracking equivalents, but in linear time and without deep recursion on very long runs.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        certain=True,
        canonical=r"\.[a-z]{2,}$",
        listed_end=rf"@{regex_alternation(MAIL_PROVIDERS)}\.",
        public=f"^{regex_alternation(ROLE_MAILBOXES)}@",
        cue=_MAIL_CUE,
    ),
    Detector(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        certain=True,
        valid=lambda value: ~value.rlike(
            "[1-9][0-9]{3}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9]"
        ),
        canonical=r"^[1-9][0-9]{1,2}(?:\.(?:0|[1-9][0-9]{0,2})){3}$",
        public=r"^(?:0|10|127|255|192\.168)\.",
        cue=_IP_CUE,
    ),
    Detector(
        "card",
        "[0-9](?:[ -]?[0-9])++",
        certain=True,
        valid=_is_valid_card,
        checksum=_is_valid_card,
        canonical=_CARD_FORMAT,
        listed_start=_CARD_ISSUER,
        cue=_CARD_CUE,
    ),
    Detector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        certain=True,
        valid=lambda value: _digit_count(value).between(9, 15),
        canonical=r"^\+[1-9]",
        cue=_PHONE_CUE,
    ),
    Detector(
        "email",
        r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
        needs=r"[\[(]at[\])]",
        canonical=r"[ .\])][a-z]{2,}$",
        listed_end=rf"\b{regex_alternation(MAIL_PROVIDERS)}\b",
        public=rf"^{regex_alternation(ROLE_MAILBOXES)}\b",
        cue=_MAIL_CUE,
    ),
    Detector(
        "ip",
        r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![\w:])",
        canonical="^[23]...:",
        cue=_IP_CUE,
    ),
    Detector(
        "phone",
        r"(?<![\w+.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])[0-9]{2,8}(?:[ .-][0-9]{2,6}){0,3}+(?![\w-])",
        valid=lambda value: _digit_count(value).between(7, 15),
        canonical=r"^(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}$",
        cue=_PHONE_CUE,
    ),
    Detector(
        "ssn",
        r"(?<![\w-])[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}(?![\w-])",
        canonical="^(?!000|666|9)...-(?!00)..-(?!0000)",
        cue=_build_cue_pattern("security ssn taxpayer"),
    ),
    Detector(
        "account",
        r"(?<![\w.-])(?:[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{8,19})(?!\w)",
        canonical=_CARD_FORMAT,
        listed_start=_CARD_ISSUER,
        cue=_CARD_CUE,
    ),
    Detector(
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        checksum=_is_valid_iban,
        listed_start=f"^{regex_alternation(IBAN_COUNTRIES)}",
        cue=_build_cue_pattern("account compte cuenta iban konto"),
    ),
    Detector(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+",
        canonical="^(?-i)(?=[^a-z]*+[a-z])(?=[^A-Z]*+[A-Z])[A-Za-z0-9]{32,64}$",
        listed_start=f"^{regex_alternation(KEY_PREFIXES)}",
        cue=_build_cue_pattern(
            "apikey authorization bearer credential key passwd password secret token"
        ),
    ),
    Detector(
        "birthdate",
        r"(?<![\w.-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})(?!\w)",
        cue=_build_cue_pattern(
            "birth birthday born dob geboren geburtsdatum nacida nacido nacimiento naissance née"
        ),
    ),
    Detector(
        "address",
        r"(?<![\w.,-])[0-9]{1,5}(?: \p{Lu}\p{Ll}++){2,4}",
        listed_end=f" {regex_alternation(STREET_TYPES)}$",
        cue=_build_cue_pattern("address adresse dirección lives resides wohnt"),
    ),
    Detector(
        "name",
        rf"(?=\p{{Lu}}\p{{Ll}}++ \p{{Lu}})(?<!\p{{L}}){_NON_NAME_LOOKAHEAD}"
        r"(\p{Lu}\p{Ll}++)(?! \1)(?: \p{Lu}\.)?(?:[ -]\p{Lu}\p{Ll}++){1,2}",
        needs=" ",
        listed_start=f"^{regex_alternation(GIVEN_NAMES)} ",
        listed_end=f" {regex_alternation(FAMILY_NAMES)}$",
        public=rf"\b{regex_alternation(PUBLIC_WORDS)}\b",
        cue=rf"(?<!\p{{L}})(?:{regex_alternation(TITLES)}\.?|name is|name:|regards,|signed,?)\s+$",
    ),
)
NEGATIVE_CUE_PATTERN = _build_cue_pattern(NEGATIVE_CUES)
