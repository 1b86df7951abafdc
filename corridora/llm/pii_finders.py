"""Patterns for candidate PII spans, and the signals that labelers use for each kind of PII.

All patterns are Java regular expressions. Those that scan the full text use possessive quantifiers
and match only from the start of a character run, so they take linear time and constant stack space.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from corridora.llm.expressions import let

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "iban", "secret", "name", "address", "birthdate")

# Common given names in English, French, German, Portuguese and Spanish.
GIVEN_NAMES = """
    Alice Andrew Anna Antonio Barbara Carlos Carmen Charles Claire Daniel David Elizabeth Emily Emma
    Fernando Francisco François Hans Helen Isabel Jacques James Jane Javier Jean Jennifer Jessica
    João John José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lucas Luis Manuel Margaret Maria
    María Marie Mary Matthew Michael Miguel Monika Nancy Nathalie Nicolas Oliver Olivia Patricia
    Paul Pedro Peter Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula
    William Wolfgang
""".split()
# Words that precede a person's name, and words that mark a capitalised phrase as a thing or place.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra Dear".split()
NON_PERSON_WORDS = """
    Airport Avenue Bank Church College Commons Company Corporation Foundation Hospital Inc Institute
    Lake Licence License Ltd Museum Park Public River Road Saint San School Street University
    Version
""".split()
STREET_TYPES = (
    "Street St Avenue Ave Road Rd Boulevard Blvd Lane Ln Drive Court Place Way".split()
)
MAIL_PROVIDERS = "gmail outlook hotmail yahoo icloud protonmail gmx aol".split()
# Prefixes of common API keys and access tokens.
KEY_PREFIXES = (
    "AKIA ASIA AIza ghp_ gho_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp-".split()
)
# Context words indicating that the following code or number is not PII.
NON_PII_CUES = """
    build checksum commit digest doi invoice isbn issn md5 model order part published release
    released revision serial sha1 sha256 sku tracking version
""".split()

# Leading digits of Visa, Mastercard, American Express, JCB and Discover cards.
_CARD_ISSUERS = r"^(?:4|5[1-5]|2[2-7]|3[47]|35|6011|65)"
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_LOCAL_PART = r"[A-Za-z0-9._%+-]"
_KEY_CHARACTER = r"[A-Za-z0-9_+/-]"
_CAPITALISED = r"\p{Lu}\p{Ll}++"
_OBFUSCATED_DOT = r"(?: ?[\[(]dot[\])] ?| dot |\.)"
_HEX_GROUPS = r"[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){2,7}+"


def any_of(words: list[str]) -> str:
    """Return a regex that matches any one of ``words``."""
    return f"(?:{'|'.join(words)})"


@dataclass(frozen=True)
class SpanFinder:
    """A rule that treats matches of ``pattern`` as candidate spans for one kind of PII.

    ``needs`` is a prefilter: texts that do not match it are not scanned. Candidates that do not
    match ``plausible`` are discarded. If ``is_base`` is set, candidates that pass ``check`` are
    always PII. Labelers vote using the format patterns (``usual`` for, ``unusual`` against), the
    gazetteer patterns (``listed`` for, ``barred`` against) and the preceding context ``cues``.
    """

    kind: str
    pattern: str
    cues: str
    needs: str = "[0-9]"
    plausible: str = ""
    is_base: bool = False
    check: Callable[[Column], Column] | None = None
    usual: str | None = None
    unusual: str | None = None
    listed: str | None = None
    barred: str | None = None


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")


def _is_phone(value: Column) -> Column:
    return F.length(_digits(value)).between(9, 15)


def _is_card(value: Column) -> Column:
    """Apply the Luhn check: double every second digit from the right, then sum all digits."""
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])

    def passes_luhn(digits: Column) -> Column:
        reversed_digits = F.split(F.reverse(digits), "").cast("array<int>")
        terms = F.transform(
            reversed_digits,
            lambda d, i: F.when(i % 2 == 1, F.get(doubled, d)).otherwise(d),
        )
        total = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
        return F.when(F.length(digits).between(13, 19), total % 10 == 0).otherwise(
            False
        )

    return let(_digits(value), passes_luhn)


def _is_iban(value: Column) -> Column:
    """Validate the IBAN checksum: the rotated code, with letters as 10 to 35, must be 1 mod 97."""
    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(....)(.*)", "$2$1")
    numbers = F.transform(
        F.split(rotated, ""), lambda char: F.conv(char, 36, 10).cast("int")
    )
    remainder = F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, x: (acc * F.when(x < 10, 10).otherwise(100) + x) % 97,
    )
    return remainder == 1


_EMAIL_FINDER = SpanFinder(
    "email",
    rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    cues="e-?mail|mailto|contact|write to|courriel|correo",
    needs="@",
    is_base=True,
    usual=r"[^A-Za-z][A-Za-z]{2,6}$",
    listed=rf"(?i)\b{any_of(MAIL_PROVIDERS)}\b",
)
_IP_FINDER = SpanFinder(
    "ip",
    r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    cues="ip|ipv[46]|address|host|client|server|login",
    is_base=True,
    check=_is_ip,
    unusual=r"(?:^|\.)0[0-9]",
    barred=r"^(?:0|127|255)\.",
)
_CARD_FINDER = SpanFinder(
    "card",
    r"[0-9](?:[ -]?[0-9])++",
    cues="card|visa|mastercard|amex|credit|debit|carte|kreditkarte|tarjeta",
    plausible="^.{13,37}$",
    is_base=True,
    check=_is_card,
    usual=r"^[0-9]{4}([ -])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})$",
    unusual=r"(?:^|[ -])[0-9]{1,3}[ -]",
    listed=_CARD_ISSUERS,
    barred="^[01789]",
)
_PHONE_FINDER = SpanFinder(
    "phone",
    r"\+[0-9][ ().0-9-]+[0-9]",
    cues="call|phone|telephone|tel|mobile|cell|fax|téléphone|telefon|teléfono",
    plausible="^.{8,}",
    is_base=True,
    check=_is_phone,
    usual=r"^(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[.-])[0-9]{3,4}[ .-][0-9]{4}$",
    barred=r"^\+0",
)

FINDERS = (
    _EMAIL_FINDER,
    _IP_FINDER,
    _CARD_FINDER,
    _PHONE_FINDER,
    replace(
        _EMAIL_FINDER,
        pattern=rf"(?<!{_LOCAL_PART}){_LOCAL_PART}++ ?[\[(]at[\])] ?"
        rf"[A-Za-z0-9-]++(?:{_OBFUSCATED_DOT}[A-Za-z0-9-]++)++",
        needs=r"at[\])]",
        is_base=False,
    ),
    SpanFinder(
        "ip",
        rf"(?<![\w:]){_HEX_GROUPS}(?![\w:])",
        cues=_IP_FINDER.cues,
        needs=":",
        plausible="::|(?::[^:]++){7}",
        usual="^[23fF][0-9A-Fa-f]{3}:",
    ),
    # The base patterns greedily consume any trailing digits and then fail validation.
    replace(
        _CARD_FINDER,
        pattern=r"(?<![0-9])(?:[0-9]{13,19}+|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])",
        is_base=False,
    ),
    replace(
        _PHONE_FINDER,
        pattern=r"(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])"
        r"[0-9]{3,4}[ .-][0-9]{4}(?![0-9])",
        is_base=False,
        check=None,
    ),
    SpanFinder(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        cues="ssn|social security|taxpayer",
        check=lambda value: ~value.rlike("^(?:000|666|9)|-00-|0000$"),
    ),
    SpanFinder(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}+(?: ?[0-9]{1,3})?+(?![A-Za-z0-9])",
        cues="iban|account|konto|compte|cuenta",
        check=_is_iban,
    ),
    SpanFinder(
        "secret",
        rf"(?<!{_KEY_CHARACTER}){_KEY_CHARACTER}{{20,}}+=?=?",
        cues="token|key|apikey|secret|password|passwd|bearer|authorization",
        plausible="^(?=[^0-9]*+[0-9])[^A-Za-z]*+[A-Za-z]",
        unusual="[a-z]{3}[/_-][a-z]{3,}+[/_-]",
        listed=f"^{any_of(KEY_PREFIXES)}",
    ),
    SpanFinder(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!{any_of(TITLES)} ){_CAPITALISED}(?: {_CAPITALISED}){{1,2}}+",
        cues=rf"(?:{any_of(TITLES)}|name|name is|signed|sincerely|regards)(?=[.:, \n]++$)",
        needs="",
        listed=rf"(?:^| ){any_of(GIVEN_NAMES)} ",
        barred=rf"\b{any_of(NON_PERSON_WORDS)}\b",
    ),
    SpanFinder(
        "address",
        rf"(?<![0-9])[0-9]{{1,5}}+ (?:{_CAPITALISED} ){{1,3}}{any_of(STREET_TYPES)}\b",
        cues="address|lives? at|resides? at|ship to|deliver to",
        listed="(?:Street|Avenue|Road|Boulevard|Lane)$",
    ),
    SpanFinder(
        "birthdate",
        r"(?<![0-9])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}([./])[0-9]{1,2}\1[0-9]{4})(?![0-9])",
        cues="born|birth|birthday|dob|geboren|naissance|nacimiento",
    ),
)
