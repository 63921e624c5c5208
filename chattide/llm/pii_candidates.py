"""Proposing spans that may be personal data, and describing their format and context.

All patterns take time linear in the text, and none recurses, however long a run of letters or
digits is. Everything here is a SQL expression.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from chattide.llm.columns import between, code_points, let, running

KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "secret")

# Words that announce each kind, and words that announce a harmless number or code.
CUES = {
    "email": ("email", "e-mail", "mail", "write to", "correo", "courriel"),
    "ip": ("ip", "address", "host", "client", "logged in from"),
    "card": ("card", "visa", "mastercard", "amex", "kreditkarte", "tarjeta", "carte"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "teléfono",
        "téléphone",
    ),
    "national_id": ("ssn", "social security", "tax id"),
    "iban": ("iban", "account", "konto", "cuenta", "compte"),
    "secret": ("token", "secret", "password", "key", "bearer", "passwort"),
}
NON_PII_CUES = (
    *("order", "invoice", "isbn", "version", "serial", "part", "item", "tracking"),
    *("commit", "sha", "checksum", "build", "total", "page", "year"),
)

_CONTEXT_CHARS = 32
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_MAILBOX = "[A-Za-z0-9._%+-]"
_KEY_CHARACTER = "[A-Za-z0-9_+/-]"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _passes_luhn(value: Column) -> Column:
    def weighed(digit: Column, place: Column) -> Column:
        doubled = digit.cast("int") * (1 + place % 2)
        return doubled - 9 * (doubled > 9).cast("int")

    from_right = F.transform(F.split(F.reverse(_extract_digits(value)), ""), weighed)
    checks_out = F.aggregate(from_right, F.lit(0), lambda total, x: total + x) % 10 == 0
    return F.when(
        F.length(_extract_digits(value)).between(13, 19), checks_out
    ).otherwise(False)


@dataclass(frozen=True)
class CandidateGenerator:
    """Proposes the leftmost non-overlapping matches of `pattern` that have `min_chars`.

    Only texts with one of the `signs` are searched, so every match must hold one. Matches that pass
    `proof` need no model.
    """

    kind: str
    pattern: str
    signs: tuple[str, ...]
    proof: Callable[[Column], Column] = lambda _: F.lit(False)
    min_chars: int = 1


_ANY_DIGIT = tuple("0123456789")
_ANY_TEXT = ("",)
GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        ("@",),
        lambda _: F.lit(True),
    ),
    CandidateGenerator(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _ANY_DIGIT,
        lambda value: value.rlike(rf"^(?>{_OCTET}\.){{3}}{_OCTET}$"),
    ),
    CandidateGenerator(
        "card", "[0-9](?:[ -]?[0-9])++", _ANY_DIGIT, _passes_luhn, min_chars=12
    ),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        ("+",),
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
    CandidateGenerator(
        "email",
        rf"(?i)(?<!{_MAILBOX}){_MAILBOX}++ ?[\[(]at[\])] ?[a-z0-9-]++"
        r"(?:(?:\.| ?[\[(]dot[\])] ?| dot )[a-z0-9-]++)++",
        tuple(a + t + bracket for a in "aA" for t in "tT" for bracket in "])"),
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}+\p{XDigit}{1,4}+(?![\w:])", (":",)
    ),
    CandidateGenerator(
        "phone",
        r"(?:\([0-9]{2,5}\) ?|[0-9])[0-9]*+(?:[ ./-][0-9]++){0,5}+",
        _ANY_DIGIT,
        min_chars=7,
    ),
    CandidateGenerator(
        "national_id",
        "[0-9](?<![0-9]{2})[0-9]{2}[ -]?[0-9]{2}[ -]?[0-9]{4}+",
        _ANY_DIGIT,
    ),
    CandidateGenerator(
        "iban", "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[0-9]{1,3})?+", _ANY_DIGIT
    ),
    CandidateGenerator(
        "secret", f"(?<!{_KEY_CHARACTER}){_KEY_CHARACTER}{{20,}}+", _ANY_TEXT
    ),
)


def find_candidate_spans(text: Column) -> Column:
    """All generators' spans of a non-null text: `kind`, `start`, `stop`, `proven`, `features`."""

    def described(spans: Column) -> Column:
        def with_features(points: Column) -> Column:
            return F.transform(spans, lambda span: _with_span_features(span, points))

        return let(F.when(F.size(spans) > 0, code_points(text)), with_features)

    return let(
        F.concat(*(_generate_spans(text, generator) for generator in GENERATORS)),
        described,
    )


def _generate_spans(text: Column, generator: CandidateGenerator) -> Column:
    """A match ends where it, the earlier matches and the gaps before them add up to."""

    def located(values: Column) -> Column:
        gaps = F.slice(F.split(text, generator.pattern), 1, F.size(values))
        strides = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        stops = F.slice(running(strides, operator.add), 2, F.size(values))
        return F.when(F.size(values) > 0, F.zip_with(values, stops, span))

    def span(value: Column, stop: Column) -> Column:
        return F.struct(
            F.lit(generator.kind).alias("kind"),
            (stop - F.length(value)).alias("start"),
            stop.alias("stop"),
            generator.proof(value).alias("proven"),
            value.alias("value"),
        )

    promising = F.exists(
        F.lit(list(generator.signs)), lambda sign: F.contains(text, sign)
    )
    found = let(F.regexp_extract_all(text, F.lit(generator.pattern), 0), located)
    long_enough = F.filter(
        found, lambda span: span.stop - span.start >= generator.min_chars
    )
    return F.coalesce(F.when(promising, long_enough), F.array())


def _with_span_features(span: Column, points: Column) -> Column:
    before = F.lower(between(points, span.start - _CONTEXT_CHARS, span.start))
    after = between(points, span.stop, span.stop + _CONTEXT_CHARS)

    def as_numbers(around: Column) -> Column:
        found = _extract_features(span, around.before, around.after)
        return F.array(*(feature.cast("double") for feature in found))

    features = let(F.struct(before.alias("before"), after.alias("after")), as_numbers)
    return span.withField("features", features).dropFields("value")


def _extract_features(span: Column, before: Column, after: Column) -> list[Column]:
    value = span.value

    def announced_by(cues: tuple[str, ...]) -> Column:
        return before.rlike(rf"(?<!\p{{L}})(?:{'|'.join(cues)})(?!\p{{L}})")

    own_cue = F.coalesce(
        *(F.when(span.kind == kind, announced_by(CUES[kind])) for kind in KINDS)
    )
    counted = ("[0-9]", "[a-z]", "[A-Z]", "[0-9]+", " ", "-", r"\.", ":")
    shapes = (
        r"^\(",
        "^0",
        r"^\(?[0-9]{3}(?:\) ?|[.-])[0-9]{3}[.-][0-9]{4}$",
        "^[0-9]{3}-[0-9]{2}-[0-9]{4}$",
        "^(?:19|20)[0-9]{2}[ ./-]|[ ./-](?:19|20)[0-9]{2}$",
        r"^\p{XDigit}{4}:",
    )
    return [
        *(span.kind == kind for kind in KINDS),
        span.proven,
        span.stop - span.start,
        *(F.regexp_count(value, F.lit(pattern)) for pattern in counted),
        *(value.rlike(pattern) for pattern in shapes),
        own_cue,
        announced_by(NON_PII_CUES),
        before.rlike(r"""[=:] ?["']?\z"""),
        before.rlike(r"(?:[\p{L}+]|[0-9)][ .,:/-]?)\z"),
        after.rlike(r"^(?:\p{L}|[.,:/-]?[0-9])"),
    ]
