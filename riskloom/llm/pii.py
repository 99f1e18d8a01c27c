"""Finding and masking personal data, with built-in SQL functions only.

A regular expression proposes spans, a validator such as a checksum confirms them, and the words
nearby raise or lower their score. Every row is handled on its own in the JVM, with no shuffle.
Patterns are possessive and start only where a match can, so their time is linear in the text.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.texts import column, text_or_empty, with_struct_fields

CONTEXT_CHARS = 40
CONTEXT_BOOST = 0.35
CONTEXT_PENALTY = 0.2

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# How card numbers are printed: unbroken, in four groups of four, or in groups of 4, 6 and 5.
_FORMATTED_CARD_PATTERN = (
    r"(?:[0-9]{13,19}"
    r"|(?:[3-6][0-9]|2[2-7])[0-9]{2}(?:[ -][0-9]{4}){3}"
    r"|3[47][0-9]{2}[ -][0-9]{6}[ -][0-9]{5})(?![0-9])"
)
_UTF32_BOM = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class Recogniser:
    """One kind of personal data. A text in which ``trigger`` is not found cannot hold any.

    A confirmed span starts at ``score``. The context words are alternatives of a regular
    expression. The span is masked by the name of its kind, unless ``masked_as`` gives another.
    """

    kind: str
    trigger: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    supporting_words: str
    doubting_words: str
    masked_as: str | None = None

    @property
    def placeholder(self) -> str:
        return f"[{(self.masked_as or self.kind).upper()}]"


def passes_luhn(span: Column) -> Column:
    """Whether a span has 12 to 19 digits whose last is the Luhn check digit."""

    def weighted(digit: Column, place: Column) -> Column:
        value = digit.cast("int") * (place % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    from_right = F.transform(F.split(F.reverse(_extract_digits(span)), ""), weighted)
    total = F.aggregate(from_right, F.lit(0), lambda so_far, value: so_far + value)
    return F.when(
        F.length(_extract_digits(span)).between(12, 19), total % 10 == 0
    ).otherwise(False)


def passes_mod97(span: Column) -> Column:
    """Whether an international bank account number has the right check digits."""

    def extend(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.regexp_replace(
        F.replace(span, F.lit(" "), F.lit("")), "^(.{4})(.*)$", "$2$1"
    )
    remainder = F.aggregate(F.split(rotated, ""), F.lit(0), extend)
    return F.length(rotated).between(15, 34) & (remainder == 1)


def _is_valid_ipv4(span: Column) -> Column:
    return span.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")


def _has_phone_length(span: Column) -> Column:
    return F.length(_extract_digits(span)).between(9, 15)


def _is_valid_ssn(span: Column) -> Column:
    return ~span.rlike("^(?:000|666|9)|-00-|-0000$")


def _always_valid(_: Column) -> Column:
    return F.lit(True)


_EMAIL = Recogniser(
    kind="email",
    trigger="@",
    pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
    r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    confirm=_always_valid,
    score=0.9,
    supporting_words="e-?mail|mailto|contact|write to|courriel|correo",
    doubting_words="noreply|placeholder",
)
_IP = Recogniser(
    kind="ip",
    trigger="[0-9]",
    pattern=r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    confirm=_is_valid_ipv4,
    score=0.75,
    supporting_words="ip|address|host|client|server|login",
    doubting_words="version|release|build|section",
)
_CARD = Recogniser(
    kind="card",
    trigger="[0-9]",
    pattern=r"[0-9](?:[ -]?[0-9])++",
    confirm=passes_luhn,
    score=0.8,
    supporting_words="card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
    doubting_words="isbn|order|serial|tracking",
)
_PHONE = Recogniser(
    kind="phone",
    trigger="[0-9]",
    pattern=r"\+[0-9][ ().0-9-]+[0-9]",
    confirm=_has_phone_length,
    score=0.75,
    supporting_words="phone|tel|call|mobile|fax|telefon|téléphone|teléfono",
    doubting_words="total|balance|offset",
)

# Forms so telling that no context takes them below the default threshold.
HIGH_CONFIDENCE_RECOGNISERS = (_EMAIL, _IP, _CARD, _PHONE)

# Forms that other numbers share, so that the words around them can decide.
CONTEXTUAL_RECOGNISERS = (
    Recogniser(
        kind="iban",
        trigger="[0-9]",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)\b",
        confirm=passes_mod97,
        score=0.65,
        supporting_words="iban|account|bank|transfer|konto|compte|cuenta",
        doubting_words="serial|tracking|licen[cs]e key",
    ),
    Recogniser(
        kind="ssn",
        trigger="[0-9]",
        pattern=r"(?<![0-9A-Za-z+-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z]|-[0-9])",
        confirm=_is_valid_ssn,
        score=0.3,
        supporting_words="ssn|social security|taxpayer",
        doubting_words="order|part|invoice",
    ),
    Recogniser(
        kind="local_phone",
        trigger="[0-9]",
        pattern=r"(?=[(2-9])(?<![0-9A-Za-z+(])(?<![0-9][ .-])"
        r"(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[.-])"
        r"[0-9]{3}[.-][0-9]{4}(?![0-9A-Za-z]|[.-][0-9])",
        confirm=_has_phone_length,
        score=0.4,
        supporting_words="phone|tel|call|mobile|cell|fax",
        doubting_words="order|part|invoice|isbn",
    ),
)

# Beside another number, such as an expiry date, a card or phone number runs into it, and the whole
# run fails its check. These find the number within the run.
ADJOINING_RECOGNISERS = (
    replace(
        _CARD,
        kind="adjoining_card",
        pattern=r"(?=[0-9])(?<![0-9])"
        rf"(?:(?<=[0-9][ -]){_FORMATTED_CARD_PATTERN}|{_FORMATTED_CARD_PATTERN}(?=[ -][0-9]))",
        score=0.6,
        masked_as="card",
    ),
    replace(
        _PHONE,
        kind="adjoining_phone",
        pattern=r"\+(?=(?:[ ().-]*+[0-9]){16})"
        r"[0-9](?:[ ().-]{0,2}[0-9]){8,13}?[0-9](?![0-9]|[.-][0-9])",
        score=0.55,
        masked_as="phone",
    ),
)
RECOGNISERS = (
    HIGH_CONFIDENCE_RECOGNISERS + CONTEXTUAL_RECOGNISERS + ADJOINING_RECOGNISERS
)


def detect_pii(
    docs: DataFrame,
    text_col: str = "text",
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``spans``: an array of ``(kind, start, end, score)`` that score at least ``threshold``.

    Positions count code points from 0, and the end is exclusive. Spans are ordered by start, then
    as their recognisers are. Those of one kind are the leftmost matches that do not overlap, less
    those that fail their check; different kinds may overlap. A null or empty text has an empty
    array.
    """
    spans = _evaluate_once(
        text_or_empty(text_col),
        lambda text: _detect_spans(text, recognisers, threshold),
    )
    return with_struct_fields(docs, F.struct(spans.alias("spans")))


def mask_pii(
    docs: DataFrame,
    text_col: str = "text",
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    threshold: float = 0.5,
) -> DataFrame:
    """The same rows and columns, with every span replaced by its kind, as in ``[EMAIL]``.

    Spans that overlap vanish together under the first one's name. A text without any, or a null,
    stays exactly as it is.
    """
    by_kind = {recogniser.kind: recogniser.placeholder for recogniser in recognisers}
    labels = F.map_from_arrays(F.lit(list(by_kind)), F.lit(list(by_kind.values())))

    def mask(text: Column) -> Column:
        found = _detect_spans(text, recognisers, threshold)
        return _evaluate_once(
            found,
            lambda spans: F.when(F.size(spans) > 0, _mask_spans(text, spans, labels)),
        )

    return docs.withColumn(
        text_col,
        F.coalesce(_evaluate_once(text_or_empty(text_col), mask), column(text_col)),
    )


def _detect_spans(
    text: Column, recognisers: Sequence[Recogniser], threshold: float
) -> Column:
    by_trigger: dict[str, list[Column]] = {}
    for order, recogniser in enumerate(recognisers):
        by_trigger.setdefault(recogniser.trigger, []).append(
            _find_candidate_spans(text, recogniser, order)
        )
    found = _concat_non_null_arrays(
        [
            F.when(text.rlike(t), _concat_non_null_arrays(kinds))
            for t, kinds in by_trigger.items()
        ]
    )
    accepted = F.sort_array(F.filter(found, lambda span: span["score"] >= threshold))
    fields = ("kind", "start", "end", "score")
    return F.transform(
        accepted, lambda span: F.struct(*(span[f].alias(f) for f in fields))
    )


def _find_candidate_spans(text: Column, recogniser: Recogniser, order: int) -> Column:
    """All matches of one kind, with a null score if unconfirmed; null if there is no match.

    SQL cannot tell where matches lie, so their ends are summed up from their own lengths and those
    of the gaps between them. The gaps also supply the context.
    """

    def locate(found: Column, gaps: Column) -> Column:
        def describe(end: Column, n: Column) -> Column:
            score = _score(recogniser, gaps[n], gaps[n + 1])
            return F.struct(
                (end - F.length(found[n])).alias("start"),
                F.lit(order).alias("order"),
                end.alias("end"),
                F.lit(recogniser.kind).alias("kind"),
                F.when(recogniser.confirm(found[n]), score).alias("score"),
            )

        steps = F.transform(found, lambda span, n: F.length(gaps[n]) + F.length(span))
        return F.transform(_prefix_scan(steps, add), describe)

    def locate_any(found: Column) -> Column:
        located = _evaluate_once(
            F.split(text, recogniser.pattern), lambda gaps: locate(found, gaps)
        )
        return F.when(F.size(found) > 0, located)

    return _evaluate_once(
        F.regexp_extract_all(text, F.lit(recogniser.pattern), 0), locate_any
    )


def _score(recogniser: Recogniser, before: Column, after: Column) -> Column:
    width = F.lit(CONTEXT_CHARS)
    context = F.concat_ws(" ", F.right(before, width), F.left(after, width))

    def mentions(words: str) -> Column:
        return context.rlike(rf"(?iU)\b(?:{words})\b").cast("int")

    bonus = mentions(recogniser.supporting_words) * CONTEXT_BOOST
    penalty = mentions(recogniser.doubting_words) * CONTEXT_PENALTY
    return F.round(F.least(recogniser.score + bonus - penalty, F.lit(1.0)), 2)


def _mask_spans(text: Column, spans: Column, labels: Column) -> Column:
    """In UTF-32 a stretch is found without walking the text, however many spans there are."""

    def rebuild(wide: Column, reached: Column) -> Column:
        def stretch(start: Column, end: Column) -> Column:
            piece = F.substring(wide, start * 4 + 1, (end - start) * 4)
            # Without a byte order mark of our own, the decoder would swallow one in the text.
            return F.decode(F.concat(F.lit(_UTF32_BOM), piece), "UTF-32")

        def up_to(span: Column, n: Column) -> Column:
            start = F.coalesce(F.get(reached, n - 1), F.lit(0))
            label = labels[span["kind"]]
            return F.when(
                span["start"] >= start, F.concat(stretch(start, span["start"]), label)
            )

        tail = stretch(F.element_at(reached, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, up_to), ""), tail)

    ends = _prefix_scan(spans["end"], F.greatest)
    return _evaluate_once(
        F.encode(text, "UTF-32"),
        lambda wide: _evaluate_once(ends, lambda e: rebuild(wide, e)),
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running sums or maxima of a non-empty array of positions, by doubling the reach."""

    def widen(partial: Column, power: Column) -> Column:
        def earlier(n: Column) -> Column:
            return F.coalesce(F.get(partial, n - F.pow(2, power).cast("int")), F.lit(0))

        return F.transform(partial, lambda value, n: combine(value, earlier(n)))

    def scan(items: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(items)).cast("int")), items, widen
        )

    return _evaluate_once(values, scan)


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once. Written out inside a lambda, it would be for every element."""
    return F.transform(F.array(value), lambda bound: use(bound))[0]


def _concat_non_null_arrays(arrays: Sequence[Column]) -> Column:
    return F.flatten(F.filter(F.array(*arrays), lambda spans: spans.isNotNull()))


def _extract_digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]+", "")
