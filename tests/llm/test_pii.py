"""Test PII detection against reference regexes, and PII masking. All PII here is synthetic."""

import hashlib
import random
import re

from riskloom.llm import jobs
from riskloom.llm.pii import HIGH_CONFIDENCE_RECOGNISERS, detect_pii, mask_pii
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    documents,
    read_document_texts,
)
from tests.support import collect_by_key, get_data_dir, get_physical_plan


def extract_digits(span: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", span)]


def is_card(span: str) -> bool:
    digits = extract_digits(span)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda span: max(map(int, span.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda span: 9 <= len(extract_digits(span)) <= 15,
    ),
}


def plain_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def find_embedded_card_numbers(text: str) -> list[tuple]:
    """Return spans of separator-free card numbers embedded in a longer run of numbers."""
    return [
        (
            "adjoining_card",
            run.start() + candidate.start(),
            run.start() + candidate.end(),
        )
        for run in re.finditer(REFERENCE_DETECTORS["card"][0], text)
        for candidate in re.finditer("[0-9]{13,}", run[0])
        if candidate[0] != run[0] and is_card(candidate[0])
    ]


def collect_pii_spans(spark, texts, **options) -> list[list]:
    return collect_column_by_id(detect_pii(documents(spark, texts), **options), "spans")


def test_high_confidence_spans_match_reference_on_random_texts(spark):
    fragments = [
        *"@.+- ()0179a_é🎉\n",
        "a@b.c",
        "25",
        "256",
        "000",
        "1.2.3",
        "4111 1111 1111 1111",
    ]
    fragments += ["+1 (386) 555-3733", " version ", " order "]
    rng = random.Random(0)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(3000)
    ]
    actual = [
        [span[:3] for span in spans if span.kind in REFERENCE_DETECTORS]
        for spans in collect_pii_spans(spark, texts)
    ]
    assert actual == list(map(plain_spans, texts))


def test_detects_iban_ssn_and_local_phone_by_checksum_and_context(spark):
    expected = {
        "pay GB82 WEST 1234 5698 7654 32 now": ["iban"],
        "pay DE89370400440532013000 now": ["iban"],
        "pay DE88370400440532013000 now": [],
        "tracking DE89370400440532013000": [],
        "My SSN: 219-09-9999": ["ssn"],
        "My SSN: 666-09-9999": [],
        "see 219-09-9999": [],
        "Call (415) 555-0132.": ["local_phone"],
        "415-555-0132 is my mobile": ["local_phone"],
        "item 415-555-0132": [],
        "call +1 (415) 555-0132": ["phone"],
    }
    kinds = [
        [span.kind for span in spans] for spans in collect_pii_spans(spark, expected)
    ]
    assert dict(zip(expected, kinds)) == expected


def test_context_adjusts_confidence_score(spark):
    texts = [
        "server 10.0.0.1",
        "at 10.0.0.1",
        "version 10.0.0.1",
        f"server {'x' * 50} 10.0.0.1",
    ]
    assert [spans[0].score for spans in collect_pii_spans(spark, texts)] == [
        1.0,
        0.75,
        0.55,
        0.75,
    ]
    assert list(map(len, collect_pii_spans(spark, texts, threshold=0.6))) == [
        1,
        1,
        0,
        1,
    ]


def test_pathological_inputs_do_not_hang_or_overflow_stack(spark):
    texts = [
        "a" * 300_000 + " @",
        "1" * 300_000,
        "+1" + " 1" * 150_000,
        "a@b" + ".c" * 100_000,
    ]
    texts.append("é a@b.cd " * 30_000)
    assert list(map(len, collect_pii_spans(spark, texts))) == [0, 0, 0, 1, 30_000]
    masked = collect_column_by_id(mask_pii(documents(spark, texts[3:])), "text")
    assert masked == ["[EMAIL]", "é [EMAIL] " * 30_000]


def test_masks_pii_without_python_udf_or_shuffle(spark):
    expected = {
        "🎉 jo@ex.org,\ufeff 10.0.0.1\ufeffé": "🎉 [EMAIL],\ufeff [IP]\ufeffé",
        "é 4111-1111-1111-1111": "é [CARD]",
        "me@10.0.0.1.example.org or +44 20 7946 0958!": "[EMAIL] or [PHONE]!",
        "+1 222.33.44.55@ex.org.": "[PHONE].",
    } | {text: text for text in EDGE_CASE_TEXTS}
    masked_df = mask_pii(documents(spark, expected, 1))
    assert collect_column_by_id(masked_df, "text") == list(expected.values())
    assert not re.search("EvalPython|MapIn|Exchange", get_physical_plan(masked_df))


def test_masks_pii_adjacent_to_other_numbers(spark):
    non_pii_texts = [
        "years 2001 2002 2003 2004 2005 2006 2007 2008",
        "4111 1111 1111 1112 12/26",
        "order 4111111111111111 12",
        "pi is +3.14159265358979323846",
    ]
    expected = {
        "4111 1111 1111 1111 12/26": "[CARD] 12/26",
        "4111111111111111 5555555555554444": "[CARD] [CARD]",
        "row 17 3782 822463 10005": "row 17 [CARD]",
        "+1 (386) 555-3733 170.106.47.218": "[PHONE] [IP]",
        "+44 20 7946 0958 4111111111111111": "[PHONE] [CARD]",
        "Call +33 1 23 45 67 89. 12000 did.": "Call [PHONE]. 12000 did.",
    } | {text: text for text in non_pii_texts}
    masked = collect_column_by_id(mask_pii(documents(spark, expected)), "text")
    assert dict(zip(expected, masked)) == expected


def test_job_matches_reference_without_python_udf_or_shuffle(spark):
    def format_spans(spans: list[tuple]) -> str:
        sorted_spans = sorted(spans, key=lambda span: span[1])
        return ",".join(f"{kind}:{start}:{end}" for kind, start, end in sorted_spans)

    def build_expected_row(text: str) -> tuple:
        spans = plain_spans(text)
        counts = (
            sum(span[0] == recogniser.kind for span in spans)
            for recogniser in HIGH_CONFIDENCE_RECOGNISERS
        )
        digest = hashlib.sha256(format_spans(spans).encode()).hexdigest()
        return *counts, digest, format_spans(spans + find_embedded_card_numbers(text))

    result_df = jobs.personal_data(spark, get_data_dir("sf0.01"))
    assert collect_by_key(result_df) == dict(
        enumerate(map(build_expected_row, read_document_texts("sf0.01")))
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))


def test_handles_edge_case_and_empty_inputs(awkward_docs):
    assert [row.spans for row in detect_pii(awkward_docs).collect()] == [[]] * 7
    assert mask_pii(awkward_docs).collect() == awkward_docs.collect()
    assert mask_pii(detect_pii(awkward_docs.limit(0))).collect() == []
