"""Test quality metrics against a pure-Python reference, and line filters on synthetic texts."""

import re
from collections import Counter

import pytest

from riskloom.llm import jobs
from riskloom.llm.quality import QualityRules, assess_quality, clean_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    documents,
    generate_prose,
    read_document_texts,
)
from tests.support import collect_by_key, get_data_dir, get_physical_plan

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
BOILERPLATE_LINES = {
    "Home | News | Shop | About.": "navigation",
    "  Skip to main content »": "navigation",
    "Latest offers today": "punctuation",
    "buy$$$ now### cheap%%% pills***.": "punctuation",
    "BUY!! IT!! NOW!! friend": "punctuation",
    "© 2020 Someone. All rights reserved.": "boilerplate",
    "This site uses cookies, like all the others.": "boilerplate",
    "spam spam spam spam eggs eggs eggs eggs.": "boilerplate",
}


def compute_reference_metrics(text: str | None, window: int) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0d]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for k in range(window)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


@pytest.mark.parametrize("window", [8, 5])
def test_metrics_match_reference(spark, window):
    short_text = "a b c d"
    at_repeat_threshold = (
        f"{generate_prose(1, 15)} {generate_prose(2, 70)} {generate_prose(1, 15)}"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *[short_text] * 6,
        "x " * 9,
        at_repeat_threshold,
        generate_prose(0, 400_000),
        *read_document_texts(),
    ]
    assessed_df = assess_quality(
        documents(spark, texts, 1), rules=QualityRules(repeat_window=window)
    )
    expected = {
        doc_id: compute_reference_metrics(text, window)
        for doc_id, text in enumerate(texts)
    }
    assert collect_by_key(assessed_df.select("doc_id", *METRIC_COLUMNS)) == expected


def test_removes_each_boilerplate_line_by_expected_rule(spark):
    first = generate_prose(1, 40)
    last = generate_prose(2, 40)
    texts = [f"{first}\n{line}\n\n{last}" for line in BOILERPLATE_LINES]
    rows = sorted(assess_quality(documents(spark, texts)).collect())
    for row, rule in zip(rows, BOILERPLATE_LINES.values(), strict=True):
        assert (row.kept, row.cleaned_text, row[f"n_{rule}_lines"]) == (
            True,
            f"{first}\n\n{last}",
            1,
        )


def test_drops_short_and_mostly_boilerplate_documents(spark):
    article = generate_prose(1, 30)
    menu = generate_prose(2, 60).replace(" ", " | ")
    long_notice = f"{generate_prose(3, 40)} Their privacy policy said so."
    repeated_line = "Sing it once more, now."
    texts = [
        f"{menu}\n{article}",
        long_notice,
        f"{repeated_line}\nNo.\n{article}\nNo.\n{repeated_line}",
        generate_prose(4, 19),
    ]
    cleaned_df = clean_documents(documents(spark, texts, 1))
    assert collect_column_by_id(cleaned_df, "text") == [
        long_notice,
        f"{repeated_line}\nNo.\n{article}\nNo.",
    ]
    assert get_physical_plan(cleaned_df).count("ArrowEvalPython") == 1


@pytest.mark.parametrize("texts", [[None], ["", ""], ["\n"]])
def test_handles_batches_of_only_null_or_blank_texts(spark, texts):
    assert collect_column_by_id(assess_quality(documents(spark, texts, 1)), "kept") == [
        False
    ] * len(texts)


def test_filter_decisions_match_quality_labels(spark):
    input_dir = get_data_dir("sf0.01")
    labels_df = spark.read.parquet(f"{input_dir}/labels.parquet")
    results = (
        jobs.assess_document_quality(spark, input_dir)
        .join(labels_df, "doc_id")
        .toPandas()
    )
    pass_rates = results[~results.base_failed].groupby("quality").kept.mean()
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05
    assert not results[results.base_failed].kept.any()


def test_handles_edge_case_and_empty_inputs(awkward_docs):
    assert assess_quality(awkward_docs).where("kept AND n_words = 60").count() == 6
    cleaned_df = clean_documents(awkward_docs)
    assert cleaned_df.columns == awkward_docs.columns
    assert Counter(cleaned_df.collect()) == Counter(
        awkward_docs.where("text IS NOT NULL").collect()
    )
    assert clean_documents(awkward_docs.limit(0)).collect() == []
