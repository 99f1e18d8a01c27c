"""Test Kneser-Ney likelihoods against a reference, and toxicity scores on held-out documents."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskloom.llm import jobs
from riskloom.llm.kneser_ney import SHARED_DISCOUNT, SPELLING_ORDER, fit_class_models
from riskloom.llm.toxicity import (
    ToxicitySettings,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    documents,
    generate_prose,
)
from tests.support import collect_by_key, get_data_dir, compute_pairwise_auc, table


def generate_toxic_text(seed: int, n_words: int, endings: str = "aeio") -> str:
    """Generate prose containing synthetic insults."""
    words = generate_prose(seed, n_words).split()
    rng = random.Random(seed)
    for _ in range(2 + n_words // 50):
        words.insert(rng.randrange(n_words), "grumpf" + rng.choice(endings))
    return " ".join(words)


def build_reference_ngram_level(counts: Counter, discount: float):
    totals, backoff_mass = Counter(), Counter()
    for (context, _), count in counts.items():
        totals[context] += count
        backoff_mass[context] += min(count, discount)

    def likelihood(context, symbol, backoff_prob: float) -> float:
        discounted_count = max(counts[context, symbol] - discount, 0)
        return (
            (discounted_count + backoff_mass[context] * backoff_prob) / totals[context]
            if totals[context]
            else backoff_prob
        )

    return likelihood


def extract_char_ngrams(word: str, order: int) -> list[tuple[str, str]]:
    padded = "^" * (order - 1) + word + " "
    return [
        (padded[n : n + order - 1], padded[n + order - 1]) for n in range(len(word) + 1)
    ]


def extract_word_trigrams(text: str) -> list[tuple[str, str, str]]:
    words = re.findall("[a-z]+", text)
    return list(zip(["^", "^", *words], ["^", *words], words))


def compute_reference_likelihoods(
    class_texts: list[str], corpus: list[str], text: str
) -> list[float]:
    vocabulary = {word for doc in corpus for _, _, word in extract_word_trigrams(doc)}
    char_ngrams, shared_levels = {
        ngram
        for word in vocabulary
        for ngram in extract_char_ngrams(word, SPELLING_ORDER)
    }, []
    for length in (2, 1, 0):
        char_ngrams = Counter(
            (context[len(context) - length :], char) for context, char in char_ngrams
        )
        shared_levels.insert(
            0, build_reference_ngram_level(char_ngrams, SHARED_DISCOUNT)
        )
    continuation_counts = Counter(
        ngram[1:]
        for ngram in {
            ngram for doc in class_texts for ngram in extract_word_trigrams(doc)
        }
    )
    word_likelihood = build_reference_ngram_level(continuation_counts, 2)
    char_likelihood = build_reference_ngram_level(
        Counter(
            ngram
            for _, word in continuation_counts
            for ngram in extract_char_ngrams(word, SPELLING_ORDER)
        ),
        2,
    )

    def spelling_likelihood(word: str) -> float:
        product = 1.0
        for context, char in extract_char_ngrams(word, SPELLING_ORDER):
            backoff_prob = 1 / 256
            for length, level in enumerate(shared_levels):
                backoff_prob = level(
                    context[len(context) - length :], char, backoff_prob
                )
            product *= char_likelihood(context, char, backoff_prob)
        return product

    return [
        word_likelihood(prev_word, word, spelling_likelihood(word))
        for _, prev_word, word in extract_word_trigrams(text)
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_toxic_text(n, 150) if n % 4 == 0 else generate_prose(n, 150)
        for n in range(240)
    ] + [None, ""]
    label_rows = [(n, int(n % 4 == 0 and n < 240)) for n in range(242)] + [
        (None, 1),
        (1, None),
        (2, 7),
    ]
    labels = table(spark, label_rows * 2, "doc_id long, toxic int")
    return fit_toxicity(
        documents(spark, texts), labels, settings=ToxicitySettings(max_per_class=150)
    )


def test_likelihoods_match_reference(spark):
    texts_by_class = [
        [generate_prose(n, 200) for n in range(20)],
        [generate_toxic_text(n, 200) for n in range(20, 30)] * 2,
    ]
    rows = [(text, 1 << k) for k, texts in enumerate(texts_by_class) for text in texts]
    models = fit_class_models(
        table(spark, rows, "text string, classes long", 3), 2, 2.0
    )
    text = f"{generate_toxic_text(99, 300)} grumpfu quixotic {'bade' * 6}"
    actual = models.likelihoods(pa.array(["", text.upper(), ""])).values
    for k, class_texts in enumerate(texts_by_class):
        expected = compute_reference_likelihoods(
            class_texts, texts_by_class[0] + texts_by_class[1], text
        )
        assert actual[:, k].tolist() == pytest.approx(expected, rel=1e-5, abs=0)


def test_generalizes_to_unseen_texts_and_insult_variants(spark, model):
    toxic = [
        generate_toxic_text(1000, 30),
        generate_toxic_text(1001, 150, endings="uy"),
        generate_toxic_text(1002, 400_000),
    ]
    clean = [
        generate_prose(1003, 30),
        generate_prose(1004, 5000),
        "ba " * 500,
        "x" * 100_000,
        *EDGE_CASE_TEXTS,
    ]
    scores = collect_column_by_id(
        score_toxicity(documents(spark, toxic + clean), model), "score"
    )
    assert [score >= 0.3 for score in scores] == [True] * len(toxic) + [False] * len(
        clean
    )
    assert all(0 <= score <= 1 for score in scores)
    assert (
        collect_column_by_id(drop_toxic(documents(spark, toxic + clean), model), "text")
        == clean
    )


def test_handles_edge_case_dataframes(awkward_docs, model):
    assert score_toxicity(awkward_docs, model).where("score < 0.3").count() == 7
    assert drop_toxic(awkward_docs, model).collect() == awkward_docs.collect()
    assert drop_toxic(awkward_docs.where("text IS NULL"), model).count() == 1
    assert score_toxicity(awkward_docs.limit(0), model).collect() == []


@pytest.mark.parametrize("marks", [[], [(1, 1), (2, 1)]])
def test_scores_are_zero_when_a_training_class_is_missing(spark, awkward_docs, marks):
    fitted_model = fit_toxicity(
        awkward_docs, table(spark, marks, "doc_id long, toxic int")
    )
    assert [
        row.score for row in score_toxicity(awkward_docs, fitted_model).collect()
    ] == [0] * 7


def test_job_is_accurate_on_holdout_without_label_leakage(spark, tmp_path):
    data_dir = get_data_dir("sf0.01")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scores = jobs.score_document_toxicity(spark, data_dir)
    held_out = scores.where("held_out").join(labels, "doc_id").toPandas()
    assert compute_pairwise_auc(held_out.toxic, held_out.score) > 0.95
    assert (held_out.toxic == held_out.predicted).mean() > 0.93

    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    flipped_labels = labels.withColumn(
        "toxic", F.expr(f"if({jobs.HOLDOUT_CONDITION}, 1 - toxic, toxic)")
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert collect_by_key(
        jobs.score_document_toxicity(spark, str(tmp_path))
    ) == collect_by_key(scores)
