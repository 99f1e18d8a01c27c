"""Edge-case texts and DataFrame helpers shared by the corpus operator tests."""

import random

import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER
from riskloom.llm.vocabulary import resolve_vocabulary_path
from tests.support import get_data_dir, table

# All texts are synthetic.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r ",
    "one",
    "Two words",
    "  leading and trailing  ",
    "line one\r\nline two\n\n\nline one\r\n",
    "It's the users' own; they'll say DON'T, we've 1234 of 5.67%",
    "ΟΔΟΣ Σίσυφος İstanbul STRAẞE ǅ ﬁne Ünïcödé",
    "e\u0301 combines, é does not; \u212b and \u1100\u1161",
    "漢字とかな、한글。 emoji 👩\u200d👩\u200d👧 🎉🎉",
    "no\u00a0break \u2003 em\u3000wide\x85next\x1cunit\u200bzero\ufeffmark \u00a0 x",
    "nul\x00byte and del\x7f",
    "<|endoftext|>",
    "a  <|endoftext|>  b<|startoftext|><|endoftext|>c <|ENDOFTEXT|> <|endof",
    "text|> begins where the last one stopped",
    "a" * 3001 + " " + "ab" * 700 + " " * 600 + "!" * 513,
]

edge_case_text_strategy = st.lists(
    st.sampled_from(
        [
            *"aAbst'1. \n\t\r!|<é\u0301\u00a0Σİ字",
            "  ",
            "'ll",
            "'re",
            "the",
            "<|endoftext|>",
        ]
    )
    | st.characters(codec="utf-8"),
    max_size=30,
).map("".join)


def documents(spark: SparkSession, texts, num_partitions: int = 3) -> DataFrame:
    """Create a DataFrame of texts with sequential ``doc_id`` values starting at 0."""
    return table(
        spark, list(enumerate(texts)), "doc_id long, text string", num_partitions
    )


def read_document_texts(dataset: str = "sf0.001") -> list[str]:
    return pq.read_table(f"{get_data_dir(dataset)}/documents.parquet")[
        "text"
    ].to_pylist()


def generate_prose(seed: int, n_words: int) -> str:
    """Generate deterministic sentences of synthetic words."""
    rng = random.Random(seed)
    syllables = "ba de fi go lu ma ne pi ro su ta ve".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return " ".join(word + "." * (i % 9 == 8) for i, word in enumerate(words)) + "."


def tokenizer_paths() -> list[str]:
    return [
        resolve_vocabulary_path(BYTE_TOKENIZER),
        resolve_vocabulary_path(WORD_TOKENIZER),
    ]


def collect_column_by_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return [value for _, value in sorted(df.select("doc_id", column).collect())]
