import pytest
from pyspark.sql import functions as F

from tests.llm.support import generate_prose
from tests.support import table

CLASHING_NAMES = (
    """id row identity fingerprint component_id mask key count stays score label
    fold kept cleaned_text n_words spans token_ids decoded n_tokens shard draw
    start length""".split()
)


@pytest.fixture(scope="session")
def awkward_docs(spark):
    """Documents with null and duplicate IDs, a duplicate row, null text and internal column names."""
    rows = [
        (1, generate_prose(1, 60)),
        (1, generate_prose(1, 60)),
        (2, generate_prose(2, 60)),
        (2, generate_prose(3, 60)),
        (None, generate_prose(4, 60)),
        (None, generate_prose(1, 60)),
        (5, None),
    ]
    docs_df = table(spark, rows, "doc_id long, text string", 2)
    return docs_df.withColumns(
        {name: F.lit("mine") for name in [*CLASHING_NAMES, "odd.name"]}
    )
