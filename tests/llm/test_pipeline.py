"""End-to-end pipeline tests, with synthetic cases injected into the stored documents."""

import pytest

import corpus_pipeline
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import get_data_dir, table

CLEAN, COPY, TOXIC, MENU, PRIVATE, NOTICE, ODD = range(5000, 5007)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Run the pipeline and return the input documents and each stage's output, keyed by name."""
    source_dir = get_data_dir("sf0.01")
    work_dir = tmp_path_factory.mktemp("corpus")
    docs_df = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels_df = spark.read.parquet(f"{source_dir}/labels.parquet")
    high_quality_df = docs_df.join(labels_df, "doc_id").where(
        "quality = 1 AND toxic = 0 AND n_chars BETWEEN 900 AND 2000"
    )
    a, b, c, d, e = (
        " ".join(row.text.split()[::-1])
        for row in high_quality_df.orderBy("doc_id").take(5)
    )
    insults = ["idiot", "stupid", "moron", "trash"]
    injected_texts = [
        a,
        a.replace(" ", "  "),
        " ".join(
            f"{word} {insults[i % 4]}" if i % 25 == 0 else word
            for i, word in enumerate(b.split())
        ),
        c.replace(" ", " | "),
        f"{d} Write to jo@mail.example.org.",
        f"{e}\nAll rights reserved.",
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (doc_id, text, None, None, text and len(text) or 0)
        for doc_id, text in enumerate(injected_texts, CLEAN)
    ]
    docs_df.union(table(spark, rows + rows[:1], docs_df.schema)).write.parquet(
        f"{work_dir}/documents.parquet"
    )
    labels_df.write.parquet(f"{work_dir}/labels.parquet")
    corpus_pipeline.run(spark, str(work_dir), str(work_dir))
    table_names = ["documents", *dict(corpus_pipeline.STAGES)]
    return {
        name: spark.read.parquet(f"{work_dir}/{name}.parquet").toPandas()
        for name in table_names
    }


def test_each_stage_drops_expected_documents(stages):
    ids_by_stage = {
        name: sorted(doc_id for doc_id in pdf.doc_id if CLEAN <= doc_id <= ODD)
        for name, pdf in stages.items()
    }
    assert ids_by_stage["toxicity"] == [CLEAN, CLEAN, COPY, MENU, PRIVATE, NOTICE, ODD]
    assert ids_by_stage["quality"] == [CLEAN, CLEAN, COPY, PRIVATE, NOTICE]
    assert (
        ids_by_stage["near_duplicates"]
        == ids_by_stage["personal_data"]
        == [CLEAN, PRIVATE, NOTICE]
    )


def test_modifies_only_texts_with_pii_or_boilerplate(stages):
    before, after = (
        dict(zip(stages[name].doc_id, stages[name].text))
        for name in ("documents", "personal_data")
    )
    assert after[CLEAN] == before[CLEAN]
    assert after[PRIVATE].endswith(" Write to [EMAIL].")
    assert after[NOTICE] == before[NOTICE].removesuffix("\nAll rights reserved.")


def test_stages_preserve_document_schema(stages):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert stages[name].dtypes.equals(stages["documents"].dtypes)
    assert (
        stages["personal_data"].n_chars == stages["personal_data"].text.str.len()
    ).all()


def test_packs_all_retained_documents(stages):
    packed = (
        stages["packing"].groupby("doc_id").agg({"length": "sum", "doc_tokens": "max"})
    )
    assert packed.index.tolist() == sorted(stages["personal_data"].doc_id)
    assert (packed.length == packed.doc_tokens).all()


def test_empty_input_produces_empty_output(spark, tmp_path):
    for name in ("documents", "labels"):
        source_df = spark.read.parquet(f"{get_data_dir('sf0.001')}/{name}.parquet")
        source_df.limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
