"""End-to-end tests for the corpus pipeline. The toxic term is a made-up word."""

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

FOOTER = generate_text("footer", 12)
ITEM = generate_text("item", 40)
CLEAN = range(200)
TOXIC = range(200, 260)
WITH_FOOTER = range(300, 306)


@pytest.fixture(scope="module")
def folder(data_folder):
    texts = {i: generate_text(i, 100) for i in CLEAN}
    texts |= {
        i: f"{generate_text(i, 50)} grubwick {generate_text(-i, 50)}" for i in TOXIC
    }
    texts |= {i: f"{generate_text(i, 60)}\n{FOOTER}" for i in WITH_FOOTER}
    texts |= {
        400: texts[1],
        401: replace_random_words(texts[2], 401, 1),
        402: f"{generate_text(402, 80)} {ITEM}",
    }
    texts[299] = f"{FOOTER}\n \n{FOOTER}"
    rows = [(i, text, "en", f"src{i % 20}", len(text)) for i, text in texts.items()]
    labels = [(i, 1, int(i in TOXIC)) for i in [*CLEAN, *TOXIC]] + [
        (None,),
        (9001, None, None),
    ]
    return data_folder(
        documents=rows + make_edge_case_rows(),
        labels=labels,
        benchmark=[(1, ITEM), (2, None)],
    )


def test_each_stage_removes_only_targeted_content(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    outputs = {}
    input_rows = collect_sorted_rows(docs)
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, with_clashing_columns(docs), folder).write.parquet(
            str(tmp_path / name)
        )
        docs = spark.read.parquet(str(tmp_path / name))
        outputs[name] = collect_sorted_rows(docs)

    assert outputs["toxicity"] == [row for row in input_rows if row[0] not in TOXIC]
    stripped_rows = {
        i: (i, generate_text(i, 60), "en", f"src{i % 20}", len(generate_text(i, 60)))
        for i in WITH_FOOTER[:-1]
    }
    assert outputs["line_dedup"] == [
        stripped_rows.get(row[0], row) for row in outputs["toxicity"] if row[0] != 299
    ]
    deduped_rows = [
        row for row in set(outputs["line_dedup"]) if row[0] not in (400, 401)
    ]
    assert_same_rows(outputs["near_dedup"], deduped_rows)
    assert outputs["decontamination"] == [
        row for row in outputs["near_dedup"] if row[0] != 402
    ]
    assert (
        set()
        < {row[:5] for row in outputs["mixing"]}
        <= set(outputs["decontamination"])
    )
    assert collect_sorted_rows(corpus_pipeline.run(spark, folder)) == outputs["mixing"]


def test_empty_corpus_returns_no_rows(spark, data_folder):
    assert corpus_pipeline.run(
        spark, data_folder(documents=[], labels=[], benchmark=[])
    ).isEmpty()
