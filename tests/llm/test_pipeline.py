"""Stage-by-stage tests for the corpus pipeline. The added documents are synthetic."""

import hashlib
from pathlib import Path

import pytest

import corpus_pipeline
from tests.llm.corpus import documents, with_conflicting_columns
from tillhouse.llm.tables import CORPUS_TABLES, read_corpus
from tillhouse.sources.folders import materialize

TOXIC, EMPTY, NO_TEXT, FOREIGN, COPY = range(-5, 0)


@pytest.fixture(scope="module")
def small_dir(tables_dir):
    return str(Path(tables_dir).with_name("sf0.001"))


def test_each_stage_processes_previous_stage_output(spark, small_dir):
    corpus_df = read_corpus(spark, small_dir, "documents")
    labels_df = read_corpus(spark, small_dir, "labels")
    clean_texts = {
        row.doc_id: row.text
        for row in corpus_df.join(labels_df, "doc_id")
        .filter("toxic = 0 AND quality = 1")
        .collect()
    }
    original_id = min(clean_texts)
    extra_rows = [
        (TOXIC, "You stupid idiot. I will hurt you, moron."),
        (EMPTY, ""),
        (NO_TEXT, None),
    ]
    extra_rows.append(
        (
            FOREIGN,
            "Погода была хорошей, и дети весь день играли в большом саду за нашим старым домом.",
        )
    )
    docs = corpus_df.unionByName(
        documents(spark, [*extra_rows, *[(COPY, clean_texts[original_id] + "  ")] * 2])
    )

    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert tuple(docs.columns) == CORPUS_TABLES["documents"]
        docs = materialize(stage(spark, with_conflicting_columns(docs), small_dir))
        stage_outputs[name] = docs.collect()
    ids = {name: [row.doc_id for row in rows] for name, rows in stage_outputs.items()}

    assert TOXIC not in ids["toxicity"] and {
        EMPTY,
        NO_TEXT,
        FOREIGN,
        *clean_texts,
    } <= set(ids["toxicity"])
    assert set(ids["toxicity"]) - set(ids["language_id"]) == {EMPTY, NO_TEXT, FOREIGN}
    assert (
        ids["simhash_dedup"].count(COPY) == 1
        and original_id not in ids["simhash_dedup"]
    )
    assert len({row.text for row in stage_outputs["simhash_dedup"]}) == len(
        ids["simhash_dedup"]
    )
    assert set(ids["source_mixing"]) < set(ids["simhash_dedup"])
    digests = [
        (row.doc_id, hashlib.sha256(row.text.encode()).hexdigest())
        for row in stage_outputs["source_mixing"]
    ]
    assert sorted(
        (row.doc_id, row.decoded_sha256) for row in stage_outputs["byte_bpe"]
    ) == sorted(digests)


def test_empty_tables_pass_through_all_stages(spark, small_dir, tmp_path):
    for name in ("documents", "labels"):
        read_corpus(spark, small_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_build_resumes_from_failed_stage_and_rejects_different_input(
    spark, small_dir, tmp_path, monkeypatch
):
    def build_with_filters(
        *conditions: str, data_dir: str = small_dir
    ) -> dict[str, int]:
        stages = [
            lambda _, docs, __, predicate=condition: docs.filter(predicate)
            for condition in conditions
        ]
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", list(zip(["even", "fourth"], stages))
        )
        return corpus_pipeline.build(spark, data_dir, str(tmp_path))

    failing_condition = "assert_true(doc_id IS NULL, 'planned crash') IS NULL"
    with pytest.raises(Exception, match="planned crash"):
        build_with_filters("doc_id % 2 = 0", failing_condition)
    assert [path.name for path in tmp_path.glob("[0-9]*")] == ["1-even"]
    assert not any((tmp_path / "_drafts").iterdir())

    ids = [row.doc_id for row in read_corpus(spark, small_dir, "documents").collect()]
    expected = {
        name: sum(doc_id % divisor == 0 for doc_id in ids)
        for name, divisor in [("even", 2), ("fourth", 4)]
    }
    assert build_with_filters(failing_condition, "doc_id % 4 = 0") == expected
    with pytest.raises(ValueError, match="was begun from"):
        build_with_filters(failing_condition, failing_condition, data_dir="elsewhere")
