"""Test the pipeline stages individually and end to end. All documents, insults and secret keys are synthetic."""

from random import Random

import pytest

import corpus_pipeline
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, with_clashing_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LETTERS = {
    "en": "abdeiklmno",
    "de": "fghjpqrstu",
    "fr": "vwxyzéèêàç",
    "es": "ñáíóúüßøåæ",
}


def write_corpus(spark, folder, docs, labels):
    with_clashing_columns(spark.createDataFrame(docs, SCHEMA)).coalesce(
        2
    ).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


@pytest.mark.usefixtures("tokenizer_file")
def test_each_stage_transforms_previous_stage_output(spark, tmp_path, monkeypatch):
    random = Random(0)
    languages = random.choices(list(LETTERS), [6, 2, 2, 2], k=300)
    texts = [generate_text(random, 120, LETTERS[lang]) for lang in languages]
    texts[:30] = (f"{text} zorgle, {text[:9]} blarg." for text in texts[:30])
    texts[31:33] = texts[30], texts[30] + " again"
    text_without_secret, texts[40] = (
        texts[40],
        f"{texts[40]} token = 9f86d081884c7d659a2feaa0c55ad015",
    )
    docs = [(n, text, languages[n], "web", len(text)) for n, text in enumerate(texts)]
    docs += [(doc_id, text, None, None, None) for doc_id, text in EDGE_CASE_ROWS]
    folder = write_corpus(
        spark,
        tmp_path,
        docs,
        [(n, 1, int(n < 30)) for n in range(0, 300, 2)] + [(9001, None, None)],
    )

    stage_inputs = {}

    def spy_on_stage(name, stage):
        def run_stage(spark, docs, sf_dir):
            assert (
                docs.dtypes == spark.read.parquet(f"{folder}/documents.parquet").dtypes
            )
            stage_inputs[name] = collect_rows(docs, "doc_id", "text", "n_chars")
            return stage(spark, docs, sf_dir)

        return name, run_stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    pieces_df = corpus_pipeline.run(spark, folder)

    assert_same_rows(
        stage_inputs["near_duplicates"],
        [row for row in stage_inputs["toxicity"] if row[0] not in range(30)],
    )
    assert_same_rows(
        stage_inputs["secrets"],
        {row for row in stage_inputs["near_duplicates"] if row[0] not in (31, 32)},
    )
    redacted_rows = {row[:2] for row in stage_inputs["mixing"]} - {
        row[:2] for row in stage_inputs["secrets"]
    }
    assert redacted_rows == {(40, f"{text_without_secret} [SECRET]")} and len(
        stage_inputs["mixing"]
    ) == len(stage_inputs["secrets"])
    assert all(
        text is None or n_chars == len(text)
        for _, text, n_chars in stage_inputs["mixing"]
    )
    assert len(set(stage_inputs["packing"])) == len(stage_inputs["packing"]) and set(
        stage_inputs["packing"]
    ) < set(stage_inputs["mixing"])
    assert_same_rows(
        collect_rows(pieces_df.filter("start = 0"), "doc_id"),
        [row[:1] for row in stage_inputs["packing"]],
    )


@pytest.mark.usefixtures("tokenizer_file")
def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).count() == 0
    )


def test_redacts_secrets_without_n_chars_column(spark):
    docs = spark.createDataFrame(
        [(1, "key 9f86d081884c7d659a2feaa0c55ad015")], "doc_id long, text string"
    )
    assert collect_rows(corpus_pipeline.remove_secrets(spark, docs, "")) == [
        (1, "key [SECRET]")
    ]


@pytest.mark.usefixtures("tokenizer_file")
def test_cli_writes_padded_sequences_and_does_not_overwrite_output(
    spark, tmp_path, monkeypatch, capsys
):
    folder = write_corpus(
        spark,
        tmp_path,
        [(n, "the end " * 400, "en", "web", 3200) for n in range(4)],
        [],
    )
    monkeypatch.setattr(corpus_pipeline, "create_session", lambda: spark)
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    corpus_pipeline.main([folder, f"{folder}/sequences"])
    output_rows = collect_rows(
        spark.read.parquet(f"{folder}/sequences"), "n_tokens", "ids"
    )
    assert [(n_tokens, len(ids)) for n_tokens, ids in output_rows] == [
        (1602, 4 * 2048)
    ] * 2

    with pytest.raises(SystemExit):
        corpus_pipeline.main([folder, f"{folder}/sequences"])
    assert "exists already" in capsys.readouterr().err
