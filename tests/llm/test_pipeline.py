import numpy as np
import pytest

import corpus_pipeline
from tabscore.sources.tables import read_table
from tabscore.sources.workspace import stage
from tests.llm.corpora import replace_random_words, make_random_text

DOC_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture
def through_stages(spark, small_tables, cluttered):
    """Return a function that runs the pipeline and collects each stage's output rows."""

    def run_stages(rows: list[tuple]) -> list[list]:
        docs = cluttered(DOC_SCHEMA, [(*row, None, None, 0) for row in rows])
        results = []
        input_dtypes = docs.dtypes
        for _, apply_stage in corpus_pipeline.STAGES:
            assert docs.dtypes == input_dtypes
            docs = stage(apply_stage(spark, docs, small_tables))
            results.append(docs.orderBy("doc_id").collect())
        return results

    return run_stages


def test_each_stage_processes_previous_stage_output(
    spark, small_tables, through_stages, token_ids
):
    item = read_table(spark, small_tables, "benchmark").first().text
    # The password is a dummy test value.
    rows = [
        (1, make_random_text(99, 1)),
        (2, replace_random_words(make_random_text(99, 1), 1, 0)),
        (3, None),
        (4, "too short"),
    ]
    rows += [
        (5, f"{make_random_text(60, 2)} {item}"),
        (6, f"{make_random_text(60, 3)} password=not-a-real-one"),
    ]
    *stage_outputs, pieces = through_stages(
        [*rows, rows[0], (None, make_random_text(60, 4))]
    )
    assert [[row.doc_id for row in output] for output in stage_outputs] == [
        [None, 1, 1, 2, 5, 6],
        [None, 1, 5, 6],
        [None, 1, 6],
        [None, 1, 6],
    ]
    redacted = f"{make_random_text(60, 3)} [SECRET]"
    assert (stage_outputs[-1][-1].text, stage_outputs[-1][-1].n_chars) == (
        redacted,
        len(redacted),
    )
    assert np.frombuffer(pieces[-1].ids, "<u4").tolist() == [*token_ids(redacted), 1]


def test_every_stage_handles_empty_input(through_stages):
    assert through_stages([]) == [[]] * len(corpus_pipeline.STAGES)


def test_packs_most_sample_documents_without_duplicates(
    spark, small_tables, sample_texts, tmp_path
):
    corpus_pipeline.main([small_tables, str(tmp_path)])
    pieces, sequences = (
        read_table(spark, str(tmp_path), name) for name in ("pieces", "sequences")
    )
    assert (
        pieces.groupBy().sum("length").first()
        == sequences.groupBy().sum("n_tokens").first()
    )
    packed_ids = pieces.select("doc_id").distinct().collect()
    texts = [sample_texts[doc_id] for (doc_id,) in packed_ids]
    assert 0.6 * len(sample_texts) < len(texts) == len(set(texts)) < len(sample_texts)
