from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from deskmill.runtime import create_local_df
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text


@pytest.fixture
def stage_outputs(spark, tmp_path, monkeypatch):
    """Return a function that runs the pipeline on the given rows and collects each stage's output."""
    stage_inputs = []

    def capture_input(stage):
        def wrapper(session, docs_df, data_dir):
            stage_inputs.append(docs_df.collect())
            return stage(session, docs_df, data_dir)

        return wrapper

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)

    def run_pipeline(rows, items):
        n_chars = F.length("text").cast("long")
        tables = {
            "documents": make_documents_df(spark, rows).withColumn("n_chars", n_chars),
            "benchmark": create_local_df(
                spark, enumerate(items), "item_id long, text string"
            ),
            "labels": create_local_df(spark, [], "doc_id long, quality int"),
        }
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        mix_df = corpus_pipeline.run(spark, str(tmp_path))
        assert mix_df.columns == tables["documents"].columns
        return [*stage_inputs[1:], mix_df.collect()]

    return run_pipeline


def test_each_stage_processes_previous_stage_output(stage_outputs):
    rng = Random(1)
    original = generate_text(rng, 100)
    item = generate_text(rng, 20)
    rows = [
        (1, "too short"),
        (3, original),
        (2, f"{original} more"),
        (4, f"{item} and more"),
    ]
    # The email address is fictitious.
    rows += [(5, f"{generate_text(rng, 20)} Mrs. Quill, jo@example.com")]
    rows += [
        (n, generate_text(rng, 30), "en", "small" if n < 12 else "tall")
        for n in range(10, 50)
    ]
    filtered, deduplicated, decontaminated, pseudonymized, mix = stage_outputs(
        rows + make_edge_case_rows(rng), [item]
    )

    def count_ids(stage_rows):
        return Counter(row.doc_id for row in stage_rows)

    retained_ids = Counter([*range(10, 50), 2, 5, 9003, 9004, 9004, None])
    assert count_ids(filtered) == retained_ids + Counter([3, 4, 9003])
    assert count_ids(deduplicated) == retained_ids + Counter([4])
    assert count_ids(decontaminated) == count_ids(pseudonymized) == retained_ids
    (changed_row,) = set(pseudonymized) - set(decontaminated)
    assert "Quill" not in changed_row.text and "jo@example.com" not in changed_row.text
    assert changed_row.n_chars == len(changed_row.text)
    assert sorted(row.copy for row in mix if row.source == "small") == [
        1,
        1,
        2,
        2,
        3,
        3,
    ]
    assert {row.text for row in mix} < {row.text for row in pseudonymized}


def test_empty_corpus(stage_outputs):
    assert stage_outputs([], []) == [[]] * 5
