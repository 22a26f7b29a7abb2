from collections import Counter

import corpus_pipeline
from factorloom.sources.storage import materialize
from tests.helpers import stopping
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_produces_expected_output(spark, tmp_path):
    # The email address is synthetic.
    extra_rows = [
        (10, generate_text(10, 300)),
        (11, apply_random_edits(generate_text(10, 300), 1, 1)),
        (12, "buy $$$ " * 50),
    ]
    extra_rows += [(13, f"{generate_text(13, 80)} jo@example.com")]
    docs_df = make_documents_df(
        spark,
        [(*row, None, None, None) for row in make_edge_case_rows() + extra_rows],
        SCHEMA,
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))

    outputs, input_dtypes = {}, docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        outputs[name] = docs_df.collect()
    id_counts = {
        name: Counter(row.doc_id for row in rows) for name, rows in outputs.items()
    }

    assert id_counts["quality_rules"] == {
        None: 1,
        4: 3,
        -(2**62): 1,
        5: 1,
        10: 1,
        11: 1,
        13: 1,
    }
    assert (
        id_counts["near_duplicates"]
        == id_counts["quality_rules"] - Counter([4, 11])
        == id_counts["personal_data"]
    )
    before, after = (
        {row.text for row in outputs[x]} for x in ("near_duplicates", "personal_data")
    )
    assert after - before == {f"{generate_text(13, 80)} [EMAIL]"}
    assert all(
        row.n_chars == len(row.text) and row.key == "key"
        for row in outputs["source_mix"]
    )
    assert set(Counter(row.text for row in outputs["source_mix"]).values()) == {1, 2}
    assert (
        Counter(row.doc_id for row in outputs["packing"] if row.start == 0)
        == id_counts["source_mix"]
    )

    end_to_end_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert (
        Counter(row.doc_id for row in end_to_end_rows if row.start == 0)
        == id_counts["source_mix"]
    )
    assert sum(row.length for row in end_to_end_rows) == sum(
        row.length for row in outputs["packing"]
    )


def test_empty_input_returns_no_rows_and_preserves_session_config(spark, tmp_path):
    make_documents_df(spark, [], SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    original_conf = spark.conf.getAll
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    assert spark.conf.getAll == original_conf


def test_interrupted_run_resumes_from_first_incomplete_stage(spark, tmp_path, capsys):
    rows = [(n, generate_text(n % 4, 100), "en", "web", None) for n in range(6)]
    make_documents_df(spark, rows, SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    argv = [str(tmp_path), str(tmp_path / "out")]
    with stopping(corpus_pipeline.storage, "rename", after=2):
        corpus_pipeline.main(argv)
    completed_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("out/[a-z]*/*")
    }
    assert {path.parent.name for path in completed_mtimes} == {
        "quality_rules",
        "near_duplicates",
    }

    corpus_pipeline.main(argv)
    assert completed_mtimes == {
        path: path.stat().st_mtime_ns for path in completed_mtimes
    }
    row_counts = [int(line.split()[1]) for line in capsys.readouterr().out.splitlines()]
    assert row_counts[:4] == [6, 4, 4, 6]
    assert (
        spark.read.parquet(str(tmp_path / "out/packing")).filter("start = 0").count()
        == 6
    )
