"""End-to-end corpus pipeline tests. The email address in the test data is fictitious."""

import corpus_pipeline
from cohortlake.llm.packing import build_packing_manifest
from cohortlake.sources.files import materialize
from tests.llm.support import make_random_text, with_conflicting_columns
from tests.support import assert_rows_equal, create_df, collect_tuples

COLUMNS = "doc_id long, text string, lang string, n_chars long"


def make_corpus_df(spark, texts):
    rows = [(doc_id, text, None, len(text or "")) for doc_id, text in texts]
    return with_conflicting_columns(create_df(spark, COLUMNS, rows))


def test_each_stage_produces_expected_output(spark):
    clean_text, duplicate_text, pii_text = (
        make_random_text(seed, 100) for seed in range(3)
    )
    texts = [
        None,
        "",
        "too short",
        clean_text.upper(),
        clean_text,
        f"{duplicate_text} more",
        duplicate_text,
        duplicate_text,
        f"{pii_text} a@example.com",
    ]
    docs_df = make_corpus_df(spark, [*enumerate(texts), (4, clean_text)])
    *filters, (_, pack) = corpus_pipeline.STAGES
    doc_ids_by_stage = []
    for name, stage in filters:
        result_df = materialize(stage(spark, docs_df, "unused"), name)
        assert result_df.dtypes == docs_df.dtypes
        docs_df = result_df
        doc_ids_by_stage.append(
            sorted(doc_id for (doc_id,) in collect_tuples(docs_df, "doc_id"))
        )
    assert doc_ids_by_stage == [[4, 4, 5, 6, 7, 8], [4, 5, 8], [4, 5, 8]]
    expected_df = make_corpus_df(
        spark,
        [(4, clean_text), (5, f"{duplicate_text} more"), (8, f"{pii_text} [EMAIL]")],
    )
    assert_rows_equal(docs_df, collect_tuples(expected_df))
    checksums = collect_tuples(
        build_packing_manifest(expected_df), "doc_id", "ids_crc32"
    )
    assert_rows_equal(
        pack(spark, docs_df, "unused").select("doc_id", "ids_crc32"), checksums
    )


def test_fully_filtered_corpus_produces_no_sequences(spark, tmp_path):
    make_corpus_df(spark, [(1, "too short")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.count() == 0 and "sequence_id" in result_df.columns
