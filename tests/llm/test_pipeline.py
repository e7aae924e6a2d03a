import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from rodante.llm import queries
from rodante.operators.sizing import create_local_dataframe
from rodante.registry.tables import read
from tests.llm.corpus import make_edge_case_rows, with_clashing_columns
from tests.support import assert_rows_equal

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_pipeline_applies_every_stage(spark, medium_dir, tmp_path):
    high_quality_ids = (
        queries.quality_scores(spark, medium_dir)
        .where("predicted = 1")
        .select("doc_id")
    )
    read(spark, medium_dir, "documents").join(high_quality_ids, "doc_id").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    canonical_ids = {
        row.component_id
        for row in queries.simhash_groups(spark, str(tmp_path)).collect()
    }
    contaminated_ids = {
        row.doc_id
        for row in queries.benchmark_contamination(spark, medium_dir).collect()
    }
    pii_ids = {
        row.doc_id
        for row in queries.personal_data(spark, medium_dir).collect()
        if row.spans
    }
    original_texts = dict(
        read(spark, medium_dir, "documents").select("doc_id", "text").collect()
    )

    result = corpus_pipeline.run(spark, medium_dir).collect()
    assert (
        sorted(row.doc_id for row in result) == sorted(canonical_ids - contaminated_ids)
        and canonical_ids & contaminated_ids
    )
    assert (
        {row.doc_id for row in result if row.text != original_texts[row.doc_id]}
        == (canonical_ids - contaminated_ids) & pii_ids
        != set()
    )
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(queries.BYTE_TOKENIZER))
    for row in result:
        assert "@" not in row.text and row.n_chars == len(row.text) and row.is_lossless
        assert row.token_ids == tokenizer.encode(row.text).ids and row.n_tokens == len(
            row.token_ids
        )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, small_dir, name, stage):
    rows = [(doc_id, text, None, None, None) for doc_id, text in make_edge_case_rows()]
    docs = with_clashing_columns(create_local_dataframe(spark, rows, DOCUMENT_SCHEMA))
    result = stage(spark, docs, small_dir)
    assert result.dtypes == docs.dtypes or name == "tokens"
    actual = result.select("doc_id", "text", "lang", "score")
    if name in ("quality", "near_duplicates"):
        assert set(actual.collect()) <= {(*row[:3], "extra") for row in rows}
    else:
        assert_rows_equal(actual, [(*row[:3], "extra") for row in rows])
    assert stage(spark, docs.limit(0), small_dir).isEmpty()
