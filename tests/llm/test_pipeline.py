from pyspark.sql.functions import expr

import corpus_pipeline
from govlake.sources.scratch import Scratch
from tests.llm.building import assert_columns_intact, make_documents, junk, prose, table

BANNER = prose("banner", 12)


def language_of(doc_id: int) -> str:
    return "en" if doc_id % 4 else "de"


def text_of(doc_id: int) -> str:
    return (
        f"{BANNER}\n{prose(doc_id, 120, language_of(doc_id))}"
        if doc_id % 5
        else junk(doc_id, 120)
    )


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    edge_case_rows = [
        (300, None),
        (301, ""),
        (None, prose("no id", 120)),
        (1, text_of(1)),
        (302, f"{text_of(2)} more"),
    ]
    rows = [*[(doc_id, text_of(doc_id)) for doc_id in range(200)], *edge_case_rows]
    docs_df = make_documents(spark, rows).withColumn(
        "lang", expr("IF(doc_id % 4 = 0, 'de', IF(doc_id > 1, 'en', NULL))")
    )
    labels = [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(120)]
    table(spark, "doc_id long, quality int", labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )

    stage_dfs, scratch = [docs_df], Scratch(spark)
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        stage_dfs.append(scratch.keep(stage(spark, stage_dfs[-1], str(tmp_path))))
    for stage_df in stage_dfs[1:-1]:
        assert_columns_intact(stage_df, docs_df)
    filtered, trimmed, deduped, mixed, packed = (
        stage_df.collect() for stage_df in stage_dfs[1:]
    )

    clean_ids = {doc_id for doc_id in range(200) if doc_id % 5} | {None}
    assert {row.doc_id for row in filtered} == clean_ids | {302} and len(
        filtered
    ) == len(trimmed) == len(clean_ids) + 2
    assert [row.doc_id for row in trimmed if BANNER in row.text] == [302]
    assert {row.doc_id for row in deduped} == clean_ids and len(deduped) == len(
        clean_ids
    )
    assert (
        sum(row.lang == "de" for row in mixed) == 40
        and 70 < sum(row.lang == "en" for row in mixed) < 105
    )
    assert {row.doc_id for row in packed} == {row.doc_id for row in mixed}


def test_handles_empty_corpus(spark, tmp_path):
    table(spark, "doc_id long, text string, lang string", []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    table(spark, "doc_id long, quality int", []).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
