from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from fleetfit.llm import jobs, jobs_sql
from fleetfit.sources.store import Store
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
)

JOBS_WITH_SQL = [job for job in jobs.JOBS if hasattr(jobs_sql, job.__name__.upper())]


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, sample_dir, job):
    sql = getattr(jobs_sql, job.__name__.upper())
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings"):
            conn.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(sql)
        result = job(spark, sample_dir)
        assert result.columns == expected.columns
        assert to_multiset(result, "*") == Counter(expected.fetchall())


def write_corpus(spark, corpus_dir, rows, labels):
    docs = with_clashing_columns(documents(spark, rows))
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{corpus_dir}/labels.parquet")
    return docs


def test_resumed_pipeline_removes_expected_documents_at_each_stage(
    spark, tmp_path, monkeypatch
):
    clean = [(n, prose(n, 600), "aa") for n in range(100, 160)]
    low_quality = [
        (n, prose(n, 600).replace(" ", "!! "), "aa") for n in range(200, 240)
    ]
    expected_drops = [
        (300, "12 + 34", "aa"),
        (301, clean[0][1], "aa"),
        (302, clean[1][1].title(), "aa"),
    ]
    labels = [(n, int(n < 200), 0) for n in [*range(100, 140), *range(200, 225)]]
    docs = write_corpus(
        spark,
        tmp_path,
        clean + low_quality + expected_drops + make_edge_case_rows(),
        labels,
    )
    with monkeypatch.context() as patcher, pytest.raises(NameError):
        patcher.delattr(corpus_pipeline, "drop_near_duplicates")
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    monkeypatch.delattr(corpus_pipeline, "drop_exact_duplicates")
    result = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).collect()
    with pytest.raises(ValueError, match="other input or languages"):
        corpus_pipeline.run(
            spark, str(tmp_path), str(tmp_path / "out"), languages=["bb"]
        )

    before, removed = to_multiset(docs, "doc_id", "text"), []
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_df = Store(spark, tmp_path / "out").table(name)
        after = to_multiset(stage_df, "doc_id", "text")
        assert stage_df.dtypes == docs.dtypes and after <= before
        removed.append(
            {doc_id for doc_id, _ in before - after if doc_id in range(100, 400)}
        )
        before = after
    assert removed[:3] == [{300}, {301}, {302}]
    assert len(removed[3]) > 30 and removed[3] <= {row[0] for row in low_quality}
    assert Counter(row[:2] for row in result) == before
    assert all(row.ids and row.parity and row.round_trip for row in result)


def test_language_stage_drops_ties_and_unwanted_languages(spark):
    rows = [(1, prose(1, 90), "aa"), (2, prose(2, 90, "bb"), "bb")]
    rows += [(3, prose(3, 90, "cc"), "cc"), (4, prose(3, 90, "cc"), "dd")]
    filtered_df = corpus_pipeline.language_id(
        spark, documents(spark, rows), "", wanted=["aa", "cc"]
    )
    assert set(to_multiset(filtered_df, "doc_id")) == {(1,)}


def test_token_ids_are_null_when_parity_check_fails(spark, monkeypatch):
    encoded_df = spark.createDataFrame(
        [([5], True), ([6], False)], "ids array<int>, parity boolean"
    )
    monkeypatch.setattr(corpus_pipeline, "encode_documents", lambda *_: encoded_df)
    rows = corpus_pipeline.sentencepiece_encoding(spark, encoded_df, "").collect()
    assert [row.ids for row in rows] == [[5], None]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
