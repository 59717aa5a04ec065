"""Tests for the queries on the sample tables and the pipeline on documents with injected defects."""

from __future__ import annotations

import random
from collections import Counter

import duckdb
import pyarrow as pa
import pytest

import corpus_pipeline
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    create_documents_df,
    generate_text,
    tokenize,
)
from tradeledger.llm import queries, sql
from tradeledger.scratch import materialize


@pytest.fixture(scope="module")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.001")


def run_sql(query: str, input_dir: str, result: pa.Table | None = None) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{input_dir}/{name}.parquet'"
            )
        if result is not None:
            connection.register("result", result)
        return pa.table(connection.sql(query))


@pytest.mark.parametrize(
    "name", ["archived_pages", "exact_duplicates", "near_duplicates"]
)
def test_query_matches_reference_sql(spark, sample, name):
    assert_same_rows(
        getattr(queries, name)(spark, sample),
        run_sql(getattr(sql, name.upper()), sample),
    )


WORD_COUNT_SQL = r"len(regexp_extract_all(text, '[^\x20\x09-\x0D]+'))"
# Queries with no SQL equivalent are checked against an invariant over the whole result.
INVARIANT_QUERIES = {
    "language_model_scores": f"""
        SELECT bool_and(n_tokens IS NOT DISTINCT FROM {WORD_COUNT_SQL} + 1)
            AND max(train_tokens) = sum(n_tokens) FILTER (NOT held_out)
            AND sum(score - base_score) FILTER (held_out) > 0
        FROM documents LEFT JOIN result USING (doc_id)""",
    "packed_sequences": f"""
        SELECT bool_and({WORD_COUNT_SQL} + 1 IS NOT DISTINCT FROM (SELECT sum(n_tokens) FROM result WHERE doc_id = d.doc_id))
        FROM documents AS d""",
    "url_verdicts": """
        SELECT bool_and(verdict IS NOT DISTINCT FROM CASE
            WHEN regexp_matches(url, 'example.org/(es/|en/1)|com/de/') THEN 'block'
            WHEN regexp_matches(url, 'org/|com/fr/') OR host NOT LIKE '%-%' THEN 'allow' ELSE 'block' END)
        FROM pages LEFT JOIN result USING (page_id)""",
    "shuffled_shards": """
        SELECT list_sort(list(16 * slot + shard)) = range(count(*)) AND bool_and(size = strlen(text) + 1)
        FROM documents LEFT JOIN result USING (doc_id)""",
    "nearest_vectors": """
        SELECT count(rank) >= 0.98 * count(*) FROM (
            SELECT q.vec_id AS query_id, c.vec_id FROM embeddings q, embeddings c
            WHERE q.vec_id % 20 = 0 AND q.vec_id <> c.vec_id
            QUALIFY row_number() OVER (PARTITION BY q.vec_id ORDER BY -list_dot_product(q.embedding, c.embedding)) <= 20
        ) LEFT JOIN result USING (query_id, vec_id)""",
    "source_mix": """
        SELECT bool_and(abs(taken / target - 1) < 0.01) AND abs(sum(target) / sum(size) - 1.5) < 1e-9 FROM (
            SELECT sum(taken) AS taken, max(target) AS target, sum(size) AS size
            FROM documents JOIN result USING (doc_id) GROUP BY source)""",
    "document_languages": """
        SELECT count(lang_pred) = count(*) AND avg((lang = lang_pred)::INT) FILTER (held_out) > 0.95
        FROM documents LEFT JOIN result USING (doc_id)""",
}


@pytest.mark.parametrize("name", INVARIANT_QUERIES)
def test_query_satisfies_invariant(spark, sample, name):
    result = getattr(queries, name)(spark, sample).toArrow()
    assert run_sql(INVARIANT_QUERIES[name], sample, result)[0].to_pylist() == [True]


def test_each_stage_removes_only_its_targeted_defects(spark):
    rng = random.Random(10)
    clean = [
        (n, generate_text(rng, lang, 120), lang, [None, "a", "b"][n % 5 % 3])
        for n, lang in enumerate([*SYLLABLES] * 20)
    ]
    clean.append((60, generate_text(rng, "aa", 30_000), None, "c"))
    unknown_language = [
        (100, None, "aa"),
        (101, ""),
        (102, "1 2 3"),
        (103, "δοκιμή κειμένου " * 9),
    ]
    duplicates = [clean[0], (110, clean[1][1].replace(" ", "\n ")), (None, clean[2][1])]
    near_duplicates = [
        (120, f"{clean[3][1]} ka"),
        (121, clean[3][1].upper()),
        (122, f"ri {clean[60][1]}"),
    ]
    docs = create_documents_df(
        spark, [*near_duplicates, *duplicates, *unknown_language, *clean]
    )
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = materialize(stage(spark, docs, "unused"))
        assert docs.columns == columns or name == "packing"
        results[name] = docs.collect()

    def count_documents(rows: list) -> Counter:
        return Counter(tuple(row[:2]) for row in rows)

    assert count_documents(results["language_id"]) == count_documents(
        [*clean, *duplicates, *near_duplicates]
    )
    assert count_documents(results["exact_dedup"]) == count_documents(
        [*clean, *near_duplicates]
    )
    assert count_documents(results["near_dedup"]) == count_documents(clean)
    # The small sources are upsampled 2x, and the source with the single long document about 1.4x.
    assert count_documents(results["source_mix"]) == count_documents(
        [*clean, *clean[:60]]
    )
    packed_tokens, mixed_tokens = Counter(), Counter()
    for segment in results["packing"]:
        packed_tokens[segment.doc_id] += segment.n_tokens
    for row in results["source_mix"]:
        mixed_tokens[row.doc_id] += len(tokenize(row.text)) + 1
    assert packed_tokens == mixed_tokens


def test_pipeline_handles_empty_input(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
