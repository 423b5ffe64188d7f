"""Integration tests for the corpus queries and pipeline on the sample tables."""

import hashlib
import html
import re
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from govlake.llm import expected, queries
from govlake.llm.common.rows import settle
from tests.llm.support import collect_checked, make_df, tally
from tests.llm.test_repeats import brute_force


@pytest.fixture(scope="module")
def tables(sample_folder):
    names = ("documents", "pages", "benchmark", "labels", "embeddings")
    return {name: pq.read_table(f"{sample_folder}/{name}.parquet") for name in names}


@pytest.fixture(scope="module")
def beside(spark, sample_folder, tables):
    """Return a helper that runs a query and joins input rows to result rows one-to-one by ID."""

    def run_and_join(query, table_name):
        join_key = tables[table_name].column_names[0]
        rows = query(spark, sample_folder).toArrow().to_pylist()
        results_by_id = {row[join_key]: row for row in rows}
        assert len(results_by_id) == len(rows)
        return [
            (row, results_by_id[row[join_key]])
            for row in tables[table_name].to_pylist()
        ]

    return run_and_join


@pytest.mark.parametrize(
    "name", ["url_verdicts", "benchmark_overlap", "near_duplicate_classes"]
)
def test_query_matches_reference_sql(spark, sample_folder, tables, name):
    connection = duckdb.connect()
    for table_name, table in tables.items():
        connection.register(table_name, table)
    reference = connection.sql(expected.build_sql(name))
    actual = getattr(queries, name)(spark, sample_folder)
    assert actual.columns == reference.columns
    assert Counter(map(tuple, actual.collect())) == Counter(reference.fetchall())


def test_repeated_passages(spark, data_dir):
    folder = data_dir / "sf0.001"
    texts = (
        pq.read_table(folder / "documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    rows = queries.repeated_passages(spark, str(folder)).orderBy("doc_id").collect()
    for row, (spans, remaining_bytes) in zip(
        rows, brute_force(texts, 400), strict=True
    ):
        assert (row.n_bytes - row.n_removed, row.n_spans) == (
            len(remaining_bytes),
            len(spans),
        )
        assert row.kept_sha256 == hashlib.sha256(remaining_bytes).hexdigest()


def test_embedding_classes(beside):
    for _, row in beside(queries.embedding_classes, "embeddings"):
        assert row["kept"] == (row["vec_id"] == row["component_id"])
        assert row["kept"] or row["n_links"]


def test_source_mix(beside):
    rows = [row for _, row in beside(queries.source_mix, "documents")]
    for source, target in tally(rows, "source", "target"):
        source_rows = [row for row in rows if row["source"] == source]
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )
    assert all(row["taken"] <= 3 * row["size"] for row in rows)


def test_balanced_shards(beside):
    pairs = beside(queries.balanced_shards, "documents")
    assert {row["shard"] for _, row in pairs} == set(range(40))
    for document, row in pairs:
        content = document["text"].encode()
        assert (row["size"], row["text_crc32"]) == (
            len(content) + 16,
            zlib.crc32(content),
        )


def test_page_texts_extracts_article_content(beside):
    for page, row in beside(queries.page_texts, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            re.sub("<[^>]*>", "", block) for block in re.split("<p>|<h1>", article)
        )
        lines = (" ".join(html.unescape(block).split()) for block in blocks)
        assert row["text"] == "\n".join(filter(None, lines))
        assert row["n_chars"] == len(row["text"])


def test_held_out_language_accuracy(beside):
    pairs = beside(queries.document_languages, "documents")
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1)
        for _, row in pairs
    )
    is_correct = [
        row["lang_pred"] == document["lang"]
        for document, row in pairs
        if row["held_out"]
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_held_out_toxicity_f1_score(beside):
    pairs = beside(queries.toxicity_scores, "labels")
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2)
        for _, row in pairs
    )
    confusion = Counter(
        (label["toxic"], row["predicted"]) for label, row in pairs if row["held_out"]
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= 0.75
    ), confusion


def test_each_pipeline_stage_has_expected_effect(spark, sample_folder, tables):
    rows = [tuple(row.values())[:4] for row in tables["documents"].to_pylist()]
    longest_text = max((row[1] for row in rows), key=len)
    benchmark_text = tables["benchmark"]["text"][0].as_py()
    injected_rows = {
        "language": [
            (-1, None, "en", None),
            (-2, "12 34", None, "src1"),
            (-3, "漢字だけ", None, ""),
        ],
        "near_duplicates": [
            (9001, longest_text, "en", "src1"),
            (9002, f"{longest_text} more", None, "src2"),
        ],
        "decontamination": [
            (9003, f"{longest_text[:300]} {benchmark_text}", None, "src3")
        ],
    }
    rows += [row for stage_rows in injected_rows.values() for row in stage_rows]
    docs = make_df(spark, rows, "doc_id long, text string, lang string, source string")
    columns, before = docs.columns, Counter(row[0] for row in rows)
    for name, stage in corpus_pipeline.STAGES:
        docs = settle(stage(spark, docs, sample_folder))
        after = Counter(row["doc_id"] for row in collect_checked(docs))
        assert docs.columns == columns + ["shard", "slot"] * (name == "sharding")
        if name in injected_rows:
            assert all(
                row[0] in before and row[0] not in after for row in injected_rows[name]
            )
            assert after < before and after.total() > 0.85 * before.total()
        elif name == "mixing":
            assert after.keys() < before.keys() and max(after.values()) in (2, 3)
        else:
            assert after == before
        before = after


def test_pipeline_on_empty_corpus(spark, tmp_path, tables):
    for name in ("documents", "benchmark"):
        pq.write_table(tables[name].slice(0, 0), tmp_path / f"{name}.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [*tables["documents"].column_names, "shard", "slot"]
    assert result.isEmpty()
