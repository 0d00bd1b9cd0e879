"""Tests for the reports and corpus pipeline, using the sample tables and small datasets."""

import re
import zlib
from hashlib import sha256
from html import unescape

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, length, when
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from logwarden.llm import reports, reports_sql
from logwarden.llm.corpus import read_corpus, resolve_tokenizer_path
from logwarden.scratch import materialize
from tests.llm.corpora import documents, in_order, edge_case_rows, generate_prose


def column_by_key(folder, table_name, column_name):
    table = pq.read_table(folder / f"{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))


def digest(text):
    return sha256(text.encode()).hexdigest()


def test_extracted_text_matches_article_elements(spark, sample_tables):
    pages = column_by_key(sample_tables, "pages", "html")
    actual = reports.page_articles(spark, sample_tables).collect()
    assert len(actual) == len(pages)
    for row in actual:
        inner_html = (
            pages[row.page_id].partition("<article>")[2].partition("</article>")[0]
        )
        text = " ".join(unescape(re.sub("<[^>]*>", " ", inner_html)).split())
        assert (row.text, row.n_chars) == (text, len(text))


def test_repeated_passages_match_reference_sql(spark, sample_tables):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{sample_tables}/documents.parquet'"
    )
    expected = connection.execute(reports_sql.REPEATED_PASSAGES).fetchall()
    assert in_order(
        reports.repeated_passages(spark, sample_tables).collect()
    ) == in_order(expected)


def test_round_trip_digests_match_sentencepiece(spark, sample_tables):
    tokenizer = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(reports.PIECE_MODEL)
    )
    encoded = {
        d: tokenizer.encode(t)
        for d, t in column_by_key(sample_tables, "documents", "text").items()
    }
    assert in_order(
        reports.sentence_piece_round_trips(spark, sample_tables).collect()
    ) == in_order(
        (
            doc_id,
            len(ids),
            digest(",".join(map(str, ids))),
            digest(tokenizer.decode(ids)),
        )
        for doc_id, ids in encoded.items()
    )


def test_exact_duplicates_share_a_component(spark, sample_tables):
    texts = column_by_key(sample_tables, "documents", "text")
    actual = reports.near_copies(spark, sample_tables).collect()
    assert all(re.fullmatch("[0-9a-f]{16}", row.fingerprint) for row in actual)
    assert len({(texts[row.doc_id], row.component_id) for row in actual}) == len(
        set(texts.values())
    )


def test_language_accuracy_on_held_out_documents(spark, sample_tables):
    labels = column_by_key(sample_tables, "documents", "lang")
    actual = reports.document_languages(spark, sample_tables).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in actual
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in actual if row.held_out])
        > 0.98
    )


def test_flags_documents_with_benchmark_ngram_overlap(spark, sample_tables):
    def extract_ngrams(text, size):
        words = re.findall(r"\w+", text.lower())
        return set(zip(*[words[offset:] for offset in range(size)]))

    def find_overlapping_docs(size):
        items = column_by_key(sample_tables, "benchmark", "text").values()
        benchmark_ngrams = set().union(*[extract_ngrams(item, size) for item in items])
        texts = column_by_key(sample_tables, "documents", "text")
        return {
            doc_id
            for doc_id, text in texts.items()
            if extract_ngrams(text, size) & benchmark_ngrams
        }

    actual = (
        reports.benchmark_leaks(spark, sample_tables).where("contaminated").collect()
    )
    assert (
        set()
        < find_overlapping_docs(13)
        <= {row.doc_id for row in actual}
        <= find_overlapping_docs(8)
    )


def test_quality_accuracy_on_held_out_documents(spark, sample_tables):
    labels = column_by_key(sample_tables, "labels", "quality")
    actual = reports.quality_scores(spark, sample_tables).where("held_out").collect()
    is_correct = [
        row.predicted == labels[row.doc_id] for row in actual if row.doc_id in labels
    ]
    assert np.mean(is_correct) > 0.95


def test_stored_tokens_match_reference_tokenizer(spark, sample_tables):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(reports.BYTE_TOKENIZER))
    expected = []
    start = 0
    for doc_id, text in sorted(
        column_by_key(sample_tables, "documents", "text").items()
    ):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert in_order(reports.stored_tokens(spark, sample_tables).collect()) == in_order(
        expected
    )


def test_chat_and_fingerprint_plans_use_no_python_and_at_most_one_shuffle(
    spark, sample_tables
):
    versions = read_corpus(spark, sample_tables).selectExpr(
        "*", "lang AS edited", "source AS next"
    )
    turns = read_corpus(spark, sample_tables, "conversations")
    for expected_shuffles, report in enumerate(
        [reports.version_likeness(versions), reports.formatted_conversations(turns)]
    ):
        plan = report._jdf.queryExecution().executedPlan().toString()
        assert (
            not re.search("Python|Arrow|Pandas", plan)
            and plan.count("Exchange") == expected_shuffles
        )


def write_data_folder(spark, folder, rows):
    docs = documents(spark, rows).withColumn("lang", when(col("doc_id") % 5 > 0, "xx"))
    docs.withColumn("n_chars", length("text")).write.parquet(
        f"{folder}/documents.parquet"
    )
    benchmark_df = spark.createDataFrame(
        [(1, generate_prose(-9, 20))], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_every_pipeline_stage_takes_effect(spark, tmp_path):
    clean_texts = {n: generate_prose(n, 900) for n in range(12)}
    dirty_texts = {
        20: "12 34 56",
        21: clean_texts[1].upper(),
        22: f"{generate_prose(22, 400)} {' '.join(clean_texts[2].split()[:60])}",
        23: f"{generate_prose(23, 200)} {generate_prose(-9, 20)}",
    }
    folder = write_data_folder(
        spark, tmp_path, [*(clean_texts | dirty_texts).items(), *edge_case_rows()]
    )
    docs = read_corpus(spark, folder)
    remaining_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, folder))
        assert output_df.dtypes == docs.dtypes
        docs = output_df
        texts = dict(output_df.select("doc_id", "text").collect())
        assert clean_texts.items() <= texts.items()
        remaining_by_stage.append(sorted(dirty_texts.keys() & texts.keys()))
    assert remaining_by_stage == [[21, 22, 23], [22, 23], [22, 23], [22]]
    assert texts[22].split() == generate_prose(22, 400).split()
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert {row.doc_id for row in encoded} == texts.keys()
    assert all(
        row.round_trips and row.n_tokens for row in encoded if row.doc_id in clean_texts
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "one short document")]], ids=["empty", "single"]
)
def test_pipeline_handles_empty_and_single_document_input(spark, tmp_path, rows):
    assert corpus_pipeline.run(
        spark, write_data_folder(spark, tmp_path, rows)
    ).count() == len(rows)
