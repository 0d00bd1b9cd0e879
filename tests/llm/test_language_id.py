"""Tests for language identification, using a reference PPM coder and held-out texts."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from logwarden.llm import language_id
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    edge_case_rows,
    generate_prose,
)

LETTERS = {"aa": "aeioulmnr", "bb": "aeikptzsü", "cc": "eiourstéç"}
TRAINING = [
    (lang, generate_prose(n, 60, letters))
    for lang, letters in LETTERS.items()
    for n in range(20)
]


def fit_model(spark, rows=TRAINING, **options):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    labelled_df = spark.createDataFrame(
        rows_with_ids, "doc_id bigint, lang string, text string"
    )
    return language_id.fit_language_model(labelled_df, **options)


def reference_code_length(training_texts, text, order):
    def extract_ngrams(text):
        data = b"\xff" * order + text.encode()
        return [(data[pos - order : pos], data[pos]) for pos in range(order, len(data))]

    context_counts = defaultdict(Counter)
    for context, byte in (
        ngram for sample in training_texts for ngram in extract_ngrams(sample)
    ):
        for offset in range(order + 1):
            context_counts[context[offset:]][byte] += 1
    bits = 0
    for context, byte in extract_ngrams(text):
        excluded = set()
        for counts in filter(
            None, (context_counts.get(context[offset:]) for offset in range(order + 1))
        ):
            total = len(counts) + sum(
                n for symbol, n in counts.items() if symbol not in excluded
            )
            bits -= math.log2(counts.get(byte, len(counts)) / total)
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 3, 5])
def test_code_lengths_match_reference(spark, order):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        generate_prose(77, 50, LETTERS["bb"]),
        TRAINING[0][1],
    ]
    lengths = fit_model(spark, order=order).code_lengths(pa.array(texts))
    for lang, actual in zip(LETTERS, lengths):
        training_texts = [text for label, text in TRAINING if label == lang]
        assert actual == pytest.approx(
            [reference_code_length(training_texts, text, order) for text in texts]
        )


def test_probabilities_sum_to_one_for_any_context(spark):
    tree = fit_model(spark, max_grams=900).trees["aa"]
    for context in (b"\xff\xff\xff", b"ala", b"qqa", b"qqq"):
        ngrams = np.arange(256, dtype=np.uint64) + np.uint64(
            int.from_bytes(context) << 8
        )
        assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


def test_retains_rare_ngrams_with_many_languages(spark):
    training_text = f"{generate_prose(1, 5000)} žžž"
    model = fit_model(
        spark, [("aa", training_text), *[(f"x{n}", "word") for n in range(199)]]
    )
    texts = ["žžž", generate_prose(2, 50)]
    expected = [
        reference_code_length([training_text], text, model.order) for text in texts
    ]
    assert model.code_lengths(pa.array(texts))[0] == pytest.approx(expected)


def test_pruning_preserves_lower_order_ngrams(spark):
    ngrams = np.arange(256, dtype=np.uint64) + np.uint64(int.from_bytes(b"qla") << 8)
    full_tree, pruned_tree = (
        fit_model(spark, **options).trees["aa"] for options in ({}, {"max_grams": 30})
    )
    assert pruned_tree.code_lengths(ngrams) == pytest.approx(
        full_tree.code_lengths(ngrams)
    )


def test_classifies_held_out_texts_and_edge_case_rows(spark):
    model = fit_model(
        spark, [*TRAINING, (None, "unlabelled"), ("dd", None)], sample_docs=12
    )
    held_out = [
        (n, generate_prose(500 + n, 20, list(LETTERS.values())[n % 3]))
        for n in range(30)
    ]
    rows = held_out + edge_case_rows()
    actual = language_id.identify_languages(documents(spark, rows), model).collect()
    assert len(actual) == len(rows) and all(0 <= row.score <= 1 for row in actual)
    predictions = {row.doc_id: row.lang_pred for row in actual}
    assert [predictions[n] for n, _ in held_out] == [*LETTERS] * 10
    for doc_id, text in rows:
        assert (
            (predictions[doc_id] in LETTERS)
            if any(map(str.isalpha, text or ""))
            else predictions[doc_id] == "und"
        )


def test_filter_rejects_unknown_scripts_and_non_alphabetic_texts(spark):
    valid_rows = [
        (1, generate_prose(1000, 30, LETTERS["aa"])),
        (None, generate_prose(1001, 30, LETTERS["cc"])),
    ]
    docs = documents(
        spark,
        [*valid_rows, (3, None), (4, "12 + 34"), (5, "完全に別の文字で書かれた文章")],
    )
    model = fit_model(spark)
    assert (
        assert_columns_preserved(language_id.filter_by_language(docs, model), docs)
        == valid_rows
    )
    assert language_id.filter_by_language(docs, model, wanted=["aa"]).count() == 1


def test_breaks_ties_alphabetically(spark):
    model = fit_model(spark, [("zz", "twin text"), ("yy", "twin text")])
    assert model.predict(pa.array(["twin"]))[0]["lang_pred"].as_py() == "yy"


def test_handles_empty_training_set(spark):
    model = fit_model(spark, [])
    docs = documents(spark, [(1, "word"), (2, "42")])
    actual = language_id.identify_languages(docs, model).collect()
    assert {row[1:] for row in actual} == {("und", 0)}
    assert [
        row.doc_id for row in language_id.filter_by_language(docs, model).collect()
    ] == [1]
