"""Tests for benchmark decontamination. The questions and the people in them are fictional."""

import random

import pytest

from logwarden.llm.decontamination import (
    MatchConfig,
    find_contamination,
    flag_contaminated,
    remove_contaminated,
)
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    in_order,
    edge_case_rows,
    generate_prose,
)

format_question = (
    "{} walks {} {} to the market and meets {} there. On the way back {} carries the bag while {} "
    "counts the steps. How far has {} walked by the evening?"
).format
ORIGINAL = format_question("Mira", 12, "miles", "Tobin", "Mira", "Tobin", "Mira")
NUMBERS = "11 22 33 44 55 66 77 88 99 12 13 14 15 16"
SHORT = "which planet has the most moons"
BENCHMARK_ITEMS = [
    (1, ORIGINAL),
    (1, ORIGINAL),
    (2, NUMBERS),
    (3, SHORT),
    (4, "too short"),
    (5, None),
    (6, ""),
]

CONTAMINATED_DOCS = {
    10: (f"{generate_prose(1, 30)} {ORIGINAL} {generate_prose(2, 30)}", 1, False),
    11: (ORIGINAL.upper().replace(" ", " \n"), 1, False),
    12: (ORIGINAL.lower().replace(".", "").replace("?", ""), 1, False),
    13: (
        format_question("Élodie", "3.5", "km", "Anselm", "Élodie", "Anselm", "Élodie"),
        1,
        True,
    ),
    14: (
        " ".join(
            format_question(a, "six", "feet", b, a, b, a)
            for a, b in ["Al Bo".split(), "Cy Di".split()]
        ),
        1,
        True,
    ),
    15: (f"table: {NUMBERS}", 2, False),
    16: (f"Quiz: {SHORT}?", 3, False),
}
CLEAN_DOCS = [
    (20, format_question("Ada", 7, "yards", "Ben", "Cleo", "Dov", "Eli")),
    (21, " ".join(ORIGINAL.split()[:9])),
    (22, " ".join(map(str, range(100, 160)))),
    (23, "this is too short"),
    (10, "another text under the id of a leak"),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id bigint, text string").selectExpr(
        "*", "0 AS doc_id"
    )


def corpus(spark):
    return documents(
        spark,
        [(doc_id, entry[0]) for doc_id, entry in CONTAMINATED_DOCS.items()]
        + CLEAN_DOCS
        + edge_case_rows(),
    )


@pytest.mark.parametrize("broadcast_windows", [0, 1000])
def test_detects_copied_and_reparameterised_items(spark, broadcast_windows):
    matches = find_contamination(
        corpus(spark),
        benchmark(spark),
        MatchConfig(broadcast_windows=broadcast_windows),
    )
    actual = matches.select("doc_id", "item_id", "reparameterised").collect()
    assert in_order(actual) == [
        (doc_id, *entry[1:]) for doc_id, entry in CONTAMINATED_DOCS.items()
    ]


@pytest.mark.parametrize("broadcast_windows", [0, 1000])
def test_number_substitutions_extend_alignment_only_if_consistent(
    spark, broadcast_windows
):
    other_numbers = "41, 43, 47, 53, 59, 61, 67, 71, 73, 79"
    prefix = generate_prose(3, 10)
    items = [
        (1, "What is the mean of 12, 15, 18, 21, 24, 27, 30, 33, 36, 39?"),
        (2, "Please add up all of 1, 2, 3, 4, 5, 1, 2, 3, 4, 5"),
        (3, f"{prefix} 1, 2, 3, 4, 5, 1, 2, 3, 4, 5"),
    ]
    texts = [
        (1, f"{generate_prose(4, 9)} What is the mean of {other_numbers}?"),
        (2, f"Please add up all of {other_numbers}"),
        (3, f"{prefix} {other_numbers}"),
        (4, f"{other_numbers}, {other_numbers}"),
        (5, f"What is the mean of 7, 8, 9 and not of {other_numbers}?"),
    ]
    config = MatchConfig(broadcast_windows=broadcast_windows)
    matches = find_contamination(
        documents(spark, texts), benchmark(spark, items), config
    )
    assert in_order(matches.collect()) == [(1, 1, 15, 15, True), (3, 3, 20, 15, True)]


def test_copy_detection_is_case_insensitive(spark):
    text = generate_prose(5, 20)
    docs = documents(
        spark, [(1, f"{SHORT.capitalize()}?"), (2, text.title()), (3, "Which Planet")]
    )
    matches = find_contamination(
        docs,
        benchmark(spark, [(1, SHORT), (2, text), (3, generate_prose(6, 20).title())]),
    )
    assert in_order(matches.collect()) == [(1, 1, 6, 6, False), (2, 2, 20, 20, False)]


def test_flags_and_filter_agree(spark):
    docs = corpus(spark)
    flags = flag_contaminated(docs, benchmark(spark)).collect()
    assert len(flags) == docs.count()
    assert sorted(row.doc_id for row in flags if row.contaminated) == list(
        CONTAMINATED_DOCS
    )
    clean_rows = assert_columns_preserved(
        remove_contaminated(docs, benchmark(spark)), docs
    )
    assert clean_rows == in_order(CLEAN_DOCS + edge_case_rows())


def test_matched_tokens_equal_excerpt_word_count(spark):
    rng, letters = random.Random(7), "bcdjpqvwxz"
    items = [generate_prose(n, rng.randint(9, 40), letters).split() for n in range(15)]
    texts, expected = [], []
    for doc_id in range(150):
        item_id = rng.randrange(len(items))
        excerpt = items[item_id][rng.randint(0, 8) :][: rng.randint(5, 20)]
        texts.append(
            (doc_id, f"{generate_prose(-doc_id - 1, 9, 'aeu')} {' '.join(excerpt)} aaa")
        )
        if len(excerpt) >= max(8, min(13, 0.7 * len(items[item_id]))):
            expected.append((doc_id, item_id, len(excerpt)))
    matches = find_contamination(
        documents(spark, texts), benchmark(spark, list(enumerate(map(" ".join, items))))
    )
    actual = matches.select("doc_id", "item_id", "matched_tokens").collect()
    assert in_order(actual) == in_order(expected)


def test_null_ids_and_empty_tables(spark):
    docs = documents(spark, [(None, ORIGINAL), (None, ORIGINAL), (None, "clean")])
    flags = flag_contaminated(docs, benchmark(spark, [(None, ORIGINAL)])).collect()
    assert sorted(row.n_items for row in flags) == [0, 1, 1]
    assert remove_contaminated(docs, benchmark(spark, [])).count() == 3
    assert flag_contaminated(documents(spark, []), benchmark(spark)).collect() == []
