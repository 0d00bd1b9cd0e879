"""Detect benchmark items in a corpus, including copies with substituted numbers, names and units.

1. Normalize each text to a *template*: lowercase tokens without punctuation, with every number,
   unit and capitalized word replaced by a typed placeholder (a *slot*).
2. Hash-join all sliding windows of the document templates with those of the benchmark.
3. Group matches with the same offset between document and item positions into an *alignment*. Its
   slot substitutions must be consistent: item values map one-to-one to document values.
   Slot-heavy windows only match on their own if the values are identical, but they can extend an
   alignment seeded by other windows.
4. Flag a document as containing an item if enough of the item is covered by exactly matching
   windows or consistent alignments.

Only built-in expressions are used. If the benchmark's window hashes are within the broadcast
threshold (checked at runtime), only matches are shuffled. No group is larger than one item.
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    exists,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    min_by,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from logwarden.llm.corpus import doc_id, row_key, sanitize_text
from logwarden.scratch import materialize, materialize_with_metrics

# Slot types. In a template, these take the place of the word's hash.
NUMBER, UNIT, NAME = 0, 1, 2

# English number words.
NUMBER_WORDS = """
zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, money and so on. Unit names also match with a plural "s".
UNIT_NAMES = """
millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile
milligram gram kilogram ton tonne ounce pound
milliliter liter millilitre litre cup pint quart gallon
second minute hour day week month year cent dollar euro rupee degree watt volt joule calorie
""".split()
OTHER_UNITS = """
mm cm m km inch inches foot feet ft yd mi mg g kg oz lb lbs ml l ms sec min h hr hrs mph kph
usd eur gbp yen percent celsius fahrenheit kelvin kw kwh kb mb gb tb
""".split()
UNITS = [*UNIT_NAMES, *[f"{name}s" for name in UNIT_NAMES], *OTHER_UNITS]

# Matches a word, a number, or a single character of a script written without spaces.
_TOKEN_PATTERN = (
    r"[a-z[\p{L}\p{M}&&[^\x{3040}-\x{9FFF}]]]++|\d++(?:[.,]\d++)*+|[\x{3040}-\x{9FFF}]"
)


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a benchmark item in a document.

    Matching windows of ``window`` tokens must cover ``enough_tokens`` tokens of the item, or the
    fraction ``enough_share`` of a short item. An item shorter than ``window`` is a single window.
    Items under ``shortest_item`` tokens never match, since the overlap could be coincidental.
    ``consistency`` is the minimum ratio of distinct slot values to distinct substitutions in an
    alignment. ``broadcast_windows`` is the broadcast threshold and only affects the join strategy.
    """

    window: int = 8
    enough_tokens: int = 13
    enough_share: float = 0.7
    shortest_item: int = 5
    consistency: float = 0.8
    broadcast_windows: int = 4_000_000


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row for each benchmark item found in each document.

    The output columns are ``doc_id, item_id, matched_tokens, item_tokens, reparameterised``.
    ``benchmark`` must have ``item_id`` and ``text`` columns. Null texts never match, null ids are
    passed through, and duplicate rows on either side count once.
    """
    return _match_benchmark_items(docs, benchmark, config).drop("row", "item")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id, contaminated, n_items, matched_tokens, item_id`` for each row of ``docs``.

    The last two columns describe the longest match, with ties broken by the lowest ``item_id``.
    They are 0 and null if there is no match.
    """
    match_stats = (
        _match_benchmark_items(docs, benchmark, config)
        .groupBy("row")
        .agg(
            count("*").alias("n_items"),
            F.max("matched_tokens").alias("matched_tokens"),
            min_by("item_id", struct(-col("matched_tokens"), "item_id")).alias(
                "item_id"
            ),
        )
    )
    keyed_docs = docs.select(doc_id(), row_key().alias("row"))
    return keyed_docs.join(materialize(match_stats), "row", "left").select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        *[zeroifnull(name).alias(name) for name in ("n_items", "matched_tokens")],
        "item_id",
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that contain no benchmark item."""
    contaminated_keys = materialize(
        _match_benchmark_items(docs, benchmark, config).select("row").distinct()
    )
    keyed_docs = docs.select(row_key().alias("row"), struct("*").alias("doc"))
    return keyed_docs.join(contaminated_keys, "row", "left_anti").select("doc.*")


def _match_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    benchmark_windows, metrics = materialize_with_metrics(
        _build_benchmark_windows(benchmark, config),
        size=count("*"),
        widths=collect_set("width"),
        slot_heavy=count_if(~col("telling")),
    )
    texts = docs.select(doc_id(), row_key().alias("row"), sanitize_text().alias("text"))
    widths = sorted(metrics["widths"]) or [config.window]
    doc_windows = _build_document_windows(texts, widths, _window_join_key(config))
    if metrics["size"] <= config.broadcast_windows:
        doc_windows = doc_windows.join(
            broadcast(benchmark_windows.select("key")), "key", "left_semi"
        )
    matches = doc_windows.join(benchmark_windows, "key").withColumn(
        "extends", lit(False)
    )
    if metrics["slot_heavy"]:
        matches = materialize(matches)
        matches = matches.unionByName(
            _extend_matches(matches, texts, benchmark_windows, widths, config)
        )
    return _filter_by_overlap(matches, config)


def _build_document_windows(
    texts: DataFrame, widths: list[int], join_key: Column
) -> DataFrame:
    """Return the join key and words for each sliding window of each text.

    A capitalized word is not always a name, so windows that contain one are emitted a second time
    with their name slots treated as plain words.
    """
    last_start = size("words") - col("width")

    def get_name_window_starts(template_token: Column, position: Column) -> Column:
        first_start = greatest(position - col("width") + 1, lit(0))
        return when(
            (template_token == NAME) & (last_start >= 0),
            sequence(first_start, least(position, last_start)),
        )

    def unmask_name(template_token: Column, word: Column) -> Column:
        return when(template_token == NAME, xxhash64(word)).otherwise(template_token)

    name_window_starts = flatten(
        array_compact(transform("template", get_name_window_starts))
    )
    cased = struct("template", _window_starts().alias("starts"))
    uncased = struct(
        zip_with("template", "words", unmask_name).alias("template"),
        array_distinct(name_window_starts).alias("starts"),
    )
    variants = array(cased, when(array_contains("template", NAME), uncased))
    return (
        _with_templates(texts, mind_case=lit(True))
        .withColumn("width", explode(lit(widths)))
        .select("doc_id", "row", "words", "width", explode(variants).alias("form"))
        .select("doc_id", "row", "words", "width", "form.*")
        .withColumn("at", explode("starts"))
        .select(
            "doc_id",
            "row",
            col("at").alias("doc_at"),
            join_key.alias("key"),
            F.slice("words", col("at") + 1, "width").alias("values"),
        )
    )


def _extend_matches(
    matches: DataFrame,
    texts: DataFrame,
    benchmark_windows: DataFrame,
    widths: list[int],
    config: MatchConfig,
) -> DataFrame:
    """Match slot-heavy windows by template within alignments seeded by a distinctive window."""
    slot_heavy = benchmark_windows.filter("NOT telling").withColumn("key", col("shape"))
    seed_alignments, metrics = materialize_with_metrics(
        matches.filter("telling")
        .select("row", "item", (col("doc_at") - col("at")).alias("shift"))
        .distinct()
        .join(slot_heavy, "item", "left_semi"),
        size=count("*"),
    )
    row_hashes = seed_alignments.select(xxhash64("row").alias("opened"))
    if metrics["size"] <= config.broadcast_windows:
        row_hashes = broadcast(row_hashes)
    texts = texts.join(row_hashes, xxhash64("row") == col("opened"), "left_semi")
    candidates = seed_alignments.join(slot_heavy, "item").withColumn(
        "doc_at", col("at") + col("shift")
    )
    return (
        _build_document_windows(texts, widths, _window_template_hash(config))
        .join(candidates.drop("shift"), ["row", "doc_at", "key"])
        .withColumn("extends", lit(True))
    )


def _with_templates(texts: DataFrame, mind_case: Column) -> DataFrame:
    """Tokenize ``text`` and add its lowercase ``words`` and their ``template``.

    Capitalized words become name slots only where ``mind_case`` is true.
    """

    def encode_token(token: Column, word: Column) -> Column:
        return (
            when((word < ":") | word.isin(NUMBER_WORDS), NUMBER)
            .when(word.isin(UNITS), UNIT)
            .when(mind_case & (token != word) & token.rlike(r"^\p{Lu}\p{Ll}"), NAME)
            .otherwise(xxhash64(word))
        )

    return (
        texts.withColumn("tokens", regexp_extract_all("text", lit(_TOKEN_PATTERN), 0))
        .withColumn("words", transform("tokens", lambda token: lower(token)))
        .withColumn("template", zip_with("tokens", "words", encode_token))
    )


def _window_starts() -> Column:
    last_start = size("words") - col("width")
    return when(last_start >= 0, sequence(lit(0), last_start))


def _window_join_key(config: MatchConfig) -> Column:
    """Return the join key for the window starting at ``at``, normally the hash of its template.

    A slot-heavy template would match any list of numbers or names, so those windows are hashed by
    their literal words instead.
    """
    literal_hash = xxhash64(*_window_elements("words", config))
    return when(
        _is_distinctive_window(config), _window_template_hash(config)
    ).otherwise(literal_hash)


def _window_template_hash(config: MatchConfig) -> Column:
    return xxhash64(*_window_elements("template", config))


def _is_distinctive_window(config: MatchConfig) -> Column:
    slot_flags = [
        when(_is_slot(token), 1).otherwise(0)
        for token in _window_elements("template", config)
    ]
    return 3 * reduce(operator.add, slot_flags) <= 2 * col("width")


def _window_elements(array_col: str, config: MatchConfig) -> list[Column]:
    return [
        when(col("width") > offset, get(array_col, col("at") + offset))
        for offset in range(config.window)
    ]


def _is_slot(template_token: Column) -> Column:
    return template_token.between(NUMBER, NAME)


def _build_benchmark_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return each item's sliding windows and their slots, in cased and uncased variants."""

    def build_slot(offset: Column) -> Column:
        return struct(
            offset.alias("offset"),
            get("template", col("at") + offset).alias("kind"),
            get("words", col("at") + offset).alias("value"),
        )

    items = benchmark.select(
        "item_id",
        xxhash64("text").alias("item"),
        sanitize_text().alias("text"),
        explode(lit([True, False])).alias("mind_case"),
    )
    candidate_slots = transform(sequence(lit(0), col("width") - 1), build_slot)
    return (
        _with_templates(items, col("mind_case"))
        .withColumn("item_tokens", size("words"))
        .withColumn("width", least(lit(config.window), "item_tokens"))
        .filter(col("item_tokens") >= max(config.shortest_item, 1))
        .withColumn("at", explode(_window_starts()))
        .select(
            *["item_id", "item", "item_tokens", "width", "at"],
            _window_join_key(config).alias("key"),
            _window_template_hash(config).alias("shape"),
            _is_distinctive_window(config).alias("telling"),
            F.filter(
                candidate_slots, lambda candidate: _is_slot(candidate["kind"])
            ).alias("slots"),
        )
        .distinct()
    )


def _filter_by_overlap(matches: DataFrame, config: MatchConfig) -> DataFrame:
    """Aggregate window matches into the document-item pairs that meet the overlap threshold.

    Extensions inconsistent with their alignment are dropped without invalidating its other matches.
    """

    def is_consistent(col_name: str) -> Column:
        distinct_count = least(
            *[size(array_distinct(f"{col_name}.{side}")) for side in ("old", "new")]
        )
        return distinct_count >= config.consistency * size(col_name)

    def collect_distinct(substitutions: Column) -> Column:
        return array_distinct(flatten(collect_set(substitutions)))

    def build_substitution(slot: Column) -> Column:
        return struct(
            slot["value"].alias("old"), get("values", slot["offset"]).alias("new")
        )

    pair_cols = ["doc_id", "row", "item_id", "item", "item_tokens"]
    is_changed = exists(
        "exchanges", lambda substitution: substitution["old"] != substitution["new"]
    )
    alignments = (
        matches.withColumn("exchanges", transform("slots", build_substitution))
        .groupBy(*pair_cols, "width", (col("doc_at") - col("at")).alias("shift"))
        .agg(
            collect_set(struct("at", "extends", is_changed.alias("changed"))).alias(
                "windows"
            ),
            collect_distinct(col("exchanges")).alias("exchanges"),
            collect_distinct(when(~col("extends"), col("exchanges"))).alias("opening"),
        )
        .withColumn("consistent", is_consistent("exchanges"))
        .withColumn("opening_consistent", is_consistent("opening"))
    )
    min_tokens = least(
        lit(config.enough_tokens), config.enough_share * col("item_tokens")
    )
    return (
        alignments.select(
            *pair_cols, "width", "consistent", "opening_consistent", inline("windows")
        )
        .filter("consistent OR (opening_consistent AND NOT extends) OR NOT changed")
        .withColumn("position", expr("explode(sequence(at, at + width - 1))"))
        .groupBy(*pair_cols)
        .agg(
            size(collect_set("position")).alias("matched_tokens"),
            F.max("changed").alias("reparameterised"),
        )
        .filter(col("matched_tokens") >= min_tokens)
    )
