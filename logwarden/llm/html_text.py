"""Extract the main text of web pages by removing each host's boilerplate.

1. Tokenize each page into a stream: the words of each block, surrounded by markup tokens.
2. Concatenate the streams of a host's distinct pages and build a suffix array. Suffixes sharing a
   long prefix are adjacent, which gives the number of pages containing each substring. Substrings
   that occur on a large fraction of the pages form the host's *template*.
3. Remove text matching the template, and boxes whose text appears on other pages, however few.
   Also remove page furniture identified by its markup, such as comments and adverts, which varies
   from page to page. What remains is the article's unique text.

Large hosts are split into bounded-size shards, each with its own suffix array. A substring on a
given fraction of the host's pages reaches at least that fraction in some shard, so counting every
shard's candidates across all shards gives exactly the same template as a single host-wide array.
A rare repeat may occur on only one page per shard, so the per-shard counts of all substrings are
also aggregated by hash, and the totals are joined back to the blocks that contain them.

For a large corpus, each shuffle runs in multiple passes. Shuffle files are released between
passes, so disk usage stays close to the size of the parsed pages and their tokens.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import compress, groupby, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    greatest,
    least,
    lit,
    lower,
    nullif,
    pmod,
    regexp_extract,
    size,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh64_intdigest

from logwarden import settings
from logwarden.functions.frames import union_by_name
from logwarden.llm.corpus import sanitize_text
from logwarden.llm.html_article import extract_article_text
from logwarden.llm.html_blocks import Block, parse_blocks
from logwarden.llm.texts import (
    Texts,
    chunk_ranges,
    iter_chunks,
    coverage_mask,
    map_batches,
    sizes_to_offsets,
    row_sums,
    offsets_to_row_indices,
    run_starts,
    window_hashes,
)
from logwarden.operators.joins import skew_join
from logwarden.scratch import materialize, materialize_compactly, working_tables

# Number of markup tokens on each side of a block.
_MARKUP_TOKENS = 2

# Size shards so the template threshold is about this many pages; otherwise one page could meet it.
_PAGES_PER_MIN_SHARE = 8

# Number of passes used to shuffle the tokens of a large corpus.
_NUM_PASSES = 4

# Pass count multipliers for parsed pages and substring hashes, which are larger than the tokens.
_PAGE_PARTS = 2
_HASH_PARTS = 3

# Hosts with roughly this fraction of the corpus or more are spread across passes to limit skew.
_DOMINANT_SHARE = 1e-3

_SHARD_KEYS = ["host", "shard"]

_ARROW_TYPES = {str: pa.string(), int: pa.int64(), bool: pa.bool_()}
_BLOCK_TYPE = pa.struct(
    {name: _ARROW_TYPES[py_type] for name, py_type in Block.__annotations__.items()}
)
_PARSED_SCHEMA = pa.schema(
    {"content": pa.int64(), "size": pa.int64(), "blocks": pa.list_(_BLOCK_TYPE)}
)


@dataclass(frozen=True)
class BoilerplateConfig:
    """Thresholds and performance settings for per-host boilerplate detection.

    A substring of ``tokens`` tokens is *recurring* if it occurs on at least ``pages`` distinct
    pages, regardless of host size, and is then removed outside the article's own paragraphs. If it
    occurs on at least ``percent`` percent of the host's pages, it is removed from those paragraphs
    too. Removal from an element the page declares as its article also requires it to occur on at
    least ``article_pages`` pages.

    The remaining settings do not affect results: ``shard_bytes`` is the approximate text size per
    suffix array, ``broadcast_blocks`` is the broadcast join threshold, and ``turn_bytes`` is the
    text size above which shuffles run in multiple passes.
    """

    tokens: int = 8
    pages: int = 2
    percent: int = 40
    article_pages: int = 5
    shard_bytes: int = 1 << 19
    broadcast_blocks: int = 2_000_000
    turn_bytes: int = 1 << 25


@dataclass(frozen=True)
class _Turns:
    """Assigns hosts to ``count`` passes of ``tasks`` tasks, splitting ``dominant`` hosts by shard."""

    tasks: int
    count: int = 1
    dominant: tuple[str, ...] = ()

    @classmethod
    def plan(
        cls, parsed_df: DataFrame, host_stats_df: DataFrame, rule: BoilerplateConfig
    ) -> "_Turns":
        (total_size,) = parsed_df.agg(zeroifnull(F.sum("size"))).first()
        num_partitions = settings.SHUFFLE_PARTITIONS.of(parsed_df.sparkSession)
        if total_size <= rule.turn_bytes:
            return cls(num_partitions)
        min_shards = max(_NUM_PASSES, _DOMINANT_SHARE * total_size / rule.shard_bytes)
        dominant_hosts = host_stats_df.where(col("shards") >= min_shards).collect()
        return cls(
            ceil(num_partitions / _NUM_PASSES),
            _NUM_PASSES,
            tuple(row.host for row in dominant_hosts),
        )

    def split(self, df: DataFrame, shard_col: str) -> list[DataFrame]:
        """Return one DataFrame per pass; ``shard_col`` is ``shard`` or its source, ``content``."""
        pass_key = when(col("host").isin(*self.dominant), col(shard_col)).otherwise(
            F.hash("host")
        )
        return [
            df.where(pmod(pass_key, self.count) == pass_id)
            for pass_id in range(self.count)
        ]

    def grouped(self, df: DataFrame, keys: Sequence[str] = _SHARD_KEYS) -> GroupedData:
        """Group the rows of one pass by ``keys``, using its share of the shuffle partitions."""
        return (df if self.count == 1 else df.repartition(self.tasks, *keys)).groupBy(
            *keys
        )


def extract_articles(
    pages_df: DataFrame, rule: BoilerplateConfig = BoilerplateConfig()
) -> DataFrame:
    """Extract the main text of each ``page_id, url, html`` row as ``page_id, url, text``.

    Character references are decoded, and blocks are joined in page order with single spaces. Null
    pages and pages without main text yield an empty string. Pages with identical text are counted
    once per host, so duplicate pages and rows keep their article. If ``url`` is null or has no
    host, extraction relies on the page's markup alone.
    """
    html_df = pages_df.select(
        "page_id",
        "url",
        _extract_host().alias("host"),
        sanitize_text("html").alias("html"),
    )
    schema = f"{html_df.drop('html').schema.toDDL()}, {from_arrow_schema(_PARSED_SCHEMA).toDDL()}"
    parsed_df = materialize_compactly(map_batches(html_df, _parse_pages, schema))
    with_host_df = parsed_df.where("host IS NOT NULL")
    with working_tables() as retain:
        host_stats_df = materialize(_compute_host_stats(with_host_df, rule))
        passes = _Turns.plan(parsed_df, host_stats_df, rule)
        stream_dfs = [
            materialize_compactly(
                _distinct_token_streams(pass_df, host_stats_df, passes.tasks)
            )
            for pass_df in passes.split(with_host_df, "content")
        ]
        templates_df = retain(
            _find_host_templates(stream_dfs, host_stats_df, passes, rule)
        )
        recurring_df = retain(_find_recurring_blocks(stream_dfs, passes, rule))
    return _extract_main_texts(
        parsed_df, recurring_df, templates_df, passes.count, rule
    )


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` tokens using prefix doubling.

    Each sort key packs as many ranks as fit, so one sort may more than double the prefix length.
    Returns the suffix array and a mask of the suffixes whose prefix differs from the previous one.
    """
    ranks = np.append(tokens.astype(np.int64) + 1, np.zeros(depth, np.int64))
    prefix_len = 1
    while True:
        rank_bits = int(ranks.max(initial=1)).bit_length()
        keys = 0
        next_len = min(63 // rank_bits * prefix_len, depth)
        for offset in (
            *range(0, next_len - prefix_len, prefix_len),
            next_len - prefix_len,
        ):
            keys = keys << rank_bits | ranks[offset : offset + len(tokens)]
        suffixes = np.argsort(keys)
        is_new_prefix = run_starts(keys[suffixes])
        if next_len == depth:
            return suffixes, is_new_prefix
        ranks[suffixes], prefix_len = np.cumsum(is_new_prefix), next_len


def _extract_host() -> Column:
    pattern = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
    return nullif(regexp_extract(lower("url"), pattern, 1), lit(""))


def _parse_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "html"):
        pages = [parse_blocks(html) for html in chunk["html"].to_pylist()]
        texts = [
            "\n".join(block.text for block in page if not block.furniture)
            for page in pages
        ]
        content_hashes = [xxh64_intdigest(text.encode()) >> 1 for text in texts]
        sizes = [
            sum(len(block.text) + 8 * _MARKUP_TOKENS for block in page)
            for page in pages
        ]
        metadata = chunk.drop_columns("html")
        parsed = pa.record_batch([content_hashes, sizes, pages], _PARSED_SCHEMA)
        yield pa.record_batch(
            [*metadata.columns, *parsed.columns],
            [*metadata.schema.names, *_PARSED_SCHEMA.names],
        )


def _materialize_sequentially(dfs: Iterable[DataFrame]) -> DataFrame:
    """Materialize ``dfs`` one at a time, releasing shuffle files in between, and union them."""
    return union_by_name(*map(materialize_compactly, dfs))


def _compute_host_stats(parsed_df: DataFrame, rule: BoilerplateConfig) -> DataFrame:
    """Return ``host, host_pages, shards`` for hosts with at least ``rule.pages`` distinct pages."""
    target_shards = least(
        (F.sum("size") + 1) / rule.shard_bytes,
        F.count("*") * rule.percent / 100 / _PAGES_PER_MIN_SHARE,
    )
    # Use a multiple of the pass count so the content hash gives a page's pass before its shard is known.
    num_shards = when(
        target_shards > _NUM_PASSES, F.ceil(target_shards / _NUM_PASSES) * _NUM_PASSES
    ).otherwise(F.ceil(target_shards))
    return (
        parsed_df.groupBy("host", "content")
        .agg(F.max("size").alias("size"))
        .groupBy("host")
        .agg(
            F.count("*").alias("host_pages"),
            greatest(num_shards, lit(1)).alias("shards"),
        )
        .where(col("host_pages") >= rule.pages)
    )


def _distinct_token_streams(
    parsed_df: DataFrame, host_stats_df: DataFrame, num_partitions: int
) -> DataFrame:
    """Return ``host, shard, shards, content, tokens, bounds`` per distinct page, clustered by shard."""
    streams_df = map_batches(
        parsed_df.select("host", "content", "size", "blocks"),
        _build_token_streams,
        "host string, content bigint, tokens binary, bounds binary",
    )
    return (
        skew_join(streams_df, host_stats_df, ["host"])
        .withColumn("shard", pmod("content", "shards"))
        .repartition(num_partitions, *_SHARD_KEYS)
        .groupBy(*_SHARD_KEYS, "shards", "content")
        .agg(F.min(struct("tokens", "bounds")).alias("stream"))
        .select(*_SHARD_KEYS, "shards", "content", "stream.*")
        .sortWithinPartitions(*_SHARD_KEYS)
    )


def _find_host_templates(
    stream_dfs: list[DataFrame],
    host_stats_df: DataFrame,
    passes: _Turns,
    rule: BoilerplateConfig,
) -> DataFrame:
    """Return each host's frequent substring hashes as ``host, template, sure_template``.

    The template size is bounded by the host's mean tokens per page divided by the required
    fraction of pages.
    """
    shard_groups = [
        passes.grouped(pass_df.select(*_SHARD_KEYS, "shards", "tokens"))
        for pass_df in stream_dfs
    ]

    def find_candidates(pages: pa.Table) -> pa.Table:
        is_single_shard = pages["shards"][0].as_py() == 1
        min_pages = max(
            rule.percent * len(pages) / 100, rule.pages if is_single_shard else 1
        )
        substrings = _find_frequent_substrings(
            *_concat_page_tokens(pages), rule.tokens, min_pages
        )
        return _with_host(pages, substring=substrings)

    def count_candidate_pages(pages: pa.Table, candidates: pa.Table) -> pa.Table:
        substrings = candidates["substring"].combine_chunks()
        counts = _count_substring_pages(
            *_concat_page_tokens(pages), substrings, rule.tokens
        )
        return _with_host(candidates, substring=substrings, pages=counts)

    candidates_df = materialize_compactly(
        _materialize_sequentially(
            grouped.applyInArrow(find_candidates, "host string, substring bigint")
            for grouped in shard_groups
        )
        .distinct()
        .join(host_stats_df, "host")
        .selectExpr("host", "explode(sequence(0, shards - 1)) AS shard", "substring")
    )
    counts_df = _materialize_sequentially(
        grouped.cogroup(passes.grouped(pass_candidates_df)).applyInArrow(
            count_candidate_pages, "host string, substring bigint, pages bigint"
        )
        for grouped, pass_candidates_df in zip(
            shard_groups, passes.split(candidates_df, "shard")
        )
    )
    meets_article_threshold = col("pages") >= rule.article_pages
    return (
        counts_df.groupBy("host", "substring")
        .agg(F.sum("pages").alias("pages"))
        .join(host_stats_df, "host")
        .where(col("pages") >= rule.pages)
        .where(100 * col("pages") >= rule.percent * col("host_pages"))
        .groupBy("host")
        .agg(
            collect_list("substring").alias("template"),
            collect_list(when(meets_article_threshold, col("substring"))).alias(
                "sure_template"
            ),
        )
    )


def _find_recurring_blocks(
    stream_dfs: list[DataFrame], passes: _Turns, rule: BoilerplateConfig
) -> DataFrame:
    """Return ``host, content, block_pages`` for distinct pages that contain a recurring block.

    For each non-furniture block, ``block_pages`` holds the median page count of its words.
    """

    def find_shard_blocks(pages: pa.Table, repeats: pa.Table) -> pa.Table:
        counts, offsets = _count_block_pages(pages, repeats, rule)
        annotated = pages.select(["host", "content"]).append_column(
            "block_pages", pa.ListArray.from_arrays(offsets, counts)
        )
        return annotated.filter(row_sums(counts > 1, offsets) > 0)

    multi_shard_df = (
        union_by_name(*stream_dfs)
        .where("shards > 1")
        .select(*_SHARD_KEYS, "shards", "tokens")
    )
    parts = _HASH_PARTS * passes.count
    repeats_df = _materialize_sequentially(
        _find_repeated_substrings(multi_shard_df, passes, rule, part, parts)
        for part in range(parts)
    )
    return _materialize_sequentially(
        passes.grouped(pass_df)
        .cogroup(passes.grouped(pass_repeats_df))
        .applyInArrow(
            find_shard_blocks, "host string, content bigint, block_pages array<int>"
        )
        for pass_df, pass_repeats_df in zip(
            stream_dfs, passes.split(repeats_df, "shard")
        )
    )


def _extract_main_texts(
    parsed_df: DataFrame,
    recurring_df: DataFrame,
    templates_df: DataFrame,
    num_passes: int,
    rule: BoilerplateConfig,
) -> DataFrame:
    """Return ``page_id, url, text``, shuffling pages only if the boilerplate is too large to broadcast."""

    def join_and_extract(
        pages_df: DataFrame, blocks_df: DataFrame, substrings_df: DataFrame
    ) -> DataFrame:
        joined_df = skew_join(pages_df, blocks_df, ["host", "content"], "left")
        return map_batches(
            skew_join(joined_df, substrings_df, ["host"], "left"),
            partial(_extract_article_batches, rule),
            f"{parsed_df.select('page_id', 'url').schema.toDDL()}, text string",
        )

    sizes_df = recurring_df.select(size("block_pages").alias("items")).union(
        templates_df.select(size("template") + size("sure_template"))
    )
    (total_items,) = sizes_df.agg(zeroifnull(F.sum("items"))).first()
    if total_items <= rule.broadcast_blocks:
        return join_and_extract(
            parsed_df, broadcast(recurring_df), broadcast(templates_df)
        )
    parts = _PAGE_PARTS * num_passes
    part = pmod(F.hash("page_id", "content"), parts)
    return _materialize_sequentially(
        join_and_extract(parsed_df.where(part == n), recurring_df, templates_df)
        for n in range(parts)
    )


def _find_repeated_substrings(
    streams_df: DataFrame,
    passes: _Turns,
    rule: BoilerplateConfig,
    part: int,
    parts: int,
) -> DataFrame:
    """Return ``host, shard, substrings, pages``: each shard's repeats with host-wide page counts."""

    def aggregate_counts(shard_counts: pa.Table) -> pa.Table:
        substrings, offsets = _unpack_rows(shard_counts["substrings"], np.int64)
        counts, _ = _unpack_rows(shard_counts["pages"], np.int32)
        substring_idx = pa.array(substrings).dictionary_encode().indices.to_numpy()
        host_counts = np.bincount(substring_idx, counts).astype(np.int32)[substring_idx]
        recurring_idx = np.flatnonzero(host_counts >= rule.pages)
        offsets = np.searchsorted(recurring_idx, offsets)
        return (
            shard_counts.select(_SHARD_KEYS)
            .append_column("substrings", _pack_rows(substrings[recurring_idx], offsets))
            .append_column("pages", _pack_rows(host_counts[recurring_idx], offsets))
            .filter(np.diff(offsets) > 0)
        )

    shard_counts_df = map_batches(
        streams_df.coalesce(passes.tasks),
        partial(_count_shard_substrings, rule.tokens, part, parts),
        "host string, shard bigint, bucket bigint, substrings binary, pages binary",
    )
    return passes.grouped(shard_counts_df, ["host", "bucket"]).applyInArrow(
        aggregate_counts, "host string, shard bigint, substrings binary, pages binary"
    )


def _count_shard_substrings(
    width: int, part: int, parts: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield per-shard substring page counts for one hash partition.

    Counts are bucketed so that each bucket, combined across shards, is up to about one shard in size.
    """
    for batch in batches:
        hosts, shard_ids, num_shards = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in (*_SHARD_KEYS, "shards")
        )
        shard_starts = np.flatnonzero(run_starts(hosts) | run_starts(shard_ids))
        for start, end in pairwise([*shard_starts, len(batch)]):
            pages = pa.table(batch[start:end])
            page_idx, hashes = _hash_substring_partition(
                *_concat_page_tokens(pages), width, part, parts
            )
            substrings, substring_idx = np.unique(hashes, return_inverse=True)
            counts = _count_distinct_pages(
                substring_idx, page_idx, len(substrings)
            ).astype(np.int32)
            buckets = substrings % (num_shards[start] // parts + 1)
            order = np.argsort(buckets)
            bucket_starts = np.flatnonzero(run_starts(buckets[order]))
            offsets = np.append(bucket_starts, len(order))
            yield pa.record_batch(
                {
                    "host": pa.repeat(batch["host"][start], len(bucket_starts)),
                    "shard": pa.repeat(batch["shard"][start], len(bucket_starts)),
                    "bucket": buckets[order[bucket_starts]],
                    "substrings": _pack_rows(substrings[order], offsets),
                    "pages": _pack_rows(counts[order], offsets),
                }
            )


def _hash_substrings(
    tokens: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, page index and hash of each ``width``-token substring within a page."""
    page_idx = offsets_to_row_indices(offsets)
    starts = np.flatnonzero(np.arange(len(tokens)) + width <= offsets[page_idx + 1])
    return starts, page_idx[starts], window_hashes(tokens, width).view(np.int64)[starts]


def _hash_substring_partition(
    tokens: np.ndarray, offsets: np.ndarray, width: int, part: int, parts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Partition substrings by token sum and return the page indices and hashes of those in ``part``."""
    num_windows = max(len(tokens) - width + 1, 0)
    window_sums = sum(tokens[i : i + num_windows] for i in range(width))
    starts = np.flatnonzero(window_sums // (0xFFFF // parts + 1) == part)
    page_idx = offsets_to_row_indices(np.searchsorted(starts, offsets))
    within_page = starts + width <= offsets[page_idx + 1]
    windows = tokens[starts[within_page] + np.arange(width)[:, None]]
    return page_idx[within_page], window_hashes(windows, width)[0].view(np.int64)


def _count_block_pages(
    pages: pa.Table, repeats: pa.Table, rule: BoilerplateConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the median page count of each block's words in a shard, and per-page block offsets."""
    tokens, offsets = _concat_page_tokens(pages)
    substring_starts, page_idx, hashes = _hash_substrings(tokens, offsets, rule.tokens)
    if pages["shards"][0].as_py() == 1:
        distinct_hashes, substring_idx = np.unique(hashes, return_inverse=True)
        counts = _count_distinct_pages(substring_idx, page_idx, len(distinct_hashes))
    else:
        substrings, _ = _unpack_rows(repeats["substrings"], np.int64)
        substring_idx = (
            pc.index_in(hashes, pa.array(substrings)).fill_null(-1).to_numpy()
        )
        counts = np.append(_unpack_rows(repeats["pages"], np.int32)[0], 1)
    counts_by_start = np.ones(len(tokens), np.int32)
    counts_by_start[substring_starts] = np.where(counts >= rule.pages, counts, 1)[
        substring_idx
    ]

    bounds = Texts.of(pages["bounds"].combine_chunks())
    spans = bounds.data.view(np.int32).reshape(-1, 2)
    page_block_offsets = bounds.offsets // (2 * spans.itemsize)
    starts, ends = spans.T + offsets[offsets_to_row_indices(page_block_offsets)]
    counts_by_start[
        _find_single_cell_substrings(tokens, starts[ends - starts == 1], rule.tokens)
    ] = 1
    counts_by_token = counts_by_start.copy()
    for lag in range(1, rule.tokens):
        np.maximum(
            counts_by_token[lag:], counts_by_start[:-lag], out=counts_by_token[lag:]
        )
    word_offsets = sizes_to_offsets(ends - starts)
    sorted_counts = np.sort(
        offsets_to_row_indices(word_offsets) << 32
        | counts_by_token[coverage_mask(len(tokens), starts, ends)]
    )
    medians = (
        sorted_counts[(word_offsets[:-1] + word_offsets[1:] - 1) // 2] & 0xFFFFFFFF
    )
    return medians.astype(np.int32), page_block_offsets


def _find_single_cell_substrings(
    tokens: np.ndarray, single_word_starts: np.ndarray, width: int
) -> np.ndarray:
    """Return the starts of substrings whose only word is a cell in a row of same-markup blocks.

    On a large host, almost any such word also appears in a cell of some other table, so these
    matches should not count as repeats.
    """

    def token_at(offset: int) -> np.ndarray:
        return tokens.take(single_word_starts + offset, mode="clip")

    padding, gap = _MARKUP_TOKENS, 2 * _MARKUP_TOKENS
    cells = single_word_starts[
        (token_at(-padding) == token_at(padding + 1))
        | (token_at(padding) == token_at(-padding - 1))
    ]
    starts = (cells[:, None] + np.arange(-gap, gap + 2 - width)).ravel()
    return starts[(starts >= 0) & (starts < len(tokens))]


def _with_host(group: pa.Table, **columns: Sequence) -> pa.Table:
    first_row_idx = np.zeros(len(columns["substring"]), np.int64)
    return pa.table({"host": group["host"].take(first_row_idx), **columns})


def _tokenize_pages(pages: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the pages' concatenated tokens, per-block token offsets and per-page block offsets.

    Tokens are 16-bit hashes, which keeps the shuffle small and is sufficient because substrings
    span many tokens.
    """
    blocks = pages.flatten()
    texts = Texts.of(blocks.field("text"))
    words = texts.words()
    block_offsets = sizes_to_offsets(words.counts + 2 * _MARKUP_TOKENS)
    tokens = np.empty(block_offsets[-1], np.uint16)
    word_positions = block_offsets[words.row] + _MARKUP_TOKENS + words.position
    tokens[word_positions] = texts.word_hashes(words)
    markup_ids = blocks.field("place").to_numpy()
    for i in range(_MARKUP_TOKENS):
        tokens[block_offsets[:-1] + i] = markup_ids + i
        tokens[block_offsets[1:] - 1 - i] = markup_ids - 1 - i
    return tokens, block_offsets, sizes_to_offsets(pages.value_lengths().to_numpy())


def _build_token_streams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build a token stream per page, deduplicating within each batch to reduce shuffle volume.

    ``bounds`` holds the start and end positions of each non-furniture block's words in the stream.
    """
    for batch in batches:
        streams, bounds = [], []
        for row_slice in chunk_ranges(batch["size"]):
            blocks = batch["blocks"][row_slice]
            tokens, block_offsets, page_block_offsets = _tokenize_pages(blocks)
            offsets = block_offsets[page_block_offsets]
            is_text = (
                ~blocks.flatten().field("furniture").to_numpy(zero_copy_only=False)
            )
            word_bounds = (
                block_offsets[:-1] + _MARKUP_TOKENS,
                block_offsets[1:] - _MARKUP_TOKENS,
            )
            spans = (
                (
                    np.stack(word_bounds)
                    - offsets[offsets_to_row_indices(page_block_offsets)]
                )
                .T[is_text]
                .astype(np.int32)
            )
            streams.append(_pack_rows(tokens, offsets))
            bounds.append(
                _pack_rows(
                    spans.ravel(), 2 * sizes_to_offsets(is_text)[page_block_offsets]
                )
            )
        pages = pa.table(batch.select(["host", "content"]))
        pages = pages.append_column("tokens", pa.chunked_array(streams, pa.binary()))
        pages = pages.append_column("bounds", pa.chunked_array(bounds, pa.binary()))
        order = pc.sort_indices(
            pages, [(name, "ascending") for name in pages.schema.names]
        )
        hosts, content_hashes = (
            pages[name].take(order).to_numpy() for name in ("host", "content")
        )
        yield from pages.take(
            order.filter(run_starts(hosts) | run_starts(content_hashes))
        ).to_batches()


def _pack_rows(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize numeric rows as binary values, which Spark transfers much faster than arrays."""
    return (
        Texts(values.view(np.uint8), offsets * values.itemsize)
        .to_arrow()
        .cast(pa.binary())
    )


def _unpack_rows(rows: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    packed = Texts.of(rows.combine_chunks())
    values = packed.data.view(dtype)
    return values, packed.offsets // values.itemsize


def _concat_page_tokens(pages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return _unpack_rows(pages["tokens"], np.uint16)


def _find_frequent_substrings(
    tokens: np.ndarray, offsets: np.ndarray, width: int, min_pages: float
) -> np.ndarray:
    """Return the hashes of ``width``-token substrings that occur on at least ``min_pages`` pages."""
    suffixes, is_new_prefix = build_suffix_array(tokens, width)
    page_idx = offsets_to_row_indices(offsets)[suffixes]
    substring_idx = np.cumsum(is_new_prefix) - 1
    within_page = suffixes + width <= offsets[page_idx + 1]
    counts = _count_distinct_pages(
        substring_idx[within_page], page_idx[within_page], is_new_prefix.sum()
    )
    return window_hashes(tokens, width)[
        suffixes[is_new_prefix][counts >= min_pages]
    ].view(np.int64)


def _count_substring_pages(
    tokens: np.ndarray, offsets: np.ndarray, substrings: pa.Array, width: int
) -> np.ndarray:
    starts, substring_idx = _find_occurrences(
        window_hashes(tokens, width), offsets, substrings, width
    )
    return _count_distinct_pages(
        substring_idx, np.searchsorted(offsets, starts, "right"), len(substrings)
    )


def _count_distinct_pages(
    group_idx: np.ndarray, page_idx: np.ndarray, num_groups: int
) -> np.ndarray:
    pairs = np.sort(group_idx.astype(np.int64) << 32 | page_idx)
    return np.bincount(pairs[run_starts(pairs)] >> 32, minlength=num_groups)


def _find_occurrences(
    hashes: np.ndarray, offsets: np.ndarray, substrings: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and ``substrings`` index of every match that lies within a page."""
    substring_idx = (
        pc.index_in(hashes.view(np.int64), substrings).fill_null(-1).to_numpy()
    )
    starts = np.flatnonzero(substring_idx >= 0)
    starts = starts[
        starts + width <= offsets[np.searchsorted(offsets, starts, "right")]
    ]
    return starts, substring_idx[starts]


def _extract_article_batches(
    rule: BoilerplateConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in chunk_ranges(batch["size"]):
            chunk = batch[row_slice].sort_by("host")
            texts, start = [], 0
            for _, host_rows in groupby(chunk["host"].to_pylist()):
                pages = chunk.slice(start, len(list(host_rows)))
                texts += _extract_host_articles(pages, rule)
                start += len(pages)
            yield chunk.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )


def _extract_host_articles(pages: pa.RecordBatch, rule: BoilerplateConfig) -> list[str]:
    tokens, block_offsets, page_block_offsets = _tokenize_pages(pages["blocks"])
    hashes = window_hashes(tokens, rule.tokens)
    flat_blocks = pages["blocks"].flatten()
    starts = block_offsets[:-1] + _MARKUP_TOKENS
    ends = block_offsets[1:] - _MARKUP_TOKENS
    is_word = coverage_mask(len(tokens), starts, ends)

    def build_template_mask(template_col: str) -> np.ndarray:
        substrings = pages[template_col][:1].flatten()
        match_starts, _ = _find_occurrences(
            hashes, block_offsets[page_block_offsets], substrings, rule.tokens
        )
        is_covered = np.zeros(len(tokens), bool)
        is_covered[match_starts[:, None] + np.arange(rule.tokens)] = True
        return is_covered & is_word

    in_declared_article = (
        flat_blocks.field("declared")
        .to_numpy(zero_copy_only=False)
        .repeat(np.diff(block_offsets))
    )
    is_template = np.where(
        in_declared_article,
        build_template_mask("sure_template"),
        build_template_mask("template"),
    )
    is_text = ~flat_blocks.field("furniture").to_numpy(zero_copy_only=False)
    has_repeats = pages["block_pages"].is_valid().to_numpy(zero_copy_only=False)
    counts = np.ones(len(flat_blocks), np.int32)
    counts[is_text & has_repeats[offsets_to_row_indices(page_block_offsets)]] = (
        pages["block_pages"].flatten().to_numpy()
    )
    columns = (
        field.to_numpy(zero_copy_only=False).tolist() for field in flat_blocks.flatten()
    )
    blocks = list(map(Block, *columns))
    cleaned_texts = ["" if block.furniture else block.text for block in blocks]
    for i in np.flatnonzero(row_sums(is_template, block_offsets)):
        if cleaned_texts[i]:
            template_mask = is_template[starts[i] : ends[i]].tolist()
            cleaned_texts[i] = _strip_template_runs(
                cleaned_texts[i], template_mask, rule.tokens
            )
    page_ranges = (slice(*bounds) for bounds in pairwise(page_block_offsets.tolist()))
    return [
        extract_article_text(blocks[page], cleaned_texts[page], counts[page].tolist())
        for page in page_ranges
    ]


def _strip_template_runs(text: str, template_mask: list[bool], width: int) -> str:
    """Remove runs of at least ``width`` template words from a block.

    Returns an empty string if the block is mostly template with fewer than ``width`` other words.
    """
    if (
        2 * sum(template_mask) > len(template_mask)
        and template_mask.count(False) < width
    ):
        return ""
    keep_mask = []
    for is_covered, run in groupby(template_mask):
        run_length = len(list(run))
        keep_mask += [not is_covered or run_length < width] * run_length
    return " ".join(compress(text.split(" "), keep_mask))
