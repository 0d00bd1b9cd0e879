"""Fingerprints for recovering the paragraph-level differences between two versions of a text.

A fingerprint is an invertible Bloom lookup table (IBLT). Each distinct paragraph's digest is
inserted into one cell in each of three rows. A cell stores a count, the XOR of its digests and the
XOR of their checksums. Subtracting two tables cancels out the shared paragraphs. The difference is
decoded by peeling: a digest is recovered from a pure cell (one holding a single digest) and removed
from its other cells, which can make more cells pure. If peeling stalls, the comparison is retried
with tables four times as wide.

A paragraph is a non-blank line with surrounding whitespace trimmed. Null is treated as empty text.
All operations are row-level built-in expressions, so there is no shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    forall,
    lit,
    lower,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    split_part,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from logwarden.llm.corpus import sanitize_text

NUM_HASHES = 3
DEFAULT_WIDTH = 8
GROWTH_FACTOR = 4

# Enough retries for the table size to exceed the number of lines a Spark string can hold.
_MAX_RETRIES = 13
_MAX_PEELING_STEPS = 24
_LOW_32_BITS_MASK = 2**32 - 1
_CELL_SCHEMA = "struct<n: int, digests: bigint, checks: int>"


def split_paragraphs(text: Column | str) -> Column:
    """Split a text into paragraphs, preserving order. A paragraph's digest is its ``xxhash64``."""
    lines = transform(
        split(sanitize_text(text), "\n"), lambda line: btrim(line, lit(" \t\r"))
    )
    return array_remove(lines, "")


def fingerprint(text: Column | str, width: int = DEFAULT_WIDTH) -> Column:
    """Return a text's serialized IBLT. Texts with the same paragraphs have the same fingerprint."""
    return _bind_once(
        _paragraph_cells(text),
        lambda entries: _serialize_table(_table(entries, lit(width))),
    )


def diff_fingerprints(
    old_fingerprint: Column | str, new_fingerprint: Column | str
) -> Column:
    """Return a struct of ``removed`` and ``added`` digests from two fingerprints of equal width.

    Returns null if there are too many changes to decode. The limit is about twice the width.
    """
    diff_table = _subtract_tables(
        _deserialize_table(old_fingerprint), _deserialize_table(new_fingerprint)
    )
    return _bind_once(
        _peel(diff_table),
        lambda decoded: when(
            decoded.isNotNull(), struct(*_split_removed_added(decoded))
        ),
    )


def compare_versions(
    df: DataFrame, text_col: str, other_cols: Sequence[str], width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Compare each row's text in ``text_col`` with the versions in ``other_cols``.

    Adds ``<column>_fingerprint`` for every version and ``<column>_changes`` for each of
    ``other_cols``, overwriting existing columns with those names. The changes struct contains the
    sorted digests of the ``removed`` and ``added`` paragraphs, the ``width`` at which peeling
    succeeded, and ``likeness``: the Jaccard similarity of the paragraph sets (1 if both are empty).
    """
    version_cols = [text_col, *other_cols]
    entries = [
        _paragraph_cells(name).alias(f"entries{i}")
        for i, name in enumerate(version_cols)
    ]
    tables_df = df.select(struct("*").alias("row"), *entries).withColumns(
        {
            f"table{i}": _table(col(f"entries{i}"), lit(width))
            for i in range(len(version_cols))
        }
    )
    new_cols = {
        f"{name}_fingerprint": _serialize_table(col(f"table{i}"))
        for i, name in enumerate(version_cols)
    }
    for i, name in enumerate(other_cols, 1):
        diff_table = _subtract_tables(col("table0"), col(f"table{i}"))
        new_cols[f"{name}_changes"] = _changes(
            col("entries0"), col(f"entries{i}"), diff_table, width
        )
    compared_df = tables_df.select(
        "row", *[column.alias(f"new{i}") for i, column in enumerate(new_cols.values())]
    )
    output_cols = {name: compared_df["row"][name] for name in df.columns}
    output_cols |= {name: compared_df[f"new{i}"] for i, name in enumerate(new_cols)}
    return compared_df.select(
        *[column.alias(name) for name, column in output_cols.items()]
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), func)[0]


def _make_cell(count: Column, digests: Column, checksums: Column) -> Column:
    return struct(count.alias("n"), digests.alias("digests"), checksums.alias("checks"))


def _paragraph_cells(text: Column | str) -> Column:
    """Return a single-entry cell for each distinct paragraph."""
    digests = array_distinct(
        transform(split_paragraphs(text), lambda line: xxhash64(line))
    )
    return transform(digests, lambda digest: _make_cell(lit(1), digest, F.hash(digest)))


def _combine_cells(left: Column, right: Column, count: Column) -> Column:
    return _make_cell(
        count,
        left["digests"].bitwiseXOR(right["digests"]),
        left["checks"].bitwiseXOR(right["checks"]),
    )


def _subtract_tables(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda a, b: _combine_cells(a, b, a["n"] - b["n"]))


def _table(entries: Column, width: Column) -> Column:
    """Build an IBLT from ``entries``, with the cells of all rows flattened into one array.

    Entries are grouped into cells by sorting, so the cost is nearly linear in the number of entries
    and cells. Each sort key packs the cell index into the high 32 bits and the 1-based entry index
    into the low 32 bits, where 0 marks the start of a cell.
    """

    def build_sort_keys(row: int) -> Column:
        def pack_sort_key(entry: Column, index: Column) -> Column:
            bucket = pmod(xxhash64(entry["digests"], width * NUM_HASHES + row), width)
            return shiftleft(bucket + width * row, 32) + index + 1

        return transform(entries, pack_sort_key)

    def build_cells(sort_keys: Column, offsets: Column) -> Column:
        def add_entry(acc: Column, sort_key: Column) -> Column:
            entry = element_at(
                entries, sort_key.bitwiseAND(_LOW_32_BITS_MASK).cast("int")
            )
            return _combine_cells(acc, entry, acc["n"] + entry["n"])

        def build_cell(index: Column) -> Column:
            cell_keys = F.slice(
                sort_keys, offsets[index] + 2, offsets[index + 1] - offsets[index] - 1
            )
            return aggregate(
                cell_keys, struct(lit(0), lit(0), lit(0)).cast(_CELL_SCHEMA), add_entry
            )

        return transform(sequence(lit(0), width * NUM_HASHES - 1), build_cell)

    def group_into_cells(sort_keys: Column) -> Column:
        indices = sequence(lit(0), size(sort_keys) - 1)
        offsets = F.filter(
            indices, lambda index: sort_keys[index].bitwiseAND(_LOW_32_BITS_MASK) == 0
        )
        return _bind_once(offsets, lambda offsets: build_cells(sort_keys, offsets))

    boundary_keys = sequence(
        lit(0).cast("bigint"), width * (NUM_HASHES << 32), lit(1 << 32)
    )
    sort_keys = concat(
        boundary_keys, *[build_sort_keys(row) for row in range(NUM_HASHES)]
    )
    return _bind_once(sort_array(sort_keys), group_into_cells)


def _peel(diff_table: Column) -> Column:
    """Decode a table difference into entries with counts of 1 or -1, or null if peeling stalls."""

    def is_pure(cell: Column) -> Column:
        return (F.abs(cell["n"]) == 1) & (cell["checks"] == F.hash(cell["digests"]))

    def build_state(table: Column, decoded: Column) -> Column:
        return _bind_once(
            table,
            lambda cells: struct(
                cells.alias("cells"),
                array_distinct(F.filter(cells, is_pure)["digests"]).alias("pure"),
                decoded.alias("found"),
            ),
        )

    def remove_entries(state: Column, entries: Column) -> Column:
        width = (size(state["cells"]) / NUM_HASHES).cast("int")
        remaining = _subtract_tables(
            state["cells"], _bind_once(width, lambda width: _table(entries, width))
        )
        return build_state(remaining, concat(state["found"], entries))

    def peel_once(state: Column, _: Column) -> Column:
        # Deduplicate the numeric digests, since deduplicating structs would take quadratic time.
        def get_pure_entries(sign: int) -> Column:
            candidates = F.filter(state["cells"], lambda cell: cell["n"] == sign)[
                "digests"
            ]
            digests = array_intersect(state["pure"], candidates)
            return transform(
                digests, lambda digest: _make_cell(lit(sign), digest, F.hash(digest))
            )

        next_state = _bind_once(
            concat(get_pure_entries(1), get_pure_entries(-1)),
            lambda entries: remove_entries(state, entries),
        )
        return when(size(state["pure"]) == 0, state).otherwise(next_state)

    def finalize(state: Column) -> Column:
        is_empty = forall(
            state["cells"], lambda cell: (cell["n"] == 0) & (cell["digests"] == 0)
        )
        return when(is_empty, state["found"])

    initial_state = build_state(diff_table, array().cast(f"array<{_CELL_SCHEMA}>"))
    return aggregate(
        sequence(lit(1), lit(_MAX_PEELING_STEPS)), initial_state, peel_once, finalize
    )


def _changes(
    old_entries: Column, new_entries: Column, initial_diff: Column, initial_width: int
) -> Column:
    def try_decode(state: Column, width: Column) -> Column:
        resized_diff = _subtract_tables(
            _table(old_entries, width), _table(new_entries, width)
        )
        decoded = _peel(
            when(width == initial_width, initial_diff).otherwise(resized_diff)
        )
        next_state = struct(decoded.alias("found"), width.alias("width"))
        return when(state["found"].isNull(), next_state).otherwise(state)

    def summarize(state: Column) -> Column:
        n_changed = size(state["found"])
        n_total = size(old_entries) + size(new_entries)
        similarity = coalesce(
            try_divide(n_total - n_changed, n_total + n_changed), lit(1.0)
        )
        return struct(
            *_split_removed_added(state["found"]),
            state["width"].alias("width"),
            similarity.alias("likeness"),
        )

    widths = [initial_width * GROWTH_FACTOR**retry for retry in range(_MAX_RETRIES + 1)]
    widths = lit([width for width in widths if width * NUM_HASHES < 2**31])
    initial_state = lit(None).cast(f"struct<found: array<{_CELL_SCHEMA}>, width: int>")
    return aggregate(widths, initial_state, try_decode, summarize)


def _split_removed_added(decoded: Column) -> list[Column]:
    def get_digests(sign: int) -> Column:
        return sort_array(
            F.filter(decoded, lambda entry: entry["n"] == sign)["digests"]
        )

    return [get_digests(1).alias("removed"), get_digests(-1).alias("added")]


def _serialize_table(table: Column) -> Column:
    def serialize_cell(cell: Column) -> Column:
        checksums = cell["checks"].bitwiseAND(_LOW_32_BITS_MASK)
        fields = concat_ws(
            ":", F.hex(cell["n"]), F.hex(cell["digests"]), F.hex(checksums)
        )
        return when(cell["n"] > 0, fields).otherwise("")

    return lower(array_join(transform(table, serialize_cell), ","))


def _deserialize_table(serialized: Column | str) -> Column:
    def deserialize_cell(cell: Column) -> Column:
        count, digests, checksums = (
            zeroifnull(conv(split_part(cell, lit(":"), lit(i)), 16, -10).cast("bigint"))
            for i in (1, 2, 3)
        )
        return _make_cell(
            count.cast("int"),
            digests,
            shiftright(shiftleft(checksums, 32), 32).cast("int"),
        )

    return transform(split(serialized, ","), deserialize_cell)
