"""Document fingerprints for finding the paragraphs that differ between two versions, in pure SQL.

A fingerprint is an invertible Bloom lookup table, or IBLT (Eppstein et al., "What's the
Difference?", 2011). Each paragraph digest is inserted into one cell in each of three subtables.
A cell stores a count, the XOR of its digests, and the XOR of their checksums. Subtracting one
table from another cancels the shared paragraphs. The rest are decoded by peeling: a pure cell
(one with a single digest) yields its digest, and removing that digest from its other cells can
make them pure too. If peeling stalls, the difference was too large for the table, and decoding
is retried with a wider one.

A paragraph is a non-blank line with surrounding whitespace trimmed. Texts are compared as sets of
paragraphs. Tables are sparse (only non-empty cells are stored), so a text of n paragraphs costs
O(n log n) at any width. A null text is treated as empty. All functions here build deterministic
column expressions that depend only on their inputs in the current row.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

NUM_HASHES = 3
DEFAULT_WIDTH = 8
GROWTH_FACTOR = 4
MAX_ATTEMPTS = 14
MAX_PEEL_ROUNDS = 48
CELL_TYPE = "struct<place: bigint, count: int, digests: bigint, checks: int>"


def hash_paragraphs(text: Column) -> Column:
    """Return the distinct 64-bit paragraph digests, or an empty array for null or blank text."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    trimmed = F.transform(lines, lambda line: F.btrim(line, F.lit(" \t\v\f\r")))
    digests = F.transform(
        F.array_remove(trimmed, ""), lambda paragraph: F.xxhash64(paragraph)
    )
    return F.array_distinct(digests)


def build_fingerprint(digests: Column, width: int = DEFAULT_WIDTH) -> Column:
    """Build an IBLT and serialize it as a string: its width, then its non-empty cells.

    The table has at most ``NUM_HASHES * width`` cells, regardless of text length.
    """

    def serialize_cell(cell: Column) -> Column:
        return F.concat_ws(
            ":", *(cell[name] for name in ("place", "count", "digests", "checks"))
        )

    return F.concat_ws(
        " ",
        F.lit(str(width)),
        F.transform(_table(digests, F.lit(width)), serialize_cell),
    )


def diff_digest_sets(old: Column, new: Column) -> Column:
    """Compare two digest sets, returning the ``removed`` and ``added`` digests in a struct.

    ``likeness`` is their Jaccard similarity (1 for two empty sets). ``width`` is the first table
    width that decoded successfully, starting from ``DEFAULT_WIDTH``.
    """

    def try_diff(width: Column) -> Column:
        return _diff_tables(_table(old, width), _table(new, width), width)

    widths = F.lit(
        [DEFAULT_WIDTH * GROWTH_FACTOR**retries for retries in range(MAX_ATTEMPTS)]
    )
    result_type = "struct<removed: array<bigint>, added: array<bigint>, likeness: double, width: int>"
    null_result = F.lit(None).cast(result_type)
    return F.aggregate(
        widths, null_result, lambda acc, width: F.coalesce(acc, try_diff(width))
    )


def diff_fingerprints(old: Column, new: Column) -> Column:
    """Compare two serialized fingerprints, returning the same struct as ``diff_digest_sets``.

    Return null if either is null, their widths differ, or they are too narrow to decode the diff.
    """

    def parse_cell(serialized: Column) -> Column:
        return F.struct(*(F.split(serialized, ":")[i] for i in range(4))).cast(
            CELL_TYPE
        )

    def parse_fingerprint(serialized: Column) -> tuple[Column, Column]:
        parts = F.split(serialized, " ")
        return parts[0].cast("int"), F.transform(
            F.slice(parts, 2, F.size(parts)), parse_cell
        )

    (width, old_cells), (new_width, new_cells) = parse_fingerprint(
        old
    ), parse_fingerprint(new)
    return F.when(width == new_width, _diff_tables(old_cells, new_cells, width))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``; inside a lambda Spark would recompute it per use."""
    return F.aggregate(F.array(), value, lambda acc, _: acc, body)


def _make_cell(
    cell_index: Column, count: Column, digests: Column, checksums: Column
) -> Column:
    fields = {
        "place": cell_index,
        "count": count,
        "digests": digests,
        "checks": checksums,
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _digest_to_cells(digest: Column, count: Column, width: Column) -> Column:
    """Return one cell update per subtable to insert (``count`` 1) or delete (-1) a digest."""
    cell_indices = (
        i * width + F.pmod(F.xxhash64(F.lit(i), digest), width)
        for i in range(NUM_HASHES)
    )
    return F.array(
        *(
            _make_cell(cell_index, count, digest, F.hash(digest))
            for cell_index in cell_indices
        )
    )


def _table(digests: Column, width: Column) -> Column:
    return _sum_cells(
        F.flatten(
            F.transform(
                digests, lambda digest: _digest_to_cells(digest, F.lit(1), width)
            )
        )
    )


def _sum_cells(entries: Column) -> Column:
    """Sum the entries by cell index and drop the cells that cancel out."""

    def merge_cells(left: Column, right: Column) -> Column:
        xor_fields = (
            left[name].bitwiseXOR(right[name]) for name in ("digests", "checks")
        )
        return _make_cell(left["place"], left["count"] + right["count"], *xor_fields)

    def sum_by_index(sorted_cells: Column) -> Column:
        def is_boundary(i: Column) -> Column:
            return ~F.get(sorted_cells, i)["place"].eqNullSafe(
                F.get(sorted_cells, i - 1)["place"]
            )

        def sum_range(start: Column, end: Column) -> Column:
            tail_indices = F.sequence(start + 1, end - 1)
            total = F.aggregate(
                tail_indices,
                sorted_cells[start],
                lambda acc, i: merge_cells(acc, sorted_cells[i]),
            )
            return F.when(end > start + 1, total).otherwise(sorted_cells[start])

        def sum_groups(bounds: Column) -> Column:
            ends = F.slice(bounds, 2, F.size(bounds))
            return F.transform(ends, lambda end, i: sum_range(bounds[i], end))

        return _let(
            F.filter(F.sequence(F.lit(0), F.size(sorted_cells)), is_boundary),
            sum_groups,
        )

    summed = _let(F.sort_array(entries), sum_by_index)
    return F.filter(summed, lambda cell: (cell["count"] != 0) | (cell["digests"] != 0))


def _peel(cells: Column, width: Column) -> Column:
    """Peel an IBLT, returning the undecoded ``cells`` and the recovered entries in ``found``."""

    def make_state(remaining: Column, decoded: Column, progressed: Column) -> Column:
        return F.struct(
            remaining.alias("cells"), decoded.alias("found"), progressed.alias("moved")
        )

    def is_pure(cell: Column) -> Column:
        return (F.abs(cell["count"]) == 1) & (cell["checks"] == F.hash(cell["digests"]))

    def find_pure_cells(remaining: Column) -> Column:
        """Sort and deduplicate the pure cells, since one digest may appear in several of them."""

        def deduplicate(sorted_cells: Column) -> Column:
            return F.filter(
                sorted_cells,
                lambda cell, i: ~cell.eqNullSafe(F.get(sorted_cells, i - 1)),
            )

        pure_cells = F.transform(
            F.filter(remaining, is_pure), lambda cell: cell.withField("place", F.lit(0))
        )
        return _let(F.sort_array(pure_cells), deduplicate)

    def build_removals(pure_cell: Column) -> Column:
        return _digest_to_cells(pure_cell["digests"], -pure_cell["count"], width)

    def peel_round(state: Column, _: Column) -> Column:
        def remove_digests(pure_cells: Column) -> Column:
            remaining = _sum_cells(
                F.concat(
                    state["cells"], F.flatten(F.transform(pure_cells, build_removals))
                )
            )
            return make_state(
                remaining, F.concat(state["found"], pure_cells), F.size(pure_cells) > 0
            )

        next_state = _let(find_pure_cells(state["cells"]), remove_digests)
        return F.when(state["moved"], next_state).otherwise(state)

    initial_state = make_state(
        cells, F.array().cast(f"array<{CELL_TYPE}>"), F.lit(True)
    )
    return F.aggregate(
        F.array_repeat(F.lit(0), MAX_PEEL_ROUNDS), initial_state, peel_round
    )


def _diff_tables(old: Column, new: Column, width: Column) -> Column:
    """Subtract two IBLTs and decode the difference; return null if peeling stalls."""

    def compute_diff(old_cells: Column) -> Column:
        def build_result(peeled: Column) -> Column:
            removed = F.filter(peeled["found"], lambda cell: cell["count"] > 0)[
                "digests"
            ]
            added = F.filter(peeled["found"], lambda cell: cell["count"] < 0)["digests"]
            old_size = (
                F.aggregate(old_cells["count"], F.lit(0), lambda acc, x: acc + x)
                / NUM_HASHES
            )
            similarity = F.try_divide(
                old_size - F.size(removed), old_size + F.size(added)
            )
            result = F.struct(
                F.sort_array(removed).alias("removed"),
                F.sort_array(added).alias("added"),
                F.coalesce(similarity, F.lit(1.0)).alias("likeness"),
                width.alias("width"),
            )
            return F.when(F.size(peeled["cells"]) == 0, result)

        negated = F.transform(new, lambda cell: cell.withField("count", -cell["count"]))
        return _let(
            _peel(_sum_cells(F.concat(old_cells, negated)), width), build_result
        )

    return _let(old, compute_diff)
