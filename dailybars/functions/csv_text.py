"""Column expressions for splitting CSV lines and parsing their cells.

Spark's CSV reader maps columns by position and silently repairs malformed quoting. The feed needs
columns mapped by each file's header and every line validated, so lines are parsed here instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    concat,
    count,
    count_if,
    expr,
    get,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    substring_index,
    transform,
    try_element_at,
    when,
)

from dailybars.functions.names import column, quoted

# Missing-value markers produced by spreadsheets and pandas.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_QUOTED_CELL_PATTERN = r'(?<=")[^"]*+(?:""[^"]*+)*+(?=")'
_UNQUOTED_CELL_PATTERN = r'(?<!")[^",]*+(?!")'
_NEXT_CELL_PATTERN = rf'\G"?+({_QUOTED_CELL_PATTERN}|{_UNQUOTED_CELL_PATTERN})"?+,'
_END_SENTINEL = "\n"

_DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
_INTEGER_PATTERN = r"\A *+[+-]?+[0-9]++(?:\.0)?+ *+\z"


def split_cells(line: Column) -> Column:
    """Split a line into cells, stripping enclosing quotes and appending an end sentinel.

    Matching stops at the first cell with malformed quoting, so a single pass both splits and
    validates the line: the sentinel is present only if the whole line is correctly quoted.
    """
    return regexp_extract_all(
        concat(line, lit(f",{_END_SENTINEL},")), lit(_NEXT_CELL_PATTERN), 1
    )


def has_valid_quoting(cells: Column) -> Column:
    """Check that the output of ``split_cells`` came from a correctly quoted line."""
    return try_element_at(cells, lit(-1)).eqNullSafe(_END_SENTINEL)


def cell_count(cells: Column) -> Column:
    """Return the number of cells in a correctly quoted line."""
    return size(cells) - 1


def cell_at(cells: Column, index: Column) -> Column:
    """Return the cell at a zero-based index, or null if the index is out of range."""
    return when(index < cell_count(cells), get(cells, index))


def parse_header(header: Column) -> Column:
    """Parse a header into column names. If its quoting is malformed, split on every comma."""
    cells = split_cells(header)
    names = transform(F.slice(cells, 1, cell_count(cells)), _unescape)
    return when(has_valid_quoting(cells), names).otherwise(split(header, ","))


def null_if_missing(name: str) -> Column:
    """Replace missing-value markers in the given string column with null."""
    tokens = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
    return expr(f"CASE WHEN {quoted(name)} NOT IN ({tokens}) THEN {quoted(name)} END")


def parse_cell(name: str, data_type: str) -> Column:
    """Parse a column as ``string``, ``double`` or ``bigint``; null if missing or malformed."""
    cell = column(name)
    if data_type == "double":
        return when(cell.rlike(_DECIMAL_PATTERN), cell.try_cast("double"))
    if data_type == "bigint":
        return when(
            cell.rlike(_INTEGER_PATTERN),
            substring_index(cell, ".", 1).try_cast("bigint"),
        )
    return _unescape(null_if_missing(name))


def inferred_type(name: str) -> Column:
    """Aggregate: infer the narrowest type among ``empty``, ``bigint``, ``double`` and ``string``.

    As in pandas, a single null promotes an integer column to double.
    """
    cell = column(name)
    is_integer = ~cell.contains(".") & parse_cell(name, "bigint").isNotNull()
    return (
        when(count(cell) == 0, "empty")
        .when(count_if(is_integer) == count("*"), "bigint")
        .when(bool_and(cell.rlike(_DECIMAL_PATTERN)), "double")
        .otherwise("string")
    )


def _unescape(cell: Column) -> Column:
    return replace(cell, lit('""'), lit('"'))
