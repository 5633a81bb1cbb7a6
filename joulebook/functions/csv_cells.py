"""SQL expressions for parsing lines, cells and numbers in the publishers' CSV dialect.

Spark's CSV reader applies one column order to all files and hides extra or malformed cells. The loaders need
each file's own header and every parse error, so they parse lines with these expressions instead.
"""

from joulebook.functions.expressions import number, quoted

# Cell values that are treated as null.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
DECIMAL_LIMIT = 1e15

_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
# Matches a comma followed by a raw cell: an optional quoted part, then the text up to the next comma.
_CELL_PATTERN = rf',("{_QUOTED_CONTENT_PATTERN}[^,]*+|[^,]*+)'
_QUOTED_CELL_PATTERN = rf'\A"({_QUOTED_CONTENT_PATTERN})"?([^,]*+)'
_FIRST_LINE_PATTERN = r"\A\x{FEFF}?+(?: *+\r?\n)*+(?! *+\z)([^\n]*?)(?:\r?\n|\z)"
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
# Fast path for typical decimals, which have too few digits to reach DECIMAL_LIMIT.
_SHORT_DECIMAL_PATTERN = r"\A-?+[0-9]{1,14}+(?:\z|\.[0-9]*+\z)"


def is_blank(line: str) -> str:
    """Check whether a line is empty or contains only spaces."""
    return f"(ltrim({line}) = '')"


def split_lines(text: str) -> str:
    """Split file content into non-blank lines, stripping the byte order mark and line endings."""
    body = rf"if(startswith({text}, '\uFEFF'), substr({text}, 2), coalesce({text}, ''))"
    return rf"filter(split(replace({body}, '\r\n', '\n'), '\n'), line -> NOT {is_blank('line')})"


def first_line(text: str) -> str:
    """Return the first line that `split_lines` would produce, or null, without splitting the rest of the text."""
    return f"nullif(regexp_extract({text}, r'{_FIRST_LINE_PATTERN}'), '')"


def split_raw_cells(line: str) -> str:
    """Split a line into cells, preserving quotes. Lines without quotes use a plain split instead of the cell regex."""
    return f"""if(contains({line}, '"'), regexp_extract_all(',' || {line}, r'{_CELL_PATTERN}'), split({line}, ','))"""


def unquote_cell(cell: str) -> str:
    """Unquote and unescape a cell returned by `split_raw_cells`."""
    quoted_part, suffix = (
        f"regexp_extract({cell}, r'{_QUOTED_CELL_PATTERN}', {group})"
        for group in (1, 2)
    )
    return f"""if(startswith({cell}, '"'), replace({quoted_part}, '""', '"') || {suffix}, {cell})"""


def split_cells(line: str) -> str:
    """Split a line into unquoted cells."""
    return f"transform({split_raw_cells(line)}, cell -> {unquote_cell('cell')})"


def null_if_missing(cell: str) -> str:
    """Replace the cell with null if it is one of `NULL_TOKENS`."""
    return f"if({cell} IN ({quoted(NULL_TOKENS)}), NULL, {cell})"


def read_integer(cell: str) -> str:
    """Parse the cell as a 32-bit integer, returning null if it is invalid."""
    return f"if({cell} RLIKE r'{_INTEGER_PATTERN}', try_cast({cell} AS int), NULL)"


def read_decimal(cell: str) -> str:
    """Parse a plain decimal as a double, returning null otherwise. A cast alone would also accept '1d' and 'inf'."""
    value = f"try_cast({cell} AS double)"
    is_decimal = (
        f"{cell} RLIKE r'{_DECIMAL_PATTERN}' AND abs({value}) < {number(DECIMAL_LIMIT)}"
    )
    return (
        f"if({cell} RLIKE r'{_SHORT_DECIMAL_PATTERN}' OR {is_decimal}, {value}, NULL)"
    )
