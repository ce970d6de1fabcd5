"""SQL expressions for splitting CSV lines and parsing field values.

These functions take and return SQL strings because they are deeply nested for every column of a file.
A SQL expression needs a single JVM call, whereas building a ``Column`` needs one call per operator.
"""

from prevalens.functions.columns import sql_string

# Tokens that represent a missing value in uploaded files.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "NULL", "None")
# Column types from narrowest to widest; each accepts every value of the previous type.
FIELD_TYPES = ("int", "bigint", "double", "string")

# Matches a quoted or unquoted field and its comma. Possessive quantifiers avoid a stack overflow on long fields.
_FIELD_PATTERN = sql_string(r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),')
_DECIMAL_PATTERN = sql_string(r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z")


def split_fields(line: str) -> str:
    """Split a line into fields, keeping quotes. Unlike ``from_csv`` it needs no schema, so field counts may vary."""
    return f"""IF(contains({line}, '"'), regexp_extract_all({line} || ',', {_FIELD_PATTERN}), split({line}, ','))"""


def unquote(field: str) -> str:
    return f"""IF({field} LIKE '"%"', replace(substr({field}, 2, length({field}) - 2), '""', '"'), {field})"""


def missing_to_null(text: str) -> str:
    """Replace values listed in :data:`NULL_TOKENS` with null."""
    return f"IF({text} IN ({', '.join(map(sql_string, NULL_TOKENS))}), NULL, {text})"


def try_parse_int(text: str) -> str:
    """Parse the text as a 32-bit integer, returning null on failure."""
    return f"try_cast({text} AS int)"


def try_parse_double(text: str) -> str:
    """Parse a finite decimal number, returning null on failure. A plain cast would accept ``1f`` and ``inf``."""
    cast_expr = f"try_cast({text} AS double)"
    return f"IF({text} RLIKE {_DECIMAL_PATTERN} AND abs({cast_expr}) < double('inf'), {cast_expr}, NULL)"


def type_rank(text: str) -> str:
    """Return the :data:`FIELD_TYPES` index of the narrowest type that fits the text, or null for null input."""
    return f"""CASE WHEN {text} NOT RLIKE {_DECIMAL_PATTERN} THEN 3
                    WHEN contains({text}, '.') THEN 2
                    WHEN {try_parse_int(text)} IS NOT NULL THEN 0
                    WHEN try_cast({text} AS bigint) IS NOT NULL THEN 1
                    WHEN {text} IS NOT NULL THEN 2 END"""
