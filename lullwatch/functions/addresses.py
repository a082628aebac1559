"""Helpers for cell addresses such as `AB12`. The regexes behave the same in Python and Spark."""

import re

MAX_ROWS = 1_048_576

STRING_LITERAL = r'"[^"]*+(?:""[^"]*+)*+"'
SHEET_PREFIX = r"(?:'[^']*+(?:''[^']*+)*+'|[^\s!'\"(),:;+\-*/^&=<>%{}]++)!"
_COLUMN, _ROW = r"\$?[A-Z]{1,3}", r"\$?[0-9]{1,7}"
# Matches a cell, range or whole-column reference in a formula, with an optional sheet prefix.
OPERAND = (
    rf"(?<![\w.$])(?:{SHEET_PREFIX})?"
    rf"(?:{_COLUMN}{_ROW}(?::{_COLUMN}{_ROW})?|{_COLUMN}:{_COLUMN})(?![\w(!])"
)

_ADDRESS_PATTERN = re.compile(r"([A-Z]+)([0-9]+)")
_SHIFT_TOKEN_PATTERN = re.compile(
    rf"{STRING_LITERAL}|{SHEET_PREFIX}"
    r"|(?<![\w$.])(\$?)([A-Z]{1,3})(?:(\$?)([0-9]+)|(?=:\$?[A-Z]))(?![\w(])"
    r"|(?<=:)(\$?)([A-Z]{1,3})(?![\w($])"
)


def column_letters(number: int) -> str:
    """Convert a 1-based column number to letters, e.g. 1 to 'A' and 27 to 'AA'."""
    quotient, remainder = divmod(number - 1, 26)
    return (column_letters(quotient) if quotient > 0 else "") + chr(
        ord("A") + remainder
    )


def column_number(letters: str) -> int:
    return sum(
        (ord(letter) - ord("A") + 1) * 26**i
        for i, letter in enumerate(reversed(letters))
    )


def split_address(address: str) -> tuple[int, int]:
    """Parse a cell address into its 1-based row and column."""
    match = _ADDRESS_PATTERN.fullmatch(address)
    if not match:
        raise ValueError(f"{address!r} is not a cell address")
    return int(match[2]), column_number(match[1])


def shift_formula(formula: str, rows: int, columns: int) -> str:
    """Shift relative references by `rows` and `columns`, leaving absolute (`$`) parts unchanged."""

    def shift_reference(match: re.Match) -> str:
        column_anchor, letters = match.group(1, 2) if match[2] else match.group(5, 6)
        if not letters:
            return match[0]
        if not column_anchor:
            letters = column_letters(column_number(letters) + columns)
        row_anchor, digits = match.group(3, 4)
        row = (
            f"{row_anchor}{int(digits) + (0 if row_anchor else rows)}" if digits else ""
        )
        return f"{column_anchor}{letters}{row}"

    return _SHIFT_TOKEN_PATTERN.sub(shift_reference, formula)
