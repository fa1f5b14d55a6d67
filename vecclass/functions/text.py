"""Column expressions that parse ``label,f1,...,fd`` text lines.

Parsing rules:

* a line that is empty or holds only spaces and tabs is blank;
* trailing commas are removed and the rest is split on ``,``;
* field 0 is the label, kept verbatim (not trimmed);
* every later field, after trimming characters up to U+0020 at both ends, must be
  a decimal number (optional sign, digits with an optional point, optional
  exponent) or ``NaN``, ``Infinity`` or ``-Infinity``; otherwise the line is
  unparseable.  A no-break space is not trimmed.

Everything is expressed with built-in string functions, so parsing stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vecclass.functions.vectors import DEFAULT_DIM, INF, as_col, quote

# Characters trimmed around a numeric field: U+0000 to U+0020.
_PAD = r"[\x00-\x20]"
# One numeric field: a decimal number or one of the three special values.
_NUMBER = r"(?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity)"

# Reasons a non-blank line cannot be used, in the order they are checked.
LINE_FAULTS = ("bad_field", "wrong_length", "not_finite")


def is_blank(value: str | Column) -> Column:
    """True for a line that is empty or holds only spaces and tabs."""
    return as_col(value).rlike(r"^[ \t]*\z")


def strip_trailing_commas(value: str | Column, sep: str = ",") -> Column:
    return F.regexp_replace(as_col(value), rf"(?:\Q{sep}\E)+\z", "")


def parse_columns(value: str | Column, sep: str = ",", label_last: bool = False) -> dict[str, Column]:
    """Expressions for ``label``, ``parseable`` and ``features`` of one line.

    Fields are separated by ``sep``; the label is the first field, or the last
    one with ``label_last``.  ``features`` is null for an unparseable line and an
    empty array for a label alone.
    """
    q = rf"\Q{sep}\E"
    body = strip_trailing_commas(value, sep)
    has_fields = F.instr(body, sep) > 0
    if label_last:
        label = F.substring_index(body, sep, -1)
        rest = F.substring(body, F.lit(1), F.length(body) - F.length(label) - len(sep))
    else:
        label = F.substring_index(body, sep, 1)
        rest = F.substring(body, F.instr(body, sep) + len(sep), 1 << 30)
    tidy = F.regexp_replace(F.regexp_replace(rest, rf"^{_PAD}+|{_PAD}+\z", ""), rf"{_PAD}*{q}{_PAD}*", sep)
    # Removing every well-formed field leaves nothing exactly when all fields parse.  Matching
    # field by field keeps the regular expression shallow however long the line is.
    fields = F.concat(F.lit(sep), rest)
    field = rf"{q}{_PAD}*{_NUMBER}{_PAD}*(?={q}|\z)"
    parseable = ~has_fields | (F.regexp_replace(fields, field, "") == "")
    numbers = F.split(tidy, q).cast("array<double>")
    features = (
        F.when(~parseable, F.lit(None).cast("array<double>"))
        .when(~has_fields, F.array().cast("array<double>"))
        .otherwise(numbers)
    )
    return {"label": label, "parseable": parseable, "features": features}


def line_fault(parseable: str | Column, features: str | Column, dim: int = DEFAULT_DIM) -> Column:
    """First reason a non-blank line cannot train or be classified, else null."""
    p, v = as_col(parseable), as_col(features)
    return (
        F.when(~p, F.lit("bad_field"))
        .when(F.size(v) != dim, F.lit("wrong_length"))
        .when(F.exists(v, lambda x: F.isnan(x) | (F.abs(x) == F.lit(INF))), F.lit("not_finite"))
    )


def plain_label(label: str | Column) -> Column:
    """A class label in one spelling: trimmed, and whole numbers in plain digits (``7.0`` and ``7e0`` become ``7``)."""
    trimmed = F.regexp_replace(as_col(label), rf"^{_PAD}+|{_PAD}+\z", "")
    number = F.when(trimmed.rlike(rf"^{_NUMBER}\z"), trimmed.try_cast("double"))
    whole = (F.abs(number) < 1e15) & (number == F.rint(number))
    return F.when(whole, number.cast("bigint").cast("string")).otherwise(trimmed)


def _digits_as_number(digits: str, exponent: str) -> str:
    """SQL for ``d.ddd * 10^exponent`` in text, from its significant digits ``d, d, d, d``."""
    return (
        f"CASE WHEN {exponent} BETWEEN 0 AND 6 THEN concat(rpad(substring({digits}, 1, {exponent} + 1), {exponent} + 1, '0'), '.', "
        f"if(length({digits}) > {exponent} + 1, substring({digits}, {exponent} + 2), '0')) "
        f"WHEN {exponent} BETWEEN -3 AND -1 THEN concat('0.', repeat('0', -{exponent} - 1), {digits}) "
        f"ELSE concat(left({digits}, 1), '.', if(length({digits}) > 1, substring({digits}, 2), '0'), 'E', {exponent}) END"
    )


def _shortest(text: str) -> str:
    """SQL that writes a printed double with one or two digits less if that still reads back as the same number.

    Some Java versions print digits too many, such as ``9.999999999999999E22`` for 1e23.
    """
    plain = f"substring_index(trim(LEADING '-' FROM {text}), 'E', 1)"
    # The number is ``whole * 10^tens``; without its last n digits, ``cut * 10^(tens + n)``.
    whole = f"bigint(replace({plain}, '.', ''))"
    tens = f"if(instr({text}, 'E') > 0, int(substring_index({text}, 'E', -1)), 0) - length(substring_index({plain}, '.', -1))"
    tried = []
    for n in (2, 1):
        unit = 10**n
        near = f"({whole} + {unit // 2}) div {unit}"
        other = f"{whole} div {unit} + if({whole} % {unit} < {unit // 2}, 1, 0)"
        tried += [f"named_struct('cut', string({cut}), 'tens', {tens} + {n})" for cut in (near, other)]
    same = f"filter(array({', '.join(tried)}), p -> double(concat(p.cut, 'E', p.tens)) = abs(double({text})))"
    ready = "named_struct('digits', trim(TRAILING '0' FROM p.cut), 'exponent', length(p.cut) - 1 + p.tens)"
    number = f"concat(if(left({text}, 1) = '-', '-', ''), {_digits_as_number('q.digits', 'q.exponent')})"
    return f"coalesce(get(transform(transform({same}, p -> {ready}), q -> {number}), 0), {text})"


def numbers_as_text(values: str) -> Column:
    """An array of doubles, given as SQL, as text: the shortest decimals that read back as the same numbers.

    Plain from 0.001 to below 10^7 (``1.0``, ``-0.5``), else with an exponent (``1.0E-4``, ``1.2345678E7``).
    """
    # Only numbers of 16 digits or more can have one too many.
    long = "length(replace(substring_index(t, 'E', 1), '.', '')) > 15"
    return F.expr(f"transform(transform({values}, x -> string(x)), t -> CASE WHEN {long} THEN {_shortest('t')} ELSE t END)")


def prediction_line(prediction: str | Column, features: str) -> Column:
    """``(prediction,List(v1, v2, ...))``: the text form of one prediction."""
    nums = numbers_as_text(quote(features))
    return F.concat(F.lit("("), as_col(prediction), F.lit(",List("), F.array_join(nums, ", "), F.lit("))"))
