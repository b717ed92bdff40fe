"""Column expressions for raw text: white space, blank lines and CSV fields.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One white-space character: ASCII and Unicode white space, plus the four
# information separators that Python's str.isspace also counts.
WS = r"[\s\p{IsWhite_Space}\x1c-\x1f]"

# One CSV field after a leading comma: either a quoted part (doubled quotes
# inside) followed by any text up to the next comma, or plain text.  The
# quantifiers are possessive so a stray quote can never cause backtracking.
_FIELD_AFTER_COMMA = r',("(?:[^"]++|"")*+"[^,]*+|[^,]*+)'
_QUOTED_FIELD = r'(?s)^"((?:[^"]++|"")*+)"(.*)$'


def drop_trailing_cr(c: Column) -> Column:
    """Remove one carriage return at the very end of a line."""
    return F.regexp_replace(c, r"\r\z", "")


def is_blank(line: Column) -> Column:
    """True when the line, after one trailing CR is dropped, is empty or only white space."""
    return drop_trailing_cr(line).rlike(rf"\A{WS}*\z")


def strip_ws(c: Column) -> Column:
    """Remove white space at both ends only; inner white space and case stay."""
    return F.regexp_replace(c, rf"\A{WS}+|{WS}+\z", "")


def collapse_ws(c: Column) -> Column:
    """Turn every run of white space into one space and trim both ends."""
    return F.trim(F.regexp_replace(c, rf"{WS}+", " "))


def csv_fields(line: Column) -> Column:
    """Split a headerless CSV line into its fields, as an array of strings.

    Commas inside double quotes do not split; a quoted field loses its
    enclosing quotes and each doubled quote inside becomes one quote; every
    other character, white space included, is kept.  The field count is the
    array size, so ``a,b,,,`` has five fields and an empty line has one.
    """
    plain = F.split(line, ",", -1)
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA), 1)

    def unquote(x: Column) -> Column:
        return F.when(
            x.rlike(_QUOTED_FIELD),
            F.concat(
                F.replace(F.regexp_extract(x, _QUOTED_FIELD, 1), F.lit('""'), F.lit('"')),
                F.regexp_extract(x, _QUOTED_FIELD, 2),
            ),
        ).otherwise(x)

    # Lines without a quote (nearly all) split on commas directly.
    return F.when(line.contains('"'), F.transform(raw, unquote)).otherwise(plain)


def field(fields: Column, i: int) -> Column:
    """The i-th field (1-based) of a parsed line, '' when the line is shorter."""
    return F.coalesce(F.try_element_at(fields, F.lit(i)), F.lit(""))


def csv_quote(c: Column) -> Column:
    """Render one field for CSV output: quoted only when it holds a comma, quote, CR or LF."""
    c = F.coalesce(c.cast("string"), F.lit(""))
    return F.when(
        c.rlike(r'[,"\r\n]'), F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    ).otherwise(c)


def csv_line(*cols: Column) -> Column:
    """Join fields into one CSV line without its line end."""
    return F.concat_ws(",", *[csv_quote(c) for c in cols])


def coordinate_text(c: Column) -> Column:
    """A double as plain decimal text that reads back as the same double.

    Spark prints magnitudes below 0.001 in E notation; those go through a
    decimal so the text stays a plain decimal.
    """
    plain = F.regexp_replace(
        F.regexp_replace(c.cast("decimal(38,37)").cast("string"), r"0+\z", ""), r"\.\z", ".0"
    )
    return (
        F.when(c.isNull(), F.lit(""))
        .when((F.abs(c) < 1e-3) & (c != 0), plain)
        .otherwise(c.cast("string"))
    )
