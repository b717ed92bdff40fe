"""Operators on raw uploaded address lines.

An upload line is one line of a headerless address CSV file:
``username,address,address2,city,state,zip,country`` and possibly more
fields.  These operators parse it with every field kept as text, drop blank
lines, name the seven address fields and build the lookup text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoforge.functions.keys import KEY_COLUMNS, with_keys
from geoforge.functions.text import csv_fields, drop_trailing_cr, field, is_blank
from geoforge.sources.tables import ADDRESS_FIELDS, spread

LINE_META = ["line_id", "source", "line_no"]


def filter_blank_rows(lines: DataFrame) -> DataFrame:
    """Keep lines that hold at least one non-white-space character; a line of commas stays."""
    return lines.filter(~is_blank(F.col("line")))


def parse_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parse non-blank lines into ``n_fields`` and the seven address fields.

    ``keep`` names the input columns carried along (all by default).  Fields
    are copied unchanged, '' where the line is shorter; later fields are
    ignored, but counted in ``n_fields``.
    """
    keep = lines.columns if keep is None else keep
    lines = spread(lines, "line_id")
    parsed = filter_blank_rows(lines).select(*keep, csv_fields(drop_trailing_cr(F.col("line"))).alias("_f"))
    return parsed.select(
        *keep,
        F.size("_f").cast("int").alias("n_fields"),
        *[field(F.col("_f"), i + 1).alias(name) for i, name in enumerate(ADDRESS_FIELDS)],
    )


def scan_address_csv(lines: DataFrame) -> DataFrame:
    """One row per non-blank line: id, source, line number, field count and the seven fields."""
    return parse_lines(lines, LINE_META)


def project_address_fields(lines: DataFrame) -> DataFrame:
    """The seven named fields of each non-blank line and whether it has at least seven fields."""
    return parse_lines(lines, ["line_id"]).select(
        "line_id", *ADDRESS_FIELDS, (F.col("n_fields") >= 7).alias("well_formed")
    )


def well_formed_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parsed non-blank lines with at least seven fields."""
    return parse_lines(lines, keep).filter(F.col("n_fields") >= 7)


def location_text(df: DataFrame) -> F.Column:
    """The lookup text ``address, city state zip country`` with fields unchanged."""
    return F.concat(
        F.col("address"), F.lit(", "), F.col("city"), F.lit(" "), F.col("state"),
        F.lit(" "), F.col("zip"), F.lit(" "), F.col("country"),
    )


def location_string(lines: DataFrame) -> DataFrame:
    """line_id and lookup text of every well-formed line (address2 is left out)."""
    wf = well_formed_lines(lines, ["line_id"])
    return wf.select("line_id", location_text(wf).alias("location"))


def normalize_address_keys(lines: DataFrame) -> DataFrame:
    """The normalised match keys of each well-formed line."""
    return with_keys(well_formed_lines(lines, ["line_id"])).select("line_id", *KEY_COLUMNS)


def validate_address_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``valid`` and the first reason that makes it unusable.

    Reasons in order: blank, short (fewer than seven fields), no_address,
    bad_zip (key ZIP not five digits), no_state.
    """
    blank = is_blank(F.col("line"))
    fields = csv_fields(drop_trailing_cr(F.col("line")))
    df = spread(lines, "line_id").select(*LINE_META, blank.alias("_blank"), fields.alias("_f"))
    df = df.select(
        *LINE_META, "_blank", F.size("_f").alias("_n"),
        *[field(F.col("_f"), i + 1).alias(name) for i, name in enumerate(ADDRESS_FIELDS)],
    )
    df = with_keys(df)
    reason = (
        F.when(F.col("_blank"), "blank")
        .when(F.col("_n") < 7, "short")
        .when(F.col("k_address") == "", "no_address")
        .when(~F.col("k_zip").rlike(r"\A[0-9]{5}\z"), "bad_zip")
        .when(F.col("k_state") == "", "no_state")
    )
    return df.select(*LINE_META, reason.isNull().alias("valid"), reason.alias("reason"))
