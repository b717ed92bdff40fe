"""Normalised address match keys.

Keys make case, padding and the common spellings of a US address compare
equal: each field is upper-cased with white-space runs collapsed and trimmed,
the street suffix is reduced to its postal abbreviation, ZIP+4 is cut to the
ZIP and short ZIPs get back their leading zeros, and the country names of the
United States become USA.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoforge.functions.text import collapse_ws

# Long street suffixes and the abbreviation each becomes, in the order the
# postal standard lists them.
STREET_SUFFIXES = {
    "STREET": "ST",
    "ROAD": "RD",
    "AVENUE": "AVE",
    "DRIVE": "DR",
    "LANE": "LN",
    "CIRCLE": "CIR",
    "COURT": "CT",
    "PLACE": "PL",
    "TERRACE": "TER",
    "BOULEVARD": "BLVD",
}

# Country spellings that mean the United States.
USA_SPELLINGS = ["US", "UNITED STATES"]

KEY_COLUMNS = ["k_address", "k_city", "k_state", "k_zip", "k_country"]


def _suffix_map() -> Column:
    return F.create_map(*[F.lit(x) for kv in STREET_SUFFIXES.items() for x in kv])


def upper_text(c: Column) -> Column:
    """Upper-case; pure ASCII text (nearly all addresses) takes a fast letter mapping.

    For ASCII text, mapping a-z to A-Z is exactly what ``upper`` does, and it
    avoids the much slower full Unicode case mapping.
    """
    return F.when(c.rlike(r"\A[\x00-\x7f]*\z"), F.translate(c, string.ascii_lowercase, string.ascii_uppercase)).otherwise(
        F.upper(c)
    )


def norm_text(c: Column) -> Column:
    """Upper-case, collapse white space, trim; null becomes ''."""
    return collapse_ws(upper_text(F.coalesce(c, F.lit(""))))


def key_address(c: Column) -> Column:
    a = norm_text(c)
    last = F.substring_index(a, " ", -1)
    prefix = F.substring(a, F.lit(1), F.length(a) - F.length(last))
    return F.concat(prefix, F.coalesce(F.try_element_at(_suffix_map(), last), last))


def key_zip(c: Column) -> Column:
    z = F.substring_index(norm_text(c), "-", 1)
    return F.when(z.rlike(r"\A[0-9]{1,4}\z"), F.lpad(z, 5, "0")).otherwise(z)


def key_country(c: Column) -> Column:
    k = norm_text(c)
    return F.when(k.isin(*USA_SPELLINGS), F.lit("USA")).otherwise(k)


def with_keys(df: DataFrame, address="address", city="city", state="state", zip_="zip", country="country") -> DataFrame:
    """Add the five key columns k_address, k_city, k_state, k_zip, k_country.

    Each field is normalised once in its own projection; the suffix, ZIP and
    country rules then work on the normalised text.
    """
    normed = df.withColumns(
        {
            "_na": norm_text(F.col(address)),
            "k_city": norm_text(F.col(city)),
            "k_state": norm_text(F.col(state)),
            "_nz": F.substring_index(norm_text(F.col(zip_)), "-", 1),
            "_nc": norm_text(F.col(country)),
        }
    )
    a, z, c = F.col("_na"), F.col("_nz"), F.col("_nc")
    last = F.substring_index(a, " ", -1)
    prefix = F.substring(a, F.lit(1), F.length(a) - F.length(last))
    return normed.withColumns(
        {
            "k_address": F.concat(prefix, F.coalesce(F.try_element_at(_suffix_map(), last), last)),
            "k_zip": F.when(z.rlike(r"\A[0-9]{1,4}\z"), F.lpad(z, 5, "0")).otherwise(z),
            "k_country": F.when(c.isin(*USA_SPELLINGS), F.lit("USA")).otherwise(c),
        }
    ).drop("_na", "_nz", "_nc")
