"""Cleansing rules for the seven feeds, as column expressions and table jobs.

Every rule is a built-in Spark expression (no Python UDF), so a whole
table is cleansed in one narrow projection with no shuffle. Code values
match ignoring case and surrounding spaces; any unlisted, blank or NULL
code becomes ``n/a``. No rule drops a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.specs import BATCH_COL, ARRIVAL_COL

NA = "n/a"

# Gender codes: upper-cased, trimmed spelling -> label.
GENDER_CODES = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}

# Marital status codes: upper-cased, trimmed spelling -> label.
MARITAL_CODES = {"S": "Single", "SINGLE": "Single", "M": "Married", "MARRIED": "Married"}

# Governorate spellings: upper-cased, trimmed spelling -> region (each region
# by its own name or an alias).
REGION_CODES = {
    "CAIRO": "Cairo", "CAI": "Cairo",
    "GIZA": "Giza", "GZ": "Giza",
    "ALEXANDRIA": "Alexandria", "ALEX": "Alexandria", "ALX": "Alexandria",
    "QALYUBIA": "Qalyubia", "QALYOUBIA": "Qalyubia",
    "SHARQIA": "Sharqia", "EL-SHARQIA": "Sharqia",
    "DAKAHLIA": "Dakahlia", "MANSOURA GOV": "Dakahlia",
    "GHARBIA": "Gharbia",
    "MONUFIA": "Monufia",
}

# Product line codes: the code with trailing spaces removed, upper-cased -> line.
PRODUCT_LINES = {"M": "Mobile Devices", "C": "Computers", "G": "Gaming", "D": "Displays", "A": "Accessories"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_lookup(c: Column | str, codes: dict[str, str], normalise=None) -> Column:
    """Map a normalised code through ``codes``; anything else gives ``n/a``."""
    c = _col(c)
    norm = normalise(c) if normalise else F.upper(F.trim(c))
    mapping = F.create_map(*[F.lit(x) for kv in codes.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, norm), F.lit(NA))


def match_key(c: Column | str) -> Column:
    """A text business key as compared across systems: case and trailing spaces ignored."""
    return F.upper(F.rtrim(_col(c)))


def gender(c: Column | str) -> Column:
    return code_lookup(c, GENDER_CODES)


def marital_status(c: Column | str) -> Column:
    return code_lookup(c, MARITAL_CODES)


def region_name(c: Column | str) -> Column:
    return code_lookup(c, REGION_CODES)


def product_line(c: Column | str) -> Column:
    # Only trailing spaces are removed: a leading space leaves the code unknown.
    return code_lookup(c, PRODUCT_LINES, normalise=lambda x: F.upper(F.rtrim(x)))


def strip_old_prefix(c: Column | str) -> Column:
    """Drop one leading ``OLD`` in any case: ``OLDEG01`` -> ``EG01``. Not trimmed."""
    return F.regexp_replace(_col(c), r"(?i)^OLD", "")


def region_customer_id(c: Column | str) -> Column:
    """``EG-27305`` -> 27305: trim, drop three characters, read a 64-bit integer or NULL."""
    return F.substring(F.trim(_col(c)), 4, 1 << 30).try_cast("bigint")


def yyyymmdd_to_date(c: Column | str) -> Column:
    """An integer ``yyyymmdd`` as a date; NULL for NULL, 0, not eight digits or no such day.

    Pure integer arithmetic: the parts are split with ``div`` and ``%`` and
    checked against the month's length before ``make_date`` runs, so no
    text is formatted or parsed per row and impossible dates cost nothing.
    """
    v = _col(c)
    y, m, d = F.call_function("div", v, F.lit(10000)), F.call_function("div", v, F.lit(100)) % 100, v % 100
    month_len = F.dayofmonth(F.last_day(F.make_date(y, m, F.lit(1))))
    eight_digits = (v >= 10000000) & (v <= 99999999)
    return F.when(eight_digits, F.when((m >= 1) & (m <= 12), F.when((d >= 1) & (d <= month_len),
                                                                   F.make_date(y, m, d))))


def positive_or_null(c: Column | str) -> Column:
    c = _col(c)
    return F.when(c > 0, c)


# ---------------------------------------------------------------- table jobs
def _keep_tags(df: DataFrame) -> list[Column]:
    return [F.col(c) for c in (BATCH_COL, ARRIVAL_COL) if c in df.columns]


def clean_categories(df: DataFrame) -> DataFrame:
    """Category reference: all four columns trimmed, case kept."""
    return df.select(*[F.trim(c).alias(c) for c in ("ID", "CAT", "SUBCAT", "WARRANTY")], *_keep_tags(df))


def clean_demographics(df: DataFrame) -> DataFrame:
    """CRM demographics: ``OLD`` prefix dropped from ``CID``, gender mapped, birth date unchanged."""
    return df.select(strip_old_prefix("CID").alias("CID"), F.col("BDATE"), gender("GEN").alias("GEN"),
                     *_keep_tags(df))


def clean_regions(df: DataFrame) -> DataFrame:
    """CRM regions: numeric customer id, 15 spellings mapped onto 8 regions."""
    return df.select(region_customer_id("CID").alias("CID"), region_name("REGION").alias("REGION"),
                     *_keep_tags(df))


def clean_branches(df: DataFrame) -> DataFrame:
    """ERP branches: name and city trimmed."""
    return df.select("branch_id", F.trim("branch_name").alias("branch_name"), F.trim("city").alias("city"),
                     "open_date", *_keep_tags(df))


def clean_customers(df: DataFrame) -> DataFrame:
    """ERP customers: names trimmed, marital status and gender mapped; key and date unchanged."""
    return df.select(
        "cst_id", "cst_key",
        F.trim("cst_firstname").alias("cst_firstname"), F.trim("cst_lastname").alias("cst_lastname"),
        marital_status("cst_marital_status").alias("cst_marital_status"),
        gender("cst_gndr").alias("cst_gndr"), "cst_create_date", *_keep_tags(df))


def clean_products(df: DataFrame) -> DataFrame:
    """ERP products: key and name trimmed, category prefix split off, bad cost NULL, line mapped.

    The source end date is kept as ``prd_end_dt`` here; the history rebuild
    replaces it with one derived from the next version's start.
    """
    key = F.trim("prd_key")
    return df.select(
        "prd_id", key.alias("prd_key"), F.substring(key, 1, 7).alias("general_prd_key"),
        F.trim("prd_nm").alias("prd_nm"), positive_or_null("prd_cost").alias("prd_cost"),
        product_line("prd_line").alias("prd_line"), "prd_start_dt", "prd_end_dt", *_keep_tags(df))


def repaired_amount(a: Column, q: Column, p: Column) -> Column:
    """``q * |p|`` when the raw amount is missing, not positive, or disagrees with a non-zero price.

    NULL if the repaired amount is beyond any whole number.
    """
    v = F.try_multiply(q, F.abs(p))
    return F.when(a.isNull() | (a <= 0) | ((a != v) & (p != 0)), v).otherwise(a).cast("bigint")


def repaired_price(a: Column, q: Column, p: Column) -> Column:
    """``raw amount div quantity`` when the raw price is missing or not positive (NULL for quantity 0)."""
    return F.when(p.isNull() | (p <= 0), F.call_function("div", a, F.nullif(q, F.lit(0)))).otherwise(p).cast("bigint")


def clean_sales(df: DataFrame) -> DataFrame:
    """ERP sales lines: dates parsed, product key trimmed, amount and price repaired.

    Both repairs read the raw values in the same projection, so the price
    repair sees the raw amount, not the repaired one.
    """
    a, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    return df.select(
        "sls_ord_num", F.trim("sls_prd_key").alias("sls_prd_key"), "sls_cust_id", "sls_store_id",
        yyyymmdd_to_date("sls_order_dt").alias("sls_order_dt"),
        yyyymmdd_to_date("sls_ship_dt").alias("sls_ship_dt"),
        yyyymmdd_to_date("sls_due_dt").alias("sls_due_dt"),
        repaired_amount(a, q, p).alias("sls_sales"), q.alias("sls_quantity"), repaired_price(a, q, p).alias("sls_price"),
        *_keep_tags(df))


CLEANSERS = {
    "category_ref": clean_categories,
    "customer_demographics": clean_demographics,
    "customer_region": clean_regions,
    "store_branches": clean_branches,
    "store_customers": clean_customers,
    "store_products": clean_products,
    "store_sales": clean_sales,
}
