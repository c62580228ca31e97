"""Gold star schema: customer, product and branch dimensions and the sales fact.

Dimensions are numbered densely (``operators.keys``) in a documented order,
so keys are stable for a given silver snapshot; they are renumbered when
silver changes and are never stored back into silver. All gold objects come
from one ``SilverSnapshot`` so the fact's keys agree with the dimensions.

Line-level lookups are salted equi-joins on the business key
(``operators.joins``), so a hot product or the NULL key shared by all
orphans is spread over many tasks; adaptive execution still broadcasts a
dimension whose measured size is below the broadcast threshold.
The fact only performs the lookups a query needs: every lookup is on a key
unique in its dimension, so skipping one never changes the row count.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cleanse import NA, match_key
from ..operators.joins import salted_lookup
from ..operators.keys import dense_keys
from ..sources.specs import BATCH_COL
from .silver import SilverSnapshot


def customer_attributes(customers: DataFrame, demographics: DataFrame, regions: DataFrame) -> DataFrame:
    """Customer dimension rows without the surrogate key (plus ``_batch`` for ordering ties).

    ERP customers with the CRM birth date (matched on the customer number,
    case and trailing spaces ignored) and region (matched on the id); ERP
    gender wins unless it is ``n/a`` or NULL, then CRM gender, then ``n/a``.
    Both CRM tables are unique on their key, so the joins never fan out.
    """
    d = demographics.select(match_key("CID").alias("_dk"), F.col("BDATE").alias("_bdate"),
                            F.col("GEN").alias("_dgen"))
    r = regions.select(F.col("CID").alias("_rid"), F.col("REGION").alias("_region"))
    c = customers.alias("c")
    joined = (c.join(d, match_key(F.col("c.cst_key")) == F.col("_dk"), "left")
               .join(r, F.col("c.cst_id") == F.col("_rid"), "left"))
    erp = F.col("cst_gndr")
    rows = joined.select(
        F.col("cst_id").alias("customer_id"), F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"), F.col("cst_lastname").alias("last_name"),
        F.col("_region").alias("city"), F.col("cst_marital_status").alias("marital_status"),
        F.when(erp.isNotNull() & (erp != NA), erp).otherwise(F.coalesce(F.col("_dgen"), F.lit(NA))).alias("gender"),
        F.col("_bdate").alias("birthdate"), F.col("cst_create_date").alias("create_date"),
        F.col(BATCH_COL).alias("_batch"))
    return rows


def dim_customers(attributes: DataFrame) -> DataFrame:
    """Customer dimension numbered by ``cst_id`` ascending, NULL ids first (their ties broken on the rest)."""
    order = [F.col(c).asc_nulls_first() for c in ("customer_id", "customer_number", "first_name", "last_name",
                                                  "create_date", "_batch")]
    return dense_keys(attributes, order, "customer_key").drop("_batch")


def product_attributes(history: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions (open interval) with their category, without the surrogate key."""
    k = categories.select(match_key("ID").alias("_ck"), F.col("ID").alias("category_id"),
                          F.col("CAT").alias("category_name"), F.col("SUBCAT").alias("sub_category"),
                          F.col("WARRANTY").alias("warranty"))
    current = history.where(F.col("prd_end_dt").isNull())
    rows = current.join(k, match_key("general_prd_key") == F.col("_ck"), "left").select(
        F.col("prd_id").alias("product_id"), F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"), "category_id", "category_name", "sub_category", "warranty",
        F.col("prd_cost").alias("cost"), F.col("prd_start_dt").alias("start_date"))
    return rows


def dim_products(attributes: DataFrame) -> DataFrame:
    """Product dimension numbered by start date, then product number (NULLs first)."""
    order = [F.col(c).asc_nulls_first() for c in ("start_date", "product_number", "product_id")]
    return dense_keys(attributes, order, "product_key")


def dim_branches(branches: DataFrame) -> DataFrame:
    return branches.select(F.col("branch_id").alias("branch_key"), "branch_name", "city", "open_date")


FACT_MEASURES = ["order_number", "branch_key", "order_date", "shipping_date", "due_date",
                 "sales_amount", "quantity", "price"]


def fact_sales(sales: DataFrame, customers: DataFrame | None, products: DataFrame | None) -> DataFrame:
    """One row per silver sales line; surrogate keys looked up where a dimension is given.

    Lookups: product by its number (case and trailing spaces ignored),
    customer by id. Orphans keep a NULL key; the branch id passes unchecked.
    """
    f = sales.select(
        F.col("sls_ord_num").alias("order_number"), F.col("sls_prd_key").alias("_prd"),
        F.col("sls_cust_id").alias("_cust"), F.col("sls_store_id").alias("branch_key"),
        F.col("sls_order_dt").alias("order_date"), F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"), F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"), F.col("sls_price").alias("price"))
    cols, lines = ["order_number"], f
    if products is not None:
        p = products.select(match_key("product_number").alias("_pk"), "product_key")
        f = salted_lookup(f, p, match_key("_prd"), "_pk", salt_from=["order_number"])
        cols.append("product_key")
    if customers is not None:
        c = customers.select(F.col("customer_id").alias("_cid"), "customer_key")
        f = salted_lookup(f, c, F.col("_cust"), "_cid", salt_from=["order_number"], counted=lines)
        cols.append("customer_key")
    return f.select(*cols, *FACT_MEASURES[1:])


class Star:
    """Gold views of one silver snapshot; dimensions are built once and reused.

    ``customer_attributes`` and ``product_attributes`` are the dimensions
    without surrogate keys. The keys are a one-to-one renaming of the
    business keys (customer id, product number) in a global order, so jobs
    group sales by the business key and attach the numbered dimension only
    to their aggregated rows; numbering is needed only where a key is output.
    """

    def __init__(self, silver: SilverSnapshot):
        self.silver = silver
        self._cache: dict[str, DataFrame] = {}

    def _memo(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def customer_attributes(self) -> DataFrame:
        s = self.silver
        return self._memo("customer_attributes",
                          lambda: customer_attributes(s.customers, s.demographics, s.regions).drop("_batch"))

    @property
    def product_attributes(self) -> DataFrame:
        s = self.silver
        return self._memo("product_attributes", lambda: product_attributes(s.products, s.categories))

    @property
    def customers(self) -> DataFrame:
        s = self.silver
        return self._memo("dim_customers",
                          lambda: dim_customers(customer_attributes(s.customers, s.demographics, s.regions)))

    @property
    def products(self) -> DataFrame:
        return self._memo("dim_products", lambda: dim_products(self.product_attributes))

    @property
    def branches(self) -> DataFrame:
        return self._memo("dim_branches", lambda: dim_branches(self.silver.branches))

    def fact(self, lookups: Iterable[str] = ("product", "customer")) -> DataFrame:
        """The sales fact with only the requested surrogate-key lookups (``product``, ``customer``)."""
        lookups = set(lookups)
        return fact_sales(self.silver.sales,
                          self.customers if "customer" in lookups else None,
                          self.products if "product" in lookups else None)

    def lines(self, products: bool = False) -> DataFrame:
        """Sales lines with ``customer_ref`` and, for ``products``, ``product_ref``: the business key when it
        exists in the dimension, else NULL - the same grouping as the surrogate keys, without numbering."""
        s = self.silver
        ids = s.customer_ids().select(F.col("cst_id").alias("customer_ref"))
        lines = salted_lookup(s.sales, ids, F.col("sls_cust_id"), "customer_ref", salt_from=["sls_ord_num"])
        if not products:
            return lines
        refs = s.current_product_numbers()
        return salted_lookup(lines, refs, match_key("sls_prd_key"), "product_ref", salt_from=["sls_ord_num"], counted=s.sales)

    def view(self, name: str) -> DataFrame:
        """A gold view by name, with the published column order."""
        if name == "fact_sales":
            return self.fact().select("order_number", "product_key", "customer_key", *FACT_MEASURES[1:])
        return {"dim_customers": lambda: self.customers, "dim_products": lambda: self.products,
                "dim_branches": lambda: self.branches}[name]()
