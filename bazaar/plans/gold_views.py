"""SQL text of the gold views, which work out the current silver rows whenever they are read.

What a view shows is decided by the silver load log at that moment: a drop that a batch run or a
stream has promoted is in every view at once, and a withdrawn one is gone, without publishing again.

Dense surrogate keys do not need all rows in one task: rows are put into blocks that follow the sort
order, each block is numbered on its own, and a running count over the blocks says where it starts.
"""

from __future__ import annotations

from ..sources.specs import BATCH_COL, silver_columns
from .pipeline import RUN_COL

HISTORY_VIEW = "dim_product_history"

CUSTOMER_ORDER = "customer_id, customer_number, first_name, last_name, create_date, batch"
PRODUCT_ORDER = "start_date, product_number, product_id"


def nulls_first(order: str) -> str:
    return ", ".join(f"{column} ASC NULLS FIRST" for column in order.split(", "))


def same_key(a: str, b: str) -> str:
    """Equality of text keys, with case and trailing spaces ignored."""
    return f"upper(rtrim({a})) = upper(rtrim({b}))"


def current_rows(root: str, name: str) -> str:
    """A subquery for the visible rows of a silver table: all committed runs of sales, the last one of other tables.

    A drop's commit counts unless a later event took it back.
    """
    taken_back = "max(CASE WHEN status IN ('withdrawn', 'reverted') THEN load_id END) OVER (PARTITION BY batch_name)"
    commits = (f"(SELECT {RUN_COL}, load_id FROM (SELECT *, {taken_back} AS taken_back FROM parquet.`{root}/silver/load_log` WHERE table_name = '{name}') "
               "WHERE status = 'commit_load' AND load_id > coalesce(taken_back, 0))")
    runs = f"SELECT {RUN_COL} FROM {commits}" if name == "store_sales" else f"SELECT max_by({RUN_COL}, load_id) FROM {commits}"
    return f"(SELECT {', '.join(silver_columns(name))}, {BATCH_COL} FROM parquet.`{root}/silver/{name}` WHERE {RUN_COL} IN ({runs}))"


def dense_keys_sql(rows: str, block: str, order: str, key: str, columns: str) -> str:
    """Number the rows of a subquery 1..N by ``order``; ``block`` must not fall as the order goes on."""
    return f"""
        WITH placed AS (SELECT *, {block} AS block FROM {rows}),
             blocks AS (SELECT block, sum(count(*)) OVER (ORDER BY block NULLS FIRST) - count(*) AS earlier FROM placed GROUP BY block)
        SELECT b.earlier + row_number() OVER (PARTITION BY p.block ORDER BY {nulls_first(order)}) AS {key}, {columns}
        FROM placed p JOIN blocks b ON p.block <=> b.block"""


def gold_view_sql(root: str) -> dict[str, str]:
    """The query of each gold view over the warehouse at ``root``, by name; later views read earlier ones."""
    def rows(name: str) -> str:
        return current_rows(root, name)

    customers = f"""(
        SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name, c.cst_lastname AS last_name, r.REGION AS city,
               c.cst_marital_status AS marital_status, coalesce(nullif(c.cst_gndr, 'n/a'), d.GEN, 'n/a') AS gender, d.BDATE AS birthdate,
               c.cst_create_date AS create_date, c.{BATCH_COL} AS batch
        FROM {rows("store_customers")} c
        LEFT JOIN {rows("customer_demographics")} d ON {same_key("c.cst_key", "d.CID")}
        LEFT JOIN {rows("customer_region")} r ON c.cst_id = r.CID)"""
    versions = f"""(
        SELECT v.prd_id AS product_id, v.prd_key AS product_number, v.prd_nm AS product_name, k.ID AS category_id, k.CAT AS category_name,
               k.SUBCAT AS sub_category, k.WARRANTY AS warranty, v.prd_cost AS cost, v.prd_start_dt AS start_date, v.prd_end_dt AS end_date
        FROM {rows("store_products")} v LEFT JOIN {rows("category_ref")} k ON {same_key("v.general_prd_key", "k.ID")})"""
    of_product = "product_id, product_number, product_name, category_id, category_name, sub_category, warranty, cost, start_date"
    return {
        "dim_customers": dense_keys_sql(customers, "customer_id div 65536", CUSTOMER_ORDER, "customer_key",
                                        "customer_id, customer_number, first_name, last_name, city, marital_status, gender, birthdate, create_date"),
        "dim_products": dense_keys_sql(f"(SELECT * FROM {versions} WHERE end_date IS NULL)", "struct(start_date, left(product_number, 7) AS category)",
                                       PRODUCT_ORDER, "product_key", of_product),
        "dim_branches": f"SELECT branch_id AS branch_key, branch_name, city, open_date FROM {rows('store_branches')}",
        "fact_sales": f"""
            SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key, s.sls_store_id AS branch_key,
                   s.sls_order_dt AS order_date, s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date,
                   s.sls_sales AS sales_amount, s.sls_quantity AS quantity, s.sls_price AS price
            FROM {rows("store_sales")} s
            LEFT JOIN gold.dim_products p ON {same_key("s.sls_prd_key", "p.product_number")}
            LEFT JOIN gold.dim_customers c ON s.sls_cust_id = c.customer_id""",
        # A version that another one replaced on its first day was never valid and has its end before its start.
        HISTORY_VIEW: f"""
            SELECT p.product_key, row_number() OVER (PARTITION BY upper(rtrim(v.product_number)) ORDER BY v.start_date) AS version,
                   {', '.join(f'v.{c}' for c in of_product.split(', '))}, v.end_date
            FROM {versions} v LEFT JOIN gold.dim_products p ON upper(rtrim(v.product_number)) <=> upper(rtrim(p.product_number))
            WHERE v.start_date IS NOT NULL AND (v.end_date IS NULL OR v.end_date >= v.start_date)""",
    }
