"""The seven source feeds: where their files sit, their fixed schemas and keys.

Every feed arrives as one CSV file per monthly drop under
``<root>/<drop folder>/<system>/<file>.csv``. Columns bind by position, all of
them nullable, and the schema is fixed rather than inferred. Bronze adds the
drop name and arrival time; silver adds the drop of the last write and audit
times.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import StructType

BATCH_COL = "dwh_batch_name"
ARRIVAL_COL = "dwh_added_time"
CREATED_COL = "dwh_create_date"
UPDATED_COL = "dwh_update_date"


@dataclass(frozen=True)
class SourceSpec:
    """One source feed.

    ``name`` is the feed name (also its table name in every layer), ``ddl``
    the positional schema and
    ``load`` the silver load rule: ``upsert``, ``guarded_upsert``,
    ``history`` or ``append``.
    """

    name: str
    system: str
    file: str
    ddl: str
    key: str | None
    load: str

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def bronze_ddl(self) -> str:
        return f"{self.ddl}, {BATCH_COL} STRING, {ARRIVAL_COL} TIMESTAMP_NTZ"


# Load order follows the source systems: CRM reference data first, then ERP.
SOURCES: tuple[SourceSpec, ...] = (
    SourceSpec(
        "category_ref", "CRM_System", "category_reference",
        "ID STRING, CAT STRING, SUBCAT STRING, WARRANTY STRING", "ID", "upsert"),
    SourceSpec(
        "customer_demographics", "CRM_System", "customer_demographics",
        "CID STRING, BDATE DATE, GEN STRING", "CID", "upsert"),
    SourceSpec(
        "customer_region", "CRM_System", "customer_region",
        "CID STRING, REGION STRING", "CID", "upsert"),
    SourceSpec(
        "store_branches", "ERP_System", "store_branches",
        "branch_id BIGINT, branch_name STRING, city STRING, open_date DATE", "branch_id", "upsert"),
    SourceSpec(
        "store_customers", "ERP_System", "store_customers",
        "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, "
        "cst_marital_status STRING, cst_gndr STRING, cst_create_date DATE", "cst_id", "guarded_upsert"),
    SourceSpec(
        "store_products", "ERP_System", "store_products",
        "prd_id BIGINT, prd_key STRING, prd_nm STRING, prd_cost BIGINT, prd_line STRING, "
        "prd_start_dt DATE, prd_end_dt DATE", "prd_key", "history"),
    SourceSpec(
        "store_sales", "ERP_System", "store_sales",
        "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_store_id BIGINT, "
        "sls_order_dt BIGINT, sls_ship_dt BIGINT, sls_due_dt BIGINT, sls_sales BIGINT, "
        "sls_quantity BIGINT, sls_price BIGINT", None, "append"),
)

BY_NAME = {s.name: s for s in SOURCES}

# Silver schemas: the cleansed business columns (audit columns are added by the loader).
SILVER_DDL = {
    "category_ref": "ID STRING, CAT STRING, SUBCAT STRING, WARRANTY STRING",
    "customer_demographics": "CID STRING, BDATE DATE, GEN STRING",
    "customer_region": "CID BIGINT, REGION STRING",
    "store_branches": "branch_id BIGINT, branch_name STRING, city STRING, open_date DATE",
    "store_customers": "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, "
                       "cst_marital_status STRING, cst_gndr STRING, cst_create_date DATE",
    "store_products": "prd_id BIGINT, prd_key STRING, general_prd_key STRING, prd_nm STRING, "
                      "prd_cost BIGINT, prd_line STRING, prd_start_dt DATE, prd_end_dt DATE",
    "store_sales": "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_store_id BIGINT, "
                   "sls_order_dt DATE, sls_ship_dt DATE, sls_due_dt DATE, sls_sales BIGINT, "
                   "sls_quantity BIGINT, sls_price BIGINT",
}


def silver_columns(name: str) -> list[str]:
    return [f.name for f in StructType.fromDDL(SILVER_DDL[name]).fields]


GOLD_DDL = {
    "dim_customers": "customer_key BIGINT, customer_id BIGINT, customer_number STRING, first_name STRING, "
                     "last_name STRING, city STRING, marital_status STRING, gender STRING, "
                     "birthdate DATE, create_date DATE",
    "dim_products": "product_key BIGINT, product_id BIGINT, product_number STRING, product_name STRING, "
                    "category_id STRING, category_name STRING, sub_category STRING, warranty STRING, "
                    "cost BIGINT, start_date DATE",
    "dim_branches": "branch_key BIGINT, branch_name STRING, city STRING, open_date DATE",
    "fact_sales": "order_number STRING, product_key BIGINT, customer_key BIGINT, branch_key BIGINT, "
                  "order_date DATE, shipping_date DATE, due_date DATE, sales_amount BIGINT, "
                  "quantity BIGINT, price BIGINT",
}

BRONZE_LOG_DDL = ("load_id BIGINT, batch_name STRING, table_name STRING, batch_time TIMESTAMP_NTZ, "
                  "row_affected BIGINT, file_path STRING, status STRING, attempt_id STRING, error STRING")
SILVER_LOG_DDL = ("load_id BIGINT, run_id STRING, batch_name STRING, table_name STRING, "
                  "process_time TIMESTAMP_NTZ, rows_inserted BIGINT, rows_updated BIGINT, "
                  "status STRING, error STRING")
