"""Explicit schemas. Nothing is inferred from data, and text columns map to fields by position."""

from dataclasses import dataclass, replace

MONEY = "decimal(15,2)"


@dataclass(frozen=True)
class Field:
    """A column with its SQL type, maximum length in code points, and whether it is required."""

    name: str
    type: str
    max_length: int | None = None
    required: bool = True


class Schema:
    """An ordered list of fields."""

    def __init__(self, *fields: Field):
        self.fields = fields

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        """The DDL string accepted by ``spark.read.schema`` and ``CREATE TABLE``."""
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    def plus(self, *fields: Field) -> "Schema":
        """Return a schema with the given fields appended."""
        return Schema(*self.fields, *fields)

    def only(self, *names: str) -> "Schema":
        """Return a schema with only the named fields, in their original order."""
        return Schema(*(field for field in self.fields if field.name in names))

    def optional(self) -> "Schema":
        """Return a schema with all fields nullable."""
        return Schema(*(replace(field, required=False) for field in self.fields))


# The order system follows the public TPC-H schema.
CUSTOMER = Schema(
    Field("c_custkey", "bigint"),
    Field("c_name", "string", 25),
    Field("c_address", "string", 40),
    Field("c_nationkey", "int"),
    Field("c_phone", "string", 15),
    Field("c_acctbal", MONEY),
    Field("c_mktsegment", "string", 10),
    Field("c_comment", "string", 117),
)
SUPPLIER = Schema(
    Field("s_suppkey", "bigint"),
    Field("s_name", "string", 25),
    Field("s_address", "string", 40),
    Field("s_nationkey", "int"),
    Field("s_phone", "string", 15),
    Field("s_acctbal", MONEY),
    Field("s_comment", "string", 101),
)
PRODUCT = Schema(
    Field("p_partkey", "bigint"),
    Field("p_name", "string", 55),
    Field("p_mfgr", "string", 25),
    Field("p_brand", "string", 10),
    Field("p_type", "string", 25),
    Field("p_size", "int"),
    Field("p_container", "string", 10),
    Field("p_retailprice", MONEY),
    Field("p_comment", "string", 23),
)
PARTSUPP = Schema(
    Field("ps_partkey", "bigint"),
    Field("ps_suppkey", "bigint"),
    Field("ps_availqty", "int"),
    Field("ps_supplycost", MONEY),
    Field("ps_comment", "string", 199),
)
ORDERS = Schema(
    Field("o_orderkey", "bigint"),
    Field("o_custkey", "bigint"),
    Field("o_orderstatus", "string", 1),
    Field("o_totalprice", MONEY),
    Field("o_orderdate", "date"),
    Field("o_orderpriority", "string", 15),
    Field("o_clerk", "string", 15),
    Field("o_shippriority", "int"),
    Field("o_comment", "string", 79),
)
LINEITEM = Schema(
    Field("l_orderkey", "bigint"),
    Field("l_partkey", "bigint"),
    Field("l_suppkey", "bigint"),
    Field("l_linenumber", "int"),
    Field("l_quantity", MONEY),
    Field("l_extendedprice", MONEY),
    Field("l_discount", MONEY),
    Field("l_tax", MONEY),
    Field("l_returnflag", "string", 1),
    Field("l_linestatus", "string", 1),
    Field("l_shipdate", "date"),
    Field("l_commitdate", "date"),
    Field("l_receiptdate", "date"),
    Field("l_shipinstruct", "string", 25),
    Field("l_shipmode", "string", 10),
    Field("l_comment", "string", 44),
)
NATION = Schema(
    Field("n_nationkey", "int"), Field("n_name", "string"), Field("n_regionkey", "int")
)
REGION = Schema(Field("r_regionkey", "int"), Field("r_name", "string"))
SEGMENT_CHANGE = Schema(
    Field("c_custkey", "bigint"),
    Field("mktsegment_old", "string", 10),
    Field("mktsegment_new", "string", 10),
    Field("valid_from", "date"),
)

# Orders exported by another system, with floating-point amounts and timestamps instead of dates.
RELAXED_ORDERS = Schema(
    Field("o_orderkey", "bigint"),
    Field("o_custkey", "bigint"),
    Field("o_orderstatus", "string"),
    Field("o_totalprice", "double"),
    Field("o_orderdate", "timestamp_ntz"),
    Field("o_orderpriority", "string"),
).optional()

# The web shop follows the public TPC-DS schema.
WEB_CUSTOMER_EXPORT = Schema(
    Field("c_customer_sk", "bigint"),
    Field("c_customer_id", "string"),
    Field("c_current_cdemo_sk", "int"),
    Field("c_current_hdemo_sk", "int"),
    Field("c_current_addr_sk", "int"),
    Field("c_first_shipto_date_sk", "int"),
    Field("c_first_sales_date_sk", "int"),
    Field("c_salutation", "string"),
    Field("c_first_name", "string"),
    Field("c_last_name", "string"),
    Field("c_preferred_cust_flag", "string"),
    Field("c_birth_day", "int"),
    Field("c_birth_month", "int"),
    Field("c_birth_year", "int"),
    Field("c_birth_country", "string"),
    Field("c_login", "string"),
    Field("c_email_address", "string"),
    Field("c_last_review_date_sk", "int"),
).optional()
WEB_CUSTOMER = WEB_CUSTOMER_EXPORT.only(
    "c_customer_sk", "c_customer_id", "c_first_name", "c_last_name", "c_email_address"
)
WEB_SALES = Schema(
    Field("ws_order_number", "bigint"),
    Field("ws_item_sk", "bigint"),
    Field("ws_quantity", "int", required=False),
    Field("ws_sales_price", "double", required=False),
    Field("ws_warehouse_sk", "int", required=False),
    Field("ws_sales_time", "timestamp_ntz", required=False),
)
WEB_SALES_CHANGES = Schema(
    Field("change_id", "bigint"),
    *WEB_SALES.fields,
    Field("operation", "string", required=False),
    Field("batch_date", "date"),
)

LANDING_LINES = Schema(
    Field("file_name", "string"),
    Field("line_number", "bigint"),
    Field("dataset", "string"),
    Field("line_text", "string"),
)
QUERY_LOG = Schema(
    Field("query_id", "bigint"),
    Field("userid", "bigint"),
    Field("starttime", "timestamp_ntz"),
    Field("endtime", "timestamp_ntz", required=False),
    Field("querytxt", "string"),
)

# Datasets loaded into the warehouse from delimited text.
WAREHOUSE_DATASETS = {
    "customer": CUSTOMER,
    "supplier": SUPPLIER,
    "product": PRODUCT,
    "partsupp": PARTSUPP,
    "orders": ORDERS,
    "lineitem": LINEITEM,
    "customer_history": SEGMENT_CHANGE,
}

# Schemas of the Parquet tables in a data folder.
TABLES = {
    "oltp_customer": CUSTOMER,
    "oltp_supplier": SUPPLIER,
    "oltp_product": PRODUCT,
    "oltp_partsupp": PARTSUPP,
    "oltp_orders": ORDERS.plus(Field("o_attributes", "string", required=False)),
    "oltp_lineitem": LINEITEM.plus(Field("loaded_on", "date")),
    "customer_history": Schema(
        Field("change_id", "bigint"), *SEGMENT_CHANGE.fields, Field("loaded_on", "date")
    ),
    "nation": NATION,
    "region": REGION,
    "orders": RELAXED_ORDERS,
    "landing_lines": LANDING_LINES,
    "web_customer": WEB_CUSTOMER,
    "web_sales": WEB_SALES,
    "web_sales_changes": WEB_SALES_CHANGES,
    "query_log": QUERY_LOG,
}
