"""DuckDB SQL expressions and CTEs shared across queries."""

from dimlake.sources.schemas import MONEY, WAREHOUSE_DATASETS, Field

SALES = """
sales AS (
    SELECT l.*, o_orderdate, c_custkey, c_name, c_mktsegment, c_acctbal, c_nationkey,
           n_name, r_name,
           year(o_orderdate)::INT AS order_year,
           month(o_orderdate)::INT AS order_month,
           strftime(o_orderdate, '%Y%m%d')::INT AS date_sk,
           (l_extendedprice::DECIMAL(20,2) * (1 - l_discount))::DECIMAL(20,4) AS net,
           round(net * (1 + l_tax), 4)::DECIMAL(20,4) AS taxed,
           (net * (1 - ((l_suppkey % 10 + 3) * 0.01)::DECIMAL(5,4)))::DECIMAL(24,8) AS net_v2
    FROM oltp_lineitem l
    JOIN oltp_orders ON o_orderkey = l_orderkey
    JOIN oltp_customer ON c_custkey = o_custkey
    JOIN nation ON n_nationkey = c_nationkey
    JOIN region ON r_regionkey = n_regionkey
    WHERE l_partkey IN (SELECT p_partkey FROM oltp_product)
      AND l_suppkey IN (SELECT s_suppkey FROM oltp_supplier)
)"""

IN_CALENDAR = "order_year BETWEEN 1992 AND 1998"

DASHBOARD_COLUMNS = """
    order_year, order_month, r_name AS region, c_mktsegment AS segment,
    sum(net)::DECIMAL(28,4) AS net_revenue, sum(taxed)::DECIMAL(28,4) AS taxed_revenue,
    sum(l_quantity)::DECIMAL(25,2) AS quantity, count(*) AS line_count,
    count(DISTINCT c_custkey) AS customer_count"""

WEB_SALE_COLUMNS = "ws_order_number, ws_item_sk, ws_quantity, ws_sales_price, ws_warehouse_sk, ws_sales_time"

# Full snapshot of web sales at each version: the initial load, then one merge per nightly batch.
NIGHTLY_STATES = f"""
RECURSIVE nights AS (
    SELECT batch_date, (row_number() OVER (ORDER BY batch_date) + 1)::INT AS version
    FROM (SELECT DISTINCT batch_date FROM web_sales_changes)
), latest AS (
    SELECT coalesce(max(version), 1) AS version FROM nights
), deciding AS (
    SELECT * FROM web_sales_changes JOIN nights USING (batch_date)
    QUALIFY row_number() OVER (
        PARTITION BY batch_date, ws_order_number, ws_item_sk ORDER BY change_id DESC) = 1
), states AS (
    SELECT 1 AS version, {WEB_SALE_COLUMNS}, NULL::BIGINT AS last_change_id,
           w.ws_item_sk IS NOT NULL AS alive, 'loaded' AS event
    FROM web_sales w
    FULL JOIN (SELECT DISTINCT ws_order_number, ws_item_sk FROM web_sales_changes)
        USING (ws_order_number, ws_item_sk)
    UNION ALL
    SELECT s.version + 1, s.ws_order_number, s.ws_item_sk,
           if(writes, d.ws_quantity, s.ws_quantity), if(writes, d.ws_sales_price, s.ws_sales_price),
           if(writes, d.ws_warehouse_sk, s.ws_warehouse_sk),
           if(writes, d.ws_sales_time, s.ws_sales_time), if(writes, d.change_id, s.last_change_id),
           writes OR (s.alive AND happened != 'deleted'), happened
    FROM (
        SELECT s, d, CASE WHEN d.change_id IS NULL THEN 'none' WHEN NOT s.alive THEN 'inserted'
                          WHEN d.operation = 'U' THEN 'updated'
                          WHEN d.operation = 'D' THEN 'deleted'
                          ELSE 'none' END AS happened,
               happened IN ('inserted', 'updated') AS writes
        FROM states s LEFT JOIN deciding d ON d.version = s.version + 1
             AND d.ws_order_number = s.ws_order_number AND d.ws_item_sk = s.ws_item_sk
        WHERE s.version < (FROM latest)
    )
), live AS (
    SELECT *, year(ws_sales_time)::INT AS sale_year, version = (FROM latest) AS is_latest
    FROM states WHERE alive
)"""

# Each customer's segment versions, as stored in the SCD type 2 dimension.
CUSTOMER_VERSIONS = """
dated AS (
    SELECT * FROM customer_history SEMI JOIN oltp_customer USING (c_custkey)
    WHERE valid_from > DATE '1900-01-01'
), starts AS (
    SELECT c_custkey, DATE '1900-01-01' AS valid_from,
           coalesce((SELECT first(mktsegment_old ORDER BY d.valid_from, change_id) FROM dated d
                     WHERE d.c_custkey = c.c_custkey), c_mktsegment) AS segment,
           NULL::DATE AS first_loaded_on
    FROM oltp_customer c
    UNION ALL
    SELECT c_custkey, valid_from, arg_max(mktsegment_new, change_id), min(loaded_on)
    FROM dated GROUP BY ALL
), versions AS (
    SELECT c_custkey AS customer_key, segment, valid_from, first_loaded_on,
           (row_number() OVER in_order)::INT AS version_no,
           coalesce(lead(valid_from) OVER in_order - 1, DATE '9999-12-31') AS valid_to,
           lead(valid_from) OVER in_order IS NULL AS is_current
    FROM starts WINDOW in_order AS (PARTITION BY c_custkey ORDER BY valid_from)
)"""

VERSION_KEY = (
    "if(version_no <= 9, customer_key * 10 + version_no, "
    f"(('0x' || md5(customer_key || ':' || version_no)[:15])::BIGINT - {2**59}) * 10)"
)


def historic_segment(history_filter: str = "true") -> str:
    """Build SQL for the segment of sale ``s`` as of its order date, using the filtered history."""
    changes_sql = f"""FROM customer_history h
        WHERE h.c_custkey = s.c_custkey AND h.valid_from > DATE '1900-01-01' AND {history_filter}"""
    return f"""coalesce(
        (SELECT last(mktsegment_new ORDER BY valid_from, change_id) {changes_sql}
         AND h.valid_from <= s.o_orderdate),
        (SELECT first(mktsegment_old ORDER BY valid_from, change_id) {changes_sql}),
        s.c_mktsegment)"""


def percent(part: str, whole: str, decimals: int) -> str:
    """Build SQL for ``100 * part / whole`` in integer arithmetic, rounding half away from zero."""
    numerator, denominator = (
        f"(({x})::DECIMAL(28,8) * 100000000)::HUGEINT" for x in (part, whole)
    )
    doubled_numerator = f"2 * abs({numerator}) * {10 ** (decimals + 2)}"
    magnitude = f"({doubled_numerator} + abs({denominator})) // nullif(2 * abs({denominator}), 0)"
    unscaled_value = (
        f"(sign({numerator}) * sign({denominator}) * ({magnitude}))::DECIMAL(28,0)"
    )
    return f"({unscaled_value} * {10**-decimals:.{decimals}f})::DECIMAL(28,{decimals})"


def format_brazilian_amount(amount: str) -> str:
    """Build SQL that formats a two-decimal amount in Brazilian notation, e.g. ``1.234,56``."""
    cents = f"(abs({amount}) * 100)::BIGINT"
    return (
        f"if({amount} < 0, '-', '') || replace(format('{{:,}}', {cents} // 100), ',', '.') "
        f"|| ',' || lpad(({cents} % 100)::VARCHAR, 2, '0')"
    )


def is_valid_field_sql(expr: str, field: Field) -> str:
    """Build a SQL predicate that validates a non-empty string against the field definition."""
    if field.type == "string":
        return f"length({expr}) <= {field.max_length}"
    pattern = {MONEY: r"-?\d{1,13}(\.\d\d?)?", "date": r"\d{4}-\d\d-\d\d"}.get(
        field.type, r"-?\d+"
    )
    check = f"regexp_full_match({expr}, '{pattern}') AND try_cast({expr} AS {field.type}) NOT NULL"
    return f"{check} AND {expr} >= '0001'" if field.type == "date" else check


def parsed_lines(dataset: str) -> str:
    """Build a subquery parsing a dataset's lines into typed fields and a first error, ``fault``."""
    fields = list(enumerate(WAREHOUSE_DATASETS[dataset].fields, start=1))
    error_codes = {"string": "too_long", "date": "bad_date"}
    error_cases = " ".join(
        f"WHEN f[{i}] = '' THEN ['missing', '{field.name}'] "
        f"WHEN NOT ({is_valid_field_sql(f'f[{i}]', field)}) "
        f"THEN ['{error_codes.get(field.type, 'bad_number')}', '{field.name}']"
        for i, field in fields
    )
    casts = ", ".join(
        f"try_cast(f[{i}] AS {field.type}) AS {field.name}" for i, field in fields
    )
    return rf"""(
        SELECT dataset, file_name, line_number, {casts},
               CASE WHEN len(f) != {len(fields)} THEN ['field_count', NULL] {error_cases} END AS fault
        FROM (SELECT *, string_split(regexp_replace(line_text, '\|$', ''), '|') AS f
              FROM landing_lines WHERE dataset = '{dataset}'))"""
