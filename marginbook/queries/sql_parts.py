"""Common table expressions (CTEs) shared by the jobs' DuckDB queries."""

from marginbook.schemas import INPUT_TABLES, Table

PRIORITY_ORDER = "delivered_at DESC NULLS LAST, updated_at DESC, id"
RECORD_COLUMNS = (
    "id, external_id, date, channel, seller_id, status, updated_at, delivered_at"
)
LINE_COLUMNS = "order_id, date, channel, seller, external_id, sku, qty, revenue, cost, margin, status"
SUMMARY_AGGREGATES = """sum(revenue) AS revenue, sum(cost) AS cost, sum(margin) AS margin,
    count(*) AS items_count, count(DISTINCT order_id) AS unique_orders"""

STAGES_CTE = """stages(stage_pos, status) AS (
    VALUES (1, 'created'), (2, 'paid'), (3, 'prod_started'), (4, 'shipped'), (5, 'delivered'))"""


def build_winners_subquery(
    records_table: str = "order_records", since: str | None = "2025-04-01"
) -> str:
    """Build a subquery for each order's highest-priority record among those dated on or after `since`."""
    date_filter = f"WHERE date >= DATE '{since}'" if since else ""
    return f"(SELECT DISTINCT ON (external_id) * FROM {records_table} {date_filter} ORDER BY {PRIORITY_ORDER})"


def build_lines_ctes(winners_subquery: str, items_table: str = "order_items") -> str:
    """Build the `winners` CTE and a `lines` CTE that joins it to the order items, keeping all columns."""
    return f"""winners AS {winners_subquery},
    lines AS (SELECT *, revenue - cost AS margin FROM winners JOIN {items_table} ON order_id = id)"""


def build_seller_join_subquery(relation: str) -> str:
    """Build a subquery that left joins `relation` to the sellers to add the `seller` column."""
    return f"""(SELECT r.*, coalesce(s.name, 'UNKNOWN_SELLER') AS seller
        FROM {relation} r LEFT JOIN sellers s ON s.id = r.seller_id)"""


LINES_CTES = build_lines_ctes(build_winners_subquery())
LINES_WITH_SELLER_CTES = (
    f"{LINES_CTES}, named_lines AS {build_seller_join_subquery('lines')}"
)

VERSIONS_CTE = f"""versions AS (
        SELECT NULL AS change_id, {RECORD_COLUMNS} FROM order_records
        UNION ALL SELECT change_id, {RECORD_COLUMNS} FROM order_updates),
    current_records AS (
        SELECT DISTINCT ON (id) {RECORD_COLUMNS} FROM versions
        ORDER BY updated_at DESC, change_id DESC NULLS LAST)"""

_RECORD_TABLES = {
    "sellers": "seller_csv",
    "orders": "order_csv",
    "order_items": "item_csv",
}
_TYPE_PATTERNS = {
    "bigint": ("-?[0-9]+", "BIGINT"),
    "decimal(18,2)": ("-?[0-9]+([.][0-9]+)?", "DECIMAL(18,2)"),
    "timestamp_ntz": (r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d", "TIMESTAMP"),
    "string": ("(?s).+", "VARCHAR"),
}


def build_csv_source_ctes(table: Table) -> str:
    """Build the CTEs that parse and validate a table's CSV records.

    These include `<table>_files` (headers), `_fields` (raw strings), `_typed` (cast values) and
    `_judged` (rejection reasons, including duplicate IDs).
    """
    name = table.name
    columns = table.columns
    required = table.required
    text_exprs = ", ".join(
        f"fields[list_position(names, '{c}')] AS {c}_text" for c in columns
    )
    cast_exprs = ", ".join(
        f"CASE WHEN regexp_full_match({c}_text, '{pattern}') THEN try_cast({c}_text AS {sql_type}) END AS {c}"
        for c in columns
        for pattern, sql_type in [
            _TYPE_PATTERNS[table.schema[c].dataType.simpleString()]
        ]
    )
    is_missing = " OR ".join(f"{c}_text IS NULL" for c in required)
    is_invalid = " OR ".join(f"({c}_text IS NOT NULL AND {c} IS NULL)" for c in columns)
    is_duplicate = (
        "count(*) OVER (PARTITION BY id, fault) > 1" if table.primary_key else "false"
    )
    return rf"""{name}_split AS (
        SELECT file_name, record_no, regexp_replace(record_text, '\r$', '') AS text,
            [nullif(if(f LIKE '"%",', replace(f[2:-3], '""', '"'), f[:-2]), '')
             FOR f IN regexp_extract_all(text || ',', '("([^"]|"")*"|[^,]*),')] AS fields
        FROM {_RECORD_TABLES[name]}),
    {name}_files AS (
        SELECT DISTINCT ON (file_name) file_name, record_no AS header_no,
            [trim(ltrim(fields[1], chr(65279)), if(fields[1] ^@ chr(65279), '"', ''))] || fields[2:] AS names,
            list_unique(names) = len(names) AND list_has_all({columns}, names)
                AND list_has_all(names, {required}) AS header_ok
        FROM {name}_split ORDER BY record_no),
    {name}_fields AS (
        SELECT file_name, record_no, text AS record_text, {text_exprs},
            CASE WHEN NOT header_ok THEN 'bad_header'
                 WHEN len(fields) != len(names) THEN 'wrong_width' END AS shape_fault
        FROM {name}_split JOIN {name}_files USING (file_name) WHERE record_no > header_no),
    {name}_typed AS (
        SELECT *, {cast_exprs}, coalesce(shape_fault,
            CASE WHEN {is_missing} THEN 'missing_value' WHEN {is_invalid} THEN 'bad_value' END) AS fault
        FROM {name}_fields),
    {name}_judged AS (
        SELECT *, coalesce(fault, CASE WHEN {is_duplicate} THEN 'duplicate_id' END) AS reason
        FROM {name}_typed)"""


def _union_all_sources(columns: str, suffix: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table.name}' AS source_name, {columns.format(key=table.columns[0])}"
        f" FROM {table.name}_{suffix}"
        for table in INPUT_TABLES
    )


DELIVERY_CTES = f"""{", ".join(build_csv_source_ctes(table) for table in INPUT_TABLES)},
    files AS ({_union_all_sources("file_name, header_ok", "files")}),
    judged AS ({_union_all_sources("file_name, record_no, reason, record_text, {key} AS key", "judged")})"""
