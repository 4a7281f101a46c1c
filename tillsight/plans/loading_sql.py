"""DuckDB SQL for the expected output of the loading queries."""

_FIELD_PATTERN = r'("([^"]|"")*"|[^",\r\n]*)'
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_MONEY_PATTERN = r"-?[0-9]{1,16}(\.[0-9]{1,2})?"
_RATE_PATTERN = r"-?[0-9](\.[0-9]{1,4})?"
_TEXT_SPEC = ("VARCHAR", "(?s).*")

# Map each column to its SQL type and the regex its raw value must match.
_ORDER_COLUMNS = {
    "order_id": _TEXT_SPEC,
    "customer_id": _TEXT_SPEC,
    "order_date": ("DATE", _DATE_PATTERN),
    "region": _TEXT_SPEC,
    "category": _TEXT_SPEC,
    "unit_price": ("DOUBLE", _MONEY_PATTERN),
    "quantity": ("INTEGER", "-?[0-9]{1,9}"),
    "discount_pct": ("DOUBLE", _RATE_PATTERN),
    "revenue": ("DOUBLE", _MONEY_PATTERN),
    "margin_pct": ("DOUBLE", _RATE_PATTERN),
}
_CUSTOMER_COLUMNS = {
    "customer_id": _TEXT_SPEC,
    "segment_true": _TEXT_SPEC,
    "region": _TEXT_SPEC,
    "signup_date": ("DATE", _DATE_PATTERN),
}


def _valid_field_sql(column: str, sql_type: str, pattern: str) -> str:
    cast_expr = f"try_cast({column} AS {sql_type})"
    cast_check = (
        f"coalesce(year({cast_expr}) > 0, false)"
        if sql_type == "DATE"
        else f"{cast_expr} IS NOT NULL"
    )
    return f"({column} IS NULL OR regexp_full_match({column}, '{pattern}') AND {cast_check})"


def _validation_ctes(table: str, columns: dict[str, tuple[str, str]]) -> str:
    """Build CTEs for valid ``headers``, line statuses (``judged``) and typed ``accepted`` rows."""
    header_checks = (
        f"len([name FOR name IN fields IF name = '{c}']) = 1" for c in columns
    )
    field_exprs = (
        f"nullif(fields[list_position(names, '{c}')], '') AS {c}" for c in columns
    )
    return f"""
    records AS (
        SELECT *, CASE WHEN regexp_full_match(line_text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') THEN [
            if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(',' || line_text, ',{_FIELD_PATTERN}', 1)] END AS fields
        FROM (SELECT DISTINCT * FROM {table})),
    headers AS (
        SELECT file_name, fields AS names FROM records
        WHERE line_no = 1 AND {" AND ".join(header_checks)}),
    judged AS (
        SELECT file_name, line_no, line_text, {", ".join(field_exprs)}, CASE
            WHEN names IS NULL THEN 'bad_header'
            WHEN len(fields) IS DISTINCT FROM len(names) THEN 'malformed'
            WHEN {next(iter(columns))} IS NULL THEN 'missing_id'
            WHEN {" AND ".join(_valid_field_sql(c, *spec) for c, spec in columns.items())} THEN 'accepted'
            ELSE 'bad_value' END AS verdict
        FROM records LEFT JOIN headers USING (file_name) WHERE line_no > 1),
    accepted AS (
        SELECT file_name, line_no,
               {", ".join(f"try_cast({c} AS {sql_type}) AS {c}" for c, (sql_type, _) in columns.items())}
        FROM judged WHERE verdict = 'accepted')"""


def _audit_sql(table: str, columns: dict[str, tuple[str, str]]) -> str:
    statuses = ("bad_header", "malformed", "missing_id", "bad_value", "accepted")
    return f"""
    WITH {_validation_ctes(table, columns)},
    files AS (
        SELECT file_name, file_name IN (SELECT file_name FROM headers) AS header_ok,
               count(*) - count(DISTINCT line_no) AS repeated_rows
        FROM {table} GROUP BY file_name)
    SELECT file_name, header_ok, repeated_rows, count(verdict) AS data_lines,
           {", ".join(f"count(*) FILTER (verdict = '{status}') AS {status}" for status in statuses)}
    FROM files LEFT JOIN judged USING (file_name) GROUP BY ALL"""


ACCEPTED_ORDER_LINES = f"""
    WITH {_validation_ctes("order_file_lines", _ORDER_COLUMNS)}
    SELECT * FROM accepted"""

ACCEPTED_CUSTOMER_LINES = f"""
    WITH {_validation_ctes("customer_file_lines", _CUSTOMER_COLUMNS)}
    SELECT * FROM accepted"""

ORDER_FILE_QUARANTINE = f"""
    WITH {_validation_ctes("order_file_lines", _ORDER_COLUMNS)}
    SELECT file_name, line_no, line_text, verdict AS reason
    FROM judged WHERE verdict <> 'accepted'"""

ORDER_FILE_AUDIT = _audit_sql("order_file_lines", _ORDER_COLUMNS)

CUSTOMER_FILE_AUDIT = _audit_sql("customer_file_lines", _CUSTOMER_COLUMNS)

UPSERTED_ACCOUNTS = f"""
    WITH {_validation_ctes("customer_file_lines", _CUSTOMER_COLUMNS)},
    winners AS (
        SELECT * FROM accepted
        QUALIFY row_number()
            OVER (PARTITION BY customer_id ORDER BY file_name DESC, line_no DESC) = 1)
    SELECT customer_id, won.segment_true, won.region, won.signup_date, file_name AS source_file,
           CASE WHEN held.customer_id IS NULL THEN 'inserted'
                WHEN won.segment_true IS DISTINCT FROM held.segment_true
                  OR won.region IS DISTINCT FROM held.region
                  OR won.signup_date IS DISTINCT FROM held.signup_date THEN 'updated'
                ELSE 'unchanged' END AS outcome
    FROM winners AS won LEFT JOIN customer_accounts AS held USING (customer_id)
    UNION ALL
    SELECT *, NULL, 'unchanged' FROM customer_accounts ANTI JOIN winners USING (customer_id)"""

STORED_ORDERS = """
    SELECT order_id, min(customer_id) AS customer_id, min(order_date) AS order_date,
           min(region) AS region, coalesce(sum(revenue), 0)::DOUBLE AS order_value,
           count(*) AS line_count, max(loaded_at)::DATE AS last_loaded_on
    FROM order_lines GROUP BY order_id"""

RESTATED_MONTHS = """
    SELECT month_end, coalesce(sum(revenue) FILTER (NOT late), 0)::DOUBLE AS revenue_at_close,
           count(*) FILTER (late) AS late_lines,
           coalesce(sum(revenue) FILTER (late), 0)::DOUBLE AS late_revenue,
           coalesce(sum(revenue), 0)::DOUBLE AS revenue,
           max(loaded_at::DATE) FILTER (late) AS last_restated_on
    FROM (
        SELECT *, last_day(order_date) AS month_end, loaded_at::DATE > month_end + 1 AS late
        FROM order_lines WHERE order_date IS NOT NULL)
    GROUP BY month_end"""
