"""DuckDB reference queries for exports and simple checks, used to cross-check the Spark jobs."""

TYPED_TABLE_EXPORT = """
    SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM (
        SELECT * REPLACE (coalesce(is_cleared, false) AS is_cleared,
                          strftime(booked_on, '%d-%b-%Y') AS booked_on,
                          strftime(updated_at, '%d-%b-%Y %H:%M:%S') AS updated_at,
                          '' AS tag_list, '' AS seal)
        FROM account_entries)"""

TYPED_DIALECT_EXPORT = rf"""
    WITH rendered AS (SELECT * EXCLUDE (fx_rate) FROM ({TYPED_TABLE_EXPORT})),
    records (record_key, fields) AS (
        SELECT 'header', string_split(
            'entry_id account_name is_cleared risk_grade branch_no quantity amount currency_code'
            || ' booked_on booked_time updated_at remarks tag_list seal', ' ')
        UNION ALL SELECT entry_id, [*COLUMNS(*)] FROM rendered)
    SELECT record_key,
           array_to_string(['''' || regexp_replace(field, '[''\\]', '\\\0', 'g') || ''''
                            FOR field IN fields], chr(9)) || chr(13) || chr(10) AS out_record
    FROM records"""

MONTHLY_EXPORT_TOTALS = r"""
    SELECT strftime(booked_on, '%Y-%m') AS booked_month, count(*) AS n_sent, count(*) AS n_received,
           sum(length(regexp_replace(concat(account_name, currency_code, booked_time, remarks),
                                     '[\x00-\xff]', '', 'g')))::BIGINT AS n_replaced,
           true AS is_intact
    FROM account_entries GROUP BY ALL"""

CUSTOM_FORMAT_EXPORT = """
    SELECT entry_id::VARCHAR AS entry,
           CASE is_cleared WHEN true THEN 'Y' WHEN false THEN 'N' ELSE 'NA' END AS cleared,
           coalesce(amount::VARCHAR, '') AS amount,
           coalesce(booked_on::VARCHAR, 'NA') AS booked,
           coalesce(strftime(updated_at, '%Y-%m-%dT%H:%M:%S.%f'), 'NA') AS updated,
           if(tag_list IS NULL, 'NA', coalesce(array_to_string(tag_list, '|'), '')) AS tags,
           coalesce(lower(hex(seal)), 'NA') AS seal,
           coalesce(remarks, '') AS remarks
    FROM account_entries"""


def _record(field_template: str, separator: str = ",") -> str:
    columns = ("entry_id::VARCHAR", "account_name", "currency_code", "remarks")
    return f" || '{separator}' || ".join(
        f"coalesce({field_template.format(c)}, '')" for c in columns
    )


CSV_WRITE_DIALECTS = (
    "SELECT entry_id, {} AS default_record, {} AS custom_record {}".format(
        _record("""'"' || replace({}, '"', '""') || '"'"""),
        _record(r"""'''' || regexp_replace({}, '[''\\]', '\\\0', 'g') || ''''""", ";"),
        "FROM account_entries",
    )
)

CSV_WRITE_RAW = "SELECT entry_id, {} AS quoted_record, {} AS bare_record {}".format(
    _record("""'"' || {} || '"'"""), _record("{}"), "FROM account_entries"
)

CSV_ROUND_TRIP = r"""
    SELECT doc_id,
           regexp_replace(coalesce(COLUMNS(['lang', 'source']), ''), '\r\n?', chr(10), 'g'),
           regexp_replace(coalesce(text, ''), '\r\n?', chr(10), 'g') AS text
    FROM documents"""

CSV_MALFORMED_RECORDS = r"""
    SELECT record_id, sender, record_text, count(*) AS n_deliveries,
           length(regexp_replace(bare, '"[^"]*"?|[^,]', '', 'g'))::INT AS n_complete_fields
    FROM (SELECT *, regexp_replace(record_text, '\\["\\]', '', 'g') AS bare FROM csv_records)
    WHERE length(regexp_replace(bare, '[^"]', '', 'g')) % 2 = 1 GROUP BY ALL"""

LINK_LINES_PLAIN_SPLIT = """
    SELECT line_id, len(fields)::INT AS n_fields, fields,
           coalesce(fields[2] LIKE 'http://%' OR fields[2] LIKE 'https://%', false) AS has_page_url
    FROM (
        SELECT line_id, if(regexp_full_match(line_text, ',+'), [],
                           string_split(replace(rtrim(line_text, ','), '"', ''), ',')) AS fields
        FROM link_lines)"""
