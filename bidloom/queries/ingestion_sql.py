"""DuckDB SQL equivalents of the ingestion queries."""

from bidloom.queries.inputs_sql import RAW_LOG
from bidloom.sources.bid_requests import TEXT_FIELDS
from bidloom.sources.deliveries import HEADER

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'

_VALIDATED_LINES = rf"""
WITH split AS (
    SELECT *,
           file_name IN (SELECT file_name FROM auction_csv_lines WHERE line_no = 1 AND line = '{HEADER}') AS good_file,
           [CASE WHEN text NOT IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None') THEN text END
            FOR text IN [CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
                         FOR field IN regexp_extract_all(line || ',', '{_FIELD_PATTERN},', 1)]] AS f
    FROM auction_csv_lines
)
SELECT *, CASE
    WHEN NOT good_file THEN 'bad_header'
    WHEN NOT regexp_full_match(line, '{_FIELD_PATTERN}(,{_FIELD_PATTERN}){{18}}') THEN 'malformed'
    WHEN f[1] IS NULL OR f[2] IS NULL THEN 'missing_key'
    WHEN NOT regexp_full_match(f[2], '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?')
      OR try_cast(f[2] AS TIMESTAMP) IS NULL
      OR len([x FOR x IN [f[11], f[12], f[15], f[16], f[19]]
              IF x IS NOT NULL AND (NOT regexp_full_match(x, '-?\d+(\.0)?') OR try_cast(x AS INT) IS NULL)]) > 0
      OR len([x FOR x IN [f[13], f[14], f[17], f[18]]
              IF x IS NOT NULL AND NOT (regexp_full_match(x, '[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?')
                                        AND coalesce(isfinite(try_cast(x AS DOUBLE)), false))]) > 0
    THEN 'bad_value' END AS reason
FROM split
WHERE NOT (good_file AND line IN ('', '{HEADER}'))
"""

_ACCEPTED_LINES = f"""
WITH good AS MATERIALIZED (SELECT * FROM ({_VALIDATED_LINES}) WHERE reason IS NULL)
SELECT line_id, f[1] AS request_id, f[2]::TIMESTAMP AS timestamp, f[3] AS user_id, f[4] AS ad_id,
       f[5] AS campaign_id, f[6] AS publisher_id, f[7] AS exchange_id, f[8] AS device_type, f[9] AS os,
       f[10] AS country, f[11]::INT AS hour_of_day, f[12]::INT AS day_of_week, f[13]::DOUBLE AS floor_price,
       f[14]::DOUBLE AS bid_price, f[15]::INT AS actual_click, f[16]::INT AS conversion, f[17]::DOUBLE AS cost,
       f[18]::DOUBLE AS revenue, f[19]::INT AS fraud_flag, delivery_date
FROM good
"""

DELIVERED_AUCTIONS = f"SELECT * EXCLUDE (delivery_date) FROM ({_ACCEPTED_LINES})"

REJECTED_LINES = f"SELECT line_id, file_name, line_no, reason, line FROM ({_VALIDATED_LINES}) WHERE reason IS NOT NULL"

HEADER_CHECKS = f"""
WITH files AS (
    SELECT file_name, max(line) FILTER (line_no = 1) AS header, count(*) FILTER (line_no <> 1) AS body_lines,
           coalesce(string_split(header, ','), []) AS present, string_split('{HEADER}', ',') AS required
    FROM auction_csv_lines GROUP BY file_name
)
SELECT file_name, coalesce(header = '{HEADER}', false) AS header_ok,
       coalesce(array_to_string([n FOR n IN required IF NOT list_contains(present, n)], ','), '') AS missing_columns,
       coalesce(array_to_string([n FOR n IN present IF NOT list_contains(required, n)], ','), '') AS extra_columns,
       body_lines
FROM files
"""

MERGED_LOG = f"""
SELECT * EXCLUDE (line_id)
FROM (({RAW_LOG}) UNION ALL BY NAME ({_ACCEPTED_LINES}))
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY delivery_date DESC NULLS LAST, line_id DESC) = 1
"""

_IS_JSON_OBJECT = (
    "CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END"
)

_REQUEST_FIELDS = rf"""
WITH objects AS MATERIALIZED (SELECT * FROM bid_requests WHERE {_IS_JSON_OBJECT}),
given AS (
    SELECT message_id, key AS field_name, type, value ->> '$' AS text
    FROM objects, json_each(payload)
    QUALIFY row_number() OVER (PARTITION BY message_id, key ORDER BY id DESC) = 1
),
expected AS (
    SELECT message_id, received_at,
           unnest({[*TEXT_FIELDS, "hour_of_day", "day_of_week", "floor_price"]}) AS field_name
    FROM objects
)
SELECT message_id, received_at, field_name, text,
       CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR regexp_full_match(text, '-?\d+(\.\d+)?')
            THEN try_cast(text AS DOUBLE) END AS number,
       CASE WHEN type IS NULL THEN CASE WHEN field_name NOT IN ('hour_of_day', 'day_of_week') THEN 'missing' END
            WHEN NOT coalesce(CASE WHEN field_name = 'floor_price' THEN isfinite(number)
                                   WHEN field_name IN ('hour_of_day', 'day_of_week')
                                   THEN try_cast(number AS INT) = number
                                   ELSE type = 'VARCHAR' END, false) THEN 'wrong_type' END AS error
FROM expected LEFT JOIN given USING (message_id, field_name)
"""

_TEXT_VALUES = [
    f"max(text) FILTER (field_name = '{name}') AS {name.removesuffix('_family')}"
    for name in TEXT_FIELDS
]

VALID_REQUESTS = f"""
SELECT message_id, received_at,
       {", ".join(_TEXT_VALUES)},
       coalesce(max(number) FILTER (field_name = 'hour_of_day'), 0)::INT AS hour_of_day,
       coalesce(max(number) FILTER (field_name = 'day_of_week'), 0)::INT AS day_of_week,
       max(number) FILTER (field_name = 'floor_price') AS floor_price
FROM ({_REQUEST_FIELDS})
GROUP BY message_id, received_at
HAVING count(error) = 0
"""

REQUEST_ERRORS = f"""
SELECT message_id, field_name, error FROM ({_REQUEST_FIELDS}) WHERE error IS NOT NULL
UNION ALL
SELECT message_id, 'payload', 'not_an_object' FROM bid_requests WHERE NOT ({_IS_JSON_OBJECT})
"""
