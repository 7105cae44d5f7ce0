"""DuckDB SQL subqueries that expose the JSON sources as relations."""

from docklake.functions.sql import API_PAGES, STATUS_MESSAGES, is_blank, parse_json

ARCHIVE_LINES = f"""(
    SELECT *, {parse_json("line_text")} AS document, {is_blank("line_text")} AS is_blank,
           CASE WHEN json_type(document) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(document, '$[*]'))
                THEN json_extract(document, '$[*]') END AS records,
           records IS NULL AND NOT is_blank AS is_bad
    FROM archive_lines
)"""

PAGES = f"""(
    SELECT *, {parse_json("body")} AS document,
           (http_status = 200 AND json_type(document) = 'OBJECT') IS TRUE AS is_good,
           CASE WHEN is_good AND json_type(document, '$.results') = 'ARRAY'
                THEN json_extract(document, '$.results[*]') END AS results
    FROM {API_PAGES}
)"""

MESSAGES = f"""(
    SELECT *, {parse_json("msg_value")} AS document, (json_type(document) = 'OBJECT') IS TRUE AS is_object
    FROM {STATUS_MESSAGES}
)"""
