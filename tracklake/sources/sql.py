"""DuckDB SQL reference implementation of landing file parsing, used to test the jobs."""

import json

from pyspark.sql.types import ArrayType, DataType, StructType

from tracklake.schemas import DOCUMENT_SCHEMA


def _to_json_structure(data_type: DataType) -> object:
    if isinstance(data_type, StructType):
        return {field.name: _to_json_structure(field.dataType) for field in data_type}
    return (
        [_to_json_structure(data_type.elementType)]
        if isinstance(data_type, ArrayType)
        else data_type.simpleString()
    )


# Defines parsed_files (one row per file) and landed (one row per document). Content is split after
# every bracket outside a string; the first JSON value ends where nesting depth first returns to 0.
LANDING_DOCUMENTS_CTE = rf"""
pieces AS (
    SELECT file_name, unnest(parts) AS piece, generate_subscripts(parts, 1) AS n
    FROM (
        SELECT file_name,
            regexp_extract_all(content, '(?:"(?:[^"\\]|\\.)*"|[^"\[\]{{}}])*[\[\]{{}}]') AS parts
        FROM landing_files)
),
value_ends AS (
    SELECT file_name, min(reached)::BIGINT AS value_end
    FROM (
        SELECT file_name, sum(length(piece)) OVER so_far AS reached,
            sum(CASE WHEN piece[-1] IN ('[', '{{') THEN 1 ELSE -1 END) OVER so_far AS depth
        FROM pieces WINDOW so_far AS (PARTITION BY file_name ORDER BY n))
    WHERE depth = 0 GROUP BY file_name
),
parsed_files AS (
    SELECT file_name, modified_at,
        regexp_full_match(content, '[ \t\r\n]*') AS blank,
        NOT regexp_full_match(content[value_end + 1:], '[ \t\r\n]*') AS has_trailing_text,
        CASE WHEN len(list_filter(entries, lambda e: json_type(e) = 'OBJECT')) = len(entries)
            THEN entries END AS documents
    FROM (
        SELECT *, CASE json_type(first_value) WHEN 'OBJECT' THEN [first_value]
            WHEN 'ARRAY' THEN json_extract(first_value, '$[*]') END AS entries
        FROM (
            SELECT *, TRY_CAST(left(content, value_end) AS JSON) AS first_value
            FROM landing_files LEFT JOIN value_ends USING (file_name)))
),
landed AS (
    SELECT unnest(json_transform(document, '{json.dumps(_to_json_structure(DOCUMENT_SCHEMA))}')),
        file_name, modified_at, position, document
    FROM (
        SELECT file_name, modified_at, unnest(coalesce(documents, ['{{}}'::JSON])) AS document,
            generate_subscripts(coalesce(documents, ['{{}}'::JSON]), 1) - 1 AS position
        FROM parsed_files WHERE NOT blank)
)"""

ITEM_COUNT_SQL = "coalesce(len(tracks.items), 0)"
