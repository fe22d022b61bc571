-- One wide row per segment with text; named properties as columns, the rest in a map.
WITH e AS (
    SELECT DISTINCT ON (doc_id, pos) * FROM doc_elements ORDER BY doc_id, pos
),
flags AS (
    SELECT *,
        (kind = 'heading' AND heading_level = 1) IS TRUE
        OR (font_size > 12 AND text IS NOT NULL AND regexp_replace(text, '^\s+|\s+$', '', 'g') <> '') IS TRUE AS is_heading
    FROM e
),
tagged AS (
    SELECT *,
        CAST(sum(CASE WHEN kind = 'rule' THEN 1 ELSE 0 END) OVER (PARTITION BY doc_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS segment,
        last_value(CASE WHEN is_heading THEN regexp_replace(text, '^\s+|\s+$', '', 'g') END IGNORE NULLS)
            OVER (PARTITION BY doc_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_heading
    FROM flags
),
seg_heading AS (
    SELECT doc_id, segment, last_heading AS heading FROM tagged WHERE kind = 'rule'
),
members AS (
    SELECT t.*, sh.heading AS seg_heading FROM tagged t JOIN seg_heading sh ON sh.doc_id = t.doc_id AND sh.segment = t.segment
    WHERE t.kind <> 'rule' AND t.segment > 0
),
aliases AS (
    SELECT value, arg_min(recode, row_num) AS recode FROM (
        SELECT cells[1] AS value, cells[2] AS recode, row_num FROM (SELECT DISTINCT sheet, row_num, cells FROM sheet_rows WHERE sheet = 'key_aliases' AND row_num > 1)
    ) WHERE value IS NOT NULL GROUP BY value
),
lines AS (
    SELECT doc_id, segment, pos, CAST(generate_subscripts(parts, 1) AS INTEGER) AS line, unnest(parts) AS raw
    FROM (SELECT doc_id, segment, pos, regexp_split_to_array(text, '\r\n|\r|\n') AS parts FROM members
          WHERE kind IN ('paragraph', 'list_item') AND text IS NOT NULL AND NOT is_heading)
),
trimmed AS (SELECT *, regexp_replace(raw, '^\s+|\s+$', '', 'g') AS t FROM lines),
pairs AS (
    SELECT doc_id, segment, pos, line,
           regexp_replace(split_part(t, ':', 1), '^\s+|\s+$', '', 'g') AS raw_key,
           regexp_replace(regexp_replace(t, '^[^:]*:', ''), '^\s+|\s+$', '', 'g') AS value
    FROM trimmed WHERE contains(t, ':') AND NOT starts_with(t, '*')
),
props AS (
    SELECT p.doc_id, p.segment, CAST(p.pos AS INTEGER) AS pos, p.line, coalesce(a.recode, p.raw_key) AS key, p.value
    FROM pairs p LEFT JOIN aliases a ON a.value = p.raw_key
),
last_values AS (
    SELECT doc_id, segment, key, arg_max(value, (pos, line)) AS value FROM props GROUP BY ALL
),
per_seg AS (
    SELECT doc_id, segment, map_from_entries(list((key, value))) AS m FROM last_values GROUP BY doc_id, segment
),
segs AS (
    SELECT doc_id, segment, first(seg_heading) AS heading FROM members GROUP BY doc_id, segment HAVING bool_or(kind <> 'table')
)
SELECT s.doc_id, s.segment, s.heading,
       p.m['Field Name'] AS field_name, coalesce(p.m['API Name'], '.') AS api_name, p.m['Type'] AS field_type,
       p.m['Object'] AS object, p.m['Description'] AS description, p.m['Notes'] AS notes,
       coalesce(map_from_entries(list_filter(map_entries(p.m), lambda x: x.key NOT IN ('Field Name', 'API Name', 'Type', 'Object', 'Description', 'Notes'))),
                MAP {}) AS extra
FROM segs s LEFT JOIN per_seg p ON p.doc_id = s.doc_id AND p.segment = s.segment
