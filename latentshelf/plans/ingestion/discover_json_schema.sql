WITH members AS (
    SELECT unnest(map_entries(try_cast(try_cast(raw_line AS JSON) AS MAP(VARCHAR, JSON)))) AS member
    FROM genre_lines
)
SELECT field_name,
       CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN kind = 'VARCHAR' THEN 'string'
            ELSE lower(kind) END AS json_type,
       count(*) AS n_lines
FROM (SELECT member.key AS field_name, coalesce(json_type(member.value), 'NULL') AS kind FROM members)
GROUP BY ALL
