-- Full records found unchanged in files of two or more releases of a group.
WITH triples AS (
    SELECT DISTINCT regexp_replace(string_split(source_path, '/')[-1], '\.TXT$', '') AS file_group,
           value,
           TRY_CAST(regexp_extract(source_path, 'release_([0-9]+)/', 1) AS INTEGER) AS release
    FROM registry_lines WHERE length(value) >= 234
), per_record AS (
    SELECT file_group, value, count(release) AS releases FROM triples GROUP BY file_group, value
)
SELECT file_group, count(*) AS records,
       count(*) FILTER (WHERE releases >= 2) AS repeated,
       CAST(sum(greatest(releases - 1, 0)) AS BIGINT) AS release_copies
FROM per_record GROUP BY file_group
