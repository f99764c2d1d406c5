WITH RECURSIVE records AS (
    SELECT id, uuid, external_id, count(*) AS copies,
        row_number() OVER (ORDER BY id, uuid, external_id) AS record
    FROM messages_raw
    GROUP BY id, uuid, external_id
), keyed AS (
    SELECT record, min(record) OVER (PARTITION BY kind, value) AS hub
    FROM (SELECT record, id::VARCHAR AS id, uuid, external_id FROM records)
        UNPIVOT (value FOR kind IN (id, uuid, external_id))
    WHERE $trimmed(value) IS NOT NULL
), links AS (
    SELECT record AS origin, hub AS target FROM keyed UNION SELECT hub, record FROM keyed
), reached(record, root) AS (
    SELECT record, record FROM records
    UNION
    SELECT target, root FROM reached JOIN links ON origin = record WHERE root < target
), members AS (
    SELECT id, copies, min(root) AS cluster
    FROM records JOIN reached USING (record)
    GROUP BY record, id, copies
), clusters AS (
    SELECT cluster, min(id) AS cluster_id, count(DISTINCT id) AS cluster_ids,
        sum(copies)::BIGINT AS cluster_rows
    FROM members
    GROUP BY cluster
)
SELECT DISTINCT id, cluster_id, cluster_ids, cluster_rows
FROM members JOIN clusters USING (cluster)
WHERE id IS NOT NULL
