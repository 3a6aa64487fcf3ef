-- Reads two relations named earlier and later.
SELECT *, if($key IN (SELECT $key FROM earlier), 'update_postimage', 'insert') AS change_type
FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT *, if($key IN (SELECT $key FROM later), 'update_preimage', 'delete')
FROM (FROM earlier EXCEPT FROM later)
