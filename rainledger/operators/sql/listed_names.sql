SELECT backfill_id, regexp_replace(piece, '^\s+|\s+$', '', 'g') AS name
FROM (SELECT backfill_id, unnest(string_split(localidades, ',')) AS piece FROM backfill_runs WHERE localidades <> '')
