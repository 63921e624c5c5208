WITH typed AS (
    SELECT collector_id, generate_subscripts(string_split(login_list, ','), 1)::INT AS item_number,
        unnest(string_split(login_list, ',')) AS login,
        if(items IS NULL, 'lookup_failed', 'unknown') AS reason
    FROM shared_lookups
)
SELECT * FROM typed t ANTI JOIN shared_directory d
    ON d.collector_id = t.collector_id
    AND translate(d.login, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        = translate(t.login, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
