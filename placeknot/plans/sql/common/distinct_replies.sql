-- Each reply once; bindings is null unless it is usable.
SELECT *,
       CASE WHEN http_status = 200 AND json_type(try_cast(body AS JSON), '$.results.bindings') = 'ARRAY'
            THEN json_extract(try_cast(body AS JSON), '$.results.bindings[*]') END AS bindings
FROM (SELECT DISTINCT * FROM service_replies)
