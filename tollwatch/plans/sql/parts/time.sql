CASE
    WHEN regexp_full_match(@1, '{{clock_pattern}}(Z|[+-]((0\d|1[0-7]):?[0-5]\d|18:?00))')
        THEN try_cast(regexp_replace(@1, '(\.\d{3})\d+', '\1') AS TIMESTAMPTZ)
    -- The clocks change within the hour after 02:00, so that hour is counted on from the one before.
    WHEN regexp_full_match(@1, '{{clock_pattern}}') AND substr(@1, 12, 2) = '02'
        THEN timezone('@2', try_cast(left(@1, 23) AS TIMESTAMP) - INTERVAL 1 HOUR) + INTERVAL 1 HOUR
    WHEN regexp_full_match(@1, '{{clock_pattern}}')
        THEN timezone('@2', try_cast(left(@1, 23) AS TIMESTAMP))
END
