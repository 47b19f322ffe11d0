-- Every reading with the text by which log lines show it.
WITH spelled AS (
    SELECT *, [
        CASE
            WHEN isnan(x) THEN 'NaN'
            WHEN isinf(x) THEN if(x > 0, 'Infinity', '-Infinity')
            WHEN x = 0 OR (abs(x) >= 1e-3 AND abs(x) < 1e7) THEN x::VARCHAR
            ELSE regexp_replace(
                [s FOR s IN [printf('%.' || n || 'E', x) FOR n IN range(1, 17)] IF try_cast(s AS DOUBLE) = x][1],
                'E\+?(-?)0*', 'E\1'
            )
        END
        FOR x IN [temperature, voltage]
    ] AS numbers
    FROM {{decode_readings}}
)
SELECT *, printf('SensorData{id=''%s'', temperature=%s, voltage=%s}', id, numbers[1], numbers[2]) AS description
FROM spelled
