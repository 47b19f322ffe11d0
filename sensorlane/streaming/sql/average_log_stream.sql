WITH spelled AS (
    SELECT *, CASE
        WHEN isnan(average) THEN 'NaN'
        WHEN isinf(average) THEN if(average > 0, 'Infinity', '-Infinity')
        ELSE if(signbit(average), '-', '') || round(abs(average)::VARCHAR::DECIMAL(38, 20), 2)::VARCHAR
    END AS number
    FROM {{good_averages}}
)
SELECT partition_no, msg_offset, printf(
    'Received average %s for id %s on average-temps',
    coalesce(
        number || ' for ' || strftime(make_timestamp(start_ms * 1000), '%H:%M:%S')
            || '-' || strftime(make_timestamp(end_ms * 1000), '%H:%M:%S'),
        'null'
    ),
    coalesce(msg_key, 'null')
) AS message
FROM spelled
