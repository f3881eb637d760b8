WITH checks AS (
    SELECT line_id, file_name, line_no, unnest(if(kind = 'bad',
        [{fault: 'bad_quoting', applies: true, raw: NULL}],
        [
            {fault: 'too_few_fields', applies: len(f) < 16, raw: NULL},
            {fault: 'too_many_fields', applies: len(f) > 16, raw: NULL},
            {fault: 'missing_xdrid', applies: f[16] IS NULL, raw: NULL},
            {fault: 'missing_event_timestamp', applies: f[15] IS NULL, raw: NULL},
            {fault: 'bad_val_euro', applies: f[2] <> '' AND {{number(f[2])}} IS NULL, raw: f[2]},
            {fault: 'bad_duration',
             applies: f[3] <> '' AND {{whole(f[3]; INTEGER)}} IS NULL, raw: f[3]},
            {fault: 'bad_economic_unit_value',
             applies: f[4] <> '' AND {{number(f[4])}} IS NULL, raw: f[4]},
            {fault: 'bad_event_timestamp',
             applies: f[15] <> '' AND {{time(f[15]; Europe/Rome)}} IS NULL, raw: f[15]}
        ]
    )) AS c
    FROM ({{split_lines(call_csv_lines)}})
    WHERE kind IN ('bad', 'call')
)
SELECT line_id, file_name, line_no, c.fault AS fault, c.raw AS raw_value FROM checks WHERE c.applies
