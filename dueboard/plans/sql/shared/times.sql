-- Every time text of the archive and the wall-clock time that it stands for.
WITH texts AS (
    SELECT deadline AS text FROM ticket_rows UNION SELECT reported_at FROM ticket_rows
), parts AS (
    SELECT text, regexp_extract(text, '^ *([0-9./-]+)(?:[ T](\d\d?):(\d\d)(?::(\d\d))?)? *$',
                                ['day', 'h', 'm', 's']) AS p
    FROM texts
), fields AS (
    SELECT text, ('0' || p.h)::INT AS h, ('0' || p.m)::INT AS m, ('0' || p.s)::INT AS s,
           CASE WHEN regexp_full_match(p.day, '\d{4}-\d\d-\d\d') THEN string_split(p.day, '-')
                WHEN regexp_full_match(p.day, '\d\d?(\.\d\d?\.|/\d\d?/|-\d\d?-)\d{4}')
                THEN list_reverse(regexp_split_to_array(p.day, '[./-]')) END::INT[] AS ymd
    FROM parts
)
SELECT text,
       CASE WHEN ymd[1] > 0 AND h < 24 AND m < 60 AND s < 60
            THEN try(make_timestamp(ymd[1], ymd[2], ymd[3], h, m, s)) END AS moment
FROM fields
