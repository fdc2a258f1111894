SELECT mailbox_id, as_of, unnest([1, 2, 3, 4, 5]) AS report_row,
       unnest(['Вкупно отворени пречки на Ниво 3',
               'Вкупно пречки чиј рок е пробиен денес',
               'Вкупно пречки чиј рок ќе биде пробиен утре во 16 часот',
               'Вкупно групни пречки чиј рок ќе биде пробиен утре во 16 часот',
               'Процент на единечни пречки кои не се поврзани со групен прекин од вкупниот број на пречки чиј рок ќе биде пробиен утре во 16 часот']) AS label,
       unnest([open_count::TEXT, due_today_count::TEXT, due_soon_count::TEXT,
               group_due_count::TEXT, standalone_share::TEXT || '%']) AS value
FROM ${summary_kpis}
