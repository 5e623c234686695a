WITH answered AS (
    SELECT object_key, search_id, reply_id, is_landed,
           CASE WHEN d.reply_id IS NOT NULL THEN list_zip(
               ['market', 'locale', 'currency', 'stops', 'cabin_class', 'adults', 'sort_order'],
               ['IN', 'en-US', 'INR', 'direct,1stop,2stops', 'economy', '1', 'cheapest_first'],
               [a.market, a.locale, a.currency, a.stops, a.cabin_class, a.adults, a.sort_order],
               [d.market, d.locale, d.currency, d.stops, d.cabin_class, d.adults, d.sort_order]
           )::STRUCT(name VARCHAR, standard VARCHAR, asked VARCHAR, sent VARCHAR)[] END AS options
    FROM (${plans/answered_searches}) a LEFT JOIN reply_details d USING (reply_id)
    WHERE a.reply_id IS NOT NULL
),
compared AS (
    SELECT *, [o.name FOR o IN options IF o.sent IS DISTINCT FROM o.standard] AS unusual,
           [o.name FOR o IN options IF o.sent IS DISTINCT FROM coalesce(o.asked, o.standard)] AS changed
    FROM answered
)
SELECT object_key, search_id, reply_id,
       CASE WHEN options IS NOT NULL THEN coalesce(array_to_string(unusual, ','), '') END AS nonstandard,
       CASE WHEN options IS NOT NULL THEN coalesce(array_to_string(changed, ','), '') END AS altered,
       object_key IN (SELECT object_key FROM compared WHERE NOT is_landed AND len(unusual) = 0)
           AS replaced_standard
FROM compared WHERE is_landed
