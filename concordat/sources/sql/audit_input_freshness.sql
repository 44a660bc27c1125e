SELECT download_id, query_name, saved_on,
       (max(saved_on) OVER () - saved_on)::INT AS age_days,
       saved_on <> max(saved_on) OVER () AS is_stale
FROM (SELECT *, make_timestamp(epoch_us(saved_at))::DATE AS saved_on FROM graph_downloads)
