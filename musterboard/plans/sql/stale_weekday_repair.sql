SELECT DISTINCT ao_channel_id, event_date, event_time, event_day_of_week AS stored_day, dayname(event_date) AS correct_day
FROM slots WHERE event_day_of_week IS DISTINCT FROM dayname(event_date)
