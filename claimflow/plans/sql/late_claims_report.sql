-- Per arrival day: arrivals, arrivals more than a day after the fill, undated rows, worst delay.
SELECT CAST(loaded_at AS DATE) AS arrival_day, count(*) AS arrived,
       count(*) FILTER (WHERE loaded_at - "timestamp" > INTERVAL 24 HOUR) AS late,
       count(*) FILTER (WHERE "timestamp" IS NULL) AS undated,
       max(epoch_us(loaded_at) - epoch_us("timestamp")) / 3600000000.0 AS max_delay_hours
FROM claims GROUP BY 1
