on_time AS (SELECT * FROM valid WHERE abs(epoch_us(arrival_time) - epoch_us(event_time)) <= 600e6)
