SELECT * FROM sound_bars WHERE delivered_at <= moment + INTERVAL 2 HOUR
