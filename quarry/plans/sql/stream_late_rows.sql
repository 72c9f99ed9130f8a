SELECT user_id, item_id, rated_at, loaded_at,
       (epoch_us(loaded_at) - epoch_us(rated_at)) / 1e6 / 86400.0 AS delay_days
FROM ratings
WHERE rated_at IS NOT NULL AND epoch_us(loaded_at) - epoch_us(rated_at) > 86400 * 1e6
