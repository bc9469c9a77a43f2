-- The feed's daily means above zero.
-- uses: feed_means
SELECT * FROM feed_means WHERE averageTemperature > 1e-9
