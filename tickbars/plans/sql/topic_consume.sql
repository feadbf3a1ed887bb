-- Each (topic, partition, offset) of the landed topic once.
SELECT DISTINCT topic, "partition", "offset", "key", "value", "timestamp"
FROM trade_messages
