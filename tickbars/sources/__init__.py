"""Readers and writers: landed tables, the trade topic, the bar table, JDBC."""
