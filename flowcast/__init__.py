"""Road-speed analytics on Spark: from sensor messages to per-minute cells, models and forecasts."""
