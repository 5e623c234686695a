${streaming/stream_load_prices}
