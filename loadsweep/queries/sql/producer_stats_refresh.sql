SELECT execution_id, log_stream, test_id, sent_mb_sec, latency_ms_p50, latency_ms_p99, start_ts, end_ts FROM producer_stats
