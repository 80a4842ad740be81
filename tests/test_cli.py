from marketlake.__main__ import jobs


def test_runner_lists_the_named_jobs():
    available = jobs()
    for name in ["priced_trade_view", "minute_quotes", "price_series_panel", "quote_table_stream",
                 "sensitive_data_scan", "compaction_candidates", "trade_topic_replay"]:
        assert name in available and callable(available[name])
    assert not any(name.startswith("_") for name in available)
