"""Jobs over the feed, record, asset, storage and catalog tables; each takes (spark, tables)."""
