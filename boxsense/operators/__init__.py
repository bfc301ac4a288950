"""DataFrame-to-DataFrame operators: history merge, parsing, attribution,
per-cat series, sessions, rules and digests."""
