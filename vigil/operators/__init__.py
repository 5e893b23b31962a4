"""DataFrame-to-DataFrame operators: prefix scans, ordering, ranks, arrays, as-of joins."""
