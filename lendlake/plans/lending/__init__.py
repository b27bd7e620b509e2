"""Jobs that evaluate loan requests, record loans and calculate late fees."""
