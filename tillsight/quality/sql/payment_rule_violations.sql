SELECT * FROM (${judged_raw_payments}) WHERE len(broken_rules) > 0
