SELECT * EXCLUDE (first_valid, reason) FROM {{_checked_backlog}} WHERE reason IS NULL
