SELECT * EXCLUDE (sent_at, line) FROM ${parsed_lines}
