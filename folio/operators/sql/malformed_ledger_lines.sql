-- Non-blank ledger lines without a space.
SELECT ledger_file, line_no, value FROM ledger_lines
WHERE NOT regexp_matches(value, '^\s*$') AND instr(value, ' ') = 0
