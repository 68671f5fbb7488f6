select reason, unnest(raw) from typed_ledger_lines where reason is not null
