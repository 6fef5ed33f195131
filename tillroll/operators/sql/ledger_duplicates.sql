-- Per ledger line: group_size, is_duplicate, duplicate_rank, is_canonical.
SELECT line_no, group_size, is_duplicate, duplicate_rank, is_canonical
FROM ledger
