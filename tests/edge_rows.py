"""A hand-built raw ledger that hits every enrichment rule.

All rows are made up for the tests.  Columns: line_no, invoice_no, stock_code,
description, quantity, invoice_date, unit_price, customer_id, country.
"""

NBSP = " "

EDGE_ROWS = [
    (1, "536365", "85123A", "  white hanging heart\t", 6, "12/1/2023 8:26", 2.55, 17850, "United Kingdom"),
    (2, "c536379", "D", "Discount", -1, "12/1/2023 9:41", 27.5, 14527, "United Kingdom"),
    (3, None, "22423", "REGENCY CAKESTAND", 1, "12/1/2023 10:00", 12.75, None, "France "),
    (4, "536400", None, None, 2, "12/1/2023 10:05", 1.0, 12431, None),
    (5, "536401", "POST", None, 1, "12/1/2023 10:06", 5.0, 12431, " GERMANY"),
    (6, "536402", "22728", "   ", 3, "12/1/2023 10:07", 20.0, 12431, "Germany"),
    (7, "536403", "22729", NBSP + "straße print" + NBSP, 4, "12/1/2023 10:08", 100.0, 12431, "Germany"),
    (8, "536404", "22730", "ALARM CLOCK", 1, "N/A", 3.75, 12431, "Germany"),
    (9, "536405", "22731", "ALARM CLOCK", 1, "", 3.75, 12431, "Germany"),
    (10, "536406", "22732", "ALARM CLOCK", 1, "2/30/2023 10:15", 3.75, 12431, "Germany"),
    (11, "536407", "22733", "ALARM CLOCK", 1, "2023-07-04T10:15", 3.75, 12431, "Germany"),
    (12, "536408", "22734", "ALARM CLOCK", None, "12/2/2023 11:00", 3.75, 12431, "Germany"),
    (13, "536409", "22735", "ALARM CLOCK", 1, "12/2/2023 11:00", None, 12431, "Germany"),
    (14, "536410", "22736", "FREE GIFT", 5, "12/2/2023 11:00", 0.0, 12431, "Germany"),
    (15, "536411", "22737", "BAD DEBT", 1, "12/2/2023 11:00", -11062.06, None, "United Kingdom"),
    (16, "536412", "22738", None, 2, None, 1.25, None, None),
    (17, "536412", "22738", None, 2, None, 1.25, None, None),
    (18, "536412", "22738", None, 2, None, 1.25, None, None),
    (19, "C536413", "22739", "PINK MUG", 3, "12/3/2023 12:00", 4.5, 12431, "Germany"),
    (20, "536414", "22740", "PINK MUG", -2, "12/3/2023 12:30", 0.0, 12431, "Germany"),
    (21, "536415", "POST", "Postage", 1, "12/3/2023 13:00", 18.0, 12431, "Germany"),
    (22, "536416", "22741", "PINK MUG", 1, "12/3/2023 23:30", 100.0001, 12431, "Germany"),
    (23, "536417", "22742", "PINK MUG", 0, "12/4/2023 0:30", 4.5, 12431, "Germany"),
    (24, "536365", "85123A", "  white hanging heart\t", 6, "12/1/2023 8:26", 2.55, 17850, "United Kingdom"),
    (25, "536418", "22743", "tea towel", 2, "13/12/2023 9:05", 0.85, 17850, "United Kingdom"),
]
