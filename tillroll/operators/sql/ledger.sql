-- Enriched ledger, written for DuckDB as an independent statement of the ledger
-- rules.  The loader fills in the raw row relation, the export order used to rank
-- copies, extra pass-through columns and the Unicode white-space character set.
WITH typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(invoice_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
             THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M') END AS invoice_ts,
        CAST(unit_price AS DECIMAL(38,4)) AS price4
    FROM {source}
), marked AS (
    SELECT *,
        count(*) OVER (PARTITION BY invoice_no, stock_code, description, quantity, invoice_date,
                                    unit_price, customer_id, country) AS group_size,
        CAST(row_number() OVER (PARTITION BY invoice_no, stock_code, description, quantity, invoice_date,
                                             unit_price, customer_id, country ORDER BY {order}) AS INTEGER) AS duplicate_rank
    FROM typed
), keyed AS (
    SELECT *,
        CASE WHEN description IS NULL
             THEN 'UNKNOWN PRODUCT [' || coalesce(stock_code, 'NO-CODE') || ']'
             ELSE upper(replace(trim(description, {ws}), 'ß', 'SS')) END AS description_clean,
        coalesce(trim(country, {ws}), 'UNKNOWN MARKET') AS country_clean,
        coalesce(CAST(customer_id AS VARCHAR), 'GUEST-' || coalesce(invoice_no, 'NO-INVOICE')) AS customer_key,
        group_size > 1 AS is_duplicate,
        duplicate_rank = 1 AS is_canonical,
        customer_id IS NULL AS missing_customer,
        description IS NULL AS missing_description,
        invoice_ts IS NULL AS missing_date,
        coalesce(upper(left(invoice_no, 1)) = 'C', false) AS cancelled,
        coalesce(quantity < 0, false) AS is_return,
        coalesce(quantity = 0, false) AS zero_quantity,
        coalesce(unit_price < 0, false) AS negative_price,
        coalesce(unit_price = 0, false) AS zero_price,
        CAST(quantity AS DECIMAL(10,0)) * price4 AS observed_value
    FROM marked
), flagged AS (
    SELECT *,
        NOT regexp_matches(description_clean,
            'POSTAGE|CARRIAGE|BANK CHARGES|AMAZON FEE|MANUAL|COMMISSION|ADJUST BAD DEBT|DOTCOM|SAMPLES', 'i') AS is_merchandise,
        coalesce(quantity > 0 AND unit_price > 0, false) AND NOT cancelled AND NOT missing_date AS completed
    FROM keyed
), eligible AS (
    SELECT *,
        completed AND is_canonical AS ready,
        completed AND is_canonical AND NOT missing_customer AS rfm_eligible,
        completed AND is_canonical AND NOT missing_customer AND NOT missing_description AS rec_eligible
    FROM flagged
)
SELECT
    {extra}line_no, invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
    description_clean, country_clean, customer_key, is_merchandise,
    CAST(group_size AS BIGINT) AS group_size, is_duplicate, duplicate_rank, is_canonical,
    missing_customer, missing_description, missing_date, cancelled, is_return, zero_quantity,
    negative_price, zero_price, completed, ready, rfm_eligible, rec_eligible,
    CAST(missing_customer::INT + missing_description::INT + missing_date::INT + cancelled::INT + is_return::INT
         + zero_quantity::INT + negative_price::INT + zero_price::INT + is_duplicate::INT AS INTEGER) AS issue_count,
    CASE WHEN cancelled OR is_return THEN 'Return / Cancellation'
         WHEN zero_quantity THEN 'Zero Quantity'
         WHEN negative_price THEN 'Negative Price Adjustment'
         WHEN zero_price THEN 'Zero Price / Free Item'
         WHEN missing_date THEN 'Invalid Date'
         ELSE 'Completed Sale' END AS status,
    CAST(observed_value AS DECIMAL(38,4)) AS observed_value,
    CAST(CASE WHEN completed AND is_canonical AND observed_value IS NOT NULL THEN observed_value ELSE 0 END AS DECIMAL(38,4)) AS gross,
    CAST(CASE WHEN (is_return OR cancelled) AND coalesce(unit_price > 0, false) AND is_canonical
                   AND observed_value IS NOT NULL THEN abs(observed_value) ELSE 0 END AS DECIMAL(38,4)) AS return_value,
    CAST(CASE WHEN completed AND is_canonical AND observed_value IS NOT NULL THEN observed_value ELSE 0 END
         - CASE WHEN (is_return OR cancelled) AND coalesce(unit_price > 0, false) AND is_canonical
                     AND observed_value IS NOT NULL THEN abs(observed_value) ELSE 0 END AS DECIMAL(38,4)) AS net,
    CAST(invoice_ts AS TIMESTAMP) AS invoice_ts,
    strftime(invoice_ts, '%Y-%m') AS year_month,
    dayname(invoice_ts) AS weekday,
    CAST(hour(invoice_ts) AS INTEGER) AS hour,
    CAST(invoice_ts AS DATE) AS purchase_date,
    CASE WHEN unit_price IS NULL THEN NULL
         WHEN unit_price <= 0 THEN 'Adjustment'
         WHEN unit_price <= 1 THEN 'Micro (0-1]'
         WHEN unit_price <= 5 THEN 'Value (1-5]'
         WHEN unit_price <= 20 THEN 'Core (5-20]'
         WHEN unit_price <= 100 THEN 'Premium (20-100]'
         ELSE 'Luxury (100+)' END AS price_band,
    true AS source_row_preserved
FROM eligible
