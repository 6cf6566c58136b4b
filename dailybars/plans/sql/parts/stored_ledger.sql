SELECT list_filter([COLUMNS(*)], lambda cell: cell NOT IN (
    '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>',
    '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))[1]
FROM load_ledger
