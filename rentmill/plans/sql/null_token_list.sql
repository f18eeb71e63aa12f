-- The spellings of a missing value.
SELECT unnest([
    '', 'N/A', 'n/a', 'null', 'NULL', 'None', '-', '#N/A', '#N/A N/A', '#NA', '-1.#IND',
    '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'NA', 'NaN', 'nan'
]) AS token
