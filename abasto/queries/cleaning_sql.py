"""DuckDB SQL reference implementations of the cleaning queries."""

# Strings treated as missing values.
NULL_MARKERS = """(
    '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>',
    '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"""

# Headers required in every export file.
REQUIRED_HEADERS = (
    "['Producto', 'Cant', 'Unidad', 'Valor Unitario', 'Entrega Emision GRE']"
)

# Units of measure recognized in a pack clause.
UNIT_PATTERN = (
    "UNID|UND|KG|KGS|BOLSA|BOLSAS|BALDE|BALDES|CAJA|BOTELLA|BOTELLAS|LITRO|LITROS|LT|L"
)

# Unicode whitespace, for use inside a regex character class.
WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"


def null_if_missing(text: str) -> str:
    """Return a SQL expression that replaces null markers in ``text`` with null."""
    return f"CASE WHEN {text} NOT IN {NULL_MARKERS} THEN {text} END"


def weekday(date_expr: str) -> str:
    """Return a SQL expression for a date's Spanish weekday name."""
    labels = (
        "['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo']"
    )
    return f"{labels}[isodow({date_expr})]"


def season_label(date_expr: str) -> str:
    """Return a SQL expression for a date's Southern Hemisphere season, in Spanish."""
    return f"""CASE WHEN month({date_expr}) BETWEEN 3 AND 5 THEN 'otoño'
        WHEN month({date_expr}) BETWEEN 6 AND 8 THEN 'invierno'
        WHEN month({date_expr}) BETWEEN 9 AND 11 THEN 'primavera' ELSE 'verano' END"""


def _trim(text: str) -> str:
    return f"regexp_replace({text}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def _parse_number(text: str) -> str:
    pattern = r"[\t-\r ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\t-\r ]*"
    value = f"TRY_CAST(regexp_extract({text}, '^{pattern}$', 1) AS DOUBLE)"
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def _extract_pack_factor(text: str, pattern: str) -> str:
    size = (
        "coalesce(TRY_CAST(translate(size, ',' || chr(1) || chr(2), '.') AS DOUBLE), 1)"
    )
    sizes = f"[{size} FOR size IN regexp_extract_all({text}, '{pattern}', 1)]"
    return f"coalesce(list_product({sizes}), 1)"


def _extract_pack_units(text: str, pattern: str) -> str:
    units = f"[upper(unit) FOR unit IN regexp_extract_all({text}, '{pattern}', 2)]"
    return f"coalesce(array_to_string({units}, ' x '), '')"


_PACK_CLAUSE_PATTERN = (
    f"(?i)X[{WHITESPACE_CHARS}]*([0-9.,]+)[{WHITESPACE_CHARS}]*({UNIT_PATTERN})"
)


def extract_base_name(text: str) -> str:
    """Return a SQL expression that strips the pack clauses from a product description."""
    stripped = _trim(f"regexp_replace({text}, '{_PACK_CLAUSE_PATTERN}', '', 'g')")
    return _trim(f"regexp_replace({stripped}, 'X$', '')")


def parse_lines(relation: str) -> str:
    """Return SQL that parses the five export fields and sets ``defect`` on incomplete lines."""
    time_pattern = r"( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
    return rf"""
SELECT *, CASE
    WHEN product IS NULL OR unit IS NULL OR unit_price IS NULL OR sale_date IS NULL
        OR {null_if_missing("cant")} IS NULL THEN 'missing_value'
    WHEN quantity IS NULL THEN 'bad_quantity' END AS defect
FROM (
    SELECT *,
        {null_if_missing("producto")} AS product,
        {_parse_number("cant")} AS quantity,
        {null_if_missing("unidad")} AS unit,
        {_parse_number("replace(valor_unitario, ',', '.')")} AS unit_price,
        regexp_extract(replace({_trim("entrega_emision_gre")}, '"', ''),
            '^(\d\d?/\d\d?/\d{{4}}|\d{{4}}-\d\d-\d\d){time_pattern}$', 1) AS date_text,
        try_strptime(date_text, ['%m/%d/%Y', '%Y-%m-%d'])::DATE AS any_date,
        CASE WHEN year(any_date) BETWEEN 1678 AND 2261 THEN any_date END AS sale_date
    FROM {relation})"""


def _compute_iqr_fences(relation: str) -> str:
    return f"""
SELECT count(*) AS line_count,
    quantile_cont(quantity, 0.25) AS q1, quantile_cont(quantity, 0.75) AS q3,
    q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM {relation} WHERE defect IS NULL"""


def validate_lines(relation: str) -> str:
    """Return SQL that adds base name, pack factor and any rejection ``reason`` to parsed lines."""
    return f"""
WITH typed AS ({parse_lines(relation)}),
fences AS ({_compute_iqr_fences("typed")}),
fenced AS (
    SELECT *, {extract_base_name("product")} AS base_name, {_extract_pack_factor("product", _PACK_CLAUSE_PATTERN)} AS factor,
        coalesce(defect, CASE WHEN quantity NOT BETWEEN (SELECT lower_fence FROM fences)
            AND (SELECT upper_fence FROM fences) THEN 'outlier' END) AS own_reason
    FROM typed)
SELECT *, coalesce(own_reason, CASE WHEN lines_left < 15 THEN 'rare_product' END) AS reason
FROM fenced LEFT JOIN (
    SELECT base_name, count(*) AS lines_left FROM fenced WHERE own_reason IS NULL GROUP BY base_name
) USING (base_name)"""


DERIVED_COLUMNS = f"""{weekday("sale_date")} AS weekday, {season_label("sale_date")} AS season,
    CASE WHEN quantity > -1 THEN ln(1 + quantity) END AS log_quantity"""

UNIT_NORMALIZED_COLUMNS = """base_name AS product, quantity * factor AS quantity,
    unit_price / nullif(factor, 0) AS unit_price, sale_date"""


def _clean_lines(relation: str) -> str:
    return f"""
SELECT *, {DERIVED_COLUMNS}
FROM (SELECT {UNIT_NORMALIZED_COLUMNS} FROM ({validate_lines(relation)}) WHERE reason IS NULL)"""


_PARSED_FILES = rf"""
SELECT file_id, file_name, arrived_at, deliveries, lines[2:] AS records, len(lines[1]) AS width,
    [list_position(lines[1][2:], name) + 1 FOR name IN {REQUIRED_HEADERS}] AS places,
    [name FOR name IN {REQUIRED_HEADERS} IF list_position(lines[1][2:], name) IS NULL] AS missing_headers
FROM (
    SELECT *, [
        [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line || ',', '((?:"[^"]*")+|[^,]*),', 1)]
        FOR line IN regexp_extract_all(
            regexp_replace(coalesce(content, ''), '^\x{{FEFF}}', '') || chr(10),
            '((?:"[^"]*"|[^"\n])*?)\r?\n', 1) IF line <> ''] AS lines
    FROM (SELECT *, count(*) AS deliveries FROM sales_csv_files GROUP BY ALL))"""

DELIVERED_RECORDS = f"""
SELECT file_id, record_no::INT AS record_no, arrived_at,
    {null_if_missing("fields[1]")} AS line_label,
    {null_if_missing("fields[places[1]]")} AS producto,
    {null_if_missing("fields[places[2]]")} AS cant,
    {null_if_missing("fields[places[3]]")} AS unidad,
    {null_if_missing("fields[places[4]]")} AS valor_unitario,
    {null_if_missing("fields[places[5]]")} AS entrega_emision_gre
FROM (
    SELECT * EXCLUDE (records), unnest(records) AS fields,
        generate_subscripts(records, 1) AS record_no
    FROM ({_PARSED_FILES}) WHERE len(missing_headers) = 0)
WHERE len(fields) <= width"""

EXPORT_RECORDS = f"SELECT * EXCLUDE (arrived_at) FROM ({DELIVERED_RECORDS})"

EXPORT_AUDIT = f"""
SELECT file_id, file_name, deliveries,
    CASE WHEN width IS NULL THEN 'empty' WHEN len(missing_headers) > 0 THEN 'missing_headers'
        ELSE 'ok' END AS status,
    missing_headers,
    len(records) AS record_count,
    len([1 FOR fields IN records IF len(fields) < width]) AS short_records,
    len([1 FOR fields IN records IF len(fields) > width]) AS long_records
FROM ({_PARSED_FILES})"""

CLEAN_DELIVERED_SALES = _clean_lines(f"({DELIVERED_RECORDS})")

CLEAN_SALES = _clean_lines("raw_sales")

CSV_ROUND_TRIP_SALES = f"""
SELECT {null_if_missing("product")} AS product, quantity, unit_price, sale_date, {DERIVED_COLUMNS}
FROM sales_history"""

PARSED_LINES = f"""
SELECT line_id, product, quantity, unit, unit_price, sale_date FROM ({parse_lines("raw_sales")})"""

MISSING_VALUE_PROFILE = f"""
WITH fields AS (
    SELECT unnest(['product', 'quantity', 'unit', 'unit_price', 'sale_date']) AS column_name,
        unnest([producto, cant, unidad, valor_unitario, entrega_emision_gre]) AS field,
        unnest([product IS NULL, quantity IS NULL, unit IS NULL, unit_price IS NULL,
            sale_date IS NULL]) AS is_null
    FROM ({parse_lines("raw_sales")}))
SELECT column_name, count(*) AS row_count,
    count(*) FILTER ({null_if_missing("field")} IS NULL) AS absent,
    count(*) FILTER (is_null) - absent AS unreadable,
    absent + if(column_name = 'quantity', 0, unreadable) AS missing
FROM fields GROUP BY column_name"""

CLEANING_FUNNEL = f"""
WITH stages (stage_no, stage) AS (
    VALUES (0, 'read'), (1, 'missing_value'), (2, 'bad_quantity'), (3, 'outlier'),
        (4, 'rare_product'))
SELECT stage_no, stage, count(reason) AS removed,
    ((SELECT count(*) FROM raw_sales) - sum(count(reason)) OVER (ORDER BY stage_no))::BIGINT
        AS remaining
FROM stages LEFT JOIN ({validate_lines("raw_sales")}) ON reason = stage
GROUP BY stage_no, stage"""

REJECTED_LINES = f"""
SELECT line_id, producto, cant, unidad, valor_unitario, entrega_emision_gre, reason
FROM ({validate_lines("raw_sales")}) WHERE reason IS NOT NULL"""

QUANTITY_FENCES = f"""
WITH complete AS (FROM ({parse_lines("raw_sales")}) WHERE defect IS NULL)
SELECT *,
    (SELECT count(*) FROM complete WHERE quantity < lower_fence) AS lines_below,
    (SELECT count(*) FROM complete WHERE quantity > upper_fence) AS lines_above
FROM ({_compute_iqr_fences("complete")})"""

PRODUCT_CLEANING_LOSS = f"""
SELECT base_name AS product, count(*) AS line_count, count(defect) AS incomplete_lines,
    count(*) FILTER (own_reason = 'outlier') AS outlier_lines,
    count(*) FILTER (own_reason IS NULL) AS usable_lines,
    coalesce(sum(quantity * factor) FILTER (own_reason = 'outlier'), 0) AS outlier_units,
    coalesce(sum(quantity * factor) FILTER (own_reason IS NULL), 0) AS usable_units,
    usable_lines >= 15 AS is_kept
FROM ({validate_lines("raw_sales")}) WHERE base_name IS NOT NULL GROUP BY base_name"""

PACK_CLAUSES = f"""
SELECT producto, {extract_base_name("producto")} AS base_name, {_extract_pack_factor("producto", _PACK_CLAUSE_PATTERN)} AS factor,
    {_extract_pack_units("producto", _PACK_CLAUSE_PATTERN)} AS pack_units, line_count
FROM (SELECT producto, count(*) AS line_count FROM raw_sales GROUP BY producto)
WHERE producto NOT IN {NULL_MARKERS}"""

# DuckDB regexes do not support lookbehind, so word boundaries are marked with chr(1) and chr(2).
_WHOLE_WORD_CLAUSE_PATTERN = rf"(?i)\x01X\x02?[{WHITESPACE_CHARS}]*\x01?([0-9.,][0-9.,\x01\x02]*)[{WHITESPACE_CHARS}]*\x01?({UNIT_PATTERN})\x02"

WHOLE_WORD_PACK_CLAUSES = rf"""
WITH marked AS (
    SELECT producto, line_count, base_name AS default_name, factor AS default_factor,
        regexp_replace(producto, '([\p{{L}}\p{{Nd}}]+)', chr(1) || '\1' || chr(2), 'g') AS words,
        {_trim(f"regexp_replace(words, '{_WHOLE_WORD_CLAUSE_PATTERN}', '', 'g')")} AS bare,
        regexp_replace(bare, '\x01X\x02$|[\x01\x02]', '', 'g') AS unmarked
    FROM ({PACK_CLAUSES}))
SELECT producto, {_trim("unmarked")} AS base_name, {_extract_pack_factor("words", _WHOLE_WORD_CLAUSE_PATTERN)} AS factor,
    {_extract_pack_units("words", _WHOLE_WORD_CLAUSE_PATTERN)} AS pack_units, line_count,
    base_name <> default_name OR factor <> default_factor AS differs
FROM marked"""

NORMALIZED_PACKS = f"""
SELECT line_id, base_name AS product, sale_date, quantity AS packs, unit_price AS pack_price,
    factor, quantity * factor AS quantity, unit_price / nullif(factor, 0) AS unit_price
FROM ({validate_lines("raw_sales")}) WHERE defect IS NULL"""
