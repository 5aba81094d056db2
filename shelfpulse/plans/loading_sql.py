"""DuckDB reference SQL for the loading queries."""


def _money_error_sql(column: str) -> str:
    return rf"""CASE
        WHEN {column} IS NULL THEN 'not_null'
        WHEN NOT regexp_full_match({column}, ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN 'not_a_number'
        WHEN coalesce(abs(try_cast({column} AS DECIMAL(38, 2))) >= 1e8, true) THEN 'out_of_range'
    END"""


_QUANTITY_FAULT = """CASE
    WHEN quantity IS NULL THEN 'not_null'
    WHEN NOT regexp_full_match(quantity, ' *[+-]?[0-9]+ *') THEN 'not_a_number'
    WHEN try_cast(quantity AS INT) IS NULL THEN 'out_of_range'
END"""
_NAME_FAULT = (
    "CASE WHEN name IS NULL THEN 'not_null' WHEN length(name) > 255 THEN 'too_long' END"
)
_CATEGORY_FAULT = "CASE WHEN length(category) > 100 THEN 'too_long' END"


def _load_sql(intake: str, target_table: str, key: str, fault: str, values: str) -> str:
    return f"""
    WITH checked AS (SELECT DISTINCT *, {fault} AS fault FROM {intake}),
    judged AS (
        SELECT *, CASE
            WHEN fault IS NOT NULL THEN fault
            WHEN {key} IN (SELECT {key} FROM {target_table}) THEN 'duplicate'
            WHEN {key} IS NOT NULL AND line_id > min(line_id) OVER (PARTITION BY {key}, fault)
                THEN 'duplicate'
            ELSE 'loaded' END AS outcome
        FROM checked
    ),
    accepted AS (FROM judged WHERE outcome = 'loaded'),
    in_use AS (SELECT {key} FROM {target_table} UNION ALL SELECT {key} FROM accepted),
    loaded AS (
        SELECT line_id, coalesce(
            {key},
            (SELECT coalesce(max({key}), 0) FROM in_use)
                + row_number() OVER (PARTITION BY {key} ORDER BY line_id)
        ) AS {key}, {values}
        FROM accepted
    )
    FROM (SELECT line_id, outcome FROM judged) LEFT JOIN loaded USING (line_id)
    """


LOAD_PRODUCTS = _load_sql(
    "product_intake",
    "products",
    "product_id",
    fault=f"""CASE
        WHEN {_NAME_FAULT} IS NOT NULL THEN 'name'
        WHEN {_money_error_sql("base_price")} IS NOT NULL THEN 'base_price'
        WHEN {_CATEGORY_FAULT} IS NOT NULL THEN 'category'
    END""",
    values="name, try_cast(base_price AS DECIMAL(10, 2)) AS base_price, category",
)

LOAD_ORDERS = _load_sql(
    "order_intake",
    "source_orders",
    "order_id",
    fault=f"""CASE
        WHEN {_QUANTITY_FAULT} IS NOT NULL THEN 'quantity'
        WHEN {_money_error_sql("total_amount")} IS NOT NULL THEN 'total_amount'
        WHEN product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
            THEN 'product'
    END""",
    values="""product_id, try_cast(quantity AS INT) AS quantity,
        try_cast(total_amount AS DECIMAL(10, 2)) AS total_amount,
        coalesce(order_timestamp, TIMESTAMP '2025-03-08') AS order_timestamp""",
)

CHECK_COLUMN_RULES = f"""
FROM (
    SELECT 'product_intake' AS table_name, line_id, 'name' AS column_name,
           {_NAME_FAULT} AS rule, name AS bad_value
    FROM product_intake
    UNION SELECT 'product_intake', line_id, 'base_price', {_money_error_sql("base_price")}, base_price
    FROM product_intake
    UNION SELECT 'product_intake', line_id, 'category', {_CATEGORY_FAULT}, category
    FROM product_intake
    UNION SELECT 'order_intake', line_id, 'quantity', {_QUANTITY_FAULT}, quantity
    FROM order_intake
    UNION SELECT 'order_intake', line_id, 'total_amount', {_money_error_sql("total_amount")},
                 total_amount
    FROM order_intake
) WHERE rule IS NOT NULL
"""

CHECK_PRIMARY_KEYS = """
WITH ids AS (
    SELECT 'products' AS table_name, product_id AS key_id FROM products
    UNION ALL SELECT 'products', product_id FROM (SELECT DISTINCT * FROM product_intake)
    UNION ALL SELECT 'source_orders', order_id FROM source_orders
    UNION ALL SELECT 'source_orders', order_id FROM (SELECT DISTINCT * FROM order_intake)
)
SELECT table_name, key_id, NULL::TIMESTAMP AS key_timestamp, NULL::TIMESTAMP AS key_loaded_at,
       count(*) AS row_count, 'duplicate' AS violation
FROM ids WHERE key_id IS NOT NULL GROUP BY table_name, key_id HAVING count(*) > 1
UNION ALL
SELECT 'bronze_orders', order_id, order_timestamp, _loaded_at, count(*),
       CASE WHEN order_timestamp IS NULL THEN 'null_key' ELSE 'duplicate' END
FROM bronze_orders GROUP BY order_id, order_timestamp, _loaded_at
HAVING count(*) > 1 OR order_timestamp IS NULL
"""

CHECK_FOREIGN_KEYS = """
FROM (
    SELECT 'source_orders' AS table_name, order_id AS row_id, product_id FROM source_orders
    UNION SELECT 'order_intake', line_id, product_id FROM order_intake
) ANTI JOIN products USING (product_id)
WHERE product_id IS NOT NULL
"""
