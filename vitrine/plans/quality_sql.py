"""Reference SQL (DuckDB dialect) for the data-quality jobs.

The 129-test suite and the NULL counts are generated from the declared
column lists, one SELECT per test, so the SQL follows the declarations.
"""

from vitrine.functions.rules import CLASSES_PRECO, DIAS_SEMANA, FAIXAS_PRECO, SEGMENTOS
from vitrine.operators.layers import SILVER_VENDAS_COLUMNS
from vitrine.operators.marts import (
    CLIENTES_SEGMENTACAO_COLUMNS,
    PRECOS_COMPETITIVIDADE_COLUMNS,
    VENDAS_TEMPORAIS_COLUMNS,
)
from vitrine.plans.builds_sql import (
    CLIENTES_SEGMENTACAO_SQL,
    SILVER_PRECO_COMPETIDORES_SQL,
    SILVER_PRODUTOS_SQL,
    SILVER_VENDAS_SQL,
    VENDAS_TEMPORAIS_SQL,
)
from vitrine.sources.schemas import CANAIS_VALIDOS, RAW_KEYS, RAW_TABLES


def _in_list(values) -> str:
    return ", ".join("'" + v + "'" for v in values)


NULL_VALUE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
    f"COUNT(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM {t}"
    for t, schema in RAW_TABLES.items()
    for c in schema.fieldNames()
)

DUPLICATE_KEY_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {k} AS key_value, COUNT(*) AS row_count FROM {t} "
    f"WHERE {k} IS NOT NULL GROUP BY {k} HAVING COUNT(*) > 1"
    for t, k in RAW_KEYS.items()
)

CHANNEL_VALUE_VIOLATIONS_SQL = f"""
SELECT canal_venda, COUNT(*) AS row_count FROM vendas
WHERE canal_venda IS NOT NULL AND canal_venda NOT IN ({_in_list(CANAIS_VALIDOS)})
GROUP BY canal_venda
"""


def _orphans(child: str, col: str, parent: str) -> str:
    return (
        f"SELECT x.* FROM {child} x WHERE x.{col} IS NOT NULL "
        f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{col} = x.{col})"
    )


ORPHAN_SALES_CUSTOMERS_SQL = _orphans("vendas", "id_cliente", "clientes")
ORPHAN_SALES_PRODUCTS_SQL = _orphans("vendas", "id_produto", "produtos")
ORPHAN_QUOTES_PRODUCTS_SQL = _orphans("preco_competidores", "id_produto", "produtos")

_NULL_RULES = ",\n".join(
    f"CASE WHEN v.{c} IS NULL THEN 'null_{c}' END" for c in RAW_TABLES["vendas"].fieldNames()
)

SALES_ROW_VALIDATION_SQL = f"""
WITH rep AS (SELECT id_venda FROM vendas WHERE id_venda IS NOT NULL GROUP BY id_venda HAVING COUNT(*) > 1),
f AS (
  SELECT v.*, list_sort(list_filter([
    {_NULL_RULES},
    CASE WHEN v.canal_venda IS NOT NULL AND v.canal_venda NOT IN ({_in_list(CANAIS_VALIDOS)})
         THEN 'canal_invalido' END,
    CASE WHEN v.id_cliente IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM clientes c WHERE c.id_cliente = v.id_cliente)
         THEN 'cliente_desconhecido' END,
    CASE WHEN v.id_produto IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM produtos p WHERE p.id_produto = v.id_produto)
         THEN 'produto_desconhecido' END,
    CASE WHEN v.id_venda IN (SELECT id_venda FROM rep) THEN 'id_repetido' END
  ], lambda x: x IS NOT NULL)) AS falhas
  FROM vendas v)
SELECT * FROM f WHERE len(falhas) > 0
"""

SOURCE_FRESHNESS_SQL = """
WITH m AS (
  SELECT 'vendas' AS table_name, MAX(data_venda) AS max_loaded_at, 6 AS w, 24 AS e FROM vendas
  UNION ALL SELECT 'clientes', MAX(data_cadastro), 24, 72 FROM clientes
  UNION ALL SELECT 'produtos', MAX(data_criacao), 24, 72 FROM produtos
  UNION ALL SELECT 'preco_competidores', MAX(data_coleta), 12, 48 FROM preco_competidores),
a AS (SELECT *, CAST(date_diff('second', max_loaded_at, TIMESTAMP '2025-07-01 06:00:00') AS BIGINT) AS age_seconds
      FROM m)
SELECT table_name, max_loaded_at, age_seconds,
       CASE WHEN max_loaded_at IS NULL THEN 'error' WHEN age_seconds > e * 3600 THEN 'error'
            WHEN age_seconds > w * 3600 THEN 'warn' ELSE 'pass' END AS status
FROM a
"""

# Tables of the test suite with their declared columns.
_SUITE_TABLES = {
    **{t: s.fieldNames() for t, s in RAW_TABLES.items()},
    **{"bronze_" + t: s.fieldNames() for t, s in RAW_TABLES.items()},
    "silver_vendas": SILVER_VENDAS_COLUMNS,
    "silver_clientes": RAW_TABLES["clientes"].fieldNames(),
    "silver_produtos": RAW_TABLES["produtos"].fieldNames() + ["faixa_preco"],
    "silver_preco_competidores": RAW_TABLES["preco_competidores"].fieldNames() + ["data_coleta_date"],
    "vendas_temporais": VENDAS_TEMPORAIS_COLUMNS,
    "clientes_segmentacao": CLIENTES_SEGMENTACAO_COLUMNS,
    "precos_competitividade": [
        c for c in PRECOS_COMPETITIVIDADE_COLUMNS
        if c not in ("diferenca_percentual_vs_media", "diferenca_percentual_vs_minimo")
    ],
}

_SUITE_CTES = f"""
WITH bronze_vendas AS (SELECT * FROM vendas), bronze_clientes AS (SELECT * FROM clientes),
bronze_produtos AS (SELECT * FROM produtos), bronze_preco_competidores AS (SELECT * FROM preco_competidores),
silver_vendas AS ({SILVER_VENDAS_SQL}), silver_clientes AS (SELECT * FROM clientes),
silver_produtos AS ({SILVER_PRODUTOS_SQL}), silver_preco_competidores AS ({SILVER_PRECO_COMPETIDORES_SQL}),
vendas_temporais AS ({VENDAS_TEMPORAIS_SQL}), clientes_segmentacao AS ({CLIENTES_SEGMENTACAO_SQL}),
"""


def _suite_selects() -> list[str]:
    out = []
    for t, cols in _SUITE_TABLES.items():
        for c in cols:
            out.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'not_null' AS \"check\", "
                       f"COUNT(*) FILTER (WHERE {c} IS NULL) AS failures FROM {t}")
    uniques = [(p + t, k) for p in ("", "bronze_", "silver_") for t, k in RAW_KEYS.items()]
    uniques += [("clientes_segmentacao", "cliente_id"), ("precos_competitividade", "produto_id")]
    for t, c in uniques:
        out.append(f"SELECT '{t}', '{c}', 'unique', (SELECT COUNT(*) FROM (SELECT {c} FROM {t} "
                   f"WHERE {c} IS NOT NULL GROUP BY {c} HAVING COUNT(*) > 1))")
    accepted = [
        ("vendas", "canal_venda", CANAIS_VALIDOS),
        ("bronze_vendas", "canal_venda", CANAIS_VALIDOS),
        ("silver_vendas", "canal_venda", CANAIS_VALIDOS),
        ("silver_produtos", "faixa_preco", FAIXAS_PRECO),
        ("vendas_temporais", "dia_semana_nome", DIAS_SEMANA),
        ("clientes_segmentacao", "segmento_cliente", SEGMENTOS),
        ("precos_competitividade", "classificacao_preco", CLASSES_PRECO),
    ]
    for t, c, values in accepted:
        out.append(f"SELECT '{t}', '{c}', 'accepted_values', COUNT(DISTINCT {c}) FILTER "
                   f"(WHERE {c} IS NOT NULL AND {c} NOT IN ({_in_list(values)})) FROM {t}")
    relations = [
        ("silver_vendas", "id_cliente", "silver_clientes"),
        ("silver_vendas", "id_produto", "silver_produtos"),
        ("silver_preco_competidores", "id_produto", "silver_produtos"),
    ]
    for child, col, parent in relations:
        out.append(f"SELECT '{child}', '{col}', 'relationships', COUNT(*) FROM {child} x WHERE x.{col} IS NOT NULL "
                   f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{col} = x.{col})")
    return out


QUALITY_TEST_SUITE_SQL = (
    _SUITE_CTES
    + "tests AS (\n"
    + "\nUNION ALL\n".join(_suite_selects())
    + """)
SELECT table_name, column_name, "check", CAST(failures AS BIGINT) AS failures,
       CASE WHEN table_name = 'silver_vendas' AND column_name = 'id_produto' AND "check" = 'relationships'
            THEN 'warn' ELSE 'error' END AS severity,
       CASE WHEN failures = 0 THEN 'pass'
            WHEN table_name = 'silver_vendas' AND column_name = 'id_produto' AND "check" = 'relationships'
            THEN 'warn' ELSE 'error' END AS status
FROM tests
"""
)

QUARANTINE_SUMMARY_SQL = f"""
SELECT regra, CAST(year(data_venda) AS INT) AS ano_venda, CAST(month(data_venda) AS INT) AS mes_venda, count(*) AS linhas
FROM (SELECT unnest(falhas) AS regra, data_venda FROM ({SALES_ROW_VALIDATION_SQL}))
GROUP BY ALL
"""
