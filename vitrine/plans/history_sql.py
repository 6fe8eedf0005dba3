"""Reference SQL (DuckDB dialect) for incremental loads and streams."""

from vitrine.plans.builds_sql import silver_vendas_sql, vendas_temporais_sql

_MARK = "(SELECT MAX(data_venda) FROM vendas)"

INCREMENTAL_DELTA_ROWS_SQL = f"""
SELECT * FROM vendas_lote WHERE {_MARK} IS NULL OR data_venda > {_MARK}
"""

INCREMENTAL_SKIPPED_ROWS_SQL = f"""
SELECT *, CASE WHEN data_venda IS NULL THEN 'sem_data' ELSE 'tardia' END AS motivo
FROM vendas_lote WHERE data_venda IS NULL OR data_venda <= {_MARK}
"""

# Stored rows whose id is not in the delta, plus every delta row, in silver form.
SILVER_SALES_INCREMENTAL_LOAD_SQL = silver_vendas_sql(
    f"""(
  WITH delta AS ({INCREMENTAL_DELTA_ROWS_SQL})
  SELECT * FROM vendas v WHERE NOT EXISTS (SELECT 1 FROM delta d WHERE d.id_venda = v.id_venda)
  UNION ALL
  SELECT * FROM delta)"""
)

HOURLY_SALES_STREAM_SQL = vendas_temporais_sql("(SELECT * FROM vendas UNION ALL SELECT * FROM vendas_lote)")

QUOTE_STREAM_LATEST_SQL = """
SELECT id_produto, nome_concorrente, preco_concorrente, data_coleta FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY id_produto, nome_concorrente
                               ORDER BY data_coleta DESC, preco_concorrente DESC NULLS LAST) AS rn
  FROM preco_competidores
  WHERE id_produto IS NOT NULL AND nome_concorrente IS NOT NULL AND data_coleta IS NOT NULL)
WHERE rn = 1
"""
