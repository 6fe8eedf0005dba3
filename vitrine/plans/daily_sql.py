"""DuckDB reference SQL of the jobs in ``daily``, over the raw tables.

``main.vendas`` is the sales table as loaded first; a CTE named ``vendas``
stands for the sales after a later load, so the marts' own SQL applies to it."""

from vitrine.plans.builds_sql import CLIENTES_SEGMENTACAO_SQL, SILVER_VENDAS_SQL, VENDAS_TEMPORAIS_SQL

_DELTA = "SELECT * FROM main.vendas_lote WHERE data_venda > (SELECT max(data_venda) FROM main.vendas)"


def _after(delta: str, mart: str) -> str:
    return f"""(WITH vendas AS (
  SELECT * FROM main.vendas WHERE id_venda NOT IN (SELECT id_venda FROM ({delta}) WHERE id_venda IS NOT NULL)
  UNION ALL {delta})
SELECT * FROM ({mart}))"""


SEGMENT_MIGRATION_SQL = f"""
SELECT a.cliente_id, a.nome_cliente, a.estado,
       a.segmento_cliente AS segmento_anterior, b.segmento_cliente AS segmento_atual,
       a.receita_total AS receita_anterior, b.receita_total AS receita_atual
FROM ({CLIENTES_SEGMENTACAO_SQL}) a JOIN {_after(_DELTA, CLIENTES_SEGMENTACAO_SQL)} b
  ON a.cliente_id = b.cliente_id AND a.nome_cliente IS NOT DISTINCT FROM b.nome_cliente
 AND a.estado IS NOT DISTINCT FROM b.estado
WHERE a.segmento_cliente <> b.segmento_cliente
"""

LATE_SALES_BACKFILL_SQL = f"""
SELECT coalesce(a.data_venda, b.data_venda) AS data_venda, coalesce(a.hora_venda, b.hora_venda) AS hora_venda,
       a.receita_total AS receita_anterior, b.receita_total AS receita_atual,
       a.total_vendas AS vendas_anterior, b.total_vendas AS vendas_atual
FROM {_after(_DELTA, VENDAS_TEMPORAIS_SQL)} a
FULL JOIN {_after("SELECT * FROM main.vendas_lote", VENDAS_TEMPORAIS_SQL)} b
  ON coalesce(a.data_venda, DATE '1900-01-01') = coalesce(b.data_venda, DATE '1900-01-01')
 AND coalesce(a.hora_venda, -1) = coalesce(b.hora_venda, -1)
WHERE a.receita_total IS DISTINCT FROM b.receita_total OR a.total_vendas IS DISTINCT FROM b.total_vendas
"""

HOURLY_MART_REFRESH_SQL = f"SELECT * FROM {_after(_DELTA, VENDAS_TEMPORAIS_SQL)}"

TABLE_VERSION_DIFF_SQL = f"""
WITH a AS ({SILVER_VENDAS_SQL}), b AS (SELECT * FROM {_after(_DELTA, SILVER_VENDAS_SQL)}),
ids AS (SELECT id_venda FROM (FROM a EXCEPT ALL FROM b) UNION SELECT id_venda FROM (FROM b EXCEPT ALL FROM a)),
x AS (SELECT id_venda, count(*) AS n, sum(receita_total) AS r FROM a GROUP BY id_venda),
y AS (SELECT id_venda, count(*) AS n, sum(receita_total) AS r FROM b GROUP BY id_venda)
SELECT id_venda, CASE WHEN x.n IS NULL THEN 'incluida' WHEN y.n IS NULL THEN 'removida' ELSE 'alterada' END AS mudanca,
       coalesce(x.n, 0) AS linhas_anterior, coalesce(y.n, 0) AS linhas_atual,
       CAST(x.r AS DECIMAL(38,2)) AS receita_anterior, CAST(y.r AS DECIMAL(38,2)) AS receita_atual
FROM ids LEFT JOIN x USING (id_venda) LEFT JOIN y USING (id_venda)
"""
