"""Reference SQL (DuckDB dialect) for the daily report sections."""

from vitrine.plans.builds_sql import CLIENTES_SEGMENTACAO_SQL, VENDAS_TEMPORAIS_SQL

REPORT_RECENT_SALES_SQL = f"""
WITH vt AS ({VENDAS_TEMPORAIS_SQL})
SELECT data_venda, dia_semana_nome,
       CAST(SUM(receita_total) AS DECIMAL(38,2)) AS receita,
       CAST(SUM(total_vendas) AS BIGINT) AS vendas,
       CAST(SUM(total_clientes_unicos) AS BIGINT) AS clientes,
       AVG(ticket_medio) AS ticket_medio
FROM vt GROUP BY data_venda, dia_semana_nome
ORDER BY data_venda DESC NULLS FIRST
LIMIT 7
"""

REPORT_SEGMENTS_SQL = f"""
WITH cs AS ({CLIENTES_SEGMENTACAO_SQL})
SELECT segmento_cliente, COUNT(*) AS total_clientes,
       CAST(SUM(receita_total) AS DECIMAL(38,2)) AS receita_total,
       AVG(ticket_medio) AS ticket_medio_avg, AVG(CAST(total_compras AS DOUBLE)) AS compras_avg
FROM cs GROUP BY segmento_cliente
"""

REPORT_PRICE_POSITIONS_SQL = f"""
WITH pc AS (SELECT * FROM precos_competitividade)
SELECT classificacao_preco, COUNT(*) AS total_produtos, AVG(diferenca_percentual_vs_media) AS dif_media_pct,
       CAST(SUM(receita_total) AS DECIMAL(38,2)) AS receita_impactada
FROM pc GROUP BY classificacao_preco
"""

REPORT_CRITICAL_PRODUCTS_SQL = f"""
WITH pc AS (SELECT * FROM precos_competitividade)
SELECT nome_produto, categoria, nosso_preco, preco_medio_concorrentes, diferenca_percentual_vs_media,
       receita_total
FROM pc WHERE classificacao_preco = 'MAIS_CARO_QUE_TODOS'
ORDER BY diferenca_percentual_vs_media DESC NULLS FIRST, produto_id ASC NULLS FIRST,
         nosso_preco ASC NULLS FIRST, nome_produto ASC NULLS FIRST
LIMIT 10
"""
