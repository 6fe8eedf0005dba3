"""Reference SQL (DuckDB dialect) for the build jobs, used by the tests.

Each constant states what a job returns, over the raw tables registered as
views under their own names (vendas, clientes, produtos, preco_competidores,
vendas_lote). Means are written as CAST(SUM(x) AS DOUBLE) / COUNT(x), the
same exact-sum-then-divide rule the jobs use.
"""

SILVER_VENDAS_TEMPLATE = """
SELECT id_venda, id_cliente, id_produto, quantidade, preco_unitario AS preco_venda, data_venda,
       canal_venda, CAST(quantidade * preco_unitario AS DECIMAL(29,2)) AS receita_total,
       CAST(data_venda AS DATE) AS data_venda_date,
       CAST(year(data_venda) AS INTEGER) AS ano_venda,
       CAST(month(data_venda) AS INTEGER) AS mes_venda,
       CAST(day(data_venda) AS INTEGER) AS dia_venda,
       CAST(dayofweek(data_venda) AS INTEGER) AS dia_semana,
       CAST(hour(data_venda) AS INTEGER) AS hora_venda
FROM {source}
"""


def silver_vendas_sql(source: str = "vendas") -> str:
    """silver_vendas over a sales relation (a table name or a subquery)."""
    return SILVER_VENDAS_TEMPLATE.format(source=source)


SILVER_VENDAS_SQL = silver_vendas_sql()

SILVER_PRODUTOS_SQL = """
SELECT *, CASE WHEN preco_atual > 1000 THEN 'PREMIUM' WHEN preco_atual > 500 THEN 'MEDIO'
               ELSE 'BASICO' END AS faixa_preco
FROM produtos
"""

SILVER_PRECO_COMPETIDORES_SQL = """
SELECT *, CAST(data_coleta AS DATE) AS data_coleta_date FROM preco_competidores
"""

RECEITA_POR_CLIENTE_SQL = f"""
WITH sv AS ({SILVER_VENDAS_SQL}),
j AS (SELECT sv.*, c.nome_cliente, c.estado FROM sv LEFT JOIN clientes c ON sv.id_cliente = c.id_cliente)
SELECT id_cliente, nome_cliente, estado,
       CAST(SUM(receita_total) AS DECIMAL(38,2)) AS receita_total,
       COUNT(DISTINCT id_venda) AS total_compras,
       CAST(SUM(receita_total) AS DOUBLE) / NULLIF(COUNT(receita_total), 0) AS ticket_medio,
       MIN(data_venda_date) AS primeira_compra, MAX(data_venda_date) AS ultima_compra
FROM j GROUP BY id_cliente, nome_cliente, estado
"""

VENDAS_POR_PRODUTO_SQL = """
SELECT id_produto, CAST(SUM(quantidade * preco_unitario) AS DECIMAL(38,2)) AS receita_total,
       CAST(SUM(quantidade) AS BIGINT) AS quantidade_total
FROM vendas GROUP BY id_produto
"""

VENDAS_TEMPORAIS_TEMPLATE = """
WITH sv AS ({silver})
SELECT data_venda_date AS data_venda,
       CAST(year(data_venda_date) AS INTEGER) AS ano_venda,
       CAST(month(data_venda_date) AS INTEGER) AS mes_venda,
       CAST(day(data_venda_date) AS INTEGER) AS dia_venda,
       CASE dayofweek(data_venda_date) WHEN 0 THEN 'Domingo' WHEN 1 THEN 'Segunda' WHEN 2 THEN 'Terca'
            WHEN 3 THEN 'Quarta' WHEN 4 THEN 'Quinta' WHEN 5 THEN 'Sexta' WHEN 6 THEN 'Sabado' END
         AS dia_semana_nome,
       hora_venda,
       CAST(SUM(receita_total) AS DECIMAL(38,2)) AS receita_total,
       CAST(SUM(quantidade) AS BIGINT) AS quantidade_total,
       COUNT(DISTINCT id_venda) AS total_vendas,
       COUNT(DISTINCT id_cliente) AS total_clientes_unicos,
       CAST(SUM(receita_total) AS DOUBLE) / NULLIF(COUNT(receita_total), 0) AS ticket_medio
FROM sv GROUP BY data_venda_date, hora_venda
"""


def vendas_temporais_sql(source: str = "vendas") -> str:
    """The hourly mart over a sales relation."""
    return VENDAS_TEMPORAIS_TEMPLATE.format(silver=silver_vendas_sql(source))


VENDAS_TEMPORAIS_SQL = vendas_temporais_sql()

CLIENTES_SEGMENTACAO_SQL = f"""
WITH r AS ({RECEITA_POR_CLIENTE_SQL})
SELECT id_cliente AS cliente_id, nome_cliente, estado, receita_total, total_compras, ticket_medio,
       primeira_compra, ultima_compra,
       CASE WHEN receita_total >= 10000 THEN 'VIP' WHEN receita_total >= 5000 THEN 'TOP_TIER'
            ELSE 'REGULAR' END AS segmento_cliente,
       ROW_NUMBER() OVER (ORDER BY receita_total DESC NULLS FIRST, id_cliente ASC NULLS FIRST,
                          estado ASC NULLS FIRST, nome_cliente ASC NULLS FIRST) AS ranking_receita
FROM r
"""

# The pricing mart itself is given to queries over it, as table precos_competitividade.
MEDALLION_ROW_COUNTS_SQL = f"""
SELECT 'silver' AS layer, 'silver_vendas' AS table_name, COUNT(*) AS row_count FROM vendas
UNION ALL SELECT 'silver', 'silver_clientes', COUNT(*) FROM clientes
UNION ALL SELECT 'silver', 'silver_produtos', COUNT(*) FROM produtos
UNION ALL SELECT 'silver', 'silver_preco_competidores', COUNT(*) FROM preco_competidores
UNION ALL SELECT 'gold', 'vendas_temporais', COUNT(*) FROM ({VENDAS_TEMPORAIS_SQL})
UNION ALL SELECT 'gold', 'clientes_segmentacao', COUNT(*) FROM ({RECEITA_POR_CLIENTE_SQL})
UNION ALL SELECT 'gold', 'precos_competitividade', COUNT(*) FROM precos_competitividade
"""
