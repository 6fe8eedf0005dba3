"""Reference SQL (DuckDB dialect) for the dashboard jobs, at default filters
(all months, all categories, segment 'Todos', top 10)."""

from vitrine.plans.builds_sql import CLIENTES_SEGMENTACAO_SQL, VENDAS_TEMPORAIS_SQL

_VT = f"WITH vt AS ({VENDAS_TEMPORAIS_SQL})"
_CS = f"WITH cs AS ({CLIENTES_SEGMENTACAO_SQL})"
_PC = f"WITH pc AS (SELECT * FROM precos_competitividade)"

SALES_MONTHS_SQL = f"""{_VT}
SELECT DISTINCT mes_venda,
       ['Jan','Fev','Mar','Abr','Mai','Jun','Jul','Ago','Set','Out','Nov','Dez'][mes_venda] AS rotulo
FROM vt WHERE mes_venda IS NOT NULL
"""

SALES_KPIS_SQL = f"""{_VT},
d AS (SELECT data_venda, SUM(receita_total) AS r, SUM(total_vendas) AS v, MAX(total_clientes_unicos) AS c
      FROM vt GROUP BY data_venda)
SELECT CAST(COALESCE(SUM(r), 0) AS DECIMAL(38,2)) AS receita,
       CAST(COALESCE(SUM(v), 0) AS BIGINT) AS vendas,
       CASE WHEN COALESCE(SUM(v), 0) = 0 THEN 0.0
            ELSE CAST(SUM(r) AS DOUBLE) / CAST(SUM(v) AS DOUBLE) END AS ticket,
       CAST(COALESCE(SUM(CASE WHEN data_venda IS NOT NULL THEN c END), 0) AS BIGINT) AS clientes
FROM d
"""

REVENUE_BY_DAY_SQL = f"""{_VT}
SELECT data_venda, CAST(COALESCE(SUM(receita_total), 0) AS DECIMAL(38,2)) AS receita_total
FROM vt WHERE data_venda IS NOT NULL GROUP BY data_venda
"""

REVENUE_BY_WEEKDAY_SQL = f"""{_VT}
SELECT dia_semana_nome,
       CAST(list_position(['Segunda','Terca','Quarta','Quinta','Sexta','Sabado','Domingo'], dia_semana_nome)
            AS INTEGER) AS posicao,
       CAST(COALESCE(SUM(receita_total), 0) AS DECIMAL(38,2)) AS receita_total
FROM vt WHERE dia_semana_nome IS NOT NULL GROUP BY dia_semana_nome
"""

SALES_BY_HOUR_SQL = f"""{_VT}
SELECT hora_venda, CAST(COALESCE(SUM(total_vendas), 0) AS BIGINT) AS total_vendas
FROM vt WHERE hora_venda IS NOT NULL GROUP BY hora_venda
"""

CUSTOMER_KPIS_SQL = f"""{_CS}
SELECT COUNT(*) AS total,
       COUNT(*) FILTER (WHERE segmento_cliente = 'VIP') AS n_vip,
       CAST(COALESCE(SUM(receita_total) FILTER (WHERE segmento_cliente = 'VIP'), 0) AS DECIMAL(38,2)) AS rec_vip,
       AVG(ticket_medio) AS ticket_med
FROM cs
"""

CUSTOMERS_BY_SEGMENT_SQL = f"""{_CS}
SELECT segmento_cliente, COUNT(*) AS total FROM cs GROUP BY segmento_cliente
"""

REVENUE_BY_SEGMENT_SQL = f"""{_CS}
SELECT segmento_cliente, CAST(COALESCE(SUM(receita_total), 0) AS DECIMAL(38,2)) AS receita_total
FROM cs GROUP BY segmento_cliente
"""

TOP_CUSTOMERS_SQL = f"""{_CS}
SELECT * FROM cs WHERE ranking_receita <= 10
"""

CUSTOMERS_BY_STATE_SQL = f"""{_CS}
SELECT estado, COUNT(*) AS total FROM cs WHERE estado IS NOT NULL GROUP BY estado
"""

CUSTOMER_DETAIL_SQL = f"""{_CS}
SELECT * FROM cs
"""

PRICING_CATEGORIES_SQL = f"""{_PC}
SELECT DISTINCT categoria FROM pc WHERE categoria IS NOT NULL
"""

PRICING_KPIS_SQL = f"""{_PC}
SELECT COUNT(*) AS total_prod,
       COUNT(*) FILTER (WHERE classificacao_preco = 'MAIS_CARO_QUE_TODOS') AS n_caros,
       COUNT(*) FILTER (WHERE classificacao_preco = 'MAIS_BARATO_QUE_TODOS') AS n_baratos,
       AVG(diferenca_percentual_vs_media) AS dif_med
FROM pc
"""

PRODUCTS_BY_POSITION_SQL = f"""{_PC}
SELECT classificacao_preco, COUNT(*) AS total FROM pc GROUP BY classificacao_preco
"""

PRICE_GAP_BY_CATEGORY_SQL = f"""{_PC}
SELECT categoria, AVG(diferenca_percentual_vs_media) AS dif_media
FROM pc WHERE categoria IS NOT NULL GROUP BY categoria
"""

PRICE_GAP_VS_VOLUME_SQL = f"""{_PC}
SELECT produto_id, nome_produto, categoria, nosso_preco, classificacao_preco, diferenca_percentual_vs_media,
       quantidade_total,
       CAST(CASE WHEN receita_total < 1 THEN 1 ELSE receita_total END AS DECIMAL(38,2)) AS tamanho
FROM pc
"""

PRICE_ALERTS_SQL = f"""{_PC}
SELECT produto_id, nome_produto, categoria, nosso_preco, preco_maximo_concorrentes,
       diferenca_percentual_vs_media
FROM pc WHERE classificacao_preco = 'MAIS_CARO_QUE_TODOS'
"""


def _money(col: str) -> str:
    return (
        f"'R$ ' || replace(replace(replace(format('{{:,.2f}}', {col}), ',', '_'), '.', ','), '_', '.')"
    )


DISPLAY_FORMATTING_SQL = f"""{_PC}
SELECT produto_id, nome_produto, categoria, marca, nosso_preco,
       {_money('nosso_preco')} AS preco_fmt,
       {_money('receita_total')} AS receita_fmt,
       replace(format('{{:,d}}', CAST(trunc(quantidade_total) AS BIGINT)), ',', '.') AS quantidade_fmt,
       CASE WHEN diferenca_percentual_vs_media IS NULL THEN NULL
            ELSE (CASE WHEN diferenca_percentual_vs_media > 0 THEN '+' ELSE '' END)
                 || format('{{:.1f}}', diferenca_percentual_vs_media) || '%' END AS gap_fmt
FROM pc
"""
