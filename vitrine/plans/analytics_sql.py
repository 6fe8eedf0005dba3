"""Reference SQL (DuckDB dialect) for the analysis jobs (default parameters)."""

from vitrine.plans.builds_sql import CLIENTES_SEGMENTACAO_SQL, SILVER_VENDAS_SQL

_SV = f"WITH sv AS ({SILVER_VENDAS_SQL})"

TOP_PRODUCTS_BY_REVENUE_SQL = """
WITH per AS (
  SELECT id_produto, CAST(SUM(quantidade * preco_unitario) AS DECIMAL(38,2)) AS receita_total,
         CAST(SUM(quantidade) AS BIGINT) AS quantidade_total
  FROM vendas WHERE id_produto IS NOT NULL GROUP BY id_produto),
top AS (
  SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY receita_total DESC NULLS LAST, id_produto) AS INTEGER) AS posicao
  FROM per),
names AS (SELECT id_produto, MIN(nome_produto) AS nome_produto, MIN(categoria) AS categoria
          FROM produtos GROUP BY id_produto)
SELECT t.posicao, t.id_produto, n.nome_produto, n.categoria, t.receita_total, t.quantidade_total
FROM top t LEFT JOIN names n ON t.id_produto = n.id_produto
WHERE t.posicao <= 20
"""

UNSOLD_PRODUCTS_SQL = """
SELECT p.* FROM produtos p
WHERE NOT EXISTS (SELECT 1 FROM vendas v WHERE v.id_produto = p.id_produto)
"""

CUSTOMERS_WITHOUT_SALES_SQL = """
SELECT c.* FROM clientes c
WHERE NOT EXISTS (SELECT 1 FROM vendas v WHERE v.id_cliente = c.id_cliente)
"""

COMPETITOR_GAP_BY_CATEGORY_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY id_produto, nome_concorrente
                                 ORDER BY data_coleta DESC, preco_concorrente DESC NULLS LAST) AS rn
    FROM preco_competidores
    WHERE id_produto IS NOT NULL AND nome_concorrente IS NOT NULL AND data_coleta IS NOT NULL)
  WHERE rn = 1 AND preco_concorrente > 0),
pairs AS (
  SELECT p.categoria, l.nome_concorrente, p.preco_atual, l.preco_concorrente,
         (CAST(p.preco_atual AS DOUBLE) - CAST(l.preco_concorrente AS DOUBLE))
           / CAST(l.preco_concorrente AS DOUBLE) * 100 AS gap
  FROM latest l JOIN produtos p ON p.id_produto = l.id_produto WHERE p.preco_atual IS NOT NULL)
SELECT categoria, nome_concorrente, COUNT(*) AS pares, AVG(gap) AS dif_media_pct,
       COUNT(*) FILTER (WHERE preco_atual > preco_concorrente) AS mais_caro
FROM pairs GROUP BY categoria, nome_concorrente
"""

QUOTE_COVERAGE_BY_COMPETITOR_SQL = """
SELECT nome_concorrente, CAST(data_coleta AS DATE) AS data_coleta_date,
       COUNT(DISTINCT id_produto) AS produtos_cotados, COUNT(*) AS linhas,
       COUNT(*) FILTER (WHERE preco_concorrente IS NULL) AS precos_nulos
FROM preco_competidores GROUP BY nome_concorrente, CAST(data_coleta AS DATE)
"""

CUSTOMER_FIRST_PURCHASE_COHORTS_SQL = """
WITH firsts AS (
  SELECT id_cliente, MIN(data_venda) AS first FROM vendas
  WHERE id_cliente IS NOT NULL GROUP BY id_cliente HAVING MIN(data_venda) IS NOT NULL),
c AS (SELECT id_cliente, CAST(year(first) AS INTEGER) AS ano_coorte, CAST(month(first) AS INTEGER) AS mes_coorte
      FROM firsts),
sizes AS (SELECT ano_coorte, mes_coorte, COUNT(*) AS clientes FROM c GROUP BY ano_coorte, mes_coorte),
sales AS (
  SELECT c.ano_coorte, c.mes_coorte,
         CAST(SUM(v.quantidade * v.preco_unitario) AS DECIMAL(38,2)) AS receita_total,
         COUNT(DISTINCT v.id_venda) AS compras
  FROM vendas v JOIN c ON v.id_cliente = c.id_cliente GROUP BY c.ano_coorte, c.mes_coorte)
SELECT s.ano_coorte, s.mes_coorte, s.clientes, x.receita_total, COALESCE(x.compras, 0) AS compras
FROM sizes s LEFT JOIN sales x ON s.ano_coorte = x.ano_coorte AND s.mes_coorte = x.mes_coorte
"""

REVENUE_BY_CATEGORY_MONTH_SQL = f"""{_SV}
SELECT sv.ano_venda, sv.mes_venda, p.categoria,
       CAST(SUM(sv.receita_total) AS DECIMAL(38,2)) AS receita_total,
       CAST(SUM(sv.quantidade) AS BIGINT) AS quantidade_total,
       COUNT(DISTINCT sv.id_venda) AS total_vendas
FROM sv LEFT JOIN produtos p ON sv.id_produto = p.id_produto
GROUP BY sv.ano_venda, sv.mes_venda, p.categoria
"""

CHANNEL_MIX_BY_MONTH_SQL = f"""{_SV},
g AS (SELECT ano_venda, mes_venda, canal_venda, CAST(SUM(receita_total) AS DECIMAL(38,2)) AS receita_total,
             COUNT(*) AS linhas
      FROM sv GROUP BY ano_venda, mes_venda, canal_venda)
SELECT ano_venda, mes_venda, canal_venda, receita_total, linhas,
       CASE WHEN SUM(receita_total) OVER (PARTITION BY ano_venda, mes_venda) <> 0
            THEN CAST(receita_total AS DOUBLE)
                 / CAST(SUM(receita_total) OVER (PARTITION BY ano_venda, mes_venda) AS DOUBLE) END AS participacao
FROM g
"""

MONTHLY_REVENUE_GROWTH_SQL = f"""{_SV},
m AS (SELECT ano_venda, mes_venda, CAST(SUM(receita_total) AS DECIMAL(38,2)) AS receita,
             ano_venda * 12 + mes_venda - 1 AS idx
      FROM sv WHERE data_venda IS NOT NULL GROUP BY ano_venda, mes_venda)
SELECT m.ano_venda, m.mes_venda, m.receita, p.receita AS receita_anterior,
       CASE WHEN p.receita > 0
            THEN (CAST(m.receita AS DOUBLE) - CAST(p.receita AS DOUBLE)) / CAST(p.receita AS DOUBLE) * 100 END
         AS variacao_pct
FROM m LEFT JOIN m p ON p.idx = m.idx - 1
"""

WEEKDAY_HOUR_REVENUE_SQL = f"""{_SV}
SELECT dia_semana, hora_venda, CAST(SUM(receita_total) AS DECIMAL(38,2)) AS receita_total,
       COUNT(DISTINCT id_venda) AS total_vendas
FROM sv WHERE data_venda IS NOT NULL GROUP BY dia_semana, hora_venda
"""

APPROX_TOP_PRODUCTS_SQL = """
WITH per AS (SELECT id_produto, SUM(quantidade) AS q FROM vendas WHERE id_produto IS NOT NULL GROUP BY id_produto)
SELECT id_produto, CAST(q AS BIGINT) AS quantidade_aprox FROM per
WHERE q * 100 >= (SELECT SUM(q) FROM per)
"""

CUSTOMER_RFM_SQL = """
WITH c AS (
  SELECT id_cliente, MAX(CAST(data_venda AS DATE)) AS last_day, COUNT(DISTINCT id_venda) AS frequencia,
         CAST(SUM(quantidade * preco_unitario) AS DECIMAL(38,2)) AS monetario
  FROM vendas WHERE id_cliente IS NOT NULL GROUP BY id_cliente),
s AS (
  SELECT id_cliente,
         CAST(date_diff('day', last_day, (SELECT MAX(CAST(data_venda AS DATE)) + 1 FROM vendas)) AS INTEGER)
           AS recencia_dias,
         frequencia, monetario
  FROM c),
r AS (
  SELECT *,
         ROW_NUMBER() OVER (ORDER BY recencia_dias ASC NULLS LAST, id_cliente) AS rr,
         ROW_NUMBER() OVER (ORDER BY frequencia DESC, id_cliente) AS rf,
         ROW_NUMBER() OVER (ORDER BY monetario DESC NULLS LAST, id_cliente) AS rm,
         COUNT(*) OVER () AS n
  FROM s)
SELECT id_cliente, recencia_dias, frequencia, monetario,
       CAST(5 - (rr - 1) * 5 // n AS INTEGER) AS r_score,
       CAST(5 - (rf - 1) * 5 // n AS INTEGER) AS f_score,
       CAST(5 - (rm - 1) * 5 // n AS INTEGER) AS m_score,
       CAST(5 - (rr - 1) * 5 // n AS VARCHAR) || CAST(5 - (rf - 1) * 5 // n AS VARCHAR)
         || CAST(5 - (rm - 1) * 5 // n AS VARCHAR) AS rfm
FROM r
"""

PRICE_POSITION_AT_SALE_SQL = """
WITH q AS (
  SELECT *, LEAD(desde) OVER (PARTITION BY id_produto, nome_concorrente ORDER BY desde) AS ate
  FROM (SELECT id_produto, nome_concorrente, data_coleta AS desde, MAX(preco_concorrente) AS preco
        FROM preco_competidores
        WHERE nome_concorrente IS NOT NULL AND preco_concorrente IS NOT NULL AND data_coleta IS NOT NULL
        GROUP BY ALL)),
v AS (SELECT ROW_NUMBER() OVER () AS linha, * FROM vendas),
f AS (
  SELECT linha, MAX(preco) AS maior, MIN(preco) AS menor, SUM(preco) AS soma, COUNT(*) AS n
  FROM v JOIN q ON v.id_produto = q.id_produto AND data_venda >= desde AND (ate IS NULL OR data_venda < ate)
  GROUP BY linha)
SELECT id_produto,
       CASE WHEN n IS NULL THEN NULL WHEN preco_unitario > maior THEN 'MAIS_CARO_QUE_TODOS'
            WHEN preco_unitario < menor THEN 'MAIS_BARATO_QUE_TODOS' WHEN preco_unitario * n > soma THEN 'ACIMA_DA_MEDIA'
            WHEN preco_unitario * n < soma THEN 'ABAIXO_DA_MEDIA' ELSE 'NA_MEDIA' END AS classificacao_preco,
       COUNT(*) AS linhas, CAST(SUM(quantidade) AS BIGINT) AS quantidade_total,
       CAST(SUM(quantidade * preco_unitario) AS DECIMAL(38,2)) AS receita_total
FROM v LEFT JOIN f USING (linha)
GROUP BY 1, 2
"""

PURCHASE_SESSIONS_SQL = """
WITH v AS (
  SELECT *, data_venda - LAG(data_venda) OVER (PARTITION BY id_cliente ORDER BY data_venda) AS pausa
  FROM vendas WHERE id_cliente IS NOT NULL AND data_venda IS NOT NULL),
s AS (
  SELECT *, SUM(CASE WHEN pausa IS NULL OR pausa > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY id_cliente ORDER BY data_venda) AS sessao
  FROM v)
SELECT id_cliente, MIN(data_venda) AS inicio, MAX(data_venda) AS fim, COUNT(DISTINCT id_venda) AS total_vendas,
       CAST(SUM(quantidade) AS BIGINT) AS quantidade_total, CAST(SUM(quantidade * preco_unitario) AS DECIMAL(38,2)) AS receita_total
FROM s GROUP BY id_cliente, sessao
"""

TIME_TO_NEXT_PURCHASE_SQL = """
WITH d AS (SELECT DISTINCT id_cliente, CAST(data_venda AS DATE) AS dia FROM vendas WHERE id_cliente IS NOT NULL AND data_venda IS NOT NULL),
w AS (SELECT LEAD(dia) OVER (PARTITION BY id_cliente ORDER BY dia) AS volta, dia, (SELECT MAX(dia) FROM d) AS fim FROM d),
e AS (SELECT COALESCE(volta, fim) - dia AS dias, volta IS NOT NULL AS voltou FROM w),
r AS (SELECT dias, COUNT(*) AS retornos FROM e WHERE voltou GROUP BY dias),
n AS (SELECT r.*, (SELECT COUNT(*) FROM e WHERE e.dias >= r.dias) AS em_risco FROM r)
SELECT CAST(dias AS INTEGER) AS dias, em_risco, retornos, PRODUCT(1 - retornos / em_risco) OVER (ORDER BY dias) AS sem_retorno FROM n
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH c AS (SELECT DISTINCT id_cliente, id_produto FROM vendas WHERE id_cliente IS NOT NULL AND id_produto IS NOT NULL),
n AS (SELECT COUNT(DISTINCT id_cliente) AS n FROM c),
p AS (SELECT id_produto, COUNT(*) AS k FROM c GROUP BY id_produto),
j AS (SELECT a.id_produto AS a, b.id_produto AS b, COUNT(*) AS k
      FROM c a JOIN c b ON a.id_cliente = b.id_cliente AND a.id_produto < b.id_produto GROUP BY 1, 2)
SELECT j.a AS id_produto_a, j.b AS id_produto_b, j.k AS compradores, j.k / x.k AS confianca_ab, j.k / y.k AS confianca_ba,
       j.k * n.n / (x.k * y.k) AS lift
FROM j, n JOIN p x ON x.id_produto = j.a JOIN p y ON y.id_produto = j.b
WHERE 100 * j.k >= n.n
"""

VIP_CUSTOMERS_AT_RISK_SQL = f"""
WITH d AS (SELECT DISTINCT id_cliente, CAST(data_venda AS DATE) AS dia FROM vendas WHERE data_venda IS NOT NULL),
g AS (SELECT id_cliente, dia, dia - LAG(dia) OVER (PARTITION BY id_cliente ORDER BY dia) AS pausa FROM d),
h AS (SELECT id_cliente, (SELECT MAX(dia) FROM d) - MAX(dia) AS silencio, MAX(pausa) AS maior FROM g GROUP BY id_cliente)
SELECT cliente_id, nome_cliente, estado, receita_total, ultima_compra, CAST(silencio AS INTEGER) AS dias_sem_compra, CAST(maior AS INTEGER) AS maior_intervalo
FROM ({CLIENTES_SEGMENTACAO_SQL}) c JOIN h ON h.id_cliente = c.cliente_id
WHERE segmento_cliente = 'VIP' AND silencio > maior
"""
