"""Dashboard pages and the daily report served from the stored marts."""

import json
from vitrine.plans.dashboard import dashboard_refresh
from vitrine.plans.report import daily_report_run


def test_dashboard_pages_hold_every_panel(spark, data_dir):
    rows = dashboard_refresh(spark, f"{data_dir}/sf0.001", month=11, segment="VIP").collect()
    panels = {(r.pagina, r.painel) for r in rows}
    assert ("vendas", "receita_por_dia") in panels and ("precos", "alertas_preco") in panels
    cards = [json.loads(r.conteudo) for r in rows if r.painel == "indicadores"]
    assert len(cards) == 12 and all(c["valor"] for c in cards)
    detail = [json.loads(r.conteudo) for r in rows if r.painel == "detalhe_clientes"]
    assert detail and {d["segmento_cliente"] for d in detail} == {"VIP"}
    days = [json.loads(r.conteudo)["data_venda"] for r in rows if r.painel == "receita_por_dia"]
    assert days and all(d[5:7] == "11" for d in days)


def test_daily_report_keeps_section_order(spark, data_dir):
    rows = sorted(daily_report_run(spark, f"{data_dir}/sf0.001", report_date="2025-07-01").collect(),
                  key=lambda r: r.ordem)
    sections = [r.secao for r in rows]
    assert sections[0] == "vendas_recentes" and sections[-1] == "produtos_criticos"
    assert sections.count("vendas_recentes") == 7 and [r.ordem for r in rows] == list(range(1, len(rows) + 1))
