"""Invoice analytics jobs against reference SQL, plus plan and edge checks."""

from __future__ import annotations

import pytest

from fiscalflow.plans import invoices as P
from tests.oracle import assert_same_rows, duck

PAIRS = [
    (P.count_invoices, P.COUNT_INVOICES_SQL),
    (P.revenue_by_state, P.REVENUE_BY_STATE_SQL),
    (P.top_states, P.TOP_STATES_SQL),
    (P.count_invoice_items, P.COUNT_INVOICE_ITEMS_SQL),
    (P.latest_invoice_events, P.LATEST_INVOICE_EVENTS_SQL),
    (P.monthly_revenue_by_state, P.MONTHLY_REVENUE_BY_STATE_SQL),
    (P.interstate_flows, P.INTERSTATE_FLOWS_SQL),
    (P.top_issuers, P.TOP_ISSUERS_SQL),
    (P.revenue_by_ncm, P.REVENUE_BY_NCM_SQL),
    (P.cfop_summary, P.CFOP_SUMMARY_SQL),
    (P.header_item_reconciliation, P.HEADER_ITEM_RECONCILIATION_SQL),
    (P.join_headers_items, P.JOIN_HEADERS_ITEMS_SQL),
    (P.avg_item_value_by_city, P.AVG_ITEM_VALUE_BY_CITY_SQL),
    (P.filter_text, P.FILTER_TEXT_SQL),
    (P.route_files, P.ROUTE_FILES_SQL),
    (P.load_invoice_headers, P.LOAD_INVOICE_HEADERS_SQL),
    (P.load_invoice_items, P.LOAD_INVOICE_ITEMS_SQL),
    (P.invalid_issuer_cnpjs, P.INVALID_ISSUER_CNPJS_SQL),
    (P.cancelled_share_by_state, P.CANCELLED_SHARE_BY_STATE_SQL),
    (P.issuer_revenue_growth, P.ISSUER_REVENUE_GROWTH_SQL),
    (P.invoice_event_history, P.INVOICE_EVENT_HISTORY_SQL),
    (P.issuer_ncm_mix, P.ISSUER_NCM_MIX_SQL),
    (P.supplier_concentration, P.SUPPLIER_CONCENTRATION_SQL),
    (P.reexport_changes, P.REEXPORT_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, sf001, odd, job, sql, folder):
    data_dir = sf001 if folder == "sf0.01" else odd
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_rank_window(spark, sf001, odd, folder):
    """Each quantile is a present value whose rank is within 0.01 * n of ceil(q * n)."""
    import math

    data_dir = sf001 if folder == "sf0.01" else odd
    cur = P.latest_invoice_events(spark, data_dir).filter("NOT cancelada AND valor_nota_fiscal IS NOT NULL")
    values: dict = {}
    for r in cur.collect():
        values.setdefault(r.uf_emitente, []).append(r.valor_nota_fiscal)
    got = {r.uf_emitente: r for r in P.invoice_value_quantiles(spark, data_dir).collect()}
    assert got.keys() == values.keys()
    for state, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[state].n == n
        for q, v in ((0.5, got[state].mediana), (0.9, got[state].p90)):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (state, q, v)
            slack = 0 if n <= 100 else 0.01 * n
            assert min(abs(r - exact) for r in ranks) <= slack, (state, q, v, exact)


def test_distinct_issuers_within_bound(spark, sf001):
    from pyspark.sql import functions as F

    items = P.items(spark, sf001)
    exact = {r[0]: r[1] for r in items.groupBy("uf_emitente").agg(F.countDistinct("cpf_cnpj_emitente")).collect()}
    for r in P.distinct_issuers_approx(spark, sf001).collect():
        e = exact[r.uf_emitente]
        assert r.emitentes == e if e <= 10 else abs(r.emitentes - e) <= 0.05 * e


def test_item_price_outliers(spark, sf001):
    """Quartiles lie within 1% of their exact rank; flagged lines are exactly those outside the fences."""
    import math
    import re
    from decimal import Decimal

    out = P.item_price_outliers(spark, sf001).collect()
    lines = {}
    for r in P.items(spark, sf001).collect():
        v = r.valor_unitario
        if v is not None and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v):
            lines[(r.chave_acesso, r.numero_produto)] = (r.codigo_ncm_sh, Decimal(v).quantize(Decimal("1e-10")))
    per_code: dict = {}
    for code, price in lines.values():
        per_code.setdefault(code, []).append(price)
    bounds = {}
    for r in out:
        bounds[r.codigo_ncm_sh] = (r.q1, r.q3, r.limite_inferior, r.limite_superior)
    for code, (q1, q3, lo, hi) in bounds.items():
        vals = sorted(per_code[code])
        n = len(vals)
        for q, v in ((0.25, q1), (0.75, q3)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= max(1, 0.01 * n)
        flagged = {(r.chave_acesso, r.numero_produto) for r in out if r.codigo_ncm_sh == code}
        expected = {k for k, (c, p) in lines.items() if c == code and (p < lo or p > hi)}
        assert flagged == expected
