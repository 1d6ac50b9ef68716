"""Invoice analytics jobs over a folder of exported header and item tables.

Each job takes ``(spark, data_dir)``: ``data_dir`` holds ``nf_headers`` and
``nf_items`` as Parquet, one row per exported CSV line, all text.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalflow.operators import invoices as inv
from fiscalflow.operators import ncm, quality, sharing
from fiscalflow.session import run_dir
from fiscalflow.sources.tables import read_table, stage

DEFAULT_CITY = "são jerônimo do açaí"


def headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "nf_headers")


def items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "nf_items")


def load_invoice_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.type_headers(headers(spark, data_dir))


def load_invoice_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.type_items(items(spark, data_dir))


def latest_invoice_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.latest_invoice_events(headers(spark, data_dir)).select(*inv.LATEST_COLUMNS)


def count_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.count_invoices(headers(spark, data_dir))


def count_invoice_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.count_invoice_items(headers(spark, data_dir), items(spark, data_dir))


def avg_item_value_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.avg_item_value_by_city(headers(spark, data_dir), items(spark, data_dir))


def revenue_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.revenue_by_state(headers(spark, data_dir))


def top_states(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return inv.top_states(headers(spark, data_dir), k)


def monthly_revenue_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.monthly_revenue_by_state(headers(spark, data_dir))


def interstate_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.interstate_flows(headers(spark, data_dir))


def top_issuers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return inv.top_issuers(headers(spark, data_dir), k)


def cancelled_share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.cancelled_share_by_state(headers(spark, data_dir))


def issuer_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.issuer_revenue_growth(headers(spark, data_dir))


def audit_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices whose access key, issuer, number, items or total contradict each other, with all their problems."""
    return quality.audit_invoices(headers(spark, data_dir), items(spark, data_dir))


def profile_invoice_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, unreadable and distinct values of every column in every monthly lot."""
    return quality.profile_lots(headers(spark, data_dir), items(spark, data_dir))


def anonymize_invoices(spark: SparkSession, data_dir: str, secret: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Header rows without private persons; the items' copy is written to ``itens`` under ``out_dir``.

    The same ``secret`` gives the same substitutes in every run. Without one, each run
    makes its own and forgets it, so that its copies join each other but no others.
    """
    secret, out = secret or secrets.token_hex(32), out_dir or run_dir(spark, "anonymous")
    heads, lines = headers(spark, data_dir), items(spark, data_dir)
    # Written first: Spark then knows how small it is and need not shuffle the tables to join it.
    mixed = stage(sharing.mixed_keys(heads, lines), run_dir(spark, "mixed_keys"))
    sharing.anonymize(lines, mixed, secret).write.parquet(f"{out}/itens")
    return sharing.anonymize(heads, mixed, secret)


def suggest_ncm_codes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """A product code for every item line exported without one, learned from all lines that have one.

    How many lines get their code back when a tenth is held out of learning is
    written per code to ``acuracia`` under ``out_dir``.
    """
    out = out_dir or run_dir(spark, "ncm")
    lines = stage(ncm.description_lines(items(spark, data_dir)), run_dir(spark, "ncm_lines"))
    coded = lines.where(F.col(ncm.CODE).isNotNull())
    learned, measured = coded.where(~ncm.held_out()), coded.where(ncm.held_out())
    trial = stage(ncm.learn(learned), run_dir(spark, "ncm_trial"))
    ncm.accuracy(ncm.suggest(measured, trial), learned).write.parquet(f"{out}/acuracia")
    model = stage(ncm.learn(coded), run_dir(spark, "ncm_model"))
    return ncm.suggest(lines.where(F.col(ncm.CODE).isNull()), model).drop(ncm.CODE)


def invoice_event_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.invoice_event_history(headers(spark, data_dir))


def issuer_ncm_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.issuer_ncm_mix(headers(spark, data_dir), items(spark, data_dir))


def reexport_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.reexport_changes(headers(spark, data_dir))


def supplier_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.supplier_concentration(headers(spark, data_dir))


def invoice_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.invoice_value_quantiles(headers(spark, data_dir))


def distinct_issuers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.distinct_issuers_approx(items(spark, data_dir))


def item_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.item_price_outliers(items(spark, data_dir))


def revenue_by_ncm(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.revenue_by_ncm(items(spark, data_dir))


def cfop_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.cfop_summary(items(spark, data_dir))


def header_item_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.header_item_reconciliation(headers(spark, data_dir), items(spark, data_dir))


def join_headers_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.join_headers_items(headers(spark, data_dir), items(spark, data_dir))


def invalid_issuer_cnpjs(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.invalid_issuer_cnpjs(headers(spark, data_dir))


def filter_text(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY) -> DataFrame:
    return inv.filter_city(headers(spark, data_dir), city).select(
        "chave_acesso", "municipio_emitente", "uf_emitente", "data_hora_evento", "arquivo"
    )


def route_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.route_files(headers(spark, data_dir), items(spark, data_dir))



# ----------------------------------------------------------------- reference SQL
# DuckDB SQL over the same tables (registered as views under their names),
# stating what each job returns; the tests compare the jobs with it.


def _dec(col: str, p: int = 18, s: int = 2) -> str:
    return rf"CASE WHEN regexp_full_match({col}, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST({col} AS DECIMAL({p},{s})) END"


def _ts(col: str) -> str:
    return (
        rf"COALESCE(CASE WHEN regexp_full_match({col}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        rf"THEN try_strptime({col}, '%d/%m/%Y %H:%M:%S') END, "
        rf"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(Z|[+-][0-9]{{2}}:?[0-9]{{2}})?') "
        rf"THEN try_strptime(substr({col}, 1, 19), '%Y-%m-%dT%H:%M:%S') END)"
    )


_LATEST_CTE = f"""
latest AS (
  SELECT chave_acesso, cpf_cnpj_emitente, uf_emitente, uf_destinatario, cnpj_destinatario,
         {_ts('data_emissao')} AS data_emissao,
         evento_mais_recente, ts AS data_hora_evento, {_dec('valor_nota_fiscal')} AS valor_nota_fiscal,
         COALESCE(evento_mais_recente = 'Cancelamento', false) AS cancelada, n_linhas
  FROM (
    SELECT *, row_number() OVER (PARTITION BY chave_acesso ORDER BY ts DESC NULLS LAST) AS rn,
           COUNT(*) OVER (PARTITION BY chave_acesso) AS n_linhas
    FROM (SELECT *, {_ts('data_hora_evento')} AS ts FROM nf_headers)
  ) WHERE rn = 1
)"""

_LINES_CTE = f"""
lines AS (
  SELECT chave_acesso, numero_produto, any_value(codigo_ncm_sh) AS codigo_ncm_sh, any_value(cfop) AS cfop,
         max({_dec('valor_total')}) AS valor
  FROM nf_items GROUP BY chave_acesso, numero_produto
)"""

def _check_digit_sql(digits: str, weights: list[int]) -> str:
    w = "[" + ", ".join(str(x) for x in weights) + "]"
    total = f"list_sum(list_transform(range({len(weights)}), lambda i: TRY_CAST(substr({digits}, i + 1, 1) AS INTEGER) * {w}[i + 1]))"
    return f"(CASE WHEN {total} % 11 < 2 THEN 0 ELSE 11 - {total} % 11 END)"


def cnpj_check_sql(col: str) -> str:
    """DuckDB expression: the CNPJ rule (14 digits, not all zeros, both check digits)."""
    digits = f"regexp_replace({col}, '[^0-9]', '', 'g')"
    return (
        f"COALESCE(length({digits}) = 14 AND {digits} <> '00000000000000' "
        f"AND TRY_CAST(substr({digits}, 13, 1) AS INTEGER) = {_check_digit_sql(digits, [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2])} "
        f"AND TRY_CAST(substr({digits}, 14, 1) AS INTEGER) = {_check_digit_sql(digits, [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2])}, false)"
    )


COUNT_INVOICES_SQL = "SELECT COUNT(*) AS Quantidade_Notas_Fiscais FROM nf_headers"

INVALID_ISSUER_CNPJS_SQL = f"""
SELECT cpf_cnpj_emitente, COUNT(*) AS linhas, COUNT(DISTINCT chave_acesso) AS notas
FROM nf_headers GROUP BY cpf_cnpj_emitente HAVING NOT {cnpj_check_sql('cpf_cnpj_emitente')}
"""

REVENUE_BY_STATE_SQL = f"""
SELECT uf_emitente, CAST(SUM(v) AS DECIMAL(38,2)) AS total_vendas, MAX(v) AS maior_nota, COUNT(*) AS notas
FROM (SELECT uf_emitente, {_dec('valor_nota_fiscal')} AS v FROM nf_headers) GROUP BY uf_emitente
"""

TOP_STATES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_vendas DESC, uf_emitente) AS INTEGER) AS posicao, uf_emitente, total_vendas
FROM ({REVENUE_BY_STATE_SQL}) WHERE total_vendas IS NOT NULL
ORDER BY total_vendas DESC, uf_emitente LIMIT 5
"""

COUNT_INVOICE_ITEMS_SQL = """
SELECT h.chave_acesso, CAST(COUNT(i.chave_acesso) AS BIGINT) AS Quantidade_Itens
FROM (SELECT DISTINCT chave_acesso FROM nf_headers) h LEFT JOIN nf_items i ON h.chave_acesso = i.chave_acesso
GROUP BY h.chave_acesso
"""

LATEST_INVOICE_EVENTS_SQL = f"""
WITH {_LATEST_CTE}
SELECT chave_acesso, cpf_cnpj_emitente, uf_emitente, data_emissao, evento_mais_recente, data_hora_evento,
       valor_nota_fiscal, cancelada, n_linhas FROM latest
"""

MONTHLY_REVENUE_BY_STATE_SQL = f"""
WITH {_LATEST_CTE}
SELECT uf_emitente, strftime(data_emissao, '%Y-%m') AS mes, COUNT(*) AS notas,
       CAST(SUM(valor_nota_fiscal) AS DECIMAL(38,2)) AS receita
FROM latest WHERE NOT cancelada AND data_emissao IS NOT NULL GROUP BY 1, 2
"""

INTERSTATE_FLOWS_SQL = f"""
WITH {_LATEST_CTE}
SELECT uf_emitente, uf_destinatario, COUNT(*) AS notas, CAST(SUM(valor_nota_fiscal) AS DECIMAL(38,2)) AS receita,
       COALESCE(uf_emitente <> uf_destinatario, false) AS interestadual
FROM latest WHERE NOT cancelada GROUP BY 1, 2
"""

TOP_ISSUERS_SQL = f"""
WITH {_LATEST_CTE},
per AS (SELECT cpf_cnpj_emitente, CAST(SUM(valor_nota_fiscal) AS DECIMAL(38,2)) AS receita, COUNT(*) AS notas
        FROM latest WHERE NOT cancelada GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY receita DESC NULLS LAST, cpf_cnpj_emitente) AS INTEGER) AS posicao,
       cpf_cnpj_emitente, receita, notas
FROM per ORDER BY receita DESC NULLS LAST, cpf_cnpj_emitente LIMIT 10
"""

REVENUE_BY_NCM_SQL = f"""
WITH {_LINES_CTE}
SELECT l.codigo_ncm_sh, n.ncm_sh, COUNT(*) AS linhas, COUNT(DISTINCT chave_acesso) AS notas,
       CAST(SUM(valor) AS DECIMAL(38,2)) AS receita
FROM lines l LEFT JOIN (SELECT codigo_ncm_sh, MIN(ncm_sh) AS ncm_sh FROM nf_items GROUP BY 1) n
  ON l.codigo_ncm_sh IS NOT DISTINCT FROM n.codigo_ncm_sh
GROUP BY l.codigo_ncm_sh, n.ncm_sh
"""

CFOP_SUMMARY_SQL = f"""
WITH {_LINES_CTE}
SELECT cfop, CASE WHEN cfop LIKE '5%' THEN 'interno' WHEN cfop LIKE '6%' THEN 'interestadual'
                  WHEN cfop LIKE '7%' THEN 'exterior' ELSE 'outro' END AS escopo,
       COUNT(*) AS linhas, COUNT(DISTINCT chave_acesso) AS notas, CAST(SUM(valor) AS DECIMAL(38,2)) AS receita
FROM lines GROUP BY cfop
"""

HEADER_ITEM_RECONCILIATION_SQL = f"""
WITH {_LATEST_CTE}, {_LINES_CTE.strip()},
per AS (SELECT chave_acesso, COUNT(*) AS n_itens, CAST(SUM(valor) AS DECIMAL(38,2)) AS soma_itens FROM lines GROUP BY 1),
j AS (SELECT COALESCE(l.chave_acesso, p.chave_acesso) AS chave_acesso, l.valor_nota_fiscal, p.soma_itens,
             p.n_itens, l.chave_acesso IS NOT NULL AS has_h
      FROM latest l FULL OUTER JOIN per p ON l.chave_acesso = p.chave_acesso)
SELECT chave_acesso, valor_nota_fiscal, soma_itens, CAST(COALESCE(n_itens, 0) AS BIGINT) AS n_itens,
       CAST(valor_nota_fiscal - soma_itens AS DECIMAL(38,2)) AS diferenca,
       CASE WHEN NOT has_h THEN 'sem_cabecalho' WHEN n_itens IS NULL THEN 'sem_itens'
            WHEN valor_nota_fiscal - soma_itens = 0 THEN 'confere' ELSE 'diverge' END AS situacao
FROM j
"""

JOIN_HEADERS_ITEMS_SQL = f"""
SELECT h.chave_acesso, h.uf_emitente, h.municipio_emitente, h.evento_mais_recente, i.numero_produto,
       i.descricao_produto, {_dec('i.valor_total')} AS valor_total
FROM nf_headers h JOIN nf_items i ON h.chave_acesso = i.chave_acesso
"""

AVG_ITEM_VALUE_BY_CITY_SQL = f"""
SELECT upper(h.municipio_emitente) AS cidade, AVG({_dec('i.valor_total')}) AS media_valor_total, COUNT(*) AS linhas
FROM nf_headers h JOIN nf_items i ON h.chave_acesso = i.chave_acesso
WHERE h.municipio_emitente IS NOT NULL GROUP BY 1
"""

FILTER_TEXT_SQL = """
SELECT chave_acesso, municipio_emitente, uf_emitente, data_hora_evento, arquivo
FROM nf_headers WHERE upper(municipio_emitente) = upper('são jerônimo do açaí')
"""

ROUTE_FILES_SQL = """
SELECT arquivo, CASE WHEN arquivo LIKE '%Cabecalho.csv' THEN 'cabecalho' WHEN arquivo LIKE '%Itens.csv' THEN 'itens'
                     ELSE 'ignorado' END AS destino, CAST(SUM(n) AS BIGINT) AS linhas
FROM (SELECT arquivo, COUNT(*) AS n FROM nf_headers GROUP BY 1 UNION ALL SELECT arquivo, COUNT(*) FROM nf_items GROUP BY 1)
GROUP BY arquivo
"""

LOAD_INVOICE_HEADERS_SQL = f"""
SELECT chave_acesso, modelo, serie, numero, natureza_operacao, {_ts('data_emissao')} AS data_emissao,
       evento_mais_recente, {_ts('data_hora_evento')} AS data_hora_evento, cpf_cnpj_emitente, razao_social_emitente,
       inscricao_estadual_emitente, uf_emitente, municipio_emitente, cnpj_destinatario, nome_destinatario,
       uf_destinatario, indicador_ie_destinatario, destino_operacao, consumidor_final, presenca_comprador,
       {_dec('valor_nota_fiscal')} AS valor_nota_fiscal
FROM nf_headers
"""

LOAD_INVOICE_ITEMS_SQL = f"""
SELECT chave_acesso, modelo, serie, numero, natureza_operacao, {_ts('data_emissao')} AS data_emissao,
       cpf_cnpj_emitente, razao_social_emitente, inscricao_estadual_emitente, uf_emitente, municipio_emitente,
       cnpj_destinatario, nome_destinatario, uf_destinatario, indicador_ie_destinatario, destino_operacao,
       consumidor_final, presenca_comprador,
       CASE WHEN regexp_full_match(numero_produto, '[0-9]+') THEN TRY_CAST(numero_produto AS INTEGER) END AS numero_produto,
       descricao_produto, codigo_ncm_sh, ncm_sh, cfop, {_dec('quantidade', 18, 4)} AS quantidade, unidade,
       {_dec('valor_unitario', 28, 10)} AS valor_unitario, {_dec('valor_total')} AS valor_total
FROM nf_items
"""

CANCELLED_SHARE_BY_STATE_SQL = f"""
WITH {_LATEST_CTE}
SELECT uf_emitente, strftime(data_emissao, '%Y-%m') AS mes, COUNT(*) AS notas,
       CAST(SUM(CAST(cancelada AS BIGINT)) AS BIGINT) AS canceladas,
       SUM(CAST(cancelada AS BIGINT)) / COUNT(*) AS taxa_cancelamento
FROM latest WHERE data_emissao IS NOT NULL GROUP BY 1, 2
"""

ISSUER_REVENUE_GROWTH_SQL = f"""
WITH {_LATEST_CTE},
m AS (SELECT cpf_cnpj_emitente, strftime(data_emissao, '%Y-%m') AS mes, COUNT(*) AS notas,
             CAST(SUM(valor_nota_fiscal) AS DECIMAL(38,2)) AS receita
      FROM latest WHERE NOT cancelada AND data_emissao IS NOT NULL GROUP BY 1, 2)
SELECT cpf_cnpj_emitente, mes, notas, receita,
       lag(mes) OVER (PARTITION BY cpf_cnpj_emitente ORDER BY mes) AS mes_anterior,
       lag(receita) OVER (PARTITION BY cpf_cnpj_emitente ORDER BY mes) AS receita_anterior,
       CAST(receita - lag(receita) OVER (PARTITION BY cpf_cnpj_emitente ORDER BY mes) AS DECIMAL(38,2)) AS variacao
FROM m
"""

INVOICE_EVENT_HISTORY_SQL = f"""
WITH e AS (SELECT chave_acesso, data_hora_evento AS texto, evento_mais_recente, COUNT(*) AS linhas,
                  {_ts('data_hora_evento')} AS momento
           FROM nf_headers GROUP BY chave_acesso, data_hora_evento, evento_mais_recente)
SELECT chave_acesso,
       CAST(row_number() OVER w AS INTEGER) AS ordem, momento AS data_hora_evento, evento_mais_recente,
       lag(evento_mais_recente) OVER w AS evento_anterior,
       CAST(epoch_us(momento) - epoch_us(lag(momento) OVER w) AS DOUBLE) / 60000000 AS minutos_desde_anterior,
       linhas
FROM e WINDOW w AS (PARTITION BY chave_acesso ORDER BY momento ASC NULLS FIRST, evento_mais_recente)
"""

ISSUER_NCM_MIX_SQL = f"""
WITH {_LATEST_CTE}, {_LINES_CTE.strip()},
per_key AS (SELECT chave_acesso, codigo_ncm_sh, SUM(valor) AS receita, COUNT(*) AS linhas FROM lines GROUP BY 1, 2),
mix AS (SELECT l.cpf_cnpj_emitente, p.codigo_ncm_sh, CAST(SUM(p.receita) AS DECIMAL(38,2)) AS receita,
               CAST(SUM(p.linhas) AS BIGINT) AS linhas
        FROM per_key p JOIN latest l ON l.chave_acesso = p.chave_acesso WHERE NOT l.cancelada GROUP BY 1, 2)
SELECT cpf_cnpj_emitente, codigo_ncm_sh, receita, linhas,
       CASE WHEN SUM(receita) OVER (PARTITION BY cpf_cnpj_emitente) <> 0
            THEN CAST(receita AS DOUBLE) / CAST(SUM(receita) OVER (PARTITION BY cpf_cnpj_emitente) AS DOUBLE) END AS participacao
FROM mix
"""

SUPPLIER_CONCENTRATION_SQL = f"""
WITH {_LATEST_CTE},
pairs AS (SELECT cnpj_destinatario, cpf_cnpj_emitente, CAST(SUM(valor_nota_fiscal) AS DECIMAL(38,2)) AS valor,
                 COUNT(*) AS notas
          FROM latest WHERE NOT cancelada AND cnpj_destinatario IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY cnpj_destinatario ORDER BY valor DESC NULLS LAST, cpf_cnpj_emitente) AS rk
      FROM pairs)
SELECT cnpj_destinatario, CAST(SUM(valor) AS DECIMAL(38,2)) AS compras, CAST(SUM(notas) AS BIGINT) AS notas,
       COUNT(*) AS emitentes, MAX(CASE WHEN rk = 1 THEN cpf_cnpj_emitente END) AS maior_emitente,
       CASE WHEN SUM(valor) <> 0 THEN CAST(MAX(CASE WHEN rk = 1 THEN valor END) AS DOUBLE) / CAST(SUM(valor) AS DOUBLE) END
         AS participacao_maior
FROM r GROUP BY cnpj_destinatario
"""

REEXPORT_CHANGES_SQL = f"""
WITH h AS (SELECT chave_acesso, arquivo, {_ts('data_hora_evento')} AS ts, {_dec('valor_nota_fiscal')} AS valor,
                  evento_mais_recente AS evento, cnpj_destinatario AS destinatario FROM nf_headers),
r AS (SELECT *, row_number() OVER (PARTITION BY chave_acesso ORDER BY ts ASC NULLS FIRST, arquivo, valor NULLS FIRST,
                                   evento NULLS FIRST, destinatario NULLS FIRST) AS a,
             row_number() OVER (PARTITION BY chave_acesso ORDER BY ts DESC NULLS LAST, arquivo DESC, valor DESC NULLS LAST,
                                   evento DESC NULLS LAST, destinatario DESC NULLS LAST) AS z,
             COUNT(DISTINCT arquivo) OVER (PARTITION BY chave_acesso) AS n_arquivos FROM h)
SELECT p.chave_acesso, p.n_arquivos, p.arquivo AS primeiro_arquivo, u.arquivo AS ultimo_arquivo,
       p.valor AS valor_primeiro, u.valor AS valor_ultimo, p.evento AS evento_primeiro, u.evento AS evento_ultimo,
       p.valor IS DISTINCT FROM u.valor AS mudou_valor, p.evento IS DISTINCT FROM u.evento AS mudou_evento,
       p.destinatario IS DISTINCT FROM u.destinatario AS mudou_destinatario
FROM r p JOIN r u ON p.chave_acesso = u.chave_acesso AND p.a = 1 AND u.z = 1
WHERE p.n_arquivos >= 2
"""
