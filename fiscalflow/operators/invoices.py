"""Invoice analytics over exported header and item rows.

Inputs are the raw export rows (all text, one row per exported line, as the
CSV exports or the stored tables hold them).  Outputs are typed.

Plan notes for large inputs:

* Keys are 44-digit access keys, spread evenly; the skewed dimension is the
  issuer, which only ever appears as a grouping key, so map-side partial
  aggregation absorbs it.
* Item lines are deduplicated on ``(chave_acesso, numero_produto)`` by a hash
  aggregation whose map-side partial step collapses copied lines before the
  shuffle, so a line copied many times never lands whole in one task.
* Joins between headers and items aggregate each side to one row per key
  first, so no join ever multiplies rows except ``join_headers_items``,
  whose multiset output is the point.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fiscalflow import schemas
from fiscalflow.functions.fiscal import is_valid_cnpj
from fiscalflow.functions.values import decimal_text, export_timestamp, int_text

KEY = "chave_acesso"
CANCELLED_EVENT = "Cancelamento"


def money(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return decimal_text(c, 18, 2)


def exact_sum(c: Column) -> Column:
    return F.sum(c).cast("decimal(38,2)")


# ----------------------------------------------------------------- typing


def header_value(name: str, c: Column) -> Column:
    """The exported text ``c`` of header column ``name`` as the typed table holds it; null if unreadable."""
    if name in schemas.TIMESTAMP_COLUMNS:
        return export_timestamp(c)
    return decimal_text(c, 18, 2) if name == "valor_nota_fiscal" else c


def item_value(name: str, c: Column) -> Column:
    """The exported text ``c`` of item column ``name`` as the typed table holds it; null if unreadable."""
    if name == "data_emissao":
        return export_timestamp(c)
    if name == "numero_produto":
        return int_text(c)
    digits = {"quantidade": (18, 4), "valor_unitario": (28, 10), "valor_total": (18, 2)}
    return decimal_text(c, *digits[name]) if name in digits else c


def type_headers(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw header rows -> the 21-column typed header table (one row per input row), plus ``keep``."""
    return raw.select(*(header_value(name, F.col(name)).alias(name) for name in schemas.HEADER_COLUMNS), *keep)


def type_items(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw item rows -> the 27-column typed item table (one row per input row), plus ``keep``."""
    return raw.select(*(item_value(name, F.col(name)).alias(name) for name in schemas.ITEM_COLUMNS), *keep)


# ----------------------------------------------------------------- current state


EVENT_FIELDS = [
    "evento_mais_recente",
    "cpf_cnpj_emitente",
    "uf_emitente",
    "data_emissao",
    "valor_nota_fiscal",
    "uf_destinatario",
    "municipio_emitente",
    "cnpj_destinatario",
]


def latest_invoice_events(headers: DataFrame, *fields: str, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per access key (and per value of the columns ``by``), taken from its most recent event.

    Only the ``fields`` asked for are read and shuffled (all by default);
    ``cancelada`` comes with ``evento_mais_recente``.  Exact repeats and
    superseded re-exports collapse; ``n_linhas`` counts every header row of
    the key.  Rows sharing key and event time are identical, and the struct
    ordering makes the pick independent of row order in any case.
    """
    kept = [name for name in EVENT_FIELDS if name in fields or not fields]
    event_ts = export_timestamp(F.col("data_hora_evento"))
    latest = F.max(F.struct(event_ts.alias("data_hora_evento"), *kept))
    picked = headers.groupBy(*by, KEY).agg(latest.alias("r"), F.count(F.lit(1)).alias("n_linhas"))
    typed = {"data_emissao": export_timestamp(F.col("r.data_emissao")), "valor_nota_fiscal": money("r.valor_nota_fiscal")}
    columns = [typed.get(name, F.col(f"r.{name}")).alias(name) for name in kept]
    if "evento_mais_recente" in kept:
        columns.append(F.coalesce(F.col("r.evento_mais_recente") == CANCELLED_EVENT, F.lit(False)).alias("cancelada"))
    return picked.select(*by, KEY, F.col("r.data_hora_evento").alias("data_hora_evento"), *columns, "n_linhas")


LATEST_COLUMNS = [
    KEY,
    "cpf_cnpj_emitente",
    "uf_emitente",
    "data_emissao",
    "evento_mais_recente",
    "data_hora_evento",
    "valor_nota_fiscal",
    "cancelada",
    "n_linhas",
]


def current_invoices(headers: DataFrame, *fields: str) -> DataFrame:
    """Latest state of every invoice that is not cancelled, with the ``fields`` asked for."""
    return latest_invoice_events(headers, "evento_mais_recente", *fields).filter(~F.col("cancelada"))


# ----------------------------------------------------------------- header analytics


def count_invoices(headers: DataFrame) -> DataFrame:
    """Header rows loaded, every row counted (not distinct keys)."""
    return headers.agg(F.count(F.lit(1)).alias("Quantidade_Notas_Fiscais"))


def revenue_by_state(headers: DataFrame) -> DataFrame:
    """Total and largest invoice value per issuer state over every header row."""
    v = money("valor_nota_fiscal")
    return headers.groupBy("uf_emitente").agg(
        exact_sum(v).alias("total_vendas"),
        F.max(v).alias("maior_nota"),
        F.count(F.lit(1)).alias("notas"),
    )


def ranked(df: DataFrame, order: list[Column], k: int, out_cols: list[str]) -> DataFrame:
    """First ``k`` rows by ``order`` with a 1-based ``posicao``.

    The limit runs first (a distributed top-k), so the window that numbers
    the rows sees at most ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("posicao"), *out_cols)


def top_states(headers: DataFrame, k: int = 5) -> DataFrame:
    totals = revenue_by_state(headers).filter(F.col("total_vendas").isNotNull())
    order = [F.col("total_vendas").desc(), F.col("uf_emitente").asc_nulls_last()]
    return ranked(totals, order, k, ["uf_emitente", "total_vendas"])


def monthly_revenue_by_state(headers: DataFrame) -> DataFrame:
    cur = current_invoices(headers, "uf_emitente", "data_emissao", "valor_nota_fiscal").filter(F.col("data_emissao").isNotNull())
    return cur.groupBy("uf_emitente", F.date_format("data_emissao", "yyyy-MM").alias("mes")).agg(
        F.count(F.lit(1)).alias("notas"), exact_sum(F.col("valor_nota_fiscal")).alias("receita")
    )


def interstate_flows(headers: DataFrame) -> DataFrame:
    cur = current_invoices(headers, "uf_emitente", "uf_destinatario", "valor_nota_fiscal")
    out = cur.groupBy("uf_emitente", "uf_destinatario").agg(
        F.count(F.lit(1)).alias("notas"), exact_sum(F.col("valor_nota_fiscal")).alias("receita")
    )
    differ = F.coalesce(F.col("uf_emitente") != F.col("uf_destinatario"), F.lit(False))
    return out.withColumn("interestadual", differ)


def top_issuers(headers: DataFrame, k: int = 10) -> DataFrame:
    per_issuer = current_invoices(headers, "cpf_cnpj_emitente", "valor_nota_fiscal").groupBy("cpf_cnpj_emitente").agg(
        exact_sum(F.col("valor_nota_fiscal")).alias("receita"), F.count(F.lit(1)).alias("notas")
    )
    order = [F.col("receita").desc_nulls_last(), F.col("cpf_cnpj_emitente").asc()]
    return ranked(per_issuer, order, k, ["cpf_cnpj_emitente", "receita", "notas"])


def cancelled_share_by_state(headers: DataFrame) -> DataFrame:
    """Per issuer state and issue month: current invoices, cancelled ones and their share."""
    latest = latest_invoice_events(headers, "evento_mais_recente", "uf_emitente", "data_emissao").filter(F.col("data_emissao").isNotNull())
    out = latest.groupBy("uf_emitente", F.date_format("data_emissao", "yyyy-MM").alias("mes")).agg(
        F.count(F.lit(1)).alias("notas"), F.sum(F.col("cancelada").cast("long")).alias("canceladas")
    )
    return out.withColumn("taxa_cancelamento", (F.col("canceladas") / F.col("notas")).cast("double"))


def issuer_revenue_growth(headers: DataFrame) -> DataFrame:
    """Monthly revenue per issuer over current invoices, with the previous month present.

    The window is partitioned by issuer over at most one row per month, so
    even the largest issuer's partition is tiny.
    """
    cur = current_invoices(headers, "cpf_cnpj_emitente", "data_emissao", "valor_nota_fiscal").filter(F.col("data_emissao").isNotNull())
    monthly = cur.groupBy("cpf_cnpj_emitente", F.date_format("data_emissao", "yyyy-MM").alias("mes")).agg(
        exact_sum(F.col("valor_nota_fiscal")).alias("receita"), F.count(F.lit(1)).alias("notas")
    )
    w = Window.partitionBy("cpf_cnpj_emitente").orderBy("mes")
    prev = F.lag("receita").over(w)
    prev_mes = F.lag("mes").over(w)
    return monthly.select(
        "cpf_cnpj_emitente",
        "mes",
        "notas",
        "receita",
        prev_mes.alias("mes_anterior"),
        prev.alias("receita_anterior"),
        (F.col("receita") - prev).cast("decimal(38,2)").alias("variacao"),
    )


def invoice_event_history(headers: DataFrame) -> DataFrame:
    """Every distinct exported event of each access key in time order, with the
    previous event and the minutes since it.

    Copies collapse in a hash aggregation before the per-key window, so each
    window partition holds one key's few events.
    """
    events = headers.groupBy(KEY, "data_hora_evento", "evento_mais_recente").agg(
        F.count(F.lit(1)).alias("linhas")
    ).withColumn("momento", export_timestamp(F.col("data_hora_evento")))
    w = Window.partitionBy(KEY).orderBy(F.col("momento").asc_nulls_first(), "evento_mais_recente")
    prev_at = F.lag("momento").over(w)
    return events.select(
        KEY,
        F.row_number().over(w).cast("int").alias("ordem"),
        F.col("momento").alias("data_hora_evento"),
        "evento_mais_recente",
        F.lag("evento_mais_recente").over(w).alias("evento_anterior"),
        (F.timestamp_diff("MICROSECOND", prev_at, F.col("momento")) / 60_000_000).cast("double").alias("minutos_desde_anterior"),
        "linhas",
    )


def issuer_ncm_mix(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Each issuer's item revenue per NCM code over current invoices, with its share of the issuer's total.

    Lines are reduced per key and code before the join with the current
    invoices (one row per key), and the share's window runs over one
    issuer's codes only.
    """
    per_key = item_lines(items, "codigo_ncm_sh").groupBy(KEY, "codigo_ncm_sh").agg(
        F.sum("valor").alias("receita"), F.count(F.lit(1)).alias("linhas")
    )
    cur = current_invoices(headers, "cpf_cnpj_emitente").select(KEY, "cpf_cnpj_emitente")
    mix = per_key.join(cur, KEY).groupBy("cpf_cnpj_emitente", "codigo_ncm_sh").agg(
        exact_sum(F.col("receita")).alias("receita"), F.sum("linhas").alias("linhas")
    )
    total = F.sum("receita").over(Window.partitionBy("cpf_cnpj_emitente"))
    share = F.when(total != 0, (F.col("receita") / total).cast("double"))
    return mix.select("cpf_cnpj_emitente", "codigo_ncm_sh", "receita", "linhas", share.alias("participacao"))


def reexport_changes(headers: DataFrame) -> DataFrame:
    """Access keys exported in more than one file: first and last export and what changed.

    Exports are ordered by event time, then file name; the first and last are
    picked with one aggregation per key (copies collapse map-side).
    """
    row = F.struct(
        export_timestamp(F.col("data_hora_evento")).alias("ts"),
        F.col("arquivo"),
        money("valor_nota_fiscal").alias("valor"),
        F.col("evento_mais_recente").alias("evento"),
        F.col("cnpj_destinatario").alias("destinatario"),
    )
    per_key = headers.groupBy(KEY).agg(
        F.countDistinct("arquivo").alias("n_arquivos"), F.min(row).alias("p"), F.max(row).alias("u")
    ).filter(F.col("n_arquivos") >= 2)

    def changed(field: str) -> Column:
        return ~F.col(f"p.{field}").eqNullSafe(F.col(f"u.{field}"))

    return per_key.select(
        KEY,
        "n_arquivos",
        F.col("p.arquivo").alias("primeiro_arquivo"),
        F.col("u.arquivo").alias("ultimo_arquivo"),
        F.col("p.valor").alias("valor_primeiro"),
        F.col("u.valor").alias("valor_ultimo"),
        F.col("p.evento").alias("evento_primeiro"),
        F.col("u.evento").alias("evento_ultimo"),
        changed("valor").alias("mudou_valor"),
        changed("evento").alias("mudou_evento"),
        changed("destinatario").alias("mudou_destinatario"),
    )


def supplier_concentration(headers: DataFrame) -> DataFrame:
    """Per recipient over current invoices: purchases, number of issuers, and
    the largest issuer with its share of the recipient's purchases.

    Values are summed per (recipient, issuer) first; both steps combine before
    they shuffle, so a recipient with very many issuers is no group of its own.
    """
    cur = current_invoices(headers, "cnpj_destinatario", "cpf_cnpj_emitente", "valor_nota_fiscal").filter(F.col("cnpj_destinatario").isNotNull())
    pairs = cur.groupBy("cnpj_destinatario", "cpf_cnpj_emitente").agg(
        exact_sum(F.col("valor_nota_fiscal")).alias("valor"), F.count(F.lit(1)).alias("notas")
    )
    # The largest value, and of equal ones the smallest issuer; issuers without any value come last.
    first = F.min(F.struct(F.col("valor").isNull().alias("none"), (-F.col("valor")).alias("less"), "cpf_cnpj_emitente"))
    per_recipient = pairs.groupBy("cnpj_destinatario").agg(
        exact_sum(F.col("valor")).alias("compras"), F.sum("notas").alias("notas"), F.count(F.lit(1)).alias("emitentes"), first.alias("_first")
    ).withColumns({"maior_emitente": F.col("_first.cpf_cnpj_emitente"), "_top": -F.col("_first.less")})
    share = F.when(F.col("compras") != 0, (F.col("_top") / F.col("compras")).cast("double"))
    return per_recipient.select(
        "cnpj_destinatario", "compras", "notas", "emitentes", "maior_emitente", share.alias("participacao_maior")
    )


def invoice_value_quantiles(headers: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Approximate median and 90th percentile of current invoice values per state.

    ``percentile_approx`` keeps a bounded summary per state and merges
    summaries across partitions, so a hot state costs no more memory than a
    small one.  The error bound is ``n / accuracy`` ranks.
    """
    cur = current_invoices(headers, "uf_emitente", "valor_nota_fiscal").filter(F.col("valor_nota_fiscal").isNotNull())
    q = F.percentile_approx("valor_nota_fiscal", [0.5, 0.9], accuracy)
    return cur.groupBy("uf_emitente").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "uf_emitente",
        "n",
        F.col("q")[0].cast("decimal(18,2)").alias("mediana"),
        F.col("q")[1].cast("decimal(18,2)").alias("p90"),
    )


def invalid_issuer_cnpjs(headers: DataFrame) -> DataFrame:
    """Issuer tax ids failing the CNPJ check, with header rows and distinct keys.

    Counted per (issuer, key) first, so the hot issuer's distinct keys are
    spread over many tasks before the per-issuer total.
    """
    per_key = headers.groupBy("cpf_cnpj_emitente", KEY).agg(F.count(F.lit(1)).alias("n"))
    per_issuer = per_key.groupBy("cpf_cnpj_emitente").agg(
        F.sum("n").alias("linhas"), F.count(F.lit(1)).alias("notas")
    )
    return per_issuer.filter(~is_valid_cnpj(F.col("cpf_cnpj_emitente")))


def filter_city(headers: DataFrame, city: str) -> DataFrame:
    """Header rows whose issuer city equals ``city`` ignoring letter case only."""
    return headers.filter(F.upper(F.col("municipio_emitente")) == F.upper(F.lit(city)))


def route_name(arquivo: Column) -> Column:
    """``cabecalho``, ``itens`` or ``ignorado``, by the member name's ending (case-sensitive)."""
    return (
        F.when(arquivo.endswith("Cabecalho.csv"), F.lit("cabecalho"))
        .when(arquivo.endswith("Itens.csv"), F.lit("itens"))
        .otherwise(F.lit("ignorado"))
    )


def route_files(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Destination and row count of every exported member named in either table."""
    counts = (
        headers.groupBy("arquivo").agg(F.count(F.lit(1)).alias("linhas"))
        .unionByName(items.groupBy("arquivo").agg(F.count(F.lit(1)).alias("linhas")))
        .groupBy("arquivo")
        .agg(F.sum("linhas").alias("linhas"))
    )
    return counts.select("arquivo", route_name(F.col("arquivo")).alias("destino"), "linhas")


# ----------------------------------------------------------------- items


def item_lines(items: DataFrame, *extra: str) -> DataFrame:
    """One row per ``(chave_acesso, numero_produto)``; repeated lines are copies.

    A hash aggregation with map-side partial aggregation: copies of a line
    collapse before the shuffle, so even a line copied into a third of all
    rows costs one row per map task.  ``valor`` is the line's value as an
    exact decimal.
    """
    keyed = items.select(KEY, "numero_produto", "valor_total", *extra)
    return keyed.groupBy(KEY, "numero_produto", *extra).agg(F.max(money("valor_total")).alias("valor"))


def _per_code_summary(items: DataFrame, code: str) -> DataFrame:
    lines = item_lines(items, code)
    per_key = lines.groupBy(code, KEY).agg(
        F.count(F.lit(1)).alias("linhas"), F.sum("valor").alias("receita")
    )
    return per_key.groupBy(code).agg(
        F.sum("linhas").alias("linhas"),
        F.count(F.lit(1)).alias("notas"),
        exact_sum(F.col("receita")).alias("receita"),
    )


def revenue_by_ncm(items: DataFrame) -> DataFrame:
    """Lines, invoices and revenue per product code over distinct item lines."""
    summary = _per_code_summary(items, "codigo_ncm_sh")
    names = (
        items.select("codigo_ncm_sh", "ncm_sh").distinct()
        .groupBy("codigo_ncm_sh").agg(F.min("ncm_sh").alias("ncm_sh"))
    )
    joined = summary.join(names, summary["codigo_ncm_sh"].eqNullSafe(names["codigo_ncm_sh"]), "left")
    return joined.select(summary["codigo_ncm_sh"], "ncm_sh", "linhas", "notas", "receita")


def cfop_scope(cfop: Column) -> Column:
    return (
        F.when(cfop.startswith("5"), F.lit("interno"))
        .when(cfop.startswith("6"), F.lit("interestadual"))
        .when(cfop.startswith("7"), F.lit("exterior"))
        .otherwise(F.lit("outro"))
    )


def cfop_summary(items: DataFrame) -> DataFrame:
    summary = _per_code_summary(items, "cfop")
    return summary.select("cfop", cfop_scope(F.col("cfop")).alias("escopo"), "linhas", "notas", "receita")


def item_price_outliers(items: DataFrame, accuracy: int = 10_000, fence: float = 1.5) -> DataFrame:
    """Item lines whose unit price lies outside its NCM code's interquartile fences.

    Quartiles come from ``percentile_approx`` per code over distinct lines
    (bounded memory per code, however many lines it has); the per-code
    bounds are a small table joined back to the lines.
    """
    price = decimal_text(F.col("valor_unitario"), 28, 10)
    lines = items.select(KEY, "numero_produto", "codigo_ncm_sh", price.alias("preco")).filter(
        F.col("preco").isNotNull()
    )
    lines = lines.groupBy(KEY, "numero_produto", "codigo_ncm_sh").agg(F.max("preco").alias("preco"))
    q = F.percentile_approx("preco", [0.25, 0.75], accuracy)
    stats = lines.groupBy("codigo_ncm_sh").agg(q.alias("q"), F.count(F.lit(1)).alias("linhas_codigo"))
    iqr = F.col("q")[1] - F.col("q")[0]
    bounds = stats.select(
        F.col("codigo_ncm_sh").alias("_code"),
        "linhas_codigo",
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("q3"),
        (F.col("q")[0] - F.lit(fence) * iqr).cast("decimal(38,10)").alias("limite_inferior"),
        (F.col("q")[1] + F.lit(fence) * iqr).cast("decimal(38,10)").alias("limite_superior"),
    )
    joined = lines.join(bounds, F.col("codigo_ncm_sh").eqNullSafe(F.col("_code")))
    outside = (F.col("preco") < F.col("limite_inferior")) | (F.col("preco") > F.col("limite_superior"))
    return joined.filter(outside).select(
        KEY, "numero_produto", "codigo_ncm_sh", F.col("preco").alias("valor_unitario"),
        "q1", "q3", "limite_inferior", "limite_superior", "linhas_codigo",
    )


def distinct_issuers_approx(items: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimate of distinct issuers per state, with exact row counts, in one pass over the items.

    Each task keeps a sketch of bounded size per state, so the estimate scales to any
    input; it ignores row order and repeats.  A sketch lists its values as long as they
    are few, so small states are counted exactly.  ``rsd`` is the relative error of large ones.
    """
    registers = ceil(2 * log2(1.04 / rsd))  # as a power of two
    sketch = F.hll_sketch_agg("cpf_cnpj_emitente", F.lit(min(max(registers, 4), 21)))
    return items.groupBy("uf_emitente").agg(
        F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("long").alias("emitentes"), F.count(F.lit(1)).alias("linhas")
    )


# ----------------------------------------------------------------- headers x items


def join_headers_items(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Inner equi-join on the access key; shared columns come from the header row."""
    h = headers.select(KEY, "uf_emitente", "municipio_emitente", "evento_mais_recente")
    i = items.select(KEY, "numero_produto", "descricao_produto", money("valor_total").alias("valor_total"))
    return h.join(i, KEY, "inner")


def count_invoice_items(headers: DataFrame, items: DataFrame, key: str | None = None) -> DataFrame:
    """Item rows per header key, 0 for a header without items.

    With ``key``, the one row for that key (0 when it has no header row);
    the key filter reaches both Parquet scans.
    """
    if key is not None:
        headers = headers.filter(F.col(KEY) == key)
        items = items.filter(F.col(KEY) == key)
    keys = headers.select(KEY).distinct()
    counts = items.groupBy(KEY).agg(F.count(F.lit(1)).alias("n"))
    out = keys.join(counts, KEY, "left").select(
        KEY, F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("Quantidade_Itens")
    )
    if key is None:
        return out
    spark = headers.sparkSession
    wanted = spark.createDataFrame([(key,)], f"{KEY} string")
    return wanted.join(out, KEY, "left").select(
        KEY, F.coalesce(F.col("Quantidade_Itens"), F.lit(0)).cast("long").alias("Quantidade_Itens")
    )


def avg_item_value_by_city(headers: DataFrame, items: DataFrame, city: str | None = None) -> DataFrame:
    """Mean item value per upper-cased issuer city over the header-item join.

    Equivalent to averaging the join rows, without building them: each side
    is reduced to one row per key (and city), and each item total is weighted
    by the number of header rows of its key.
    """
    cidade = F.upper(F.col("municipio_emitente"))
    h = headers.filter(F.col("municipio_emitente").isNotNull())
    if city is not None:
        h = h.filter(cidade == F.upper(F.lit(city)))
    h = h.groupBy(KEY, cidade.alias("cidade")).agg(F.count(F.lit(1)).alias("h"))
    v = money("valor_total")
    i = items.groupBy(KEY).agg(
        F.sum(v).alias("s"), F.count(v).alias("c"), F.count(F.lit(1)).alias("n")
    )
    per_city = h.join(i, KEY, "inner").groupBy("cidade").agg(
        F.sum(F.col("h") * F.col("s")).alias("s"),
        F.sum(F.col("h") * F.col("c")).alias("c"),
        F.sum(F.col("h") * F.col("n")).alias("linhas"),
    )
    out = per_city.select(
        "cidade",
        F.when(F.col("c") > 0, F.col("s").cast("double") / F.col("c")).alias("media_valor_total"),
        F.col("linhas").cast("long").alias("linhas"),
    )
    if city is None:
        return out
    wanted = headers.sparkSession.createDataFrame([(city,)], "c string").select(F.upper("c").alias("cidade"))
    return wanted.join(out, "cidade", "left").select(
        "cidade", "media_valor_total", F.coalesce(F.col("linhas"), F.lit(0)).cast("long").alias("linhas")
    )


def header_item_reconciliation(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Current header value against the sum of the key's distinct item lines."""
    lines = item_lines(items)
    per_key = lines.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n_itens"), exact_sum(F.col("valor")).alias("soma_itens")
    )
    latest = latest_invoice_events(headers, "valor_nota_fiscal").select(KEY, "valor_nota_fiscal", F.lit(True).alias("_h"))
    joined = latest.join(per_key, KEY, "full_outer")
    diff = (F.col("valor_nota_fiscal") - F.col("soma_itens")).cast("decimal(38,2)")
    situacao = (
        F.when(F.col("_h").isNull(), F.lit("sem_cabecalho"))
        .when(F.col("n_itens").isNull(), F.lit("sem_itens"))
        .when(diff == 0, F.lit("confere"))
        .otherwise(F.lit("diverge"))
    )
    return joined.select(
        KEY,
        "valor_nota_fiscal",
        "soma_itens",
        F.coalesce(F.col("n_itens"), F.lit(0)).cast("long").alias("n_itens"),
        diff.alias("diferenca"),
        situacao.alias("situacao"),
    )
