"""Cleaning the stored registry, and checking it against the exported invoices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fiscalflow import schemas
from fiscalflow.functions.fiscal import cnpj_digits, is_valid_cnpj
from fiscalflow.functions.text import fold
from fiscalflow.functions.values import br_or_iso_date
from fiscalflow.operators.invoices import KEY, latest_invoice_events, money
from fiscalflow.operators.registry import typed_registry

# Expense categories as they are to be written.
CATEGORIES = ["Alimentação", "Aluguel", "Combustível", "Energia", "Escritório", "Internet", "Telefone"]
MISSPELLED_PENDING = "PEDENTE"


def _digits(tax_id: Column) -> Column:
    """The digits of a tax id, null without any."""
    return F.nullif(cnpj_digits(tax_id), F.lit(""))


def clean_registry(registry: DataFrame) -> DataFrame:
    """Registry rows with one format per field, ``problemas`` and the texts as ``armazenado``.

    ``problemas`` names the fields whose stored text is not null but cannot be
    read, or for the CNPJ fails its check.  Cleaning a cleaned row changes nothing.
    """
    category = F.col("tipo_despesa")
    folded = fold(F.trim("tipo_despesa"))
    for name in CATEGORIES:
        category = F.when(folded == fold(F.lit(name)), F.lit(name)).otherwise(category)
    issued, amount = br_or_iso_date(F.col("data_emissao").cast("string")), money(F.col("valor_total").cast("string"))
    problems = {
        "cnpj": F.col("cnpj").isNotNull() & ~is_valid_cnpj(F.col("cnpj")),
        "data_emissao": F.col("data_emissao").isNotNull() & issued.isNull(),
        "valor_total": F.col("valor_total").isNotNull() & amount.isNull(),
    }
    return registry.select(
        "id",
        category.alias("tipo_despesa"),
        _digits(F.col("cnpj")).alias("cnpj"),
        issued.alias("data_emissao"),
        amount.alias("valor_total"),
        F.when(F.col("status") == MISSPELLED_PENDING, F.lit(schemas.STATUS_PENDING)).otherwise(F.col("status")).alias("status"),
        "imagem_hash",
        F.array_compact(F.array(*(F.when(wrong, F.lit(name)) for name, wrong in problems.items()))).alias("problemas"),
        F.struct("tipo_despesa", "cnpj", "data_emissao", "valor_total", "status").alias("armazenado"),
    )


def match_registry_invoices(registry: DataFrame, headers: DataFrame) -> DataFrame:
    """The exported invoice that each registry row stands for, and whether the two agree.

    Candidates have the same issuer and day of issue; the one nearest in value
    is taken, the smallest access key among equals.  Rows and candidates of an
    issuer and day are sorted together by value, so each row looks only at its
    neighbours below and above and no pairs are made.
    """
    group = ["_issuer", "_day"]
    rows = typed_registry(registry).select(
        "id", F.col("valor_total").alias("_value"), _digits(F.col("cnpj")).alias("_issuer"), F.col("data_emissao").alias("_day")
    )
    usable = F.col("_issuer").isNotNull() & F.col("_day").isNotNull()
    candidates = (
        latest_invoice_events(headers, "evento_mais_recente", "cpf_cnpj_emitente", "data_emissao", "valor_nota_fiscal")
        .select(
            _digits(F.col("cpf_cnpj_emitente")).alias("_issuer"),
            F.col("data_emissao").cast("date").alias("_day"),
            F.col("valor_nota_fiscal").alias("_value"),
            F.struct(KEY, F.col("valor_nota_fiscal").alias("value"), "cancelada").alias("_invoice"),
        )
        .filter(usable)
        .groupBy(*group, "_value")
        .agg(F.min("_invoice").alias("_invoice"))
    )
    together = rows.filter(usable).unionByName(candidates, allowMissingColumns=True)
    valued = F.when(F.col("_value").isNotNull(), F.col("_invoice"))

    def neighbour(order: Column) -> Column:
        upto = Window.partitionBy(*group).orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
        return F.last(valued, ignorenulls=True).over(upto)

    def measured(invoice: Column) -> Column:
        distance = F.abs(F.col("_value") - invoice["value"])
        return F.when(distance.isNotNull(), F.struct(distance.alias("distance"), invoice.alias("invoice")))

    near = together.select(
        "*",
        neighbour(F.col("_value").asc()).alias("_below"),
        neighbour(F.col("_value").desc()).alias("_above"),
        F.min("_invoice").over(Window.partitionBy(*group)).alias("_any"),
    ).filter(F.col("id").isNotNull())
    nearest = F.least(measured(F.col("_below")), measured(F.col("_above")))["invoice"]
    chosen = near.select("id", "_value", F.coalesce(nearest, F.col("_any")).alias("_invoice"), F.lit(True).alias("_usable"))
    unusable = rows.filter(~usable).select("id", "_value", F.lit(False).alias("_usable"))
    difference = (F.col("_value") - F.col("_invoice.value")).cast("decimal(38,2)")
    return chosen.unionByName(unusable, allowMissingColumns=True).select(
        "id",
        F.col(f"_invoice.{KEY}").alias(KEY),
        difference.alias("diferenca"),
        F.when(~F.col("_usable"), "sem_dados")
        .when(F.col("_invoice").isNull(), "nao_encontrada")
        .when(F.col("_invoice.cancelada"), "cancelada")
        .when(difference == 0, "confere")
        .otherwise("valor_diverge")
        .alias("situacao"),
    )
