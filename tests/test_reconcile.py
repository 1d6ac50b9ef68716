"""Registry cleaning and matching, roster changes, voucher order and workbook problems."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fiscalflow.operators import benefits as ben
from fiscalflow.operators import reconcile
from fiscalflow.operators.invoices import latest_invoice_events
from fiscalflow.operators.registry import typed_registry
from fiscalflow.plans import benefits, registry
from fiscalflow.sources.tables import read_table


def digits(text):
    return "".join(c for c in text or "" if c in "0123456789")


def walked_matches(stored, invoices):
    """Every registry row compared with every invoice of its issuer and day."""
    groups = defaultdict(list)
    for i in invoices:
        if i.data_emissao:
            groups[digits(i.cpf_cnpj_emitente), i.data_emissao.date()].append(i)
    for row in stored:
        if not digits(row.cnpj) or row.data_emissao is None:
            yield row.id, None, None, "sem_dados"
            continue

        def order(i, value=row.valor_total):
            known = value is not None and i.valor_nota_fiscal is not None
            return not known, abs(value - i.valor_nota_fiscal) if known else 0, i.chave_acesso

        best = min(groups[digits(row.cnpj), row.data_emissao], key=order, default=None)
        if best is None:
            yield row.id, None, None, "nao_encontrada"
            continue
        known = not order(best)[0]
        difference = row.valor_total - best.valor_nota_fiscal if known else None
        state = "cancelada" if best.cancelada else "confere" if difference == 0 else "valor_diverge"
        yield row.id, best.chave_acesso, difference, state


def made_up_rows(spark):
    """Invoices of one issuer and day, and registry rows around their values (made up for the test)."""
    header = ("chave_acesso", "data_hora_evento", "evento_mais_recente", "cpf_cnpj_emitente", "uf_emitente", "data_emissao",
              "valor_nota_fiscal", "uf_destinatario", "municipio_emitente", "cnpj_destinatario")
    values = [("c", "10.00"), ("b", "10.00"), ("a", "14.00"), ("d", None), ("e", "30.00")]
    headers = [(k, "02/01/2025 10:00:00", "Cancelamento" if k == "e" else "Autorização de Uso", "12.3", "SP",
                "01/01/2025 23:59:00", v, "SP", "X", "1") for k, v in values]
    headers.append(("z", "02/01/2025 10:00:00", "Autorização de Uso", "9", "SP", "01/01/2025 08:00:00", None, "SP", "X", "1"))
    stored = [("123", "01/01/2025", v) for v in ("10.00", "12.00", "12.01", "1.00", "99.00", None)]
    stored += [("9", "2025-01-01", "5.00"), ("--", "2025-01-01", "5.00"), (None, "x", None), ("123", "2025-01-02", "10.00")]
    rows = [(k, "", c, d, v, "PENDENTE", None) for k, (c, d, v) in enumerate(stored)]
    schema = "id long, tipo_despesa string, cnpj string, data_emissao string, valor_total string, status string, imagem_hash string"
    return spark.createDataFrame(rows, schema), spark.createDataFrame(headers, ", ".join(f"{c} string" for c in header))


@pytest.mark.parametrize("folder", ["made up", "sf0.01", "odd"])
def test_matches_equal_a_walk_over_all_invoices(spark, sf001, odd, folder):
    if folder == "made up":
        stored, headers = made_up_rows(spark)
    else:
        stored, headers = (read_table(spark, sf001 if folder == "sf0.01" else odd, t) for t in ("registry_invoices", "nf_headers"))
    got = reconcile.match_registry_invoices(stored, headers).collect()
    want = walked_matches(typed_registry(stored).collect(), latest_invoice_events(headers).collect())
    assert Counter(map(tuple, got)) == Counter(want)


def test_cleaning(spark, odd, tmp_path):
    rows = [
        (1, " alimentacao ", "11.222.333/0001-81", "31/12/2024", "1.005", "PEDENTE", "h"),
        (2, "COMBUSTÍVEL", "--", "2025-02-30", "1,5", "OUTRO", None),
        (3, "Outra ", None, None, None, "PENDENTE", None),
    ]
    schema = "id long, tipo_despesa string, cnpj string, data_emissao string, valor_total string, status string, imagem_hash string"
    cleaned = reconcile.clean_registry(spark.createDataFrame(rows, schema)).drop("armazenado")
    first, second, third = cleaned.orderBy("id").collect()
    assert first[1:6] == ("Alimentação", "11222333000181", dt.date(2024, 12, 31), first.valor_total, "PENDENTE")
    assert str(first.valor_total) == "1.01" and first.problemas == []
    assert second[1:5] == ("Combustível", None, None, None) and second.problemas == ["cnpj", "data_emissao", "valor_total"]
    assert third.tipo_despesa == "Outra " and third.problemas == []
    again = reconcile.clean_registry(cleaned).drop("armazenado", "problemas")
    assert again.exceptAll(cleaned.drop("problemas")).isEmpty()
    result = registry.clean_registry(spark, odd, str(tmp_path / "out"))
    wrong = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert wrong.count() == result.filter(F.size("problemas") > 0).count()
    assert result.count() == read_table(spark, odd, "registry_invoices").count()


@pytest.mark.parametrize("direction", [ben.FROM_CUTOFF, ben.BEFORE_CUTOFF])
def test_roster_changes_are_the_difference_of_two_exclusion_lists(spark, sf001, direction):
    start, end = dt.date(2025, 4, 15), dt.date(2025, 5, 15)
    tables = [read_table(spark, sf001, t) for t in ("hr_employees", "hr_leaves", "hr_terminations", "hr_abroad")]
    before, after = (dict(map(tuple, ben.roster_exclusions(*tables, day, direction).collect())) for day in (start, end))
    want = {(direction, m, "entra", r) for m, r in before.items() if m not in after}
    want |= {(direction, m, "sai", r) for m, r in after.items() if m not in before}
    got = benefits.roster_changes(spark, sf001, start, end, (direction,)).select("sentido", "matricula", "mudanca", "motivo")
    assert want and {tuple(row) for row in got.collect()} == want
    assert benefits.roster_changes(spark, sf001, end, end).isEmpty()


def test_order_adds_up_the_roster(spark, sf001):
    days, amounts, people, open_ = defaultdict(list), defaultdict(list), Counter(), Counter()
    states = {r.matricula: r.estado for r in benefits.union_terms(spark, sf001).collect()}
    for r in benefits.roster(spark, sf001).collect():
        key = r.empresa, states[r.matricula]
        paid = None if r.dias_uteis is None else max(r.dias_uteis - r.qtde_dias_ferias, 0)
        amount = None if paid is None or r.valor_diario_sindicato is None else paid * r.valor_diario_sindicato
        people[key] += 1
        open_[key] += amount is None
        days[key] += [paid] * (paid is not None)
        amounts[key] += [amount] * (amount is not None)
    want = {(*k, n, sum(days[k]) if days[k] else None, sum(amounts[k]) if amounts[k] else None, open_[k]) for k, n in people.items()}
    assert {tuple(row) for row in benefits.meal_voucher_order(spark, sf001).collect()} == want


def test_workbook_problems(spark):
    def table(columns, *rows):
        return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns.split()))

    employees = table("matricula empresa titulo_do_cargo sindicato", ("1", "E", "A", "SINDPD SP"), ("2", "E", "A", "?"), ("2", "E", "A", "?"), ("3", "E", "A", " "))
    found = ben.workbook_problems(
        employees,
        table("matricula unnamed_3", ("1", " Retorno em 10/13"), ("1", "retorno em 10/12"), ("9", None)),
        table("matricula data_demissao", ("1", "2025-05-01 00:00:00"), ("1", None), ("2", "31/02/2025")),
        table("matricula dias_de_ferias", ("1", "10"), ("3", "dez"), ("3", None)),
        table("matricula observacao", ("8", None), ("1", None)),
        table("sindicato dias_uteis", ("SINDPD SP", "22")),
        table("estado valor", ("São Paulo", "37.5")),
    )
    assert {tuple(row) for row in found.collect()} == {
        ("hr_employees", "2", "sindicato_sem_valor", 2), ("hr_employees", "2", "sindicato_sem_dias", 2),
        ("hr_leaves", "1", "retorno_ilegivel", 1), ("hr_leaves", "9", "matricula_desconhecida", 1),
        ("hr_terminations", "1", "data_ilegivel", 1), ("hr_terminations", "2", "data_ilegivel", 1),
        ("hr_vacations", "3", "dias_ilegiveis", 2), ("hr_abroad", "8", "matricula_desconhecida", 1),
    }
