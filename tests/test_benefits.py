"""Roster jobs against reference SQL, and the worked roster on small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fiscalflow.operators import benefits as ben
from fiscalflow.plans import benefits as P
from tests.oracle import assert_same_rows, duck

PAIRS = [
    (P.extract_return_dates, P.EXTRACT_RETURN_DATES_SQL),
    (P.leave_days, P.LEAVE_DAYS_SQL),
    (P.union_terms, P.UNION_TERMS_SQL),
    (P.vacation_days, P.VACATION_DAYS_SQL),
    (P.roster_exclusions, P.ROSTER_EXCLUSIONS_SQL),
    (P.roster, P.MEAL_VOUCHER_ROSTER_SQL),
    (P.filter_unionized, P.FILTER_UNIONIZED_SQL),
    (P.filter_job_titles, P.FILTER_JOB_TITLES_SQL),
    (P.join_union_rate, P.JOIN_UNION_RATE_SQL),
    (P.join_working_days, P.JOIN_WORKING_DAYS_SQL),
    (P.exclude_on_leave, P.EXCLUDE_ON_LEAVE_SQL),
    (P.exclude_abroad, P.EXCLUDE_ABROAD_SQL),
    (P.exclude_terminated, P.EXCLUDE_TERMINATED_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, sf001, odd, job, sql, folder):
    data_dir = sf001 if folder == "sf0.01" else odd
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


SP = "SINDPD SP - SINDICATO DE TESTE"
RS = "SINDPPD RS - SINDICATO DE TESTE"
PR = "SITEPD PR - SINDICATO DE TESTE"
RJ = "SINDPD RJ - SINDICATO DE TESTE"


def test_worked_roster(spark):
    """The worked example: eight eligible employees and eight exclusions (made-up rows)."""
    emp = [
        ("1", "E", "ANALISTA", SP), ("2", "E", "ANALISTA", RS), ("3", "E", "ANALISTA", PR),
        ("4", "E", "ANALISTA", RJ), ("5", "E", "ANALISTA", SP), ("6", "E", "ANALISTA", SP),
        ("7", "E", "ANALISTA", "SINDICATO DESCONHECIDO"), ("8", "E", "ASSISTENTE DE DIRETORIA", SP),
        ("9", "E", "ANALISTA", SP), ("10", "E", "ANALISTA", SP), ("11", "E", "ANALISTA", SP),
        ("12", "E", "Estagiário", SP), ("13", "E", "APRENDIZ", SP), ("14", "E", "DIRETORA", SP),
        ("15", "E", None, SP), ("16", "E", "ANALISTA", "   "), ("17", "E", "ANALISTA", SP),
        ("1", "E", "ANALISTA", SP),
    ]
    employees = spark.createDataFrame(
        emp, "matricula string, empresa string, titulo_do_cargo string, sindicato string"
    ).withColumn("situacao", F.lit("Trabalhando"))
    leaves = spark.createDataFrame(
        [("4", "Licença", None, "retorno em 10/05"), ("9", "Licença", None, "retorno em 15/05"), ("10", "Licença", None, None)],
        "matricula string, tipo_afastamento string, na_compra string, unnamed_3 string",
    )
    terms = spark.createDataFrame(
        [("5", "2025-05-14 00:00:00", "OK"), ("6", "20/05/2025", None), ("17", "2025-05-15", "Ok")],
        "matricula string, data_demissao string, comunicado_de_desligamento string",
    )
    vac = spark.createDataFrame([("2", "30"), ("3", "10")], "matricula string, dias_de_ferias string")
    abroad = spark.createDataFrame([("11", None)], "matricula string, observacao string")
    days = spark.createDataFrame([(SP, "22"), (RS, "21"), (PR, "20"), (RJ, "19")], "sindicato string, dias_uteis string")
    rates = spark.createDataFrame(
        [("São Paulo", "40.00"), ("Rio Grande do Sul", "30.00"), ("Paraná", "32.50"), ("Rio de Janeiro", "36.00")],
        "estado string, valor string",
    )
    roster = ben.meal_voucher_roster(employees, leaves, terms, vac, abroad, days, rates, dt.date(2025, 5, 15))
    got = {r.matricula: (r.valor_diario_sindicato, r.dias_uteis, r.qtde_dias_ferias, r.qtde_dias_licenca) for r in roster.collect()}
    assert got == {
        "1": (Decimal("40.00"), 22, 0, 0),
        "2": (Decimal("30.00"), 21, 21, 0),
        "3": (Decimal("32.50"), 20, 7, 0),
        "4": (Decimal("36.00"), 14, 0, 5),
        "5": (Decimal("40.00"), 22, 0, 0),
        "6": (Decimal("40.00"), 22, 0, 0),
        "7": (None, None, 0, 0),
        "8": (Decimal("40.00"), 22, 0, 0),
    }
    excluded = {r.matricula: r.motivo for r in ben.roster_exclusions(employees, leaves, terms, abroad).collect()}
    assert excluded == {
        "9": "afastado", "10": "afastado", "11": "exterior", "12": "cargo", "13": "cargo",
        "14": "cargo", "15": "cargo", "16": "sem_sindicato", "17": "desligado",
    }


def test_roster_csv_round_trip(spark, sf001, tmp_path):
    out = str(tmp_path / "roster")
    df = P.meal_voucher_roster(spark, sf001, out_dir=out)
    back = spark.read.option("sep", ";").option("header", "true").csv(f"{out}/csv")
    assert back.columns == ben.ROSTER_COLUMNS
    as_text = {tuple(None if v is None else str(v) for v in r) for r in df.collect()}
    assert {tuple(r) for r in back.collect()} == as_text
    assert len(as_text) == df.count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_roster_one_row_per_employee(spark, sf001, odd, folder):
    data_dir = sf001 if folder == "sf0.01" else odd
    roster = P.roster(spark, data_dir)
    excluded = P.roster_exclusions(spark, data_dir)
    employees = {r.matricula for r in spark.read.parquet(f"{data_dir}/hr_employees.parquet").select("matricula").collect()}
    in_roster = [r.matricula for r in roster.select("matricula").collect()]
    out = [r.matricula for r in excluded.select("matricula").collect()]
    assert len(in_roster) == len(set(in_roster))
    assert set(in_roster).isdisjoint(out)
    assert set(in_roster) | set(out) == employees
