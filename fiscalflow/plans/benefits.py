"""Meal-voucher roster jobs over a folder of HR tables.

``data_dir`` holds the workbook tables as Parquet, all text: ``hr_employees``
(active staff), ``hr_leaves``, ``hr_terminations``, ``hr_vacations``,
``hr_abroad``, and the union lookups ``union_workdays`` and ``union_rates``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fiscalflow.operators import benefits as ben
from fiscalflow.session import run_dir
from fiscalflow.sources.exports import write_delimited
from fiscalflow.sources.tables import read_table, stage


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def filter_unionized(spark: SparkSession, data_dir: str) -> DataFrame:
    return ben.filter_unionized(_t(spark, data_dir, "hr_employees"))


def filter_job_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ben.filter_job_titles(_t(spark, data_dir, "hr_employees"))


def join_union_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return ben.join_union_rate(_t(spark, data_dir, "hr_employees"), _t(spark, data_dir, "union_rates"))


def join_working_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return ben.join_working_days(_t(spark, data_dir, "hr_employees"), _t(spark, data_dir, "union_workdays"))


def exclude_on_leave(spark: SparkSession, data_dir: str, cutoff: dt.date = ben.CUTOFF) -> DataFrame:
    return ben.exclude_on_leave(_t(spark, data_dir, "hr_employees"), _t(spark, data_dir, "hr_leaves"), cutoff)


def exclude_abroad(spark: SparkSession, data_dir: str) -> DataFrame:
    return ben.exclude_abroad(_t(spark, data_dir, "hr_employees"), _t(spark, data_dir, "hr_abroad"))


def exclude_terminated(spark: SparkSession, data_dir: str, cutoff: dt.date = ben.CUTOFF) -> DataFrame:
    return ben.exclude_terminated(_t(spark, data_dir, "hr_employees"), _t(spark, data_dir, "hr_terminations"), cutoff)


def union_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return ben.union_terms(
        _t(spark, data_dir, "hr_employees"), _t(spark, data_dir, "union_workdays"), _t(spark, data_dir, "union_rates")
    )


def vacation_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return ben.vacation_days(
        _t(spark, data_dir, "hr_employees"), _t(spark, data_dir, "hr_vacations"), _t(spark, data_dir, "union_workdays")
    )


def leave_days(spark: SparkSession, data_dir: str, cutoff: dt.date = ben.CUTOFF) -> DataFrame:
    return ben.leave_days(_t(spark, data_dir, "hr_leaves"), cutoff)


def extract_return_dates(spark: SparkSession, data_dir: str, year: int = ben.CUTOFF.year) -> DataFrame:
    return ben.extract_return_dates(_t(spark, data_dir, "hr_leaves"), year)


def roster_exclusions(spark: SparkSession, data_dir: str, cutoff: dt.date = ben.CUTOFF) -> DataFrame:
    return ben.roster_exclusions(
        _t(spark, data_dir, "hr_employees"),
        _t(spark, data_dir, "hr_leaves"),
        _t(spark, data_dir, "hr_terminations"),
        _t(spark, data_dir, "hr_abroad"),
        cutoff,
    )


def roster(spark: SparkSession, data_dir: str, cutoff: dt.date = ben.CUTOFF) -> DataFrame:
    """The roster as a DataFrame, without writing it."""
    return ben.meal_voucher_roster(
        _t(spark, data_dir, "hr_employees"),
        _t(spark, data_dir, "hr_leaves"),
        _t(spark, data_dir, "hr_terminations"),
        _t(spark, data_dir, "hr_vacations"),
        _t(spark, data_dir, "hr_abroad"),
        _t(spark, data_dir, "union_workdays"),
        _t(spark, data_dir, "union_rates"),
        cutoff,
    )


def export_roster(df: DataFrame, out_dir: str) -> str:
    """Write the roster as ``;``-separated UTF-8 CSV with a header row."""
    write_delimited(df, out_dir, sep=";")
    return out_dir


def meal_voucher_roster(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, cutoff: dt.date = ben.CUTOFF
) -> DataFrame:
    """Compute the roster once, export it as CSV (under the shared folder by default), return it.

    The roster is written once as Parquet next to the export; both the CSV
    and the returned rows are read from it, so nothing is computed twice.
    """
    out = out_dir or run_dir(spark, "roster")
    df = stage(roster(spark, data_dir, cutoff), f"{out}/_roster")
    export_roster(df, f"{out}/csv")
    return df


def roster_changes(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = dt.date(2025, 4, 15),
    end: dt.date = ben.CUTOFF,
    directions: tuple[str, ...] = (ben.FROM_CUTOFF, ben.BEFORE_CUTOFF),
) -> DataFrame:
    """Employees who enter or leave the roster between two cutoffs, and the rule behind it."""
    tables = (_t(spark, data_dir, name) for name in ("hr_employees", "hr_leaves", "hr_terminations", "hr_abroad"))
    return ben.roster_changes(*tables, start, end, directions)


def meal_voucher_order(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, cutoff: dt.date = ben.CUTOFF
) -> DataFrame:
    """The order per company and union state; each employee's days and amount are written under ``out_dir``."""
    out = out_dir or run_dir(spark, "order")
    return ben.meal_voucher_order(stage(ben.payable_days(roster(spark, data_dir, cutoff)), f"{out}/employees"))


def hr_workbook_problems(spark: SparkSession, data_dir: str, year: int = ben.CUTOFF.year) -> DataFrame:
    """Workbook entries to correct before the vouchers are paid."""
    names = (
        "hr_employees", "hr_leaves", "hr_terminations", "hr_vacations", "hr_abroad", "union_workdays", "union_rates"
    )
    return ben.workbook_problems(*(_t(spark, data_dir, name) for name in names), year)


# ----------------------------------------------------------------- reference SQL
# DuckDB SQL over the same tables, stating each job's result with the default
# cutoff 2025-05-15; the tests compare the jobs with it.

_CUT = "DATE '2025-05-15'"
_RET = (
    "CASE WHEN lower(trim(unnamed_3)) LIKE 'retorno%' AND regexp_matches(trim(unnamed_3), '[0-9]{2}/[0-9]{2}$') "
    "THEN CAST(try_strptime('2025-' || regexp_extract(trim(unnamed_3), '([0-9]{2})/([0-9]{2})$', 2) || '-' || "
    "regexp_extract(trim(unnamed_3), '([0-9]{2})/([0-9]{2})$', 1), '%Y-%m-%d') AS DATE) END"
)
_STATE = (
    "CASE WHEN upper(trim(sindicato)) LIKE 'SINDPD SP%' THEN 'São Paulo' "
    "WHEN upper(trim(sindicato)) LIKE 'SINDPPD RS%' THEN 'Rio Grande do Sul' "
    "WHEN upper(trim(sindicato)) LIKE 'SITEPD PR%' THEN 'Paraná' "
    "WHEN upper(trim(sindicato)) LIKE 'SINDPD RJ%' THEN 'Rio de Janeiro' END"
)

EXTRACT_RETURN_DATES_SQL = f"SELECT matricula, unnamed_3, {_RET} AS data_retorno FROM hr_leaves"

LEAVE_DAYS_SQL = f"""
SELECT matricula, MAX(ret) AS data_retorno, bool_or(ret IS NULL OR ret >= {_CUT}) AS ainda_afastado,
       CAST(CASE WHEN bool_or(ret IS NULL OR ret >= {_CUT}) THEN 0 ELSE date_diff('day', MAX(ret), {_CUT}) END AS INTEGER)
         AS qtde_dias_licenca
FROM (SELECT matricula, {_RET} AS ret FROM hr_leaves) GROUP BY matricula
"""

UNION_TERMS_SQL = f"""
WITH k AS (SELECT DISTINCT matricula, sindicato, upper(trim(sindicato)) AS u, {_STATE} AS estado FROM hr_employees),
r AS (SELECT estado, MAX(CASE WHEN regexp_full_match(trim(valor), '-?[0-9]+(\\.[0-9]+)?')
                             THEN TRY_CAST(trim(valor) AS DECIMAL(18,2)) END) AS valor_diario_sindicato
      FROM union_rates GROUP BY 1),
d AS (SELECT upper(trim(sindicato)) AS u, MAX(CASE WHEN regexp_full_match(trim(dias_uteis), '[0-9]+')
                                               THEN TRY_CAST(trim(dias_uteis) AS INTEGER) END) AS dias_uteis_base
      FROM union_workdays GROUP BY 1)
SELECT k.matricula, k.sindicato, k.estado, r.valor_diario_sindicato, d.dias_uteis_base
FROM k LEFT JOIN r ON r.estado = k.estado LEFT JOIN d ON d.u = k.u
"""

VACATION_DAYS_SQL = f"""
WITH t AS ({UNION_TERMS_SQL}),
v AS (SELECT matricula, LEAST(COALESCE(SUM(CASE WHEN regexp_full_match(trim(dias_de_ferias), '[0-9]+')
                                             THEN TRY_CAST(trim(dias_de_ferias) AS INTEGER) END), 0), 30) AS d
      FROM hr_vacations GROUP BY 1)
SELECT t.matricula, CAST(COALESCE(v.d, 0) AS INTEGER) AS dias_ferias_corridos,
       CAST(CASE WHEN COALESCE(v.d, 0) = 0 THEN 0 WHEN t.dias_uteis_base IS NULL THEN NULL
                 ELSE (2 * t.dias_uteis_base * v.d + 30) // 60 END AS INTEGER) AS qtde_dias_ferias
FROM t LEFT JOIN v ON v.matricula = t.matricula
"""

_TERM_DATE = (
    "COALESCE(CASE WHEN regexp_full_match(data_demissao, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\\.[0-9]+)?)?)?') "
    "THEN CAST(try_strptime(substr(data_demissao, 1, 10), '%Y-%m-%d') AS DATE) END, "
    "CASE WHEN regexp_full_match(data_demissao, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND CAST(substr(data_demissao, 7, 4) AS INTEGER) >= 100 "
    "THEN CAST(try_strptime(data_demissao, '%d/%m/%Y') AS DATE) END)"
)

_STATUS_CTE = f"""
e AS (SELECT DISTINCT matricula, empresa, titulo_do_cargo, sindicato FROM hr_employees),
lv AS ({LEAVE_DAYS_SQL}),
ab AS (SELECT DISTINCT matricula FROM hr_abroad),
tm AS (SELECT matricula, bool_or(COALESCE(d >= {_CUT} AND upper(trim(comunicado_de_desligamento)) = 'OK', false)) AS hit
       FROM (SELECT *, {_TERM_DATE} AS d FROM hr_terminations) GROUP BY matricula),
st AS (
  SELECT e.*, lv.qtde_dias_licenca,
    CASE WHEN e.sindicato IS NULL OR trim(e.sindicato) = '' THEN 'sem_sindicato'
         WHEN e.titulo_do_cargo IS NULL OR trim(e.titulo_do_cargo) = ''
              OR regexp_matches(strip_accents(upper(e.titulo_do_cargo)),
                                '(^|[^\\p{{L}}\\p{{N}}])(ESTAGIARIO|ESTAGIARIA|APRENDIZ|DIRETOR|DIRETORA)([^\\p{{L}}\\p{{N}}]|$)')
              THEN 'cargo'
         WHEN COALESCE(lv.ainda_afastado, false) THEN 'afastado'
         WHEN ab.matricula IS NOT NULL THEN 'exterior'
         WHEN COALESCE(tm.hit, false) THEN 'desligado' END AS motivo
  FROM e LEFT JOIN lv ON lv.matricula = e.matricula LEFT JOIN ab ON ab.matricula = e.matricula
         LEFT JOIN tm ON tm.matricula = e.matricula
)"""

ROSTER_EXCLUSIONS_SQL = f"WITH {_STATUS_CTE} SELECT matricula, motivo FROM st WHERE motivo IS NOT NULL"

MEAL_VOUCHER_ROSTER_SQL = f"""
WITH {_STATUS_CTE},
ut AS ({UNION_TERMS_SQL}),
vd AS ({VACATION_DAYS_SQL})
SELECT st.matricula, st.empresa, st.titulo_do_cargo, st.sindicato, ut.valor_diario_sindicato,
       CAST(CASE WHEN ut.dias_uteis_base IS NULL THEN NULL
                 ELSE GREATEST(ut.dias_uteis_base - COALESCE(st.qtde_dias_licenca, 0), 0) END AS INTEGER) AS dias_uteis,
       vd.qtde_dias_ferias, CAST(COALESCE(st.qtde_dias_licenca, 0) AS INTEGER) AS qtde_dias_licenca
FROM st JOIN ut ON ut.matricula = st.matricula JOIN vd ON vd.matricula = st.matricula
WHERE st.motivo IS NULL
"""

_EMPLOYEES = "SELECT DISTINCT matricula, empresa, titulo_do_cargo, sindicato FROM hr_employees"
_TITLE_EXCLUDED = (
    "(titulo_do_cargo IS NULL OR trim(titulo_do_cargo) = '' OR regexp_matches(strip_accents(upper(titulo_do_cargo)), "
    "'(^|[^\\p{L}\\p{N}])(ESTAGIARIO|ESTAGIARIA|APRENDIZ|DIRETOR|DIRETORA)([^\\p{L}\\p{N}]|$)'))"
)

FILTER_UNIONIZED_SQL = f"SELECT * FROM ({_EMPLOYEES}) WHERE sindicato IS NOT NULL AND trim(sindicato) <> ''"

FILTER_JOB_TITLES_SQL = f"SELECT * FROM ({_EMPLOYEES}) WHERE NOT {_TITLE_EXCLUDED}"

JOIN_UNION_RATE_SQL = f"SELECT matricula, sindicato, estado, valor_diario_sindicato FROM ({UNION_TERMS_SQL})"

JOIN_WORKING_DAYS_SQL = f"SELECT matricula, sindicato, dias_uteis_base FROM ({UNION_TERMS_SQL})"

EXCLUDE_ON_LEAVE_SQL = f"""
SELECT * FROM ({_EMPLOYEES}) e
WHERE matricula NOT IN (SELECT matricula FROM ({LEAVE_DAYS_SQL}) WHERE ainda_afastado)
"""

EXCLUDE_ABROAD_SQL = f"SELECT * FROM ({_EMPLOYEES}) WHERE matricula NOT IN (SELECT matricula FROM hr_abroad)"

EXCLUDE_TERMINATED_SQL = f"""
SELECT * FROM ({_EMPLOYEES})
WHERE matricula NOT IN (
  SELECT matricula FROM (SELECT *, {_TERM_DATE} AS d FROM hr_terminations)
  WHERE d >= {_CUT} AND upper(trim(comunicado_de_desligamento)) = 'OK')
"""
