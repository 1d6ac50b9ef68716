"""Meal-voucher roster from HR workbook tables.

All inputs are text tables as loaded from the workbooks.  Every side table is
first reduced to one row per ``matricula`` (or per union), so the joins never
multiply rows and repeated workbook lines change nothing.  The joins all key
on ``matricula``: each input is shuffled once and the join chain stays
co-partitioned.  The two union lookups are tiny and broadcast after a size
check; the union-to-state rule is a fixed ``CASE`` expression, not a join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalflow.functions.text import fold, is_blank, whole_word_pattern
from fiscalflow.functions.values import br_date, day_month_in_year, decimal_text, int_text, iso_date

CUTOFF = dt.date(2025, 5, 15)

# Start of the (trimmed, upper-cased) union name -> state of its meal-voucher rate.
UNION_STATE_PREFIXES: list[tuple[str, str]] = [
    ("SINDPD SP", "São Paulo"),
    ("SINDPPD RS", "Rio Grande do Sul"),
    ("SITEPD PR", "Paraná"),
    ("SINDPD RJ", "Rio de Janeiro"),
]

# Job titles that leave an employee out: interns, apprentices and directors.
EXCLUDED_TITLE_WORDS = ["ESTAGIARIO", "ESTAGIARIA", "APRENDIZ", "DIRETOR", "DIRETORA"]

# Exclusion reasons, in the order the rules apply.
REASON_NO_UNION = "sem_sindicato"
REASON_TITLE = "cargo"
REASON_ON_LEAVE = "afastado"
REASON_ABROAD = "exterior"
REASON_TERMINATED = "desligado"

# Which terminations exclude: those dated on or after the cutoff, or those before it.
FROM_CUTOFF = "a_partir"
BEFORE_CUTOFF = "antes"

ROSTER_COLUMNS = [
    "matricula",
    "empresa",
    "titulo_do_cargo",
    "sindicato",
    "valor_diario_sindicato",
    "dias_uteis",
    "qtde_dias_ferias",
    "qtde_dias_licenca",
]


def _date_lit(d: dt.date) -> Column:
    return F.lit(d).cast("date")


def union_key(sindicato: Column) -> Column:
    return F.upper(F.trim(sindicato))


def union_state(sindicato: Column) -> Column:
    u = union_key(sindicato)
    out = None
    for prefix, state in UNION_STATE_PREFIXES:
        cond = u.startswith(prefix)
        out = F.when(cond, F.lit(state)) if out is None else out.when(cond, F.lit(state))
    return out


def distinct_employees(employees: DataFrame) -> DataFrame:
    """One row per ``matricula``: repeated rows of an employee are exact copies."""
    return employees.select("matricula", "empresa", "titulo_do_cargo", "sindicato").distinct()


def _rate_lookup(rates: DataFrame) -> DataFrame:
    table = rates.groupBy("estado").agg(F.max(decimal_text(F.trim("valor"), 18, 2)).alias("valor_diario_sindicato"))
    return table


def _days_lookup(workdays: DataFrame) -> DataFrame:
    table = workdays.groupBy(union_key(F.col("sindicato")).alias("_union")).agg(
        F.max(int_text(F.trim("dias_uteis"))).alias("dias_uteis_base")
    )
    return table


def with_union_terms(emps: DataFrame, workdays: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``estado``, ``valor_diario_sindicato`` and ``dias_uteis_base``.

    The two lookups are independent: a union may have working days but no rate.
    """
    with_keys = emps.withColumn("estado", union_state(F.col("sindicato"))).withColumn(
        "_union", union_key(F.col("sindicato"))
    )
    out = with_keys.join(_rate_lookup(rates), "estado", "left").join(_days_lookup(workdays), "_union", "left")
    return out.drop("_union")


def union_terms(employees: DataFrame, workdays: DataFrame, rates: DataFrame) -> DataFrame:
    emps = employees.select("matricula", "sindicato").distinct()
    return with_union_terms(emps, workdays, rates).select(
        "matricula", "sindicato", "estado", "valor_diario_sindicato", "dias_uteis_base"
    )


# ----------------------------------------------------------------- vacation


def vacation_totals(vacations: DataFrame) -> DataFrame:
    """Calendar vacation days per employee: whole numbers summed, capped at 30.

    Every row counts (split vacations), repeated ones included.
    """
    days = int_text(F.trim("dias_de_ferias"))
    return vacations.groupBy("matricula").agg(
        F.least(F.coalesce(F.sum(days), F.lit(0)), F.lit(30)).cast("int").alias("dias_ferias_corridos")
    )


def vacation_deduction(d: Column, base: Column) -> Column:
    """``base * d / 30`` rounded half up, in integers; 0 without vacation."""
    return (
        F.when(d == 0, F.lit(0))
        .when(base.isNull(), F.lit(None))
        .otherwise(F.floor((2 * base * d + 30) / 60))
        .cast("int")
    )


def vacation_days(employees: DataFrame, vacations: DataFrame, workdays: DataFrame) -> DataFrame:
    emps = employees.select("matricula", "sindicato").distinct()
    days = _days_lookup(workdays)
    base = emps.withColumn("_union", union_key(F.col("sindicato"))).join(days, "_union", "left")
    d = F.coalesce(F.col("dias_ferias_corridos"), F.lit(0))
    return base.join(vacation_totals(vacations), "matricula", "left").select(
        "matricula",
        d.cast("int").alias("dias_ferias_corridos"),
        vacation_deduction(d, F.col("dias_uteis_base")).alias("qtde_dias_ferias"),
    )


# ----------------------------------------------------------------- leave


def return_date(note: Column, year: int) -> Column:
    """Return date from a note starting with ``retorno`` and ending with ``DD/MM``."""
    t = F.trim(note)
    pattern = r"([0-9]{2})/([0-9]{2})$"
    qualifies = F.lower(t).startswith("retorno") & t.rlike(pattern)
    day = F.regexp_extract(t, pattern, 1).cast("int")
    month = F.regexp_extract(t, pattern, 2).cast("int")
    return F.when(qualifies, day_month_in_year(day, month, F.lit(year)))


def extract_return_dates(leaves: DataFrame, year: int = CUTOFF.year) -> DataFrame:
    return leaves.select("matricula", "unnamed_3", return_date(F.col("unnamed_3"), year).alias("data_retorno"))


def still_away(cutoff: dt.date) -> Column:
    """Whether any of an employee's leaves has no readable return before the cutoff."""
    return F.max(F.coalesce(return_date(F.col("unnamed_3"), cutoff.year) >= _date_lit(cutoff), F.lit(True)))


def leave_days(leaves: DataFrame, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Per employee with leave rows: latest return, whether still away, days back before the cutoff."""
    ret = return_date(F.col("unnamed_3"), cutoff.year)
    cut = _date_lit(cutoff)
    per_emp = leaves.groupBy("matricula").agg(F.max(ret).alias("data_retorno"), still_away(cutoff).alias("ainda_afastado"))
    return per_emp.select(
        "matricula",
        "data_retorno",
        "ainda_afastado",
        F.when(~F.col("ainda_afastado"), F.datediff(cut, F.col("data_retorno")))
        .otherwise(F.lit(0))
        .cast("int")
        .alias("qtde_dias_licenca"),
    )


# ----------------------------------------------------------------- exclusions


def termination_date(c: Column) -> Column:
    """``YYYY-MM-DD`` with an optional time, or ``DD/MM/YYYY``; else null."""
    iso_with_time = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?\z")
    return F.coalesce(F.when(iso_with_time, iso_date(F.substring(c, 1, 10))), br_date(c))


def terminated_flags(terminations: DataFrame, cutoff: dt.date = CUTOFF, direction: str = FROM_CUTOFF) -> DataFrame:
    """Whether each employee has a termination with notice OK on the excluding side of the cutoff."""
    return terminations.groupBy("matricula").agg(terminated(cutoff, direction).alias("_desligado"))


def terminated(cutoff: dt.date, direction: str) -> Column:
    """Whether any of an employee's terminations excludes them."""
    if direction not in (FROM_CUTOFF, BEFORE_CUTOFF):
        raise ValueError(f"direction must be {FROM_CUTOFF!r} or {BEFORE_CUTOFF!r}, not {direction!r}")
    d = termination_date(F.col("data_demissao"))
    excluding = d >= _date_lit(cutoff) if direction == FROM_CUTOFF else d < _date_lit(cutoff)
    notice_ok = F.upper(F.trim("comunicado_de_desligamento")) == "OK"
    return F.max(F.coalesce(excluding & notice_ok, F.lit(False)))


def excluded_title(title: Column) -> Column:
    words = fold(title).rlike(whole_word_pattern(EXCLUDED_TITLE_WORDS, r"\p{L}\p{N}"))
    return is_blank(title) | words


def filter_unionized(employees: DataFrame) -> DataFrame:
    """Distinct employees whose union is not blank."""
    return distinct_employees(employees).filter(~is_blank(F.col("sindicato")))


def filter_job_titles(employees: DataFrame) -> DataFrame:
    """Distinct employees whose title is present and not an intern, apprentice or director."""
    return distinct_employees(employees).filter(~excluded_title(F.col("titulo_do_cargo")))


def join_union_rate(employees: DataFrame, rates: DataFrame) -> DataFrame:
    """Each distinct employee's union state and daily rate (null when unmatched)."""
    emps = employees.select("matricula", "sindicato").distinct()
    with_state = emps.withColumn("estado", union_state(F.col("sindicato")))
    return with_state.join(_rate_lookup(rates), "estado", "left").select(
        "matricula", "sindicato", "estado", "valor_diario_sindicato"
    )


def join_working_days(employees: DataFrame, workdays: DataFrame) -> DataFrame:
    """Each distinct employee's union working days (null when unmatched)."""
    emps = employees.select("matricula", "sindicato").distinct().withColumn("_union", union_key(F.col("sindicato")))
    return emps.join(_days_lookup(workdays), "_union", "left").select("matricula", "sindicato", "dias_uteis_base")


def exclude_on_leave(employees: DataFrame, leaves: DataFrame, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Distinct employees not still on leave at the cutoff (no return, or return on or after it)."""
    away = leave_days(leaves, cutoff).filter(F.col("ainda_afastado")).select("matricula")
    return distinct_employees(employees).join(away, "matricula", "left_anti")


def exclude_abroad(employees: DataFrame, abroad: DataFrame) -> DataFrame:
    """Distinct employees not working abroad."""
    return distinct_employees(employees).join(abroad.select("matricula"), "matricula", "left_anti")


def exclude_terminated(employees: DataFrame, terminations: DataFrame, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Distinct employees not terminated on or after the cutoff with the notice OK."""
    gone = terminated_flags(terminations, cutoff).filter(F.col("_desligado")).select("matricula")
    return distinct_employees(employees).join(gone, "matricula", "left_anti")


def exclusion_reason(away: Column, abroad: Column, gone: Column) -> Column:
    """The first exclusion rule that applies to an employee, or null; flags may be null for no."""
    return (
        F.when(is_blank(F.col("sindicato")), F.lit(REASON_NO_UNION))
        .when(excluded_title(F.col("titulo_do_cargo")), F.lit(REASON_TITLE))
        .when(F.coalesce(away, F.lit(False)), F.lit(REASON_ON_LEAVE))
        .when(F.coalesce(abroad, F.lit(False)), F.lit(REASON_ABROAD))
        .when(F.coalesce(gone, F.lit(False)), F.lit(REASON_TERMINATED))
    )


def employee_status(
    employees: DataFrame,
    leaves: DataFrame,
    terminations: DataFrame,
    abroad: DataFrame,
    cutoff: dt.date = CUTOFF,
    direction: str = FROM_CUTOFF,
) -> DataFrame:
    """Each distinct employee with ``motivo``: the first exclusion rule that applies, or null."""
    emps = distinct_employees(employees)
    away = leave_days(leaves, cutoff)
    outside = abroad.select("matricula").distinct().withColumn("_exterior", F.lit(True))
    term = terminated_flags(terminations, cutoff, direction)
    joined = (
        emps.join(away, "matricula", "left")
        .join(outside, "matricula", "left")
        .join(term, "matricula", "left")
    )
    motivo = exclusion_reason(F.col("ainda_afastado"), F.col("_exterior"), F.col("_desligado"))
    return joined.withColumn("motivo", motivo).drop("_exterior", "_desligado")


def roster_exclusions(
    employees: DataFrame,
    leaves: DataFrame,
    terminations: DataFrame,
    abroad: DataFrame,
    cutoff: dt.date = CUTOFF,
    direction: str = FROM_CUTOFF,
) -> DataFrame:
    status = employee_status(employees, leaves, terminations, abroad, cutoff, direction)
    return status.filter(F.col("motivo").isNotNull()).select("matricula", "motivo")


def roster_changes(
    employees: DataFrame,
    leaves: DataFrame,
    terminations: DataFrame,
    abroad: DataFrame,
    start: dt.date,
    end: dt.date,
    directions: tuple[str, ...] = (FROM_CUTOFF, BEFORE_CUTOFF),
) -> DataFrame:
    """Employees excluded at exactly one of two cutoffs, with the rule that excludes them there.

    ``mudanca`` is ``entra`` for those excluded at ``start`` only and ``sai``
    for those excluded at ``end`` only; ``sentido`` is the direction of the
    termination rule.
    """
    # One pass: every table has a flag for each cutoff, and terminations one for each direction, too.
    cutoffs = {"entra": start, "sai": end}
    away = leaves.groupBy("matricula").agg(*(still_away(cutoff).alias(f"_away_{change}") for change, cutoff in cutoffs.items()))
    outside = abroad.select("matricula").distinct().withColumn("_abroad", F.lit(True))
    gone = terminations.groupBy("matricula").agg(*(
        terminated(cutoff, direction).alias(f"_gone_{change}_{k}") for k, direction in enumerate(directions) for change, cutoff in cutoffs.items()
    ))
    joined = distinct_employees(employees).join(away, "matricula", "left").join(outside, "matricula", "left").join(gone, "matricula", "left")
    reasons = F.array(*(
        F.struct(F.lit(direction).alias("sentido"), *(
            exclusion_reason(F.col(f"_away_{change}"), F.col("_abroad"), F.col(f"_gone_{change}_{k}")).alias(change) for change in cutoffs
        )) for k, direction in enumerate(directions)
    ))
    excluded = joined.select("matricula", F.explode(reasons).alias("r")).select("matricula", "r.*")
    once = F.col("entra").isNull() != F.col("sai").isNull()
    change = F.when(F.col("sai").isNull(), "entra").otherwise("sai")
    return excluded.filter(once).select("sentido", "matricula", change.alias("mudanca"), F.coalesce("entra", "sai").alias("motivo"))


def meal_voucher_roster(
    employees: DataFrame,
    leaves: DataFrame,
    terminations: DataFrame,
    vacations: DataFrame,
    abroad: DataFrame,
    workdays: DataFrame,
    rates: DataFrame,
    cutoff: dt.date = CUTOFF,
) -> DataFrame:
    """Eligible employees with rate, working days and vacation and leave deductions.

    Exclusions are applied first; days are computed for eligible employees only.
    No payable total is computed.
    """
    status = employee_status(employees, leaves, terminations, abroad, cutoff)
    eligible = status.filter(F.col("motivo").isNull())
    terms = with_union_terms(eligible, workdays, rates)
    with_vac = terms.join(vacation_totals(vacations), "matricula", "left")
    base = F.col("dias_uteis_base")
    licenca = F.coalesce(F.col("qtde_dias_licenca"), F.lit(0))
    d = F.coalesce(F.col("dias_ferias_corridos"), F.lit(0))
    return with_vac.select(
        "matricula",
        "empresa",
        "titulo_do_cargo",
        "sindicato",
        "valor_diario_sindicato",
        F.when(base.isNotNull(), F.greatest(base - licenca, F.lit(0))).cast("int").alias("dias_uteis"),
        vacation_deduction(d, base).alias("qtde_dias_ferias"),
        licenca.cast("int").alias("qtde_dias_licenca"),
    )


# ----------------------------------------------------------------- order


def payable_days(roster: DataFrame) -> DataFrame:
    """Roster rows with ``estado``, ``dias_pagos`` and ``valor``, the days and amount to pay.

    Both are null where the working days, or for the amount the daily rate, are unknown.
    """
    days = F.greatest(F.col("dias_uteis") - F.col("qtde_dias_ferias"), F.lit(0))
    return roster.withColumn("estado", union_state(F.col("sindicato"))).withColumn(
        "dias_pagos", F.when(F.col("dias_uteis").isNotNull(), days)
    ).withColumn("valor", (F.col("dias_pagos") * F.col("valor_diario_sindicato")).cast("decimal(38,2)"))


def meal_voucher_order(payable: DataFrame) -> DataFrame:
    """Payable days and amount per company and union state, and the employees without an amount."""
    return payable.groupBy("empresa", "estado").agg(
        F.count(F.lit(1)).alias("colaboradores"),
        F.sum("dias_pagos").alias("dias"),
        F.sum("valor").cast("decimal(38,2)").alias("valor"),
        F.count_if(F.col("valor").isNull()).alias("sem_valor"),
    )


# ----------------------------------------------------------------- workbook problems


def workbook_problems(
    employees: DataFrame,
    leaves: DataFrame,
    terminations: DataFrame,
    vacations: DataFrame,
    abroad: DataFrame,
    workdays: DataFrame,
    rates: DataFrame,
    year: int = CUTOFF.year,
) -> DataFrame:
    """Workbook entries that the roster cannot use as written, counted per table, employee and problem."""
    known = employees.select("matricula").distinct().withColumn("_known", F.lit(True))
    named = ~is_blank(F.col("sindicato"))
    note = F.col("unnamed_3")
    unread_return = F.lower(F.trim(note)).startswith("retorno") & return_date(note, year).isNull()
    terms = with_union_terms(employees, workdays, rates)
    checks = [
        ("hr_employees", terms, {
            "sindicato_sem_valor": named & F.col("valor_diario_sindicato").isNull(),
            "sindicato_sem_dias": named & F.col("dias_uteis_base").isNull(),
        }),
        ("hr_leaves", leaves, {"retorno_ilegivel": unread_return}),
        ("hr_terminations", terminations, {"data_ilegivel": termination_date(F.col("data_demissao")).isNull()}),
        ("hr_vacations", vacations, {"dias_ilegiveis": int_text(F.trim("dias_de_ferias")).isNull()}),
        ("hr_abroad", abroad, {}),
    ]
    found = None
    for table, rows, problems in checks:
        if table != "hr_employees":
            rows = rows.join(known, "matricula", "left")
            problems = {"matricula_desconhecida": F.col("_known").isNull()} | problems
        names = F.array_compact(F.array(*(F.when(wrong, F.lit(name)) for name, wrong in problems.items())))
        part = rows.select(F.lit(table).alias("tabela"), "matricula", F.explode(names).alias("problema"))
        found = part if found is None else found.unionByName(part)
    return found.groupBy("tabela", "matricula", "problema").agg(F.count(F.lit(1)).alias("linhas"))
