"""Product codes learned from descriptions; the small tables are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fiscalflow.operators import ncm
from fiscalflow.plans import invoices

SCHEMA = "chave_acesso string, numero_produto string, descricao_produto string, codigo_ncm_sh string"


def suggested(spark, lines: list[tuple]) -> dict[str, tuple]:
    lines = ncm.description_lines(spark.createDataFrame([(f"k{at}", "1", *line) for at, line in enumerate(lines)] * 2, SCHEMA))
    found = ncm.suggest(lines.where("codigo_ncm_sh is null"), ncm.learn(lines)).collect()
    assert all(0 <= row["confianca"] <= 1 for row in found if row["codigo_sugerido"])
    return {row["descricao_produto"]: row["codigo_sugerido"] for row in found}


def test_words_decide_whatever_their_case(spark):
    coded = [("CAFÉ TORRADO KIT", "09012100")] * 2 + [("Café moído", "09012100"), ("ARROZ KIT", "01006302"), ("ARROZ BRANCO", "01006302")]
    new = ["kit café", "Arroz Integral kit", "!!", "", None, "desconhecido"]
    found = suggested(spark, [*coded, *((text, None) for text in new)])
    assert found == {"kit café": "09012100", "Arroz Integral kit": "01006302"} | dict.fromkeys(new[2:], "09012100")


def test_without_codes_or_lines(spark):
    assert suggested(spark, [("ARROZ", None)]) == {"ARROZ": None}
    assert suggested(spark, [("ARROZ", "01006302")]) == {}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_held_out_lines_get_their_code_back(spark, sf001, odd, folder, tmp_path):
    data_dir = sf001 if folder == "sf0.01" else odd
    found = invoices.suggest_ncm_codes(spark, data_dir, str(tmp_path / "out"))
    lines = invoices.items(spark, data_dir).where("codigo_ncm_sh is null").select("chave_acesso", "numero_produto").distinct()
    assert found.where("codigo_sugerido is not null").count() == lines.count() > 0
    common = spark.read.parquet(str(tmp_path / "out/acuracia")).where("linhas_aprendidas >= 50")
    measured, right = common.agg(F.sum("linhas_medidas"), F.sum("acertos")).first()
    assert measured > 100 and right / measured >= 0.9
