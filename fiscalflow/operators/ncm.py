"""Product codes (NCM) learned from the descriptions of coded item lines.

Every word of a description, every two words in a row and its beginnings are clues.
A clue speaks for the code that most lines with it carry, the more so the fewer other
codes it occurs with; the code with the most support wins. The model is a table with
one row per clue, so learning and suggesting are plain aggregations and joins, for any
number of codes, and no word, however common, multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalflow.functions.text import fold
from fiscalflow.operators.invoices import KEY

LINE = (KEY, "numero_produto")
TEXT, CODE = "descricao_produto", "codigo_ncm_sh"


def description_lines(items: DataFrame) -> DataFrame:
    """One row per item line with its description and code; repeated lines are copies."""
    return items.groupBy(*LINE).agg(F.max(F.struct(CODE, TEXT)).alias("line")).select(*LINE, f"line.{TEXT}", f"line.{CODE}")


def clues(text: Column) -> Column:
    """The distinct clues in a description, whatever its letter case and accents."""
    words = F.filter(F.split(fold(F.coalesce(text, F.lit(""))), "[^A-Z0-9]+"), lambda word: word != "")
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    starts = F.transform(F.slice(words, 1, 4), lambda word, at: F.concat(F.lit("^"), F.array_join(F.slice(words, 1, at + 1), " ")))
    return F.array_distinct(F.concat(words, pairs, starts))


def learn(lines: DataFrame) -> DataFrame:
    """The code that each clue speaks for and its ``weight``, from all lines that have a code.

    The row with a null clue names the most frequent code, for descriptions without any known clue.
    """
    # Equal descriptions are counted before they are taken apart.
    texts = lines.where(F.col(CODE).isNotNull()).groupBy(TEXT, CODE).agg(F.count(F.lit(1)).alias("n"))
    found = texts.select(F.explode(F.concat(clues(F.col(TEXT)), F.array(F.lit(None).cast("string")))).alias("clue"), CODE, "n")
    per_code = found.groupBy("clue", CODE).agg(F.sum("n").alias("n"))
    # Of codes with equally many lines the smallest is taken.
    best = F.min(F.struct((-F.col("n")).alias("less"), F.col(CODE).alias("code")))
    per_clue = per_code.groupBy("clue").agg(best.alias("best"), F.sum("n").alias("lines"))
    share = -F.col("best.less") / (F.col("lines") + 1)
    return per_clue.select("clue", "best.code", share.alias("share"), (-F.log(1 - share)).alias("weight"))


def suggest(lines: DataFrame, model: DataFrame) -> DataFrame:
    """``lines`` with ``codigo_sugerido`` and ``confianca``: the winning code's part of all support.

    A description without known clues gets the most frequent code with that code's share of all lines.
    """
    usual = model.where("clue is null").first()
    code, share = (usual["code"], usual["share"]) if usual else (None, None)
    texts = lines.select(TEXT).distinct()
    support = texts.select(TEXT, F.explode(clues(F.col(TEXT))).alias("clue")).join(model, "clue").groupBy(TEXT, "code").agg(F.sum("weight").alias("weight"))
    best = F.min(F.struct((-F.col("weight")).alias("less"), "code"))
    won = support.groupBy(F.col(TEXT).alias("_text")).agg(best.alias("best"), F.sum("weight").alias("all"))
    joined = lines.join(won, F.col(TEXT) == F.col("_text"), "left")
    return joined.select(
        *lines.columns,
        F.coalesce("best.code", F.lit(code).cast("string")).alias("codigo_sugerido"),
        F.coalesce(-F.col("best.less") / F.col("all"), F.lit(share).cast("double")).alias("confianca"),
    )


def held_out(parts: int = 10) -> Column:
    """Whether a line belongs to the part that is kept from learning to measure it."""
    return F.pmod(F.xxhash64(*LINE), F.lit(parts)) == 0


def accuracy(suggested: DataFrame, learned: DataFrame) -> DataFrame:
    """Per code: lines learned from, held-out lines and how many of those got their code back."""
    right = F.sum((F.col(CODE) == F.col("codigo_sugerido")).cast("long"))
    measured = suggested.groupBy(CODE).agg(F.count(F.lit(1)).alias("linhas_medidas"), right.alias("acertos"))
    counts = learned.where(F.col(CODE).isNotNull()).groupBy(CODE).agg(F.count(F.lit(1)).alias("linhas_aprendidas"))
    return measured.join(counts, CODE, "left").select(
        CODE, F.coalesce("linhas_aprendidas", F.lit(0)).alias("linhas_aprendidas"), "linhas_medidas", "acertos"
    )
