"""Ad-hoc SQL over the loaded invoice, HR and registry tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fiscalflow.operators.tables import run_read_only_sql
from fiscalflow.sources.tables import read_table

SQL_TABLES = ("nf_headers", "nf_items", "hr_employees", "registry_invoices")

# A caller's question, as SQL: item lines and item value per issuer state of
# the invoices that have items.
DEFAULT_QUERY = """
SELECT h.uf_emitente, COUNT(*) AS itens, SUM(try_cast(i.valor_total AS DECIMAL(18,2))) AS valor_itens
FROM nf_headers h JOIN nf_items i ON h.chave_acesso = i.chave_acesso
GROUP BY h.uf_emitente
"""


def sql_query(spark: SparkSession, data_dir: str, query: str = DEFAULT_QUERY, args: dict | None = None) -> DataFrame:
    """Run a read-only query over the tables, registered as views under their names."""
    views = {name: read_table(spark, data_dir, name) for name in SQL_TABLES}
    return run_read_only_sql(spark, query, views, args)


SQL_QUERY_SQL = """
SELECT h.uf_emitente, COUNT(*) AS itens, SUM(TRY_CAST(i.valor_total AS DECIMAL(18,2))) AS valor_itens
FROM nf_headers h JOIN nf_items i ON h.chave_acesso = i.chave_acesso
GROUP BY h.uf_emitente
"""
