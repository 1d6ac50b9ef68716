"""Invoice tables without private persons, for sharing.

Tax ids of persons are replaced by a keyed hash (HMAC-SHA256): equal ids stay equal,
and nobody can compute a substitute, or try out all ids, without the secret. Spark
writes query plans to its logs, and plans hold the padded secret, so keep the logs as
safe as the secret itself.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalflow.functions.fiscal import cnpj_digits
from fiscalflow.operators.invoices import KEY

ISSUER = "cpf_cnpj_emitente"
# Tax id -> what goes with it.
BESIDE = {ISSUER: ("razao_social_emitente", "inscricao_estadual_emitente"), "cnpj_destinatario": ("nome_destinatario",)}


def keyed_hash(text: Column, secret: str) -> Column:
    """HMAC-SHA256 of a text's UTF-8 bytes as lower-case hex."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)


def is_private(tax_id: Column) -> Column:
    """Whether a tax id is anything but a company's, which has 14 digits; false for null."""
    return F.coalesce(F.length(cnpj_digits(tax_id)) != 14, F.lit(False))


def mixed_keys(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Access keys that stand beside a private issuer in some rows and beside another or none in others."""
    rows = headers.select(KEY, ISSUER).union(items.select(KEY, ISSUER)).select(KEY, is_private(F.col(ISSUER)).alias("private"))
    return rows.groupBy(KEY).agg(F.max("private").alias("some"), F.min("private").alias("all")).where("some and not all").select(KEY)


def anonymize(rows: DataFrame, mixed: DataFrame, secret: str) -> DataFrame:
    """A copy of header or item rows with private ids replaced and the names beside them removed.

    Access keys contain the issuer's id, so they are replaced beside a private issuer,
    and wherever else the same key occurs (``mixed``, from :func:`mixed_keys`). A name
    beside a null id is removed too. Everything else is copied.
    """
    marked = rows.join(mixed.select(F.col(KEY).alias("_mixed")), F.col(KEY) == F.col("_mixed"), "left")
    hide_key = is_private(F.col(ISSUER)) | F.col("_mixed").isNotNull()
    changed = {KEY: F.when(hide_key, F.concat(F.lit("N"), keyed_hash(F.concat(F.lit("chave:"), KEY), secret))).otherwise(F.col(KEY))}
    for name, beside in BESIDE.items():
        tax_id = F.col(name)
        substitute = F.concat(F.lit("P"), keyed_hash(F.concat(F.lit("id:"), cnpj_digits(tax_id)), secret))
        changed[name] = F.when(is_private(tax_id), substitute).otherwise(tax_id)
        changed |= {other: F.when(tax_id.isNotNull() & ~is_private(tax_id), F.col(other)) for other in beside}
    return marked.select(*(changed.get(name, F.col(name)).alias(name) for name in rows.columns))
