"""Table layouts: export labels, typed schemas and raw all-text schemas.

Column names are the Portuguese names of the fiscal exports, which are the
data contract; the CSV exports label them as listed here.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Export label -> column, for the columns shared by header and item exports,
# in export order.
SHARED_LABELS: list[tuple[str, str]] = [
    ("CHAVE DE ACESSO", "chave_acesso"),
    ("MODELO", "modelo"),
    ("SÉRIE", "serie"),
    ("NÚMERO", "numero"),
    ("NATUREZA DA OPERAÇÃO", "natureza_operacao"),
    ("DATA EMISSÃO", "data_emissao"),
    ("CPF/CNPJ Emitente", "cpf_cnpj_emitente"),
    ("RAZÃO SOCIAL EMITENTE", "razao_social_emitente"),
    ("INSCRIÇÃO ESTADUAL EMITENTE", "inscricao_estadual_emitente"),
    ("UF EMITENTE", "uf_emitente"),
    ("MUNICÍPIO EMITENTE", "municipio_emitente"),
    ("CNPJ DESTINATÁRIO", "cnpj_destinatario"),
    ("NOME DESTINATÁRIO", "nome_destinatario"),
    ("UF DESTINATÁRIO", "uf_destinatario"),
    ("INDICADOR IE DESTINATÁRIO", "indicador_ie_destinatario"),
    ("DESTINO DA OPERAÇÃO", "destino_operacao"),
    ("CONSUMIDOR FINAL", "consumidor_final"),
    ("PRESENÇA DO COMPRADOR", "presenca_comprador"),
]

# Header export labels -> columns, in the header table's order.
HEADER_LABELS: list[tuple[str, str]] = (
    SHARED_LABELS[:6]
    + [
        ("EVENTO MAIS RECENTE", "evento_mais_recente"),
        ("DATA/HORA EVENTO MAIS RECENTE", "data_hora_evento"),
    ]
    + SHARED_LABELS[6:]
    + [("VALOR NOTA FISCAL", "valor_nota_fiscal")]
)

# Item export labels -> columns, in the item table's order.
ITEM_LABELS: list[tuple[str, str]] = SHARED_LABELS + [
    ("NÚMERO PRODUTO", "numero_produto"),
    ("DESCRIÇÃO DO PRODUTO/SERVIÇO", "descricao_produto"),
    ("CÓDIGO NCM/SH", "codigo_ncm_sh"),
    ("NCM/SH (TIPO DE PRODUTO)", "ncm_sh"),
    ("CFOP", "cfop"),
    ("QUANTIDADE", "quantidade"),
    ("UNIDADE", "unidade"),
    ("VALOR UNITÁRIO", "valor_unitario"),
    ("VALOR TOTAL", "valor_total"),
]

HEADER_COLUMNS = [c for _, c in HEADER_LABELS]
ITEM_COLUMNS = [c for _, c in ITEM_LABELS]
SHARED_COLUMNS = [c for _, c in SHARED_LABELS]

TIMESTAMP_COLUMNS = {"data_emissao", "data_hora_evento"}

# Typed column types that are not plain text.
HEADER_TYPES = {
    "data_emissao": T.TimestampNTZType(),
    "data_hora_evento": T.TimestampNTZType(),
    "valor_nota_fiscal": T.DecimalType(18, 2),
}
ITEM_TYPES = {
    "data_emissao": T.TimestampNTZType(),
    "numero_produto": T.IntegerType(),
    "quantidade": T.DecimalType(18, 4),
    "valor_unitario": T.DecimalType(28, 10),
    "valor_total": T.DecimalType(18, 2),
}


def all_text(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def typed(columns: list[str], types: dict[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in columns])


HEADER_SCHEMA = typed(HEADER_COLUMNS, HEADER_TYPES)
ITEM_SCHEMA = typed(ITEM_COLUMNS, ITEM_TYPES)

# The invoice registry, typed.
REGISTRY_COLUMNS = ["id", "tipo_despesa", "cnpj", "data_emissao", "valor_total", "status", "imagem_hash"]
REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("tipo_despesa", T.StringType()),
        T.StructField("cnpj", T.StringType()),
        T.StructField("data_emissao", T.DateType()),
        T.StructField("valor_total", T.DecimalType(18, 2)),
        T.StructField("status", T.StringType()),
        T.StructField("imagem_hash", T.StringType()),
    ]
)

# Registry statuses.
STATUS_PREVIEW = "CHECKING"
STATUS_PENDING = "PENDENTE"
STATUS_PROCESSED = "PROCESSADO"

# Simple invoice sheet: label -> column.
SIMPLE_INVOICE_LABELS: list[tuple[str, str]] = [
    ("CNPJ", "cnpj"),
    ("RAZAO SOCIAL", "razao_social"),
    ("NUM FISCAL", "num_fiscal"),
    ("CPF/CNPJ CLIENTE", "cpf_cnpj_cliente"),
    ("VALOR", "valor"),
]
